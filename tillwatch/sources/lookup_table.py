"""Narrow Parquet tables for looking up a batch's keys without a full table scan.

Lookups rely entirely on the data layout, which enables partition pruning and data skipping within
files through Parquet statistics, bloom filters and page indexes.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    explode,
    isnotnull,
    lit,
    pmod,
)
from pyspark.sql.types import StructType

from tillwatch.sources.filesystem import exists

_RANGE = "key_range"
# Key ranges map round-robin to this many partitions, so sparse keys cannot produce one file each.
_FOLDERS = 4096
# Maximum keys and ranges per filter. Batches over these limits scan more data, but are large anyway.
_MAX_LISTED_KEYS, _MAX_LISTED_SPANS = 500, 64
# Spark pushes IN lists up to this size down to Parquet value by value. Longer lists skip pages by min/max only.
_KEYS_PER_LIST = 10
_ROWS_PER_PAGE = 512


@dataclass(frozen=True)
class Lookup:
    """A lookup definition: an integer ``key`` column, its partition range ``width`` and ``carried`` payload columns."""

    key: str
    width: int = 1 << 20
    carried: Sequence[str] = ()


class LookupTable:
    """A table of a ``Lookup``'s columns, partitioned by key range. Appended rows are not deduplicated."""

    def __init__(
        self, spark: SparkSession, path: str, lookup: Lookup, schema: StructType
    ):
        self._spark = spark
        self._path = path
        self._key = lookup.key
        self._width = lookup.width
        self._schema = StructType(
            [schema[name] for name in (lookup.key, *lookup.carried)]
        )

    def add(self, df: DataFrame) -> None:
        """Append the rows with a non-null key."""
        lookup_df = df.filter(isnotnull(self._key)).select(
            *self._schema.names, self._range_of(col(self._key))
        )
        sorted_df = lookup_df.hint("rebalance", _RANGE).sortWithinPartitions(
            _RANGE, self._key
        )
        lookup_writer(sorted_df, self._key).parquet(
            self._path, mode="append", partitionBy=_RANGE
        )

    def near(self, df: DataFrame, reach_back: int = 0) -> DataFrame:
        """Return a superset of the stored rows with a key in ``[k - reach_back, k]`` for any key ``k`` in ``df``.

        ``reach_back`` must not exceed the range width. Matching partitions are read by path to avoid
        listing the others.
        """
        if reach_back > self._width:
            raise ValueError(
                f"a lookup of width {self._width} cannot reach back by {reach_back}"
            )
        key = col(self._key)
        keys = df.select(key).dropna()
        range_ids = explode(
            array(self._range_of(key), self._range_of(key - reach_back))
        ).alias(_RANGE)
        bounds = (
            keys.select(key, range_ids)
            .groupBy(_RANGE)
            .agg(F.min(key) - reach_back, F.max(key))
            .collect()
        )

        paths = (f"{self._path}/{_RANGE}={range_id}" for range_id, _, _ in bounds)
        candidates = self._spark.read.schema(self._schema).parquet(
            *(path for path in paths if exists(self._spark, path))
        )
        if 0 < len(bounds) <= _MAX_LISTED_SPANS:
            predicates = (
                f"`{self._key}` >= {low} AND `{self._key}` <= {high}"
                for _, low, high in bounds
            )
            candidates = candidates.filter(" OR ".join(predicates))
        return (
            candidates
            if reach_back
            else candidates.filter(build_key_filter(keys, self._key))
        )

    def _range_of(self, key: Column) -> Column:
        return pmod(call_function("div", key, lit(self._width)), _FOLDERS).alias(_RANGE)


def lookup_writer(df: DataFrame, key: str) -> DataFrameWriter:
    """Return a writer with small pages and a bloom filter on ``key``, for data already sorted by that key."""
    options = {
        f"parquet.bloom.filter.enabled#{key}": True,
        "parquet.bloom.filter.adaptive.enabled": True,
        "parquet.page.row.count.limit": _ROWS_PER_PAGE,
    }
    return df.write.options(**options)


def build_key_filter(df: DataFrame, key: str) -> Column:
    """Build a Parquet pushdown predicate that matches at least the non-null keys in ``df``."""
    keys = df.select(key).dropna().distinct().limit(_MAX_LISTED_KEYS + 1).collect()
    return (
        _any_of(key, [value for (value,) in keys])
        if len(keys) <= _MAX_LISTED_KEYS
        else lit(True)
    )


def _any_of(key: str, values: list) -> Column:
    if len(values) <= _KEYS_PER_LIST:
        return col(key).isin(values)
    return _any_of(key, values[::2]) | _any_of(key, values[1::2])
