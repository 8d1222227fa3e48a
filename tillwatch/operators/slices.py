"""Mitigate data skew by splitting oversized groups into ordered slices, so no task processes an entire hot key.

A group is oversized if it has more rows than an average shuffle partition. Split points come from
a sample whose size depends on the number of partitions, not on the data volume. They affect only
how work is distributed, never the results.
"""

from collections import Counter
from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    explode,
    expr,
    inline,
    lit,
    row_number,
    struct,
    when,
    xxhash64,
)

Grouping = tuple[str, ...]

SLICE = "_slice"
BOUNDS = ("_slice_from", "_slice_until")

# Session config key: groups with at most this many rows are never split.
MIN_SPLIT_ROWS = "spark.tillwatch.minSplitRows"

_DEFAULT_MIN_SPLIT_ROWS = 10_000
# Together these cap the sample at about 20 million rows, which stay on the executors, and each
# grouping at about 800,000 split points per lag, which are safe to collect and broadcast.
_MAX_SHARES = 200_000
_SLICES_PER_SHARE = 4
_SAMPLES_PER_SHARE = 100
# Maximum number of ranges a row is compared with at each level of the search tree.
_FAN_OUT = 8


@dataclass(frozen=True, eq=False)
class Slices:
    """Slice boundaries for the oversized groups of one grouping.

    A *place* is a sort key within a group. ``levels`` is a search tree of sort key ranges, from
    coarse to fine. Each range is nested in one from the previous level, and the leaves are the slices.
    """

    by: Grouping
    order: Sequence[str]
    is_split: Column
    levels: Sequence[DataFrame]

    def place(self, lag: int | None = None) -> Column:
        """Return a row's sort key or, given a ``lag``, a key that sorts just before the rows that much later."""
        return _sort_key(self.order, lag)

    def assign(self, df: DataFrame, sort_key: Column | None = None) -> DataFrame:
        """Add the ``SLICE`` and ``BOUNDS`` for each row's sort key. Null sort keys and unsplit groups get slice 0."""
        target = col("_place")
        same_group = when(target.isNotNull(), _group_hash(self.by)) == col("_group")
        join_condition = (
            same_group & (col(SLICE) == col("_parent")) & self.holds(target)
        )
        slice_id = coalesce("_first", lit(0))
        # Cast once up front; otherwise Spark casts the sort key again for every bound comparison.
        sort_key = (self.place() if sort_key is None else sort_key).cast(
            self.levels[0].schema[BOUNDS[0]].dataType
        )
        df = df.withColumns({SLICE: lit(0), "_place": sort_key})
        for ranges in self.levels:
            df = df.drop(*BOUNDS).join(broadcast(ranges), join_condition, "left")
            df = df.withColumn(SLICE, slice_id).drop("_group", "_parent", "_first")
        return df.drop("_place")

    def copy_to_all(self, df: DataFrame) -> DataFrame:
        """Replicate each row to every ``SLICE`` of its group."""
        slices = broadcast(self.levels[-1].select("_group", "_first"))
        replicated = df.join(slices, _group_hash(self.by) == col("_group"), "left")
        return replicated.select(*df.columns, coalesce("_first", lit(0)).alias(SLICE))

    @staticmethod
    def holds(sort_key: Column) -> Column:
        """Check whether a sort key is within the row's ``BOUNDS``. A null bound means unbounded."""
        start, end = map(col, BOUNDS)
        return ~coalesce((sort_key < start) | (sort_key >= end), lit(False))


def plan_slices(
    df: DataFrame,
    groupings: Mapping[Grouping, Collection[int]],
    order: Sequence[str],
    row_count: int | None = None,
) -> dict[Grouping, Slices]:
    """Sample ``df`` and plan slices for each grouping that has an oversized group.

    Rows are counted unless ``row_count`` is given. Each grouping maps to the lags at which its
    rows are replicated forward. Split points account for those copies, so a burst of rows is
    distributed at both its original and its shifted position.
    """
    spark = df.sparkSession
    total_rows = df.count() if row_count is None else row_count
    num_partitions = min(
        int(spark.conf.get("spark.sql.shuffle.partitions")), _MAX_SHARES
    )
    split_threshold = max(
        int(spark.conf.get(MIN_SPLIT_ROWS, str(_DEFAULT_MIN_SPLIT_ROWS))),
        total_rows / num_partitions,
    )
    if total_rows <= split_threshold:
        return {}

    split_points = _sample_split_points(df, groupings, order, split_threshold).toArrow()
    plans = {}
    for index, by in enumerate(groupings):
        grouping_points = split_points.filter(pc.field("grouping") == index)
        if grouping_points.num_rows:
            is_split = _group_hash(by).isin(
                sorted(grouping_points["group"].unique().to_pylist())
            )
            plans[by] = Slices(
                by,
                order,
                is_split,
                [spark.createDataFrame(level) for level in _levels(grouping_points)],
            )
    return plans


def _sample_split_points(
    df: DataFrame,
    groupings: Mapping[Grouping, Collection[int]],
    order: Sequence[str],
    split_threshold: float,
) -> DataFrame:
    """Sample evenly spaced sort keys from groups estimated to exceed ``split_threshold`` rows."""
    fraction = min(1.0, _SAMPLES_PER_SHARE / split_threshold)
    points = [
        struct(
            lit(index).alias("grouping"),
            _group_hash(by).alias("group"),
            array(*[_sort_key(order, lag) for lag in (None, *lags)]).alias("places"),
        )
        for index, (by, lags) in enumerate(groupings.items())
    ]
    group_window = Window.partitionBy("grouping", "group")
    stride = max(1, round(split_threshold * fraction / _SLICES_PER_SHARE))
    return (
        df.sample(fraction=fraction, seed=0)
        .select(inline(array(*points)))
        .withColumn("sampled", F.count("*").over(group_window))
        .filter(col("sampled") > split_threshold * fraction)
        .select("grouping", "group", explode("places").alias("place"))
        .withColumn("rank", row_number().over(group_window.orderBy("place")))
        .filter(col("rank") % stride == 0)
    )


def _levels(split_points: pa.Table) -> list[pa.Table]:
    """Build the ranges between split points, preceded by as many coarser tree levels as the fan-out requires."""
    split_points = split_points.sort_by([("group", "ascending"), ("rank", "ascending")])
    splits_per_group = Counter(split_points["group"].to_pylist())
    spans = [1]
    while spans[0] * _FAN_OUT <= max(splits_per_group.values()):
        spans.insert(0, spans[0] * _FAN_OUT)
    # An unbounded end is a null struct, which Arrow allows only if its fields are nullable too.
    sort_keys = split_points["place"].cast(
        pa.struct([field.with_nullable(True) for field in split_points["place"].type])
    )
    return [_build_slice_ranges(sort_keys, splits_per_group, span) for span in spans]


def _build_slice_ranges(
    sort_keys: pa.ChunkedArray, splits_per_group: Mapping[int, int], span: int
) -> pa.Table:
    """Build one range per ``span`` consecutive slices, identified by its own and its parent's first slice."""
    ranges, offset = [], 0
    for group, count in splits_per_group.items():
        for first_slice in range(0, count + 1, span):
            start = offset + first_slice - 1 if first_slice > 0 else None
            end = (
                offset + first_slice + span - 1 if first_slice + span <= count else None
            )
            ranges.append(
                (
                    group,
                    first_slice - first_slice % (span * _FAN_OUT),
                    first_slice,
                    start,
                    end,
                )
            )
        offset += count
    *id_columns, starts, ends = (
        pa.array(column, pa.int64()) for column in zip(*ranges)
    )
    return pa.table(
        [*id_columns, sort_keys.take(starts), sort_keys.take(ends)],
        ["_group", "_parent", "_first", *BOUNDS],
    )


def _group_hash(by: Grouping) -> Column:
    """Hash the grouping key. A collision only causes a group to be split unnecessarily."""
    return xxhash64(*by)


def _sort_key(order: Sequence[str], lag: int | None) -> Column:
    leading, *tie_breakers = (f"`{name}`" for name in order)
    key_parts = [
        f"{leading} + {lag}" if lag else leading,
        str(lag is None),
        *tie_breakers,
    ]
    return expr(
        f"struct({', '.join(f'{part} AS at_{n}' for n, part in enumerate(key_parts))})"
    )
