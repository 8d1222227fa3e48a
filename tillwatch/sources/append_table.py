"""An append-only Parquet table with atomic loads."""

from collections.abc import Collection, Sequence
from itertools import takewhile
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillwatch.sources.filesystem import (
    count_numbered_paths,
    exists,
    publishing,
    read_json,
    write_json,
)
from tillwatch.sources.lookup_table import Lookup, LookupTable

_DESCRIPTION = "_load.json"
_COPIED = "_copied.json"


class AppendTable:
    """An append-only table with partitions ``load=0``, ``load=1``, ..., readable by any Parquet reader.

    For each entry in ``lookups``, a load's keys are also copied to a lookup table partitioned by key range.
    The copy runs after the load commits and is retried on next use if interrupted. A lookup therefore
    contains exactly the committed keys, but may contain duplicates.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        partition_by: str | None = None,
        lookups: Sequence[Lookup] = (),
    ):
        self._spark = spark
        self._partition_by = partition_by
        self._lookups = {lookup.key: lookup for lookup in lookups}
        self.path = path
        self.loads = count_numbered_paths(spark, f"{path}/load=")

    def last_note(self) -> Any:
        """Return the ``note`` metadata of the latest load, or None if there is none."""
        return self._last_description()["note"] if self.loads else None

    def read(self, loads: Collection[int] | None = None) -> DataFrame:
        """Read the given loads, or all loads by default."""
        schema = self._schema()
        paths = [self.path] if loads is None else map(self._folder, loads)
        reader = self._spark.read.schema(schema).option("basePath", self.path)
        return reader.parquet(*paths).select(*schema.names)

    def read_near(self, df: DataFrame, key: str, reach_back: int = 0) -> DataFrame:
        """Sync the lookup tables, then read candidate matches on ``key`` using ``LookupTable.near``."""
        self._copy_keys()
        return self._lookup_table(key).near(df, reach_back)

    def unseen(self, df: DataFrame, keys_from: DataFrame | None = None) -> DataFrame:
        """Return rows not yet in the table, using an anti join on the first lookup's key.

        ``keys_from`` is an optional DataFrame with the same keys as ``df`` that is cheaper to scan.
        """
        if not self.loads:
            return df
        key = next(iter(self._lookups))
        return df.join(
            self.read_near(df if keys_from is None else keys_from, key),
            key,
            "left_anti",
        )

    def append(self, df: DataFrame, note: Any = None) -> None:
        """Append ``df`` as the next load, committing it atomically with the ``note`` metadata."""
        with publishing(self._spark, self._folder(self.loads)) as staging_dir:
            df.write.parquet(staging_dir, mode="append", partitionBy=self._partition_by)
            write_json(
                self._spark,
                f"{staging_dir}/{_DESCRIPTION}",
                {"schema": df.schema.jsonValue(), "note": note},
            )
        self.loads += 1
        self._copy_keys()

    def append_new(self, df: DataFrame) -> None:
        """Append only the ``unseen`` rows, so reruns do not create duplicates."""
        self.append(self.unseen(df))

    def append_batch(self, batch: DataFrame, batch_id: int) -> None:
        """Append a micro-batch idempotently. Replayed batches are still evaluated so their state is committed."""
        if batch_id < self.loads:
            batch.write.format("noop").mode("append").save()
        else:
            self.append(batch)

    def _copy_keys(self) -> None:
        """Sync the lookup tables with all loads after the last one marked as copied."""
        newest_first = reversed(range(self.loads if self._lookups else 0))
        pending_loads = list(
            takewhile(
                lambda load: not exists(self._spark, f"{self._folder(load)}/{_COPIED}"),
                newest_first,
            )
        )
        if pending_loads:
            for key in self._lookups:
                self._lookup_table(key).add(self.read(pending_loads))
            write_json(
                self._spark,
                f"{self._folder(pending_loads[0])}/{_COPIED}",
                list(self._lookups),
            )

    def _lookup_table(self, key: str) -> LookupTable:
        return LookupTable(
            self._spark, f"{self.path}/_by_{key}", self._lookups[key], self._schema()
        )

    def _schema(self) -> StructType:
        if not self.loads:
            raise FileNotFoundError(f"nothing has been stored at {self.path}")
        return StructType.fromJson(self._last_description()["schema"])

    def _last_description(self) -> dict:
        return read_json(self._spark, f"{self._folder(self.loads - 1)}/{_DESCRIPTION}")

    def _folder(self, load: int) -> str:
        return f"{self.path}/load={load}"
