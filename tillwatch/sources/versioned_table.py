"""A keyed, merge-on-read Parquet table. Writes only add files, so the table is always readable."""

import uuid
from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession, Window
from pyspark.sql.functions import col, count, desc, lead, lit, row_number
from pyspark.sql.types import StructType

from tillwatch.operators.joins import join_null_safe, split_by_keys, union_by_name
from tillwatch.sources.filesystem import (
    OwnedFolder,
    children,
    count_numbered_paths,
    exists,
    publishing,
    read_json,
    write_json,
)
from tillwatch.sources.lookup_table import lookup_writer
from tillwatch.sources.scratch import temporarily

_PART = "part"
_DELETED = "_deleted"
_LAYER = "_layer"
_MANIFEST_FILE = "_manifest.json"

# Layers written by this process, keyed by their unique names. Only these are ever deleted.
_written_here: dict[str, OwnedFolder] = {}


class VersionedTable:
    """A table stored as a base layer plus one delta layer of changed rows and tombstones per upsert.

    Reads resolve each key from its latest layer. A commit is published atomically with a manifest
    of the current layers; an aborted commit has no effect, and the second of two concurrent commits
    fails. Layers are partitioned by ``part``, a short, non-null, low-cardinality string.
    Set ``looked_up`` for point lookups: files are then sorted by key to enable data skipping.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: Sequence[str],
        part: Column,
        looked_up: bool = False,
    ):
        self._spark = spark
        self._looked_up = looked_up
        self._key = list(key)
        self._part = part.cast("string")
        self.path = path
        self._commits = count_numbered_paths(spark, f"{path}/commit-")
        self._manifest = {"layers": [], "labels": [], "obsolete": []}
        if self._commits:
            self._manifest = read_json(
                spark, f"{path}/commit-{self._commits - 1}/{_MANIFEST_FILE}"
            )

    @property
    def exists(self) -> bool:
        """Whether the table has at least one commit."""
        return self._commits > 0

    @property
    def versions(self) -> list[int]:
        """The readable version numbers, oldest first."""
        return sorted({layer["version"] for layer in self._layers})

    @property
    def labels(self) -> list[str]:
        """The labels of all commits so far; each label is committed atomically with its rows."""
        return list(self._manifest["labels"])

    def read(
        self,
        parts: Collection[str] | None = None,
        as_of: int | None = None,
        keys: Column | None = None,
    ) -> DataFrame:
        """Read the latest snapshot, or one as of a version. Pass ``parts`` only if keys never change partition.

        ``keys`` is a predicate on the key columns, pushed down to the scan of every layer.
        """
        layers = [
            layer
            for layer in self._layers
            if as_of is None or layer["version"] <= as_of
        ]
        if not layers:
            raise FileNotFoundError(f"no such version has been stored at {self.path}")
        rows = self._resolve(
            self._scan(layers[0], parts, keys), layers[1:], parts, keys
        )
        return rows.filter(~col(_DELETED)).drop(_DELETED)

    def history(self) -> DataFrame:
        """Return the rows of every retained ``version``, with the version each was ``replaced_in``, if any.

        Most keys are written only once, so their rows skip the shuffle.
        """
        rows = self._stacked(self._layers)
        write_counts = rows.groupBy(*self._key).agg(count("*").alias("_writes"))
        unchanged_df, changed_df = split_by_keys(
            rows, write_counts.filter(col("_writes") > 1).select(*self._key)
        )
        deduped_df = (
            _get_latest_records(changed_df, [*self._key, "version"])
            if len(self._layers) > 1
            else changed_df
        )
        next_version = lead("version").over(
            Window.partitionBy(*self._key).orderBy("version")
        )
        history_df = union_by_name(
            [deduped_df.withColumn("replaced_in", next_version), unchanged_df]
        ).filter(~col(_DELETED))
        return history_df.select(*self._schema.names, "version", "replaced_in").drop(
            _DELETED
        )

    def replace(self, rows: DataFrame, label: str | None = None) -> None:
        """Overwrite the table with these rows as version 0."""
        self._commit(rows.withColumn(_DELETED, lit(False)), 0, slice(None), label)

    def upsert(
        self,
        rows: DataFrame,
        delete_where: Column | None = None,
        version: int | None = None,
        label: str | None = None,
    ) -> None:
        """Upsert rows by key; rows matching ``delete_where`` delete their key instead.

        Only the given rows are written, and no existing rows are read. They are committed as the next
        version, or as ``version`` if given. If a higher version exists, they are added to the latest one.
        """
        flagged_df = rows.withColumn(
            _DELETED, lit(False) if delete_where is None else delete_where
        )
        if not self.exists:
            return self._commit(flagged_df, version or 0, slice(None), label)
        latest_version = self.versions[-1]
        append_slice = slice(len(self._layers), None)
        with temporarily(flagged_df.to(self._schema)) as changes_df:
            if label or not changes_df.isEmpty():
                self._commit(
                    changes_df,
                    (
                        latest_version + 1
                        if version is None
                        else max(version, latest_version)
                    ),
                    append_slice,
                    label,
                )

    def compact(self, before: int | None = None) -> None:
        """Compact all versions, or those below ``before``, into version 0. Later versions are unaffected."""
        old_layers = [
            layer
            for layer in self._layers
            if before is None or layer["version"] < before
        ]
        if len(old_layers) > 1:
            unchanged_df, changed_df = split_by_keys(
                self._scan(old_layers[0]),
                self._stacked(old_layers[1:]).select(*self._key),
            )
            compacted_df = unchanged_df.unionByName(
                self._resolve(changed_df, old_layers[1:])
            )
            self._commit(compacted_df.filter(~col(_DELETED)), 0, slice(len(old_layers)))

    def vacuum(self) -> list[str]:
        """Delete obsolete layers written by this process and return the paths of the remaining obsolete layers."""
        for folder in self._manifest["obsolete"]:
            if owned_folder := _written_here.pop(folder, None):
                owned_folder.discard()
        return [f"{self.path}/{folder}" for folder in self._still_obsolete()]

    @property
    def _layers(self) -> list[dict]:
        return self._manifest["layers"]

    @property
    def _schema(self) -> StructType:
        return StructType.fromJson(self._manifest["schema"])

    def _still_obsolete(self) -> list[str]:
        return [
            folder
            for folder in self._manifest["obsolete"]
            if exists(self._spark, f"{self.path}/{folder}")
        ]

    def _scan(
        self,
        layer: dict,
        parts: Collection[str] | None = None,
        keys: Column | None = None,
    ) -> DataFrame:
        selected_parts = [
            part for part in layer["parts"] if parts is None or part in parts
        ]
        partition_paths = [
            f"{self.path}/{layer['folder']}/{_PART}={part}" for part in selected_parts
        ]
        rows = self._spark.read.schema(self._schema).parquet(*partition_paths)
        return rows if keys is None else rows.filter(keys)

    def _stacked(
        self,
        layers: list[dict],
        parts: Collection[str] | None = None,
        keys: Column | None = None,
    ) -> DataFrame:
        return union_by_name(
            self._scan(layer, parts, keys).withColumns(
                {_LAYER: lit(index), "version": lit(layer["version"])}
            )
            for index, layer in enumerate(layers)
        )

    def _resolve(
        self,
        base_df: DataFrame,
        later: list[dict],
        parts: Collection[str] | None = None,
        keys: Column | None = None,
    ) -> DataFrame:
        """Return the latest row or tombstone per key. The large base layer is only anti-joined to the changed keys."""
        if not later:
            return base_df
        changes_df = self._stacked(later, parts, keys)
        latest_df = (
            _get_latest_records(changes_df, self._key) if len(later) > 1 else changes_df
        ).drop(_LAYER, "version")
        return join_null_safe(
            base_df, changes_df.select(*self._key), self._key, "left_anti"
        ).unionByName(latest_df)

    def _writer(self, rows: DataFrame) -> DataFrameWriter:
        if not self._looked_up:
            return rows.write
        return lookup_writer(
            rows.hint("rebalance", _PART).sortWithinPartitions(_PART, *self._key),
            self._key[0],
        )

    def _commit(
        self,
        rows: DataFrame,
        version: int,
        replace_slice: slice,
        label: str | None = None,
    ) -> None:
        commit_dir = f"commit-{self._commits}"
        layer_dir = f"rows-{uuid.uuid4().hex}"
        layers = list(self._layers)
        replaced_layers = self._layers[replace_slice]
        with publishing(self._spark, f"{self.path}/{commit_dir}") as staging_path:
            self._writer(rows.withColumn(_PART, self._part)).parquet(
                f"{staging_path}/{layer_dir}", partitionBy=_PART
            )
            parts = [
                part_dir.partition("=")[2]
                for part_dir in children(
                    self._spark, f"{staging_path}/{layer_dir}", f"{_PART}="
                )
            ]
            layers[replace_slice] = [
                {
                    "folder": f"{commit_dir}/{layer_dir}",
                    "version": version,
                    "parts": parts,
                }
            ]
            manifest = {
                "layers": layers,
                "labels": self.labels + ([label] if label else []),
                "obsolete": self._still_obsolete()
                + [layer["folder"] for layer in replaced_layers],
                "schema": rows.schema.toNullable().jsonValue(),
            }
            write_json(self._spark, f"{staging_path}/{_MANIFEST_FILE}", manifest)
        _written_here[f"{commit_dir}/{layer_dir}"] = OwnedFolder(
            self._spark, f"{self.path}/{commit_dir}/{layer_dir}"
        )
        self._commits, self._manifest = self._commits + 1, manifest


def _get_latest_records(df: DataFrame, by: list[str]) -> DataFrame:
    recency_rank = row_number().over(Window.partitionBy(*by).orderBy(desc(_LAYER)))
    return df.withColumn(_LAYER, recency_rank).filter(col(_LAYER) == 1)
