"""Intermediate results stored in the cluster's shared checkpoint directory, so they survive executor loss."""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from tillwatch.session import overriding
from tillwatch.sources.filesystem import TemporaryFolder

# A function that writes a DataFrame to a temporary table: ``materialize`` or ``Workspace.store``.
Store = Callable[[DataFrame], DataFrame]

_CHECKPOINT_SETTING = "spark.checkpoint.dir"
# Once a task has this many files open, it falls back to sorting its remaining rows by output partition.
_OPEN_FILES_SETTING = "spark.sql.maxConcurrentOutputFileWriters"
_MEETS_CONDITION = "_meets_condition"


def shared_folder(spark: SparkSession) -> str:
    """Return the session's checkpoint directory. Only local sessions fall back to a temporary one if it is unset."""
    checkpoint_dir = (
        spark.conf.get(_CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if spark.sparkContext.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"set {_CHECKPOINT_SETTING} to a folder that every executor can reach"
        )
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="tillwatch-"))
    return spark.sparkContext.getCheckpointDir()


def new_work_folder(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under the checkpoint directory, for jobs run without an output path."""
    return f"{shared_folder(spark)}/tillwatch/{purpose}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Write a DataFrame to a temporary table to compute it once and truncate its lineage.

    Unlike ``checkpoint()``, this allows column pruning on later reads and gives the planner an accurate size.
    """
    return _write_temporary(rows)[0]


def materialize_split(
    rows: DataFrame, condition: Column
) -> tuple[DataFrame, DataFrame]:
    """Materialize the rows matching a condition and the remaining rows as two tables, in one pass with no sort.

    The tables are intended for full scans, so Parquet statistics are disabled, as is dictionary encoding for
    double and timestamp columns. This trades larger files for faster writes.
    """
    spark = rows.sparkSession
    flagged_df = rows.withColumn(_MEETS_CONDITION, condition.eqNullSafe(True))
    high_cardinality_cols = [
        name for name, dtype in rows.dtypes if dtype in ("double", "timestamp")
    ]
    options = {
        f"parquet.enable.dictionary#{name}": False for name in high_cardinality_cols
    }
    options |= {
        "parquet.column.statistics.enabled": False,
        "parquet.size.statistics.enabled": False,
    }
    folder = TemporaryFolder(spark, f"{shared_folder(spark)}/tillwatch")
    with overriding(spark, _OPEN_FILES_SETTING, "3"):
        flagged_df.write.options(**options).parquet(
            folder.path, mode="append", partitionBy=_MEETS_CONDITION
        )
    stored_df = spark.read.schema(flagged_df.schema).parquet(folder.path)
    return stored_df.filter(col(_MEETS_CONDITION)).drop(
        _MEETS_CONDITION
    ), stored_df.filter(~col(_MEETS_CONDITION)).drop(_MEETS_CONDITION)


@contextmanager
def temporarily(rows: DataFrame) -> Iterator[DataFrame]:
    """Materialize a DataFrame and delete it on exit, so long-running streams do not accumulate files."""
    with Workspace() as workspace:
        yield workspace.store(rows)


@contextmanager
def temporary_folder(spark: SparkSession) -> Iterator[str]:
    """Yield a new folder under the checkpoint directory and delete it on exit."""
    folder = TemporaryFolder(spark, f"{shared_folder(spark)}/tillwatch")
    try:
        yield folder.path
    finally:
        folder.discard()


class Workspace:
    """Context manager that tracks temporary tables and deletes them on exit."""

    def __init__(self):
        self._tables: dict[int, tuple[DataFrame, TemporaryFolder]] = {}

    def __enter__(self) -> "Workspace":
        return self

    def __exit__(self, *_) -> None:
        self.discard(*(stored_df for stored_df, _ in self._tables.values()))

    def store(self, rows: DataFrame) -> DataFrame:
        """Materialize a DataFrame. The result must not be read after the ``with`` block exits."""
        stored_df, folder = _write_temporary(rows)
        self._tables[id(stored_df)] = stored_df, folder
        return stored_df

    def discard(self, *tables: DataFrame) -> None:
        """Delete tables returned by ``store`` without waiting for the block to exit."""
        for stored_df in tables:
            self._tables.pop(id(stored_df))[1].discard()


def checkpoint(rows: DataFrame) -> DataFrame:
    """Compute a DataFrame once and truncate its lineage, preserving partitioning and ordering."""
    sc = rows.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_folder(rows.sparkSession))
    return rows.checkpoint()


def _write_temporary(rows: DataFrame) -> tuple[DataFrame, TemporaryFolder]:
    spark = rows.sparkSession
    folder = TemporaryFolder(spark, f"{shared_folder(spark)}/tillwatch")
    rows.write.parquet(folder.path, mode="append")
    return spark.read.schema(rows.schema).parquet(folder.path), folder
