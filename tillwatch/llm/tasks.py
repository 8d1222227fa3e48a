"""Arrow helpers for running NumPy code on blocks of texts and on bounded groups of rows."""

import os
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import chain, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType

from tillwatch.llm.columns import get_shuffle_partitions

BLOCK_BYTES = 1 << 20

_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"

Columns = Sequence[Sequence]


def iter_text_blocks(
    texts: pa.Array, block_bytes: int = BLOCK_BYTES
) -> Iterator[list[bytes]]:
    """Yield consecutive, unsplit UTF-8 texts in blocks of about ``block_bytes``. Nulls are treated as empty."""
    texts = texts.cast(pa.large_binary())
    sizes = pc.binary_length(texts).fill_null(0).to_numpy() + 1
    block_ids = (np.cumsum(sizes) - sizes) // block_bytes
    for start, end in pairwise(
        [*np.flatnonzero(np.diff(block_ids, prepend=-1)), len(texts)]
    ):
        yield [text or b"" for text in texts[start:end].to_pylist()]


def iter_texts(texts: pa.Array) -> Iterator[bytes]:
    """Iterate over the texts as UTF-8 bytes. Nulls are treated as empty."""
    return chain.from_iterable(iter_text_blocks(texts))


def map_texts(
    text: Column | str,
    function: Callable[[list[bytes]], Iterable],
    return_type: str,
    block_bytes: int = BLOCK_BYTES,
) -> Column:
    """Apply ``function`` to blocks of texts. It must return one ``return_type`` value per text."""

    def apply_to_blocks(texts: pa.Array) -> list:
        return [
            value
            for block in iter_text_blocks(texts, block_bytes)
            for value in function(block)
        ]

    return map_columns([text], apply_to_blocks, return_type)


def map_columns(
    columns: Sequence[Column | str], function: Callable[..., Sequence], return_type: str
) -> Column:
    """Apply ``function`` to ``columns`` as an Arrow UDF. It must return one ``return_type`` value per row."""
    _prepare_workers(SparkSession.active())
    arrow_type = to_arrow_type(DataType.fromDDL(return_type))
    udf = arrow_udf(
        lambda *arrays: pa.array(function(*arrays), arrow_type), return_type
    )
    # The UDF is deterministic; marking it otherwise only stops Spark from re-evaluating it for a filter.
    return udf.asNondeterministic()(*columns)


def map_batches(
    rows: DataFrame,
    function: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Run ``mapInArrow`` with a function that yields plain column sequences in schema order."""
    _prepare_workers(rows.sparkSession)
    spark_schema = DataType.fromDDL(schema).toNullable()
    arrow_schema = to_arrow_schema(spark_schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for columns in function(batches):
            yield pa.record_batch(
                [pa.array(*pair) for pair in zip(columns, arrow_schema.types)],
                schema=arrow_schema,
            )

    return rows.mapInArrow(run, spark_schema)


def map_groups(
    rows: DataFrame,
    keys: Sequence[str],
    function: Callable[[pa.RecordBatch], Iterable[tuple]],
    schema: str,
) -> DataFrame:
    """Flat-map ``function`` over each group. Keys must be integers, and groups must be bounded in size.

    Unlike ``applyInArrow``, this sends many groups to Python per batch, which suits millions of small groups.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        row_buffer = []
        for group in _iter_complete_groups(batches, keys):
            row_buffer.extend(function(group))
            if len(row_buffer) >= 10_000:
                yield list(zip(*row_buffer))
                row_buffer = []
        if row_buffer:
            yield list(zip(*row_buffer))

    return map_batches(clustered(rows, keys), run, schema)


def clustered(rows: DataFrame, keys: Sequence[str], *order: Column | str) -> DataFrame:
    """Repartition by ``keys``, then sort within partitions by ``keys`` and ``order``.

    The partition count is explicit because AQE would otherwise coalesce partitions by byte size, and
    even small partitions can be expensive to process here.
    """
    return rows.repartition(get_shuffle_partitions(rows), *keys).sortWithinPartitions(
        *keys, *order
    )


def iter_key_slices(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[tuple[bool, pa.RecordBatch]]:
    """Split clustered batches into single-key slices, yielding ``(is_new_key, slice)`` for each."""
    previous_key = None
    for batch in filter(len, batches):
        key_values = np.column_stack([batch[name].to_numpy() for name in keys])
        boundaries = np.flatnonzero((key_values[1:] != key_values[:-1]).any(axis=1)) + 1
        for start, end in pairwise([0, *boundaries.tolist(), len(batch)]):
            yield start > 0 or key_values[0].tolist() != previous_key, batch[start:end]
        previous_key = key_values[-1].tolist()


def _iter_complete_groups(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    slices = []
    for is_new_key, key_slice in iter_key_slices(batches, keys):
        if is_new_key and slices:
            yield slices[0] if len(slices) == 1 else pa.concat_batches(slices)
            slices = []
        slices.append(key_slice)
    if slices:
        yield pa.concat_batches(slices)


def _prepare_workers(spark: SparkSession) -> None:
    """Cap the Arrow batch size unless already configured, and add the package to the workers' ``PYTHONPATH``.

    This keeps batches of long texts small and lets local workers import the package without installing it.
    """
    if spark.conf.get(_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_BATCH_BYTES_CONF, "8m")
    environment = spark.sparkContext.environment
    project_root = str(Path(__file__).resolve().parents[2])
    paths = [
        path for path in environment.get("PYTHONPATH", "").split(os.pathsep) if path
    ]
    if project_root not in paths:
        environment["PYTHONPATH"] = os.pathsep.join([*paths, project_root])
