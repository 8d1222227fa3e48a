"""Remove boilerplate lines shared by many documents, using a compact index of line hashes.

Text is split on line feeds; null or empty text counts as one empty line. A line's *key* is the line
with ASCII whitespace trimmed and A-Z lowercased. Keys are compared by their 128-bit hashes.

The distinct hashes are partitioned into shards. Each shard uses a minimal perfect hash to look up a
key's fingerprint, document count and keeper (the document that retains the line). Documents probe
these arrays, so line text is never shuffled or joined.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count,
    explode,
    floor,
    isnull,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from tillwatch.llm.columns import (
    attach,
    document_key,
    hint_shuffle_hash,
    get_shuffle_partitions,
    unique_column_name,
    with_struct_fields,
)
from tillwatch.llm.kernels.perfect_hash import PerfectHash
from tillwatch.llm.tasks import (
    clustered,
    iter_texts,
    iter_key_slices,
    map_batches,
    map_columns,
    map_groups,
)
from tillwatch.sources.scratch import materialize

_ARRAYS = ("level_widths", "bits", "fingerprints", "counts", "keepers")
_BYTES_PER_KEY = 21
_CLEANED_SCHEMA = "text string, n_lines long, n_dropped long"


@dataclass(frozen=True)
class LineSettings:
    """A key of at least ``min_chars`` code points in at least ``min_documents`` documents is boilerplate.

    The other settings only affect performance. A shard holds about ``shard_keys`` keys. An index of up
    to ``broadcast_bytes`` is broadcast. For a larger index, probes are shuffled to the shards, which are
    replicated to use all tasks, with an extra replica for every ``task_probes`` probes to handle hot keys.
    """

    min_chars: int = 20
    min_documents: int = 3
    shard_keys: int = 100_000
    broadcast_bytes: int = 64 << 20
    task_probes: int = 5_000_000

    def __post_init__(self):
        if self.min_documents < 2:
            raise ValueError("min_documents must be at least 2")


class LineIndex(NamedTuple):
    """A materialized index of ``n_keys`` keys in ``n_shards`` shards, with one row of arrays per non-empty shard."""

    shards: DataFrame
    n_shards: int
    n_keys: int


class _Shard(NamedTuple):
    hash: PerfectHash
    fingerprints: np.ndarray
    counts: np.ndarray
    keepers: np.ndarray

    @classmethod
    def of(cls, row: dict) -> "_Shard":
        widths, bits, *arrays = map(
            np.frombuffer, map(row.get, _ARRAYS), ("<i8", "<u8", "<i8", "<u4", "<i8")
        )
        return cls(PerfectHash(widths, bits), *arrays)

    def drops(
        self, high: np.ndarray, low: np.ndarray, doc_ids: pa.Array, min_documents: int
    ) -> np.ndarray:
        """Return a mask of the lines to drop: boilerplate that is retained in a different document."""
        slots = self.hash.slots(high, low)
        is_frequent = (
            (slots >= 0)
            & (self.fingerprints[slots] == low)
            & (self.counts[slots] >= min_documents)
        )
        is_keeper = np.asarray(doc_ids.is_valid()) & (
            self.keepers[slots] == doc_ids.fill_null(0).to_numpy()
        )
        return is_frequent & ~is_keeper


def drop_frequent_lines(
    docs: DataFrame, settings: LineSettings = LineSettings()
) -> DataFrame:
    """Remove boilerplate lines from ``text`` and add ``n_lines`` and ``n_dropped``, preserving all rows.

    For each key, the document with the largest ``doc_id`` retains all its matching lines. Remaining
    lines are joined with line feeds, and null text stays null. Rows with the same id count as one
    document; rows with a null id are not counted and never retain boilerplate. Other columns pass
    through unless they share a name with an output column. Empty input gives an empty result.
    """
    temp_col = unique_column_name(docs, "cleaned")
    return with_struct_fields(
        _with_cleaned_text(docs, settings, temp_col), col(temp_col)
    ).drop(temp_col)


def without_frequent_lines(
    docs: DataFrame, settings: LineSettings = LineSettings()
) -> DataFrame:
    """Clean ``text`` as ``drop_frequent_lines`` does, without adding the count columns."""
    temp_col = unique_column_name(docs, "cleaned")
    return (
        _with_cleaned_text(docs, settings, temp_col)
        .withColumn("text", col(temp_col)["text"])
        .drop(temp_col)
    )


def build_line_index(
    docs: DataFrame, settings: LineSettings = LineSettings()
) -> LineIndex:
    """Count the documents per key, and index the keys that appear in more than one document.

    Most keys appear in a single document. They need no slot, since the fingerprint check rejects unindexed keys.
    """
    key_doc_pairs = (
        _line_hashes(docs, settings).select("high", "low", "doc_id").distinct()
    )
    keys = key_doc_pairs.groupBy("high", "low").agg(
        count("doc_id").alias("count"), F.max("doc_id").alias("keeper")
    )
    keys = materialize(keys.filter(col("count") > 1))
    n_keys = keys.count()
    n_shards = max(1, math.ceil(n_keys / settings.shard_keys))
    schema = "shard long, probes long, " + ", ".join(
        f"{name} binary" for name in _ARRAYS
    )
    shards = map_groups(
        keys.withColumn("shard", pmod("high", n_shards)),
        ["shard"],
        _build_shard,
        schema,
    )
    return LineIndex(materialize(shards), n_shards, n_keys)


def _with_cleaned_text(
    docs: DataFrame, settings: LineSettings, output_col: str
) -> DataFrame:
    index = build_line_index(docs, settings)
    if index.n_keys * _BYTES_PER_KEY <= settings.broadcast_bytes:
        return docs.withColumn(output_col, _probe_broadcast_index(index, settings))
    lines_to_drop = materialize(_probe_sharded_index(docs, index, settings))
    joined = attach(docs, document_key(), hint_shuffle_hash(lines_to_drop), output_col)
    cleaned = map_columns(
        ["text", output_col],
        lambda texts, lines: _remove_lines(texts, lines.to_pylist()),
        _CLEANED_SCHEMA,
    )
    return joined.withColumn(output_col, cleaned)


def _build_shard(keys: pa.RecordBatch) -> Iterator[tuple]:
    high, low, counts, keepers = (
        keys[name].to_numpy() for name in ("high", "low", "count", "keeper")
    )
    perfect_hash = PerfectHash.build(high, low)
    order = np.argsort(perfect_hash.slots(high, low))
    capped_counts = np.minimum(counts, np.iinfo(np.uint32).max).astype("<u4")
    arrays = (
        perfect_hash.level_widths,
        perfect_hash.bits,
        low[order],
        capped_counts[order],
        keepers[order],
    )
    yield keys["shard"][0].as_py(), int(counts.sum()), *(
        array.tobytes() for array in arrays
    )


def _hash_keys(texts: pa.Array, min_chars: int) -> tuple[np.ndarray, ...]:
    """Return the row index, line number and both hash halves for each line whose key meets ``min_chars``."""
    positions, digests = [], []
    for row, text in enumerate(iter_texts(texts)):
        for line_number, line in enumerate(text.lower().split(b"\n")):
            key = line.strip()
            if (
                len(key) >= 4 * min_chars
                or len(key.decode(errors="replace")) >= min_chars
            ):
                positions += row, line_number
                digests.append(xxhash.xxh3_128_digest(key))
    hash_halves = np.frombuffer(b"".join(digests), "<i8").reshape(-1, 2)
    return *np.array(positions, np.int64).reshape(-1, 2).T.copy(), *hash_halves.T.copy()


def _line_hashes(docs: DataFrame, settings: LineSettings) -> DataFrame:
    def hash_lines(batches):
        for batch in batches:
            rows, *line_arrays = _hash_keys(batch["text"], settings.min_chars)
            yield batch["doc_id"].take(rows), batch["doc_key"].take(rows), *line_arrays

    texts = docs.select(
        col("doc_id").cast("long").alias("doc_id"), document_key(), "text"
    )
    return map_batches(
        texts, hash_lines, "doc_id long, doc_key string, line long, high long, low long"
    )


def _remove_lines(
    texts: pa.Array, lines_to_drop: list[list[int] | None]
) -> list[tuple]:
    results = []
    for text, is_null, line_numbers in zip(
        iter_texts(texts), texts.is_null().to_pylist(), lines_to_drop
    ):
        n_lines, dropped = text.count(b"\n") + 1, set(line_numbers or ())
        if dropped:
            text = b"\n".join(
                line
                for line_number, line in enumerate(text.split(b"\n"))
                if line_number not in dropped
            )
        results.append(
            (None if is_null else text.decode(errors="replace"), n_lines, len(dropped))
        )
    return results


def _probe_broadcast_index(index: LineIndex, settings: LineSettings) -> Column:
    """Broadcast the whole index and return a struct column of the cleaned text and its line counts."""
    shards_by_id = {
        row["shard"]: _Shard.of(row) for row in index.shards.toArrow().to_pylist()
    }
    broadcast_shards = index.shards.sparkSession.sparkContext.broadcast(shards_by_id)
    n_shards = index.n_shards

    def clean_texts(doc_ids: pa.Array, texts: pa.Array) -> list[tuple]:
        rows, line_numbers, high, low = _hash_keys(texts, settings.min_chars)
        lines_to_drop = [[] for _ in range(len(texts))]
        shard_ids = high % n_shards
        for shard_id, shard in broadcast_shards.value.items():
            indices = np.flatnonzero(shard_ids == shard_id)
            for i in indices[
                shard.drops(
                    high[indices],
                    low[indices],
                    doc_ids.take(rows[indices]),
                    settings.min_documents,
                )
            ]:
                lines_to_drop[rows[i]].append(line_numbers[i])
        return _remove_lines(texts, lines_to_drop)

    return map_columns(
        [col("doc_id").cast("long"), "text"], clean_texts, _CLEANED_SCHEMA
    )


def _probe_sharded_index(
    docs: DataFrame, index: LineIndex, settings: LineSettings
) -> DataFrame:
    """Return the line numbers to drop per ``doc_key``, streaming probes against one shard at a time."""
    min_replicas = math.ceil(get_shuffle_partitions(docs) / index.n_shards)
    shards = index.shards.withColumn(
        "copies", min_replicas + floor(col("probes") / settings.task_probes)
    )
    hot_shards = materialize(
        shards.filter(col("copies") > min_replicas).select("shard", "copies")
    )
    probes = _line_hashes(docs, settings).withColumn(
        "shard", pmod("high", index.n_shards)
    )
    salt = pmod(xxhash64("doc_key", "line"), coalesce("copies", lit(min_replicas)))
    probes = (
        probes.join(hot_shards, "shard", "left").withColumn("copy", salt).drop("copies")
    )
    replica_id = explode(sequence(lit(0).cast("long"), col("copies") - 1)).alias("copy")
    probes_and_shards = probes.unionByName(
        shards.select("shard", replica_id, *_ARRAYS), allowMissingColumns=True
    )

    def probe_shards(batches):
        shard = None
        for is_new_key, key_slice in iter_key_slices(batches, ["shard", "copy"]):
            if is_new_key:
                (first_row,) = key_slice[:1].to_pylist()
                shard, key_slice = (
                    (_Shard.of(first_row), key_slice[1:])
                    if first_row["bits"]
                    else (None, key_slice)
                )
            if shard and len(key_slice):
                high = key_slice["high"].to_numpy()
                low = key_slice["low"].to_numpy()
                dropped = key_slice.filter(
                    shard.drops(high, low, key_slice["doc_id"], settings.min_documents)
                )
                yield dropped["doc_key"], dropped["line"]

    shard_rows_first = clustered(probes_and_shards, ["shard", "copy"], isnull("bits"))
    lines_to_drop = map_batches(
        shard_rows_first, probe_shards, "doc_key string, line long"
    )
    return lines_to_drop.groupBy("doc_key").agg(collect_set("line").alias("lines"))
