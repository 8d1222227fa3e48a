"""Pack tokenized documents into fixed-length training sequences with little padding.

``tokenize_into_pieces`` splits only documents longer than a sequence, ``pack_pieces`` assigns each piece
a sequence and offset, and ``assemble_sequences`` concatenates the token ids. Token ids are stored as
little-endian unsigned 32-bit integers in a single binary value.
"""

import math
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    count,
    isnull,
    lit,
    monotonically_increasing_id,
    pmod,
    sort_array,
    struct,
    when,
    xxhash64,
)

from tillwatch.llm.columns import attach, pack_other_columns
from tillwatch.llm.kernels.tokens import Encoder
from tillwatch.llm.tasks import (
    clustered,
    iter_key_slices,
    map_batches,
    iter_text_blocks,
)
from tillwatch.sources.filesystem import read_text
from tillwatch.sources.scratch import materialize

_TOKENIZE_BLOCK_BYTES = 4 << 20


@dataclass(frozen=True)
class PackingSettings:
    """Sequences hold up to ``capacity`` tokens, and ``end_id`` is appended to every document.

    Pieces are partitioned into streams of about ``stream_pieces`` pieces. Streams are packed in
    parallel, each with at most ``open_bins`` partially filled sequences open at a time.
    """

    capacity: int = 2048
    end_id: int = 0
    open_bins: int = 4096
    stream_pieces: int = 16_384


class BestFitPacker:
    """Online best-fit bin packing with a bounded number of open bins.

    Bit f of a bitset is set when an open bin has room for exactly f tokens, so the best fit is the lowest
    set bit at or above the piece's length. If nothing fits and all bins are in use, the fullest is closed.
    """

    def __init__(self, capacity: int, open_bins: int):
        self._capacity, self._unused = capacity, open_bins
        self._bins_by_free: defaultdict[int, list[int]] = defaultdict(list)
        self._free_bits = self._opened = 0

    def place(self, length: int) -> tuple[int, int]:
        """Assign a piece to a bin, and return the bin id and the piece's offset within it."""
        if not 0 < length <= self._capacity:
            raise ValueError(f"a piece has {length} tokens, not 1 to {self._capacity}")
        if self._free_bits >> length:
            bin_id, free = self._take_fullest(at_least=length)
        else:
            if not self._unused:
                self._take_fullest(at_least=1)
            bin_id, free = self._opened, self._capacity
            self._opened += 1
        if remaining := free - length:
            self._bins_by_free[remaining].append(bin_id)
            self._free_bits |= 1 << remaining
            self._unused -= 1
        return bin_id, self._capacity - free

    def _take_fullest(self, at_least: int) -> tuple[int, int]:
        candidate_bits = self._free_bits >> at_least
        free = at_least + (candidate_bits & -candidate_bits).bit_length() - 1
        bin_id = self._bins_by_free[free].pop()
        if not self._bins_by_free[free]:
            self._free_bits ^= 1 << free
        self._unused += 1
        return bin_id, free


def tokenize_into_pieces(
    docs: DataFrame, tokenizer_path: str, settings: PackingSettings = PackingSettings()
) -> DataFrame:
    """Tokenize documents into one row per piece: ``doc_id``, ``piece``, ``start``, ``length`` and ``ids``.

    ``end_id`` is appended to each document's token ids; null or empty text yields only that id. A document
    that exceeds the capacity is split into full-length pieces, with any remainder in the first piece. Every
    row is treated as a document, even if its id is null or duplicated. Other columns are ignored.
    """
    spark = docs.sparkSession
    encoder = spark.sparkContext.broadcast(Encoder(read_text(spark, tokenizer_path)))
    end_token_bytes = np.array([settings.end_id], "<u4").tobytes()

    def split_document(doc_id: int | None, ids: np.ndarray) -> Iterator[tuple]:
        token_bytes = ids.astype("<u4", copy=False).tobytes() + end_token_bytes
        start = 0
        first_stop = len(ids) % settings.capacity + 1
        for piece, stop in enumerate(
            range(first_stop, len(ids) + 2, settings.capacity)
        ):
            yield doc_id, piece, start, stop - start, token_bytes[4 * start : 4 * stop]
            start = stop

    def tokenize_batches(batches):
        for batch in batches:
            doc_ids = iter(batch["doc_id"].to_pylist())
            for block in iter_text_blocks(batch["text"], _TOKENIZE_BLOCK_BYTES):
                encoded = zip(encoder.value.encode(block), doc_ids)
                yield list(
                    zip(
                        *(
                            piece
                            for ids, doc_id in encoded
                            for piece in split_document(doc_id, ids)
                        )
                    )
                )

    schema = "doc_id long, piece int, start long, length long, ids binary"
    return map_batches(docs.select("doc_id", "text"), tokenize_batches, schema)


def pack_pieces(
    pieces: DataFrame, settings: PackingSettings = PackingSettings()
) -> DataFrame:
    """Add each piece's ``sequence_id`` and ``offset``, leaving no gaps between pieces.

    Requires ``doc_id``, ``piece`` and ``length``; other columns pass through unless they share a name
    with an output column. Each stream is packed longest piece first, with ties broken by id, so the
    result is independent of partitioning. The exception is when more than ``stream_pieces`` pieces tie on
    all three columns: these are distributed across streams by row position. Empty input gives no rows.
    """
    position = monotonically_increasing_id().alias("position")
    pieces = materialize(
        pieces.select(pack_other_columns(pieces, "sequence_id", "offset"), position)
    )
    n_streams = max(1, math.ceil(pieces.count() / settings.stream_pieces))
    doc_id, piece, length = (
        col("others")[name] for name in ("doc_id", "piece", "length")
    )
    assigned = _assign_streams(
        pieces, xxhash64(doc_id, piece, length), n_streams, settings
    )

    def pack_streams(batches):
        for is_new_key, key_slice in iter_key_slices(batches, ["stream"]):
            if is_new_key:
                packer = BestFitPacker(settings.capacity, settings.open_bins)
            bin_ids, offsets = np.array(
                list(map(packer.place, key_slice["others"].field("length").to_pylist()))
            ).T
            yield key_slice["others"], bin_ids * n_streams + key_slice["stream"][
                0
            ].as_py(), offsets

    ordered = clustered(assigned, ["stream"], length.desc(), doc_id, piece)
    packed_pieces = map_batches(
        ordered,
        pack_streams,
        f"{pieces.select('others').schema.toDDL()}, sequence_id long, offset long",
    )
    return packed_pieces.select("others.*", "sequence_id", "offset")


def assemble_sequences(packed_pieces: DataFrame) -> DataFrame:
    """Return one row per sequence with its ``ids``, ``n_tokens``, and its pieces' ``doc_ids`` and ``offsets``."""
    sorted_pieces = sort_array(collect_list(struct("offset", "doc_id", "ids"))).alias(
        "parts"
    )
    return (
        packed_pieces.groupBy("sequence_id")
        .agg(F.sum("length").alias("n_tokens"), sorted_pieces)
        .select(
            "sequence_id",
            "n_tokens",
            aggregate("parts.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
                "ids"
            ),
            col("parts.doc_id").alias("doc_ids"),
            col("parts.offset").alias("offsets"),
        )
    )


def _assign_streams(
    pieces: DataFrame, key: Column, n_streams: int, settings: PackingSettings
) -> DataFrame:
    """Assign each piece a ``stream`` by key, or by ``position`` for hot keys that would overload one stream."""
    key_counts = pieces.groupBy(key.alias("key")).agg(count("*").alias("repeats"))
    hot_keys = materialize(key_counts.filter(col("repeats") > settings.stream_pieces))
    partition_key = when(isnull("repeats"), key).otherwise(xxhash64("position"))
    return attach(pieces, key, hot_keys, "repeats").select(
        "others", pmod(partition_key, n_streams).alias("stream")
    )
