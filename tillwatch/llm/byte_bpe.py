"""Byte-level BPE: encode text to token ids with a lazily built transducer, and decode ids to text.

Both operations map rows one to one, with no shuffle. Ids are stored as binary columns of
little-endian unsigned 32-bit integers, the format that training jobs consume.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import islice

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import octet_length

from tillwatch.llm.columns import with_struct_fields
from tillwatch.llm.kernels.pieces import RegexSplitter
from tillwatch.llm.kernels.transducer import Decoder, Encoder, Merges, parse_ranks
from tillwatch.llm.tasks import map_texts
from tillwatch.sources.filesystem import read_text

# Pre-tokenization pattern of the public 50k vocabularies: contractions, letters, numbers, symbols and whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_ID_BYTES = 4
_IDS_PER_READ = 1 << 16
_PIECES_PER_BATCH = 1 << 14


@dataclass(frozen=True)
class BpeSettings:
    """The pre-tokenization pattern and two worker memory limits. The limits do not affect the output.

    Each worker caches about ``max_moves`` transducer transitions, at roughly 250 bytes each. The
    vocabulary is broadcast, so it is rejected if it has more than ``max_tokens`` tokens.
    """

    pattern: str = SPLIT_PATTERN
    max_moves: int = 800_000
    max_tokens: int = 1_000_000


class ByteBpe:
    """A tokenizer that encodes and decodes columns using a compiled BPE vocabulary."""

    def __init__(
        self,
        spark: SparkSession,
        ranks: dict[bytes, int],
        settings: BpeSettings = BpeSettings(),
    ):
        if len(ranks) > settings.max_tokens:
            raise ValueError(
                f"{len(ranks)} tokens are more than max_tokens = {settings.max_tokens}"
            )
        self._settings = settings
        self._merges = spark.sparkContext.broadcast(Merges(ranks))
        # The splitter stores one byte per code point, so this broadcast is about 1 MB.
        self._splitter = spark.sparkContext.broadcast(RegexSplitter(settings.pattern))

    @classmethod
    def from_rank_file(
        cls, spark: SparkSession, path: str, settings: BpeSettings = BpeSettings()
    ) -> "ByteBpe":
        """Load a tokenizer from a file with one base64 token and rank per line, read only on the driver."""
        return cls(spark, parse_ranks(read_text(spark, path)), settings)

    def encode(self, docs: DataFrame) -> DataFrame:
        """Tokenize ``text`` without truncation, adding or replacing the ``ids`` and ``n_tokens`` columns.

        Each pattern match is encoded independently, with no special-token handling. Null or empty text
        produces no ids, and invalid UTF-8 is replaced with U+FFFD. Time and memory are linear in text
        length, even for a single piece. Equal-rank merges are applied leftmost first.
        All rows and other columns are preserved, including duplicate rows; empty input gives empty output.
        """
        merges = self._merges
        splitter = self._splitter
        settings = self._settings

        def encode_batch(texts: list[bytes]) -> list[bytearray]:
            return _encode_texts(
                texts, _get_encoder(merges.value, settings.max_moves), splitter.value
            )

        encoded_df = docs.withColumn("ids", map_texts("text", encode_batch, "binary"))
        return encoded_df.withColumn(
            "n_tokens", (octet_length("ids") / _ID_BYTES).cast("long")
        )

    def decode(self, df: DataFrame) -> DataFrame:
        """Decode ``ids`` to text, adding or replacing the ``decoded`` column.

        Null or empty ids decode to an empty string. Unknown ids and invalid UTF-8 become U+FFFD, and
        trailing bytes after the last complete id are ignored. Rows are preserved as in ``encode``.
        """
        merges = self._merges

        def decode_batch(batch: list[bytes]) -> list[str]:
            return [
                _decode_ids(packed_ids, _get_decoder(merges.value))
                for packed_ids in batch
            ]

        return df.withColumn("decoded", map_texts("ids", decode_batch, "string"))

    def round_trip(self, docs: DataFrame) -> DataFrame:
        """Run the equivalent of ``encode`` then ``decode``, using one Python worker per task instead of two."""
        merges = self._merges
        splitter = self._splitter
        settings = self._settings

        def round_trip_batch(texts: list[bytes]) -> list[tuple]:
            encoded = _encode_texts(
                texts, _get_encoder(merges.value, settings.max_moves), splitter.value
            )
            return [
                (
                    ids,
                    len(ids) // _ID_BYTES,
                    _decode_ids(ids, _get_decoder(merges.value)),
                )
                for ids in encoded
            ]

        return with_struct_fields(
            docs,
            map_texts(
                "text", round_trip_batch, "ids binary, n_tokens long, decoded string"
            ),
        )


@lru_cache(maxsize=1)
def _get_encoder(merges: Merges, max_moves: int) -> Encoder:
    """Return the worker's cached encoder, so its transducer is reused across tasks."""
    return Encoder(merges, max_moves)


@lru_cache(maxsize=1)
def _get_decoder(merges: Merges) -> Decoder:
    return Decoder(merges.tokens)


def _encode_texts(
    texts: list[bytes], encoder: Encoder, splitter: RegexSplitter
) -> list[bytearray]:
    buffers = [bytearray() for _ in texts]
    for pieces, spans in _iter_piece_batches(texts, splitter):
        token_ids, offsets = encoder.encode(pieces)
        for text_index, start, end in spans:
            buffers[text_index] += (
                token_ids[offsets[start] : offsets[end]].astype("<u4").tobytes()
            )
    return buffers


def _iter_piece_batches(
    texts: list[bytes], splitter: RegexSplitter
) -> Iterator[tuple[list[str], list[tuple]]]:
    """Yield bounded batches of pieces, with a (text index, start, end) span for each text in the batch."""
    pieces, spans = [], []
    for text_index, text in enumerate(texts):
        matches = splitter.pieces(text.decode(errors="replace"))
        while chunk := list(islice(matches, _PIECES_PER_BATCH - len(pieces))):
            spans.append((text_index, len(pieces), len(pieces) + len(chunk)))
            pieces += chunk
            if len(pieces) == _PIECES_PER_BATCH:
                yield pieces, spans
                pieces, spans = [], []
    yield pieces, spans


def _decode_ids(packed_ids: bytes, decoder: Decoder) -> str:
    ids = np.frombuffer(packed_ids, "<u4", len(packed_ids) // _ID_BYTES)
    state, parts = b"", []
    for start in range(0, len(ids), _IDS_PER_READ):
        state, text = decoder.read(state, ids[start : start + _IDS_PER_READ].tolist())
        parts.append(text)
    return "".join([*parts, decoder.finish(state)])
