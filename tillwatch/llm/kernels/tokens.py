"""Batch tokenisation that caches the token ids of each distinct word."""

import json
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from tillwatch.llm.kernels.words import span_hashes

_PUNCTUATION = ".,;:!?)#$%&*"
_WORDS_PER_CALL = 256
# Number of words a worker caches across blocks; the cache is reset once it exceeds this size.
_WORD_CACHE_SIZE = 1_500_000


class Encoder:
    """Produces the same token ids as a ``tokenizers`` definition with ``add_special_tokens=False``.

    With byte-level pre-tokenisation, no token extends from a visible character into the following whitespace,
    from a letter into punctuation, or past a single line feed. Texts are split into words at these boundaries
    and their ids are looked up in a cache. Other tokenizer types fall back to encoding whole texts.
    """

    def __init__(self, definition: str):
        self._definition = definition
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._by_word = _preserves_word_boundaries(json.loads(definition))
        self._forget()

    def __reduce__(self):
        return Encoder, (self._definition,)

    def encode(self, texts: list[bytes]) -> list[np.ndarray]:
        """Return the token ids of each text."""
        if not self._by_word:
            decoded = [text.decode(errors="replace") for text in texts]
            encodings = self._tokenizer.encode_batch_fast(
                decoded, add_special_tokens=False
            )
            return [np.array(encoding.ids, np.uint32) for encoding in encodings]

        data = b"".join(texts)
        text_starts = np.cumsum([0, *map(len, texts)])
        boundaries = _find_word_boundaries(np.frombuffer(data, np.uint8), text_starts)
        buffers = [None, pa.py_buffer(boundaries), pa.py_buffer(data)]
        words = pa.Array.from_buffers(
            pa.large_binary(), len(boundaries) - 1, buffers
        ).dictionary_encode()
        ids = self._ids_of(words.dictionary).take(words.indices)
        pa.default_memory_pool().release_unused()
        text_ends = ids.offsets.to_numpy()[
            np.searchsorted(boundaries, text_starts[1:-1])
        ]
        return np.split(ids.values.to_numpy(), text_ends)

    def _forget(self) -> None:
        """Reset the cache to just the empty word. ``_rows`` maps the sorted ``_hashes`` to ``_words`` and ``_ids``."""
        self._words, self._ids = pa.array([b""], pa.large_binary()), pa.array(
            [[]], pa.large_list(pa.uint32())
        )
        self._hashes, self._rows = np.zeros(1, np.uint64), np.zeros(1, np.int32)

    def _ids_of(self, words: pa.LargeBinaryArray) -> pa.LargeListArray:
        if len(self._words) > _WORD_CACHE_SIZE:
            self._forget()
        lengths = pc.binary_length(words).to_numpy()
        data = np.frombuffer(words.buffers()[2], np.uint8)
        hashes = span_hashes(data, np.cumsum(lengths) - lengths, np.cumsum(lengths))
        positions = np.searchsorted(self._hashes, hashes)
        rows = self._rows.take(positions, mode="clip")

        misses = np.flatnonzero(pc.not_equal(self._words.take(rows), words))
        misses = misses[np.argsort(hashes[misses])]
        rows[misses] = len(self._words) + np.arange(len(misses))
        ids = (
            self._tokenise(words.take(misses[i:][:_WORDS_PER_CALL]))
            for i in range(0, len(misses), _WORDS_PER_CALL)
        )
        self._ids = pa.concat_arrays([self._ids, *ids])
        self._words = pa.concat_arrays([self._words, words.take(misses)])
        self._hashes = np.insert(self._hashes, positions[misses], hashes[misses])
        self._rows = np.insert(self._rows, positions[misses], rows[misses])
        return self._ids.take(rows)

    def _tokenise(self, words: pa.LargeBinaryArray) -> pa.LargeListArray:
        decoded = [
            word.decode(errors="replace")
            for word in words.to_numpy(zero_copy_only=False)
        ]
        encoding = self._tokenizer.encode(
            decoded, is_pretokenized=True, add_special_tokens=False
        )
        offsets = np.searchsorted(encoding.word_ids, np.arange(len(words) + 1))
        return pa.LargeListArray.from_arrays(offsets, np.array(encoding.ids, np.uint32))


def _preserves_word_boundaries(definition: dict) -> bool:
    pre_tokenizer = definition.get("pre_tokenizer") or {}
    return (
        definition.get("normalizer") is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and all(
            set(token["content"]).isdisjoint(f" \n{_PUNCTUATION}")
            and not (token["lstrip"] or token["rstrip"] or token["single_word"])
            for token in definition.get("added_tokens", ())
        )
    )


def _find_word_boundaries(data: np.ndarray, text_starts: np.ndarray) -> np.ndarray:
    """Return the byte offsets of all text boundaries and of split points that no token spans."""
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = ((data[1:] == 0x20) | (data[1:] == 0x0A)) & (data[:-1] > 0x20)
    # In UTF-8, non-ASCII whitespace is two bytes starting with 0xC2, or three starting with 0xE1, 0xE2 or 0xE3.
    is_boundary[2:] &= data[:-1] != 0xC2
    is_boundary[3:] &= (data[:-2] < 0xE1) | (data[:-2] > 0xE3)
    is_letter = (data | 0x20) - np.uint8(ord("a")) < 26
    is_boundary[1:-1] |= is_boundary[:-2] & (data[:-1] == 0x0A) & is_letter[1:]
    is_boundary[1:-1] |= is_letter[:-1] & reduce(
        np.logical_or, (data[1:] == mark for mark in _PUNCTUATION.encode())
    )
    is_boundary[text_starts] = True
    return np.flatnonzero(is_boundary)
