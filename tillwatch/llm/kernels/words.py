"""Vectorised word tokenisation and hashing for a batch of texts, without a Python loop over words."""

import sys
import unicodedata
from functools import cache
from typing import NamedTuple

import numpy as np

# The golden-ratio increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


class Words(NamedTuple):
    """Word spans over a batch of concatenated texts.

    Word ``i`` is ``units[starts[i]:ends[i]]``. Text ``t`` begins at ``units[offsets[t]]`` and contains
    the words from ``bounds[t]`` to ``bounds[t + 1]`` (exclusive).
    """

    units: np.ndarray
    offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        return span_hashes(self.units, self.starts, self.ends)


def split_on_whitespace(texts: list[bytes]) -> Words:
    """Split texts on ASCII whitespace, lowercasing A-Z."""
    data = np.frombuffer(b"\n".join(texts).lower(), np.uint8)
    return _words(
        data, _offsets(texts), (data != 0x20) & ((data < 0x09) | (data > 0x0D))
    )


def split_letter_runs(
    codepoints: np.ndarray, offsets: np.ndarray, digits: bool
) -> Words:
    """Split the output of ``code_points`` into lowercased runs of letters in any script, optionally with digits."""
    folded = fold_case(codepoints, digits)
    return _words(folded, offsets, folded != 0)


def code_points(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Return the texts' code points, with a line feed after each text, and each text's start offset."""
    decoded = [text.decode(errors="replace") for text in texts]
    return np.frombuffer(
        "\n".join([*decoded, ""]).encode("utf-32-le"), np.uint32
    ), _offsets(decoded)


def fold_case(codepoints: np.ndarray, digits: bool) -> np.ndarray:
    """Lowercase letters, keep combining marks and optionally digits, and map all other code points to 0."""
    return _case_fold_table(digits).take(codepoints)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finaliser to 64-bit values."""
    values = (values ^ (values >> np.uint64(30))) * _MULTIPLIERS[0]
    values ^= values >> np.uint64(27)
    values *= _MULTIPLIERS[1]
    return values ^ (values >> np.uint64(31))


def concat_ranges(starts: np.ndarray, counts: np.ndarray, step: int = 1) -> np.ndarray:
    """Concatenate the ranges of ``counts[i]`` values that begin at ``starts[i]`` and increase by ``step``."""
    offsets = np.cumsum(counts) - counts
    return np.repeat(starts - step * offsets, counts) + np.arange(
        0, step * counts.sum(), step
    )


def span_hashes(units: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return a 64-bit hash of each ``units[start:end]``, read in eight-byte chunks."""
    data = np.concatenate([units.view(np.uint8), np.zeros(8, np.uint8)])
    chunks = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))
    starts = starts * units.itemsize
    ends = ends * units.itemsize
    counts = (ends - starts + 7) >> 3
    pos = concat_ranges(starts, counts, 8)
    n_left = np.repeat(ends, counts) - pos
    terms = mix64(
        (chunks[pos] & _LOW_BYTE_MASKS.take(n_left, mode="clip"))
        + n_left.view(np.uint64) * GOLDEN_GAMMA
    )
    prefix_sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(terms)])
    return np.diff(prefix_sums[np.cumsum(counts)], prepend=np.uint64(0))


def ngram_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """Hash the n-gram of ``length`` hashes starting at each position, zero-padding past the end."""
    hashes = np.concatenate([hashes, np.zeros(length - 1, np.uint64)])
    width = 1
    while width < length:
        step = min(width, length - width)
        hashes = mix64(hashes[:-step] * GOLDEN_GAMMA + hashes[step:])
        width = width + step
    return hashes


def run_starts(values: np.ndarray) -> np.ndarray:
    """True where a value differs from the one before it."""
    is_start = np.ones(len(values), bool)
    is_start[1:] = values[1:] != values[:-1]
    return is_start


def _offsets(texts: list) -> np.ndarray:
    return np.cumsum([0, *(len(text) + 1 for text in texts)])


def _words(units: np.ndarray, offsets: np.ndarray, word_mask: np.ndarray) -> Words:
    edges = np.flatnonzero(np.diff(word_mask, prepend=False, append=False))
    starts = edges[::2].copy()
    ends = edges[1::2].copy()
    return Words(units, offsets, starts, ends, np.searchsorted(starts, offsets))


@cache
def _case_fold_table(digits: bool) -> np.ndarray:
    table = np.zeros(sys.maxunicode + 1, np.uint32)
    categories = "LMN" if digits else "LM"
    # Unicode has letters only in its first four planes.
    word_codepoints = [
        cp for cp in range(0x40000) if unicodedata.category(chr(cp))[0] in categories
    ]
    table[word_codepoints] = [ord(chr(cp).lower()[0]) for cp in word_codepoints]
    return table
