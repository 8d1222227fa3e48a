"""Prefix filtering, bitmap signatures and exact overlaps for shingle sets stored as sorted 64-bit hashes."""

import math
from collections.abc import Iterator, Sequence
from itertools import pairwise

import numpy as np
import pandas as pd

from tillwatch.llm.kernels.words import (
    ngram_hashes,
    run_starts,
    split_on_whitespace,
    span_hashes,
)


def shingle_sets(texts: list[bytes], width: int) -> list[np.ndarray]:
    """Return each text's distinct ``width``-word shingle hashes. A shorter non-empty text forms one shingle."""
    words = split_on_whitespace(texts)
    hashes = words.hashes()
    ngrams = ngram_hashes(hashes, width)
    starts, ends = words.bounds[:-1], words.bounds[1:]
    is_short = (ends > starts) & (ends - starts < width)
    ngrams[starts[is_short]] = span_hashes(hashes, starts[is_short], ends[is_short])
    stops = np.minimum(ends, np.maximum(ends - width, starts) + 1)
    sorted_shingles = (
        np.sort(ngrams[start:stop].view(np.int64)) for start, stop in zip(starts, stops)
    )
    return [shingles[run_starts(shingles)] for shingles in sorted_shingles]


def find_frequent_shingles(
    sets: list[np.ndarray], min_count: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the shingles that occur in at least ``min_count`` sets, and their document frequencies."""
    shingles = np.concatenate(sets)
    shingles.sort()
    shifted = shingles[min_count - 1 :]
    frequent, counts = np.unique(
        shifted[shifted == shingles[: len(shifted)]], return_counts=True
    )
    return frequent, counts + min_count - 1


def prefix_filter_shingles(
    sets: list[np.ndarray], frequent: pd.Index, percent: int, miss_bits: int | None
) -> Iterator[np.ndarray]:
    """Yield each set's prefix under a global ordering, long enough for any two similar sets to share a shingle.

    Shingles are ordered by hash, except that ``frequent`` ones come last, in the order given. At most
    ``max_missing`` shingles of a set are absent from a similar set, so ``max_missing + 1`` always suffice.
    Hash order is random, so the probability that the first k of r rare shingles are all absent is below
    (max_missing / r) ** k. If ``miss_bits`` is set, the prefix is truncated once that is under 2 ** -miss_bits.
    """
    all_ranks = frequent.get_indexer(np.concatenate(sets))
    for shingles, (start, end) in zip(sets, pairwise(np.cumsum([0, *map(len, sets)]))):
        ranks = all_ranks[start:end]
        rare = shingles[ranks < 0]
        max_missing = len(shingles) * (100 - percent) // 100
        prefix_length = max_missing + 1
        if miss_bits and len(rare) > max_missing > 0:
            prefix_length = min(
                prefix_length, math.ceil(miss_bits / math.log2(len(rare) / max_missing))
            )
        ordered = (
            rare
            if prefix_length <= len(rare)
            else shingles[np.argsort(ranks, kind="stable")]
        )
        yield ordered[:prefix_length].copy()


def size_bands(percent: int) -> list[int]:
    """Return the lower bound of each size band. Similar sets fall in the same or adjacent bands."""
    edges = [1]
    while edges[-1] < 1 << 32:
        edges.append(edges[-1] * 100 // min(percent, 90) + 1)
    return edges


def bitmap_signature(shingles: np.ndarray, bits_per_shingle: int) -> bytes:
    """Build an XOR bitmap in which each shingle flips one bit. Its width is a power of two."""
    width = max(64, 1 << (len(shingles) * bits_per_shingle - 1).bit_length())
    flips = np.bincount(shingles & (width - 1), minlength=width)
    return np.packbits(flips.astype(np.uint8) & 1).tobytes()


def overlap_upper_bounds(
    bitmaps: Sequence[bytes], sizes: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return an upper bound on the intersection size for every combination of left and right sets.

    Each bit that differs between two signatures implies a shingle present in only one of the sets. Wider
    signatures are XOR-folded to the narrowest width, which preserves this property.
    """
    width = min(map(len, bitmaps)) // 8
    folded = [
        np.bitwise_xor.reduce(np.frombuffer(bits, np.uint64).reshape(-1, width))
        for bits in bitmaps
    ]
    right_bitmaps = np.array(folded)[right]
    hamming_distances = np.zeros((len(left), len(right)), np.int64)
    for row, set_idx in enumerate(left):
        hamming_distances[row] = np.bitwise_count(right_bitmaps ^ folded[set_idx]).sum(
            axis=1
        )
    bitmap_bounds = (sizes[left, None] + sizes[right] - hamming_distances) // 2
    return np.minimum(bitmap_bounds, np.minimum(sizes[left, None], sizes[right]))


def count_overlaps(shingles: np.ndarray, candidates: list[np.ndarray]) -> np.ndarray:
    """Return the exact intersection size of a set with each candidate set. All sets must be non-empty."""
    queries = np.concatenate(candidates)
    found = shingles.take(np.searchsorted(shingles, queries), mode="clip") == queries
    return np.add.reduceat(
        found, np.cumsum([0, *map(len, candidates[:-1])]), dtype=np.int64
    )


def is_similar(overlap: np.ndarray, size_sum: np.ndarray, percent: int) -> np.ndarray:
    """Check whether Jaccard similarity meets the ``percent`` threshold, using exact integer arithmetic."""
    return 100 * overlap >= percent * (size_sum - overlap)
