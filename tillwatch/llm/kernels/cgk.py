"""Find strings within a small edit distance by hashing samples of random walks over them.

The walk is the CGK embedding of Chakraborty, Goldenberg and Koucký (2016): each step emits the current
symbol, then advances or stays based on a random bit that depends on the step and the symbol. Walks
over two strings resynchronise soon after an edit, so a small edit distance gives a small Hamming distance.
Hashing a sample of the steps therefore gives a locality-sensitive hash.

The Hamming distance grows quadratically with the number of edits a walk crosses, so each window is
covered by many short walks instead of one long one. Walks shared by many items, such as those in a common
prefix, would make all those items candidates for verification, so they are dropped for items with enough rare walks.
"""

import random
from collections.abc import Iterator, Sequence
from itertools import chain
from typing import NamedTuple

import numpy as np

from tillwatch.llm.kernels.edits import best_match, mutate
from tillwatch.llm.kernels.words import (
    GOLDEN_GAMMA,
    code_points,
    fold_case,
    concat_ranges,
    run_starts,
)

# A walk runs in four stages (legs). Between legs, walks whose partial hash matches no item are pruned.
_LEGS, _SAMPLES_PER_LEG = 4, 4
# An item's size class is the largest of these not exceeding its length. It determines the walk length.
_SIZE_CLASSES = (64, 32, 16, 8)
_MAX_REPETITIONS = 64
# A hash is rare if at most this many items share it.
_RARE_ITEMS = 8
_TRIALS, _TRIAL_CHARS = 1000, 1000

MIN_ITEM_LENGTH = _SIZE_CLASSES[-1]


class Normalised(NamedTuple):
    """Concatenated lowercase texts, with each run of non-alphanumeric characters collapsed to one space.

    ``sources`` maps each character to its index in the original code points. Text ``t`` starts at
    ``bounds[t]`` in the normalised text and at ``offsets[t]`` in the original.
    """

    text: str
    sources: np.ndarray
    bounds: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: list[bytes]) -> "Normalised":
        """Normalise a block of texts."""
        points, offsets = code_points(texts)
        folded = fold_case(points, digits=True)
        keep_mask = folded != 0
        keep_mask[1:] |= keep_mask[:-1].copy()
        sources = np.flatnonzero(keep_mask)
        text = np.maximum(folded[sources], ord(" ")).tobytes().decode("utf-32-le")
        return cls(text, sources, np.searchsorted(sources, offsets), offsets)


class WalkTable:
    """One LSH repetition: the walk's random coefficients, the sampled steps, and an index from hash to items.

    Items are walked from every offset, so a text only needs to be walked from every ``stride``-th offset.
    ``walks`` maps each item to its number of indexed walks and the offset of the first.
    """

    def __init__(self, items: dict[int, str], size_class: int, seed: int):
        rng = np.random.default_rng([seed, size_class])
        self.stride = max(1, size_class // 16)
        self._leg_steps = size_class * 3 // 16
        self.steps = _LEGS * self._leg_steps
        self._coins = rng.integers(
            256, size=(_LEGS, self._leg_steps, 2), dtype=np.uint8
        )
        self._sampled = [
            rng.permutation(self._leg_steps) < _SAMPLES_PER_LEG for _ in range(_LEGS)
        ]

        lengths = np.array([len(item) for item in items.values()])
        symbols = encode_symbols("".join(items.values()))
        positions = np.arange(lengths.sum())
        keys = np.zeros(lengths.sum(), np.uint64)
        leg_hashes = []
        for leg in range(_LEGS):
            leg_hashes.append(self._walk(leg, symbols, positions, keys).copy())
        item_idx = np.repeat(np.arange(len(items)), lengths)
        offsets = concat_ranges(np.zeros_like(lengths), lengths)
        valid = np.flatnonzero(positions < np.cumsum(lengths)[item_idx])
        valid = valid[
            self._is_needed(
                keys[valid], item_idx[valid], offsets[valid], size_class // 2
            )
        ]
        _, first_idx, counts = np.unique(
            item_idx[valid], return_index=True, return_counts=True
        )
        self.walks = dict(
            zip(items, zip(counts.tolist(), offsets[valid[first_idx]].tolist()))
        )

        self._shift = np.uint64(64 - (16 * len(positions)).bit_length())
        self._seen = np.zeros(1 << (64 - int(self._shift)), np.uint8)
        for leg, partial_hashes in enumerate(leg_hashes):
            self._seen[partial_hashes[valid] >> self._shift] |= 1 << leg

        order = np.argsort(keys[valid], kind="stable")
        keys = keys[valid][order]
        item_ids = np.repeat(np.int32(list(items)), lengths)[valid][order]
        distinct = run_starts(keys) | run_starts(item_ids)
        self._keys = keys[distinct]
        self._owners = item_ids[distinct]

    def collisions(
        self, symbols: np.ndarray, length: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return positions and item ids of hash collisions for walks starting in the first ``length`` symbols."""
        starts = np.arange(0, length, self.stride)
        positions = starts.copy()
        keys = np.zeros(len(starts), np.uint64)
        for leg in range(_LEGS):
            self._walk(leg, symbols, positions, keys)
            if leg:
                active = np.flatnonzero(
                    self._seen.take((keys >> self._shift).view(np.int64)) & (1 << leg)
                    != 0
                )
                starts = starts.take(active)
                positions = positions.take(active)
                keys = keys.take(active)
        first_idx = np.searchsorted(self._keys, keys)
        counts = np.searchsorted(self._keys, keys, "right") - first_idx
        return np.repeat(starts, counts), self._owners[concat_ranges(first_idx, counts)]

    def _is_needed(
        self, keys: np.ndarray, item_idx: np.ndarray, offsets: np.ndarray, min_rare: int
    ) -> np.ndarray:
        """Return a mask selecting rare walks, plus all walks of items with too few rare ones.

        An item needs at least ``min_rare / stride`` rare walks at each offset modulo ``stride``,
        to cover every alignment with a text.
        """
        order = np.argsort(keys, kind="stable")
        is_new_key = run_starts(keys[order])
        bucket = np.cumsum(is_new_key) - 1
        is_rare = np.empty(len(keys), bool)
        is_rare[order] = (
            np.bincount(bucket, is_new_key | run_starts(item_idx[order]))[bucket]
            <= _RARE_ITEMS
        )
        n_rare = np.bincount(
            item_idx * self.stride + offsets % self.stride,
            is_rare,
            (item_idx[-1] + 1) * self.stride,
        )
        return (
            is_rare
            | (n_rare.reshape(-1, self.stride).min(axis=1) * self.stride < min_rare)[
                item_idx
            ]
        )

    def _walk(
        self, leg: int, symbols: np.ndarray, positions: np.ndarray, keys: np.ndarray
    ) -> np.ndarray:
        """Advance ``positions`` through one leg and hash the sampled symbols into ``keys``, both in place."""
        for (factor, addend), is_sampled in zip(self._coins[leg], self._sampled[leg]):
            emitted = symbols.take(positions, mode="clip")
            if is_sampled:
                keys += emitted
                keys *= GOLDEN_GAMMA
            positions += (emitted * (factor | 1) + addend) >> 7
        return keys


class ItemIndex:
    """An LSH index over normalised items that adds walk tables until it reaches a target recall.

    Recall is measured on the worst case: the 10% of items with the fewest walks in each size class, mutated
    with as many random edits as ``edit_rate`` allows. Exact matches are always found.
    """

    def __init__(
        self, items: Sequence[str], edit_rate: float, target_recall: float, seed: int
    ):
        self._items = items
        self._lengths = np.array([len(item) for item in items], np.int64)
        self._allowed = (self._lengths * edit_rate + 1e-9).astype(np.int64)
        self.tables: list[WalkTable] = []
        items_by_class = {}
        for item_id, item in enumerate(items):
            items_by_class.setdefault(
                next(size for size in _SIZE_CLASSES if size <= len(item)), {}
            )[item_id] = item
        for size_class, class_items in items_by_class.items():
            self._repeat_until_found(
                class_items, size_class, edit_rate, target_recall, seed
            )

    def search(self, texts: Normalised) -> Iterator[tuple[int, int, int, int, int]]:
        """Yield (text index, item index, edit distance, start, end) for each verified match."""
        for text_id, item_id, start, end in self._windows(texts):
            if match := best_match(
                self._items[item_id], texts.text[start:end], int(self._allowed[item_id])
            ):
                distance, match_start, match_end = match
                span = (
                    texts.sources[[start + match_start, start + match_end - 1]]
                    - texts.offsets[text_id]
                )
                yield text_id, item_id, distance, int(span[0]), int(span[1]) + 1

    def _windows(self, texts: Normalised) -> Iterator[tuple[int, int, int, int]]:
        """Return spans covering every item-sized window around a collision, merging overlapping spans."""
        if not self.tables:
            return iter(())
        symbols = encode_symbols(texts.text)
        collisions = [
            table.collisions(symbols, len(texts.text)) for table in self.tables
        ]
        positions, item_ids = map(np.concatenate, zip(*collisions))
        order = np.lexsort((positions, item_ids))
        positions = positions[order]
        item_ids = item_ids[order]
        text_ids = np.searchsorted(texts.bounds, positions, "right") - 1
        radius = self._lengths[item_ids] + self._allowed[item_ids]
        starts = np.maximum(positions - radius, texts.bounds[text_ids])
        ends = np.minimum(positions + radius, texts.bounds[text_ids + 1] - 1)
        is_new_span = (
            run_starts(item_ids) | run_starts(text_ids) | (starts > np.roll(ends, 1))
        )
        columns = (
            text_ids[is_new_span],
            item_ids[is_new_span],
            starts[is_new_span],
            ends[np.roll(is_new_span, -1)],
        )
        return zip(*(column.tolist() for column in columns))

    def _repeat_until_found(
        self,
        items: dict[int, str],
        size_class: int,
        edit_rate: float,
        target_recall: float,
        seed: int,
    ) -> None:
        rng = random.Random(seed)
        tables = (
            WalkTable(items, size_class, seed * _MAX_REPETITIONS + n)
            for n in range(_MAX_REPETITIONS)
        )
        first_table = next(tables)
        target_ids = np.array(
            rng.choices(
                sorted(items, key=first_table.walks.get)[: len(items) // 10 + 1],
                k=_TRIALS,
            )
        )
        originals = [
            items[item_id][first_table.walks[item_id][1] :][:_TRIAL_CHARS]
            for item_id in target_ids
        ]
        mutated = [mutate(item, int(len(item) * edit_rate), rng) for item in originals]
        ends = np.cumsum([len(variant) for variant in mutated])
        symbols = encode_symbols("".join(mutated))
        found = np.zeros(_TRIALS, bool)
        for table in chain([first_table], tables):
            self.tables.append(table)
            positions, item_ids = table.collisions(symbols, ends[-1])
            trials = np.searchsorted(ends, positions, "right")
            found[trials[target_ids[trials] == item_ids]] = True
            if found.mean() >= target_recall:
                return
        raise ValueError(
            f"recall stays at {found.mean():.3f}; lower edit_rate or target_recall"
        )


def encode_symbols(text: str) -> np.ndarray:
    """Encode each character as one byte and append a zero terminator. Characters beyond Latin-1 may collide."""
    points = np.frombuffer((text + "\0").encode("utf-32-le"), np.uint32)
    return (points + (points >> 8) * 97).astype(np.uint8)
