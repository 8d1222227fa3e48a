"""Simple tree matching (Yang, 1991), exact for any number of siblings.

Long pages repeat a few subtree shapes, so comparisons are memoised by shape. The dynamic programming
table is computed one row at a time and is never fully materialised.
"""

from collections import defaultdict
from collections.abc import Callable, Iterator, Sequence
from functools import lru_cache, reduce
from itertools import accumulate, islice, takewhile
from math import isqrt
from operator import eq
from typing import Protocol

import numpy as np

from tillwatch.llm.kernels.dom import NodeLabel

_PAIR_CACHE_SIZE = 1 << 16

# The structure of a subtree, ignoring its text.
_Shape = tuple[NodeLabel, "_Siblings"]


class Tree(Protocol):
    """A node of a page or of a template."""

    label: NodeLabel
    children: Sequence["Tree"]


def simple_tree_matching(left_tree: Tree, right_tree: Tree) -> dict:
    """Return the maximum matching of two roots' descendants that preserves parents and sibling order.

    The result maps each matched right child index to ``(left child index, subtree matching)``. Equal
    labels score double, so they are preferred over labels that only share a name. Earlier siblings win ties.
    """
    interned = {}

    def intern_children(tree: Tree) -> _Siblings:
        shapes = tuple((child.label, intern_children(child)) for child in tree.children)
        if shapes not in interned:
            interned[shapes] = _Siblings(shapes)
        return interned[shapes]

    @lru_cache(_PAIR_CACHE_SIZE)
    def size(left: _Siblings, right: _Siblings) -> int:
        return _AlignmentTable(left, right, size).best()

    @lru_cache(_PAIR_CACHE_SIZE)
    def match_siblings(left: _Siblings, right: _Siblings) -> dict:
        pairs = _AlignmentTable(left, right, size).pairs()
        return {
            column: (row, match_siblings(left.shapes[row][1], right.shapes[column][1]))
            for row, column in pairs
        }

    return match_siblings(intern_children(left_tree), intern_children(right_tree))


def _match_keys(label: NodeLabel) -> list[tuple[str, str]]:
    """Return a label's ``(tag, name)`` keys. Two labels can match if they share a key."""
    return [(label.tag, name) for name in label.names or [""]]


class _Siblings:
    """The ``shapes`` of a node's children, with the distinct shapes (``kinds``) indexed by match key."""

    def __init__(self, shapes: tuple[_Shape, ...]):
        shape_ids = {
            shape: shape_id for shape_id, shape in enumerate(dict.fromkeys(shapes))
        }
        self.shapes, self.kinds = shapes, list(shape_ids)
        self.kind_of = np.array([shape_ids[shape] for shape in shapes], np.intp)
        self.by_name = defaultdict(list)
        for (label, _), shape_id in shape_ids.items():
            for key in _match_keys(label):
                self.by_name[key].append(shape_id)


class _AlignmentTable:
    """Dynamic programming table for aligning two sibling lists. A common prefix matches directly and needs no rows."""

    def __init__(
        self,
        left: _Siblings,
        right: _Siblings,
        size: Callable[[_Siblings, _Siblings], int],
    ):
        self._shared = sum(takewhile(bool, map(eq, left.shapes, right.shapes)))
        self._ours = left.shapes[self._shared :]
        self._theirs = right
        self._size = size
        self._columns = right.kind_of[self._shared :]
        self._top = np.zeros(len(self._columns) + 1, np.int32)

    def best(self) -> int:
        """Return the weighted size of the maximum matching."""
        prefix_size = sum(
            2 + self._size(children, children)
            for _, children in self._theirs.shapes[: self._shared]
        )
        return prefix_size + int(reduce(self._next_row, self._ours, self._top)[-1])

    def pairs(self) -> Iterator[tuple[int, int]]:
        """Yield the matched ``(left, right)`` indices. Backtracking recomputes rows in bands from checkpoints."""
        yield from ((i, i) for i in range(self._shared))
        band_size = isqrt(len(self._ours)) + 1
        column = len(self._columns)
        checkpoints = islice(
            accumulate(self._ours, self._next_row, initial=self._top),
            0,
            None,
            band_size,
        )
        for start, checkpoint in reversed(
            list(zip(range(0, len(self._ours), band_size), checkpoints))
        ):
            band = list(
                accumulate(
                    self._ours[start : start + band_size],
                    self._next_row,
                    initial=checkpoint,
                )
            )
            for row in range(len(band) - 1, 0, -1):
                if band[row][column] > band[row - 1][column]:
                    column = int(band[row].searchsorted(band[row][column])) - 1
                    yield self._shared + start + row - 1, self._shared + column

    def _next_row(self, prev_row: np.ndarray, shape: _Shape) -> np.ndarray:
        label, children = shape
        candidates = {
            shape_id
            for key in _match_keys(label)
            for shape_id in self._theirs.by_name.get(key, ())
        }
        if not candidates or not len(self._columns):
            return prev_row
        sizes = np.zeros(len(self._theirs.kinds), np.int32)
        for shape_id in candidates:
            right_label, right_children = self._theirs.kinds[shape_id]
            sizes[shape_id] = (
                1 + (label == right_label) + self._size(children, right_children)
            )
        row = prev_row.copy()
        np.maximum(prev_row[1:], prev_row[:-1] + sizes[self._columns], out=row[1:])
        return np.maximum.accumulate(row, out=row)
