"""Find word pairs at edit distance 1: prefilter with Gram matrices of letter counts, then verify exactly."""

from collections.abc import Sequence

import numpy as np

# An insertion changes one letter count by 1; a substitution changes two counts by 1 each.
_MAX_SQUARED_DISTANCE = 2
# Letters beyond this limit share columns; a single edit still changes at most two counts.
_MAX_COLUMNS = 256
_LETTERS_PER_CHECK = 1 << 21


class WordBlock:
    """A block of distinct words, each ``length`` or ``length + 1`` code points long."""

    def __init__(self, words: Sequence[str], length: int):
        self._length = length
        self.is_longer = np.array([len(word) > length for word in words], bool)
        mask = np.arange(length + 1) < (length + self.is_longer)[:, None]
        alphabet, letters = np.unique(
            np.frombuffer("".join(words).encode("utf-32-le"), "<i4"),
            return_inverse=True,
        )
        self._letters = np.full(mask.shape, -1, np.int32)
        self._letters[mask] = letters

        n_cols = int(np.clip(len(alphabet), 1, _MAX_COLUMNS))
        flat_idx = np.nonzero(mask)[0] * n_cols + letters % n_cols
        self._counts = (
            np.bincount(flat_idx, minlength=len(words) * n_cols)
            .reshape(-1, n_cols)
            .astype(np.float64)
        )

    def are_close(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return a left-by-right mask of candidate pairs whose letter counts are consistent with a single edit."""
        squared_norms = (self._counts**2).sum(axis=1)
        distances = (-2 * self._counts[left]) @ self._counts[right].T
        distances += squared_norms[right]
        return distances <= (_MAX_SQUARED_DISTANCE - squared_norms[left])[:, None]

    def verify(
        self, first: np.ndarray, second: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return whether each pair is exactly one edit apart, and the index of its first mismatch."""
        is_one_edit = np.zeros(len(first), bool)
        mismatch_idx = np.zeros(len(first), np.int64)
        batch_size = max(1, _LETTERS_PER_CHECK // (self._length + 1))
        for start in range(0, len(first), batch_size):
            batch = slice(start, start + batch_size)
            is_one_edit[batch], mismatch_idx[batch] = self._verify(
                first[batch], second[batch]
            )
        return is_one_edit, mismatch_idx

    def _verify(
        self, first: np.ndarray, second: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        swapped = self.is_longer[first]
        short = self._letters[np.where(swapped, second, first)]
        long = self._letters[np.where(swapped, first, second)]
        mismatches = short != long
        mismatch_idx = mismatches.argmax(axis=1)
        shifted_matches = (short[:, :-1] == long[:, 1:]) | (
            np.arange(self._length) < mismatch_idx[:, None]
        )
        same_length = self.is_longer[first] == self.is_longer[second]
        return (
            np.where(
                same_length, mismatches.sum(axis=1) == 1, shifted_matches.all(axis=1)
            ),
            mismatch_idx,
        )
