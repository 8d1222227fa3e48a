"""Regex pre-tokenisation: split text into pieces that are encoded independently."""

import sys
from collections.abc import Iterator
from functools import cache
from operator import itemgetter

import numpy as np
import regex
from tokenizers import Regex, normalizers

# A noncharacter, which is unassigned in every Unicode version.
_UNASSIGNED_CODE_POINT = 0x10FFFF


class RegexSplitter:
    """Splits text into regex matches consistently with the tokenizer libraries.

    The ``regex`` module may support a newer Unicode version than they do, and so match code points they treat
    as unassigned as letters or numbers. These code points are masked during matching.
    """

    def __init__(self, pattern: str):
        self._pattern = regex.compile(pattern)
        self._is_too_new = _unsupported_code_point_mask()

    def pieces(self, text: str) -> Iterator[str]:
        """Return an iterator over the matched substrings, in order."""
        if not text.isascii():
            points = _code_points(text)
            if (unsupported := self._is_too_new.take(points)).any():
                masked = (
                    np.where(unsupported, _UNASSIGNED_CODE_POINT, points)
                    .astype("<u4")
                    .tobytes()
                    .decode("utf-32-le")
                )
                return (
                    text[match.start() : match.end()]
                    for match in self._pattern.finditer(masked)
                )
        return map(itemgetter(0), self._pattern.finditer(text, concurrent=False))


@cache
def _unsupported_code_point_mask() -> np.ndarray:
    """Return a mask of code points that are assigned in ``regex`` but not in the ``tokenizers`` regex engine."""
    assigned = regex.sub(
        r"[\p{Cn}\p{Cs}\p{Co}]+", "", "".join(map(chr, range(sys.maxunicode + 1)))
    )
    unsupported = np.zeros(sys.maxunicode + 1, bool)
    unsupported[
        _code_points(normalizers.Replace(Regex(r"\P{Cn}+"), "").normalize_str(assigned))
    ] = True
    return unsupported


def _code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), "<u4")
