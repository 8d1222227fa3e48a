"""Approximate substring matching using exact edit distance."""

import random

_PIECE_LENGTH = 4


def best_match(pattern: str, text: str, max_edits: int) -> tuple[int, int, int] | None:
    """Return (distance, start, end) of the first best-matching substring, or None if it exceeds ``max_edits``."""
    if (start := text.find(pattern)) >= 0:
        return 0, start, start + len(pattern)
    if not _passes_pigeonhole_filter(pattern, text, max_edits):
        return None
    distance, end = _find_best_match_end(pattern, text)
    if distance > max_edits:
        return None
    _, length = _find_best_match_end(
        pattern[::-1], text[max(0, end - len(pattern) - distance) : end][::-1]
    )
    return distance, end - length, end


def mutate(text: str, n_edits: int, rng: random.Random) -> str:
    """Apply ``n_edits`` random insertions, deletions or substitutions to the text."""
    characters = list(text)
    for _ in range(n_edits):
        position, (removed, added) = rng.randrange(len(characters)), rng.choice(
            [(0, 1), (1, 0), (1, 1)]
        )
        characters[position : position + removed] = rng.choices(text, k=added)
    return "".join(characters)


def _passes_pigeonhole_filter(pattern: str, text: str, edit_budget: int) -> bool:
    """Check whether a match is possible. No false negatives: an edit affects at most one disjoint pattern chunk."""
    for start in range(0, len(pattern), _PIECE_LENGTH):
        edit_budget -= pattern[start : start + _PIECE_LENGTH] not in text
        if edit_budget < 0:
            return False
    return True


def _find_best_match_end(pattern: str, text: str) -> tuple[int, int]:
    """Return the minimum edit distance to any substring and the end offset of the first such match (Myers, 1999).

    Each column of the distance matrix is stored as two bit vectors: its positive and negative vertical deltas.
    """
    char_masks: dict[str, int] = {}
    for row, character in enumerate(pattern):
        char_masks[character] = char_masks.get(character, 0) | 1 << row
    full_mask = (1 << len(pattern)) - 1
    last_row = len(pattern) - 1
    vert_pos = full_mask
    vert_neg = 0
    distance = len(pattern)
    best = distance, 0
    for end, character in enumerate(text, 1):
        match_mask = char_masks.get(character, 0)
        diag_zero = (
            (((match_mask & vert_pos) + vert_pos) ^ vert_pos) | match_mask | vert_neg
        ) & full_mask
        horiz_pos = vert_neg | (full_mask ^ (diag_zero | vert_pos))
        horiz_neg = vert_pos & diag_zero
        distance += (horiz_pos >> last_row) - (horiz_neg >> last_row)
        horiz_pos = horiz_pos << 1 & full_mask
        horiz_neg = horiz_neg << 1 & full_mask
        vert_pos = horiz_neg | (full_mask ^ (diag_zero | horiz_pos))
        vert_neg = horiz_pos & diag_zero
        if distance < best[0]:
            best = distance, end
    return best
