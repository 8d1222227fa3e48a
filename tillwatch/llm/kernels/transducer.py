"""Byte-pair encoding (BPE) with a finite-state transducer, and decoding with a UTF-8 state machine.

A token sequence is the BPE encoding of its bytes if and only if every adjacent pair is unchanged when
re-encoded in isolation (Berglund, Martens and van der Merwe, 2024). An automaton can therefore propose
token boundaries and validate each candidate against the previous token. Tracking all candidates at once,
and delaying output until they agree, makes it deterministic (Mohri, 1997).
"""

import base64
import math
from array import array
from collections.abc import Iterable, Sequence
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillwatch.llm.kernels.words import concat_ranges

# Sentinel symbol that follows the last byte of a piece.
END = 256

_SYMBOLS = END + 1
_SLOTS, _OUTPUTS = 1 << 20, 1 << 28
_MAX_VECTORIZED_LENGTH = 32

_REPLACEMENT = "\N{REPLACEMENT CHARACTER}"
_CONTINUATION = range(0x80, 0xC0)
# UTF-8 lead bytes that restrict the second byte, to reject overlong forms, surrogates and out-of-range code points.
_SECOND_BYTES = {
    0xE0: range(0xA0, 0xC0),
    0xED: range(0x80, 0xA0),
    0xF0: range(0x90, 0xC0),
    0xF4: range(0x80, 0x90),
}


def parse_ranks(contents: str) -> dict[bytes, int]:
    """Parse ``<base64 token> <rank>`` lines into a token-to-rank mapping, skipping empty tokens."""
    pairs = (line.rpartition(" ") for line in contents.splitlines() if line)
    ranks = {base64.b64decode(token): int(rank) for token, _, rank in pairs}
    return {token: rank for token, rank in ranks.items() if token}


class Merges:
    """BPE merge rules derived from token ranks: which merge produces each token, and which tokens can be adjacent."""

    def __init__(self, ranks: dict[bytes, int]):
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError("a byte-level vocabulary must rank all 256 bytes")
        self.ranks = ranks
        self.tokens = {rank: token for token, rank in ranks.items()}
        self._halves: dict[int, tuple[int, int]] = {}
        # These tokens are unreachable by merging, so they only match whole pieces.
        self.unmerged: dict[bytes, int] = {}
        for token, rank in ranks.items():
            if pair := self._last_merge(token):
                self._halves[rank] = pair
            elif len(token) > 1:
                self.unmerged[token] = rank
        self.prefixes = {
            token[:end] for token in ranks for end in range(1, len(token) + 1)
        }

    def stay_apart(self, left: int, right: int) -> bool:
        """Return whether no merge crosses the boundary between two tokens, by undoing their merges in reverse order."""
        rank_limit = math.inf
        while (
            self.ranks.get(self.tokens[left] + self.tokens[right], math.inf)
            >= rank_limit
        ):
            # When two merges have the same rank, the left one is applied first.
            if left in self._halves and (left > right or right not in self._halves):
                rank_limit, left = left, self._halves[left][1]
            elif right in self._halves:
                rank_limit = right + 1
                right = self._halves[right][0]
            else:
                return True
        return False

    def _last_merge(self, token: bytes) -> tuple[int, int] | None:
        parts = [token[i : i + 1] for i in range(len(token))]
        merge_ranks = []
        pair = None
        while len(parts) > 1:
            rank, pos = min(
                (self.ranks.get(a + b, math.inf), i)
                for i, (a, b) in enumerate(pairwise(parts))
            )
            if rank == math.inf:
                return None
            pair = self.ranks[parts[pos]], self.ranks[parts[pos + 1]]
            parts[pos : pos + 2] = [self.tokens[rank]]
            merge_ranks.append(rank)
        if merge_ranks != sorted(merge_ranks):
            raise ValueError(
                f"the ranks are no order of merges: {token!r} needs a later merge before an earlier one"
            )
        return pair


class Encoder:
    """A deterministic transducer from the bytes of a piece to its token ids.

    A state holds the pending bytes whose tokenisation is still ambiguous. Each suffix that is a token prefix
    is a candidate start for the current token. Tokens are emitted as soon as all candidates agree on
    them, so the lookahead depends on the vocabulary rather than on the length of the piece.
    States and transitions are built lazily, and the cache is cleared once it exceeds ``max_moves`` transitions.
    """

    def __init__(self, merges: Merges, max_moves: int):
        self._merges, self._max_moves = merges, max_moves
        self._forget()

    def read(self, state: int, symbols: Iterable[int]) -> tuple[int, array]:
        """Consume symbols and return the new state and emitted ids. The state is 0 initially and after ``END``."""
        emitted = array("I")
        for symbol in symbols:
            if len(self._moves) > self._max_moves:
                state = self._forget(*self._states[state // _SYMBOLS])
            state, output = divmod(self._move(state + symbol), _OUTPUTS)
            if output:
                emitted += self._outputs[
                    output + 1 : output + 1 + self._outputs[output]
                ]
        return state, emitted

    def encode(self, pieces: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all pieces and the offsets of the piece boundaries.

        Short pieces are encoded as a vectorised batch. The few long ones are encoded individually.
        """
        encoded = pa.array(pieces, pa.large_string()).view(pa.large_binary())
        bounds = np.frombuffer(encoded.buffers()[1], np.int64, len(pieces) + 1)
        data = np.frombuffer(encoded.buffers()[2], np.uint8, bounds[-1])
        symbols = np.insert(data.astype(np.int16), bounds[1:], END)
        starts = bounds + np.arange(len(bounds))

        is_unmerged = pc.is_in(
            encoded, pa.array(self._merges.unmerged, encoded.type)
        ).to_numpy(zero_copy_only=False)
        use_scalar = is_unmerged | (np.diff(bounds) > _MAX_VECTORIZED_LENGTH)
        scalar_ids = {
            starts[i]: self._encode_alone(pieces[i].encode())
            for i in np.flatnonzero(use_scalar).tolist()
        }
        outputs = self._run_together(symbols, starts[:-1][~use_scalar])
        pool = self._outputs[:]
        for pos, ids in scalar_ids.items():
            outputs[pos] = _add_output(pool, ids)

        pool = np.asarray(pool)
        emit_positions = np.flatnonzero(outputs)
        counts = pool[outputs[emit_positions]].astype(np.int64)
        ids = pool[concat_ranges(outputs[emit_positions] + 1, counts)]
        return (
            ids,
            np.concatenate([[0], np.cumsum(counts)])[
                np.searchsorted(emit_positions, starts)
            ],
        )

    def _encode_alone(self, piece: bytes) -> Sequence[int]:
        unmerged = self._merges.unmerged
        return (
            [unmerged[piece]]
            if piece in unmerged
            else self.read(0, chain(piece, [END]))[1]
        )

    def _run_together(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Encode the pieces starting at ``positions`` as a batch and return each symbol's output offset."""
        if len(self._moves) > self._max_moves:
            self._forget()
        outputs = np.zeros(len(symbols), np.int64)
        states = np.zeros(len(positions), np.int64)
        while len(positions):
            transitions = self._moves_named(states + symbols.take(positions))
            outputs[positions] = transitions & (_OUTPUTS - 1)
            # Only END transitions back to state 0.
            active = np.flatnonzero(transitions >= _OUTPUTS)
            states = transitions.take(active) // _OUTPUTS
            positions = positions.take(active) + 1
        return outputs

    def _moves_named(self, keys: np.ndarray) -> np.ndarray:
        """Look up transitions in bulk in a direct-mapped cache, where each slot holds its latest key and transition."""
        entries = self._slots.take(keys & (_SLOTS - 1), axis=0)
        misses = np.flatnonzero(entries[:, 0] != keys)
        if len(misses):
            entries[misses] = [(key, self._move(key)) for key in keys[misses].tolist()]
            self._slots[keys[misses] & (_SLOTS - 1)] = entries[misses]
        return entries[:, 1]

    def _move(self, key: int) -> int:
        """Return the transition for the key ``state + symbol``, packed as ``target * _OUTPUTS + output``."""
        transition = self._moves.get(key)
        if transition is None:
            state_index, symbol = divmod(key, _SYMBOLS)
            target, output = self._determinise(*self._states[state_index], symbol)
            transition = self._moves[key] = target * _OUTPUTS + output
        return transition

    def _determinise(
        self, pending: bytes, last_tokens: tuple[int, ...], symbol: int
    ) -> tuple[int, int]:
        """Compute the target state and output. ``last_tokens[i]`` is the final token of ``pending[: i + 1]``."""
        if symbol == END:
            return 0, self._ids_before(len(pending), last_tokens)
        merges, pending = self._merges, pending + bytes([symbol])
        candidates = {
            start for start in range(len(pending)) if pending[start:] in merges.prefixes
        }
        for start in candidates:
            token = (
                None
                if pending[start:] in merges.unmerged
                else merges.ranks.get(pending[start:])
            )
            if token is not None and (
                start == 0 or merges.stay_apart(last_tokens[start - 1], token)
            ):
                last_tokens += (token,)
                break
        # Backtrack token by token until the candidates converge on their last common boundary.
        while len(candidates) > 1:
            candidates.remove(latest := max(candidates))
            candidates.add(latest - len(merges.tokens[last_tokens[latest - 1]]))
        (boundary,) = candidates
        return self._state_of(
            pending[boundary:], last_tokens[boundary:]
        ), self._ids_before(boundary, last_tokens)

    def _ids_before(self, end: int, last_tokens: tuple[int, ...]) -> int:
        """Return the output offset for the tokens of the first ``end`` pending bytes."""
        ids = ()
        while end:
            ids = (last_tokens[end - 1], *ids)
            end -= len(self._merges.tokens[ids[0]])
        if ids not in self._output_of:
            self._output_of[ids] = _add_output(self._outputs, ids)
        return self._output_of[ids]

    def _state_of(self, pending: bytes, last_tokens: tuple[int, ...]) -> int:
        if pending not in self._numbers:
            self._numbers[pending] = _SYMBOLS * len(self._states)
            self._states.append((pending, last_tokens))
        return self._numbers[pending]

    def _forget(self, pending: bytes = b"", last_tokens: tuple[int, ...] = ()) -> int:
        """Clear all caches, recreate the initial state and the given state, and return the latter."""
        self._moves, self._slots = {}, np.full((_SLOTS, 2), -1)
        self._states, self._numbers = [], {}
        self._outputs, self._output_of = array("I", [0]), {(): 0}
        self._state_of(b"", ())
        return self._state_of(pending, last_tokens)


class Decoder:
    """Incrementally decodes token ids to text, handling tokens that end mid-character.

    The state holds the bytes of the incomplete character. Each maximal truncated UTF-8 sequence,
    each invalid byte and each unknown id is replaced with one U+FFFD.
    """

    def __init__(self, tokens: dict[int, bytes]):
        self._tokens = tokens
        self._from_start: dict[int, tuple[bytes, str]] = {}

    def read(self, state: bytes, ids: Iterable[int]) -> tuple[bytes, str]:
        """Consume ids and return the new state and the completed characters. The initial state is ``b""``."""
        get_cached, parts = self._from_start.get, []
        for token in ids:
            state, text = (None if state else get_cached(token)) or self._move(
                state, token
            )
            parts.append(text)
        return state, "".join(parts)

    @staticmethod
    def finish(state: bytes) -> str:
        """Return U+FFFD if the stream ends mid-character, otherwise an empty string."""
        return _REPLACEMENT if state else ""

    def _move(self, state: bytes, token: int) -> tuple[bytes, str]:
        pending, text = state, ""
        for byte in self._tokens.get(token, _REPLACEMENT.encode()):
            pending, decoded = _decode_next_byte(pending, byte)
            text += decoded
        if not state and token in self._tokens:
            self._from_start[token] = pending, text
        return pending, text


def _decode_next_byte(pending: bytes, byte: int) -> tuple[bytes, str]:
    if not pending:
        if 0xC2 <= byte <= 0xF4:
            return bytes([byte]), ""
        return b"", chr(byte) if byte < 0x80 else _REPLACEMENT
    lead = pending[0]
    if byte not in (
        _SECOND_BYTES.get(lead, _CONTINUATION) if len(pending) == 1 else _CONTINUATION
    ):
        pending, text = _decode_next_byte(b"", byte)
        return pending, _REPLACEMENT + text
    pending += bytes([byte])
    is_complete = len(pending) == 2 + (lead >= 0xE0) + (lead >= 0xF0)
    return (b"", pending.decode()) if is_complete else (pending, "")


def _add_output(pool: array, ids: Sequence[int]) -> int:
    """Append a length-prefixed sequence of ids to the output pool and return its offset."""
    pool.append(len(ids))
    pool.extend(ids)
    return len(pool) - len(ids) - 1
