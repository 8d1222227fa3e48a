"""State management and partial window aggregates for the keyed velocity job.

Time is bucketed into slices. A window (t - w, t] spans the end of one slice, a run of whole slices, and the
start of the slice containing t. An entity's ``TOTALS_SHARD`` has one entry per slice and aggregates the whole
slices. Its other shards each hold the payments for one slice of every hour; window lengths are whole hours,
so a single shard covers both edges.

This module runs on executors and is pickled by value, so it imports nothing from this package.
"""

import math
import sys
from bisect import bisect_left, bisect_right
from collections.abc import Iterable, Iterator, Sequence
from itertools import accumulate, groupby
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql.streaming.state import GroupState

# In microseconds. SLICE must divide an hour evenly, and changing it invalidates existing checkpoints.
SLICE, HOUR = 10_000_000, 3_600_000_000
TOTALS_SHARD = -1
SHARD_KEYS = ("kind", "entity", "shard")
STATE_SCHEMA = "shards array<struct<kind: int, entity: string, shard: int, entries: binary, settled: long, timeout: long>>"
PARTIALS_SCHEMA = "kind int, entity string, slice long, hours int, is_middle boolean, id long, payments long, amount double"

_PARTIAL_COLUMNS = [field.split()[0] for field in PARTIALS_SCHEMA.split(",")]
_ENTRY_DTYPE = np.dtype(
    [("at", "<i8"), ("id", "<i8"), ("payments", "<i8"), ("amount", "<f8")]
)
# Sum amounts as fixed-point integers, so removing a price from a window leaves no rounding error.
_FIXED_POINT_SCALE = 1 << 64
_MAX_FIXED_POINT = int(sys.float_info.max) * _FIXED_POINT_SCALE

Entry = tuple[int, int, int, float]


def combine_totals(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pre-aggregate each Arrow batch to one row per entity and slice, reducing shuffle volume for hot keys."""
    measures = {"payments": "sum", "amount": "sum", "received_at": "max"}
    for batch in batches:
        keys = [name for name in batch.schema.names if name not in measures]
        aggregated = (
            pa.table(batch)
            .group_by(keys, use_threads=False)
            .aggregate(list(measures.items()))
        )
        renamed = aggregated.rename_columns(
            {f"{name}_{agg_func}": name for name, agg_func in measures.items()}
        )
        yield from renamed.select(batch.schema.names).to_batches()


def update_state(
    hours_by_kind: Sequence[Sequence[int]],
    batches: Iterable[pd.DataFrame],
    state: GroupState,
) -> Iterator[pd.DataFrame]:
    """Update a state key's shards that have new entries or have timed out, and yield their partial aggregates."""
    shards = {
        tuple(shard[:3]): _Shard(*shard[3:])
        for shard in (state.get[0] if state.exists else ())
    }
    watermark = state.getCurrentWatermarkMs()
    partials = []
    updates = {
        shard_key: []
        for shard_key, shard in shards.items()
        if shard.timeout < watermark
    }
    for batch in () if state.hasTimedOut else batches:
        for row in zip(
            *(batch[column].tolist() for column in (*SHARD_KEYS, *_ENTRY_DTYPE.names))
        ):
            updates.setdefault(row[:3], []).append(row[3:])

    # A timeout fires once the watermark exceeds it. Use the same rule so a window's partials are emitted together.
    cutoff = _slice_start((watermark - 1) * 1000)
    for shard_key, new_entries in updates.items():
        shard_partials, updated_shard = _update_shard(
            shard_key,
            shards.pop(shard_key, _Shard()),
            new_entries,
            hours_by_kind[shard_key[0]],
            cutoff,
        )
        partials += shard_partials
        if updated_shard:
            shards[shard_key] = updated_shard

    if shards:
        state.update(([(*shard_key, *shard) for shard_key, shard in shards.items()],))
        state.setTimeoutTimestamp(min(shard.timeout for shard in shards.values()))
    else:
        state.remove()
    if partials:
        yield pd.DataFrame(partials, columns=_PARTIAL_COLUMNS)


class _Shard(NamedTuple):
    """Serialized entries, the exclusive finalization cutoff (microseconds) and the next timeout (milliseconds)."""

    entries: bytes = b""
    settled: int = -sys.maxsize
    timeout: int = 0


def _update_shard(
    name: tuple,
    shard: _Shard,
    new: list[Entry],
    window_hours: Sequence[int],
    cutoff: int,
) -> tuple[list[tuple], _Shard | None]:
    """Return partial aggregates for newly finalized entries, and the shard without expired entries (None if empty)."""
    kind, entity, shard_id = name
    entries = sorted(
        np.frombuffer(shard.entries, _ENTRY_DTYPE).tolist() + new, key=itemgetter(0)
    )
    timeline = _Timeline(
        _merge_totals(entries) if shard_id == TOTALS_SHARD else entries
    )
    aggregate = timeline.middle if shard_id == TOTALS_SHARD else timeline.ends
    partials = [
        (
            kind,
            entity,
            _slice_start(entry[0]),
            hours,
            shard_id == TOTALS_SHARD,
            entry[1],
            *aggregate(entry, hours * HOUR),
        )
        for entry in timeline.between(shard.settled, cutoff)
        for hours in window_hours
    ]

    max_window = max(window_hours) * HOUR
    retained = timeline.between(cutoff - max_window)
    pending = timeline.between(cutoff)
    if not retained:
        return partials, None
    next_timeout = (
        _slice_start(pending[0][0] if pending else retained[-1][0] + max_window) + SLICE
    )
    return partials, _Shard(
        np.array(retained, _ENTRY_DTYPE).tobytes(), cutoff, next_timeout // 1000
    )


class _Timeline:
    """Entries sorted by event time, with exact prefix sums."""

    def __init__(self, entries: list[Entry]):
        self._entries = entries
        self._times = [entry[0] for entry in entries]
        self._payments = [0, *accumulate(entry[2] for entry in entries)]
        self._amounts = [0, *accumulate(_exact(entry[3]) for entry in entries)]

    def between(self, start: int, end: int = sys.maxsize) -> list[Entry]:
        """Return the entries with event time in [start, end)."""
        return self._entries[
            bisect_left(self._times, start) : bisect_left(self._times, end)
        ]

    def middle(self, total: Entry, window: int) -> tuple[int, float]:
        """Return the payment count and amount over the whole slices of windows ending in the slice of ``total``."""
        payments, amount = self._sum(total[0] - window + SLICE, total[0] - 1)
        return payments, _fixed_point_to_float(amount)

    def ends(self, payment: Entry, window: int) -> tuple[int, float]:
        """Return the payment count and amount over the two partial slices at the edges of a payment's window.

        The payment itself is excluded. The amount is NaN if the payment has no price.
        """
        at, _, _, price = payment
        first = self._sum(at - window + 1, _slice_start(at) - window + SLICE - 1)
        last = self._sum(_slice_start(at), at)
        return first[0] + last[0] - 1, (
            price
            if math.isnan(price)
            else _fixed_point_to_float(first[1] + last[1] - _exact(price))
        )

    def _sum(self, first: int, last: int) -> tuple[int, int]:
        start = bisect_left(self._times, first)
        end = bisect_right(self._times, last)
        return (
            self._payments[end] - self._payments[start],
            self._amounts[end] - self._amounts[start],
        )


def _merge_totals(totals: list[Entry]) -> list[Entry]:
    groups = ((at, list(group)) for at, group in groupby(totals, itemgetter(0)))
    return [
        (
            group[0]
            if len(group) == 1
            else (
                at,
                0,
                sum(entry[2] for entry in group),
                _fixed_point_to_float(sum(_exact(entry[3]) for entry in group)),
            )
        )
        for at, group in groups
    ]


def _slice_start(at: int) -> int:
    return at - at % SLICE


def _exact(amount: float) -> int:
    """Convert an amount to fixed point, treating NaN as zero and clamping overflowed sums to the finite float range."""
    if math.isnan(amount):
        return 0
    numerator, denominator = max(
        -sys.float_info.max, min(amount, sys.float_info.max)
    ).as_integer_ratio()
    return numerator * _FIXED_POINT_SCALE // denominator


def _fixed_point_to_float(value: int) -> float:
    return (
        value / _FIXED_POINT_SCALE
        if abs(value) <= _MAX_FIXED_POINT
        else math.inf if value > 0 else -math.inf
    )
