"""Window aggregates over a row's group, computed by ``windows.with_measures``.

Grouping is null-safe: rows whose ``by`` columns are null form one group. If ``by`` is empty,
the whole table is one group.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    count,
    dense_rank,
    greatest,
    lit,
    row_number,
    when,
)

from tillwatch.functions.moments import merge_moments, moments, pool_moments
from tillwatch.operators.slices import SLICE, Grouping

_PREVIOUS_ROW = -1


@dataclass(frozen=True, eq=False)
class Measure:
    """An aggregate of ``value`` over rows grouped by the ``by`` columns.

    A normal-sized group only needs ``over``. The other methods define how to merge partial
    aggregates across the slices of an oversized group; the defaults implement a running sum.
    """

    by: Grouping
    value: Column

    def over(
        self, value: Column, partition_by: Grouping, order_by: Sequence[str]
    ) -> Column:
        """Compute the measure within one window partition."""
        raise NotImplementedError

    def summarise(self, value: Column) -> Column:
        """Return the partial aggregate for one slice."""
        return F.sum(value)

    def carry(self, summary: Column, by: Grouping) -> Column:
        """Compute the value carried into a slice from its group's partial aggregates."""
        return F.sum(summary).over(_window_up_to(_PREVIOUS_ROW, by, [SLICE]))

    def combine(self, carried: Column, local: Column) -> Column:
        """Merge the slice-local result with the carried value, which may be null."""
        return local + coalesce(carried, lit(0))


@dataclass(frozen=True, eq=False)
class RunningSum(Measure):
    """The sum over preceding rows, plus the current row if ``inclusive``; 0 for an empty frame."""

    inclusive: bool = True

    def over(self, value, partition_by, order_by):
        frame = _window_up_to(
            Window.currentRow if self.inclusive else _PREVIOUS_ROW,
            partition_by,
            order_by,
        )
        return coalesce(F.sum(value).over(frame), lit(0))


@dataclass(frozen=True, eq=False)
class LaggedSum(Measure):
    """The sum over rows at least ``lag`` behind in the first ordering column; 0 for an empty frame.

    A lag of 0 includes every tied row. The difference of two lags is a trailing window, at a cost
    per row that does not grow with the number of rows in the window.
    """

    lag: int

    def over(self, value, partition_by, order_by):
        window = Window.partitionBy(*partition_by).orderBy(order_by[0])
        frame = window.rangeBetween(Window.unboundedPreceding, -self.lag)
        return coalesce(F.sum(value).over(frame), lit(0))


class PrecedingMax(Measure):
    """The maximum over preceding rows; for a struct starting with the sort key, the previous row's value."""

    def over(self, value, partition_by, order_by):
        return F.max(value).over(_window_up_to(_PREVIOUS_ROW, partition_by, order_by))

    def summarise(self, value):
        return F.max(value)

    def carry(self, summary, by):
        return self.over(summary, by, [SLICE])

    def combine(self, carried, local):
        return greatest(carried, local)


class RunningMoments(Measure):
    """The ``moments`` summary of the current row and all preceding rows."""

    def over(self, value, partition_by, order_by):
        return moments(value, _window_up_to(Window.currentRow, partition_by, order_by))

    def summarise(self, value):
        return moments(value)

    def carry(self, summary, by):
        return pool_moments(summary, _window_up_to(_PREVIOUS_ROW, by, [SLICE]))

    def combine(self, carried, local):
        return merge_moments(carried, local)


class RunningDistinct(Measure):
    """The exact running count of distinct non-null values; wrap in a struct to count null too."""

    def over(self, value, partition_by, order_by):
        occurrence = row_number().over(
            Window.partitionBy(*partition_by, value).orderBy(*order_by)
        )
        return count(when(occurrence == 1, value)).over(
            Window.partitionBy(*partition_by).orderBy(*order_by)
        )

    def summarise(self, value):
        return count(value)


class GroupMeasure(Measure):
    """A measure that is constant within a group, so the carried value is already the final result."""

    def carry(self, summary, by):
        return F.sum(summary).over(
            _window_up_to(Window.unboundedFollowing, by, [SLICE])
        )

    def combine(self, carried, local):
        return coalesce(carried, local)


class GroupSum(GroupMeasure):
    """The sum over the whole group."""

    def over(self, value, partition_by, order_by):
        return F.sum(value).over(
            _window_up_to(Window.unboundedFollowing, partition_by, order_by)
        )


class GroupMoments(GroupMeasure):
    """The ``moments`` summary of the whole group."""

    def over(self, value, partition_by, order_by):
        return moments(
            value, _window_up_to(Window.unboundedFollowing, partition_by, order_by)
        )

    def summarise(self, value):
        return moments(value)

    def carry(self, summary, by):
        return pool_moments(
            summary, _window_up_to(Window.unboundedFollowing, by, [SLICE])
        )


class GroupDistinct(GroupMeasure):
    """The exact distinct count over the whole group, counting null as a value."""

    def over(self, value, partition_by, order_by):
        rank = dense_rank().over(Window.partitionBy(*partition_by).orderBy(value))
        return (
            F.max(rank)
            .over(_window_up_to(Window.unboundedFollowing, partition_by, order_by))
            .cast("bigint")
        )


def _window_up_to(
    end: int, partition_by: Grouping, order_by: Sequence[str]
) -> WindowSpec:
    """Build a row frame up to ``end``. Whole-group frames are ordered too, as frames with the same ordering share a pass."""
    return (
        Window.partitionBy(*partition_by)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, end)
    )
