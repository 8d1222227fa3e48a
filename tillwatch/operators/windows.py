"""Exact window measures that scale to skewed groups.

All measures with the same grouping key share one shuffle. Regular groups are plain window partitions.
A skewed group is split into ordered slices that are windowed in parallel, and two mechanisms account
for the rows outside a slice:

* a *carry*: the pre-aggregated total of the earlier slices, or of the whole group. There is one
  carry row per slice and the number of slices is capped, so it is safe to broadcast;
* *auxiliary rows*: extra rows for contributions that originate in another slice but take effect
  in this one, such as a payment leaving a 24-hour window.
"""

from collections.abc import Callable, Mapping, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    broadcast,
    coalesce,
    col,
    explode,
    lit,
    struct,
    when,
)

from tillwatch.functions.barrier import prevent_inlining
from tillwatch.operators.joins import join_null_safe, union_by_name
from tillwatch.operators.measures import (
    GroupDistinct,
    LaggedSum,
    Measure,
    RunningDistinct,
)
from tillwatch.operators.slices import BOUNDS, SLICE, Grouping, Slices, plan_slices
from tillwatch.session import run_concurrently
from tillwatch.sources.scratch import Store

Measures = Mapping[str, Measure]

_ALL = "_all_rows"
# Bitmask of a row's roles in its slice: the lowest bit marks an original row, followed by one bit per lag.
_ROLES, _OWN = "_roles", 1


def with_measures(
    df: DataFrame,
    measures: Measures,
    order: Sequence[str],
    unmerged: DataFrame | None = None,
    store: Store | None = None,
    size: int | None = None,
    after_each: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Add a column per measure. The ascending ``order`` columns must be unique within a group.

    ``df`` is read several times, so it should be a scan or a materialized table. If it is
    pre-aggregated and the measures are sums, pass its source rows as ``unmerged``; the additional
    scans then read those and the aggregation runs once. With ``store``, the carries of all groupings
    are materialized eagerly and concurrently, leaving a plan with one shuffle per grouping.
    Pass the row count as ``size``, if known, to avoid a count.
    ``after_each`` is applied after each grouping, so the measures it consumes stay out of later shuffles.
    """
    if not measures:
        return df
    groupings: dict[Grouping, dict[str, Measure]] = {}
    # Lagged sums go last: they need only the first order column, so they reuse the other measures' sort.
    for name in sorted(
        measures, key=lambda name: isinstance(measures[name], LaggedSum)
    ):
        groupings.setdefault(measures[name].by or (_ALL,), {})[name] = measures[name]
    source_df = df if unmerged is None else unmerged
    if (_ALL,) in groupings:
        df, source_df = (
            frame.withColumn(_ALL, prevent_inlining(lit(0)))
            for frame in (df, source_df)
        )
    slices = plan_slices(
        source_df,
        {
            by: _distinct_lags(group_measures)
            for by, group_measures in groupings.items()
        },
        order,
        size,
    )
    skew_aggs = {
        by: _aggregate_skewed_rows(source_df.filter(plan.is_split), groupings[by], plan)
        for by, plan in slices.items()
    }
    if store:
        stored_carries = run_concurrently(
            df.sparkSession,
            *(partial(store, carry_df) for carry_df, _ in skew_aggs.values()),
        )
        skew_aggs = {
            by: (carry_df, skew_aggs[by][1])
            for by, carry_df in zip(skew_aggs, stored_carries)
        }

    # Groupings that add few columns go first, which keeps rows narrow in the early shuffles. Repartition
    # explicitly so that windows over subgroups reuse the same shuffle.
    for step, (by, group_measures) in enumerate(
        sorted(groupings.items(), key=lambda grouping: len(grouping[1])), start=1
    ):
        if by in slices:
            df = _measure_in_slices(
                df,
                group_measures,
                slices[by],
                *skew_aggs[by],
                is_last=step == len(groupings),
            )
        else:
            windows = {
                name: measure.over(measure.value, by, order)
                for name, measure in group_measures.items()
            }
            df = df.repartition(*by).withColumns(windows)
        if after_each:
            df = after_each(df)
    return df.drop(_ALL)


def _aggregate_skewed_rows(
    skewed_df: DataFrame, measures: Measures, slices: Slices
) -> tuple[DataFrame, list[DataFrame]]:
    """Return the per-slice carries and the first occurrences of distinct values for the skewed groups."""
    partition_cols = (*slices.by, SLICE)
    contributions_df = _with_lagged_copies(
        skewed_df, _distinct_lags(measures), slices
    ).withColumns(_contributions(measures))
    first_seen_dfs = [
        _first_occurrences(skewed_df, *item, slices)
        for item in _filter_measures_by_type(measures, RunningDistinct)
    ]
    distinct_dfs = [
        _distinct_values(skewed_df, *item, slices)
        for item in _filter_measures_by_type(measures, GroupDistinct)
    ]

    aggregates = [
        measure.summarise(col(name)).alias(name) for name, measure in measures.items()
    ]
    carries = [
        measure.carry(col(name), slices.by).alias(f"_carried_{name}")
        for name, measure in measures.items()
    ]
    carry_df = (
        union_by_name([contributions_df, *first_seen_dfs, *distinct_dfs])
        .groupBy(*partition_cols)
        .agg(*aggregates)
        .select(*partition_cols, *carries)
    )
    return carry_df, first_seen_dfs


def _measure_in_slices(
    df: DataFrame,
    measures: Measures,
    slices: Slices,
    carry_df: DataFrame,
    first_seen_dfs: list[DataFrame],
    is_last: bool,
) -> DataFrame:
    """Compute the measures within each slice and combine them with the broadcast carries.

    Input values are computed after the shuffle, so shuffled rows are barely wider than without slicing.
    Distinct values are the exception if ``first_seen_dfs`` also supply them, or no later grouping needs their inputs.
    """
    partition_cols = (*slices.by, SLICE)
    contributions = _contributions(measures)
    windows = {}
    combined = {}
    for name, measure in measures.items():
        windows[name] = measure.over(col(name), partition_cols, slices.order)
        combined[name] = measure.combine(col(f"_carried_{name}"), col(name))

    distinct_inputs = {
        name: when(~slices.is_split, measures[name].value)
        for name in measures
        if name not in contributions
    }
    pre_shuffle = {
        name: value
        for name, value in distinct_inputs.items()
        if is_last or isinstance(measures[name], RunningDistinct)
    }
    post_shuffle = contributions | {
        name: value
        for name, value in distinct_inputs.items()
        if name not in pre_shuffle
    }
    union_df = union_by_name(
        [
            _with_lagged_copies(df, _distinct_lags(measures), slices).withColumns(
                pre_shuffle
            ),
            *first_seen_dfs,
        ]
    )
    windowed_df = (
        union_df.repartition(*partition_cols)
        .withColumns(post_shuffle)
        .withColumns(windows)
        .filter(_has_role(_OWN))
    )
    result_df = join_null_safe(
        windowed_df, broadcast(carry_df), partition_cols, "left"
    ).withColumns(combined)
    return result_df.drop(*set(result_df.columns).difference(df.columns, measures))


def _with_lagged_copies(
    df: DataFrame, lags: Sequence[int], slices: Slices
) -> DataFrame:
    """Assign rows to slices, add a copy for each lag that lands in another slice, and set the role bitmasks."""
    sliced_df = slices.assign(df)
    if not lags:
        return sliced_df.withColumn(_ROLES, lit(_OWN)).drop(*BOUNDS)

    roles = _lag_role_masks(lags)
    remote_roles = [
        when(slices.holds(slices.place(lag)), 0).otherwise(role)
        for lag, role in roles.items()
    ]
    sliced_df = (
        sliced_df.withColumn("_away", sum(remote_roles))
        .drop(*BOUNDS)
        .withColumnRenamed(SLICE, "_home")
    )
    all_roles = _OWN + sum(roles.values())
    remote_roles = col("_away")
    copy_masks = array_remove(
        array(all_roles - remote_roles, *map(remote_roles.bitwiseAND, roles.values())),
        0,
    )
    copies_df = sliced_df.withColumn(
        _ROLES, explode(when(remote_roles == 0, lit([all_roles])).otherwise(copy_masks))
    )
    lagged_position = coalesce(
        *(when(col(_ROLES) == role, slices.place(lag)) for lag, role in roles.items())
    )
    target_slice = when(_has_role(_OWN), col("_home")).otherwise(col(SLICE))
    return (
        slices.assign(copies_df, lagged_position)
        .withColumn(SLICE, target_slice)
        .drop("_home", "_away", *BOUNDS)
    )


def _contributions(measures: Measures) -> dict[str, Column]:
    """Return a row's contribution to each measure, given its roles. Distinct counts are handled separately."""
    roles = _lag_role_masks(_distinct_lags(measures))
    return {
        name: when(
            _has_role(roles[measure.lag] if isinstance(measure, LaggedSum) else _OWN),
            measure.value,
        )
        for name, measure in measures.items()
        if not isinstance(measure, RunningDistinct | GroupDistinct)
    }


def _lag_role_masks(lags: Sequence[int]) -> dict[int, int]:
    return {lag: _OWN << bit for bit, lag in enumerate(lags, start=1)}


def _has_role(role: int) -> Column:
    return col(_ROLES).bitwiseAND(role) != 0


def _first_occurrences(
    skewed_df: DataFrame, name: str, measure: Measure, slices: Slices
) -> DataFrame:
    """Return the first occurrence of each value in each skewed group, with its sort position and slice."""
    grouped = skewed_df.groupBy(*slices.by, measure.value.alias(name))
    first_seen_df = grouped.agg(F.min(struct(*slices.order)).alias("first"))
    return slices.assign(first_seen_df.select(*slices.by, name, "first.*"))


def _distinct_values(
    skewed_df: DataFrame, name: str, measure: Measure, slices: Slices
) -> DataFrame:
    """Return a count of 1 for each distinct value in each skewed group, assigned to the group's first slice."""
    distinct_df = skewed_df.select(*slices.by, measure.value.alias(name)).distinct()
    return distinct_df.withColumns({name: lit(1), SLICE: lit(0)})


def _filter_measures_by_type(
    measures: Measures, measure_type: type[Measure]
) -> list[tuple[str, Measure]]:
    return [
        (name, measure)
        for name, measure in measures.items()
        if isinstance(measure, measure_type)
    ]


def _distinct_lags(measures: Measures) -> list[int]:
    return sorted(
        {measure.lag for _, measure in _filter_measures_by_type(measures, LaggedSum)}
    )
