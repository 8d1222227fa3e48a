"""Validate a holdout set for model evaluation by checking temporal separation, stability and data leakage."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_union,
    avg,
    bool_and,
    broadcast,
    coalesce,
    col,
    count_if,
    expr,
    greatest,
    inline,
    isnull,
    least,
    lit,
    percentile_approx,
    row_number,
    size,
    struct,
    transform,
    try_divide,
    when,
)
from pyspark.sql.types import FractionalType

from tillwatch.functions.metrics import RATE_TOLERANCE
from tillwatch.functions.numbers import rate_change, rate_is_stable, sum_or_zero
from tillwatch.functions.times import TimestampLike, hours_between, whole_days_between
from tillwatch.operators.joins import join_null_safe, union_by_name
from tillwatch.operators.melting import FEATURE, PLACE, VALUE, with_all_features, melt
from tillwatch.operators.payments import (
    TEST,
    TRAIN,
    columns_of_type,
    filter_valid_time,
    parse_time,
    train_test_label,
    time_split,
)
from tillwatch.schema import DEFAULT_CUTOFF, ID, LABEL, MERCHANT, TIME

_SPLIT_COUNT_COLUMNS = ["train_rows", "train_frauds", "test_rows", "test_frauds"]
# Once a task holds 128 sketches it sorts and spills its remaining input. Each column needs one sketch per split.
_SKETCH_COLUMNS_PER_SCAN = 40


@dataclass(frozen=True)
class HoldoutLimits:
    """A holdout's minimum duration, minimum fraud count and allowed relative change in fraud rate."""

    min_days: int = 1
    min_frauds: int = 1
    rate_tolerance: float = RATE_TOLERANCE


def split_summary(
    payments: DataFrame, cutoff: TimestampLike = DEFAULT_CUTOFF
) -> DataFrame:
    """Return one row with each split's time range, counts and fraud rate, plus the number of unparseable timestamps."""
    aggregates = []
    for split in (TRAIN, TEST):
        in_split = train_test_label(cutoff) == split
        aggregates += [
            F.min(when(in_split, col(TIME))).alias(f"{split}_first"),
            F.max(when(in_split, col(TIME))).alias(f"{split}_last"),
            *_split_counts(split, cutoff),
            avg(when(in_split, col(LABEL))).alias(f"{split}_fraud_rate"),
        ]
    return parse_time(payments).agg(
        *aggregates, count_if(isnull(TIME)).alias("unreadable_rows")
    )


def temporal_separation(summary: DataFrame) -> DataFrame:
    """Add the train/test gap in hours to a split summary, and whether train ends before test starts."""
    gap = hours_between("train_last", "test_first")
    return summary.withColumns(
        {"gap_hours": gap, "no_overlap": _null_to_false(gap > 0)}
    )


def holdout_profile(
    summary: DataFrame, limits: HoldoutLimits = HoldoutLimits()
) -> DataFrame:
    """Add the holdout's duration in whole days, its daily averages, and whether it meets the minimums in ``limits``."""
    days = whole_days_between("test_first", "test_last")
    is_adequate = (days >= limits.min_days) & (col("test_frauds") >= limits.min_frauds)
    return summary.withColumns(
        {
            "test_days": days,
            "daily_payments": try_divide("test_rows", days),
            "daily_frauds": try_divide("test_frauds", days),
            "adequate": _null_to_false(is_adequate),
        }
    )


def label_stability(summary: DataFrame, tolerance: float = RATE_TOLERANCE) -> DataFrame:
    """Add the relative change in fraud rate from train to test, and whether it is within ``tolerance``."""
    train_counts, test_counts = (
        (col(f"{split}_frauds"), col(f"{split}_rows")) for split in (TRAIN, TEST)
    )
    is_stable = _null_to_false(rate_is_stable(train_counts, test_counts, tolerance))
    return summary.withColumns(
        {"relative_change": rate_change(train_counts, test_counts), "stable": is_stable}
    )


def validate_split(
    payments: DataFrame,
    cutoff: TimestampLike = DEFAULT_CUTOFF,
    limits: HoldoutLimits = HoldoutLimits(),
) -> DataFrame:
    """Return one row with the split statistics, the three check results and an overall ``valid`` flag."""
    checks = ["no_overlap", "adequate", "stable"]
    results = (
        split_summary(payments, cutoff)
        .transform(temporal_separation)
        .transform(holdout_profile, limits)
        .transform(label_stability, limits.rate_tolerance)
    )
    return results.select(
        *results.drop(*checks).columns, *checks, least(*checks).alias("valid")
    )


def leakage_audit(
    payments: DataFrame,
    build_features: Callable[[DataFrame], DataFrame],
    cutoff: TimestampLike = DEFAULT_CUTOFF,
    tolerance: float = 1e-5,
) -> DataFrame:
    """For each column ``build_features`` adds, count the training values that change when the holdout is included."""
    train_df, _ = time_split(payments, cutoff)
    without_holdout = build_features(train_df)
    with_holdout = build_features(payments)
    features = [
        name for name in without_holdout.columns if name not in payments.columns
    ]
    fractional_columns = columns_of_type(without_holdout, FractionalType)

    def count_changed(name: str) -> Column:
        a = col(f"blind.{name}")
        b = col(f"informed.{name}")
        differs = ~a.eqNullSafe(b)
        if name in fractional_columns:
            max_diff = tolerance * greatest(lit(1.0), F.abs(a), F.abs(b))
            differs &= coalesce(F.abs(a - b) > max_diff, lit(True))
        return count_if(differs).alias(name)

    return (
        without_holdout.alias("blind")
        .join(with_holdout.alias("informed"), ID)
        .agg(F.count("*").alias("compared_rows"), *map(count_changed, features))
        .unpivot("compared_rows", features, FEATURE, "changed_rows")
        .select(
            FEATURE,
            "compared_rows",
            "changed_rows",
            (col("changed_rows") > 0).alias("leaks"),
        )
    )


def build_checklist(split_results: DataFrame, audit: DataFrame) -> DataFrame:
    """Combine split validation results and a leakage audit into one row per check, with an overall ``valid`` flag."""
    measure_by_check = {
        "no_overlap": "gap_hours",
        "adequate": "test_days",
        "stable": "relative_change",
    }
    leaks = audit.agg(count_if("leaks").alias("leaking_features"))
    leaks = leaks.withColumn("no_leakage", col("leaking_features") == 0)

    def build_check_struct(check: str, measure: str) -> Column:
        return struct(
            lit(check).alias("check_name"),
            lit(measure).alias("measure"),
            col(measure).cast("double").alias("value"),
            col(check).alias("passed"),
        )

    checklist = split_results.select(
        inline(
            array(*[build_check_struct(*check) for check in measure_by_check.items()])
        )
    )
    checklist = checklist.union(
        leaks.select(
            inline(array(build_check_struct("no_leakage", "leaking_features")))
        )
    )
    return checklist.withColumn("valid", bool_and("passed").over(Window.partitionBy()))


def get_earliest_rows(df: DataFrame, count: int = 1000) -> DataFrame:
    """Return the first ``count`` rows by time, then id, with a 1-based ``row_no``. Expects valid timestamps."""
    earliest = df.orderBy(TIME, ID).limit(count)
    return earliest.withColumn("row_no", row_number().over(Window.orderBy(TIME, ID)))


def merchant_stability(
    payments: DataFrame,
    merchants: DataFrame,
    cutoff: TimestampLike = DEFAULT_CUTOFF,
    tolerance: float = RATE_TOLERANCE,
) -> DataFrame:
    """Check fraud rate stability for every merchant that is in ``merchants`` or has payments."""
    counts = filter_valid_time(payments).groupBy(MERCHANT)
    counts = counts.agg(*_split_counts(TRAIN, cutoff), *_split_counts(TEST, cutoff))
    change = col("relative_change")
    status = (
        when(change.isNull(), "unknown")
        .when(col("stable"), "stable")
        .when(change > 0, "rising")
        .otherwise("falling")
    )
    return (
        join_null_safe(
            merchants.select(MERCHANT, "merchant_segment"), counts, [MERCHANT], "full"
        )
        .fillna(0, _SPLIT_COUNT_COLUMNS)
        .transform(label_stability, tolerance)
        .withColumn("status", status)
        .drop("stable")
    )


def category_drift(
    payments: DataFrame, columns: Sequence[str], cutoff: TimestampLike = DEFAULT_CUTOFF
) -> DataFrame:
    """Count levels unseen in training and compute the train/test total variation distance per categorical column."""
    in_test = col("in_test")
    train_count = col(TRAIN)
    test_count = col(TEST)
    with_split = filter_valid_time(payments).withColumn(
        "in_test", train_test_label(cutoff) == TEST
    )
    levels = (
        melt(with_split, columns, "string", in_test)
        .groupBy(PLACE, VALUE)
        .agg(count_if(~in_test).alias(TRAIN), count_if(in_test).alias(TEST))
    )
    totals = levels.groupBy(PLACE).agg(
        F.sum(train_count).alias("train_rows"), F.sum(test_count).alias("test_rows")
    )
    share_diff = F.abs(
        try_divide(train_count, "train_rows") - try_divide(test_count, "test_rows")
    )
    # Safe to broadcast: the totals have one row per column.
    summary = (
        levels.join(broadcast(totals), PLACE)
        .groupBy(PLACE)
        .agg(
            count_if(train_count > 0).alias("train_levels"),
            count_if(test_count > 0).alias("test_levels"),
            count_if(train_count == 0).alias("unseen_levels"),
            sum_or_zero(when(train_count == 0, test_count)).alias("unseen_rows"),
            F.sum(share_diff / 2).alias("shift"),
        )
        .withColumn("shift", when(col("shift") > 1, 1.0).otherwise(col("shift")))
    )
    count_columns = ["train_levels", "test_levels", "unseen_levels", "unseen_rows"]
    return with_all_features(summary, columns).fillna(0, count_columns)


def numeric_drift(
    df: DataFrame,
    columns: Sequence[str],
    cutoff: TimestampLike = DEFAULT_CUTOFF,
    steps: int = 1000,
) -> DataFrame:
    """Compute each split's non-null count and null rate, and the Kolmogorov-Smirnov ``shift``, per numeric column.

    Each split is reduced to ``steps`` quantiles using mergeable sketches, so the error in ``shift``
    is at most 3 / ``steps``. Values are rounded to five decimals so that floating-point noise does
    not break ties. Each scan reads only a few dozen columns, so ``df`` should be materialized.
    """
    rounded_columns = {
        name: F.round(name, 5)
        for name in columns_of_type(df.select(*columns), FractionalType)
    }
    rounded = filter_valid_time(df).withColumns(rounded_columns)
    probabilities = expr(
        f"array({', '.join(f'{(step + 0.5) / steps}D' for step in range(steps))})"
    )

    def sketch_column_batch(offset: int) -> DataFrame:
        melted = melt(
            rounded,
            columns[offset : offset + _SKETCH_COLUMNS_PER_SCAN],
            "double",
            train_test_label(cutoff).alias("side"),
        )
        return melted.groupBy((col(PLACE) + offset).alias(PLACE), "side").agg(
            F.count(VALUE).alias("values"),
            avg(isnull(VALUE).cast("int")).alias("null_share"),
            percentile_approx(VALUE, probabilities, steps).alias("quantiles"),
        )

    split_stats = union_by_name(
        map(
            sketch_column_batch,
            range(0, max(len(columns), 1), _SKETCH_COLUMNS_PER_SCAN),
        )
    )
    measures = [
        F.max(when(col("side") == split, col(name))).alias(f"{split}_{name}")
        for name in ("values", "null_share", "quantiles")
        for split in (TRAIN, TEST)
    ]

    def cdf_difference(threshold: Column) -> Column:
        train_count, test_count = (
            size(F.filter(f"{split}_quantiles", lambda quantile: quantile <= threshold))
            for split in (TRAIN, TEST)
        )
        return F.abs(train_count - test_count) / steps

    ks_statistic = array_max(
        transform(array_union("train_quantiles", "test_quantiles"), cdf_difference)
    )
    summary = (
        split_stats.groupBy(PLACE)
        .agg(*measures)
        .withColumn("shift", ks_statistic)
        .drop("train_quantiles", "test_quantiles")
    )
    return with_all_features(summary, columns).fillna(
        0, ["train_values", "test_values"]
    )


def _split_counts(split: str, cutoff: TimestampLike) -> list[Column]:
    in_split = train_test_label(cutoff) == split
    return [
        count_if(in_split).alias(f"{split}_rows"),
        count_if(in_split & (col(LABEL) == 1)).alias(f"{split}_frauds"),
    ]


def _null_to_false(check: Column) -> Column:
    """Treat a check that could not be evaluated (null) as failed."""
    return coalesce(check, lit(False))
