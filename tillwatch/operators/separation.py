"""Univariate statistics that measure how well each feature separates fraud from legitimate payments.

Each operator tests all its columns in a single aggregation, with partial aggregation before the shuffle.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    coalesce,
    col,
    count_if,
    greatest,
    isnotnull,
    isnull,
    lit,
    nanvl,
    row_number,
    try_divide,
    var_pop,
    when,
)

from tillwatch.functions.metrics import class_counts, confusion_counts
from tillwatch.functions.tails import chi_square_tail, f_tail
from tillwatch.operators.melting import (
    FEATURE,
    PLACE,
    VALUE,
    column_name,
    with_all_features,
    melt,
)
from tillwatch.schema import LABEL

RANK = "feature_rank"


def anova(df: DataFrame, columns: Sequence[str], skip_nulls: bool = False) -> DataFrame:
    """Compute the class means and a two-group one-way ANOVA F-test for each numeric column.

    The statistic is null if a class is empty, there are fewer than three values, or all values
    are equal. It is also null if the column contains a null, unless ``skip_nulls`` is set. It is
    infinite if the values vary between the classes but not within them.
    """
    class_stats = (
        melt(df, columns, "double", LABEL)
        .groupBy(PLACE, LABEL)
        .agg(
            count_if(isnull(VALUE)).alias("nulls"),
            F.count(VALUE).alias("n"),
            avg(VALUE).alias("mean"),
            var_pop(VALUE).alias("variance"),
            F.min(VALUE).alias("lowest"),
            F.max(VALUE).alias("highest"),
        )
    )
    has_variance = col("lowest") < col("highest")
    summary = class_stats.groupBy(PLACE).agg(
        *_pivot_by_class("n"),
        *_pivot_by_class("mean"),
        F.sum("nulls").alias("nulls"),
        F.sum(when(has_variance, col("n") * col("variance")).otherwise(0.0)).alias(
            "within"
        ),
        (F.min("lowest") < F.max("highest")).alias("varies"),
    )

    n_fraud = col("n_fraud")
    n_legit = col("n_legit")
    dof = n_fraud + n_legit - 2
    mean_diff = F.abs(col("mean_fraud") - col("mean_legit"))
    ss_between = n_fraud / (n_fraud + n_legit) * n_legit * mean_diff * mean_diff
    is_testable = (
        col("varies")
        & mean_diff.isNotNull()
        & (dof > 0)
        & ((col("nulls") == 0) | skip_nulls)
    )
    statistic = when(
        is_testable, coalesce(try_divide(ss_between * dof, "within"), lit(math.inf))
    )
    return (
        with_all_features(summary, columns)
        .fillna(0, ["n_fraud", "n_legit"])
        .withColumns({"diff_abs": mean_diff, "statistic": statistic})
        .withColumn("p_value", f_tail(col("statistic"), dof))
        .drop("nulls", "within", "varies")
    )


def class_means(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the class means and their absolute difference for each numeric column, ignoring nulls."""
    return anova(df, columns).select(FEATURE, "mean_fraud", "mean_legit", "diff_abs")


def contingency_table(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return class counts and frauds expected under independence, per categorical column and non-null level."""
    payments = col("payments")
    frauds = col("frauds")
    return _levels_with_totals(
        melt(df, columns, "string", LABEL).filter(isnotnull(VALUE))
    ).select(
        column_name(columns),
        col(VALUE).alias("level"),
        (payments - frauds).alias("legit_rows"),
        frauds.alias("fraud_rows"),
        (frauds / payments).alias("fraud_rate"),
        (payments * col("overall_rate")).alias("expected_frauds"),
    )


def chi_square(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Run Pearson's chi-square test of each categorical column's non-null levels against the label.

    Yates's correction is applied to 2x2 tables. Unlike the test, ``unique_levels`` counts null as a level.
    """
    payments = col("payments")
    rate = col("overall_rate")
    dof = col("dof")
    # A level's two cells deviate equally from their expected counts, so one term covers both.
    deviation = F.abs(col("frauds") - payments * rate)
    deviation = when(dof == 1, greatest(deviation - 0.5, lit(0.0))).otherwise(deviation)
    term = when(
        dof > 0, deviation * deviation / (payments * rate * (1 - rate))
    ).otherwise(0.0)
    summary = (
        _levels_with_totals(melt(df, columns, "string", LABEL))
        .groupBy(PLACE)
        .agg(
            F.sum(when(col(VALUE).isNotNull(), term)).alias("statistic"),
            F.max(dof).alias("dof"),
            F.count("*").alias("unique_levels"),
        )
    )
    return with_all_features(summary, columns).select(
        FEATURE,
        "statistic",
        "dof",
        chi_square_tail(col("statistic"), dof).alias("p_value"),
        coalesce("unique_levels", lit(0)).alias("unique_levels"),
    )


def flag_contrast(df: DataFrame, flags: Sequence[str]) -> DataFrame:
    """Compare how often each 0/1 flag is set on fraudulent versus legitimate payments."""
    counts = (
        melt(df, flags, "bigint", LABEL)
        .groupBy(PLACE)
        .agg(*confusion_counts(col(VALUE) == 1))
    )
    flagged_frauds = col("tp")
    flagged_legit = col("fp")
    fraud_share = try_divide(flagged_frauds, flagged_frauds + col("fn"))
    legit_share = try_divide(flagged_legit, flagged_legit + col("tn"))
    return (
        with_all_features(counts, flags)
        .fillna(0)
        .select(
            FEATURE,
            flagged_frauds.alias("flagged_frauds"),
            flagged_legit.alias("flagged_legit"),
            fraud_share.alias("fraud_share"),
            legit_share.alias("legit_share"),
            try_divide(fraud_share, legit_share).alias("share_ratio"),
            try_divide(flagged_frauds, flagged_frauds + flagged_legit).alias(
                "flagged_fraud_rate"
            ),
        )
    )


def rank_features(feature_stats: DataFrame, by: str = "statistic") -> DataFrame:
    """Rank features (one row each) in descending order of ``by``, with nulls and NaNs last and ties broken by name."""
    sort_order = nanvl(by, lit(None)).desc_nulls_last()
    return feature_stats.withColumn(
        RANK, row_number().over(Window.orderBy(sort_order, FEATURE))
    )


def top_features(ranking: DataFrame, count: int) -> DataFrame:
    """Return the top ``count`` features in rank order."""
    return ranking.filter(col(RANK) <= count).orderBy(RANK)


def _pivot_by_class(name: str) -> list[Column]:
    return [
        F.max(when(col(LABEL) == label, col(name))).alias(f"{name}_{suffix}")
        for label, suffix in ((1, "fraud"), (0, "legit"))
    ]


def _levels_with_totals(melted: DataFrame) -> DataFrame:
    levels = melted.groupBy(PLACE, VALUE).agg(*class_counts())
    is_not_null = col(VALUE).isNotNull()
    frauds, payments = (
        F.sum(when(is_not_null, col(name))) for name in ("frauds", "payments")
    )
    has_both_labels = ((frauds > 0) & (frauds < payments)).cast("bigint")
    totals = levels.groupBy(PLACE).agg(
        (frauds / payments).alias("overall_rate"),
        ((F.count(VALUE) - 1) * has_both_labels).alias("dof"),
    )
    # Safe to broadcast: the totals have one row per column, regardless of cardinality.
    return levels.join(broadcast(totals), PLACE)
