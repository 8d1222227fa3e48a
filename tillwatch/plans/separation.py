"""Ranking a feature table's columns by how well they separate fraud from legitimate payments."""

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import DoubleType, IntegerType, LongType, StringType

from tillwatch.operators.distributions import box_stats
from tillwatch.operators.joins import union_by_name
from tillwatch.operators.melting import FEATURE
from tillwatch.operators.payments import columns_of_type
from tillwatch.operators.profiling import class_distribution
from tillwatch.operators.separation import (
    RANK,
    anova,
    chi_square,
    rank_features,
    top_features,
)
from tillwatch.plans.feature_tables import read_features
from tillwatch.schema import ID, LABEL, MERCHANT, TIME
from tillwatch.session import run_concurrently
from tillwatch.sources.files import write_csv
from tillwatch.sources.filesystem import publishing
from tillwatch.sources.reports import JobResult, collect_records, write_report
from tillwatch.sources.scratch import materialize

NON_FEATURE_COLUMNS = (ID, TIME, LABEL, MERCHANT)

_ENTITY_COUNT_PATTERN = re.compile(r"_total_txn_count$|_unique_")
_CLASS_MEANS = ("mean_fraud", "mean_legit", "diff_abs")


def measurement_columns(features: DataFrame) -> list[str]:
    """Return the numeric columns for the default ranking, excluding flags, date parts and entity counts."""
    numeric_columns = columns_of_type(
        features, IntegerType | LongType | DoubleType, NON_FEATURE_COLUMNS
    )
    return [name for name in numeric_columns if not _ENTITY_COUNT_PATTERN.search(name)]


def rank_measurements(features: DataFrame) -> DataFrame:
    """Rank the default numeric features by ANOVA F-statistic."""
    return rank_features(anova(features, measurement_columns(features)))


def top_feature_box_stats(
    features: DataFrame, ranking: DataFrame, top_n: int = 6
) -> DataFrame:
    """Compute per-class box plot statistics for the top-ranked features."""
    return box_stats(
        features, [row[FEATURE] for row in top_features(ranking, top_n).collect()]
    )


def analyse_separation(
    spark: SparkSession, features_path: str, output: str
) -> JobResult:
    """Rank numeric features by ANOVA and categorical features by chi-square.

    Writes ``anova_ranking``, ``chi_square_ranking`` and ``box_stats`` to ``output`` as CSV, along
    with a report of the class distribution and the top features. Returns both rankings.
    """
    features = read_features(spark, features_path)

    def rank_numeric_features(staging_dir: str) -> DataFrame:
        ranking = materialize(rank_measurements(features))
        _write_ranking(
            ranking, f"{staging_dir}/anova_ranking", "F_statistic", *_CLASS_MEANS
        )
        write_csv(
            top_feature_box_stats(features, ranking).repartition(1),
            f"{staging_dir}/box_stats",
        )
        return ranking.withColumn("test_name", lit("anova"))

    def rank_categorical_features(staging_dir: str) -> DataFrame:
        test_results = chi_square(
            features, columns_of_type(features, StringType, NON_FEATURE_COLUMNS)
        )
        ranking = materialize(rank_features(test_results))
        _write_ranking(
            ranking,
            f"{staging_dir}/chi_square_ranking",
            "Chi2_statistic",
            "unique_levels",
        )
        return ranking.withColumn("test_name", lit("chi_square"))

    with publishing(spark, output) as staging_dir:
        numeric_ranking, categorical_ranking = run_concurrently(
            spark,
            lambda: rank_numeric_features(staging_dir),
            lambda: rank_categorical_features(staging_dir),
        )
        summary_columns = (RANK, FEATURE, "statistic", "p_value")
        report = {
            "classes": collect_records(class_distribution(features).orderBy(LABEL)),
            "top_numeric_features": collect_records(
                top_features(numeric_ranking, 15).select(*summary_columns)
            ),
            "top_text_features": collect_records(
                top_features(categorical_ranking, 5).select(*summary_columns)
            ),
        }
        write_report(spark, staging_dir, report)
    columns = (
        "test_name",
        FEATURE,
        RANK,
        "statistic",
        "p_value",
        *_CLASS_MEANS,
        "unique_levels",
    )
    return JobResult(
        union_by_name([numeric_ranking, categorical_ranking]).select(*columns), report
    )


def _write_ranking(
    ranking: DataFrame, path: str, statistic_alias: str, *extra_columns: str
) -> None:
    """Write a single CSV file sorted by rank. A ranking has only one row per feature, so it fits in one partition."""
    sorted_ranking = ranking.coalesce(1).sortWithinPartitions(RANK)
    write_csv(
        sorted_ranking.select(
            FEATURE, col("statistic").alias(statistic_alias), "p_value", *extra_columns
        ),
        path,
    )
