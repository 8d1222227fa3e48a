"""Median imputation unpivots only the columns that require it."""

import math

from tests.support.rows import utc_time, make_df
from tests.support.work import sum_plan_metric
from tillwatch.operators import distributions
from tillwatch.plans.feature_tables import write_imputed_features


def test_heavily_tied_median_is_verified_without_ranking(spark, monkeypatch):
    ranked_cols = []
    original_medians = distributions._medians
    monkeypatch.setattr(
        distributions,
        "_medians",
        lambda numbers: ranked_cols.extend(numbers.columns)
        or original_medians(numbers),
    )
    df = spark.range(1000).selectExpr(
        "id", "id % 2 AS even", "if(id < 100, NULL, int(id % 10 > 0)) AS flag"
    )
    medians = distributions.exact_medians(df, df.columns, 1000)
    assert medians == {"id": (499.5, 1000), "even": (0.5, 1000), "flag": (1, 900)}
    assert ranked_cols == ["id", "even"]


def test_median_candidate_matching_only_one_middle_value_is_rejected(spark):
    df = spark.range(4).selectExpr("double(id % 2) AS low", "double(id % 2) AS high")
    assert all(
        math.isnan(median)
        for median, _ in distributions._verify_medians(
            df, {"low": 0.0, "high": 1.0}
        ).values()
    )


def test_only_columns_with_missing_values_are_scanned_for_imputed_cells(spark, folder):
    schema = "payment_id long, payment_date timestamp, gappy double, whole double, flag tinyint"
    df = make_df(
        spark, schema, [(n, utc_time("2024-08-01"), n or None, n, 1) for n in range(4)]
    )
    imputed_cells_df = write_imputed_features(df, f"{folder}/gappy")
    assert imputed_cells_df.collect() == [(0, "gappy", "train", 2.0, 3)]
    assert sum_plan_metric(imputed_cells_df, "Generate", "numOutputRows") == 4
    assert write_imputed_features(df.drop("gappy"), f"{folder}/whole").collect() == []
