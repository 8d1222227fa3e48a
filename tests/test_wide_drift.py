"""Tests for numeric drift when the column count exceeds the per-task sketch limit."""

from tests.support.rows import collect_by_key
from tests.support.work import sum_plan_metric
from tillwatch.operators.validation import numeric_drift


def test_wide_drift_avoids_sort_based_aggregation_fallback(spark):
    columns = {f"x{n}": f"{n} + id % 2 * {n % 2}" for n in range(70)}
    date_sql = "concat('2024-0', 8 + id % 2, '-10 00:00:00') AS payment_date"
    df = spark.range(20, numPartitions=1).selectExpr(
        date_sql, *(f"{sql} AS {name}" for name, sql in columns.items())
    )
    drift_df = numeric_drift(df, list(columns), steps=10)
    assert sum_plan_metric(drift_df, "ObjectHashAggregate", "numTasksFallBacked") == 0
    actual = {
        name: (row["train_values"], row["shift"])
        for name, row in collect_by_key(drift_df, "feature").items()
    }
    assert actual == {name: (10, n % 2) for n, name in enumerate(columns)}
