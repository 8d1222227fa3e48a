"""Tests for PR curves, thresholds, decision reports and validation checks using hand-computed cases."""

import pytest
from pyspark.sql.functions import lit

from tests.support.compare import run_sql, run_reference_query
from tests.support.rows import (
    utc_time,
    collect_dicts,
    make_df,
    collect_by_key,
    make_payment,
    payments,
)
from tillwatch.functions.metrics import (
    Costs,
    binary_metrics,
    financial_impact,
    operational_impact,
)
from tillwatch.functions.numbers import rate_is_stable
from tillwatch.operators import curves
from tillwatch.operators.validation import HoldoutLimits, validate_split
from tillwatch.plans.thresholds import optimize_precision, report_business_impact
from tillwatch.queries import evaluation, operations, validation
from tillwatch.schema import LABEL, SCORE, SCORE_LOG
from tillwatch.sources.files import write_csv

EXAMPLE_SCORES = [
    (0.9, 1),
    (0.8, 1),
    (0.8, 0),
    (0.6, 1),
    (0.4, 0),
    (0.3, 0),
    (0.2, 1),
    (0.1, 0),
    (None, 1),
]


def scores(spark, rows):
    return make_df(spark, f"{SCORE} double, {LABEL} bigint", rows)


def test_pr_curve_and_average_precision(spark):
    points = collect_dicts(
        curves.pr_curve(scores(spark, EXAMPLE_SCORES)).orderBy("tp", "fp")
    )
    assert [row["threshold"] for row in points] == [
        None,
        0.9,
        0.8,
        0.6,
        0.4,
        0.3,
        0.2,
        0.1,
    ]
    assert [row["precision"] for row in points] == [
        1,
        1,
        2 / 3,
        3 / 4,
        3 / 5,
        1 / 2,
        4 / 7,
        1 / 2,
    ]
    assert [row["recall"] for row in points] == [
        0,
        1 / 4,
        1 / 2,
        3 / 4,
        3 / 4,
        3 / 4,
        1,
        1,
    ]
    assert curves.average_precision(scores(spark, EXAMPLE_SCORES)).first() == (
        8,
        4,
        pytest.approx(0.747024),
    )


@pytest.mark.parametrize(
    ("rows", "target", "expected"),
    [
        (EXAMPLE_SCORES, 0.70, (0.6, True, 3, 1)),
        (EXAMPLE_SCORES, 0.60, (0.4, True, 3, 2)),
        ([(0.9, 1)] * 7 + [(0.9, 0)] * 3, 0.70, (0.9, True, 7, 3)),
        ([(0.9, 0), (0.2, 1)], 0.70, (0.5, False, 0, 1)),
        ([], 0.70, (0.5, False, 0, 0)),
    ],
)
def test_threshold_for_precision(spark, rows, target, expected):
    threshold_df = curves.threshold_for_precision(scores(spark, rows), target)
    assert threshold_df.select("threshold", "target_met", "tp", "fp").collect() == [
        expected
    ]


@pytest.mark.parametrize(
    ("rows", "expected"),
    [(EXAMPLE_SCORES, [0.6]), ([(0.9, 0), (0.2, 0)], [0.2]), ([], [])],
)
def test_best_f1_breaks_ties_by_lowest_threshold(spark, rows, expected):
    assert [
        row["threshold"]
        for row in curves.best_f1_threshold(scores(spark, rows)).collect()
    ] == expected


def test_impact_metrics_from_confusion_matrix(spark):
    metrics = {
        **binary_metrics(),
        **operational_impact(),
        **financial_impact(Costs(1000, 10)),
    }
    counts_df = make_df(
        spark, "tp bigint, fp bigint, fn bigint, tn bigint", [(30, 10, 20, 990)]
    )
    assert counts_df.withColumns(metrics).select(*metrics).first().asDict() == {
        "precision": 0.75,
        "recall": 0.6,
        "f1": 2 / 3,
        "review_queue": 40,
        "missed_share": 0.4,
        "false_positive_rate": 0.01,
        "fraud_prevented": 30_000,
        "fraud_missed": 20_000,
        "review_cost": 400,
        "savings_vs_no_model": 29_600,
        "net_benefit": 9_600,
    }


@pytest.mark.parametrize(
    ("frauds", "stable"),
    [(13 * 10**10, False), (13 * 10**10 - 1, True), (7 * 10**10, False)],
)
def test_rate_stability_is_exact_at_boundary_for_large_counts(spark, frauds, stable):
    row_count = lit(10**13)
    is_stable = rate_is_stable((lit(10**11), row_count), (lit(frauds), row_count), 0.3)
    assert spark.range(1).select(is_stable).first()[0] is stable


def test_optimizing_csv_predictions_preserves_score_and_timestamp_precision(
    spark, folder
):
    timestamp = utc_time("2024-09-08 03:30:00.000001")
    rows = [
        (n, timestamp, label, score and score / 3, n % 2)
        for n, (score, label) in enumerate(EXAMPLE_SCORES)
    ]
    write_csv(make_df(spark, SCORE_LOG, rows), f"{folder}/baseline")
    optimized_df, report = optimize_precision(
        spark, f"{folder}/baseline", f"{folder}/optimized"
    )

    assert [
        tuple(row.values())[:5]
        for _, row in sorted(collect_by_key(optimized_df).items())
    ] == rows[:-1]
    assert (report["threshold"], report["precision"], report["recall"]) == (
        0.6 / 3,
        0.75,
        0.75,
    )
    assert (len(report["change"]), len(report["other_thresholds"])) == (7, 7)
    prediction_paths = f"{folder}/baseline", f"{folder}/optimized/predictions"
    impact_df = report_business_impact(spark, *prediction_paths, Costs(10, 1))
    assert dict(impact_df.select("policy", "net_benefit").collect()) == {
        "baseline": -4,
        "optimized": 16,
    }


def test_threshold_is_evaluated_on_payments_after_tuning_cutoff(spark, folder):
    tuning_rows = [
        (n, utc_time("2024-09-01"), label, score, 0)
        for n, (score, label) in enumerate(EXAMPLE_SCORES)
    ]
    holdout_rows = [(100 + n, utc_time("2024-09-20"), 0, 0.7, 0) for n in range(5)]
    make_df(spark, SCORE_LOG, tuning_rows + holdout_rows).write.parquet(
        f"{folder}/baseline"
    )
    optimized_df, report = optimize_precision(
        spark, f"{folder}/baseline", f"{folder}/out", tune_before="2024-09-15"
    )
    metrics = {row["metric"]: row["optimized"] for row in report["change"]}
    assert (
        report["threshold"],
        metrics["tp"],
        metrics["fp"],
        optimized_df.count(),
    ) == (0.6, 0, 5, 13)


@pytest.mark.parametrize("tables", ["awkward_dir", "medium_dir"])
def test_approximate_curve_points_lie_on_exact_curve(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    exact = {
        row["threshold"]: row
        for row in run_reference_query("precision_recall_curve", data_dir).to_pylist()
    }
    points = collect_by_key(
        evaluation.approx_precision_recall_curve(spark, data_dir), "recall_percent"
    )
    assert sorted(points) == list(range(1, 101))
    for percent, point in points.items():
        assert exact[point["threshold"]].items() <= point.items()
        tp_above = max(
            row["tp"]
            for score, row in exact.items()
            if score is None or score > point["threshold"]
        )
        assert tp_above - 1 <= percent / 100 * point["frauds"] <= point["tp"] + 1


def test_approximate_curve_is_empty_without_frauds(spark):
    assert curves.approx_pr_curve(scores(spark, [(0.5, 0)])).isEmpty()


@pytest.mark.parametrize("tables", ["awkward_dir", "medium_dir"])
def test_daily_latency(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    calls = run_sql("SELECT DISTINCT * FROM shadow_log", data_dir).to_pandas()
    calls_by_day = dict(
        list(calls.groupby(calls["logged_at"].dt.tz_convert("UTC").dt.date))
    )
    summary = collect_by_key(operations.shadow_latency(spark, data_dir), "log_date")
    assert summary.keys() == calls_by_day.keys()
    for day, row in summary.items():
        latencies = calls_by_day[day]["latency_ms"].dropna()
        expected_counts = (
            len(calls_by_day[day]),
            calls_by_day[day][SCORE].isna().sum(),
            (latencies >= 100).sum(),
        )
        assert (row["calls"], row["failed_calls"], row["slow_calls"]) == expected_counts
        for percentile in (50, 95, 99):
            estimate = row[f"p{percentile}_ms"]
            rank = percentile / 100 * len(latencies)
            assert (estimate is None) == latencies.empty
            if estimate is not None:
                assert (
                    (latencies < estimate).sum() - 1
                    <= rank
                    <= (latencies <= estimate).sum() + 1
                )


def test_failed_checks_are_reported_not_raised(spark):
    timestamps = ["2024-08-31 10:00:00", "2024-09-01 00:00:00", "2024-09-02 17:59:00"]
    payments_df = payments(
        spark,
        [make_payment(n, timestamp, label=1) for n, timestamp in enumerate(timestamps)],
    )

    def run_checks(**options):
        validation_df = validate_split(payments_df, **options)
        return validation_df.select(
            "gap_hours", "test_days", "adequate", "stable", "valid"
        ).first()

    assert run_checks() == (14, 1, True, True, True)
    assert run_checks(limits=HoldoutLimits(min_days=2)) == (14, 1, False, True, False)
    assert run_checks(cutoff="2030-01-01") == (None, None, False, False, False)


def test_checklist_flags_leakage_from_full_table_profiles(spark, small_dir):
    checklist = collect_by_key(
        validation.holdout_checklist(spark, small_dir), "check_name"
    )
    (split,) = run_reference_query("validate_out_of_time", small_dir).to_pylist()
    assert all(
        checklist[check]["passed"] == split[check]
        for check in ("no_overlap", "adequate", "stable")
    )
    assert (checklist["no_leakage"]["value"], checklist["no_leakage"]["passed"]) == (
        8,
        False,
    )
    assert not any(row["valid"] for row in checklist.values())
