"""Tests for training, scoring and related jobs, evaluated on holdout payments."""

import inspect
import json
from datetime import date
from functools import partial
from itertools import groupby
from pathlib import Path
from statistics import fmean

import pytest
from pyspark.sql.functions import col, isnotnull, lit, when

from tests.support.compare import assert_same_rows, run_reference_query
from tests.support.quality import (
    average_precision,
    reference_threshold_curve,
    lift,
    precision_threshold,
)
from tests.support.rows import (
    column,
    collect_dicts,
    get_file_mtimes,
    make_df,
    collect_by_key,
)
from tests.support.settings import with_settings
from tillwatch.cli import main
from tillwatch.features.tables import BASE
from tillwatch.models.boosting import (
    BoostingSettings,
    ClassBalance,
    FittingRows,
    sample_training_rows,
    train_model,
)
from tillwatch.models.calibration import CALIBRATED, calibrate, fit_calibration
from tillwatch.models.encoding import MAX_BROADCAST_BYTES_CONF, Encoding
from tillwatch.models.fallback import ResilientScorer
from tillwatch.models.inspection import importance_table, learning_curve
from tillwatch.operators.payments import time_split
from tillwatch.plans import thresholds
from tillwatch.plans.end_to_end import run_pipeline
from tillwatch.queries import models, streams
from tillwatch.queries.inputs import materialize_features, read_table
from tillwatch.schema import ID, LABEL, SCORE
from tillwatch.session import run_concurrently
from tillwatch.sources.reports import write_report

# Enough trees to exercise a job. The quality of a larger model is checked once, below.
FAST_SETTINGS = BoostingSettings(rounds=3)
# The learning rate is high enough for six trees to produce scores above the block threshold.
HIGH_LEARNING_RATE_SETTINGS = BoostingSettings(rounds=6, learning_rate=1.0)


def assert_all_routes(rows, score_col, decision_col):
    expected = [
        (
            "block"
            if row[score_col] > 0.98
            else "review" if row[score_col] >= 0.5 else "allow"
        )
        for row in rows
    ]
    assert [row[decision_col] for row in rows] == expected and set(expected) == {
        "block",
        "review",
        "allow",
    }


@pytest.fixture(scope="module")
def features(spark, medium_dir):
    return materialize_features(spark, medium_dir, BASE)


@pytest.fixture(scope="module")
def holdout(features):
    return time_split(features)[1]


@pytest.fixture(scope="module")
def model(features):
    return train_model(time_split(features)[0], BoostingSettings(rounds=20))


def test_encoding_uses_code_point_order_and_flags_unseen_categories(spark):
    def make_category_df(*categories):
        return make_df(spark, f"{ID} bigint, text string", list(enumerate(categories)))

    without_null = Encoding.fit(make_category_df("b", "a", "B"), ["text"])
    with_null = Encoding.fit(make_category_df("null", None, ""), ["text"])
    assert column(
        without_null.apply(make_category_df("a", "B", "z", None)), "text"
    ) == [1, 0, -1, -1]
    assert column(with_null.apply(make_category_df("", "null", None)), "text") == [
        0,
        1,
        2,
    ]


@pytest.mark.usefixtures("eager_slicing")
def test_encoding_falls_back_to_shuffle_join_when_too_large_to_broadcast(
    spark, awkward_dir
):
    with with_settings(
        spark,
        {MAX_BROADCAST_BYTES_CONF: "0", "spark.sql.autoBroadcastJoinThreshold": "-1"},
    ):
        encoded_df = models.encode_categories(spark, awkward_dir)
        assert_same_rows(
            encoded_df, run_reference_query("encode_categories", awkward_dir)
        )


def test_model_detects_fraud_in_holdout(model, holdout):
    assert lift(collect_dicts(model.score(holdout).select(LABEL, SCORE))) >= 5


def test_hyperparameters_are_passed_to_estimator(model):
    assert {tree.depth for tree in model.trees.trees} == {6}
    assert model.trees.treeWeights[1:] == [0.05] * 19
    assert (model.trees.getSeed(), model.trees.getMaxBins()) == (
        42,
        BoostingSettings.bins,
    )


@pytest.mark.parametrize("max_rows", [None, 4000])
def test_class_weights_are_balanced_regardless_of_sample_size(spark, max_rows):
    df = (
        spark.range(20_000)
        .toDF(ID)
        .withColumns({LABEL: (col(ID) % 50 == 0).cast("int"), "x": lit(1)})
    )
    fitted_model = train_model(
        df, BoostingSettings(rounds=1, fitting=FittingRows(max_rows))
    )
    assert fitted_model.score(df).first()[SCORE] == pytest.approx(0.5)
    sample_balance = ClassBalance.of(
        sample_training_rows(df, ClassBalance.of(df), FittingRows(max_rows))
    )
    assert sample_balance == (pytest.approx(max_rows or 20_000, rel=0.05), 400)


def test_scores_are_independent_of_shuffle_partition_count(spark, features, holdout):
    settings = BoostingSettings(rounds=2, fitting=FittingRows(rows_per_partition=2000))
    scores = []
    for num_partitions in ("4", "8"):
        with with_settings(spark, {"spark.sql.shuffle.partitions": num_partitions}):
            scores.append(
                column(
                    train_model(time_split(features)[0], settings).score(holdout), SCORE
                )
            )
    assert scores[0] == pytest.approx(scores[1], abs=1e-9)


def test_scoring_accepts_edge_case_values_but_rejects_missing_predictor(model, holdout):
    edge_cases = {
        "price": lit(float("nan")),
        "installment": lit(None),
        "buyer_city": lit("nowhere yet"),
    }
    scores = column(
        model.score(holdout.withColumns(edge_cases)).select(ID, SCORE), SCORE
    )
    assert len(scores) == holdout.count() and all(0 <= score <= 1 for score in scores)
    with pytest.raises(ValueError, match="lack these predictors: price$"):
        model.score(holdout.drop("price"))


def test_learning_curve_final_stage_matches_full_model(model, holdout):
    stages = collect_dicts(learning_curve(model, holdout).orderBy("stage"))
    scored_rows = collect_dicts(model.score(holdout).select(LABEL, SCORE))
    assert [row["rounds"] for row in stages] == [4, 8, 12, 16, 20]
    assert {row["holdout_rows"] for row in stages} == {len(scored_rows)}
    assert stages[-1]["average_precision"] == pytest.approx(
        average_precision(scored_rows)
    )


def test_importances_cover_all_predictors_and_sum_to_one(spark, model):
    rows = collect_by_key(importance_table(spark, model, BASE.families()), "feature")
    assert sorted(rows) == sorted(model.predictors)
    assert sum(row["importance"] for row in rows.values()) == pytest.approx(1)
    assert (rows["price"]["family"], rows["price_log"]["family"]) == ("raw", "amount")
    raw_family_importance = sum(
        row["importance"] for row in rows.values() if row["family"] == "raw"
    )
    assert rows["price"]["family_importance"] == pytest.approx(raw_family_importance)


def test_pipeline_resumes_after_failure(spark, medium_dir, folder, monkeypatch, capsys):
    payments_path = f"{medium_dir}/payments.parquet"
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(thresholds, "write_report", lambda *_: 1 / 0)
        run_pipeline(spark, payments_path, folder, settings=FAST_SETTINGS)
    assert not Path(folder, "optimized").exists()
    completed_stage_mtimes = get_file_mtimes(folder)

    rows = list(
        collect_by_key(
            run_pipeline(spark, payments_path, folder, settings=FAST_SETTINGS)
        ).values()
    )
    assert completed_stage_mtimes.items() <= get_file_mtimes(folder).items()
    (split,) = run_reference_query("validate_out_of_time", medium_dir).to_pylist()
    assert len(rows) == split["test_rows"] and lift(rows) >= 5
    best_f1_threshold, *_ = max(
        reversed(reference_threshold_curve(rows)),
        key=lambda point: point[1] / (point[2] + split["test_frauds"]),
    )
    target_precision_threshold = precision_threshold(rows)
    for row in rows:
        assert row["final_prediction"] == (row[SCORE] >= best_f1_threshold)
        assert row["optimized_prediction"] == (row[SCORE] >= target_precision_threshold)
        assert (row["optimized_threshold"], row["split_valid"]) == (
            target_precision_threshold,
            split["valid"],
        )

    with pytest.raises(ValueError, match="training was made with other rounds"):
        main(["run", payments_path, folder])
    main(["run", payments_path, folder, "--rounds", "3"])
    report = json.loads(capsys.readouterr().out)["training"]
    assert report["average_precision"] == pytest.approx(average_precision(rows))
    assert (report["threshold"], len(report["classes"])) == (best_f1_threshold, 5)
    assert [point["rounds"] for point in report["learning_curve"]] == [1, 2, 3]
    assert report["learning_curve"][-1]["average_precision"] == pytest.approx(
        report["average_precision"]
    )


def test_fallback_model_scores_only_rows_missing_live_features(
    features, holdout, model
):
    offline_predictors = [name for name in model.predictors if "_last_" not in name]
    fallback_model = train_model(
        time_split(features)[0], FAST_SETTINGS, offline_predictors, model.preparation
    )
    scorer = ResilientScorer(model, fallback_model)
    masked_cols = {
        name: when(col(ID) % 2 == 0, col(name)) for name in scorer.live_columns
    }
    scored_df = scorer.standby.score(model.score(holdout, "primary"), "standby")
    for row in collect_dicts(
        scorer.score(scored_df.withColumns(masked_cols)).select(
            ID, SCORE, "primary", "standby"
        )
    ):
        assert row[SCORE] == row["standby" if row[ID] % 2 else "primary"]


def test_fallback_scores_detect_fraud_during_outage(spark, medium_dir, holdout):
    rows = collect_dicts(
        models.score_without_live_features(
            spark, medium_dir, HIGH_LEARNING_RATE_SETTINGS
        )
    )
    assert len(rows) == holdout.count() and lift(rows, "fallback_probability") >= 5
    assert_all_routes(rows, SCORE, "decision")
    assert_all_routes(rows, "fallback_probability", "fallback_decision")


def test_ensemble_score_is_weighted_mean_of_member_scores(spark, medium_dir):
    rows = collect_dicts(models.ensemble_scores(spark, medium_dir, FAST_SETTINGS))
    assert lift(rows) >= 5 and all(lift(rows, member) > 2 for member in models.WEIGHTS)
    assert sum(models.WEIGHTS.values()) == 1
    expected_scores = [
        sum(row[member] * weight for member, weight in models.WEIGHTS.items())
        for row in rows
    ]
    assert [row[SCORE] for row in rows] == pytest.approx(expected_scores)


@pytest.mark.parametrize(
    ("query", "score", "least"),
    [
        (models.learned_ring_risk, "ring_risk", 3),
        (models.learned_sequence_risk, "sequence_risk", 5),
    ],
)
def test_link_and_sequence_features_each_predict_fraud(
    spark, medium_dir, holdout, query, score, least
):
    rows = list(collect_by_key(query(spark, medium_dir, FAST_SETTINGS)).values())
    assert len(rows) == holdout.count() and lift(rows, score) >= least


def test_streaming_scores_match_batch_scores(spark, medium_dir, holdout):
    rows = list(
        collect_by_key(
            streams.stream_shadow_scoring(
                spark, medium_dir, settings=HIGH_LEARNING_RATE_SETTINGS
            )
        ).values()
    )
    assert len(rows) == holdout.count()
    assert all(row[SCORE] == row["batch_probability"] for row in rows)
    assert_all_routes(rows, SCORE, "decision")


def test_live_decisions_detect_fraud(spark, medium_dir):
    decisions_df = streams.stream_live_decisions(
        spark, medium_dir, deliveries=1, settings=HIGH_LEARNING_RATE_SETTINGS
    )
    rows = collect_dicts(
        decisions_df.join(
            read_table(spark, medium_dir, "payments").select(ID, LABEL), ID
        )
    )
    assert lift(rows) >= 5
    assert_all_routes(rows, SCORE, "decision")


def test_calibration_matches_isotonic_regression_on_training_scores(spark, small_dir):
    train_rows = collect_dicts(
        time_split(read_table(spark, small_dir, "score_log"))[0].filter(
            isnotnull(SCORE)
        )
    )
    steps = []
    for score, tied_rows in groupby(
        sorted(train_rows, key=lambda row: row[SCORE]), lambda row: row[SCORE]
    ):
        steps.append((score, [row[LABEL] for row in tied_rows]))
        while len(steps) > 1 and fmean(steps[-2][1]) >= fmean(steps[-1][1]):
            steps[-2][1].extend(steps.pop()[1])

    def get_expected_probability(score):
        if score is None:
            return None
        return pytest.approx(
            fmean(
                next(
                    (labels for start, labels in reversed(steps) if start <= score),
                    steps[0][1],
                )
            )
        )

    rows = collect_dicts(models.calibrate_scores(spark, small_dir))
    assert len(steps) > 2 and len(rows) > 100
    assert [row[CALIBRATED] for row in rows] == [
        get_expected_probability(row[SCORE]) for row in rows
    ]


def test_calibration_handles_scores_below_first_step_and_empty_training_data(spark):
    def make_scores_df(*rows):
        return make_df(
            spark,
            f"{ID} long, {SCORE} double, {LABEL} long",
            [(n, *row) for n, row in enumerate(rows)],
        )

    holdout_df = make_scores_df((0.0, 0), (0.59, 0), (0.6, 0), (1.0, 0), (None, 0))
    calibration = fit_calibration(
        make_scores_df((0.2, 1), (0.2, 0), (0.4, 0), (0.4, 0), (0.6, 1))
    )
    assert column(calibrate(holdout_df, calibration), CALIBRATED) == [
        0.25,
        0.25,
        1,
        1,
        None,
    ]
    assert (
        column(calibrate(holdout_df, fit_calibration(make_scores_df())), CALIBRATED)
        == [None] * 5
    )


def test_model_queries_default_to_500_rounds_and_return_expected_row_counts(
    spark, small_dir
):
    payments_df = read_table(spark, small_dir, "payments")
    train_count, holdout_count = (
        split_df.count() for split_df in time_split(payments_df)
    )
    expected_counts = {
        models.compare_feature_sets: 3,
        models.raw_to_decisions: holdout_count,
        models.monthly_retraining: time_split(payments_df, "2024-07-01")[1].count(),
        models.train_and_score: holdout_count,
        models.feature_importance: 88,
        models.score_with_saved_model: train_count + holdout_count,
        models.learning_curve: 5,
    }

    def count_rows(query):
        assert inspect.signature(query).parameters["settings"].default.rounds == 500
        return (
            query(spark, small_dir, BoostingSettings(rounds=5, depth=1))
            .toArrow()
            .num_rows
        )

    assert run_concurrently(
        spark, *(partial(count_rows, query) for query in expected_counts)
    ) == list(expected_counts.values())
