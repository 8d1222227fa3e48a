"""Tests for imputation, pipeline persistence, time-fold model selection, hard negative mining and explanations on synthetic features."""

import math
import random
from collections import defaultdict
from dataclasses import replace
from datetime import date
from statistics import median

import pytest
from pyspark.ml import Pipeline, PipelineModel
from pyspark.sql.functions import col, expr, lit, spark_partition_id

from tests.support.quality import average_precision, lift
from tests.support.rows import utc_time, column, collect_dicts, make_df
from tests.support.settings import with_settings
from tillwatch.models.boosting import BoostingSettings, fraud_pipeline, train_model
from tillwatch.models.encoding import MAX_BROADCAST_BYTES_CONF, Encoding
from tillwatch.models.imputation import ImputationStats, MedianImputer
from tillwatch.operators import distributions
from tillwatch.operators.distributions import exact_medians
from tillwatch.operators.payments import time_split
from tillwatch.plans.feature_tables import write_imputed_features
from tillwatch.queries import models
from tillwatch.schema import ID, LABEL, SCORE, TIME
from tillwatch.sources.scratch import materialize
from tillwatch.streaming.feeds import read_parquet_stream, start

FEATURES_SCHEMA = f"{ID} long, {TIME} timestamp, {LABEL} long, x double, y double, gap tinyint, town string, same long"
FAST_SETTINGS = BoostingSettings(rounds=3, depth=3, min_leaf_rows=5)


def group_rows(df, *key_cols):
    groups = defaultdict(list)
    for row in collect_dicts(df):
        groups[tuple(row[name] for name in key_cols)].append(row)
    return groups


@pytest.fixture(scope="module")
def features(spark):
    """Generate features where fraud is likely when both x and y are high, or when gap is null."""
    rng, rows = random.Random(5), []
    for payment_id in range(4000):
        x = rng.random()
        y = rng.random()
        gap = rng.choices([None, 0, 1, 2], [1, 20, 20, 20])[0]
        is_fraud = rng.random() < (0.9 if gap is None or min(x, y) > 0.8 else 0.01)
        timestamp = utc_time("2024-06-01", hours=rng.randrange(122 * 24))
        rows.append(
            (
                payment_id,
                timestamp,
                int(is_fraud),
                x,
                y,
                gap,
                rng.choice([None, "a", f"town {payment_id % 50}"]),
                7,
            )
        )
    return materialize(make_df(spark, FEATURES_SCHEMA, rows).coalesce(2))


@pytest.fixture(scope="module")
def model(features):
    return train_model(time_split(features)[0], FAST_SETTINGS)


def with_corrupted_holdout(features):
    """Return the training rows unchanged, plus a holdout with flipped labels and out-of-distribution values."""
    train_df, holdout_df = time_split(features)
    return train_df.union(
        holdout_df.withColumns(
            {LABEL: 1 - col(LABEL), "x": lit(1e9), "town": lit("new")}
        )
    )


@pytest.mark.usefixtures("eager_slicing")
def test_medians_are_exact_with_biased_sample(spark, monkeypatch):
    rng = random.Random(1)
    columns = {
        "even": [rng.lognormvariate(0, 3) for _ in range(30_000)],
        "odd": [rng.random() for _ in range(20_001)],
        "halves": [0.0, 1.0] * 15_000,
        "tied": [rng.choice([1.0, 2.0, 2.0, 9.0]) for _ in range(30_000)],
        "pair": [1.0, 4.0],
        "none": [],
    }
    padded = [
        values + rng.choices([None, math.nan], k=30_000 - len(values))
        for values in columns.values()
    ]
    df = make_df(
        spark, ", ".join(f"{name} double" for name in columns), list(zip(*padded))
    ).repartition(7)
    expected = {
        name: (pytest.approx(median(v), rel=1e-15), len(v))
        for name, v in columns.items()
        if v
    }
    assert exact_medians(df, list(columns), 30_000, sample_rows=2000) == expected
    original_bracketed = distributions._bracketed
    monkeypatch.setattr(
        distributions,
        "_bracketed",
        lambda name, sampled: original_bracketed(name, sampled + 0.5),
    )
    assert exact_medians(df, list(columns), 30_000) == expected


def test_imputer_preserves_values_and_types_and_adds_missing_indicators(spark):
    schema = f"{ID} long, big long, flag tinyint, blank double"
    train_df = make_df(
        spark,
        schema,
        [(0, 2**60 + 1, 0, None), (1, 5, 1, math.nan), (2, 3, None, None)],
    )
    imputer = MedianImputer(inputCols=["big", "flag", "blank"], outputCol="packed").fit(
        train_df
    )
    assert list(map(imputer.fill_of, imputer.getInputCols())) == [
        ImputationStats(5, 3, 0),
        ImputationStats(0.5, 2, 1),
        ImputationStats(0, 0, 3),
    ]
    df = make_df(spark, schema, [(0, 2**60 + 1, None, 2.5), (1, None, 1, math.nan)])
    assert imputer.fill_columns(df).collect() == [
        (0, 2**60 + 1, 0.5, 2.5, 0, 1, 0),
        (1, 5, 1.0, 0.0, 1, 0, 1),
    ]
    assert column(imputer.transform(df), "packed")[1] == [5, 1, 0, 0, 1]
    with pytest.raises(ValueError, match="already have a column big_missing"):
        imputer.fill_columns(imputer.fill_columns(df))


def test_imputation_has_no_holdout_leakage_and_output_supports_training(
    spark, features, folder
):
    cells_df = write_imputed_features(
        with_corrupted_holdout(features).withColumn("x", expr("nullif(x, 1e9)")), folder
    )
    train_df, holdout_df = time_split(features)
    imputations = {
        (row["side"], row["filled_value"], row["train_values"])
        for row in collect_dicts(cells_df.filter("feature = 'x'"))
    }
    assert [*imputations] == [
        ("test", pytest.approx(median(column(train_df, "x"))), train_df.count())
    ]
    assert (
        cells_df.count() == holdout_df.count() + features.filter("gap IS NULL").count()
    )
    imputed_train_df, _ = time_split(spark.read.parquet(f"{folder}/features"))
    assert (
        train_model(imputed_train_df, FAST_SETTINGS).importances()["gap_missing"] > 0.1
    )


def test_model_learns_from_missingness_and_attributes_it_to_source_column(
    features, model
):
    rows = collect_dicts(model.score(time_split(features)[1]))
    assert (
        lift(rows) > 5 and min(row[SCORE] for row in rows if row["gap"] is None) > 0.8
    )
    assert model.sources == ["x", "y", "gap", "same", "gap", "town"]
    assert model.importances()["gap"] > 0.1 and sum(
        model.importances().values()
    ) == pytest.approx(1)


@pytest.mark.parametrize("missing", ["median", "lowest"])
def test_mllib_pipeline_round_trip_matches_train_model_scores(
    features, folder, missing
):
    (train_df, holdout_df), settings = time_split(features), replace(
        FAST_SETTINGS, missing=missing
    )
    fraud_pipeline(features, settings).save(f"{folder}/unfitted")
    Pipeline.load(f"{folder}/unfitted").fit(train_df).save(f"{folder}/fitted")
    scored_df = PipelineModel.load(f"{folder}/fitted").transform(holdout_df.drop(LABEL))
    assert scored_df.columns == [*holdout_df.drop(LABEL).columns, SCORE]
    assert column(scored_df, SCORE) == column(
        train_model(train_df, settings).score(holdout_df), SCORE
    )


def reference_contributions(model, feature_vector):
    """Compute expected feature contributions by traversing MLlib's tree nodes."""
    contributions = dict.fromkeys(model.predictors, 0.0)
    for tree, weight in zip(model.trees.trees, model.trees.treeWeights):
        node = tree._java_obj.rootNode()
        while node.numDescendants():
            feature_index = node.split().featureIndex()
            child = (
                node.leftChild()
                if feature_vector[feature_index] <= node.split().threshold()
                else node.rightChild()
            )
            contributions[model.sources[feature_index]] += (
                2 * weight * (child.prediction() - node.prediction())
            )
            node = child
    return sorted(contributions.items(), key=lambda item: (-abs(item[1]), item[0]))


def test_feature_contributions_reconstruct_payment_scores(spark, medium_dir):
    explanations = group_rows(
        models.explain_scores(spark, medium_dir, BoostingSettings(rounds=4)), ID
    ).values()
    for reasons in explanations:
        first = reasons[0]
        log_odds = (
            first["base_log_odds"]
            + first["other_contribution"]
            + sum(row["contribution"] for row in reasons)
        )
        assert 1 / (1 + math.exp(-log_odds)) == pytest.approx(first[SCORE], abs=1e-9)
        assert [row["reason_rank"] for row in reasons] == [1, 2, 3, 4, 5]
    assert len({reasons[0]["feature"] for reasons in explanations}) > 3


@pytest.mark.parametrize(
    "query", [models.select_model_on_time_folds, models.train_with_hard_negatives]
)
def test_model_comparison_queries_score_edge_case_payments(spark, awkward_dir, query):
    rows = collect_dicts(query(spark, awkward_dir, BoostingSettings(rounds=1)))
    assert len({(row["model_name"], row[ID]) for row in rows}) == len(rows) > 0
    assert all(None not in row.values() and 0 <= row[SCORE] <= 1 for row in rows)


def test_skewed_category_is_salted_in_streaming_join(spark, folder):
    town_expr = "if(id % 3 = 0, 'hot', if(id % 3 = 1, NULL, string(id % 500))) AS town"
    df = spark.range(6000).selectExpr(f"id AS {ID}", town_expr)
    df.write.parquet(f"{folder}/inbox")
    encoding = Encoding.fit(df.filter(col(ID) < 900), ["town"])
    shuffle_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.enabled": "false",
    }
    with with_settings(spark, {MAX_BROADCAST_BYTES_CONF: "0", **shuffle_join_conf}):
        encoded_df = encoding.apply(
            read_parquet_stream(spark, f"{folder}/inbox", df.schema)
        )
        writer = encoded_df.withColumn("task", spark_partition_id()).writeStream.option(
            "path", f"{folder}/coded"
        )
        start(writer, f"{folder}/checkpoint", None).awaitTermination()
    encoded_df = spark.read.parquet(f"{folder}/coded")
    assert column(encoded_df, "town") == column(encoding.apply(df), "town")
    assert max(map(len, group_rows(encoded_df, "task").values())) < 6000 / 3
