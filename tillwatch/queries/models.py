"""Encoding, training and scoring. For a faster run, pass settings with fewer than the default 500 boosting rounds."""

from pyspark.sql import DataFrame, SparkSession

from tillwatch.features.sequences import sequence_features
from tillwatch.features.tables import ADVANCED, AS_OF, BASE, build_features
from tillwatch.functions.metrics import Routing
from tillwatch.models import inspection
from tillwatch.models.boosting import BoostingSettings, train_model
from tillwatch.models.calibration import calibrate, fit_calibration
from tillwatch.models.encoding import Encoding, fit_codes
from tillwatch.models.ensemble import WEIGHTS, Ensemble
from tillwatch.models.fallback import ResilientScorer
from tillwatch.models.ring_risk import ring_risk
from tillwatch.operators.payments import train_test_label, time_split
from tillwatch.plans import deciding, end_to_end, hard_negatives, promotion, training
from tillwatch.plans.feature_tables import store_features, write_imputed_features
from tillwatch.plans.model_selection import depth_candidates, select_model
from tillwatch.plans.refitting import refit_and_score
from tillwatch.plans.retraining import walk_forward
from tillwatch.queries.inputs import (
    materialize_features,
    materialize_feature_splits,
    read_table,
    table_path,
    text_predictors,
    with_categories,
)
from tillwatch.schema import ID, LABEL, SCORE, TIME
from tillwatch.session import apply_runtime_settings
from tillwatch.sources.files import write_parquet
from tillwatch.sources.scratch import materialize, new_work_folder

DEFAULT_BOOSTING_SETTINGS = BoostingSettings()


def category_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit integer codes for each categorical predictor on the training split, then write and return them."""
    train = with_categories(time_split(read_table(spark, data_dir, "payments"))[0])
    return write_parquet(
        fit_codes(train, text_predictors(train)).drop("count"),
        new_work_folder(spark, "codes"),
    )


def encode_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode categorical predictors in both splits with codes fitted on the training split; unseen values get -1."""
    payments = read_table(spark, data_dir, "payments")
    features = with_categories(payments)
    encoding = Encoding.fit(
        with_categories(time_split(payments)[0]), text_predictors(features)
    )
    return encoding.apply(
        features.select(ID, train_test_label().alias("side"), *encoding.columns)
    )


def weighted_time_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the train and holdout splits, with balanced class weights for training."""
    payments = read_table(spark, data_dir, "payments").select(ID, TIME, LABEL)
    return training.store_weighted_split(payments, new_work_folder(spark, "split"))


def train_and_score(
    spark: SparkSession,
    data_dir: str,
    settings: BoostingSettings = DEFAULT_BOOSTING_SETTINGS,
) -> DataFrame:
    """Train on the base features, then write and return holdout predictions at the best-F1 threshold."""
    work_dir = new_work_folder(spark, "training")
    features_path = f"{work_dir}/features"
    output_dir = f"{work_dir}/training"
    store_features(
        apply_runtime_settings(spark),
        table_path(data_dir, "payments"),
        features_path,
        BASE,
    )
    return training.train_and_score(
        spark, features_path, output_dir, settings=settings
    ).rows


def raw_to_decisions(
    spark: SparkSession,
    data_dir: str,
    settings: BoostingSettings = DEFAULT_BOOSTING_SETTINGS,
) -> DataFrame:
    """Run the full pipeline: advanced features, training, precision threshold tuning and out-of-time validation."""
    payments_path = table_path(data_dir, "payments")
    work_dir = new_work_folder(spark, "decisions")
    return end_to_end.run_pipeline(
        apply_runtime_settings(spark), payments_path, work_dir, settings=settings
    )


def learning_curve(
    spark: SparkSession,
    data_dir: str,
    settings: BoostingSettings = DEFAULT_BOOSTING_SETTINGS,
) -> DataFrame:
    """Compute holdout average precision after every 20% of the boosting rounds, to show whether more would help."""
    train, holdout = materialize_feature_splits(spark, data_dir, BASE)
    return inspection.learning_curve(train_model(train, settings), holdout)


def feature_importance(
    spark: SparkSession,
    data_dir: str,
    settings: BoostingSettings = DEFAULT_BOOSTING_SETTINGS,
) -> DataFrame:
    """Train on the advanced features and return importance by feature and by feature family."""
    train, _ = time_split(
        build_features(read_table(spark, data_dir, "payments"), ADVANCED)
    )
    return inspection.importance_table(
        spark, train_model(materialize(train), settings), ADVANCED.families()
    )


def score_with_saved_model(
    spark: SparkSession,
    data_dir: str,
    settings: BoostingSettings = DEFAULT_BOOSTING_SETTINGS,
) -> DataFrame:
    """Write each payment's score from a reloaded model, and return it with the score from before the model was saved."""
    (train, holdout), work_dir = materialize_feature_splits(
        spark, data_dir, BASE
    ), new_work_folder(spark, "scoring")
    features = train.unionByName(holdout)
    model = train_model(train, settings)
    model.save(f"{work_dir}/model")
    reloaded_scores = training.score_features(
        features.drop(LABEL), f"{work_dir}/model", f"{work_dir}/scores"
    )
    joined = model.score(features, into="probability_before_save").join(
        reloaded_scores, ID
    )
    return joined.select(
        ID, train_test_label().alias("side"), LABEL, SCORE, "probability_before_save"
    )


def compare_feature_sets(
    spark: SparkSession,
    data_dir: str,
    settings: BoostingSettings = DEFAULT_BOOSTING_SETTINGS,
) -> DataFrame:
    """Measure the lift from the advanced features, and how much remains without look-ahead leakage."""
    payments = read_table(spark, data_dir, "payments")
    work_dir = new_work_folder(spark, "comparison")
    return training.compare_feature_sets(payments, work_dir, settings=settings)


def monthly_retraining(
    spark: SparkSession,
    data_dir: str,
    settings: BoostingSettings = DEFAULT_BOOSTING_SETTINGS,
) -> DataFrame:
    """Return monthly walk-forward predictions, training on all prior months and using the previous month's threshold."""
    features = materialize_features(spark, data_dir, BASE)
    return walk_forward(features, new_work_folder(spark, "retraining"), settings)


def score_without_live_features(
    spark: SparkSession,
    data_dir: str,
    settings: BoostingSettings = DEFAULT_BOOSTING_SETTINGS,
) -> DataFrame:
    """Return holdout scores and decisions from the primary model and from the fallback without velocity features."""
    train, holdout = materialize_feature_splits(spark, data_dir, BASE)
    scorer = ResilientScorer.train(train, settings)
    routing = Routing()
    outage_features = scorer.primary.score(holdout).drop(*scorer.live_columns)
    return scorer.score(outage_features, into="fallback_probability").select(
        ID,
        LABEL,
        SCORE,
        "fallback_probability",
        routing.decide().alias("decision"),
        routing.decide("fallback_probability").alias("fallback_decision"),
    )


def ensemble_scores(
    spark: SparkSession,
    data_dir: str,
    settings: BoostingSettings = DEFAULT_BOOSTING_SETTINGS,
) -> DataFrame:
    """Score the holdout with two boosted-tree models, a neural network and their weighted ensemble."""
    train, holdout = materialize_feature_splits(spark, data_dir, BASE)
    return (
        Ensemble.train(train, settings)
        .score(holdout)
        .select(ID, LABEL, *WEIGHTS, SCORE)
    )


def learned_ring_risk(
    spark: SparkSession,
    data_dir: str,
    settings: BoostingSettings = DEFAULT_BOOSTING_SETTINGS,
) -> DataFrame:
    """Score each holdout payment's fraud ring risk with a model trained on the link graph."""
    return ring_risk(read_table(spark, data_dir, "payments"), settings=settings)


def learned_sequence_risk(
    spark: SparkSession,
    data_dir: str,
    settings: BoostingSettings = DEFAULT_BOOSTING_SETTINGS,
) -> DataFrame:
    """Score each holdout payment with a model trained on card and email payment sequence features."""
    train, holdout = time_split(
        materialize(sequence_features(read_table(spark, data_dir, "payments")))
    )
    scored = train_model(train, settings).score(holdout, into="sequence_risk")
    return scored.select(ID, TIME, LABEL, "sequence_risk")


def calibrate_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save a calibration on logged scores before the cutoff, then map later scores to fraud probabilities."""
    train, holdout = time_split(
        read_table(spark, data_dir, "score_log").select(ID, TIME, LABEL, SCORE)
    )
    return calibrate(
        holdout,
        write_parquet(fit_calibration(train), new_work_folder(spark, "calibration")),
    )


def retrain_and_promote(
    spark: SparkSession,
    data_dir: str,
    settings: BoostingSettings = DEFAULT_BOOSTING_SETTINGS,
) -> DataFrame:
    """Retrain on the corrected payments, and return holdout scores and whether the model was promoted."""
    inputs = (
        read_table(spark, data_dir, name)
        for name in ("payments", "payment_lines", "analyst_reviews", "score_log")
    )
    return promotion.retrain_and_promote(
        *inputs, new_work_folder(spark, "models"), settings=settings
    ).rows


def impute_missing_predictors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing values in the advanced feature table with training medians and return the imputed cells."""
    return write_imputed_features(
        materialize_features(spark, data_dir, ADVANCED),
        new_work_folder(spark, "filled"),
    )


def select_model_on_time_folds(
    spark: SparkSession,
    data_dir: str,
    settings: BoostingSettings = DEFAULT_BOOSTING_SETTINGS,
) -> DataFrame:
    """Return scores for three tree depths on monthly folds before the cutoff, and holdout scores for the best depth."""
    features = materialize_features(spark, data_dir, AS_OF)
    work_dir = new_work_folder(spark, "selection")
    return select_model(
        features, work_dir, depth_candidates(settings), without_folds=settings
    ).rows


def train_deciding_model(
    spark: SparkSession,
    data_dir: str,
    settings: BoostingSettings = DEFAULT_BOOSTING_SETTINGS,
) -> DataFrame:
    """Return holdout decisions from a saved pipeline whose trees and thresholds were tuned on earlier months."""
    features = materialize_features(spark, data_dir, AS_OF)
    work_dir = new_work_folder(spark, "deciding")
    return deciding.train_deciding_model(features, work_dir, settings=settings).rows


def train_with_hard_negatives(
    spark: SparkSession,
    data_dir: str,
    settings: BoostingSettings = DEFAULT_BOOSTING_SETTINGS,
) -> DataFrame:
    """Return each payment's weight and score when training on 10% random, 10% hard-mined and all negatives."""
    features = materialize_features(spark, data_dir, BASE)
    work_dir = new_work_folder(spark, "mining")
    return hard_negatives.train_with_hard_negatives(
        features, work_dir, settings=settings
    ).rows


def refit_on_all_rows(
    spark: SparkSession,
    data_dir: str,
    settings: BoostingSettings = DEFAULT_BOOSTING_SETTINGS,
) -> DataFrame:
    """Score the holdout with trees trained on a sample, before and after refitting leaf values on all training rows."""
    features = materialize_features(spark, data_dir, BASE)
    model = train_model(time_split(features)[0], settings)
    return refit_and_score(features, model, new_work_folder(spark, "refit")).rows


def explain_scores(
    spark: SparkSession,
    data_dir: str,
    settings: BoostingSettings = DEFAULT_BOOSTING_SETTINGS,
) -> DataFrame:
    """Return the five largest feature contributions to each holdout payment's score."""
    (train, holdout), work_dir = materialize_feature_splits(
        spark, data_dir, BASE
    ), new_work_folder(spark, "reasons")
    train_model(train, settings).save(f"{work_dir}/model")
    return training.explain_features(
        holdout.drop(LABEL), f"{work_dir}/model", f"{work_dir}/reasons"
    )
