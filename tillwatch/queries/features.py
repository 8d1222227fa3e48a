"""Queries for feature tables and feature families, each with one row per payment with a valid timestamp."""

import json
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, from_json, inline, lit

from tillwatch.features import history, profiles, row_level, velocity
from tillwatch.features.definition import FeatureSettings, compute_features
from tillwatch.features.tables import ADVANCED, AS_OF, BASE, FeatureSet
from tillwatch.operators.links import count_recent_partners
from tillwatch.operators.reviews import known_fraud_history
from tillwatch.plans.feature_tables import read_build_summary, store_features
from tillwatch.queries.inputs import read_table, table_path
from tillwatch.schema import CARD, ID, TIME
from tillwatch.session import apply_runtime_settings
from tillwatch.sources.scratch import new_work_folder

_BUILD_SUMMARY = "payments long, frauds long, unreadable_rows long, first_payment timestamp, last_payment timestamp, columns int"
_AS_OF_PROFILES = (
    "email_total_txn_count",
    "card_total_txn_count",
    "bin_total_txn_count",
    "is_new_email",
    "is_new_card",
    "email_avg_price",
    "merchant_avg_price",
    "email_std_price",
    "price_deviation_from_avg",
    "price_deviation_from_merchant_avg",
    "email_price_cv",
)
_AS_OF_LINKS = (
    "email_unique_merchants",
    "email_unique_cards",
    "card_unique_merchants",
    "card_unique_emails",
    "merchant_unique_customers",
    "email_many_cards",
    "card_shared_emails",
)


def build_base_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the payment ID, 27 non-PII raw columns and the 37 base features."""
    return _build_feature_table(spark, data_dir, BASE)


def build_advanced_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the payment ID, 27 non-PII raw columns and all 65 features."""
    return _build_feature_table(spark, data_dir, ADVANCED)


def build_as_of_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the point-in-time advanced feature table, with no leakage from later payments."""
    return _build_feature_table(spark, data_dir, AS_OF)


def feature_build_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the base feature table and return its build metrics, including payment, fraud and invalid row counts."""
    output_dir = new_work_folder(spark, "features")
    store_features(
        apply_runtime_settings(spark),
        table_path(data_dir, "payments"),
        output_dir,
        BASE,
    )
    summary = from_json(
        lit(json.dumps(read_build_summary(spark, output_dir))), _BUILD_SUMMARY
    )
    return spark.range(1, numPartitions=1).select(inline(array(summary)))


def calendar_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute date parts, time-of-day flags and both two-day and three-day weekend flags."""
    features = {}
    for name, feature in row_level.calendar(BASE.settings).items():
        features[name] = feature
        if name == "is_weekend":
            features["is_long_weekend"] = row_level.calendar(ADVANCED.settings)[name]
    return compute_features(
        read_table(spark, data_dir, "payments"), features, keep=[ID, TIME]
    )


def amount_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute transforms, a bucket and flags from the price and instalments."""
    return compute_features(read_table(spark, data_dir, "payments"), row_level.amount())


def card_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the card key, BIN prefixes and foreign-card flag."""
    return compute_features(
        read_table(spark, data_dir, "payments"), row_level.card(), keep=[ID, CARD]
    )


def merchant_geo_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute merchant age at payment time and buyer location mismatch flags."""
    return compute_features(
        read_table(spark, data_dir, "payments"), row_level.merchant_geo()
    )


def fraud_history_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute prior fraud features by merchant, email, card, BIN prefix and city."""
    return compute_features(
        read_table(spark, data_dir, "payments"), history.fraud_history()
    )


def delayed_fraud_history(
    spark: SparkSession, data_dir: str, label_delay: timedelta = timedelta(hours=168)
) -> DataFrame:
    """Compute fraud history features assuming labels become available only after ``label_delay``."""
    features = history.fraud_history(FeatureSettings(label_delay=label_delay))
    features_df = compute_features(read_table(spark, data_dir, "payments"), features)
    return features_df.select(ID, *history.FRAUD_COUNTS, history.MERCHANT_FRAUD_RATE)


def reviewed_fraud_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count analyst-confirmed frauds by email, card and merchant as of payment time."""
    reviews = read_table(spark, data_dir, "analyst_reviews")
    return known_fraud_history(read_table(spark, data_dir, "payments"), reviews)


def velocity_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute payment counts and amounts by email, card and merchant over rolling 1, 6 and 24-hour windows."""
    return compute_features(
        read_table(spark, data_dir, "payments"), velocity.velocity()
    )


def link_velocity_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct cards per email and distinct emails per card over the last hour, day and week."""
    return count_recent_partners(read_table(spark, data_dir, "payments"))


def email_profile_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each email's spending profile over the full table, and each payment's deviation from it."""
    return compute_features(
        read_table(spark, data_dir, "payments"), profiles.email_profile()
    )


def card_merchant_profile_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute card, merchant and BIN prefix profiles over the full table."""
    return compute_features(
        read_table(spark, data_dir, "payments"), profiles.card_merchant_profile()
    )


def email_card_link_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag emails that use many cards and cards shared by many emails."""
    return compute_features(
        read_table(spark, data_dir, "payments"), profiles.email_card_link()
    )


def interaction_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute five interaction terms as products of risk flags that are more predictive in combination."""
    return compute_features(
        read_table(spark, data_dir, "payments"), ADVANCED.families()["interaction"]
    )


def as_of_profile_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute point-in-time spending profiles suitable for online serving."""
    return compute_features(
        read_table(spark, data_dir, "payments"), AS_OF.features(*_AS_OF_PROFILES)
    )


def as_of_link_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the distinct cards, emails and merchants linked to each entity as of payment time."""
    return compute_features(
        read_table(spark, data_dir, "payments"), AS_OF.features(*_AS_OF_LINKS)
    )


def _build_feature_table(
    spark: SparkSession, data_dir: str, feature_set: FeatureSet
) -> DataFrame:
    output_dir = new_work_folder(spark, "features")
    return store_features(
        apply_runtime_settings(spark),
        table_path(data_dir, "payments"),
        output_dir,
        feature_set,
    )
