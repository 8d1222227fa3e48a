"""Queries that replay stored feeds through the streaming jobs and return each job's final table."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tillwatch.features.tables import BASE
from tillwatch.models.boosting import BoostingSettings, FraudModel, train_model
from tillwatch.operators.payments import time_split
from tillwatch.operators.stability import fit_baseline
from tillwatch.queries.inputs import materialize_feature_splits, read_table
from tillwatch.queries.models import DEFAULT_BOOSTING_SETTINGS
from tillwatch.schema import ID, LABEL, MERCHANT, SCORE, TIME
from tillwatch.sources.scratch import new_work_folder
from tillwatch.streaming import (
    admission,
    alerts,
    decisions,
    feedback,
    keyed_velocity,
    landing,
    monitor,
    scoring,
    velocity,
    watchlist,
)
from tillwatch.streaming.bursts import BurstMonitor
from tillwatch.streaming.drift import DriftMonitor
from tillwatch.streaming.feeds import DEFAULT_DELIVERIES, Recording, replay
from tillwatch.streaming.links import LinkMonitor
from tillwatch.streaming.rate_changes import RateChangeMonitor
from tillwatch.streaming.watches import PaymentMonitor


def stream_land_payments(
    spark: SparkSession, data_dir: str, deliveries: int = DEFAULT_DELIVERIES
) -> DataFrame:
    """Ingest and deduplicate live payments, adding merchant data and their on-time or late status."""
    work_dir = new_work_folder(spark, "landing")
    merchants = read_table(spark, data_dir, "merchants")
    start_query = partial(landing.land_payments, merchants=merchants, output=work_dir)
    replay(
        [_payment_feed(spark, data_dir)], start_query, f"{work_dir}/inbox", deliveries
    )
    return landing.landing_table(spark, work_dir).read().drop("arrival_date")


def stream_velocity(
    spark: SparkSession, data_dir: str, deliveries: int = DEFAULT_DELIVERIES
) -> DataFrame:
    """Compute trailing email, card and merchant velocity for each on-time payment."""
    work_dir = new_work_folder(spark, "velocity")
    start_query = partial(velocity.track_velocity, output=work_dir)
    replay(
        [_payment_feed(spark, data_dir)], start_query, f"{work_dir}/inbox", deliveries
    )
    return velocity.close_velocity(spark, work_dir)


def stream_keyed_velocity(
    spark: SparkSession, data_dir: str, deliveries: int = DEFAULT_DELIVERIES
) -> DataFrame:
    """Compute the same result as ``stream_velocity`` using state keyed by entity and shard."""
    work_dir = new_work_folder(spark, "velocity")

    def start_query(feed: DataFrame) -> StreamingQuery:
        admission.admit_deliveries(feed, work_dir).awaitTermination()
        return keyed_velocity.follow_velocity(spark, work_dir)

    replay(
        [_payment_feed(spark, data_dir)], start_query, f"{work_dir}/inbox", deliveries
    )
    return keyed_velocity.close_keyed_velocity(spark, work_dir)


def stream_payment_bursts(
    spark: SparkSession, data_dir: str, deliveries: int = DEFAULT_DELIVERIES
) -> DataFrame:
    """Detect bursts of three or more on-time payments per email or card, with gaps of at most ten minutes."""
    return _replay_monitor(
        BurstMonitor(new_work_folder(spark, "bursts")),
        _payment_feed(spark, data_dir),
        deliveries,
    )


def stream_link_alerts(
    spark: SparkSession, data_dir: str, deliveries: int = DEFAULT_DELIVERIES
) -> DataFrame:
    """Flag emails linked to three or more cards, and vice versa, in a one-day window sliding every six hours."""
    return _replay_monitor(
        LinkMonitor(new_work_folder(spark, "links")),
        _payment_feed(spark, data_dir),
        deliveries,
    )


def stream_email_alerts(
    spark: SparkSession, data_dir: str, deliveries: int = DEFAULT_DELIVERIES
) -> DataFrame:
    """Alert on emails with more than ten on-time payments in a one-hour tumbling window."""
    work_dir = new_work_folder(spark, "alerts")

    def start_query(feed: DataFrame) -> StreamingQuery:
        admission.admit_deliveries(feed, work_dir).awaitTermination()
        return alerts.raise_alerts(spark, work_dir)

    replay(
        [_payment_feed(spark, data_dir)], start_query, f"{work_dir}/inbox", deliveries
    )
    return alerts.close_alerts(spark, work_dir)


def stream_shadow_scoring(
    spark: SparkSession,
    data_dir: str,
    deliveries: int = DEFAULT_DELIVERIES,
    settings: BoostingSettings = DEFAULT_BOOSTING_SETTINGS,
) -> DataFrame:
    """Shadow-score the streamed holdout with a saved model and join its batch scores for comparison."""
    train, holdout = materialize_feature_splits(spark, data_dir, BASE)
    model = train_model(train, settings)
    work_dir = new_work_folder(spark, "shadow")
    model.save(f"{work_dir}/model")
    loaded_model = FraudModel.load(spark, f"{work_dir}/model")
    start_query = partial(scoring.shadow_score, model=loaded_model, output=work_dir)
    replay(
        [Recording(holdout.to(scoring.feature_schema(loaded_model)))],
        start_query,
        f"{work_dir}/inbox",
        deliveries,
    )

    batch_scores = model.score(holdout, into="batch_probability").select(
        ID, LABEL, "batch_probability"
    )
    comparison = scoring.read_shadow_decisions(spark, work_dir).join(batch_scores, ID)
    return comparison.select(ID, TIME, LABEL, SCORE, "batch_probability", "decision")


def stream_daily_monitor(
    spark: SparkSession, data_dir: str, deliveries: int = DEFAULT_DELIVERIES
) -> DataFrame:
    """Compute the daily confusion matrix, precision and recall, and alert on metrics below target."""
    work_dir = new_work_folder(spark, "monitor")
    start_query = partial(monitor.monitor_daily, output=work_dir)
    replay(
        [Recording(read_table(spark, data_dir, "score_log"))],
        start_query,
        f"{work_dir}/inbox",
        deliveries,
    )
    return monitor.metrics_table(spark, work_dir).read()


def stream_fraud_rate_changes(
    spark: SparkSession, data_dir: str, deliveries: int = DEFAULT_DELIVERIES
) -> DataFrame:
    """Run sequential change-point detection on the daily fraud rate, alerting once per sustained rise or fall."""
    return _detect_rate_changes(
        read_table(spark, data_dir, "score_log"), [], deliveries
    )


def stream_merchant_rate_changes(
    spark: SparkSession, data_dir: str, deliveries: int = DEFAULT_DELIVERIES
) -> DataFrame:
    """Detect fraud rate changes per merchant to locate their source. Unknown merchants form one series."""
    merchant_ids = read_table(spark, data_dir, "payments").select(ID, MERCHANT)
    return _detect_rate_changes(
        read_table(spark, data_dir, "score_log").join(merchant_ids, ID, "left"),
        [MERCHANT],
        deliveries,
    )


def stream_score_drift(
    spark: SparkSession, data_dir: str, deliveries: int = DEFAULT_DELIVERIES
) -> DataFrame:
    """Measure daily holdout score drift against the pre-cutoff baseline. Alerts do not require labels."""
    reference, holdout = time_split(
        read_table(spark, data_dir, "score_log").select(TIME, SCORE)
    )
    drift_monitor = DriftMonitor(new_work_folder(spark, "drift"))
    drift_monitor.set_baseline(spark, fit_baseline(reference))
    return drift_monitor.close(
        *replay(
            [Recording(holdout, TIME)],
            drift_monitor.start,
            f"{drift_monitor.output}/inbox",
            deliveries,
        )
    )


def stream_feedback_join(
    spark: SparkSession,
    data_dir: str,
    deliveries: int = DEFAULT_DELIVERIES,
    salts: int = 1,
) -> DataFrame:
    """Join predictions to their conclusive analyst reviews received within fourteen days."""
    work_dir = new_work_folder(spark, "feedback")
    feeds = [
        Recording(read_table(spark, data_dir, "score_log"), TIME),
        Recording(read_table(spark, data_dir, "analyst_reviews"), "reviewed_at"),
    ]
    replay(
        feeds,
        partial(feedback.join_feedback, output=work_dir, salts=salts),
        f"{work_dir}/inbox",
        deliveries,
    )
    return feedback.read_feedback_pairs(spark, work_dir)


def stream_card_watchlist(
    spark: SparkSession, data_dir: str, deliveries: int = DEFAULT_DELIVERIES
) -> DataFrame:
    """Return cards with a confirmed fraud that no later review overturned."""
    work_dir = new_work_folder(spark, "watchlist")
    reviews = read_table(spark, data_dir, "analyst_reviews")
    start_query = partial(
        watchlist.watch_cards,
        payments=read_table(spark, data_dir, "payments"),
        output=work_dir,
    )
    replay([Recording(reviews)], start_query, f"{work_dir}/inbox", deliveries)
    return watchlist.get_watchlist_table(spark, work_dir).read()


def stream_live_decisions(
    spark: SparkSession,
    data_dir: str,
    deliveries: int = DEFAULT_DELIVERIES,
    settings: BoostingSettings = DEFAULT_BOOSTING_SETTINGS,
) -> DataFrame:
    """Make a decision for each live payment on arrival, using only the counts available at that time."""
    work_dir = new_work_folder(spark, "live")
    static_tables = (
        read_table(spark, data_dir, name)
        for name in ("payments", "analyst_reviews", "merchants")
    )
    decisions.prepare_live_model(*static_tables, f"{work_dir}/model", settings=settings)
    start_query = partial(
        decisions.decide_live, model_folder=f"{work_dir}/model", output=work_dir
    )
    replay(
        [_payment_feed(spark, data_dir)], start_query, f"{work_dir}/inbox", deliveries
    )
    return decisions.live_decisions(spark, work_dir)


def _payment_feed(spark: SparkSession, data_dir: str) -> Recording:
    return Recording(read_table(spark, data_dir, "payment_feed"), "received_at")


def _replay_monitor(
    payment_monitor: PaymentMonitor, recording: Recording, deliveries: int
) -> DataFrame:
    def start_query(feed: DataFrame) -> StreamingQuery:
        admission.admit_deliveries(feed, payment_monitor.output).awaitTermination()
        return payment_monitor.start(feed.sparkSession)

    replay([recording], start_query, f"{payment_monitor.output}/inbox", deliveries)
    return payment_monitor.close(recording.rows.sparkSession)


def _detect_rate_changes(
    labels: DataFrame, by: list[str], deliveries: int
) -> DataFrame:
    rate_monitor = RateChangeMonitor(
        new_work_folder(labels.sparkSession, "changes"), by
    )
    return rate_monitor.close(
        *replay(
            [Recording(labels, TIME)],
            rate_monitor.start,
            f"{rate_monitor.output}/inbox",
            deliveries,
        )
    )
