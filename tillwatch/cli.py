"""Command-line interface with one subcommand per job, generated from the job's signature."""

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tillwatch.features.tables import FEATURE_SETS
from tillwatch.functions.metrics import PRECISION_TARGET, RECALL_TARGET, Costs, Routing
from tillwatch.functions.times import HOUR
from tillwatch.models import calibration
from tillwatch.models.boosting import BoostingSettings, FittingRows, FraudModel
from tillwatch.models.deciding import BLOCK_PRECISION, CONFIDENCE, ThresholdTuner
from tillwatch.models.explanation import REASONS
from tillwatch.models.refitting import RefitSettings
from tillwatch.operators.attribution import SEGMENTS, attribute_rate_change
from tillwatch.operators.bootstrap import Resampling, threshold_intervals
from tillwatch.operators.bursts import BurstRules, find_bursts
from tillwatch.operators.concordance import compare_rankings
from tillwatch.operators.confidence import backtest_thresholds, intervals_by_entity
from tillwatch.operators.expectations import PAYMENT_EXPECTATIONS, Expectation
from tillwatch.operators.links import LinkRules, count_recent_partners
from tillwatch.operators.monitoring import pair_with_shadow
from tillwatch.operators.payments import time_split, with_card_keys
from tillwatch.operators.stability import DriftLimits, fit_baseline
from tillwatch.operators.validation import HoldoutLimits
from tillwatch.plans import (
    acceptance,
    deciding,
    end_to_end,
    entities,
    feature_tables,
    hard_negatives,
    history_repair,
    importing,
    ingestion,
    labels,
    model_selection,
    monthly_features,
    promotion,
    refitting,
    retraining,
    separation,
    thresholds,
    training,
    validation,
)
from tillwatch.plans.feature_tables import read_features, read_payments
from tillwatch.schema import ANALYST_REVIEWS, DEFAULT_CUTOFF, PAYMENT_FEED, SCORE_LOG
from tillwatch.session import build_session
from tillwatch.sources.exports import ExportLayout
from tillwatch.sources.files import read_parquet, write_parquet
from tillwatch.sources.filesystem import read_json, require_path, get_size_bytes
from tillwatch.sources.reports import read_report, collect_records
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
from tillwatch.streaming.cusum import ChangeLimits
from tillwatch.streaming.drift import DriftMonitor
from tillwatch.streaming.feeds import read_parquet_stream
from tillwatch.streaming.links import LinkMonitor
from tillwatch.streaming.rate_changes import RateChangeMonitor

_COMMANDS: dict[str, Callable] = {}
_UPDATED_TABLES = {
    "labels": labels.label_table,
    "history": history_repair.history_table,
    "profiles": entities.profile_table,
}
_CHOICES = {"feature_set": list(FEATURE_SETS), "kind": list(_UPDATED_TABLES)}
_DEFAULT_LAYOUT = ExportLayout()
_GAP_MINUTES = BurstRules.gap / timedelta(minutes=1)


def command(job: Callable) -> Callable:
    """Register a function as a subcommand. Parameters with defaults become options."""
    _COMMANDS[job.__name__.replace("_", "-")] = job
    return job


@command
def run(
    spark,
    payments,
    work_folder,
    feature_set="advanced",
    cutoff=DEFAULT_CUTOFF,
    rounds=BoostingSettings.rounds,
    max_rows=FittingRows.max_rows,
    precision=PRECISION_TARGET,
    layout=_DEFAULT_LAYOUT,
):
    """Run the end-to-end pipeline from raw payments to decisions. Rerun to resume."""
    settings = _build_boosting_settings(rounds, max_rows)
    selected_feature_set = FEATURE_SETS[feature_set]
    end_to_end.run_pipeline(
        spark,
        payments,
        work_folder,
        selected_feature_set,
        cutoff,
        settings,
        precision,
        layout,
    )
    stages = ("training", "optimized", "validation")
    reports = {stage: read_report(spark, f"{work_folder}/{stage}") for stage in stages}
    return {
        "features": feature_tables.read_build_summary(spark, f"{work_folder}/features"),
        **reports,
    }


@command
def accept(spark, payments, output, expect="usual", layout=_DEFAULT_LAYOUT):
    """Write an export only if it passes data quality expectations, either built in ("usual") or from a JSON file."""
    return acceptance.accept_payments(
        read_payments(spark, payments, layout),
        output,
        _resolve_expectations(spark, expect),
    )


@command
def build_features(
    spark,
    payments,
    output,
    feature_set="advanced",
    expect="nothing",
    layout=_DEFAULT_LAYOUT,
):
    """Build and store a feature table, and report its payments, frauds and unreadable rows."""
    expectations = _resolve_expectations(spark, expect)
    feature_tables.store_features(
        spark, payments, output, FEATURE_SETS[feature_set], layout, expectations
    )
    return feature_tables.read_build_summary(spark, output)


@command
def link_features(spark, payments, output, layout=_DEFAULT_LAYOUT):
    """Write each payment's counts of distinct cards per email and emails per card over the last hour, day and week."""
    write_parquet(count_recent_partners(read_payments(spark, payments, layout)), output)


@command
def fill_features(spark, features, output, cutoff=DEFAULT_CUTOFF):
    """Fill a feature table's missing numbers with the medians before the cutoff, and mark them."""
    feature_tables.write_imputed_features(
        read_features(spark, features), output, cutoff
    )


@command
def rank_features(spark, features, output):
    """Rank a feature table's columns by ANOVA and chi-square."""
    return separation.analyse_separation(spark, features, output).report


@command
def train(
    spark,
    features,
    output,
    cutoff=DEFAULT_CUTOFF,
    rounds=BoostingSettings.rounds,
    max_rows=FittingRows.max_rows,
):
    """Train on payments before the cutoff and score the holdout."""
    return training.train_and_score(
        spark, features, output, cutoff, _build_boosting_settings(rounds, max_rows)
    ).report


@command
def select_model(
    spark,
    features,
    output,
    depths="4,6,8",
    cutoff=DEFAULT_CUTOFF,
    rounds=BoostingSettings.rounds,
):
    """Tune tree depth on the months before the cutoff, refit the best model and score the holdout."""
    settings = BoostingSettings(rounds=rounds)
    candidates = model_selection.depth_candidates(
        settings, [int(depth) for depth in depths.split(",")]
    )
    return model_selection.select_model(
        read_features(spark, features), output, candidates, cutoff, settings
    ).report


@command
def train_deciding(
    spark,
    features,
    output,
    cutoff=DEFAULT_CUTOFF,
    rounds=BoostingSettings.rounds,
    block_precision=BLOCK_PRECISION,
    review_precision=PRECISION_TARGET,
    confidence=CONFIDENCE,
):
    """Train and save a block/review/allow pipeline, tuning its trees and thresholds on pre-cutoff data."""
    tuner = ThresholdTuner(
        block_precision=block_precision,
        review_precision=review_precision,
        confidence=confidence,
    )
    features_df = read_features(spark, features)
    settings = BoostingSettings(rounds=rounds)
    return deciding.train_deciding_model(
        features_df, output, cutoff, settings, tuner
    ).report


@command
def mine(
    spark,
    features,
    output,
    share=0.1,
    seed=BoostingSettings.seed,
    cutoff=DEFAULT_CUTOFF,
    rounds=BoostingSettings.rounds,
    with_all_rows=False,
):
    """Train with hard negative mining and compare the result with uniform sampling."""
    features_df = read_features(spark, features)
    settings = BoostingSettings(rounds=rounds)
    job = hard_negatives.train_with_hard_negatives
    return job(
        features_df, output, share, seed, cutoff, settings, with_all_rows=with_all_rows
    ).report


@command
def refit(
    spark,
    features,
    model,
    output,
    cutoff=DEFAULT_CUTOFF,
    steps=RefitSettings.steps,
    caution=RefitSettings.caution,
):
    """Refit a saved model's leaf values on all pre-cutoff payments and report the improvement on the holdout."""
    features_df = read_features(spark, features)
    saved_model = FraudModel.load(spark, model)
    return refitting.refit_and_score(
        features_df, saved_model, output, cutoff, RefitSettings(steps, caution)
    ).report


@command
def retrain_monthly(
    spark, features, output, rounds=BoostingSettings.rounds, precision=PRECISION_TARGET
):
    """Run walk-forward training and evaluation for each month that has no model yet."""
    settings = BoostingSettings(rounds=rounds)
    retraining.walk_forward(read_features(spark, features), output, settings, precision)


@command
def promote(
    spark,
    payments,
    lines,
    reviews,
    live_scores,
    model_store,
    cutoff=DEFAULT_CUTOFF,
    rounds=BoostingSettings.rounds,
    precision=PRECISION_TARGET,
    recall=RECALL_TARGET,
    layout=_DEFAULT_LAYOUT,
):
    """Retrain on the corrected payments and promote the model to production if it meets the targets."""
    inputs = (
        read_payments(spark, payments, layout),
        read_parquet(spark, lines),
        read_parquet(spark, reviews),
    )
    live_scores_df = thresholds.read_predictions(spark, live_scores)
    targets = promotion.Targets(precision, recall)
    settings = BoostingSettings(rounds=rounds)
    return promotion.retrain_and_promote(
        *inputs, live_scores_df, model_store, cutoff, targets, settings
    ).report


@command
def fit_calibration(spark, predictions, mapping, cutoff=DEFAULT_CUTOFF):
    """Fit and save a calibration mapping from scores to fraud probabilities, using pre-cutoff data."""
    train_df, _ = time_split(thresholds.read_predictions(spark, predictions), cutoff)
    write_parquet(calibration.fit_calibration(train_df), mapping)


@command
def calibrate(spark, scores, mapping, output):
    """Add calibrated fraud probabilities to a score table using a saved mapping."""
    write_parquet(
        calibration.calibrate(
            read_parquet(spark, scores), read_parquet(spark, mapping)
        ),
        output,
    )


@command
def score(spark, features, model, output):
    """Score a feature table with a saved model."""
    training.score_features(read_features(spark, features), model, output)


@command
def explain(spark, features, model, output, reasons=REASONS):
    """Write the features that contribute most to each payment's score from a saved model."""
    training.explain_features(read_features(spark, features), model, output, reasons)


@command
def uncertainty(
    spark,
    predictions,
    precision=PRECISION_TARGET,
    resamples=Resampling.resamples,
    seed=Resampling.seed,
):
    """Report 95 percent bootstrap confidence intervals for the precision-targeted threshold and its metrics."""
    scores_df = thresholds.read_predictions(spark, predictions)
    return collect_records(
        threshold_intervals(scores_df, precision, Resampling(resamples, seed))
    )


@command
def clustered_uncertainty(
    spark, predictions, payments, confidence=0.95, layout=_DEFAULT_LAYOUT
):
    """Report confidence intervals for the logged precision and recall, clustered by card, merchant or day."""
    predictions_df = thresholds.read_predictions(spark, predictions)
    return collect_records(
        intervals_by_entity(
            predictions_df, read_payments(spark, payments, layout), confidence
        )
    )


@command
def backtest(spark, predictions, precision=PRECISION_TARGET, confidences="0.5,0.95"):
    """Backtest each week with the previous week's precision-targeted threshold, at each confidence level."""
    scores_df = thresholds.read_predictions(spark, predictions)
    levels = [float(level) for level in confidences.split(",")]
    return collect_records(
        backtest_thresholds(scores_df, precision, levels).orderBy(
            "week_start", "confidence"
        )
    )


@command
def judge_shadow(spark, predictions, shadow_calls, confidence=0.95):
    """Test whether the shadow model ranks fraud significantly better than the live model."""
    paired_df = pair_with_shadow(
        thresholds.read_predictions(spark, predictions),
        read_parquet(spark, shadow_calls),
    )
    return collect_records(compare_rankings(paired_df, "live", "shadow", confidence))


@command
def attribute(
    spark,
    payments,
    output,
    since=DEFAULT_CUTOFF,
    columns=",".join(SEGMENTS),
    layout=_DEFAULT_LAYOUT,
):
    """Write each segment's contribution to the fraud rate change since a given time. Columns are comma-separated."""
    payments_df = with_card_keys(read_payments(spark, payments, layout))
    write_parquet(attribute_rate_change(payments_df, columns.split(","), since), output)


@command
def optimize(spark, predictions, output, precision=PRECISION_TARGET, tune_before=""):
    """Choose the threshold with the best recall at a precision target."""
    return thresholds.optimize_precision(
        spark, predictions, output, precision, tune_before or None
    ).report


@command
def impact(
    spark,
    baseline,
    optimized,
    loss=float(Costs.loss_per_fraud),
    review=float(Costs.cost_per_review),
):
    """Report the business impact of the baseline and optimized decisions."""
    return collect_records(
        thresholds.report_business_impact(
            spark, baseline, optimized, Costs(loss, review)
        )
    )


@command
def validate(
    spark,
    payments,
    cutoff=DEFAULT_CUTOFF,
    min_days=HoldoutLimits.min_days,
    min_frauds=HoldoutLimits.min_frauds,
    rate_tolerance=HoldoutLimits.rate_tolerance,
    layout=_DEFAULT_LAYOUT,
):
    """Validate that the holdout is out-of-time, long enough and stable."""
    holdout_thresholds = HoldoutLimits(min_days, min_frauds, rate_tolerance)
    return collect_records(
        validation.validate_out_of_time(
            spark, payments, cutoff, holdout_thresholds, layout
        )
    )[0]


@command
def route(
    spark,
    predictions,
    output,
    block_above=Routing.block_above,
    review_from=Routing.review_from,
):
    """Log whether each scored payment is blocked, reviewed or allowed."""
    scores_df = thresholds.read_predictions(spark, predictions)
    thresholds.route_payments(scores_df, output, Routing(block_above, review_from))


@command
def import_exports(spark, listing, output):
    """Load exports into one table. The listing is a JSON array of {path, time_pattern, line_breaks}."""
    exports = [
        importing.Export(entry.pop("path"), ExportLayout(**entry))
        for entry in read_json(spark, listing)
    ]
    return importing.import_exports(spark, exports, output).report


@command
def import_unknown(spark, paths, output, line_breaks=False):
    """Load exports into one table, inferring their timestamp formats. Paths are comma-separated."""
    return importing.import_unknown_exports(
        spark, paths.split(","), output, line_breaks
    ).report


@command
def ingest(spark, lines, output):
    """Parse raw CSV lines into typed records and quarantine invalid lines."""
    ingestion.ingest_lines(read_parquet(spark, lines), output)


@command
def merge_deliveries(spark, payments, lines, table, layout=_DEFAULT_LAYOUT):
    """Merge incoming CSV lines into the payment table, which is initialised from the given payments."""
    ingestion.init_payment_table(read_payments(spark, payments, layout), table)
    ingestion.merge_deliveries(read_parquet(spark, lines), table)


@command
def compact(spark, table, before=DEFAULT_CUTOFF):
    """Compact the payment table's months before the given date into a single version."""
    return _summarise_obsolete_folders(
        spark, ingestion.compact_payments(spark, table, before)
    )


@command
def compact_table(spark, table, kind="labels"):
    """Compact the label, fraud history or profile table into a single version."""
    versioned_table = _UPDATED_TABLES[kind](spark, require_path(spark, table, "table"))
    versioned_table.compact()
    return _summarise_obsolete_folders(spark, versioned_table.vacuum())


@command
def merge_labels(spark, payments, reviews, output, layout=_DEFAULT_LAYOUT):
    """Merge analyst verdicts into the label table."""
    labels.merge_labels(
        read_payments(spark, payments, layout), read_parquet(spark, reviews), output
    )


@command
def repair_history(spark, payments, reviews, table, layout=_DEFAULT_LAYOUT):
    """Apply analyst verdicts to the fraud history table, building it first if it does not exist."""
    payments_df = read_payments(spark, payments, layout)
    if not history_repair.history_table(spark, table).exists:
        history_repair.write_history(payments_df, table)
    return {
        "repaired_rows": history_repair.repair_history(
            payments_df, read_parquet(spark, reviews), table
        ).count()
    }


@command
def append_month(spark, payments, month, output, layout=_DEFAULT_LAYOUT):
    """Append one month (YYYY-MM) to the history and velocity features."""
    monthly_features.append_month(
        read_payments(spark, payments, layout),
        date.fromisoformat(f"{month}-01"),
        output,
    )


@command
def merge_profiles(spark, payments, month, table, layout=_DEFAULT_LAYOUT):
    """Merge one month (YYYY-MM) into the email, card and merchant profiles."""
    entities.merge_month(
        read_payments(spark, payments, layout), date.fromisoformat(f"{month}-01"), table
    )


@command
def find_rings(spark, payments, output, layout=_DEFAULT_LAYOUT):
    """Write the ring membership of every email and card."""
    entities.write_rings(read_payments(spark, payments, layout), output)


@command
def bursts(
    spark,
    payments,
    output,
    gap_minutes=_GAP_MINUTES,
    min_payments=BurstRules.min_payments,
    layout=_DEFAULT_LAYOUT,
):
    """Detect and write bursts of closely spaced payments per email or card."""
    rules = BurstRules(timedelta(minutes=gap_minutes), min_payments)
    write_parquet(find_bursts(read_payments(spark, payments, layout), rules), output)


@command
def export(spark, payments, output, layout=_DEFAULT_LAYOUT):
    """Export the payments in time order, without identifiers."""
    feature_tables.export_payments(read_payments(spark, payments, layout), output)


@command
def stream_land(spark, inbox, merchants, output, every_minutes=0.0):
    """Ingest and deduplicate the live payment feed."""
    merchants_df = read_parquet(spark, merchants)
    _await_termination(
        landing.land_payments(
            _read_payment_feed(spark, inbox),
            merchants_df,
            output,
            _trigger_interval(every_minutes),
        )
    )


@command
def stream_velocity(spark, inbox, output, every_minutes=0.0, close=False):
    """Compute velocity features for live payments. Use --close after the feed ends to flush pending rows."""
    _await_termination(
        velocity.track_velocity(
            _read_payment_feed(spark, inbox), output, _trigger_interval(every_minutes)
        )
    )
    if close:
        velocity.close_velocity(spark, output)
    return {"set_aside": admission.Admissions(spark, output).set_aside_counts()}


@command
def stream_admit(spark, inbox, output, every_minutes=0.0):
    """Deduplicate live payments for stream-alerts and stream-keyed-velocity, keeping the first on-time record."""
    _await_termination(
        admission.admit_deliveries(
            _read_payment_feed(spark, inbox), output, _trigger_interval(every_minutes)
        )
    )
    return {"set_aside": admission.Admissions(spark, output).set_aside_counts()}


@command
def stream_alerts(
    spark, output, max_per_hour=alerts.MAX_PER_HOUR, every_minutes=0.0, close=False
):
    """Alert on high-velocity emails, using the stream-admit output directory. Use --close after the feed ends."""
    _await_termination(
        alerts.raise_alerts(
            spark, output, max_per_hour, _trigger_interval(every_minutes)
        )
    )
    if close:
        alerts.close_alerts(spark, output, max_per_hour)


@command
def stream_keyed_velocity(
    spark, output, state_keys=keyed_velocity.STATE_KEYS, every_minutes=0.0, close=False
):
    """Compute velocity features for live payments from keyed state, using the stream-admit output directory."""
    if close:
        keyed_velocity.close_keyed_velocity(spark, output)
    else:
        _await_termination(
            keyed_velocity.follow_velocity(
                spark, output, _trigger_interval(every_minutes), state_keys
            )
        )


@command
def stream_bursts(
    spark,
    output,
    gap_minutes=_GAP_MINUTES,
    min_payments=BurstRules.min_payments,
    every_minutes=0.0,
    close=False,
):
    """Report each burst of live payments once it ends, using the stream-admit output directory."""
    burst_monitor = BurstMonitor(
        output, BurstRules(timedelta(minutes=gap_minutes), min_payments)
    )
    if close:
        burst_monitor.close(spark)
    else:
        _await_termination(burst_monitor.start(spark, _trigger_interval(every_minutes)))


@command
def stream_links(
    spark,
    output,
    hours=LinkRules.length / HOUR,
    step_hours=LinkRules.step / HOUR,
    min_partners=LinkRules.min_partners,
    every_minutes=0.0,
    close=False,
):
    """Alert on many cards per email or emails per card in a sliding window, using the stream-admit output directory."""
    link_monitor = LinkMonitor(
        output, LinkRules(hours * HOUR, step_hours * HOUR, min_partners)
    )
    if close:
        link_monitor.close(spark)
    else:
        _await_termination(link_monitor.start(spark, _trigger_interval(every_minutes)))


@command
def stream_drift(
    spark,
    inbox,
    past_scores,
    output,
    cutoff=DEFAULT_CUTOFF,
    limit=DriftLimits.index,
    every_minutes=0.0,
    close=False,
):
    """Alert on daily score drift against a baseline of pre-cutoff scores, fitted on the first run only."""
    drift_monitor = DriftMonitor(output, limits=DriftLimits(limit))
    scores_df = read_parquet_stream(spark, inbox, SCORE_LOG)
    if not drift_monitor.has_baseline(spark):
        drift_monitor.set_baseline(
            spark,
            fit_baseline(
                time_split(thresholds.read_predictions(spark, past_scores), cutoff)[0]
            ),
        )
    if close:
        drift_monitor.close(scores_df)
    else:
        _await_termination(
            drift_monitor.start(scores_df, _trigger_interval(every_minutes))
        )
    daily_table = drift_monitor.days(spark)
    return {
        "drifted_days": (
            daily_table.read().filter("drifted").count() if daily_table.loads else 0
        )
    }


@command
def stream_rate_changes(
    spark,
    inbox,
    output,
    by="",
    learning_days=ChangeLimits.learning_days,
    change=ChangeLimits.change,
    alert_limit=ChangeLimits.alert_limit,
    disorder_hours=1.0,
    every_minutes=0.0,
    close=False,
):
    """Alert on sustained fraud rate changes, overall or grouped by columns given as DDL, e.g. "merchant_id bigint"."""
    group_schema = StructType.fromDDL(by) if by else StructType()
    labelled_df = read_parquet_stream(
        spark, inbox, StructType([*SCORE_LOG, *group_schema])
    )
    rate_monitor = RateChangeMonitor(
        output,
        group_schema.names,
        ChangeLimits(learning_days, change, alert_limit),
        disorder_hours * HOUR,
    )
    if close:
        rate_monitor.close(labelled_df)
    else:
        _await_termination(
            rate_monitor.start(labelled_df, _trigger_interval(every_minutes))
        )
    return {
        "alerts": (
            dict(rate_monitor.alerts(spark).groupBy("status").count().collect())
            if rate_monitor.days(spark).loads
            else {}
        )
    }


@command
def train_live(
    spark,
    payments,
    reviews,
    merchants,
    model,
    cutoff=DEFAULT_CUTOFF,
    rounds=BoostingSettings.rounds,
    layout=_DEFAULT_LAYOUT,
):
    """Train and save the model used by stream-decide."""
    inputs = (
        read_payments(spark, payments, layout),
        read_parquet(spark, reviews),
        read_parquet(spark, merchants),
    )
    decisions.prepare_live_model(
        *inputs, model, cutoff, BoostingSettings(rounds=rounds)
    )


@command
def stream_decide(spark, inbox, model, output, every_minutes=0.0):
    """Block, review or allow each live payment as it arrives."""
    _await_termination(
        decisions.decide_live(
            _read_payment_feed(spark, inbox),
            model,
            output,
            every=_trigger_interval(every_minutes),
        )
    )


@command
def stream_score(spark, inbox, model, output, every_minutes=0.0):
    """Score a feature stream with a saved model in shadow mode and log its decisions."""
    saved_model = FraudModel.load(spark, model)
    features_df = read_parquet_stream(spark, inbox, scoring.feature_schema(saved_model))
    _await_termination(
        scoring.shadow_score(
            features_df, saved_model, output, every=_trigger_interval(every_minutes)
        )
    )


@command
def stream_monitor(spark, inbox, output, every_minutes=0.0):
    """Track daily quality metrics for a stream of decisions."""
    _await_termination(
        monitor.monitor_daily(
            read_parquet_stream(spark, inbox, SCORE_LOG),
            output,
            every=_trigger_interval(every_minutes),
        )
    )


@command
def stream_feedback(
    spark,
    predictions_inbox,
    reviews_inbox,
    output,
    disorder_hours=feedback.WATERMARK_DELAY / HOUR,
    salts=1,
    every_minutes=0.0,
):
    """Join the prediction stream with subsequent analyst verdicts."""
    predictions_df = read_parquet_stream(spark, predictions_inbox, SCORE_LOG)
    reviews_df = read_parquet_stream(spark, reviews_inbox, ANALYST_REVIEWS)
    options = {
        "disorder": disorder_hours * HOUR,
        "salts": salts,
        "every": _trigger_interval(every_minutes),
    }
    _await_termination(
        feedback.join_feedback(predictions_df, reviews_df, output, **options)
    )
    return {"set_aside": feedback.count_late_rows(spark, output)}


@command
def stream_watchlist(
    spark, inbox, payments, output, every_minutes=0.0, layout=_DEFAULT_LAYOUT
):
    """Maintain a watchlist of cards with confirmed fraud."""
    reviews_df = read_parquet_stream(spark, inbox, ANALYST_REVIEWS)
    _await_termination(
        watchlist.watch_cards(
            reviews_df,
            read_payments(spark, payments, layout),
            output,
            _trigger_interval(every_minutes),
        )
    )


def main(argv: Sequence[str] | None = None) -> None:
    """Run one job, and print its report if it has one."""
    options = vars(_build_parser().parse_args(argv))
    if "time_pattern" in options:
        options["layout"] = ExportLayout(
            options.pop("time_pattern"), options.pop("line_breaks")
        )
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("tillwatch").setLevel(logging.INFO)
    report = _COMMANDS[options.pop("job")](build_session(), **options)
    if report is not None:
        print(json.dumps(report, indent=2))


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tillwatch", description="Payment-fraud analytics on Spark."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="job")
    for name, job in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=job.__doc__, description=job.__doc__
        )
        for parameter in list(inspect.signature(job).parameters.values())[1:]:
            _add_argument(subparser, parameter.name, parameter.default)
    return parser


def _add_argument(parser: argparse.ArgumentParser, name: str, default: object) -> None:
    option = f"--{name.replace('_', '-')}"
    if default is inspect.Parameter.empty:
        parser.add_argument(name)
    elif default is _DEFAULT_LAYOUT:
        parser.add_argument(
            "--time-pattern",
            help="Spark pattern of the payments' times, or auto to detect them",
        )
        parser.add_argument(
            "--line-breaks",
            action="store_true",
            help="quoted CSV fields may span lines",
        )
    elif default is False:
        parser.add_argument(option, action="store_true")
    else:
        choices = _CHOICES.get(name)
        parser.add_argument(
            option,
            type=type(default),
            default=default,
            choices=choices,
            help="default: %(default)s",
        )


def _build_boosting_settings(rounds: int, max_rows: int) -> BoostingSettings:
    """Build the boosting settings. A ``max_rows`` of 0 fits the trees on all rows."""
    return BoostingSettings(rounds=rounds, fitting=FittingRows(max_rows or None))


def _resolve_expectations(spark: SparkSession, expect: str) -> Sequence[Expectation]:
    presets = {"nothing": (), "usual": PAYMENT_EXPECTATIONS}
    return (
        presets[expect]
        if expect in presets
        else acceptance.read_expectations(spark, expect)
    )


def _summarise_obsolete_folders(spark: SparkSession, folders: list[str]) -> dict:
    """Report the folders from earlier runs that no version references, and their total size in bytes."""
    return {
        "obsolete_folders": folders,
        "obsolete_bytes": sum(get_size_bytes(spark, folder) for folder in folders),
    }


def _read_payment_feed(spark: SparkSession, inbox: str) -> DataFrame:
    return read_parquet_stream(spark, inbox, PAYMENT_FEED)


def _trigger_interval(minutes: float) -> timedelta | None:
    """Return the trigger interval, or None for 0 so that the stream stops after processing the available data."""
    return timedelta(minutes=minutes) if minutes else None


def _await_termination(query: StreamingQuery) -> None:
    query.awaitTermination()
