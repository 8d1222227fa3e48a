"""Resumable four-stage pipeline from the raw export to fraud decisions."""

import logging
from collections.abc import Callable
from dataclasses import asdict
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tillwatch.features.tables import ADVANCED, FeatureSet
from tillwatch.functions.metrics import PRECISION_TARGET
from tillwatch.functions.times import TimestampLike, utc_datetime
from tillwatch.models.boosting import BoostingSettings
from tillwatch.plans.feature_tables import store_features
from tillwatch.plans.thresholds import optimize_precision, read_optimized_predictions
from tillwatch.plans.training import train_and_score
from tillwatch.plans.validation import store_validation
from tillwatch.schema import DEFAULT_CUTOFF
from tillwatch.sources.exports import ExportLayout
from tillwatch.sources.filesystem import (
    count_numbered_paths,
    exists,
    read_json,
    write_json,
)
from tillwatch.sources.reports import read_report

_log = logging.getLogger(__name__)


def run_pipeline(
    spark: SparkSession,
    payments_path: str,
    work_dir: str,
    feature_set: FeatureSet = ADVANCED,
    cutoff: TimestampLike = DEFAULT_CUTOFF,
    settings: BoostingSettings = BoostingSettings(),
    target: float = PRECISION_TARGET,
    layout: ExportLayout = ExportLayout(),
) -> DataFrame:
    """Build features, train and score, select the precision threshold, and validate the split.

    Each stage reads from storage and publishes its directory only on completion. A rerun therefore
    skips completed stages and retries an interrupted one. Raises ``ValueError`` if a completed stage
    was built from a different input path or with different settings.
    """
    features_path, training_path, optimized_path, validation_path = (
        f"{work_dir}/{stage}"
        for stage in ("features", "training", "optimized", "validation")
    )
    predictions_path = f"{training_path}/predictions"
    source_config = {"payments": payments_path, **asdict(layout)}
    split_config = {"cutoff": utc_datetime(cutoff)}
    feature_config = {
        **asdict(feature_set.settings),
        "without": sorted(feature_set.without),
    }
    stages = (
        (
            features_path,
            source_config | feature_config,
            partial(
                store_features, spark, payments_path, features_path, feature_set, layout
            ),
        ),
        (
            training_path,
            split_config | asdict(settings),
            partial(
                train_and_score, spark, features_path, training_path, cutoff, settings
            ),
        ),
        (
            optimized_path,
            {"target": target},
            partial(
                optimize_precision, spark, predictions_path, optimized_path, target
            ),
        ),
        (
            validation_path,
            source_config | split_config,
            partial(
                store_validation, spark, payments_path, validation_path, cutoff, layout
            ),
        ),
    )
    for output, config, run_stage in stages:
        _run_once(
            spark,
            output,
            {name: str(value) for name, value in config.items()},
            run_stage,
        )

    decisions_df = read_optimized_predictions(
        spark, f"{optimized_path}/predictions"
    ).drop("target_met")
    return decisions_df.withColumn(
        "split_valid", lit(read_report(spark, validation_path)["valid"])
    )


def _run_once(
    spark: SparkSession,
    output: str,
    config: dict[str, str],
    run_stage: Callable[[], object],
) -> None:
    """Run a stage, or verify that its config is unchanged if its output already exists.

    Each attempt records its config before running, so the latest record belongs to the successful attempt.
    """
    attempt_prefix = f"{output}.settings/attempt-"
    attempt_count = count_numbered_paths(spark, attempt_prefix)
    if not exists(spark, output):
        _log.info("building %s", output)
        write_json(spark, f"{attempt_prefix}{attempt_count}", config)
        run_stage()
        return
    stored_config = (
        read_json(spark, f"{attempt_prefix}{attempt_count - 1}")
        if attempt_count
        else {}
    )
    if changed_keys := [
        name for name in config if stored_config.get(name) != config[name]
    ]:
        raise ValueError(
            f"{output} was made with other {', '.join(changed_keys)}; use a new work folder"
        )
    _log.info("keeping %s", output)
