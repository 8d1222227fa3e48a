"""Poisson bootstrap confidence intervals for a precision-targeted threshold and its metrics.

Each resample gives every row a Poisson(1) weight. A sum of n such weights is Poisson(n), so rows that are
equivalent for a statistic are aggregated first and resampled together. The table is therefore scanned a few
times rather than once per resample, and the draws do not depend on row order or storage layout.
"""

from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, least, lit, sqrt, when

from tillwatch.functions.metrics import PRECISION_TARGET
from tillwatch.functions.numbers import ratio_meets_target
from tillwatch.operators.curves import DEFAULT_THRESHOLD, curve_points
from tillwatch.operators.measures import RunningSum
from tillwatch.operators.windows import with_measures
from tillwatch.schema import DECISION, LABEL, SCORE
from tillwatch.sources.scratch import Store, Workspace

# Resampling outcomes with a per-score probability below exp(-_TAIL_BOUND_EXPONENT) are treated as impossible.
_TAIL_BOUND_EXPONENT = 40


@dataclass(frozen=True)
class Resampling:
    """Number of resamples, random seed and confidence level for the bootstrap.

    With 2,000 resamples, a 2.5% bound falls outside the true 1% and 5% quantiles with probability near 1e-8.
    Each task resamples ``block_scores`` distinct scores at a time.
    """

    resamples: int = 2000
    seed: int = 42
    confidence: float = 0.95
    block_scores: int = 512


def threshold_intervals(
    scores: DataFrame,
    target: float = PRECISION_TARGET,
    resampling: Resampling = Resampling(),
) -> DataFrame:
    """Return seven rows of ``metric``, ``policy``, ``estimate`` and confidence bounds ``low`` and ``high``.

    The ``optimized`` ``threshold`` is reselected in every resample from all scored rows. ``precision`` and
    ``recall`` are reported for the logged ``baseline`` decisions, for the original threshold, and as their
    paired ``difference``, using only rows that have both a score and a decision.
    """
    with Workspace() as workspace:
        points = workspace.store(
            curve_points(scores).select(
                "threshold", "new_frauds", "new_legit", "tp", "fp"
            )
        )
        threshold, candidates = _candidate_thresholds(points, target)
        thresholds = _resampled_thresholds(
            workspace.store(candidates), target, resampling, workspace.store
        )

    cells = _count_decision_cells(scores, threshold)
    resampled = np.random.default_rng([resampling.seed]).poisson(
        cells, (resampling.resamples, *cells.shape)
    )
    estimates = _metrics_from_cells(cells[None]) | {
        ("threshold", "optimized"): [threshold]
    }
    replicates = _metrics_from_cells(resampled) | {
        ("threshold", "optimized"): thresholds
    }
    quantiles = [(1 - resampling.confidence) / 2, (1 + resampling.confidence) / 2]
    rows = [
        (
            *key,
            *estimates[key],
            *np.quantile(replicates[key], quantiles, method="nearest"),
        )
        for key in estimates
    ]
    table = pa.table(
        list(map(list, zip(*rows))), ["metric", "policy", "estimate", "low", "high"]
    )
    return scores.sparkSession.createDataFrame(table)


def _candidate_thresholds(points: DataFrame, target: float) -> tuple[float, DataFrame]:
    """Return the selected threshold and the class counts of every score a resample could select.

    The lowest score that meets the target is selected. By Bernstein's inequality, most scores either miss the
    target in every resample and are pruned, or lie above a score that always meets it and are merged into one.
    For n rows this usually leaves about sqrt(n) candidates, but all n in the worst case.
    """
    tp = col("tp")
    fp = col("fp")
    score = col("threshold")
    surplus = tp * (1 - target) - fp * target
    deviation_bound = (
        sqrt(2 * _TAIL_BOUND_EXPONENT * (tp * (1 - target) ** 2 + fp * target**2))
        + _TAIL_BOUND_EXPONENT
    )
    conditions = (
        ratio_meets_target(tp, tp + fp, target),
        surplus > deviation_bound,
        surplus >= -deviation_bound,
    )
    selected, min_guaranteed, min_possible = points.agg(
        *(F.min(when(condition, score)) for condition in conditions)
    ).first()

    # A resample may omit the lowest guaranteed score, but not all of the next-higher scores as well.
    (score_cap,) = (
        points.where(score >= min_guaranteed)
        .orderBy(score)
        .limit(_TAIL_BOUND_EXPONENT + 1)
        .agg(F.max(score))
        .first()
    )
    grouped = points.where(score >= min_possible).groupBy(
        least(score, lit(score_cap)).alias("threshold")
    )
    counts = grouped.agg(
        F.sum("new_frauds").alias("frauds"), F.sum("new_legit").alias("legit")
    )
    return DEFAULT_THRESHOLD if selected is None else selected, counts


def _resampled_thresholds(
    candidates: DataFrame, target: float, resampling: Resampling, store: Store
) -> np.ndarray:
    """Return each resample's threshold, using two identically seeded passes: block totals, then block curves."""
    target_ratio = Fraction(str(target))
    resamples = resampling.resamples
    seed = resampling.seed

    def resample_block(
        block: pd.DataFrame,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return descending scores, with each resample's cumulative surplus over the target and row counts."""
        block = block.sort_values("threshold", ascending=False)
        rng = np.random.default_rng([seed, 1 + block["block"].iloc[0]])
        frauds, legit = (
            rng.poisson(block[name], (resamples, len(block)))
            for name in ("frauds", "legit")
        )
        surplus = (
            frauds * target_ratio.denominator
            - (frauds + legit) * target_ratio.numerator
        )
        return block["threshold"].to_numpy(), surplus.cumsum(axis=1), frauds + legit

    def compute_block_totals(key: tuple, block: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame(
            {
                "block": key[0],
                "resample": np.arange(resamples),
                "surplus": resample_block(block)[1][:, -1],
            }
        )

    def find_lowest_thresholds(
        block: pd.DataFrame, block_offsets: pd.DataFrame
    ) -> pd.DataFrame:
        thresholds, surplus, row_counts = resample_block(block)
        meets_target = (
            surplus + block_offsets.sort_values("resample")[["surplus"]].to_numpy() >= 0
        ) & (row_counts > 0)
        lowest = np.where(meets_target, thresholds, np.inf).min(axis=1)
        return pd.DataFrame({"resample": np.arange(resamples), "threshold": lowest})[
            meets_target.any(axis=1)
        ]

    measures = {"rank": RunningSum((), lit(1), inclusive=False)}
    ranked = with_measures(
        candidates.withColumn("descent", -col("threshold")), measures, order=["descent"]
    )
    blocks = store(
        ranked.withColumn("block", floor(col("rank") / resampling.block_scores))
    ).groupBy("block")
    resample_window = Window.partitionBy("resample").orderBy("block")
    block_totals = blocks.applyInPandas(
        compute_block_totals, "block long, resample long, surplus long"
    )
    offsets = store(
        block_totals.withColumn(
            "surplus", F.sum("surplus").over(resample_window) - col("surplus")
        )
    ).groupBy("block")
    block_thresholds = blocks.cogroup(offsets).applyInPandas(
        find_lowest_thresholds, "resample long, threshold double"
    )
    selected = [
        lowest
        for _, lowest in block_thresholds.groupBy("resample").min("threshold").collect()
    ]
    return np.array(selected + [DEFAULT_THRESHOLD] * (resamples - len(selected)))


def _count_decision_cells(scores: DataFrame, threshold: float) -> np.ndarray:
    """Build a contingency table of label, logged decision and decision at the threshold."""
    flags = col(LABEL) == 1, col(DECISION) == 1, col(SCORE) >= threshold
    cells = np.zeros((2, 2, 2), np.int64)
    for *cell, row_count in (
        scores.dropna(subset=[SCORE, DECISION]).groupBy(*flags).count().collect()
    ):
        cells[tuple(map(int, cell))] = row_count
    return cells


def _metrics_from_cells(cells: np.ndarray) -> dict[tuple[str, str], np.ndarray]:
    """Compute each metric per policy for a batch of contingency tables; a zero denominator gives 0."""
    frauds, metrics = cells[:, 1].sum(axis=(1, 2)), {}
    for policy, flagged in {
        "baseline": cells[:, :, 1, :],
        "optimized": cells[:, :, :, 1],
    }.items():
        fp, tp = flagged.sum(axis=2).T
        metrics["precision", policy] = tp / np.maximum(tp + fp, 1)
        metrics["recall", policy] = tp / np.maximum(frauds, 1)
    for metric in ("precision", "recall"):
        metrics[metric, "difference"] = (
            metrics[metric, "optimized"] - metrics[metric, "baseline"]
        )
    return metrics
