"""Refit the leaf values of existing trees on the full training set.

Finding splits takes one pass per level of every tree, so trees are grown on a bounded sample. With the
splits fixed, the log-odds are a sum of leaf values and the loss is convex in them, so all leaves can be
optimized jointly in a few passes over any number of rows. The result is a standard model of the same size.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tillwatch.models.boosting import FraudModel, training_balance
from tillwatch.models.nodes import (
    LOG_ODDS_PER_MARGIN,
    tree_nodes,
    with_node_predictions,
)
from tillwatch.schema import LABEL
from tillwatch.sources.scratch import temporarily


@dataclass(frozen=True)
class RefitSettings:
    """Settings for leaf refitting. Each step takes two passes over the data.

    ``caution`` is the L2 penalty on a leaf's change from its original value, in multiples of the fraud weight.
    """

    steps: int = 4
    caution: float = 1.0

    def __post_init__(self):
        if self.steps < 1 or self.caution <= 0:
            raise ValueError("steps and caution must be positive")


class RefitResult(NamedTuple):
    """The refitted model and its mean penalized log loss, initially and after each step. The loss never increases."""

    model: FraudModel
    losses: list[float]


def refit_leaves(
    model: FraudModel, train_df: DataFrame, settings: RefitSettings = RefitSettings()
) -> RefitResult:
    """Refit leaf values to reduce the class-weighted log loss over all rows. The input model is not modified.

    Each iteration takes a Newton step per leaf, damped by a line search because the trees overlap. Rows are
    scored once and stored as leaf indices. Only a few aggregates per leaf are shuffled or collected.
    """
    spark = train_df.sparkSession
    balance = training_balance(train_df)
    nodes = tree_nodes(spark, model.trees)
    leaves = nodes.filter(nodes["leftChild"].to_numpy() < 0)
    tree_ids = leaves["treeID"].to_numpy()
    tree_weights = LOG_ODDS_PER_MARGIN * np.array(model.trees.treeWeights)
    leaf_offsets = np.searchsorted(tree_ids, np.arange(len(tree_weights)))
    initial = values = tree_weights[tree_ids] * leaves["prediction"].to_numpy()
    l2_reg = settings.caution * balance.fraud_weight
    total_weight = 2 * (balance.payments - balance.frauds)
    step_sizes, losses = (
        np.array([0, *0.5 ** np.arange(np.log2(len(tree_weights)) + 4)]),
        [],
    )

    def compute_derivatives(
        leaf_ids: np.ndarray, label: np.ndarray, weight: np.ndarray
    ) -> np.ndarray:
        probability = (1 + np.tanh(values[leaf_ids].sum(axis=1) / 2)) / 2
        terms = weight * (probability - label), weight * probability * (1 - probability)
        return np.concatenate(
            [
                np.bincount(
                    leaf_ids.ravel(), term.repeat(len(tree_weights)), len(values)
                )
                for term in terms
            ]
        )

    def compute_losses(
        leaf_ids: np.ndarray, label: np.ndarray, weight: np.ndarray
    ) -> np.ndarray:
        log_odds = values[leaf_ids].sum(axis=1) + step_sizes[:, None] * direction[
            leaf_ids
        ].sum(axis=1)
        return (np.logaddexp(0, (1 - 2 * label) * log_odds) * weight).sum(axis=1)

    scored = model.score(train_df, into="_score", leaves="_leaves")
    leaf_assignments = scored.select(
        col("_leaves").cast("array<int>"), LABEL, balance.weight().alias("weight")
    )
    with temporarily(leaf_assignments) as df:
        for _ in range(settings.steps):
            gradient, hessian_diag = _sum_over_blocks(
                df, leaf_offsets, compute_derivatives
            ).reshape(2, -1)
            direction = -(gradient + l2_reg * (values - initial)) / (
                hessian_diag + l2_reg
            )
            candidates = values + step_sizes[:, None] * direction
            loss = _sum_over_blocks(df, leaf_offsets, compute_losses) + l2_reg / 2 * (
                (candidates - initial) ** 2
            ).sum(axis=1)
            values, losses = candidates[loss.argmin()], [
                *(losses or [loss[0]]),
                loss.min(),
            ]

    *preprocessing, tree_stage = model.pipeline.stages
    tree_stage = tree_stage.copy()
    updates = leaves.select(["treeID", "id"]).append_column(
        "value", pa.array(values / tree_weights[tree_ids])
    )
    tree_stage.trees = with_node_predictions(spark, model.trees, updates)
    return RefitResult(
        FraudModel(PipelineModel([*preprocessing, tree_stage])),
        [float(loss / total_weight) for loss in losses],
    )


def _sum_over_blocks(
    df: DataFrame, leaf_offsets: np.ndarray, batch_fn: Callable[..., np.ndarray]
) -> np.ndarray:
    """Apply ``batch_fn`` to each Arrow batch's leaf indices, labels and weights, and sum the resulting vectors."""

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0
        for batch in filter(len, batches):
            leaf_ids = leaf_offsets + batch[0].flatten().to_numpy().reshape(
                len(batch), -1
            )
            total = total + batch_fn(leaf_ids, batch[1].to_numpy(), batch[2].to_numpy())
        if np.ndim(total):
            yield pa.record_batch({"place": np.arange(len(total)), "part": total})

    sums = (
        df.mapInArrow(sum_partition, "place long, part double")
        .groupBy("place")
        .agg(F.sum("part"))
    )
    return sums.toArrow().sort_by("place")[1].to_numpy()
