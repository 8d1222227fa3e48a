"""Compare the ROC AUC of two fraud scorers with the paired DeLong test (DeLong et al., 1988).

ROC AUC is the probability that a fraud scores higher than a legitimate payment. It is the mean of each row's
*placement value*, the fraction of the opposite class it is ranked correctly against, and its variance follows
from the variance of those values. Placement values come from running counts, which avoids a pairwise join.
"""

from statistics import NormalDist

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    explode,
    inline,
    lit,
    posexplode,
    sqrt,
    struct,
    try_divide,
    var_samp,
    when,
)

from tillwatch.functions.metrics import class_counts
from tillwatch.operators.measures import RunningSum
from tillwatch.operators.windows import with_measures
from tillwatch.schema import ID, LABEL
from tillwatch.sources.reports import observe_aggregates
from tillwatch.sources.scratch import Workspace, materialize


def compare_rankings(
    scores: DataFrame, current_col: str, candidate_col: str, confidence: float = 0.95
) -> DataFrame:
    """Return the exact ``roc_area`` of two score columns and their ``difference``, with standard errors and intervals.

    Only payments with both scores are included, IDs must be unique, and ties count as half. The candidate is
    significantly better if ``low`` of the difference is above 0. The AUC needs one payment per class and the
    standard error needs two; otherwise they are null. Intervals use the normal approximation and are not
    clipped to [0, 1].
    """
    is_fraud = col(LABEL) == 1
    paired_scores = scores.dropna(subset=[current_col, candidate_col]).select(
        ID, LABEL, array(current_col, candidate_col).alias("scores")
    )
    with Workspace() as workspace:
        paired_scores, get_observed = observe_aggregates(paired_scores, *class_counts())
        paired_scores, counts = workspace.store(paired_scores), get_observed()
        concordant_counts = _count_concordant_pairs(
            paired_scores, counts["payments"], counts["frauds"], workspace
        )
        opposite_class_count = when(
            is_fraud, counts["payments"] - counts["frauds"]
        ).otherwise(counts["frauds"])
        current_placement, candidate_placement = (
            try_divide(name, opposite_class_count) for name in ("first", "second")
        )
        rows = []
        for scorer, placement in (
            (current_col, current_placement),
            (candidate_col, candidate_placement),
            ("difference", candidate_placement - current_placement),
        ):
            fraud_placements, legit_placements = when(is_fraud, placement), when(
                ~is_fraud, placement
            )
            variance = sum(
                try_divide(var_samp(values), count(values))
                for values in (fraud_placements, legit_placements)
            )
            auc, standard_error = avg(fraud_placements).alias("roc_area"), sqrt(
                variance
            ).alias("standard_error")
            rows.append(
                struct(
                    lit(scorer).alias("scorer"), *class_counts(), auc, standard_error
                )
            )
        summary = concordant_counts.agg(array(*rows).alias("rows")).select(
            inline("rows")
        )
        margin = NormalDist().inv_cdf((1 + confidence) / 2) * col("standard_error")
        return materialize(
            summary.withColumns(
                {"low": col("roc_area") - margin, "high": col("roc_area") + margin}
            )
        )


def _count_concordant_pairs(
    paired_scores: DataFrame, payments: int, frauds: int, workspace: Workspace
) -> DataFrame:
    """Count each payment's concordant pairs with the opposite class under the ``first`` and ``second`` score.

    Rows are sorted twice per score, with tied frauds first and then last. Averaging the two counts each tie as
    half without grouping the tied rows, which are very numerous for a scorer with few distinct scores.
    """
    label = col(LABEL)
    scorer = col("scorer")
    partition_cols = ("scorer", "ties")
    exploded = paired_scores.select(
        ID, LABEL, posexplode("scores").alias("scorer", "score")
    )
    exploded = exploded.withColumn("ties", explode(lit([-1, 1]))).withColumn(
        "turn", col("ties") * label
    )
    measures = {
        "frauds_below": RunningSum(partition_cols, label),
        "legit_below": RunningSum(partition_cols, 1 - label),
    }
    ranked = with_measures(
        exploded,
        measures,
        order=["score", "turn", ID],
        store=workspace.store,
        size=4 * payments,
    )
    concordant_count = when(label == 1, col("legit_below")).otherwise(
        frauds - col("frauds_below")
    )
    means = (
        avg(when(scorer == index, concordant_count)).alias(name)
        for index, name in enumerate(("first", "second"))
    )
    return ranked.groupBy(ID, LABEL).agg(*means)
