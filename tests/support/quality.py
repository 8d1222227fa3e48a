"""Pure-Python reference implementations of the model evaluation metrics."""

from tillwatch.schema import LABEL, SCORE


def reference_threshold_curve(rows, score_col=SCORE):
    """Return (threshold, tp, flagged) for each distinct score, in descending order."""
    points, tp = {}, 0
    for flagged, row in enumerate(
        sorted(rows, key=lambda row: -row[score_col]), start=1
    ):
        tp += row[LABEL]
        points[row[score_col]] = (row[score_col], tp, flagged)
    return list(points.values())


def average_precision(rows, score_col=SCORE):
    precision_at = {
        threshold: tp / flagged
        for threshold, tp, flagged in reference_threshold_curve(rows, score_col)
    }
    fraud_rows = [row for row in rows if row[LABEL]]
    return sum(precision_at[row[score_col]] for row in fraud_rows) / len(fraud_rows)


def lift(rows, score_col=SCORE):
    assert all(0 <= row[score_col] <= 1 for row in rows)
    return (
        average_precision(rows, score_col) * len(rows) / sum(row[LABEL] for row in rows)
    )


def precision_threshold(rows):
    return min(
        (
            threshold
            for threshold, tp, flagged in reference_threshold_curve(rows)
            if 10 * tp >= 7 * flagged
        ),
        default=0.5,
    )
