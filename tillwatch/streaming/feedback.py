"""Stream-stream join of live predictions with subsequent analyst verdicts."""

from datetime import timedelta
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    lit,
    pmod,
    timestamp_millis,
    unix_micros,
    unix_millis,
)
from pyspark.sql.streaming import StreamingQuery

from tillwatch.functions.times import DAY, to_micros
from tillwatch.operators.joins import union_by_name
from tillwatch.operators.reviews import FOUND_FRAUD, filter_decisive_reviews
from tillwatch.schema import DECISION, ID, SCORE, TIME
from tillwatch.sources.append_table import AppendTable
from tillwatch.sources.reports import observe_aggregates
from tillwatch.sources.scratch import temporarily
from tillwatch.streaming.feeds import format_interval, start

WATERMARK_DELAY = DAY

_PAIR_COLUMNS = (
    "review_id",
    ID,
    TIME,
    "reviewed_at",
    SCORE,
    DECISION,
    "verdict",
    "agrees",
)
_PAIRED = "paired"


class _Clock(NamedTuple):
    """Each stream's max event time so far and the next batch's late-row cutoff, in epoch milliseconds."""

    paid: int = 0
    reviewed: int = 0
    lateness_limit: int = 0

    def after(
        self, max_paid_ms: int | None, max_reviewed_ms: int | None, disorder: timedelta
    ) -> "_Clock":
        """Advance by one batch. Spark drops late rows using the previous batch's watermark, derived from earlier batches."""
        watermark = max(
            0, min(self.paid, self.reviewed) - disorder // timedelta(milliseconds=1)
        )
        return _Clock(
            max(self.paid, max_paid_ms or 0),
            max(self.reviewed, max_reviewed_ms or 0),
            watermark,
        )


def join_feedback(
    predictions: DataFrame,
    reviews: DataFrame,
    output: str,
    within: timedelta = 14 * DAY,
    disorder: timedelta = WATERMARK_DELAY,
    salts: int = 1,
    every: timedelta | None = None,
) -> StreamingQuery:
    """Join predictions with decisive reviews made at most ``within`` after the payment, appending one row per review.

    Each stream may be out of order by up to ``disorder``, and either may run arbitrarily far ahead: the
    slower watermark determines when a prediction can no longer be matched and is evicted from state. Rows
    that arrive too late to be joined are stored as ``late_prediction`` or ``late_review``.

    ``salts`` spreads each payment's reviews over that many tasks. It also multiplies the predictions held
    in state, which far outnumber reviews, so increase it only if reviews are heavily skewed to one payment.
    """
    predictions = predictions.select(ID, TIME, SCORE, DECISION)
    reviews = filter_decisive_reviews(reviews)
    scores_df = predictions.withWatermark(TIME, format_interval(disorder))
    verdicts_df = reviews.withWatermark("reviewed_at", format_interval(disorder))
    verdicts_df = verdicts_df.dropDuplicates(["review_id", "reviewed_at"])
    verdicts_df = verdicts_df.withColumn("salt", pmod(F.hash("review_id"), salts))
    scores_df = scores_df.withColumn("salt", explode(lit(list(range(salts)))))

    # Spark derives state eviction from interval arithmetic, which counts days in the session's
    # time zone. Pad that bound by one day and apply the exact limit in microseconds.
    paid_at = col(TIME)
    reviewed_at = col("reviewed_at")
    in_padded_range = reviewed_at.between(paid_at, paid_at + lit(within + DAY))
    in_exact_range = unix_micros(reviewed_at) - unix_micros(paid_at) <= to_micros(
        within
    )
    pairs_df = verdicts_df.join(scores_df, [ID, "salt"]).filter(
        in_padded_range & in_exact_range
    )
    pairs_df = pairs_df.withColumn("agrees", col(DECISION) == col(FOUND_FRAUD))

    # Union the inputs with the join output, so each batch can store the late rows that the join drops.
    dfs_by_outcome = {
        _PAIRED: pairs_df,
        "late_prediction": predictions,
        "late_review": reviews,
    }
    combined_df = union_by_name(
        df.withColumn("outcome", lit(outcome)) for outcome, df in dfs_by_outcome.items()
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        table = _table(batch_df.sparkSession, output)
        watermark_state = _Clock(*table.last_note() or ())
        batch_df, get_max_times = observe_aggregates(
            batch_df,
            *(
                F.max(unix_millis(time_col)).alias(time_col)
                for time_col in (TIME, "reviewed_at")
            ),
        )
        is_late = coalesce(reviewed_at, paid_at) <= timestamp_millis(
            lit(watermark_state.lateness_limit)
        )
        with temporarily(
            batch_df.filter((col("outcome") == _PAIRED) | is_late)
        ) as output_df:
            if batch_id >= table.loads:
                table.append(
                    output_df,
                    note=watermark_state.after(*get_max_times().values(), disorder),
                )

    return start(
        combined_df.select(*_PAIR_COLUMNS, "outcome").writeStream.foreachBatch(
            write_batch
        ),
        f"{output}/checkpoint",
        every,
    )


def read_feedback_pairs(spark: SparkSession, output: str) -> DataFrame:
    """Read the stored prediction-review pairs."""
    return (
        _table(spark, output)
        .read()
        .filter(col("outcome") == _PAIRED)
        .select(*_PAIR_COLUMNS)
    )


def read_late_rows(spark: SparkSession, output: str) -> DataFrame:
    """Read the predictions and reviews that arrived too late to be joined, labeled by ``outcome``."""
    return _table(spark, output).read().filter(col("outcome") != _PAIRED)


def count_late_rows(spark: SparkSession, output: str) -> dict[str, int]:
    """Count late rows by outcome."""
    return (
        dict(read_late_rows(spark, output).groupBy("outcome").count().collect())
        if _table(spark, output).loads
        else {}
    )


def _table(spark: SparkSession, output: str) -> AppendTable:
    return AppendTable(spark, f"{output}/feedback", partition_by="outcome")
