"""Streaming alerts for emails linked to many cards, and cards linked to many emails, within a sliding window.

Spark does not support exact distinct counts on streams, so two aggregations are chained. The first keeps one row
per pair and open window, which spreads a hot key across all tasks. When a window closes, the second counts its
pairs, with partial aggregation before the shuffle, and emits the result in the same micro-batch.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from tillwatch.operators.links import ENTITY_KEY, LinkRules, build_links
from tillwatch.schema import TIME
from tillwatch.streaming.feeds import format_interval
from tillwatch.streaming.watches import PaymentMonitor


@dataclass(frozen=True)
class LinkMonitor(PaymentMonitor):
    """Detects windows in which an entity has many distinct partners. Ignores payments missing an email or card."""

    finding = "link_alert"

    rules: LinkRules = LinkRules()

    def find(self, payments: DataFrame) -> DataFrame:
        window = F.window(
            TIME, format_interval(self.rules.length), format_interval(self.rules.step)
        )
        pairs = (
            build_links(payments)
            .dropna(subset=["entity", "partner"])
            .groupBy(*ENTITY_KEY, "partner", window)
            .count()
        )
        counts = pairs.groupBy(*ENTITY_KEY, "window").agg(
            count("*").alias("partners"), F.sum("count").alias("payments")
        )
        bounds = (
            col("window")[bound].alias(f"window_{bound}") for bound in ("start", "end")
        )
        return counts.filter(col("partners") >= self.rules.min_partners).select(
            *ENTITY_KEY, *bounds, "partners", "payments"
        )
