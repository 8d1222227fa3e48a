"""Detect bursts in the live feed and emit each once, as soon as no payment can extend it.

State is one aggregate row per open run, regardless of its length, and is evicted by the watermark. Runs are
merged map-side before the shuffle, so a hot key's payments are never all sent to a single task.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from tillwatch.operators.bursts import BurstRules, merge_runs, to_singleton_runs
from tillwatch.streaming.feeds import format_interval
from tillwatch.streaming.watches import PaymentMonitor


@dataclass(frozen=True)
class BurstMonitor(PaymentMonitor):
    """Detects payment bursts. Until a burst is finalized, a delayed payment may extend it or merge it with another."""

    finding = "burst"

    rules: BurstRules = BurstRules()

    def find(self, payments: DataFrame) -> DataFrame:
        return merge_runs(
            to_singleton_runs(payments, self.rules),
            format_interval(self.rules.gap),
            self.rules,
        )
