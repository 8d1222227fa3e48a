"""Trailing-window counts of distinct partners: cards per email, and emails per card.

All-time counts grow with a legitimate customer's tenure. Many partners in a short time indicate that stolen cards
are being tested, or that one is being shared. The counts are exact and never collect an entity's set of partners.
"""

from collections.abc import Mapping
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    col,
    inline,
    isnotnull,
    isnull,
    lit,
    struct,
    unix_micros,
)

from tillwatch.functions.times import DAY, HOUR, to_micros
from tillwatch.operators.measures import PrecedingMax, LaggedSum
from tillwatch.operators.payments import filter_valid_time, with_card_keys
from tillwatch.operators.windows import with_measures
from tillwatch.schema import CARD, EMAIL, ID, TIME
from tillwatch.sources.scratch import Store, materialize

ENTITY_KEY = ("entity_kind", "entity")
WINDOWS = {"1h": HOUR, "24h": DAY, "7d": 7 * DAY}

_ENTITY_KINDS = {"email": EMAIL, "card": CARD}
_PARTNERS = {"email": "card", "card": "email"}


@dataclass(frozen=True)
class LinkRules:
    """Alert rules for entities with at least ``min_partners`` in a window of ``length`` that slides by ``step``."""

    length: timedelta = DAY
    step: timedelta = 6 * HOUR
    min_partners: int = 3

    def __post_init__(self):
        if not timedelta(0) < self.step <= self.length:
            raise ValueError("step must be positive and at most the length")


def build_links(payments: DataFrame) -> DataFrame:
    """Emit two ``entity``-``partner`` rows per payment, email to card and card to email. Supports streams."""
    link_structs = []
    for kind, partner_kind in _PARTNERS.items():
        entity = col(_ENTITY_KINDS[kind]).alias("entity")
        partner = col(_ENTITY_KINDS[partner_kind]).alias("partner")
        link_structs.append(struct(lit(kind).alias("entity_kind"), entity, partner))
    return with_card_keys(payments).select(ID, TIME, inline(array(*link_structs)))


def count_recent_partners(
    payments: DataFrame,
    windows: Mapping[str, timedelta] = WINDOWS,
    store: Store = materialize,
) -> DataFrame:
    """Compute ``email_cards_last_<name>`` and ``card_emails_last_<name>`` for each payment with a valid time.

    Each named window w counts distinct partners in (t - w, t], including the payment's own. Pairs with a null
    email or card are not counted. A count is the running sum of partners entering and leaving the window, so
    its cost does not depend on the number of rows in the window.
    """
    if not windows or min(windows.values()) <= timedelta(0):
        raise ValueError("name at least one window, and only positive ones")
    is_pair = isnotnull(EMAIL) & isnotnull(CARD)
    measures, count_columns = {}, []
    for kind, partner_kind in _PARTNERS.items():
        for name, length in windows.items():
            count_name = f"{kind}_{partner_kind}s_last_{name}"
            window_micros = to_micros(length)
            # A partner enters at the first payment after a long gap, and expires one window after the last one before such a gap.
            for gap_column, lag in (
                ("pause_before", 0),
                ("pause_after", window_micros),
            ):
                is_long_gap = is_pair & (
                    isnull(gap_column) | (col(gap_column) >= window_micros)
                )
                measures[f"{count_name}_{gap_column}"] = LaggedSum(
                    (_ENTITY_KINDS[kind],), is_long_gap.cast("int"), lag
                )
            count_columns.append(
                (
                    col(f"{count_name}_pause_before") - col(f"{count_name}_pause_after")
                ).alias(count_name)
            )
    return with_measures(
        _with_time_gaps(payments, store), measures, ("at", ID), store=store
    ).select(ID, *count_columns)


def _with_time_gaps(payments: DataFrame, store: Store) -> DataFrame:
    """Compute the gaps in microseconds to the previous and next payment with the same email and card; null if none."""
    micros = col("at")
    negated_micros = col("back")
    pair_key = (EMAIL, CARD)
    df = store(
        with_card_keys(filter_valid_time(payments)).select(
            ID, *pair_key, unix_micros(TIME).alias("at")
        )
    )
    df = with_measures(
        df, {"last": PrecedingMax(pair_key, micros)}, ("at", ID), store=store
    )
    df = store(
        df.select(ID, *pair_key, micros, (micros - col("last")).alias("pause_before"))
    )
    df = with_measures(
        df.withColumn("back", -micros),
        {"next": PrecedingMax(pair_key, negated_micros)},
        ("back", ID),
        store=store,
    )
    return store(
        df.select(
            ID,
            *pair_key,
            micros,
            "pause_before",
            (negated_micros - col("next")).alias("pause_after"),
        )
    )
