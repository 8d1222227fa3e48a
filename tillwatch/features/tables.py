"""The feature tables: the raw columns without personal data, plus a set of derived features."""

import operator
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tillwatch.features import history, profiles, row_level, velocity
from tillwatch.features.definition import (
    Features,
    FeatureSettings,
    compute_by_entity,
    derived_feature,
)
from tillwatch.operators.payments import filter_valid_time, join_to_payments
from tillwatch.schema import PERSONAL_COLUMNS
from tillwatch.sources.scratch import Store, materialize

# Each interaction is the product of two flags, so it is null as soon as either is.
INTERACTIONS = {
    "new_email_and_card": ("is_new_email", "is_new_card"),
    "night_weekend": ("is_night", "is_weekend"),
    "foreign_buyer_and_card": ("is_foreign_buyer", "is_foreign_card"),
    "high_vel_with_fraud_history": ("email_high_velocity_1h", "email_ever_fraud"),
    "cross_border_large_txn": ("is_cross_border", "is_large_txn"),
}


@dataclass(frozen=True)
class FeatureSet:
    """Which features a table gets, and the settings that define them."""

    settings: FeatureSettings = FeatureSettings()
    without: frozenset[str] = frozenset()

    def families(self) -> dict[str, Features]:
        """The set's features by family."""
        families = {
            "calendar": row_level.calendar(self.settings),
            "amount": row_level.amount(self.settings),
            "card": row_level.card(),
            "merchant_geo": row_level.merchant_geo(self.settings),
            "fraud_history": history.fraud_history(self.settings),
            "velocity": velocity.velocity(self.settings),
            "email_profile": profiles.email_profile(self.settings),
            "card_merchant_profile": profiles.card_merchant_profile(self.settings),
            "email_card_link": profiles.email_card_link(self.settings),
        }
        flags = _flatten_families(families)
        families["interaction"] = {
            name: derived_feature(operator.mul, flags[left], flags[right])
            for name, (left, right) in INTERACTIONS.items()
        }
        return {
            family: {
                name: item for name, item in members.items() if name not in self.without
            }
            for family, members in families.items()
        }

    def features(self, *names: str) -> Features:
        """The named features of the set, or all of them."""
        features = _flatten_families(self.families())
        return {name: features[name] for name in names or features}


# 37 derived columns; the weekend is Saturday and Sunday.
BASE = FeatureSet(
    without=frozenset(
        {
            "is_late_night",
            "price_band",
            "is_micro_txn",
            "is_large_txn",
            "is_new_merchant",
            "bin_historic_fraud_count",
            "city_historic_fraud_count",
            "email_ever_fraud",
            "card_ever_fraud",
            "email_txn_last_6h",
            "card_amount_last_1h",
            "email_high_velocity_1h",
            "card_high_velocity_1h",
            "email_std_price",
            "email_price_cv",
            "merchant_unique_customers",
            "bin_total_txn_count",
            "merchant_avg_price",
            "price_deviation_from_merchant_avg",
            "email_unique_cards",
            "card_unique_emails",
            "email_many_cards",
            "card_shared_emails",
            *INTERACTIONS,
        }
    )
)
# All 65 derived columns; the weekend begins on Friday.
ADVANCED = FeatureSet(FeatureSettings(first_weekend_day=5))
# The advanced columns with nothing taken from later payments.
AS_OF = FeatureSet(FeatureSettings(first_weekend_day=5, as_of=True))

FEATURE_SETS = {"base": BASE, "advanced": ADVANCED, "as_of": AS_OF}


def build_features(
    payments: DataFrame, feature_set: FeatureSet = ADVANCED, store: Store = materialize
) -> DataFrame:
    """One row per dated payment, with its id, its impersonal raw columns and the set's features.

    Only the few columns that an entity's features need go through its shuffle; the wide raw row is joined
    back once, by its id. Features that follow from the joined row are not shuffled, except those on merchant
    and geography: they are far smaller than the texts behind them, which a reader of features alone is spared.
    """
    families = feature_set.families()
    features = _flatten_families(families)
    of_texts = families["merchant_geo"]
    raw = [
        name for name in payments.columns if name not in (*PERSONAL_COLUMNS, *features)
    ]
    of_entities = {
        name: item
        for name, item in features.items()
        if not item.follows_from(features.values())
    }
    wide = filter_valid_time(payments).select(
        *raw, *(item.column.alias(name) for name, item in of_texts.items())
    )
    joined = join_to_payments(wide, compute_by_entity(payments, of_entities, store))
    known = {item: col(name) for name, item in (of_texts | of_entities).items()}
    return joined.select(
        *raw, *(item.given(known).alias(name) for name, item in features.items())
    )


def _flatten_families(families: dict[str, Features]) -> Features:
    return {
        name: item for members in families.values() for name, item in members.items()
    }
