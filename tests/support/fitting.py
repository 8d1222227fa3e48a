"""A small feature table, made up for the tests, and a way to watch the steps of a fit."""

from tillwatch.models.boosting import BoostingSettings
from tillwatch.schema import ID, LABEL, TIME
from tillwatch.sources.scratch import materialize

STUMP_SETTINGS = BoostingSettings(rounds=2, depth=1, missing="lowest")


def make_features_df(spark, num_rows=900):
    """Generate features for ten payments a day starting in July 2024. Fraud rows have a high ``risk``."""
    columns = (
        f"id AS {ID}",
        f"timestamp_seconds(1719792000 + id * 8640) AS {TIME}",
        f"bigint(id % 10 > 7 AND id % 7 > 0) AS {LABEL}",
        "double(id % 10) AS risk",
        "string(id % 3) AS town",
    )
    return materialize(spark.range(num_rows, numPartitions=2).selectExpr(*columns))


def spy_on(monkeypatch, target, name, capture=lambda *_: None):
    """Patch a function with a spy and return a list that records ``capture(*args)`` for each call."""
    calls, original = [], getattr(target, name)

    def spy(*args, **kwargs):
        calls.append(capture(*args))
        return original(*args, **kwargs)

    monkeypatch.setattr(target, name, spy)
    return calls
