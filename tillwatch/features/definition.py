"""Feature definitions and functions for computing any set of features together."""

from collections import defaultdict
from collections.abc import Callable, Collection, Iterable, Mapping, Sequence
from dataclasses import dataclass, field
from datetime import timedelta
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, unix_micros

from tillwatch.functions.numbers import flag
from tillwatch.operators.measures import Measure
from tillwatch.operators.payments import filter_valid_time, with_card_keys
from tillwatch.operators.windows import with_measures
from tillwatch.schema import ID, PRICE, TIME
from tillwatch.session import run_concurrently
from tillwatch.sources.reports import observe_aggregates
from tillwatch.sources.scratch import Store, materialize

_MICROS, _DONE = "_micros", "_finished_"


@dataclass(frozen=True)
class FeatureSettings:
    """Flag thresholds and point-in-time settings.

    ``as_of`` computes profiles and link counts from the current and prior payments instead of the
    whole table, to avoid leaking future data. ``label_delay`` is how long a label takes to become
    available; if unset, history features use the labels of all prior payments.
    """

    first_weekend_day: int = 6
    round_price_unit: float = 100
    micro_price: float = 50
    large_price: float = 5000
    price_band_width: float = 500
    new_merchant_days: int = 30
    home_country: str = "Turkey"
    busy_email_per_hour: int = 5
    busy_card_per_hour: int = 3
    many_cards: int = 3
    many_emails: int = 2
    as_of: bool = False
    label_delay: timedelta | None = None

    def __post_init__(self):
        if self.label_delay is not None and self.label_delay <= timedelta(0):
            raise ValueError(
                "label_delay must be positive, or a payment would see its own label"
            )


@dataclass(frozen=True, eq=False)
class Feature:
    """A column expression over payment columns and named group measures.

    A feature with measures lists the columns read by it and its measures in ``inputs``. If very large prices
    need a more expensive implementation, ``adapt`` selects it from the materialised table and its maximum
    absolute price. Features built by ``derived_feature`` retain their ``formula`` and dependencies (``parts``).
    """

    column: Column
    measures: Mapping[str, Measure] = field(default_factory=dict)
    inputs: frozenset[str] = frozenset()
    adapt: Callable[[DataFrame, float], "Feature"] | None = None
    formula: Callable[..., Column] | None = None
    parts: tuple["Feature", ...] = ()

    def adapted(self, rows: DataFrame, max_price: float) -> "Feature":
        """Return the implementation of this feature suited to the given data."""
        return self.adapt(rows, max_price) if self.adapt else self

    def follows_from(self, available: Collection["Feature"]) -> bool:
        """Return whether this feature can be derived from payment columns and the ``available`` features."""
        if not self.parts:
            return not self.measures
        return all(
            dependency in available or dependency.follows_from(available)
            for dependency in self.parts
        )

    def given(self, precomputed: Mapping["Feature", Column]) -> Column:
        """Return this feature's expression, substituting ``precomputed`` columns for it or its dependencies."""
        if self in precomputed:
            return precomputed[self]
        return (
            self.formula(*(dependency.given(precomputed) for dependency in self.parts))
            if self.parts
            else self.column
        )

    def exceeds(self, threshold: float) -> "Feature":
        """Return a feature that flags values above the threshold."""
        return derived_feature(lambda value: flag(value > threshold), self)


Features = dict[str, Feature]


def measure_feature(name: str, measure: Measure, *input_cols: str) -> Feature:
    """Define a feature from a measure over ``input_cols``. Measures sharing a name and grouping are computed once."""
    column = "_".join(("", name, "by", *measure.by))
    return Feature(
        col(column), {column: measure}, frozenset((*measure.by, *input_cols))
    )


def column_feature(name: str) -> Feature:
    """Wrap a payment column for use as an input to ``derived_feature``."""
    return Feature(col(name), inputs=frozenset([name]))


def derived_feature(formula: Callable[..., Column], *dependencies: Feature) -> Feature:
    """Define a feature computed from other features."""

    def adapt(rows: DataFrame, max_price: float) -> Feature:
        return derived_feature(
            formula, *(feature.adapted(rows, max_price) for feature in dependencies)
        )

    column = formula(*(feature.column for feature in dependencies))
    is_adaptive = any(feature.adapt for feature in dependencies)
    return Feature(
        column,
        _get_measures(dependencies),
        _get_input_columns(dependencies),
        adapt if is_adaptive else None,
        formula,
        dependencies,
    )


def row_level_features(**columns: Column) -> Features:
    """Define features that depend only on the current row."""
    return {name: Feature(column) for name, column in columns.items()}


def compute_features(
    payments: DataFrame,
    features: Mapping[str, Feature],
    keep: Sequence[Column | str] = (ID,),
    store: Store = materialize,
) -> DataFrame:
    """Return the ``keep`` columns and features for payments with a valid timestamp, in one shuffle per entity.

    Payments are ordered by time, then id, so results do not depend on input row order. Group measures read
    their input several times, so the required columns are materialised to scan and parse the source only once.
    The statistics needed for planning are collected as observed metrics during that write.
    """
    row_level_cols = [
        feature.column.alias(name)
        for name, feature in features.items()
        if not feature.measures
    ]
    group_features = {
        name: feature for name, feature in features.items() if feature.measures
    }
    df = with_card_keys(filter_valid_time(payments))
    if not group_features:
        return df.select(*keep, *row_level_cols)

    passthrough_cols = df.select(*keep).columns
    df, group_features, row_count = _materialise_inputs(
        df, group_features, [*keep, *row_level_cols], store
    )
    df = _with_features(df, group_features, store, row_count)
    return df.select(
        *passthrough_cols,
        *(
            col(_DONE + name).alias(name) if name in group_features else name
            for name in features
        )
    )


def compute_by_entity(
    payments: DataFrame, features: Features, store: Store = materialize
) -> DataFrame:
    """Return the id and group ``features`` for payments with a valid timestamp. Ids must be unique.

    ``compute_features`` carries every input and result through every entity's shuffle. To shuffle fewer columns,
    only entities with the same input columns are computed together here, and the results are joined on id.
    """
    if not features:
        return compute_features(payments, features)
    df, features, row_count = _materialise_inputs(
        with_card_keys(filter_valid_time(payments)), features, [ID], store
    )

    def compute_group(group: Features) -> DataFrame:
        return _with_features(df, group, store, row_count).select(
            ID, *(col(_DONE + name).alias(name) for name in group)
        )

    group_dfs = run_concurrently(
        df.sparkSession,
        *(partial(compute_group, group) for group in _group_by_entity_inputs(features))
    )
    return reduce(lambda left, right: left.join(right, ID), group_dfs).select(
        ID, *features
    )


def _group_by_entity_inputs(features: Features) -> list[Features]:
    """Group features by their entities' input columns, smallest group first."""
    inputs_by_entity = defaultdict(set)
    groups = defaultdict(dict)
    for feature in features.values():
        for measure in feature.measures.values():
            inputs_by_entity[measure.by] |= feature.inputs
    for name, feature in features.items():
        groups[
            frozenset().union(
                *(inputs_by_entity[measure.by] for measure in feature.measures.values())
            )
        ][name] = feature
    return sorted(groups.values(), key=len)


def _materialise_inputs(
    rows: DataFrame, features: Features, keep: Sequence[Column | str], store: Store
) -> tuple[DataFrame, Features, int]:
    """Materialise the ``keep`` columns and feature inputs. Return the DataFrame, adapted features and row count."""
    input_cols = sorted(
        {ID, _MICROS, *_get_input_columns(features.values())}.difference(
            rows.select(*keep).columns
        )
    )
    rows = rows.withColumn(_MICROS, unix_micros(TIME)).select(*keep, *input_cols)
    max_price = F.max(F.abs(PRICE)) if PRICE in rows.columns else lit(None)
    rows, get_metrics = observe_aggregates(
        rows,
        count("*").alias("rows"),
        coalesce(max_price, lit(0.0)).alias("largest_price"),
    )
    rows, metrics = store(rows), get_metrics()
    adapted_features = {
        name: feature.adapted(rows, float(metrics["largest_price"]))
        for name, feature in features.items()
    }
    return rows, adapted_features, metrics["rows"]


def _with_features(
    rows: DataFrame, features: Features, store: Store, row_count: int
) -> DataFrame:
    measures = _get_measures(features.values())
    add_ready_features = partial(_with_ready_features, features)
    return with_measures(
        rows,
        measures,
        (_MICROS, ID),
        store=store,
        size=row_count,
        after_each=add_ready_features,
    )


def _with_ready_features(features: Features, rows: DataFrame) -> DataFrame:
    """Add the features whose measures are all computed. They take far fewer bytes than the running totals."""
    existing_cols = set(rows.columns)
    ready_cols = {
        _DONE + name: feature.column
        for name, feature in features.items()
        if existing_cols.issuperset(feature.measures)
    }
    return rows.withColumns(
        {
            name: column
            for name, column in ready_cols.items()
            if name not in existing_cols
        }
    )


def _get_measures(features: Iterable[Feature]) -> dict[str, Measure]:
    return {
        name: measure
        for feature in features
        for name, measure in feature.measures.items()
    }


def _get_input_columns(features: Iterable[Feature]) -> frozenset[str]:
    return frozenset().union(*(feature.inputs for feature in features))
