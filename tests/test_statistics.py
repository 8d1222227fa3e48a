"""Tests for statistical tests, distributions and sampling."""

import csv
import math
from collections import Counter
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql.functions import concat, lit

from tests.support.compare import run_reference_query
from tests.support.rows import collect_dicts, make_df, collect_by_key
from tillwatch.functions.tails import chi_square_tail, f_tail
from tillwatch.operators.distributions import box_stats
from tillwatch.operators.profiling import sample_rows
from tillwatch.operators.separation import anova, chi_square, class_means, rank_features
from tillwatch.operators.validation import numeric_drift
from tillwatch.plans.separation import analyse_separation
from tillwatch.queries import statistics, validation
from tillwatch.queries.inputs import read_table
from tillwatch.schema import LABEL


def f_statistic(fraud, legit):
    pooled = pd.concat([fraud, legit])
    ss_between = sum(
        len(group) * (group.mean() - pooled.mean()) ** 2 for group in (fraud, legit)
    )
    ss_within = sum(((group - group.mean()) ** 2).sum() for group in (fraud, legit))
    return ss_between / ss_within * (len(pooled) - 2) if pooled.nunique() > 1 else None


def chi_square_tail_of_even_dof(statistic, dof):
    half = statistic / 2
    return sum(
        math.exp(k * math.log(half) - half - math.lgamma(k + 1))
        for k in range(dof // 2)
    )


@pytest.mark.parametrize(
    ("tail", "statistic", "dof", "expected"),
    [
        (chi_square_tail, 300.0, 1, math.erfc(math.sqrt(150))),
        (chi_square_tail, 1300.0, 2, math.exp(-650)),
        (chi_square_tail, 120.0, 20, chi_square_tail_of_even_dof(120, 20)),
        (chi_square_tail, 5100.0, 5000, chi_square_tail_of_even_dof(5100, 5000)),
        (chi_square_tail, 1e9, 3, 0.0),
        (chi_square_tail, 0.0, 0, 1.0),
        (f_tail, 3.0, 1, 1 / 3),
        (f_tail, 8.0, 2, 1 - math.sqrt(0.8)),
        (f_tail, 0.0, 50, 1.0),
        (f_tail, 900.0, 10**13, math.erfc(math.sqrt(450))),
        (f_tail, 1e12, 3_000_000, 0.0),
        (f_tail, math.inf, 4, 0.0),
    ],
)
def test_tail_probabilities_match_closed_forms(spark, tail, statistic, dof, expected):
    (actual,) = spark.range(1).select(tail(lit(statistic), lit(dof))).first()
    assert actual == pytest.approx(expected, rel=1e-7, abs=0)


def test_f_tail_is_continuous_at_method_boundary(spark):
    below, above = (
        spark.range(1)
        .select(*[f_tail(lit(900.0), lit(10**7 + n)) for n in (0, 1)])
        .first()
    )
    assert below == pytest.approx(above, rel=1e-6, abs=0)


def test_anova_known_values_and_edge_cases(spark):
    rows = [
        (int(x > 3), x, x, 0.1, 0.1 * (x > 3), x if x > 3 else None)
        for x in range(1, 7)
    ]
    schema = f"{LABEL} int, plain int, gappy int, constant double, perfect double, one_sided int"
    columns = ["plain", "gappy", "constant", "perfect", "one_sided"]
    ranking = collect_by_key(
        rank_features(anova(make_df(spark, schema, rows), columns, skip_nulls=True)),
        "feature",
    )
    assert {
        name: (row["statistic"], row["feature_rank"]) for name, row in ranking.items()
    } == {
        "perfect": (math.inf, 1),
        "gappy": (pytest.approx(13.5), 2),
        "plain": (pytest.approx(13.5), 3),
        "constant": (None, 4),
        "one_sided": (None, 5),
    }
    assert ranking["plain"]["p_value"] == pytest.approx(0.021312, abs=1e-6)
    assert ranking["perfect"]["p_value"] == 0

    with_null_df = make_df(spark, schema, [*rows, (0, 2)])
    assert anova(with_null_df, ["gappy"]).select("statistic", "p_value").first() == (
        None,
        None,
    )
    assert class_means(with_null_df, ["gappy"]).first() == ("gappy", 5, 2, 3)


def test_chi_square_known_values_and_edge_cases(spark):
    cells = {("a", 0): 10, ("a", 1): 20, ("b", 0): 30, ("b", 1): 40, (None, 1): 5}
    rows = [
        (label, level, "same", level if label else None)
        for level, label in Counter(cells).elements()
    ]
    schema = f"{LABEL} int, two_by_two string, one_level string, one_label string, empty string"
    result_df = chi_square(
        make_df(spark, schema, rows), ["two_by_two", "one_level", "one_label", "empty"]
    )
    assert {row[0]: tuple(row[1:]) for row in result_df.collect()} == {
        "two_by_two": pytest.approx((0.446429, 1, 0.504036, 3), abs=1e-6),
        "one_level": (0, 0, 1, 1),
        "one_label": (0, 0, 1, 3),
        "empty": (None, None, None, 1),
    }


def test_box_stats_with_outlier_and_nulls(spark):
    df = make_df(
        spark,
        f"{LABEL} int, x int",
        [(0, x) for x in (1, 2, 3, 4, 5, 100, None)] + [(1, None)],
    )
    assert box_stats(df, ["x"]).collect() == [
        ("x", 0, 6, 2.25, 3.5, 4.75, 1, 5, 1, False)
    ]


def test_chi_square_ranking_matches_brute_force(spark, awkward_dir):
    ranking = collect_by_key(
        statistics.chi_square_ranking(spark, awkward_dir), "feature"
    )
    assert len(ranking) == 19
    for name, levels in (
        run_reference_query("category_label_counts", awkward_dir)
        .to_pandas()
        .groupby("feature")
    ):
        observed = levels[["legit_rows", "fraud_rows"]].to_numpy()
        expected = np.outer(observed.sum(axis=1), observed.sum(axis=0)) / observed.sum()
        deviation = np.maximum(abs(observed - expected) - 0.5 * (len(observed) == 2), 0)
        assert ranking[name]["statistic"] == pytest.approx(
            (deviation**2 / expected).sum()
        ), name
        assert ranking[name]["dof"] == len(observed) - 1


@pytest.mark.parametrize("tables", ["awkward_dir", "medium_dir"])
def test_approx_merchant_reach_is_within_tolerance(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    groups = {}
    for row in run_reference_query("dated_payments", data_dir).to_pylist():
        for period in ("all", f"{row['payment_date']:%Y-%m}"):
            groups.setdefault((row["merchant_id"], period), []).append(row)
    estimates = collect_dicts(statistics.approx_merchant_reach(spark, data_dir))
    assert len(estimates) == len(groups)
    for estimate in estimates:
        rows = groups[estimate["merchant_id"], estimate["period"]]
        assert estimate["payments"] == len(rows)
        assert estimate["customers"] == pytest.approx(
            len({row["buyer_email"] for row in rows}), rel=0.03
        )
        assert estimate["cards"] == pytest.approx(
            len({row["card_identifier"] for row in rows}), rel=0.03
        )


@pytest.mark.usefixtures("eager_slicing")
def test_sample_has_exact_size_and_is_uniform_and_deterministic(spark, medium_dir):
    population = collect_by_key(statistics.sample_payments(spark, medium_dir))
    sample = collect_by_key(statistics.sample_payments(spark, medium_dir, size=3000))
    assert (len(population), len(sample)) == (15_000, 3000)
    assert all(population[payment_id] == row for payment_id, row in sample.items())

    decile_by_id = {
        payment_id: index // 1500 for index, payment_id in enumerate(sorted(population))
    }
    decile_counts = Counter(decile_by_id[payment_id] for payment_id in sample)
    assert all(
        abs(decile_counts[decile] - 300) < 5 * math.sqrt(300) for decile in range(10)
    )

    shuffled_df = (
        read_table(spark, medium_dir, "payments").select("payment_id").repartition(5)
    )
    assert set(collect_by_key(sample_rows(shuffled_df, 3000))) == set(sample)
    assert set(collect_by_key(sample_rows(shuffled_df, 3000, seed=1))) != set(sample)


def test_numeric_drift_approximates_exact_ks_statistic(spark):
    rng, size = np.random.default_rng(1), 20_000
    in_test = np.arange(size) % 4 == 0
    values = {
        "shifted": rng.standard_normal(size) + 0.3 * in_test,
        "tied": rng.poisson(1 + in_test),
        "constant": np.where(in_test, 0.1 + 0.2, 0.3),
        "gone": pa.array(np.ones(size), mask=in_test),
    }
    df = spark.createDataFrame(
        pa.table(
            {"payment_date": np.where(in_test, "2024-09-02", "2024-08-02"), **values}
        )
    )
    df = df.withColumn("payment_date", concat("payment_date", lit(" 00:00:00")))
    drift = collect_by_key(numeric_drift(df, list(values)), "feature")
    for name in ("shifted", "tied"):
        splits = np.sort(values[name][~in_test]), np.sort(values[name][in_test])
        train_cdf, test_cdf = (
            np.searchsorted(split, values[name], "right") / len(split)
            for split in splits
        )
        assert drift[name]["shift"] == pytest.approx(
            np.abs(train_cdf - test_cdf).max(), abs=0.003
        )
    assert drift["constant"]["shift"] == 0
    assert list(drift["gone"].values()) == ["gone", 15_000, 0, 0, 1, None]


def test_drift_and_separation_queries_cover_expected_features(spark, small_dir):
    assert (
        len(collect_by_key(validation.numeric_drift(spark, small_dir), "feature")) == 70
    )
    assert {"price", "buyer_city"} <= collect_by_key(
        statistics.separation_analysis(spark, small_dir), "feature"
    ).keys()
