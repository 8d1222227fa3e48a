"""Test the shingle-based Jaccard similarity join against a brute-force pairwise comparison."""

import random
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pandas as pd
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.corpus import (
    DOCS_SCHEMA,
    assert_conflicting_columns_preserved,
    collect_multiset,
    make_documents_df,
    make_text,
    reference_component_ids,
    with_conflicting_columns,
    make_words,
)
from tests.support.rows import column, make_df
from tillwatch.llm import jaccard_join
from tillwatch.llm.jaccard_join import (
    JaccardSettings,
    drop_near_duplicates,
    similar_pairs,
    similarity_groups,
)
from tillwatch.llm.kernels import shingles


def shingle_set(text):
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    return frozenset(
        tuple(words[start : start + 5])
        for start in range(min(len(words), max(len(words) - 4, 1)))
    )


def meets_jaccard_threshold(a, b):
    return bool(a) and 100 * len(a & b) >= 75 * len(a | b)


def apply_random_edits(words, n_edits, rng):
    edited_words = list(words)
    for _ in range(n_edits):
        edited_words[rng.randrange(len(edited_words))] = f"edit{rng.randrange(10**6)}"
    return " ".join(edited_words)


@pytest.fixture(scope="module")
def rows():
    """Return rows covering near duplicates around the threshold, a transitive chain, shared boilerplate and edge cases."""
    rng = random.Random(1)
    base_words = make_words(70, "base")
    chain_words = make_words(200, "chain")
    boundary_words = make_words(44, "exact")
    texts = [
        *(apply_random_edits(base_words, rng.randint(0, 4), rng) for _ in range(60)),
        *(" ".join(chain_words[start : start + 60]) for start in range(0, 140, 7)),
        *(
            f"{make_text(30, 'notice')} {make_text(rng.randint(2, 30), n)}"
            for n in range(30)
        ),
        *(" ".join(boundary_words[:count]) for count in (44, 34, 26)),
        *(
            apply_random_edits(make_words(30_000, "long"), n_edits, rng)
            for n_edits in (0, 300, 3000)
        ),
        *(
            None,
            "",
            " \t\n",
            "One two",
            "one\x0bTWO ",
            "two one",
            "É",
            "é",
            "a\u00a0b",
            "a b",
            "x " * 50,
            "x " * 5,
        ),
    ]
    doc_rows = list(zip(rng.sample(range(-50, 1000), len(texts)), texts))
    return [
        *doc_rows,
        doc_rows[0],
        (doc_rows[1][0], "same id"),
        (None, "One two"),
        (None, "no id"),
        (None, None),
    ]


@pytest.mark.usefixtures("small_batches")
@pytest.mark.parametrize(
    "settings", [JaccardSettings(), JaccardSettings(tile_sets=4, common_shingles=10)]
)
def test_similarity_groups_match_brute_force(spark, rows, settings):
    ids = [row[0] for row in rows]
    sets = [shingle_set(row[1]) for row in rows]
    edges = [
        (a, b)
        for a, b in combinations(range(len(rows)), 2)
        if meets_jaccard_threshold(sets[a], sets[b])
    ]
    duplicate_counts = [
        sets.count(doc_shingles) if doc_shingles else 1 for doc_shingles in sets
    ]
    expected = Counter(
        zip(ids, map(len, sets), reference_component_ids(ids, edges), duplicate_counts)
    )
    assert (
        collect_multiset(
            similarity_groups(
                with_conflicting_columns(make_df(spark, DOCS_SCHEMA, rows)), settings
            )
        )
        == expected
    )


def test_similar_pairs_match_brute_force_over_distinct_sets(spark, rows):
    min_id_by_set = {}
    for doc_id, text in sorted(
        (row for row in rows if row[0] is not None), key=lambda row: row[0]
    ):
        min_id_by_set.setdefault(shingle_set(text), doc_id)
    matching_pairs = [
        pair
        for pair in combinations(min_id_by_set, 2)
        if meets_jaccard_threshold(*pair)
    ]
    expected = Counter(
        (min_id_by_set[a], min_id_by_set[b], len(a & b) / len(a | b))
        for a, b in matching_pairs
    )
    assert 0.75 in {jaccard for _, _, jaccard in expected}
    assert (
        collect_multiset(
            similar_pairs(
                make_df(spark, DOCS_SCHEMA, rows), JaccardSettings(tile_sets=9)
            )
        )
        == expected
    )


def test_deduplication_keeps_one_row_per_group(spark):
    text = make_text(80, 1)
    other_text = make_text(80, 2)
    rows = [(5, text), (3, f"{text} x"), (3, f"{text} x"), (None, text)]
    rows += [(None, other_text), (None, other_text), (7, ""), (8, None)]
    docs = with_conflicting_columns(make_df(spark, DOCS_SCHEMA, rows))
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns
    assert collect_multiset(deduped_df.select("doc_id", "text")) == Counter(
        [(3, f"{text} x"), (None, other_text), (7, ""), (8, None)]
    )
    assert_conflicting_columns_preserved(deduped_df)


def test_join_cost_is_linear_for_near_duplicates_and_shared_boilerplate(
    spark, monkeypatch
):
    row_counts = []
    original_map_groups = jaccard_join.map_groups

    def map_groups_spy(df, *args):
        row_counts.append(df.count())
        return original_map_groups(df, *args)

    monkeypatch.setattr(jaccard_join, "map_groups", map_groups_spy)
    near_duplicates = [f"{make_text(100, 'copied')} {n}" for n in range(600)]
    boilerplate = [
        f"{make_text(100, 'notice')} {n} {make_text(20, n)}" for n in range(600)
    ]
    groups_df = similarity_groups(
        make_documents_df(spark, near_duplicates + boilerplate),
        JaccardSettings(tile_sets=20),
    )
    assert column(groups_df, "component_id", "doc_id") == [0] * 600 + list(
        range(600, 1200)
    )
    assert sum(row_counts) <= 2 * 600


def test_empty_input_produces_no_groups(spark):
    assert similarity_groups(make_df(spark, DOCS_SCHEMA, [])).collect() == []


@given(st.lists(st.text("aAbé \n\t\0", max_size=40), min_size=2, max_size=2))
def test_hashed_shingles_preserve_set_sizes_and_overlap(texts):
    a, b = shingles.shingle_sets([text.encode() for text in texts], 5)
    expected_a, expected_b = map(shingle_set, texts)
    assert (len(a), len(b), len(np.intersect1d(a, b))) == (
        len(expected_a),
        len(expected_b),
        len(expected_a & expected_b),
    )


@given(
    st.integers(1, 900),
    st.integers(0, 300),
    st.integers(0, 300),
    st.floats(0, 1),
    st.integers(0, 10**6),
)
def test_bitmap_and_prefix_filters_have_no_false_negatives(
    overlap, n_left_only, n_right_only, common_fraction, seed
):
    values = np.random.default_rng(seed).integers(
        -(2**63), 2**63, n_left_only + overlap + n_right_only
    )
    sets = [np.sort(values[: n_left_only + overlap]), np.sort(values[n_left_only:])]
    bitmaps = [shingles.bitmap_signature(hashes, 2) for hashes in sets]
    sizes = np.array([len(hashes) for hashes in sets])
    assert (
        shingles.overlap_upper_bounds(bitmaps, sizes, np.array([0]), np.array([1]))
        >= overlap
    )
    assert shingles.count_overlaps(sets[0], sets[1:]) == overlap
    if shingles.is_similar(overlap, sizes.sum(), 75):
        common_shingles = pd.Index(
            values[n_left_only : n_left_only + int(overlap * common_fraction)]
        )
        assert len(
            np.intersect1d(
                *shingles.prefix_filter_shingles(
                    sets, common_shingles, 75, miss_bits=64
                )
            )
        )


def test_bitmap_filter_prunes_unrelated_sets():
    sets = shingles.shingle_sets(
        [make_text(300, seed).encode() for seed in range(20)], 5
    )
    sizes = np.array([len(hashes) for hashes in sets])
    indices = np.arange(len(sets))
    bounds = shingles.overlap_upper_bounds(
        [shingles.bitmap_signature(hashes, 2) for hashes in sets],
        sizes,
        indices,
        indices,
    )
    assert shingles.is_similar(bounds, sizes[:, None] + sizes, 75).sum() == len(sets)
