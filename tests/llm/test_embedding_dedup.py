"""Test embedding deduplication against brute-force pairwise cosine similarity."""

from collections import Counter

import numpy as np
import pytest

from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    collect_multiset,
    reference_component_ids,
    with_conflicting_columns,
)
from tests.support.rows import make_df, collect_by_key
from tillwatch.llm.embedding_dedup import EmbeddingSettings, group_near_duplicates
from tillwatch.llm.kernels.itq import fit_quantiser, learn_rotation

VECTORS_SCHEMA = "vec_id long, embedding array<double>, label int"


def unit(vectors):
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


@pytest.mark.usefixtures("small_batches")
def test_links_have_no_false_positives_and_high_recall(spark):
    rng = np.random.default_rng(1)
    centres = unit(rng.standard_normal((150, 48)) + 0.5)[
        np.maximum(rng.integers(-70, 150, 600), 0)
    ]
    vectors = centres + 0.02 * rng.standard_normal(centres.shape)
    labels = rng.integers(2, size=600)
    adjacency = (
        (unit(vectors) @ unit(vectors).T >= 0.98)
        & (labels[:, None] == labels)
        & ~np.eye(600, dtype=bool)
    )

    vectors_df = make_df(
        spark, VECTORS_SCHEMA, list(zip(range(600), vectors.tolist(), labels.tolist()))
    )
    actual = collect_by_key(
        group_near_duplicates(vectors_df, EmbeddingSettings(tile_vectors=16)), "vec_id"
    )
    n_links, components = (
        np.array([actual[n][name] for n in range(600)])
        for name in ("n_links", "component_id")
    )
    assert (
        n_links <= adjacency.sum(axis=1)
    ).all() and n_links.sum() >= 0.99 * adjacency.sum() > 5000
    assert (
        components == reference_component_ids(range(600), zip(*np.nonzero(adjacency)))
    ).mean() >= 0.99
    assert all(
        row["kept"] == (row["component_id"] == vec_id) for vec_id, row in actual.items()
    )


def test_groups_duplicates_and_leaves_invalid_vectors_unlinked(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("-inf"), 1.0],
    ]
    cases = [
        ((5, [1.0, 0.0], 1), (4, 2, False)),
        ((5, [1.0, 0.0], 1), (4, 2, False)),
        ((None, [1.0, 0.0], 1), (4, 2, False)),
        ((2, [1e300, 1e299], 1), (4, 2, True)),
        ((3, [1e-300, 0.0], 1), (4, 2, False)),
        ((1, [1.0, 0.0], 2), (0, 1, True)),
        ((0, [1.0, 0.0, 0.0], 1), (0, 0, True)),
        ((6, [-1.0, 0.0], 1), (0, 6, True)),
        ((None, [0.0, 1.0], 1), (0, None, True)),
        *[((7 + n, [1.0, 0.0], None), (0, 7 + n, True)) for n in range(2)],
        *[
            ((10 + n, vector, 1), (0, 10 + n, True))
            for n, vector in enumerate(invalid_vectors * 2)
        ],
    ]
    vectors_df = with_conflicting_columns(
        make_df(spark, VECTORS_SCHEMA, [row for row, _ in cases]), "kept", "scope"
    )
    groups_df = group_near_duplicates(vectors_df)
    expected = Counter((row[0], *result) for row, result in cases)
    assert (
        collect_multiset(groups_df.select("vec_id", "n_links", "component_id", "kept"))
        == expected
    )
    assert_conflicting_columns_preserved(groups_df)


def test_empty_input_produces_no_groups(spark):
    assert group_near_duplicates(make_df(spark, VECTORS_SCHEMA, [])).collect() == []


def test_learned_rotation_has_lower_quantisation_error_than_random():
    rng = np.random.default_rng(2)
    points = rng.standard_normal((2000, 16)) * np.linspace(0.2, 2, 16)
    learned = learn_rotation(points, rng)
    baseline = np.linalg.qr(rng.standard_normal((16, 16))).Q
    errors = [
        ((np.sign(points @ rotation) - points @ rotation) ** 2).mean()
        for rotation in (learned, baseline)
    ]
    assert np.allclose(learned.T @ learned, np.eye(16)) and errors[0] < errors[1]


def test_hash_bits_are_balanced_for_uncentred_vectors():
    sample = unit(np.random.default_rng(3).standard_normal((2000, 96)) + 1)
    quantiser = fit_quantiser(sample, width=12, min_cosine=0.98, recall=0.99, seed=0)
    bit_means = (quantiser.codes(sample)[:, :, None] >> np.arange(12) & 1).mean(axis=0)
    assert quantiser.width == 12 and np.abs(bit_means - 0.5).max() < 0.06


def test_uncentred_vectors_preserve_code_width_recall_and_near_linear_candidate_count():
    rng = np.random.default_rng(4)
    candidate_counts = []
    vectors = unit(rng.standard_normal((1 << 15, 384)) + 3**0.5)
    orthogonal = rng.standard_normal((4000, 384))
    orthogonal = unit(
        orthogonal
        - vectors[-4000:] * (orthogonal * vectors[-4000:]).sum(axis=1, keepdims=True)
    )
    paired_vectors = (
        vectors[-4000:],
        0.98 * vectors[-4000:] + (1 - 0.98**2) ** 0.5 * orthogonal,
    )
    for size, width in ((1 << 13, 14), (1 << 15, 16)):
        quantiser = fit_quantiser(
            vectors[:4096], width, min_cosine=0.98, recall=0.999, seed=0
        )
        distances = np.bitwise_count(
            np.bitwise_xor(*map(quantiser.signatures, paired_vectors)).view(np.uint64)
        ).sum(axis=1)
        is_retrieved = np.equal(*map(quantiser.codes, paired_vectors)).any(axis=1) & (
            distances <= quantiser.radius
        )
        assert quantiser.width == width and is_retrieved.mean() >= 0.99
        candidate_counts.append(
            sum(
                (np.bincount(table) ** 2).sum() - size
                for table in quantiser.codes(vectors[:size]).T
            )
            / 2
        )
    assert (
        candidate_counts[1] < 6.5 * candidate_counts[0]
        and candidate_counts[1] < 0.003 * size**2 / 2
    )
    with pytest.raises(ValueError, match="miss the recall"):
        fit_quantiser(
            vectors[:4096], 16, min_cosine=0.98, recall=0.999, seed=0, max_tables=1
        )
