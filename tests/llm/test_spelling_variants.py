"""Test that spelling variant groups match a brute-force single-edit reference, regardless of block size."""

import random
from collections import Counter, defaultdict

import pytest

from tests.llm.corpus import (
    DOCS_SCHEMA,
    collect_multiset,
    make_documents_df,
    with_conflicting_columns,
)
from tests.support.rows import make_df
from tillwatch.llm import spelling_variants
from tillwatch.llm.spelling_variants import (
    SpellingSettings,
    group_spellings,
    extract_words,
    find_one_edit_pairs,
)


def reference_variant_groups(occurrences, min_length=5, min_count=3):
    counts = {
        word: n
        for word, n in Counter(occurrences).items()
        if len(word) >= min_length and n >= min_count
    }
    neighbours = defaultdict(set)
    deletion_index = defaultdict(set)
    for word in counts:
        for pos in range(len(word)):
            deletion_index[word[:pos], word[pos + 1 :]].add(word)
    for (prefix, suffix), words in deletion_index.items():
        for word in words:
            neighbours[word] |= (words - {word}) | ({prefix + suffix} & counts.keys())
        neighbours[prefix + suffix] |= words

    def find_parent(word):
        best = min(
            neighbours[word],
            key=lambda candidate: (-counts[candidate], candidate),
            default=None,
        )
        return best if best is not None and counts[best] >= 2 * counts[word] else None

    def find_root(word):
        return word if find_parent(word) is None else find_root(find_parent(word))

    return Counter(
        (
            w,
            find_parent(w),
            find_root(w),
            n,
            len(neighbours[w]),
            counts.get(find_parent(w)),
        )
        for w, n in counts.items()
    )


def make_occurrences_df(spark, words):
    return make_df(spark, "word string", [(word,) for word in words])


@pytest.mark.parametrize("block_words", [4, 512])
def test_dense_vocabulary_groups_match_reference(spark, block_words, eager_slicing):
    rng = random.Random(1)
    words = [
        "".join(rng.choices("abé😀", [4, 4, 1, 1], k=rng.randint(0, 7)))
        for _ in range(700)
    ]
    words = [word for word in words for _ in range(rng.choice([1, 1, 2, 5, 11, 30]))]
    result = group_spellings(
        make_occurrences_df(spark, [*words, None]),
        SpellingSettings(0, 1, block_words=block_words),
    )
    assert collect_multiset(result) == reference_variant_groups(words, 0, 1)


def test_resolves_variant_chains_breaks_ties_and_applies_thresholds(spark):
    counts = {
        "house": 12,
        "mouse": 12,
        "louse": 6,
        "louses": 3,
        "ohuse": 3,
        "hous": 50,
        "horse": 7,
        "housed": 2,
    }
    result = group_spellings(make_occurrences_df(spark, Counter(counts).elements()))
    assert sorted(result.collect()) == [
        ("horse", None, "horse", 7, 1, None),
        ("house", None, "house", 12, 3, None),
        ("louse", "house", "house", 6, 3, 12),
        ("louses", "louse", "house", 3, 1, 6),
        ("mouse", None, "mouse", 12, 2, None),
        ("ohuse", None, "ohuse", 3, 0, None),
    ]


def test_handles_edge_case_documents(spark):
    long_word = "ab" * 50_000
    texts = [None, "", "ÉCOLE, École;école-x", f"{long_word} " * 2 + long_word[1:]]
    docs = with_conflicting_columns(
        make_df(spark, DOCS_SCHEMA, [(None, text) for text in texts] * 3), "word", "n"
    )
    assert sorted(group_spellings(extract_words(docs)).collect()) == [
        (long_word, None, long_word, 6, 1, None),
        (long_word[1:], long_word, long_word, 3, 1, 6),
        ("École", None, "École", 6, 1, None),
        ("école", "École", "École", 3, 1, 6),
    ]
    assert group_spellings(extract_words(make_documents_df(spark, []))).collect() == []


@pytest.mark.parametrize(
    ("shape", "growth"),
    [("{}", 5), ("commonlyprefixed{}", 8), ("surrounding{}surrounding", 8)],
)
def test_tiles_stay_small_and_comparisons_scale_near_linearly_despite_shared_affixes(
    spark, monkeypatch, shape, growth
):
    def get_tile_sizes(word_counts):
        monkeypatch.setattr(
            spelling_variants,
            "map_groups",
            lambda df, keys, *_: df.groupBy(*keys).count(),
        )
        return [
            row["count"]
            for row in find_one_edit_pairs(
                make_df(spark, "word string, n long", word_counts), 16
            ).collect()
        ]

    rng = random.Random(2)
    word_counts = [
        (shape.format("".join(rng.choices("abcdefghijklmnop", k=8))), 1)
        for _ in range(4000)
    ]
    subset_sizes = get_tile_sizes(word_counts[:1000])
    full_sizes = get_tile_sizes(word_counts)
    assert sum(size**2 for size in full_sizes) < growth * sum(
        size**2 for size in subset_sizes
    )
    assert max(full_sizes) < 120


def test_splitting_oversized_buckets_does_not_drop_or_duplicate_pairs(spark):
    rng = random.Random(3)
    base_words = [
        "unchanging" + "".join(rng.choices("abc", k=5)) + "ly" for _ in range(500)
    ]
    # Synthetic typos: edit a random position, including within the shared prefix and suffix.
    edits = [
        (
            word,
            rng.randrange(len(word) + 1),
            rng.choice(["", "n", "x"]),
            rng.randrange(2),
        )
        for word in base_words
    ]
    words = base_words + [
        word[:pos] + letter + word[pos + n_deleted :]
        for word, pos, letter, n_deleted in edits
    ]
    result = group_spellings(
        make_occurrences_df(spark, words), SpellingSettings(min_count=1, block_words=2)
    )
    assert collect_multiset(result) == reference_variant_groups(words, min_count=1)


def test_rejects_form_ratio_that_allows_cycles():
    with pytest.raises(ValueError, match="form_ratio"):
        SpellingSettings(form_ratio=1)
