"""Test benchmark matching against a reference edit distance, and check recall on corrupted copies."""

import random
from collections import Counter

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.corpus import (
    DOCS_SCHEMA,
    assert_conflicting_columns_preserved,
    collect_multiset,
    make_documents_df,
    get_executed_plan,
    make_text,
    with_conflicting_columns,
)
from tests.support.rows import column, make_df
from tillwatch.llm.decontamination import (
    ContaminationSettings,
    drop_contaminated,
    find_benchmark_items,
)
from tillwatch.llm.kernels import cgk
from tillwatch.llm.kernels.cgk import ItemIndex, Normalised
from tillwatch.llm.kernels.edits import best_match
from tillwatch.sources import scratch

BENCHMARK_SCHEMA = "item_id long, text string"


def reference_edit_distances(pattern, text, anywhere):
    """Return the last row of the Levenshtein matrix. If ``anywhere`` is true, a match may start at any offset."""
    row = [0 if anywhere else j for j in range(len(text) + 1)]
    for i, pattern_char in enumerate(pattern, 1):
        prev_row, row = row, [i]
        for j, text_char in enumerate(text):
            row.append(
                min(
                    prev_row[j] + (pattern_char != text_char),
                    prev_row[j + 1] + 1,
                    row[j] + 1,
                )
            )
    return row


def add_typos(text, n_edits, rng):
    """Apply ``n_edits`` random character deletions, substitutions or insertions to the text."""
    for pos in sorted(rng.sample(range(len(text)), n_edits), reverse=True):
        text = text[:pos] + rng.choice(["", "q", "q" + text[pos]]) + text[pos + 1 :]
    return text


@given(
    st.text("abc", min_size=1, max_size=24),
    st.text("abc", max_size=40),
    st.integers(0, 5),
)
def test_best_match_returns_exact_edit_distance(pattern, text, max_edits):
    min_distance = min(reference_edit_distances(pattern, text, anywhere=True))
    match = best_match(pattern, text, max_edits)
    if min_distance > max_edits:
        assert match is None
    else:
        distance, start, end = match
        assert (
            distance
            == min_distance
            == reference_edit_distances(pattern, text[start:end], anywhere=False)[-1]
        )


@pytest.mark.parametrize("item_words", [4, 8, 14, 25, 50])
def test_recall_is_near_target_at_max_edit_rate(item_words):
    rng = random.Random(item_words)
    items = [
        item for seed in range(300) if len(item := make_text(item_words, seed)) >= 20
    ]
    index = ItemIndex(items, edit_rate=0.1, target_recall=0.99, seed=0)

    def measure_recall(edit_rate):
        copies = [add_typos(item, int(len(item) * edit_rate), rng) for item in items]
        texts = [
            f"{make_text(n % 9, -n)} {copy} {make_text(5, -n)}".encode()
            for n, copy in enumerate(copies)
        ]
        return len(
            {
                text_idx
                for text_idx, item_idx, *_ in index.search(Normalised.of(texts))
                if text_idx == item_idx
            }
        ) / len(items)

    assert measure_recall(0) == 1
    assert measure_recall(0.1) >= 0.96


def test_rejects_unreachable_target_recall():
    with pytest.raises(ValueError, match="recall stays at"):
        ItemIndex([make_text(13, 1)], edit_rate=0.45, target_recall=1.01, seed=0)


@pytest.mark.parametrize("block_chars", [1_000_000, 250])
def test_match_offsets_refer_to_original_text(spark, block_chars):
    first = make_text(30, 1)
    second = make_text(25, 2, "ru")
    third = "ab " * 40
    items = [
        (1, first),
        (9, first),
        (2, second),
        (3, third),
        (4, None),
        (5, ""),
        (6, "er"),
        (7, "?" * 40),
    ]
    filler = make_text(60_000, 3)
    texts = [
        f"😀 {first.upper().replace(' ', ',\n')}!",
        f"{filler} {first[:70]}QQ{first[72:]}",
        f"{second} and {first}",
        first[: len(first) // 2],
        first[len(first) // 2 :],
        "ab " * 5000,
        *(None, "", "?" * 40, filler),
    ]
    settings = ContaminationSettings(block_chars=block_chars)
    matches_df = find_benchmark_items(
        make_documents_df(spark, texts),
        make_df(spark, BENCHMARK_SCHEMA, items),
        settings,
    )
    assert [
        [tuple(match.values()) for match in row]
        for row in column(matches_df, "matches", "doc_id")
    ] == [
        [(1, 0, 2, len(texts[0]) - 1)],
        [(1, 2, len(filler) + 1, len(texts[1]))],
        [(1, 0, len(second) + 5, len(texts[2])), (2, 0, 0, len(second))],
        [],
        [],
        [(3, 0, 0, len(third) - 1)],
        *[[]] * 4,
    ]


def test_drops_only_contaminated_rows_without_shuffle(spark):
    item = make_text(30, 1)
    clean_rows = [(1, "clean"), (1, "clean"), (None, None), (2, "")]
    docs = with_conflicting_columns(
        make_df(spark, DOCS_SCHEMA, [(1, item), (None, item), *clean_rows]), "matches"
    )
    clean_df = drop_contaminated(docs, make_df(spark, BENCHMARK_SCHEMA, [(None, item)]))
    assert clean_df.columns == docs.columns and "Exchange" not in get_executed_plan(
        clean_df
    )
    assert collect_multiset(clean_df.select("doc_id", "text")) == Counter(clean_rows)
    assert_conflicting_columns_preserved(clean_df)


def test_empty_inputs_produce_no_matches(spark):
    assert (
        drop_contaminated(
            make_documents_df(spark, [make_text(30, 1)]),
            make_df(spark, BENCHMARK_SCHEMA, []),
        ).count()
        == 1
    )
    assert (
        find_benchmark_items(
            make_documents_df(spark, []),
            make_df(spark, BENCHMARK_SCHEMA, [(1, make_text(30, 1))]),
        ).collect()
        == []
    )


def test_multi_block_search_matches_reference_without_materializing_documents(
    spark, monkeypatch
):
    rng = random.Random(4)
    items = [make_text(18, n) for n in range(6)]
    copies = [
        add_typos(items[n % 6], rng.choice([0, 2, 5, 30]), rng) for n in range(24)
    ]
    texts = [
        " ".join(f"{make_text(4, -n - 1)} {copy} {make_text(3, f'end {n}')}".split())
        for n, copy in enumerate(copies)
    ]
    distances = [
        [min(reference_edit_distances(item, text, anywhere=True)) for item in items]
        for text in texts
    ]
    expected = [
        [
            (n, distance)
            for n, distance in enumerate(row)
            if distance <= len(items[n]) // 10
        ]
        for row in distances
    ]

    written_columns = []
    original_write = scratch._write_temporary
    monkeypatch.setattr(
        scratch,
        "_write_temporary",
        lambda df: written_columns.append(df.columns) or original_write(df),
    )
    benchmark_df = make_df(spark, BENCHMARK_SCHEMA, list(enumerate(items)))
    settings = ContaminationSettings(block_chars=300)
    actual = column(
        find_benchmark_items(make_documents_df(spark, texts), benchmark_df, settings),
        "matches",
        "doc_id",
    )
    assert [
        [(match["item_id"], match["distance"]) for match in row] for row in actual
    ] == expected
    assert (
        [] in expected
        and len(written_columns) > 3
        and all(columns == ["key", "found"] for columns in written_columns[1:])
    )


def test_short_items_match_whole_words_and_filtering_is_opt_in(spark):
    benchmark_df = make_df(
        spark, BENCHMARK_SCHEMA, [(1, "Yes"), (2, "yes!"), (3, "the blue whale")]
    )
    docs = make_documents_df(
        spark, ["eyes", "😀 YES, yes", "It is the blue  whale", None]
    )
    matches_df = find_benchmark_items(docs, benchmark_df)
    short_matches = [
        [tuple(match.values()) for match in row]
        for row in column(matches_df, "short_matches", "doc_id")
    ]
    assert short_matches == [[], [(1, 0, 2, 5), (2, 0, 2, 5)], [(3, 0, 6, 21)], []]
    assert drop_contaminated(docs, benchmark_df).count() == 4
    strict_df = drop_contaminated(
        docs, benchmark_df, ContaminationSettings(min_item_chars=1)
    )
    assert column(strict_df, "doc_id", "doc_id") == [0, 3]


def test_verification_count_stays_bounded_when_items_share_a_prefix(monkeypatch):
    prefix = make_text(40, "opening")
    rng = random.Random(6)
    verify_calls = []
    monkeypatch.setattr(
        cgk, "best_match", lambda *args: verify_calls.append(args) or best_match(*args)
    )
    for n_items in (200, 2000):
        items = [f"{prefix} {make_text(14, n)}" for n in range(n_items)]
        texts = [
            *items[:50],
            *(add_typos(item, len(item) // 10, rng) for item in items[50:100]),
        ]
        texts += [f"{prefix} {make_text(14, f'clean {n}')}" for n in range(100)]
        verify_calls.clear()
        matches = ItemIndex(items, 0.1, 0.99, seed=0).search(
            Normalised.of([text.encode() for text in texts])
        )
        true_positives = {
            text_idx for text_idx, item_idx, *_ in matches if text_idx == item_idx
        }
        assert (
            set(range(50)) <= true_positives
            and len(true_positives) >= 98
            and len(verify_calls) < 1000
        )
