"""Test deduplication of whole lines against a pure-Python reference, and of passages inserted within lines."""

import random
import re
from collections import Counter

import pytest

from tests.llm.corpus import (
    DOCS_SCHEMA,
    assert_conflicting_columns_preserved,
    collect_multiset,
    make_documents_df,
    make_text,
    with_conflicting_columns,
    make_words,
)
from tests.support.rows import column, make_df, collect_by_key
from tillwatch.llm.passage_dedup import PassageSettings, drop_repeated_passages


@pytest.mark.usefixtures("small_batches")
def test_keeps_only_first_occurrence_of_duplicate_line(spark):
    rng = random.Random(1)
    line_pool = [make_text(2 + n % 4, n, "ru") for n in range(25)]
    formatters = [str, str.upper, lambda line: f"😀 {line.replace(' ', ',  ')}.\r"]
    texts = [
        "\n".join(
            rng.choice(formatters)(rng.choice(line_pool))
            for _ in range(rng.randint(1, 5))
        )
        for _ in range(80)
    ]
    seen, expected = set(), []
    for text in texts:
        expected.append([])
        for line in re.finditer(".+", text):
            words = tuple(re.findall(r"\w+", line[0].lower()))
            if len(words) >= 3 and words in seen:
                expected[-1].append({"start": line.start(), "end": line.end()})
            seen.add(words)

    shuffled_df = make_df(
        spark, DOCS_SCHEMA, rng.sample(list(enumerate(texts)), len(texts))
    )
    deduped_df = drop_repeated_passages(
        shuffled_df, PassageSettings(min_words=3, run_words=None)
    )
    assert column(deduped_df, "removed", "doc_id") == expected


def test_removes_inline_passage_and_offsets_reconstruct_original_text(spark):
    passages = [make_words(51 + 9 * n, f"passage {n}") for n in range(12)]
    texts_with_passages = [
        f"{make_text(n, n)} {' '.join(passages[n % 12])} {make_text(30, -n - 1)}"
        for n in range(36)
    ]
    texts = [
        *texts_with_passages,
        f"{make_text(100_000, 'long')} {' '.join(passages[0])}",
        make_text(500, "clean"),
    ]
    for doc_id, row in collect_by_key(
        drop_repeated_passages(make_documents_df(spark, texts)), "doc_id"
    ).items():
        if doc_id < 12 or doc_id == 37:
            assert (row["text"], row["removed"], row["n_removed_chars"]) == (
                texts[doc_id],
                [],
                0,
            )
            continue
        ((start, end),), passage = [span.values() for span in row["removed"]], passages[
            doc_id % 12
        ]
        removed_text = texts[doc_id][start:end]
        assert removed_text in " ".join(passage) and len(removed_text.split()) >= max(
            40, len(passage) - 18
        )
        assert row["text"][:start] + removed_text + row["text"][start:] == texts[doc_id]
        assert row["n_removed_chars"] == len(removed_text)


@pytest.mark.usefixtures("small_batches")
def test_removes_entire_duplicate_passage(spark):
    passages = [make_words(49 + 7 * n, f"passage {n}") for n in range(10)]
    # The first occurrence is trimmed at both ends, so only the two later ones share those words.
    texts = [" ".join(passage[2:-2]) for passage in passages]
    texts += [f"before{n} {' '.join(passages[n % 10])} after{n}" for n in range(20)]
    deduped_texts = column(
        drop_repeated_passages(make_documents_df(spark, texts)), "text", "doc_id"
    )
    assert deduped_texts[:10] == texts[:10] and deduped_texts[20:] == [
        f"before{n}  after{n}" for n in range(10, 20)
    ]


@pytest.mark.usefixtures("small_batches")
@pytest.mark.parametrize(("run_words", "run_gap"), [(40, 10), (12, 2), (5, 9)])
def test_removal_covers_long_duplicates_and_stays_within_duplicate_ngrams(
    spark, run_words, run_gap
):
    rng = random.Random(2)
    source_words = [f"w{n}" for n in range(3000)]
    starts_by_doc = [
        [rng.randrange(len(source_words)) for _ in range(3)] for _ in range(40)
    ]
    docs = [
        [
            word
            for start in (*starts, starts[0])
            for word in source_words[start : start + rng.randint(1, 120)]
        ]
        for starts in starts_by_doc
    ]

    def find_duplicate_positions(ngram_size):
        seen, positions = set(), set()
        for doc_id, doc in enumerate(docs):
            for start in range(len(doc) - ngram_size + 1):
                if (ngram := tuple(doc[start : start + ngram_size])) in seen:
                    positions.update((doc_id, start + n) for n in range(ngram_size))
                seen.add(ngram)
        return positions

    texts = list(map(" ".join, docs))
    settings = PassageSettings(run_words=run_words, run_gap=run_gap)
    removed_spans = column(
        drop_repeated_passages(make_documents_df(spark, texts), settings),
        "removed",
        "doc_id",
    )
    removed_positions = {
        (doc_id, word_index)
        for doc_id, text in enumerate(texts)
        for span in removed_spans[doc_id]
        for word_index in range(
            text.count(" ", 0, span["start"]), text.count(" ", 0, span["end"]) + 1
        )
    }
    assert (
        find_duplicate_positions(run_words + run_gap - 1)
        <= removed_positions
        <= find_duplicate_positions(run_words)
    )


def test_paragraph_dedup_ignores_internal_line_breaks(spark):
    docs = make_documents_df(spark, ["a b\nc d\n\ne f", "x\n \r\nA B C\nD\n\na b c"])
    deduped_df = drop_repeated_passages(
        docs, PassageSettings("paragraph", min_words=2, run_words=None)
    )
    assert column(deduped_df, "text", "doc_id") == [
        "a b\nc d\n\ne f",
        "x\n \r\n\n\na b c",
    ]


def test_preserves_null_empty_and_duplicate_rows(spark):
    line = make_text(25, 1)
    rows = [
        (2, line),
        (2, line),
        (None, line),
        (3, line),
        (3, line),
        (4, None),
        (5, ""),
        (6, "\n?\n"),
        (None, None),
    ]
    deduped_df = drop_repeated_passages(
        with_conflicting_columns(
            make_df(spark, DOCS_SCHEMA, rows), "removed", "version"
        )
    )
    expected = [*rows[:2], (None, ""), (3, ""), (3, ""), *rows[5:]]
    assert collect_multiset(deduped_df.select("doc_id", "text")) == Counter(expected)
    assert_conflicting_columns_preserved(deduped_df)
    assert drop_repeated_passages(make_documents_df(spark, [])).collect() == []


def test_removes_long_duplicate_line_without_spaces_but_keeps_short_one(spark):
    long_line = f"「{'春眠不觉晓，处处闻啼鸟。' * 5}」"
    short_line = "夜来风雨声。"
    docs = make_documents_df(
        spark, [f"{long_line}\n{short_line}", f"{short_line}\n{long_line}"]
    )
    assert column(drop_repeated_passages(docs), "text", "doc_id") == [
        f"{long_line}\n{short_line}",
        f"{short_line}\n",
    ]
