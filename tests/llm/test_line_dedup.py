"""Test boilerplate line removal against a pure-Python reference, with and without a broadcast index."""

import random
from collections import Counter, defaultdict

import numpy as np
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
from tests.support.rows import make_df
from tillwatch.llm.kernels.perfect_hash import PerfectHash
from tillwatch.llm.line_dedup import (
    LineSettings,
    drop_frequent_lines,
    without_frequent_lines,
)

NO_BROADCAST_SETTINGS = LineSettings(shard_keys=2, broadcast_bytes=-1, task_probes=20)


def normalise_line(line):
    return line.encode().strip().lower().decode()


def reference_line_dedup(rows):
    doc_ids_by_line = defaultdict(set)
    for doc_id, text in rows:
        for line in (text or "").split("\n"):
            doc_ids_by_line[normalise_line(line)] |= {doc_id} - {None}
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        retained_lines = [
            line
            for line in lines
            if len(key := normalise_line(line)) < 20
            or len(doc_ids_by_line[key]) < 3
            or max(doc_ids_by_line[key]) == doc_id
        ]
        yield doc_id, text and "\n".join(retained_lines), len(lines), len(lines) - len(
            retained_lines
        )


@pytest.mark.usefixtures("small_batches")
@pytest.mark.parametrize("settings", [LineSettings(), NO_BROADCAST_SETTINGS])
def test_keeps_frequent_lines_only_in_document_with_highest_id(spark, settings):
    rng = random.Random(1)
    line_pool = [
        "",
        "short",
        "é" * 19,
        "é" * 20,
        "É" * 20,
        "😀" * 19,
        "\u00a0" + "x" * 19,
        *(make_text(6, n) for n in range(90)),
    ]
    formatters = [str, str.upper, " \t{}\r".format]
    texts = [
        "\n".join(
            rng.choice(formatters)(rng.choice(line_pool[: n + 1])) for _ in range(5)
        )
        for n in range(100)
    ]
    rows = [
        (n - 30, text + f"\n{make_text(9, 'hot')}" * (n % 3))
        for n, text in enumerate(texts)
    ]
    rows += [*[(500, make_text(9, "repeated"))] * 3, (None, texts[50]), (0, texts[60])]
    rows += [(501, None), (502, ""), (None, None)]
    rows += [(2**60 + n, "\n".join([make_text(8, "long")] * 20_000)) for n in range(3)]
    result = drop_frequent_lines(
        with_conflicting_columns(
            make_df(spark, DOCS_SCHEMA, rows), "n_lines", "cleaned"
        ),
        settings,
    )
    assert collect_multiset(
        result.select("doc_id", "text", "n_lines", "n_dropped")
    ) == Counter(reference_line_dedup(rows))
    assert_conflicting_columns_preserved(result)


def test_small_index_lookup_avoids_join_and_shuffle(spark):
    docs = make_documents_df(spark, [make_text(9, 1)] * 3)
    result = without_frequent_lines(docs)
    assert collect_multiset(result) == Counter([(0, ""), (1, ""), (2, make_text(9, 1))])
    assert "Join" not in get_executed_plan(
        result
    ) and "Exchange" not in get_executed_plan(result)


@pytest.mark.parametrize("settings", [LineSettings(), NO_BROADCAST_SETTINGS])
def test_empty_input_returns_no_rows(spark, settings):
    assert drop_frequent_lines(make_documents_df(spark, []), settings).collect() == []


@given(st.sets(st.tuples(st.integers(-3, 3), st.integers(-(2**63), 2**63 - 1))))
def test_hash_is_minimal_and_perfect(keys):
    high, low = np.array(sorted(keys), np.int64).reshape(-1, 2).T.copy()
    assert sorted(PerfectHash.build(high, low).slots(high, low)) == list(
        range(len(keys))
    )


def test_hash_uses_under_four_bits_per_key():
    high, low = np.random.default_rng(1).integers(-(2**63), 2**63, (2, 100_000))
    perfect_hash = PerfectHash.build(high, low)
    assert (
        len(set(perfect_hash.slots(high, low))) == 100_000
        and 8 * perfect_hash.bits.nbytes < 400_000
    )
