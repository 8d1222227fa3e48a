"""Synthetic text and DataFrame builders, and brute-force reference implementations shared by the tests."""

import random
from collections import Counter

from tests.support.rows import make_df

DOCS_SCHEMA = "doc_id long, text string"
# Column names that the operators also use internally.
CONFLICTING_COLUMNS = (
    "doc_key",
    "node",
    "bucket",
    "digest",
    "record",
    "range",
    "place",
    "copy",
    "cut",
    "found",
    "Group",
)

_SYLLABLES = {
    "en": "th er on an re he in ed nd ha at ing tion ble sh wh".split(),
    "de": "sch ein ung keit ach pf tz ge ver ü ö ä lich zu ber ß".split(),
    "ru": "ст но то на ен ов ни ра во ко ый ть пр ли ка ет".split(),
}


def make_words(count, seed, lang="en"):
    """Generate ``count`` deterministic pseudo-words from the syllables of ``lang``."""
    rng = random.Random(f"{seed} {lang}")
    return [
        "".join(rng.choices(_SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(count)
    ]


def make_text(count, seed, lang="en"):
    return " ".join(make_words(count, seed, lang))


def make_documents_df(spark, texts):
    """Build a documents DataFrame with sequential ids starting at 0."""
    return make_df(spark, DOCS_SCHEMA, list(enumerate(texts)))


def with_conflicting_columns(df, *extra_columns):
    return df.selectExpr(
        "*",
        *(
            f"'mine' AS `{name}`"
            for name in (*CONFLICTING_COLUMNS, "a.b", *extra_columns)
        ),
    )


def assert_conflicting_columns_preserved(df):
    distinct_rows = (
        df.select(*(f"`{name}`" for name in (*CONFLICTING_COLUMNS, "a.b")))
        .distinct()
        .collect()
    )
    assert [set(row) for row in distinct_rows] == [{"mine"}]


def collect_multiset(df):
    """Collect rows into a Counter of tuples for order-independent comparison."""
    return Counter(map(tuple, df.collect()))


def reference_component_ids(ids, edges):
    """Return the smallest non-null id in each row's connected component. Edges are pairs of row indices."""
    components = [{row} for row in range(len(ids))]
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            for row in merged:
                components[row] = merged
    return [
        min((ids[row] for row in members if ids[row] is not None), default=None)
        for members in components
    ]


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()
