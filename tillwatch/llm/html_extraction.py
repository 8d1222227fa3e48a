"""Extract the main text of web pages by comparing pages from the same host.

Each host's pages are hash-partitioned into cohorts of bounded size, which spreads a large host over many tasks.
A wrapper is induced from all pages in a cohort, and each page is shuffled only once. A page with more
duplicates than fit in a cohort (a hot page) is extracted once, and its text is joined back to the duplicates.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    lit,
    pmod,
    when,
    xxhash64,
)

from tillwatch.llm.columns import pack_other_columns
from tillwatch.llm.kernels.wrappers import extract_articles
from tillwatch.llm.tasks import clustered, iter_texts, iter_key_slices, map_batches
from tillwatch.llm.urls import url_host
from tillwatch.sources.scratch import materialize, temporarily

_PAGE_KEY = ["host", "page"]
# Row limit for broadcasting large hosts and hot pages: 32 MB at two longs per row.
_MAX_BROADCAST_ROWS = 2_000_000
_OVERLAP_PAGES = 3


@dataclass(frozen=True)
class WrapperSettings:
    """Cohort size limits for wrapper induction.

    A cohort holds up to about ``cohort_pages`` pages, and is split at twice that or at ``cohort_bytes``.
    Consecutive splits overlap by a few pages, so splitting never leaves a page with nothing to compare against.
    """

    cohort_pages: int = 64
    cohort_bytes: int = 16 << 20


def extract_main_text(
    pages: DataFrame, settings: WrapperSettings = WrapperSettings()
) -> DataFrame:
    """Replace each row's ``html`` with the extracted article ``text``.

    Character references are decoded, whitespace within a block is collapsed, and blocks are joined
    with a single space in document order. Pages that are null, empty or have no article produce an empty
    string. Pages with no host in their ``url`` are treated as one host, and a host's only page is extracted
    from its own markup alone. There is no limit on page length or depth, and ties between candidate bodies
    go to the first. Duplicate rows are preserved, and empty input gives empty output. Other columns pass
    through, except an existing ``text`` column.
    """
    keys = xxhash64(url_host("url")).alias("host"), xxhash64("url", "html").alias(
        "page"
    )
    keyed_pages = pages.select(pack_other_columns(pages, "html", "text"), "html", *keys)
    with temporarily(
        keyed_pages.groupBy(*_PAGE_KEY).agg(count("*").alias("copies"))
    ) as page_counts:
        is_hot = col("copies") > settings.cohort_pages
        n_cohorts = ceil(
            F.sum(when(is_hot, 1).otherwise(col("copies"))) / settings.cohort_pages
        )
        large_hosts = _broadcast_if_small(
            page_counts.groupBy("host")
            .agg(n_cohorts.alias("cohorts"))
            .filter(col("cohorts") > 1)
        )
        hot_keys = _broadcast_if_small(page_counts.filter(is_hot).select(*_PAGE_KEY))
    if hot_keys.isEmpty():
        return _extract_articles(keyed_pages, large_hosts, settings).select(
            "others.*", "text"
        )

    distinct_hot_pages = keyed_pages.join(
        hot_keys, _PAGE_KEY, "left_semi"
    ).dropDuplicates(_PAGE_KEY)
    pages_to_extract = keyed_pages.join(hot_keys, _PAGE_KEY, "left_anti").unionByName(
        distinct_hot_pages
    )
    articles = materialize(_extract_articles(pages_to_extract, large_hosts, settings))
    hot_texts = materialize(
        articles.join(hot_keys, _PAGE_KEY, "left_semi").drop("others")
    )
    hot_articles = keyed_pages.drop("html").join(hot_texts, _PAGE_KEY)
    return (
        articles.join(hot_keys, _PAGE_KEY, "left_anti")
        .unionByName(hot_articles)
        .select("others.*", "text")
    )


def _broadcast_if_small(rows: DataFrame) -> DataFrame:
    materialized = materialize(rows)
    return (
        broadcast(materialized)
        if materialized.count() <= _MAX_BROADCAST_ROWS
        else materialized
    )


def _extract_articles(
    keyed_pages: DataFrame, large_hosts: DataFrame, settings: WrapperSettings
) -> DataFrame:
    """Replace ``html`` with ``text``, using the wrapper induced from each page's cohort."""
    cohort = xxhash64("host", pmod("page", coalesce("cohorts", lit(1))))
    with_cohort = (
        keyed_pages.join(large_hosts, "host", "left")
        .withColumn("cohort", cohort)
        .drop("cohorts")
    )
    passthrough = keyed_pages.drop("html").schema

    def extract(batches):
        for pages, n_overlap in _iter_cohorts(batches, settings):
            html_docs = [
                html.decode(errors="replace") for html in iter_texts(pages["html"])
            ]
            yield *(
                pages[name][n_overlap:] for name in passthrough.names
            ), extract_articles(html_docs)[n_overlap:]

    return map_batches(
        clustered(with_cohort, ["cohort"], "page"),
        extract,
        f"{passthrough.toDDL()}, text string",
    )


def _iter_cohorts(
    batches: Iterable[pa.RecordBatch], settings: WrapperSettings
) -> Iterator[tuple[pa.RecordBatch, int]]:
    """Yield each batch of pages to compare and the number of leading context rows from the previous split."""
    pages, n_overlap, n_bytes = [], 0, 0
    for is_new_key, key_slice in iter_key_slices(batches, ["cohort"]):
        for row, length in enumerate(
            pc.binary_length(key_slice["html"]).fill_null(0).to_pylist()
        ):
            is_new_cohort = is_new_key and not row
            is_full = (
                len(pages) >= 2 * settings.cohort_pages
                or n_bytes >= settings.cohort_bytes
            )
            if pages and (is_new_cohort or (is_full and len(pages) > _OVERLAP_PAGES)):
                yield pa.concat_batches(pages), n_overlap
                pages = [] if is_new_cohort else pages[-_OVERLAP_PAGES:]
                n_overlap, n_bytes = len(pages), 0
            pages.append(key_slice[row : row + 1])
            n_bytes += length
    if pages:
        yield pa.concat_batches(pages), n_overlap
