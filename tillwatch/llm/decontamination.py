"""Benchmark decontamination: find documents that contain an exact or fuzzy match of a benchmark item.

Documents and items are lowercased, and each run of non-alphanumeric characters becomes one space.
A document contains an item if any of its windows is within the allowed edit distance. Random-walk
hashing generates candidate windows, each verified by exact edit distance, so there are no false positives.

The benchmark is broadcast in blocks of bounded size. With one block, documents are never shuffled.
With several, only each block's matches are materialized, and they are joined back to the documents once.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import ahocorasick
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    collect_list,
    flatten,
    pmod,
    sha2,
    size,
    sort_array,
    transform,
    xxhash64,
)

from tillwatch.llm.columns import attach, unique_column_name
from tillwatch.llm.kernels.cgk import MIN_ITEM_LENGTH, ItemIndex, Normalised
from tillwatch.llm.tasks import map_texts
from tillwatch.operators.joins import union_by_name
from tillwatch.sources.scratch import Workspace, materialize

_MATCHES_TYPE = "array<struct<item_id: long, distance: int, start: long, end: long, is_short: boolean>>"
_SEARCH_BATCH_SIZE = 256 << 10


@dataclass(frozen=True)
class ContaminationSettings:
    """Matching settings. ``edit_rate`` is the maximum edit distance as a fraction of item length.

    Hashing is repeated until it reaches ``target_recall`` on synthetic copies with that many scattered
    edits; recall is higher for closer copies, and exact copies are always found. Items with fewer than
    ``min_item_chars`` normalised characters can match by chance, so they are reported but do not count as
    contamination. These items, and any too short for random-walk hashing, are matched exactly on word
    boundaries. The corpus is scanned once per ``block_chars`` benchmark characters, and each character in
    a block uses about 40 bytes of worker memory per repetition.
    """

    edit_rate: float = 0.1
    target_recall: float = 0.99
    min_item_chars: int = 20
    block_chars: int = 1_000_000
    seed: int = 0

    def __post_init__(self):
        if not 0 <= self.edit_rate < 0.5:
            raise ValueError("edit_rate must be in [0, 0.5)")


def find_benchmark_items(
    docs: DataFrame,
    benchmark: DataFrame,
    settings: ContaminationSettings = ContaminationSettings(),
) -> DataFrame:
    """Add ``matches``: the ``item_id``, ``distance``, ``start`` and ``end`` of each item found in ``text``.

    Each item is listed once with its closest window, with ties broken by earliest position. Offsets are
    zero-based code point positions in the original text. Items are deduplicated by text, keeping the lowest
    id. Documents and items that are null or have no alphanumeric characters never match, and an empty
    benchmark gives no matches. Items shorter than ``min_item_chars`` are listed in ``short_matches`` instead.
    Documents are never truncated. All rows are preserved, and empty input gives empty output. Other columns
    pass through unless an output column replaces them.
    """
    matches_col = unique_column_name(docs, "found")
    output_columns = {
        "matches": _filter_matches(matches_col, is_short=False),
        "short_matches": _filter_matches(matches_col, is_short=True),
    }
    return (
        _with_matches(docs, benchmark, settings, matches_col)
        .withColumns(output_columns)
        .drop(matches_col)
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    settings: ContaminationSettings = ContaminationSettings(),
) -> DataFrame:
    """Drop rows for which ``find_benchmark_items`` reports any ``matches``, leaving the rest unchanged."""
    matches_col = unique_column_name(docs, "found")
    return (
        _with_matches(docs, benchmark, settings, matches_col)
        .filter(size(_filter_matches(matches_col, is_short=False)) == 0)
        .drop(matches_col)
    )


class _BenchmarkBlock:
    """Fuzzy and exact search indexes for one bounded block of benchmark items."""

    def __init__(self, items_df: DataFrame, settings: ContaminationSettings):
        rows = sorted(items_df.collect(), key=lambda row: row.text)
        normalised = Normalised.of([row.text.encode() for row in rows])
        self._walked_ids = []
        self._exact = ahocorasick.Automaton()
        fuzzy_texts = []
        for row, (start, end) in zip(rows, pairwise(normalised.bounds)):
            text = normalised.text[start:end].strip()
            if len(text) >= max(settings.min_item_chars, MIN_ITEM_LENGTH):
                self._walked_ids.append(row.item_id)
                fuzzy_texts.append(text)
            elif text:
                entry = row.item_id, len(text), len(text) < settings.min_item_chars
                self._exact.add_word(
                    f" {text} ", (*self._exact.get(f" {text} ", ()), entry)
                )
        self._index = ItemIndex(
            fuzzy_texts, settings.edit_rate, settings.target_recall, settings.seed
        )
        self._exact.make_automaton()

    def search(self, documents: list[bytes]) -> Iterator[list[tuple]]:
        """Yield a list of matches for each document."""
        texts = Normalised.of(documents)
        best_matches = [{} for _ in documents]
        for doc_index, item_index, *match in self._index.search(texts):
            best_matches[doc_index][item_index] = min(
                match, best_matches[doc_index].get(item_index, match)
            )
        for doc_index, doc_matches in enumerate(best_matches):
            fuzzy_matches = [
                (self._walked_ids[item_index], *match, False)
                for item_index, match in doc_matches.items()
            ]
            yield (
                [*fuzzy_matches, *self._exact_matches(texts, doc_index)]
                if len(self._exact)
                else fuzzy_matches
            )

    def _exact_matches(self, texts: Normalised, doc_index: int) -> Iterator[tuple]:
        first_match_ends, (start, end) = {}, texts.bounds[doc_index : doc_index + 2]
        for last_pos, entries in self._exact.iter(f" {texts.text[start:end]} "):
            first_match_ends.setdefault(entries, start + last_pos - 1)
        for entries, match_end in first_match_ends.items():
            for item_id, length, is_short in entries:
                first_pos, last_pos = (
                    texts.sources[[match_end - length, match_end - 1]]
                    - texts.offsets[doc_index]
                ).tolist()
                yield item_id, 0, first_pos, last_pos + 1, is_short


def _with_matches(
    docs: DataFrame,
    benchmark: DataFrame,
    settings: ContaminationSettings,
    matches_col: str,
) -> DataFrame:
    with Workspace() as workspace:
        items_df = workspace.store(
            benchmark.filter(F.length("text") > 0)
            .groupBy("text")
            .agg(F.min("item_id").alias("item_id"))
        )
        (total_chars,) = items_df.agg(F.sum(F.length("text"))).first()
        num_blocks = max(1, math.ceil((total_chars or 0) / settings.block_chars))

        def broadcast_block(block_index: int) -> Broadcast:
            block_df = items_df.filter(
                pmod(xxhash64("text"), num_blocks) == block_index
            )
            return docs.sparkSession.sparkContext.broadcast(
                _BenchmarkBlock(block_df, settings)
            )

        if num_blocks == 1:
            return docs.withColumn(matches_col, _search_block(broadcast_block(0)))

        join_key, block_results = sha2("text", 256), []
        for block in map(broadcast_block, range(num_blocks)):
            matched_df = docs.select(
                "text", _search_block(block).alias("found")
            ).filter(size("found") > 0)
            block_results.append(
                workspace.store(
                    matched_df.select(join_key.alias("key"), "found").distinct()
                )
            )
            block.unpersist()
        lookup_df = materialize(
            union_by_name(block_results)
            .groupBy("key")
            .agg(flatten(collect_list("found")).alias("found"))
        )
    return attach(docs, join_key, lookup_df, matches_col).withColumn(
        matches_col, coalesce(matches_col, array().cast(_MATCHES_TYPE))
    )


def _search_block(block: Broadcast) -> Column:
    return map_texts(
        "text",
        lambda documents: block.value.search(documents),
        _MATCHES_TYPE,
        _SEARCH_BATCH_SIZE,
    )


def _filter_matches(matches_col: str, is_short: bool) -> Column:
    filtered_matches = F.filter(
        sort_array(matches_col), lambda match: match["is_short"] == is_short
    )
    return transform(filtered_matches, lambda match: match.dropFields("is_short"))
