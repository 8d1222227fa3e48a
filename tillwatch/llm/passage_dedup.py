"""Deduplicate passages in documents by hashing lines or paragraphs.

A *unit* is a line or paragraph normalized to its words: lowercased sequences of letters and digits.
Units are grouped by a 64-bit digest across the corpus. The first occurrence is kept, and the others
are removed from their texts.

A passage pasted into the middle of a line has no whole line to match, so selected word n-grams
(*runs*) are also units. Selection depends only on content (winnowing; Schleimer et al., 2003), so
every copy of a long passage yields the same n-grams. These may miss a few words at the passage
boundaries, so a second pass compares all n-grams around every occurrence of the outermost ones.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import Literal

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    coalesce,
    col,
    collect_set,
    count,
    isnotnull,
    lead,
    lit,
    rank,
    sort_array,
    struct,
    when,
    xxhash64,
)

from tillwatch.llm.columns import attach, hint_shuffle_hash, unique_column_name
from tillwatch.llm.kernels.words import (
    Words,
    code_points,
    split_letter_runs,
    concat_ranges,
    ngram_hashes,
    run_starts,
    span_hashes,
)
from tillwatch.llm.tasks import map_batches, map_columns, iter_text_blocks
from tillwatch.sources.scratch import Store, Workspace, materialize

_SPANS_SCHEMA = "array<struct<start: int, end: int>>"
_UNITS_SCHEMA = "doc_id long, version long, word int, start int, end int, digest long, beaten boolean, twinned boolean"
_NO_RUN = np.iinfo(np.uint64).max
# Sentinel word index for lines and paragraphs; an n-gram stores the index of its first word in the text.
_NO_WORD = -1
# Code point ranges of scripts written without spaces: Thai and Lao, Myanmar, Khmer, kana and Han, Han extensions.
_UNSPACED_SCRIPT_BOUNDS = (
    0x0E00,
    0x0F00,
    0x1000,
    0x10A0,
    0x1780,
    0x1800,
    0x3040,
    0xA000,
    0x20000,
    0x40000,
)

# The row index, first word index, start, end and digest of each unit in a block of texts.
_UnitArrays = tuple[np.ndarray, ...]


@dataclass(frozen=True)
class PassageSettings:
    """A ``unit`` needs at least ``min_words`` words to be deduplicated, since shorter ones repeat naturally.

    In scripts without spaces, two letters count as a word. A unit is removed whole, including surrounding punctuation.
    Winnowing selects one of every ``run_gap`` consecutive n-grams of ``run_words`` words as a unit, so a
    duplicate passage of ``run_words + run_gap - 1`` words is detected at any position and removed from its
    first word to its last. ``run_words=None`` hashes whole lines or paragraphs only.
    """

    unit: Literal["line", "paragraph"] = "line"
    min_words: int = 20
    run_words: int | None = 40
    run_gap: int = 10


def drop_repeated_passages(
    docs: DataFrame, settings: PassageSettings = PassageSettings()
) -> DataFrame:
    """Remove duplicate passages from ``text`` and add ``removed`` and ``n_removed_chars``, preserving all rows.

    The first occurrence is kept, ordered by ``doc_id`` (nulls last), then text hash, then position in
    the text. Rows with the same id and text count as one document and get the same result. ``removed``
    lists disjoint ``[start, end)`` spans as zero-based code point offsets into the original text.
    Null and empty texts are unchanged. Other columns pass through unless they share a name with an
    output column. Empty input gives an empty result.
    """
    doc_key = struct(
        col("doc_id").cast("long").alias("doc_id"), xxhash64("text").alias("version")
    )
    texts = docs.select(doc_key.alias("id"), "text")
    with Workspace() as workspace:
        duplicates = workspace.store(
            _find_duplicate_units(
                _extract_units(texts, lambda block, _: _hash_units(block, settings))
            )
        )
        if settings.run_words and settings.run_gap > 1:
            duplicates = duplicates.unionByName(
                _find_duplicate_units(
                    _find_boundary_runs(texts, duplicates, settings, workspace.store)
                )
            )
        spans_to_remove = materialize(
            _group_by_document(duplicates.where("later"), struct("start", "end"))
        )

    temp_col = unique_column_name(docs, "cut")
    joined = attach(docs, doc_key, hint_shuffle_hash(spans_to_remove), temp_col)
    affected_text = when(isnotnull(temp_col), col("text"))
    cleaned = map_columns(
        [affected_text, sort_array(temp_col)],
        _remove_spans,
        f"text string, removed {_SPANS_SCHEMA}, chars long",
    )
    output_columns = {
        "text": coalesce(col(temp_col)["text"], "text"),
        "removed": coalesce(col(temp_col)["removed"], array().cast(_SPANS_SCHEMA)),
        "n_removed_chars": coalesce(col(temp_col)["chars"], lit(0)),
    }
    return (
        joined.withColumn(temp_col, cleaned).withColumns(output_columns).drop(temp_col)
    )


def _extract_units(
    texts: DataFrame, find_units: Callable[[list[bytes], pa.RecordBatch], _UnitArrays]
) -> DataFrame:
    """Extract units, flagging duplicates within a batch as ``twinned`` and all but the first as ``beaten``."""

    def extract_from_batches(batches):
        for batch in filter(len, batches):
            batch = _sort_and_deduplicate(batch)
            block_units, first_row = [], 0
            for block in iter_text_blocks(batch["text"]):
                rows, *rest = find_units(block, batch.slice(first_row, len(block)))
                block_units.append((rows + first_row, *rest))
                first_row += len(block)
            rows, *positions, digests = map(np.concatenate, zip(*block_units))
            is_later, has_duplicate = (
                pd.Index(digests).duplicated(keep) for keep in ("first", False)
            )
            yield batch["doc_id"].take(rows), batch["version"].take(
                rows
            ), *positions, digests, is_later, has_duplicate

    return map_batches(
        texts.select("id.*", *texts.drop("id").columns),
        extract_from_batches,
        _UNITS_SCHEMA,
    )


def _find_duplicate_units(units: DataFrame) -> DataFrame:
    """Return the units that occur more than once, flagging all but the first occurrence as ``later``."""
    # Salt occurrences already known not to be first in their batch, so a hot digest cannot overload one task.
    salt = when(col("beaten"), xxhash64("doc_id", "version"))
    digest_window = Window.partitionBy("digest", "spread").orderBy(
        asc_nulls_last("doc_id"), "version", "start"
    )
    is_later = col("beaten") | (rank().over(digest_window) > 1)
    has_duplicate = col("twinned") | isnotnull(lead("digest").over(digest_window))
    ranked = units.withColumn("spread", salt).withColumns(
        {"later": is_later, "twinned": has_duplicate}
    )
    return ranked.where(col("later") | col("twinned")).drop(
        "spread", "beaten", "twinned"
    )


def _find_boundary_runs(
    texts: DataFrame, duplicates: DataFrame, settings: PassageSettings, store: Store
) -> DataFrame:
    """Return all n-grams around each occurrence of an n-gram near the boundary of a span to remove.

    Checking only the first occurrence is not enough: a passage may share more words with another one.
    """
    ngrams = duplicates.where(col("word") != _NO_WORD)
    radius = settings.run_gap - 1
    boundaries = ngrams.where("later").dropDuplicates(["doc_id", "version", "word"])
    if radius <= settings.run_words:
        doc_window = Window.partitionBy("doc_id", "version").orderBy("word")
        is_covered_before = (
            count("*").over(doc_window.rangeBetween(-settings.run_words, -radius)) > 0
        )
        is_covered_after = (
            count("*").over(doc_window.rangeBetween(radius, settings.run_words)) > 0
        )
        boundaries = boundaries.withColumn(
            "inner", is_covered_before & is_covered_after
        ).where(~col("inner"))
    anchors = ngrams.join(
        hint_shuffle_hash(store(boundaries.select("digest").distinct())),
        "digest",
        "left_semi",
    )
    texts_with_anchors = texts.join(
        hint_shuffle_hash(store(_group_by_document(anchors, col("word")))).toDF(
            "id", "anchors"
        ),
        "id",
    )
    return _extract_units(
        texts_with_anchors,
        lambda block, batch: _hash_runs_around(block, batch["anchors"], settings),
    )


def _group_by_document(units: DataFrame, value: Column) -> DataFrame:
    grouped = units.groupBy("doc_id", "version").agg(collect_set(value).alias("values"))
    return grouped.select(struct("doc_id", "version").alias("id"), "values")


def _sort_and_deduplicate(batch: pa.RecordBatch) -> pa.RecordBatch:
    order = pc.sort_indices(
        batch, [("doc_id", "ascending"), ("version", "ascending")]
    ).to_numpy()
    ids = np.array(batch["doc_id"].to_pylist(), object)
    versions = batch["version"].to_numpy()
    return batch.take(order[run_starts(ids[order]) | run_starts(versions[order])])


def _hash_units(texts: list[bytes], settings: PassageSettings) -> _UnitArrays:
    """Return the hashed lines or paragraphs, followed by the n-grams selected by winnowing."""
    codepoints, offsets = code_points(texts)
    words = split_letter_runs(codepoints, offsets, digits=True)
    hashes = words.hashes()
    word_rows = np.repeat(np.arange(len(texts)), np.diff(words.bounds))

    newlines = np.flatnonzero(codepoints == ord("\n"))
    unit_ids = np.searchsorted(
        _find_unit_breaks(codepoints, newlines, settings.unit), words.starts
    )
    unit_bounds = np.append(
        np.flatnonzero(run_starts(unit_ids) | run_starts(word_rows)), len(hashes)
    )
    is_long_enough = (
        np.maximum(
            np.diff(unit_bounds), _count_unspaced_letters(words, unit_bounds) // 2
        )
        >= settings.min_words
    )
    start_words = unit_bounds[:-1][is_long_enough]
    end_words = unit_bounds[1:][is_long_enough]
    rows = word_rows[start_words]
    digests = span_hashes(hashes, start_words, end_words).view(np.int64)
    starts = np.append(0, newlines + 1)[
        np.searchsorted(newlines, words.starts[start_words])
    ]
    ends = newlines[np.searchsorted(newlines, words.ends[end_words - 1])]
    units = (
        rows,
        np.full(len(rows), _NO_WORD),
        starts - offsets[rows],
        ends - offsets[rows],
        digests,
    )
    if not settings.run_words:
        return units

    ngram_digests = ngram_hashes(hashes, settings.run_words)
    ngram_digests[
        np.arange(len(ngram_digests)) + settings.run_words > words.bounds[word_rows + 1]
    ] = _NO_RUN
    selected = _winnow(ngram_digests, word_rows, settings.run_gap)
    return tuple(
        map(
            np.append,
            units,
            _run_units(words, ngram_digests, selected, settings.run_words),
        )
    )


def _hash_runs_around(
    texts: list[bytes], anchors: pa.ListArray, settings: PassageSettings
) -> _UnitArrays:
    """Hash the n-grams that start fewer than ``run_gap`` words from an anchor word in the same text."""
    words = split_letter_runs(*code_points(texts), digits=True)
    rows = np.repeat(np.arange(len(texts)), anchors.value_lengths().to_numpy())
    anchor_positions = words.bounds[rows] + anchors.flatten().to_numpy()
    starts = np.maximum(anchor_positions - settings.run_gap + 1, words.bounds[rows])
    ends = np.minimum(
        anchor_positions + settings.run_gap,
        words.bounds[rows + 1] - settings.run_words + 1,
    )
    selected = np.unique(concat_ranges(starts, ends - starts))
    return _run_units(
        words,
        ngram_hashes(words.hashes(), settings.run_words),
        selected,
        settings.run_words,
    )


def _run_units(
    words: Words, digests: np.ndarray, selected: np.ndarray, length: int
) -> _UnitArrays:
    rows = np.searchsorted(words.bounds, selected, "right") - 1
    return (
        rows,
        selected - words.bounds[rows],
        *_char_spans(words, rows, selected, selected + length),
        digests[selected].view(np.int64),
    )


def _char_spans(
    words: Words, rows: np.ndarray, start_words: np.ndarray, end_words: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    return (
        words.starts[start_words] - words.offsets[rows],
        words.ends[end_words - 1] - words.offsets[rows],
    )


def _count_unspaced_letters(words: Words, unit_bounds: np.ndarray) -> np.ndarray:
    """Count the letters from scripts without spaces between consecutive word indices in ``unit_bounds``."""
    positions = np.flatnonzero(words.units >= _UNSPACED_SCRIPT_BOUNDS[0])
    positions = positions[
        np.searchsorted(_UNSPACED_SCRIPT_BOUNDS, words.units[positions], "right") % 2
        == 1
    ]
    return np.diff(
        np.searchsorted(
            positions, np.append(words.starts, len(words.units))[unit_bounds]
        )
    )


def _find_unit_breaks(
    codepoints: np.ndarray, newlines: np.ndarray, unit: str
) -> np.ndarray:
    """Return the newline positions that end a unit: all for lines, or those ending a blank line for paragraphs."""
    if unit == "line":
        return newlines
    n_visible_before = np.cumsum(codepoints > ord(" "))[newlines]
    return newlines[~run_starts(n_visible_before)]


def _winnow(digests: np.ndarray, word_rows: np.ndarray, window_size: int) -> np.ndarray:
    """Return the indices of n-grams with the minimum hash in a sliding window, truncated at text boundaries."""
    positions = np.arange(len(digests)) + window_size * (word_rows + 1)
    padded = np.full(positions.max(initial=window_size) + window_size, _NO_RUN)
    padded[positions] = digests
    max_of_minima = _sliding_reduce(
        np.maximum, _sliding_reduce(np.minimum, padded, window_size), window_size
    )
    return np.flatnonzero(
        (max_of_minima[positions - window_size + 1] == digests) & (digests != _NO_RUN)
    )


def _sliding_reduce(combine: np.ufunc, values: np.ndarray, width: int) -> np.ndarray:
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = combine(values[:-step], values[step:])
        covered = covered + step
    return values


def _merge_spans(spans: list[dict]) -> Iterator[tuple[int, int]]:
    start, end = spans[0]["start"], spans[0]["end"]
    for span in spans:
        if span["start"] > end:
            yield start, end
            start = span["start"]
        end = max(end, span["end"])
    yield start, end


def _remove_spans(texts: pa.Array, sorted_spans: pa.Array) -> list[tuple | None]:
    results = [None] * len(texts)
    for row in np.flatnonzero(sorted_spans.is_valid()):
        text = texts[row].as_buffer().to_pybytes().decode(errors="replace")
        starts, ends = zip(*_merge_spans(sorted_spans[row].as_py()))
        cleaned_text = "".join(
            text[start:end] for start, end in zip((0, *ends), (*starts, len(text)))
        )
        results[row] = (
            cleaned_text,
            list(zip(starts, ends)),
            len(text) - len(cleaned_text),
        )
    return results
