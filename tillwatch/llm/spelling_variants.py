"""Group rare spelling variants under a more frequent word at edit distance 1.

A *band* holds the words of two consecutive lengths. Within a band, block matrix products of letter
counts give squared distances, and only pairs at a distance of at most 2 are verified letter by letter.

Multiplying all blocks of a band would be quadratic in the vocabulary size. A single edit leaves either
the first or the second half of the shorter word unchanged, so each band is hash-bucketed once by each
half, and only blocks within a bucket are multiplied. No pair is missed. Each bucket thus covers the
edits within one span of positions. If it is oversized, e.g. due to a common prefix, the span is halved again.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    explode,
    inline,
    isnull,
    lit,
    pmod,
    regexp_extract_all,
    shiftright,
    struct,
    translate,
    when,
    xxhash64,
)

from tillwatch.llm.columns import hint_shuffle_hash
from tillwatch.llm.kernels.letter_counts import WordBlock
from tillwatch.llm.tasks import map_groups
from tillwatch.llm.tiles import TILE_KEY, replicate_to_tiles, random_block, tile_sides
from tillwatch.operators.joins import lookup_join, union_by_name
from tillwatch.sources.reports import observe_aggregates
from tillwatch.sources.scratch import Store, Workspace, materialize

# Matches runs of ASCII letters and Latin-1 characters U+00C0 to U+00FF.
LETTER_RUN = r"[A-Za-zÀ-ÿ]+"

# A bucket's band, and the span of positions [start, end) in which its pairs first differ.
_SPAN_COLUMNS = ("band", "start", "end")
# Tiling replicates a word once per block and splitting replicates it twice, so tile buckets with few blocks.
_MAX_TILED_BLOCKS = 4


@dataclass(frozen=True)
class SpellingSettings:
    """Vocabulary thresholds, and the minimum frequency ratio of a preferred form to its variant.

    ``block_words`` is the target block size. It bounds per-task matrix sizes and does not affect results.
    """

    min_length: int = 5
    min_count: int = 3
    form_ratio: int = 2
    block_words: int = 512

    def __post_init__(self):
        if self.form_ratio <= 1:
            raise ValueError(
                "form_ratio must exceed 1, or two words could be each other's form"
            )


def extract_words(docs: DataFrame, pattern: str = LETTER_RUN) -> DataFrame:
    """Return ``doc_id`` and ``word`` for every match of ``pattern`` in the full ``text``, with A-Z lowercased.

    Null or empty texts produce no rows. Null and duplicate IDs are preserved, and other columns are ignored.
    """
    lowercase_text = translate("text", ascii_uppercase, ascii_lowercase)
    return docs.select(
        "doc_id",
        explode(regexp_extract_all(lowercase_text, lit(pattern), 0)).alias("word"),
    )


def group_spellings(
    occurrences: DataFrame, settings: SpellingSettings = SpellingSettings()
) -> DataFrame:
    """Aggregate occurrences into one row per distinct ``word`` that meets the length and count thresholds.

    ``n`` is the occurrence count, including duplicate rows, and ``n_near`` is the number of words one code
    point insertion, deletion or substitution away. The most frequent neighbour, with ties going to the first
    in code-point order, is the word's ``form`` if its count ``form_n`` is at least ``form_ratio`` times ``n``;
    otherwise both are null. ``root`` is the last word in the chain of forms. Null words and other columns
    are ignored, words are never truncated for comparison, and empty input returns no rows.
    """
    counts = (
        occurrences.filter(F.length("word") >= settings.min_length)
        .groupBy("word")
        .agg(count("*").alias("n"))
    )
    with Workspace() as workspace:
        words = workspace.store(counts.filter(col("n") >= settings.min_count))
        pairs = find_one_edit_pairs(words, settings.block_words, workspace.store)
        top_neighbour = F.min(struct((-col("near_n")).alias("rarity"), "near")).alias(
            "best"
        )
        neighbours = pairs.groupBy("word").agg(
            count("*").alias("n_near"), top_neighbour
        )
        form_count = -col("best.rarity")
        meets_form_ratio = form_count >= settings.form_ratio * col("n")
        with_forms = words.join(hint_shuffle_hash(neighbours), "word", "left").select(
            "word",
            when(meets_form_ratio, col("best.near")).alias("form"),
            "n",
            coalesce("n_near", lit(0)).alias("n_near"),
            when(meets_form_ratio, form_count).alias("form_n"),
        )
        with_roots = _with_roots(workspace.store(with_forms), workspace.store)
        return materialize(
            with_roots.select("word", "form", "root", "n", "n_near", "form_n")
        )


def find_one_edit_pairs(
    words: DataFrame, block_words: int, store: Store = materialize
) -> DataFrame:
    """Return ``word``, ``near`` and ``near_n`` for both directions of each pair at edit distance 1.

    The input is a materialized table of distinct words and their counts ``n``. A word's neighbours are
    bounded by its possible single edits, so the output is linear in the vocabulary size.
    """
    tiles = union_by_name(
        _generate_tiles(_assign_buckets(words, block_words), block_words, store)
    )
    return map_groups(
        tiles,
        (*_SPAN_COLUMNS, *TILE_KEY),
        _compare_tile,
        "word string, near string, near_n long",
    )


def _assign_buckets(words: DataFrame, block_words: int) -> DataFrame:
    """Assign each word, as ``node``, to four buckets: by prefix and by suffix in each of its two bands."""
    length, band = F.length("word"), col("band")
    bands = explode(array(length, length - 1)).alias("band")
    banded = words.select(col("word").alias("node"), "n", bands).filter(band >= 0)
    # Safe to broadcast: a vocabulary of c code points has fewer than sqrt(2c) distinct word lengths,
    # and far fewer that fill a block.
    bucket_counts = banded.groupBy("band").agg(
        ceil(count("*") / block_words).alias("buckets")
    )
    banded = banded.join(
        broadcast(bucket_counts.filter(col("buckets") > 1)), "band", "left"
    )
    full_span_df = banded.withColumns(
        {"start": lit(0), "end": band + 1, "bucket": band}
    )
    return _split_buckets(full_span_df, coalesce("buckets", lit(1)))


def _split_buckets(members: DataFrame, n_buckets: Column) -> DataFrame:
    """Copy each member to both halves of its span, hashing the letters outside that half into ``n_buckets``."""
    start, end = col("start"), col("end")
    middle = shiftright(start + end, 1)
    halves = array(
        struct(start, middle.alias("end")), struct(middle.alias("start"), end)
    )
    half_span_df = members.select(
        "node", "n", "band", "bucket", n_buckets.alias("buckets"), inline(halves)
    )
    sub_bucket = pmod(
        xxhash64("bucket", F.left("node", start), F.right("node", col("band") - end)),
        "buckets",
    )
    return half_span_df.filter(start < end).select(
        "node",
        "n",
        *_SPAN_COLUMNS,
        xxhash64("bucket", start, sub_bucket).alias("bucket")
    )


def _generate_tiles(
    members: DataFrame, block_words: int, store: Store
) -> Iterator[DataFrame]:
    """Iteratively split oversized buckets, yielding tiles for those that need no further splitting.

    Words that match outside a single position differ in at most two letters, so the size of such a bucket
    is bounded by the alphabet alone. The number of iterations is at most logarithmic in the word length.
    """
    n_blocks = coalesce("blocks", lit(1))
    needs_split = (n_blocks > _MAX_TILED_BLOCKS) & (col("end") - col("start") > 1)
    while True:
        members = store(members)
        block_counts = members.groupBy("bucket", *_SPAN_COLUMNS).agg(
            ceil(count("*") / (2 * block_words)).alias("blocks")
        )
        block_counts, get_metrics = observe_aggregates(
            block_counts.filter(col("blocks") > 1),
            count_if(needs_split).alias("crowded"),
        )
        with_block_counts = lookup_join(
            members, {"bucket": store(block_counts.drop(*_SPAN_COLUMNS))}, ["node"]
        )
        yield replicate_to_tiles(
            with_block_counts.filter(~needs_split), random_block(n_blocks), n_blocks
        ).drop("blocks")
        if not get_metrics()["crowded"]:
            return
        members = _split_buckets(with_block_counts.filter(needs_split), 2 * n_blocks)


def _compare_tile(tile: pa.RecordBatch) -> Iterator[tuple[str, str, int]]:
    words = tile["node"].to_pylist()
    counts = tile["n"].to_pylist()
    length, start, end = (tile[name][0].as_py() for name in _SPAN_COLUMNS)
    block = WordBlock(words, length)
    left, right, pair_mask = tile_sides(tile)
    rows, columns = np.nonzero(block.are_close(left, right) & pair_mask)
    first, second = left[rows], right[columns]
    is_one_edit, edit_pos = block.verify(first, second)
    # A pair may appear in several buckets. To avoid duplicates, emit it only from the shorter word's band
    # and the span that contains the edit.
    should_emit = (
        is_one_edit
        & ~(block.is_longer[first] & block.is_longer[second])
        & (start <= edit_pos)
        & (edit_pos < end)
    )
    for a, b in zip(first[should_emit].tolist(), second[should_emit].tolist()):
        yield words[a], words[b], counts[b]
        yield words[b], words[a], counts[a]


def _with_roots(words: DataFrame, store: Store) -> DataFrame:
    """Propagate ``root`` from forms to their variants level by level, avoiding hot keys in large groups.

    Counts drop by at least the form ratio per level, so the depth is logarithmic in the largest count.
    """
    levels = [words.filter(isnull("form")).withColumn("root", col("word"))]
    while not levels[-1].isEmpty():
        forms = levels[-1].select(col("word").alias("form"), "root")
        levels.append(store(words.join(hint_shuffle_hash(forms), "form")))
    return union_by_name(levels)
