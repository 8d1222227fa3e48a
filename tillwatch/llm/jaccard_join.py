"""An exact self-join of documents on the Jaccard similarity of their word shingles.

Texts are split into words on ASCII whitespace, with A-Z lowercased. A text's shingle set holds its distinct
sequences of ``width`` words, or the whole sequence if it is shorter. Texts that are null or have no words
have an empty set and are never linked. Shingles are compared by 64-bit hashes.

1. Identical sets are deduplicated into one *node*, so duplicates add no further cost.
2. Prefix filtering selects a few of each node's rarest shingles as probes, such that similar sets share one.
   Nodes that share a probe are assigned to a *bucket* for their size band.
3. Buckets are split into tiles of bounded size, where the popcount of two hashed bitmaps gives an upper
   bound on the overlap. Shingles are fetched only for nodes in a remaining candidate pair.
4. Candidate pairs are verified within the tile by exact intersection of sorted arrays.
"""

from bisect import bisect_right
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    get,
    isnull,
    least,
    lit,
    max_by,
    monotonically_increasing_id,
    pmod,
    posexplode,
    row_number,
    sort_array,
    struct,
    when,
    xxhash64,
)

from tillwatch.llm.columns import document_key, hint_shuffle_hash, unique_column_name
from tillwatch.llm.kernels import shingles
from tillwatch.llm.tasks import map_batches, map_groups, map_texts, iter_text_blocks
from tillwatch.llm.tiles import (
    TILE_KEY,
    replicate_to_tiles,
    random_block,
    tile_sides,
    with_component_id,
)
from tillwatch.operators.graph import connected_components
from tillwatch.sources.scratch import Workspace, materialize

# Bitmap bits per shingle: fewer for shuffled bitmaps, more for those built within a tile.
_SHUFFLED_BITS, _TILE_BITS = 2, 8
# A shingle counts as common if it appears in at least this many texts of one batch.
_MIN_BATCH_FREQUENCY = 3


@dataclass(frozen=True)
class JaccardSettings:
    """Join settings. Sets are linked if their intersection is at least ``percent`` of their union.

    A similar pair is missed with a probability of about 2 ** -``miss_bits``, by default that of a
    hash collision; ``None`` prevents misses at about four times the shuffle volume. The other settings only
    affect performance: each side of a tile holds about ``tile_sets`` sets or ``tile_shingles`` shingles, and
    up to ``common_shingles`` frequent shingles are broadcast so that bucketing can avoid them.
    """

    width: int = 5
    percent: int = 75
    miss_bits: int | None = 64
    tile_sets: int = 512
    tile_shingles: int = 1_000_000
    common_shingles: int = 1_000_000

    def __post_init__(self):
        if self.width < 1 or not 0 < self.percent <= 100:
            raise ValueError("width must be positive and percent from 1 to 100")


class _CandidateTables(NamedTuple):
    """Materialized tables with one row per document, distinct set, bucket member and candidate set, respectively."""

    profiles: DataFrame
    nodes: DataFrame
    members: DataFrame
    sets: DataFrame


def similarity_groups(
    docs: DataFrame, settings: JaccardSettings = JaccardSettings()
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_shingles``, ``component_id`` and the ``n_copies`` of its shingle set.

    ``component_id`` is the smallest id in the connected component, including the row's own. Duplicate rows
    are preserved. Null ids are skipped, so ``component_id`` is null only if all ids in the group are null.
    Columns other than ``doc_id`` and ``text`` are ignored, and empty input gives empty output.
    """
    with Workspace() as workspace:
        groups = _assign_groups(docs, settings, workspace)
        return materialize(
            groups.select("doc_id", "n_shingles", "component_id", "n_copies")
        )


def drop_near_duplicates(
    docs: DataFrame, settings: JaccardSettings = JaccardSettings()
) -> DataFrame:
    """Keep the row with the smallest ``doc_id`` in each group, with all its columns.

    Exactly one row is kept even if ids are tied or null, or the row is duplicated. Texts with no words
    are never linked, so each of them is kept.
    """
    with Workspace() as workspace:
        groups = _assign_groups(docs, settings, workspace)
        group_key = coalesce(col("group").cast("string"), "doc_key")
        first_doc_key = F.min(struct(isnull("doc_id"), "doc_id", "doc_key"))["doc_key"]
        keys_to_keep = materialize(
            groups.groupBy(group_key)
            .agg(first_doc_key.alias("doc_key"))
            .select("doc_key")
        )

    key_col = unique_column_name(docs, "doc_key")
    rank_col = unique_column_name(docs, "copy")
    ranked = docs.withColumn(key_col, document_key())
    ranked = ranked.withColumn(
        rank_col, row_number().over(Window.partitionBy(key_col).orderBy("doc_id"))
    )
    deduped = ranked.where(col(rank_col) == 1).join(
        hint_shuffle_hash(keys_to_keep.toDF(key_col)), key_col, "left_semi"
    )
    return deduped.drop(key_col, rank_col)


def similar_pairs(
    docs: DataFrame, settings: JaccardSettings = JaccardSettings()
) -> DataFrame:
    """Return ``left_id``, ``right_id`` and ``jaccard`` for every similar pair of distinct sets.

    Rows with the same set are represented by their smallest id. A large group of near-duplicates produces
    a very large number of pairs; ``similarity_groups`` finds the group without enumerating them.
    """
    with Workspace() as workspace:
        tables = _build_candidate_tables(docs, settings, workspace)
        tiled = replicate_to_tiles(
            tables.members, random_block(col("blocks")), col("blocks")
        )
        verify = partial(_find_all_links, percent=settings.percent)
        links = map_groups(
            tables.sets.join(hint_shuffle_hash(tiled), "node"),
            TILE_KEY,
            verify,
            "a long, b long, jaccard double",
        )
        links = workspace.store(links.distinct())
        for side in "ab":
            links = links.join(
                tables.nodes.select("node", "first_id").toDF(side, f"id_{side}"), side
            )
        sorted_ids = sort_array(array("id_a", "id_b"))
        return materialize(
            links.select(
                sorted_ids[0].alias("left_id"),
                sorted_ids[1].alias("right_id"),
                "jaccard",
            )
        )


def _assign_groups(
    docs: DataFrame, settings: JaccardSettings, workspace: Workspace
) -> DataFrame:
    """Return each row's profile with its ``group`` and ``component_id``.

    An oversized bucket is usually a single group of near-duplicates. Comparing within the blocks of two
    random partitionings connects such a group in linear time. Only nodes left outside the bucket's
    largest component are then compared with all the others, so no link that affects the grouping is missed.
    """
    tables = _build_candidate_tables(docs, settings, workspace)

    def find_edges(tiled: DataFrame) -> DataFrame:
        tiles = tables.sets.join(
            hint_shuffle_hash(tiled.select(*TILE_KEY, "block", "node", "component")),
            "node",
        )
        find_links = partial(_find_spanning_links, percent=settings.percent)
        return workspace.store(
            map_groups(tiles, TILE_KEY, find_links, "a long, b long")
        )

    edges = find_edges(_within_block_tiles(tables.members))
    oversized = tables.members.where(col("blocks") > 1)
    if not oversized.isEmpty():
        components = connected_components(edges, store=workspace.store)
        edges = edges.union(
            find_edges(_cross_block_tiles(oversized, components, workspace))
        )

    nodes = workspace.store(with_component_id(tables.nodes, edges, workspace))
    joined = tables.profiles.select("doc_id", "doc_key", "digest", "n_shingles").join(
        hint_shuffle_hash(nodes), "digest", "left"
    )
    return joined.withColumns(
        {
            "component_id": least("component_id", "doc_id"),
            "n_copies": coalesce("n_copies", lit(1)),
        }
    )


def _build_candidate_tables(
    docs: DataFrame, settings: JaccardSettings, workspace: Workspace
) -> _CandidateTables:
    texts = docs.select("doc_id", document_key(), "text")
    profiles = workspace.store(_build_profiles(texts, settings))
    nodes = profiles.where(col("n_shingles") > 0).groupBy("digest")
    nodes = workspace.store(
        nodes.agg(
            F.min("node").alias("node"),
            F.min("doc_id").alias("first_id"),
            count("*").alias("n_copies"),
        )
    )
    members = workspace.store(
        _assign_buckets(
            profiles.join(hint_shuffle_hash(nodes), "node", "left_semi"),
            settings,
            workspace,
        )
    )

    single_block_tiles = replicate_to_tiles(
        members.where(col("blocks") == 1), lit(0), col("blocks")
    )
    with_bitmaps = profiles.select("node", "n_shingles", "bitmap").join(
        hint_shuffle_hash(single_block_tiles), "node"
    )
    prefilter = partial(_members_with_candidates, percent=settings.percent)
    candidates = map_groups(
        with_bitmaps,
        TILE_KEY,
        prefilter,
        "bucket long, node long, capacity long, blocks long",
    )
    members = workspace.store(candidates.unionByName(members.where(col("blocks") > 1)))

    candidate_keys = workspace.store(
        profiles.select("node", "doc_key").join(
            hint_shuffle_hash(members), "node", "left_semi"
        )
    )
    shingle_set = map_texts(
        "text", partial(shingles.shingle_sets, width=settings.width), "array<long>"
    )
    candidate_texts = (
        texts.join(hint_shuffle_hash(candidate_keys), "doc_key")
        .select("node", "text")
        .dropDuplicates(["node"])
    )
    return _CandidateTables(
        profiles,
        nodes,
        members,
        workspace.store(candidate_texts.select("node", shingle_set.alias("shingles"))),
    )


def _find_common_shingles(texts: DataFrame, settings: JaccardSettings) -> pd.Index:
    """Return the most frequent shingles in ascending frequency. The selection does not affect the join result."""

    def count_frequent_shingles(batches):
        for batch in filter(len, batches):
            blocks = iter_text_blocks(batch["text"].unique())
            sets = [
                shingle_set
                for block in blocks
                for shingle_set in shingles.shingle_sets(block, settings.width)
            ]
            yield shingles.find_frequent_shingles(sets, _MIN_BATCH_FREQUENCY)

    counts = map_batches(
        texts.select("text"), count_frequent_shingles, "shingle long, texts long"
    )
    counts = counts.groupBy("shingle").agg(F.sum("texts").alias("texts"))
    # Take the top shingles per shard to avoid ranking them all in a single task.
    n_shards = -(-settings.common_shingles // 1000)
    shard_limit = min(settings.common_shingles, 1000)
    rank = row_number().over(
        Window.partitionBy(pmod("shingle", n_shards)).orderBy(desc("texts"))
    )
    top = counts.withColumn("rank", rank).where(col("rank") <= shard_limit).drop("rank")
    return pd.Index(top.toArrow().sort_by("texts")["shingle"].to_numpy())


def _build_profiles(texts: DataFrame, settings: JaccardSettings) -> DataFrame:
    """Assign each row a ``node`` id and a compact summary of its shingle set, used until exact verification."""
    common_bc = texts.sparkSession.sparkContext.broadcast(
        _find_common_shingles(texts, settings)
    )
    bands = shingles.size_bands(settings.percent)

    def profile_block(block: list[bytes]) -> Iterator[tuple]:
        sets = shingles.shingle_sets(block, settings.width)
        for shingle_set, probes in zip(
            sets,
            shingles.prefix_filter_shingles(
                sets, common_bc.value, settings.percent, settings.miss_bits
            ),
        ):
            digest = xxhash.xxh3_128_digest(shingle_set.tobytes())
            band = bisect_right(bands, len(shingle_set))
            yield digest, len(shingle_set), band, probes, shingles.bitmap_signature(
                shingle_set, _SHUFFLED_BITS
            )

    schema = (
        "digest binary, n_shingles long, band int, probes array<long>, bitmap binary"
    )
    profiles = texts.select(
        "doc_id", "doc_key", map_texts("text", profile_block, schema).alias("profile")
    )
    return profiles.select(
        "doc_id", "doc_key", "profile.*", monotonically_increasing_id().alias("node")
    )


def _assign_buckets(
    nodes: DataFrame, settings: JaccardSettings, workspace: Workspace
) -> DataFrame:
    """Return the nodes in each ``bucket``, with its block ``capacity`` and number of ``blocks``.

    A shingle's leader is the smallest node that uses it as a probe. Shingles with the same leader share a
    bucket, so near-duplicates are compared once rather than once per shingle. Each node is also assigned
    to the size band below its own.
    """
    probes = nodes.select(
        "node", "band", "n_shingles", posexplode("probes").alias("place", "shingle")
    )
    leaders = probes.groupBy("shingle").agg(
        F.min("node"), F.min("place"), count("*").alias("nodes")
    )
    leaders = workspace.store(
        leaders.where(col("nodes") > 1)
        .drop("nodes")
        .toDF("shingle", "leader", "best_place")
    )
    # Positional filter: two sets have no overlap before their first common shingle. Drop a probe if that alone
    # puts the threshold out of reach even for the best possible match, as it does for most boilerplate.
    size = col("n_shingles")
    can_match = 100 * (size - col("place")) >= settings.percent * (
        size + col("best_place")
    )
    node_leaders = (
        probes.join(hint_shuffle_hash(leaders), "shingle")
        .where(can_match)
        .select("leader", "node", "band")
        .distinct()
    )
    assignments = node_leaders.withColumn(
        "visited", explode(array("band", col("band") - 1))
    )
    assignments = workspace.store(
        assignments.withColumn("bucket", xxhash64("leader", "visited"))
    )

    max_set_size = get(lit(shingles.size_bands(settings.percent)), F.max("band"))
    capacity = least(
        lit(settings.tile_sets), ceil(settings.tile_shingles / max_set_size) + 1
    )
    buckets = assignments.groupBy("bucket").agg(
        capacity.alias("capacity"),
        ceil(count("*") / capacity).alias("blocks"),
        ((count("*") > 1) & bool_or(col("visited") == col("band"))).alias("has_pairs"),
    )
    buckets = workspace.store(buckets.where("has_pairs").drop("has_pairs"))
    return assignments.select("bucket", "node").join(
        hint_shuffle_hash(buckets), "bucket"
    )


def _within_block_tiles(members: DataFrame) -> DataFrame:
    """Build one tile per block. Oversized buckets are partitioned twice so that their blocks overlap."""
    n_blocks = col("blocks")
    block_ids = array(random_block(n_blocks), n_blocks + random_block(n_blocks, seed=1))
    assigned = members.withColumn(
        "block", explode(F.slice(block_ids, 1, when(n_blocks > 1, 2).otherwise(1)))
    )
    return assigned.withColumns(
        {"low": col("block"), "high": col("block"), "component": col("node")}
    )


def _cross_block_tiles(
    members: DataFrame, components: DataFrame, workspace: Workspace
) -> DataFrame:
    """Build tiles covering all pairs in a bucket, except those within its largest component."""
    labelled = members.join(components, "node", "left")
    labelled = workspace.store(
        labelled.withColumn("component", coalesce("component", "node"))
    )
    component_sizes = labelled.groupBy("bucket", "capacity", "component").count()
    buckets = component_sizes.groupBy("bucket").agg(
        max_by("component", "count").alias("largest"),
        ceil(F.max("count") / F.max("capacity")).alias("inner_blocks"),
        ceil((F.sum("count") - F.max("count")) / F.max("capacity")).alias(
            "outer_blocks"
        ),
    )
    n_inner = col("inner_blocks")
    n_outer = col("outer_blocks")
    unresolved = labelled.join(workspace.store(buckets.where(n_outer > 0)), "bucket")
    is_inner = col("component") == col("largest")
    block = when(is_inner, n_outer + random_block(n_inner)).otherwise(
        random_block(n_outer)
    )
    return replicate_to_tiles(
        unresolved, block, when(is_inner, n_outer).otherwise(n_outer + n_inner)
    )


def _filter_pairs_by_bitmap(
    tile: pa.RecordBatch, bitmaps: list[bytes], sizes: np.ndarray, percent: int
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each row that passes the bitmap filter with its candidates, sorted by descending overlap bound."""
    left, right, pair_mask = tile_sides(tile)
    bounds = shingles.overlap_upper_bounds(bitmaps, sizes, left, right)
    is_candidate = pair_mask & shingles.is_similar(
        bounds, sizes[left, None] + sizes[right], percent
    )
    for row in np.flatnonzero(is_candidate.any(axis=1)):
        yield left[row], right[is_candidate[row]][
            np.argsort(-bounds[row, is_candidate[row]], kind="stable")
        ]


def _members_with_candidates(tile: pa.RecordBatch, percent: int) -> Iterator[tuple]:
    has_candidate = np.zeros(len(tile), bool)
    bitmaps = tile["bitmap"].to_pylist()
    sizes = tile["n_shingles"].to_numpy()
    for row, candidates in _filter_pairs_by_bitmap(tile, bitmaps, sizes, percent):
        has_candidate[row] = has_candidate[candidates] = True
    return zip(
        *(
            tile[name].to_numpy()[has_candidate].tolist()
            for name in ("bucket", "node", "capacity", "blocks")
        )
    )


def _unpack_tile(
    tile: pa.RecordBatch,
) -> tuple[list[np.ndarray], list[bytes], np.ndarray]:
    sizes = tile["shingles"].value_lengths().to_numpy().astype(np.int64)
    sets = np.split(tile["shingles"].flatten().to_numpy(), np.cumsum(sizes)[:-1])
    return (
        sets,
        [shingles.bitmap_signature(shingle_set, _TILE_BITS) for shingle_set in sets],
        sizes,
    )


def _find_all_links(tile: pa.RecordBatch, percent: int) -> Iterator[tuple]:
    (sets, bitmaps, sizes), nodes = _unpack_tile(tile), tile["node"].to_pylist()
    for row, candidates in _filter_pairs_by_bitmap(tile, bitmaps, sizes, percent):
        for other, overlap in zip(
            candidates,
            shingles.count_overlaps(sets[row], [sets[i] for i in candidates]),
        ):
            size_sum = sizes[row] + sizes[other]
            if shingles.is_similar(overlap, size_sum, percent):
                yield *sorted((nodes[row], nodes[other])), overlap / (
                    size_sum - overlap
                )


def _find_spanning_links(tile: pa.RecordBatch, percent: int) -> Iterator[tuple]:
    """Yield a spanning forest of the tile's links, skipping pairs that are already connected."""
    (sets, bitmaps, sizes), nodes = _unpack_tile(tile), tile["node"].to_pylist()
    component = tile["component"].to_numpy().copy()
    for row, candidates in _filter_pairs_by_bitmap(tile, bitmaps, sizes, percent):
        batch_size = 4
        while len(candidates := candidates[component[candidates] != component[row]]):
            batch, candidates, batch_size = (
                candidates[:batch_size],
                candidates[batch_size:],
                4 * batch_size,
            )
            overlaps = shingles.count_overlaps(sets[row], [sets[i] for i in batch])
            for other in batch[
                shingles.is_similar(overlaps, sizes[row] + sizes[batch], percent)
            ]:
                if component[other] != component[row]:
                    component[component == component[other]] = component[row]
                    yield nodes[row], nodes[other]
