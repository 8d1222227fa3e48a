"""Group near-duplicate embeddings using learned binary codes.

Iterative quantisation (ITQ) encodes each vector, and each substring of the code is the key of one hash table.
Vectors that share a bucket in any table are filtered by the Hamming distance of a 128-bit signature, the
only part of the code shuffled with each table's row. Original vectors are joined back only for the remaining
candidates, to compute the exact cosine similarity.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    exists,
    explode,
    first,
    forall,
    isnotnull,
    least,
    lit,
    monotonically_increasing_id,
    shiftleft,
    size,
    struct,
    transform,
    when,
    xxhash64,
)

from tillwatch.functions.numbers import hash_fraction
from tillwatch.llm.columns import attach, unique_column_name
from tillwatch.llm.kernels.itq import (
    VECTORS_PER_BUCKET,
    Quantiser,
    fit_quantiser,
    unit_vectors,
)
from tillwatch.llm.tasks import map_columns, map_groups
from tillwatch.llm.tiles import (
    TILE_KEY,
    replicate_to_tiles,
    random_block,
    tile_sides,
    with_component_id,
)
from tillwatch.operators.graph_blocks import label_components
from tillwatch.sources.scratch import Workspace, materialize

_SCOPED_TILE = ("scope", *TILE_KEY)
_SIGNATURE_COLUMNS = ("front", "back")
# Maximum substring width in bits. A bucket id packs the table index above the substring.
_MAX_WIDTH = 32


@dataclass(frozen=True)
class EmbeddingSettings:
    """Deduplication settings. Vectors are linked only if their cosine similarity is at least ``min_cosine``.

    The quantiser is trained on at most ``sample_vectors`` vectors and tuned to reach ``target_recall`` for
    pairs at the threshold. Requiring more than ``max_tables`` tables raises an error, which bounds the size
    of the broadcast quantiser. Each side of a tile holds about ``tile_vectors`` vectors.
    """

    min_cosine: float = 0.98
    target_recall: float = 0.999
    sample_vectors: int = 8192
    tile_vectors: int = 512
    seed: int = 0
    max_tables: int = 2048


def group_near_duplicates(
    df: DataFrame, settings: EmbeddingSettings = EmbeddingSettings()
) -> DataFrame:
    """Add ``n_links``, ``component_id`` and ``kept``, computed from ``vec_id``, ``embedding`` and ``label``.

    Rows are compared if they have the same non-null label and vector dimension. Vectors that are null,
    empty, all zero, or contain a null or non-finite value are never linked. ``n_links`` counts the other
    directly linked rows, including duplicates. ``component_id`` is the smallest id in the connected
    component, and is null only if all its ids are null; ``kept`` marks rows with that id. All rows are
    preserved, and empty input gives empty output. Other columns pass through unless an output column replaces them.
    """
    with Workspace() as workspace:
        nodes = workspace.store(_distinct_vectors(df))
        links = workspace.store(_find_links(nodes, settings, workspace))
        edges = (
            links.filter(col("node") != col("root"))
            .select("node", "root")
            .toDF("a", "b")
        )
        link_counts = links.groupBy("node").agg(F.sum("linked").alias("linked"))
        groups = with_component_id(nodes.drop("embedding"), edges, workspace).join(
            link_counts, "node", "left"
        )
        n_links = coalesce("linked", lit(0)) + col("copies") - 1
        groups = materialize(
            groups.select("digest", struct(n_links.alias("n_links"), "component_id"))
        )

    group_col = unique_column_name(df, "group")
    component_id = least(col(group_col)["component_id"], col("vec_id").cast("long"))
    output_columns = {
        "n_links": coalesce(col(group_col)["n_links"], lit(0)),
        "component_id": component_id,
        "kept": col("vec_id").eqNullSafe(component_id),
    }
    return (
        attach(df, _vector_digest(), groups, group_col)
        .withColumns(output_columns)
        .drop(group_col)
    )


def _vector_digest() -> Column:
    """Return a 128-bit hash of the label and vector, or null if either is invalid."""
    is_finite = forall("embedding", lambda value: F.abs(value) < math.inf)
    is_valid = (
        isnotnull("label") & is_finite & exists("embedding", lambda value: value != 0)
    )
    return when(
        is_valid, array(xxhash64("label", "embedding"), xxhash64("embedding", "label"))
    )


def _distinct_vectors(df: DataFrame) -> DataFrame:
    """Deduplicate vectors into one ``node`` each and count their ``copies``. Nodes are compared within a ``scope``."""
    scope = xxhash64("label", size("embedding")).alias("scope")
    valid_df = df.select(
        _vector_digest().alias("digest"), scope, "vec_id", "embedding"
    ).filter(isnotnull("digest"))
    nodes = valid_df.groupBy("digest", "scope").agg(
        first("embedding").alias("embedding"),
        count("*").alias("copies"),
        F.min("vec_id").alias("first_id"),
    )
    return nodes.withColumn("node", monotonically_increasing_id())


def _train_quantiser(nodes: DataFrame, settings: EmbeddingSettings) -> Quantiser | None:
    """Train a quantiser with substrings wide enough to keep buckets small in the largest scope."""
    max_scope_size, n_nodes = (
        nodes.groupBy("scope").count().agg(F.max("count"), F.sum("count")).first()
    )
    if not max_scope_size:
        return None
    width = min(max(8, (max_scope_size // VECTORS_PER_BUCKET).bit_length()), _MAX_WIDTH)
    key = hash_fraction("digest")
    sample_df = (
        nodes.filter(key < 2 * settings.sample_vectors / n_nodes)
        .orderBy(key)
        .limit(settings.sample_vectors)
    )
    vectors = sample_df.select("embedding").toArrow()["embedding"].combine_chunks()
    sample = unit_vectors(
        vectors, dimension=pc.mode(vectors.value_lengths())[0]["mode"].as_py()
    )
    return fit_quantiser(
        sample,
        width,
        settings.min_cosine,
        settings.target_recall,
        settings.seed,
        settings.max_tables,
    )


def _find_links(
    nodes: DataFrame, settings: EmbeddingSettings, workspace: Workspace
) -> DataFrame:
    """Return each linked ``node`` per tile, with its ``linked`` row count and its component's ``root`` in that tile."""
    quantiser = _train_quantiser(nodes, settings)
    if quantiser is None:
        return nodes.select("node", "node", "copies").toDF("node", "root", "linked")

    quantiser_bc = nodes.sparkSession.sparkContext.broadcast(quantiser)

    def encode(vectors: pa.Array) -> list[tuple]:
        normalised = unit_vectors(vectors, len(quantiser_bc.value.mean))
        return list(
            zip(
                quantiser_bc.value.codes(normalised),
                *quantiser_bc.value.signatures(normalised).T
            )
        )

    codes = map_columns(
        ["embedding"], encode, "code array<long>, front long, back long"
    ).alias("codes")
    encoded = workspace.store(
        nodes.select("scope", "node", codes).select("scope", "node", "codes.*")
    )
    buckets = transform(
        "code",
        lambda substring, table: shiftleft(table.cast("long"), _MAX_WIDTH) + substring,
    )
    members = encoded.withColumn("bucket", explode(buckets))
    block_counts = members.groupBy("scope", "bucket").agg(
        ceil(count("*") / settings.tile_vectors).alias("blocks")
    )
    members = members.join(
        workspace.store(block_counts.filter(col("blocks") > 1)),
        ["scope", "bucket"],
        "left",
    )
    n_blocks = coalesce("blocks", lit(1))
    tiled = replicate_to_tiles(members, random_block(n_blocks), n_blocks).select(
        *_SCOPED_TILE, "block", "node", *_SIGNATURE_COLUMNS
    )

    prefilter = partial(_members_with_candidates, radius=quantiser.radius)
    candidates = map_groups(tiled, _SCOPED_TILE, prefilter, tiled.schema.toDDL())
    candidates = candidates.join(nodes.select("node", "embedding", "copies"), "node")
    verify = partial(_verify_links, shared=quantiser_bc, min_cosine=settings.min_cosine)
    return map_groups(
        candidates, _SCOPED_TILE, verify, "node long, root long, linked long"
    )


def _find_candidate_pairs(
    tile: pa.RecordBatch, radius: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the tile's left and right indices and a mask of pairs with signatures within the Hamming radius."""
    left, right, pair_mask = tile_sides(tile)
    words = (tile[name].to_numpy().view(np.uint64) for name in _SIGNATURE_COLUMNS)
    return (
        left,
        right,
        pair_mask
        & (
            sum(np.bitwise_count(word[left, None] ^ word[right]) for word in words)
            <= radius
        ),
    )


def _members_with_candidates(tile: pa.RecordBatch, radius: int) -> Iterator[tuple]:
    if len(tile) == 1:
        return iter(())
    left, right, is_candidate = _find_candidate_pairs(tile, radius)
    candidate_rows = np.union1d(
        left[is_candidate.any(axis=1)], right[is_candidate.any(axis=0)]
    )
    return zip(*(column.to_numpy()[candidate_rows].tolist() for column in tile.columns))


def _verify_links(
    tile: pa.RecordBatch, shared: Broadcast, min_cosine: float
) -> Iterator[tuple]:
    """Verify candidate pairs by exact cosine similarity.

    A pair is counted only in the first table where it collides. Substrings for earlier tables are
    recomputed to avoid shuffling them.
    """
    quantiser = shared.value
    left, right, is_candidate = _find_candidate_pairs(tile, quantiser.radius)
    vectors = unit_vectors(tile["embedding"], len(tile["embedding"][0]))
    resized = (
        vectors
        if vectors.shape[1] == len(quantiser.mean)
        else unit_vectors(tile["embedding"], len(quantiser.mean))
    )
    for earlier_codes in quantiser.codes(
        resized, tables=tile["bucket"][0].as_py() >> _MAX_WIDTH
    ).T:
        is_candidate &= earlier_codes[left, None] != earlier_codes[right]
        if not is_candidate.any():
            return iter(())
    rows, columns = np.nonzero(
        is_candidate & (vectors[left] @ vectors[right].T >= min_cosine)
    )
    a, b = left[rows], right[columns]
    nodes = tile["node"].to_numpy()
    copies = tile["copies"].to_numpy()
    link_counts = (
        np.bincount(a, copies[b], len(tile)) + np.bincount(b, copies[a], len(tile))
    ).astype(np.int64)
    roots = nodes[label_components(a, b, len(tile))]
    return zip(
        *(column[link_counts > 0].tolist() for column in (nodes, roots, link_counts))
    )
