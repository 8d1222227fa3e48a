"""Compare bucket members pairwise in bounded-size tiles, and group matches into connected components.

An oversized bucket is partitioned into blocks. Tile (``low``, ``high``) compares two blocks, or one
block with itself, so every pair of members is compared in exactly one tile.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from tillwatch.operators.graph import connected_components
from tillwatch.sources.scratch import Workspace

TILE_KEY = ("bucket", "low", "high")


def random_block(n_blocks: Column, seed: int = 0) -> Column:
    """Hash each ``node`` to one of ``n_blocks`` blocks."""
    return pmod(xxhash64("node", lit(seed)), n_blocks)


def replicate_to_tiles(
    members: DataFrame, block: Column, n_partner_blocks: Column
) -> DataFrame:
    """Replicate each member to the tiles pairing its ``block`` with each of the first ``n_partner_blocks`` blocks."""
    partners = explode(sequence(lit(0).cast("long"), n_partner_blocks - 1))
    replicated = members.withColumn("block", block).withColumn("partner", partners)
    tile_cols = {"low": least("block", "partner"), "high": greatest("block", "partner")}
    return replicated.withColumns(tile_cols).drop("partner")


def tile_sides(tile: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row indices of the tile's left and right blocks, and a boolean mask of the pairs to compare."""
    block_ids = tile["block"].to_numpy()
    low = tile["low"][0].as_py()
    high = tile["high"][0].as_py()
    left = np.flatnonzero(block_ids == low)
    right = np.flatnonzero(block_ids == high)
    return left, right, (left[:, None] < right) | (low != high)


def with_component_id(
    nodes: DataFrame, edges: DataFrame, workspace: Workspace
) -> DataFrame:
    """Add each ``node``'s connected component as ``group``, and the group's minimum ``first_id`` as ``component_id``."""
    components = connected_components(edges, store=workspace.store).toDF(
        "node", "group"
    )
    connected_nodes = workspace.store(
        components.join(nodes.select("node", "first_id"), "node")
    )
    component_ids = workspace.store(
        connected_nodes.groupBy("group").agg(F.min("first_id").alias("component_id"))
    )
    labelled_nodes = connected_nodes.drop("first_id").join(component_ids, "group")
    return nodes.join(labelled_nodes, "node", "left").withColumns(
        {
            "group": coalesce("group", "node"),
            "component_id": least("component_id", "first_id"),
        }
    )
