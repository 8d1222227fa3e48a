"""Connected components and shortest paths on undirected edges ``a``, ``b`` (strings or integers).

Neither algorithm needs one Spark job per hop for a path that fits in a block, and no task holds
more than one block of edges, regardless of node degree or component size.
"""

import math
from functools import partial

from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    explode,
    first,
    isnotnull,
    lit,
    monotonically_increasing_id,
    pmod,
    row_number,
    when,
    xxhash64,
)

from tillwatch.operators import graph_blocks
from tillwatch.operators.joins import lookup_join, union_by_name
from tillwatch.sources.scratch import Store, Workspace, materialize

BLOCK_EDGES = 500_000

_INITIAL_STEPS = 4

# Pickle the executor-side code by value, so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(graph_blocks)


def connected_components(
    edges: DataFrame, block_edges: int = BLOCK_EDGES, store: Store = materialize
) -> DataFrame:
    """Return each ``node`` with its ``component``, identified by one of its member nodes.

    Each iteration contracts every block of edges to root nodes. A node that occurs in several
    blocks links its roots, and those links form the next, much smaller graph. The edges are
    read more than once; only the result materialized by ``store`` outlives the call.
    """
    with Workspace() as workspace:
        root_mappings = []
        while edges.count() > block_edges:
            roots = workspace.store(
                _contract(edges, block_edges, salt=len(root_mappings))
            )
            root_mappings.append(roots.where(col("nth") == 1).select("node", "root"))
            root_links = roots.where(col("root") != col("chosen"))
            edges = root_links.select(col("chosen").alias("a"), col("root").alias("b"))

        last_block = edges.select("a", "b").repartition(1)
        components = _block_roots(last_block, block_edges, len(root_mappings)).toDF(
            "node", "component"
        )
        for roots in reversed(root_mappings):
            merged = lookup_join(
                roots, {"root": components.withColumnRenamed("node", "root")}, ["node"]
            )
            components = merged.select(
                "node", coalesce("component", "root").alias("component")
            )
        return store(components)


def shortest_hops_from(
    sources: DataFrame, edges: DataFrame, block_edges: int = BLOCK_EDGES
) -> DataFrame:
    """Return each reachable ``node`` with its distance in ``hops`` from the nearest source ``node``.

    Components that fit in a block are searched within a single task. Larger ones are searched with
    joins for 4, 8, 16, ... steps; after each round, the remaining graph is split into components
    again, most of which then fit in a block.
    """
    non_loop_edges = edges.select("a", "b").where(col("a") != col("b"))
    fits_in_block = col("edges") <= block_edges
    with Workspace() as workspace:
        # From here on, source nodes are marked by self-loops.
        named_graph = workspace.store(
            non_loop_edges.union(
                sources.select("node").distinct().select("node", "node")
            )
        )
        node_ids, graph = _assign_node_ids(named_graph, workspace.store)
        distances, depth, steps = [], 0, _INITIAL_STEPS
        while True:
            reachable = _reachable_components(graph, block_edges, workspace.store)
            workspace.discard(graph)
            small_edge_count, large_edge_count = reachable.agg(
                count_if(fits_in_block), count_if(~fits_in_block)
            ).first()
            num_blocks = math.ceil(small_edge_count / block_edges)
            distances.append(
                _search_in_blocks(reachable.where(fits_in_block), num_blocks, depth)
            )
            if not large_edge_count:
                reached = union_by_name(distances).join(node_ids, "node")
                return materialize(reached.select(col("name").alias("node"), "hops"))

            visited, graph = _advance_frontier(
                reachable.where(~fits_in_block), depth, steps, workspace.store
            )
            distances[-1:] = [workspace.store(distances[-1]), visited]
            workspace.discard(reachable)
            depth, steps = depth + steps, 2 * steps


def _block_roots(edges: DataFrame, block_edges: int, salt: int) -> DataFrame:
    node_type = edges.schema["a"].dataType.simpleString()
    contract = partial(graph_blocks.block_roots, block_edges=block_edges, salt=salt)
    return edges.mapInPandas(contract, f"node {node_type}, root {node_type}")


def _contract(edges: DataFrame, block_edges: int, salt: int) -> DataFrame:
    """Return one row per node and block, with its local ``root`` and the root ``chosen`` across blocks."""
    # Sorting co-locates a node's edges, but still spreads a high-degree node over as many tasks as needed.
    sorted_edges = edges.select("a", "b").orderBy("a", "b")
    node_window = Window.partitionBy("node").orderBy("root")
    window_columns = {
        "chosen": first("root").over(node_window),
        "nth": row_number().over(node_window),
    }
    return _block_roots(sorted_edges, block_edges, salt).withColumns(window_columns)


def _assign_node_ids(graph: DataFrame, store: Store) -> tuple[DataFrame, DataFrame]:
    """Return a mapping from each ``name`` to a 64-bit ``node`` id, and the edges encoded with those ids."""
    nodes = graph.select(explode(array("a", "b")).alias("name")).distinct()
    nodes = store(nodes.withColumn("node", monotonically_increasing_id()))
    lookups = {
        endpoint: nodes.toDF(endpoint, f"number_{endpoint}") for endpoint in "ab"
    }
    return nodes, store(
        lookup_join(graph, lookups, ["a", "b"])
        .select("number_a", "number_b")
        .toDF("a", "b")
    )


def _reachable_components(
    graph: DataFrame, block_edges: int, store: Store
) -> DataFrame:
    """Return the edges of components that contain a source, with each component's edge count in ``edges``."""
    with Workspace() as workspace:
        components = connected_components(
            graph, block_edges, workspace.store
        ).withColumnRenamed("node", "a")
        labelled = workspace.store(lookup_join(graph, {"a": components}, ["b"]))
        sizes = (
            labelled.groupBy("component")
            .agg(
                count("*").alias("edges"),
                bool_or(col("a") == col("b")).alias("has_source"),
            )
            .where("has_source")
        )
        return store(
            lookup_join(labelled, {"component": sizes}, ["a", "b"]).where("has_source")
        )


def _search_in_blocks(edges: DataFrame, num_blocks: int, depth: int) -> DataFrame:
    num_blocks = max(
        num_blocks, int(edges.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    )
    return (
        edges.select("a", "b", pmod(xxhash64("component"), num_blocks).alias("block"))
        .groupBy("block")
        .applyInPandas(graph_blocks.block_hops, "node long, hops int")
        .withColumn("hops", col("hops") + depth)
    )


def _advance_frontier(
    graph: DataFrame, depth: int, steps: int, store: Store
) -> tuple[DataFrame, DataFrame]:
    """Run up to ``steps`` BFS steps; return the visited nodes with their hops, and the remaining graph."""
    is_source = col("a") == col("b")
    with Workspace() as workspace:
        visited, previous_graphs = [], []
        for hops in range(depth, depth + steps):
            frontier = workspace.store(
                graph.where(is_source).select(col("a").alias("node")).distinct()
            )
            visited.append(frontier.withColumn("hops", lit(hops)))
            if frontier.isEmpty():
                break
            graph = workspace.store(_step(frontier, graph))
            workspace.discard(*previous_graphs)
            previous_graphs = [graph]
        return store(union_by_name(visited)), store(graph)


def _step(frontier: DataFrame, graph: DataFrame) -> DataFrame:
    """Remove the frontier from the graph and mark its neighbours as the new sources."""
    lookups = {
        endpoint: frontier.select(
            col("node").alias(endpoint), lit(1).alias(f"at_{endpoint}")
        )
        for endpoint in "ab"
    }
    marked = lookup_join(graph.select("a", "b"), lookups, ["a", "b"])
    a_in_frontier = isnotnull("at_a")
    b_in_frontier = isnotnull("at_b")
    return marked.where(~(a_in_frontier & b_in_frontier)).select(
        when(a_in_frontier, col("b")).otherwise(col("a")).alias("a"),
        when(b_in_frontier, col("a")).otherwise(col("b")).alias("b"),
    )
