"""Fraud ring detection on the bipartite graph of emails and cards linked by payments."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    count,
    count_if,
    explode,
    length,
    lit,
    nullif,
    substr,
    substring_index,
    when,
)

from tillwatch.functions.cards import card_key
from tillwatch.functions.metrics import class_counts
from tillwatch.operators.graph import (
    BLOCK_EDGES,
    connected_components,
    shortest_hops_from,
)
from tillwatch.operators.joins import lookup_join
from tillwatch.schema import EMAIL, ID
from tillwatch.sources.scratch import materialize


class Rings(NamedTuple):
    """``groups`` has one row per connected component; ``members`` has one per node, with its counts and ``ring_id``."""

    groups: DataFrame
    members: DataFrame


def edge_node_columns() -> dict[str, Column]:
    """Build a payment's email node ``a`` and card node ``b``. A missing or empty key yields null."""
    return {
        "a": concat(lit("email:"), nullif(col(EMAIL), lit(""))),
        "b": concat(lit("card:"), card_key()),
    }


def node_entity_columns() -> list[Column]:
    """Split a node id into ``entity_kind`` and ``entity_key``."""
    kind = substring_index("node", ":", 1)
    return [
        kind.alias("entity_kind"),
        substr("node", length(kind) + 2).alias("entity_key"),
    ]


def email_card_links(payments: DataFrame) -> DataFrame:
    """Materialize one edge per distinct email-card pair, with its class counts and lowest payment id."""
    edges = payments.withColumns(edge_node_columns()).dropna(subset=["a", "b"])
    return materialize(
        edges.groupBy("a", "b").agg(*class_counts(), F.min(ID).alias("first_id"))
    )


def find_rings(
    links: DataFrame,
    block_edges: int = BLOCK_EDGES,
    ring_columns: Sequence[Column] = (),
) -> Rings:
    """Group nodes into rings (connected components). A ring's id is its lowest payment id.

    ``ring_columns`` are expressions evaluated on each ring's row and added to its members in the same join as the id.
    """
    totals = [F.sum(name).alias(name) for name in ("payments", "frauds")]
    nodes = _explode_by_node(links).groupBy("node")
    nodes = nodes.agg(
        count("*").alias("links"), *totals, F.min("first_id").alias("first_id")
    )
    nodes = materialize(nodes.join(connected_components(links, block_edges), "node"))

    # Each payment is counted on both its email and its card, so sum only cards to avoid double counting.
    is_card = col("node").startswith("card:")
    groups = nodes.groupBy("component").agg(
        F.min("first_id").alias("ring_id"),
        count_if(~is_card).alias("emails"),
        count_if(is_card).alias("cards"),
        *[
            F.sum(when(is_card, col(name))).alias(name)
            for name in ("payments", "frauds")
        ],
    )
    groups = groups.withColumn("fraud_rate", col("frauds") / col("payments"))
    members = lookup_join(
        nodes,
        {"component": groups.select("component", "ring_id", *ring_columns)},
        ["node"],
    )
    return Rings(groups.drop("component"), members.drop("component", "first_id"))


def distance_to_fraud(links: DataFrame, block_edges: int = BLOCK_EDGES) -> DataFrame:
    """Return the hop count from each email and card to the nearest card used for fraud, or null if unreachable."""
    fraud_cards = links.filter(col("frauds") > 0).select(col("b").alias("node"))
    nodes = _explode_by_node(links).select("node").distinct()
    distances = shortest_hops_from(fraud_cards, links, block_edges)
    return nodes.join(distances, "node", "left").select(*node_entity_columns(), "hops")


def _explode_by_node(links: DataFrame) -> DataFrame:
    return links.withColumn("node", explode(array("a", "b")))
