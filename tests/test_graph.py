"""Tests for connected components and shortest paths against a reference breadth-first search."""

import random
from collections import defaultdict, deque

import pytest

from tests.support.rows import make_df
from tillwatch.operators import graph
from tillwatch.operators.graph import (
    BLOCK_EDGES,
    connected_components,
    shortest_hops_from,
)
from tillwatch.sources import scratch


def make_edges():
    """Build a star with a long path, a cycle, a random subgraph, duplicate edges, a self-loop and an isolated edge."""
    rng = random.Random(5)
    return [
        *[("hub", f"leaf {n}") for n in range(200)],
        ("leaf 0", "tail 0"),
        *[(f"tail {n}", f"tail {n + 1}") for n in range(90)],
        *[(f"cycle {n}", f"cycle {(n + 1) % 30}") for n in range(30)],
        *[
            (f"tangle {rng.randrange(150)}", f"tangle {rng.randrange(150)}")
            for _ in range(130)
        ],
        *[("hub", "leaf 1")] * 3,
        ("loop", "loop"),
        ("", "\0"),
    ]


def search(edges, sources):
    neighbours = defaultdict(set)
    for a, b in edges:
        neighbours[a].add(b)
        neighbours[b].add(a)
    hops = dict.fromkeys(sources, 0)
    queue = deque(sources)
    while queue:
        node = queue.popleft()
        for neighbour in neighbours[node] - hops.keys():
            hops[neighbour] = hops[node] + 1
            queue.append(neighbour)
    return hops


@pytest.mark.parametrize("block_edges", [BLOCK_EDGES, 20])
def test_connected_components_match_bfs(spark, block_edges):
    edges = make_edges()
    members = defaultdict(list)
    components_df = connected_components(
        make_df(spark, "a string, b string", edges), block_edges
    )
    for node, component in components_df.collect():
        members[component].append(node)
    assert sorted(sum(members.values(), [])) == sorted(
        {node for edge in edges for node in edge}
    )
    assert all(
        set(nodes) == set(search(edges, [component]))
        for component, nodes in members.items()
    )


@pytest.mark.usefixtures("eager_slicing")
@pytest.mark.parametrize("block_edges", [BLOCK_EDGES, 100])
def test_shortest_hops_match_bfs(spark, block_edges):
    edges = make_edges()
    sources = ["leaf 7", "leaf 7", "tangle 3", "tangle 4", "isolated"]
    sources_df = make_df(spark, "node string", [(node,) for node in sources])
    hops_df = shortest_hops_from(
        sources_df, make_df(spark, "a string, b string", edges), block_edges
    )
    assert sorted(hops_df.collect()) == sorted(search(edges, sources).items())


def test_shortest_hops_on_path_with_thousands_of_edges(spark):
    edges_df = make_df(
        spark, "a string, b string", [(str(n), str(n + 1)) for n in range(5000)]
    )
    hops_df = shortest_hops_from(make_df(spark, "node string", [("0",)]), edges_df)
    assert dict(hops_df.collect()) == {str(n): n for n in range(5001)}


def test_multi_block_path_needs_few_splits_and_cleans_up_intermediate_files(
    spark, monkeypatch, tmp_path
):
    split_calls = []
    monkeypatch.setattr(
        graph,
        "connected_components",
        lambda *args: split_calls.append(1) or connected_components(*args),
    )
    monkeypatch.setattr(scratch, "shared_folder", lambda _: str(tmp_path))
    edges_df = make_df(spark, "a long, b long", [(n, n + 1) for n in range(36)])
    hops_df = shortest_hops_from(
        make_df(spark, "node long", [(0,)]), edges_df, block_edges=10
    )
    assert dict(hops_df.collect()) == {n: n for n in range(37)}
    assert (
        len(split_calls) == 4 and len(list(tmp_path.glob("tillwatch/temporary-*"))) == 1
    )
