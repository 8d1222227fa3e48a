"""Executor-side steps of ``graph``, which process one bounded block of edges at a time."""

from collections.abc import Iterator

import numpy as np
import pandas as pd


def block_roots(
    batches: Iterator[pd.DataFrame], block_edges: int, salt: int
) -> Iterator[pd.DataFrame]:
    """For each block of edges, yield every node with the root of its component within that block."""
    block, edge_count = [], 0
    for batch in batches:
        for start in range(0, len(batch), block_edges):
            block.append(batch[start : start + block_edges])
            edge_count += len(block[-1])
            if edge_count >= block_edges:
                yield _component_roots(pd.concat(block), salt)
                block, edge_count = [], 0
    if block:
        yield _component_roots(pd.concat(block), salt)


def block_hops(edges: pd.DataFrame) -> pd.DataFrame:
    """Compute breadth-first distances from the source nodes, which are marked by self-loops."""
    a, b, names = _factorize_nodes(edges)
    src = np.concatenate([a, b])
    dst = np.concatenate([b, a])
    dst = dst[np.argsort(src)]
    degree = np.bincount(src)
    end_offsets = np.cumsum(degree)

    hops = np.full(len(names), -1, dtype=np.int32)
    frontier, depth = np.unique(a[a == b]), 0
    while len(frontier):
        hops[frontier] = depth
        edge_counts = degree[frontier]
        edge_indices = np.repeat(
            end_offsets[frontier] - np.cumsum(edge_counts), edge_counts
        ) + np.arange(edge_counts.sum())
        neighbours = dst[edge_indices]
        frontier = np.unique(neighbours[hops[neighbours] < 0])
        depth = depth + 1
    return pd.DataFrame({"node": names, "hops": hops})[hops >= 0]


def label_components(a: np.ndarray, b: np.ndarray, num_nodes: int) -> np.ndarray:
    """Label each node in ``range(num_nodes)`` with the lowest node id in its connected component."""
    parent = np.arange(num_nodes)
    while (unmerged := a != b).any():
        a, b = a[unmerged], b[unmerged]
        np.minimum.at(parent, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(grandparent := parent[parent], parent):
            parent = grandparent
        a, b = parent[a], parent[b]
    return parent


def _component_roots(edges: pd.DataFrame, salt: int) -> pd.DataFrame:
    """Root each component at the node with the lowest salted hash, so overlapping blocks tend to share roots."""
    a, b, names = _factorize_nodes(edges)
    hash_order = np.argsort(
        pd.util.hash_array(
            pd.util.hash_array(names, categorize=False) + np.uint64(salt)
        )
    )
    rank = np.argsort(hash_order)
    a, b, names = rank[a], rank[b], names[hash_order]
    return pd.DataFrame(
        {"node": names, "root": names[label_components(a, b, len(names))]}
    )


def _factorize_nodes(edges: pd.DataFrame) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    endpoints = pd.concat([edges["a"], edges["b"]])
    # Use Arrow strings, because factorizing Python strings ignores everything after a NUL character.
    codes, names = (
        endpoints
        if endpoints.dtype.kind == "i"
        else endpoints.astype("string[pyarrow]")
    ).factorize()
    return codes[: len(edges)], codes[len(edges) :], names.to_numpy()
