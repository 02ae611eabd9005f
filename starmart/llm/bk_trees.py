"""Batched Burkhard-Keller trees (BK-trees) over 64-bit fingerprints, in flat NumPy arrays.

Each edge is keyed by the Hamming distance between parent and child. Every node in the child's
subtree is at that same distance from the parent.
"""

import numpy as np

from starmart.llm.batches import ranges

_EDGES_PER_NODE = 65


def hamming_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.bitwise_count((left ^ right).view(np.uint64)).astype(np.int64)


def build(nodes: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Build one tree per segment of `sizes` nodes and return parent indices relative to each root.

    The first node of a segment is the root, with parent -1. The others are inserted together, one
    level at a time, and the first node to reach an unused edge becomes the child on that edge.
    """
    roots = np.repeat(np.cumsum(sizes) - sizes, sizes)
    parents = roots - 1
    pending = np.flatnonzero(np.arange(len(nodes)) != roots)
    current = roots[pending]
    while len(pending):
        edges = current * _EDGES_PER_NODE + hamming_distances(
            nodes[pending], nodes[current]
        )
        _, first_idx, inverse = np.unique(edges, return_index=True, return_inverse=True)
        parents[pending[first_idx]] = current[first_idx]
        children = pending[first_idx][inverse]
        pending, current = pending[children != pending], children[children != pending]
    return parents - roots


def search_within_radius(
    nodes: np.ndarray,
    parents: np.ndarray,
    sizes: np.ndarray,
    queries: np.ndarray,
    query_counts: np.ndarray,
    radius: int,
) -> np.ndarray:
    """Return the (query, node) pairs within `radius` in each tree, as two rows of fingerprints.

    By the triangle inequality, only edges within `radius` of the query's distance need traversing.
    """
    roots = np.cumsum(sizes) - sizes
    children = np.flatnonzero(parents >= 0)
    parent_idx = (parents + np.repeat(roots, sizes))[children]
    edges = parent_idx * _EDGES_PER_NODE + hamming_distances(
        nodes[children], nodes[parent_idx]
    )
    children = children[np.argsort(edges)]
    edges = np.sort(edges)

    matches = [np.empty((2, 0), np.int64)]
    frontier = np.repeat(roots, query_counts)
    while len(queries):
        dist = hamming_distances(queries, nodes[frontier])
        matches.append(
            np.stack([queries[dist <= radius], nodes[frontier[dist <= radius]]])
        )
        edge_base = frontier * _EDGES_PER_NODE
        starts = np.searchsorted(edges, edge_base + np.maximum(dist - radius, 0))
        counts = (
            np.searchsorted(edges, edge_base + np.minimum(dist + radius, 64), "right")
            - starts
        )
        queries = np.repeat(queries, counts)
        frontier = children[ranges(starts, counts)]
    return np.hstack(matches)


def spanning_edges(pairs: np.ndarray) -> np.ndarray:
    """Reduce `pairs` to a forest with the same components, so it has fewer edges than nodes."""
    values = np.unique(pairs)
    edges = np.searchsorted(values, pairs)
    root = np.arange(len(values))
    while (edges := edges[:, edges[0] != edges[1]]).size:
        np.minimum.at(root, edges.max(axis=0), edges.min(axis=0))
        while (root != root[root]).any():
            root = root[root]
        edges = root[edges]
    return np.stack([values, values[root]])[:, values != values[root]]
