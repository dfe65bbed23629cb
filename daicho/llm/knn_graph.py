"""Task-local k-nearest-neighbour graph operations: local joins and beam search.

Vectors are L2-normalised and quantised to 16-bit codes. Their dot products are exact, so a pair has the same
similarity in every task. A link packs a similarity and a target slot into one integer that sorts by similarity,
with ties favouring the lower slot. An edge adds the source node or query index in the bits above the link.
"""

from __future__ import annotations

import numpy as np

from daicho.llm.arrays import span_indices, rehash, run_offsets, sorted_distinct

SLOT_BITS, LINK_BITS = 20, 43
LAST_SLOT = (1 << SLOT_BITS) - 1
LINK_MASK = (1 << LINK_BITS) - 1
QUANTISATION_SCALE = 32_000
PIVOT_BATCH_SIZE = 256


def rescale_vectors(vectors: np.ndarray) -> np.ndarray:
    """Scale each vector by a power of two to prevent overflow when squaring, preserving cosine similarity."""
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])


def cosine_similarity(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return (left * right).sum(axis=-1) / (
        np.linalg.norm(left, axis=-1) * np.linalg.norm(right, axis=-1)
    )


def quantise_vectors(vectors: np.ndarray) -> np.ndarray:
    return np.rint(
        vectors * (QUANTISATION_SCALE / np.linalg.norm(vectors, axis=1, keepdims=True))
    ).astype("<i2")


def encode_links(dot_products: np.ndarray, slots: np.ndarray) -> np.ndarray:
    return (dot_products.astype(np.int64) + 2**30) >> 8 << SLOT_BITS | LAST_SLOT - slots


def edge_targets(edges: np.ndarray) -> np.ndarray:
    return ~edges & LAST_SLOT


def top_k_edges(edges: np.ndarray, k: int) -> np.ndarray:
    """Return the top ``k`` distinct edges for each source, in descending order."""
    edges = sorted_distinct(edges)[::-1]
    return edges[_edge_ranks(edges) < k]


def _edge_ranks(edges: np.ndarray) -> np.ndarray:
    return span_indices(0, np.diff(run_offsets(edges >> LINK_BITS)))


def build_neighbourhoods(
    edges: np.ndarray, nodes: range, degree: int, seed: int
) -> np.ndarray:
    """Build one row per node: the node, its forward neighbours and up to ``degree`` sampled reverse neighbours.

    ``nodes`` must cover all slots in a segment that have the same remainder modulo ``nodes.step``.
    """
    sources = edges >> LINK_BITS
    targets = edge_targets(edges)
    sample_keys = (
        rehash(edges.view(np.uint64), seed) >> 64 - LINK_BITS + SLOT_BITS
    ).view(np.int64)
    is_one_way = ~np.isin(
        targets << SLOT_BITS | sources,
        sources << SLOT_BITS | targets,
        assume_unique=True,
    )
    reverse_edges = (
        targets << LINK_BITS | sample_keys << SLOT_BITS | LAST_SLOT - sources
    )[is_one_way]
    neighbourhoods = np.repeat(np.array(nodes)[:, None], 2 * degree + 1, axis=1)
    for first_column, edge_set in ((1, edges), (1 + degree, reverse_edges)):
        edge_set = top_k_edges(
            edge_set[(edge_set >> LINK_BITS) % nodes.step == nodes.start], degree
        )
        neighbourhoods[
            (edge_set >> LINK_BITS) // nodes.step, first_column + _edge_ranks(edge_set)
        ] = edge_targets(edge_set)
    return neighbourhoods


def local_join(
    neighbourhoods: np.ndarray,
    slots: np.ndarray,
    codes: np.ndarray,
    edges: np.ndarray,
    degree: int,
) -> np.ndarray:
    """Compare all pairs within each neighbourhood and return the new edges that rank in a node's top ``degree``.

    New edges are ranked together with the existing ``edges``. ``codes`` is aligned with ``slots``, which must be
    sorted in ascending order and include every neighbourhood member.
    """
    top_edges = top_k_edges(edges[edges & LINK_MASK > LAST_SLOT], degree)
    thresholds = np.zeros(slots[-1] + 1, np.int64)
    for start in range(0, len(neighbourhoods), PIVOT_BATCH_SIZE):
        kth_edges = top_edges[_edge_ranks(top_edges) == degree - 1]
        thresholds[kth_edges >> LINK_BITS] = kth_edges & LINK_MASK
        members = neighbourhoods[start : start + PIVOT_BATCH_SIZE]
        vectors = codes[np.searchsorted(slots, members)].astype(np.float64)
        sources = members[:, :, None]
        targets = members[:, None, :]
        links = encode_links(vectors @ vectors.transpose(0, 2, 1), targets)
        is_better = (links > thresholds[sources]) & (sources != targets)
        top_edges = top_k_edges(
            np.concatenate([top_edges, (sources << LINK_BITS | links)[is_better]]),
            degree,
        )
    return top_edges[~np.isin(top_edges, edges, assume_unique=True)]


def beam_search(
    codes: np.ndarray, adjacency: np.ndarray, queries: np.ndarray, beam_width: int
) -> np.ndarray:
    """Return the edges from each query to the best ``beam_width`` nodes found by greedy search.

    The search starts from evenly spaced entry points and expands the best unexpanded nodes using ``adjacency``,
    until every node in the beam has been expanded.
    """
    visited, expanded = np.zeros((2, len(queries), len(codes)), bool)
    entry_points = np.linspace(0, len(codes) - 1, beam_width).astype(np.int64)
    query_ids = np.arange(len(queries))
    candidates = np.tile(entry_points, (len(queries), 1))
    beam = np.zeros(0, np.int64)
    while len(query_ids):
        unvisited_pairs = sorted_distinct(
            (query_ids[:, None] * len(codes) + candidates)[
                ~visited[query_ids[:, None], candidates]
            ]
        )
        query_ids, nodes = np.divmod(unvisited_pairs, len(codes))
        visited[query_ids, nodes] = True
        dot_products = np.einsum(
            "ij,ij->i", queries[query_ids], codes[nodes], dtype=np.int32
        )
        beam = top_k_edges(
            np.concatenate(
                [beam, query_ids << LINK_BITS | encode_links(dot_products, nodes)]
            ),
            beam_width,
        )
        frontier = beam[~expanded[beam >> LINK_BITS, edge_targets(beam)]]
        to_expand = frontier[_edge_ranks(frontier) <= beam_width // 16]
        query_ids = to_expand >> LINK_BITS
        candidates = adjacency[edge_targets(to_expand)]
        expanded[query_ids, edge_targets(to_expand)] = True
    return beam
