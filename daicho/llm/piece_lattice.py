"""Vectorized segmentation sampling by forward filtering and backward sampling (Kudo, ACL 2018).

The lattice is byte-level. It splits into independent segments wherever two adjacent bytes never occur as a pair
in any piece, such as at word boundaries. The forward pass runs once per distinct segment in a batch, and the
backward pass once per occurrence.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import count, pairwise

import numpy as np
import pandas as pd
import pyarrow as pa

from daicho.llm.arrays import (
    GOLDEN_RATIO_64,
    to_binary_array,
    flatten_bytes,
    mix64,
    lengths_to_offsets,
    span_indices,
)

# Log weight of a byte piece, low enough that it is sampled only where no other piece matches.
BYTE_FALLBACK_LOG_WEIGHT = -1e4


class PieceTable:
    """A mapping from piece id to bytes, with a trie of the reversed pieces.

    ``log_weights`` is NaN for ids that must not be matched in a text; ``byte_ids`` are the byte fallback ids.
    """

    def __init__(
        self,
        surfaces: Sequence[bytes],
        log_weights: np.ndarray,
        byte_ids: Sequence[int],
    ):
        self.surfaces = pa.array(surfaces, pa.binary())
        self.lengths = np.array([len(surface) for surface in surfaces])
        self.log_weights = np.nan_to_num(log_weights, nan=BYTE_FALLBACK_LOG_WEIGHT)
        self.adjacent = np.zeros((256, 256), bool)
        # Nodes 0 to 255 represent a piece's last byte. All other nodes are keyed by parent node and byte.
        children, piece_at = {}, list(byte_ids)
        for piece_id in np.flatnonzero(~np.isnan(log_weights)).tolist():
            node = surfaces[piece_id][-1]
            for next_byte, byte in pairwise(reversed(surfaces[piece_id])):
                self.adjacent[byte, next_byte] = True
                node = children.setdefault(node << 8 | byte, len(piece_at))
                if node == len(piece_at):
                    piece_at.append(-1)
            piece_at[node] = piece_id
        self.children = pd.Index(list(children), dtype=np.int64)
        self.piece_at = np.array(piece_at, np.int32)

    def sample(
        self, data: np.ndarray, offsets: np.ndarray, seeds: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return sampled piece ids and per-text offsets. Each draw depends only on its text's seed and position in it."""
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = ~self.adjacent.ravel()[
            data[:-1].astype(np.uint16) << 8 | data[1:]
        ]
        is_boundary[offsets] = True
        bounds = np.flatnonzero(is_boundary)
        encoded = to_binary_array(data, bounds).dictionary_encode()
        lattice = _Lattice(self, encoded.dictionary)

        segments = lattice.numbers[encoded.indices.to_numpy()]
        remaining = np.diff(bounds)
        ends = bounds[1:]
        keys = np.repeat(
            seeds - offsets[:-1].view(np.uint64) * GOLDEN_RATIO_64,
            np.diff(np.searchsorted(bounds, offsets)),
        )
        piece_ending_at = np.full(len(data), -1, np.int32)
        while len(segments):
            pieces = lattice.draw_last_piece(
                segments,
                remaining,
                mix64(keys + ends.view(np.uint64) * GOLDEN_RATIO_64) * 2.0**-64,
            )
            piece_ending_at[ends - 1] = pieces
            lengths = self.lengths[pieces]
            active = np.flatnonzero(remaining > lengths)
            segments = segments[active]
            keys = keys[active]
            remaining = (remaining - lengths)[active]
            ends = (ends - lengths)[active]
        end_positions = np.flatnonzero(piece_ending_at >= 0)
        return piece_ending_at[end_positions], np.searchsorted(end_positions, offsets)

    def join(self, ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
        """Concatenate the piece bytes of each id sequence."""
        data, bounds = flatten_bytes(self.surfaces.take(ids))
        return to_binary_array(data, bounds[offsets])


class _Lattice:
    """The forward pass over ``segments``, which are indexed by descending length.

    The position after byte j of segment s is node ``base[j] + s``, so each step covers a contiguous slice of nodes.
    A node's incoming edges start at ``first[node]``, ordered longest piece first.
    """

    def __init__(self, table: PieceTable, segments: pa.Array):
        data, offsets = flatten_bytes(segments)
        lengths = np.diff(offsets)
        order = np.argsort(-lengths, kind="stable")
        self.numbers = np.argsort(order)
        nodes_per_step = len(segments) - np.cumsum(np.bincount(lengths))[:-1]
        self.base = lengths_to_offsets(nodes_per_step)
        segment_idx = span_indices(0, nodes_per_step)
        step = np.repeat(np.arange(len(nodes_per_step)), nodes_per_step)
        self.first, self.pieces = _find_edges(
            table, data, offsets[order][segment_idx] + step, step
        )

        in_degrees = np.diff(self.first)
        source_steps = np.repeat(step, in_degrees) - table.lengths[self.pieces]
        # An edge from a segment's start uses base[-1], which points past the last node, where log totals stay 0.
        sources = self.base[source_steps] + np.repeat(segment_idx, in_degrees)
        log_totals = np.zeros(len(segment_idx) + len(segments))
        scores = table.log_weights[self.pieces]
        for start, end in pairwise(self.base.tolist()):
            edges = slice(self.first[start], self.first[end])
            scores[edges] += log_totals[sources[edges]]
            log_totals[start:end] = np.logaddexp.reduceat(
                scores[edges], self.first[start:end] - edges.start
            )
        scores -= np.repeat(log_totals[: len(segment_idx)], in_degrees)
        self.chances = np.exp(scores, out=scores)
        self.chances[self.first[1:] - 1] = np.inf

    def draw_last_piece(
        self, segments: np.ndarray, lengths: np.ndarray, uniform: np.ndarray
    ) -> np.ndarray:
        """Sample the last piece of each segment's prefix of ``lengths`` bytes."""
        edges = self.first[self.base[lengths - 1] + segments]
        uniform -= self.chances[edges]
        pending = np.flatnonzero(uniform >= 0)
        while len(pending):
            edges[pending] += 1
            uniform[pending] -= self.chances[edges[pending]]
            pending = pending[uniform[pending] >= 0]
        return self.pieces[edges]


def _find_edges(
    table: PieceTable, data: np.ndarray, positions: np.ndarray, steps: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the offsets and ids of the pieces ending at each of ``positions``, looking back at most ``steps`` bytes."""
    nodes = np.arange(len(positions))
    states = data[positions].astype(np.int64)
    in_degrees = np.zeros(len(positions), np.int64)
    matches_by_depth = []
    for depth in count(1):
        pieces = table.piece_at[states]
        matched_nodes = nodes[pieces >= 0]
        in_degrees[matched_nodes] += 1
        matches_by_depth.append(
            (matched_nodes, in_degrees[matched_nodes], pieces[pieces >= 0])
        )
        in_bounds = steps[nodes] >= depth
        nodes = nodes[in_bounds]
        children = table.children.get_indexer(
            states[in_bounds] << 8 | data[positions[nodes] - depth]
        )
        nodes = nodes[children >= 0]
        states = children[children >= 0] + 256
        if not len(nodes):
            break
    edge_offsets = lengths_to_offsets(in_degrees)
    edges = np.empty(edge_offsets[-1], np.int32)
    for matched_nodes, offset_from_end, pieces in matches_by_depth:
        edges[edge_offsets[matched_nodes + 1] - offset_from_end] = pieces
    return edge_offsets, edges
