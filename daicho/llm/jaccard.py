"""Exact Jaccard similarity join on word shingles, using token-combination prefix filtering (see ``signatures``).

1. Count all shingles and store their quantised frequencies in a sharded filter.
2. Prune documents with too many unique shingles to match any other. Their text is not processed again.
3. Collapse documents with identical shingle sets into one node, so exact duplicates add no further cost.
4. Index nodes by signature. Nodes that share a signature and pass the size and sketch filters are candidate pairs.
5. Verify candidate pairs against their full shingle sets.

For clustering, the nodes in each bucket are first compared only with its most central node, and then with further
centres chosen by hash while many pairs remain. This connects even a huge cluster of near-duplicates in a linear
number of comparisons. Finally, all candidate pairs that still span different components are compared, so no link
that affects the clustering is missed.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass
from fractions import Fraction
from functools import partial
from itertools import count, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    ceil,
    coalesce,
    col,
    explode,
    expr,
    greatest,
    least,
    lit,
    max_by,
    monotonically_increasing_id,
    pmod,
    sequence,
    shiftleft,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from daicho.llm.arrays import (
    to_binary_array,
    flatten_bytes,
    mix64,
    null_unless,
    segment_sums,
)
from daicho.llm.bloom import Quantiser, build_filter, probe_levels
from daicho.llm.counting import count_keys, estimate_num_shards, count_text_bytes
from daicho.llm.decisions import build_join_key, join_decisions
from daicho.llm.packing import key_mask
from daicho.llm.sharded_index import BROADCAST_BYTES, write_index
from daicho.llm.signatures import (
    SKETCH_WORDS,
    max_missing_shingles,
    build_shingle_sets,
    compute_signatures,
    sketch_sets,
)
from daicho.llm.tasks import select_id_and_text, map_chunks
from daicho.llm.words import BYTES_PER_WORD
from daicho.operators.components import connected_components
from daicho.operators.joins import join_salted, join_summary
from daicho.storage.scratch import materialize, materialize_measured

# New centres are tried while the estimated candidate count exceeds the number of postings in the index, unless
# this many consecutive rounds have failed to reduce it by a quarter.
MAX_STALLED_ROUNDS = 3
TILE_NODES = 1000

_SKETCH_COLUMNS = tuple(f"sketch_{word}" for word in range(SKETCH_WORDS))
_FILTER_COLUMNS = ("size", "reach", "slack", *_SKETCH_COLUMNS)
_POSTING_COLUMNS = ("node", "component", *_FILTER_COLUMNS)


@dataclass(frozen=True)
class SimilarityConfig:
    """Two texts are linked if their sets of ``width``-word shingles have a Jaccard index of at least ``threshold``.

    ASCII letters are lowercased. A text with fewer than ``width`` words forms a single shingle. A text that is
    null or has no words has an empty set and is never linked.
    """

    width: int = 5
    threshold: float = 0.8

    def __post_init__(self):
        if self.width < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "the width must be positive, and the threshold above 0 and at most 1"
            )

    @property
    def ratio(self) -> Fraction:
        """The threshold as a fraction, so that a pair exactly at the threshold is never lost to rounding."""
        return Fraction(self.threshold).limit_denominator(1_000_000)


def cluster_similar_documents(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    broadcast_bytes: int = BROADCAST_BYTES,
) -> DataFrame:
    """Return each document's ``n_shingles`` and ``component_id``, the smallest ``doc_id`` in its connected component.

    The component includes the document itself. Duplicate rows are treated like any other exact duplicates. Rows
    with a null id are clustered but never supply the component id. Null or empty texts have no shingles and remain
    singletons, long texts are not truncated, and the threshold is inclusive. Other columns are ignored, and empty
    input returns no rows.
    """
    return _assign_component_ids(docs, similarity, broadcast_bytes).select(
        "doc_id", "n_shingles", "component_id"
    )


def find_similar_pairs(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    broadcast_bytes: int = BROADCAST_BYTES,
) -> tuple[DataFrame, DataFrame]:
    """Return all similar pairs of distinct shingle sets, and the mapping from documents to sets.

    A set is identified by its smallest ``doc_id``. Each pair appears once, as ``left_id``, ``right_id`` and
    ``jaccard``; the mapping has ``doc_id`` and ``set_id``. Mutually similar near-duplicates produce a quadratic
    number of pairs, so prefer ``cluster_similar_documents`` unless the pairs themselves are needed.
    """
    rows, members, nodes = _prepare_nodes(docs, similarity, broadcast_bytes)
    postings, _ = _find_active_buckets(_build_postings(nodes, similarity))
    links = _verify(_remaining_candidate_pairs(postings), nodes, similarity)
    for side in "ab":
        links = join_summary(
            links, nodes.selectExpr(f"node AS {side}", f"first_id AS {side}_id"), [side]
        )
    members_with_ids = join_summary(members, nodes.select("node", "first_id"), ["node"])
    return (
        links.select(
            least("a_id", "b_id").alias("left_id"),
            greatest("a_id", "b_id").alias("right_id"),
            "jaccard",
        ),
        rows.join(members_with_ids, "row", "left").select(
            "doc_id", coalesce("first_id", "doc_id").alias("set_id")
        ),
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep one copy of the document with the smallest ``doc_id`` in each cluster, preserving all columns."""
    is_canonical = col("doc_id").eqNullSafe(col("component_id")).alias("leads")
    clustered = _assign_component_ids(docs, similarity, BROADCAST_BYTES).filter(
        "n_shingles > 0"
    )
    by_key = clustered.groupBy(
        struct("doc_id", col("text_hash").alias("content")).alias("identity"),
        is_canonical,
    )
    duplicates = materialize(by_key.count().filter("NOT leads OR count > 1"))
    join_key = build_join_key(docs, "text")
    unique_docs = join_decisions(docs, join_key, duplicates, "left_anti")
    canonical_duplicates = duplicates.filter("leads")
    if canonical_duplicates.isEmpty():
        return unique_docs
    return unique_docs.union(
        join_decisions(
            docs, join_key, canonical_duplicates, "left_semi"
        ).dropDuplicates(["doc_id", "text"])
    )


def _assign_component_ids(
    docs: DataFrame, similarity: SimilarityConfig, broadcast_bytes: int
) -> DataFrame:
    rows, members, nodes = _prepare_nodes(docs, similarity, broadcast_bytes)
    labelled_nodes = _join_components(
        nodes.select("node", "first_id"), _find_components(nodes, similarity)
    )
    component_ids = labelled_nodes.groupBy("component").agg(
        F.min("first_id").alias("name")
    )
    row_labels = join_summary(
        members, join_summary(labelled_nodes, component_ids, ["component"]), ["node"]
    ).select("row", "name")
    return rows.join(row_labels, "row", "left").withColumn(
        "component_id", coalesce("name", "doc_id")
    )


def _prepare_nodes(
    docs: DataFrame, similarity: SimilarityConfig, broadcast_bytes: int
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return all numbered rows, the ``node`` of each ``row`` that passes the prefilter, and the nodes with their texts."""
    docs = select_id_and_text(
        docs, build_join_key(docs, "text")["content"].alias("text_hash")
    )
    prefiltered = materialize(
        _prefilter_documents(docs, similarity, broadcast_bytes), compression="zstd"
    )
    candidate_docs = prefiltered.filter("fingerprint IS NOT NULL")
    min_id_aggs = F.min("row").alias("node"), F.min("doc_id").alias("first_id")
    distinct_sets = materialize(candidate_docs.groupBy("fingerprint").agg(*min_id_aggs))
    members = join_summary(
        candidate_docs.select("row", "fingerprint"),
        distinct_sets,
        ["fingerprint"],
        "inner",
    ).select("row", "node")
    nodes = candidate_docs.select(col("row").alias("node"), "text", "levels").join(
        distinct_sets.drop("fingerprint"), "node"
    )
    return (
        prefiltered.select("row", "doc_id", "text_hash", "n_shingles"),
        members,
        materialize(nodes, compression="zstd"),
    )


def _prefilter_documents(
    docs: DataFrame, similarity: SimilarityConfig, broadcast_bytes: int
) -> DataFrame:
    """Assign row ids, keeping the text, frequency levels and set fingerprint only for documents that may have a match."""
    estimated_shingles = count_text_bytes(docs) // BYTES_PER_WORD
    # Counting by truncated hash is safe: an overestimated frequency adds work but never loses a link.
    mask = key_mask(estimated_shingles)
    quantiser = Quantiser()

    def build_output(
        chunk: pa.RecordBatch, keys: np.ndarray, offsets: np.ndarray, levels: np.ndarray
    ) -> pa.RecordBatch:
        sizes = np.diff(offsets)
        is_candidate = (sizes > 0) & (
            segment_sums(levels == 0, offsets)
            <= max_missing_shingles(sizes, similarity.ratio)
        )
        fingerprint_halves = np.stack(
            [segment_sums(keys, offsets), segment_sums(mix64(keys), offsets)], axis=1
        )
        candidate_columns = {
            "fingerprint": to_binary_array(
                fingerprint_halves.ravel(), 2 * np.arange(len(offsets))
            ),
            "text": chunk["text"],
            "levels": to_binary_array(levels.astype(np.uint8), offsets),
        }
        mean_levels = segment_sums(levels, offsets) / np.maximum(sizes, 1)
        return pa.record_batch(
            {
                "doc_id": chunk["doc_id"],
                "text_hash": chunk["text_hash"],
                "n_shingles": sizes,
                "centrality": np.minimum(32 * mean_levels, 1023).astype(np.int64),
                **{
                    name: null_unless(is_candidate, column)
                    for name, column in candidate_columns.items()
                },
            }
        )

    def prepare_lookup(
        chunk: pa.RecordBatch,
    ) -> tuple[np.ndarray, Callable[[np.ndarray], pa.RecordBatch]]:
        keys, offsets = build_shingle_sets(chunk["text"], similarity.width)
        return keys & mask, partial(build_output, chunk, keys, offsets)

    def build_shard(keys: np.ndarray, counts: np.ndarray) -> dict[str, bytes]:
        return {"cells": build_filter(keys, quantiser.levels(counts - 1))}

    num_shards = estimate_num_shards(estimated_shingles)
    shard_table = count_keys(
        docs,
        lambda chunk: prepare_lookup(chunk)[0],
        num_shards,
        build_shard,
        "cells binary",
    )
    schema = """doc_id long, text_hash long, n_shingles long, centrality long,
                fingerprint binary, text string, levels binary"""
    prefiltered = write_index(shard_table, num_shards, probe_levels).answer(
        docs, prepare_lookup, schema, broadcast_bytes
    )
    # The high bits of a row id encode how widely its shingles are shared, so the highest id is the most central.
    row_id = shiftleft(col("centrality") - 512, 54) + monotonically_increasing_id()
    return prefiltered.withColumn("row", row_id).drop("centrality")


def _build_postings(nodes: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Build one posting per node and signature, with each node initially in its own component."""

    def build_chunk_postings(chunk: pa.RecordBatch) -> pa.RecordBatch:
        keys, offsets = build_shingle_sets(chunk["text"], similarity.width)
        levels = flatten_bytes(chunk["levels"])[0]
        ratio = similarity.ratio
        signature_results = [
            compute_signatures(keys[start:end], levels[start:end], ratio)
            for start, end in pairwise(offsets)
        ]
        signatures, reaches = zip(*signature_results, strict=True)
        sketches, slacks = sketch_sets(keys, levels, offsets, ratio)
        node_columns = {
            "node": chunk["node"].to_numpy(),
            "size": np.diff(offsets),
            "slack": slacks,
        }
        node_columns |= dict(zip(_SKETCH_COLUMNS, sketches.T, strict=True))
        posting_columns = {
            name: np.repeat(values, list(map(len, signatures)))
            for name, values in node_columns.items()
        }
        return pa.record_batch(
            {
                "signature": np.concatenate(signatures).view(np.int64),
                "reach": np.concatenate(reaches),
                **posting_columns,
            }
        )

    schema = "signature long, reach long, node long, size long, slack double, "
    postings = materialize(
        map_chunks(
            nodes,
            build_chunk_postings,
            schema + ", ".join(f"{name} long" for name in _SKETCH_COLUMNS),
        )
    )
    return postings.withColumn("component", col("node"))


def _find_components(nodes: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return the connected ``component`` of every ``node`` that has a link."""
    postings, metrics = _find_active_buckets(_build_postings(nodes, similarity))
    candidate_budget = metrics["postings"]
    progress_target = math.inf
    components, stalled_rounds = None, 0
    for seed in count():
        centre_pairs = postings.filter(_is_centre_candidate()).selectExpr(
            "node AS a", "centre.node AS b"
        )
        components = _merge_components(
            components, _verify(centre_pairs, nodes, similarity)
        )
        # Each centre has now been checked against its whole bucket, so its posting can be dropped.
        remaining = postings.filter("node != centre.node").select(
            "signature", "node", *_FILTER_COLUMNS
        )
        postings, metrics = _find_active_buckets(
            _join_components(remaining, components), xxhash64("component", lit(seed))
        )
        if not metrics["postings"]:
            return components
        stalled_rounds += 1
        if metrics["candidates"] <= progress_target:
            stalled_rounds = 0
            progress_target = 0.75 * metrics["candidates"]
        if (
            metrics["candidates"] <= candidate_budget
            or stalled_rounds == MAX_STALLED_ROUNDS
        ):
            return _merge_components(
                components,
                _verify(_remaining_candidate_pairs(postings), nodes, similarity),
            )


def _find_active_buckets(
    postings: DataFrame, centre_priority: Column | str = "node"
) -> tuple[DataFrame, dict[str, float]]:
    """Return the postings that may still link two components, plus metrics.

    The metrics are the number of ``postings`` and the number of ``candidates`` estimated from the centres. Each
    posting is annotated with its bucket's size (``nodes``), largest component (``home``) and ``centre``: the most
    central node of the component with the highest ``centre_priority``.
    """
    component_stats = postings.groupBy("signature", "component").agg(
        F.count("*").alias("nodes"),
        F.min("size").alias("smallest"),
        F.max("reach").alias("farthest"),
        F.max("node").alias("node"),
        *(max_by(name, "node").alias(name) for name in _FILTER_COLUMNS),
    )
    buckets = component_stats.groupBy("signature").agg(
        F.sum("nodes").alias("nodes"),
        (F.sum("nodes") - F.max("nodes")).alias("outsiders"),
        max_by(
            "component",
            shiftleft("nodes", 24) + pmod(xxhash64("component"), lit(1 << 24)),
        ).alias("home"),
        F.min("smallest").alias("smallest"),
        F.max("farthest").alias("farthest"),
        struct(
            *(max_by(name, centre_priority).alias(name) for name in _POSTING_COLUMNS)
        ).alias("centre"),
    )
    joined = join_summary(
        postings, buckets.filter("outsiders > 0"), ["signature"], "inner"
    )
    return materialize_measured(
        joined.filter("reach >= smallest AND size <= farthest").drop(
            "smallest", "farthest"
        ),
        {
            "candidates": zeroifnull(
                F.sum(when(_is_centre_candidate(), col("outsiders") * 1.0))
            ),
            "postings": F.count("*"),
        },
    )


def _remaining_candidate_pairs(postings: DataFrame) -> DataFrame:
    """Return the candidate pairs that span different components.

    Large buckets are split into tiles, and postings outside the largest component are replicated to every tile.
    """
    num_tiles = ceil(col("nodes") / TILE_NODES)
    tiled = postings.withColumn("tile", pmod(xxhash64("node"), num_tiles))
    replicated = postings.filter("component != home").select(
        "signature",
        explode(sequence(lit(0).cast("long"), num_tiles - 1)).alias("tile"),
        struct(*_POSTING_COLUMNS).alias("visitor"),
    )
    is_cross_component = expr("component = home OR component < visitor.component")
    return (
        tiled.join(replicated, ["signature", "tile"])
        .filter(is_cross_component & _passes_pair_filters("visitor"))
        .selectExpr(
            "least(node, visitor.node) AS a", "greatest(node, visitor.node) AS b"
        )
    )


def _is_centre_candidate() -> Column:
    return (col("component") != col("centre.component")) & _passes_pair_filters(
        "centre"
    )


def _passes_pair_filters(other: str) -> Column:
    """Check whether a posting and the one in struct column ``other`` pass the size and sketch filters."""
    hamming_distance = " + ".join(
        f"bit_count({name} ^ {other}.{name})" for name in _SKETCH_COLUMNS
    )
    return expr(
        f"size <= {other}.reach AND {other}.size <= reach AND {hamming_distance} <= slack + {other}.slack"
    )


def _verify(
    candidates: DataFrame, nodes: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the candidate pairs (``a``, ``b``) that meet the threshold, with their exact ``jaccard`` index."""

    def verify_chunk(chunk: pa.RecordBatch) -> pa.RecordBatch:
        (left, left_offsets), (right, right_offsets) = (
            build_shingle_sets(chunk[f"{side}_text"], similarity.width) for side in "ab"
        )
        pairs = zip(
            np.split(left, left_offsets[1:-1]),
            np.split(right, right_offsets[1:-1]),
            strict=True,
        )
        intersection = np.array(
            [len(np.intersect1d(*pair, assume_unique=True)) for pair in pairs]
        )
        union = np.diff(left_offsets) + np.diff(right_offsets) - intersection
        is_similar = (
            intersection * similarity.ratio.denominator
            >= union * similarity.ratio.numerator
        )
        return (
            chunk.select(["a", "b"])
            .append_column("jaccard", pa.array(intersection / union))
            .filter(is_similar)
        )

    pairs = materialize(candidates.distinct())
    pairs_with_text = pairs
    for side, other in ("ba", "ab"):
        texts = nodes.select(col("node").alias(side), col("text").alias(f"{side}_text"))
        pairs_with_text = join_salted(
            pairs_with_text, texts, [side], other, "inner", counted=pairs
        )
    return map_chunks(
        pairs_with_text, verify_chunk, "a long, b long, jaccard double", by="a_text"
    )


def _merge_components(components: DataFrame | None, links: DataFrame) -> DataFrame:
    links, metrics = materialize_measured(
        links.select("a", "b"), {"links": F.count("*")}
    )
    if components is not None and not metrics["links"]:
        return components
    # Most links end at a centre, and nodes with higher ids are more central.
    return materialize(
        connected_components(
            links if components is None else links.union(components), bitwise_not
        )
    )


def _join_components(rows: DataFrame, components: DataFrame) -> DataFrame:
    return rows.join(components, "node", "left").withColumn(
        "component", coalesce("component", "node")
    )
