"""Approximate cosine nearest neighbours using NN-descent (Dong, Charikar and Li, WWW 2011) and greedy graph search.

Vectors are hash-partitioned into segments of bounded size, each with its own graph. All graphs are refined in
parallel. Each round joins blocks of nodes with their forward and reverse neighbours, compares each node's
neighbours pairwise (the local join), and keeps the best links for every node.

Each task searches one segment's graph for one block of queries, and results are merged across segments. Recall
therefore matches that of a single segment at any table size, while query cost grows with the number of segments.

The operators expect an integer ``vec_id`` and an ``embedding``, and ignore other columns. Rows are dropped if the id
is null or the vector is null, all zero, or has a null or non-finite component. Rows are deduplicated by id, keeping
the lexicographically smallest vector. Shorter vectors are zero-padded.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    avg,
    coalesce,
    col,
    collect_list,
    collect_set,
    desc,
    explode,
    expr,
    flatten,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    transform,
    xxhash64,
    zeroifnull,
)

from daicho.llm import knn_graph as graph
from daicho.llm.arrays import (
    to_binary_array,
    flatten_bytes,
    flatten_lists,
    to_list_array,
    span_indices,
    run_offsets,
)
from daicho.llm.tasks import map_chunks
from daicho.storage.scratch import materialize, materialize_measured, passing_folder

QUERIES_PER_TASK = 8192
QUERY_BATCH_SIZE = 64

# Factory that takes a segment's vectors and edges and returns a function from queries to (query indices, candidate slots).
type _Finder = Callable[
    [np.ndarray, np.ndarray], Callable[[np.ndarray], tuple[np.ndarray, np.ndarray]]
]


@dataclass(frozen=True)
class NNDescentConfig:
    """NN-descent settings: ``degree`` links per node, with each segment's work split into ``blocks`` blocks.

    A round sends each node to each block at most once, so the cost per node is independent of the table size.
    Iteration stops after ``most_rounds``, or once the fraction of links replaced in a round is at most ``tolerance``.
    ``segment_size`` bounds task memory and may be up to a million vectors; larger segments make queries cheaper.
    """

    degree: int = 24
    segment_size: int = 32_768
    blocks: int = 4
    most_rounds: int = 10
    tolerance: float = 0.1
    seed: int = 0


@dataclass(frozen=True)
class GraphIndex:
    """A materialized k-NN index. ``nodes`` has a ``vec_id``, ``embedding`` and ``links`` per ``segment`` and ``slot``."""

    nodes: DataFrame
    segments: int
    descent: NNDescentConfig


def build_index(
    vectors: DataFrame, config: NNDescentConfig = NNDescentConfig()
) -> GraphIndex:
    """Build the per-segment graphs over all valid vectors. The result is deterministic for the same input rows."""
    if config.segment_size > 1_000_000:
        raise ValueError("a segment holds at most a million vectors")
    with passing_folder(vectors.sparkSession, "descent") as temp_dir:
        metric_exprs = {"rows": F.count("*"), "width": F.max(size("embedding"))}
        vectors, metrics = materialize_measured(
            _select_valid_vectors(vectors), metric_exprs, temp_dir
        )
        num_segments = max(1, math.ceil(metrics["rows"] / config.segment_size))
        nodes = materialize(
            _init_random_graph(vectors, num_segments, metrics["width"], config),
            temp_dir,
        )
        current = nodes.select("segment", "slot", "code", "links")
        for round_index in range(config.most_rounds):
            metric_exprs = {"new": F.sum("new"), "links": F.sum(size("links"))}
            current, metrics = materialize_measured(
                _run_descent_round(current, config, round_index), metric_exprs, temp_dir
            )
            if (metrics["new"] or 0) <= config.tolerance * (metrics["links"] or 0):
                break
        final_nodes = nodes.drop("code", "links").join(
            current.select("segment", "slot", "links"), ["segment", "slot"]
        )
        return GraphIndex(materialize(final_nodes), num_segments, config)


def search(index: GraphIndex, queries: DataFrame, k: int, beam: int = 256) -> DataFrame:
    """Return up to ``k`` approximate nearest neighbours per query. A wider ``beam`` improves recall.

    The result has ``query_id``, a 1-based ``rank``, ``vec_id`` and ``score``, the double-precision cosine similarity
    of the original vectors. Ties go to the smaller id. The row with the query's own id is excluded. An empty index
    returns no rows.
    """
    degree = index.descent.degree
    seed = index.descent.seed

    def make_finder(
        vectors: np.ndarray, edges: np.ndarray
    ) -> Callable[[np.ndarray], tuple[np.ndarray, np.ndarray]]:
        codes = graph.quantise_vectors(vectors)
        neighbourhoods = graph.build_neighbourhoods(
            edges, range(len(vectors)), degree, seed
        )

        def find_candidates(query_vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            best_edges = graph.beam_search(
                codes,
                neighbourhoods,
                graph.quantise_vectors(query_vectors),
                max(beam, k + 1),
            )
            return best_edges >> graph.LINK_BITS, graph.edge_targets(best_edges)

        return find_candidates

    return _search_segments(index, queries, k, make_finder)


def brute_force_search(index: GraphIndex, queries: DataFrame, k: int) -> DataFrame:
    """Return exact neighbours as ground truth for ``search``, comparing every query with every row in blocks."""

    def make_finder(
        vectors: np.ndarray, _: np.ndarray
    ) -> Callable[[np.ndarray], tuple[np.ndarray, np.ndarray]]:
        unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
        kth = min(k, len(vectors) - 1)

        def find_candidates(query_vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            distances = -query_vectors @ unit_vectors.T
            return np.nonzero(
                distances <= np.partition(distances, kth, axis=1)[:, kth, None] + 1e-12
            )

        return find_candidates

    return _search_segments(index, queries, k, make_finder)


def measure_recall(approximate: DataFrame, exact: DataFrame) -> float:
    """Return the fraction of ``exact`` neighbours present in ``approximate``, or 1 if ``exact`` is empty."""
    hits = exact.join(
        approximate.select("query_id", "vec_id", lit(1).alias("hit")),
        ["query_id", "vec_id"],
        "left",
    )
    return hits.agg(coalesce(avg(zeroifnull("hit")), lit(1.0))).first()[0]


def _select_valid_vectors(vectors: DataFrame) -> DataFrame:
    df = vectors.selectExpr(
        "CAST(vec_id AS long) AS vec_id",
        "CAST(embedding AS array<double>) AS embedding",
    )
    is_valid = "forall(embedding, x -> abs(x) < double('inf')) AND exists(embedding, x -> x != 0)"
    return (
        df.filter(f"vec_id IS NOT NULL AND {is_valid}")
        .groupBy("vec_id")
        .agg(F.min("embedding").alias("embedding"))
    )


def _init_random_graph(
    vectors: DataFrame, num_segments: int, dim: int, config: NNDescentConfig
) -> DataFrame:
    """Assign each vector a segment, slot, quantised code and random zero-similarity links that the first round replaces."""
    segment_window = Window.partitionBy("segment")
    nodes = vectors.withColumn(
        "segment", pmod(xxhash64("vec_id"), lit(num_segments))
    ).withColumns(
        {
            "slot": row_number().over(segment_window.orderBy("vec_id")).cast("long")
            - 1,
            "slots": F.count("*").over(segment_window),
        }
    )
    links = transform(
        sequence(lit(1), lit(config.degree)),
        lambda link_index: graph.LAST_SLOT
        - pmod(xxhash64("vec_id", link_index, lit(config.seed)), col("slots")),
    )

    def add_codes(chunk: pa.RecordBatch) -> pa.RecordBatch:
        codes = graph.quantise_vectors(_to_matrix(chunk["embedding"], dim))
        return chunk.append_column(
            "code", to_binary_array(codes.ravel(), dim * np.arange(len(chunk) + 1))
        )

    return map_chunks(
        nodes.select(
            "segment",
            "slot",
            "vec_id",
            "embedding",
            array_distinct(links).alias("links"),
        ),
        add_codes,
        "segment long, slot long, vec_id long, embedding array<double>, links array<long>, code binary",
        by="embedding",
    )


def _run_descent_round(
    nodes: DataFrame, config: NNDescentConfig, round_index: int
) -> DataFrame:
    """Run one NN-descent round, returning each node's best links and a count of the ``new`` ones."""
    num_blocks, degree = config.blocks, config.degree

    def propose_links(key: tuple[pa.Scalar, ...], block_nodes: pa.Table) -> pa.Table:
        block_nodes = block_nodes.sort_by("slot")
        slots = block_nodes["slot"].to_numpy()
        edges = _extract_edges(block_nodes)
        owned_slots = range(key[1].as_py(), slots[-1] + 1, num_blocks)
        neighbourhoods = graph.build_neighbourhoods(
            edges, owned_slots, degree, config.seed + round_index
        )
        codes = (
            flatten_bytes(block_nodes["code"])[0].view("<i2").reshape(len(slots), -1)
        )
        candidate_edges = graph.local_join(neighbourhoods, slots, codes, edges, degree)
        offsets = run_offsets(candidate_edges >> graph.LINK_BITS)
        return pa.table(
            {
                "segment": pa.repeat(key[0], len(offsets) - 1),
                "slot": candidate_edges[offsets[:-1]] >> graph.LINK_BITS,
                "offers": to_list_array(candidate_edges & graph.LINK_MASK, offsets),
            }
        )

    nodes = nodes.select("segment", "slot", "code", "links")
    targets_expr = f"transform(links, link -> ~link & {graph.LAST_SLOT})"
    endpoints = nodes.selectExpr(
        "segment", "slot", f"explode(array_append({targets_expr}, slot)) AS other"
    )
    # Deduplicate so a node is sent to a block only once, even if it has several neighbours in that block.
    assignments = endpoints.selectExpr(
        "segment",
        f"stack(2, slot % {num_blocks}, other, other % {num_blocks}, slot) AS (block, slot)",
    )
    assignments = assignments.groupBy("segment", "slot").agg(
        collect_set("block").alias("blocks")
    )
    candidates = (
        assignments.join(nodes, ["segment", "slot"])
        .select(*nodes.columns, explode("blocks").alias("block"))
        .groupBy("segment", "block")
        .applyInArrow(propose_links, "segment long, slot long, offers array<long>")
        .groupBy("segment", "slot")
        .agg(flatten(collect_list("offers")).alias("offers"))
    )
    scored_links_expr = (
        f"filter(concat(links, coalesce(offers, array())), x -> x > {graph.LAST_SLOT})"
    )
    merged = nodes.join(candidates, ["segment", "slot"], "left")
    merged = merged.withColumn(
        "best",
        expr(
            f"slice(sort_array(array_distinct({scored_links_expr}), false), 1, {degree})"
        ),
    )
    return merged.selectExpr(
        "segment",
        "slot",
        "code",
        "best AS links",
        "size(array_except(best, links)) AS new",
    )


def _search_segments(
    index: GraphIndex, queries: DataFrame, k: int, make_finder: _Finder
) -> DataFrame:
    def search_segment(query_block: pa.Table, nodes: pa.Table) -> pa.Table:
        results = [
            pa.schema(
                {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
            ).empty_table()
        ]
        if not len(query_block) or not len(nodes):
            return results[0]
        nodes = nodes.sort_by("slot")
        dim = max(
            np.diff(flatten_lists(table["embedding"])[1]).max()
            for table in (query_block, nodes)
        )
        vectors = _to_matrix(nodes["embedding"], dim)
        vec_ids = nodes["vec_id"].to_numpy()
        find_candidates = make_finder(vectors, _extract_edges(nodes))
        for batch in query_block.to_batches(QUERY_BATCH_SIZE):
            query_vectors = _to_matrix(batch["embedding"], dim)
            query_ids = batch["vec_id"].to_numpy()
            query_indices, slots = find_candidates(query_vectors)
            is_not_self = query_ids[query_indices] != vec_ids[slots]
            query_indices = query_indices[is_not_self]
            slots = slots[is_not_self]
            scores = graph.cosine_similarity(
                query_vectors[query_indices], vectors[slots]
            )
            order = np.lexsort((slots, -scores, query_indices))
            top_k = order[
                span_indices(0, np.diff(run_offsets(query_indices[order]))) < k
            ]
            results.append(
                pa.table(
                    [
                        query_ids[query_indices[top_k]],
                        vec_ids[slots[top_k]],
                        scores[top_k],
                    ],
                    results[0].schema,
                )
            )
        return pa.concat_tables(results)

    def explode_range(count: int) -> Column:
        return explode(sequence(lit(0).cast("long"), lit(count - 1)))

    queries, metrics = materialize_measured(
        _select_valid_vectors(queries), {"rows": F.count("*")}
    )
    num_blocks = max(1, math.ceil(metrics["rows"] / QUERIES_PER_TASK))
    query_blocks = queries.withColumn(
        "block", pmod(xxhash64("vec_id"), lit(num_blocks))
    )
    candidates = (
        query_blocks.withColumn("segment", explode_range(index.segments))
        .groupBy("segment", "block")
        .cogroup(
            index.nodes.withColumn("block", explode_range(num_blocks)).groupBy(
                "segment", "block"
            )
        )
        .applyInArrow(search_segment, "query_id long, vec_id long, score double")
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return candidates.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        col("rank") <= k
    )


def _to_matrix(embeddings: pa.Array | pa.ChunkedArray, dim: int) -> np.ndarray:
    values, offsets = flatten_lists(embeddings)
    vectors = np.zeros((len(embeddings), dim))
    vectors[np.arange(dim) < np.diff(offsets)[:, None]] = values
    return graph.rescale_vectors(vectors)


def _extract_edges(nodes: pa.Table) -> np.ndarray:
    links, offsets = flatten_lists(nodes["links"])
    return (
        np.repeat(nodes["slot"].to_numpy(), np.diff(offsets)) << graph.LINK_BITS | links
    )
