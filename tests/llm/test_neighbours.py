"""Test k-NN graph construction and approximate nearest neighbour search against brute force."""

import math

import numpy as np
import pyarrow as pa
import pytest

from daicho.llm import queries
from daicho.llm.knn_graph import edge_targets
from daicho.llm.neighbours import (
    NNDescentConfig,
    build_index,
    measure_recall,
    search,
    brute_force_search,
)
from tests.llm.support import read_rows, with_conflicting_columns


def create_vectors_df(spark, vectors, ids=None):
    ids = range(len(vectors)) if ids is None else ids
    table = pa.table(
        [ids, list(vectors)],
        pa.schema({"vec_id": pa.int64(), "embedding": pa.list_(pa.float64())}),
    )
    return with_conflicting_columns(spark.createDataFrame(table)).selectExpr(
        "*", "0 AS slot", "0 AS segment"
    )


def brute_force_knn(vectors, k):
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    similarities = unit_vectors @ unit_vectors.T
    np.fill_diagonal(similarities, -2)
    return np.argsort(-similarities, axis=1, kind="stable")[:, :k], similarities


def collect_neighbours(result_df):
    neighbours = {}
    for row in result_df.orderBy("query_id", "rank").collect():
        neighbours.setdefault(row.query_id, []).append(row.vec_id)
        assert row["rank"] == len(neighbours[row.query_id])
    return neighbours


def test_nn_descent_approximates_exact_knn_graph(spark):
    vectors = np.random.default_rng(0).normal(size=(3000, 8))
    index = build_index(
        create_vectors_df(spark, vectors),
        NNDescentConfig(degree=10, blocks=5, tolerance=0.02),
    )
    ground_truth, _ = brute_force_knn(vectors, 10)
    overlap_counts = [
        len(set(edge_targets(np.array(row.links))) & set(ground_truth[row.vec_id]))
        for row in index.nodes.collect()
    ]
    assert len(overlap_counts) == 3000 and np.mean(overlap_counts) > 9.5


def test_narrow_beam_search_has_high_recall_across_segments(spark, monkeypatch):
    monkeypatch.setattr("daicho.llm.neighbours.QUERIES_PER_TASK", 100)
    vectors = np.random.default_rng(1).normal(size=(6000, 24))
    # Make a third of the rows duplicates of the same vector.
    vectors[::3] = vectors[0]
    vectors_df = create_vectors_df(spark, vectors)
    index = build_index(vectors_df, NNDescentConfig(degree=16, segment_size=3000))
    queries_df = vectors_df.filter("vec_id % 20 = 0")
    approximate_df = search(index, queries_df, k=5, beam=64)
    exact_df = brute_force_search(index, queries_df, k=5)
    ground_truth, _ = brute_force_knn(vectors, 5)
    assert collect_neighbours(exact_df) == {
        query_id: ground_truth[query_id].tolist() for query_id in range(0, 6000, 20)
    }
    assert measure_recall(approximate_df, exact_df) > 0.95
    assert collect_neighbours(approximate_df.filter("query_id = 60")) == {
        60: [0, 3, 6, 9, 12]
    }


def test_ignores_invalid_vectors_and_breaks_ties_by_lowest_id(spark):
    valid_vectors = {
        9: [1.0, 0.0],
        4: [2.0],
        7: [2.0**1000, 0.0],
        2: [1e-300, 1e-300],
        5: [-1.0, 0.0],
    }
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [-math.inf, 1.0],
    ]
    vectors = [*valid_vectors.values(), [1.0, 0.0], [1.0, 0.0], *invalid_vectors]
    ids = [*valid_vectors, 9, None, *range(10, 16)]
    vectors_df = create_vectors_df(spark, vectors, ids)
    neighbours = collect_neighbours(search(build_index(vectors_df), vectors_df, k=5))
    assert neighbours == {
        9: [4, 7, 2, 5],
        4: [7, 9, 2, 5],
        7: [4, 9, 2, 5],
        2: [4, 7, 9, 5],
        5: [2, 4, 7, 9],
    }


@pytest.mark.parametrize("vectors", [[], [[1.0, 2.0]]], ids=["none", "one"])
def test_search_without_candidates_returns_no_rows(spark, vectors):
    vectors_df = create_vectors_df(spark, vectors)
    assert search(build_index(vectors_df), vectors_df, k=5).count() == 0


def test_query_meets_recall_target_with_exact_scores(spark, data_root):
    rows = sorted(
        read_rows(data_root / "sf0.1", "embeddings"), key=lambda row: row["vec_id"]
    )
    ground_truth, similarities = brute_force_knn(
        np.array([row["embedding"] for row in rows], np.float64), 5
    )
    index_by_id = {row["vec_id"]: i for i, row in enumerate(rows)}
    result_df = queries.nearest_neighbours(spark, str(data_root / "sf0.1"))
    assert result_df.dtypes == [
        ("query_id", "bigint"),
        ("rank", "int"),
        ("vec_id", "bigint"),
        ("score", "double"),
    ]
    matches = [
        (index_by_id[row.query_id], index_by_id[row.vec_id], row.score)
        for row in result_df.collect()
    ]
    assert len(matches) == 5 * sum(vec_id % 50 == 0 for vec_id in index_by_id)
    assert all(
        score == pytest.approx(similarities[query, neighbour], abs=1e-14)
        for query, neighbour, score in matches
    )
    assert (
        np.mean([neighbour in ground_truth[query] for query, neighbour, _ in matches])
        > 0.95
    )
