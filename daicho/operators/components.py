"""Connected components by randomised contraction (Boegeholz, Brand and Todor, ICDE 2020).

Each pass assigns new pseudo-random priorities and merges every node into the neighbour with the
lowest priority value. This removes a constant fraction of the nodes, so the number of passes grows
with the logarithm of a component's size, not with its diameter. Each task first contracts the edges
in its own partition, which resolves most components immediately when neighbours have similar ids.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterator
from functools import partial
from itertools import batched, count

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count_if, lit, struct, xxhash64

from daicho.operators.joins import join_summary
from daicho.storage.scratch import materialize, materialize_measured

# Pickle this module's functions by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

BATCHES_IN_MEMORY = 100
RANKED_PASSES = 4


def connected_components(
    edges: DataFrame, rank: Callable[[str], Column] | None = None
) -> DataFrame:
    """Label each ``node`` in the two columns of ``edges`` with its ``component``, identified by a member node.

    If the hub nodes are known, pass a ``rank`` function that assigns them the lowest 64-bit values. The first
    passes then use it instead of random priorities, which resolves star-shaped components immediately.
    """
    edges = edges.toDF("a", "b")
    levels = []
    for seed in count():
        priority = (
            rank if rank and seed < RANKED_PASSES else partial(xxhash64, lit(seed))
        )
        star_edges = materialize(_contract_within_partitions(edges, priority))
        best_hub = F.min(struct(priority("hub").alias("priority"), "hub"))
        parents, metrics = materialize_measured(
            star_edges.groupBy("node").agg(
                best_hub["hub"].alias("component"),
                (F.min("hub") != F.max("hub")).alias("torn"),
            ),
            {"torn": count_if("torn")},
        )
        levels.append(parents.drop("torn"))
        if not metrics["torn"]:
            break
        contracted = _relabel_nodes(
            _relabel_nodes(star_edges, "node", levels[-1]), "hub", levels[-1]
        )
        edges = materialize(
            contracted.filter("node != hub")
            .selectExpr("hub AS a", "node AS b")
            .distinct()
        )

    components = levels.pop()
    for level in reversed(levels):
        components = _relabel_nodes(level, "component", components)
    return components


def _relabel_nodes(rows: DataFrame, column: str, parents: DataFrame) -> DataFrame:
    joined = join_summary(rows, parents.toDF(column, "_parent"), [column])
    return joined.withColumn(column, coalesce("_parent", column)).select(*rows.columns)


def _contract_within_partitions(
    edges: DataFrame, priority: Callable[[str], Column]
) -> DataFrame:
    """Return an edge from each ``node`` to the ``hub`` of its partition-local component."""
    ranked = edges.repartitionByRange("a", "b").select(
        "a", "b", priority("a"), priority("b")
    )
    return ranked.mapInArrow(_contract_batches, edges.toDF("node", "hub").schema)


def _contract_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch_group in batched(batches, BATCHES_IN_MEMORY):
        a, b, priority_a, priority_b = pa.Table.from_batches(batch_group).columns
        endpoints = pa.concat_arrays(a.chunks + b.chunks).dictionary_encode()
        node_indices = endpoints.indices.to_numpy()
        priorities = np.empty(len(endpoints.dictionary), np.int64)
        priorities[node_indices] = np.concatenate(
            [priority_a.to_numpy(), priority_b.to_numpy()]
        )
        priority_order = np.argsort(priorities)
        nodes = endpoints.dictionary.take(priority_order)
        left, right = np.split(np.argsort(priority_order)[node_indices], 2)
        yield pa.record_batch(
            {
                "node": nodes,
                "hub": nodes.take(_min_reachable_nodes(left, right, len(nodes))),
            }
        )


def _min_reachable_nodes(left: np.ndarray, right: np.ndarray, size: int) -> np.ndarray:
    roots = np.arange(size)
    while (roots[left] != roots[right]).any():
        np.minimum.at(
            roots,
            np.maximum(roots[left], roots[right]),
            np.minimum(roots[left], roots[right]),
        )
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return roots
