"""Test source targets against an iterative reference allocation, and sampling against inclusion probabilities."""

import re
from collections import Counter, defaultdict
from dataclasses import replace
from itertools import cycle

import pytest

from daicho.llm import queries
from daicho.llm.mixing import MixConfig, mix_documents, plan_mix
from tests.llm.support import (
    make_document_rows,
    collect_by_id,
    create_documents_df,
    capture_physical_plans,
    read_rows,
    with_conflicting_columns,
    words,
)
from tests.support import bag


def reference_allocation(source_sizes, config):
    weights = dict(
        zip(
            sorted(source_sizes, key=lambda source: (source is None, source)),
            cycle(config.weights),
        )
    )
    targets, budget = {}, config.share * sum(source_sizes.values())
    while True:
        allocations = {
            source: budget * weight / sum(weights.values())
            for source, weight in weights.items()
        }
        capped = {
            source: config.most_copies * source_sizes[source]
            for source in allocations
            if allocations[source] > config.most_copies * source_sizes[source]
        }
        if not capped:
            return targets | allocations
        targets, budget = targets | capped, budget - sum(capped.values())
        weights = {
            source: weight for source, weight in weights.items() if source not in capped
        }


def test_query_meets_source_targets_without_python_on_executors(spark, corpus):
    rows_by_id = {}
    plans = capture_physical_plans(
        spark,
        lambda: rows_by_id.update(collect_by_id(queries.source_mix(spark, corpus))),
    )
    assert not re.search(
        "Python|Pandas|Arrow|Cartesian|NestedLoop|SinglePartition", plans
    )

    source_sizes, sampled_sizes = Counter(), Counter()
    for row in (rows := read_rows(corpus)):
        actual = rows_by_id[row["doc_id"]]
        assert actual["size"] == len(words(row["text"]))
        assert (
            actual["taken"] == actual["copies"] * actual["size"]
            and abs(actual["copies"] - actual["expected_copies"]) < 1
        )
        assert actual["copies"] <= 2
        source_sizes[row["source"]] += actual["size"]
        sampled_sizes[row["source"]] += actual["taken"]
    targets = reference_allocation(source_sizes, queries.TRAINING_MIX)
    for row in rows:
        actual = rows_by_id[row["doc_id"]]
        assert (actual["source_size"], actual["target"]) == (
            source_sizes[row["source"]],
            pytest.approx(targets[row["source"]]),
        )
    # Exclude the null source: one very long document and a few short ones cannot meet an arbitrary target.
    del targets[None], sampled_sizes[None]
    assert sampled_sizes == pytest.approx(targets, rel=0.03)


def test_sampling_is_weighted_by_priority(spark):
    docs_df = spark.range(12_000).selectExpr(
        "id AS doc_id", "'a b c' AS text", "'web' AS source", "id % 4 AS grade"
    )
    plan_df = plan_mix(
        docs_df,
        MixConfig({"web": 1}, share=0.5, priority="array(1, 2, 5, 1000)[grade]"),
    )
    probabilities, copies = {}, defaultdict(int)
    for row in plan_df.collect():
        probabilities[row.doc_id % 4] = row.expected_copies
        copies[row.doc_id % 4] += row.copies
    assert probabilities == pytest.approx({0: 1 / 8, 1: 2 / 8, 2: 5 / 8, 3: 1})
    assert copies == pytest.approx(
        {grade: 3000 * probability for grade, probability in probabilities.items()},
        abs=70,
    )
    assert (copies[3], sum(copies.values())) == (3000, 6000)


def test_same_seed_gives_same_mix_regardless_of_row_order_and_partitioning(spark):
    rows = [
        {"doc_id": n, "text": "w " * (1 + n % 7), "source": "ab"[n % 3 > 0]}
        for n in range(300)
    ]
    config = MixConfig((2, 1), share=0.9, most_copies=2)
    baseline = bag(plan_mix(create_documents_df(spark, rows, partitions=1), config))
    assert baseline == bag(
        plan_mix(create_documents_df(spark, rows[::-1], partitions=5), config)
    )
    assert baseline != bag(
        plan_mix(create_documents_df(spark, rows), replace(config, seed=1))
    )


def test_upsampling_preserves_columns_of_edge_case_and_duplicate_rows(spark):
    rows = [
        *make_document_rows([None, "", "w " * 500_000], source="full"),
        *[{"doc_id": 3, "text": "again and again", "source": "full"}] * 2,
        {"doc_id": None, "text": "no id and no source"},
        {"doc_id": 4, "text": "not wanted", "source": "unnamed"},
        {"doc_id": 5, "text": "", "source": "wordless"},
    ]
    docs_df = with_conflicting_columns(create_documents_df(spark, rows))
    mixed_df = mix_documents(
        docs_df, MixConfig({"full": 1, None: 1, "wordless": 1}, share=10, most_copies=3)
    )
    assert mixed_df.dtypes == docs_df.dtypes
    assert bag(mixed_df.select("doc_id", "copies")) == {
        (2, "extra"): 3,
        (3, "extra"): 6,
        (None, "extra"): 3,
    }


def test_empty_input_returns_no_rows(spark, no_documents):
    assert queries.source_mix(spark, no_documents).count() == 0
