"""Test Jaccard signatures, similar pairs and clusters against a brute-force all-pairs comparison."""

import random
from collections import Counter
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest

from daicho.llm import jaccard, queries
from daicho.llm.jaccard import (
    SimilarityConfig,
    drop_near_duplicates,
    cluster_similar_documents,
    find_similar_pairs,
)
from daicho.llm.signatures import CLASS_LEVELS, compute_signatures, sketch_sets
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_document_rows,
    collect_by_id,
    create_documents_df,
    ascii_lower,
    query_duckdb_by_id,
    with_conflicting_columns,
    words,
)
from tests.support import bag


def shingles(text, width):
    tokens = words(ascii_lower(text))
    return frozenset(
        tuple(tokens[start : start + width])
        for start in range(max(len(tokens) - width + 1, bool(tokens)))
    )


def all_links(texts, config):
    shingle_sets = [shingles(text, config.width) for text in texts]
    similarities = {
        (a, b): Fraction(len(x & y), len(x | y))
        for (a, x), (b, y) in combinations(enumerate(shingle_sets), 2)
        if x & y
    }
    return shingle_sets, {
        pair: similarity
        for pair, similarity in similarities.items()
        if similarity >= config.ratio
    }


def reference_clusters(texts, config):
    shingle_sets, edges = all_links(texts, config)
    component_ids = list(range(len(texts)))
    while any(component_ids[a] != component_ids[b] for a, b in edges):
        for a, b in edges:
            component_ids[a] = component_ids[b] = min(
                component_ids[a], component_ids[b]
            )
    return Counter(
        zip(range(len(texts)), map(len, shingle_sets), component_ids, strict=True)
    )


def make_token_sequence(prefix, start, end):
    return " ".join(f"{prefix}{i}" for i in range(start, end))


def make_near_duplicate_texts():
    """Build exact duplicates, a long similarity chain, pairs at and just below the threshold, and variants of one passage."""
    rng = random.Random(0)

    def make_variant():
        return " ".join(
            word if rng.random() > 0.025 else rng.choice("xy")
            for word in make_token_sequence("p", 0, 80).split()
        )

    texts = [
        *EDGE_CASE_TEXTS * 2,
        *(make_token_sequence("chain", 8 * step, 8 * step + 100) for step in range(25)),
        *[
            make_token_sequence("at", 0, 44),
            make_token_sequence("AT", 0, 54),
            make_token_sequence("below", 0, 43),
            make_token_sequence("below", 0, 54),
        ],
        *(
            f"{make_variant()} {make_token_sequence(f'own{i}-', 0, rng.randrange(15))}"
            for i in range(120)
        ),
    ]
    return rng.sample(texts, len(texts))


@pytest.mark.parametrize(
    "threshold", [Fraction(1, 2), Fraction(4, 5), Fraction(1)], ids=str
)
def test_similar_sets_always_share_a_signature_and_pass_filters(threshold):
    rng = np.random.default_rng(0)
    for _ in range(600):
        union = np.sort(
            rng.integers(
                2**64, size=rng.choice([1, 2, 5, 9, 17, 40, 70, 300]), dtype=np.uint64
            )
        )
        levels = rng.choice(
            [1, 2, *CLASS_LEVELS, 14], len(union), p=rng.dirichlet(np.full(5, 0.3))
        )
        # Worst case: the sets differ as much as the threshold allows, mostly in their rarest shingles.
        diff_indices = np.argsort(
            levels + rng.choice([0, 20]) * rng.random(len(union)), kind="stable"
        )
        diff_indices = diff_indices[: int(len(union) * (1 - threshold))]
        levels[diff_indices[rng.random(len(diff_indices)) < rng.random()]] = 0
        removals_per_set = np.split(
            rng.permutation(diff_indices), [rng.integers(len(diff_indices) + 1)]
        )
        shingle_sets = [
            (np.delete(union, removed), np.delete(levels, removed))
            for removed in removals_per_set
        ]
        left, right = (
            dict(zip(*compute_signatures(*shingle_set, threshold), strict=True))
            for shingle_set in shingle_sets
        )
        left_size, right_size = (len(keys) for keys, _ in shingle_sets)
        assert any(
            left[key] >= right_size and right[key] >= left_size
            for key in left.keys() & right.keys()
        )
        offsets = np.array([0, left_size, left_size + right_size])
        sketches, slacks = sketch_sets(
            *map(np.concatenate, zip(*shingle_sets, strict=True)), offsets, threshold
        )
        assert (
            np.bitwise_count((sketches[0] ^ sketches[1]).view(np.uint64)).sum()
            <= slacks.sum()
        )


def test_signatures_use_single_rare_shingles_and_bounded_combinations_of_frequent_shingles():
    keys = np.sort(
        np.random.default_rng(0).integers(2**64, size=20_000, dtype=np.uint64)
    )
    assert (
        compute_signatures(keys, np.full(20_000, 1), Fraction(4, 5))[0].tolist()
        == keys[:4001].tolist()
    )
    for level in CLASS_LEVELS:
        signatures, _ = compute_signatures(keys, np.full(20_000, level), Fraction(4, 5))
        assert not np.isin(signatures, keys).any()
        assert 4001 < len(signatures) < 100_000


@pytest.mark.parametrize(
    ("similarity", "broadcast_bytes"),
    [(SimilarityConfig(), 1 << 20), (SimilarityConfig(2, 0.9), 0)],
    ids=["default", "routed"],
)
def test_clusters_match_brute_force(spark, monkeypatch, similarity, broadcast_bytes):
    monkeypatch.setattr(jaccard, "TILE_NODES", 10)
    texts = make_near_duplicate_texts()
    clusters_df = cluster_similar_documents(
        with_conflicting_columns(create_documents_df(spark, make_document_rows(texts))),
        similarity,
        broadcast_bytes,
    )
    assert bag(clusters_df) == reference_clusters(texts, similarity)


def test_similar_pairs_and_membership_match_brute_force(spark):
    texts = make_near_duplicate_texts()
    shingle_sets, edges = all_links(texts, SimilarityConfig())
    pairs_df, members_df = find_similar_pairs(
        create_documents_df(spark, make_document_rows(texts))
    )
    canonical_ids = [
        shingle_sets.index(shingle_set) if shingle_set else doc_id
        for doc_id, shingle_set in enumerate(shingle_sets)
    ]
    assert bag(members_df) == Counter(enumerate(canonical_ids))
    expected = [
        (a, b, float(similarity))
        for (a, b), similarity in edges.items()
        if (canonical_ids[a], canonical_ids[b]) == (a, b)
    ]
    assert sorted(pairs_df.collect()) == expected


def test_large_near_duplicate_cluster_requires_few_comparisons(spark, monkeypatch):
    comparison_counts = []
    original_verify = jaccard._verify

    def verify_spy(candidates_df, *args):
        comparison_counts.append(candidates_df.distinct().count())
        return original_verify(candidates_df, *args)

    monkeypatch.setattr(jaccard, "_verify", verify_spy)
    texts = [
        make_token_sequence("w", 0, 200).replace(f"w{i % 200} ", f"edit{i} ")
        for i in range(1500)
    ]
    # The excerpts are more central than any near-duplicate and share their buckets, but are too short to match them.
    excerpts = [make_token_sequence("w", start, start + 150) for start in range(12)]
    clusters_df = cluster_similar_documents(
        create_documents_df(
            spark, make_document_rows(texts + [texts[7]] * 750 + excerpts)
        )
    )
    assert bag(clusters_df.select("component_id")) == {(0,): 2250, (2250,): 12}
    assert sum(comparison_counts) < 4 * len(texts)


def test_dedup_keeps_first_document_per_cluster_and_preserves_schema(spark):
    text = make_token_sequence("w", 0, 100)
    rows = make_document_rows(["other", text, f"{text} more", None, None, ""])
    docs_df = with_conflicting_columns(
        create_documents_df(
            spark, [*rows, rows[1], rows[2], {"text": text}, {"text": "no id"}]
        )
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    expected = [(0, "other"), (1, text), (3, None), (4, None), (5, ""), (None, "no id")]
    assert bag(deduplicated_df.select("doc_id", "text")) == Counter(expected)


def test_query_matches_reference_sql(spark, corpus, no_documents):
    assert collect_by_id(queries.jaccard_groups(spark, corpus)) == query_duckdb_by_id(
        corpus, queries.SHINGLE_COMPONENTS_SQL
    )
    assert queries.jaccard_groups(spark, no_documents).count() == 0
