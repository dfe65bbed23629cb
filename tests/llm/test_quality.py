"""Test text statistics against brute force, the estimator against known distributions, and filtering against labels."""

import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from daicho.llm import queries
from daicho.llm.mcd import RobustCovariance, chi_squared_quantile, round_to_grid
from daicho.llm.quality import evaluate_quality, filter_by_quality
from daicho.llm.text_statistics import text_statistics
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_document_rows,
    collect_by_id,
    create_documents_df,
    capture_physical_plans,
    generate_text,
    read_rows,
    query_duckdb_by_id,
    with_conflicting_columns,
    words,
)
from tests.support import bag


def reference_counts(text):
    text_words = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    ngrams = [
        tuple(text_words[start : start + 8]) for start in range(len(text_words) - 7)
    ]
    ngram_counts = Counter(ngrams)
    return {
        "n_words": len(text_words),
        "word_chars": sum(map(len, text_words)),
        "n_symbols": sum(character in "#*$%&|<>" for character in text or ""),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(
            {
                start + offset
                for start, ngram in enumerate(ngrams)
                if ngram_counts[ngram] > 1
                for offset in range(8)
            }
        ),
    }


def test_counts_match_brute_force(spark):
    rng = random.Random(0)
    fragments = ["a ", "b ", "b\n", "\n", "#é\t"]
    texts = EDGE_CASE_TEXTS + [
        "".join(rng.choices(fragments, [12, 5, 2, 1, 1], k=rng.randrange(70)))
        for _ in range(400)
    ]
    actual = collect_by_id(
        create_documents_df(spark, make_document_rows(texts)).select(
            "doc_id", text_statistics(col("text")).alias("counts")
        )
    )
    assert all(
        reference_counts(text).items() <= actual[doc_id]["counts"].items()
        for doc_id, text in enumerate(texts)
    )


def test_chi_squared_quantiles_match_published_values():
    actual = [
        chi_squared_quantile(probability, dof)
        for probability, dof in [(0.5, 1), (0.975, 2), (0.999, 5)]
    ]
    assert actual == pytest.approx([0.455, 7.378, 20.515], abs=1e-3)


def test_robust_covariance_resists_masking_by_clustered_outliers(spark):
    rng = np.random.default_rng(0)
    covariance = np.array([[1.0, 0.9, 0.0], [0.9, 1.0, -0.2], [0.0, -0.2, 2.0]])
    means = np.array([[0, 0, 0], [10, -5, 3]])
    samples = np.vstack(
        [
            rng.multivariate_normal([0, 0, 0], covariance, 4000),
            rng.normal([2, -2, 0], 0.1, (1000, 3)),
        ]
    )
    x, y, z = np.vstack([samples + mean for mean in means]).T
    table = pa.table(
        {
            "doc_id": np.arange(10_000),
            "group": np.arange(10_000) // 5000,
            "x": x,
            "y": y,
            "z": z,
        }
    )
    points_df = spark.createDataFrame(table).withColumns(
        {name: round_to_grid(col(name)) for name in "xyz"}
    )
    estimator = RobustCovariance(dict.fromkeys("xyz", 0.001))
    actual = collect_by_id(estimator.distances(points_df, estimator.fit(points_df)))

    def squared_mahalanobis(centred, cov_matrix):
        return np.einsum("ij,jk,ik->i", centred, np.linalg.inv(cov_matrix), centred)

    distances = np.array([actual[doc_id]["distance"] for doc_id in range(10_000)])
    assert distances == pytest.approx(
        np.tile(squared_mahalanobis(samples, covariance), 2), rel=0.2, abs=0.2
    )
    assert actual[0]["log_det"] == pytest.approx(
        np.log(np.linalg.det(covariance)), abs=0.3
    )
    classical_distances = squared_mahalanobis(
        samples - samples.mean(axis=0), np.cov(samples.T)
    )
    assert (
        classical_distances[4000:].max()
        < estimator.cutoff(0.975)
        < distances[4000:5000].min()
    )


def test_outliers_are_detected_per_source(spark):
    def make_tabular_text(seed):
        return " | ".join(words(generate_text(seed, 150)))

    texts_by_source = {
        "prose": [
            *(generate_text(seed, 100 + 3 * seed) for seed in range(400)),
            make_tabular_text("stray"),
            generate_text("loud", 300).upper(),
        ],
        "tables": [
            *(make_tabular_text(seed) for seed in range(60)),
            generate_text("stray", 300),
        ],
        None: [
            generate_text("few", 200),
            make_tabular_text("few"),
            None,
            "too short",
            "again and again " * 40,
        ],
    }
    rows = [
        {"text": text, "source": source}
        for source, texts in texts_by_source.items()
        for text in texts
    ]
    rows = [{"doc_id": doc_id, **row} for doc_id, row in enumerate(rows)]
    # A third of all rows are duplicates of one outlier. Of the two rows with a null id, only one passes the filter.
    docs_df = with_conflicting_columns(
        create_documents_df(
            spark,
            rows
            + [rows[400]] * 240
            + [rows[0], {"text": generate_text("no id", 200)}, {}],
        )
    )
    filtered_df = filter_by_quality(docs_df)
    assert filtered_df.dtypes == docs_df.dtypes
    assert bag(filtered_df.select("doc_id")) == Counter(
        (doc_id,) for doc_id in [0, None, *range(400), *range(402, 462), 463]
    )


def test_base_rule_boundaries_on_corpus_too_small_to_fit_estimator(spark, no_documents):
    def make_text(num_repeated, num_unique):
        phrase = [f"r{i}" for i in range(num_repeated)]
        return " ".join([*phrase, *(f"o{i}" for i in range(num_unique)), *phrase])

    quality_df = evaluate_quality(
        create_documents_df(
            spark,
            make_document_rows(
                [
                    make_text(0, 19),
                    make_text(0, 20),
                    make_text(15, 70),
                    make_text(15, 69),
                ]
            ),
        )
    )
    expected = [
        (0, True, False, None),
        (1, False, True, None),
        (2, False, True, None),
        (3, True, False, None),
    ]
    assert bag(
        quality_df.select("doc_id", "base_failed", "kept", "distance")
    ) == Counter(expected)
    assert queries.quality_rules(spark, no_documents).count() == 0


def test_query_matches_sql_and_labels_without_python_on_executors(
    spark, corpus, data_root
):
    actual = {}
    plans = capture_physical_plans(
        spark,
        lambda: actual.update(collect_by_id(queries.quality_rules(spark, corpus))),
    )
    assert not re.search(
        "Python|Pandas|Arrow|Cartesian|NestedLoop|SinglePartition", plans
    )
    expected = query_duckdb_by_id(corpus, queries.BASE_RULES_SQL)
    assert {
        doc_id: {name: row[name] for name in expected[doc_id]}
        for doc_id, row in actual.items()
    } == expected
    # The labels do not penalize short texts, but the base rules require a minimum word count.
    labels = read_rows(data_root / "sf0.01", "labels")
    expected_kept = {
        row["doc_id"]: row["quality"] == 1 and expected[row["doc_id"]]["n_words"] >= 20
        for row in labels
    }
    assert {doc_id: actual[doc_id]["kept"] for doc_id in expected_kept} == expected_kept
    assert any(not (row["kept"] or row["base_failed"]) for row in actual.values())
