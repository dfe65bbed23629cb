"""Test approximate n-gram scores against exact counts, and exact unigram scores against the reference SQL."""

import math
import random
from collections import Counter

import pytest

from daicho.llm import queries
from daicho.llm.ngram_model import (
    HEAPS_EXPONENT,
    HEAPS_FACTOR,
    SmoothingConfig,
    score_documents,
    train_ngram_model,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_document_rows,
    collect_by_id,
    create_documents_df,
    ascii_lower,
    generate_text,
    query_duckdb_by_id,
    with_conflicting_columns,
    words,
)
from tests.support import bag

END_TOKEN = " "
TEXTS = [
    generate_text(seed % 40, 150, vocabulary=300) for seed in range(60)
] + EDGE_CASE_TEXTS


def ngrams_by_token(text, order):
    tokens = [END_TOKEN, *words(ascii_lower(text)), END_TOKEN]
    for end in range(2, len(tokens) + 1):
        yield [
            tuple(tokens[end - length : end])
            for length in range(1, min(order, end) + 1)
        ]


def build_reference_scorer(texts, smoothing):
    counts = Counter(
        ngram
        for text in texts
        for ngrams in ngrams_by_token(text, smoothing.order)
        for ngram in ngrams
    )
    denominator = (
        sum(count + 1 for ngram, count in counts.items() if len(ngram) == 1) + 1
    )

    def compute_probability(unigram, *higher_order_ngrams):
        probability = (counts[unigram] + 1) / denominator
        for ngram in higher_order_ngrams:
            context_count = (
                counts[ngram[:-1]]
                if len(ngram) == 2 or counts[ngram[:-1]] > smoothing.discount
                else 0
            )
            estimated_continuations = (
                HEAPS_FACTOR * max(context_count, 1) ** HEAPS_EXPONENT
            )
            probability = (
                max(counts[ngram] - smoothing.discount, 0)
                + estimated_continuations * probability
            ) / (context_count + estimated_continuations)
        return probability

    return lambda text: sum(
        math.log10(compute_probability(*ngrams))
        for ngrams in ngrams_by_token(text, smoothing.order)
    )


@pytest.fixture(scope="module")
def model(spark):
    return train_ngram_model(
        with_conflicting_columns(create_documents_df(spark, make_document_rows(TEXTS)))
    )


@pytest.mark.parametrize(
    "smoothing",
    [SmoothingConfig(), SmoothingConfig(order=4, base=1.3, discount=0)],
    ids=["default", "fine"],
)
def test_scores_approximate_exact_count_reference(spark, smoothing):
    texts = [
        *TEXTS[:5],
        *(generate_text(f"new {seed}", 300, vocabulary=400) for seed in range(5)),
    ]
    model = train_ngram_model(
        create_documents_df(spark, make_document_rows(TEXTS)), smoothing
    )
    reference_scorer = build_reference_scorer(TEXTS, smoothing)
    rows_by_id = collect_by_id(
        score_documents(create_documents_df(spark, make_document_rows(texts)), model)
    )
    assert [rows_by_id[doc_id]["score"] for doc_id in range(10)] == pytest.approx(
        list(map(reference_scorer, texts)), rel=0.04
    )


def test_word_order_affects_ngram_score_but_not_unigram_baseline(spark, model):
    shuffled = " ".join(random.Random(0).sample(words(TEXTS[0]), 150))
    rows_by_id = collect_by_id(
        score_documents(
            create_documents_df(spark, make_document_rows([TEXTS[0], shuffled])), model
        )
    )
    assert rows_by_id[0]["base_score"] == pytest.approx(rows_by_id[1]["base_score"])
    assert rows_by_id[0]["score"] > 0.7 * rows_by_id[1]["score"]


def test_sharded_and_broadcast_filters_give_same_scores(spark, model, monkeypatch):
    monkeypatch.setattr("daicho.llm.sharded_index.KEYS_PER_SHARD", 40)
    rows = (
        make_document_rows(TEXTS)
        + make_document_rows(TEXTS[:2])
        + [{"doc_id": None, "text": "no id"}]
    )
    docs_df = with_conflicting_columns(create_documents_df(spark, rows))
    sharded_scores = bag(score_documents(docs_df, model, broadcast_bytes=0))
    assert sharded_scores == bag(score_documents(docs_df, model))
    assert (sharded_scores.total(), max(sharded_scores.values())) == (len(rows), 2)


@pytest.mark.parametrize("most_common_words", [100, 1 << 22])
def test_query_matches_reference_sql_and_beats_unigram_baseline_on_held_out_text(
    spark, corpus, monkeypatch, most_common_words
):
    monkeypatch.setattr("daicho.llm.ngram_model.MOST_COMMON_WORDS", most_common_words)
    rows_by_id = collect_by_id(queries.lm_scores(spark, corpus))
    scores = {doc_id: row.pop("score") for doc_id, row in rows_by_id.items()}
    expected = query_duckdb_by_id(corpus, queries.UNIGRAM_SCORES_SQL)
    assert rows_by_id == {
        doc_id: pytest.approx(row, rel=1e-9) for doc_id, row in expected.items()
    }
    beats_baseline = [
        scores[doc_id] > row["base_score"]
        for doc_id, row in rows_by_id.items()
        if row["held_out"]
    ]
    assert sum(beats_baseline) > 0.8 * len(beats_baseline) > 0
    assert all(-math.inf < score < 0 for score in scores.values())


def test_empty_input_returns_no_rows_and_empty_model(spark, no_documents):
    assert queries.lm_scores(spark, no_documents).count() == 0
    scored_df = score_documents(
        create_documents_df(spark, make_document_rows(["a b", None])),
        train_ngram_model(create_documents_df(spark, [])),
    )
    assert bag(scored_df) == Counter([(0, 3, 0, 0.0, 0.0), (1, 1, 0, 0.0, 0.0)])
