"""Test subword sampling: segmentation probabilities, determinism and round-trip decoding."""

import math
from collections import Counter

import pytest
from sentencepiece import SentencePieceProcessor

from daicho.llm import queries
from daicho.llm.pieces import decode_pieces, load_piece_model, sample_pieces
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_document_rows,
    collect_by_id,
    create_documents_df,
    generate_text,
    read_rows,
    with_conflicting_columns,
)
from tests.support import bag


@pytest.fixture(scope="module")
def model():
    return load_piece_model(queries.resolve_tokenizer_path(queries.PIECE_MODEL))


def all_segmentations(text_bytes, piece_to_id):
    if not text_bytes:
        yield ()
    for end in range(1, len(text_bytes) + 1):
        if text_bytes[:end] in piece_to_id:
            yield from (
                (piece_to_id[text_bytes[:end]], *rest)
                for rest in all_segmentations(text_bytes[end:], piece_to_id)
            )


@pytest.mark.parametrize(
    ("text", "alpha"), [("into", 0.0), ("a théory", 0.15), ("unrelated", 0.5)]
)
def test_samples_match_segmentation_distribution(spark, model, text, alpha):
    log_probs = model.log_probabilities
    piece_to_id = {
        model.surfaces[piece_id]: piece_id
        for piece_id, log_prob in enumerate(log_probs)
        if not math.isnan(log_prob)
    }
    weights = {
        ids: math.exp(alpha * log_probs[list(ids)].sum())
        for ids in all_segmentations(f" {text}".encode(), piece_to_id)
    }
    encoded_df = sample_pieces(
        spark.range(40_000).selectExpr("id AS doc_id", f"'{text}' AS text"),
        model,
        alpha,
    )
    sample_counts = Counter(map(tuple, encoded_df.toArrow()["piece_ids"].to_pylist()))
    assert len(sample_counts) > 5 and sample_counts.keys() <= weights.keys()
    for ids, weight in weights.items():
        expected = 40_000 * weight / sum(weights.values())
        assert abs(sample_counts[ids] - expected) < 5 * math.sqrt(expected) + 3


def test_sampling_depends_only_on_key_and_seed(spark, model):
    text = generate_text(0, 200)
    baseline = collect_by_id(
        sample_pieces(
            create_documents_df(spark, make_document_rows([text, text]), partitions=1),
            model,
        )
    )
    mixed_rows = make_document_rows([text]) * 2 + [
        {"doc_id": 5, "text": generate_text(seed, 50)} for seed in range(30)
    ]
    mixed_results = (
        sample_pieces(create_documents_df(spark, mixed_rows[::-1], partitions=2), model)
        .filter("doc_id = 0")
        .collect()
    )
    reseeded = collect_by_id(
        sample_pieces(
            create_documents_df(spark, make_document_rows([text])), model, seed=1
        )
    )
    assert [row.piece_ids for row in mixed_results] == [baseline[0]["piece_ids"]] * 2
    assert (
        baseline[1]["piece_ids"] != baseline[0]["piece_ids"] != reseeded[0]["piece_ids"]
    )


def test_edge_case_and_duplicate_rows_round_trip(spark, model):
    rows = make_document_rows([*EDGE_CASE_TEXTS, "a" * 20_000, " " * 100]) * 2 + [
        {"text": "no id"}
    ]
    encoded_df = sample_pieces(
        with_conflicting_columns(create_documents_df(spark, rows)), model, alpha=0.1
    )
    assert bag(decode_pieces(with_conflicting_columns(encoded_df), model)) == Counter(
        (row.get("doc_id"), row["text"]) for row in rows
    )
    assert bag(encoded_df.select("lossless")) == {(True,): len(rows)}
    assert bag(
        encoded_df.filter("doc_id < 2").selectExpr("doc_id", "array_size(piece_ids)")
    ) == {(0, None): 2, (1, 0): 2}


def test_decoding_skips_special_and_invalid_ids(spark, model):
    word_id = model.surfaces.index(b" word")
    encoded_df = spark.sql(
        f"SELECT 1 AS doc_id, array(1, {word_id}, NULL, -4, 99999, {word_id}, 2) AS piece_ids"
    )
    assert decode_pieces(encoded_df, model).first().text == "word word"


def test_sentencepiece_decodes_query_output_to_original_text(
    spark, corpus, no_documents
):
    processor = SentencePieceProcessor(
        model_file=queries.resolve_tokenizer_path(queries.PIECE_MODEL)
    )
    rows_by_id = collect_by_id(queries.sampled_pieces(spark, corpus))
    for row in read_rows(corpus):
        actual = rows_by_id[row["doc_id"]]
        ids = actual["piece_ids"] or []
        assert (
            processor.decode(ids) or "",
            actual["n_pieces"],
            actual["lossless"],
        ) == (row["text"] or "", len(ids), True)
    assert queries.sampled_pieces(spark, no_documents).count() == 0
