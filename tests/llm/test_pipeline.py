"""Test the corpus pipeline end to end, checking that each stage transforms the previous stage's output."""

from collections import Counter

import pytest

import corpus_pipeline
from daicho.llm import queries
from daicho.llm.pieces import decode_pieces, load_piece_model
from tests.llm.support import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_TEXTS,
    make_document_rows,
    create_documents_df,
    generate_text,
    with_conflicting_columns,
    words,
)
from tests.support import bag, collect_records

FOOTER = "Kalo miren tuso vela isno."
BODIES = [generate_text(seed, 120 + 3 * seed) for seed in range(90)]


@pytest.fixture(scope="module")
def stages(spark, tmp_path_factory):
    """Run the pipeline once and return the input rows keyed by stage name, along with the final DataFrame."""
    texts = [
        *(f"{body}\n{FOOTER}" if i % 4 == 0 else body for i, body in enumerate(BODIES)),
        *[
            BODIES[0],
            f"{BODIES[1]} Ka.",
            " | ".join(words(BODIES[2])),
            *EDGE_CASE_TEXTS,
        ],
    ]
    rows = [
        {**row, "source": [None, "a", "b"][row["doc_id"] % 3]}
        for row in make_document_rows(texts)
    ]
    folder = tmp_path_factory.mktemp("pipeline")
    docs_df = with_conflicting_columns(
        create_documents_df(spark, [*rows, rows[5], {}])
    ).selectExpr("*", "bigint(length(text)) AS n_chars")
    docs_df.write.parquet(str(folder / "documents.parquet"))
    stage_inputs = {}

    def wrap_stage(name, stage):
        def record_and_run(spark, input_df, sf_dir):
            stage_inputs[name] = collect_records(input_df)
            return stage(spark, input_df, sf_dir)

        return name, record_and_run

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(
            corpus_pipeline,
            "STAGES",
            [wrap_stage(*stage) for stage in corpus_pipeline.STAGES],
        )
        return stage_inputs, corpus_pipeline.run(spark, str(folder))


def ids(rows):
    return sorted(row["doc_id"] for row in rows)


def test_applies_quality_filter_then_line_dedup_then_document_dedup(stages):
    stage_inputs, _ = stages
    assert (
        ids(stage_inputs["line_dedup"])
        == ids(stage_inputs["near_duplicates"])
        == sorted([5, *range(92)])
    )
    assert sum(FOOTER in row["text"] for row in stage_inputs["line_dedup"]) == 23
    assert sorted(
        (row["doc_id"], row["text"]) for row in stage_inputs["source_mix"]
    ) == list(enumerate(BODIES))


def test_all_stages_except_last_preserve_columns(stages):
    stage_inputs, _ = stages
    for rows in stage_inputs.values():
        assert list(rows[0]) == list(stage_inputs["quality_rules"][0])
        assert {row[name] for row in rows for name in CONFLICTING_COLUMNS} == {"extra"}
        assert all(row["n_chars"] == len(row["text"]) for row in rows if row["text"])


def test_mix_meets_target_size_and_tokenized_output_round_trips(stages):
    stage_inputs, result_df = stages
    size_before, size_after = (
        sum(len(words(row["text"])) for row in stage_inputs[name])
        for name in ("source_mix", "sampled_pieces")
    )
    assert size_after == pytest.approx(1.5 * size_before, rel=0.02)
    decoded_df = decode_pieces(
        result_df, load_piece_model(queries.resolve_tokenizer_path(queries.PIECE_MODEL))
    )
    assert bag(decoded_df) == Counter(
        (row["doc_id"], row["text"]) for row in stage_inputs["sampled_pieces"]
    )


def test_empty_input_returns_no_rows(spark, no_documents):
    assert corpus_pipeline.run(spark, no_documents).count() == 0
