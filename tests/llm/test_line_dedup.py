"""Test that line deduplication drops lines meeting the document frequency threshold and preserves all other data."""

from collections import Counter

import pytest

from daicho.llm import queries
from daicho.llm.line_dedup import (
    drop_common_lines,
    build_line_index,
    without_common_lines,
)
from tests.llm.support import (
    CONFLICTING_COLUMNS,
    make_document_rows,
    collect_by_id,
    create_documents_df,
    query_duckdb_by_id,
    with_conflicting_columns,
)
from tests.support import bag

# (input text, expected text with min_documents=3, input line count, dropped line count)
CASES = [
    ("Menu\nfirst\n\nÉté", "first\n\nÉté", 4, 1),
    ("second\n \tMENU\r\n\nété", "second\n\nété", 4, 1),
    ("menu\nmenu", "", 2, 2),
    ("twice\ntwice\ntwice\n\nété\n", "twice\ntwice\ntwice\n\nété\n", 6, 0),
    ("twice\nme nu\n menu", "twice\nme nu\n menu", 3, 0),
    ("x" * 3_000_000 + "\nmenu", "x" * 3_000_000, 2, 1),
    ("", "", 1, 0),
    (None, None, 1, 0),
]


@pytest.mark.parametrize("broadcast_bytes", [1 << 20, 0], ids=["broadcast", "routed"])
def test_drops_lines_at_or_above_threshold(spark, broadcast_bytes):
    docs_df = with_conflicting_columns(
        create_documents_df(spark, make_document_rows([text for text, *_ in CASES]))
    ).selectExpr("*", "'old' AS n_lines")
    rows_by_id = collect_by_id(
        drop_common_lines(docs_df, min_documents=3, broadcast_bytes=broadcast_bytes)
    )
    for doc_id, (_, *expected) in enumerate(CASES):
        assert [
            rows_by_id[doc_id][name] for name in ("text", "n_lines", "n_dropped")
        ] == expected
        assert {rows_by_id[doc_id][name] for name in CONFLICTING_COLUMNS} == {"extra"}


def test_duplicate_and_null_id_rows_count_as_documents(spark):
    docs_df = create_documents_df(
        spark, [{"doc_id": 1, "text": "a\nb"}] * 2 + [{"text": "a\nc"}]
    ).selectExpr("*", "7 AS n_lines")
    cleaned_df = without_common_lines(docs_df, min_documents=3)
    assert cleaned_df.dtypes == docs_df.dtypes
    assert bag(cleaned_df.select("doc_id", "text", "n_lines")) == Counter(
        [(1, "b", 7), (1, "b", 7), (None, "c", 7)]
    )


def test_deduplicates_new_documents_against_existing_index(spark):
    index = build_line_index(
        create_documents_df(
            spark,
            make_document_rows([f"footer\nline {doc_id}" for doc_id in range(500)]),
        )
    )
    new_docs_df = create_documents_df(
        spark,
        make_document_rows(
            [f"other {doc_id}\nFooter\nline 1" for doc_id in range(500)]
        ),
    )
    rows_by_id = collect_by_id(drop_common_lines(new_docs_df, index=index))
    assert all(
        row["text"] == f"other {doc_id}\nline 1" for doc_id, row in rows_by_id.items()
    )


def test_rejects_threshold_above_max_stored_count(spark):
    with pytest.raises(ValueError, match="min_documents"):
        drop_common_lines(create_documents_df(spark, []), min_documents=100_000)


def test_query_matches_reference_sql(spark, corpus, no_documents):
    expected = query_duckdb_by_id(corpus, queries.KEPT_LINES_SQL)
    assert collect_by_id(queries.line_dedup(spark, corpus)) == expected
    assert any(row["n_dropped"] for row in expected.values())
    assert queries.line_dedup(spark, no_documents).count() == 0
