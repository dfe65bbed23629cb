"""Test sequence alignment against brute force, and license detection on realistically formatted text."""

import random
import textwrap
from itertools import combinations, pairwise

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from daicho.llm import queries
from daicho.llm.license_templates import TEMPLATES, Template
from daicho.llm.licenses import scan_licenses
from daicho.llm.patience import align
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

MIT = " ".join(TEMPLATES[0].text.split())
NOTICES = {
    "Released under the MIT License.": "MIT",
    "Licensed under the Apache License, Version 2.0.": "Apache-2.0",
    "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0",
    "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
    "All rights reserved.": "LicenseRef-all-rights-reserved",
}


def scan(spark, texts, **options):
    rows_by_id = collect_by_id(
        scan_licenses(
            with_conflicting_columns(
                create_documents_df(spark, make_document_rows(texts), partitions=1)
            ),
            **options,
        )
    )
    return [rows_by_id[doc_id] for doc_id in range(len(texts))]


def reference_lcs_length(left, right):
    return max(
        size
        for size in range(len(left) + 1)
        if set(combinations(left, size)) & set(combinations(right, size))
    )


@settings(database=None, deadline=None)
@given(st.text("abcdefgh", max_size=9), st.text("abcdefgh", max_size=9))
def test_alignment_is_common_subsequence_and_longest_for_unique_words(text, template):
    pairs = align(text, template)
    assert all(text[i] == template[j] for i, j in pairs)
    assert all(a[0] < b[0] and a[1] < b[1] for a, b in pairwise(pairs))
    assert bool(pairs) == bool(set(text) & set(template))
    text, template = list(dict.fromkeys(text)), list(dict.fromkeys(template))
    assert len(align(text, template)) == reference_lcs_length(text, template)


def test_repeated_words_are_aligned_between_anchors():
    assert align("x A y x y B x".split(), "A x B x".split()) == [
        (1, 0),
        (3, 1),
        (5, 2),
        (6, 3),
    ]


def test_detects_every_template_embedded_in_other_text(spark):
    texts = [
        f"{generate_text(1, 40)} The é of “{template.text.strip()}” and the {generate_text(2, 40)}"
        for template in TEMPLATES
    ]
    for template, text, row in zip(TEMPLATES, texts, scan(spark, texts), strict=True):
        (match,) = row["matches"]
        assert (row["license"], row["coverage"]) == (template.license, 1.0)
        assert text[match["start"] : match["end"]] == template.text.strip("\n./")


# The license texts are intentionally corrupted for this test.
def test_edits_reduce_coverage_and_scrambled_text_does_not_match(spark):
    tokens = MIT.split()
    commented = textwrap.indent(textwrap.fill(MIT.upper(), 50), " * ")
    edited = " ".join("thing" if i % 10 == 5 else word for i, word in enumerate(tokens))
    shuffled = " ".join(random.Random(0).sample(tokens, len(tokens)))
    interleaved = f" {generate_text(3, 9)} ".join(tokens)
    truncated = " ".join(tokens[: len(tokens) // 2])
    results = scan(
        spark,
        [
            commented,
            edited,
            shuffled,
            interleaved,
            truncated,
            "Released under the Other License.",
        ],
    )
    assert [row["license"] for row in results] == ["MIT", "MIT", None, None, None, None]
    assert [row["coverage"] for row in results[:3]] == [
        1.0,
        pytest.approx(0.9, abs=0.02),
        0.0,
    ]
    assert scan(spark, [truncated], min_coverage=0.4)[0]["coverage"] == pytest.approx(
        0.5, abs=0.02
    )


def test_reports_adjacent_matches_and_matches_at_end_of_long_text(spark):
    notice = "Released under the MIT License. "
    repeated_row, multi_license_row, long_text_row = scan(
        spark,
        [
            notice * 3,
            f"All rights reserved. {MIT}",
            f"{generate_text(4, 300_000)} {notice}",
        ],
    )
    assert [match["start"] for match in repeated_row["matches"]] == [
        0,
        len(notice),
        2 * len(notice),
    ]
    assert [match["license"] for match in multi_license_row["matches"]] == [
        "MIT",
        "LicenseRef-all-rights-reserved",
    ]
    assert long_text_row["license"] == "MIT"


def test_matches_do_not_span_documents_and_ties_break_by_template_order(spark):
    templates = [
        Template("first", "use it as you like"),
        Template("second", "Use it as you like!"),
    ]
    results = scan(
        spark,
        ["use it as", "you like", "use it as", "Use it as you like."],
        templates=templates,
    )
    assert [row["license"] for row in results] == [None, None, None, "first"]


def test_edge_case_and_duplicate_rows_have_no_license(spark, no_documents):
    rows = make_document_rows(EDGE_CASE_TEXTS) * 2 + [{}]
    result_df = scan_licenses(create_documents_df(spark, rows)).selectExpr(
        "license", "coverage", "size(matches)"
    )
    assert bag(result_df) == {(None, 0.0, 0): len(rows)}
    assert queries.license_scan(spark, no_documents).count() == 0


def test_query_detects_all_notices_without_false_positives(spark, corpus):
    rows_by_id = collect_by_id(queries.license_scan(spark, corpus))
    licenses_by_id = {
        doc_id: {match["license"] for match in row["matches"]}
        for doc_id, row in rows_by_id.items()
    }
    texts = {row["doc_id"]: row["text"] or "" for row in read_rows(corpus)}
    assert licenses_by_id == {
        doc_id: {license_id for notice, license_id in NOTICES.items() if notice in text}
        for doc_id, text in texts.items()
    }
    assert set().union(*licenses_by_id.values()) == set(NOTICES.values())
