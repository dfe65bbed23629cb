"""Remove boilerplate lines shared by many documents, such as menus, footers and notices.

Texts are split on line feeds. Each line is keyed by a 64-bit hash of its trimmed, ASCII-lowercased content. Only
the hashes are shuffled for counting; documents then probe the resulting index, which avoids a join on lines.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from daicho.llm.arrays import (
    flatten_bytes,
    hash_spans,
    to_list_array,
    null_unless,
    lengths_to_offsets,
    segment_sums,
)
from daicho.llm.counting import count_keys, estimate_num_shards, count_text_bytes
from daicho.llm.perfect_hash import MAX_COUNT, build_table, probe_counts
from daicho.llm.sharded_index import BROADCAST_BYTES, ShardedIndex, write_index
from daicho.llm.tasks import select_id_and_text
from daicho.llm.words import WHITE_SPACE

# Low estimate of text bytes per distinct line; used only to size shards.
BYTES_PER_LINE = 32

_METRIC_COLUMNS = ("n_lines", "n_dropped")


def build_line_index(docs: DataFrame) -> ShardedIndex:
    """Build an index from each non-blank line's key to the number of rows in ``docs`` that contain it."""
    docs = select_id_and_text(docs)
    num_shards = estimate_num_shards(count_text_bytes(docs) / BYTES_PER_LINE)
    shard_table = count_keys(
        docs,
        lambda chunk: _LineBatch(chunk["text"]).once_per_text(),
        num_shards,
        lambda keys, counts: {"cells": build_table(keys, counts)},
        "cells binary",
    )
    return write_index(shard_table, num_shards, probe_counts)


def drop_common_lines(
    docs: DataFrame,
    min_documents: int = 10,
    index: ShardedIndex | None = None,
    broadcast_bytes: int = BROADCAST_BYTES,
) -> DataFrame:
    """Remove every line whose key appears in at least ``min_documents`` documents.

    All columns are kept, and ``n_lines`` (before filtering) and ``n_dropped`` are added, replacing any existing
    columns with those names. Blank lines are always kept. A null or empty text counts as one blank line and is
    unchanged; a text that loses all its lines becomes empty. Duplicate rows count as separate documents. Document
    frequencies come from ``docs`` unless an ``index`` of another corpus is given. Lines may be of any length, and
    empty input returns no rows.
    """
    docs = docs.drop(*_METRIC_COLUMNS)
    return _filter_common_lines(docs, min_documents, index, broadcast_bytes).toDF(
        *docs.columns, *_METRIC_COLUMNS
    )


def without_common_lines(docs: DataFrame, min_documents: int = 10) -> DataFrame:
    """Like ``drop_common_lines``, but return exactly the columns of ``docs``."""
    return (
        _filter_common_lines(docs, min_documents, None, BROADCAST_BYTES)
        .drop(*_METRIC_COLUMNS)
        .toDF(*docs.columns)
    )


def _filter_common_lines(
    docs: DataFrame,
    min_documents: int,
    index: ShardedIndex | None,
    broadcast_bytes: int,
) -> DataFrame:
    """Remove common lines and return the input columns, renamed to avoid collisions, followed by the metrics."""
    if not 1 <= min_documents <= MAX_COUNT:
        raise ValueError(f"min_documents must be between 1 and {MAX_COUNT}")
    renamed_docs = docs.toDF(
        *(
            "text" if name.lower() == "text" else f"_{i}"
            for i, name in enumerate(docs.columns)
        )
    )

    def build_output(
        chunk: pa.RecordBatch, line_batch: _LineBatch, doc_counts: np.ndarray
    ) -> pa.RecordBatch:
        keep_mask = ~line_batch.filled
        keep_mask[line_batch.filled] = doc_counts < min_documents
        n_lines = np.diff(line_batch.offsets)
        n_kept = segment_sums(keep_mask, line_batch.offsets)
        filtered_texts = pc.binary_join(
            to_list_array(
                line_batch.lines.filter(keep_mask), lengths_to_offsets(n_kept)
            ),
            "\n",
        )
        columns = dict(zip(chunk.column_names, chunk.columns, strict=True))
        columns["text"] = null_unless(chunk["text"].is_valid(), filtered_texts)
        return pa.record_batch(
            {**columns, "n_lines": n_lines, "n_dropped": n_lines - n_kept}
        )

    def prepare_lookup(
        chunk: pa.RecordBatch,
    ) -> tuple[np.ndarray, Callable[[np.ndarray], pa.RecordBatch]]:
        line_batch = _LineBatch(chunk["text"])
        return line_batch.keys, partial(build_output, chunk, line_batch)

    schema = StructType(
        [
            *renamed_docs.schema.toNullable(),
            *StructType.fromDDL("n_lines long, n_dropped long"),
        ]
    )
    return (index or build_line_index(docs)).answer(
        renamed_docs, prepare_lookup, schema, broadcast_bytes
    )


class _LineBatch:
    """The lines in a batch of texts, with a mask of the non-blank lines (``filled``) and their hash ``keys``."""

    def __init__(self, texts: pa.Array):
        line_lists = pc.split_pattern(texts.fill_null(""), "\n")
        self.lines = line_lists.flatten()
        self.offsets = lengths_to_offsets(line_lists.value_lengths().to_numpy())
        data, byte_offsets = flatten_bytes(
            pc.ascii_lower(pc.ascii_trim(self.lines, WHITE_SPACE))
        )
        lengths = np.diff(byte_offsets)
        self.filled = lengths > 0
        self.keys = hash_spans(
            data, byte_offsets[:-1][self.filled], lengths[self.filled]
        )

    def once_per_text(self) -> np.ndarray:
        text_indices = np.repeat(
            np.arange(len(self.offsets) - 1), np.diff(self.offsets)
        )[self.filled]
        order = np.argsort(self.keys, kind="stable")
        keys = self.keys[order]
        text_indices = text_indices[order]
        is_first = np.ones(len(keys), bool)
        is_first[1:] = (keys[1:] != keys[:-1]) | (text_indices[1:] != text_indices[:-1])
        return keys[is_first]
