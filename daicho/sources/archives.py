"""ZIP archive extraction on the executors.

An archive is valid if it is a ZIP file with at least one ``*.csv`` member, and all such members extract
with the correct checksum. Lines end in CRLF or LF; the terminator is optional on a member's last line.
"""

from __future__ import annotations

import io
import sys
import zipfile
from collections.abc import Iterable, Iterator
from itertools import islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrays_zip, arrow_udf, expr, posexplode_outer
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

# Pickle this module's functions by value, so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

EMPTY, CORRUPT = "empty", "corrupt"
# Reasons for a corrupt archive. A truncated archive has no central directory, so it is reported as NOT_ZIP.
NOT_ZIP = "not_zip"
NO_CSV = "no_csv"
BAD_MEMBER = "bad_member"

BLOCK_BYTES = 64 * 1024
BATCH_BYTES = 1024 * 1024
MAX_BUFFERED_BYTES = 16 * 1024 * 1024

# Write materialized blocks in small row groups, so that many tasks can read one large archive in parallel.
BLOCK_FILE_OPTIONS = {
    "parquet.block.size": str(4 * 1024 * 1024),
    "parquet.enable.dictionary": "false",
}

# ``offsets`` has one entry per line in ``data``. So does ``garbled``, but only if some line is invalid UTF-8.
_BLOCK_SCHEMA = pa.schema(
    [
        ("member", pa.string()),
        ("problem", pa.string()),
        ("reason", pa.string()),
        ("first_line", pa.int64()),
        ("offsets", pa.list_(pa.int64())),
        ("garbled", pa.list_(pa.bool_())),
        ("data", pa.binary()),
    ]
)


class _Chunk(NamedTuple):
    """A line-aligned chunk of an archive member, beginning at byte offset ``start``."""

    member: str
    start: int
    data: bytes


def detect_archive_error(content: Column) -> Column:
    """Validate an archive's bytes and return ``empty`` or ``corrupt``, or null if it is valid."""

    @arrow_udf("string")
    def detect_errors(contents: pa.Array) -> pa.Array:
        return pa.array(
            [_classify_error(_open(item.as_py())[0]) for item in contents], pa.string()
        )

    return detect_errors(content)


def unzip(archives: DataFrame) -> DataFrame:
    """Replace each archive's ``content`` with line-aligned blocks extracted from its CSV members.

    A compressed stream is not splittable, so each archive is decompressed by a single task. That task does
    nothing else: the blocks are small enough to redistribute, and per-line processing happens downstream.
    Every member yields at least one block. An invalid archive yields one row with its ``problem`` and
    the specific ``reason``. The other columns of ``archives`` are passed through to each row.
    """
    passthrough_schema = archives.drop("content").schema
    return archives.mapInArrow(
        _unzip_batches,
        StructType([*passthrough_schema, *from_arrow_schema(_BLOCK_SCHEMA)]),
    )


def repartition_blocks(blocks: DataFrame) -> DataFrame:
    """Repartition unmaterialized blocks, so that a large archive's lines are spread across tasks."""
    return blocks.repartition("archive_id", "member", "first_line")


def explode_blocks(blocks: DataFrame) -> DataFrame:
    """Return one row per line, with ``line_no``, ``byte_offset`` and ``line_text`` (null if invalid UTF-8).

    A block with no lines is kept as one row with a null ``line_no``.
    """
    passthrough_columns = blocks.drop(
        "first_line", "offsets", "garbled", "data"
    ).columns
    line_texts = expr(
        r"slice(split(replace(string(data), '\r\n', '\n'), '\n'), 1, array_size(offsets))"
    )
    lines = arrays_zip(line_texts.alias("text"), "offsets", "garbled")
    return blocks.select(
        *passthrough_columns,
        "first_line",
        posexplode_outer(lines).alias("position", "line"),
    ).selectExpr(
        *passthrough_columns,
        "first_line + position AS line_no",
        "line.offsets AS byte_offset",
        "IF(line.garbled, NULL, line.text) AS line_text",
    )


def _open(content: bytes | None) -> tuple[str | None, Iterable[_Chunk]]:
    """Return ``(None, chunks)`` for a valid archive, or ``(reason, [])`` for an invalid one.

    A checksum can only be verified at the end of a member, so the whole archive is read before returning
    any chunks. An archive that is too large to buffer is decompressed a second time.
    """
    if not content:
        return EMPTY, []
    reason = NOT_ZIP
    try:
        archive = zipfile.ZipFile(io.BytesIO(content))
        reason, chunks = BAD_MEMBER, _inflate(archive)
        buffered_chunks = list(islice(chunks, MAX_BUFFERED_BYTES // BLOCK_BYTES))
        overflow_count = sum(1 for _ in chunks)
    except MemoryError:
        raise
    except Exception:
        # Corrupt data raises many unrelated exception types, depending on the codec and where the corruption is.
        return reason, []
    if not buffered_chunks:
        return NO_CSV, []
    return None, _inflate(archive) if overflow_count else buffered_chunks


def _classify_error(reason: str | None) -> str | None:
    return reason if reason in (None, EMPTY) else CORRUPT


def _inflate(archive: zipfile.ZipFile) -> Iterator[_Chunk]:
    for member in archive.infolist():
        if not member.filename.lower().endswith(".csv"):
            continue
        with archive.open(member) as stream:
            start_offset = 0
            while data := stream.read(BLOCK_BYTES) + stream.readline():
                yield _Chunk(member.filename, start_offset, data)
                start_offset += len(data)
            if not start_offset:
                yield _Chunk(member.filename, 0, b"")


def _iter_blocks(content: bytes | None) -> Iterator[dict]:
    reason, chunks = _open(content)
    if reason:
        yield {"problem": _classify_error(reason), "reason": reason, "data": b""}
    next_line = 1
    for member, start_offset, data in chunks:
        first_line = next_line if start_offset else 1
        is_line_start = np.frombuffer(b"\n" + data, np.uint8)[:-1] == ord("\n")
        offsets = start_offset + np.flatnonzero(is_line_start)
        invalid_utf8 = (
            [] if _is_utf8(data) else [not _is_utf8(line) for line in io.BytesIO(data)]
        )
        yield {
            "member": member,
            "first_line": first_line,
            "offsets": offsets,
            "garbled": invalid_utf8,
            "data": data,
        }
        next_line = first_line + len(offsets)


def _is_utf8(data: bytes) -> bool:
    try:
        data.decode()
    except UnicodeDecodeError:
        return False
    return True


def _unzip_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        passthrough = batch.drop_columns("content")
        row_indices, blocks, buffered_bytes = [], [], 0
        for row_index, content in enumerate(batch["content"]):
            for block in _iter_blocks(content.as_py()):
                row_indices.append(row_index)
                blocks.append(block)
                buffered_bytes += len(block["data"])
                if buffered_bytes >= BATCH_BYTES:
                    yield _build_block_batch(passthrough, row_indices, blocks)
                    row_indices, blocks, buffered_bytes = [], [], 0
        if blocks:
            yield _build_block_batch(passthrough, row_indices, blocks)


def _build_block_batch(
    passthrough: pa.RecordBatch, row_indices: list[int], blocks: list[dict]
) -> pa.RecordBatch:
    columns = (
        passthrough.take(row_indices).columns
        + pa.RecordBatch.from_pylist(blocks, _BLOCK_SCHEMA).columns
    )
    return pa.record_batch(
        columns, names=passthrough.schema.names + _BLOCK_SCHEMA.names
    )
