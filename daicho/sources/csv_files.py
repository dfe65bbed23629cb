"""Uncompressed CSV files in the feed's dialect. Unlike archives they are splittable, so a file can be any size."""

from __future__ import annotations

import hashlib
from codecs import BOM_UTF8
from collections.abc import Iterator
from itertools import groupby, pairwise

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    count_if,
    lit,
    monotonically_increasing_id,
    octet_length,
    regexp_replace,
    try_validate_utf8,
)

from daicho.functions.csv_dialect import format_line, is_valid_line
from daicho.operators.ordered import with_running_aggregates
from daicho.storage.folders import Folder
from daicho.storage.scratch import materialize, observe

CSV_GLOB = "*.[cC][sS][vV]"

_FILE_COLUMNS = ["file_path", "file_size", "file_modification_time"]


def read_csv_lines(
    spark: SparkSession,
    path: str,
    pattern: str = CSV_GLOB,
    scratch: Folder | None = None,
) -> DataFrame:
    """Read the files at ``path`` that match the glob ``pattern``, with one row per line.

    Returns ``file_path``, ``line_no``, ``byte_offset`` and ``line_text`` (null if invalid UTF-8). Lines end in
    CRLF or LF. They are numbered within each file split, then offset by the totals of the preceding splits.
    The lines are materialized between these steps, because a second scan might use different split boundaries.
    """
    raw_lines = spark.read.options(
        lineSep="\n", recursiveFileLookup=True, pathGlobFilter=pattern
    ).text(path)
    materialized_lines = materialize(
        raw_lines.select(
            col("_metadata.file_path").alias("file_path"),
            col("_metadata.file_block_start").alias("split"),
            monotonically_increasing_id().alias("position"),
            (octet_length("value") + 1).alias("line_bytes"),
            regexp_replace(try_validate_utf8("value"), r"\r\z", "").alias("line_text"),
        ),
        scratch,
    )
    numbered_lines = with_running_aggregates(
        materialized_lines,
        ["file_path"],
        ["position"],
        sums={"lines_before": lit(1), "byte_offset": col("line_bytes")},
        slices=col("split"),
    )
    return numbered_lines.selectExpr(
        "file_path", "lines_before + 1 AS line_no", "byte_offset", "line_text"
    )


def hash_text_files(lines: DataFrame) -> DataFrame:
    """Return the path, size, modification time and ``hash_sha256`` of each file in an LF-delimited text scan.

    Hashing is sequential, so each file's lines stream through one task in order, without buffering the whole file.
    """

    def split_by_file(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            run_ends = pc.run_end_encode(batch["file_path"]).run_ends.to_pylist()
            yield from (batch[start:end] for start, end in pairwise([0, *run_ends]))

    def hash_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, file_chunks in groupby(
            split_by_file(batches), key=lambda chunk: chunk["file_path"][0].as_py()
        ):
            # The scan strips any BOM and trailing line feed, so infer their presence from the file size.
            plain_hash = hashlib.sha256()
            bom_hash = hashlib.sha256(BOM_UTF8)
            size = 0
            separator = b""
            for chunk in file_chunks:
                data = separator + b"\n".join(chunk["line"].to_pylist())
                plain_hash.update(data)
                bom_hash.update(data)
                size, separator = size + len(data), b"\n"
            bom_count, trailing_lf_count = divmod(
                chunk["file_size"][0].as_py() - size, len(BOM_UTF8)
            )
            if {bom_count, trailing_lf_count} - {0, 1}:
                raise ValueError(
                    f"{chunk['file_path'][0]} is compressed, or changed while it was read"
                )
            file_hash = bom_hash if bom_count else plain_hash
            file_hash.update(b"\n" * trailing_lf_count)
            yield chunk.select(_FILE_COLUMNS)[:1].append_column(
                "hash_sha256", [file_hash.hexdigest()]
            )

    indexed = lines.select(
        *(f"_metadata.{name}" for name in (*_FILE_COLUMNS, "file_block_start")),
        monotonically_increasing_id().alias("position"),
        col("value").cast("binary").alias("line"),
    )
    ordered = indexed.repartition("file_path").sortWithinPartitions(
        "file_path", "file_block_start", "position"
    )
    return ordered.mapInArrow(
        hash_partition,
        indexed.select(*_FILE_COLUMNS, lit("").alias("hash_sha256")).schema,
    )


def write_csv_files(df: DataFrame, path: str) -> int:
    """Write the feed columns of ``df`` in the publisher's CSV format to a new directory of part files.

    Returns the number of rows that cannot be loaded back, such as those with a line break in a name.
    """
    line = col("line")
    invalid_count = count_if(~is_valid_line(line) | line.contains("\n"))
    lines, observation = observe(
        df.select(format_line().alias("line")), {"unloadable": invalid_count}
    )
    # Spark's CSV writer does not support per-column quoting, so write preformatted lines as text.
    lines.write.text(path, lineSep="\r\n")
    return observation.get["unloadable"]
