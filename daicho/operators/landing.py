"""Parse CSV lines into typed rows and report invalid lines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    isnull,
    lit,
    sort_array,
    struct,
    when,
)

from daicho.functions.csv_dialect import is_valid_line, get_line_error, split_lines
from daicho.functions.error_documents import LOAD, errors_to_json
from daicho.operators.ordered import slice_by_position, with_running_aggregates
from daicho.schemas import FAILED, SUCCEEDED

LINE_ENDING_BYTES = len(b"\r\n")


def parse_lines(lines: DataFrame, *passthrough_columns: str) -> DataFrame:
    """Parse each valid ``line_text`` into the 15 typed feed columns, preceded by ``passthrough_columns``."""
    return split_lines(
        lines.filter(is_valid_line(col("line_text"))), *passthrough_columns
    )


def find_invalid_lines(lines: DataFrame) -> DataFrame:
    """Return the lines that ``parse_lines`` rejects, each with its first error in ``fault``."""
    text = col("line_text")
    return lines.filter(~is_valid_line(text)).withColumn("fault", get_line_error(text))


def locate_invalid_lines(lines: DataFrame) -> DataFrame:
    """Return the invalid lines with their ``byte_offset``. If missing, it is computed assuming CRLF line endings.

    Valid lines contribute only their length, so their text is not shuffled.
    """
    if "byte_offset" in lines.columns:
        invalid_lines = find_invalid_lines(lines)
    else:
        checked_lines = lines.withColumn(
            "fault", get_line_error(col("line_text"))
        ).selectExpr(
            "file_path",
            "line_no",
            "fault",
            f"octet_length(line_text) + {LINE_ENDING_BYTES} AS line_bytes",
            "IF(fault IS NULL, NULL, line_text) AS line_text",
        )
        invalid_lines = with_running_aggregates(
            checked_lines,
            ["file_path"],
            ["line_no"],
            sums={"byte_offset": col("line_bytes")},
            slices=slice_by_position("line_no"),
        ).filter("fault IS NOT NULL")
    return invalid_lines.select(
        "file_path", "line_no", "byte_offset", "fault", "line_text"
    )


def summarize_load_errors(lines: DataFrame) -> DataFrame:
    """Return each file's ``status`` and an error document with one entry per error type."""
    error_entry = struct(
        lit(LOAD).alias("stage"),
        F.min("line_no").alias("line"),
        F.min("byte_offset").alias("offset"),
        count("*").alias("count"),
        col("fault").alias("message"),
    )
    errors_by_file = (
        locate_invalid_lines(lines)
        .groupBy("file_path", "fault")
        .agg(error_entry.alias("entry"))
        .groupBy("file_path")
        .agg(sort_array(collect_list("entry")).alias("entries"))
    )
    return (
        lines.select("file_path")
        .distinct()
        .join(errors_by_file, "file_path", "left")
        .select(
            "file_path",
            when(isnull("entries"), SUCCEEDED).otherwise(FAILED).alias("status"),
            errors_to_json(col("entries")).alias("errors"),
        )
    )
