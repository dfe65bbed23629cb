"""Queries that land extracted CSV lines and report rejected lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from daicho.operators.landing import summarize_load_errors
from daicho.plans.intake import land_lines, quarantine_lines
from daicho.queries.common import WITH_LINES, scratch_root
from daicho.schemas import FEED_FLAGS, LANDED, LINES
from daicho.sources.tables import read_table


def land_csv_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load valid lines into a typed table, leaving text values unchanged, and quarantine the rest."""
    landed_table, _ = land_lines(
        read_table(spark, data_dir, LINES), scratch_root(spark)
    )
    return landed_table.read()


_FIELDS_SQL = ", ".join(
    f"field[{position}]::{'BOOLEAN' if name in FEED_FLAGS else 'VARCHAR'} AS {name}"
    for position, name in enumerate(LANDED.columns, start=1)
)
LANDED_LINES_SQL = f"{WITH_LINES} SELECT file_path, line_no, {_FIELDS_SQL} FROM lines WHERE fault IS NULL"


def rejected_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid lines and return each with its position and first validation error."""
    return (
        quarantine_lines(read_table(spark, data_dir, LINES), scratch_root(spark))
        .read()
        .drop("run_id")
    )


REJECTED_LINES_SQL = f"""{WITH_LINES}
SELECT file_path, line_no, byte_offset, fault, line_text FROM lines WHERE fault IS NOT NULL
"""


def load_errors_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each file's load errors in the JSON format stored in the run ledger."""
    return summarize_load_errors(read_table(spark, data_dir, LINES))


LOAD_ERRORS_SQL = f"""{WITH_LINES},
faults AS (
    SELECT file_path, min(line_no) AS line, json_object('stage', 'load', 'line', min(line_no),
        'offset', arg_min(byte_offset, line_no), 'count', count(*), 'message', fault) AS entry
    FROM lines WHERE fault IS NOT NULL GROUP BY file_path, fault)
SELECT file_path, IF(count(entry) = 0, 'Succeeded', 'Failed') AS status,
    IF(count(entry) = 0, '{{}}', json_object('errors', list(entry ORDER BY line))::VARCHAR) AS errors
FROM (SELECT DISTINCT file_path FROM feed_lines) LEFT JOIN faults USING (file_path)
GROUP BY file_path
"""
