"""Helper functions and SQL fragments shared across queries."""

from __future__ import annotations

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from daicho.schemas import (
    ADDRESS_COLUMNS,
    CHANGES,
    KEY_COLUMNS,
    READING_COLUMNS,
    TOWN_COLUMNS,
    TableSpec,
)
from daicho.session import run_concurrently
from daicho.sources.tables import read_table
from daicho.storage.scratch import scratch_folder
from daicho.storage.store import Store
from daicho.storage.table import Table

# The first month not yet applied to the master table in the data directory.
FIRST_MONTH = date(2025, 8, 1)


def scratch_root(spark: SparkSession) -> str:
    """Return a new scratch directory for a query's output tables."""
    return scratch_folder(spark, "store").path


def create_seeded_store(spark: SparkSession, data_dir: str, *specs: TableSpec) -> Store:
    """Create a scratch store and seed the tables in ``specs`` from ``data_dir``."""
    store = Store(spark, scratch_root(spark)).set_up()

    def seed_table(table: Table) -> None:
        table.append(read_table(spark, data_dir, table.spec))

    run_concurrently(
        spark,
        *(
            partial(seed_table, table)
            for table in store.tables()
            if table.spec in specs
        ),
    )
    return store


def read_earliest_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the earliest month's landed changes, filtering on a literal to allow predicate pushdown."""
    changes = read_table(spark, data_dir, CHANGES)
    return changes.filter(
        col("version_date") == lit(changes.agg(F.min("version_date")).first()[0])
    )


def with_old_id(
    master: DataFrame, max_existing_id: int, *extra_columns: str
) -> DataFrame:
    """Select the addresses with ``id`` and ``old_id``, which is ``id`` for pre-existing rows and null otherwise."""
    return master.selectExpr(
        "id",
        f"IF(id <= {max_existing_id}, id, NULL) AS old_id",
        *ADDRESS_COLUMNS,
        *extra_columns,
    )


SQL_KEY, SQL_TOWN, SQL_READINGS, SQL_ADDRESS = (
    ", ".join(columns)
    for columns in (KEY_COLUMNS, TOWN_COLUMNS, READING_COLUMNS, ADDRESS_COLUMNS)
)

# Opens a WITH clause with CTEs for the changes (months numbered from 1), non-conflicting adds and deletes.
WITH_CHANGES = f"""
WITH RECURSIVE
snapshot AS (SELECT *, zip_code7 AS postal_code FROM landed_full),
changes AS (
    SELECT *, zip_code7 AS postal_code, dense_rank() OVER (ORDER BY version_date) AS step FROM landed_changes),
adds AS (
    SELECT * FROM (SELECT DISTINCT step, version_date, {SQL_ADDRESS} FROM changes WHERE kind = 'add')
    QUALIFY count(*) OVER (PARTITION BY step, {SQL_KEY}) = 1),
dels AS (SELECT DISTINCT step, version_date, {SQL_KEY} FROM changes WHERE kind = 'del'),
decisions AS (
    SELECT * FROM adds ANTI JOIN dels USING (step, {SQL_KEY}) UNION ALL BY NAME SELECT * FROM dels)"""

# Extends WITH_CHANGES with a recursive CTE for the master after each month. Step 0 is the initial master.
WITH_MASTERS = f"""{WITH_CHANGES},
masters AS (
    SELECT 0::BIGINT AS step, id AS old_id, {SQL_ADDRESS} FROM postal_codes
    UNION ALL
    SELECT * FROM (
        SELECT coalesce(a.step, m.step + 1) AS step, old_id, postal_code,
            {", ".join(f"coalesce(a.{name}, m.{name})" for name in READING_COLUMNS)}, {SQL_TOWN}
        FROM masters m
        FULL JOIN (SELECT * FROM adds WHERE step = (SELECT max(step) + 1 FROM masters)) a USING ({SQL_KEY}))
    ANTI JOIN dels USING (step, {SQL_KEY})
    WHERE step <= (SELECT max(step) FROM changes)),
caught_up AS (SELECT * FROM masters WHERE step = (SELECT coalesce(max(step), 0) FROM changes))"""

# Opens a WITH clause that computes each line's byte offset, unquoted fields and first validation error.
WITH_LINES = """
WITH
split AS (
    SELECT *, regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^",]*),', 1) AS raw,
        (sum(strlen(line_text) + 2) OVER (PARTITION BY file_path ORDER BY line_no)
            - strlen(line_text) - 2)::BIGINT AS byte_offset
    FROM feed_lines),
lines AS (
    SELECT *, [IF(starts_with(f, '"'), replace(f[2:-2], '""', '"'), f) FOR f IN raw] AS field,
        CASE WHEN array_to_string(raw, ',') <> line_text THEN 'quoting'
             WHEN len(raw) <> 15 THEN 'field_count'
             WHEN list_contains(raw, '') THEN 'null_field'
             WHEN NOT list_has_all(['0', '1'], field[10:13]) THEN 'flag'
             WHEN length(field[3]) <> 7 THEN 'code_length' END AS fault
    FROM split)"""
