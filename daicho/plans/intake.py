"""Ad hoc ingestion outside a job run: raw CSV lines, manually entered rows, and id assignment for a new snapshot."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from daicho.operators.ids import assign_ids
from daicho.operators.landing import locate_invalid_lines, parse_lines
from daicho.operators.quality import enforce_schema
from daicho.schemas import (
    FEED_FIELDS,
    FLAG,
    KEY_COLUMNS,
    LONG,
    TEXT,
    TableSpec,
    required,
)
from daicho.session import run_concurrently
from daicho.storage.scratch import materialize, passing_folder
from daicho.storage.store import REJECTED_LINES
from daicho.storage.table import Table, replace_table

LANDED_LINES = TableSpec(
    "landed_lines",
    required(TEXT, "file_path") + required(LONG, "line_no") + FEED_FIELDS,
)

ADDRESS_IDS = TableSpec(
    "address_ids",
    required(LONG, "id") + required(TEXT, *KEY_COLUMNS) + required(FLAG, "is_new"),
    identity="id",
)


def land_lines(lines: DataFrame, root: str) -> tuple[Table, Table]:
    """Parse ``lines`` and overwrite the landed and rejected lines tables under ``root``.

    Unlike a job run, this keeps the valid lines of a file that contains invalid ones. Retries are idempotent.
    """
    landed, rejected = run_concurrently(
        lines.sparkSession,
        lambda: replace_table(
            root, LANDED_LINES, parse_lines(lines, "file_path", "line_no")
        ),
        lambda: quarantine_lines(lines, root),
    )
    return landed, rejected


def quarantine_lines(lines: DataFrame, root: str) -> Table:
    """Overwrite the rejected lines table under ``root`` with the invalid rows of ``lines``."""
    return replace_table(
        root,
        REJECTED_LINES,
        locate_invalid_lines(lines).withColumn("run_id", lit(None)),
    )


def validate_and_store_rows(
    df: DataFrame, spec: TableSpec, root: str
) -> tuple[Table, Table]:
    """Validate rows against ``spec`` and write the accepted and rejected rows to separate tables."""
    with passing_folder(df.sparkSession, "screening") as temp_folder:
        # Sort by the filter column so that each of the two writes can skip the other's rows.
        validated = materialize(
            enforce_schema(df, spec).sortWithinPartitions("accepted"), temp_folder
        )
        accepted, rejected = run_concurrently(
            df.sparkSession,
            lambda: replace_table(
                root, f"{spec.name}_accepted", validated.filter("accepted")
            ),
            lambda: replace_table(
                root, f"{spec.name}_refused", validated.filter("NOT accepted")
            ),
        )
    return accepted, rejected


def register_ids(snapshot: DataFrame, master: DataFrame, root: str) -> Table:
    """Assign and store a surrogate id for each key in ``snapshot``.

    A key keeps its existing id from the master or the previous call. The table also stores a
    high-water mark of issued ids, so later calls never reuse the id of a removed key.
    """
    table = Table(master.sparkSession, root, ADDRESS_IDS).create()
    high_water_marks = [
        master.agg(F.max("id")).first()[0],
        table.live.facts.get("last_id"),
    ]
    last_id = max((mark for mark in high_water_marks if mark is not None), default=0)
    version = table.build(assign_ids(snapshot, master, table.read(), last_id))
    table.switch(version.noting(last_id=max(last_id, version.highest_id or last_id)))
    return table
