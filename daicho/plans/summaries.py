"""Compact incremental summaries of landed changes, so a new month does not require rescanning earlier ones."""

from __future__ import annotations

from pyspark.sql import DataFrame

from daicho.operators.estimates import (
    estimate_changed_addresses,
    sketch_changed_addresses,
)
from daicho.schemas import BYTES, DATE, LONG, TEXT, TableSpec, required
from daicho.storage.table import Table

CHANGE_SKETCHES = TableSpec(
    "change_sketches",
    (
        *required(TEXT, "prefecture"),
        *required(DATE, "version_date"),
        *required(LONG, "row_count"),
        *required(BYTES, "sketch"),
    ),
)


def update_summaries(new_changes: DataFrame, root: str, batch_id: int) -> DataFrame:
    """Append sketches of newly landed changes and return the estimates over all sketches under ``root``.

    ``batch_id`` must increase monotonically, like a run id. Replaying a batch is idempotent.
    """
    sketches = Table(new_changes.sparkSession, root, CHANGE_SKETCHES).create()
    sketches.append_once(sketch_changed_addresses(new_changes), batch_id)
    return estimate_changed_addresses(sketches.read())
