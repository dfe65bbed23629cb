"""Read-only reports on a store populated by the sync job. The store is their only input."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from daicho.operators.health import audit_runs
from daicho.operators.ledger import (
    count_errors,
    list_run_files,
    compute_run_metrics,
    search_runs,
    trace_row_lineage,
)
from daicho.plans.publish import read_statistics
from daicho.storage.store import Store


def summarize_runs(store: Store) -> DataFrame:
    """Return each run's status, file totals, rejected key count, and the number of live master rows it last wrote."""
    aggregates_by_table = {
        store.files: ["count(*) AS file_count", "sum(size_bytes) AS total_bytes"],
        store.refused: ["count(*) AS refused_keys"],
        store.master: ["count(*) AS live_rows"],
    }
    summary = store.runs.read().select("run_id", "mode", "version_date", "status")
    for table, aggregates in aggregates_by_table.items():
        summary = summary.join(
            table.read().groupBy("run_id").agg(*map(expr, aggregates)), "run_id", "left"
        )
    return summary.fillna(0)


# Every report takes the store. ``run_history`` also accepts the filters of ``search_runs``.
STORE_REPORTS: dict[str, Callable[..., DataFrame]] = {
    "run_summary": summarize_runs,
    "run_history": lambda store, **filters: search_runs(store.runs.read(), **filters),
    "run_files": lambda store: list_run_files(store.runs.read(), store.files.read()),
    "run_metrics": lambda store: compute_run_metrics(
        store.runs.read(), store.files.read()
    ),
    "run_error_breakdown": lambda store: count_errors(store.runs.read()),
    "row_lineage": lambda store: trace_row_lineage(
        store.master.read(), store.runs.read(), store.files.read()
    ),
    "ledger_audit": lambda store: audit_runs(store.runs.read(), store.files.read()),
    "refused_adds": lambda store: store.refused.read(),
    "rejected_lines": lambda store: store.rejected.read(),
    "failure_details": lambda store: store.failures.read(),
    "master_statistics": lambda store: read_statistics(store.master),
}
