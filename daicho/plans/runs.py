"""Track a job run's metrics and status, and record it in the ledger."""

from __future__ import annotations

import json
import logging
import time
from dataclasses import asdict, dataclass, field
from datetime import date, datetime, timedelta
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, concat_ws, from_json, get, inline, lit

from daicho.functions.error_documents import parse_error_entries, serialize_errors
from daicho.operators.ids import generate_bucketed_id
from daicho.schemas import FAILED, RUNS, SUCCEEDED
from daicho.session import run_concurrently, create_local_df
from daicho.storage.store import Store
from daicho.storage.table import Version

log = logging.getLogger(__name__)

_NOTES_SCHEMA = """master_rows bigint, refused_adds bigint,
            stages array<struct<stage: string, items: bigint, size_bytes: bigint, seconds: double>>"""


class RunFailure(Exception):
    """Raised when the input cannot be processed. ``errors`` holds one error document entry per error type.

    ``details`` has one row per problem to fix, with a subset of the columns of the store's failures table.
    """

    def __init__(self, *errors: dict[str, Any], details: DataFrame | None = None):
        super().__init__(serialize_errors(errors))
        self.errors = list(errors)
        self.details = details

    @classmethod
    def of_files(cls, stage: str, files: DataFrame) -> RunFailure:
        """Create a ``stage`` failure from ``files``, which have a source, a name, a ``problem`` and its ``reason``."""
        first_file = F.min(concat_ws("/", "source_system", "file_name")).alias("file")
        error_counts = files.groupBy(col("problem").alias("message"), "reason").agg(
            first_file, F.count("*").alias("count")
        )
        return cls(
            *(
                {"stage": stage, **row.asDict()}
                for row in sorted(error_counts.collect())
            ),
            details=files,
        )


@dataclass(frozen=True)
class Stage:
    stage: str
    items: int
    size_bytes: int | None
    seconds: float


@dataclass
class Run:
    """The state and metrics of one run. Timestamps are UTC; ``status`` is empty until the run has finished."""

    run_id: int
    source_system: str
    mode: str
    version_date: date
    started_at: datetime
    finished_at: datetime | None = None
    landed_rows: int = 0
    master_rows: int | None = None
    refused_adds: int = 0
    stages: list[Stage] = field(default_factory=list)
    errors: list[dict[str, Any]] = field(default_factory=list)

    def __post_init__(self) -> None:
        self._clock_at_start = self._clock_at_lap = time.monotonic()

    @property
    def status(self) -> str:
        if self.finished_at is None:
            return ""
        return FAILED if self.errors else SUCCEEDED

    def note_stages(self, size_bytes: int | None = None, **item_counts: int) -> None:
        """Record metrics for the stages that just finished. Stages that ran as one step all get that step's duration."""
        step_start, self._clock_at_lap = self._clock_at_lap, time.monotonic()
        for name, count in item_counts.items():
            self.stages.append(
                Stage(name, count, size_bytes, self._clock_at_lap - step_start)
            )
            log.info(
                "run %d: %s, %d items in %.1f s",
                self.run_id,
                name,
                count,
                self.stages[-1].seconds,
            )

    def finish(self, master_rows: int, failure: RunFailure | None = None) -> None:
        """Mark the run as finished. A failed run reports zero landed rows because its lines are discarded."""
        if failure:
            self.errors, self.landed_rows = failure.errors, 0
        self.master_rows = master_rows
        self.finished_at = self.started_at + timedelta(
            seconds=time.monotonic() - self._clock_at_start
        )

    def ledger_row(self) -> dict[str, Any]:
        """Return the run as a ledger row, with its metrics serialized as JSON in ``notes``."""
        notes = {
            "master_rows": self.master_rows,
            "refused_adds": self.refused_adds,
            "stages": [asdict(stage) for stage in self.stages],
        }
        return {
            "run_id": self.run_id,
            "source_system": self.source_system,
            "version_date": self.version_date,
            "mode": self.mode,
            "started_at": self.started_at,
            "finished_at": self.finished_at,
            "status": self.status,
            "landed_rows": self.landed_rows,
            "notes": json.dumps(notes),
            "errors": serialize_errors(self.errors),
        }


def next_run_id(store: Store) -> int:
    """Return one more than the highest run id in the ledger or in the master's version metadata."""
    versions = [store.master.live, *store.master.backups]
    version_run_ids = [
        version.facts.get("run", version.facts).get("run_id", 0) for version in versions
    ]
    return max([store.runs.last_id if store.runs.exists() else 0, *version_run_ids]) + 1


def record_run(store: Store, run: Run) -> None:
    """Append the run, then its fetched files, to the ledger tables that exist in the store."""
    if not store.runs.exists():
        return
    run_part, file_part = run_concurrently(
        store.spark,
        lambda: _build_run_row(store, run.ledger_row()),
        lambda: _build_file_rows(store, run.run_id),
    )
    store.runs.extend(run_part)
    if file_part:
        store.files.extend(file_part)


def recover_ledger(store: Store) -> None:
    """Backfill the ledger if the last run was interrupted after publishing the master.

    The master and the ledger are committed separately, so each master version stores the
    ledger row of the run that built it.
    """
    if not store.runs.exists():
        return
    published_run = store.master.live.facts.get("run")
    if published_run and published_run["run_id"] > store.runs.last_id:
        log.warning(
            "run %d switched the master but was not recorded; recording it now",
            published_run["run_id"],
        )
        timestamps = {
            name: datetime.fromisoformat(published_run[name])
            for name in ("started_at", "finished_at")
        }
        row = {
            **published_run,
            **timestamps,
            "version_date": date.fromisoformat(published_run["version_date"]),
        }
        store.runs.extend(_build_run_row(store, row))
    if file_part := _build_file_rows(store, store.runs.last_id):
        store.files.extend(file_part)


def with_run_metrics(runs: DataFrame) -> DataFrame:
    """Add ``master_rows``, ``refused_adds``, ``stages`` and ``failed_stage`` to rows that this job recorded."""
    return runs.select(
        "*",
        inline(array(from_json("notes", _NOTES_SCHEMA))),
        get(parse_error_entries(col("errors")), 0)["stage"].alias("failed_stage"),
    )


def _build_run_row(store: Store, row: dict[str, Any]) -> Version:
    return store.runs.build(create_local_df(store.spark, [row], RUNS.schema))


def _build_file_rows(store: Store, run_id: int) -> Version | None:
    """Build the ledger rows for the files that ``run_id`` fetched, or return None if there is nothing to add."""
    fetched = store.fetched.live
    if fetched.facts.get("run_id") != run_id or not store.files.exists():
        return None
    if store.files.live.facts.get("run_id") == run_id:
        return None
    file_id = generate_bucketed_id(
        ["source_uri", "archive_id"], store.files.last_id, fetched.rows
    )
    files = store.fetched.read(fetched).filter("size_bytes IS NOT NULL")
    return store.files.build(
        files.withColumns({"file_id": file_id, "run_id": lit(run_id)})
    ).noting(run_id=run_id)
