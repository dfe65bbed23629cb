"""The sync job: fetch, unzip, land, merge or overwrite, publish, record, clean up.

A run updates the master atomically, so a failed or interrupted run can simply be
retried. Concurrent runs on the same store are not supported.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import datetime
from enum import StrEnum
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, expr, lit, min_by

from daicho.functions.error_documents import APPLY, DOWNLOAD, LOAD, SWITCH, UNZIP
from daicho.functions.names import backup_name, resolve_data_month, run_file_names
from daicho.functions.times import as_utc
from daicho.operators.compare import compare_snapshots
from daicho.operators.deliveries import FILE_KEY
from daicho.operators.landing import find_invalid_lines, parse_lines
from daicho.operators.merge import (
    INSERTED,
    UNCHANGED,
    UPDATED,
    Order,
    build_landed_delta,
    project_addresses,
)
from daicho.plans.feeds import ExtractedFeed, Feed
from daicho.plans.publish import (
    StagedDelta,
    build_full_version,
    build_merged,
    build_refusals,
    stage_delta,
)
from daicho.plans.runs import Run, RunFailure, recover_ledger, next_run_id, record_run
from daicho.schemas import DIFF, FULL
from daicho.session import run_concurrently
from daicho.storage.folders import Folder
from daicho.storage.scratch import materialize, passing_folder
from daicho.storage.store import FAILURES, Store
from daicho.storage.table import Table, Version

log = logging.getLogger(__name__)


class Milestone(StrEnum):
    """Progress events emitted by a run: lines landed, new master written, new master visible to readers."""

    LANDED = "landed"
    BUILT = "built"
    SWITCHED = "switched"


@dataclass(frozen=True)
class SyncOptions:
    """``full`` forces a snapshot load and ``yymm`` selects the month; if neither is set, the job decides.

    ``keep_landed`` retains a successful run's rows in the landing table until the next run.
    ``source_system`` identifies the feed in the ledger.
    """

    full: bool = False
    yymm: str | None = None
    order: Order = Order.ADD_FIRST
    keep_landed: bool = False
    source_system: str = "postal_feed"


def sync(
    store: Store,
    feed: Feed,
    options: SyncOptions = SyncOptions(),
    *,
    called_at: datetime | None = None,
    on_milestone: Callable[[Milestone], None] = lambda milestone: None,
) -> Run:
    """Run the job once. A failure is recorded and returned in the run, not raised.

    A new store is initialized with all tables. No ledger is created for an existing store that lacks one.
    """
    store.set_up(ledger=not store.master.exists())
    recover_ledger(store)
    store.landed.truncate()
    store.fetched.truncate()

    run = start_run(store, options, called_at)
    with passing_folder(store.spark, "run") as scratch:
        try:
            _execute_run(store, feed, run, options.order, scratch, on_milestone)
        except RunFailure as failure:
            log.error("run %d failed: %s", run.run_id, failure)
            _save_failure_details(store, run, failure)
            run.finish(store.master.live.rows, failure)
        else:
            run.finish(store.master.live.rows)
    record_run(store, run)

    store.fetched.truncate()
    if run.errors or not options.keep_landed:
        store.landed.truncate()
    for table in store.tables():
        table.discard_unpublished()
    return run


def sync_landed_months(
    store: Store, changes: DataFrame, options: SyncOptions = SyncOptions()
) -> list[Run]:
    """Apply externally landed add and del rows, recording a separate run for each month."""
    store.set_up(ledger=not store.master.exists())
    recover_ledger(store)
    runs = []
    with passing_folder(store.spark, "months") as scratch:
        delta = materialize(
            build_landed_delta(changes), scratch, partition_by="version_date"
        )
        count_exprs = (
            expr("sum(add_rows + del_rows)"),
            F.count("added"),
            count_if("refused"),
        )
        for month, landed_rows, add_count, conflict_count in sorted(
            delta.groupBy("version_date").agg(*count_exprs).collect()
        ):
            run = Run(
                next_run_id(store),
                options.source_system,
                DIFF,
                month,
                as_utc(),
                landed_rows=landed_rows,
            )
            staged = StagedDelta(
                delta.filter(col("version_date") == month),
                [month],
                add_count,
                conflict_count,
            )
            version, conflicts = _build_month_version(store, run, staged, options.order)
            _publish_version(store, run, version)
            if conflicts:
                store.refused.extend(conflicts)
            run.finish(store.master.live.rows)
            record_run(store, run)
            runs.append(run)
    store.master.discard_unpublished()
    return runs


def choose_mode(options: SyncOptions, master_rows: int) -> str:
    """Return ``FULL`` if forced, or if no month is specified and the master is empty. Otherwise return ``DIFF``."""
    if options.full or (options.yymm is None and not master_rows):
        return FULL
    return DIFF


def start_run(
    store: Store, options: SyncOptions, called_at: datetime | None = None
) -> Run:
    """Create a run, resolving its id, mode and data month."""
    started_at = as_utc(called_at)
    mode = choose_mode(options, store.master.live.rows)
    return Run(
        next_run_id(store),
        options.source_system,
        mode,
        resolve_data_month(started_at, options.yymm),
        started_at,
    )


def fetch_files(store: Store, feed: Feed, run: Run) -> None:
    """Store the run's file manifest with sizes and digests, and fail unless every file was fetched."""
    metric_exprs = {
        "files": expr("count(size_bytes)"),
        "size_bytes": expr("nvl(sum(size_bytes), 0)"),
        "problems": expr("count(problem)"),
    }
    manifest = feed.manifest(run_file_names(run.mode, run.version_date))
    fetched = store.fetched.build(manifest, metric_exprs).noting(run_id=run.run_id)
    store.fetched.switch(fetched)

    metrics = fetched.facts
    run.note_stages(metrics["size_bytes"], fetch=metrics["files"])
    if not fetched.rows:
        raise RunFailure({"stage": DOWNLOAD, "message": "nothing was delivered"})
    if metrics["problems"]:
        failed_files = store.fetched.read(fetched).filter("problem IS NOT NULL")
        raise RunFailure.of_files(
            DOWNLOAD, failed_files.withColumn("reason", col("problem"))
        )


def _execute_run(
    store: Store,
    feed: Feed,
    run: Run,
    order: Order,
    scratch: Folder,
    on_milestone: Callable[[Milestone], None],
) -> None:
    file_names = run_file_names(run.mode, run.version_date)
    with _wrap_stage_errors(DOWNLOAD):
        fetch_files(store, feed, run)
    with _wrap_stage_errors(UNZIP):
        extracted = feed.extract(file_names, store.fetched.read(), scratch)
        run.note_stages(extracted.size_bytes, unzip=extracted.members)
    with _wrap_stage_errors(LOAD):
        landed = _land_extracted_lines(store, run, extracted, list(file_names), scratch)
        on_milestone(Milestone.LANDED)
    if run.mode == FULL:
        with _wrap_stage_errors(
            APPLY, statement="build the new master", count=run.landed_rows
        ):
            version, conflicts = _build_snapshot_version(store, run, landed[FULL]), None
    else:
        with _wrap_stage_errors(
            APPLY, statement="sum up the changes by key", count=run.landed_rows
        ):
            delta = _stage_month_delta(run, landed, scratch)
        with _wrap_stage_errors(
            APPLY, statement="upsert and delete", count=run.landed_rows
        ):
            version, conflicts = _build_month_version(store, run, delta, order)
    with _wrap_stage_errors(SWITCH):
        on_milestone(Milestone.BUILT)
        _publish_version(store, run, version)
    if conflicts:
        store.refused.extend(conflicts)
    on_milestone(Milestone.SWITCHED)


def _land_extracted_lines(
    store: Store, run: Run, extracted: ExtractedFeed, kinds: list[str], scratch: Folder
) -> dict[str, DataFrame]:
    """Write each kind of line as a separate part of the landing table. Any invalid line fails the run."""

    def build_part(kind: str) -> Version:
        return store.landed.build(
            parse_lines(extracted.lines.filter(col("kind") == kind))
        )

    parts = dict(
        zip(
            kinds,
            run_concurrently(
                store.spark, *(partial(build_part, kind) for kind in kinds)
            ),
            strict=True,
        )
    )
    for part in parts.values():
        store.landed.extend(part)
    run.landed_rows = store.landed.live.rows
    if run.landed_rows < extracted.line_count:
        raise _record_rejected_lines(store, run, extracted.lines, scratch)
    if run.mode == FULL and not run.landed_rows:
        raise RunFailure({"stage": LOAD, "message": "the snapshot has no lines"})
    run.note_stages(**{f"load_{kind}": part.rows for kind, part in parts.items()})
    return {kind: store.landed.read(part) for kind, part in parts.items()}


def _record_rejected_lines(
    store: Store, run: Run, lines: DataFrame, scratch: Folder
) -> RunFailure:
    """Quarantine invalid lines and return a failure locating the first of each error type, overall and per member."""
    invalid_lines = materialize(
        find_invalid_lines(lines).withColumn("run_id", lit(run.run_id)), scratch
    )
    store.rejected.append(invalid_lines)
    first_location = expr(
        "min(struct(file_path AS file, line_no AS line, byte_offset AS offset)) AS first"
    )
    error_counts = sorted(
        invalid_lines.groupBy("fault").agg(first_location, F.count("*")).collect()
    )
    details = invalid_lines.groupBy(
        *FILE_KEY, "member", col("fault").alias("reason")
    ).agg(
        F.count("*").alias("line_count"),
        F.min("line_no").alias("line_no"),
        min_by("byte_offset", "line_no").alias("byte_offset"),
    )
    errors = [
        {"stage": LOAD, **location.asDict(), "count": count, "message": reason}
        for reason, location, count in error_counts
    ]
    return RunFailure(*errors, details=details)


def _save_failure_details(store: Store, run: Run, failure: RunFailure) -> None:
    if failure.details is None:
        return
    null_defaults = dict.fromkeys(set(FAILURES.columns) - set(failure.details.columns))
    run_context = {
        "run_id": run.run_id,
        "version_date": run.version_date,
        "stage": failure.errors[0]["stage"],
    }
    literal_columns = {
        name: lit(value) for name, value in (null_defaults | run_context).items()
    }
    store.failures.append(failure.details.withColumns(literal_columns))


def _build_snapshot_version(store: Store, run: Run, landed: DataFrame) -> Version:
    version = build_full_version(
        store.master, project_addresses(landed), run.landed_rows, run.run_id
    )
    run.note_stages(build=version.rows)
    return version


def _stage_month_delta(
    run: Run, landed: Mapping[str, DataFrame], scratch: Folder
) -> StagedDelta:
    changes = reduce(
        DataFrame.union,
        [df.withColumn("kind", lit(kind)) for kind, df in landed.items()],
    )
    return stage_delta(
        build_landed_delta(changes.withColumn("version_date", lit(run.version_date))),
        scratch,
    )


def _build_month_version(
    store: Store, run: Run, delta: StagedDelta, order: Order
) -> tuple[Version, Version | None]:
    version, conflicts = run_concurrently(
        store.spark,
        partial(build_merged, store.master, delta, order, run.run_id),
        partial(build_refusals, store.refused, delta, run.run_id),
    )
    counts = version.facts
    run.refused_adds = delta.refused
    run.note_stages(
        upsert=counts[INSERTED] + counts[UPDATED] + counts[UNCHANGED],
        delete=counts["deleted"],
    )
    return version, conflicts


def _publish_version(store: Store, run: Run, version: Version) -> None:
    # Skip no-op deltas, such as a replayed month, so they do not evict a useful backup.
    if run.mode == DIFF and _matches_live_addresses(store.master, version):
        return
    run.finish(version.rows)
    annotated_version = version.noting(
        version_date=run.version_date, run=run.ledger_row()
    )
    store.master.switch(
        annotated_version, backup_name(store.master.spec.name, run.started_at)
    )
    run.note_stages(switch=1)


def _matches_live_addresses(master: Table, merged: Version) -> bool:
    """Return whether ``merged`` holds the same addresses as the live master.

    In delete-first order, a replayed month deletes and reinserts identical rows. Rows are compared only when
    the merge counts cannot rule that out.
    """
    if not merged.facts["net_changes"]:
        return True
    if merged.facts[UPDATED] or merged.rows != master.live.rows:
        return False
    return compare_snapshots(master.read(), master.read(merged)).isEmpty()


@contextmanager
def _wrap_stage_errors(stage: str, **context: object) -> Iterator[None]:
    """Wrap unexpected exceptions in a ``RunFailure`` for ``stage`` so they are also recorded in the ledger."""
    try:
        yield
    except RunFailure:
        raise
    except Exception as error:
        log.exception("error at stage %s", stage)
        summary = " ".join(str(error).splitlines()[:2])
        raise RunFailure(
            {"stage": stage, **context, "message": f"{type(error).__name__}: {summary}"}
        ) from error
