"""End-to-end sync runs on the delivered archives, including failure recovery scenarios."""

from __future__ import annotations

from collections.abc import Callable
from contextlib import suppress
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_distinct, expr, inline, lit, when

from daicho.operators.compare import count_rows_per_side
from daicho.operators.deliveries import list_delivered_months
from daicho.plans.feeds import ArchiveFeed
from daicho.plans.queue import process_queue
from daicho.plans.reports import summarize_runs
from daicho.plans.runs import with_run_metrics
from daicho.plans.sync import Milestone, SyncOptions, sync, sync_landed_months
from daicho.queries.common import (
    SQL_ADDRESS,
    SQL_KEY,
    SQL_READINGS,
    WITH_CHANGES,
    scratch_root,
    create_seeded_store,
    with_old_id,
)
from daicho.schemas import (
    ADDRESS_COLUMNS,
    CHANGES,
    DELIVERIES,
    FILES,
    MASTER,
    REQUESTS,
    RUNS,
    SUCCEEDED,
)
from daicho.sources.tables import read_table, read_tables
from daicho.storage.store import Store

# The month of the delivered snapshots, and the following month.
JULY, AUGUST = "2507", "2508"


class SimulatedCrash(BaseException):
    """Simulates a killed process: the job does not catch it, so nothing is recorded or cleaned up in the store."""


def sync_full_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a full load of the delivered snapshots on 1 September 2025, keeping the old master as a backup."""
    store = create_seeded_store(spark, data_dir, MASTER, RUNS)
    run = sync(
        store,
        _load_feed(spark, data_dir),
        SyncOptions(full=True),
        called_at=datetime(2025, 9, 1),
    )
    return store.master.read().withColumn("status", lit(run.status))


def sync_monthly_delta(
    spark: SparkSession, data_dir: str, *, yymm: str = AUGUST
) -> DataFrame:
    """Apply one month's add and del archives, and return the stored master with the run's status."""
    store = create_seeded_store(spark, data_dir, MASTER, RUNS)
    previous_max_id = store.master.last_id
    run = sync(store, _load_feed(spark, data_dir), SyncOptions(yymm=yymm))
    return with_old_id(store.master.read(), previous_max_id, "run_id").withColumn(
        "status", lit(run.status)
    )


def sync_auto_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sync with default options in three consecutive months, and report which run wrote each master row."""
    store = Store(spark, scratch_root(spark))
    feed = _load_feed(spark, data_dir)
    for month in (8, 9, 10):
        sync(store, feed, called_at=datetime(2025, month, 1))
    return (
        store.master.read()
        .join(store.runs.read(), "run_id")
        .select(*ADDRESS_COLUMNS, "mode", "version_date")
    )


def sync_rerun_same_month(
    spark: SparkSession, data_dir: str, *, yymm: str = AUGUST
) -> DataFrame:
    """Sync one month twice and count each attempt's changes. The sync is idempotent, so the second has none."""
    store = create_seeded_store(spark, data_dir, MASTER)
    feed = _load_feed(spark, data_dir)
    attempt_stats = []
    for attempt in (1, 2):
        master_before = store.master.read()
        run = sync(store, feed, SyncOptions(yymm=yymm))
        attempt_stats.append(
            count_rows_per_side(
                master_before, store.master.read(), ADDRESS_COLUMNS
            ).select(
                lit(attempt).alias("attempt"),
                lit(run.status).alias("status"),
                lit(run.landed_rows).cast("long").alias("landed_rows"),
                expr("nvl(sum(master_rows), 0) AS rows_before"),
                expr("nvl(sum(snapshot_rows), 0) AS rows_after"),
                expr(
                    "nvl(sum(greatest(snapshot_rows - master_rows, 0)), 0) AS rows_gained"
                ),
                expr(
                    "nvl(sum(greatest(master_rows - snapshot_rows, 0)), 0) AS rows_lost"
                ),
            )
        )
    return reduce(DataFrame.union, attempt_stats)


def sync_restart_after_stop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Crash three monthly runs at different milestones, rerun each, and return the resulting master."""
    store = create_seeded_store(spark, data_dir, MASTER)
    feed = _load_feed(spark, data_dir)
    previous_max_id = store.master.last_id
    for yymm, milestone in {
        "2508": Milestone.LANDED,
        "2509": Milestone.BUILT,
        "2510": Milestone.SWITCHED,
    }.items():
        with suppress(SimulatedCrash):
            sync(
                store,
                feed,
                SyncOptions(yymm=yymm),
                on_milestone=_raise_at_milestone(SimulatedCrash(), milestone),
            )
        store = Store(spark, store.root)
        sync(store, feed, SyncOptions(yymm=yymm))
    return with_old_id(store.master.read(), previous_max_id)


def sync_full_switch_retry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fail a full load at the version switch, retry it, and count the rows visible after each attempt."""
    store = create_seeded_store(spark, data_dir, MASTER)
    feed = _load_feed(spark, data_dir)
    master = store.master
    switch_error = TimeoutError("the switch did not get its turn")
    sync(
        store,
        feed,
        SyncOptions(full=True),
        on_milestone=_raise_at_milestone(switch_error, Milestone.BUILT),
    )
    snapshots = {"live_after_failure": master.read()}
    sync(store, feed, SyncOptions(full=True))
    snapshots["live_after_retry"] = master.read()
    if master.backups:
        snapshots["backup_after_retry"] = master.read(master.backup())
    return (
        reduce(
            DataFrame.union,
            [df.withColumn("seen", lit(name)) for name, df in snapshots.items()],
        )
        .groupBy("seen", "prefecture")
        .agg(
            count("*").alias("row_count"),
            count_distinct("postal_code").alias("code_count"),
        )
    )


def sync_run_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sync the snapshot and every delivered month, and return each run's status and failed stage from the ledger."""
    store = create_seeded_store(spark, data_dir, MASTER)
    _sync_all_months(store, data_dir, SyncOptions(full=True, yymm=JULY))
    return with_run_metrics(store.runs.read()).select(
        "run_id",
        "mode",
        "version_date",
        "status",
        "failed_stage",
        "landed_rows",
        "master_rows",
    )


def sync_file_ledger(
    spark: SparkSession, data_dir: str, *, yymm: str = AUGUST
) -> DataFrame:
    """Sync one month and return the file ledger with the run's archives appended."""
    store = create_seeded_store(spark, data_dir, RUNS, FILES)
    previous_max_id = store.files.last_id
    sync(store, _load_feed(spark, data_dir), SyncOptions(yymm=yymm))
    old_file_id = when(col("file_id") <= previous_max_id, col("file_id"))
    return store.files.read().select(
        "file_id", old_file_id.alias("old_file_id"), *FILES.columns[1:]
    )


def sync_stage_metrics(
    spark: SparkSession, data_dir: str, *, yymm: str = AUGUST
) -> DataFrame:
    """Sync one month and return each stage's volume and duration metrics from the ledger.

    For a failed run, only the fetch stage is returned, because later stages had no effect.
    """
    store = create_seeded_store(spark, data_dir, MASTER)
    sync(store, _load_feed(spark, data_dir), SyncOptions(yymm=yymm))
    stages = with_run_metrics(store.runs.read()).select("status", inline("stages"))
    return stages.filter(
        f"stage = 'fetch' OR status = '{SUCCEEDED}' AND stage != 'switch'"
    ).drop("status")


def sync_failure_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sync every delivered month and return the invalid archives and lines with their failure reasons."""
    store = create_seeded_store(spark, data_dir, MASTER)
    _sync_all_months(store, data_dir)
    return store.failures.read().drop("run_id")


def report_on_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the snapshot and every delivered month into an empty store, reopen it, and summarize each run."""
    root = scratch_root(spark)
    _sync_all_months(Store(spark, root), data_dir, SyncOptions(full=True, yymm=JULY))
    return summarize_runs(Store(spark, root))


def refused_adds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply each landed month in a separate run and return the store's report of conflicting adds."""
    store = create_seeded_store(spark, data_dir, MASTER, RUNS)
    sync_landed_months(store, read_table(spark, data_dir, CHANGES))
    return store.refused.read()


ADD_CONFLICTS_SQL = f"""{WITH_CHANGES},
offers AS (
    SELECT step, version_date, {SQL_ADDRESS}, concat_ws('/', {SQL_READINGS}) AS written, count(*) AS repeats
    FROM changes WHERE kind = 'add' GROUP BY ALL)
SELECT step + (SELECT coalesce(max(run_id), 0) FROM ingestion_runs) AS run_id, version_date, {SQL_KEY},
    sum(repeats)::BIGINT AS add_rows, count(*) AS variants, string_agg(written, '|' ORDER BY written) AS readings
FROM offers GROUP BY step, version_date, {SQL_KEY} HAVING variants > 1
"""


def sync_request_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process all queued sync requests, with a separate master per source, and return each request's outcome."""
    return process_queue(
        *read_tables(spark, data_dir, REQUESTS, DELIVERIES), scratch_root(spark)
    ).outcomes.read()


def _sync_all_months(store: Store, data_dir: str, *first: SyncOptions) -> None:
    deliveries = read_table(store.spark, data_dir, DELIVERIES)
    for options in (
        *first,
        *(
            SyncOptions(yymm=f"{month:%y%m}")
            for month in list_delivered_months(deliveries)
        ),
    ):
        sync(store, ArchiveFeed(deliveries), options)


def _load_feed(spark: SparkSession, data_dir: str) -> ArchiveFeed:
    return ArchiveFeed(read_table(spark, data_dir, DELIVERIES))


def _raise_at_milestone(
    error: BaseException, target_milestone: Milestone
) -> Callable[[Milestone], None]:
    def on_milestone(milestone: Milestone) -> None:
        if milestone is target_milestone:
            raise error

    return on_milestone
