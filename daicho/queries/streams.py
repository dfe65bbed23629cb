"""Queries that replay input tables through the streaming jobs in micro-batches, with restarts in between."""

from __future__ import annotations

from datetime import date
from functools import partial
from threading import Semaphore

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, monotonically_increasing_id, size

from daicho.functions.times import month_start
from daicho.operators.merge import build_landed_delta
from daicho.plans.publish import publish_each_month
from daicho.queries.common import (
    FIRST_MONTH,
    SQL_ADDRESS,
    SQL_KEY,
    WITH_CHANGES,
    WITH_LINES,
    WITH_MASTERS,
    scratch_root,
    create_seeded_store,
)
from daicho.schemas import (
    ADDRESS_COLUMNS,
    CHANGES,
    DELIVERIES,
    LINES,
    LOOKUPS,
    MASTER,
    RUNS,
    SUCCEEDED,
)
from daicho.session import create_stream_session
from daicho.sources.tables import read_table, read_tables
from daicho.storage.table import Version
from daicho.streaming.address_state import AddressState
from daicho.streaming.archives import ArchiveSync
from daicho.streaming.landing import LineLanding
from daicho.streaming.lookups import HitRates, LiveLookupJob
from daicho.streaming.monitors import MonthPairs, RunHealth
from daicho.streaming.replay import (
    StreamReplay,
    batch_by_time,
    replay_stream,
    batch_by_hash,
)

# State partition count for the monitors, which keep only one row per source and month.
MONITOR_PARTITIONS = 8


def stream_sync_archives(
    spark: SparkSession, data_dir: str, *, first_month: date = FIRST_MONTH
) -> DataFrame:
    """Apply each source's monthly archives on arrival, starting at ``first_month``, and return the final master."""
    job_factory = partial(
        ArchiveSync, create_seeded_store(spark, data_dir, MASTER), first_month
    )
    return replay_stream(
        job_factory,
        read_table(spark, data_dir, DELIVERIES),
        batch_by_hash("archive_id"),
    ).select(*ADDRESS_COLUMNS)


def stream_sync_ledger(
    spark: SparkSession, data_dir: str, *, first_month: date = FIRST_MONTH
) -> DataFrame:
    """Stream the deliveries in arrival order and return each applied archive with its run."""
    store = create_seeded_store(spark, data_dir, MASTER)
    deliveries = read_table(spark, data_dir, DELIVERIES)
    replay_stream(
        partial(ArchiveSync, store, first_month),
        deliveries,
        batch_by_time("delivered_at", deliveries),
    )
    runs = (
        store.runs.read()
        .filter(col("status") == SUCCEEDED)
        .select("run_id", "version_date", "mode", "landed_rows")
    )
    return runs.join(store.files.read().drop("file_id"), "run_id")


def stream_apply_changes(
    spark: SparkSession, data_dir: str, *, state_partitions: int | None = None
) -> DataFrame:
    """Track the latest state of each changed address, handling late, duplicate and out-of-order rows."""
    changes = read_table(
        create_stream_session(spark, state_partitions), data_dir, CHANGES
    )
    return replay_stream(
        partial(AddressState, spark, scratch_root(spark)),
        changes,
        batch_by_hash(*CHANGES.columns),
    )


ADDRESS_STATES_SQL = f"""{WITH_CHANGES}
SELECT DISTINCT ON ({SQL_KEY}) {SQL_ADDRESS}, version_date, town_katakana IS NOT NULL AS present
FROM decisions ORDER BY version_date DESC
"""


def stream_land_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route incoming lines to the landing table or quarantine, and return each line's outcome."""
    job_factory = partial(LineLanding, spark, scratch_root(spark))
    outcomes = replay_stream(
        job_factory,
        read_table(spark, data_dir, LINES),
        batch_by_hash("file_path", "line_no"),
    )
    return outcomes.select(
        "file_path", "line_no", "outcome", "zip_code7", "town", "is_chome"
    )


LINE_OUTCOMES_SQL = f"""{WITH_LINES}
SELECT file_path, line_no, coalesce(fault, 'landed') AS outcome, IF(fault IS NULL, field[3], NULL) AS zip_code7,
    IF(fault IS NULL, field[9], NULL) AS town, IF(fault IS NULL, field[12] = '1', NULL) AS is_chome
FROM lines
"""


def stream_month_pairs(
    spark: SparkSession, data_dir: str, *, state_partitions: int = MONITOR_PARTITIONS
) -> DataFrame:
    """Pair incoming add and del deliveries by source and month, and report when both had arrived."""
    deliveries = read_table(
        create_stream_session(spark, state_partitions), data_dir, DELIVERIES
    )
    return replay_stream(
        partial(MonthPairs, spark, scratch_root(spark)),
        deliveries,
        batch_by_hash("archive_id"),
    )


MONTH_PAIRS_SQL = r"""
SELECT source_system, file_name[9:12] AS yymm, min(delivered_at) FILTER (file_name[5:7] = 'add') AS add_at,
    min(delivered_at) FILTER (file_name[5:7] = 'del') AS del_at,
    CASE WHEN add_at > del_at THEN add_at WHEN add_at <= del_at THEN del_at END AS ready_at,
    abs(date_diff('microsecond', add_at, del_at)) // 1000000 AS wait_seconds, count(*) AS deliveries
FROM feed_archives
WHERE regexp_full_match(file_name, 'utf_(add|del)_\d\d(0[1-9]|1[0-2])\.zip') AND octet_length(content) > 0
GROUP BY source_system, yymm
"""


def stream_lookup_hit_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match a stream of lookups against the master and count the hits per day."""
    lookups, master = read_tables(spark, data_dir, LOOKUPS, MASTER)
    # Hash on row position so that duplicates of a lookup can arrive in different batches.
    batch_index = batch_by_hash(monotonically_increasing_id())
    return replay_stream(
        partial(HitRates, spark, scratch_root(spark), master), lookups, batch_index
    )


DAILY_HITS_SQL = f"""
SELECT asked_at::DATE AS asked_on, count(*) AS lookups, count(postal_code) AS with_code,
    count(*) FILTER (postal_code IN (SELECT postal_code FROM postal_codes)) AS code_hits, count(hit) AS key_hits
FROM (SELECT DISTINCT * FROM address_lookups WHERE asked_at IS NOT NULL)
LEFT JOIN (SELECT DISTINCT {SQL_KEY}, true AS hit FROM postal_codes) USING ({SQL_KEY}) GROUP BY asked_on
"""


def stream_run_health(
    spark: SparkSession, data_dir: str, *, state_partitions: int = MONITOR_PARTITIONS
) -> DataFrame:
    """Stream the run ledger and flag sources whose last run in a month did not succeed."""
    runs = read_table(create_stream_session(spark, state_partitions), data_dir, RUNS)
    return replay_stream(
        partial(RunHealth, spark, scratch_root(spark)), runs, batch_by_hash("run_id")
    )


RUN_HEALTH_SQL = """
SELECT source_system, date_trunc('month', started_at + INTERVAL 9 HOUR)::DATE AS run_month, count(*) AS runs,
    count(*) FILTER (status = 'Failed') AS failed,
    coalesce(sum(landed_rows) FILTER (status = 'Succeeded'), 0)::BIGINT AS landed_rows,
    last(run_id ORDER BY started_at, run_id) AS last_run_id,
    last(status ORDER BY started_at, run_id) <> 'Succeeded' AS alert
FROM ingestion_runs WHERE started_at IS NOT NULL GROUP BY source_system, run_month
"""


def stream_lookups_during_sync(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep one lookup stream running while each landed month is published as a new master version.

    Each lookup is replayed against the version that was current at its lookup time (those without a timestamp
    come first), and the next version goes live while that batch is in flight. Returns one row per lookup:
    the version that served it, and the number of rows in that version matching its postal code and its key.
    """
    store = create_seeded_store(spark, data_dir, MASTER)
    lookups, changes = read_tables(spark, data_dir, LOOKUPS, CHANGES)
    months = changes.agg(collect_set("version_date")).scalar()
    prior_version_count = size(
        F.filter("months", lambda month: month < month_start(col("asked_at")))
    )
    replay = StreamReplay(
        lookups.withColumn("months", months)
        .withColumn("wave", prior_version_count)
        .drop("months")
    )
    batch_started = Semaphore(0)
    job = LiveLookupJob(spark, store.root, store.master, on_batch=batch_started.release)
    (query,) = job.start(replay.stream, every="0 seconds")

    def switch_during_batch(version: Version) -> None:
        if replay.release(store.master.live.number):
            while query.isActive and not batch_started.acquire(timeout=1):
                pass
        store.master.switch(version)

    try:
        publish_each_month(
            store, build_landed_delta(changes), switch=switch_during_batch
        )
        replay.release(store.master.live.number)
        replay.wait_until_processed(query)
    finally:
        query.stop()
    return job.result()


VERSIONED_ANSWERS_SQL = f"""{WITH_MASTERS},
months AS (SELECT DISTINCT step, version_date FROM changes),
asked AS (
    SELECT DISTINCT *, (SELECT count(*) FROM months WHERE version_date < date_trunc('month', asked_at)) AS step
    FROM address_lookups)
SELECT lookup_id, step::INT AS version_no, version_date, coalesce(by_code, 0) AS code_rows,
    coalesce(by_key, 0) AS key_rows
FROM asked LEFT JOIN months USING (step)
LEFT JOIN (SELECT step, postal_code, count(*) AS by_code FROM masters GROUP BY ALL) USING (step, postal_code)
LEFT JOIN (SELECT step, {SQL_KEY}, count(*) AS by_key FROM masters GROUP BY ALL) USING (step, {SQL_KEY})
"""
