"""Reports on ingestion runs and their files."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from daicho.operators.health import (
    audit_runs,
    find_failure_streaks,
    find_missed_months,
    compute_freshness,
)
from daicho.operators.ledger import (
    count_errors,
    find_orphan_files,
    find_republished_files,
    list_run_files,
    compute_run_metrics,
    search_runs,
    trace_row_lineage,
)
from daicho.schemas import FAILED, FILES, MASTER, RUNS
from daicho.sources.tables import read_table, read_tables


def run_history(
    spark: SparkSession,
    data_dir: str,
    *,
    source: str | None = None,
    status: str | None = FAILED,
    since: datetime | None = datetime(2024, 1, 1),
    until: datetime | None = datetime(2025, 1, 1),
) -> DataFrame:
    """Search the run ledger, ranking runs newest first per source. Defaults to failed runs in 2024."""
    return search_runs(
        read_table(spark, data_dir, RUNS),
        source=source,
        status=status,
        since=since,
        until=until,
    )


FAILED_RUNS_SQL = """
SELECT run_id, source_system, version_date, mode, started_at, finished_at, notes,
    row_number() OVER (PARTITION BY source_system ORDER BY started_at DESC, run_id DESC) AS recency
FROM ingestion_runs WHERE status = 'Failed' AND year(started_at) = 2024
"""


def run_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each run's files, with the number of runs that fetched each file and the first run to do so."""
    return list_run_files(*read_tables(spark, data_dir, RUNS, FILES))


RUN_FILES_SQL = """
SELECT run_id, source_system, status, file_id, file_name, size_bytes,
    IF(file_id IS NULL, NULL, count(DISTINCT run_id) OVER uri) AS fetching_runs,
    IF(file_id IS NULL, NULL, min(run_id) OVER uri) AS first_run_id
FROM ingestion_runs LEFT JOIN ingestion_files USING (run_id) WINDOW uri AS (PARTITION BY source_uri)
"""


def row_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace each master row to the run, data version and files that produced it."""
    return trace_row_lineage(*read_tables(spark, data_dir, MASTER, RUNS, FILES))


ROW_LINEAGE_SQL = """
SELECT id, postal_code, m.run_id,
    CASE WHEN m.run_id IS NULL THEN 'no_run' WHEN r.run_id IS NULL THEN 'unknown_run' ELSE 'known' END AS lineage,
    source_system, version_date, mode,
    (SELECT string_agg(DISTINCT file_name, ',' ORDER BY file_name) FROM ingestion_files f
     WHERE f.run_id = r.run_id) AS file_names
FROM postal_codes m LEFT JOIN ingestion_runs r ON r.run_id = m.run_id
"""


def orphan_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """List file records with no matching run in the ledger."""
    return find_orphan_files(*read_tables(spark, data_dir, FILES, RUNS))


ORPHAN_FILES_SQL = "SELECT * FROM ingestion_files WHERE run_id NOT IN (SELECT run_id FROM ingestion_runs)"


def run_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the duration, total bytes and throughput of each run."""
    return compute_run_metrics(*read_tables(spark, data_dir, RUNS, FILES))


RUN_METRICS_SQL = """
SELECT run_id, mode, status, landed_rows, coalesce(files, 0) AS file_count, coalesce(bytes, 0) AS total_bytes,
    IF(finished_at >= started_at, date_diff('microsecond', started_at, finished_at) / 1e6, NULL) AS seconds,
    landed_rows / nullif(seconds, 0) AS rows_per_second, total_bytes / nullif(seconds, 0) AS bytes_per_second
FROM ingestion_runs LEFT JOIN (
    SELECT run_id, count(*) AS files, sum(size_bytes)::BIGINT AS bytes FROM ingestion_files GROUP BY ALL
) USING (run_id)
"""


def run_error_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the error JSON of failed runs and count errors by stage and message."""
    return count_errors(read_table(spark, data_dir, RUNS))


ERROR_COUNTS_SQL = """
WITH failed AS (
    SELECT *, [item FOR item IN json_extract(IF(json_valid(errors), errors, '{}'), '$.errors[*]')
        IF json_type(item) = 'OBJECT'] AS items
    FROM ingestion_runs WHERE status = 'Failed')
SELECT coalesce(item ->> 'stage', 'unknown') AS stage, coalesce(item ->> 'message', 'unknown') AS message,
    count(*) AS entries, count(DISTINCT run_id) AS runs, count(DISTINCT source_system) AS sources,
    max(started_at) AS last_started_at
FROM (SELECT *, unnest(IF(len(items) > 0, items, ['{}'::JSON])) AS item FROM failed) GROUP BY ALL
"""


def source_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each source's data freshness and latest run status."""
    return compute_freshness(read_table(spark, data_dir, RUNS))


SOURCE_FRESHNESS_SQL = """
SELECT source_system, max(version_date) FILTER (status = 'Succeeded') AS latest_version,
    max(version_date) FILTER (status = 'Succeeded' AND mode = 'full') AS latest_full_version,
    date_diff('month', latest_version, max(latest_version) OVER ())::INT AS months_behind,
    max(run_id) AS last_run_id, arg_max(status, run_id) AS last_status,
    count(*) FILTER (status = 'Failed' AND NOT succeeded_later) AS failures_since_success
FROM (SELECT *, bool_or(status = 'Succeeded') OVER (PARTITION BY source_system ORDER BY run_id DESC)
        AS succeeded_later FROM ingestion_runs)
GROUP BY source_system
"""


def missed_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps in each source's applied months, and whether a later full load covered them."""
    return find_missed_months(read_table(spark, data_dir, RUNS))


MISSED_MONTHS_SQL = """
WITH covered AS (
    SELECT DISTINCT source_system, mode, date_trunc('month', version_date)::DATE AS month
    FROM ingestion_runs WHERE status = 'Succeeded')
SELECT a.source_system, (a.month + INTERVAL 1 MONTH)::DATE AS gap_start,
    (min(b.month) - INTERVAL 1 MONTH)::DATE AS gap_end, date_diff('month', a.month, min(b.month))::INT - 1 AS months,
    min(b.month) FILTER (b.mode = 'full') AS healed_by
FROM covered a JOIN covered b ON b.source_system = a.source_system AND b.month > a.month
GROUP BY a.source_system, a.month HAVING months > 0
"""


def failure_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find streaks of failed runs per source and the time to recovery for each."""
    return find_failure_streaks(read_table(spark, data_dir, RUNS))


FAILURE_STREAKS_SQL = """
WITH placed AS (
    SELECT *, row_number() OVER in_time AS place, lag(status) OVER in_time AS previous,
        count(*) OVER (PARTITION BY source_system) AS total
    FROM ingestion_runs WHERE started_at IS NOT NULL AND status IN ('Succeeded', 'Failed')
    WINDOW in_time AS (PARTITION BY source_system ORDER BY started_at, run_id))
SELECT f.run_id AS first_run_id, f.source_system, f.started_at AS first_started_at,
    coalesce(s.place, f.total + 1) - f.place AS failures, s.run_id AS recovered_run_id,
    date_diff('microsecond', f.started_at, s.started_at) // 1000000 AS seconds_to_recover
FROM (FROM placed WHERE status = 'Failed' AND previous IS DISTINCT FROM 'Failed') f
ASOF LEFT JOIN (FROM placed WHERE status = 'Succeeded') s ON s.source_system = f.source_system AND f.place < s.place
"""


def republished_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect files whose checksum changed between fetches for the same data month."""
    return find_republished_files(*read_tables(spark, data_dir, FILES, RUNS))


REPUBLISHED_FILES_SQL = """
SELECT source_uri, version_date, count(*) AS fetches, count(DISTINCT lower(hash_sha256)) AS digests,
    lower(first(hash_sha256 ORDER BY file_id)) AS first_hash, lower(last(hash_sha256 ORDER BY file_id)) AS last_hash,
    last(size_bytes ORDER BY file_id) - first(size_bytes ORDER BY file_id) AS size_change
FROM ingestion_files JOIN ingestion_runs USING (run_id)
WHERE version_date IS NOT NULL GROUP BY source_uri, version_date HAVING digests > 1
"""


def ledger_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag unfinished, overlapping or out-of-order runs, and runs with an unexpected file count."""
    return audit_runs(*read_tables(spark, data_dir, RUNS, FILES))


AUDIT_FINDINGS_SQL = """
SELECT * FROM (
    SELECT run_id, unnest([
        IF(finished_at IS NULL, 'unfinished', NULL),
        IF(finished_at < started_at, 'negative_duration', NULL),
        IF(EXISTS (FROM ingestion_runs e WHERE e.source_system = r.source_system AND r.started_at < e.finished_at
            AND (e.started_at < r.started_at OR e.started_at = r.started_at AND e.run_id < r.run_id)),
            'overlap', NULL),
        IF(status = 'Succeeded' AND mode = 'diff' AND EXISTS (
            FROM ingestion_runs e WHERE e.source_system = r.source_system AND e.status = 'Succeeded'
            AND e.run_id < r.run_id AND e.version_date > r.version_date), 'out_of_order', NULL),
        IF(status = 'Succeeded' AND CASE mode WHEN 'full' THEN 1 WHEN 'diff' THEN 2 END
            <> (SELECT count(DISTINCT file_name) FROM ingestion_files f WHERE f.run_id = r.run_id),
            'wrong_files', NULL)]) AS finding, source_system
    FROM ingestion_runs r)
WHERE finding IS NOT NULL
"""
