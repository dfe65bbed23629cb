"""Reports on delivered archives and sync requests."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from daicho.operators.backlog import (
    find_delivery_errors,
    assign_arrival_status,
    select_monthly_deliveries,
)
from daicho.operators.deliveries import (
    build_manifest,
    classify_deliveries,
    count_loadable_rows,
    extract_lines,
    judge_deliveries,
)
from daicho.operators.requests import list_required_files, plan_requests
from daicho.queries.common import FIRST_MONTH
from daicho.schemas import DELIVERIES, MASTER, REQUESTS, RUNS
from daicho.sources.archives import repartition_blocks, unzip
from daicho.sources.tables import read_table, read_tables
from daicho.storage.scratch import materialize

FEED_BASE_URI = "https://feed.example/"


def scan_feed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify deliveries as full, add, del or other, and flag the latest delivery of each file."""
    return classify_deliveries(read_table(spark, data_dir, DELIVERIES))


CLASSIFIED_DELIVERIES_SQL = r"""
SELECT archive_id, source_system, file_name,
    CASE WHEN file_name = 'utf_ken_all.zip' THEN 'full' WHEN monthly THEN file_name[5:7] ELSE 'other' END AS kind,
    IF(monthly, file_name[9:12], NULL) AS yymm, strptime('20' || yymm, '%Y%m')::DATE AS version_date,
    row_number() OVER (file ORDER BY delivered_at, archive_id) AS delivery_no,
    delivery_no = count(*) OVER file AS is_current
FROM (SELECT *, regexp_full_match(file_name, 'utf_(add|del)_\d\d(0[1-9]|1[0-2])\.zip') AS monthly FROM feed_archives)
WINDOW file AS (PARTITION BY source_system, file_name)
"""


def file_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each delivery's size and SHA-256, and whether its content changed since the previous delivery."""
    return build_manifest(read_table(spark, data_dir, DELIVERIES))


MANIFEST_SQL = """
SELECT archive_id, source_uri, file_name, octet_length(content) AS size_bytes, sha256(content) AS hash_sha256,
    CASE WHEN content IS NULL THEN 'none' WHEN previous IS NULL THEN 'first'
         WHEN previous = content THEN 'repeat' ELSE 'changed' END AS novelty
FROM (SELECT *, lag(content IGNORE NULLS) OVER (
        PARTITION BY source_system, file_name ORDER BY delivered_at, archive_id) AS previous FROM feed_archives)
"""


def extract_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unzip every delivery into numbered lines. Corrupt archives are reported without blocking the others."""
    return extract_lines(read_table(spark, data_dir, DELIVERIES))


def validate_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check for missing, empty or corrupt archives before a run requires them."""
    return judge_deliveries(read_table(spark, data_dir, DELIVERIES))


def landed_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the loadable rows in each current archive, along with the total for its run."""
    return count_loadable_rows(read_table(spark, data_dir, DELIVERIES))


def delivery_backlog(
    spark: SparkSession, data_dir: str, *, first_month: date = FIRST_MONTH
) -> DataFrame:
    """Classify each add and del delivery as ready to apply, waiting on another delivery, or unusable."""
    blocks = repartition_blocks(
        unzip(select_monthly_deliveries(read_table(spark, data_dir, DELIVERIES)))
    )
    return assign_arrival_status(
        materialize(find_delivery_errors(blocks).drop("line_count")), first_month
    )


def plan_sync_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve the mode, data month and version date of each sync request."""
    planned_requests = plan_requests(
        *read_tables(spark, data_dir, REQUESTS, MASTER, RUNS)
    )
    return planned_requests.select(
        "request_id", "source_system", "mode", "data_month", "version_date"
    )


PLANNED_REQUESTS_SQL = r"""
SELECT request_id, source_system,
    CASE WHEN force_full THEN 'full' WHEN yymm IS NOT NULL THEN 'diff'
         WHEN source_system IN (SELECT source_system FROM ingestion_runs JOIN postal_codes USING (run_id))
         THEN 'diff' ELSE 'full' END AS mode,
    IF(regexp_full_match(typed, '\d\d(0[1-9]|1[0-2])'), typed, NULL) AS data_month,
    strptime('20' || data_month, '%Y%m')::DATE AS version_date
FROM (SELECT *, coalesce(yymm, strftime(requested_at + INTERVAL 9 HOUR - INTERVAL 1 MONTH, '%y%m')) AS typed
      FROM sync_requests)
"""


def expected_files(
    spark: SparkSession, data_dir: str, *, base_uri: str = FEED_BASE_URI
) -> DataFrame:
    """List the archives each sync request requires, with the latest delivery of each as of the request time."""
    planned_requests = plan_requests(
        *read_tables(spark, data_dir, REQUESTS, MASTER, RUNS)
    )
    return list_required_files(
        planned_requests, read_table(spark, data_dir, DELIVERIES), base_uri
    )


REQUIRED_FILES_SQL = f"""
WITH needs AS (
    SELECT *, unnest(IF(mode = 'full', ['utf_ken_all.zip'],
        ['utf_add_' || data_month || '.zip', 'utf_del_' || data_month || '.zip'])) AS file_name
    FROM ({PLANNED_REQUESTS_SQL}) JOIN sync_requests USING (request_id, source_system)
    WHERE data_month IS NOT NULL)
SELECT request_id, file_name, mode, '{FEED_BASE_URI}' || source_system || '/' || file_name AS source_uri,
    (SELECT archive_id FROM feed_archives a
     WHERE a.source_system = n.source_system AND a.file_name = n.file_name AND delivered_at <= requested_at
     ORDER BY delivered_at DESC, archive_id DESC LIMIT 1) AS archive_id
FROM needs n
"""
