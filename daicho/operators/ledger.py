"""Queries over the run ledger: runs, their files, and the master rows that they wrote."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    desc,
    inline_outer,
    lower,
    max_by,
    min_by,
    struct,
    try_divide,
    when,
)

from daicho.functions.error_documents import parse_error_entries
from daicho.functions.text import concat_sorted_distinct
from daicho.functions.times import moment_literal, seconds_between
from daicho.operators.joins import join_summary
from daicho.operators.ordered import with_rank
from daicho.schemas import FAILED


def search_runs(
    runs: DataFrame,
    *,
    source: str | None = None,
    status: str | None = None,
    since: datetime | None = None,
    until: datetime | None = None,
) -> DataFrame:
    """Return the runs that match all given filters, ranked by ``recency`` within their source.

    ``since`` (inclusive) and ``until`` (exclusive) bound the start time, in UTC. Runs that never started
    are always excluded.
    """
    started_at = col("started_at")
    filtered = runs.filter(started_at.isNotNull())
    if source is not None:
        filtered = filtered.filter(col("source_system") == source)
    if status is not None:
        filtered = filtered.filter(col("status") == status)
    if since is not None:
        filtered = filtered.filter(started_at >= moment_literal(since))
    if until is not None:
        filtered = filtered.filter(started_at < moment_literal(until))
    projected = filtered.select(
        "run_id",
        "source_system",
        "version_date",
        "mode",
        "started_at",
        "finished_at",
        "notes",
    )
    return with_rank(
        projected, ["source_system"], [started_at.desc(), desc("run_id")], "recency"
    )


def list_run_files(
    runs: DataFrame, files: DataFrame, file_name: str | None = None
) -> DataFrame:
    """List each run with its files, and for each file the count and first id of the runs that fetched its URI.

    If ``file_name`` is given, return only the runs that fetched a file of that name.
    """
    run_metadata = runs.select("run_id", "source_system", "status")
    matching_files = (
        files if file_name is None else files.filter(col("file_name") == file_name)
    )
    fetches = matching_files.join(run_metadata, "run_id")
    uri_stats = fetches.groupBy("source_uri").agg(
        count_distinct("run_id").alias("fetching_runs"),
        F.min("run_id").alias("first_run_id"),
    )
    with_files = join_summary(fetches, uri_stats, ["source_uri"], "inner").select(
        *run_metadata.columns,
        "file_id",
        "file_name",
        "size_bytes",
        "fetching_runs",
        "first_run_id",
    )
    if file_name is not None:
        return with_files
    # Spark cannot split skewed partitions on the nullable side of an outer join, and one run may own most files.
    without_files = run_metadata.join(
        files.select("run_id").distinct(), "run_id", "left_anti"
    )
    return with_files.unionByName(without_files, allowMissingColumns=True)


def trace_row_lineage(
    master: DataFrame, runs: DataFrame, files: DataFrame
) -> DataFrame:
    """Return the run, data version and source file names that produced each master row."""
    file_names = files.groupBy("run_id").agg(
        concat_sorted_distinct(col("file_name"), ",").alias("file_names")
    )
    run_metadata = runs.select("run_id", "source_system", "version_date", "mode").join(
        file_names, "run_id", "left"
    )
    lineage = "CASE WHEN run_id IS NULL THEN 'no_run' WHEN mode IS NULL THEN 'unknown_run' ELSE 'known' END"
    return join_summary(master, run_metadata, ["run_id"]).selectExpr(
        "id",
        "postal_code",
        "run_id",
        f"{lineage} AS lineage",
        "source_system",
        "version_date",
        "mode",
        "file_names",
    )


def find_orphan_files(files: DataFrame, runs: DataFrame) -> DataFrame:
    """Return the file rows whose run is not in the ledger."""
    return files.join(runs.select("run_id"), "run_id", "left_anti").select(
        *files.columns
    )


def compute_run_metrics(runs: DataFrame, files: DataFrame) -> DataFrame:
    """Compute each run's file count, total bytes, duration and throughput. Negative durations become null."""
    file_stats = files.groupBy("run_id").agg(
        count("*").alias("file_count"), F.sum("size_bytes").alias("total_bytes")
    )
    elapsed = seconds_between(col("started_at"), col("finished_at"))
    return (
        runs.join(file_stats, "run_id", "left")
        .fillna(0, ["file_count", "total_bytes"])
        .withColumn("seconds", when(elapsed >= 0, elapsed))
        .select(
            "run_id",
            "mode",
            "status",
            "landed_rows",
            "file_count",
            "total_bytes",
            "seconds",
        )
        .withColumn("rows_per_second", try_divide("landed_rows", "seconds"))
        .withColumn("bytes_per_second", try_divide("total_bytes", "seconds"))
    )


def count_errors(runs: DataFrame) -> DataFrame:
    """Count the errors of failed runs by stage and message. Missing values default to ``unknown``."""
    entries = runs.filter(col("status") == FAILED).select(
        "run_id",
        "source_system",
        "started_at",
        inline_outer(parse_error_entries(col("errors"))),
    )
    return (
        entries.fillna("unknown", ["stage", "message"])
        .groupBy("stage", "message")
        .agg(
            count("*").alias("entries"),
            count_distinct("run_id").alias("runs"),
            count_distinct("source_system").alias("sources"),
            F.max("started_at").alias("last_started_at"),
        )
    )


def find_republished_files(files: DataFrame, runs: DataFrame) -> DataFrame:
    """Find URIs whose content hash differs between fetches for the same data month."""
    run_versions = runs.select("run_id", "version_date").dropna()
    fetch = struct("file_id", "size_bytes")
    digest_stats = (
        files.join(run_versions, "run_id")
        .groupBy(lower("hash_sha256").alias("digest"), "source_uri", "version_date")
        .agg(
            count("*").alias("fetches"),
            F.min(fetch).alias("first"),
            F.max(fetch).alias("last"),
        )
    )
    return (
        digest_stats.groupBy("source_uri", "version_date")
        .agg(
            F.sum("fetches").alias("fetches"),
            count("*").alias("digests"),
            min_by("digest", "first").alias("first_hash"),
            max_by("digest", "last").alias("last_hash"),
            (F.max("last")["size_bytes"] - F.min("first")["size_bytes"]).alias(
                "size_change"
            ),
        )
        .filter("digests > 1")
    )
