"""Freshness and health checks for each source, computed from the run ledger."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    bool_or,
    coalesce,
    col,
    count_distinct,
    count_if,
    desc,
    expr,
    isnotnull,
    lead,
    lit,
    max_by,
    struct,
    when,
)

from daicho.functions.times import (
    month_start,
    calendar_months_between,
    whole_seconds_between,
)
from daicho.operators.joins import join_summary
from daicho.operators.ordered import with_running_aggregates
from daicho.schemas import DIFF, FAILED, FULL, SUCCEEDED
from daicho.storage.scratch import materialize

SOURCE_KEY = ["source_system"]
RUN_ORDER = ["started_at", "run_id"]

# Expected number of distinct file names per run, by mode.
FILES_PER_RUN = {FULL: 1, DIFF: 2}


def compute_freshness(runs: DataFrame) -> DataFrame:
    """Return each source's latest data version, lag behind the freshest source, and recent run outcomes."""
    is_success = col("status") == SUCCEEDED
    loaded_version = when(is_success, col("version_date"))
    source_stats = materialize(
        runs.groupBy(*SOURCE_KEY).agg(
            F.max(loaded_version).alias("latest_version"),
            F.max(when(col("mode") == FULL, loaded_version)).alias(
                "latest_full_version"
            ),
            F.max("run_id").alias("last_run_id"),
            max_by("status", "run_id").alias("last_status"),
            F.max(when(is_success, col("run_id"))).alias("last_success"),
        )
    )
    failure_counts = (
        join_summary(
            runs.filter(col("status") == FAILED), source_stats, SOURCE_KEY, "inner"
        )
        .filter("last_success IS NULL OR run_id > last_success")
        .groupBy(*SOURCE_KEY)
        .count()
    )
    max_version = source_stats.agg(F.max("latest_version")).scalar()
    return source_stats.join(failure_counts, SOURCE_KEY, "left").select(
        *SOURCE_KEY,
        "latest_version",
        "latest_full_version",
        calendar_months_between(col("latest_version"), max_version).alias(
            "months_behind"
        ),
        "last_run_id",
        "last_status",
        coalesce("count", lit(0)).alias("failures_since_success"),
    )


def find_missed_months(runs: DataFrame) -> DataFrame:
    """Find gaps in each source's monthly loads, and the first full load after each gap."""
    loaded_months = (
        runs.filter((col("status") == SUCCEEDED) & isnotnull("version_date"))
        .groupBy(*SOURCE_KEY, month_start(col("version_date")).alias("month"))
        .agg(bool_or(col("mode") == FULL).alias("in_full"))
    )
    # After aggregation each source has one row per month, so window partitions are small.
    latest_first_window = Window.partitionBy(*SOURCE_KEY).orderBy(desc("month"))
    return (
        loaded_months.withColumn("previous", lead("month").over(latest_first_window))
        .withColumn(
            "healed_by",
            F.min(when(col("in_full"), col("month"))).over(latest_first_window),
        )
        .select(
            *SOURCE_KEY,
            add_months("previous", 1).alias("gap_start"),
            add_months("month", -1).alias("gap_end"),
            (calendar_months_between(col("previous"), col("month")) - 1).alias(
                "months"
            ),
            "healed_by",
        )
        .filter("months > 0")
    )


def get_completed_runs(runs: DataFrame) -> DataFrame:
    """Return the runs that started and either succeeded or failed, with a ``failed`` flag."""
    completed_runs = runs.filter(
        isnotnull("started_at") & col("status").isin(SUCCEEDED, FAILED)
    )
    return completed_runs.withColumn("failed", col("status") == FAILED)


def find_failure_streaks(runs: DataFrame) -> DataFrame:
    """Find each source's streaks of consecutive failed runs and their time to recovery.

    Gaps and islands: a streak and the success that ends it are grouped by their count of prior successes.
    """
    with_success_counts = with_running_aggregates(
        get_completed_runs(runs).select(*SOURCE_KEY, *RUN_ORDER, "failed"),
        SOURCE_KEY,
        RUN_ORDER,
        sums={"successes_before": expr("int(NOT failed)")},
    )
    sort_key = struct(*RUN_ORDER)
    return (
        with_success_counts.groupBy(*SOURCE_KEY, "successes_before")
        .agg(
            F.min(sort_key).alias("first"),
            count_if("failed").alias("failures"),
            F.min(when(~col("failed"), sort_key)).alias("recovery"),
        )
        .filter("failures > 0")
        .select(
            col("first.run_id").alias("first_run_id"),
            *SOURCE_KEY,
            col("first.started_at").alias("first_started_at"),
            "failures",
            col("recovery.run_id").alias("recovered_run_id"),
            whole_seconds_between(
                col("first.started_at"), col("recovery.started_at")
            ).alias("seconds_to_recover"),
        )
    )


def audit_runs(runs: DataFrame, files: DataFrame) -> DataFrame:
    """Return one row per run and violated audit rule."""
    successful_runs = runs.filter(col("status") == SUCCEEDED)
    violations = {
        "unfinished": runs.filter("finished_at IS NULL"),
        "negative_duration": runs.filter("finished_at < started_at"),
        "overlap": _find_overlapping_runs(runs),
        "out_of_order": _find_out_of_order_runs(successful_runs),
        "wrong_files": _find_file_count_mismatches(successful_runs, files),
    }
    findings = [
        df.select("run_id", lit(rule).alias("finding"), *SOURCE_KEY)
        for rule, df in violations.items()
    ]
    return reduce(DataFrame.union, findings)


def _find_overlapping_runs(runs: DataFrame) -> DataFrame:
    started_runs = runs.filter("started_at IS NOT NULL").select(
        *SOURCE_KEY, *RUN_ORDER, "finished_at"
    )
    with_max_end = with_running_aggregates(
        started_runs, SOURCE_KEY, RUN_ORDER, maxima={"busy_until": col("finished_at")}
    )
    return with_max_end.filter("started_at < busy_until")


def _find_out_of_order_runs(successful_runs: DataFrame) -> DataFrame:
    versions = successful_runs.filter("version_date IS NOT NULL").select(
        *SOURCE_KEY, "run_id", "mode", "version_date"
    )
    with_max_version = with_running_aggregates(
        versions, SOURCE_KEY, ["run_id"], maxima={"reached": col("version_date")}
    )
    return with_max_version.filter(
        (col("mode") == DIFF) & (col("version_date") < col("reached"))
    )


def _find_file_count_mismatches(
    successful_runs: DataFrame, files: DataFrame
) -> DataFrame:
    file_counts = files.groupBy("run_id").agg(
        count_distinct("file_name").alias("names")
    )
    expected_count = coalesce(
        *(when(col("mode") == mode, count) for mode, count in FILES_PER_RUN.items())
    )
    return successful_runs.join(file_counts, "run_id", "left").filter(
        coalesce("names", lit(0)) != expected_count
    )
