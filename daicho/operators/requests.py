"""Resolve job requests to a load mode, a data month and the required archives."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    concat_ws,
    explode,
    expr,
    isnotnull,
    lit,
    struct,
    when,
)

from daicho.functions.names import required_file_names, resolve_yymm, version_date
from daicho.operators.deliveries import FILE_KEY
from daicho.operators.joins import join_summary
from daicho.operators.ordered import with_running_aggregates
from daicho.schemas import DIFF, FULL


def plan_requests(requests: DataFrame, master: DataFrame, runs: DataFrame) -> DataFrame:
    """Add each request's ``mode``, ``data_month`` and ``version_date``; the last two are null if the month is malformed.

    ``force_full`` takes precedence; otherwise an explicit ``yymm`` selects that month's delta. With
    neither option, a source gets a full load only if it has no master rows yet.
    """
    runs_in_master = runs.join(
        master.select("run_id").distinct(), "run_id", "left_semi"
    )
    loaded_sources = (
        runs_in_master.select("source_system")
        .distinct()
        .withColumn("has_rows", lit(True))
    )
    mode = when(
        expr("NOT force_full AND (yymm IS NOT NULL OR has_rows)"), DIFF
    ).otherwise(FULL)
    month = resolve_yymm(col("requested_at"), col("yymm"))
    return (
        join_summary(requests, loaded_sources, ["source_system"])
        .select(*requests.columns, mode.alias("mode"), month.alias("data_month"))
        .withColumn("version_date", version_date(col("data_month")))
    )


def list_required_files(
    planned_requests: DataFrame, deliveries: DataFrame, base_uri: str
) -> DataFrame:
    """List the archives each planned request needs, with the latest delivery of each as of the request time.

    A file's requests and deliveries are unioned into one timeline to avoid a many-to-many join.
    """
    required_files = planned_requests.filter("data_month IS NOT NULL").select(
        "request_id",
        "source_system",
        explode(required_file_names(col("mode"), col("data_month"))).alias("file_name"),
        "mode",
        col("requested_at").alias("moment"),
    )
    delivery_events = deliveries.select(
        *FILE_KEY, "archive_id", col("delivered_at").alias("moment")
    )
    delivery = when(isnotnull("archive_id"), struct("moment", "archive_id"))
    # A delivery has no request id and nulls sort first, so it precedes a request with the same timestamp.
    timeline = with_running_aggregates(
        required_files.unionByName(delivery_events, allowMissingColumns=True),
        FILE_KEY,
        ["moment", "request_id", "archive_id"],
        maxima={"latest": delivery},
    )
    uri = concat_ws("/", lit(base_uri.rstrip("/")), *FILE_KEY)
    return timeline.filter("request_id IS NOT NULL").select(
        "request_id", "file_name", "mode", uri.alias("source_uri"), "latest.archive_id"
    )
