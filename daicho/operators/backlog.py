"""Readiness checks for monthly deliveries. Each source's months must be applied in order, as add/del file pairs."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from daicho.functions.names import file_kind, file_month, version_date
from daicho.functions.times import calendar_months_between
from daicho.operators.deliveries import ARRIVAL_ORDER, FILE_KEY, count_lines

READY = "ready"
WAITING = "waiting"
SUPERSEDED = "superseded"
UNUSABLE = "unusable"
TOO_OLD = "too_old"

_DELIVERY_COLUMNS = ["archive_id", *FILE_KEY, "kind", "version_date", "delivered_at"]


def select_monthly_deliveries(deliveries: DataFrame) -> DataFrame:
    """Return the deliveries of add and del files, with their ``kind`` and ``version_date``."""
    file_name = col("file_name")
    annotated = deliveries.withColumns(
        {
            "kind": file_kind(file_name),
            "version_date": version_date(file_month(file_name)),
        }
    )
    return annotated.filter("version_date IS NOT NULL").select(
        *_DELIVERY_COLUMNS, "content"
    )


def find_delivery_errors(blocks: DataFrame) -> DataFrame:
    """Return one row per unzipped monthly delivery, with its validation error, if any, in ``problem``."""
    error_expr = "IF(faulty_lines > 0, 'faulty_lines', problem) AS problem"
    return count_lines(blocks, _DELIVERY_COLUMNS).selectExpr(
        *_DELIVERY_COLUMNS, "line_count", error_expr
    )


def assign_arrival_status(arrivals: DataFrame, first_month: date) -> DataFrame:
    """Add each delivery's ``status``.

    The earliest valid delivery of each file is used. It is ready if its source has both files for every
    month from ``first_month`` through the delivery's own month, and is waiting otherwise.
    """
    in_range = col("version_date") >= first_month
    earliest_valid = (
        arrivals.filter(isnull("problem") & in_range)
        .groupBy("source_system", "version_date", "kind")
        .agg(F.min(struct(*ARRIVAL_ORDER))["archive_id"].alias("archive_id"))
    )
    # After deduplication a source has at most two rows per month, so window partitions are small.
    running_file_count = count("*").over(
        Window.partitionBy("source_system").orderBy("version_date")
    )
    expected_file_count = 2 * (
        calendar_months_between(lit(first_month), col("version_date")) + 1
    )
    status = when(running_file_count == expected_file_count, READY).otherwise(WAITING)
    statuses = earliest_valid.select("archive_id", status.alias("status"))
    fallback_status = (
        when(isnotnull("problem"), UNUSABLE)
        .when(in_range, SUPERSEDED)
        .otherwise(TOO_OLD)
    )
    return arrivals.join(statuses, "archive_id", "left").withColumn(
        "status", coalesce("status", fallback_status)
    )
