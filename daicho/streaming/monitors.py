"""Running aggregates over deliveries and runs.

There is no watermark because late rows must always be counted. State stays small regardless, at one
row per source and month. Each batch writes only the rows it changed. The number of state partitions
comes from the stream's session; see ``create_stream_session``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, greatest, least, struct, when

from daicho.functions.names import file_kind, file_month
from daicho.functions.times import month_start, publisher_date, whole_seconds_between
from daicho.schemas import (
    ADD,
    DATE,
    DEL,
    FAILED,
    FLAG,
    LONG,
    SUCCEEDED,
    TEXT,
    TIME,
    TableSpec,
    optional,
    required,
)
from daicho.streaming.base import RunningAggregate

MONTH_PAIRS = TableSpec(
    "month_pairs",
    (
        *required(TEXT, "source_system", "yymm"),
        *optional(TIME, "add_at", "del_at", "ready_at"),
        *optional(LONG, "wait_seconds"),
        *required(LONG, "deliveries"),
    ),
)

RUN_HEALTH = TableSpec(
    "run_health",
    (
        *required(TEXT, "source_system"),
        *required(DATE, "run_month"),
        *required(LONG, "runs", "failed", "landed_rows", "last_run_id"),
        *required(FLAG, "alert"),
    ),
)


class MonthPairs(RunningAggregate):
    """Tracks when the first non-empty add and del files were delivered for each source and month."""

    spec, key = MONTH_PAIRS, ("source_system", "yymm")

    def aggregate(self, stream: DataFrame) -> DataFrame:
        file_name = col("file_name")
        add_at, del_at = (
            F.min(when(col("kind") == kind, col("delivered_at"))) for kind in (ADD, DEL)
        )
        ready_at = when(
            add_at.isNotNull() & del_at.isNotNull(), greatest(add_at, del_at)
        )
        return (
            stream.withColumns(
                {"yymm": file_month(file_name), "kind": file_kind(file_name)}
            )
            .filter("yymm IS NOT NULL AND octet_length(content) > 0")
            .groupBy(*self.key)
            .agg(
                add_at.alias("add_at"),
                del_at.alias("del_at"),
                ready_at.alias("ready_at"),
                whole_seconds_between(least(add_at, del_at), ready_at).alias(
                    "wait_seconds"
                ),
                count("*").alias("deliveries"),
            )
        )


class RunHealth(RunningAggregate):
    """Aggregates ledger runs by source and month (publisher's time zone), alerting unless the latest succeeded."""

    spec, key = RUN_HEALTH, ("source_system", "run_month")

    def aggregate(self, stream: DataFrame) -> DataFrame:
        succeeded = col("status") == SUCCEEDED
        last_run = F.max(struct("started_at", "run_id", succeeded.alias("succeeded")))
        return (
            stream.filter("started_at IS NOT NULL")
            .withColumn("run_month", month_start(publisher_date(col("started_at"))))
            .groupBy(*self.key)
            .agg(
                count("*").alias("runs"),
                count_if(col("status") == FAILED).alias("failed"),
                F.sum(when(succeeded, col("landed_rows")).otherwise(0)).alias(
                    "landed_rows"
                ),
                last_run["run_id"].alias("last_run_id"),
                (~last_run["succeeded"]).alias("alert"),
            )
        )
