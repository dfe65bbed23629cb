"""Approximate metrics computed from sketches, whose size does not grow with the data."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    percentile_approx,
    spark_partition_id,
    xxhash64,
    year,
)

from daicho.functions.times import seconds_between
from daicho.schemas import SUCCEEDED, TOWN_COLUMNS

# 2^14 registers give a standard error below 1%.
DISTINCT_SKETCH_BITS = 14

QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
QUANTILE_ACCURACY = 10_000

SKETCH_MERGE_GROUPS = 256


def sketch_changed_addresses(changes: DataFrame) -> DataFrame:
    """Return the ``row_count`` and a mergeable HLL ``sketch`` of distinct addresses per prefecture and month."""
    sketch = hll_sketch_agg(xxhash64("zip_code7", *TOWN_COLUMNS), DISTINCT_SKETCH_BITS)
    return changes.groupBy("prefecture", "version_date").agg(
        count("*").alias("row_count"), sketch.alias("sketch")
    )


def estimate_changed_addresses(sketches: DataFrame) -> DataFrame:
    """Estimate monthly and cumulative distinct changed addresses. Late rows may give a month several sketches."""
    monthly_sketches = sketches.groupBy("prefecture", "version_date").agg(
        F.sum("row_count").alias("row_count"), hll_union_agg("sketch").alias("sketch")
    )
    running_sketch = hll_union_agg("sketch").over(
        Window.partitionBy("prefecture").orderBy("version_date")
    )
    return monthly_sketches.withColumns(
        {
            "month_estimate": hll_sketch_estimate("sketch"),
            "running_estimate": hll_sketch_estimate(running_sketch),
        }
    ).drop("sketch")


def estimate_durations(runs: DataFrame) -> DataFrame:
    """Estimate median and tail durations of successful runs per mode and year, in seconds."""
    seconds = seconds_between(col("started_at"), col("finished_at"))
    quantiles = percentile_approx(seconds, list(QUANTILES.values()), QUANTILE_ACCURACY)
    return (
        runs.filter(
            (col("status") == SUCCEEDED) & (col("finished_at") >= col("started_at"))
        )
        .groupBy("mode", year(col("started_at").cast("date")).alias("run_year"))
        .agg(
            count("*").alias("runs"),
            *(quantiles[i].alias(name) for i, name in enumerate(QUANTILES)),
        )
    )


def estimate_hot_codes(
    lookups: DataFrame, hot_share: float, cold_share: float
) -> DataFrame:
    """Return every postal code with at least ``hot_share`` of the traffic, and none below ``cold_share``.

    Each task builds one frequent-items sketch, so the codes themselves are not shuffled. The sketches are
    merged in groups to avoid a single-task bottleneck, and the per-group estimates are summed.
    A sketch of ``m`` items has a count error of at most 7 / m of its rows. It is sized for an error of half
    the gap between the two shares, and the threshold is the midpoint of that gap.
    """
    error_margin = (hot_share - cold_share) / 2
    max_items_tracked = math.ceil(7 / error_margin)
    codes = lookups.select("postal_code").filter("postal_code IS NOT NULL")
    return (
        codes.withColumn("merger", spark_partition_id() % SKETCH_MERGE_GROUPS)
        .groupBy("merger")
        .agg(
            expr(
                f"approx_top_k(postal_code, {max_items_tracked}, {max_items_tracked}) AS frequent"
            )
        )
        .select(inline("frequent"))
        .groupBy(col("item").alias("postal_code"))
        .agg(F.sum("count").alias("estimated_rows"))
        .withColumn("total_rows", codes.agg(count("*")).scalar())
        .filter(
            col("estimated_rows") >= col("total_rows") * (cold_share + error_margin)
        )
    )
