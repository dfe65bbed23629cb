"""Estimates and forecasts for scheduling, caching and monitoring."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from daicho.operators.estimates import estimate_durations, estimate_hot_codes
from daicho.operators.forecasts import predict_durations, predict_failures
from daicho.plans.summaries import update_summaries
from daicho.queries.common import scratch_root
from daicho.schemas import CHANGES, LOOKUPS, RUNS
from daicho.sources.tables import read_table

TRAINING_CUTOFF = datetime(2024, 1, 1)
HOT_SHARE, COLD_SHARE = 0.002, 0.001


def approx_changed_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate monthly and cumulative distinct counts of changed addresses per prefecture."""
    return update_summaries(
        read_table(spark, data_dir, CHANGES), scratch_root(spark), batch_id=0
    )


def approx_run_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate typical and worst-case run durations per mode and year, for setting schedules and timeouts."""
    return estimate_durations(read_table(spark, data_dir, RUNS))


def approx_hot_postal_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find postal codes that account for at least 0.2% of lookups, as candidates for caching."""
    return estimate_hot_codes(
        read_table(spark, data_dir, LOOKUPS), HOT_SHARE, COLD_SHARE
    )


def predict_run_duration(
    spark: SparkSession, data_dir: str, *, cutoff: datetime = TRAINING_CUTOFF
) -> DataFrame:
    """Train on runs before ``cutoff`` and compare predicted with actual durations for later runs."""
    return predict_durations(read_table(spark, data_dir, RUNS), cutoff)


def predict_run_failure(
    spark: SparkSession, data_dir: str, *, cutoff: datetime = TRAINING_CUTOFF
) -> DataFrame:
    """Train on runs before ``cutoff`` and predict the failure risk of each later run."""
    return predict_failures(read_table(spark, data_dir, RUNS), cutoff)
