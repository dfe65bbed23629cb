"""Reconstruct the master table's history from its initial snapshot and the monthly changes.

Windows run after deduplication to one row per key and month, so their partitions stay small for any key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    explode,
    expr,
    lag,
    last,
    lead,
    lit,
    min_by,
    struct,
)

from daicho.functions.update_codes import REASON_LABELS, STATUS_LABELS, code_to_label
from daicho.operators.joins import join_summary
from daicho.operators.merge import HAS_EFFECTIVE_CHANGE
from daicho.schemas import ADDRESS_COLUMNS, KEY_COLUMNS, READING_COLUMNS
from daicho.storage.scratch import materialize_measured

_STATE_AFTER_MONTH = "IF(del_rows = 0, added, NULL)"


def build_key_states(master: DataFrame, delta: DataFrame) -> DataFrame:
    """Return each key's ``state`` (its readings, or null if absent) after every month with an effective change.

    A master key's initial state has a null ``version_date`` and the readings of its row with the smallest id.
    """
    initial = master.groupBy(*KEY_COLUMNS).agg(
        min_by(struct(*READING_COLUMNS), "id").alias("state")
    )
    monthly = delta.filter(HAS_EFFECTIVE_CHANGE).selectExpr(
        *KEY_COLUMNS, "version_date", f"{_STATE_AFTER_MONTH} AS state"
    )
    # With both inputs partitioned by key, grouping the union by key needs no further shuffle.
    return monthly.repartition(*KEY_COLUMNS).unionByName(
        initial, allowMissingColumns=True
    )


def build_periods(master: DataFrame, delta: DataFrame) -> DataFrame:
    """Build the SCD Type 2 validity periods in which each key was present with unchanged readings."""
    key_window = Window.partitionBy(*KEY_COLUMNS).orderBy("version_date")
    transitions = (
        build_key_states(master, delta)
        .withColumn("previous", lag("state").over(key_window))
        .filter("NOT state <=> previous")
    )
    return (
        transitions.withColumn("period_no", count("state").over(key_window))
        .withColumn("valid_to", lead("version_date").over(key_window))
        .filter("state IS NOT NULL")
        .select("*", "state.*")
        .select(
            *ADDRESS_COLUMNS,
            "period_no",
            col("version_date").alias("valid_from"),
            "valid_to",
        )
    )


def count_monthly_changes(master: DataFrame, delta: DataFrame) -> DataFrame:
    """Count inserted, updated and deleted rows per month and prefecture, along with the resulting row count."""
    prior_window = (
        Window.partitionBy(*KEY_COLUMNS)
        .orderBy("version_date")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    effective_change = expr(
        f"IF({HAS_EFFECTIVE_CHANGE}, struct({_STATE_AFTER_MONTH} AS state), NULL)"
    )
    monthly_changes, metrics = materialize_measured(
        delta.withColumns(
            {
                "previous": last(effective_change, ignorenulls=True).over(prior_window),
                "was_deleted": F.sum("del_rows").over(prior_window) > 0,
            }
        ),
        {"dates": collect_set("version_date")},
    )
    date_spine = (
        master.selectExpr("prefecture", "1 AS start")
        .union(monthly_changes.selectExpr("prefecture", "0"))
        .groupBy("prefecture")
        .agg(F.sum("start").alias("start"))
        .withColumn("version_date", explode(lit(metrics["dates"]).cast("array<date>")))
    )
    running_window = Window.partitionBy("prefecture").orderBy("version_date")
    return (
        _count_changes_per_key(master, monthly_changes)
        .unionByName(date_spine, allowMissingColumns=True)
        .groupBy("version_date", "prefecture")
        .agg(
            *(
                expr(f"nvl(sum({name}), 0) AS {name}")
                for name in ("inserted", "updated", "deleted", "start")
            )
        )
        .withColumn(
            "rows_after",
            col("start") + expr("sum(inserted - deleted)").over(running_window),
        )
        .drop("start")
    )


def count_by_reason(changes: DataFrame) -> DataFrame:
    """Count landed change rows and their distinct keys per month, kind, prefecture, status and reason."""
    return changes.groupBy(
        "version_date",
        "kind",
        "prefecture",
        code_to_label(col("update_status"), STATUS_LABELS).alias("status_label"),
        code_to_label(col("update_reason"), REASON_LABELS).alias("reason_label"),
    ).agg(
        count("*").alias("row_count"),
        count_distinct("zip_code7", "city", "town").alias("key_count"),
    )


def _count_changes_per_key(master: DataFrame, monthly_changes: DataFrame) -> DataFrame:
    """Count changes per key without replaying each month. A key's rows can have different readings only
    before its first effective change; after that they agree, and the ``previous`` state determines their count.
    """
    first_changes = monthly_changes.filter(
        f"{HAS_EFFECTIVE_CHANGE} AND previous IS NULL"
    ).select(*KEY_COLUMNS, "added")
    master_counts = (
        join_summary(master, first_changes, KEY_COLUMNS, "inner")
        .groupBy(*KEY_COLUMNS)
        .agg(
            count("*").alias("held"),
            count_if(struct(*READING_COLUMNS) != col("added")).alias("unlike"),
        )
    )
    rows_before_sql = """CASE WHEN previous IS NULL THEN nvl(held, 0)
                          WHEN previous.state IS NULL THEN 0
                          WHEN was_deleted THEN 1 ELSE nvl(held, 1) END"""
    return (
        monthly_changes.join(master_counts, list(KEY_COLUMNS), "left")
        .withColumn("rows_before", expr(rows_before_sql))
        .withColumn("inserted", expr("int(added IS NOT NULL AND rows_before = 0)"))
        .selectExpr(
            "version_date",
            "prefecture",
            "inserted",
            """CASE WHEN added IS NULL THEN 0 WHEN previous IS NULL THEN unlike
                    WHEN added != previous.state THEN rows_before END AS updated""",
            "IF(del_rows > 0, rows_before + inserted, 0) AS deleted",
        )
    )
