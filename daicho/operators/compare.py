"""Comparisons between two versions of a master table.

Duplicate rows are aggregated before any shuffle, so comparisons avoid many-to-many joins.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, struct, when

from daicho.operators.joins import join_summary
from daicho.operators.merge import compact_monthly_deltas
from daicho.schemas import ADD, ADDRESS_COLUMNS, ADDRESS_LAYOUT, DEL, Layout


def count_rows_per_side(
    master: DataFrame, snapshot: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Count ``master_rows`` and ``snapshot_rows`` for each combination of ``columns`` on either side."""
    combined = master.selectExpr(*columns, "true AS in_master").union(
        snapshot.selectExpr(*columns, "false")
    )
    return combined.groupBy(*columns).agg(
        expr("count_if(in_master) AS master_rows"),
        expr("count_if(NOT in_master) AS snapshot_rows"),
    )


def compare_snapshots(
    master: DataFrame, snapshot: DataFrame, columns: Sequence[str] = ADDRESS_COLUMNS
) -> DataFrame:
    """Return the combinations of ``columns`` whose row counts differ between ``master`` and ``snapshot``."""
    return count_rows_per_side(master, snapshot, columns).filter(
        "master_rows != snapshot_rows"
    )


def find_drift(
    master: DataFrame,
    delta: DataFrame,
    snapshot: DataFrame,
    layout: Layout = ADDRESS_LAYOUT,
) -> DataFrame:
    """Return the keys on which ``master``, after applying ``delta``, differs from ``snapshot``.

    The updated master is never built. A key with no effective monthly change is compared as is; any other
    key is either deleted or has the most recently added values in all its rows.
    """
    key_columns = list(layout.key)
    snapshot_values = when(col("snapshot_rows") > 0, struct(*layout.values))
    key_summary = (
        count_rows_per_side(master, snapshot, layout.columns)
        .unionByName(
            compact_monthly_deltas(delta, layout=layout), allowMissingColumns=True
        )
        .groupBy(*key_columns)
        .agg(
            expr("nvl(sum(master_rows), 0) AS held"),
            expr("nvl(sum(snapshot_rows), 0) AS snapshot_rows"),
            expr("bool_or(master_rows = 0 OR snapshot_rows = 0) AS differs_as_held"),
            (
                (F.min(snapshot_values) != F.max("added"))
                | (F.max(snapshot_values) != F.max("added"))
            ).alias("differs_as_added"),
            expr("count(added) > 0 AS is_added"),
            expr("max(del_rows) > 0 AS was_deleted"),
            F.max("version_date").alias("last_change"),
        )
        .withColumn(
            "master_rows", expr("greatest(IF(was_deleted, 0, held), int(is_added))")
        )
    )
    drift = """CASE WHEN master_rows = 0 THEN IF(snapshot_rows > 0, 'missing', NULL)
                    WHEN snapshot_rows = 0 THEN 'surplus'
                    WHEN IF(is_added, differs_as_added, differs_as_held) THEN 'readings'
                    WHEN master_rows != snapshot_rows THEN 'repeats' END"""
    classified = key_summary.selectExpr(
        *key_columns, f"{drift} AS drift", "master_rows", "snapshot_rows", "last_change"
    )
    return classified.filter("drift IS NOT NULL")


def derive_changes(
    master: DataFrame, snapshot: DataFrame, layout: Layout = ADDRESS_LAYOUT
) -> DataFrame:
    """Return the add and del rows that sync ``master`` with ``snapshot``, one per changed key.

    Conflicting adds are not applied, so a key with several sets of values in the snapshot uses the smallest.
    """
    values = struct(*layout.values)
    combined = master.select(*layout.key, "id", values.alias("held")).unionByName(
        snapshot.select(*layout.key, values.alias("wanted")), allowMissingColumns=True
    )
    return (
        combined.groupBy(*layout.key)
        .agg(
            expr("min(held) <=> min(wanted) AND max(held) <=> min(wanted) AS level"),
            expr(f"IF(min(wanted) IS NULL, '{DEL}', '{ADD}') AS kind"),
            expr("coalesce(min(wanted), min_by(held, id)) AS sent"),
        )
        .filter("NOT level")
        .select("kind", *layout.key, "sent.*")
    )


def classify_restored_rows(
    restored: DataFrame, replaced: DataFrame, layout: Layout = ADDRESS_LAYOUT
) -> DataFrame:
    """Label each restored row with the ``effect`` of the restore: ``returned``, ``reverted`` or ``same``."""
    previous_rows = (
        replaced.select(*layout.columns).distinct().withColumn("had_row", lit(True))
    )
    previous_keys = (
        replaced.select(*layout.key).distinct().withColumn("had_key", lit(True))
    )
    joined = join_summary(
        join_summary(restored, previous_rows, layout.columns), previous_keys, layout.key
    )
    effect = (
        "CASE WHEN had_row THEN 'same' WHEN had_key THEN 'reverted' ELSE 'returned' END"
    )
    return joined.selectExpr(*restored.columns, f"{effect} AS effect")
