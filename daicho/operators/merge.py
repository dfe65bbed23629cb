"""Merge add and del rows into a master table.

Change rows are first aggregated into a *delta*: one row per month and key, with

- ``add_rows`` and ``del_rows``: the number of rows of each kind for the key;
- ``added``: the added values if they are identical across all adds, otherwise null;
- ``refused``: whether the adds conflict, in which case all of them are rejected;
- ``disputed``: the distinct added values if they conflict, otherwise null.

Keys are unique within each month of a delta, so joining a month to the master never fans out,
even if the feed or the master contains duplicate keys.
"""

from __future__ import annotations

from enum import StrEnum

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, lit

from daicho.operators.joins import count_matching, join_summary, split_by_candidate_keys
from daicho.schemas import ADD, ADDRESS_COLUMNS, ADDRESS_LAYOUT, DEL, Layout
from daicho.storage.scratch import materialize

INSERTED = "inserted"
UPDATED = "updated"
UNCHANGED = "unchanged"
UNTOUCHED = "untouched"

# A delta row takes effect if it deletes the key or has a non-conflicting add.
HAS_EFFECTIVE_CHANGE = "(del_rows > 0 OR added IS NOT NULL)"


class Order(StrEnum):
    """Order of a month's adds and deletes. A key in both is deleted (add-first) or reinserted as one row (delete-first)."""

    ADD_FIRST = "add-first"
    DELETE_FIRST = "delete-first"


def project_addresses(landed: DataFrame, *passthrough_columns: str) -> DataFrame:
    """Select ``passthrough_columns`` followed by the master's seven address columns from landed rows."""
    return landed.withColumnRenamed("zip_code7", "postal_code").select(
        *passthrough_columns, *ADDRESS_COLUMNS
    )


def aggregate_changes(
    changes: DataFrame, layout: Layout = ADDRESS_LAYOUT, *extra_aggregates: Column
) -> DataFrame:
    """Aggregate rows with ``version_date``, ``kind`` and the layout's columns into a delta, adding ``extra_aggregates``."""
    add_values_sql = f"IF(kind = '{ADD}', {_values_struct_sql(layout)}, NULL)"
    return changes.groupBy(*layout.key, "version_date").agg(
        expr(f"count_if(kind = '{ADD}') AS add_rows"),
        expr(f"count_if(kind = '{DEL}') AS del_rows"),
        expr(
            f"IF(min({add_values_sql}) = max({add_values_sql}), min({add_values_sql}), NULL) AS added"
        ),
        expr(f"NOT min({add_values_sql}) <=> max({add_values_sql}) AS refused"),
        expr(
            f"IF(min({add_values_sql}) != max({add_values_sql}), collect_set({add_values_sql}), NULL) AS disputed"
        ),
        *extra_aggregates,
    )


def build_landed_delta(landed_changes: DataFrame) -> DataFrame:
    """Build a delta from landed add and del rows."""
    return aggregate_changes(project_addresses(landed_changes, "version_date", "kind"))


def compact_monthly_deltas(
    delta: DataFrame, order: Order = Order.ADD_FIRST, layout: Layout = ADDRESS_LAYOUT
) -> DataFrame:
    """Compact monthly deltas into one row per key, to be merged with ``Order.DELETE_FIRST``.

    Applying months sequentially, each in ``order``, removes the existing rows of every key that was
    ever deleted and leaves the result of the key's latest effective change. A backlog of any length
    can therefore be applied in one pass over the master.
    """
    surviving_add_sql = (
        "added"
        if Order(order) is Order.DELETE_FIRST
        else "IF(del_rows = 0, added, NULL)"
    )
    return delta.groupBy(*layout.key).agg(
        expr("max(version_date) AS version_date"),
        expr("sum(del_rows) AS del_rows"),
        expr(
            f"max_by({surviving_add_sql}, IF({HAS_EFFECTIVE_CHANGE}, version_date, NULL)) AS added"
        ),
    )


def split_master(
    master: DataFrame, delta: DataFrame, layout: Layout = ADDRESS_LAYOUT
) -> tuple[DataFrame, DataFrame]:
    """Split the master, without a shuffle, into rows ``delta`` may change and the rest in ``merge_delta``'s output schema."""
    candidates, unaffected = split_by_candidate_keys(
        master, delta.filter(HAS_EFFECTIVE_CHANGE).select(*layout.key)
    )
    return candidates, unaffected.selectExpr(
        "id", *layout.columns, "run_id", f"'{UNTOUCHED}' AS action", "false AS deleted"
    )


def merge_delta(
    master: DataFrame,
    delta: DataFrame,
    order: Order = Order.ADD_FIRST,
    *,
    new_id: Column | None = None,
    run_id: int | None = None,
    layout: Layout = ADDRESS_LAYOUT,
) -> DataFrame:
    """Apply one month's ``delta`` and return all existing and inserted rows, including deleted ones.

    ``action`` records the effect of the adds on a row, and ``deleted`` flags rows removed by the dels;
    the new master is the rows that are not deleted. An add is an upsert: it overwrites the values of
    all rows with its key, or inserts one row with an id from ``new_id``. Rows that were inserted or
    whose values changed get ``run_id``, if provided. Row order is not guaranteed.
    """
    key_columns = list(layout.key)
    adds_first = Order(order) is Order.ADD_FIRST
    run_id_sql = "CAST(NULL AS BIGINT)" if run_id is None else f"{run_id}L"
    can_update_sql = "true" if adds_first else "del_rows = 0"

    changes = delta.filter(HAS_EFFECTIVE_CHANGE).selectExpr(
        *key_columns, f"IF({can_update_sql}, added, NULL) AS added", "del_rows"
    )
    action_sql = f"""CASE WHEN added IS NULL THEN '{UNTOUCHED}'
                      WHEN added = {_values_struct_sql(layout)} THEN '{UNCHANGED}' ELSE '{UPDATED}' END"""
    existing_rows = join_summary(master, changes, key_columns).selectExpr(
        "id",
        *key_columns,
        *(
            f"IF(added IS NULL, {name}, added.{name}) AS {name}"
            for name in layout.values
        ),
        f"IF(added != {_values_struct_sql(layout)}, coalesce({run_id_sql}, run_id), run_id) AS run_id",
        f"{action_sql} AS action",
        "coalesce(del_rows > 0, false) AS deleted",
    )

    adds = delta.filter("added IS NOT NULL")
    matched_keys = count_matching(
        master, key_columns, adds.filter(can_update_sql).select(*key_columns), "held"
    )
    inserted_rows = (
        adds.join(matched_keys, key_columns, "left_anti")
        .withColumn("id", lit(None).cast("long") if new_id is None else new_id)
        .selectExpr(
            "id",
            *key_columns,
            "added.*",
            f"{run_id_sql} AS run_id",
            f"'{INSERTED}' AS action",
            "del_rows > 0 AS deleted" if adds_first else "false AS deleted",
        )
    )
    return existing_rows.unionByName(inserted_rows)


def delete_by_key(
    master: DataFrame, deletes: DataFrame, layout: Layout = ADDRESS_LAYOUT
) -> DataFrame:
    """Remove master rows whose key is in ``deletes``. Unmatched and duplicate delete keys are ignored."""
    keys = materialize(deletes.select(*layout.key).distinct())
    return join_summary(master, keys, layout.key, "left_anti").select(*master.columns)


def count_merge_effects(
    master: DataFrame, delta: DataFrame, by: str, layout: Layout = ADDRESS_LAYOUT
) -> DataFrame:
    """Return dry-run counts for an add-first merge of one month's ``delta``, grouped by the key column ``by``."""
    key_columns = list(layout.key)
    delta = materialize(delta.drop("disputed"))
    match_counts = (
        join_summary(master, delta.select(*key_columns, "added"), key_columns, "inner")
        .groupBy(*key_columns)
        .agg(
            expr("count(*) AS held"),
            expr(f"count_if(added = {_values_struct_sql(layout)}) AS alike"),
        )
    )
    per_key_metrics = {
        "add_rows": "add_rows",
        "del_rows": "del_rows",
        "refused": "int(refused)",
        INSERTED: "int(is_new)",
        UPDATED: "IF(added IS NULL, 0, held - alike)",
        UNCHANGED: "alike",
        "deleted": "IF(del_rows > 0, held + int(is_new), 0)",
        "delete_missed": "int(del_rows > 0 AND held = 0 AND NOT is_new)",
        "overlapping": "int(add_rows > 0 AND del_rows > 0)",
    }
    return (
        delta.join(match_counts, key_columns, "left")
        .fillna(0, ["held", "alike"])
        .withColumn("is_new", expr("added IS NOT NULL AND held = 0"))
        .groupBy(by)
        .agg(
            *(
                expr(f"sum({metric_sql})").alias(name)
                for name, metric_sql in per_key_metrics.items()
            )
        )
    )


def _values_struct_sql(layout: Layout) -> str:
    return f"struct({', '.join(layout.values)})"
