"""Build new master table versions alongside the live version and publish them."""

from __future__ import annotations

import json
import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    collect_set,
    count,
    count_if,
    expr,
    lit,
    to_json,
)
from pyspark.sql.types import StructType

from daicho.operators.ids import generate_bucketed_id, generate_positional_id
from daicho.operators.layout import (
    range_partition_by_key,
    column_statistics,
    target_file_count,
)
from daicho.operators.merge import (
    INSERTED,
    UNCHANGED,
    UPDATED,
    Order,
    compact_monthly_deltas,
    merge_delta,
    split_master,
)
from daicho.schemas import (
    ADDRESS_COLUMNS,
    KEY_COLUMNS,
    LONG,
    READING_COLUMNS,
    TEXT,
    optional,
    required,
)
from daicho.session import run_concurrently, create_local_df
from daicho.storage.folders import Folder
from daicho.storage.scratch import materialize, materialize_measured, passing_folder
from daicho.storage.store import Store
from daicho.storage.table import Table, Version

log = logging.getLogger(__name__)

# Row counts stored in a merged version's metadata (``facts``).
MERGE_COUNTS = {
    INSERTED: f"action = '{INSERTED}'",
    UPDATED: f"action = '{UPDATED}'",
    UNCHANGED: f"action = '{UNCHANGED}'",
    "deleted": "deleted",
    "net_changes": f"IF(deleted, action != '{INSERTED}', action IN ('{INSERTED}', '{UPDATED}'))",
}

# Repartition the whole master once this fraction of its rows would fall outside the base range partitions.
MAX_SHUFFLED_FRACTION = 0.25
# Once the newest set of range partitions holds this fraction of the rows, seal it and start a new set.
MAX_RECENT_FRACTION = MAX_SHUFFLED_FRACTION / 4

_NOT_DELETED = "NOT deleted"

_STATISTICS_SCHEMA = StructType(
    [
        *required(TEXT, "column_name"),
        *required(LONG, "row_count", "null_count"),
        *optional(TEXT, "min_value", "max_value"),
        *required(LONG, "distinct_estimate"),
    ]
)


@dataclass(frozen=True)
class StagedDelta:
    """A delta that is materialized because a merge reads it several times."""

    rows: DataFrame
    months: list[date]
    adds: int
    refused: int


def stage_delta(
    delta: DataFrame, folder: Folder | None = None, partition_by: str | None = None
) -> StagedDelta:
    staged_df, metrics = materialize_measured(
        delta,
        {
            "months": collect_set("version_date"),
            "adds": count("added"),
            "refused": count_if("refused"),
        },
        folder,
        partition_by=partition_by,
    )
    return StagedDelta(
        staged_df, sorted(metrics["months"]), metrics["adds"], metrics["refused"]
    )


def build_refusals(
    table: Table, delta: StagedDelta, run_id: int | None = None
) -> Version | None:
    """Write the keys with conflicting adds, if any, so they can be reported to the publisher."""
    if not delta.refused:
        return None
    log.warning(
        "the adds of %d keys disagree and are not applied; see %s",
        delta.refused,
        table.path,
    )
    return table.build(
        describe_add_conflicts(delta.rows).withColumn("run_id", lit(run_id))
    )


def describe_add_conflicts(delta: DataFrame) -> DataFrame:
    """Return a delta's rejected keys with the number of conflicting ``variants`` and their concatenated ``readings``."""
    readings_sql = (
        f"concat_ws('/', {', '.join(f'offer.{name}' for name in READING_COLUMNS)})"
    )
    return delta.filter("refused").selectExpr(
        "*",
        "size(disputed) AS variants",
        f"array_join(sort_array(transform(disputed, offer -> {readings_sql})), '|') AS readings",
    )


def record_add_conflicts(store: Store, delta: StagedDelta) -> None:
    """Append the keys with conflicting adds to the store's ``refused`` table."""
    if conflicts := build_refusals(store.refused, delta):
        store.refused.extend(conflicts)


def build_arranged(
    table: Table, master: DataFrame, row_count: int, range_sets: Sequence[Column] = ()
) -> Version:
    """Write a master of about ``row_count`` rows, range-partitioned by key, collecting statistics in the same pass."""
    num_files = target_file_count(row_count)
    partitioned = range_partition_by_key(master, num_files, sets=range_sets)
    return table.build(partitioned, {"statistics": _statistics_json(table)}).noting(
        ranges=num_files
    )


def read_statistics(table: Table) -> DataFrame:
    """Return one row of statistics per column of the live version, computing them if none are stored."""
    live = table.live
    statistics = (
        live.facts.get("statistics")
        or table.read(live).agg(_statistics_json(table)).first()[0]
    )
    return create_local_df(table.spark, json.loads(statistics), _STATISTICS_SCHEMA)


def build_full_version(
    table: Table, addresses: DataFrame, row_count: int, run_id: int | None = None
) -> Version:
    """Like ``build_arranged``, but also assign ids. Duplicates are kept and no existing rows carry over."""
    num_files = target_file_count(row_count)
    master = range_partition_by_key(addresses, num_files).select(
        generate_positional_id(table.last_id, num_files).alias("id"),
        *ADDRESS_COLUMNS,
        lit(run_id).alias("run_id"),
    )
    return table.build(master, {"statistics": _statistics_json(table)}).noting(
        ranges=num_files
    )


def build_merged(
    table: Table,
    delta: StagedDelta,
    order: Order = Order.ADD_FIRST,
    run_id: int | None = None,
) -> Version:
    """Merge ``delta`` (one row per key) with the live master into a new version partitioned for key lookups.

    Only rows that the delta may affect are joined to it. If the master is already range-partitioned by key, the
    other rows are copied file by file without a shuffle. Rows that this and earlier merges inserted or moved out
    of the base partitions are stored in a few additional sets of range partitions, and only the newest set is
    reshuffled. A lookup reads one file per set.
    """
    live = table.live
    new_id = generate_bucketed_id(KEY_COLUMNS, table.last_id, delta.adds)
    with passing_folder(table.spark, "merge") as scratch:
        candidates, untouched = split_master(table.read(live), delta.rows)
        candidates, metrics = materialize_measured(
            candidates, {"rows": count("*")}, scratch
        )
        merged = merge_delta(
            candidates, delta.rows, order, new_id=new_id, run_id=run_id
        )
        moved_rows = live.facts.get("moved_rows", 0) + metrics["rows"]
        if "ranges" in live.facts and moved_rows < MAX_SHUFFLED_FRACTION * live.rows:
            version = _build_incremental_version(
                table, live, delta.rows, merged, metrics["rows"] + delta.adds
            )
        else:
            num_files = target_file_count(live.rows + delta.adds)
            partitioned = range_partition_by_key(
                untouched.unionByName(merged), num_files
            )
            version = table.build(
                partitioned, _merge_metrics(table), keep=_NOT_DELETED
            ).noting(ranges=num_files)
    return replace(version, follows=live.number)


def publish_delta(
    store: Store, delta: DataFrame, order: Order = Order.ADD_FIRST
) -> Version:
    """Apply one month, or a whole backlog, to the live master in one pass and as one new version."""
    with passing_folder(store.spark, "delta") as scratch:
        staged = net_delta = stage_delta(delta, scratch)
        if len(staged.months) > 1:
            net_delta = replace(
                staged,
                rows=materialize(compact_monthly_deltas(staged.rows, order), scratch),
            )
            order = Order.DELETE_FIRST
        version, _ = run_concurrently(
            store.spark,
            lambda: build_merged(store.master, net_delta, order),
            lambda: record_add_conflicts(store, staged),
        )
    return store.master.switch(
        version.noting(version_date=max(staged.months, default=None))
    )


def publish_each_month(
    store: Store,
    delta: DataFrame,
    order: Order = Order.ADD_FIRST,
    switch: Callable[[Version], object] | None = None,
) -> None:
    """Apply the months of ``delta`` in order, publishing a separate version for each.

    ``switch`` makes a built version live. Callers can override it to run their own logic at publish time.
    """
    switch = switch or store.master.switch
    with passing_folder(store.spark, "delta") as scratch:
        staged = stage_delta(delta, scratch, partition_by="version_date")
        for month in staged.months:
            month_delta = replace(
                staged, rows=staged.rows.filter(col("version_date") == month)
            )
            switch(
                build_merged(store.master, month_delta, order).noting(
                    version_date=month
                )
            )
        record_add_conflicts(store, staged)


def _build_incremental_version(
    table: Table, live: Version, delta: DataFrame, merged: DataFrame, merged_rows: int
) -> Version:
    """Repartition ``merged`` with the newest partition set, unless it is full, and copy other rows without a shuffle."""

    def read_untouched(files: list[str]) -> DataFrame:
        return split_master(table.read_files(files), delta)[1]

    base_files, incremental_files = table.files(live, live.facts["ranges"])
    recent_files, recent_rows = [], 0
    if 0 < live.facts.get("recent_rows", 0) < MAX_RECENT_FRACTION * live.rows:
        recent_files = table.files(live, live.facts["copied_files"])[1]
        recent_rows = live.facts["recent_rows"]
    sealed_files = sorted(set(incremental_files) - set(recent_files))
    parts = {
        "first": read_untouched(base_files),
        "settled": read_untouched(sealed_files),
        "recent": range_partition_by_key(
            read_untouched(recent_files).unionByName(merged),
            target_file_count(recent_rows + merged_rows),
        ),
    }
    combined = reduce(
        DataFrame.unionByName,
        [part.withColumn("part", lit(name)) for name, part in parts.items()],
    )
    metric_exprs = {
        **_merge_metrics(table),
        "moved_rows": expr(f"count_if(part != 'first' AND {_NOT_DELETED})"),
        "recent_rows": expr(f"count_if(part = 'recent' AND {_NOT_DELETED})"),
    }
    return table.build(combined, metric_exprs, keep=_NOT_DELETED).noting(
        ranges=len(base_files), copied_files=len(base_files + sealed_files)
    )


def _merge_metrics(table: Table) -> dict[str, Column]:
    counts = {
        name: expr(f"count_if({condition})") for name, condition in MERGE_COUNTS.items()
    }
    return {**counts, "statistics": _statistics_json(table, _NOT_DELETED)}


def _statistics_json(table: Table, row_filter: str = "true") -> Column:
    return to_json(
        array(*(column_statistics(name, row_filter) for name in table.spec.columns))
    )
