"""Queries that merge landed changes into the master and reconcile it with a snapshot."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from daicho.operators import compare, merge
from daicho.operators.ids import generate_bucketed_id
from daicho.operators.merge import Order, build_landed_delta, project_addresses
from daicho.plans.feeds import CsvFeed
from daicho.plans.outputs import write_delta_files
from daicho.plans.publish import publish_delta, record_add_conflicts, stage_delta
from daicho.plans.sync import SyncOptions, sync
from daicho.queries.common import (
    SQL_ADDRESS,
    SQL_KEY,
    SQL_READINGS,
    WITH_CHANGES,
    WITH_MASTERS,
    read_earliest_changes,
    scratch_root,
    create_seeded_store,
    with_old_id,
)
from daicho.schemas import (
    ADD,
    ADDRESS_COLUMNS,
    CHANGES,
    DEL,
    KEY_COLUMNS,
    MASTER,
    SNAPSHOT,
)
from daicho.session import run_concurrently
from daicho.sources.tables import read_table, read_tables
from daicho.storage.scratch import materialize
from daicho.storage.store import Store
from daicho.storage.table import replace_table

SNAPSHOT_VERSION = date(2026, 7, 1)


def apply_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the earliest month's changes, adds first, and return the stored master."""
    return _publish_and_read_master(
        spark, data_dir, read_earliest_changes(spark, data_dir), Order.ADD_FIRST
    )


def apply_month_delete_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the earliest month's changes, deletes first, so an address both deleted and added is retained."""
    return _publish_and_read_master(
        spark, data_dir, read_earliest_changes(spark, data_dir), Order.DELETE_FIRST
    )


def catch_up_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all landed monthly changes in one pass and return the stored master."""
    return _publish_and_read_master(
        spark, data_dir, read_table(spark, data_dir, CHANGES), Order.ADD_FIRST
    )


def upsert_adds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the earliest month's adds into the master and write each row with its merge action."""
    master = read_table(spark, data_dir, MASTER)
    store = Store(spark, scratch_root(spark)).set_up(ledger=False)
    delta, max_existing_id = run_concurrently(
        spark,
        lambda: stage_delta(
            build_landed_delta(
                read_earliest_changes(spark, data_dir).filter(col("kind") == ADD)
            )
        ),
        lambda: master.agg(F.max("id")).first()[0] or 0,
    )
    merged_df = merge.merge_delta(
        master,
        delta.rows,
        new_id=generate_bucketed_id(KEY_COLUMNS, max_existing_id, delta.adds),
    )
    merged_table, _ = run_concurrently(
        spark,
        lambda: replace_table(store.root, "merged_master", merged_df),
        lambda: record_add_conflicts(store, delta),
    )
    return with_old_id(merged_table.read(), max_existing_id, "action")


def delete_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the earliest month's deletes by key and return the stored master."""
    deletes = project_addresses(
        read_earliest_changes(spark, data_dir).filter(col("kind") == DEL)
    )
    remaining = merge.delete_by_key(read_table(spark, data_dir, MASTER), deletes)
    return replace_table(scratch_root(spark), MASTER, remaining).read()


MASTER_AFTER_DELETES_SQL = f"""{WITH_CHANGES}
SELECT * FROM postal_codes ANTI JOIN (FROM dels WHERE step = 1) USING ({SQL_KEY})
"""


def delta_effect_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run the merge of the earliest month's changes and count the outcomes per prefecture."""
    delta = build_landed_delta(read_earliest_changes(spark, data_dir))
    return merge.count_merge_effects(
        read_table(spark, data_dir, MASTER), delta, by="prefecture"
    )


DELTA_EFFECTS_SQL = f"""{WITH_CHANGES},
keys AS (
    SELECT {SQL_KEY}, count(*) FILTER (kind = 'add') AS a, count(*) FILTER (kind = 'del') AS d,
        coalesce(list(DISTINCT [{SQL_READINGS}]) FILTER (kind = 'add'), []) AS offered
    FROM changes WHERE step = 1 GROUP BY ALL),
held AS (SELECT {SQL_KEY}, list([{SQL_READINGS}]) AS old FROM postal_codes GROUP BY ALL),
fates AS (
    SELECT *, len(offered) = 1 AS counts, (counts AND old IS NULL)::INT AS new, coalesce(len(old), 0) AS old_rows,
        coalesce(len([r FOR r IN old IF r = offered[1]]), 0) AS same
    FROM keys LEFT JOIN held USING ({SQL_KEY}))
SELECT prefecture, sum(a)::BIGINT AS add_rows, sum(d)::BIGINT AS del_rows,
    count(*) FILTER (len(offered) > 1) AS refused, sum(new)::BIGINT AS inserted,
    sum(IF(counts, old_rows - same, 0))::BIGINT AS updated, sum(IF(counts, same, 0))::BIGINT AS unchanged,
    sum(IF(d > 0, old_rows + new, 0))::BIGINT AS deleted,
    count(*) FILTER (d > 0 AND old_rows + new = 0) AS delete_missed, count(*) FILTER (a > 0 AND d > 0) AS overlapping
FROM fates GROUP BY prefecture
"""


def compare_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return addresses whose row counts differ between the master and the landed snapshot."""
    master, snapshot = read_tables(spark, data_dir, MASTER, SNAPSHOT)
    return compare.compare_snapshots(master, project_addresses(snapshot))


SNAPSHOT_DIFFERENCES_SQL = f"""{WITH_CHANGES}
SELECT {SQL_ADDRESS}, coalesce(m, 0) AS master_rows, coalesce(s, 0) AS snapshot_rows
FROM (SELECT {SQL_ADDRESS}, count(*) AS m FROM postal_codes GROUP BY ALL)
FULL JOIN (SELECT {SQL_ADDRESS}, count(*) AS s FROM snapshot GROUP BY ALL) USING ({SQL_ADDRESS})
WHERE m IS DISTINCT FROM s
"""


def delta_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find keys where the master differs from the snapshot after applying all monthly deltas."""
    master, changes, snapshot = read_tables(spark, data_dir, MASTER, CHANGES, SNAPSHOT)
    return compare.find_drift(
        master, build_landed_delta(changes), project_addresses(snapshot)
    )


DRIFT_SQL = f"""{WITH_MASTERS},
ours AS (
    SELECT {SQL_KEY}, count(*) AS m, list_sort(list(DISTINCT [{SQL_READINGS}])) AS mv FROM caught_up GROUP BY ALL),
theirs AS (
    SELECT {SQL_KEY}, count(*) AS s, list_sort(list(DISTINCT [{SQL_READINGS}])) AS sv FROM snapshot GROUP BY ALL),
touched AS (SELECT {SQL_KEY}, max(version_date) AS last_change FROM changes GROUP BY ALL)
SELECT {SQL_KEY},
    CASE WHEN m IS NULL THEN 'missing' WHEN s IS NULL THEN 'surplus'
         WHEN mv <> sv THEN 'readings' WHEN m <> s THEN 'repeats' END AS drift,
    coalesce(m, 0) AS master_rows, coalesce(s, 0) AS snapshot_rows, last_change
FROM (FROM ours FULL JOIN theirs USING ({SQL_KEY})) LEFT JOIN touched USING ({SQL_KEY})
WHERE drift IS NOT NULL
"""


def derive_delta_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the add and del files needed to sync the master with the snapshot, and return their rows."""
    master, snapshot = read_tables(spark, data_dir, MASTER, SNAPSHOT)
    root = scratch_root(spark)
    changes = replace_table(
        root,
        "derived_changes",
        compare.derive_changes(master, project_addresses(snapshot)),
    )
    write_delta_files(changes.read(), root, SNAPSHOT_VERSION)
    return changes.read().select("kind", *ADDRESS_COLUMNS)


DERIVED_CHANGES_SQL = f"""{WITH_CHANGES},
wanted AS (SELECT DISTINCT ON ({SQL_KEY}) {SQL_ADDRESS} FROM snapshot ORDER BY {SQL_READINGS}),
uniform AS (
    SELECT * FROM (SELECT DISTINCT {SQL_ADDRESS} FROM postal_codes)
    QUALIFY count(*) OVER (PARTITION BY {SQL_KEY}) = 1),
oldest AS (SELECT DISTINCT ON ({SQL_KEY}) {SQL_ADDRESS} FROM postal_codes ORDER BY id)
SELECT 'add' AS kind, * FROM wanted ANTI JOIN uniform USING ({SQL_ADDRESS})
UNION ALL SELECT 'del', * FROM oldest ANTI JOIN snapshot USING ({SQL_KEY})
"""


def sync_derived_delta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sync the master with the snapshot using derived delta files. Unlike a full load, this preserves ids."""
    store = create_seeded_store(spark, data_dir, MASTER)
    max_existing_id = store.master.last_id
    feed_dir = scratch_root(spark)
    snapshot = project_addresses(read_table(spark, data_dir, SNAPSHOT))
    write_delta_files(
        materialize(compare.derive_changes(store.master.read(), snapshot)),
        feed_dir,
        SNAPSHOT_VERSION,
    )
    run = sync(
        store, CsvFeed(spark, feed_dir), SyncOptions(yymm=f"{SNAPSHOT_VERSION:%y%m}")
    )
    return with_old_id(store.master.read(), max_existing_id).withColumn(
        "status", lit(run.status)
    )


def _publish_and_read_master(
    spark: SparkSession, data_dir: str, changes: DataFrame, order: Order
) -> DataFrame:
    store = create_seeded_store(spark, data_dir, MASTER)
    max_existing_id = store.master.last_id
    publish_delta(store, build_landed_delta(changes), order)
    return with_old_id(store.master.read(), max_existing_id)
