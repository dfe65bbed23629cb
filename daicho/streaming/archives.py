"""Incrementally sync the master table and its run ledger from a stream of deliveries."""

from __future__ import annotations

from collections.abc import Callable
from datetime import date, datetime
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count,
    explode,
    expr,
    lag,
    max_by,
    when,
)
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import ArrayType

from daicho.functions.times import as_utc
from daicho.operators.backlog import (
    READY,
    find_delivery_errors,
    assign_arrival_status,
    select_monthly_deliveries,
)
from daicho.operators.deliveries import with_digest
from daicho.operators.ids import generate_bucketed_id
from daicho.operators.joins import join_summary
from daicho.operators.landing import parse_lines
from daicho.operators.layout import (
    range_partition_by_key,
    postal_code_prefix,
    target_file_count,
    build_prefix_filter,
)
from daicho.operators.merge import (
    HAS_EFFECTIVE_CHANGE,
    INSERTED,
    UPDATED,
    Order,
    compact_monthly_deltas,
    merge_delta,
    project_addresses,
    aggregate_changes,
)
from daicho.plans.publish import build_arranged, describe_add_conflicts
from daicho.plans.runs import Run, recover_ledger, next_run_id
from daicho.plans.sync import SyncOptions
from daicho.schemas import (
    ADD,
    ADDRESS_COLUMNS,
    ADDRESS_LAYOUT,
    DATE,
    DIFF,
    INT,
    KEY_COLUMNS,
    LONG,
    MASTER,
    RUNS,
    TEXT,
    TIME,
    TableSpec,
    optional,
    required,
)
from daicho.session import run_concurrently, create_local_df
from daicho.sources.archives import BLOCK_FILE_OPTIONS, explode_blocks, unzip
from daicho.storage.folders import Folder
from daicho.storage.scratch import materialize, materialize_measured, passing_folder
from daicho.storage.store import Store
from daicho.storage.table import Table, Version
from daicho.streaming.base import UpsertTable, StreamJob

_ARCHIVE_FIELDS = (
    required(LONG, "archive_id")
    + required(DATE, "version_date")
    + required(TEXT, "kind")
)

BASELINE = TableSpec("baseline", MASTER.fields, identity="id")
BUFFERED_ROWS = TableSpec(
    "held_rows", _ARCHIVE_FIELDS + required(TEXT, *ADDRESS_COLUMNS)
)
STATUSES = TableSpec(
    "delivery_statuses",
    (
        *_ARCHIVE_FIELDS,
        *required(TEXT, "source_system", "file_name", "source_uri", "status"),
        *required(TIME, "delivered_at"),
        *optional(TEXT, "problem", "hash_sha256"),
        *optional(LONG, "size_bytes", "line_count", "run_id"),
        *optional(ArrayType(INT), "areas"),
    ),
)


class ArchiveSync(StreamJob):
    """Applies each source's monthly deltas from ``first_month`` on, once both files and all earlier months arrive.

    Sources may share keys, and one source's August can arrive after another's September. To match the result
    of applying all months in order, the job stores a baseline snapshot of the master and the rows of every
    valid archive, both range-partitioned by key. A batch recomputes only the keys in its newly complete months
    and reads only their postal code prefixes. Publishing then rewrites the master once. Rows inserted by the
    stream go into the master's last files, so the next batch can look up their ids without a full scan.

    Each month that a batch applies is one run in the ledger, regardless of the number of sources.
    ``on_applied`` is called once the new master and its runs are visible to readers.

    The stream must be the store's only writer. After a full load, start a new stream with a later ``first_month``.
    """

    def __init__(
        self,
        store: Store,
        first_month: date,
        source_system: str = SyncOptions.source_system,
        on_applied: Callable[[], None] = lambda: None,
    ):
        self._name = f"stream_from_{first_month:%y%m}"
        super().__init__(store.spark, f"{store.root}/{self._name}")
        self._store = store.set_up(ledger=not store.master.exists())
        self._master = store.master
        self._first_month = first_month
        self._source_system = source_system
        self._on_applied = on_applied
        self._baseline, self._rows = (
            Table(self.spark, self.root, spec).create()
            for spec in (BASELINE, BUFFERED_ROWS)
        )
        self._statuses = UpsertTable(
            self.spark, self.root, STATUSES, ["source_system", "archive_id"]
        )

    def writers(self, stream: DataFrame) -> dict[str, DataStreamWriter]:
        return {"archive_sync": stream.writeStream.foreachBatch(self.absorb)}

    def result(self) -> DataFrame:
        return self._master.read()

    def statuses(self) -> DataFrame:
        """Return all add and del deliveries with their ``status``. Ready deliveries were applied by ``run_id``."""
        return self._statuses.read()

    def absorb(self, deliveries: DataFrame, batch_id: int) -> None:
        """Process one micro-batch. Statuses are committed last, so an interrupted batch is reprocessed."""
        started_at = as_utc()
        with passing_folder(self.spark, "deliveries") as scratch:
            self._keep_baseline()
            updates, months = self._judge(
                self._hold(deliveries, batch_id, scratch), scratch
            )
            if months:
                ready_changes = updates.filter(
                    (col("status") == READY) != col("earlier").eqNullSafe(READY)
                )
                delta = self._restate(ready_changes, max(months), scratch)
                self._record(
                    months,
                    ready_changes.filter(col("status") == READY),
                    delta,
                    started_at,
                )
                self._on_applied()
            self._statuses.upsert(updates)

    def _keep_baseline(self) -> None:
        """Snapshot the master on the first batch. On later batches, fail if another job has modified it."""
        live = self._master.live
        if not self._baseline.live.folders:
            recover_ledger(self._store)
            partitioned = range_partition_by_key(
                self._master.read(live), target_file_count(live.rows)
            )
            snapshot = self._baseline.build(
                partitioned, {"last_run_id": expr("nvl(max(run_id), 0)")}
            )
            self._baseline.switch(snapshot.noting(copy_of=live.number))
        elif (
            live.number != self._baseline.live.facts["copy_of"]
            and live.facts.get("stream") != self._name
        ):
            raise RuntimeError(
                "another job has changed the master; start a stream from the first month it lacks"
            )

    def _hold(self, deliveries: DataFrame, batch_id: int, scratch: Folder) -> DataFrame:
        """Unzip the batch once, buffer the rows of valid archives, and return each archive's validation result.

        The batch's first run id is committed with the rows, so a retry assigns the same run ids.
        """
        blocks = materialize(
            unzip(select_monthly_deliveries(deliveries)), scratch, **BLOCK_FILE_OPTIONS
        )
        digests = with_digest(deliveries.select("archive_id", "source_uri", "content"))
        arrivals, metrics = materialize_measured(
            find_delivery_errors(blocks).join(digests, "archive_id"),
            {"lines": expr("nvl(sum(line_count), 0)")},
            scratch,
        )
        if batch_id > self._rows.live.facts.get("batch_id", -1):
            valid_blocks = join_summary(
                blocks,
                arrivals.filter("problem IS NOT NULL"),
                ["archive_id"],
                "left_anti",
            )
            archive_columns = [field.name for field in _ARCHIVE_FIELDS]
            rows = project_addresses(
                parse_lines(explode_blocks(valid_blocks), *archive_columns),
                *archive_columns,
            )
            staged = self._rows.build(
                range_partition_by_key(rows, target_file_count(metrics["lines"]))
            )
            first_run_id = max(
                next_run_id(self._store), self._baseline.live.facts["last_run_id"] + 1
            )
            self._rows.extend(
                staged.noting(
                    batch_id=batch_id, first_run_id=first_run_id, newest=staged.folders
                )
            )
        batch_rows = self._rows.read(Version(self._rows.live.facts["newest"]))
        prefixes = batch_rows.groupBy("archive_id").agg(
            collect_set(postal_code_prefix()).alias("areas")
        )
        return materialize(arrivals.join(prefixes, "archive_id", "left"), scratch)

    def _judge(
        self, arrivals: DataFrame, scratch: Folder
    ) -> tuple[DataFrame, dict[int, date]]:
        """Return deliveries whose status is new or differs from ``earlier``, and the months to apply by run id."""
        existing = self._statuses.read(
            arrivals.select("source_system")
        ).withColumnRenamed("status", "earlier")
        combined = existing.unionByName(
            arrivals.join(existing, "archive_id", "left_anti"), allowMissingColumns=True
        )
        updates, metrics = materialize_measured(
            assign_arrival_status(
                materialize(combined, scratch), self._first_month
            ).filter("NOT status <=> earlier"),
            {
                "months": expr(
                    f"collect_set(IF(status = '{READY}', version_date, NULL))"
                )
            },
            scratch,
        )
        months = dict(
            enumerate(
                sorted(metrics["months"]), start=self._rows.live.facts["first_run_id"]
            )
        )
        is_ready = col("status") == READY
        run_ids = [
            when(is_ready & (col("version_date") == month), run_id)
            for run_id, month in months.items()
        ]
        return updates.withColumn("run_id", coalesce(*run_ids, "run_id")), months

    def _restate(
        self, ready_changes: DataFrame, last_run_id: int, scratch: Folder
    ) -> DataFrame:
        """Recompute the keys of archives that entered or left the ready status, and publish the master.

        Returns the delta for those keys, with the first and last run that contributed adds to each row.
        """
        prefix_filter = build_prefix_filter(
            p for (p,) in ready_changes.select(explode("areas")).distinct().collect()
        )
        buffered = self._rows.read().filter(prefix_filter)
        keys, metrics = materialize_measured(
            join_summary(buffered, ready_changes, ["archive_id"], "left_semi")
            .select(*KEY_COLUMNS)
            .distinct(),
            {"keys": count("*")},
            scratch,
        )
        statuses = (
            self.statuses()
            .join(ready_changes, "archive_id", "left_anti")
            .unionByName(ready_changes.drop("earlier"))
        )
        applied = statuses.filter(col("status") == READY).select("archive_id", "run_id")
        changes = join_summary(
            join_summary(buffered, keys, KEY_COLUMNS, "left_semi"),
            applied,
            ["archive_id"],
            "inner",
        )
        add_run_id = when(col("kind") == ADD, col("run_id"))
        run_id_aggs = F.min(add_run_id).alias("first_run_id"), F.max(add_run_id).alias(
            "run_id"
        )
        delta = materialize(
            aggregate_changes(changes, ADDRESS_LAYOUT, *run_id_aggs), scratch
        )
        if metrics["keys"] and self._master.live.facts.get("run_id") != last_run_id:
            recomputed = materialize(
                self._from_baseline(
                    keys, metrics["keys"], delta, prefix_filter, scratch
                ),
                scratch,
            )
            master = (
                self._master.read()
                .join(keys, list(KEY_COLUMNS), "left_anti")
                .unionByName(recomputed)
            )
            version = build_arranged(
                self._master,
                master,
                self._master.live.rows + metrics["keys"],
                [self._inserted()],
            )
            self._master.switch(version.noting(stream=self._name, run_id=last_run_id))
        return delta

    def _inserted(self) -> Column:
        """Return a predicate matching master rows inserted by this stream."""
        return col("id") > self._baseline.last_id

    def _from_baseline(
        self,
        keys: DataFrame,
        key_count: int,
        delta: DataFrame,
        prefix_filter: str,
        scratch: Folder,
    ) -> DataFrame:
        """Merge ``delta`` into the baseline rows for ``keys``. Rows inserted by earlier batches keep their ids."""
        # The merge scans its target twice, so materialize the matching baseline rows first.
        target = materialize(
            join_summary(
                self._baseline.read().filter(prefix_filter),
                keys,
                KEY_COLUMNS,
                "left_semi",
            ),
            scratch,
        )
        merged = merge_delta(
            target,
            compact_monthly_deltas(delta),
            Order.DELETE_FIRST,
            new_id=generate_bucketed_id(KEY_COLUMNS, self._master.last_id, key_count),
        )
        prior_inserts = (
            self._master.read().filter(prefix_filter).filter(self._inserted())
        )
        rows = join_summary(
            merged.filter("NOT deleted"),
            prior_inserts.selectExpr(*KEY_COLUMNS, "id AS seen_id"),
            KEY_COLUMNS,
        )
        return join_summary(
            rows, _find_last_modifying_runs(delta), KEY_COLUMNS
        ).selectExpr(
            f"IF(action = '{INSERTED}', coalesce(seen_id, id), id) AS id",
            *ADDRESS_COLUMNS,
            f"IF(action IN ('{INSERTED}', '{UPDATED}') OR wavered, writer, run_id) AS run_id",
        )

    def _record(
        self,
        months: dict[int, date],
        files: DataFrame,
        delta: DataFrame,
        started_at: datetime,
    ) -> None:
        """Append the batch's runs, files and rejected adds, skipping tables that already contain them."""
        store, last_run_id = self._store, max(months)
        conflicts = describe_add_conflicts(delta.filter(col("run_id") >= min(months)))
        run_stats = (
            files.selectExpr(
                "run_id", "1 AS files", "line_count AS lines", "0 AS refused"
            )
            .union(conflicts.selectExpr("run_id", "0", "0", "1"))
            .groupBy("run_id")
            .agg(*(F.sum(name).alias(name) for name in ("files", "lines", "refused")))
            .collect()
        )
        # The months were applied in one step, so split the elapsed time evenly across their runs.
        run_duration = (as_utc() - started_at) / len(months)
        rows = []
        for index, (run_id, _, lines, rejected) in enumerate(sorted(run_stats)):
            times = (
                started_at + index * run_duration,
                started_at + (index + 1) * run_duration,
            )
            run = Run(
                run_id,
                self._source_system,
                DIFF,
                months[run_id],
                *times,
                lines,
                self._master.live.rows,
                rejected,
            )
            rows.append(run.ledger_row())

        appends = (
            {store.refused: conflicts}
            if any(stats.refused for stats in run_stats)
            else {}
        )
        if store.runs.exists():
            appends[store.runs] = create_local_df(
                self.spark, rows, RUNS.schema
            ).coalesce(1)
        if store.runs.exists() and store.files.exists():
            file_id = generate_bucketed_id(
                ["archive_id"],
                store.files.last_id,
                sum(stats.files for stats in run_stats),
            )
            appends[store.files] = files.withColumn("file_id", file_id)
        if pending := [
            table
            for table in appends
            if table.live.facts.get("run_id", 0) < last_run_id
        ]:
            staged = run_concurrently(
                self.spark, *(partial(table.build, appends[table]) for table in pending)
            )
            for table, version in zip(pending, staged, strict=True):
                table.extend(version.noting(run_id=last_run_id))


def _find_last_modifying_runs(delta: DataFrame) -> DataFrame:
    """Return the last run to change each key's outcome, and whether it changed more than once (``wavered``)."""
    outcome = expr("IF(del_rows > 0, NULL, added)")
    # Each key has one row per month.
    is_changed = ~outcome.eqNullSafe(
        lag(outcome).over(Window.partitionBy(*KEY_COLUMNS).orderBy("version_date"))
    )
    return (
        delta.filter(HAS_EFFECTIVE_CHANGE)
        .withColumn("turns", is_changed)
        .filter("turns")
        .groupBy(*KEY_COLUMNS)
        .agg(
            max_by("first_run_id", "version_date").alias("writer"),
            (count("*") > 1).alias("wavered"),
        )
    )
