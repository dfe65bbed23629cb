"""Streaming jobs that match lookups against the master table."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_set,
    count,
    count_if,
    isnotnull,
    lit,
    when,
)
from pyspark.sql.streaming import DataStreamWriter

from daicho.operators.joins import join_salted
from daicho.operators.layout import (
    range_partition_by_key,
    postal_code_prefix,
    target_file_count,
    build_prefix_filter,
)
from daicho.operators.lookups import count_matches
from daicho.schemas import (
    DATE,
    FLAG,
    INT,
    KEY_COLUMNS,
    LONG,
    TEXT,
    Layout,
    TableSpec,
    optional,
    required,
)
from daicho.storage.scratch import materialize, materialize_measured, passing_folder
from daicho.storage.table import Table
from daicho.streaming.base import StreamJob

HIT_COUNTS = ("with_code", "code_hits", "key_hits")

CHECKED_LOOKUPS = TableSpec(
    "checked_lookups",
    required(DATE, "asked_on")
    + required(LONG, "lookup_id", "batch_id")
    + required(FLAG, *HIT_COUNTS),
)

# The master's distinct postal codes and keys, indexed by the hit column that each table populates.
REFERENCE_TABLES = {
    "code_hits": TableSpec("known_codes", required(TEXT, "postal_code")),
    "key_hits": TableSpec("known_keys", required(TEXT, *KEY_COLUMNS)),
}

DAILY_HITS = TableSpec(
    "daily_hits", required(DATE, "asked_on") + required(LONG, "lookups", *HIT_COUNTS)
)

ANSWERS = TableSpec(
    "answers",
    (
        *required(LONG, "lookup_id"),
        *optional(INT, "version_no"),
        *optional(DATE, "version_date"),
        *required(LONG, "code_rows", "key_rows"),
    ),
)


class HitRates(StreamJob):
    """Computes daily hit counts for deduplicated lookups against a static ``master``.

    Duplicates can arrive arbitrarily late, so seen ids cannot expire and would outgrow a state store.
    They are kept in a table sorted by date and id instead. Duplicates share a date, so a batch scans only
    its own dates and id range. The master's codes and keys are extracted once, and a batch reads only its
    own postal code prefixes from them. Each batch appends its counts once, so retries are idempotent.
    """

    def __init__(self, spark: SparkSession, root: str, master: DataFrame):
        super().__init__(spark, root)
        self._master = master
        self._known = {
            hit_col: Table(spark, self.root, spec).create()
            for hit_col, spec in REFERENCE_TABLES.items()
        }
        self._checked, self._daily = (
            Table(spark, self.root, spec).create()
            for spec in (CHECKED_LOOKUPS, DAILY_HITS)
        )

    def writers(self, stream: DataFrame) -> dict[str, DataStreamWriter]:
        return {DAILY_HITS.name: stream.writeStream.foreachBatch(self.absorb)}

    def result(self) -> DataFrame:
        return (
            self._daily.read()
            .groupBy("asked_on")
            .agg(*(F.sum(n).alias(n) for n in ("lookups", *HIT_COUNTS)))
        )

    def absorb(self, lookups: DataFrame, batch_id: int) -> None:
        """Match previously unseen lookups against the reference tables and append their daily counts."""
        dated = lookups.filter("asked_at IS NOT NULL").selectExpr(
            "date(asked_at) AS asked_on", "lookup_id", *KEY_COLUMNS
        )
        metric_exprs = {
            "days": collect_set("asked_on"),
            "ids": array(F.min("lookup_id"), F.max("lookup_id")),
            "areas": collect_set(when(isnotnull("postal_code"), postal_code_prefix())),
        }
        with passing_folder(self.spark, "lookups") as scratch:
            deduplicated, metrics = materialize_measured(
                dated.distinct(), metric_exprs, scratch
            )
            if not metrics["days"]:
                return
            date_filter = "asked_on IN ({})".format(
                ", ".join(f"DATE '{day}'" for day in metrics["days"])
            )
            seen = (
                self._checked.read()
                .filter(date_filter)
                .filter(col("lookup_id").between(*metrics["ids"]))
            )
            checked = deduplicated.join(seen, "lookup_id", "left_anti")
            for hit_col, table in self._known.items():
                reference = self._read_known(table, metrics["areas"]).withColumn(
                    hit_col, lit(True)
                )
                checked = join_salted(
                    checked,
                    reference,
                    table.spec.columns,
                    "lookup_id",
                    counted=deduplicated,
                )
                checked = checked.fillna({hit_col: False})
            checked = checked.withColumns(
                {"with_code": isnotnull("postal_code"), "batch_id": lit(batch_id)}
            )
            self._checked.append_once(
                checked.sortWithinPartitions("asked_on", "lookup_id"), batch_id
            )
        by_day = (
            self._checked.read().filter(col("batch_id") == batch_id).groupBy("asked_on")
        )
        counts = by_day.agg(
            count("*").alias("lookups"),
            *(count_if(name).alias(name) for name in HIT_COUNTS),
        )
        self._daily.append_once(counts, batch_id)

    def _read_known(self, table: Table, prefixes: list[int]) -> DataFrame:
        if not table.live.folders:
            distinct_keys = self._master.select(*table.spec.columns).distinct()
            layout = Layout(tuple(table.spec.columns), ())
            partitioned = range_partition_by_key(
                distinct_keys, target_file_count(self._master.count()), layout
            )
            table.switch(
                table.build(partitioned, {"areas": collect_set(postal_code_prefix())})
            )
        return table.read().filter(
            build_prefix_filter(set(prefixes) & set(table.live.facts["areas"]))
        )


class LiveLookupJob(StreamJob):
    """Serves lookups from a ``master`` that other jobs update concurrently.

    Each batch pins the version that is live when it starts, so publishing a new version mid-batch is
    safe as long as the pinned one is retained as a backup. Every result records the version it used.
    ``on_batch`` is called after a batch pins its version and before it starts processing.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        master: Table,
        on_batch: Callable[[], None] = lambda: None,
    ):
        super().__init__(spark, root)
        self._master, self._on_batch = master, on_batch
        self._answers = Table(spark, self.root, ANSWERS).create()

    def writers(self, stream: DataFrame) -> dict[str, DataStreamWriter]:
        return {ANSWERS.name: stream.writeStream.foreachBatch(self.answer)}

    def result(self) -> DataFrame:
        return self._answers.read()

    def answer(self, lookups: DataFrame, batch_id: int) -> None:
        """Append one batch's lookup results, unless they were already committed before a restart."""
        version = self._master.live
        self._on_batch()
        with passing_folder(self.spark, "lookups") as scratch:
            deduplicated = materialize(
                lookups.select("lookup_id", *KEY_COLUMNS).distinct(), scratch
            )
            results = count_matches(
                deduplicated, self._master.read(version)
            ).withColumns(
                {
                    "version_no": lit(version.number),
                    "version_date": lit(version.facts.get("version_date")),
                }
            )
            self._answers.append_once(results, batch_id)
