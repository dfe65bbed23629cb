"""Shared streaming components: the job base class, an upsert table and running aggregates."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Sequence
from dataclasses import replace
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, max_by, struct
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from daicho.schemas import LONG, TableSpec, required
from daicho.storage.table import Table, Version


class StreamJob(ABC):
    """Base class for streaming jobs that store their checkpoints and tables under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = str(root)

    @abstractmethod
    def writers(self, stream: DataFrame) -> dict[str, DataStreamWriter]:
        """Return the job's stream writers, keyed by checkpoint name."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the output committed so far."""

    def start(
        self, stream: DataFrame, every: str | None = None
    ) -> list[StreamingQuery]:
        """Start the queries. They process available data and stop, or trigger at an interval such as ``"1 minute"``."""
        trigger = {"availableNow": True} if every is None else {"processingTime": every}
        return [
            writer.option("checkpointLocation", f"{self.root}/_checkpoints/{name}")
            .trigger(**trigger)
            .start()
            for name, writer in self.writers(stream).items()
        ]

    def catch_up(self, stream: DataFrame) -> None:
        """Process all available data, blocking until it is committed."""
        queries = self.start(stream)
        try:
            for query in queries:
                query.awaitTermination()
        finally:
            for query in queries:
                query.stop()


class UpsertTable:
    """A merge-on-read table in which later rows replace earlier ones with the same ``key``.

    Upserts are idempotent and append only the batch's own rows. Reads keep the latest row per key.
    Once there are ``most_parts`` parts, the small ones are compacted into one. A larger part is included only
    when the smaller ones total at least half its size, so small batches do not rewrite a large table.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        spec: TableSpec,
        key: Sequence[str],
        most_parts: int = 16,
    ):
        versioned_spec = replace(spec, fields=spec.fields + required(LONG, "revision"))
        # Keep one backup so in-flight reads can finish during compaction.
        self._table = Table(spark, root, versioned_spec, keep_backups=1).create()
        self._columns = spec.columns
        self._key = list(key)
        self._most_parts = most_parts

    def upsert(self, df: DataFrame) -> None:
        """Upsert ``df``, which must not contain duplicate keys."""
        self._table.append(df.withColumn("revision", lit(self._table.next_number)))
        if len(self._table.live.folders) >= self._most_parts:
            self._fold_small_parts()

    def read(self, filter_df: DataFrame | None = None) -> DataFrame:
        """Return the latest row per key, optionally filtered by a semi join on all columns of ``filter_df``."""
        live = self._table.live
        df = self._table.read(live)
        if filter_df is not None:
            df = df.join(filter_df, filter_df.columns, "left_semi")
        return (self._newest(df) if len(live.folders) > 1 else df).select(
            *self._columns
        )

    def _newest(self, df: DataFrame) -> DataFrame:
        values = struct(*(name for name in df.columns if name not in self._key))
        return (
            df.groupBy(*self._key)
            .agg(max_by(values, "revision").alias("newest"))
            .select(*self._key, "newest.*")
        )

    def _fold_small_parts(self) -> None:
        live, small, large = self._table.live, {}, {}
        for name in sorted(live.folders, key=live.folders.get):
            row_count = live.folders[name]
            (
                small
                if len(small) < 2 or row_count <= 2 * sum(small.values())
                else large
            )[name] = row_count
        compacted = self._table.build(self._newest(self._table.read(Version(small))))
        self._table.switch(replace(compacted, folders=large | compacted.folders))


class RunningAggregate(StreamJob):
    """Maintains ``aggregate`` over the whole stream in the table ``spec``, upserting by ``key``."""

    spec: ClassVar[TableSpec]
    key: ClassVar[tuple[str, ...]]

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root)
        self._table = UpsertTable(spark, self.root, self.spec, self.key)

    @abstractmethod
    def aggregate(self, stream: DataFrame) -> DataFrame: ...

    def writers(self, stream: DataFrame) -> dict[str, DataStreamWriter]:
        writer = self.aggregate(stream).writeStream.outputMode("update")
        return {
            self.spec.name: writer.foreachBatch(
                lambda batch_df, _: self._table.upsert(batch_df)
            )
        }

    def result(self) -> DataFrame:
        return self._table.read()
