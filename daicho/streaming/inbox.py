"""Expose a folder of archives as a stream of deliveries."""

from __future__ import annotations

from datetime import timedelta
from itertools import batched

from pyspark.sql import SparkSession
from pyspark.sql.functions import col

from daicho.functions.names import file_month
from daicho.schemas import DELIVERIES
from daicho.sources.folder_feed import read_archive_folder
from daicho.storage.folders import Folder
from daicho.streaming.base import StreamJob

MAX_FILES_PER_BATCH = 5_000


class ArchiveInbox:
    """Copies new add and del files from ``folder`` to a table under ``root`` that serves as a streaming source.

    Spark's file source reads each path only once, so it would miss a corrupt archive being replaced
    under the same name. Here a file counts as new whenever its size or modification time changes.
    """

    def __init__(self, spark: SparkSession, folder: str, root: str):
        self._spark, self._folder = spark, folder
        parent = Folder(spark, root)
        parent.make("inbox")
        self._path = parent.path_of("inbox")

    def feed(self, job: StreamJob, every: timedelta | None = None) -> None:
        """Run ``job`` on the available files. If ``every`` is set, poll at that interval until the stream stops."""
        stream = self._spark.readStream.schema(DELIVERIES.schema).parquet(self._path)
        self._collect_new()
        if every is None:
            job.catch_up(stream)
            return
        queries = job.start(
            stream, f"{every // timedelta(milliseconds=1)} milliseconds"
        )
        try:
            while not any(
                query.awaitTermination(every.total_seconds() / len(queries))
                for query in queries
            ):
                self._collect_new()
        finally:
            for query in queries:
                query.stop()

    def _collect_new(self) -> None:
        """Append new archives to the inbox table without opening any other archive."""
        listing = read_archive_folder(self._spark, self._folder).filter(
            file_month(col("file_name")).isNotNull()
        )
        ingested = self._spark.read.schema(DELIVERIES.schema).parquet(self._path)
        new_uris = listing.join(ingested, "archive_id", "left_anti").select(
            "source_uri"
        )
        for batch in batched(new_uris.toLocalIterator(), MAX_FILES_PER_BATCH):
            files = read_archive_folder(
                self._spark, self._folder, only=[uri for (uri,) in batch]
            )
            files.write.mode("append").parquet(self._path)
