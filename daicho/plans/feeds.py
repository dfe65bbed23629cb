"""Input feeds that supply a run with lines from delivered ZIP archives or plain CSV files."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from functools import reduce
from typing import Protocol

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, expr, lit, substring_index

from daicho.functions.error_documents import DOWNLOAD, UNZIP
from daicho.functions.names import csv_name, file_kind
from daicho.operators.deliveries import (
    FILE_KEY,
    MISSING,
    get_expected_deliveries,
    filter_deliveries,
    with_digest,
)
from daicho.plans.runs import RunFailure
from daicho.sources.archives import BLOCK_FILE_OPTIONS, EMPTY, explode_blocks, unzip
from daicho.sources.csv_files import read_csv_lines
from daicho.sources.folder_feed import describe_text_folder
from daicho.storage.folders import Folder
from daicho.storage.scratch import materialize_measured


@dataclass(frozen=True)
class ExtractedFeed:
    """Lines extracted from a feed, with extraction metrics.

    ``lines`` has ``kind``, ``file_path``, ``line_no``, ``byte_offset`` and ``line_text``, plus the
    lineage columns ``source_system``, ``file_name`` and ``member``.
    """

    lines: DataFrame
    line_count: int
    members: int
    size_bytes: int | None


class Feed(Protocol):
    """A source of input files for a run. ``file_names`` maps each row kind to its file name."""

    def manifest(self, file_names: Mapping[str, str]) -> DataFrame:
        """Return one row per expected file, with its URI, size and digest, and a ``problem`` if it was not delivered."""

    def extract(
        self, file_names: Mapping[str, str], fetched_files: DataFrame, scratch: Folder
    ) -> ExtractedFeed:
        """Extract the lines of the manifest entries in ``fetched_files``."""


class ArchiveFeed:
    """A feed that reads each source's current archives from a deliveries table."""

    def __init__(self, deliveries: DataFrame):
        self._deliveries = deliveries

    def manifest(self, file_names: Mapping[str, str]) -> DataFrame:
        expected_deliveries = get_expected_deliveries(
            self._deliveries, list(file_names.values())
        )
        problem_sql = f"CASE WHEN archive_id IS NULL THEN '{MISSING}' WHEN nvl(size_bytes, 0) = 0 THEN '{EMPTY}' END"
        entries = expected_deliveries.join(
            with_digest(self._named(file_names)), [*FILE_KEY, "archive_id"], "left"
        )
        return entries.withColumn("problem", expr(problem_sql))

    def extract(
        self, file_names: Mapping[str, str], fetched_files: DataFrame, scratch: Folder
    ) -> ExtractedFeed:
        archives = filter_deliveries(self._named(file_names), fetched_files).select(
            "archive_id",
            *FILE_KEY,
            file_kind(col("file_name")).alias("kind"),
            "source_uri",
            "content",
        )
        metric_exprs = {
            "lines": expr("nvl(sum(array_size(offsets)), 0)"),
            "members": expr("count_if(first_line = 1)"),
            "size_bytes": expr("sum(octet_length(data))"),
            "unsound": expr("count(problem)"),
        }
        blocks, metrics = materialize_measured(
            unzip(archives), metric_exprs, scratch, **BLOCK_FILE_OPTIONS
        )
        if metrics["unsound"]:
            raise RunFailure.of_files(UNZIP, blocks.filter("problem IS NOT NULL"))
        blocks_with_path = blocks.withColumn(
            "file_path", concat_ws("!", "source_uri", "member")
        )
        lines = explode_blocks(blocks_with_path).filter("line_no IS NOT NULL")
        return ExtractedFeed(
            lines, metrics["lines"], metrics["members"], metrics["size_bytes"]
        )

    def _named(self, file_names: Mapping[str, str]) -> DataFrame:
        return self._deliveries.filter(col("file_name").isin(*file_names.values()))


class CsvFeed:
    """Files such as ``utf_add_2508.csv`` in one folder. Each may itself be a folder of parts."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._folder = Folder(spark, folder)
        self._source = self._folder.path.rpartition("/")[2]

    def manifest(self, file_names: Mapping[str, str]) -> DataFrame:
        expected_files = [csv_name(name) for name in file_names.values()]
        if missing_files := [
            name for name in expected_files if not self._folder.has(name)
        ]:
            error = {
                "stage": DOWNLOAD,
                "file": missing_files[0],
                "count": len(missing_files),
                "message": MISSING,
            }
            details = [
                {"source_system": self._source, "file_name": name, "reason": MISSING}
                for name in missing_files
            ]
            raise RunFailure(
                error,
                details=self._spark.createDataFrame(pa.Table.from_pylist(details)),
            )
        entries = [
            describe_text_folder(self._spark, self._folder.path_of(name)).withColumn(
                "file_name", lit(name)
            )
            for name in expected_files
        ]
        # An empty CSV file is valid: it represents a month with no changes.
        return reduce(DataFrame.union, entries).withColumn(
            "problem", lit(None).cast("string")
        )

    def extract(
        self, file_names: Mapping[str, str], fetched_files: DataFrame, scratch: Folder
    ) -> ExtractedFeed:
        lineage_columns = {
            "source_system": lit(self._source),
            "member": substring_index("file_path", "/", -1),
        }
        lines_per_file = [
            read_csv_lines(
                self._spark, self._folder.path_of(csv_name(name)), "*", scratch
            ).withColumns(
                {"kind": lit(kind), "file_name": lit(csv_name(name)), **lineage_columns}
            )
            for kind, name in file_names.items()
        ]
        metric_exprs = {
            "lines": expr("count(*)"),
            "members": expr("count_if(line_no = 1)"),
        }
        lines, metrics = materialize_measured(
            reduce(DataFrame.union, lines_per_file), metric_exprs, scratch
        )
        return ExtractedFeed(lines, metrics["lines"], metrics["members"], None)
