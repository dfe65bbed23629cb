"""The tables of an address master, grouped under a single root folder."""

from __future__ import annotations

from pyspark.sql import SparkSession

from daicho.schemas import (
    DATE,
    FILES,
    KEY_COLUMNS,
    LANDED,
    LONG,
    MASTER,
    RUNS,
    TEXT,
    TableSpec,
    optional,
    required,
)
from daicho.storage.table import Table

KEEP_BACKUPS = 3

FETCHED_FILES = TableSpec(
    "fetched_files",
    (
        *required(TEXT, "source_system", "file_name"),
        *optional(LONG, "archive_id", "size_bytes"),
        *optional(TEXT, "source_uri", "hash_sha256", "problem"),
    ),
)

REJECTED_LINES = TableSpec(
    "rejected_lines",
    (
        *optional(LONG, "run_id"),
        *required(TEXT, "file_path"),
        *required(LONG, "line_no", "byte_offset"),
        *required(TEXT, "fault"),
        *optional(TEXT, "line_text"),
    ),
)

REFUSED_ADDS = TableSpec(
    "refused_adds",
    (
        *optional(LONG, "run_id"),
        *required(DATE, "version_date"),
        *required(TEXT, *KEY_COLUMNS),
        *required(LONG, "add_rows", "variants"),
        *required(TEXT, "readings"),
    ),
)

FAILURES = TableSpec(
    "failure_details",
    (
        *required(LONG, "run_id"),
        *required(DATE, "version_date"),
        *required(TEXT, "stage", "source_system", "file_name", "reason"),
        *optional(TEXT, "member"),
        *optional(LONG, "line_count", "line_no", "byte_offset"),
    ),
)


class Store:
    """A namespace for an address master and its supporting tables.

    ``master`` is the serving table. ``landed`` and ``fetched`` stage the rows and file metadata of the
    current run. ``rejected`` quarantines lines that failed to load, and ``refused`` quarantines conflicting
    adds. ``failures`` records what must be fixed for each failed run. ``runs`` and ``files`` form the
    optional audit ledger.
    """

    def __init__(
        self, spark: SparkSession, root: str, keep_backups: int = KEEP_BACKUPS
    ):
        self.spark = spark
        self.root = str(root)
        self.master = Table(spark, self.root, MASTER, keep_backups)
        self.landed = Table(spark, self.root, LANDED)
        self.fetched = Table(spark, self.root, FETCHED_FILES)
        self.rejected = Table(spark, self.root, REJECTED_LINES)
        self.refused = Table(spark, self.root, REFUSED_ADDS)
        self.failures = Table(spark, self.root, FAILURES)
        self.runs = Table(spark, self.root, RUNS)
        self.files = Table(spark, self.root, FILES)
        self._required = (
            self.master,
            self.landed,
            self.fetched,
            self.rejected,
            self.refused,
            self.failures,
        )
        self._ledger = (self.runs, self.files)

    def tables(self) -> list[Table]:
        """Return the tables that exist."""
        return [table for table in self._required + self._ledger if table.exists()]

    def set_up(self, ledger: bool = True) -> Store:
        """Create any missing tables, leaving existing data unchanged."""
        for table in self._required + (self._ledger if ledger else ()):
            table.create()
        return self

    def unused_bytes(self) -> int:
        """Return the size in bytes of expired versions, which remain because a run deletes only data it wrote."""
        return sum(table.unused_bytes() for table in self.tables())

    def reset(self) -> None:
        """Truncate every table, keeping its schema. ``files`` is truncated before ``runs`` to avoid orphaned rows."""
        for table in reversed(self.tables()):
            table.truncate()
