"""Table schemas and shared column groups for the address master."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
BYTES = BinaryType()
FLAG = BooleanType()
INT = IntegerType()
LONG = LongType()
DATE = DateType()
TIME = TimestampNTZType()

TOWN_COLUMNS = ("prefecture", "city", "town")
KEY_COLUMNS = ("postal_code", *TOWN_COLUMNS)
READING_COLUMNS = ("prefecture_katakana", "city_katakana", "town_katakana")
ADDRESS_COLUMNS = ("postal_code", *READING_COLUMNS, *TOWN_COLUMNS)
FEED_FLAGS = ("is_multi_zip", "is_koaza", "is_chome", "is_multi_town")
CODE_LENGTH = 7

# Sort-based joins and aggregations are much faster with the highest-cardinality column first.
TOWN_FIRST_COLUMNS = TOWN_COLUMNS[::-1]

# Feed file change types, sync modes and run statuses.
ADD, DEL = "add", "del"
FULL, DIFF = "full", "diff"
SUCCEEDED, FAILED = "Succeeded", "Failed"


@dataclass(frozen=True)
class Layout:
    """The key columns of a master table and the value columns that an update may overwrite.

    The key need not be unique. Keyed operators take a layout, so they can be reused for other master tables.
    """

    key: tuple[str, ...]
    values: tuple[str, ...]

    @property
    def columns(self) -> tuple[str, ...]:
        return (*self.key, *self.values)


ADDRESS_LAYOUT = Layout(KEY_COLUMNS, READING_COLUMNS)


@dataclass(frozen=True)
class FixedLength:
    """A constraint that a string column has exactly ``length`` characters, reported as ``violation`` on failure."""

    column: str
    length: int
    violation: str


@dataclass(frozen=True)
class TableSpec:
    """A table's schema, identity column, defaults for omitted columns and length constraints.

    ``searched`` lists the columns that are used for lookups but are not sort keys.
    ``compression`` optionally overrides the session's Parquet codec for the stored table.
    """

    name: str
    fields: tuple[StructField, ...]
    identity: str | None = None
    defaults: Mapping[str, object] = field(default_factory=dict)
    lengths: tuple[FixedLength, ...] = ()
    searched: tuple[str, ...] = ()
    compression: str | None = None

    @property
    def schema(self) -> StructType:
        return StructType(list(self.fields))

    @property
    def columns(self) -> list[str]:
        return [column.name for column in self.fields]


def required(data_type: DataType, *names: str) -> tuple[StructField, ...]:
    """Build non-nullable fields of the given type."""
    return tuple(StructField(name, data_type, nullable=False) for name in names)


def optional(data_type: DataType, *names: str) -> tuple[StructField, ...]:
    """Build nullable fields of the given type."""
    return tuple(StructField(name, data_type) for name in names)


# The 15 columns of the publisher's CSV files, in file order.
FEED_FIELDS = (
    *required(
        TEXT,
        "local_government_code",
        "old_zip_code5",
        "zip_code7",
        *READING_COLUMNS,
        *TOWN_COLUMNS,
    ),
    *required(FLAG, *FEED_FLAGS),
    *required(TEXT, "update_status", "update_reason"),
)

LANDED = TableSpec(
    "postal_codes_landed",
    FEED_FIELDS,
    defaults={
        column.name: False if column.dataType == FLAG else ""
        for column in FEED_FIELDS[1:]
    },
    lengths=(FixedLength("zip_code7", CODE_LENGTH, "code_length"),),
)

MASTER = TableSpec(
    "postal_codes",
    required(LONG, "id") + required(TEXT, *ADDRESS_COLUMNS) + optional(LONG, "run_id"),
    identity="id",
    defaults=dict.fromkeys(ADDRESS_COLUMNS, ""),
    lengths=(FixedLength("postal_code", CODE_LENGTH, "code_length"),),
    searched=("city", "run_id"),
    # The master is rewritten in full every month, and several versions are retained.
    compression="zstd",
)

RUNS = TableSpec(
    "ingestion_runs",
    (
        *required(LONG, "run_id"),
        *required(TEXT, "source_system"),
        *optional(DATE, "version_date"),
        *required(TEXT, "mode"),
        *optional(TIME, "started_at", "finished_at"),
        *required(TEXT, "status"),
        *required(LONG, "landed_rows"),
        *required(TEXT, "notes", "errors"),
    ),
    identity="run_id",
    defaults={
        "source_system": "",
        "mode": "",
        "status": "",
        "landed_rows": 0,
        "notes": "",
        "errors": "{}",
    },
)

FILES = TableSpec(
    "ingestion_files",
    (
        *required(LONG, "file_id", "run_id"),
        *required(TEXT, "source_uri", "file_name"),
        *required(LONG, "size_bytes"),
        *required(TEXT, "hash_sha256"),
    ),
    identity="file_id",
    defaults={
        "run_id": 0,
        "source_uri": "",
        "file_name": "",
        "size_bytes": 0,
        "hash_sha256": "",
    },
    lengths=(FixedLength("hash_sha256", 64, "hash_length"),),
)

# Input tables provided by upstream systems.
DELIVERIES = TableSpec(
    "feed_archives",
    (
        *required(LONG, "archive_id"),
        *required(TEXT, "source_system", "file_name", "source_uri"),
        *required(TIME, "delivered_at"),
        *optional(BYTES, "content"),
    ),
)

LINES = TableSpec(
    "feed_lines",
    required(TEXT, "file_path")
    + required(LONG, "line_no")
    + required(TEXT, "line_text"),
)

SNAPSHOT = TableSpec("landed_full", FEED_FIELDS)

CHANGES = TableSpec(
    "landed_changes",
    (
        *required(DATE, "version_date"),
        *required(TEXT, "kind", "source_system"),
        *required(TIME, "landed_at"),
        *FEED_FIELDS,
    ),
)

LOOKUPS = TableSpec(
    "address_lookups",
    required(LONG, "lookup_id")
    + optional(TIME, "asked_at")
    + optional(TEXT, *KEY_COLUMNS),
)

REQUESTS = TableSpec(
    "sync_requests",
    (
        *required(LONG, "request_id"),
        *required(TEXT, "source_system"),
        *required(TIME, "requested_at"),
        *required(FLAG, "force_full"),
        *optional(TEXT, "yymm"),
    ),
)

VERSIONS = TableSpec(
    "table_versions",
    (
        *required(LONG, "version_id"),
        *required(TEXT, "table_name", "state"),
        *required(TIME, "created_at"),
        *optional(TIME, "replaced_at"),
        *required(LONG, "size_bytes"),
    ),
)
