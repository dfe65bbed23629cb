"""Helpers for building small inputs and comparing results. All places and postal codes in the tests are fictional."""

import io
import zipfile
from collections import Counter
from collections.abc import Callable
from datetime import datetime
from pathlib import Path
from typing import NamedTuple

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.pandas.types import to_arrow_schema

from daicho import schemas
from daicho.session import create_local_df

INPUT_TABLES = (
    schemas.DELIVERIES,
    schemas.LINES,
    schemas.SNAPSHOT,
    schemas.CHANGES,
    schemas.MASTER,
    schemas.LOOKUPS,
    schemas.RUNS,
    schemas.FILES,
    schemas.REQUESTS,
    schemas.VERSIONS,
)


class QueryCase(NamedTuple):
    query: Callable
    folder: str


def parametrize_queries(*queries, on=("realistic", "awkward")):
    """Parametrize a test by query and data folder, enabling the ``case``, ``data`` and ``result`` fixtures."""
    cases = [QueryCase(query, folder) for query in queries for folder in on]
    return pytest.mark.parametrize(
        "case", cases, ids=lambda case: f"{case.query.__name__}-{case.folder}"
    )


class Address(NamedTuple):
    postal_code: str
    prefecture_katakana: str
    city_katakana: str
    town_katakana: str
    prefecture: str
    city: str
    town: str

    @classmethod
    def of(cls, row):
        return cls(
            row.get("zip_code7") or row["postal_code"],
            *(row[name] for name in cls._fields[1:]),
        )

    @property
    def key(self):
        return self.postal_code, self.prefecture, self.city, self.town


def address(postal_code, town, town_katakana="ヨミ"):
    return Address(
        postal_code, "キタケン", "アオイシ", town_katakana, "北県", "青井市", town
    )


def csv_line(row: Address) -> str:
    quoted = ",".join('"' + text.replace('"', '""') + '"' for text in ("001  ", *row))
    return f"01901,{quoted},0,0,1,0,1,5"


def csv_bytes(rows) -> bytes:
    return "".join(
        (row if isinstance(row, str) else csv_line(row)) + "\r\n" for row in rows
    ).encode()


def zip_members(members: dict[str, bytes], compression=zipfile.ZIP_DEFLATED) -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", compression) as archive:
        for name, content in members.items():
            archive.writestr(zipfile.ZipInfo(name), content, compression)
    return buffer.getvalue()


def make_archive(*rows) -> bytes:
    return zip_members({"feed.csv": csv_bytes(rows)})


def make_delivery(
    archive_id, file_name, content, source="north", delivered_at=datetime(2025, 9, 1)
):
    return {
        "archive_id": archive_id,
        "source_system": source,
        "file_name": file_name,
        "source_uri": f"https://feed.example/{source}/{file_name}",
        "delivered_at": delivered_at,
        "content": content,
    }


def create_df(spark, spec, rows):
    return create_local_df(spark, rows, spec.schema)


def create_master_df(spark, *addresses):
    rows = [
        {"id": row_id, **row._asdict()} for row_id, row in enumerate(addresses, start=1)
    ]
    return create_df(spark, schemas.MASTER, rows)


def create_synthetic_master_df(spark, rows):
    """Create a master DataFrame with unsorted postal codes distributed uniformly across all areas."""
    postal_code_expr = f"lpad(string(id * 7919 % {rows} * {10**7 // rows}), 7, '0')"
    literals = {**address("", "")._asdict(), "postal_code": None}
    columns = [
        f"{postal_code_expr if value is None else repr(value)} AS {name}"
        for name, value in literals.items()
    ]
    return spark.range(1, rows + 1).selectExpr("id", *columns, "bigint(NULL) AS run_id")


def to_arrow_table(rows) -> pa.Table:
    return rows if isinstance(rows, pa.Table) else rows.toArrow()


def collect_records(rows) -> list[dict]:
    return to_arrow_table(rows).to_pylist()


def bag(rows) -> Counter:
    """Return the rows of a DataFrame or Arrow table as a multiset, with floats rounded to 12 significant digits."""
    return Counter(
        tuple(
            float(f"{value:.12g}") if isinstance(value, float) else value
            for value in row
        )
        for row in zip(
            *(column.to_pylist() for column in to_arrow_table(rows).columns),
            strict=True,
        )
    )


def count_addresses(df) -> Counter:
    return bag(df.select(*schemas.ADDRESS_COLUMNS))


def get_executed_plan(df) -> str:
    """Run the query and return its final physical plan after adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def capture_stages(spark, action) -> list:
    """Run ``action`` and return Spark's status data for every stage it triggers, on any thread."""
    context = spark.sparkContext._jsc.sc()
    status_store = context.statusStore()

    def next_stage_id():
        spark.range(1).collect()
        context.listenerBus().waitUntilEmpty()
        return status_store.jobsList(None).head().stageIds().head()

    first_stage_id = next_stage_id() + 1
    action()
    # Skipped stages may already have been evicted from the status store.
    retained_stage_ids = filter(
        spark.sparkContext.statusTracker().getStageInfo,
        range(first_stage_id, next_stage_id()),
    )
    return [status_store.lastStageAttempt(stage_id) for stage_id in retained_stage_ids]


def measure_max_scan_rows(spark, action) -> int:
    """Return the maximum number of rows that any single stage of ``action`` reads from files."""
    return max(stage.inputRecords() for stage in capture_stages(spark, action))


class DataFolder:
    def __init__(self, path):
        self.path = str(path)

    def rows(self, spec) -> list[dict]:
        return pq.read_table(f"{self.path}/{spec.name}.parquet").to_pylist()

    def sql(self, statement) -> pa.Table:
        with duckdb.connect() as connection:
            for spec in INPUT_TABLES:
                connection.read_parquet(f"{self.path}/{spec.name}.parquet").create_view(
                    spec.name
                )
            return connection.sql(statement).to_arrow_table()


def write_tables(folder: Path, tables: dict[str, list[dict]]) -> DataFolder:
    """Write all input tables to ``folder`` as Parquet. Tables missing from ``tables`` are written empty."""
    for spec in INPUT_TABLES:
        table = pa.Table.from_pylist(
            tables.get(spec.name, []), to_arrow_schema(spec.schema)
        )
        pq.write_table(table, folder / f"{spec.name}.parquet")
    return DataFolder(folder)
