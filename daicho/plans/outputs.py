"""Publish the master as monthly delta files for another store and as views for SQL consumers."""

from __future__ import annotations

import logging
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from daicho.functions.names import csv_name, run_file_names
from daicho.schemas import ADD, DEL, DIFF, LANDED
from daicho.session import run_concurrently
from daicho.sources.csv_files import write_csv_files
from daicho.storage.folders import Folder
from daicho.storage.store import Store
from daicho.storage.table import Table, Version

log = logging.getLogger(__name__)

# (update_status, update_reason) for derived rows: adds are marked as corrections, dels as abolished.
UPDATE_CODES = {ADD: ("1", "5"), DEL: ("2", "6")}

# Identifies views managed by this module, so that no other view is ever dropped.
_MANAGED_VIEW_COMMENT = "kept up to date by daicho"


def write_delta_files(changes: DataFrame, folder: str, month: date) -> None:
    """Split address changes by ``kind`` into the add and del files for ``month``, in the format ``CsvFeed`` reads."""

    def write_file(kind: str, file_name: str) -> None:
        status, reason = UPDATE_CODES[kind]
        rows = changes.filter(col("kind") == kind).withColumnRenamed(
            "postal_code", "zip_code7"
        )
        defaults = {
            **LANDED.defaults,
            "local_government_code": "",
            "update_status": status,
            "update_reason": reason,
        }
        filled = rows.withColumns(
            {
                column: lit(value)
                for column, value in defaults.items()
                if column not in rows.columns
            }
        )
        if invalid_line_count := write_csv_files(
            filled, f"{folder}/{csv_name(file_name)}"
        ):
            log.warning(
                "%d lines of %s will not load: check their codes and line breaks",
                invalid_line_count,
                csv_name(file_name),
            )

    file_names = run_file_names(DIFF, month)
    run_concurrently(
        changes.sparkSession,
        *(partial(write_file, kind, name) for kind, name in file_names.items()),
    )


def publish_views(store: Store, namespace: str) -> None:
    """Create or replace a catalog view for each live table and master backup, and drop stale managed views.

    Replacing a view is a single catalog operation, so SQL readers always see one complete version.
    """
    spark, master = store.spark, store.master
    views = {
        table.spec.name: _build_select_sql(table, table.live)
        for table in store.tables()
    }
    views |= {
        backup.name: _build_select_sql(master, backup) for backup in master.backups
    }
    spark.sql(f"CREATE SCHEMA IF NOT EXISTS {_quote_identifier(namespace)}")
    for name, query in views.items():
        spark.sql(
            f"CREATE OR REPLACE VIEW {_quote_identifier(namespace)}.{_quote_identifier(name)} COMMENT '{_MANAGED_VIEW_COMMENT}' AS {query}"
        )
    for view in spark.catalog.listTables(_quote_identifier(namespace)):
        if view.description == _MANAGED_VIEW_COMMENT and view.name not in views:
            spark.sql(
                f"DROP VIEW {_quote_identifier(namespace)}.{_quote_identifier(view.name)}"
            )


def _build_select_sql(table: Table, version: Version) -> str:
    null_columns_sql = ", ".join(
        f"CAST(NULL AS {field.dataType.simpleString()}) AS {field.name}"
        for field in table.spec.fields
    )
    locations = [
        Folder(table.spark, location).absolute for location in table.locations(version)
    ]
    queries = [
        f"SELECT * FROM parquet.{_quote_identifier(location)}" for location in locations
    ]
    return " UNION ALL ".join(queries) or f"SELECT {null_columns_sql} WHERE false"


def _quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"
