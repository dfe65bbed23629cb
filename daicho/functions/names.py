"""Naming conventions for feed files, data months and backups."""

from __future__ import annotations

import re
from datetime import date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    add_months,
    array,
    coalesce,
    concat,
    date_format,
    format_string,
    lit,
    nullif,
    regexp_extract,
    try_to_date,
    when,
)

from daicho.functions.times import PUBLISHER_OFFSET, publisher_date
from daicho.schemas import ADD, DEL, FULL

# The publisher's file names. YYMM is a month of the year 20YY.
FULL_FILE = "utf_ken_all.zip"
DELTA_FILE = "utf_%s_%s.zip"
YYMM = "[0-9]{2}(?:0[1-9]|1[0-2])"
DELTA_FILE_PATTERN = rf"\Autf_({ADD}|{DEL})_({YYMM})\.zip\z"

OTHER = "other"
BACKUP_INFIX = "_old_"


def file_kind(file_name: Column) -> Column:
    """Return ``full``, ``add`` or ``del`` for an exact match with a publisher file name, otherwise ``other``."""
    return when(file_name == FULL_FILE, FULL).otherwise(
        coalesce(_extract_name_part(file_name, 1), lit(OTHER))
    )


def file_month(file_name: Column) -> Column:
    """Extract YYMM from an add or del file name. Return null for any other name."""
    return _extract_name_part(file_name, 2)


def required_file_names(mode: Column, yymm: Column) -> Column:
    """Return an array of the archive names that a run requires."""
    delta_names = [format_string(DELTA_FILE, lit(kind), yymm) for kind in (ADD, DEL)]
    return when(mode == FULL, array(lit(FULL_FILE))).otherwise(array(*delta_names))


def resolve_yymm(invoked_at: Column, yymm: Column) -> Column:
    """Return ``yymm``, defaulting to the month before ``invoked_at``. Return null if it is malformed."""
    month = coalesce(
        yymm, date_format(add_months(publisher_date(invoked_at), -1), "yyMM")
    )
    return when(month.rlike(rf"\A{YYMM}\z"), month)


def version_date(yymm: Column) -> Column:
    """Return the first day of a data month."""
    return try_to_date(concat(lit("20"), yymm), "yyyyMM")


def backup_label(table_name: Column, replaced_at: Column) -> Column:
    """The dated name of a replaced version, such as ``postal_codes_old_20250901``."""
    return concat(
        table_name,
        lit(BACKUP_INFIX),
        date_format(publisher_date(replaced_at), "yyyyMMdd"),
    )


def resolve_data_month(invoked_at: datetime, yymm: str | None = None) -> date:
    """Driver-side equivalent of ``resolve_yymm`` plus ``version_date``. Raise ``ValueError`` for a malformed month."""
    if yymm is None:
        current_month = (invoked_at + PUBLISHER_OFFSET).date().replace(day=1)
        return (current_month - timedelta(days=1)).replace(day=1)
    if not re.fullmatch(YYMM, yymm):
        raise ValueError(f"{yymm!r} is not a month in the form YYMM")
    return date(2000 + int(yymm[:2]), int(yymm[2:]), 1)


def run_file_names(mode: str, month: date) -> dict[str, str]:
    """Return a run's archive names keyed by file kind. Driver-side equivalent of ``required_file_names``."""
    if mode == FULL:
        return {FULL: FULL_FILE}
    return {kind: DELTA_FILE % (kind, f"{month:%y%m}") for kind in (ADD, DEL)}


def csv_name(archive_name: str) -> str:
    """Return the name of a feed file when it is delivered as uncompressed CSV."""
    return archive_name.removesuffix(".zip") + ".csv"


def backup_name(table_name: str, replaced_at: datetime) -> str:
    """Build the backup name for a table version. Driver-side equivalent of ``backup_label``."""
    return f"{table_name}{BACKUP_INFIX}{replaced_at + PUBLISHER_OFFSET:%Y%m%d}"


def _extract_name_part(file_name: Column, group: int) -> Column:
    return nullif(regexp_extract(file_name, DELTA_FILE_PATTERN, group), lit(""))
