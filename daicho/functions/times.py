"""Date and time helpers for naive UTC timestamps, all independent of the session time zone."""

from __future__ import annotations

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import floor, lit, months_between, trunc

# The publisher's time zone is UTC+9.
PUBLISHER_OFFSET = timedelta(hours=9)


def as_utc(moment: datetime | None = None) -> datetime:
    """Convert ``moment`` (default: now) to a naive UTC datetime. Naive input is assumed to be in UTC."""
    moment = moment or datetime.now(UTC)
    return moment.astimezone(UTC).replace(tzinfo=None) if moment.tzinfo else moment


def moment_literal(moment: datetime) -> Column:
    """Build a ``timestamp_ntz`` literal comparable with stored times. A plain literal would use the local time zone."""
    return lit(as_utc(moment).isoformat()).cast("timestamp_ntz")


def publisher_date(moment: Column) -> Column:
    """Convert a UTC timestamp to a date in the publisher's time zone."""
    return (moment + lit(PUBLISHER_OFFSET)).cast("date")


def month_start(moment: Column) -> Column:
    """Truncate a date or timestamp to the first day of its month."""
    return trunc(moment.cast("date"), "month")


def calendar_months_between(start: Column, end: Column) -> Column:
    """Return the number of calendar months from ``start`` to ``end``, ignoring the day of the month."""
    return months_between(month_start(end), month_start(start)).cast("int")


def seconds_between(start: Column, end: Column) -> Column:
    """Return the elapsed seconds from ``start`` to ``end`` with microsecond precision."""
    return _exact_seconds(start, end).cast("double")


def whole_seconds_between(start: Column, end: Column) -> Column:
    """Return the elapsed seconds from ``start`` to ``end``, rounded down."""
    return floor(_exact_seconds(start, end)).cast("long")


def _exact_seconds(start: Column, end: Column) -> Column:
    return (end - start).cast("decimal(18,6)")
