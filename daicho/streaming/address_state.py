"""Track the latest state of each changed address from out-of-order add and delete records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, expr, struct, when
from pyspark.sql.types import StructType

from daicho.operators.merge import project_addresses
from daicho.schemas import (
    ADD,
    ADDRESS_COLUMNS,
    DATE,
    DEL,
    FLAG,
    KEY_COLUMNS,
    READING_COLUMNS,
    TEXT,
    TableSpec,
    optional,
    required,
)
from daicho.streaming.base import RunningAggregate

_READINGS_SCHEMA = StructType(list(optional(TEXT, *READING_COLUMNS)))

ADDRESS_MONTHS = TableSpec(
    "address_months",
    (
        *required(TEXT, *KEY_COLUMNS),
        *required(DATE, "version_date"),
        *required(FLAG, "deleted"),
        *optional(_READINGS_SCHEMA, "low", "high"),
    ),
)


class AddressState(RunningAggregate):
    """Resolve each key's state from its latest month with a delete or non-conflicting adds.

    A late conflicting add can invalidate that month, in which case the previous valid month applies. The state
    therefore holds an aggregate per key and month: a delete flag and the minimum and maximum added readings.
    These aggregates are order-independent and unaffected by duplicates. Each micro-batch reads and writes only
    those it updates. State grows with the number of addresses, so read the stream in a session from
    ``create_stream_session``.
    """

    spec, key = ADDRESS_MONTHS, (*KEY_COLUMNS, "version_date")

    def aggregate(self, stream_df: DataFrame) -> DataFrame:
        is_delete = col("kind") == DEL
        added_readings = when(col("kind") == ADD, struct(*READING_COLUMNS))
        grouped = project_addresses(stream_df, "version_date", "kind").groupBy(
            *self.key
        )
        return grouped.agg(
            bool_or(is_delete).alias("deleted"),
            F.min(added_readings).alias("low"),
            F.max(added_readings).alias("high"),
        )

    def result(self) -> DataFrame:
        valid_df = super().result().filter("deleted OR low = high")
        latest_df = valid_df.groupBy(*KEY_COLUMNS).agg(
            expr("max(struct(version_date, deleted, low)) AS latest")
        )
        reading_exprs = {
            name: expr(f"IF(latest.deleted, NULL, latest.low.{name})")
            for name in READING_COLUMNS
        }
        return latest_df.withColumns(reading_exprs).selectExpr(
            *ADDRESS_COLUMNS, "latest.version_date", "NOT latest.deleted AS present"
        )
