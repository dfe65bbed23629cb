"""JDBC access to an address table in a relational database."""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager, suppress
from dataclasses import dataclass, field
from itertools import pairwise

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession

from daicho.schemas import ADDRESS_COLUMNS

SETTINGS_PREFIX = "spark.daicho.jdbc."
DEFAULT_OPTIONS = {
    "dbtable": "postal_codes",
    "batchsize": "10000",
    "fetchsize": "10000",
    "numPartitions": "8",
}
MAX_RELOAD_ATTEMPTS = 3


@dataclass(frozen=True)
class DatabaseTable:
    """An address table configured with Spark JDBC ``options``; ``numPartitions`` limits concurrent connections.

    Each task commits independently. If an executor is lost right after a commit, Spark retries the task and
    inserts duplicates, so every write is validated against the table's row count.
    """

    spark: SparkSession
    options: Mapping[str, str] = field(repr=False)

    @classmethod
    def from_settings(cls, spark: SparkSession) -> DatabaseTable | None:
        """Create an instance from the ``spark.daicho.jdbc.*`` settings, or return None if ``url`` is not set."""
        jdbc_options = {
            key.removeprefix(SETTINGS_PREFIX): value
            for key, value in spark.conf.getAll.items()
            if key.startswith(SETTINGS_PREFIX)
        }
        return (
            cls(spark, DEFAULT_OPTIONS | jdbc_options)
            if "url" in jdbc_options
            else None
        )

    def append(self, addresses_df: DataFrame) -> None:
        """Append rows, creating the table if it does not exist."""
        self._write(addresses_df.limit(0), "append")
        expected_count = self.count() + addresses_df.count()
        self._write(addresses_df, "append")
        if self.count() != expected_count:
            raise RuntimeError(
                f"{self.options['dbtable']} should have {expected_count} rows now; reload it"
            )

    def reload(self, addresses_df: DataFrame) -> None:
        """Truncate and reload the table, preserving its indexes, grants and other definitions."""
        expected_count = addresses_df.count()
        for _ in range(MAX_RELOAD_ATTEMPTS):
            self._write(addresses_df, "overwrite")
            if self.count() == expected_count:
                return
        raise RuntimeError(
            f"{self.options['dbtable']} does not have the {expected_count} rows that were written"
        )

    def count(self) -> int:
        """Return the row count, pushing the aggregation down to the database."""
        count_query = (
            f"(SELECT COUNT(*) AS row_count FROM {self.options['dbtable']}) counted"
        )
        return (
            self.spark.read.format("jdbc")
            .options(**{**self.options, "dbtable": count_query})
            .load()
            .first()[0]
        )

    def read(self) -> DataFrame:
        """Read all rows in parallel, partitioned by postal code range."""
        options = dict(self.options)
        url = options.pop("url")
        table = options.pop("dbtable")
        num_partitions = int(options.pop("numPartitions"))
        bounds = [
            None,
            *(f"'{1000 * i // num_partitions:03d}'" for i in range(1, num_partitions)),
            None,
        ]
        predicates = [
            _code_range_predicate(lower, upper) for lower, upper in pairwise(bounds)
        ]
        return self.spark.read.jdbc(
            url, table, predicates=predicates, properties=options
        ).select(*ADDRESS_COLUMNS)

    def _write(self, df: DataFrame, mode: str) -> None:
        df.select(*ADDRESS_COLUMNS).write.format("jdbc").options(**self.options).save(
            mode=mode, truncate=True
        )


@contextmanager
def embedded_table(spark: SparkSession) -> Iterator[DatabaseTable]:
    """Yield a table in an in-memory Derby database that is dropped on exit. Intended for trial runs in local mode."""
    master = spark.sparkContext.master
    if master != "local" and not master.startswith("local["):
        raise RuntimeError(
            f"executors cannot reach an embedded database: set {SETTINGS_PREFIX}url"
        )
    java = spark._jvm.java
    # Derby would otherwise leave a log file in the working directory.
    java.lang.System.setProperty(
        "derby.stream.error.method", "java.io.OutputStream.nullOutputStream"
    )
    jdbc_url = f"jdbc:derby:memory:daicho_{uuid.uuid4().hex}"
    # Spark maps strings to CLOB on Derby, which allows any length but does not support comparisons.
    options = {
        "url": f"{jdbc_url};create=true",
        "createTableColumnTypes": "postal_code VARCHAR(32672)",
    }
    try:
        yield DatabaseTable(spark, DEFAULT_OPTIONS | options)
    finally:
        # Derby reports a successful drop as an exception.
        with suppress(Py4JJavaError):
            java.sql.DriverManager.getConnection(f"{jdbc_url};drop=true")


def _code_range_predicate(lower: str | None, upper: str | None) -> str:
    conditions = [
        f'"postal_code" {operator} {code}'
        for operator, code in ((">=", lower), ("<", upper))
        if code
    ]
    return " AND ".join(conditions) or "1 = 1"
