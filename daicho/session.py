"""SparkSession setup and helpers."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

SESSION_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # AQE detects skew by compressed size, and rows with the same hot key compress far better than the rest.
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64m",
    "spark.ui.enabled": "false",
    # A run compiles more classes than the default cache size of 100, and the next month's run reuses them.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Capturing the Python call site of every column expression takes longer than query planning.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# The default state store keeps all state in executor memory. RocksDB only needs the state that a batch accesses.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def start_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session, with ``settings`` overriding the library defaults."""
    builder = SparkSession.builder.appName("daicho")
    return builder.config(map={**SESSION_SETTINGS, **(settings or {})}).getOrCreate()


def create_local_df(
    spark: SparkSession, rows: Sequence[Mapping[str, object]], schema: StructType
) -> DataFrame:
    """Create a DataFrame from a few records, such as one ledger row, without using a Python worker."""
    return spark.createDataFrame(
        pa.Table.from_pylist(list(rows), to_arrow_schema(schema)), schema
    )


def run_concurrently[T](spark: SparkSession, *actions: Callable[[], T]) -> list[T]:
    """Run independent Spark actions concurrently, so that straggler tasks don't leave the cluster idle."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


def clone_session(spark: SparkSession, settings: Mapping[str, str]) -> SparkSession:
    """Clone the session and apply ``settings`` to the clone, leaving ``spark`` unchanged."""
    session = SparkSession(spark.sparkContext, spark._jsparkSession.cloneSession())
    for name, value in settings.items():
        session.conf.set(name, value)
    return session


def create_stream_session(
    spark: SparkSession, state_partitions: int | None = None
) -> SparkSession:
    """Clone the session for stateful streaming with the RocksDB state store, leaving ``spark`` unchanged.

    Spark commits every state partition in every batch, and the checkpoint fixes the partition count permanently.
    For small state, set ``state_partitions`` well below the default, which is the session's shuffle partition count.
    """
    session = clone_session(spark, STATE_SETTINGS)
    if state_partitions:
        session.conf.set("spark.sql.shuffle.partitions", state_partitions)
    return session
