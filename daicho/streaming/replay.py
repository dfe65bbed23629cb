"""Replay a stored table as a stream, to backfill a job or test it on historical data."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, lit, percentile_approx, pmod, xxhash64
from pyspark.sql.streaming import StreamingQuery

from daicho.storage.scratch import scratch_folder
from daicho.streaming.base import StreamJob

NUM_BATCHES = 3


class StreamReplay:
    """Stages ``rows`` and releases them to a file stream in batches, numbered by the ``wave`` column."""

    def __init__(self, rows: DataFrame):
        spark = rows.sparkSession
        self._folder = scratch_folder(spark, "replay")
        rows.write.partitionBy("wave").parquet(self._folder.path_of("held"))
        self._folder.make("inbox")
        reader = spark.readStream.schema(rows.drop("wave").schema).option(
            "recursiveFileLookup", True
        )
        self.stream = reader.parquet(self._folder.path_of("inbox"))

    def release(self, batch_no: int) -> bool:
        """Release a batch to the stream in a single move and return whether it has any rows."""
        if has_rows := self._folder.has(f"held/wave={batch_no}"):
            self._folder.move(f"held/wave={batch_no}", f"inbox/{batch_no}")
        return has_rows

    @staticmethod
    def wait_until_processed(query: StreamingQuery) -> None:
        """Block until a running query has committed every batch released so far."""
        # The first call may return after a poll that began before the last release; the second cannot.
        query.processAllAvailable()
        query.processAllAvailable()


def batch_by_hash(*columns: str | Column) -> Column:
    """Assign batch numbers by hashing ``columns``, so that rows arrive out of order."""
    return pmod(xxhash64(*columns), lit(NUM_BATCHES))


def batch_by_time(time_col: str, rows: DataFrame) -> Column:
    """Assign ``rows`` to batches of roughly equal size, ordered by ``time_col``."""
    seconds = expr(
        f"timestampdiff(SECOND, TIMESTAMP_NTZ '2000-01-01 00:00:00', {time_col})"
    )
    boundaries = rows.agg(
        percentile_approx(seconds, [i / NUM_BATCHES for i in range(1, NUM_BATCHES)])
    ).first()[0]
    return sum(
        ((seconds > boundary).cast("int") for boundary in boundaries or []), lit(0)
    )


def replay_stream(
    job_factory: Callable[[], StreamJob], rows: DataFrame, batch_expr: Column
) -> DataFrame:
    """Stream ``rows`` through a job in the batches assigned by ``batch_expr``, and return its result.

    The job is stopped and recreated after each batch, so only persisted state carries over.
    """
    replay = StreamReplay(rows.withColumn("wave", batch_expr))
    for batch_no in range(NUM_BATCHES):
        replay.release(batch_no)
        job_factory().catch_up(replay.stream)
    return job_factory().result()
