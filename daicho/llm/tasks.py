"""Helpers for running NumPy and Arrow code in Spark tasks on chunks of bounded size."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from daicho.llm.arrays import lengths_to_offsets, run_offsets

CHUNK_SIZE = 1 << 20

# Parquet options for rows of about 1 MB. A reader buffers thousands of rows at once unless the row group ends first.
LARGE_VALUE_PARQUET_OPTIONS = {
    "parquet.block.size": str(8 << 20),
    "parquet.page.size.row.check.min": "1",
    "parquet.enable.dictionary": "false",
}

type ChunkFunction[T] = Callable[[pa.RecordBatch], T]


def select_id_and_text(docs: DataFrame, *extra_columns: Column) -> DataFrame:
    """Select only the document columns a task needs, to prune the rest and avoid name collisions."""
    return docs.select(
        col("doc_id").cast("long").alias("doc_id"),
        col("text").cast("string").alias("text"),
        *extra_columns,
    )


def chunks(
    batches: Iterable[pa.RecordBatch], size: int = CHUNK_SIZE, by: str = "text"
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into chunks with about ``size`` bytes, or list elements, in column ``by``."""
    for batch in batches:
        length_func = (
            pc.list_value_length
            if pa.types.is_list(batch[by].type)
            else pc.binary_length
        )
        lengths = length_func(batch[by]).fill_null(0).to_numpy().astype(np.int64)
        for start, end in pairwise(
            run_offsets(lengths_to_offsets(lengths + 1)[:-1] // size)
        ):
            yield batch.slice(start, end - start)


def map_chunks(
    df: DataFrame,
    func: ChunkFunction[pa.RecordBatch],
    schema: str,
    size: int = CHUNK_SIZE,
    by: str = "text",
) -> DataFrame:
    return df.mapInArrow(lambda batches: map(func, chunks(batches, size, by)), schema)


def cache_per_worker[T](
    spark: SparkSession, factory: Callable[..., T], *args: object
) -> Callable[[], T]:
    """Broadcast plain-data ``args`` and return a getter that evaluates ``factory(*args)`` once per Python worker.

    The result is cached in the worker's copy of the broadcast variable and is released with it.
    """
    broadcast = spark.sparkContext.broadcast({"arguments": args})

    def get_or_create() -> T:
        cache = broadcast.value
        if "built" not in cache:
            cache["built"] = factory(*cache["arguments"])
        return cache["built"]

    return get_or_create
