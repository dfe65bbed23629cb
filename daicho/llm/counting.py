"""Sharded counting of 64-bit keys extracted from texts, such as line or n-gram hashes.

The key space is range-partitioned into equal shards. Tasks pre-aggregate counts map-side, so even a hot key found
in every text is shuffled only once per few million keys. Keys are shuffled as packed runs instead of one row each.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, octet_length

from daicho.llm.arrays import to_binary_array, flatten_bytes, run_offsets, segment_sums
from daicho.llm.packing import RUN_SCHEMA, pack_keys, unpack_keys
from daicho.llm.tasks import ChunkFunction, chunks

KEYS_PER_SHARD = 2_000_000
MAX_BUFFERED_KEYS = 3_000_000
PACK_BATCH_SIZE = 1 << 17
MIN_SHARDS = 256


def count_text_bytes(docs: DataFrame) -> int:
    """Return the total text size in bytes, adding one byte per row so that empty texts also count."""
    return docs.agg(F.sum(coalesce(octet_length("text"), lit(0)) + 1)).first()[0] or 0


def estimate_num_shards(expected_keys: float) -> int:
    return max(MIN_SHARDS, math.ceil(expected_keys / KEYS_PER_SHARD))


def count_keys(
    docs: DataFrame,
    extract_keys: ChunkFunction[np.ndarray],
    num_shards: int,
    summarize: Callable[[np.ndarray, np.ndarray], Mapping[str, object]],
    schema: str,
) -> DataFrame:
    """Count keys and return one row per non-empty ``shard``, with the columns defined by ``schema``.

    ``summarize`` computes those columns from the shard's distinct keys, in ascending order, and their counts.
    """

    def pre_aggregate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key_buffer = []
        for chunk in chunks(batches):
            key_buffer.append(extract_keys(chunk))
            if sum(map(len, key_buffer)) >= MAX_BUFFERED_KEYS:
                yield from _pack_key_counts(*_flush_key_buffer(key_buffer), num_shards)
        if key_buffer:
            yield from _pack_key_counts(*_flush_key_buffer(key_buffer), num_shards)

    def merge_counts(runs: pa.Table) -> pa.Table:
        keys = unpack_keys(runs)[0]
        counts = flatten_bytes(runs["counts"])[0].view("<u4")
        sort_indices = np.argsort(keys, kind="stable")
        keys = keys[sort_indices]
        offsets = run_offsets(keys)
        summary = summarize(
            keys[offsets[:-1]], segment_sums(counts[sort_indices], offsets)
        )
        return pa.table(
            {
                "shard": runs["shard"][:1],
                **{name: [value] for name, value in summary.items()},
            }
        )

    partial_counts_df = docs.select("text").mapInArrow(
        pre_aggregate, f"{RUN_SCHEMA}, counts binary"
    )
    return partial_counts_df.groupBy("shard").applyInArrow(
        merge_counts, f"shard long, {schema}"
    )


def _flush_key_buffer(key_buffer: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    keys = np.concatenate(key_buffer)
    key_buffer.clear()
    keys.sort()
    offsets = run_offsets(keys)
    return keys[offsets[:-1]], np.diff(offsets).astype("<u4")


def _pack_key_counts(
    keys: np.ndarray, counts: np.ndarray, num_shards: int
) -> Iterator[pa.RecordBatch]:
    for start in range(0, len(keys), PACK_BATCH_SIZE):
        batch_slice = slice(start, start + PACK_BATCH_SIZE)
        runs, offsets = pack_keys(keys[batch_slice], num_shards)
        yield runs.append_column(
            "counts", to_binary_array(counts[batch_slice], offsets)
        )
