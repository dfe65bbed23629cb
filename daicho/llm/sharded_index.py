"""A compact sharded index over 64-bit keys, with distributed lookups for documents.

An index grows with its corpus, so it is broadcast only if its measured size is within a threshold. Otherwise each
document block's distinct keys are shuffled to their shards and the values joined back. The results are identical.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    explode,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    sequence,
)
from pyspark.sql.types import StructType

from daicho.llm.arrays import flatten_bytes, scale_to_range, sorted_distinct
from daicho.llm.counting import KEYS_PER_SHARD
from daicho.llm.packing import (
    RUN_SCHEMA,
    pack_keys,
    pack_numbers,
    unpack_keys,
    unpack_numbers,
)
from daicho.llm.tasks import LARGE_VALUE_PARQUET_OPTIONS, ChunkFunction, map_chunks
from daicho.storage.scratch import materialize_measured

BROADCAST_BYTES = 128 << 20
BLOCK_SIZE = 2 << 20

# Takes 64-bit cells, the start and end offsets of each key's shard, and the keys. Returns one value per key.
type Probe = Callable[[np.ndarray, np.ndarray, np.ndarray, np.ndarray], np.ndarray]
# Takes a chunk of documents. Returns the lookup keys and a callback that builds the result from their values.
type Question = ChunkFunction[tuple[np.ndarray, Callable[[np.ndarray], pa.RecordBatch]]]

_RESULT_DTYPE = np.dtype("<u2")


@dataclass(frozen=True)
class ShardedIndex:
    """A materialized ``table`` holding the ``cells`` of each ``shard``, totalling ``size`` bytes."""

    table: DataFrame
    shards: int
    size: int
    probe: Probe

    def answer(
        self,
        docs: DataFrame,
        prepare_lookup: Question,
        schema: StructType | str,
        broadcast_bytes: int = BROADCAST_BYTES,
    ) -> DataFrame:
        """Run the lookup from ``prepare_lookup`` on each chunk of ``docs``. Values are 16-bit, and 0 for empty shards."""
        return (self._broadcast if self.size <= broadcast_bytes else self._route)(
            docs, prepare_lookup, schema
        )

    def _broadcast(
        self, docs: DataFrame, prepare_lookup: Question, schema: StructType | str
    ) -> DataFrame:
        num_shards, probe = self.shards, self.probe
        table = self.table.select("shard", "cells").toArrow()
        data, offsets = flatten_bytes(table["cells"])
        bounds = np.zeros((2, num_shards), np.int64)
        bounds[:, table["shard"].to_numpy()] = offsets[:-1] // 8, offsets[1:] // 8
        broadcast_index = docs.sparkSession.sparkContext.broadcast(
            (data.view("<u8"), *bounds)
        )

        def look_up_chunk(chunk: pa.RecordBatch) -> pa.RecordBatch:
            cells, starts, ends = broadcast_index.value
            keys, build_result = prepare_lookup(chunk)
            inverse, distinct_keys = pd.factorize(keys)
            shard_ids = scale_to_range(distinct_keys, num_shards)
            return build_result(
                _look_up(
                    probe, cells, starts[shard_ids], ends[shard_ids], distinct_keys
                )[inverse]
            )

        return map_chunks(docs, look_up_chunk, schema)

    def _route(
        self, docs: DataFrame, prepare_lookup: Question, schema: StructType | str
    ) -> DataFrame:
        num_shards, probe = self.shards, self.probe

        def build_requests(blocks: pa.RecordBatch) -> pa.RecordBatch:
            requests = []
            for block_id, content in zip(
                blocks["block"], blocks["content"], strict=True
            ):
                runs, _ = pack_keys(
                    sorted_distinct(prepare_lookup(_deserialize_batch(content))[0]),
                    num_shards,
                )
                requests.append(
                    runs.append_column("block", pa.repeat(block_id, len(runs)))
                )
            return pa.concat_batches(requests)

        def probe_shard(requests: pa.Table, shard: pa.Table) -> pa.Table:
            cells = flatten_bytes(shard["cells"])[0].view("<u8")
            keys, offsets = unpack_keys(requests)
            starts = np.zeros(len(keys), np.int64)
            values = _look_up(probe, cells, starts, starts + len(cells), keys)
            return requests.select(["block", "shard"]).append_column(
                "answers", pack_numbers(values, offsets)
            )

        def merge_responses(block: pa.Table, responses: pa.Table) -> pa.Table:
            keys, build_result = prepare_lookup(_deserialize_batch(block["content"][0]))
            values = unpack_numbers(responses.sort_by("shard")["answers"])[0].astype(
                _RESULT_DTYPE
            )
            return pa.table(
                build_result(values[np.unique(keys, return_inverse=True)[1]])
            )

        # Materialize the blocks so that each block id maps to the same documents across task retries.
        serialized_df = map_chunks(docs, _serialize_batch, "content binary", BLOCK_SIZE)
        blocks_df, metrics = materialize_measured(
            serialized_df.withColumn("block", monotonically_increasing_id()),
            {"bytes": F.sum(octet_length("content"))},
            **LARGE_VALUE_PARQUET_OPTIONS,
        )
        # If a shard's requests would overload one task, salt them by lane and replicate the shard to each lane.
        num_lanes = math.ceil((metrics["bytes"] or 1) / (num_shards * KEYS_PER_SHARD))
        requests_df = map_chunks(
            blocks_df, build_requests, f"{RUN_SCHEMA}, block long", by="content"
        )
        requests_df = requests_df.withColumn(
            "lane", pmod(F.hash("block"), lit(num_lanes))
        )
        replicas_df = self.table.select(
            "shard",
            "cells",
            explode(sequence(lit(0), lit(num_lanes - 1))).alias("lane"),
        )
        responses_df = (
            requests_df.groupBy("shard", "lane")
            .cogroup(replicas_df.groupBy("shard", "lane"))
            .applyInArrow(probe_shard, "block long, shard long, answers binary")
        )
        return (
            blocks_df.groupBy("block")
            .cogroup(responses_df.groupBy("block"))
            .applyInArrow(merge_responses, schema)
        )


def write_index(index_df: DataFrame, num_shards: int, probe: Probe) -> ShardedIndex:
    """Write an index, one row per shard, to the shared scratch directory and record its size."""
    stored_df, metrics = materialize_measured(
        index_df, {"bytes": F.sum(octet_length("cells"))}, **LARGE_VALUE_PARQUET_OPTIONS
    )
    return ShardedIndex(stored_df, num_shards, metrics["bytes"] or 0, probe)


def _look_up(
    probe: Probe,
    cells: np.ndarray,
    starts: np.ndarray,
    ends: np.ndarray,
    keys: np.ndarray,
) -> np.ndarray:
    values = np.zeros(len(keys), _RESULT_DTYPE)
    is_nonempty = ends > starts
    values[is_nonempty] = probe(
        cells, starts[is_nonempty], ends[is_nonempty], keys[is_nonempty]
    )
    return values


def _serialize_batch(chunk: pa.RecordBatch) -> pa.RecordBatch:
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(
        sink, chunk.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")
    ) as writer:
        writer.write_batch(chunk)
    return pa.record_batch({"content": [sink.getvalue().to_pybytes()]})


def _deserialize_batch(content: pa.Scalar) -> pa.RecordBatch:
    return pa.ipc.open_stream(content.as_py()).read_next_batch()
