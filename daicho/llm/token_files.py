"""Entropy-coded storage for token ids, sorted by ascending ``doc_id``.

Spark writes and commits three Parquet tables in the output directory, so a lost executor leaves no partial files:

- ``frequencies``: the frequency table shared by all blocks, computed from the counts of all ids;
- ``blocks``: one file per ``part``, with whole documents in blocks of a few megabytes of ids. Each block stores
  its ``offset`` in the partition, its ``doc_ids`` and their ``lengths``, a ``checksum`` of this metadata, and the
  encoded ``frame`` (see ``rans``). Blocks can be read independently;
- ``parts``: the global token offset of each partition. It is written last, and the directory cannot be read without it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_max,
    array_min,
    assert_true,
    col,
    explode,
    spark_partition_id,
    xxhash64,
)

from daicho.llm.arrays import (
    to_binary_array,
    flatten_bytes,
    to_list_array,
    lengths_to_offsets,
)
from daicho.llm.rans import RansCodec, scale_frequencies
from daicho.llm.tasks import LARGE_VALUE_PARQUET_OPTIONS, chunks, cache_per_worker
from daicho.storage.scratch import materialize, passing_folder

BLOCK_BYTES = 4 << 20

_DIRECTORY_COLUMNS = ("part", "offset", "doc_ids", "lengths")


def write_token_files(
    tokens: DataFrame, path: str, block_bytes: int = BLOCK_BYTES
) -> None:
    """Write the ``doc_id``, ``ids`` and ``id_bytes`` from a single ``tokenize`` call to the new directory ``path``.

    Null ``doc_id`` values sort first. Rows with the same ``doc_id`` are all written, ordered by their ``ids`` bytes.
    Null ``ids`` are treated as empty, and empty input reads back as an empty table. A long document extends its
    block instead of being split. Other columns are ignored.
    """
    spark = tokens.sparkSession
    with passing_folder(spark, "tokens") as temp_dir:
        tokens = materialize(
            tokens.select("doc_id", "ids", "id_bytes"),
            temp_dir,
            compression="zstd",
            **LARGE_VALUE_PARQUET_OPTIONS,
        )
        frequencies = scale_frequencies(_count_ids(tokens))
        _write_numbers(spark, frequencies, f"{path}/frequencies")
        get_codec = cache_per_worker(spark, RansCodec, frequencies)

        def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            offset = 0
            for block in chunks(batches, block_bytes, by="ids"):
                (ids, doc_offsets), list_offsets = _flatten_ids(block), np.array(
                    [0, len(block)]
                )
                yield pa.record_batch(
                    {
                        "offset": [offset],
                        "doc_ids": to_list_array(block["doc_id"], list_offsets),
                        "lengths": to_list_array(np.diff(doc_offsets), list_offsets),
                        "frame": [get_codec().encode(ids)],
                    }
                )
                offset += len(ids)

        blocks = (
            tokens.repartitionByRange("doc_id")
            .sortWithinPartitions("doc_id", "ids")
            .mapInArrow(
                encode,
                "offset long, doc_ids array<long>, lengths array<long>, frame binary",
            )
            .withColumn("part", spark_partition_id())
            .withColumn("checksum", xxhash64(*_DIRECTORY_COLUMNS))
            .withColumns(
                {"first_id": array_min("doc_ids"), "last_id": array_max("doc_ids")}
            )
        )
        blocks.write.options(**LARGE_VALUE_PARQUET_OPTIONS).parquet(f"{path}/blocks")
    lengths = spark.read.parquet(f"{path}/blocks").select(
        "part", explode("lengths").alias("length")
    )
    _write_numbers(
        spark,
        lengths_to_offsets(_to_dense_array(lengths.groupBy("part").sum("length"))),
        f"{path}/parts",
    )


def read_token_files(
    spark: SparkSession, path: str, between: tuple[int, int] | None = None
) -> DataFrame:
    """Read each document's ``doc_id``, ``start`` (global token offset) and ``ids`` (32-bit little-endian).

    If ``between`` is given, only documents in that inclusive ``doc_id`` range are read, and decoding starts at the
    preceding checkpoint. A corrupt block fails the job.
    """
    get_codec = cache_per_worker(
        spark, RansCodec, _to_dense_array(spark.read.parquet(f"{path}/frequencies"))
    )
    part_starts = _to_dense_array(spark.read.parquet(f"{path}/parts"))

    def decode(block: pa.StructScalar) -> pa.RecordBatch:
        doc_ids = block["doc_ids"].values
        offsets = lengths_to_offsets(block["lengths"].values.to_numpy())
        if between:
            non_null_ids = doc_ids.drop_null().to_numpy()
            start = doc_ids.null_count + np.searchsorted(non_null_ids, between[0])
            end = max(
                start,
                doc_ids.null_count
                + np.searchsorted(non_null_ids, between[1], side="right"),
            )
            doc_ids = doc_ids[start:end]
            offsets = offsets[start : end + 1]
        ids = get_codec().decode(block["frame"].as_py(), offsets[0], offsets[-1])
        doc_starts = (
            part_starts[block["part"].as_py()] + block["offset"].as_py() + offsets[:-1]
        )
        return pa.record_batch(
            {
                "doc_id": doc_ids,
                "start": doc_starts,
                "ids": to_binary_array(ids, offsets - offsets[0]),
            }
        )

    blocks = spark.read.parquet(f"{path}/blocks")
    if between:
        blocks = blocks.filter(
            (col("last_id") >= between[0]) & (col("first_id") <= between[1])
        )
    checksum_assertion = assert_true(
        xxhash64(*_DIRECTORY_COLUMNS) == col("checksum"),
        "a directory does not match its checksum",
    )
    return blocks.filter(checksum_assertion.isNull()).mapInArrow(
        lambda batches: (
            decode(block) for batch in batches for block in batch.to_struct_array()
        ),
        "doc_id long, start long, ids binary",
    )


def _count_ids(tokens: DataFrame) -> np.ndarray:
    def count_partition_ids(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(0, np.int64)
        for chunk in chunks(batches, by="ids"):
            previous_counts = counts
            counts = np.bincount(_flatten_ids(chunk)[0], minlength=len(counts))
            counts[: len(previous_counts)] += previous_counts
        yield pa.record_batch(
            {"id": np.flatnonzero(counts), "seen": counts[counts > 0]}
        )

    return _to_dense_array(
        tokens.select("ids", "id_bytes")
        .mapInArrow(count_partition_ids, "id long, seen long")
        .groupBy("id")
        .sum("seen")
    )


def _flatten_ids(tokens: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    (id_bytes,) = tokens["id_bytes"].unique().to_pylist()
    data, offsets = flatten_bytes(tokens["ids"])
    return data.view(f"<u{id_bytes}"), offsets // id_bytes


def _write_numbers(spark: SparkSession, values: np.ndarray, path: str) -> None:
    table = pa.table({"number": np.arange(len(values)), "value": values})
    spark.createDataFrame(table).coalesce(1).write.parquet(path)


def _to_dense_array(pairs: DataFrame) -> np.ndarray:
    """Collect (index, value) rows into a dense array. The input has at most one row per token id or per file."""
    indices, values = (column.to_numpy() for column in pairs.toArrow().columns)
    dense = np.zeros(indices.max(initial=0) + 1, np.int64)
    dense[indices] = values
    return dense
