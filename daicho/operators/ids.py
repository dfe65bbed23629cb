"""Surrogate key generation. Ids are assigned in parallel and are deterministic across task retries."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    col,
    expr,
    lit,
    monotonically_increasing_id,
    pmod,
    row_number,
    spark_partition_id,
    xxhash64,
)

from daicho.operators.ordered import with_rank
from daicho.schemas import ADDRESS_LAYOUT, Layout
from daicho.storage.scratch import materialize

ROWS_PER_BUCKET = 20_000

# monotonically_increasing_id stores a row's offset within its partition in the low 33 bits.
_PARTITION_OFFSET_MASK = 2**33 - 1


def generate_bucketed_id(
    key_columns: Sequence[str], last_id: int, expected_rows: int
) -> Column:
    """Generate unique ids above ``last_id`` for about ``expected_rows`` rows identified by ``key_columns``.

    Rows are hashed into buckets of bounded size, and their ids are interleaved: bucket ``k`` of ``n`` gets
    every ``n``-th id starting at ``k``. No bucket depends on another's row count, at the cost of a few gaps
    at the end of the range. The ids do not depend on how the input is partitioned.
    """
    num_buckets = max(1, math.ceil(expected_rows / ROWS_PER_BUCKET))
    bucket = pmod(xxhash64(*key_columns), lit(num_buckets))
    row_offset = (
        row_number().over(Window.partitionBy(bucket).orderBy(*key_columns)).cast("long")
        - 1
    )
    return row_offset * num_buckets + bucket + (last_id + 1)


def generate_positional_id(last_id: int, partitions: int) -> Column:
    """Generate ids like ``generate_bucketed_id`` for rows already sorted in at most ``partitions`` partitions.

    The existing partitions serve as the buckets, which avoids a full shuffle.
    """
    row_offset = monotonically_increasing_id().bitwiseAND(_PARTITION_OFFSET_MASK)
    return row_offset * partitions + spark_partition_id() + (last_id + 1)


def assign_ids(
    df: DataFrame,
    master: DataFrame,
    issued_ids: DataFrame,
    last_id: int,
    layout: Layout = ADDRESS_LAYOUT,
) -> DataFrame:
    """Assign one ``id`` per distinct key in ``df``.

    A key already in the master keeps its smallest id there. Other keys are marked ``is_new`` and either
    reuse an id from ``issued_ids`` or get consecutive ids in key order, starting at ``last_id`` plus 1.
    """
    key_columns = list(layout.key)
    key_ids = materialize(
        df.selectExpr(*key_columns, "true AS offered")
        .unionByName(
            master.selectExpr(*key_columns, "id AS held_id"), allowMissingColumns=True
        )
        .unionByName(
            issued_ids.selectExpr(*key_columns, "id AS issued_id"),
            allowMissingColumns=True,
        )
        .groupBy(*key_columns)
        .agg(
            expr("coalesce(min(held_id), min(issued_id)) AS id"),
            expr("min(held_id) IS NULL AS is_new"),
            expr("bool_or(offered) AS offered"),
        )
        .filter("offered")
        .select("id", *key_columns, "is_new")
    )
    ranked_keys = with_rank(
        key_ids.filter("id IS NULL").drop("id"), ["is_new"], key_columns, "id"
    )
    return key_ids.filter("id IS NOT NULL").unionByName(
        ranked_keys.withColumn("id", col("id") + last_id)
    )
