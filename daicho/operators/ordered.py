"""Ranks and running totals over groups of any size.

A standard window sorts an entire group in one task. This module splits each group into contiguous
slices, runs the window within each slice, and combines the result with the totals of the preceding
slices, pre-aggregated to one row per slice.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, shiftright, spark_partition_id

from daicho.operators.joins import split_by_candidate_keys
from daicho.storage.scratch import materialize

SLICE_BITS = 12


def slice_by_position(position_column: str) -> Column:
    """Derive a slice id from an integer column that is unique within its group, so no slice exceeds 4,096 rows."""
    return shiftright(position_column, SLICE_BITS)


def with_running_aggregates(
    rows: DataFrame,
    group: Sequence[str],
    order: Sequence[str | Column],
    *,
    sums: Mapping[str, Column] | None = None,
    maxima: Mapping[str, Column] | None = None,
    slices: Column | None = None,
    spanning: DataFrame | None = None,
) -> DataFrame:
    """Add running sums and maxima over the preceding rows in each group (0 and null for the first row).

    ``order`` must have no ties within a group, and ``group`` must have no nulls. ``slices`` must be
    non-decreasing along ``order``. If it is omitted, rows are range-partitioned and materialized,
    because recomputing them could sample different boundaries. ``spanning`` optionally lists, by a
    subset of the group columns, all groups that can span multiple slices, so that other groups can
    skip the per-slice aggregation.
    """
    sums, maxima = sums or {}, maxima or {}
    if slices is None:
        sliced = materialize(
            rows.repartitionByRange(*group, *order).withColumn(
                "_slice", spark_partition_id()
            )
        )
    else:
        sliced = rows.withColumn("_slice", slices)
    slice_keys = [*group, "_slice"]
    agg_functions = {**dict.fromkeys(sums, F.sum), **dict.fromkeys(maxima, F.max)}
    aggregates = {
        name: agg_functions[name](value) for name, value in {**sums, **maxima}.items()
    }

    preceding_slices = _preceding_rows_window(group, ["_slice"])
    rows_to_aggregate = (
        sliced if spanning is None else split_by_candidate_keys(sliced, spanning)[0]
    )
    prefix_aggregates = (
        rows_to_aggregate.groupBy(*slice_keys)
        .agg(*(aggregate.alias(name) for name, aggregate in aggregates.items()))
        .select(
            *slice_keys,
            *(
                agg_function(name).over(preceding_slices).alias(f"_{name}")
                for name, agg_function in agg_functions.items()
            ),
        )
        .dropna(how="all", subset=[f"_{name}" for name in agg_functions])
    )
    preceding_rows = _preceding_rows_window(slice_keys, order)
    return (
        sliced.withColumns(
            {
                name: aggregate.over(preceding_rows)
                for name, aggregate in aggregates.items()
            }
        )
        .join(prefix_aggregates, slice_keys, "left")
        .selectExpr(
            *rows.columns,
            *(f"coalesce({name}, 0) + coalesce(_{name}, 0) AS {name}" for name in sums),
            *(f"greatest({name}, _{name}) AS {name}" for name in maxima),
        )
    )


def with_rank(
    rows: DataFrame,
    group: Sequence[str],
    order: Sequence[str | Column],
    rank_column: str,
) -> DataFrame:
    """Add ``rank_column``, the 1-based row number within each group."""
    return with_running_aggregates(
        rows, group, order, sums={rank_column: lit(1)}
    ).withColumn(rank_column, col(rank_column) + 1)


def _preceding_rows_window(
    partition_columns: Sequence[str], order: Sequence[str | Column]
) -> WindowSpec:
    return (
        Window.partitionBy(*partition_columns)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
