"""Data skipping and column statistics for a file-based master table, in place of indexes and table statistics."""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, spark_partition_id

from daicho.schemas import ADDRESS_LAYOUT, Layout

FEWEST_FILES, MOST_FILE_ROWS = 8, 1_000_000
MAX_CODE_RANGES = 32


def target_file_count(row_count: int) -> int:
    """Return the file count for ``row_count`` rows: enough to bound file size and let lookups skip most files."""
    return max(FEWEST_FILES, math.ceil(row_count / MOST_FILE_ROWS))


def range_partition_by_key(
    df: DataFrame,
    files: int,
    layout: Layout = ADDRESS_LAYOUT,
    sets: Sequence[Column] = (),
) -> DataFrame:
    """Range-partition by key into ``files`` sorted partitions, so Parquet min/max statistics allow data skipping.

    The input partition id is part of the range key, which lets a skewed key or a heavily duplicated row
    span several files. The ``sets`` columns lead the range key, so each of their values gets its own key ranges.
    """
    partitioned = df.withColumn("_origin", spark_partition_id()).repartitionByRange(
        files, *sets, *layout.key, "_origin"
    )
    return partitioned.drop("_origin").sortWithinPartitions(*layout.columns)


def postal_code_prefix() -> Column:
    """Return the three-digit ``postal_code`` prefix as a number. Other text gets the prefix it sorts after, or -1."""
    min_prefix = "int(rpad(regexp_extract(postal_code, '^[0-9]{0,3}', 0), 3, '0'))"
    max_prefix = "int(rpad(regexp_extract(postal_code, '^[0-9]{0,3}', 0), 3, '9'))"
    return expr(
        f"IF(postal_code >= format_string('%03d', {max_prefix}), {max_prefix}, {min_prefix} - 1)"
    )


def build_prefix_filter(prefixes: Iterable[int]) -> str:
    """Build a predicate that matches all postal codes with the given ``prefixes``, and few others.

    It uses code ranges, so a scan of a table clustered by key reads only the data near these prefixes.
    """
    prefixes = sorted(set(prefixes))
    widest_gaps = sorted(
        range(1, len(prefixes)), key=lambda i: prefixes[i - 1] - prefixes[i]
    )
    boundaries = sorted({0, *widest_gaps[: MAX_CODE_RANGES - 1], len(prefixes)})
    ranges = []
    for start, end in pairwise(boundaries):
        lower = prefixes[start]
        upper = prefixes[end - 1] + 1
        lower_predicate = f"postal_code >= '{lower:03d}'" if lower >= 0 else "true"
        ranges.append(
            f"{lower_predicate} AND postal_code < '{upper:03d}'"
            if upper < 1000
            else lower_predicate
        )
    return " OR ".join(ranges) or "false"


def column_statistics(name: str, predicate: str = "true") -> Column:
    """Aggregate a column's statistics over rows matching ``predicate``. Min and max are computed, then cast to text."""
    row_count = f"count_if({predicate})"
    value = f"IF({predicate}, {name}, NULL)"
    # Hashing first lets the sketch count the empty string, which it would otherwise skip.
    sketch = f"hll_sketch_agg(IF({value} IS NULL, NULL, xxhash64({name})))"
    return expr(
        f"""struct('{name}' AS column_name, {row_count} AS row_count, {row_count} - count({value}) AS null_count,
                   string(min({value})) AS min_value, string(max({value})) AS max_value,
                   hll_sketch_estimate({sketch}) AS distinct_estimate)"""
    )
