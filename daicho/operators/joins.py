"""Skew-resistant joins that stay parallel when one key holds a large share of the rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    explode,
    expr,
    greatest,
    lit,
    pmod,
    sequence,
    shiftrightunsigned,
    when,
    xxhash64,
)

# Splits are hash-partitioned, so it takes this many per partition to balance the load.
SPLITS_PER_PARTITION = 16

# The Bloom filter has at most 2**20 words (8 MiB), and each key sets four bits in a single word.
FILTER_INDEX_BITS, FILTER_BITS_PER_KEY = 20, 4


def all_not_null(*columns: str) -> str:
    """Build a predicate that none of ``columns`` is null. Unlike ``dropna``, it is pushed down to the file scan."""
    return " AND ".join(f"{name} IS NOT NULL" for name in columns)


def join_summary(
    df: DataFrame, summary: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``df`` to a ``summary`` that has at most one row per key.

    Spark broadcasts the summary if it is small, and otherwise splits a skewed key across several tasks.
    It skips this skew join optimization if an aggregate on the join keys directly before or after the join
    could reuse the join's shuffle. An extra join key prevents that. It also spreads rows with a null key
    across partitions, which is safe because they never match.
    """
    key_hash = f"hash({keys[0]})"
    left_tag = (
        key_hash
        if how in ("inner", "left_semi")
        else f"IF({all_not_null(*keys)}, {key_hash}, spark_partition_id())"
    )
    tagged = df.withColumn("_tag", expr(left_tag))
    return tagged.join(
        summary.withColumn("_tag", expr(key_hash)), [*keys, "_tag"], how
    ).drop("_tag")


def join_salted(
    df: DataFrame,
    summary: DataFrame,
    keys: Sequence[str],
    salt_column: str,
    how: str = "left",
    counted: DataFrame | None = None,
) -> DataFrame:
    """Join like ``join_summary``, but salt skewed keys based on row counts, regardless of session settings.

    Rows of a skewed key are hashed into buckets by ``salt_column``, and its summary row is replicated to each.
    Counting takes an extra scan of ``df``. Pass ``counted`` to scan a cheaper DataFrame with the same keys instead.
    """
    counted = df if counted is None else counted
    counts = (
        counted.filter(all_not_null(*keys))
        .groupBy(*keys)
        .agg(F.count("*").alias("_rows"))
    )
    skewed_keys = _find_skewed_keys(counts, col("_rows")).select(*keys, "_pieces")
    num_buckets = coalesce("_pieces", lit(1))
    # Rows with a null key never match, so they can go to any bucket.
    bucket = when(
        expr(all_not_null(*keys)), pmod(xxhash64(salt_column), num_buckets)
    ).otherwise(xxhash64(salt_column))
    salted = df.join(skewed_keys, [*keys], "left").withColumn("_lane", bucket)
    replicated = summary.join(skewed_keys, [*keys], "left").withColumn(
        "_lane", _explode_range(num_buckets)
    )
    return (
        salted.drop("_pieces")
        .join(replicated.drop("_pieces"), [*keys, "_lane"], how)
        .drop("_lane")
    )


def join_nested(
    df: DataFrame,
    coarse: DataFrame,
    coarse_keys: Sequence[str],
    fine: DataFrame,
    fine_keys: Sequence[str],
    salt_column: str,
) -> DataFrame:
    """Left-join ``df`` to two summaries in one shuffle, where ``fine_keys`` include the ``coarse_keys``.

    A skewed coarse key gets several salt buckets, and its summary row is replicated to each. A fine key uses one
    of those buckets or, if it is also skewed, a range of them, with its rows distributed by ``salt_column``. Keys
    are counted by hash to reduce shuffle size; a collision only gives a key more buckets than it needs.
    """
    levels = {"coarse": (coarse, coarse_keys), "fine": (fine, fine_keys)}
    combined = df.withColumn("_level", lit(None).cast("string"))
    for level, (summary, keys) in levels.items():
        non_null_summary = summary.filter(all_not_null(*keys)).withColumn(
            "_level", lit(level)
        )
        combined = combined.unionByName(non_null_summary, allowMissingColumns=True)
    output_columns = combined.drop("_level").columns

    for level, (_, keys) in levels.items():
        counts = df.groupBy(xxhash64(*keys).alias("_hash")).agg(
            F.count("*").alias("_rows")
        )
        skewed_keys = _find_skewed_keys(counts, col("_rows")).selectExpr(
            "_hash", f"_pieces AS _{level}"
        )
        combined = (
            combined.withColumn("_hash", xxhash64(*keys))
            .join(skewed_keys, "_hash", "left")
            .fillna(1, [f"_{level}"])
        )
    bucket_offsets_sql = f"""CASE _level WHEN 'coarse' THEN sequence(0L, _coarse - 1) WHEN 'fine' THEN sequence(0L, _fine - 1)
                ELSE array(pmod(xxhash64({salt_column}), _fine)) END"""
    bucket = (pmod(xxhash64(*fine_keys), "_coarse") + col("_turn")) % col("_coarse")
    salted = combined.withColumn("_turn", explode(expr(bucket_offsets_sql))).withColumn(
        "_lane", bucket
    )

    for summary, keys in levels.values():
        key_window = Window.partitionBy("_lane", *keys)
        salted = salted.withColumns(
            {name: F.max(name).over(key_window) for name in summary.drop(*keys).columns}
        )
    return salted.filter("_level IS NULL").select(*output_columns)


def split_by_candidate_keys(
    df: DataFrame, keys: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows that may match a row of ``keys`` on all its columns and rows that definitely don't.

    Neither part is shuffled, and only the first needs an exact join. Only a Bloom filter of bounded size is
    broadcast. Its false positive rate is about 1% at five million keys and rises with more, but there are
    no false negatives.
    """
    key_hash = xxhash64(
        *(col(name).try_cast(df.schema[name].dataType) for name in keys.columns)
    )
    word_index = shiftrightunsigned("_hash", 64 - FILTER_INDEX_BITS)
    mask = " | ".join(
        f"shiftleft(1L, int(shiftright(_hash, {6 * i}) & 63))"
        for i in range(FILTER_BITS_PER_KEY)
    )
    bloom = (
        keys.select(key_hash.alias("_hash"))
        .groupBy(word_index.alias("_word"))
        .agg(expr(f"bit_or({mask}) AS _bits"))
    )
    probed = (
        df.withColumn("_hash", key_hash)
        .withColumn("_word", word_index)
        .join(broadcast(bloom), "_word", "left")
    )
    might_match = expr(f"(({mask}) & ~coalesce(_bits, 0L)) = 0")
    return probed.filter(might_match).select(*df.columns), probed.filter(
        ~might_match
    ).select(*df.columns)


def count_matching(
    df: DataFrame, columns: Sequence[str], filter_keys: DataFrame, count_column: str
) -> DataFrame:
    """Count rows of ``df`` grouped by ``columns``, keeping the groups that match a row of ``filter_keys``.

    The aggregation comes first on purpose. Spark pushes the semi join below it when ``filter_keys`` is small
    enough to broadcast, so few rows are shuffled. Otherwise partial aggregation reduces a skewed key to one
    row per task before the shuffle.
    """
    counts = df.groupBy(*columns).agg(F.count("*").alias(count_column))
    return counts.join(filter_keys, filter_keys.columns, "left_semi")


def join_tiled(
    left: DataFrame, right: DataFrame, key: str, key_counts: DataFrame
) -> DataFrame:
    """Perform a many-to-many left join on ``key``.

    Spark detects skew from a task's input size, so it misses keys whose modest input fans out into a huge
    output. Such keys are split into nearly square tiles that are joined independently. The tile count, and so
    the replication factor, scales with the number of partitions rather than the data. ``key_counts`` gives
    ``left_rows`` and ``right_rows`` for the keys present on both sides.
    """
    left_splits = (
        "least(ceil(sqrt(_pieces * (left_rows / right_rows))), _pieces, left_rows)"
    )
    tile_counts = _find_skewed_keys(
        key_counts, col("left_rows").cast("double") * col("right_rows")
    ).selectExpr(
        key, f"{left_splits} AS _across", f"ceil(_pieces / {left_splits}) AS _down"
    )

    def get_tile_count(axis: str) -> Column:
        return coalesce(axis, lit(1))

    def assign_tiles(df: DataFrame, split_axis: str, replicate_axis: str) -> DataFrame:
        return df.join(tile_counts, key, "left").select(
            "*",
            pmod(xxhash64(*df.columns), get_tile_count(split_axis)).alias(
                f"{split_axis}_no"
            ),
            _explode_range(get_tile_count(replicate_axis)).alias(
                f"{replicate_axis}_no"
            ),
        )

    joined = assign_tiles(left, "_across", "_down").join(
        assign_tiles(right, "_down", "_across")
        .drop("_across", "_down")
        .withColumn("_matched", lit(True)),
        [key, "_across_no", "_down_no"],
        "left",
    )
    # A tiled key always has matches, so drop the unmatched rows produced by tiles with no right-side rows.
    return joined.filter("_matched OR _down IS NULL").drop(
        "_across", "_down", "_across_no", "_down_no", "_matched"
    )


def _find_skewed_keys(key_counts: DataFrame, cost: Column) -> DataFrame:
    """Return the keys whose ``cost`` exceeds the split size, with their number of splits in ``_pieces``.

    A split is a fixed fraction of the average partition. Skewed keys cannot outnumber the total splits,
    so the broadcast size is bounded by the number of partitions.
    """
    total_splits = SPLITS_PER_PARTITION * int(
        key_counts.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    split_size = key_counts.agg(greatest(F.sum(cost) / total_splits, lit(1))).scalar()
    return broadcast(
        key_counts.withColumn("_pieces", ceil(cost / split_size)).filter("_pieces > 1")
    )


def _explode_range(count: Column) -> Column:
    return explode(sequence(lit(0).cast("long"), count - 1))
