"""Data quality checks on loaded rows: schema constraints, documented formats, duplicates and inconsistencies."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    expr,
    isnull,
    length,
    lit,
    struct,
    when,
)

from daicho.operators.joins import all_not_null, join_summary
from daicho.schemas import (
    ADD,
    ADDRESS_LAYOUT,
    DEL,
    KEY_COLUMNS,
    READING_COLUMNS,
    TOWN_COLUMNS,
    TOWN_FIRST_COLUMNS,
    Layout,
    TableSpec,
)
from daicho.session import run_concurrently
from daicho.storage.scratch import materialize

# Formats documented by the publisher. Each pattern must match the entire value. Readings must be full-width.
FEED_FORMATS = {
    "local_government_code": "[0-9]{5}",
    "old_zip_code5": "[0-9]{5}|[0-9]{3}  ",
    "zip_code7": "[0-9]{7}",
    **dict.fromkeys(READING_COLUMNS, r"[^｡-ﾟ]*+"),
    "update_status": "[0-2]",
    "update_reason": "[0-6]",
}


def enforce_schema(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Fill missing columns with their defaults, then add each row's ``violations`` and an ``accepted`` flag.

    An explicit null in a non-nullable column is a violation; it is never replaced by the default.
    """
    defaults = {
        name: lit(value)
        for name, value in spec.defaults.items()
        if name not in df.columns
    }
    filled = df.withColumns(defaults)
    required_columns = [
        field.name
        for field in spec.fields
        if not field.nullable and field.name != spec.identity
    ]
    if missing_columns := [
        name for name in required_columns if name not in filled.columns
    ]:
        raise ValueError(f"{spec.name} has no default for {', '.join(missing_columns)}")
    violations = concat_ws(
        ",",
        *(when(isnull(name), f"null_{name}") for name in required_columns),
        *(
            when(length(rule.column) != rule.length, rule.violation)
            for rule in spec.lengths
        ),
    )
    return filled.withColumns({"accepted": violations == "", "violations": violations})


def find_format_violations(
    landed: DataFrame, passthrough_columns: Sequence[str]
) -> DataFrame:
    """Return one row per format violation in the landed rows, with ``column_name`` and ``bad_value``."""
    format_checks = [
        when(
            ~col(name).rlike(rf"\A(?:{pattern})\z"),
            struct(lit(name).alias("column_name"), col(name).alias("bad_value")),
        )
        for name, pattern in FEED_FORMATS.items()
    ]
    checked = landed.select(
        *passthrough_columns, explode(array(*format_checks)).alias("finding")
    )
    return checked.filter("finding IS NOT NULL").select(
        *passthrough_columns, "finding.*"
    )


def find_inconsistent_flags(snapshot: DataFrame) -> DataFrame:
    """Return rows whose ``is_multi_zip`` or ``is_multi_town`` flag is inconsistent with the snapshot's data."""
    # Each join below would add a null filter of its own; one common filter lets them share this shuffle.
    code_town_pairs = (
        snapshot.select("zip_code7", *TOWN_COLUMNS)
        .filter(all_not_null("zip_code7", *TOWN_COLUMNS))
        .distinct()
    )
    group_columns_by_flag = {
        "expected_multi_zip": TOWN_FIRST_COLUMNS,
        "expected_multi_town": ("zip_code7",),
    }
    checked = snapshot
    for flag, columns in group_columns_by_flag.items():
        multi_value_groups = (
            code_town_pairs.groupBy(*columns)
            .agg((count("*") > 1).alias(flag))
            .filter(flag)
        )
        checked = join_summary(checked, multi_value_groups, columns)
    return (
        checked.fillna(False, list(group_columns_by_flag))
        .filter(
            "is_multi_zip != expected_multi_zip OR is_multi_town != expected_multi_town"
        )
        .select(
            "zip_code7",
            *TOWN_COLUMNS,
            "is_multi_zip",
            "expected_multi_zip",
            "is_multi_town",
            "expected_multi_town",
        )
    )


def find_duplicate_keys(
    master: DataFrame, layout: Layout = ADDRESS_LAYOUT
) -> DataFrame:
    """Return duplicate keys in the master, with the number of distinct value combinations for each."""
    variant_count = count_distinct(struct(*layout.values))
    return (
        master.groupBy(*layout.key)
        .agg(
            count("*").alias("row_count"),
            variant_count.alias("variants"),
            (variant_count > 1).alias("conflicting"),
            F.min("id").alias("first_id"),
            F.max("id").alias("last_id"),
        )
        .filter("row_count > 1")
    )


def find_duplicate_adds(changes: DataFrame, master: DataFrame) -> DataFrame:
    """Return keys added more than once in a month.

    The merge deduplicates identical adds (``collapse``) and rejects conflicting ones (``refuse``).
    """
    duplicate_adds = (
        changes.filter(col("kind") == ADD)
        .groupBy("version_date", *KEY_COLUMNS)
        .agg(
            count("*").alias("add_rows"),
            count_distinct("landed_at").alias("landings"),
            count_distinct(*READING_COLUMNS).alias("variants"),
        )
        .filter("add_rows > 1")
    )
    master_counts = master.groupBy(*KEY_COLUMNS).agg(count("*").alias("held"))
    return duplicate_adds.join(master_counts, list(KEY_COLUMNS), "left").selectExpr(
        *duplicate_adds.columns,
        "IF(variants = 1, 'collapse', 'refuse') AS verdict",
        "coalesce(held, 0) AS master_rows",
    )


def find_add_del_overlaps(changes: DataFrame) -> DataFrame:
    """Return keys in both the add and del files of a month, whose outcome depends on the merge order."""
    counts_by_reading = changes.groupBy(
        "version_date", *KEY_COLUMNS, *READING_COLUMNS
    ).agg(
        count_if(col("kind") == ADD).alias("adds"),
        count_if(col("kind") == DEL).alias("dels"),
    )
    monthly_counts = counts_by_reading.groupBy("version_date", *KEY_COLUMNS).agg(
        F.sum("adds").alias("add_rows"),
        F.sum("dels").alias("del_rows"),
        expr("bool_or(adds > 0 AND dels = 0) AS looks_like_correction"),
    )
    # After aggregation each key has one row per month, so the window partitions are small.
    later_months = (
        Window.partitionBy(*KEY_COLUMNS)
        .orderBy(desc("version_date"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    next_add_date = F.min(when(col("add_rows") > 0, col("version_date"))).over(
        later_months
    )
    return monthly_counts.withColumn("added_again", next_add_date).filter(
        "add_rows > 0 AND del_rows > 0"
    )


def find_reading_outliers(master: DataFrame) -> DataFrame:
    """Return master rows whose reading differs from the most frequent one for their prefecture, city or town."""
    level_checks = [
        partial(_find_outliers_at_level, master, TOWN_COLUMNS[:depth], name)
        for depth, name in enumerate(READING_COLUMNS, start=1)
    ]
    return reduce(DataFrame.union, run_concurrently(master.sparkSession, *level_checks))


def _find_outliers_at_level(
    master: DataFrame, names: Sequence[str], reading: str
) -> DataFrame:
    group_columns = list(reversed(names))
    readings = master.select("id", *group_columns, col(reading).alias("reading"))
    most_frequent_reading = F.min(struct((-col("count")).alias("rank"), "reading"))[
        "reading"
    ]
    inconsistent_groups = materialize(
        readings.groupBy(*group_columns, "reading")
        .count()
        .groupBy(*group_columns)
        .agg(
            most_frequent_reading.alias("usual_reading"),
            F.max("count").alias("usual_rows"),
            count("*").alias("variants"),
        )
        .filter("variants > 1")
    )
    return (
        join_summary(readings, inconsistent_groups, group_columns, "inner")
        .filter("reading != usual_reading")
        .select(
            "id",
            lit(group_columns[0]).alias("level"),
            "reading",
            "usual_reading",
            "usual_rows",
        )
    )
