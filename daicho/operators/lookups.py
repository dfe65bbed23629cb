"""Resolve batches of lookups against the master. Rows with the same ``lookup_id`` are duplicates."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    count_distinct,
    length,
    lit,
    struct,
    when,
)

from daicho.functions.text import normalize_postal_code, normalize_name
from daicho.functions.times import month_start
from daicho.operators.history import build_key_states
from daicho.operators.joins import (
    all_not_null,
    join_nested,
    join_salted,
    join_summary,
    join_tiled,
    split_by_candidate_keys,
)
from daicho.schemas import (
    ADDRESS_COLUMNS,
    CODE_LENGTH,
    DEL,
    KEY_COLUMNS,
    TOWN_COLUMNS,
    TOWN_FIRST_COLUMNS,
)
from daicho.session import run_concurrently
from daicho.storage.scratch import materialize


def find_addresses(master: DataFrame, **filters: str | None) -> DataFrame:
    """Filter the master by column equality, ignoring ``None`` values. Filters are pushed down to the file scan."""
    for name, value in filters.items():
        if value is not None:
            master = master.filter(col(name) == value)
    return master


def answer_by_code(lookups: DataFrame, master: DataFrame) -> DataFrame:
    """Return all master rows matching each lookup's postal code, with the match count in ``matches``."""
    code_lookups = (
        lookups.filter(all_not_null("postal_code"))
        .select("lookup_id", "postal_code")
        .distinct()
    )
    master_counts = master.groupBy("postal_code").agg(count("*").alias("right_rows"))
    key_counts = (
        code_lookups.groupBy("postal_code")
        .agg(count("*").alias("left_rows"))
        .join(master_counts, "postal_code")
    )
    addresses = join_summary(
        master.select("postal_code", "id", *TOWN_COLUMNS, "town_katakana"),
        master_counts,
        ["postal_code"],
    )
    return join_tiled(code_lookups, addresses, "postal_code", key_counts).selectExpr(
        "lookup_id",
        "postal_code",
        "id",
        *TOWN_COLUMNS,
        "town_katakana",
        "coalesce(right_rows, 0) AS matches",
    )


def resolve_lookups_by_area(lookups: DataFrame, master: DataFrame) -> DataFrame:
    """Return the master rows for each distinct requested prefecture or city, with its lookup count."""
    areas = materialize(
        lookups.filter(
            "prefecture IS NOT NULL AND postal_code IS NULL AND town IS NULL"
        )
        .groupBy("prefecture", "city")
        .agg(count_distinct("lookup_id").alias("lookups"))
    )
    addresses = master.select("id", *KEY_COLUMNS)

    def match_areas(
        scope: str, requested_areas: DataFrame, join_keys: list[str]
    ) -> DataFrame:
        matched = join_summary(
            addresses, requested_areas.select(*join_keys, "lookups"), join_keys, "inner"
        )
        return matched.select(lit(scope).alias("scope"), *addresses.columns, "lookups")

    return match_areas(
        "prefecture", areas.filter("city IS NULL"), ["prefecture"]
    ).union(
        match_areas("city", areas.filter("city IS NOT NULL"), ["prefecture", "city"])
    )


def resolve_lookups_by_key(lookups: DataFrame, master: DataFrame) -> DataFrame:
    """Return the master rows requested by full key, with the lookup count and latest lookup time."""
    lookup_stats = (
        lookups.filter(all_not_null(*KEY_COLUMNS))
        .groupBy(*KEY_COLUMNS)
        .agg(
            count_distinct("lookup_id").alias("lookups"),
            F.max("asked_at").alias("last_asked_at"),
        )
    )
    return join_summary(master, lookup_stats, KEY_COLUMNS, "inner").select(
        "id", *ADDRESS_COLUMNS, "lookups", "last_asked_at"
    )


def count_matches(lookups: DataFrame, master: DataFrame) -> DataFrame:
    """Add the number of master rows matching each lookup's postal code (``code_rows``) and full key (``key_rows``)."""

    def count_candidates(columns: Sequence[str], count_column: str) -> DataFrame:
        candidates, _ = split_by_candidate_keys(
            master, lookups.filter(all_not_null(*columns)).select(*columns)
        )
        return candidates.groupBy(*columns).agg(count("*").alias(count_column))

    code_key = ["postal_code"]
    matched = join_nested(
        lookups,
        count_candidates(code_key, "code_rows"),
        code_key,
        count_candidates(KEY_COLUMNS, "key_rows"),
        KEY_COLUMNS,
        "lookup_id",
    )
    return matched.select(*lookups.columns, "code_rows", "key_rows").fillna(
        0, ["code_rows", "key_rows"]
    )


def verify(lookups: DataFrame, master: DataFrame) -> DataFrame:
    """Validate user-entered addresses against the master, ignoring character width and punctuation.

    An unconfirmed address gets a suggested postal code if its names match exactly one code.
    Addresses are deduplicated first, so each is normalized and validated only once.
    """
    lookup_addresses = lookups.select("lookup_id", struct(*KEY_COLUMNS).alias("typed"))
    normalized = _normalize_addresses(
        lookup_addresses.select("typed").distinct().select("typed", "typed.*"), "typed"
    ).withColumn(
        "clean_code", when(length("clean_code") == CODE_LENGTH, col("clean_code"))
    )
    normalized, reference = run_concurrently(
        lookups.sparkSession,
        partial(materialize, normalized),
        partial(materialize, _normalize_addresses(master).distinct()),
    )
    codes_by_town = reference.groupBy(*TOWN_FIRST_COLUMNS).agg(
        count("*").alias("codes_of_town"), F.min("clean_code").alias("code_of_town")
    )
    known_codes = (
        reference.select("clean_code").distinct().withColumn("code_is_known", lit(True))
    )

    flagged = join_salted(normalized, known_codes, ["clean_code"], "typed")
    flagged = join_summary(
        flagged,
        reference.withColumn("is_confirmed", lit(True)),
        ["clean_code", *TOWN_COLUMNS],
    )
    verdict_sql = """CASE WHEN is_confirmed THEN 'confirmed'
                      WHEN codes_of_town > 0 THEN 'names_only'
                      WHEN code_is_known THEN 'code_only' ELSE 'unknown' END"""
    results = join_salted(
        flagged, codes_by_town, TOWN_FIRST_COLUMNS, "typed", counted=normalized
    ).selectExpr(
        "typed",
        "clean_code",
        f"{verdict_sql} AS verdict",
        "IF(is_confirmed IS NULL AND codes_of_town = 1, code_of_town, NULL) AS suggested_code",
    )
    return (
        join_salted(lookup_addresses, results, ["typed"], "lookup_id", "inner")
        .drop("typed")
        .distinct()
    )


def resolve_lookups_as_of(
    lookups: DataFrame, master: DataFrame, delta: DataFrame
) -> DataFrame:
    """Return the validity and katakana reading of each complete address as of its lookup time.

    A month's changes take effect the following month. Each key's states (at most one per month)
    are collected into an array, so the join does not fan out.
    """
    state = struct("version_date", col("state.town_katakana").alias("reading"))
    timelines = (
        build_key_states(master, delta)
        .groupBy(*KEY_COLUMNS)
        .agg(collect_list(state).alias("timeline"))
    )
    complete_lookups = lookups.filter(all_not_null("asked_at", *KEY_COLUMNS))
    distinct_lookups = complete_lookups.select(
        "lookup_id", month_start(col("asked_at")).alias("month"), *KEY_COLUMNS
    ).distinct()
    effective_state_sql = "array_max(filter(timeline, state -> state.version_date IS NULL OR state.version_date < month))"
    return (
        join_summary(distinct_lookups, timelines, KEY_COLUMNS)
        .selectExpr("lookup_id", f"{effective_state_sql} AS in_force")
        .selectExpr(
            "lookup_id",
            "in_force.reading IS NOT NULL AS valid",
            "in_force.reading AS town_katakana",
            "in_force.version_date AS decided_by",
        )
    )


def find_stale_lookups(lookups: DataFrame, changes: DataFrame) -> DataFrame:
    """Return keys whose latest change was a delete but which were still looked up in later months."""
    last_delete_date = F.max(when(col("kind") == DEL, col("version_date")))
    deleted_keys = (
        changes.groupBy(*KEY_COLUMNS)
        .agg(
            when(last_delete_date == F.max("version_date"), last_delete_date).alias(
                "retired_version"
            )
        )
        .filter("retired_version IS NOT NULL")
    )
    return (
        join_summary(lookups, deleted_keys, KEY_COLUMNS, "inner")
        .filter(month_start(col("asked_at")) > col("retired_version"))
        .groupBy(*KEY_COLUMNS, "retired_version")
        .agg(
            count_distinct("lookup_id").alias("stale_lookups"),
            F.min("asked_at").alias("first_asked_at"),
            F.max("asked_at").alias("last_asked_at"),
        )
    )


def _normalize_addresses(addresses: DataFrame, *passthrough_columns: str) -> DataFrame:
    normalized_names = [normalize_name(col(name)).alias(name) for name in TOWN_COLUMNS]
    return addresses.select(
        *passthrough_columns,
        normalize_postal_code(col("postal_code")).alias("clean_code"),
        *normalized_names,
    )
