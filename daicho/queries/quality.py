"""Data quality checks on landed rows, user-entered rows and the master."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from daicho.operators.merge import project_addresses
from daicho.operators.quality import (
    find_duplicate_keys,
    find_format_violations,
    find_add_del_overlaps,
    find_duplicate_adds,
    find_reading_outliers,
    find_inconsistent_flags,
)
from daicho.plans.intake import validate_and_store_rows
from daicho.queries.common import (
    SQL_KEY,
    SQL_READINGS,
    SQL_TOWN,
    WITH_CHANGES,
    scratch_root,
)
from daicho.schemas import (
    ADDRESS_COLUMNS,
    CHANGES,
    FULL,
    KEY_COLUMNS,
    LOOKUPS,
    MASTER,
    SNAPSHOT,
    TOWN_COLUMNS,
)
from daicho.sources.tables import read_table, read_tables


def enforce_master_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate user-entered addresses against the master schema and write accepted and rejected rows separately."""
    candidates = (
        read_table(spark, data_dir, LOOKUPS)
        .select("lookup_id", *KEY_COLUMNS)
        .distinct()
    )
    accepted, rejected = validate_and_store_rows(
        candidates, MASTER, scratch_root(spark)
    )
    return (
        accepted.read()
        .union(rejected.read())
        .select("lookup_id", *ADDRESS_COLUMNS, "accepted", "violations")
    )


VALIDATED_ROWS_SQL = f"""
SELECT DISTINCT lookup_id, postal_code, '' AS prefecture_katakana, '' AS city_katakana, '' AS town_katakana,
    {SQL_TOWN}, violations = '' AS accepted, violations
FROM (SELECT *, concat_ws(',',
        IF(postal_code IS NULL, 'null_postal_code', NULL), IF(prefecture IS NULL, 'null_prefecture', NULL),
        IF(city IS NULL, 'null_city', NULL), IF(town IS NULL, 'null_town', NULL),
        IF(length(postal_code) <> 7, 'code_length', NULL)) AS violations
      FROM address_lookups)
"""


def validate_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report values that landed successfully but violate the feed's documented formats."""
    snapshot, changes = read_tables(spark, data_dir, SNAPSHOT, CHANGES)
    landed = changes.unionByName(
        snapshot.withColumn("kind", lit(FULL)), allowMissingColumns=True
    )
    return find_format_violations(
        landed, ["kind", "version_date", "zip_code7", *TOWN_COLUMNS]
    )


FORMAT_VIOLATIONS_SQL = rf"""
WITH cells AS (
    SELECT kind, version_date, zip_code7, {SQL_TOWN},
        unnest(['local_government_code', 'old_zip_code5', 'zip_code7', 'prefecture_katakana', 'city_katakana',
            'town_katakana', 'update_status', 'update_reason']) AS column_name,
        unnest([local_government_code, old_zip_code5, zip_code7, {SQL_READINGS}, update_status, update_reason])
            AS bad_value
    FROM (FROM landed_changes UNION ALL BY NAME SELECT *, 'full' AS kind FROM landed_full))
SELECT * FROM cells WHERE NOT CASE column_name
    WHEN 'local_government_code' THEN regexp_full_match(bad_value, '\d{{5}}')
    WHEN 'old_zip_code5' THEN regexp_full_match(bad_value, '\d\d\d(\d\d|  )')
    WHEN 'zip_code7' THEN regexp_full_match(bad_value, '\d{{7}}')
    WHEN 'update_status' THEN bad_value IN ('0', '1', '2')
    WHEN 'update_reason' THEN bad_value IN ('0', '1', '2', '3', '4', '5', '6')
    ELSE NOT regexp_matches(bad_value, '[\x{{FF61}}-\x{{FF9F}}]') END
"""


def check_multiplicity_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find snapshot rows whose ``is_multi_zip`` or ``is_multi_town`` flag is inconsistent with the data."""
    return find_inconsistent_flags(read_table(spark, data_dir, SNAPSHOT))


INCONSISTENT_FLAGS_SQL = f"""
SELECT zip_code7, {SQL_TOWN},
    is_multi_zip, count(DISTINCT zip_code7) OVER (PARTITION BY {SQL_TOWN}) > 1 AS expected_multi_zip,
    is_multi_town, count(DISTINCT ({SQL_TOWN})) OVER (PARTITION BY zip_code7) > 1 AS expected_multi_town
FROM landed_full
QUALIFY is_multi_zip <> expected_multi_zip OR is_multi_town <> expected_multi_town
"""


def duplicate_master_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate keys in the master and flag those with conflicting readings."""
    return find_duplicate_keys(read_table(spark, data_dir, MASTER))


DUPLICATE_KEYS_SQL = f"""
SELECT {SQL_KEY}, count(*) AS row_count, count(DISTINCT ({SQL_READINGS})) AS variants,
    variants > 1 AS conflicting, min(id) AS first_id, max(id) AS last_id
FROM postal_codes GROUP BY {SQL_KEY} HAVING count(*) > 1
"""


def conflicting_adds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find keys added more than once in a month and classify them as exact duplicates or conflicts."""
    changes, master = read_tables(spark, data_dir, CHANGES, MASTER)
    return find_duplicate_adds(
        project_addresses(changes, "version_date", "kind", "landed_at"), master
    )


DUPLICATE_ADDS_SQL = f"""{WITH_CHANGES},
held AS (SELECT {SQL_KEY}, count(*) AS held_rows FROM postal_codes GROUP BY ALL)
SELECT version_date, {SQL_KEY}, count(*) AS add_rows, count(DISTINCT landed_at) AS landings,
    count(DISTINCT ({SQL_READINGS})) AS variants, IF(variants = 1, 'collapse', 'refuse') AS verdict,
    coalesce(any_value(held_rows), 0) AS master_rows
FROM changes LEFT JOIN held USING ({SQL_KEY})
WHERE kind = 'add' GROUP BY version_date, {SQL_KEY} HAVING count(*) > 1
"""


def add_del_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """List addresses both added and deleted in the same month. They are retained only if deletes run first."""
    return find_add_del_overlaps(
        project_addresses(read_table(spark, data_dir, CHANGES), "version_date", "kind")
    )


OVERLAPS_SQL = f"""{WITH_CHANGES},
months AS (
    SELECT version_date, {SQL_KEY}, [{SQL_KEY}] AS key,
        list([{SQL_READINGS}]) FILTER (kind = 'add') AS added, list([{SQL_READINGS}]) FILTER (kind = 'del') AS gone
    FROM changes GROUP BY version_date, {SQL_KEY})
SELECT version_date, {SQL_KEY}, len(added) AS add_rows, len(gone) AS del_rows,
    NOT list_has_all(gone, added) AS looks_like_correction,
    (SELECT min(later.version_date) FROM months later
     WHERE later.key = m.key AND later.version_date > m.version_date AND len(later.added) > 0) AS added_again
FROM months m WHERE len(added) > 0 AND len(gone) > 0
"""


def reading_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find master rows whose katakana reading differs from the most common one for that prefecture, city or town."""
    return find_reading_outliers(read_table(spark, data_dir, MASTER))


READING_OUTLIERS_SQL = """
WITH readings AS (
    SELECT id, 'prefecture' AS level, [prefecture] AS place, prefecture_katakana AS reading FROM postal_codes
    UNION ALL SELECT id, 'city', [prefecture, city], city_katakana FROM postal_codes
    UNION ALL SELECT id, 'town', [prefecture, city, town], town_katakana FROM postal_codes),
usual AS (
    SELECT place, reading AS usual_reading, count(*) AS usual_rows FROM readings GROUP BY place, reading
    QUALIFY row_number() OVER (PARTITION BY place ORDER BY count(*) DESC, reading) = 1)
SELECT id, level, reading, usual_reading, usual_rows
FROM readings JOIN usual USING (place) WHERE reading <> usual_reading
"""
