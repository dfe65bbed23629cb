"""Address lookup queries, plus the serving tables and aggregates that support them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from daicho.operators.areas import build_directory, cluster_codes, roll_up_areas
from daicho.operators.lookups import (
    resolve_lookups_as_of,
    resolve_lookups_by_area,
    answer_by_code,
    resolve_lookups_by_key,
    find_stale_lookups,
    verify,
)
from daicho.operators.merge import build_landed_delta, project_addresses
from daicho.queries.common import (
    SQL_ADDRESS,
    SQL_KEY,
    SQL_TOWN,
    WITH_CHANGES,
    scratch_root,
)
from daicho.schemas import CHANGES, LOOKUPS, MASTER
from daicho.sources.tables import read_table, read_tables
from daicho.storage.table import replace_table


def lookup_by_postal_code(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all matching addresses for each lookup that has a postal code."""
    return answer_by_code(*read_tables(spark, data_dir, LOOKUPS, MASTER))


ADDRESSES_BY_CODE_SQL = f"""
SELECT lookup_id, postal_code, id, {SQL_TOWN}, town_katakana, count(id) OVER (PARTITION BY lookup_id) AS matches
FROM (SELECT DISTINCT lookup_id, postal_code FROM address_lookups WHERE postal_code IS NOT NULL)
LEFT JOIN postal_codes USING (postal_code)
"""


def lookup_by_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the addresses in each requested prefecture or city."""
    return resolve_lookups_by_area(*read_tables(spark, data_dir, LOOKUPS, MASTER))


ADDRESSES_BY_AREA_SQL = """
SELECT IF(a.city IS NULL, 'prefecture', 'city') AS scope, id, postal_code, m.prefecture, m.city, town, lookups
FROM (SELECT prefecture, city, count(DISTINCT lookup_id) AS lookups FROM address_lookups
      WHERE postal_code IS NULL AND town IS NULL GROUP BY ALL) a
JOIN postal_codes m ON m.prefecture = a.prefecture AND (a.city IS NULL OR m.city = a.city)
"""


def lookup_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the master rows that match lookups on the full address key, with a lookup count for each."""
    return resolve_lookups_by_key(*read_tables(spark, data_dir, LOOKUPS, MASTER))


ADDRESSES_BY_KEY_SQL = f"""
SELECT id, {SQL_ADDRESS}, count(DISTINCT lookup_id) AS lookups, max(asked_at) AS last_asked_at
FROM postal_codes JOIN address_lookups USING ({SQL_KEY}) GROUP BY ALL
"""


def verify_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate user-entered addresses against the master, suggesting a postal code if the names identify one."""
    return verify(*read_tables(spark, data_dir, LOOKUPS, MASTER))


def lookup_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the validity and katakana reading of each full address as of its lookup time."""
    lookups, master, changes = read_tables(spark, data_dir, LOOKUPS, MASTER, CHANGES)
    return resolve_lookups_as_of(lookups, master, build_landed_delta(changes))


ANSWERS_AS_OF_SQL = f"""{WITH_CHANGES},
start AS (SELECT {SQL_KEY}, arg_min(town_katakana, id) AS first_reading FROM postal_codes GROUP BY ALL),
answers AS (
    SELECT DISTINCT ON (lookup_id) lookup_id, version_date AS decided_by,
        IF(version_date IS NULL, first_reading, town_katakana) AS reading
    FROM (FROM address_lookups LEFT JOIN start USING ({SQL_KEY})) l
    LEFT JOIN decisions d ON l.postal_code = d.postal_code AND l.prefecture = d.prefecture
        AND l.city = d.city AND l.town = d.town AND version_date < date_trunc('month', asked_at)
    WHERE asked_at IS NOT NULL AND l.postal_code || l.prefecture || l.city || l.town IS NOT NULL
    ORDER BY version_date DESC)
SELECT lookup_id, reading IS NOT NULL AS valid, reading AS town_katakana, decided_by FROM answers
"""


def retired_address_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find deleted addresses that are still being looked up."""
    lookups, changes = read_tables(spark, data_dir, LOOKUPS, CHANGES)
    return find_stale_lookups(
        lookups, project_addresses(changes, "version_date", "kind")
    )


STALE_LOOKUPS_SQL = f"""{WITH_CHANGES},
latest AS (SELECT {SQL_KEY}, max(version_date) AS version_date FROM changes GROUP BY ALL)
SELECT {SQL_KEY}, version_date AS retired_version, count(DISTINCT lookup_id) AS stale_lookups,
    min(asked_at) AS first_asked_at, max(asked_at) AS last_asked_at
FROM latest JOIN dels USING (version_date, {SQL_KEY}) JOIN address_lookups USING ({SQL_KEY})
WHERE date_diff('month', version_date, asked_at) > 0 GROUP BY ALL
"""


def postal_code_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the address autofill table: one row per postal code with its area and towns."""
    directory = build_directory(read_table(spark, data_dir, MASTER))
    return replace_table(scratch_root(spark), "postal_code_directory", directory).read()


DIRECTORY_SQL = f"""
SELECT postal_code, IF(count(DISTINCT m.prefecture) = 1, any_value(m.prefecture), NULL) AS prefecture,
    IF(count(DISTINCT (m.prefecture, m.city)) = 1, any_value(m.city), NULL) AS city, count(*) AS row_count,
    count(DISTINCT ({SQL_TOWN})) AS town_count, string_agg(DISTINCT town, '|' ORDER BY town) AS towns
FROM postal_codes m GROUP BY postal_code
"""


def area_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count addresses, postal codes and towns per city, per prefecture and overall."""
    return roll_up_areas(read_table(spark, data_dir, MASTER))


AREA_COUNTS_SQL = f"""
SELECT CASE grouping(prefecture, city) WHEN 0 THEN 'city' WHEN 1 THEN 'prefecture' ELSE 'total' END AS level,
    prefecture, city, count(*) AS row_count, count(DISTINCT postal_code) AS code_count,
    count(DISTINCT ({SQL_TOWN})) AS town_count
FROM postal_codes GROUP BY ROLLUP (prefecture, city)
"""


def code_town_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group postal codes into connected components linked by shared towns.

    These are the smallest areas in which metrics by postal code and by town are comparable.
    """
    return cluster_codes(read_table(spark, data_dir, MASTER))


CODE_CLUSTERS_SQL = f"""
WITH RECURSIVE
links AS (
    SELECT DISTINCT a.postal_code, b.postal_code AS neighbour
    FROM postal_codes a JOIN postal_codes b USING ({SQL_TOWN})),
reach AS (
    SELECT postal_code, postal_code AS reached FROM links
    UNION SELECT neighbour, reached FROM reach JOIN links USING (postal_code)),
clusters AS (SELECT postal_code, min(reached) AS cluster_code FROM reach GROUP BY ALL)
SELECT * FROM clusters JOIN (
    SELECT cluster_code, count(DISTINCT postal_code) AS cluster_codes, count(DISTINCT ({SQL_TOWN})) AS cluster_towns
    FROM clusters JOIN postal_codes USING (postal_code) GROUP BY ALL) USING (cluster_code)
"""
