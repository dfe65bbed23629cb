"""Address, postal code and city history derived from the landed monthly changes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from daicho.operators.history import (
    build_periods,
    count_by_reason,
    count_monthly_changes,
)
from daicho.operators.merge import build_landed_delta
from daicho.operators.successors import (
    find_renumbered_towns,
    trace_cities,
    trace_postal_codes,
)
from daicho.queries.common import (
    SQL_ADDRESS,
    SQL_KEY,
    SQL_READINGS,
    SQL_TOWN,
    WITH_MASTERS,
    scratch_root,
)
from daicho.schemas import CHANGES, MASTER
from daicho.sources.tables import read_table, read_tables
from daicho.storage.table import replace_table


def decode_update_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each month's changes per prefecture, with status and reason codes mapped to labels."""
    return count_by_reason(read_table(spark, data_dir, CHANGES))


CHANGES_BY_REASON_SQL = f"""
SELECT version_date, kind, prefecture,
    CASE update_status WHEN '0' THEN 'unchanged' WHEN '1' THEN 'changed' WHEN '2' THEN 'abolished'
        ELSE 'unknown' END AS status_label,
    CASE update_reason WHEN '0' THEN 'unchanged' WHEN '1' THEN 'municipal_reorganisation'
        WHEN '2' THEN 'residential_addressing' WHEN '3' THEN 'land_readjustment'
        WHEN '4' THEN 'postal_district_adjustment' WHEN '5' THEN 'correction' WHEN '6' THEN 'abolished'
        ELSE 'unknown' END AS reason_label,
    count(*) AS row_count, count(DISTINCT (zip_code7, {SQL_TOWN})) AS key_count
FROM landed_changes GROUP BY ALL
"""


def address_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the validity periods (SCD Type 2) of each address and its katakana readings."""
    master, changes = read_tables(spark, data_dir, MASTER, CHANGES)
    periods = build_periods(master, build_landed_delta(changes))
    return replace_table(scratch_root(spark), "address_history", periods).read()


ADDRESS_PERIODS_SQL = f"""{WITH_MASTERS},
months AS (SELECT DISTINCT step, version_date FROM changes),
present AS (SELECT DISTINCT ON (step, {SQL_KEY}) * FROM masters ORDER BY old_id),
periods AS (
    SELECT {SQL_ADDRESS}, min(step) AS opened, max(step) + 1 AS closed
    FROM (SELECT *, step - row_number() OVER (PARTITION BY {SQL_ADDRESS} ORDER BY step) AS stretch FROM present)
    GROUP BY {SQL_ADDRESS}, stretch)
SELECT {SQL_ADDRESS}, row_number() OVER (PARTITION BY {SQL_KEY} ORDER BY opened) AS period_no,
    (SELECT version_date FROM months WHERE step = opened) AS valid_from,
    (SELECT version_date FROM months WHERE step = closed) AS valid_to
FROM periods
"""


def monthly_master_movement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count inserts, updates and deletes per month and prefecture, along with the resulting row count."""
    master, changes = read_tables(spark, data_dir, MASTER, CHANGES)
    return count_monthly_changes(master, build_landed_delta(changes))


MASTER_MOVEMENT_SQL = f"""{WITH_MASTERS},
sizes AS (SELECT step, prefecture, count(*) AS size FROM masters GROUP BY ALL),
met AS (SELECT step + 1 AS step, {SQL_KEY}, [{SQL_READINGS}] AS old FROM masters),
upserts AS (
    SELECT step, prefecture, count(*) FILTER (old IS NULL) AS new, count(*) FILTER (old <> [{SQL_READINGS}]) AS changed
    FROM adds LEFT JOIN met USING (step, {SQL_KEY}) GROUP BY ALL),
calendar AS (
    SELECT prefecture, unnest((SELECT list(DISTINCT step) FROM changes)) AS step
    FROM (SELECT prefecture FROM postal_codes UNION SELECT prefecture FROM changes))
SELECT version_date, prefecture, coalesce(new, 0) AS inserted, coalesce(changed, 0) AS updated,
    coalesce(size_before, 0) + inserted - coalesce(size, 0) AS deleted, coalesce(size, 0) AS rows_after
FROM calendar JOIN (SELECT DISTINCT step, version_date FROM changes) USING (step)
LEFT JOIN upserts USING (step, prefecture) LEFT JOIN sizes USING (step, prefecture)
LEFT JOIN (SELECT step + 1 AS step, prefecture, size AS size_before FROM sizes) USING (step, prefecture)
"""


def renumbered_towns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find towns that had postal codes removed and different ones added in the same month."""
    return find_renumbered_towns(read_table(spark, data_dir, CHANGES))


RENUMBERED_TOWNS_SQL = f"""
WITH towns AS (
    SELECT version_date, {SQL_TOWN}, list(DISTINCT zip_code7) FILTER (kind = 'del') AS deleted,
        list(DISTINCT zip_code7) FILTER (kind = 'add') AS added
    FROM landed_changes GROUP BY ALL)
SELECT version_date, {SQL_TOWN}, array_to_string(lost, ',') AS old_codes, array_to_string(gained, ',') AS new_codes,
    len(lost) = 1 AND len(gained) = 1 AS one_to_one
FROM (SELECT *, list_sort([code FOR code IN deleted IF NOT list_contains(added, code)]) AS lost,
        list_sort([code FOR code IN added IF NOT list_contains(deleted, code)]) AS gained FROM towns)
WHERE len(lost) > 0 AND len(gained) > 0
"""


def postal_code_successors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each replaced postal code to its final successor after all later renumberings."""
    return trace_postal_codes(read_table(spark, data_dir, CHANGES))


def municipality_successors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace renamed and merged cities through all later reorganisations."""
    return trace_cities(read_table(spark, data_dir, CHANGES))


_WITH_CHAINS = """
WITH RECURSIVE
moves AS (
    SELECT version_date, {scope} AS scope, list(DISTINCT {value}) FILTER (kind = 'del') AS olds,
        list(DISTINCT {value}) FILTER (kind = 'add') AS news
    FROM landed_changes WHERE {condition} GROUP BY version_date, {mover}),
steps AS (
    SELECT version_date, scope, olds[1] AS old, news[1] AS new FROM moves
    WHERE len(olds) = 1 AND len(news) = 1 AND olds <> news GROUP BY version_date, scope, old, new
    QUALIFY row_number() OVER (PARTITION BY version_date, scope, old ORDER BY count(*) DESC, new) = 1),
walks AS (
    SELECT *, new AS reached, version_date AS reached_on, 1 AS hops FROM steps
    UNION ALL
    SELECT w.version_date, w.scope, w.old, w.new, arg_min(s.new, s.version_date), min(s.version_date), hops + 1
    FROM walks w JOIN steps s ON s.scope = w.scope AND s.old = reached AND s.version_date > reached_on
    GROUP BY w.version_date, w.scope, w.old, w.new, hops),
chains AS (SELECT DISTINCT ON (version_date, scope, old) * FROM walks ORDER BY hops DESC)"""

CODE_SUCCESSORS_SQL = f"""{_WITH_CHAINS.format(scope="''", value="zip_code7", mover=SQL_TOWN, condition="true")}
SELECT version_date, old AS old_code, new AS next_code, reached AS final_code, reached_on AS final_date, hops
FROM chains
"""

CITY_SUCCESSORS_SQL = (
    _WITH_CHAINS.format(
        scope="prefecture",
        value="city",
        mover="zip_code7, prefecture, town",
        condition="update_reason = '1'",
    )
    + """
SELECT version_date, scope AS prefecture, old AS old_city, new AS next_city, reached AS final_city, hops FROM chains
"""
)
