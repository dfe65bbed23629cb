"""Test query plans for column pruning, predicate pushdown and minimal shuffling."""

import re
from statistics import median

import pytest

from daicho.operators.lookups import answer_by_code, count_matches, verify
from daicho.queries import deliveries, history, ledger, merging, quality, serving
from daicho.schemas import LOOKUPS, TOWN_COLUMNS
from daicho.storage.scratch import materialize
from tests.support import get_executed_plan, create_synthetic_master_df, capture_stages


@pytest.fixture
def plan_of(spark, folders, settings):
    """Return a function that gets a query's executed plan with automatic broadcast joins disabled."""
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.maxMetadataStringLength": "2000",
        }
    )
    return lambda query: get_executed_plan(query(spark, folders["realistic"].path))


def find_table_scans(plan, table):
    return [
        line
        for line in plan.splitlines()
        if "FileScan" in line and f"/{table}.parquet" in line
    ]


@pytest.mark.parametrize(
    ("query", "most_shuffles"),
    [
        (quality.validate_domains, 0),
        (merging.compare_snapshots, 1),
        (deliveries.extract_archives, 1),
        (history.renumbered_towns, 2),
        (ledger.run_metrics, 2),
        (merging.delta_drift, 4),
        (serving.lookup_by_key, 4),
    ],
    ids=lambda value: getattr(value, "__name__", None),
)
def test_plan_limits_shuffles_and_avoids_expensive_operators(
    plan_of, query, most_shuffles
):
    plan = plan_of(query)
    assert plan.count("- Exchange ") <= most_shuffles
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|BatchEvalPython|SinglePartition", plan
    )


def test_archive_content_is_scanned_only_for_extraction(plan_of):
    scans = find_table_scans(plan_of(deliveries.validate_deliveries), "feed_archives")
    assert sum("content:binary" in scan for scan in scans) == 1


def test_incomplete_lookup_filter_is_pushed_down(plan_of):
    (scan,) = find_table_scans(plan_of(serving.lookup_as_of), "address_lookups")
    assert re.search(r"PushedFilters: \[[^]]*IsNotNull\(asked_at\)", scan)


def test_lineage_prunes_master_scan_to_three_columns(plan_of):
    (scan,) = find_table_scans(plan_of(ledger.row_lineage), "postal_codes")
    assert "ReadSchema: struct<id:bigint,postal_code:string,run_id:bigint>" in scan


def test_multiplicity_flag_checks_share_one_key_scan(plan_of):
    assert (
        len(find_table_scans(plan_of(quality.check_multiplicity_flags), "landed_full"))
        == 2
    )


@pytest.mark.parametrize(
    "query",
    [deliveries.validate_deliveries, deliveries.landed_counts],
    ids=lambda q: q.__name__,
)
def test_archive_content_is_not_shuffled(spark, folders, settings, monkeypatch, query):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr("daicho.operators.deliveries.materialize", lambda df: df)
    execution = query(spark, folders["realistic"].path)._jdf.queryExecution()
    shuffle_inputs = re.findall(
        r"\) Exchange\nInput (.*)",
        spark._jvm.PythonSQLUtils.explainString(execution, "formatted"),
    )
    assert shuffle_inputs and not any(
        "content#" in columns for columns in shuffle_inputs
    )


def test_schema_enforcement_shuffles_lookups_once(spark, folders):
    stages = capture_stages(
        spark, lambda: quality.enforce_master_schema(spark, folders["realistic"].path)
    )
    assert (
        0
        < sum(stage.shuffleWriteRecords() for stage in stages)
        <= len(folders["realistic"].rows(LOOKUPS))
    )


def test_count_matches_shuffles_lookups_once_for_both_counts(spark, settings):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    master_df = materialize(create_synthetic_master_df(spark, 100))
    results = []
    lookups_df = materialize(
        master_df.selectExpr("*", "explode(sequence(id, 20000, 100)) AS lookup_id")
    )
    stages = capture_stages(
        spark, lambda: results.extend(count_matches(lookups_df, master_df).collect())
    )
    counts = sorted((row.lookup_id, row.code_rows, row.key_rows) for row in results)
    assert counts == [(lookup_id, 1, 1) for lookup_id in range(1, 20_001)]
    assert sum(stage.shuffleWriteRecords() for stage in stages) < 1.2 * len(results)


@pytest.mark.parametrize("operator", [answer_by_code, count_matches, verify])
def test_hot_postal_code_does_not_cause_task_skew(spark, settings, operator):
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.adaptive.skewJoin.enabled": "false",
            "spark.sql.shuffle.partitions": "48",
        }
    )
    master_df = materialize(create_synthetic_master_df(spark, 50_000))
    skewed_df = master_df.selectExpr(
        "id AS lookup_id",
        "IF(id % 5 = 0, '0000200', postal_code) AS postal_code",
        *TOWN_COLUMNS[:2],
        "IF(id % 10 = 0, string(id), town) AS town",
    )
    lookups_df = materialize(skewed_df)
    status_store = spark.sparkContext._jsc.sc().statusStore()
    stages = capture_stages(spark, lambda: operator(lookups_df, master_df).toArrow())
    stages = [stage for stage in stages if stage.shuffleReadRecords() > 10_000]
    assert stages
    for stage in stages:
        tasks = status_store.taskList(stage.stageId(), 0, 100)
        rows_per_task = [
            tasks.apply(i).taskMetrics().get().shuffleReadMetrics().recordsRead()
            for i in range(tasks.size())
        ]
        assert max(rows_per_task) < 2 * median(rows_per_task)
