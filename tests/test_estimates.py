"""Test that sketches stay within their error bounds and that the models outperform a baseline on held-out runs."""

import math
from collections import Counter, defaultdict
from datetime import datetime, timedelta
from statistics import mean

import pytest
from pyspark.sql.functions import expr

from daicho.operators.estimates import estimate_hot_codes
from daicho.operators.forecasts import predict_durations, predict_failures
from daicho.plans.summaries import update_summaries
from daicho.queries import estimates
from daicho.schemas import CHANGES, LOOKUPS, MASTER, RUNS
from daicho.sources.tables import read_table
from tests.support import Address, bag, create_df, collect_records, parametrize_queries

CUTOFF = estimates.TRAINING_CUTOFF


def get_duration_seconds(run):
    if run["status"] == "Succeeded" and run["started_at"] and run["finished_at"]:
        return (run["finished_at"] - run["started_at"]).total_seconds()
    return -1


def make_run_row(
    run_id, started_at, status="Succeeded", seconds=10, source="north", mode="diff"
):
    return {
        **RUNS.defaults,
        "run_id": run_id,
        "source_system": source,
        "mode": mode,
        "started_at": started_at,
        "finished_at": started_at + timedelta(seconds=seconds),
        "status": status,
        "landed_rows": run_id,
    }


def assert_hot_codes(hot_codes, exact_counts):
    total = exact_counts.total()
    assert {code for code, count in exact_counts.items() if count >= 0.002 * total} <= {
        row[0] for row in hot_codes
    }
    for code, estimate, total_rows in hot_codes:
        assert total_rows == total
        assert exact_counts[code] >= 0.001 * total
        assert abs(estimate - exact_counts[code]) <= 0.001 * total


@parametrize_queries(
    estimates.approx_changed_addresses, on=["realistic", "awkward", "empty"]
)
def test_changed_addresses(data, result):
    keys = defaultdict(list)
    for row in data.rows(CHANGES):
        keys[row["prefecture"], row["version_date"]].append(Address.of(row).key)
    rows = sorted(bag(result).elements())
    assert [row[:2] for row in rows] == sorted(keys)
    cumulative_keys = defaultdict(set)
    for prefecture, month, row_count, month_estimate, running_estimate in rows:
        cumulative_keys[prefecture].update(keys[prefecture, month])
        assert row_count == len(keys[prefecture, month])
        assert month_estimate == pytest.approx(
            len(set(keys[prefecture, month])), rel=0.05, abs=2
        )
        assert running_estimate == pytest.approx(
            len(cumulative_keys[prefecture]), rel=0.05, abs=2
        )


def test_summaries_merge_late_rows_and_ignore_replayed_batch(spark, awkward, tmp_path):
    changes_df = read_table(spark, awkward.path, CHANGES)
    update_summaries(
        changes_df.filter("source_system = 'north'"), str(tmp_path), batch_id=1
    )
    for _ in range(2):
        incremental_df = update_summaries(
            changes_df.filter("source_system != 'north'"), str(tmp_path), batch_id=2
        )
    assert bag(incremental_df) == bag(
        estimates.approx_changed_addresses(spark, awkward.path)
    )


@parametrize_queries(
    estimates.approx_run_durations, on=["realistic", "awkward", "empty"]
)
def test_duration_quantiles(data, result):
    groups = defaultdict(list)
    for run in data.rows(RUNS):
        if get_duration_seconds(run) >= 0:
            groups[run["mode"], run["started_at"].year].append(
                get_duration_seconds(run)
            )
    rows = collect_records(result)
    assert len(rows) == len(groups)
    for row in rows:
        durations = sorted(groups[row["mode"], row["run_year"]])
        assert row["runs"] == len(durations)
        for name, quantile in {"p50": 0.5, "p90": 0.9, "p99": 0.99}.items():
            min_rank = math.floor((quantile - 0.005) * len(durations))
            max_rank = math.ceil((quantile + 0.005) * len(durations))
            assert (
                durations[max(min_rank, 1) - 1] <= row[name] <= durations[max_rank - 1]
            )


@parametrize_queries(
    estimates.approx_hot_postal_codes, on=["realistic", "awkward", "empty"]
)
def test_hot_codes(data, result):
    exact_counts = Counter(
        row["postal_code"]
        for row in data.rows(LOOKUPS)
        if row["postal_code"] is not None
    )
    assert_hot_codes(bag(result), exact_counts)


def test_hot_codes_when_cardinality_exceeds_sketch_capacity(spark):
    postal_code_expr = """CASE WHEN id % 3 = 0 THEN '' WHEN id % 1500 IN (1, 2, 4) THEN 'hot'
                   WHEN id % 1200 = 5 THEN 'cold' ELSE string(id) END"""
    lookups_df = spark.range(0, 300_000, 1, 12).select(
        expr(postal_code_expr).alias("postal_code")
    )
    exact_counts = Counter(row["postal_code"] for row in collect_records(lookups_df))
    hot_codes = bag(estimate_hot_codes(lookups_df, 0.002, 0.001))
    assert {row[0] for row in hot_codes} == {"", "hot"}
    assert_hot_codes(hot_codes, exact_counts)


@parametrize_queries(estimates.predict_run_duration, on=["realistic", "larger"])
def test_duration_model_outperforms_mean_baseline(data, result):
    timed_runs = [run for run in data.rows(RUNS) if get_duration_seconds(run) > 0]
    baseline = mean(
        get_duration_seconds(run) for run in timed_runs if run["started_at"] < CUTOFF
    )
    actual = {
        run["run_id"]: get_duration_seconds(run)
        for run in timed_runs
        if run["started_at"] >= CUTOFF
    }
    rows = collect_records(result)
    assert sorted((row["run_id"], row["actual_seconds"]) for row in rows) == sorted(
        actual.items()
    )
    mae = mean(abs(row["predicted_seconds"] - row["actual_seconds"]) for row in rows)
    assert mae <= 0.4 * mean(abs(seconds - baseline) for seconds in actual.values())


@parametrize_queries(estimates.predict_run_failure, on=["realistic", "larger"])
def test_failure_model_meets_auc_threshold(data, result):
    rows = collect_records(result)
    failed_risks, succeeded_risks = (
        [row["risk"] for row in rows if row["failed"] is label]
        for label in (True, False)
    )
    concordant_pairs = sum(
        (pos > neg) + (pos == neg) / 2
        for pos in failed_risks
        for neg in succeeded_risks
    )
    assert concordant_pairs / (len(failed_risks) * len(succeeded_risks)) >= 0.7


def test_edge_case_runs_get_valid_predictions(spark, awkward):
    holdout_runs = [
        run
        for run in awkward.rows(RUNS)
        if run["started_at"] and run["started_at"] >= CUTOFF
    ]
    risks = collect_records(estimates.predict_run_failure(spark, awkward.path))
    durations = collect_records(estimates.predict_run_duration(spark, awkward.path))
    assert len(risks) == sum(
        run["status"] in ("Succeeded", "Failed") for run in holdout_runs
    )
    assert len(durations) == sum(get_duration_seconds(run) > 0 for run in holdout_runs)
    assert all(0 <= row["risk"] <= 1 for row in risks)
    assert all(0 <= row["predicted_seconds"] < math.inf for row in durations)


@pytest.mark.parametrize("past_runs", [0, 1, 3])
def test_predictions_handle_unseen_source_and_mode(spark, past_runs):
    training_rows = [
        make_run_row(n, datetime(2023, 1, n), ["Failed", "Succeeded"][n % 2], n)
        for n in range(1, past_runs + 1)
    ]
    runs_df = create_df(
        spark,
        RUNS,
        [
            *training_rows,
            make_run_row(10**15, datetime(2024, 5, 1), source="new", mode="full"),
        ],
    )
    (duration,), (failure,) = collect_records(
        predict_durations(runs_df, CUTOFF)
    ), collect_records(predict_failures(runs_df, CUTOFF))
    assert 0 <= duration["predicted_seconds"] < math.inf
    assert 0 <= failure["risk"] <= 1


def test_failure_model_has_no_target_leakage(spark):
    training_rows = [
        make_run_row(n, datetime(2023, 1, n), "Failed" if n % 5 < 2 else "Succeeded")
        for n in range(1, 29)
    ]

    def predict_risk(status, seconds):
        runs_df = create_df(
            spark,
            RUNS,
            [*training_rows, make_run_row(99, datetime(2024, 5, 1), status, seconds)],
        )
        return predict_failures(runs_df, CUTOFF).first().risk

    assert predict_risk("Failed", seconds=-60) == pytest.approx(
        predict_risk("Succeeded", seconds=60)
    )
