"""Shuffle volume for a small monthly delta or batch scales with its size, not the master's. All addresses are synthetic."""

from collections import Counter
from datetime import date

import pytest
from pyspark.sql.functions import col, lit

from daicho.operators.joins import split_by_candidate_keys
from daicho.operators.lookups import find_addresses
from daicho.operators.merge import build_landed_delta
from daicho.plans.publish import build_arranged, publish_each_month, read_statistics
from daicho.plans.sync import sync_landed_months
from daicho.schemas import ADD, ADDRESS_COLUMNS, DEL, KEY_COLUMNS
from daicho.storage.scratch import materialize
from daicho.storage.store import Store
from daicho.streaming.lookups import LiveLookupJob
from tests.support import (
    address,
    count_addresses,
    bag,
    measure_max_scan_rows,
    create_synthetic_master_df,
    capture_stages,
)

NUM_ROWS = 20_000
CODE_STEP = 10**7 // NUM_ROWS


@pytest.fixture
def store(spark, tmp_path, settings):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    store = Store(spark, tmp_path).set_up()
    store.master.switch(
        build_arranged(
            store.master, create_synthetic_master_df(spark, NUM_ROWS), NUM_ROWS
        )
    )
    return store


def count_shuffled_rows(spark, action):
    return sum(stage.shuffleWriteRecords() for stage in capture_stages(spark, action))


def count_input_rows(spark, action):
    return sum(stage.inputRecords() for stage in capture_stages(spark, action))


@pytest.mark.parametrize(
    ("index_bits", "most_near"), [(20, 1010), (1, NUM_ROWS)], ids=["roomy", "overfull"]
)
def test_split_by_candidate_keys_preserves_all_rows_and_matches(
    spark, monkeypatch, index_bits, most_near
):
    monkeypatch.setattr("daicho.operators.joins.FILTER_INDEX_BITS", index_bits)
    df = spark.range(NUM_ROWS).selectExpr("nullif(id % 10000, 7) AS code")
    candidates, non_candidates = map(
        bag,
        split_by_candidate_keys(
            df, spark.range(0, 10_000, 20).selectExpr("int(id) AS code")
        ),
    )
    assert candidates + non_candidates == bag(df)
    assert candidates >= Counter({(code,): 2 for code in range(0, 10_000, 20)})
    assert candidates.total() <= most_near


def test_lookup_batch_does_not_shuffle_master(spark, store):
    lookups_df = materialize(
        store.master.read()
        .filter("id <= 100")
        .select(col("id").alias("lookup_id"), *KEY_COLUMNS)
    )
    job = LiveLookupJob(spark, store.root, store.master)
    assert (
        count_shuffled_rows(spark, lambda: job.answer(lookups_df.union(lookups_df), 0))
        < NUM_ROWS / 4
    )
    assert bag(job.result()) == Counter(
        (lookup_id, 0, None, 1, 1) for lookup_id in range(1, 101)
    )


def landed(spark, changes):
    rows = [(date(2025, month, 1), kind, *row) for month, kind, row in changes]
    return spark.createDataFrame(
        rows, ["version_date", "kind", "zip_code7", *ADDRESS_COLUMNS[1:]]
    )


def make_master_address(index, reading="ヨミ", town=""):
    return address(f"{index * CODE_STEP:07d}", town, reading)


def test_monthly_sync_reports_rejected_adds_without_shuffling_master(spark, store):
    months = (8, 9)
    expected = count_addresses(store.master.read())
    changes = [
        (month, ADD, make_master_address(month, reading))
        for month in months
        for reading in "アイ"
    ]
    changes += [(month, DEL, make_master_address(100 + month)) for month in months]
    assert (
        count_shuffled_rows(
            spark, lambda: sync_landed_months(store, landed(spark, changes))
        )
        < NUM_ROWS / 4
    )
    assert count_addresses(store.master.read()) == expected - Counter(
        make_master_address(100 + month) for month in months
    )
    rejected_df = store.refused.read().select("run_id", "postal_code", "variants")
    assert sorted(bag(rejected_df)) == [
        (1, make_master_address(8).postal_code, 2),
        (2, make_master_address(9).postal_code, 2),
    ]


def test_monthly_sync_does_not_scan_changes_from_other_months(spark, tmp_path):
    store = Store(spark, tmp_path).set_up()
    changes = [(1, DEL, make_master_address(index)) for index in range(2000)] + [
        (month, ADD, make_master_address(month)) for month in (2, 3, 4)
    ]
    assert count_input_rows(
        spark, lambda: sync_landed_months(store, landed(spark, changes))
    ) < 8 * len(changes)
    assert count_addresses(store.master.read()) == Counter(
        make_master_address(month) for month in (2, 3, 4)
    )


def test_monthly_sync_handles_duplicates_null_keys_and_empty_input(spark, tmp_path):
    store = Store(spark, tmp_path).set_up()
    conflicting_adds = [
        (9, ADD, make_master_address(2, reading)) for reading in "アアイ"
    ]
    changes_df = landed(
        spark,
        [
            (8, ADD, make_master_address(1)),
            (8, ADD, make_master_address(1)),
            (8, DEL, make_master_address(1, town=None)),
            *conflicting_adds,
        ],
    )
    assert sync_landed_months(store, changes_df.limit(0)) == []
    runs = sync_landed_months(store, changes_df)
    assert [(run.run_id, run.landed_rows, run.refused_adds) for run in runs] == [
        (1, 3, 0),
        (2, 3, 1),
    ]
    assert count_addresses(store.master.read()) == Counter([make_master_address(1)])
    assert list(
        bag(store.refused.read().select("run_id", "version_date", "add_rows"))
    ) == [(2, date(2025, 9, 1), 3)]


def test_sync_shuffle_volume_does_not_grow_with_previous_inserts(spark, store):
    master = store.master
    expected = count_addresses(store.master.read())
    shuffled_row_counts = []
    for month, num_inserts in enumerate([1400, 100, 1400, 1400], start=1):
        inserts = [
            make_master_address(index, town="町" * month)
            for index in range(0, 14 * num_inserts, 14)
        ]
        deletes = [
            make_master_address(14 * month, town="町" * earlier_month)
            for earlier_month in range(month)
        ]
        changes_df = landed(
            spark,
            [(month, ADD, row) for row in inserts]
            + [(month, DEL, row) for row in deletes],
        )
        shuffled_row_counts.append(
            count_shuffled_rows(
                spark,
                lambda changes_df=changes_df: sync_landed_months(store, changes_df),
            )
        )
        expected = expected + Counter(inserts) - Counter(deletes)
        assert count_addresses(master.read()) == expected
        assert (
            master.live.facts["moved_rows"]
            == master.read().filter("town != ''").count()
        )
    assert shuffled_row_counts[-1] < 1.1 * shuffled_row_counts[0]
    lookup_df = find_addresses(
        master.read(), postal_code=make_master_address(1400).postal_code
    )
    assert 0 < measure_max_scan_rows(spark, lookup_df.collect) < NUM_ROWS / 4


def test_monthly_publish_does_not_scan_changes_from_other_months(spark, tmp_path):
    store = Store(spark, tmp_path).set_up()
    changes = [(1, DEL, make_master_address(index)) for index in range(2000)] + [
        (month, ADD, make_master_address(month)) for month in (2, 3)
    ]
    assert count_input_rows(
        spark,
        lambda: publish_each_month(store, build_landed_delta(landed(spark, changes))),
    ) < 8 * len(changes)
    assert count_addresses(store.master.read()) == Counter(
        [make_master_address(2), make_master_address(3)]
    )
    assert count_addresses(store.master.read(store.master.backup())) == Counter(
        [make_master_address(2)]
    )


def test_monthly_publish_handles_duplicates_nulls_and_empty_input(spark, tmp_path):
    store = Store(spark, tmp_path).set_up()
    conflicting_adds = [(8, ADD, make_master_address(2, reading)) for reading in "アイ"]
    changes_df = landed(
        spark,
        [
            (8, ADD, make_master_address(1)),
            (8, ADD, make_master_address(1)),
            (8, DEL, make_master_address(1, town=None)),
            *conflicting_adds,
        ],
    )
    null_date_df = landed(spark, [(8, ADD, make_master_address(3))]).withColumn(
        "version_date", lit(None).cast("date")
    )
    publish_each_month(store, build_landed_delta(materialize(changes_df.limit(0))))
    assert not store.master.live.folders
    publish_each_month(store, build_landed_delta(changes_df.union(null_date_df)))
    assert count_addresses(store.master.read()) == Counter([make_master_address(1)])
    assert list(bag(store.refused.read().select("version_date", "variants"))) == [
        (date(2025, 8, 1), 2)
    ]


def test_publish_preserves_rows_and_data_skipping_and_reclusters_only_after_many_changes(
    spark, store
):
    master = store.master
    expected = count_addresses(store.master.read())
    readings = dict.fromkeys(range(NUM_ROWS), "ヨミ")
    for month, stride in enumerate([200, 100, 2, 200], start=1):
        deleted_row = make_master_address(2 * month + 1)
        inserted_row = make_master_address(month, town="新町")
        changes = [(month, DEL, deleted_row), (month, ADD, inserted_row)]
        expected.update({deleted_row: -1, inserted_row: 1})
        for index in range(0, NUM_ROWS, stride):
            expected.update(
                {
                    make_master_address(index, readings[index]): -1,
                    make_master_address(index, str(month)): 1,
                }
            )
            readings[index] = str(month)
            changes.append((month, ADD, make_master_address(index, str(month))))
        delta = build_landed_delta(landed(spark, changes))

        shuffled_rows = count_shuffled_rows(
            spark, lambda delta=delta: publish_each_month(store, delta)
        )

        assert shuffled_rows > NUM_ROWS if stride == 2 else shuffled_rows < NUM_ROWS / 4
        assert master.live.facts.get("moved_rows", 0) < NUM_ROWS / 4
        assert count_addresses(master.read()) == +expected
        assert len(bag(master.read().select("id"))) == NUM_ROWS
        assert {row.row_count for row in read_statistics(master).collect()} == {
            NUM_ROWS
        }
        lookup_df = find_addresses(
            master.read(), postal_code=make_master_address(400).postal_code
        )
        assert 0 < measure_max_scan_rows(spark, lookup_df.collect) < NUM_ROWS / 4
    assert [master.read(backup).count() for backup in master.backups] == [NUM_ROWS] * 3
    assert not master.leftovers()
