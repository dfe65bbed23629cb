"""Tests that streaming results are unaffected by micro-batch boundaries or batch replay after a crash."""

from collections import Counter
from contextlib import suppress
from datetime import date, datetime
from functools import partial

import pytest
from pyspark.sql.functions import lit, monotonically_increasing_id

from daicho.operators.health import audit_runs
from daicho.operators.lookups import find_addresses
from daicho.plans.publish import build_arranged
from daicho.queries import streams
from daicho.schemas import (
    CHANGES,
    DELIVERIES,
    KEY_COLUMNS,
    LINES,
    LONG,
    LOOKUPS,
    MASTER,
    RUNS,
    TableSpec,
    required,
)
from daicho.sources.tables import read_table
from daicho.storage.store import Store
from daicho.storage.table import Table
from daicho.streaming.address_state import AddressState
from daicho.streaming.archives import ArchiveSync
from daicho.streaming.base import UpsertTable
from daicho.streaming.landing import LineLanding
from daicho.streaming.lookups import HitRates, LiveLookupJob
from daicho.streaming.monitors import MonthPairs, RunHealth
from daicho.streaming.replay import StreamReplay
from tests.support import (
    address,
    count_addresses,
    make_archive,
    bag,
    make_delivery,
    create_df,
    measure_max_scan_rows,
    create_master_df,
    create_synthetic_master_df,
    collect_records,
    capture_stages,
)

EAST = address("0010001", "東町")
WEST = address("0010002", "西町")
NEW = address("0010003", "新町")


def uncommit_last_batch(root):
    """Delete each checkpoint's latest commit to simulate a crash between writing a batch and committing it."""
    for commits_dir in root.glob("_checkpoints/*/commits"):
        latest_commit = max(commits_dir.glob("[0-9]*"), key=lambda file: int(file.name))
        latest_commit.unlink()
        latest_commit.with_name(f".{latest_commit.name}.crc").unlink(missing_ok=True)


@pytest.mark.parametrize(
    ("job", "table", "statement"),
    [
        (AddressState, CHANGES, streams.ADDRESS_STATES_SQL),
        (LineLanding, LINES, streams.LINE_OUTCOMES_SQL),
        (MonthPairs, DELIVERIES, streams.MONTH_PAIRS_SQL),
        (HitRates, LOOKUPS, streams.DAILY_HITS_SQL),
        (RunHealth, RUNS, streams.RUN_HEALTH_SQL),
    ],
    ids=["address_state", "line_landing", "month_pairs", "hit_rates", "run_health"],
)
def test_batch_replay_and_cross_batch_duplicates_do_not_change_result(
    spark, awkward, tmp_path, job, table, statement
):
    create_job = partial(
        job,
        spark,
        tmp_path,
        *([read_table(spark, awkward.path, MASTER)] if job is HitRates else []),
    )
    replay = StreamReplay(
        read_table(spark, awkward.path, table).withColumn(
            "wave", monotonically_increasing_id() % 2
        )
    )
    replay.release(0)
    create_job().catch_up(replay.stream)
    uncommit_last_batch(tmp_path)
    replay.release(1)
    create_job().catch_up(replay.stream)

    expected = awkward.sql(statement)
    assert bag(create_job().result().select(*expected.column_names)) == bag(expected)


def test_upsert_table_keeps_latest_rows_after_compaction(spark, tmp_path):
    table = UpsertTable(
        spark,
        str(tmp_path),
        TableSpec("counts", required(LONG, "id", "seen")),
        ["id"],
        most_parts=3,
    )
    for batch_id in range(6):
        table.upsert(spark.range(batch_id, 6, 1, 1).withColumn("seen", lit(batch_id)))
    assert sorted(bag(table.read()).elements()) == [(i, i) for i in range(6)]
    assert len(table.read().inputFiles()) < 3


def test_archive_sync_waits_for_file_pairs_and_applies_late_data_in_order(
    spark, tmp_path
):
    Store(spark, tmp_path).set_up().master.append(create_master_df(spark, EAST))
    empty_archive = make_archive()
    earlier_timestamp = datetime(2025, 8, 30)

    def process_batch(batch_id, *deliveries):
        job = ArchiveSync(Store(spark, tmp_path), date(2025, 8, 1))
        job.absorb(create_df(spark, DELIVERIES, deliveries), batch_id)
        return job.result(), dict(
            job.statuses().select("archive_id", "status").collect()
        )

    master_df, statuses = process_batch(
        0,
        make_delivery(1, "utf_add_2508.zip", make_archive(WEST)),
        make_delivery(
            2, "utf_del_2508.zip", make_archive("a line made up to be faulty")
        ),
        make_delivery(3, "utf_add_2509.zip", make_archive(NEW)),
        make_delivery(4, "utf_del_2509.zip", empty_archive),
        make_delivery(5, "utf_del_2507.zip", make_archive(EAST)),
    )
    assert count_addresses(master_df) == Counter([EAST])
    assert statuses == {
        1: "waiting",
        2: "unusable",
        3: "waiting",
        4: "waiting",
        5: "too_old",
    }

    master_df, statuses = process_batch(
        1, make_delivery(6, "utf_del_2508.zip", make_archive(EAST))
    )
    assert sorted(bag(master_df.select("id", "town"))) == [(2, "西町"), (3, "新町")]
    assert [statuses[archive_id] for archive_id in (1, 3, 4, 6)] == ["ready"] * 4

    # An earlier del file arrives late, and another source's August delta deletes the row added in September.
    late_deliveries = [
        make_delivery(
            7, "utf_del_2508.zip", empty_archive, delivered_at=earlier_timestamp
        ),
        make_delivery(8, "utf_add_2508.zip", empty_archive, "south"),
        make_delivery(9, "utf_del_2508.zip", make_archive(WEST, NEW), "south"),
    ]
    for _ in range(2):
        master_df, statuses = process_batch(2, *late_deliveries)
        assert sorted(bag(master_df.select("id", "town")).elements()) == [
            (1, "東町"),
            (3, "新町"),
        ]
        assert (len(statuses), statuses[6], statuses[7]) == (9, "superseded", "ready")

    Store(spark, tmp_path).master.truncate()
    with pytest.raises(RuntimeError, match="another job"):
        process_batch(3)


def test_lookup_batch_reads_consistent_snapshot_during_commit(
    spark, tmp_path, monkeypatch
):
    master = Store(spark, tmp_path).master.create()
    master.append(create_master_df(spark, EAST))
    next_version = master.build(create_master_df(spark, WEST))
    original_read = master.read
    lookup_rows = [
        {"lookup_id": i, **dict(zip(KEY_COLUMNS, row.key, strict=True))}
        for i, row in enumerate([EAST, WEST])
    ]
    job = LiveLookupJob(spark, tmp_path, master)
    lookups_df = create_df(spark, LOOKUPS, lookup_rows)

    def commit_then_read(version=None):
        master.switch(next_version)
        return original_read(version)

    with monkeypatch.context() as patch:
        patch.setattr(master, "read", commit_then_read)
        job.answer(lookups_df, batch_id=0)
    for _ in range(2):
        job.answer(lookups_df, batch_id=1)

    result_df = job.result().select("version_no", "lookup_id", "key_rows")
    assert sorted(bag(result_df).elements()) == [
        (0, 0, 1),
        (0, 1, 0),
        (1, 0, 0),
        (1, 1, 1),
    ]


def test_versions_are_published_during_lookup_batches(spark, awkward, monkeypatch):
    version_advanced = []
    original_answer = LiveLookupJob.answer

    def answer_and_track_version(job, lookups_df, batch_id):
        version_before = job._master.live.number
        original_answer(job, lookups_df, batch_id)
        version_advanced.append(job._master.live.number > version_before)

    monkeypatch.setattr(LiveLookupJob, "answer", answer_and_track_version)
    result_df = streams.stream_lookups_during_sync(spark, awkward.path)
    assert version_advanced and all(version_advanced)
    assert bag(result_df) == bag(awkward.sql(streams.VERSIONED_ANSWERS_SQL))


@pytest.mark.parametrize(
    "stop_before", [None, "refused_adds", "ingestion_files", "delivery_statuses"]
)
def test_archive_sync_records_months_exactly_once_after_interruption(
    spark, tmp_path, monkeypatch, stop_before
):
    store = Store(spark, tmp_path).set_up()
    store.master.append(
        create_master_df(spark, EAST, WEST).withColumn("run_id", lit(40))
    )
    updated_row, conflicting_row = (
        row._replace(town_katakana="ベツ") for row in (EAST, WEST)
    )
    files = {
        "add_2508": [updated_row, WEST, conflicting_row],
        "del_2508": [],
        "add_2509": [updated_row, NEW],
        "del_2509": [],
    }
    deliveries = [
        make_delivery(n, f"utf_{name}.zip", make_archive(*lines))
        for n, (name, lines) in enumerate(files.items())
    ]
    original_extend = Table.extend

    def extend_or_interrupt(table, part):
        if table.spec.name == stop_before:
            raise KeyboardInterrupt
        return original_extend(table, part)

    with monkeypatch.context() as patch, suppress(KeyboardInterrupt):
        patch.setattr(Table, "extend", extend_or_interrupt)
        ArchiveSync(store, date(2025, 8, 1)).absorb(
            create_df(spark, DELIVERIES, deliveries), 0
        )
    ArchiveSync(Store(spark, tmp_path), date(2025, 8, 1)).absorb(
        create_df(spark, DELIVERIES, deliveries), 0
    )

    def read_sorted_rows(table, *columns):
        return sorted(bag(table.read().select("run_id", *columns)).elements())

    assert read_sorted_rows(store.master, "id", "town") == [
        (40, 2, "西町"),
        (41, 1, "東町"),
        (42, 3, "新町"),
    ]
    assert read_sorted_rows(store.runs, "version_date", "landed_rows") == [
        (41, date(2025, 8, 1), 3),
        (42, date(2025, 9, 1), 2),
    ]
    assert read_sorted_rows(store.files, "file_name") == [
        (41 + n // 2, f"utf_{name}.zip") for n, name in enumerate(files)
    ]
    assert read_sorted_rows(store.refused, "town") == [(41, "西町")]
    assert len(store.master.backups) == 1
    assert audit_runs(store.runs.read(), store.files.read()).count() == 0


def test_small_delta_scans_full_master_only_to_rewrite_it(spark, tmp_path, monkeypatch):
    store = Store(spark, tmp_path).set_up()
    store.master.append(create_synthetic_master_df(spark, 40_000))
    full_range_archive = make_archive(
        *(address(f"{code:07d}", "広町") for code in range(0, 10**7, 250))
    )
    job = ArchiveSync(store, date(2025, 8, 1))

    def ingest_adds(batch_id, source, add_archive):
        files = {"utf_add_2508.zip": add_archive, "utf_del_2508.zip": make_archive()}
        deliveries = [
            make_delivery(2 * batch_id + n, *file, source)
            for n, file in enumerate(files.items())
        ]
        job.absorb(create_df(spark, DELIVERIES, deliveries), batch_id)

    def build_with_job_description(*args):
        spark.sparkContext.setJobDescription("copy")
        version = build_arranged(*args)
        spark.sparkContext.setJobDescription(None)
        return version

    ingest_adds(0, "north", full_range_archive)
    monkeypatch.setattr(
        "daicho.streaming.archives.build_arranged", build_with_job_description
    )
    stages = capture_stages(spark, lambda: ingest_adds(1, "south", make_archive(NEW)))
    assert store.master.live.rows == 80_001
    assert (
        max(
            stage.inputRecords()
            for stage in stages
            if not stage.description().contains("copy")
        )
        < 16_000
    )


def ingest_month(job, batch_id, adds, deletes=()):
    files = {
        f"utf_{kind}_{2508 + batch_id}.zip": make_archive(*rows)
        for kind, rows in (("add", adds), ("del", deletes))
    }
    deliveries = [
        make_delivery(2 * batch_id + n, *file) for n, file in enumerate(files.items())
    ]
    job.absorb(create_df(job.spark, DELIVERIES, deliveries), batch_id)


def test_delta_spanning_full_key_range_scans_baseline_and_master_once(
    spark, tmp_path, settings
):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    store = Store(spark, tmp_path).set_up()
    row_count = 40_000
    store.master.append(create_synthetic_master_df(spark, row_count))
    job = ArchiveSync(store, date(2025, 8, 1))
    codes = [f"{code:07d}" for code in range(0, 10**7, 10**5)]
    ingest_month(job, 0, [address(code, "広町") for code in codes])
    original_ids = bag(job.result().filter("town = '広町'").select("id", "postal_code"))

    stages = capture_stages(
        spark,
        lambda: ingest_month(job, 1, [address(code, "広町", "ベツ") for code in codes]),
    )

    assert sum(stage.inputRecords() for stage in stages) < 2.5 * row_count
    assert len(original_ids) == len(codes)
    assert (
        bag(job.result().filter("town_katakana = 'ベツ'").select("id", "postal_code"))
        == original_ids
    )
    lookup_df = find_addresses(job.result(), postal_code=codes[3])
    assert 0 < measure_max_scan_rows(spark, lookup_df.collect) < row_count / 3
    assert lookup_df.count() == 2


def test_archive_sync_handles_duplicate_keys_and_ids_and_empty_files(spark, tmp_path):
    store = Store(spark, tmp_path).set_up()
    store.master.append(
        create_master_df(spark, EAST, WEST, WEST).union(create_master_df(spark, EAST))
    )
    job = ArchiveSync(store, date(2025, 8, 1))
    updated_row = EAST._replace(town_katakana="")
    ingest_month(job, 0, [])
    ingest_month(job, 1, [updated_row, updated_row, NEW, NEW], [WEST, WEST])
    result_df = job.result().select("id", "town", "town_katakana", "run_id")
    assert bag(result_df) == {(1, "東町", "", 2): 2, (4, "新町", "ヨミ", 2): 1}


def test_small_change_batch_does_not_scan_existing_state(spark, tmp_path):
    changes_df = create_synthetic_master_df(spark, 40_000).selectExpr(
        "*",
        "DATE '2025-08-01' AS version_date",
        "'add' AS kind",
        "int(id <= 5) AS wave",
    )
    replay = StreamReplay(changes_df)
    job = AddressState(spark, tmp_path)
    replay.release(0)
    job.catch_up(replay.stream)
    replay.release(1)
    assert measure_max_scan_rows(spark, lambda: job.catch_up(replay.stream)) == 5
    assert job.result().count() == 40_000


def test_compacting_small_parts_does_not_scan_large_part(spark, tmp_path):
    table = UpsertTable(
        spark,
        str(tmp_path),
        TableSpec("counts", required(LONG, "id", "seen")),
        ["id"],
        most_parts=3,
    )
    table.upsert(spark.range(10_000).withColumn("seen", lit(0)))
    updates = [
        spark.range(5).withColumn("seen", lit(batch_id)) for batch_id in range(1, 5)
    ]
    assert measure_max_scan_rows(spark, lambda: list(map(table.upsert, updates))) == 10
    assert bag(table.read().select("seen")) == {(0,): 9995, (4,): 5}


def test_small_lookup_batch_avoids_full_scan_of_master_and_daily_state(spark, tmp_path):
    master_df = create_synthetic_master_df(spark, 40_000)
    lookups_df = master_df.selectExpr(
        "id AS lookup_id",
        "TIMESTAMP_NTZ '2025-09-01 12:00:00' AS asked_at",
        *KEY_COLUMNS,
    )
    job = HitRates(spark, tmp_path, master_df)
    job.absorb(lookups_df.filter("lookup_id < 40000"), batch_id=0)
    last_lookup_df = create_df(
        spark, LOOKUPS, collect_records(lookups_df.filter("lookup_id = 40000"))
    )
    assert (
        measure_max_scan_rows(spark, lambda: job.absorb(last_lookup_df, batch_id=1))
        < 8000
    )
    assert list(bag(job.result())) == [(date(2025, 9, 1), *[40_000] * 4)]


def test_monitor_uses_requested_state_partitions_without_changing_session_conf(
    spark, awkward, tmp_path, monkeypatch
):
    monkeypatch.setattr(streams, "scratch_root", lambda _: str(tmp_path))
    monkeypatch.setattr(spark.conf, "set", None)
    streams.stream_run_health(spark, awkward.path, state_partitions=3)
    assert len(list(tmp_path.glob("_checkpoints/*/state/0/[0-9]*"))) == 3
