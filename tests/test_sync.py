"""End-to-end tests of the sync job on a manually verified feed: stored data, run ledger and failure recovery."""

import hashlib
import json
from collections import Counter
from datetime import date, datetime

import pytest

from daicho.operators.health import audit_runs
from daicho.operators.ledger import find_orphan_files
from daicho.operators.merge import Order
from daicho.plans.feeds import ArchiveFeed
from daicho.plans.sync import Milestone, SyncOptions, choose_mode, sync
from daicho.schemas import DELIVERIES
from daicho.storage.store import Store
from tests.support import (
    address,
    count_addresses,
    make_archive,
    bag,
    csv_bytes,
    make_delivery,
    create_df,
    create_master_df,
    collect_records,
    zip_members,
)

EAST = address("0010001", "東町")
WEST = address("0010002", "西町")
SOUTH = address("0010002", "南町")
MAIN = address("1000101", "本町")
NEW = address("0010003", "新町")
UNKNOWN = address("9999999", "浦町")
EAST_REREAD = EAST._replace(town_katakana="ヒガシチョウ")
MAIN_REREAD = MAIN._replace(town_katakana="ホンチョウ")

INITIAL_ADDRESSES = [EAST, WEST, SOUTH, MAIN]
AFTER_AUGUST = [EAST_REREAD, WEST, NEW]
FILES = {
    "utf_ken_all.zip": make_archive(WEST, NEW, NEW),
    "utf_add_2508.zip": make_archive(
        EAST_REREAD, NEW, NEW, MAIN_REREAD, WEST, WEST._replace(town_katakana="サイ")
    ),
    "utf_del_2508.zip": make_archive(
        SOUTH._replace(town_katakana="ナン"), MAIN, UNKNOWN
    ),
}
AUGUST_OPTIONS = SyncOptions(yymm="2508")


@pytest.fixture
def feed(spark):
    def make_feed(**overrides):
        files = FILES | {
            f"utf_{name}.zip": content for name, content in overrides.items()
        }
        deliveries = [
            make_delivery(archive_id, name, content)
            for archive_id, (name, content) in enumerate(files.items())
        ]
        return ArchiveFeed(create_df(spark, DELIVERIES, deliveries))

    return make_feed


@pytest.fixture
def store(spark, tmp_path):
    store = Store(spark, tmp_path).set_up()
    store.master.append(create_master_df(spark, *INITIAL_ADDRESSES))
    return store


def read_run_ledger(store, *columns):
    return sorted(bag(store.runs.read().select("run_id", *columns)).elements())


def make_failing_callback(error, fail_at):
    def on_milestone(milestone):
        if milestone is fail_at:
            raise error

    return on_milestone


@pytest.mark.parametrize(
    ("options", "master_rows", "mode"),
    [
        (SyncOptions(), 0, "full"),
        (SyncOptions(), 1, "diff"),
        (SyncOptions(yymm="2508"), 0, "diff"),
        (SyncOptions(full=True, yymm="2508"), 1, "full"),
    ],
)
def test_choose_mode_prioritizes_options_over_master_row_count(
    options, master_rows, mode
):
    assert choose_mode(options, master_rows) == mode


def test_monthly_delta_is_applied_recorded_and_idempotent(store, feed):
    run = sync(store, feed(), called_at=datetime(2025, 9, 1))

    expected = Counter([(1, *EAST_REREAD, 1), (2, *WEST, None), (5, *NEW, 1)])
    assert bag(store.master.read()) == expected
    assert read_run_ledger(
        store, "mode", "version_date", "status", "landed_rows", "errors"
    ) == [(1, "diff", date(2025, 8, 1), "Succeeded", 9, "{}")]
    assert sorted(
        bag(
            store.files.read().select(
                "run_id", "file_name", "size_bytes", "hash_sha256"
            )
        )
    ) == [
        (1, name, len(FILES[name]), hashlib.sha256(FILES[name]).hexdigest())
        for name in list(FILES)[1:]
    ]
    expected_rejection = (
        1,
        date(2025, 8, 1),
        *WEST.key,
        2,
        2,
        "キタケン/アオイシ/サイ|キタケン/アオイシ/ヨミ",
    )
    assert (run.refused_adds, list(bag(store.refused.read()))) == (
        1,
        [expected_rejection],
    )
    assert store.landed.read().count() == 0

    assert sync(store, feed(), AUGUST_OPTIONS).status == "Succeeded"
    assert bag(store.master.read()) == expected
    assert [backup.rows for backup in store.master.backups] == [len(INITIAL_ADDRESSES)]
    assert [folder for table in store.tables() for folder in table.leftovers()] == []


def test_sync_supports_delete_first_and_keep_landed_options(store, feed):
    sync(
        store,
        feed(),
        SyncOptions(yymm="2508", order=Order.DELETE_FIRST, keep_landed=True),
    )
    assert count_addresses(store.master.read()) == Counter([*AFTER_AUGUST, MAIN_REREAD])
    assert store.landed.read().count() == 9


@pytest.mark.parametrize("order", Order)
def test_reruns_leave_ids_rows_and_backups_unchanged(store, feed, order):
    states = []
    for _ in range(4):
        assert (
            sync(store, feed(), SyncOptions(yymm="2508", order=order)).status
            == "Succeeded"
        )
        states.append(
            (bag(store.master.read()), store.master.last_id, store.master.backups)
        )
    assert states == states[:1] * 4
    assert count_addresses(store.master.read(store.master.backup())) == Counter(
        INITIAL_ADDRESSES
    )


def test_delta_is_published_when_row_count_is_unchanged(store, feed):
    sync(
        store,
        feed(add_2508=make_archive(NEW), del_2508=make_archive(MAIN)),
        AUGUST_OPTIONS,
    )
    assert count_addresses(store.master.read()) == Counter([EAST, WEST, SOUTH, NEW])


def test_deleted_row_id_is_not_reused(store, feed):
    sync(
        store,
        feed(add_2508=make_archive(), del_2508=make_archive(MAIN)),
        AUGUST_OPTIONS,
    )
    sync(
        store,
        feed(add_2509=make_archive(NEW), del_2509=make_archive()),
        SyncOptions(yymm="2509"),
    )
    assert sorted(bag(store.master.read().select("id", "town"))) == [
        (1, "東町"),
        (2, "西町"),
        (3, "南町"),
        (5, "新町"),
    ]


def test_full_load_preserves_duplicates_and_saves_statistics_and_dated_backup(
    store, feed
):
    sync(store, feed(), SyncOptions(full=True), called_at=datetime(2025, 9, 1))
    assert count_addresses(store.master.read()) == Counter([WEST, NEW, NEW])
    assert count_addresses(
        store.master.read(store.master.backup("postal_codes_old_20250901"))
    ) == Counter(INITIAL_ADDRESSES)
    assert "statistics" in store.master.live.facts


def test_sync_succeeds_without_ledger_and_does_not_create_one(spark, tmp_path, feed):
    store = Store(spark, tmp_path).set_up(ledger=False)
    runs = [sync(store, feed(), called_at=datetime(2025, month, 1)) for month in (8, 9)]
    assert [(run.run_id, run.mode, run.status) for run in runs] == [
        (1, "full", "Succeeded"),
        (2, "diff", "Succeeded"),
    ]
    assert not store.runs.exists() and not store.files.exists()


# The malformed deliveries are synthetic test data.
@pytest.mark.parametrize(
    ("files", "options", "error"),
    [
        (
            {},
            SyncOptions(yymm="2509"),
            {"stage": "download", "count": 2, "message": "missing"},
        ),
        (
            {"del_2508": b""},
            AUGUST_OPTIONS,
            {"stage": "download", "file": "north/utf_del_2508.zip", "message": "empty"},
        ),
        (
            {"del_2508": b"PK", "add_2508": make_archive("x")},
            AUGUST_OPTIONS,
            {"stage": "unzip", "message": "corrupt"},
        ),
        (
            {"del_2508": make_archive(MAIN, "x", "y")},
            AUGUST_OPTIONS,
            {
                "stage": "load",
                "line": 2,
                "offset": len(csv_bytes([MAIN])),
                "count": 2,
                "message": "field_count",
            },
        ),
        (
            {"ken_all": make_archive()},
            SyncOptions(full=True),
            {"stage": "load", "message": "the snapshot has no lines"},
        ),
    ],
    ids=["missing", "empty", "corrupt", "faulty", "no_lines"],
)
def test_failed_run_records_error_and_leaves_master_unchanged(
    store, feed, files, options, error
):
    version_before = store.master.live
    sync(store, feed(**files), options)
    ((_, status, landed_rows, errors_json),) = read_run_ledger(
        store, "status", "landed_rows", "errors"
    )
    (recorded_error,) = json.loads(errors_json)["errors"]
    assert (status, landed_rows, store.master.live, store.landed.live.rows) == (
        "Failed",
        0,
        version_before,
        0,
    )
    assert error.items() <= recorded_error.items()
    assert store.rejected.read().count() == (2 if "line" in error else 0)


def test_each_invalid_archive_is_recorded_with_failure_reason(store, feed):
    run = sync(
        store,
        feed(
            add_2508=FILES["utf_add_2508.zip"][:-30],
            del_2508=zip_members({"notice.txt": b""}),
        ),
        AUGUST_OPTIONS,
    )
    assert [error["reason"] for error in run.errors] == ["no_csv", "not_zip"]
    assert sorted(
        bag(store.failures.read().select("run_id", "stage", "file_name", "reason"))
    ) == [
        (1, "unzip", "utf_add_2508.zip", "not_zip"),
        (1, "unzip", "utf_del_2508.zip", "no_csv"),
    ]


def test_merge_failure_records_statement_and_row_count(store, feed, monkeypatch):
    def failing_merge(*_):
        raise OSError("no space")

    monkeypatch.setattr("daicho.plans.sync.build_merged", failing_merge)
    sync(store, feed(), AUGUST_OPTIONS)
    ((_, errors_json),) = read_run_ledger(store, "errors")
    expected_error = {
        "stage": "apply",
        "statement": "upsert and delete",
        "count": 9,
        "message": "OSError: no space",
    }
    assert (json.loads(errors_json), store.refused.live.rows) == (
        {"errors": [expected_error]},
        0,
    )


def test_failed_commit_is_recorded_and_leaves_no_orphan_folders(store, feed):
    version_before = store.master.live
    sync(
        store,
        feed(),
        AUGUST_OPTIONS,
        on_milestone=make_failing_callback(TimeoutError("no lock"), Milestone.BUILT),
    )
    assert read_run_ledger(store, "errors") == [
        (1, '{"errors":[{"stage":"switch","message":"TimeoutError: no lock"}]}')
    ]
    assert store.master.live == version_before
    assert [folder for table in store.tables() for folder in table.leftovers()] == []


@pytest.mark.parametrize("milestone", Milestone)
def test_rerun_recovers_from_interrupted_run(spark, store, feed, milestone):
    with pytest.raises(KeyboardInterrupt):
        sync(
            store,
            feed(),
            AUGUST_OPTIONS,
            on_milestone=make_failing_callback(KeyboardInterrupt(), milestone),
        )
    assert (store.landed.live.rows, store.runs.live.rows) == (9, 0)

    store = Store(spark, store.root)
    run = sync(store, feed(), AUGUST_OPTIONS)

    runs_df = store.runs.read()
    files_df = store.files.read()
    assert (run.status, run.landed_rows) == ("Succeeded", 9)
    assert count_addresses(store.master.read()) == Counter(AFTER_AUGUST)
    assert {row["run_id"] for row in collect_records(store.master.read())} <= {
        None,
        *(row["run_id"] for row in collect_records(runs_df)),
    }
    assert (
        audit_runs(runs_df, files_df).count()
        == find_orphan_files(files_df, runs_df).count()
        == 0
    )
