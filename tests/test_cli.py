"""End-to-end CLI tests, from input archives to exit codes."""

import json
import subprocess
import sys
import time
from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from daicho.cli import main, parse_arguments
from daicho.operators.merge import Order
from daicho.storage.store import Store
from tests.support import address, count_addresses, make_archive, bag, csv_bytes

EAST = address("0010001", "東町")
WEST = address("0010002", "西町")
NEW = address("0010003", "新町")


@pytest.fixture
def workdir(tmp_path):
    files = {
        "utf_ken_all.zip": [EAST, WEST],
        "utf_add_2508.zip": [NEW],
        "utf_del_2508.zip": [WEST],
    }
    (tmp_path / "downloads").mkdir()
    for name, rows in files.items():
        (tmp_path / "downloads" / name).write_bytes(make_archive(*rows))
    return tmp_path


@pytest.fixture
def daicho(spark, workdir):
    return lambda *arguments: main([*arguments, "--workdir", str(workdir)])


def read_live_addresses(spark, workdir):
    return count_addresses(Store(spark, workdir / "store").master.read())


def test_load_update_find_restore_and_reset(spark, workdir, daicho, capsys):
    assert (daicho(), daicho("--yymm=2508")) == (0, 0)
    assert read_live_addresses(spark, workdir) == Counter([EAST, NEW])

    assert (
        daicho("find", "--postal-code", "0010003", "--output", str(workdir / "found"))
        == 0
    )
    assert count_addresses(spark.read.parquet(str(workdir / "found"))) == Counter([NEW])

    assert (daicho("restore"), daicho("status")) == (0, 0)
    assert read_live_addresses(spark, workdir) == Counter([EAST, WEST])
    assert "backup\tpostal_codes_withdrawn\t2" in capsys.readouterr().out

    assert daicho("reset") == 0
    assert read_live_addresses(spark, workdir) == Counter()


def test_watch_and_export(daicho, database):
    assert (
        daicho("init", "--no-ledger"),
        daicho("watch", "--first-month", "2508"),
        daicho("export"),
    ) == (0, 0, 0)
    assert count_addresses(database.read()) == Counter([NEW])


def test_running_watch_ingests_repaired_archive_and_refreshes_views(
    spark, workdir, daicho
):
    source_dir = workdir / "downloads" / "north [1] 100%+"
    source_dir.mkdir()
    # These archives are intentionally corrupt.
    (source_dir / "utf_add_2508.zip").write_bytes(b"PK")
    (source_dir / "utf_del_2508.zip").touch()

    def wait_until_view_shows(*addresses):
        deadline = time.monotonic() + 180
        while not (
            spark.catalog.tableExists(view)
            and count_addresses(spark.table(view)) == Counter(addresses)
        ):
            assert not watch_future.done() and time.monotonic() < deadline, (
                watch_future.done() and watch_future.result()
            )
            time.sleep(0.5)

    with ThreadPoolExecutor(1) as pool:
        view = "watched.postal_codes"
        watch_future = pool.submit(
            daicho,
            "watch",
            "--first-month=2508",
            "--every=1 second",
            "--namespace=watched",
        )
        try:
            wait_until_view_shows(NEW)
            (source_dir / "utf_add_2508.zip").write_bytes(make_archive(EAST))
            (source_dir / "utf_del_2508.zip").write_bytes(make_archive())
            wait_until_view_shows(NEW, EAST)
        finally:
            for query in spark.streams.active:
                query.processAllAvailable()
                query.stop()
    assert watch_future.result() == 0


def test_reports_read_stored_job_output(spark, workdir, daicho, capsys):
    (workdir / "downloads/utf_add_2508.zip").write_bytes(
        make_archive(NEW, EAST, EAST._replace(town_katakana="トウ"))
    )
    assert [
        daicho("--keep-backups=0", *month_args)
        for month_args in ([], ["--yymm=2508"], ["--yymm=2509"])
    ] == [0, 0, 1]
    unused_size = int(capsys.readouterr().out.splitlines()[-1].split()[0])
    daicho("status")
    status_rows = [line.split("\t") for line in capsys.readouterr().out.splitlines()]
    assert (
        unused_size
        == sum(int(size) for kind, _, size in status_rows if kind == "unused")
        > 0
    )

    def run_report(name, *columns, options=()):
        assert daicho("report", name, "--output", str(workdir / name), *options) == 0
        return sorted(
            bag(spark.read.parquet(str(workdir / name)).select(*columns)).elements()
        )

    assert run_report(
        "run_history", "run_id", options=["--status=Succeeded", "--since=2020-01-01"]
    ) == [(1,), (2,)]
    assert run_report("row_lineage", "postal_code", "run_id", "mode") == [
        ("0010001", 1, "full"),
        ("0010003", 2, "diff"),
    ]
    assert run_report("refused_adds", "run_id", "town", "variants") == [(2, "東町", 2)]
    assert run_report("failure_details", "run_id", "reason") == [(3, "missing")] * 2
    assert run_report("run_metrics", "run_id", "file_count") == [(1, 1), (2, 2), (3, 0)]


@pytest.mark.parametrize(
    "call",
    [
        ["run_history"],
        ["area_rollup", "--workdir=w"],
        ["run_metrics", "--workdir=w", "--status=Failed"],
    ],
)
def test_report_without_required_input_is_usage_error(call):
    with pytest.raises(SystemExit) as exit_info:
        parse_arguments(["report", *call])
    assert exit_info.value.code == 2


def test_export_requires_database_settings(daicho):
    assert daicho("export") == 2


def test_land_ingests_standalone_csv_files(workdir, daicho, capsys):
    (workdir / "downloads" / "loose.csv").write_bytes(
        csv_bytes([EAST, "a line made up to be faulty", WEST])
    )
    assert daicho("land", str(workdir / "downloads")) == 0
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == [
        "2",
        "1",
    ]


def test_report_writes_all_rows(spark, awkward, tmp_path):
    assert (
        main(
            [
                "report",
                "run_metrics",
                "--data",
                awkward.path,
                "--output",
                str(tmp_path / "out"),
            ]
        )
        == 0
    )
    assert spark.read.parquet(str(tmp_path / "out")).count() == 240


def test_failed_run_exits_with_nonzero_code(tmp_path):
    command = [sys.executable, "-m", "daicho", "--full", "--workdir", str(tmp_path)]
    process = subprocess.run(
        command,
        cwd=Path(__file__).parents[1],
        capture_output=True,
        text=True,
        timeout=600,
    )
    assert process.returncode == 1
    assert "Failed" in process.stdout
    assert "nothing was delivered" in process.stderr


def test_malformed_month_is_usage_error():
    with pytest.raises(SystemExit) as exit_info:
        parse_arguments(["--yymm=2513", "--workdir", "anywhere"])
    assert exit_info.value.code == 2


def test_cli_options_override_settings_file(tmp_path):
    settings_file = tmp_path / "settings.json"
    settings_file.write_text(
        json.dumps(
            {
                "workdir": "w",
                "order": "delete-first",
                "keep_backups": 5,
                "spark": {"a": "b"},
            }
        )
    )
    arguments = parse_arguments(
        ["--settings", str(settings_file), "--keep-backups", "1"]
    )
    assert (arguments.workdir, arguments.keep_backups, arguments.spark) == (
        "w",
        1,
        {"a": "b"},
    )
    assert arguments.order is Order.DELETE_FIRST
