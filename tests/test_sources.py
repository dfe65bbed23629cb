"""Tests for the archive, CSV and database sources. Malformed inputs are synthetic."""

import hashlib
import os
from collections import Counter
from datetime import date, datetime

import pytest

from daicho.operators.compare import derive_changes
from daicho.operators.deliveries import extract_lines
from daicho.operators.landing import locate_invalid_lines
from daicho.plans.feeds import CsvFeed
from daicho.plans.outputs import write_delta_files
from daicho.plans.sync import SyncOptions, sync
from daicho.schemas import DELIVERIES
from daicho.sources.archives import MAX_BUFFERED_BYTES, unzip
from daicho.sources.csv_files import read_csv_lines
from daicho.sources.database import DatabaseTable
from daicho.sources.folder_feed import describe_text_folder, read_archive_folder
from daicho.storage.store import Store
from tests import plain
from tests.support import (
    address,
    count_addresses,
    bag,
    csv_bytes,
    make_delivery,
    create_df,
    create_master_df,
    collect_records,
    zip_members,
)


def test_read_archive_folder_derives_source_system_from_subfolder(spark, tmp_path):
    files = {"north 1+1/a (100%).zip": b"PK", "南/again/b.zip": b"", "c.zip": b"c"}
    for path, content in files.items():
        (tmp_path / path).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / path).write_bytes(content)
    os.utime(tmp_path / "c.zip", (0, 86_400.5))
    deliveries_df = read_archive_folder(spark, str(tmp_path))
    assert deliveries_df.dtypes == create_df(spark, DELIVERIES, []).dtypes
    assert sorted(
        bag(deliveries_df.select("file_name", "source_system", "content"))
    ) == [
        ("a (100%).zip", "north 1+1", b"PK"),
        ("b.zip", "南", b""),
        ("c.zip", tmp_path.name, b"c"),
    ]
    assert deliveries_df.filter("file_name = 'c.zip'").first().delivered_at == datetime(
        1970, 1, 2, 0, 0, 0, 500_000
    )


def test_large_zip_member_is_fully_extracted_in_chunks(spark):
    line_endings = [b"\r\n", b"\n"]
    content = (
        b"".join(
            b"%d" % n + b"x" * (n % 997) + line_endings[n % 2] for n in range(40_000)
        )
        + b"end\r"
    )
    assert len(content) > MAX_BUFFERED_BYTES
    archives_df = create_df(
        spark,
        DELIVERIES,
        [make_delivery(1, "big.zip", zip_members({"big.csv": content}))],
    )
    expected = Counter(
        (line_no, *line)
        for line_no, line in enumerate(plain.read_member_lines(content), start=1)
    )
    assert (
        bag(extract_lines(archives_df).select("line_no", "byte_offset", "line_text"))
        == expected
    )
    assert unzip(archives_df).count() > 50


def test_extract_lines_preserves_text_and_offsets_for_edge_cases(spark):
    contents = [b"", b"\n", b"\r", b"\r\n\r\n", b"a\r\r\n\n"]
    contents += [b"\xef\xbb\xbfa\x00\x0b\xc2\x85", b"\xe6\x9d\n\xb1\n\xef\xbf\xbd"]
    members = {f"{i}.csv": content for i, content in enumerate(contents)}
    lines_df = extract_lines(
        create_df(
            spark, DELIVERIES, [make_delivery(1, "odd.zip", zip_members(members))]
        )
    )
    assert bag(
        lines_df.select("member", "line_no", "byte_offset", "line_text")
    ) == Counter(
        (name, line_no, *line)
        for name, content in members.items()
        for line_no, line in enumerate(plain.read_member_lines(content), start=1)
    )


def test_csv_lines_are_numbered_across_file_splits(spark, tmp_path, settings):
    settings(
        {
            "spark.sql.files.maxPartitionBytes": "9000",
            "spark.sql.files.openCostInBytes": "0",
        }
    )
    valid_csv = csv_bytes(address(f"{i:07d}", "町" * (i % 9)) for i in range(500))
    contents = {
        "a.csv": valid_csv + b"\r\n\xff\xfe\nlone\rreturn\r\r\n" + valid_csv + b"last",
        "B.CSV": valid_csv[:5000],
    }
    for name, content in {
        **contents,
        "notice.txt": b"no lines",
        "none.csv": b"",
    }.items():
        (tmp_path / name).write_bytes(content)
    expected = [
        (f"file:{tmp_path}/{name}", line_no, *line)
        for name, content in contents.items()
        for line_no, line in enumerate(plain.read_member_lines(content), start=1)
    ]
    lines_df = read_csv_lines(spark, str(tmp_path))
    assert bag(lines_df) == Counter(expected)
    assert bag(locate_invalid_lines(lines_df)) == Counter(
        (*location, plain.fault_of(text), text)
        for *location, text in expected
        if plain.fault_of(text)
    )


def test_sync_loads_plain_csv_and_treats_empty_file_as_noop(spark, tmp_path):
    rows = [address("0010001", "東町"), address("0010002", "西町")]
    store = Store(spark, tmp_path / "store")
    feed = CsvFeed(spark, str(tmp_path))
    options = SyncOptions(yymm="2508")
    (tmp_path / "utf_add_2508.csv").write_bytes(csv_bytes(rows))
    assert sync(store, feed, options).errors[0]["file"] == "utf_del_2508.csv"

    (tmp_path / "utf_del_2508.csv").touch()
    assert sync(store, feed, options).errors == []
    assert count_addresses(store.master.read()) == Counter(rows)
    assert sorted(row["size_bytes"] for row in collect_records(store.files.read())) == [
        0,
        len(csv_bytes(rows)),
    ]


def test_csv_over_binary_file_limit_loads_with_correct_checksum(
    spark, tmp_path, settings
):
    settings(
        {
            "spark.sql.sources.binaryFile.maxLength": "1000",
            "spark.sql.files.maxPartitionBytes": "200000",
        }
    )
    content = csv_bytes(address(f"{i:07d}", "町") for i in range(12_000))
    (tmp_path / "utf_ken_all.csv").write_bytes(content)
    store = Store(spark, tmp_path / "store")
    assert sync(store, CsvFeed(spark, str(tmp_path))).master_rows == 12_000
    checksum = hashlib.sha256(content).hexdigest()
    assert list(bag(store.files.read().select("size_bytes", "hash_sha256"))) == [
        (len(content), checksum)
    ]


def test_checksums_include_bytes_dropped_by_text_reader(spark, tmp_path):
    bodies = [b"", b"\n", b"a", b"a\r\n", b"a\n\n\xff\rb", b"\r"]
    contents = [bom + body for bom in (b"", b"\xef\xbb\xbf") for body in bodies]
    for i, content in enumerate(contents):
        (tmp_path / str(i)).write_bytes(content)
    actual_df = describe_text_folder(spark, str(tmp_path)).select(
        "file_name", "size_bytes", "hash_sha256"
    )
    expected = [
        (str(n), len(data), hashlib.sha256(data).hexdigest())
        for n, data in enumerate(contents)
    ]
    assert bag(actual_df) == Counter(expected)


def test_delta_files_match_publisher_format(spark, tmp_path):
    changes_df = derive_changes(
        create_master_df(spark),
        create_master_df(spark, address("0010001", ' 東"町,\x01\\ ')),
    )
    write_delta_files(changes_df, str(tmp_path), date(2026, 7, 1))
    actual = {
        kind: b"".join(
            part.read_bytes() for part in tmp_path.glob(f"utf_{kind}_2607.csv/part-*")
        ).decode()
        for kind in ("add", "del")
    }
    expected_line = '"","","0010001","キタケン","アオイシ","ヨミ","北県","青井市"," 東""町,\x01\\ ",0,0,0,0,1,5\r\n'
    assert actual == {"add": expected_line, "del": ""}


def test_reload_preserves_database_table_and_index(spark, database):
    database.append(create_master_df(spark, address("0010001", "東町")))
    database.append(create_master_df(spark, address("0010001", "東町")))
    assert database.count() == 2
    statement = spark._jvm.java.sql.DriverManager.getConnection(
        database.options["url"]
    ).createStatement()
    statement.execute('CREATE INDEX by_code ON postal_codes ("postal_code")')

    rows = [
        address(code, town)
        for code, town in [
            ("0000000", ""),
            ("500    ", "𠮷 "),
            ("ＡＢＣ", "町" * 50_000),
        ]
    ]
    database.reload(create_master_df(spark, *rows))

    assert count_addresses(database.read()) == Counter(rows)
    statement.execute("DROP INDEX by_code")


def test_detects_duplicate_rows_from_task_retry(spark, database, monkeypatch):
    df = create_master_df(spark, address("0010001", "東町"))
    original_write = DatabaseTable._write
    duplicate_flags = iter([False, True, True, False])
    monkeypatch.setattr(
        DatabaseTable,
        "_write",
        lambda self, batch_df, mode: original_write(
            self, batch_df.union(batch_df) if next(duplicate_flags) else batch_df, mode
        ),
    )
    with pytest.raises(RuntimeError, match="reload it"):
        database.append(df)
    database.reload(df)
    assert database.count() == 1
