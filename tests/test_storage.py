"""Tests for table storage: atomic commits, backup retention and cleanup limited to the current run's files."""

from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit, min_by, xxhash64

from daicho.operators.lookups import find_addresses
from daicho.operators.merge import build_landed_delta
from daicho.plans.intake import land_lines, register_ids, validate_and_store_rows
from daicho.plans.outputs import publish_views
from daicho.plans.publish import build_arranged, publish_delta, read_statistics
from daicho.queries import merging, syncing
from daicho.schemas import CHANGES, LINES, LONG, MASTER, TableSpec, required
from daicho.sources.tables import read_table
from daicho.storage.folders import Folder
from daicho.storage.scratch import (
    materialize,
    passing_folder,
    passing_scratch,
    shared_folder,
)
from daicho.storage.store import Store
from daicho.storage.table import Table
from tests.support import (
    address,
    bag,
    get_executed_plan,
    measure_max_scan_rows,
    create_master_df,
    create_synthetic_master_df,
)

NUMBERS = TableSpec("numbers", required(LONG, "id"), identity="id")


@pytest.fixture
def open_table(spark, tmp_path):
    return lambda: Table(spark, str(tmp_path), NUMBERS, keep_backups=2).create()


def publish(table, row_count, backup_name=None):
    return table.switch(
        table.build(table.spark.range(1, row_count + 1, 1, 1)), backup_name
    )


def list_data_folders(table):
    return sorted(str(folder) for folder in Path(table.path).glob("data-*"))


def test_staged_rows_are_invisible_until_commit(spark, open_table):
    writer, reader = open_table(), open_table()
    publish(writer, 2)
    snapshot_df = reader.read()
    version = writer.build(spark.range(5))
    assert reader.read().count() == 2
    writer.switch(version)
    assert (reader.read().count(), snapshot_df.count()) == (5, 2)


def test_failed_commit_leaves_table_unchanged(spark, open_table, monkeypatch):
    table = open_table()
    publish(table, 2)

    def failing_move(*_):
        raise OSError("storage is unavailable")

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(Folder, "move", failing_move)
        publish(table, 5)
    assert (open_table().read().count(), table.backups) == (2, [])
    publish(table, 7)
    assert open_table().read().count() == 7


def test_stale_version_is_rejected_after_concurrent_commit(spark, open_table):
    slow_writer = open_table()
    fast_writer = open_table()
    stale_version = slow_writer.build(spark.range(5))
    publish(fast_writer, 2)
    with pytest.raises(RuntimeError, match="another job"):
        slow_writer.switch(stale_version)
    assert slow_writer.read().count() == 2


def test_commit_file_is_never_overwritten(spark, tmp_path):
    folder = Folder(spark, str(tmp_path))
    folder.publish_text("1.json", "first")
    with pytest.raises(FileExistsError):
        folder.publish_text("1.json", "second")
    assert folder.read_text("1.json") == "first"


def test_latest_backups_are_retained_with_unique_names(open_table):
    table = open_table()
    for row_count in (1, 2, 3):
        publish(table, row_count, "same_day")
    assert [(backup.name, backup.rows) for backup in table.backups] == [
        ("same_day_2", 2),
        ("same_day", 1),
    ]
    publish(table, 4)
    assert [table.read(backup).count() for backup in table.backups] == [3, 2]
    assert len(list_data_folders(table)) == 3


def test_expired_folders_from_earlier_runs_are_reported_but_not_deleted(open_table):
    first_writer = open_table()
    (expired_path,) = first_writer.locations(publish(first_writer, 1))
    second_writer = open_table()
    for row_count in (2, 3, 4):
        publish(second_writer, row_count)
    assert second_writer.leftovers() == [expired_path]
    assert expired_path in list_data_folders(second_writer)
    assert (
        second_writer.unused_bytes()
        == sum(file.stat().st_size for file in Path(expired_path).glob("[!.]*"))
        > 0
    )


def test_latest_commit_is_found_without_directory_listing(
    spark, open_table, monkeypatch
):
    monkeypatch.setattr(Folder, "names", None)
    writer, reader = open_table(), open_table()
    publish(writer, 1), publish(writer, 2)
    for commit_count in (1, 2, 5, 16):
        for _ in range(commit_count):
            writer.switch(
                writer.backup().noting(turn=writer.live.facts.get("turn", 0) + 1)
            )
        assert reader.live == open_table().live == writer.live


def test_schema_evolution_adds_new_columns(spark, open_table, tmp_path):
    publish(open_table(), 1)
    evolved_table = Table(
        spark, str(tmp_path), TableSpec("numbers", required(LONG, "id", "more"))
    ).create()
    evolved_table.append(spark.range(2, 3).selectExpr("id", "7 AS more"))
    assert set(bag(evolved_table.read())) == {(1, None), (2, 7)}


def test_small_appends_are_compacted(spark, open_table, monkeypatch):
    monkeypatch.setattr("daicho.storage.table.MOST_FOLDERS", 4)
    table = open_table()
    (large_folder,) = table.locations(table.append(spark.range(100, 200)))
    for batch_id in range(7):
        table.append_once(spark.range(batch_id, batch_id + 1), batch_id)
    assert sorted(row.id for row in table.read().collect()) == [
        *range(7),
        *range(100, 200),
    ]
    assert (table.live.rows, len(list_data_folders(table))) == (107, 4)
    assert large_folder in list_data_folders(table)


def test_restore_is_reversible_and_preserves_last_id(open_table):
    table = open_table()
    publish(table, 2)
    publish(table, 9, "before")
    table.restore("before")
    assert (table.read().count(), table.last_id) == (2, 9)
    table.restore()
    assert table.read().count() == 9
    with pytest.raises(LookupError):
        table.restore("unheard_of")


def test_truncate_preserves_schema_and_last_id(open_table):
    table = open_table()
    publish(table, 3)
    table.truncate()
    assert (open_table().read().dtypes, table.read().count(), table.last_id) == (
        [("id", "bigint")],
        0,
        3,
    )


def test_null_in_required_column_fails_entire_write(spark, open_table):
    table = open_table()
    with pytest.raises(ValueError, match="1 rows"):
        table.append(spark.range(3).selectExpr("nullif(id, 1) AS id"))
    assert (table.read().count(), list_data_folders(table)) == (0, [])


def test_scratch_data_uses_shared_folder_and_is_deleted_on_exit(spark):
    with passing_folder(spark, "trial") as folder:
        assert materialize(spark.range(3), folder).count() == 3
        assert folder.path.startswith(shared_folder(spark))
        assert folder.names()
    assert not folder.names()


def test_scratch_scope_deletes_only_its_own_intermediate_results(spark):
    outer_df = materialize(spark.range(3))
    with passing_scratch():
        scoped_df = materialize(outer_df)
    for df, should_exist in ((outer_df, True), (scoped_df, False)):
        assert {
            Path(file.removeprefix("file:")).exists() for file in df.inputFiles()
        } == {should_exist}


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(sparkContext=context, conf={}))


@pytest.mark.parametrize("size", ["sf0.001", "sf0.1"])
def test_sorted_master_enables_data_skipping(spark, data_root, tmp_path, size):
    df = read_table(spark, f"{data_root}/{size}", MASTER)
    master = Store(spark, tmp_path).master.create()
    master.switch(build_arranged(master, df, df.count()))
    codes_per_file = [
        pq.read_table(file)["postal_code"].to_pylist()
        for file in sorted(tmp_path.glob("**/*.parquet"))
    ]
    assert len(codes_per_file) > 1
    assert [code for codes in codes_per_file for code in codes] == sorted(
        code for codes in codes_per_file for code in codes
    )
    assert bag(master.read()) == bag(df)
    assert "EqualTo(postal_code,0010001)" in get_executed_plan(
        find_addresses(master.read(), postal_code="0010001")
    )


@pytest.mark.parametrize("broadcast_up_to", ["10m", "-1"])
def test_merge_writes_sorted_master_with_statistics(
    spark, folders, tmp_path, settings, broadcast_up_to
):
    settings({"spark.sql.autoBroadcastJoinThreshold": broadcast_up_to})
    store = Store(spark, tmp_path).set_up()
    data_path = folders["realistic"].path
    store.master.append(read_table(spark, data_path, MASTER))
    version = publish_delta(
        store, build_landed_delta(read_table(spark, data_path, CHANGES))
    )
    master_df = store.master.read()
    code = master_df.agg(min_by("postal_code", xxhash64("id"))).first()[0]
    assert (
        0
        < measure_max_scan_rows(
            spark, find_addresses(master_df, postal_code=code).collect
        )
        < version.rows / 4
    )
    assert "statistics" in version.facts
    bounds = master_df.agg(F.min("town"), F.max("town")).first()
    assert ("town", master_df.count(), 0, *bounds) in bag(
        read_statistics(store.master).drop("distinct_estimate")
    )


def test_master_version_compresses_better_than_plain_copy(spark, tmp_path):
    def get_compressed_size(df):
        footers = [
            pq.read_metadata(file.removeprefix("file:")) for file in df.inputFiles()
        ]
        row_groups = [
            group for footer in footers for group in footer.to_dict()["row_groups"]
        ]
        return sum(
            column["total_compressed_size"]
            for group in row_groups
            for column in group["columns"]
        )

    master = Store(spark, tmp_path).master.create()
    source_df = create_synthetic_master_df(spark, 100_000)
    master.switch(master.build(source_df))
    assert bag(master.read()) == bag(source_df)
    assert get_compressed_size(master.read()) < 0.8 * get_compressed_size(
        materialize(source_df)
    )


@pytest.mark.parametrize(
    "values", [40, 20_000], ids=["by_dictionary", "by_bloom_filter"]
)
def test_lookup_by_city_or_run_id_skips_non_matching_files(spark, tmp_path, values):
    master = Store(spark, tmp_path).master.create()
    value_col = expr(f"IF(id = 777, 31, id % {values} * 2)")
    df = create_synthetic_master_df(spark, 20_000).withColumns(
        {"city": value_col.cast("string"), "run_id": value_col}
    )
    master.switch(build_arranged(master, df, 20_000))
    for filters in ({"city": "31"}, {"run_id": 31}):
        assert (
            0
            < measure_max_scan_rows(
                spark, find_addresses(master.read(), **filters).collect
            )
            < 5000
        )


@pytest.mark.parametrize(
    ("query", "months"), [(merging.upsert_adds, 1), (merging.catch_up_months, 7)]
)
def test_standalone_merges_record_rejected_adds(
    spark, awkward, tmp_path, monkeypatch, query, months
):
    for module in ("common", "merging"):
        monkeypatch.setattr(
            f"daicho.queries.{module}.scratch_root", lambda _: str(tmp_path)
        )
    query(spark, awkward.path)
    conflicts = sorted(
        bag(awkward.sql(syncing.ADD_CONFLICTS_SQL).drop_columns("run_id"))
    )
    applied_months = sorted({row["version_date"] for row in awkward.rows(CHANGES)})[
        :months
    ]
    rejected_rows = sorted(
        bag(Store(spark, tmp_path).refused.read().drop("run_id")).elements()
    )
    assert rejected_rows and rejected_rows == [
        row for row in conflicts if row[0] in applied_months
    ]


def test_valid_and_rejected_rows_are_stored_separately(spark, tmp_path):
    input_df = create_master_df(
        spark, address("0010001", "東町"), address("001", "西町")
    ).select("postal_code", "town")
    valid_table, rejected_table = validate_and_store_rows(
        input_df, MASTER, str(tmp_path)
    )
    assert list(bag(valid_table.read().select("town", "violations"))) == [("東町", "")]
    assert list(bag(rejected_table.read().select("town", "violations"))) == [
        ("西町", "code_length")
    ]


def test_statistics_reflect_current_version(spark, tmp_path):
    master = Store(spark, tmp_path).master.create()
    master.switch(
        build_arranged(master, create_master_df(spark, address("0010001", "")), 1)
    )
    assert ("run_id", 1, 1, None, None, 0) in bag(read_statistics(master))
    master.append(
        create_master_df(spark, address("0010002", "西町")).withColumn("id", lit(2))
    )
    assert ("town", 2, 0, "", "西町", 2) in bag(read_statistics(master))


def test_register_ids_is_idempotent_and_never_reuses_ids(spark, tmp_path):
    existing_row = address("0010001", "東町")
    deleted_row = address("0010002", "西町")
    new_row = address("0010003", "新町")
    master_df = create_master_df(spark, existing_row)
    register_ids(
        create_master_df(spark, existing_row, deleted_row), master_df, str(tmp_path)
    )
    for _ in range(2):
        ids_df = register_ids(
            create_master_df(spark, existing_row, new_row), master_df, str(tmp_path)
        ).read()
        assert sorted(bag(ids_df.select("id", "town", "is_new"))) == [
            (1, "東町", False),
            (3, "新町", True),
        ]


def test_land_lines_is_idempotent(spark, awkward, tmp_path):
    lines_df = read_table(spark, awkward.path, LINES)
    for _ in range(2):
        landed_table, rejected_table = land_lines(lines_df, str(tmp_path))
    assert (
        landed_table.read().count() + rejected_table.read().count() == lines_df.count()
    )


def test_views_expose_current_tables_and_retained_backups(spark, tmp_path):
    store = Store(spark, tmp_path, keep_backups=1).set_up()
    for row_count, backup_name in enumerate(
        ["unused", "postal_codes_old_20250801", "postal_codes_old_20250901"], start=1
    ):
        store.master.switch(
            store.master.build(
                create_master_df(spark, *[address("0010001", "東町")] * row_count)
            ),
            backup_name,
        )
        publish_views(store, "serving")
        spark.sql(
            "CREATE VIEW IF NOT EXISTS serving.postal_codes_old_by_hand AS SELECT 1 AS kept"
        )
    backup_views = {
        view.name for view in spark.catalog.listTables("serving", "*_old_*")
    }
    assert backup_views == {"postal_codes_old_20250901", "postal_codes_old_by_hand"}
    assert spark.table("serving.postal_codes").count() == 3
    assert spark.table("serving.postal_codes_old_20250901").count() == 2
    assert spark.table("serving.ingestion_runs").dtypes == store.runs.read().dtypes
