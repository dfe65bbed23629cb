"""Compare queries with a plain Python reference where SQL cannot express them: unzipping, text normalisation, ID generation."""

import hashlib
import io
import re
import unicodedata
import zipfile
from collections import Counter, defaultdict
from datetime import date
from itertools import count, takewhile

from daicho.queries import deliveries, merging, serving, streams, syncing
from daicho.schemas import (
    ADDRESS_COLUMNS,
    CHANGES,
    DELIVERIES,
    FILES,
    LOOKUPS,
    MASTER,
    REQUESTS,
    RUNS,
    SNAPSHOT,
    TOWN_COLUMNS,
)
from tests import plain
from tests.support import Address, bag, collect_records, parametrize_queries

ALL_DATASETS = ("realistic", "awkward", "spoilt")


def load_initial_state(data):
    return plain.master_rows(data.rows(MASTER)), data.rows(DELIVERIES)


def next_run_id(data):
    return max(run["run_id"] for run in data.rows(RUNS)) + 1


def assert_ids_preserved_or_new(result, old_ids, id_column="id"):
    id_pairs = [
        (row[id_column], row[f"old_{id_column}"]) for row in collect_records(result)
    ]
    max_old_id = max(old_ids)
    assert len({new_id for new_id, _ in id_pairs}) == len(id_pairs)
    assert all(
        new_id > max_old_id if old_id is None else new_id == old_id
        for new_id, old_id in id_pairs
    )


def assert_master_equals(result, expected, data):
    assert bag(result.select(["old_id", *ADDRESS_COLUMNS])) == Counter(
        (row.old_id, *row.address) for row in expected
    )
    assert_ids_preserved_or_new(result, [row["id"] for row in data.rows(MASTER)])


@parametrize_queries(syncing.sync_full_snapshot, on=ALL_DATASETS)
def test_full_snapshot(data, result):
    outcome = plain.run_job(*load_initial_state(data), run_id=next_run_id(data))
    expected = Counter(
        (*row.address, row.run_id, outcome.status) for row in outcome.master
    )
    assert bag(result.drop_columns("id")) == expected
    assert len(result["id"].drop_null().unique()) == len(outcome.master)


@parametrize_queries(syncing.sync_monthly_delta, on=ALL_DATASETS)
def test_monthly_delta(data, result):
    outcome = plain.run_job(*load_initial_state(data), "2508", next_run_id(data))
    assert_master_equals(result, outcome.master, data)
    expected = Counter(
        (row.old_id, *row.address, row.run_id, outcome.status) for row in outcome.master
    )
    assert bag(result.drop_columns("id")) == expected


@parametrize_queries(syncing.sync_auto_mode, on=["awkward"])
def test_auto_mode(data, result):
    master, params_by_run_id = [], {
        1: ("full", date(2025, 7, 1)),
        2: ("diff", date(2025, 8, 1)),
        3: ("diff", date(2025, 9, 1)),
    }
    for run_id, yymm in enumerate([None, "2508", "2509"], start=1):
        master = plain.run_job(master, data.rows(DELIVERIES), yymm, run_id).master
    expected = Counter((*row.address, *params_by_run_id[row.run_id]) for row in master)
    assert bag(result) == expected


@parametrize_queries(syncing.sync_rerun_same_month, on=["awkward"])
def test_monthly_rerun_is_idempotent(data, result):
    master, archives = load_initial_state(data)
    outcome = plain.run_job(master, archives, "2508")
    before, after = (
        Counter(row.address for row in rows) for rows in (master, outcome.master)
    )
    num_added = (after - before).total()
    num_removed = (before - after).total()
    assert sorted(bag(result)) == [
        (
            1,
            "Succeeded",
            outcome.landed_rows,
            before.total(),
            after.total(),
            num_added,
            num_removed,
        ),
        (2, "Succeeded", outcome.landed_rows, after.total(), after.total(), 0, 0),
    ]


@parametrize_queries(syncing.sync_restart_after_stop, on=["awkward"])
def test_restart_after_stop(data, result):
    master, archives = load_initial_state(data)
    for yymm in ("2508", "2509", "2510"):
        master = plain.run_job(master, archives, yymm).master
    assert_master_equals(result, master, data)


@parametrize_queries(syncing.sync_full_switch_retry, on=["awkward", "spoilt"])
def test_switch_retry(data, result):
    master, archives = load_initial_state(data)
    outcome = plain.run_job(master, archives)
    snapshots = {"live_after_failure": master, "live_after_retry": outcome.master}
    if not outcome.failed_stage:
        snapshots["backup_after_retry"] = master
    codes_by_group = defaultdict(list)
    for name, rows in snapshots.items():
        for row in rows:
            codes_by_group[name, row.address.prefecture].append(row.address.postal_code)
    expected = Counter(
        (*group, len(codes), len(set(codes))) for group, codes in codes_by_group.items()
    )
    assert bag(result) == expected


@parametrize_queries(syncing.sync_run_ledger)
def test_run_ledger(data, result):
    master, archives = load_initial_state(data)
    expected = []
    for yymm in [None, *plain.get_delivered_months(archives)]:
        outcome = plain.run_job(master, archives, yymm)
        master = outcome.master
        run_params = (
            ("diff", date(2000 + int(yymm[:2]), int(yymm[2:]), 1))
            if yymm
            else ("full", date(2025, 7, 1))
        )
        expected.append(
            (
                *run_params,
                outcome.status,
                outcome.failed_stage,
                outcome.landed_rows,
                len(master),
            )
        )
    assert {row[3] for row in expected} == {None, "download", "unzip", "load"}
    assert [row[1:] for row in sorted(bag(result))] == expected


@parametrize_queries(syncing.sync_file_ledger, on=ALL_DATASETS)
def test_file_ledger(data, result):
    existing_files = data.rows(FILES)
    run_id = next_run_id(data)
    expected = Counter(tuple(row.values()) for row in existing_files)
    for row in plain.run_job(*load_initial_state(data), "2508").fetched:
        digest = hashlib.sha256(row["content"]).hexdigest()
        expected[
            None,
            run_id,
            row["source_uri"],
            row["file_name"],
            len(row["content"]),
            digest,
        ] += 1
    assert bag(result.drop_columns("file_id")) == expected
    assert_ids_preserved_or_new(
        result, [row["file_id"] for row in existing_files], "file_id"
    )


@parametrize_queries(syncing.sync_stage_metrics, on=ALL_DATASETS)
def test_stage_metrics(data, result):
    master, archives = load_initial_state(data)
    outcome = plain.run_job(master, archives, "2508")
    expected = [
        (
            "fetch",
            len(outcome.fetched),
            sum(len(row["content"]) for row in outcome.fetched),
        )
    ]
    if not outcome.failed_stage:
        members = [
            content
            for row in outcome.fetched
            for _, content in plain.csv_members(row["content"])
        ]
        deduplicated_adds = plain.deduplicate_adds(outcome.landed["add"])
        upserted = plain.upsert(master, outcome.landed["add"])
        expected += [
            ("unzip", len(members), sum(map(len, members))),
            ("load_add", len(outcome.landed["add"]), None),
            ("load_del", len(outcome.landed["del"]), None),
            (
                "upsert",
                sum(row.address.key in deduplicated_adds for row in upserted),
                None,
            ),
            ("delete", len(upserted) - len(outcome.master), None),
        ]
    assert bag(result.drop_columns("seconds")) == Counter(expected)
    assert all(row["seconds"] > 0 for row in collect_records(result))


@parametrize_queries(deliveries.extract_archives)
def test_extracted_lines(data, result):
    expected = Counter()
    for row in data.rows(DELIVERIES):
        members = plain.csv_members(row["content"])
        if members is None:
            expected[
                row["archive_id"],
                None,
                None,
                None,
                None,
                "corrupt" if row["content"] else "empty",
            ] += 1
        for name, content in members or []:
            for line_no, (offset, text) in enumerate(
                plain.read_member_lines(content), start=1
            ):
                expected[
                    row["archive_id"],
                    name,
                    line_no,
                    offset,
                    text,
                    "encoding" if text is None else None,
                ] += 1
    assert bag(result) == expected


@parametrize_queries(deliveries.validate_deliveries)
def test_delivery_validation(data, result):
    rows = data.rows(DELIVERIES)
    latest_deliveries = plain.get_latest_deliveries(rows)
    delivery_counts = Counter((row["source_system"], row["file_name"]) for row in rows)
    delta_file_names = [
        f"utf_{kind}_{yymm}.zip"
        for yymm in plain.get_delivered_months(rows)
        for kind in ("add", "del")
    ]
    expected = Counter()
    for file_key in {
        (source, name)
        for source, _ in latest_deliveries
        for name in ["utf_ken_all.zip", *delta_file_names]
    }:
        if row := latest_deliveries.get(file_key):
            status = (
                "ok"
                if plain.csv_members(row["content"])
                else "corrupt" if row["content"] else "empty"
            )
            expected[
                *file_key, row["archive_id"], status, delivery_counts[file_key]
            ] += 1
        else:
            expected[*file_key, None, "missing", 0] += 1
    assert bag(result) == expected


@parametrize_queries(deliveries.landed_counts)
def test_landed_counts(data, result):
    archive_counts, batch_totals = [], Counter()
    for (source, name), row in plain.get_latest_deliveries(
        data.rows(DELIVERIES)
    ).items():
        if batch := (
            "full" if name == "utf_ken_all.zip" else plain.parse_file_month(name)
        ):
            num_lines = num_invalid = None
            if plain.csv_members(row["content"]):
                errors = [
                    plain.fault_of(line)
                    for line in plain.read_archive_lines(row["content"])
                ]
                num_lines = len(errors)
                num_invalid = len(errors) - errors.count(None)
            archive_counts.append(
                (
                    row["archive_id"],
                    source,
                    name,
                    batch,
                    num_lines,
                    num_invalid,
                    num_lines if num_invalid == 0 else 0,
                )
            )
            batch_totals[batch] += archive_counts[-1][-1]
    assert bag(result) == Counter(
        (*row, batch_totals[row[3]]) for row in archive_counts
    )


@parametrize_queries(merging.upsert_adds)
def test_upsert(data, result):
    master = plain.master_rows(data.rows(MASTER))
    adds, _ = next(plain.group_changes_by_month(data.rows(CHANGES)))
    old_address_by_id = {row.old_id: row.address for row in master}
    deduplicated_adds = plain.deduplicate_adds(adds)

    def get_upsert_action(row):
        if row.old_id is None:
            return "inserted"
        if row.address.key not in deduplicated_adds:
            return "untouched"
        return (
            "unchanged" if row.address == old_address_by_id[row.old_id] else "updated"
        )

    expected = plain.upsert(master, adds)
    assert_master_equals(result, expected, data)
    assert bag(result.drop_columns("id")) == Counter(
        (row.old_id, *row.address, get_upsert_action(row)) for row in expected
    )


@parametrize_queries(merging.apply_month)
def test_month_with_adds_first(data, result):
    adds, deletes = next(plain.group_changes_by_month(data.rows(CHANGES)))
    expected = plain.delete(
        plain.upsert(plain.master_rows(data.rows(MASTER)), adds), deletes
    )
    assert_master_equals(result, expected, data)


@parametrize_queries(merging.apply_month_delete_first)
def test_month_with_deletes_first(data, result):
    adds, deletes = next(plain.group_changes_by_month(data.rows(CHANGES)))
    expected = plain.upsert(
        plain.delete(plain.master_rows(data.rows(MASTER)), deletes), adds
    )
    assert_master_equals(result, expected, data)


@parametrize_queries(merging.catch_up_months)
def test_catch_up_matches_sequential_monthly_merges(data, result):
    master = plain.master_rows(data.rows(MASTER))
    for adds, deletes in plain.group_changes_by_month(data.rows(CHANGES)):
        master = plain.delete(plain.upsert(master, adds), deletes)
    assert_master_equals(result, master, data)


@parametrize_queries(merging.sync_derived_delta)
def test_derived_delta_syncs_master_to_snapshot(data, result):
    master = plain.master_rows(data.rows(MASTER))
    min_address_by_key = {
        row.key: row
        for row in sorted(map(Address.of, data.rows(SNAPSHOT)), reverse=True)
    }
    expected = plain.upsert(
        [row for row in master if row.address.key in min_address_by_key],
        min_address_by_key.values(),
    )
    assert_master_equals(result, expected, data)
    assert result["status"].unique().to_pylist() == ["Succeeded"]


@parametrize_queries(serving.verify_addresses)
def test_address_verification(data, result):
    def normalize_address(row):
        code, *names = (
            row[name] and unicodedata.normalize("NFKC", row[name])
            for name in ("postal_code", *TOWN_COLUMNS)
        )
        return re.sub("[^0-9]", "", code or ""), tuple(
            name and name.strip(" ") for name in names
        )

    codes_by_names = defaultdict(set)
    for code, names in map(normalize_address, data.rows(MASTER)):
        codes_by_names[names].add(code)
    all_codes = set().union(*codes_by_names.values())
    expected = set()
    for row in data.rows(LOOKUPS):
        code, names = normalize_address(row)
        code, codes = code if len(code) == 7 else None, codes_by_names[names]
        if code in codes:
            outcome = "confirmed", None
        elif codes:
            outcome = "names_only", min(codes) if len(codes) == 1 else None
        else:
            outcome = "code_only" if code in all_codes else "unknown", None
        expected.add((row["lookup_id"], code, *outcome))
    assert bag(result) == Counter(expected)


def get_earliest_valid_archives(archives):
    valid_archives = [
        row
        for row in plain.sort_by_arrival(archives)
        if plain.is_usable(row["content"])
    ]
    return {
        (row["source_system"], row["file_name"]): row
        for row in reversed(valid_archives)
    }


def get_ready_months(archives):
    """Yield (month index, add archive, delete archive) for each source's consecutive complete months from August 2025."""
    earliest_archives = get_earliest_valid_archives(archives)
    for source in {row["source_system"] for row in archives}:
        months = (f"{25 + month // 12}{month % 12 + 1:02d}" for month in count(7))
        pairs = (
            [
                earliest_archives.get((source, f"utf_{kind}_{yymm}.zip"))
                for kind in ("add", "del")
            ]
            for yymm in months
        )
        for month_index, pair in enumerate(takewhile(all, pairs)):
            yield month_index, *pair


@parametrize_queries(deliveries.delivery_backlog)
def test_delivery_backlog(data, result):
    archives = [
        row for row in data.rows(DELIVERIES) if plain.parse_file_month(row["file_name"])
    ]
    expected = {
        row["archive_id"]: (
            "superseded" if plain.is_usable(row["content"]) else "unusable"
        )
        for row in archives
    }
    expected |= {
        row["archive_id"]: "waiting"
        for row in get_earliest_valid_archives(archives).values()
    }
    expected |= {
        row["archive_id"]: "ready"
        for _, *pair in get_ready_months(archives)
        for row in pair
    }
    assert bag(result.select(["archive_id", "status"])) == Counter(expected.items())


@parametrize_queries(streams.stream_sync_archives)
def test_streaming_sync_matches_sequential_monthly_merges(data, result):
    master, archives = load_initial_state(data)
    adds = defaultdict(list)
    deletes = defaultdict(list)
    for month_index, add_file, delete_file in get_ready_months(archives):
        adds[month_index] += plain.read_archive_addresses(add_file["content"])
        deletes[month_index] += plain.read_archive_addresses(delete_file["content"])
    for month_index in sorted(adds):
        master = plain.delete(
            plain.upsert(master, adds[month_index]), deletes[month_index]
        )
    assert bag(result) == Counter(row.address for row in master)


@parametrize_queries(streams.stream_sync_ledger)
def test_streaming_ledger_records_each_applied_archive_once(data, result):
    applied_archives = [
        row for _, *pair in get_ready_months(data.rows(DELIVERIES)) for row in pair
    ]
    expected, line_count_by_digest = Counter(), {}
    for row in applied_archives:
        month = plain.parse_month_start(row["file_name"][8:12])
        digest = hashlib.sha256(row["content"]).hexdigest()
        expected[
            month,
            "diff",
            row["source_uri"],
            row["file_name"],
            len(row["content"]),
            digest,
        ] += 1
        line_count_by_digest[digest] = len(plain.read_archive_lines(row["content"]))
    assert bag(result.drop_columns(["run_id", "landed_rows"])) == expected
    landed_rows_by_run = Counter()
    for row in collect_records(result):
        landed_rows_by_run[row["run_id"]] += line_count_by_digest[row["hash_sha256"]]
    assert all(
        row["landed_rows"] == landed_rows_by_run[row["run_id"]]
        for row in collect_records(result)
    )
    assert landed_rows_by_run.keys().isdisjoint(
        row["run_id"] for row in data.rows(MASTER)
    )


@parametrize_queries(syncing.report_on_store)
def test_report_on_store(data, result):
    master, archives, runs = [], data.rows(DELIVERIES), []
    for run_id, yymm in enumerate(
        [None, *plain.get_delivered_months(archives)], start=1
    ):
        outcome = plain.run_job(master, archives, yymm, run_id)
        master, adds = outcome.master, outcome.landed.get("add", [])
        file_sizes = [len(row["content"]) for row in outcome.fetched]
        num_rejected = len({add.key for add in adds}) - len(
            plain.deduplicate_adds(adds)
        )
        run_params = "diff" if yymm else "full", plain.parse_month_start(yymm or "2507")
        runs.append(
            (
                run_id,
                *run_params,
                outcome.status,
                len(file_sizes),
                sum(file_sizes),
                num_rejected,
            )
        )
    row_count_by_run = Counter(row.run_id for row in master)
    assert bag(result) == Counter((*run, row_count_by_run[run[0]]) for run in runs)


def expected_delivery_errors(delivery):
    """Return a delivery's errors as (stage, reason, member, line count, first line number, offset) tuples."""
    if not delivery or not delivery["content"]:
        return [
            ("download", "empty" if delivery else "missing", None, None, None, None)
        ]
    if not (members := plain.csv_members(content := delivery["content"])):
        is_zip = zipfile.is_zipfile(io.BytesIO(content))
        names = zipfile.ZipFile(io.BytesIO(content)).namelist() if is_zip else []
        has_csv = any(name.lower().endswith(".csv") for name in names)
        return [
            (
                "unzip",
                "bad_member" if has_csv else "no_csv" if is_zip else "not_zip",
                None,
                None,
                None,
                None,
            )
        ]
    locations_by_error = defaultdict(list)
    for name, member in members:
        for line_no, (offset, text) in enumerate(
            plain.read_member_lines(member), start=1
        ):
            locations_by_error[plain.fault_of(text), name].append((line_no, offset))
    return [
        ("load", error, name, len(locations), *locations[0])
        for (error, name), locations in locations_by_error.items()
        if error
    ]


@parametrize_queries(syncing.sync_failure_details)
def test_failure_details(data, result):
    archives = data.rows(DELIVERIES)
    expected = Counter()
    latest_deliveries = plain.get_latest_deliveries(archives)
    for yymm in plain.get_delivered_months(archives):
        failed_stage = plain.run_job([], archives, yymm).failed_stage
        for file_key in {
            (source, f"utf_{kind}_{yymm}.zip")
            for source, _ in latest_deliveries
            for kind in ("add", "del")
        }:
            for stage, *details in expected_delivery_errors(
                latest_deliveries.get(file_key)
            ):
                expected[plain.parse_month_start(yymm), stage, *file_key, *details] += (
                    stage == failed_stage
                )
    assert {stage for _, stage, *_ in +expected} == {"download", "unzip", "load"}
    assert bag(result) == expected


@parametrize_queries(syncing.sync_request_queue, on=("realistic", "awkward", "empty"))
def test_request_queue(data, result):
    outcomes, _ = plain.run_queue(data.rows(REQUESTS), data.rows(DELIVERIES))
    assert bag(result) == Counter(outcomes)
