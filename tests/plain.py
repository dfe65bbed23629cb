"""Pure-Python reference implementation of the job, run row by row and month by month to verify Spark's results."""

import io
import re
import zipfile
import zlib
from collections import defaultdict
from dataclasses import dataclass, field
from datetime import date, timedelta
from typing import NamedTuple

from tests.support import Address


class Row(NamedTuple):
    address: Address
    old_id: int | None = None
    run_id: int | None = None


def master_rows(records):
    return [
        Row(Address.of(record), record["id"], record["run_id"]) for record in records
    ]


def deduplicate_adds(adds):
    variants_by_key = defaultdict(set)
    for add in adds:
        variants_by_key[add.key].add(add)
    return {
        key: variants.pop()
        for key, variants in variants_by_key.items()
        if len(variants) == 1
    }


def upsert(master, adds, run_id=None):
    adds_by_key = deduplicate_adds(adds)
    existing_keys = {row.address.key for row in master}
    result = []
    for row in master:
        add = adds_by_key.get(row.address.key, row.address)
        result.append(
            row if add == row.address else Row(add, row.old_id, run_id or row.run_id)
        )
    return result + [
        Row(add, None, run_id)
        for key, add in adds_by_key.items()
        if key not in existing_keys
    ]


def delete(master, deletes):
    keys = {row.key for row in deletes}
    return [row for row in master if row.address.key not in keys]


def group_changes_by_month(changes):
    """Yield the adds and deletes for each landed month, in chronological order."""
    for month in sorted({change["version_date"] for change in changes}):
        rows = [change for change in changes if change["version_date"] == month]
        yield tuple(
            [Address.of(row) for row in rows if row["kind"] == kind]
            for kind in ("add", "del")
        )


def csv_members(content):
    """Return the name and bytes of each CSV member, or None if the archive is corrupt or has no CSV members."""
    try:
        with zipfile.ZipFile(io.BytesIO(content or b"")) as archive:
            names = [
                name for name in archive.namelist() if name.upper().endswith(".CSV")
            ]
            return [(name, archive.read(name)) for name in names] or None
    except (zipfile.BadZipFile, zlib.error):
        return None


def read_member_lines(content):
    """Yield each line's byte offset and text. The text is None if it is not valid UTF-8."""
    for match in re.finditer(rb"([^\n]*?)\r?\n|([^\n]+)\Z", content):
        try:
            yield match.start(), (match[2] or match[1]).decode()
        except UnicodeDecodeError:
            yield match.start(), None


def read_archive_lines(content):
    return [
        text
        for _, member in csv_members(content)
        for _, text in read_member_lines(member)
    ]


def parse_csv_line(line):
    """Split a line into fields, using None for unquoted empty fields. Return None if the quoting is malformed."""
    fields, text, state = [], "", "start"
    for character in line + ",":
        if state == "quoted":
            state, text = (
                ("closed", text) if character == '"' else (state, text + character)
            )
        elif character == ",":
            fields.append(None if state == "start" else text)
            state, text = "start", ""
        elif character == '"' and state != "bare":
            state, text = "quoted", text + '"' * (state == "closed")
        elif character == '"' or state == "closed":
            return None
        else:
            state, text = "bare", text + character
    return fields if state == "start" else None


def fault_of(line):
    if line is None:
        return "encoding"
    fields = parse_csv_line(line)
    if fields is None:
        return "quoting"
    if len(fields) != 15:
        return "field_count"
    if None in fields:
        return "null_field"
    if not set(fields[9:13]) <= {"0", "1"}:
        return "flag"
    return None if len(fields[2]) == 7 else "code_length"


def read_archive_addresses(content):
    return [Address(*parse_csv_line(line)[2:9]) for line in read_archive_lines(content)]


def is_usable(content):
    return bool(csv_members(content)) and not any(
        map(fault_of, read_archive_lines(content))
    )


def sort_by_arrival(deliveries):
    return sorted(deliveries, key=lambda row: (row["delivered_at"], row["archive_id"]))


def get_latest_deliveries(deliveries):
    return {
        (row["source_system"], row["file_name"]): row
        for row in sort_by_arrival(deliveries)
    }


def parse_file_month(file_name):
    match = re.fullmatch(r"utf_(?:add|del)_([0-9]{4})\.zip", file_name)
    return match[1] if match and 1 <= int(match[1][2:]) <= 12 else None


def get_delivered_months(deliveries):
    return sorted({parse_file_month(row["file_name"]) for row in deliveries} - {None})


@dataclass
class RunResult:
    master: list[Row]
    failed_stage: str | None = None
    fetched: list[dict] = field(default_factory=list)
    landed: dict[str, list[Address]] = field(default_factory=dict)

    @property
    def status(self):
        return "Failed" if self.failed_stage else "Succeeded"

    @property
    def landed_rows(self):
        return sum(map(len, self.landed.values()))


def run_job(master, deliveries, yymm=None, run_id=None):
    """Simulate one run: an incremental load for ``yymm``, or a full snapshot load if no month is given."""
    file_names = (
        {kind: f"utf_{kind}_{yymm}.zip" for kind in ("add", "del")}
        if yymm
        else {"full": "utf_ken_all.zip"}
    )
    latest = get_latest_deliveries(deliveries)
    required = [
        latest.get((source, name))
        for source in {key[0] for key in latest}
        for name in file_names.values()
    ]
    fetched = [row for row in required if row and row["content"] is not None]
    contents = [row and row["content"] for row in required]
    for stage, check in {
        "download": bool,
        "unzip": csv_members,
        "load": is_usable,
    }.items():
        if not all(map(check, contents)):
            return RunResult(master, stage, fetched)
    landed = {
        kind: [
            address
            for row in fetched
            if row["file_name"] == name
            for address in read_archive_addresses(row["content"])
        ]
        for kind, name in file_names.items()
    }
    if yymm:
        return RunResult(
            delete(upsert(master, landed["add"], run_id), landed["del"]),
            None,
            fetched,
            landed,
        )
    if not landed["full"]:
        return RunResult(master, "load", fetched)
    return RunResult(
        [Row(address, None, run_id) for address in landed["full"]],
        None,
        fetched,
        landed,
    )


def parse_month_start(yymm):
    return date(2000 + int(yymm[:2]), int(yymm[2:]), 1)


def run_queue(requests, deliveries):
    """Process the requests in order and return their outcomes and the final master for each source."""
    outcomes, masters = [], defaultdict(list)
    for request in sorted(
        requests, key=lambda row: (row["requested_at"], row["request_id"])
    ):
        source, requested_at, yymm = (
            request["source_system"],
            request["requested_at"],
            request["yymm"],
        )
        is_full_load = request["force_full"] or (yymm is None and not masters[source])
        if yymm is None:
            yymm = f"{(requested_at + timedelta(hours=9)).replace(day=1) - timedelta(days=1):%y%m}"
        # Add a placeholder delivery so that run_job sees the source even if it has delivered nothing.
        available = [
            {
                "source_system": source,
                "file_name": "",
                "delivered_at": requested_at,
                "archive_id": -1,
            }
        ]
        available += [
            row
            for row in deliveries
            if row["source_system"] == source and row["delivered_at"] <= requested_at
        ]
        outcome = RunResult(masters[source], "month")
        if parse_file_month(f"utf_add_{yymm}.zip"):
            outcome = run_job(
                masters[source], available, None if is_full_load else yymm
            )
        masters[source] = outcome.master
        request_fields = (
            request["request_id"],
            source,
            "full" if is_full_load else "diff",
        )
        outcomes.append(
            (
                *request_fields,
                outcome.failed_stage,
                outcome.landed_rows,
                len(outcome.master),
            )
        )
    return outcomes, masters
