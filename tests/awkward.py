"""Generate a small edge-case dataset with ties, duplicates, nulls and unusual text.

Values are sampled from very short lists to force frequent key collisions. All data is synthetic,
including the corrupt archives and malformed lines.
"""

import hashlib
import random
import zipfile
from datetime import date, datetime, timedelta

from daicho.schemas import FEED_FLAGS, KEY_COLUMNS
from tests.support import Address, csv_bytes, csv_line, make_delivery, zip_members

POSTAL_CODES = [
    "0010001",
    "0010002",
    "0010003",
    "1000101",
    "9999999",
    "０010001",
    "00A0001",
    "𠮷123456",
]
PREFECTURES = ["北県", "中県", ""]
CITIES = ["青井市", "緑市", "青井市 "]
TOWNS = ["東町", "", "東町　", '本町"甲",乙', "𠮷田\\", "塚町", "ｶﾞ丘|"]
KANA = ["ヒガシ", "ヒガシ", "ヒガシ", "ﾋｶﾞｼ", "", "ヒガシ"]
SOURCES = ["north", "south", "North", "東 feed"]
MONTHS = [date(2025, month, 1) for month in (8, 9, 10, 12)] + [
    date(2026, month, 1) for month in (1, 2, 3)
]

# Boundary timestamps: midnight at UTC+9, year end, and New York's daylight saving time gap.
INSTANTS = [
    datetime(2023, 6, 1),
    datetime(2023, 12, 31, 23, 59, 59, 999999),
    datetime(2024, 1, 1),
    datetime(2024, 3, 10, 1, 59, 59, 500000),
    datetime(2024, 3, 10, 2, 30),
    datetime(2024, 12, 31, 15),
    datetime(2025, 1, 1),
    datetime(2025, 8, 31, 14, 59, 59),
    datetime(2025, 8, 31, 15),
    datetime(2025, 10, 1),
    datetime(2026, 1, 31, 23, 59, 59),
    datetime(2026, 3, 31, 16),
]

ERROR_DOCUMENTS = [
    "{}",
    "",
    "null",
    "not json",
    '{"errors": []}',
    '{"errors": {"stage": "load"}}',
    '{"errors": "[{}]"}',
    '[{"errors": [{"stage": "load"}]}]',
    '{"errors": [{"stage": "load"}]} and more',
    '{"errors": [{"stage": "load", "message": "cut',
    '{"Errors": [{"stage": "load"}]}',
    '{"errors": [1, null, "text", [{"stage": "x"}]]}',
    '{"errors": [{"stage": "load", "message": "a \\"b\\" \\u6587"}, 7, {"stage": null}, {}, {"Stage": "x"}]}',
    '{"errors": [{"stage": "load", "message": ""}, {"stage": "load", "message": ""}, {"message": 404}]}',
    '{"errors": [{"stage": "a", "message": "m", "line": 1, "line": 2}, 7, {"stage": "b", "message": "n"}]}',
    "{'errors': [{'stage': 'load'}]}",
]


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    rng = random.Random(seed)
    runs = _random_runs(rng)
    run_ids = [run["run_id"] for run in runs]
    return {
        "postal_codes": [
            {
                "id": row_id,
                **_random_address(rng)._asdict(),
                "run_id": rng.choice([None, 0, *run_ids[:3]]),
            }
            for row_id in rng.sample(range(1, 900), 250)
        ],
        "landed_full": [_random_landed_row(rng) for _ in range(250)]
        + [_random_landed_row(rng)] * 4,
        "landed_changes": _random_changes(rng),
        "feed_lines": _random_lines(rng),
        "feed_archives": _deliveries(rng),
        "address_lookups": _random_lookups(rng),
        "ingestion_runs": runs,
        "ingestion_files": _random_files(rng, run_ids),
        "sync_requests": _random_requests(rng),
        "table_versions": _random_versions(rng),
    }


def generate_corrupted_tables(seed: int) -> dict[str, list[dict]]:
    """Generate the edge-case tables with one source's snapshot and August add archives truncated."""
    tables = generate_edge_case_tables(seed)
    for row in tables["feed_archives"]:
        if row["source_system"] == "south" and row["file_name"] in (
            "utf_ken_all.zip",
            "utf_add_2508.zip",
        ):
            row["content"] = b"PK"
    return tables


def _random_address(rng):
    code = (
        rng.choice(POSTAL_CODES)
        if rng.random() < 0.9
        else f"55500{rng.randrange(30):02d}"
    )
    town = rng.choice(TOWNS) if code in POSTAL_CODES else f"島{rng.randrange(4)}"
    kana_names = (
        rng.choice(["キタ"] * 8 + ["ｷﾀ"]),
        rng.choice(["アオ"] * 8 + [""]),
        rng.choice(KANA),
    )
    return Address(code, *kana_names, rng.choice(PREFECTURES), rng.choice(CITIES), town)


def _random_landed_row(rng):
    row = _random_address(rng)._asdict()
    return {
        "local_government_code": rng.choice(
            ["01901"] * 9 + ["1901", "01901\n", "０1901"]
        ),
        "old_zip_code5": rng.choice(["00100", "001  "] * 5 + ["001", "0010 ", ""]),
        "zip_code7": row.pop("postal_code"),
        **row,
        **{flag: rng.random() < 0.7 for flag in FEED_FLAGS},
        "update_status": rng.choice(["0", "1", "2", "3", "1 ", ""]),
        "update_reason": rng.choice(
            ["1"] * 12 + ["0", "2", "3", "4", "5", "6", "7", "01"]
        ),
    }


def _random_changes(rng):
    rows = [
        {
            "version_date": rng.choice(MONTHS),
            "kind": rng.choice(["add", "add", "del"]),
            "source_system": rng.choice(SOURCES),
            "landed_at": rng.choice(INSTANTS[-3:]),
            **_random_landed_row(rng),
        }
        for _ in range(1500)
    ]
    return [
        *rows,
        *rng.sample(rows, 100),
        {**rows[0], "prefecture": "南県", "kind": "del"},
    ]


def _corrupt_line(rng, line):
    pos = rng.randrange(len(line) + 1)
    return rng.choice(
        [
            line[:pos]
            + rng.choice(['"', ",", '""', " ", "\\", "2", "\x00"])
            + line[pos:],
            line[:pos] + line[pos + 1 :],
            line[:pos],
            line.replace('"', ""),
            line.replace(",0,", ',"0",'),
            line.replace(",1,0,", ",true,0,"),
            "",
        ]
    )


def _random_lines(rng):
    rows = []
    for path, count, error_rate in [
        ("a.csv", 400, 0.6),
        ("b/a.csv", 40, 0.1),
        ("clean.csv", 5, 0),
        ("A.csv", 1, 1),
    ]:
        for line_no in rng.sample(range(20_000), count):
            line = csv_line(_random_address(rng))
            text = _corrupt_line(rng, line) if rng.random() < error_rate else line
            rows.append({"file_path": path, "line_no": line_no, "line_text": text})
    return rows


def _random_valid_archive(rng):
    first, second = (
        csv_bytes(_random_address(rng) for _ in range(rng.randrange(1, 25)))
        for _ in range(2)
    )
    return zip_members(
        rng.choice(
            [
                {"feed.csv": first},
                {"FEED.CSV": first.replace(b"\r\n", b"\n"), "notice.txt": b"\xff"},
                {
                    "data/1.csv": first.removesuffix(b"\r\n"),
                    "data/2.csv": second,
                    "data/3.csv": b"",
                },
            ]
        )
    )


def _invalid_archives_by_stage(rng):
    valid = csv_bytes([_random_address(rng)])
    uncompressed_zip = zip_members(
        {"good.csv": valid, "bad.csv": b"checked text"}, zipfile.ZIP_STORED
    )
    return {
        "download": [None, b""],
        "unzip": [
            b"<html>not found</html>",
            uncompressed_zip[:-30],
            uncompressed_zip.replace(b"checked text", b"altered text"),
            zip_members({"notice.txt": valid, "folder.csv/": b""}),
        ],
        "load": [
            zip_members({"feed.csv": valid + invalid + valid})
            for invalid in (b"\r\n", b"\xed\xa0\x80\r\n", b"a\rb\r\r\n")
        ],
    }


def _deliveries(rng):
    invalid_by_stage = _invalid_archives_by_stage(rng)
    all_invalid = [
        content for contents in invalid_by_stage.values() for content in contents
    ]
    failures = {
        (SOURCES[0], "utf_add_2511.zip"): "load",
        (SOURCES[1], "utf_del_2512.zip"): "unzip",
        (SOURCES[0], "utf_add_2512.zip"): "load",
        (SOURCES[2], "utf_add_2601.zip"): "download",
    }
    months = ["2508", "2509", "2510", "2511", "2512", "2601"]
    names = [
        "utf_ken_all.zip",
        *(f"utf_{kind}_{yymm}.zip" for yymm in months for kind in ("add", "del")),
    ]
    files = [(source, name) for source in SOURCES for name in names]
    files += [
        (SOURCES[0], name)
        for name in ("UTF_ADD_2508.ZIP", "utf_add_2513.zip", "utf_add_2508.zip\n")
    ]
    files += [(SOURCES[3], "utf_del_2602.zip"), (SOURCES[3], "utf_add_２５０８.zip")]

    ids = iter(rng.sample(range(5000), 1000))
    rows = []
    for source, name in files:
        latest = (
            rng.choice(invalid_by_stage[failures[source, name]])
            if (source, name) in failures
            else _random_valid_archive(rng)
        )
        earlier = [
            rng.choice(
                [latest, _random_valid_archive(rng), *rng.sample(all_invalid, 2)]
            )
            for _ in range(2)
        ]
        contents = [*earlier[: rng.randrange(3)], latest]
        arrivals = sorted((rng.choice(INSTANTS[-5:]), next(ids)) for _ in contents)
        for (delivered_at, archive_id), content in zip(arrivals, contents, strict=True):
            rows.append(make_delivery(archive_id, name, content, source, delivered_at))
    rows += [
        make_delivery(next(ids), "stray.zip", content, SOURCES[1])
        for content in all_invalid
    ]
    return rng.sample(rows, len(rows))


def _random_lookups(rng):
    rows = []
    for lookup_id in range(600):
        code, prefecture, city, town = _random_address(rng).key
        raw_key = [
            rng.choice(
                [code] * 8
                + [None, f"〒{code[:3]}-{code[3:]}", "００１０００２", code[1:], ""]
            ),
            rng.choice([prefecture] * 8 + [None, f" {prefecture}"]),
            rng.choice([city] * 8 + [None, f"{city}\t"]),
            rng.choice([town] * 8 + [None, "ガ丘|", "塚町"]),
        ]
        if rng.random() < 0.1:
            raw_key = [None, raw_key[1], rng.choice([city, None]), None]
        asked_at = rng.choice([None, *INSTANTS[-5:]])
        rows.append(
            {
                "lookup_id": lookup_id,
                "asked_at": asked_at,
                **dict(zip(KEY_COLUMNS, raw_key, strict=True)),
            }
        )
    return rows + rng.sample(rows, 60)


def _random_runs(rng):
    rows = []
    for run_id in rng.sample(range(1, 30_000), 240):
        started_at = rng.choice(INSTANTS)
        duration = timedelta(
            seconds=rng.choice([0, -5, 0.000001, 1.5, 90, 4000, 86_400 * 80])
        )
        month = date(rng.choice([2023, 2024, 2025]), rng.randrange(1, 13), 1)
        rows.append(
            {
                "run_id": run_id,
                "source_system": rng.choice(SOURCES * 6 + [f"rare_{run_id % 9}"]),
                "version_date": rng.choice([month] * 9 + [None]),
                "mode": rng.choice(["diff"] * 6 + ["full", "FULL"]),
                "started_at": rng.choice([started_at] * 9 + [None]),
                "finished_at": rng.choice([started_at + duration] * 9 + [None]),
                "status": rng.choice(["Succeeded", "Failed"] * 5 + ["", "failed"]),
                "landed_rows": rng.choice([0, 7, 4000]),
                "notes": rng.choice(["", "two\nlines"]),
                "errors": rng.choice(ERROR_DOCUMENTS),
            }
        )
    return rows


def _random_files(rng, run_ids):
    digests = [hashlib.sha256(bytes(size)).hexdigest() for size in range(2)]
    rows = []
    for file_id in rng.sample(range(1, 2000), 400):
        name = rng.choice(["a.zip", "A.zip", "𠮷.zip", "ｶ.zip", ""])
        rows.append(
            {
                "file_id": file_id,
                "run_id": rng.choice([*run_ids, *[0, 99_999] * 5]),
                "source_uri": f"https://feed.example/{name}",
                "file_name": name,
                "size_bytes": rng.randrange(1000),
                "hash_sha256": rng.choice([*digests, digests[0].upper()]),
            }
        )
    return rows


def _random_requests(rng):
    yymm_inputs = [None] * 6 + [
        "2508",
        "2511",
        "9912",
        "",
        "2513",
        "2508\n",
        " 2508",
        "２５０８",
        "508",
    ]
    return [
        {
            "request_id": request_id,
            "source_system": rng.choice([*SOURCES, "unheard_of"]),
            "requested_at": rng.choice(INSTANTS),
            "force_full": rng.random() < 0.2,
            "yymm": rng.choice(yymm_inputs),
        }
        for request_id in range(200)
    ]


def _random_versions(rng):
    return [
        {
            "version_id": version_id,
            "table_name": rng.choice(
                ["a", "A", "a_old_20240101", f"rare_{version_id % 7}"]
            ),
            "state": rng.choice(["backup"] * 4 + ["live", "new", "Backup"]),
            "created_at": rng.choice(INSTANTS),
            "replaced_at": rng.choice([None, *INSTANTS]),
            "size_bytes": rng.randrange(1000),
        }
        for version_id in rng.sample(range(500), 80)
    ]
