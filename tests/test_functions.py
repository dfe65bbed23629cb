"""Test month resolution, backup naming, time helpers and the CSV dialect."""

import random
from collections import Counter
from datetime import UTC, date, datetime, timedelta, timezone

import pytest
from pyspark.sql.functions import col, lit

from daicho.functions import names
from daicho.functions.csv_dialect import format_line, get_line_error
from daicho.functions.times import (
    as_utc,
    moment_literal,
    seconds_between,
    whole_seconds_between,
)
from daicho.operators.landing import parse_lines
from daicho.schemas import LANDED, LINES
from tests import plain
from tests.support import address, bag, csv_line, create_df

VALID_LINE = csv_line(address("0010001", "東町"))


def evaluate(spark, *columns):
    return tuple(spark.range(1).select(*columns).first())


def create_lines_df(spark, texts):
    rows = [
        {"file_path": "f", "line_no": line_no, "line_text": text}
        for line_no, text in enumerate(texts)
    ]
    return create_df(spark, LINES, rows)


@pytest.mark.parametrize(
    ("called_at", "yymm", "month"),
    [
        (datetime(2025, 9, 1), None, date(2025, 8, 1)),
        (datetime(2026, 1, 31), None, date(2025, 12, 1)),
        (datetime(2025, 3, 31), None, date(2025, 2, 1)),
        (datetime(2025, 8, 31, 14, 59, 59), None, date(2025, 7, 1)),
        (datetime(2025, 8, 31, 15), None, date(2025, 8, 1)),
        (datetime(2025, 9, 1), "9912", date(2099, 12, 1)),
        (datetime(2025, 9, 1), "0001", date(2000, 1, 1)),
    ],
)
def test_month_resolution_matches_in_python_and_spark(spark, called_at, yymm, month):
    resolved = names.resolve_yymm(moment_literal(called_at), lit(yymm).cast("string"))
    assert names.resolve_data_month(called_at, yymm) == month
    assert evaluate(spark, names.version_date(resolved)) == (month,)


@pytest.mark.parametrize(
    "yymm", ["", "2513", "2500", "508", "202508", "2508\n", " 2508", "２５０８"]
)
def test_malformed_months_are_rejected(spark, yymm):
    with pytest.raises(ValueError, match="YYMM"):
        names.resolve_data_month(datetime(2025, 9, 1), yymm)
    assert evaluate(
        spark, names.resolve_yymm(moment_literal(datetime(2025, 9, 1)), lit(yymm))
    ) == (None,)


def test_backup_name_uses_publisher_local_date(spark):
    timestamp = datetime(2025, 8, 31, 15, 30)
    label = evaluate(
        spark, names.backup_label(lit("postal_codes"), moment_literal(timestamp))
    )
    assert (
        label
        == (names.backup_name("postal_codes", timestamp),)
        == ("postal_codes_old_20250901",)
    )


def test_timezone_aware_datetimes_are_converted_to_utc():
    assert as_utc(
        datetime(2025, 9, 1, tzinfo=timezone(timedelta(hours=9)))
    ) == datetime(2025, 8, 31, 15)
    assert abs(as_utc().replace(tzinfo=UTC) - datetime.now(UTC)) < timedelta(minutes=1)


def test_durations_ignore_session_timezone_dst(spark):
    start, end = map(
        moment_literal,
        (datetime(2024, 3, 10, 1, 0, 0, 250000), datetime(2024, 3, 10, 4)),
    )
    assert evaluate(
        spark, seconds_between(start, end), whole_seconds_between(start, end)
    ) == (10799.75, 10799)


def test_line_validation_reports_first_error(spark):
    # These lines are intentionally malformed, except where no error is expected.
    expected_errors = {
        VALID_LINE: None,
        VALID_LINE.replace('"東町"', '""'): None,
        VALID_LINE.replace('"0010001"', '"𠮷""1,345"'): None,
        VALID_LINE.replace('"東町"', '"東"町"') + ",more": "quoting",
        VALID_LINE.replace('"東町"', ' "東町"'): "quoting",
        VALID_LINE.replace('"東町"', '"東町\\""'): "quoting",
        "": "field_count",
        VALID_LINE + ",": "field_count",
        VALID_LINE.replace('"東町"', "").replace(",0,0,", ",2,0,"): "null_field",
        VALID_LINE.replace(",0,0,", ",00,0,").replace("0010001", "1"): "flag",
        VALID_LINE.replace("0010001", "001000"): "code_length",
        VALID_LINE.replace("0010001", "00100011"): "code_length",
    }
    errors_df = create_lines_df(spark, expected_errors).select(
        "line_text", get_line_error(col("line_text"))
    )
    assert dict(errors_df.collect()) == expected_errors


def test_validation_and_parsing_match_reference_parser_on_random_lines(spark):
    rng = random.Random(3)
    field_values = [
        "1",
        "0",
        '"1"',
        "1234567",
        '"12,4""67"',
        '""',
        '""""',
        '","',
        "",
        'a"',
        '"a"b',
        "\\",
        " ",
        "#",
        "\r",
    ]
    texts = []
    for _ in range(4000):
        fields = ["x", "x", "1234567", *["1"] * rng.choice([12] * 9 + [11, 13])]
        for index in rng.sample(range(len(fields)), rng.randrange(5)):
            fields[index] = rng.choice(field_values)
        texts.append(",".join(fields))
    lines_df = create_lines_df(spark, texts)

    errors_df = lines_df.select("line_no", get_line_error(col("line_text")))
    assert bag(errors_df) == Counter(enumerate(map(plain.fault_of, texts)))
    valid_rows = {
        line_no: plain.parse_csv_line(text)
        for line_no, text in enumerate(texts)
        if not plain.fault_of(text)
    }
    assert bag(parse_lines(lines_df, "line_no")) == Counter(
        (line_no, *fields[:9], *(flag == "1" for flag in fields[9:13]), *fields[13:])
        for line_no, fields in valid_rows.items()
    )
    serialized_df = parse_lines(lines_df).select(format_line().alias("line_text"))
    assert bag(parse_lines(serialized_df)) == bag(parse_lines(lines_df))


def test_long_fields_are_not_truncated(spark):
    town = '町"、,' * 200_000
    landed_df = parse_lines(
        create_lines_df(spark, [csv_line(address("0010001", town))])
    )
    assert landed_df.columns == LANDED.columns
    assert landed_df.first().town == town
