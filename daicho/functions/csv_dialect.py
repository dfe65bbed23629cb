"""Column expressions for validating, parsing and formatting the feed's CSV dialect.

A field either contains no double quotes or is enclosed in them, with embedded quotes escaped by doubling.
Spark's CSV reader repairs lines that break this rule and cannot distinguish a quoted empty field (an
empty string) from an unquoted one (a null), so lines are validated and parsed with regexes instead.
A field can match in only one way, which keeps matching time linear in the line length.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    lit,
    regexp_extract_all,
    replace,
    size,
    split,
    when,
)

from daicho.schemas import (
    CODE_LENGTH,
    FEED_FLAGS,
    LANDED,
    READING_COLUMNS,
    TOWN_COLUMNS,
)

ENCODING_ERROR = "encoding"

# The publisher wraps fields 2 to 9 in quotes.
QUOTED_COLUMNS = ("old_zip_code5", "zip_code7", *READING_COLUMNS, *TOWN_COLUMNS)

_QUOTED_CONTENT = '(?>[^"]*)(?:""[^"]*)*+'
_ANY_FIELD = f'(?>"{_QUOTED_CONTENT}"|[^",]*)'
_NON_EMPTY_FIELD = f'(?>"{_QUOTED_CONTENT}"|[^",]+)'
_FLAG_FIELD = '(?:[01]|"[01]")'
_CODE_FIELD = f'(?:"(?:[^"]|""){{{CODE_LENGTH}}}"|[^",]{{{CODE_LENGTH}}})'
_FIELD_CONTENT = f'"?+((?<="){_QUOTED_CONTENT}|[^",]+)"?,?'


def _build_line_pattern(default_pattern: str, **overrides: str) -> str:
    return (
        r"\A"
        + ",".join(overrides.get(name, default_pattern) for name in LANDED.columns)
        + r"\z"
    )


_FLAG_FIELD_PATTERNS = dict.fromkeys(FEED_FLAGS, _FLAG_FIELD)

# Fast path: nearly all lines use the publisher's standard format. Its regex has no alternation, so it is twice as fast.
_STANDARD_FIELD_PATTERNS = dict.fromkeys(QUOTED_COLUMNS, '"[^"]*"') | dict.fromkeys(
    FEED_FLAGS, "[01]"
)
_STANDARD_LINE_PATTERN = _build_line_pattern(
    "[0-9]+", **_STANDARD_FIELD_PATTERNS | {"zip_code7": f'"[0-9]{{{CODE_LENGTH}}}"'}
)
_VALID_LINE_PATTERN = (
    _STANDARD_LINE_PATTERN
    + "|"
    + _build_line_pattern(
        _NON_EMPTY_FIELD, zip_code7=_CODE_FIELD, **_FLAG_FIELD_PATTERNS
    )
)

# Each pattern is stricter than the previous one, so the first failed match identifies the error type.
_VALIDATION_PATTERNS = {
    "quoting": rf"\A{_ANY_FIELD}(?:,{_ANY_FIELD})*+\z",
    "field_count": _build_line_pattern(_ANY_FIELD),
    "null_field": _build_line_pattern(_NON_EMPTY_FIELD),
    "flag": _build_line_pattern(_NON_EMPTY_FIELD, **_FLAG_FIELD_PATTERNS),
    "code_length": _VALID_LINE_PATTERN,
}


def is_valid_line(line: Column) -> Column:
    """Return whether a line passes validation. A null line represents invalid UTF-8."""
    return line.isNotNull() & line.rlike(_VALID_LINE_PATTERN)


def get_line_error(line: Column) -> Column:
    """Return a line's first validation error, or null if it is valid. Valid lines need only one regex match."""
    error = when(line.isNull(), ENCODING_ERROR).when(
        line.rlike(_VALID_LINE_PATTERN), None
    )
    for error_type, pattern in _VALIDATION_PATTERNS.items():
        error = error.when(~line.rlike(pattern), error_type)
    return error


def split_lines(lines_df: DataFrame, *passthrough_columns: str) -> DataFrame:
    """Parse ``line_text`` into typed feed columns, keeping ``passthrough_columns``. All lines must be valid.

    Most lines are parsed by stripping quotes and splitting on commas. Only lines with an embedded
    comma or a doubled quote fall back to the slower regex.
    """
    line = col("line_text")
    split_df = lines_df.withColumn("_plain", split(replace(line, lit('"')), ","))
    needs_regex = (size("_plain") != len(LANDED.columns)) | line.contains('""')
    split_df = split_df.withColumn(
        "_careful", when(needs_regex, regexp_extract_all(line, lit(_FIELD_CONTENT), 1))
    )
    column_exprs = []
    for index, name in enumerate(LANDED.columns):
        value_expr = (
            f"""coalesce(replace(_careful[{index}], '""', '"'), _plain[{index}])"""
        )
        column_exprs.append(
            f"{value_expr} = '1' AS {name}"
            if name in FEED_FLAGS
            else f"{value_expr} AS {name}"
        )
    return split_df.selectExpr(*passthrough_columns, *column_exprs)


def format_line() -> Column:
    """Serialise a row's feed columns as a CSV line in the publisher's format."""

    def format_field(name: str) -> Column:
        if name in FEED_FLAGS:
            return col(name).cast("int").cast("string")
        quoted = concat(lit('"'), replace(col(name), lit('"'), lit('""')), lit('"'))
        if name in QUOTED_COLUMNS:
            return quoted
        return when(col(name).rlike(r'\A[^",]++\z'), col(name)).otherwise(quoted)

    return concat_ws(",", *map(format_field, LANDED.columns))
