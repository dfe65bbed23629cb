"""Serialise and parse the run ledger's JSON error documents: ``{}`` or ``{"errors": [{...}, ...]}``."""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    coalesce,
    concat,
    from_json,
    json_array_length,
    lit,
    size,
    struct,
    to_json,
    transform,
    try_parse_json,
    try_variant_get,
    when,
)

NO_ERRORS = "{}"

# The stages at which a run can fail.
DOWNLOAD = "download"
UNZIP = "unzip"
LOAD = "load"
APPLY = "apply"
SWITCH = "switch"

_ERROR_ENTRY_SCHEMA = "struct<stage:string,message:string>"
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def errors_to_json(entries: Column) -> Column:
    """Convert an array of error structs to a JSON error document."""
    return when(size(entries) > 0, to_json(struct(entries.alias("errors")))).otherwise(
        NO_ERRORS
    )


def serialize_errors(entries: Sequence[Mapping[str, object]]) -> str:
    """Serialise a single run's errors as a JSON error document."""
    if not entries:
        return NO_ERRORS
    return json.dumps(
        {"errors": list(entries)}, ensure_ascii=False, separators=(",", ":")
    )


def parse_error_entries(document: Column) -> Column:
    """Extract the stage and message of each object in ``errors``. Return null for invalid JSON or any other structure."""
    # The parser ignores text after the first value, so wrap the document in an array and require exactly one element.
    is_single_value = json_array_length(concat(lit("["), document, lit("]"))) == 1
    validated_json = when(is_single_value, document)
    entries = try_variant_get(
        try_parse_json(validated_json), "$.errors", f"array<{_ERROR_ENTRY_SCHEMA}>"
    )
    # try_parse_json rejects objects with duplicate keys, so fall back to parsing each entry with from_json.
    raw_entries = F.filter(
        from_json(validated_json, "errors array<string>", _STRICT_JSON_OPTIONS)[
            "errors"
        ],
        lambda entry: entry.startswith("{"),
    )
    return array_compact(
        coalesce(
            entries,
            transform(
                raw_entries,
                lambda entry: from_json(
                    entry, _ERROR_ENTRY_SCHEMA, _STRICT_JSON_OPTIONS
                ),
            ),
        )
    )
