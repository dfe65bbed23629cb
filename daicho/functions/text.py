"""Normalisation of user-entered text and deterministic string aggregation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    collect_set,
    lit,
    reflect,
    regexp_replace,
    sort_array,
    trim,
    when,
)


def nfkc(text: Column) -> Column:
    """Apply Unicode NFKC normalisation, which unifies character widths. Runs in the JVM using Spark's bundled ICU."""
    normalized = reflect(
        lit("com.ibm.icu.text.Normalizer"), lit("compose"), text, lit(True)
    )
    return when(text.isNotNull(), normalized)


def normalize_postal_code(code: Column) -> Column:
    """Convert a postal code's full-width digits to ASCII and strip all non-digits."""
    return regexp_replace(nfkc(code), "[^0-9]", "")


def normalize_name(name: Column) -> Column:
    """Apply NFKC normalisation to a name and trim leading and trailing spaces."""
    return trim(nfkc(name))


def concat_sorted_distinct(value: Column, separator: str) -> Column:
    """Concatenate a group's distinct values in code point order. Nulls are skipped."""
    return array_join(sort_array(collect_set(value)), separator)
