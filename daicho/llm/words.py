"""Column expressions for splitting and counting words delimited by ASCII whitespace."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, regexp_extract_all, size

WHITE_SPACE = " \t\n\v\f\r"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
# Approximate size of a prose word plus its trailing space; used only to size shards.
BYTES_PER_WORD = 6


def split_words(text: Column) -> Column:
    """Split text into an ordered array of words. Null text yields an empty array."""
    return regexp_extract_all(coalesce(text, lit("")), lit(WORD_PATTERN), 0)


def word_count(text: Column) -> Column:
    return size(split_words(text)).cast("long")
