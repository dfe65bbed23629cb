"""Text statistics as column expressions. Each runs in linear or near-linear time in the text length."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    coalesce,
    concat_ws,
    get,
    greatest,
    least,
    length,
    lit,
    regexp_count,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from daicho.llm.words import WORD_PATTERN, split_words

SYMBOL_PATTERN = "[#*$%&|<>]"
# Must be a power of two, because window hashes are built by repeatedly doubling the width.
REPEAT_WINDOW = 8


def text_statistics(text: Column) -> Column:
    """Return a struct of counts, all 0 for null or empty text.

    ``word_chars`` counts the code points in words. ``n_dup_lines`` counts non-blank lines that duplicate an earlier
    line. ``n_repeat_words`` counts the words in any repeated eight-word window, including its first occurrence.
    """
    text = coalesce(text, lit(""))
    lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))

    def compute_counts(words: Column) -> Column:
        counts = {
            "n_words": size(words),
            "word_chars": length(concat_ws("", words)),
            "n_symbols": regexp_count(text, lit(SYMBOL_PATTERN)),
            "n_dup_lines": _let(lines, _count_duplicates),
            "n_repeat_words": _let(_window_hashes(words), _words_in_repeated_windows),
            "n_distinct_words": size(array_distinct(words)),
            "n_capitals": regexp_count(text, lit(r"\p{Lu}")),
            "n_punctuation": regexp_count(text, lit(r"\p{P}")),
        }
        return struct(
            *(count.cast("long").alias(name) for name, count in counts.items())
        )

    return _let(split_words(text), compute_counts)


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once for ``body``. Spark would otherwise recompute it at every use in a higher-order function."""
    return transform(array(value), lambda bound: body(bound))[0]


def _count_duplicates(values: Column) -> Column:
    return size(values) - size(array_distinct(values))


def _window_hashes(words: Column, width: int = REPEAT_WINDOW) -> Column:
    if width == 1:
        return transform(words, lambda word: xxhash64(word))

    def combine_halves(half_hashes: Column) -> Column:
        count = greatest(size(half_hashes) - width // 2, lit(0))
        left_hashes = F.slice(half_hashes, 1, count)
        right_hashes = F.slice(half_hashes, width // 2 + 1, count)
        return zip_with(
            left_hashes, right_hashes, lambda left, right: xxhash64(left, right)
        )

    return _let(_window_hashes(words, width // 2), combine_halves)


def _words_in_repeated_windows(windows: Column) -> Column:
    def find_repeated_starts(sorted_windows: Column) -> Column:
        def has_duplicate(window: Column, index: Column) -> Column:
            return window["hash"].isin(
                get(sorted_windows, index - 1)["hash"],
                get(sorted_windows, index + 1)["hash"],
            )

        return sort_array(F.filter(sorted_windows, has_duplicate)["start"])

    def count_covered_words(starts: Column) -> Column:
        gaps = transform(starts, lambda start, index: start - get(starts, index - 1))
        return aggregate(
            gaps, lit(0), lambda total, gap: total + least(gap, lit(REPEAT_WINDOW))
        )

    sorted_windows = sort_array(
        transform(
            windows, lambda key, start: struct(key.alias("hash"), start.alias("start"))
        )
    )
    return when(
        _count_duplicates(windows) > 0,
        _let(_let(sorted_windows, find_repeated_starts), count_covered_words),
    ).otherwise(0)
