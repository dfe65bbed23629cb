"""Document quality filtering: two fixed rules, then robust outlier detection per language and source.

Texts are scanned once. Later stages use only a few statistics per document, and no Python runs on
executors.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    expr,
    inline,
    isnull,
    lit,
    min_by,
    posexplode,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from daicho.llm.decisions import build_join_key, join_decisions
from daicho.llm.mcd import RobustCovariance, round_to_grid
from daicho.llm.text_statistics import text_statistics
from daicho.operators.joins import join_summary
from daicho.storage.scratch import materialize

# Feature name -> (SQL expression that makes the statistic roughly normal, lower bound on its scale).
FEATURES = {
    "word_length": ("ln(word_chars / n_words)", 0.05),
    "variety": ("ln(n_distinct_words + 1) / ln(n_words + 1)", 0.02),
    "symbols": ("sqrt(n_symbols / word_chars)", 0.03),
    "capitals": ("sqrt(n_capitals / word_chars)", 0.03),
    "punctuation": ("sqrt(n_punctuation / word_chars)", 0.03),
}
BASE_COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

_INPUT_COLUMNS = ("text", "lang", "source")


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for the fixed rules and for outlier detection.

    An outlier's distance exceeds the ``confidence`` quantile for normally distributed points. Short texts have
    noisier statistics, so the covariance is inflated by a factor of 1 + ``steady_words`` / word count. A
    (language, source) group with fewer than ``min_group`` distinct points falls back to its language, and a
    language with too few falls back to the whole corpus.
    """

    min_words: int = 20
    most_repeat_percent: int = 30
    support: float = 0.75
    confidence: float = 1 - 1e-6
    steady_words: int = 50
    min_group: int = 50


def evaluate_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Compute ``BASE_COUNTS``, ``base_failed``, ``kept`` and the squared Mahalanobis ``distance`` per document.

    ``docs`` must also have ``lang`` and ``source``; null is a separate value in both. Null or empty text has no
    words and fails. The estimator is fitted on the deduplicated features of documents that pass the fixed rules.
    The distance is null for other documents, and for all if the corpus is too small to fit, in which case there
    are no outliers. A document exactly at the cutoff is kept. Long texts are not truncated, duplicate rows are
    preserved, other columns are ignored, and empty input returns no rows.
    """
    return _judge(docs, rules).select(
        "identity.doc_id", *BASE_COUNTS, "base_failed", "kept", "distance"
    )


def filter_by_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the rows of ``docs`` that pass ``evaluate_quality``, preserving all columns."""
    rejected_df = materialize(_judge(docs, rules).filter("NOT kept").select("identity"))
    return join_decisions(
        docs, build_join_key(docs, *_INPUT_COLUMNS), rejected_df, "left_anti"
    )


def _judge(docs: DataFrame, rules: QualityRules) -> DataFrame:
    statistics = inline(array(text_statistics(docs["text"])))
    stats_df = docs.select(
        build_join_key(docs, *_INPUT_COLUMNS).alias("identity"),
        _scope_keys().alias("scopes"),
        statistics,
    )
    n_words = col("n_words")
    base_failed = (n_words < max(rules.min_words, 1)) | (
        100 * col("n_repeat_words") > rules.most_repeat_percent * n_words
    )
    features = {
        name: when(~base_failed, round_to_grid(expr(formula)))
        for name, (formula, _) in FEATURES.items()
    }
    features_df = materialize(
        stats_df.withColumns({"base_failed": base_failed, **features})
    )

    passed_df = materialize(
        features_df.filter("NOT base_failed").select("scopes", *FEATURES).distinct()
    )
    groups_df = materialize(_choose_groups(passed_df, rules.min_group))
    points_df = passed_df.select(explode("scopes").alias("group"), *FEATURES)
    points_df = materialize(
        join_summary(
            points_df, groups_df.select("group").distinct(), ["group"], "left_semi"
        )
    )
    estimator = RobustCovariance(
        {name: min_scale for name, (_, min_scale) in FEATURES.items()}, rules.support
    )
    scored_df = estimator.distances(
        join_summary(features_df, groups_df, ["scopes"]), estimator.fit(points_df)
    )
    scored_df = scored_df.withColumn(
        "distance", try_divide(col("distance") * n_words, n_words + rules.steady_words)
    )
    is_outlier = zeroifnull("distance") > estimator.cutoff(rules.confidence)
    return scored_df.withColumn("kept", ~(col("base_failed") | is_outlier))


def _scope_keys() -> Column:
    """Build a document's grouping keys, narrowest first: (language, source), language, and whole corpus."""
    language_key = xxhash64(isnull("lang"), "lang")
    return array(
        xxhash64(language_key, isnull("source"), "source"), language_key, lit(0)
    )


def _choose_groups(points_df: DataFrame, min_group_size: int) -> DataFrame:
    """For each ``scopes`` array, select the narrowest scope with at least ``min_group_size`` points as ``group``."""
    candidates_df = (
        points_df.groupBy("scopes")
        .count()
        .select("*", posexplode("scopes").alias("width", "group"))
    )
    eligible_df = (
        candidates_df.groupBy("group")
        .agg(F.sum("count").alias("points"))
        .filter(col("points") >= min_group_size)
    )
    candidates_df = join_summary(candidates_df, eligible_df, ["group"], "inner")
    return candidates_df.groupBy("scopes").agg(min_by("group", "width").alias("group"))
