"""Mix sources to target weights using Pareto order sampling (Rosén, 1997) in pure Spark SQL.

1. Allocate the word budget to sources by weight, redistributing any amount that exceeds a source's capacity.
2. Give each document one copy for every full pass over its source that fits in the source's target.
3. Convert the remaining target to inclusion probabilities proportional to document priority. Documents whose
   probability reaches 1 always get an extra copy.
4. Rank the other documents by random odds divided by inclusion odds, and select a fixed-size sample.
   Sampling is stratified by document size, so a fixed document count gives a nearly fixed word count.

Planning scans the texts once and never shuffles them. Ranks and running sums are computed in slices, so no source
has to be processed by a single task.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    explode,
    expr,
    floor,
    greatest,
    inline,
    least,
    lit,
    log2,
    nanvl,
    sequence,
    shiftrightunsigned,
    sort_array,
    struct,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from daicho.llm.decisions import build_join_key, join_decisions
from daicho.llm.words import word_count
from daicho.operators.joins import join_summary
from daicho.operators.ordered import with_rank, with_running_aggregates
from daicho.storage.scratch import materialize, materialize_measured

STRATA_PER_DOUBLING = 2
LOWEST_PRIORITY, HIGHEST_PRIORITY = 1e-12, 1e12


@dataclass(frozen=True)
class MixConfig:
    """Settings for a mix of ``share`` times the corpus word count, with at most ``most_copies`` copies per document.

    ``weights`` is either a mapping from source to weight (unlisted sources get 0) or a sequence assigned to sources
    round-robin, in code point order with nulls last. ``priority`` is a column name or SQL expression and defaults
    to the document's word count. Null or non-positive priorities are clamped to ``LOWEST_PRIORITY``.
    """

    weights: Mapping[str | None, float] | Sequence[float]
    share: float = 1.0
    most_copies: int = 1
    priority: str | None = None
    seed: int = 0


def plan_mix(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Compute the number of ``copies`` of each document to include in the mix.

    The result also has the document's ``source``, its ``size`` in words, the source's ``source_size`` and ``target``,
    ``expected_copies``, and the selected word count ``taken``. Null is treated as a separate source. Null or empty
    texts have size 0 and get no copies. Random draws depend only on the seed and the row, ties go to the lower
    ``doc_id``, and duplicate rows count as separate documents. Documents are never truncated, so a source dominated
    by one long text may miss its target by half that text's size. Other columns are ignored; empty input returns no rows.
    """
    return _compute_copy_counts(docs, config).select(
        "identity.doc_id",
        "source",
        "size",
        "source_size",
        "target",
        (col("whole") + col("probability")).alias("expected_copies"),
        "copies",
        (col("copies") * col("size")).alias("taken"),
    )


def mix_documents(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Replicate each row of ``docs`` by its copy count from ``plan_mix``, preserving all columns.

    Rows with the same ``doc_id``, source and text each get the maximum copy count among them.
    """
    copy_counts = materialize(
        _compute_copy_counts(docs, config)
        .filter("copies > 0")
        .groupBy("identity")
        .agg(F.max("copies").alias("copies"))
    )
    joined = join_decisions(
        docs, build_join_key(docs, "source", "text"), copy_counts, "inner"
    )
    return joined.select(
        docs["*"], explode(sequence(lit(1), copy_counts["copies"]))
    ).select(docs["*"])


def _compute_copy_counts(docs: DataFrame, config: MixConfig) -> DataFrame:
    join_key = build_join_key(docs, "source", "text")
    raw_priority = expr(config.priority or "0")
    doc_stats = docs.select(
        join_key, "source", word_count(docs["text"]), raw_priority
    ).toDF("identity", "source", "size", "given")
    priority = nanvl(
        col("given" if config.priority else "size").cast("double"), lit(0.0)
    )
    doc_stats, metrics = materialize_measured(
        doc_stats.select(
            "identity",
            "source",
            "size",
            least(
                greatest(priority, lit(LOWEST_PRIORITY)), lit(HIGHEST_PRIORITY)
            ).alias("priority"),
            # Non-null source key that sorts the null source last.
            coalesce(concat(lit("="), "source"), lit("null")).alias("pool"),
        ),
        {"words": F.sum("size")},
    )
    sources = materialize(
        _compute_source_targets(doc_stats, metrics["words"] or 0, config)
    )
    doc_probabilities = materialize(_add_sampling_probabilities(doc_stats, sources))
    needs_sampling = (col("probability") > 0) & (col("probability") < 1)
    deterministic_docs = doc_probabilities.filter(~needs_sampling).withColumn(
        "drawn", col("probability") == 1
    )
    decisions = deterministic_docs.unionByName(
        _sample_extra_copies(doc_probabilities.filter(needs_sampling), config.seed)
    )
    return decisions.withColumn("copies", col("whole") + col("drawn").cast("long"))


def _compute_source_targets(
    doc_stats: DataFrame, total_words: int, config: MixConfig
) -> DataFrame:
    sources = doc_stats.groupBy("pool", "source").agg(
        F.sum("size").alias("source_size")
    )
    if isinstance(config.weights, Mapping):
        weight_cases = (
            when(col("source").eqNullSafe(name), float(value))
            for name, value in config.weights.items()
        )
        weight = coalesce(*weight_cases, lit(0.0))
    else:
        sources = with_rank(
            sources.withColumn("corpus", lit(0)), ["corpus"], ["pool"], "place"
        )
        weight = lit([float(value) for value in config.weights])[
            (col("place") - 1) % len(config.weights)
        ]
    capacity = when(weight > 0, config.most_copies * col("source_size")).otherwise(0)
    sources = sources.withColumns({"weight": weight, "room": capacity})
    sources, metrics = materialize_measured(sources, {"room": F.sum("room")})
    spare_capacity = (metrics["room"] or 0) - config.share * total_words
    level_row = _water_filling_levels(
        sources.withColumns({"pool": lit(0), "spare": lit(spare_capacity)})
    ).first()
    target = least(
        "room", greatest("weight", lit(0)) * (level_row["level"] if level_row else 0.0)
    )
    return sources.select("pool", "source_size", target.alias("target"))


def _add_sampling_probabilities(doc_stats: DataFrame, sources: DataFrame) -> DataFrame:
    """Add each document's base copy count (``whole``) and the ``probability`` of an extra copy."""
    base_copies = zeroifnull(floor(try_divide("target", "source_size")))
    sources = sources.withColumns(
        {
            "whole": base_copies,
            "spare": (base_copies + 1) * col("source_size") - col("target"),
        }
    )
    priority_groups = doc_stats.groupBy("pool", "priority").agg(
        F.sum("size").alias("room")
    )
    priority_groups = join_summary(
        priority_groups.withColumn("weight", col("priority") * col("room")),
        sources,
        ["pool"],
    )
    sources = materialize(
        sources.join(_water_filling_levels(priority_groups), "pool", "left")
    )
    has_words = (col("size") > 0).cast("int")
    probability = has_words * least(col("level") * col("priority"), lit(1.0))
    doc_probabilities = join_summary(doc_stats, sources, ["pool"]).withColumn(
        "probability", probability
    )
    return doc_probabilities.withColumn("whole", has_words * col("whole")).drop(
        "level", "spare", "priority"
    )


def _water_filling_levels(items: DataFrame) -> DataFrame:
    """Find the ``level`` per ``pool`` at which sum(min(room, level * weight)) leaves ``spare`` capacity unused.

    This is equivalent to allocating by weight and repeatedly redistributing the excess. Treating any prefix of the
    items, ordered by weight / room, as unsaturated gives a lower bound on the level; the largest bound is exact.
    """
    breakpoints = (
        items.filter("room > 0")
        .groupBy("pool", "spare", (col("weight") / col("room")).alias("pace"))
        .agg(F.sum("room").alias("room"), F.sum("weight").alias("weight"))
    )
    breakpoints = with_running_aggregates(
        breakpoints,
        ["pool"],
        ["pace"],
        sums={"more_room": col("room"), "more_weight": col("weight")},
    )
    return breakpoints.groupBy("pool").agg(
        expr("max((room + more_room - spare) / (weight + more_weight)) AS level")
    )


def _sample_extra_copies(candidates: DataFrame, seed: int) -> DataFrame:
    """Add a ``drawn`` flag marking the documents sampled for an extra copy."""

    def odds(probability: Column) -> Column:
        return probability / (1 - probability)

    uniform = (
        shiftrightunsigned(xxhash64(lit(seed), "identity.doc_id", "pool", "size"), 12)
        + 0.5
    ) / 2**52
    stratum = floor(STRATA_PER_DOUBLING * log2("size"))
    stratified = candidates.withColumns(
        {"stratum": stratum, "ranking": odds(uniform) / odds(col("probability"))}
    )
    ranked = with_rank(
        stratified, ["pool", "stratum"], ["ranking", "identity"], "place"
    )
    ranked = join_summary(
        ranked, _stratum_sample_sizes(stratified), ["pool", "stratum"]
    )
    return ranked.select(
        *candidates.columns, (col("place") <= col("sample_size")).alias("drawn")
    )


def _stratum_sample_sizes(candidates: DataFrame) -> DataFrame:
    """Round each stratum's expected sample size, carrying the rounding error in words to the next smaller stratum."""
    strata = candidates.groupBy("pool", "stratum").agg(
        count("*").alias("documents"),
        F.sum("probability").alias("expected"),
        F.sum(col("probability") * col("size")).alias("words"),
    )

    def allocate_stratum(acc: Column, stratum: Column) -> Column:
        target_words = acc["owed"] + stratum["words"]
        mean_words = stratum["words"] / stratum["expected"]
        # Round twice so floating-point summation order cannot change how an exact half is rounded.
        sample_size = greatest(
            least(
                F.round(F.round(target_words / mean_words, 6)).cast("long"),
                stratum["documents"],
            ),
            lit(0),
        )
        allocation = struct(
            stratum["stratum"].alias("stratum"), sample_size.alias("sample_size")
        )
        return struct(
            (target_words - sample_size * mean_words).alias("owed"),
            array_append(acc["sizes"], allocation).alias("sizes"),
        )

    acc_schema = (
        "struct<owed double, sizes array<struct<stratum long, sample_size long>>>"
    )
    initial_acc = struct(lit(0), array()).cast(acc_schema)
    # The collected list is small: a source has at most two strata per power of two.
    largest_first = sort_array(
        collect_list(struct("stratum", "documents", "expected", "words")), asc=False
    )
    sample_sizes = strata.groupBy("pool").agg(
        aggregate(largest_first, initial_acc, allocate_stratum)["sizes"].alias("sizes")
    )
    return sample_sizes.select("pool", inline("sizes"))
