"""Trace the successors of postal codes and cities. The feed records a transition as a del and an add in the same month."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, collect_list, count, struct, when

from daicho.functions.text import concat_sorted_distinct
from daicho.functions.update_codes import MUNICIPAL_REORGANISATION
from daicho.operators.joins import join_summary
from daicho.schemas import ADD, DEL, TOWN_COLUMNS, TOWN_FIRST_COLUMNS
from daicho.storage.scratch import materialize_measured


def find_renumbered_towns(changes: DataFrame) -> DataFrame:
    """Return towns that had some postal codes removed and others added in the same month."""
    changed_codes = (
        changes.groupBy("version_date", *TOWN_COLUMNS, "zip_code7")
        .agg(
            bool_or(col("kind") == DEL).alias("lost"),
            bool_or(col("kind") == ADD).alias("gained"),
        )
        .filter("lost != gained")
    )
    return (
        changed_codes.groupBy("version_date", *TOWN_COLUMNS)
        .agg(
            concat_sorted_distinct(when(col("lost"), col("zip_code7")), ",").alias(
                "old_codes"
            ),
            concat_sorted_distinct(when(col("gained"), col("zip_code7")), ",").alias(
                "new_codes"
            ),
            (count("*") == 2).alias("one_to_one"),
            (bool_or("lost") & bool_or("gained")).alias("renumbered"),
        )
        .filter("renumbered")
        .drop("renumbered")
    )


def trace_postal_codes(changes: DataFrame) -> DataFrame:
    """Return each replaced postal code with its immediate successor and its final one after later renumberings."""
    return resolve_transition_chains(
        find_transitions(changes, TOWN_FIRST_COLUMNS, "zip_code7")
    ).selectExpr(
        "version_date",
        "old AS old_code",
        "next AS next_code",
        "final AS final_code",
        "final_date",
        "hops",
    )


def trace_cities(changes: DataFrame) -> DataFrame:
    """Return each renamed or merged city with its immediate successor and its final one after later reorganisations."""
    reorganisations = changes.filter(col("update_reason") == MUNICIPAL_REORGANISATION)
    transitions = find_transitions(
        reorganisations, ["zip_code7", "town"], "city", scope=["prefecture"]
    )
    return resolve_transition_chains(transitions, scope=["prefecture"]).selectExpr(
        "version_date",
        "prefecture",
        "old AS old_city",
        "next AS next_city",
        "final AS final_city",
        "hops",
    )


def find_transitions(
    changes: DataFrame,
    entity_keys: Sequence[str],
    value_column: str,
    scope: Sequence[str] = (),
) -> DataFrame:
    """Map each ``old`` value to the ``next`` value that the most entities changed to, per month and ``scope``.

    An entity, identified by ``entity_keys``, is counted only if all its del rows share one value of
    ``value_column`` and all its add rows share a different one. Ties are broken by the smallest value.
    """

    def get_unique_value(kind: str) -> Column:
        value = when(col("kind") == kind, col(value_column))
        return when(F.min(value) == F.max(value), F.min(value))

    most_frequent_successor = F.min(struct((-col("count")).alias("rank"), "next"))[
        "next"
    ]
    return (
        changes.groupBy(*entity_keys, *scope, "version_date")
        .agg(get_unique_value(DEL).alias("old"), get_unique_value(ADD).alias("next"))
        .filter("old != next")
        .groupBy("version_date", *scope, "old", "next")
        .count()
        .groupBy("version_date", *scope, "old")
        .agg(most_frequent_successor.alias("next"))
    )


def resolve_transition_chains(
    transitions: DataFrame, scope: Sequence[str] = ()
) -> DataFrame:
    """Add the ``final`` value, ``final_date`` and ``hops`` of the chain starting at each transition.

    A chain continues with its current value's transition in the earliest later month. Each iteration
    joins every unresolved chain to its continuation, doubling the distance covered (pointer jumping).
    Months strictly increase, so the loop terminates even if a chain revisits an earlier value.
    """
    outgoing_months = transitions.groupBy(*scope, col("old").alias("next")).agg(
        collect_list("version_date").alias("months")
    )
    chains = join_summary(transitions, outgoing_months, ["next", *scope]).selectExpr(
        *transitions.columns,
        "next AS final",
        "version_date AS final_date",
        "1 AS hops",
        "array_min(filter(months, month -> month > version_date)) AS goes_on",
    )
    resolved_chains = None
    while True:
        chains, metrics = materialize_measured(chains, {"unfinished": count("goes_on")})
        all_chains = (
            chains if resolved_chains is None else resolved_chains.unionByName(chains)
        )
        if not metrics["unfinished"]:
            return all_chains.drop("goes_on")
        resolved_chains = all_chains.filter("goes_on IS NULL")
        continuations = all_chains.selectExpr(
            *scope,
            "struct(final, final_date, hops, goes_on) AS rest",
            "old AS final",
            "version_date AS goes_on",
        )
        chains = chains.join(continuations, [*scope, "final", "goes_on"]).selectExpr(
            *transitions.columns,
            "rest.final",
            "rest.final_date",
            "hops + rest.hops AS hops",
            "rest.goes_on",
        )
