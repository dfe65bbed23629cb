"""Aggregate views of the master table by postal code and by area."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_distinct, expr, when

from daicho.functions.text import concat_sorted_distinct
from daicho.operators.components import connected_components
from daicho.operators.joins import join_summary
from daicho.schemas import KEY_COLUMNS, TOWN_COLUMNS, TOWN_FIRST_COLUMNS
from daicho.storage.scratch import materialize


def build_directory(master: DataFrame) -> DataFrame:
    """Return one row per postal code, with the address fields a form can autofill from the code alone."""

    def has_single_value(column: str) -> Column:
        return F.min(column) == F.max(column)

    return (
        master.groupBy(*KEY_COLUMNS)
        .count()
        .groupBy("postal_code")
        .agg(
            when(has_single_value("prefecture"), F.min("prefecture")).alias(
                "prefecture"
            ),
            when(
                has_single_value("prefecture") & has_single_value("city"), F.min("city")
            ).alias("city"),
            F.sum("count").alias("row_count"),
            count("*").alias("town_count"),
            concat_sorted_distinct(col("town"), "|").alias("towns"),
        )
    )


def roll_up_areas(master: DataFrame) -> DataFrame:
    """Count rows, postal codes and towns per city, per prefecture and in total.

    Towns and codes are pre-aggregated separately, so the grouping sets expand those rows rather than the full master.
    """
    towns = (
        master.groupBy(*TOWN_COLUMNS).agg(count("*").alias("town_rows")).drop("town")
    )
    codes = master.select("prefecture", "city", "postal_code").distinct()
    preaggregated = towns.unionByName(codes, allowMissingColumns=True)
    counts = [
        expr("coalesce(sum(town_rows), 0) AS row_count"),
        count_distinct("postal_code").alias("code_count"),
        count("town_rows").alias("town_count"),
    ]
    areas = preaggregated.groupingSets(
        [["prefecture", "city"], ["prefecture"]], "prefecture", "city"
    ).agg(*counts)
    level = "CASE WHEN prefecture IS NULL THEN 'total' WHEN city IS NULL THEN 'prefecture' ELSE 'city' END"
    return areas.unionByName(
        preaggregated.agg(*counts), allowMissingColumns=True
    ).selectExpr(f"{level} AS level", "*")


def cluster_codes(master: DataFrame) -> DataFrame:
    """Cluster postal codes that are transitively connected by shared towns.

    Each of a town's codes is linked only to the town's smallest code, which yields the same connected
    components as linking all pairs. The town is counted under that smallest code.
    """
    pairs = master.select(*KEY_COLUMNS).distinct()
    anchors = pairs.groupBy(*TOWN_FIRST_COLUMNS).agg(
        F.min("postal_code").alias("anchor")
    )
    edges = materialize(
        join_summary(pairs, anchors, TOWN_FIRST_COLUMNS, "inner")
        .groupBy("postal_code", "anchor")
        .count()
    )
    components = connected_components(
        edges.filter("postal_code != anchor").select("anchor", "postal_code")
    )
    codes = (
        edges.groupBy("postal_code")
        .agg(expr("sum(IF(postal_code = anchor, count, 0)) AS towns"))
        .join(
            components.withColumnRenamed("node", "postal_code"), "postal_code", "left"
        )
        .withColumn("component", coalesce("component", "postal_code"))
    )
    clusters = codes.groupBy("component").agg(
        F.min("postal_code").alias("cluster_code"),
        count("*").alias("cluster_codes"),
        F.sum("towns").alias("cluster_towns"),
    )
    return join_summary(codes, clusters, ["component"], "inner").drop(
        "component", "towns"
    )
