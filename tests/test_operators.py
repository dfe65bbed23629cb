"""Test that the generic operators return exact results and distribute hot keys across tasks."""

import random
from collections import Counter, defaultdict
from datetime import date, datetime, timedelta

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    expr,
    lit,
    row_number,
    spark_partition_id,
)

from daicho.operators import components, ids
from daicho.operators.joins import (
    count_matching,
    join_nested,
    join_salted,
    join_summary,
    join_tiled,
)
from daicho.operators.layout import (
    range_partition_by_key,
    postal_code_prefix,
    build_prefix_filter,
)
from daicho.operators.ledger import list_run_files, search_runs
from daicho.operators.ordered import (
    slice_by_position,
    with_rank,
    with_running_aggregates,
)
from daicho.operators.quality import enforce_schema
from daicho.operators.successors import resolve_transition_chains
from daicho.schemas import ADDRESS_COLUMNS, FILES, LANDED, RUNS
from daicho.sources.tables import read_table, read_tables
from tests.support import bag, get_executed_plan

# Small test data would otherwise be broadcast or coalesced into one partition, masking partitioning and skew bugs.
LARGE_TABLE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


@pytest.fixture
def skewed(spark, settings):
    settings(LARGE_TABLE_CONF)
    return spark.range(0, 60_000, 1, 12).selectExpr(
        "id",
        "IF(id % 3 > 0, 'hot', string(id % 500)) AS source",
        "abs(hash(id)) % 4 AS moment",
        "nullif(abs(hash(id, 1)) % 1000, 7) AS amount",
    )


def max_partition_fraction(df):
    sizes = [size for _, size in df.groupBy(spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


@pytest.mark.parametrize("sliced", ["by_sampling", "by_position"])
def test_running_aggregates_match_window_functions(skewed, sliced):
    order_by, slices = (
        ([desc("moment"), "id"], None)
        if sliced == "by_sampling"
        else (["id"], slice_by_position("id"))
    )
    amount = col("amount")
    preceding_window = (
        Window.partitionBy("source")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    expected_df = skewed.select(
        "*",
        coalesce(F.sum(amount).over(preceding_window), lit(0)),
        F.max(amount).over(preceding_window),
    )
    result_df = with_running_aggregates(
        skewed,
        ["source"],
        order_by,
        sums={"total": amount},
        maxima={"peak": amount},
        slices=slices,
    )
    assert bag(result_df) == bag(expected_df)
    assert (
        max_partition_fraction(result_df.filter("source = 'hot' AND total >= 0")) < 0.7
    )


def test_with_rank_matches_row_number_per_group(skewed):
    expected_df = skewed.withColumn(
        "place", row_number().over(Window.partitionBy("source").orderBy("moment", "id"))
    )
    assert bag(with_rank(skewed, ["source"], ["moment", "id"], "place")) == bag(
        expected_df
    )


def test_join_summary_allows_aqe_to_split_skewed_partitions(skewed, settings):
    settings(
        {
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        }
    )
    totals_df = skewed.groupBy("source").count()
    baseline_df = skewed.join(totals_df, "source", "left")
    joined_df = join_summary(skewed, totals_df, ["source"])
    assert "skew=true" not in get_executed_plan(baseline_df)
    assert "skew=true" in get_executed_plan(joined_df)
    assert bag(joined_df) == bag(baseline_df)


@pytest.mark.parametrize("hot_value", ["'hot'", "NULL"])
def test_salted_join_matches_left_join_and_mitigates_skew_without_tuning(
    skewed, hot_value
):
    df = skewed.withColumn("source", expr(f"IF(source = 'hot', {hot_value}, source)"))
    totals_df = df.groupBy("source").count().filter("source != '3'")
    joined_df = join_salted(df, totals_df, ["source"], "id")
    assert bag(joined_df) == bag(df.join(totals_df, "source", "left"))
    assert max_partition_fraction(joined_df.filter("count > 0 OR count IS NULL")) < 0.3


@pytest.mark.parametrize("hot_value", ["'hot'", "NULL"])
def test_nested_join_matches_two_left_joins_and_mitigates_skew_in_both(
    skewed, hot_value
):
    df = skewed.selectExpr(
        "id",
        f"IF(source = 'hot', {hot_value}, source) AS source",
        "IF(id % 7 < 5, 0, nullif(id % 500, 1)) AS part",
    )
    join_keys = ["source", "part"]
    totals_df = df.groupBy("source").count().filter("source IS DISTINCT FROM '3'")
    first_ids_df = (
        df.groupBy(*join_keys)
        .agg(F.min("id").alias("first_id"))
        .filter("part IS DISTINCT FROM 2")
    )
    joined_df = join_nested(df, totals_df, ["source"], first_ids_df, join_keys, "id")
    assert bag(joined_df) == bag(
        df.join(totals_df, "source", "left")
        .join(first_ids_df, join_keys, "left")
        .select(*joined_df.columns)
    )
    assert max_partition_fraction(joined_df.filter("count > 0 OR count IS NULL")) < 0.3


def test_prefix_filter_matches_requested_prefixes_with_few_false_positives(spark):
    codes_df = spark.range(10_000).selectExpr(
        "concat(lpad(string(id), 4, '0'), '𠮷00') AS postal_code"
    )
    codes_df = codes_df.withColumn("area", postal_code_prefix())
    for prefixes, max_matches in [([], 0), ([9, 10, 999], 3), (range(0, 400, 2), 400)]:
        matched_prefixes = {
            row.area for row in codes_df.filter(build_prefix_filter(prefixes)).collect()
        }
        assert (
            matched_prefixes >= set(prefixes) and len(matched_prefixes) <= max_matches
        )
    prefix_by_malformed_code = {
        "": -1,
        " 001": -1,
        "12": 119,
        "12-4567": 119,
        "12A4567": 129,
        "1": 99,
        "０010001": 999,
    }
    for code, prefix in prefix_by_malformed_code.items():
        single_code_df = spark.sql("SELECT :code AS postal_code", {"code": code})
        assert single_code_df.filter(build_prefix_filter([prefix])).select(
            postal_code_prefix()
        ).collect() == [(prefix,)]


def test_join_summary_preserves_and_distributes_null_key_rows(skewed):
    df = skewed.withColumn("source", expr("nullif(source, 'hot')"))
    joined_df = join_summary(df, df.groupBy("source").count(), ["source"])
    assert joined_df.filter("count IS NULL").count() == 40_000
    assert max_partition_fraction(joined_df.filter("count IS NULL")) < 0.5


def test_count_matching_filters_before_shuffle_for_small_key_set(spark):
    df = spark.range(100_000).selectExpr("id % 1000 AS code")
    counts_df = count_matching(df, ["code"], spark.range(3).toDF("code"), "rows")
    plan = get_executed_plan(counts_df)
    assert plan.index("Exchange hashpartitioning") < plan.index("BroadcastHashJoin")
    assert bag(counts_df) == Counter([(0, 100), (1, 100), (2, 100)])


def test_tiled_join_matches_left_join_and_balances_output_partitions(spark, settings):
    settings(LARGE_TABLE_CONF)
    left_df = spark.range(600).selectExpr(
        "IF(id < 300, 0, id % 50) AS code", "id AS asked"
    )
    right_df = spark.range(200).selectExpr(
        "IF(id < 100, 0, id % 40) AS code", "id AS held"
    )
    key_counts_df = left_df.groupBy("code").agg(count("*").alias("left_rows"))
    key_counts_df = key_counts_df.join(
        right_df.groupBy("code").agg(count("*").alias("right_rows")), "code"
    )
    joined_df = join_tiled(left_df, right_df, "code", key_counts_df)
    assert bag(joined_df) == bag(left_df.join(right_df, "code", "left"))
    assert max_partition_fraction(joined_df) < 0.25


def test_bucketed_ids_are_unique_nearly_dense_and_independent_of_partitioning(skewed):
    def assign_ids(df):
        return bag(
            df.select(
                ids.generate_bucketed_id(["id"], last_id=1000, expected_rows=60_000),
                "id",
            )
        )

    generated_ids = {new_id for new_id, _ in assign_ids(skewed)}
    assert (len(generated_ids), min(generated_ids)) == (60_000, 1001)
    assert max(generated_ids) < 1000 + 60_000 * 1.05
    assert assign_ids(skewed.repartition(5, "amount")) == assign_ids(skewed)


def test_duplicate_rows_span_multiple_partitions_and_get_unique_ids(skewed):
    partitioned_df = range_partition_by_key(
        skewed.selectExpr(*(f"source AS {name}" for name in ADDRESS_COLUMNS)), files=6
    )
    generated_ids = {
        new_id
        for (new_id,) in bag(
            partitioned_df.select(
                ids.generate_positional_id(last_id=1000, partitions=6)
            )
        )
    }
    assert (len(generated_ids), min(generated_ids)) == (60_000, 1001)
    assert max_partition_fraction(partitioned_df) < 0.3


def test_connected_components_handles_long_chains_and_hubs_across_partitions(
    spark, settings
):
    settings(LARGE_TABLE_CONF)
    nodes = [
        f"{number:05d}" for number in random.Random(5).sample(range(100_000), 4000)
    ]
    chain = nodes[:2000]
    spokes = nodes[2000:3500]
    ring = nodes[3500:3600]
    pairs = nodes[3600:]
    edges = [
        *zip(chain, chain[1:]),
        *((spoke, max(spokes)) for spoke in spokes),
        *zip(ring, ring[1:] + ring[:1]),
        *zip(pairs[::2], pairs[1::2]),
    ]
    nodes_by_component = defaultdict(list)
    for node, component in components.connected_components(
        spark.createDataFrame(edges * 2)
    ).collect():
        nodes_by_component[component].append(node)
    expected = [chain, spokes, ring, *zip(pairs[::2], pairs[1::2])]
    assert sorted(map(sorted, nodes_by_component.values())) == sorted(
        map(sorted, expected)
    )


def test_star_graphs_with_ranked_hubs_converge_in_one_iteration(
    spark, settings, monkeypatch
):
    settings(LARGE_TABLE_CONF)
    monkeypatch.setattr(components, "count", lambda: [0])
    components_df = components.connected_components(
        spark.range(3, 3000).selectExpr("id", "id % 3"), rank=col
    )
    assert bag(components_df) == Counter((node, node % 3) for node in range(3000))


def test_resolves_long_transition_chains_with_cycles(spark):
    days = [date(2020, 1, 1) + timedelta(days=day) for day in range(37)]
    transitions = [
        (day, "abc"[hop % 3], "abc"[(hop + 1) % 3]) for hop, day in enumerate(days)
    ]
    same_day_transition = (days[-1], "x", "a")
    resolved_df = resolve_transition_chains(
        spark.createDataFrame(
            [*transitions, same_day_transition],
            "version_date date, old string, next string",
        )
    )
    expected = [
        (*transition, "b", days[-1], len(transitions) - hop)
        for hop, transition in enumerate(transitions)
    ]
    assert bag(resolved_df) == Counter(
        [*expected, (*same_day_transition, "a", days[-1], 1)]
    )


def test_enforce_schema_applies_defaults_to_missing_columns_but_not_nulls(spark):
    input_df = spark.sql("VALUES ('01901', '0010001'), ('01901', NULL)").toDF(
        "local_government_code", "zip_code7"
    )
    validated_df = enforce_schema(input_df, LANDED).select(
        "zip_code7", "town", "is_chome", "violations"
    )
    assert bag(validated_df) == Counter(
        [("0010001", "", False, ""), (None, "", False, "null_zip_code7")]
    )
    with pytest.raises(ValueError, match="no default for local_government_code"):
        enforce_schema(input_df.drop("local_government_code"), LANDED)


def test_search_runs_filters_are_optional(spark, awkward):
    runs_df = read_table(spark, awkward.path, RUNS)
    rows = awkward.rows(RUNS)
    until = datetime(2024, 1, 1)
    assert search_runs(runs_df).count() == sum(
        row["started_at"] is not None for row in rows
    )
    assert search_runs(runs_df, source="north", until=until).count() == sum(
        row["source_system"] == "north" and (row["started_at"] or until) < until
        for row in rows
    )


def test_list_run_files_filters_by_file_name(spark, awkward):
    runs_df, files_df = read_tables(spark, awkward.path, RUNS, FILES)
    assert bag(list_run_files(runs_df, files_df, "a.zip")) == bag(
        list_run_files(runs_df, files_df).filter("file_name = 'a.zip'")
    )
