"""Test upserts and deletes by key on a product catalog, independently of the address schema."""

from collections import Counter
from datetime import date
from itertools import product

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from daicho.operators.merge import (
    Order,
    compact_monthly_deltas,
    merge_delta,
    aggregate_changes,
)
from daicho.schemas import DATE, LONG, TEXT, Layout, TableSpec, optional
from daicho.storage.scratch import materialize
from tests.support import bag, get_executed_plan, create_df

PRICE_LAYOUT = Layout(key=("sku",), values=("price",))
CATALOG = TableSpec("catalog", optional(LONG, "id", "sku", "price", "run_id"))
PRICE_CHANGES = TableSpec(
    "changes",
    optional(DATE, "version_date")
    + optional(TEXT, "kind")
    + optional(LONG, "sku", "price"),
)
MONTHS = [date(2025, month, 1) for month in (8, 9, 10)]

# Cover every combination of a key's initial state (its prices) and monthly changes (added prices, delete flag).
INITIAL_PRICES = [(), (1,), (1, 1), (1, 2)]
MONTHLY_CHANGES = list(product([(), (1,), (2, 2), (1, 2)], [False, True]))
SCENARIOS = dict(
    enumerate(product(INITIAL_PRICES, product(MONTHLY_CHANGES, repeat=len(MONTHS))))
)


@pytest.fixture(scope="module")
def master(spark):
    sku_prices = [
        (sku, price)
        for sku, (initial_prices, _) in SCENARIOS.items()
        for price in initial_prices
    ]
    rows = [
        {"id": row_id, "sku": sku, "price": price, "run_id": 1}
        for row_id, (sku, price) in enumerate(sku_prices)
    ]
    return materialize(create_df(spark, CATALOG, rows))


@pytest.fixture(scope="module")
def delta(spark):
    rows = [
        {"version_date": month, "kind": kind, "sku": sku, "price": price}
        for sku, (_, monthly_changes) in SCENARIOS.items()
        for month, (added, deleted) in zip(MONTHS, monthly_changes, strict=True)
        for kind, price in [
            *(("add", price) for price in added),
            *[("del", 9)] * 2 * deleted,
        ]
    ]
    return materialize(
        aggregate_changes(create_df(spark, PRICE_CHANGES, rows), PRICE_LAYOUT)
    )


def expected_prices_after(num_months, order):
    result = Counter()
    for sku, (prices, monthly_changes) in SCENARIOS.items():
        for added, deleted in monthly_changes[:num_months]:
            if deleted and order is Order.DELETE_FIRST:
                prices = ()
            if len(set(added)) == 1:
                prices = added[:1] * max(1, len(prices))
            if deleted and order is Order.ADD_FIRST:
                prices = ()
        result.update((sku, price) for price in prices)
    return result


def apply_monthly_delta(master, delta, month, order, run_id=None):
    monthly_delta_df = delta.filter(col("version_date") == month)
    merged_df = merge_delta(
        master, monthly_delta_df, order, run_id=run_id, layout=PRICE_LAYOUT
    )
    return merged_df.filter("NOT deleted").select(*CATALOG.columns)


@pytest.mark.parametrize("order", Order)
def test_sequential_merges_are_correct_and_idempotent(master, delta, order):
    for months_applied, month in enumerate(MONTHS, start=1):
        master = materialize(apply_monthly_delta(master, delta, month, order))
        assert bag(master.select("sku", "price")) == expected_prices_after(
            months_applied, order
        )
        assert bag(apply_monthly_delta(master, delta, month, order)) == bag(master)


@pytest.mark.parametrize("order", Order)
def test_compacted_backlog_matches_sequential_merges(master, delta, order):
    merged_df = merge_delta(
        master,
        compact_monthly_deltas(delta, order, PRICE_LAYOUT),
        Order.DELETE_FIRST,
        layout=PRICE_LAYOUT,
    )
    assert bag(
        merged_df.filter("NOT deleted").select("sku", "price")
    ) == expected_prices_after(len(MONTHS), order)


def test_only_changed_rows_get_new_run_id(master, delta):
    original_prices = {row.id: row.price for row in master.collect()}
    for row in apply_monthly_delta(
        master, delta, MONTHS[0], Order.ADD_FIRST, run_id=2
    ).collect():
        assert row.run_id == (1 if original_prices.get(row.id) == row.price else 2)


def test_small_delta_does_not_shuffle_master(spark, delta):
    large_master_df = spark.range(0, 3_000_000).selectExpr(
        "id", "id AS sku", "1L AS price", "1L AS run_id"
    )
    totals_df = apply_monthly_delta(
        large_master_df, delta, MONTHS[0], Order.ADD_FIRST
    ).agg(F.sum("price"))
    assert "SortMergeJoin" not in get_executed_plan(totals_df)
