"""Tests for scans, shuffles and broadcasts in the physical query plans."""

import re

import pytest

from tallyhouse.cli import get_available_queries
from tallyhouse.queries import sql, storage
from tests.support import get_physical_plan, settings

QUERIES = get_available_queries()
REPORTS = [
    name
    for name in sql.names()
    if name in QUERIES and QUERIES[name].__module__ != storage.__name__
]


@pytest.fixture
def plan_of(spark, sample_tables):
    """Yield a function that returns a query's physical plan with automatic broadcast joins disabled."""
    with settings(
        spark,
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.maxMetadataStringLength": 2_000,
        },
    ):
        yield lambda name: get_physical_plan(QUERIES[name](spark, sample_tables))


@pytest.mark.parametrize("name", REPORTS)
def test_reports_avoid_cross_joins_and_python_udfs(plan_of, name):
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|EvalPython|InPandas|InArrow", plan_of(name)
    )


@pytest.mark.parametrize(
    ("name", "shuffles"),
    [
        ("dim_customers", 1),
        ("amazon_settlement_wide", 1),
        ("first_purchase", 1),
        ("repeat_purchase_rate", 2),
        ("monthly_gmv", 3),
        ("daily_sales_summary", 3),
    ],
)
def test_shuffle_count(plan_of, name, shuffles):
    assert plan_of(name).count("Exchange hashpartitioning") == shuffles


def test_fact_orders_shuffles_only_amazon_reports_after_partial_deduplication(plan_of):
    plan = plan_of("fact_orders")
    shuffle_keys = set(re.findall(r"hashpartitioning\((\w+)", plan))
    assert shuffle_keys == {"amazon_order_id", "lineitem_sku", "sku", "sku_id"}
    assert plan.count("BroadcastHashJoin") == 3 and "SortMergeJoin" not in plan
    assert re.search(r"WindowGroupLimit .* Partial", plan)


def test_scan_uses_column_pruning_and_predicate_pushdown(plan_of):
    plan = plan_of("first_purchase")
    assert re.findall(r"ReadSchema: struct<(.*)>", plan) == [
        "email:string,financial_status:string,paid_at:string"
    ]
    assert "Not(EqualTo(financial_status,voided))" in plan


@pytest.mark.parametrize("name", ["daily_sales_summary", "customer_cohort", "top_skus"])
def test_date_is_parsed_once(plan_of, name):
    assert plan_of(name).count("RLIKE(paid_at") == 1


def test_platform_filter_prunes_scans_of_other_platforms(plan_of):
    assert "amazon_orders" not in plan_of("product_ranking_slice")
