"""Test the marts against hand-calculated results for a small set of orders."""

from datetime import date
from decimal import Decimal

import pytest

from tallyhouse.operators import cleaning, dashboards, kpis, marts, star, trends
from tallyhouse.operators.catalogue import find_ambiguous_skus
from tallyhouse.operators.expectations import RuleLookup, Rule, check_expectations
from tallyhouse.operators.filters import reporting_slice
from tallyhouse.operators.quality import dropped_report_review, table_row_counts
from tallyhouse.plans.lineage import Lineage
from tallyhouse.sources.tables import product_master
from tests.support import (
    assert_same_rows,
    get_physical_plan,
    records,
    collect_tuples,
    write_tables,
)


@pytest.fixture(scope="module")
def example(spark, tmp_path_factory):
    input_dir = write_tables(
        tmp_path_factory.mktemp("example"),
        product_master=records(
            "product_id shopify_sku amazon_sku tiktok_sku base_price_usd",
            ("P1", "s-a", "A-A", "T-A", 20),
            ("P2", "s-b", "A-B", "T-B", 50),
        ),
        shopify_orders=records(
            "order_name email financial_status paid_at lineitem_sku lineitem_quantity subtotal discount_amount total",
            (
                "#1",
                "a@example.com",
                "paid",
                "2025-01-15T10:00:00-05:00",
                "s-a",
                2,
                40,
                4,
                44,
            ),
            (
                "#1",
                "a@example.com",
                "paid",
                "2025-01-15T10:00:00-05:00",
                "s-b",
                1,
                50,
                5,
                49,
            ),
            (
                "#2",
                "a@example.com",
                "paid",
                "2025-02-28T22:00:00-08:00",
                "s-a",
                1,
                20,
                0,
                22,
            ),
            (
                "#3",
                "b@example.com",
                "paid",
                "2025-01-15T12:00:00-06:00",
                "s-a",
                1,
                20,
                0,
                21,
            ),
            ("#4", None, "paid", "2025-12-31T20:00:00-08:00", "s-b", 1, 50, 0, 54),
            ("#5", "c@example.com", "refunded", None, "s-a", 1, 20, 0, 21),
            ("#6", "d@example.com", "voided", None, "s-a", 1, 20, 0, 21),
        ),
        amazon_orders=records(
            "amazon_order_id purchase_date order_status sku quantity item_price item_tax shipping_price",
            ("A1", "2025-01-10T08:00:00+00:00", "Shipped", "A-A", 1, 20, 2, 4),
            ("A1", "2025-02-10T08:00:00+00:00", "Shipped", "A-B", 1, 50, 4, 0),
            ("A2", "2025-01-10T09:00:00+00:00", "Cancelled", "A-A", 2, 40, 3, 0),
        ),
        amazon_settlement=records(
            "settlement_id order_id sku amount_description amount",
            (10000000001, "A1", "A-A", "Principal", 20),
            (10000000001, "A1", "A-A", "Tax", 2),
            (10000000001, "A1", "A-A", "Shipping", 4),
            (10000000001, "A1", "A-A", "Commission", -3),
            (10000000001, "A1", "A-A", "FBAPerUnitFulfillmentFee", "-4.50"),
            (10000000001, "A1", "A-B", "Principal", 50),
            (10000000001, "A1", "A-B", "Tax", 4),
            (10000000001, "A1", "A-B", "Commission", "-7.50"),
        ),
        tiktok_orders=records(
            "order_id order_date sku_id quantity currency gross_sales seller_discount net_sales transaction_fee "
            "referral_fee affiliate_creator affiliate_commission settlement_amount",
            (
                "T1",
                "01/20/2025",
                "T-A",
                1,
                "USD",
                20,
                0,
                20,
                "-0.40",
                "-1.00",
                "creator_1",
                -3,
                "15.60",
            ),
            (
                "T2",
                "01/20/2025",
                None,
                1,
                "CAD",
                50,
                5,
                45,
                "-0.90",
                "-2.25",
                None,
                0,
                "41.85",
            ),
        ),
        tiktok_adjustments=records(
            "adjustment_id adjustment_date related_order_id adjustment_type adjustment_amount currency",
            ("J1", "02/01/2025", "T1", "Refund", -10, "USD"),
        ),
    )
    return Lineage.from_folder(spark, input_dir)


def format_sorted_rows(df):
    return sorted(" ".join(map(str, row)) for row in collect_tuples(df))


def test_table_row_counts(example):
    tables = {
        name: getattr(example, name)
        for name in ("fact_orders", "fact_financials", "dim_customers")
    }
    assert format_sorted_rows(table_row_counts(tables)) == [
        "dim_customers 3",
        "fact_financials 10",
        "fact_orders 10",
    ]


def test_currency_conversion_rounds_each_amount_independently(example):
    amount_cols = [
        "gross_sales",
        "seller_discount",
        "net_sales",
        "transaction_fee",
        "referral_fee",
        "settlement_amount",
    ]
    converted_df = example.clean_tiktok.filter("order_id = 'T2'").select(
        "currency", "original_currency", *amount_cols
    )
    assert format_sorted_rows(converted_df) == [
        "USD CAD 37.00 3.70 33.30 -0.67 -1.67 30.97"
    ]


def test_daily_sales_are_grouped_by_utc_date(example):
    assert format_sorted_rows(example.daily_sales_summary) == [
        "2025-01-10 Amazon 2 2 60.00 0.00 69.00 30.00 3 2025-01",
        "2025-01-15 Shopify 3 2 110.00 9.00 114.00 36.67 4 2025-01",
        "2025-01-20 TikTok 2 2 57.00 3.70 46.57 28.50 2 2025-01",
        "2025-03-01 Shopify 1 1 20.00 0.00 22.00 20.00 1 2025-03",
        "2026-01-01 Shopify 1 1 50.00 0.00 54.00 50.00 1 2026-01",
    ]


def test_product_performance(example):
    assert format_sorted_rows(
        example.product_performance.drop("product_name", "category", "base_price_usd")
    ) == [
        "P1 Amazon 2025-01 2 3 60.00 30.00 1 50.0",
        "P1 Shopify 2025-01 2 3 60.00 30.00 0 0.0",
        "P1 Shopify 2025-03 1 1 20.00 20.00 0 0.0",
        "P1 Shopify None 1 1 20.00 20.00 0 0.0",
        "P1 TikTok 2025-01 1 1 20.00 20.00 0 0.0",
        "P2 Shopify 2025-01 1 1 50.00 50.00 0 0.0",
        "P2 Shopify 2026-01 1 1 50.00 50.00 0 0.0",
    ]


def test_undated_refunds_are_counted_when_enabled(example):
    mart_df = marts.product_performance(
        example.fact_orders, example.dim_products, count_undated_refunds=True
    )
    assert format_sorted_rows(
        mart_df.filter("order_month IS NULL").select("refund_count", "refund_rate")
    ) == ["1 100.0"]


def test_channel_analysis_uses_deduplicated_order_date_for_settled_items(example):
    assert format_sorted_rows(example.channel_analysis) == [
        "Amazon 2025-01 2 70.00 -10.50 -4.50 0.00 59.00 -15.00 21.43 84.29",
        "Shopify 2025-01 3 110.00 0.00 0.00 0.00 110.00 0.00 0.0 100.0",
        "Shopify 2025-03 1 20.00 0.00 0.00 0.00 20.00 0.00 0.0 100.0",
        "Shopify 2026-01 1 50.00 0.00 0.00 0.00 50.00 0.00 0.0 100.0",
        "TikTok 2025-01 2 53.30 -3.74 0.00 -3.00 46.57 -6.74 12.65 87.37",
    ]


def test_customer_cohort_omits_months_without_active_customers(example):
    assert format_sorted_rows(example.customer_cohort) == [
        "2025-01 0 2 3 110.00 2 100.0",
        "2025-01 2 1 1 20.00 2 50.0",
    ]


def test_net_revenue_at_total_grain(example):
    revenue_df = kpis.net_revenue(
        example.fact_orders,
        example.fact_financials,
        example.adjusted_tiktok_orders,
        ["total"],
    )
    assert format_sorted_rows(revenue_df) == [
        "total all Amazon 60.00 -10.50 -4.50 0.00 -40.00 5.00",
        "total all Shopify 200.00 0.00 0.00 0.00 -20.00 180.00",
        "total all TikTok 57.00 -3.74 0.00 -3.00 -10.00 40.26",
    ]


def test_kpis_support_filters_grains_and_extra_grouping_keys(example):
    order_lines_df = reporting_slice(
        example.fact_orders, date(2025, 1, 1), date(2026, 1, 1), ["Shopify"]
    )
    assert format_sorted_rows(
        kpis.gmv(order_lines_df, ["quarter"], by=["product_id"]).filter(
            "platform = 'All'"
        )
    ) == [
        "quarter 2025-Q1 All P1 3 80.00",
        "quarter 2025-Q1 All P2 1 50.00",
    ]
    yearly_aov_df = kpis.average_order_value(order_lines_df, "year")
    assert format_sorted_rows(yearly_aov_df) == [
        "2025 All 3 136.00 45.33",
        "2025 Shopify 3 136.00 45.33",
    ]
    with pytest.raises(ValueError, match="fortnight"):
        kpis.average_order_value(order_lines_df, "fortnight")


@pytest.mark.parametrize(
    ("options", "kept"),
    [
        ({}, ["A1 A-A", "A2 A-A"]),
        ({"keep": "latest"}, ["A1 A-B", "A2 A-A"]),
        ({"keys": ["amazon_order_id", "sku"]}, ["A1 A-A", "A1 A-B", "A2 A-A"]),
    ],
)
def test_dedup_orders_respects_keep_and_keys_options(example, options, kept):
    orders_df = cleaning.parse_iso_timestamp(
        example.raw("amazon_orders"), "purchase_date"
    )
    assert (
        format_sorted_rows(
            cleaning.dedup_orders(orders_df, **options).select("amazon_order_id", "sku")
        )
        == kept
    )


def test_weekly_grain_starts_on_monday(example):
    weekly_gmv_df = kpis.gmv(example.fact_orders, ["week"]).filter("platform = 'All'")
    assert format_sorted_rows(weekly_gmv_df.select("period", "gmv")) == [
        "2025-01-06 60.00",
        "2025-01-13 110.00",
        "2025-01-20 57.00",
        "2025-02-24 20.00",
        "2025-12-29 50.00",
    ]


def test_preview_is_sorted_by_keys(example):
    preview_df = dashboards.ordered_preview(
        example.daily_sales_summary, ["platform", "order_date"], 2
    )
    assert format_sorted_rows(preview_df.select("position", "order_date")) == [
        "1 2025-01-10",
        "2 2025-01-15",
    ]


def test_check_expectations_supports_custom_rules(example):
    rules = [
        Rule("large_line", "lines", "gross_sales >= 50"),
        Rule("negative", "lines", "gross_sales < 0"),
        Rule(
            "never_settled",
            "lines",
            "platform = 'Amazon'",
            RuleLookup("order_id", "ledger", "order_id"),
        ),
    ]
    tables = {"lines": example.fact_orders, "ledger": example.raw("amazon_settlement")}
    assert format_sorted_rows(check_expectations(tables, rules)) == [
        "large_line 10 2 False",
        "negative 10 0 True",
        "never_settled 10 1 False",
    ]


def test_product_master_validation_detects_ambiguous_skus_and_missing_columns(spark):
    master_df = product_master(
        spark,
        [
            (product_id, None, None, "same", "", product_id, Decimal(1), 1)
            for product_id in ("P2", "P1")
        ],
    )
    assert_same_rows(
        find_ambiguous_skus(star.dim_products(master_df)),
        [("Shopify", "same", 2, "P1")],
    )
    with pytest.raises(ValueError, match="category should be string but is missing"):
        star.dim_products(master_df.drop("category"))


def test_in_memory_product_master_uses_broadcast_join(spark, example):
    master_df = product_master(
        spark, [("P1", None, None, "s-a", None, None, Decimal("1.50"), 1)]
    )
    assert "BroadcastHashJoin" in get_physical_plan(
        cleaning.clean_shopify(example.raw("shopify_orders"), master_df)
    )


def test_second_amazon_line_item_is_reported_as_dropped(example):
    review_df = dropped_report_review(
        example.raw("amazon_orders"), example.clean_amazon
    )
    assert format_sorted_rows(review_df) == ["2025-01 other_item 1 50.00"]


def test_gmv_variance_bridge_reconciles_exactly(spark):
    """Tea and mugs grow from 20 units averaging 20.00 to 30 units. Only mugs change: +10 units and +1.00 in price."""
    sales_rows = [
        ("tea", "2024-12", 10, 100),
        ("mug", "2024-12", 10, 300),
        ("jug", "2024-12", 1, 7),
        ("tea", "2025-01", 10, 100),
        ("mug", "2025-01", 20, 620),
        ("pot", "2025-01", 1, 40),
    ]
    mart_df = spark.createDataFrame(
        sales_rows, "product_id string, order_month string, units_sold bigint, gmv int"
    )
    bridge_df = trends.gmv_variance_bridge(
        mart_df.selectExpr("*", "'Shopify' AS platform")
    )
    assert format_sorted_rows(bridge_df.drop("is_complete")) == [
        "Shopify 2025-01 407.00 200.00 100.00 20.00 40.00 -7.00 760.00"
    ]
    assert bridge_df.first().is_complete is False
