"""Boundary tests for tolerances, time windows, ties and incomplete months, with hand-computed expected values."""

from datetime import date, timedelta
from decimal import Decimal
from functools import partial

from tallyhouse.incremental.settlements import SettlementMatches
from tallyhouse.queries import customers, finance, kpis
from tallyhouse.sources.tables import scan_table
from tests.support import assert_same_rows, records, utc, write_tables


def shopify_orders(*orders):
    """Build one paid order line for each (email, day, amount) tuple."""
    return records(
        "order_name email financial_status paid_at lineitem_sku lineitem_quantity subtotal total",
        *(
            (f"#{n}", email, "paid", f"{day}T06:00:00Z", "s", 1, amt, amt)
            for n, (email, day, amt) in enumerate(orders)
        ),
    )


def test_fee_audit_tolerance_is_two_cents(spark, tmp_path):
    fees = [(fee, 100, f"-{fee}") for fee in ("1.97", "1.98", "2.02", "2.03")]
    folder = write_tables(
        tmp_path, tiktok_orders=records("order_id net_sales transaction_fee", *fees)
    )
    assert_same_rows(
        finance.fee_schedule_audit(spark, folder).select("order_id"),
        [("1.97",), ("2.03",)],
    )


def test_payment_matches_from_70_days_before_to_28_days_after_shipping(spark, tmp_path):
    shipped = utc(2025, 6, 2)
    second = timedelta(seconds=1)
    start = shipped - timedelta(days=70)
    end = shipped + timedelta(days=28)
    paid = {"early": start - second, "first": start, "last": end, "late": end + second}
    folder = write_tables(
        tmp_path,
        amazon_orders=records(
            "amazon_order_id order_status loaded_at",
            *((key, "Shipped", shipped) for key in paid),
        ),
        amazon_settlement=records(
            "order_id loaded_at amount_description",
            *((*row, "Principal") for row in paid.items()),
        ),
    )
    matches = SettlementMatches(spark, f"{tmp_path}/store")
    matches.backfill(partial(scan_table, spark, folder))
    assert_same_rows(
        matches.read().select("amazon_order_id", "status"),
        [
            ("early", "overdue"),
            ("first", "settled"),
            ("last", "settled"),
            ("late", "overdue"),
        ],
    )


def test_missing_fx_rates_are_forward_filled_only(spark, tmp_path):
    rates = [(date(2025, 1, 3), "CAD", "0.70"), (date(2025, 1, 20), "CAD", "0.80")]
    orders = [
        (day, f"01/{day}/2025", "CAD", 10) for day in ("02", "03", "19", "20", "31")
    ]
    folder = write_tables(
        tmp_path,
        fx_rates=records("rate_date currency usd_rate", *rates),
        tiktok_orders=records("order_id order_date currency gross_sales", *orders),
    )
    converted_df = finance.historical_fx_conversion(spark, folder).select(
        "order_id", "gross_sales_usd"
    )
    assert_same_rows(
        converted_df, [("02", None), ("03", 7), ("19", 7), ("20", 8), ("31", 8)]
    )


def test_reconciliation_requires_exact_amount_match(spark, tmp_path):
    statuses = {
        "exact": "Shipped",
        "short": "Shipped",
        "unpaid": "Shipped",
        "waits": "Pending",
        "void": "Cancelled",
    }
    settlements = [
        ("exact", 4),
        ("exact", 6),
        ("short", "9.99"),
        ("void", 10),
        ("stray", 1),
    ]
    folder = write_tables(
        tmp_path,
        amazon_orders=records(
            "amazon_order_id order_status item_price",
            *((*row, 10) for row in statuses.items()),
        ),
        amazon_settlement=records(
            "order_id amount amount_description settlement_id",
            *((*row, "Principal", 1) for row in settlements),
        ),
    )
    outcomes = "matched amount_differs unsettled not_due unexpected orphan".split()
    result_df = finance.settlement_reconciliation(spark, folder).select(
        "order_id", "outcome"
    )
    assert_same_rows(result_df, list(zip([*statuses, "stray"], outcomes)))


def test_rfm_assigns_same_score_to_tied_customers(spark, tmp_path):
    orders = shopify_orders(
        *(
            (email, "2025-01-05", amount)
            for email, amount in zip("abcde", (1, 2, 2, 2, 3))
        )
    )
    scores_df = customers.customer_rfm(
        spark, write_tables(tmp_path, shopify_orders=orders)
    )
    expected = [(email, 1, 1, score) for email, score in zip("abcde", (1, 2, 2, 2, 5))]
    assert_same_rows(
        scores_df.select("customer_email", "r_score", "f_score", "m_score"), expected
    )


def test_second_order_after_seven_days_falls_in_next_week(spark, tmp_path):
    order_days = [
        ("a", "01"),
        ("a", "07"),
        ("b", "01"),
        ("b", "08"),
        ("c", "01"),
        ("d", "02"),
    ]
    orders = shopify_orders(
        *((email, f"2025-01-{day}", 1) for email, day in order_days)
    )
    survival_df = customers.time_to_second_order(
        spark, write_tables(tmp_path, shopify_orders=orders)
    )
    assert_same_rows(survival_df, [(0, 4, 1, 1, 0.75), (1, 2, 1, 1, 0.375)])


def test_spike_requires_gmv_above_twice_the_baseline(spark, tmp_path):
    sales = [
        ("2025-01-01", 280),
        ("2025-01-29", 20),
        ("2025-05-01", 280),
        ("2025-05-29", "20.01"),
    ]
    folder = write_tables(
        tmp_path, shopify_orders=shopify_orders(*(("a", *sale) for sale in sales))
    )
    trend_df = (
        kpis.daily_gmv_trend(spark, folder)
        .filter("day(order_day) = 29")
        .select("baseline", "flag")
    )
    assert_same_rows(trend_df, [(10, "normal"), (10, "spike")])


def test_customers_are_not_marked_lapsed_in_incomplete_month(spark, tmp_path):
    sales = [
        ("a", "2025-11-05"),
        ("b", "2025-11-05"),
        ("b", "2025-12-05"),
        ("c", "2025-12-05"),
        ("c", "2026-01-01"),
    ]
    products = records("product_id shopify_sku", ("P", "s"))
    orders = shopify_orders(*((*sale, 10) for sale in sales))
    folder = write_tables(tmp_path, shopify_orders=orders, product_master=products)
    lifecycle_df = (
        customers.customer_lifecycle(spark, folder)
        .filter("order_month > '2025-11'")
        .drop("gmv")
    )
    assert_same_rows(
        lifecycle_df,
        [
            ("2025-12", "lapsed", 1),
            ("2025-12", "retained", 1),
            ("2025-12", "new", 1),
            ("2026-01", "retained", 1),
        ],
    )
    bridge_df = kpis.gmv_variance_bridge(spark, folder).select(
        "order_month", "is_complete"
    )
    assert_same_rows(bridge_df, [("2025-12", True), ("2026-01", False)])


def test_shopify_margin_deducts_payment_fees_discounts_and_refunds(spark, tmp_path):
    paid, refunded = shopify_orders(("a", "2025-01-05", 110), ("b", "2025-01-06", 90))
    paid |= {"discount_amount": 10, "total": 100}
    refunded |= {"discount_amount": 40, "total": 50, "financial_status": "refunded"}
    margins_df = finance.channel_profitability(
        spark, write_tables(tmp_path, shopify_orders=[paid, refunded])
    )
    metrics = (200, -10, 0, Decimal("-4.95"), -90, 0, Decimal("95.05"), 2.48, 47.53)
    assert_same_rows(
        margins_df, [("Shopify", "2025-01", *metrics), ("Shopify", "all", *metrics)]
    )


def test_scorecard_compares_rates_and_categories_with_prior_week(spark, tmp_path):
    folder = write_tables(
        tmp_path,
        product_master=records("product_id tiktok_sku category", ("P", "t", "Tea")),
        tiktok_orders=records(
            "order_id order_date sku_id gross_sales net_sales affiliate_commission settlement_amount",
            ("a", "01/06/2025", "t", 100, 80, -20, 60),
            ("b", "01/13/2025", "t", 30, 30, -5, 25),
            ("c", "01/19/2025", None, 20, 20, 0, 20),
        ),
        tiktok_adjustments=records("related_order_id adjustment_type", ("b", "Refund")),
    )
    week_df = kpis.weekly_scorecard(spark, folder).filter(
        "platform = 'All' AND week_start = '2025-01-13'"
    )
    assert_same_rows(
        week_df.filter("card RLIKE 'pct|:'").select(
            "card", "value", "prior_week_value"
        ),
        [
            ("refund_rate_pct", 50, 0),
            ("fee_ratio_pct", 10, 20),
            ("net_margin_pct", 90, 75),
            ("gmv:Tea", 30, 100),
        ],
    )
