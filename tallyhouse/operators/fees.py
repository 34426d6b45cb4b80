"""Fee analysis: net margins, estimates of payment fees missing from the exports, and fee schedule audits."""

from __future__ import annotations

from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.channels import AMAZON, SHOPIFY, TIKTOK, Channel
from tallyhouse.functions import dates, money
from tallyhouse.functions.text import is_blank
from tallyhouse.operators.filters import is_refunded
from tallyhouse.operators.frames import drop_null_rows, union_by_name
from tallyhouse.operators.joins import skew_aware_join
from tallyhouse.operators.kpis import total_fees
from tallyhouse.operators.marts import aggregate_by_period, enrich_products
from tallyhouse.operators.star import FEE_COLUMNS


@dataclass(frozen=True)
class FeeSchedule:
    """Published fees for each channel. Rates are fractions of sales; tuples are the allowed ``(min, max)``."""

    shopify_processing_rate: Decimal = Decimal("0.029")
    shopify_processing_per_order: Decimal = Decimal("0.30")
    amazon_referral_rate: Decimal = Decimal("0.15")
    amazon_fulfillment_per_unit: tuple[Decimal, Decimal] = (
        Decimal("3.00"),
        Decimal("6.50"),
    )
    tiktok_transaction_rate: Decimal = Decimal("0.02")
    tiktok_referral_rate: Decimal = Decimal("0.05")
    tiktok_creator_rate: tuple[Decimal, Decimal] = (Decimal("0.10"), Decimal("0.20"))
    tolerance: Decimal = Decimal("0.02")


STANDARD_FEES = FeeSchedule()


def estimate_processing_fees(
    order_headers: DataFrame, schedule: FeeSchedule = STANDARD_FEES
) -> DataFrame:
    """Estimate Shopify's monthly payment fees and net margin, charging one fee per order with a positive total."""
    orders = order_headers.filter(F.col("platform") == SHOPIFY.platform).withColumn(
        "fee", _processing_fee(schedule)
    )
    monthly_totals = aggregate_by_period(
        orders,
        "month",
        [],
        F.count("*").alias("unique_orders"),
        F.count("fee").alias("charged_orders"),
        money.sum_or_zero("gross_sales").alias("gross_revenue"),
        money.sum_or_zero("fee").alias("processing_fees"),
    )
    net_revenue = money.round_to_cents(
        F.col("gross_revenue") + F.col("processing_fees")
    )
    return monthly_totals.withColumns(
        {
            "net_revenue": net_revenue,
            "net_margin_pct": money.percent(net_revenue, "gross_revenue"),
        }
    )


def _processing_fee(schedule: FeeSchedule) -> Column:
    fee = money.round_to_cents(
        F.col("total") * schedule.shopify_processing_rate
        + schedule.shopify_processing_per_order
    )
    return F.when(F.col("total") > 0, -fee)


def channel_profitability(
    lines: DataFrame,
    financials: DataFrame,
    adjusted_orders: DataFrame,
    schedule: FeeSchedule = STANDARD_FEES,
) -> DataFrame:
    """Compute each platform's net revenue and margin after all deductions, per month and overall (period ``all``).

    The marts show a 100% margin for Shopify because its export has no fees. This report deducts Shopify's estimated
    payment fees, plus discounts and refunds for all platforms. A refunded line is deducted in full, so its discount
    is not deducted again.
    """
    key_cols = ("platform", "order_date_utc")
    shopify_orders = lines.filter(F.col("platform") == SHOPIFY.platform).groupBy(
        "order_id", "platform"
    )
    shopify_orders = shopify_orders.agg(
        F.min("order_date_utc").alias("order_date_utc"),
        money.total("total").alias("total"),
    )
    amount_dfs = [
        lines.select(
            *key_cols,
            F.col("gross_sales").alias("gmv"),
            F.when(~is_refunded(), -F.col("discount_amount")).alias("discounts"),
            F.when(is_refunded(), -F.col("gross_sales")).alias("refunds"),
        ),
        financials.select(
            *key_cols,
            money.round_to_cents(sum(map(money.or_zero, FEE_COLUMNS))).alias(
                "marketplace_fees"
            ),
        ),
        shopify_orders.select(
            *key_cols, _processing_fee(schedule).alias("processing_fees")
        ),
        adjusted_orders.withColumn("platform", F.lit(TIKTOK.platform)).selectExpr(
            *key_cols, "refund_usd AS refunds", "correction_usd AS corrections"
        ),
    ]
    amount_cols = (
        "gmv",
        "discounts",
        "marketplace_fees",
        "processing_fees",
        "refunds",
        "corrections",
    )
    sum_exprs = [money.sum_or_zero(name).alias(name) for name in amount_cols]
    monthly_totals = (
        union_by_name(amount_dfs)
        .groupBy("platform", dates.period_start("month").alias("month"))
        .agg(*sum_exprs)
    )
    exploded_periods = monthly_totals.select(
        "*", dates.explode_periods(["month", "total"], "month")
    )
    period_totals = exploded_periods.groupBy("platform", "period").agg(*sum_exprs)
    net_revenue = money.round_to_cents(" + ".join(amount_cols))
    positive_gmv = F.when(F.col("gmv") > 0, F.col("gmv"))
    fee_ratio = money.percent("-(marketplace_fees + processing_fees)", positive_gmv)
    margin = money.percent(net_revenue, positive_gmv)
    return period_totals.withColumns(
        {
            "net_revenue": net_revenue,
            "fee_ratio_pct": fee_ratio,
            "net_margin_pct": margin,
        }
    )


def order_net_margin(lines: DataFrame, financials: DataFrame) -> DataFrame:
    """Compute revenue, fees and net margin per order. They are null for orders with no financial rows yet."""
    order_rows = lines.select(
        "platform",
        "order_id",
        "order_date_utc",
        "gross_sales",
        F.lit(False).alias("financial"),
    )
    financial_rows = financials.drop("order_date_utc", "product_id").withColumn(
        "financial", F.lit(True)
    )
    financial_row_count = F.count_if("financial")
    amounts = {
        "gross_revenue": money.sum_or_zero("gross_revenue"),
        "total_fees": total_fees(),
        "net_revenue": money.sum_or_zero("net_revenue"),
    }
    grouped_by_order = union_by_name([order_rows, financial_rows]).groupBy(
        "platform", "order_id"
    )
    order_totals = grouped_by_order.agg(
        F.min("order_date_utc").alias("order_date_utc"),
        money.total("gross_sales").alias("gross_sales"),
        financial_row_count.alias("financial_rows"),
        *(
            F.when(financial_row_count > 0, amount).alias(name)
            for name, amount in amounts.items()
        ),
        F.bool_and("financial").alias("orphan"),
    )
    margin = F.when(
        F.col("gross_revenue") > 0, money.percent("net_revenue", "gross_revenue")
    )
    return (
        order_totals.filter(~F.col("orphan"))
        .drop("orphan")
        .withColumn("net_margin_pct", margin)
    )


def product_profitability(financials: DataFrame, products: DataFrame) -> DataFrame:
    """Compute revenue, fees and net margin per product and platform, plus the gap to the product's best margin.

    A fixed fulfillment fee can account for most of a low-priced product's revenue, which GMV alone does not show.
    """
    margin = F.when(
        F.col("gross_revenue") > 0, money.percent("net_revenue", "gross_revenue")
    )
    best_margin = F.max("net_margin_pct").over(Window.partitionBy("product_id"))
    margins = (
        drop_null_rows(financials, "product_id")
        .groupBy("product_id", "platform")
        .agg(
            F.count("*").alias("financial_rows"),
            money.sum_or_zero("gross_revenue").alias("gross_revenue"),
            total_fees().alias("total_fees"),
            money.sum_or_zero("net_revenue").alias("net_revenue"),
        )
        .withColumn("net_margin_pct", margin)
        .withColumn("margin_gap_pct", F.round(best_margin - F.col("net_margin_pct"), 2))
    )
    return enrich_products(margins, products, "product_name", "category")


def fee_schedule_audit(
    settled_items: DataFrame,
    clean_amazon: DataFrame,
    clean_tiktok: DataFrame,
    schedule: FeeSchedule = STANDARD_FEES,
) -> DataFrame:
    """Return one row per marketplace fee that deviates from the schedule by more than its tolerance."""
    checks = union_by_name(
        [
            _amazon_fee_checks(settled_items, clean_amazon, schedule),
            _tiktok_fee_checks(clean_tiktok, schedule),
        ]
    )
    lower_bound = F.col("allowed_min") - schedule.tolerance
    upper_bound = F.col("allowed_max") + schedule.tolerance
    return checks.filter(~F.col("charged").between(lower_bound, upper_bound))


def _amazon_fee_checks(
    settled_items: DataFrame, clean_amazon: DataFrame, schedule: FeeSchedule
) -> DataFrame:
    order_quantities = clean_amazon.select(
        F.col(AMAZON.order_id).alias("order_id"), "sku", "quantity"
    )
    items = skew_aware_join(
        settled_items.filter(F.col("item_revenue") > 0),
        order_quantities,
        ["order_id", "sku"],
    )
    fulfilled_units = F.when(F.expr("quantity > 0 AND fba_fee != 0"), F.col("quantity"))
    return _explode_fee_checks(
        items,
        AMAZON,
        _build_fee_check(
            "referral_fee", F.col("item_revenue"), schedule.amazon_referral_rate
        ),
        _build_fee_check(
            "fba_fee", fulfilled_units, *schedule.amazon_fulfillment_per_unit
        ),
    )


def _tiktok_fee_checks(clean_tiktok: DataFrame, schedule: FeeSchedule) -> DataFrame:
    net_sales = F.col("net_sales")
    creator_sales = F.when(
        is_blank("affiliate_creator"), money.zero_amount()
    ).otherwise(net_sales)
    return _explode_fee_checks(
        clean_tiktok.filter(net_sales > 0),
        TIKTOK,
        _build_fee_check(
            "transaction_fee", net_sales, schedule.tiktok_transaction_rate
        ),
        _build_fee_check("referral_fee", net_sales, schedule.tiktok_referral_rate),
        _build_fee_check(
            "affiliate_commission", creator_sales, *schedule.tiktok_creator_rate
        ),
    )


def _build_fee_check(fee_col: str, fee_base: Column, *rates: Decimal) -> Column:
    """Build a struct of the charged fee and its allowed range. The check passes if the fee or its base is null."""
    return F.struct(
        F.lit(fee_col).alias("fee_kind"),
        (-F.col(fee_col)).alias("charged"),
        money.round_to_cents(fee_base * min(rates)).alias("allowed_min"),
        money.round_to_cents(fee_base * max(rates)).alias("allowed_max"),
    )


def _explode_fee_checks(df: DataFrame, channel: Channel, *checks: Column) -> DataFrame:
    platform = F.lit(channel.platform).alias("platform")
    sku = F.col(channel.sku).alias("sku")
    return df.select(platform, "order_id", sku, F.inline(F.array(*checks)))
