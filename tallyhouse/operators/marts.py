"""Sales, product and channel data marts that feed the dashboards.

In the marts, ``order_count`` counts order lines and averages are per line, whereas the KPIs count distinct orders.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions import dates, money
from tallyhouse.operators.filters import dated, is_refunded, refunded_lines
from tallyhouse.operators.frames import drop_null_rows
from tallyhouse.operators.joins import look_up

# Maps each amount column of the financial fact to the alias of its sum in reports.
FINANCIAL_TOTALS = {
    "gross_revenue": "gross_revenue",
    "platform_fee": "platform_fees",
    "fulfillment_fee": "fulfillment_fees",
    "affiliate_commission": "affiliate_costs",
    "net_revenue": "net_revenue",
}


def financial_totals() -> list[Column]:
    """Return aggregate expressions for the signed sum of each amount column in the financial fact."""
    return [
        money.total(amount_col).alias(alias)
        for amount_col, alias in FINANCIAL_TOTALS.items()
    ]


def aggregate_by_period(
    lines: DataFrame, grain: str, keys: list[Column | str], *aggregates: Column
) -> DataFrame:
    """Aggregate by UTC period and ``keys``. The first output column is the period label, ``order_<grain>``."""
    period_col = f"order_{grain}"
    aggregated = lines.groupBy(dates.period_start(grain).alias(period_col), *keys).agg(
        *aggregates
    )
    return aggregated.withColumn(period_col, dates.period_label(grain, period_col))


def daily_sales_summary(lines: DataFrame) -> DataFrame:
    """Summarize lines, orders, GMV, discounts, revenue and units per UTC day and platform, for all order statuses."""
    grouped_by_day = dated(lines).groupBy(
        dates.to_utc_date().alias("order_date"), "platform"
    )
    return grouped_by_day.agg(
        F.count("*").alias("order_count"),
        F.count_distinct("order_id").alias("unique_orders"),
        money.total("gross_sales").alias("gmv"),
        money.total("discount_amount").alias("total_discounts"),
        money.total("total").alias("total_revenue"),
        money.mean("gross_sales").alias("avg_order_value"),
        F.sum("quantity").alias("units_sold"),
    ).withColumns(
        {
            "order_date": dates.period_label("day", "order_date"),
            "order_month": dates.period_label("month", "order_date"),
        }
    )


def enrich_products(
    report: DataFrame, products: DataFrame, *attributes: str
) -> DataFrame:
    """Add attributes of the product dimension to a report."""
    return look_up(report, products.select("product_id", *attributes), ["product_id"])


def product_performance(
    lines: DataFrame, products: DataFrame, count_undated_refunds: bool = False
) -> DataFrame:
    """Summarize lines, units, GMV and refunds per product, platform and month in a single scan of the fact table.

    Undated lines are grouped under a null month, and their refunds count only if ``count_undated_refunds`` is set.
    Most refunded Shopify orders have no payment timestamp, so the default understates Shopify's refunds.
    """
    refund_condition = (
        is_refunded()
        if count_undated_refunds
        else is_refunded() & F.isnotnull("order_date_utc")
    )
    monthly_totals = aggregate_by_period(
        drop_null_rows(lines, "product_id"),
        "month",
        ["product_id", "platform"],
        F.count("*").alias("order_count"),
        F.sum("quantity").alias("units_sold"),
        money.total("gross_sales").alias("gmv"),
        money.mean("gross_sales").alias("avg_selling_price"),
        F.count_if(refund_condition).alias("refund_count"),
    )
    attributes = ("product_name", "category", "base_price_usd")
    return enrich_products(monthly_totals, products, *attributes).select(
        "product_id",
        "platform",
        "order_month",
        "order_count",
        "units_sold",
        "gmv",
        "avg_selling_price",
        *attributes,
        "refund_count",
        money.percent("refund_count", "order_count").alias("refund_rate"),
    )


def refund_counts(lines: DataFrame) -> DataFrame:
    """Count refunded lines per month, product and platform, including undated and unmapped lines."""
    return aggregate_by_period(
        refunded_lines(lines),
        "month",
        ["product_id", "platform"],
        F.count("*").alias("refund_count"),
    )


def channel_analysis(financials: DataFrame) -> DataFrame:
    """Compute revenue, fees, fee ratio and net margin per platform and month."""
    monthly_totals = aggregate_by_period(
        dated(financials),
        "month",
        ["platform"],
        F.count("*").alias("order_count"),
        *financial_totals(),
    )
    total_fees = money.round_to_cents(
        "platform_fees + fulfillment_fees + affiliate_costs"
    )
    return monthly_totals.select(
        "platform",
        "order_month",
        "order_count",
        *FINANCIAL_TOTALS.values(),
        total_fees.alias("total_fees"),
        money.percent(F.abs(total_fees), "gross_revenue").alias("fee_ratio_pct"),
        money.percent("net_revenue", "gross_revenue").alias("net_margin_pct"),
    )
