"""Business KPI and sales trend queries.

``start``, ``end`` (exclusive) and ``platforms`` filter the cleaned rows before any ranking, share or comparison.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.channels import ALL_PLATFORMS, CHANNELS
from tallyhouse.operators import kpis, trends
from tallyhouse.operators.adjustments import refunded_orders
from tallyhouse.plans import dashboard
from tallyhouse.plans.lineage import Lineage
from tallyhouse.queries.settings import (
    BUSINESS_END,
    BUSINESS_YEARS,
    REPORTING_START,
    PlatformFilter,
)
from tallyhouse.session import create_scratch_folder


def gmv_rollup(
    spark: SparkSession,
    folder: str,
    start: date | None = None,
    end: date | None = None,
    platforms: PlatformFilter = None,
) -> DataFrame:
    """Return daily, monthly and total GMV, per platform and across all platforms."""
    tables = Lineage.from_folder(spark, folder).sliced(start, end, platforms)
    return kpis.gmv(tables.fact_orders)


def net_revenue_after_refunds(
    spark: SparkSession,
    folder: str,
    start: date | None = None,
    end: date | None = None,
    platforms: PlatformFilter = None,
) -> DataFrame:
    """Return daily and monthly GMV net of fees, commissions and refunds."""
    tables = Lineage.from_folder(spark, folder).sliced(start, end, platforms)
    return kpis.net_revenue(
        tables.fact_orders, tables.fact_financials, tables.adjusted_tiktok_orders
    )


def revenue_growth_mom(
    spark: SparkSession,
    folder: str,
    start: date | None = None,
    end: date | None = None,
    platforms: PlatformFilter = None,
) -> DataFrame:
    """Return month-over-month GMV growth."""
    tables = Lineage.from_folder(spark, folder).sliced(start, end, platforms)
    return kpis.revenue_growth_mom(tables.fact_orders)


def average_order_value(
    spark: SparkSession,
    folder: str,
    start: date | None = None,
    end: date | None = None,
    platforms: PlatformFilter = None,
) -> DataFrame:
    """Return the sum of order totals divided by the distinct order count, per month."""
    tables = Lineage.from_folder(spark, folder).sliced(start, end, platforms)
    return kpis.average_order_value(tables.fact_orders)


def top_skus(
    spark: SparkSession,
    folder: str,
    start: date | None = None,
    end: date | None = None,
    platforms: PlatformFilter = None,
) -> DataFrame:
    """Return the five best-selling products per month and per quarter."""
    tables = Lineage.from_folder(spark, folder).sliced(start, end, platforms)
    return kpis.top_skus(tables.fact_orders, tables.dim_products)


def order_refund_rate(
    spark: SparkSession,
    folder: str,
    start: date | None = None,
    end: date | None = None,
    platforms: PlatformFilter = None,
) -> DataFrame:
    """Return the order refund rate per month, platform and product, including TikTok adjustments."""
    tables = Lineage.from_folder(spark, folder).sliced(start, end, platforms)
    return kpis.refund_rate(
        tables.fact_orders, refunded_orders(tables.raw("tiktok_adjustments"))
    )


def platform_fee_ratio(
    spark: SparkSession,
    folder: str,
    start: date | None = None,
    end: date | None = None,
    platforms: PlatformFilter = None,
) -> DataFrame:
    """Return total fees as a percentage of GMV, per month and platform."""
    tables = Lineage.from_folder(spark, folder).sliced(start, end, platforms)
    return kpis.platform_fee_ratio(tables.fact_orders, tables.fact_financials)


def channel_revenue_mix(
    spark: SparkSession,
    folder: str,
    start: date | None = None,
    end: date | None = None,
    platforms: PlatformFilter = None,
) -> DataFrame:
    """Return each platform's share of monthly GMV."""
    tables = Lineage.from_folder(spark, folder).sliced(start, end, platforms)
    return kpis.channel_revenue_mix(tables.fact_orders)


def repeat_purchase_rate(
    spark: SparkSession,
    folder: str,
    start: date | None = None,
    end: date | None = None,
    platforms: PlatformFilter = None,
) -> DataFrame:
    """Return the share of Shopify customers who order more than once within a quarter."""
    tables = Lineage.from_folder(spark, folder).sliced(start, end, platforms)
    return kpis.repeat_purchase_rate(tables.shopify_lines)


def creator_roi(
    spark: SparkSession,
    folder: str,
    start: date | None = None,
    end: date | None = None,
    platforms: PlatformFilter = None,
) -> DataFrame:
    """Return GMV per dollar of commission, by TikTok creator and month."""
    tables = Lineage.from_folder(spark, folder).sliced(start, end, platforms)
    return kpis.creator_roi(tables.clean_tiktok)


def weekly_period_comparison(
    spark: SparkSession,
    folder: str,
    start: date | None = None,
    end: date | None = None,
    platforms: PlatformFilter = None,
) -> DataFrame:
    """Return weekly GMV and orders with week-over-week and year-over-year comparisons."""
    tables = Lineage.from_folder(spark, folder).sliced(start, end, platforms)
    return trends.weekly_period_comparison(tables.fact_orders)


def daily_gmv_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Return gap-filled daily GMV with moving averages and flags for spikes and drops."""
    return trends.daily_gmv_trend(
        Lineage.from_folder(spark, folder).daily_sales_summary
    )


def category_seasonality(
    spark: SparkSession, folder: str, years: Sequence[int] = BUSINESS_YEARS
) -> DataFrame:
    """Return a seasonal index per category and calendar month."""
    return trends.category_seasonality(
        Lineage.from_folder(spark, folder).product_performance, years
    )


def state_sales(
    spark: SparkSession,
    folder: str,
    start: date | None = None,
    end: date | None = None,
    platforms: PlatformFilter = None,
) -> DataFrame:
    """Return orders, sales, shipping and collected tax per state, platform and quarter."""
    tables = Lineage.from_folder(spark, folder).sliced(start, end, platforms)
    return trends.state_sales(tables.fact_orders)


def weekly_scorecard(
    spark: SparkSession,
    folder: str,
    start: date | None = None,
    end: date | None = None,
    platforms: PlatformFilter = None,
) -> DataFrame:
    """Compare weekly sales, refund rate, fee ratio, margin and category revenue with the prior week and prior year."""
    tables = Lineage.from_folder(spark, folder).sliced(start, end, platforms)
    refunded_orders_df = refunded_orders(tables.raw("tiktok_adjustments"))
    return trends.weekly_scorecard(
        tables.fact_orders,
        tables.fact_financials,
        refunded_orders_df,
        tables.dim_products,
    )


def gmv_variance_bridge(spark: SparkSession, folder: str) -> DataFrame:
    """Decompose the monthly change in GMV into volume, mix, price, new-product and lost-product effects."""
    return trends.gmv_variance_bridge(
        Lineage.from_folder(spark, folder).product_performance
    )


def dashboard_report(
    spark: SparkSession,
    folder: str,
    start: date = REPORTING_START,
    end: date = BUSINESS_END,
    selections: Sequence[str] = (
        *(channel.platform for channel in CHANNELS),
        ALL_PLATFORMS,
    ),
    target: str | None = None,
) -> DataFrame:
    """Publish the executive summary, the ten KPIs and category revenue for a date range and each platform selection."""
    path = f"{target or create_scratch_folder(spark, 'dashboard')}/dashboard_report"
    return dashboard.publish(
        Lineage.from_folder(spark, folder), path, start, end, selections
    )
