"""Data mart queries and derived dashboard metrics, optionally filtered by date range and platform."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.channels import SHOPIFY, TIKTOK
from tallyhouse.operators import dashboards, marts
from tallyhouse.plans.lineage import Lineage
from tallyhouse.queries.settings import BUSINESS_END, REPORTING_START, PlatformFilter


def daily_sales_summary(
    spark: SparkSession,
    folder: str,
    start: date | None = None,
    end: date | None = None,
    platforms: PlatformFilter = None,
) -> DataFrame:
    """Return line and order counts, GMV, discounts, revenue and units per day and platform."""
    tables = Lineage.from_folder(spark, folder).sliced(start, end, platforms)
    return tables.daily_sales_summary


def product_performance(
    spark: SparkSession,
    folder: str,
    start: date | None = None,
    end: date | None = None,
    platforms: PlatformFilter = None,
) -> DataFrame:
    """Return line counts, units, GMV and refunds per product, platform and month."""
    tables = Lineage.from_folder(spark, folder).sliced(start, end, platforms)
    return tables.product_performance


def channel_analysis(
    spark: SparkSession,
    folder: str,
    start: date | None = None,
    end: date | None = None,
    platforms: PlatformFilter = None,
) -> DataFrame:
    """Return revenue, fees, fee ratio and net margin per platform and month."""
    tables = Lineage.from_folder(spark, folder).sliced(start, end, platforms)
    return tables.channel_analysis


def refund_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count refunded lines per month, product and platform, including lines excluded from the product mart."""
    return marts.refund_counts(Lineage.from_folder(spark, folder).fact_orders)


def executive_summary(
    spark: SparkSession,
    folder: str,
    start: date | None = None,
    end: date | None = None,
    platforms: PlatformFilter = None,
) -> DataFrame:
    """Return the headline metrics: GMV, orders, average order value and net revenue."""
    tables = Lineage.from_folder(spark, folder).sliced(start, end, platforms)
    return dashboards.executive_summary(tables.fact_orders, tables.fact_financials)


def monthly_gmv(
    spark: SparkSession,
    folder: str,
    start: date | None = None,
    end: date | None = None,
    platforms: PlatformFilter = None,
) -> DataFrame:
    """Return GMV per month and platform."""
    tables = Lineage.from_folder(spark, folder).sliced(start, end, platforms)
    return dashboards.monthly_gmv(tables.daily_sales_summary)


def top_products(
    spark: SparkSession,
    folder: str,
    start: date | None = None,
    end: date | None = None,
    platforms: PlatformFilter = None,
) -> DataFrame:
    """The five product names with the highest GMV."""
    tables = Lineage.from_folder(spark, folder).sliced(start, end, platforms)
    return dashboards.top_products(tables.product_performance)


def top_product_months(
    spark: SparkSession,
    folder: str,
    start: date | None = None,
    end: date | None = None,
    platforms: PlatformFilter = None,
) -> DataFrame:
    """Return the top fifteen combinations of product, platform and month."""
    tables = Lineage.from_folder(spark, folder).sliced(start, end, platforms)
    return dashboards.top_product_months(tables.product_performance)


def channel_margin_summary(
    spark: SparkSession,
    folder: str,
    start: date | None = None,
    end: date | None = None,
    platforms: PlatformFilter = None,
) -> DataFrame:
    """Return each platform's revenue and its average monthly fee ratio and margin."""
    tables = Lineage.from_folder(spark, folder).sliced(start, end, platforms)
    return dashboards.channel_margin_summary(tables.channel_analysis)


def category_revenue(
    spark: SparkSession,
    folder: str,
    start: date | None = None,
    end: date | None = None,
    platforms: PlatformFilter = None,
) -> DataFrame:
    """Return GMV, units and share per product category."""
    tables = Lineage.from_folder(spark, folder).sliced(start, end, platforms)
    return dashboards.category_revenue(tables.product_performance)


def product_ranking_slice(
    spark: SparkSession,
    folder: str,
    start: date = REPORTING_START,
    end: date = BUSINESS_END,
    platforms: Sequence[str] = (SHOPIFY.platform, TIKTOK.platform),
) -> DataFrame:
    """Rank all products by GMV for the given date range and platforms."""
    tables = Lineage.from_folder(spark, folder).sliced(start, end, platforms)
    return dashboards.product_ranking(tables.fact_orders, tables.dim_products)
