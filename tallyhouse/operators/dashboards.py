"""KPIs and rankings for the dashboards, mostly derived from the marts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions import money
from tallyhouse.operators.frames import drop_null_rows, union_by_name, top_k
from tallyhouse.operators.marts import enrich_products


def executive_summary(
    lines: DataFrame, financials: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Compute GMV, orders, average order value and net revenue before refunds, overall or grouped on ``by``."""
    sales = lines.groupBy("platform", *by).agg(
        money.total("gross_sales").alias("gmv"),
        F.count_distinct("order_id").alias("orders"),
        money.total("total").alias("paid"),
    )
    combined = union_by_name([sales, financials.select("net_revenue", *by)])
    return combined.groupBy(*by).agg(
        money.total("gmv").alias("total_gmv"),
        F.zeroifnull(F.sum("orders")).alias("total_orders"),
        money.per_unit(money.total("paid"), F.sum("orders")).alias("aov"),
        money.total("net_revenue").alias("net_revenue"),
    )


def monthly_gmv(daily_sales: DataFrame) -> DataFrame:
    """Roll up the daily mart's GMV by month and platform."""
    return daily_sales.groupBy("order_month", "platform").agg(
        money.total("gmv").alias("monthly_gmv")
    )


def top_products(performance: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` product names with the highest GMV. Products that share a name count as one."""
    gmv_by_name = performance.groupBy("product_name").agg(
        money.total("gmv").alias("total_gmv")
    )
    return top_k(
        gmv_by_name, [F.desc("total_gmv"), F.asc_nulls_last("product_name")], k
    )


def top_product_months(performance: DataFrame, k: int = 15) -> DataFrame:
    """The ``k`` rows of the product mart with the highest GMV."""
    return top_k(
        performance,
        [F.desc("gmv"), "product_id", "platform", F.asc_nulls_last("order_month")],
        k,
    )


def ordered_preview(mart: DataFrame, keys: Sequence[str], k: int = 10) -> DataFrame:
    """Return the first ``k`` rows of a mart, sorted by ``keys``."""
    return top_k(mart, [F.asc_nulls_last(key) for key in keys], k)


def channel_margin_summary(channel_months: DataFrame) -> DataFrame:
    """Compute each platform's revenue and the unweighted means of its monthly fee ratio and margin."""
    with_decimal_ratios = channel_months.withColumns(
        {
            name: money.round_to_cents(name)
            for name in ("fee_ratio_pct", "net_margin_pct")
        }
    )
    return with_decimal_ratios.groupBy("platform").agg(
        money.total("gross_revenue").alias("gross_revenue"),
        money.total("net_revenue").alias("net_revenue"),
        money.mean("fee_ratio_pct").cast("double").alias("avg_fee_ratio_pct"),
        money.mean("net_margin_pct").cast("double").alias("avg_net_margin_pct"),
    )


def category_revenue(performance: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute distinct products sold, units, GMV and share of GMV per category."""
    category_totals = performance.groupBy(*by, "category").agg(
        F.count_distinct("product_id").alias("products"),
        F.sum("units_sold").alias("units_sold"),
        money.total("gmv").alias("gmv"),
    )
    return category_totals.withColumn(
        "share_pct", money.percent("gmv", F.sum("gmv").over(Window.partitionBy(*by)))
    )


def product_ranking(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Rank all sold products by GMV, with the cumulative share of GMV. Only one row per product is sorted."""
    product_sales = (
        drop_null_rows(lines, "product_id")
        .groupBy("product_id")
        .agg(
            F.count("*").alias("line_count"),
            money.sum_or_zero("gross_sales").alias("gmv"),
        )
    )
    rank_window = Window.orderBy(F.desc("gmv"), "product_id")
    total_window = rank_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return enrich_products(product_sales, products, "product_name").select(
        "product_id",
        "product_name",
        F.row_number().over(rank_window).alias("position"),
        "line_count",
        "gmv",
        money.percent(
            F.sum("gmv").over(rank_window), F.sum("gmv").over(total_window)
        ).alias("cumulative_pct"),
    )
