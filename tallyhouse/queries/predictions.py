"""Forecasting, scoring, segmentation and recommendation queries."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.models import (
    anomalies,
    forecasts,
    propensity,
    recommendations,
    refunds,
    segments,
)
from tallyhouse.operators.customers import customer_activity
from tallyhouse.operators.expectations import standard_rules
from tallyhouse.operators.filters import reporting_slice
from tallyhouse.plans.lineage import Lineage
from tallyhouse.queries.settings import (
    BUSINESS_END,
    BUSINESS_START,
    HOLIDAY_QUARTER_START,
    MID_YEAR_LOAD,
    PEAK_WEEKS_START,
)


def gmv_forecast(
    spark: SparkSession,
    folder: str,
    start: date = HOLIDAY_QUARTER_START,
    end: date = BUSINESS_END,
) -> DataFrame:
    """Forecast daily GMV per platform, by default for the holiday quarter."""
    return forecasts.forecast_gmv(
        Lineage.from_folder(spark, folder).daily_sales_summary,
        BUSINESS_START,
        start,
        end,
    )


def product_demand_forecast(
    spark: SparkSession, folder: str, start: date = PEAK_WEEKS_START
) -> DataFrame:
    """Forecast weekly units per product over the eight peak weeks, for inventory planning."""
    tables = Lineage.from_folder(spark, folder)
    return forecasts.forecast_product_demand(
        tables.fact_orders, tables.dim_products, start
    )


def repeat_purchase_propensity(
    spark: SparkSession, folder: str, cutoff: date = HOLIDAY_QUARTER_START
) -> DataFrame:
    """Predict the probability that each Shopify customer orders again within 90 days."""
    return propensity.predict_repeat_purchase(
        Lineage.from_folder(spark, folder).shopify_lines, cutoff
    )


def refund_risk(
    spark: SparkSession, folder: str, cutoff: date = MID_YEAR_LOAD
) -> DataFrame:
    """Predict the refund probability of each new Shopify order."""
    tables = Lineage.from_folder(spark, folder)
    return refunds.score_refund_risk(tables.clean_shopify, tables.dim_products, cutoff)


def customer_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster Shopify customers into five segments by recency, frequency and monetary value (RFM)."""
    return segments.customer_segments(
        customer_activity(Lineage.from_folder(spark, folder).shopify_lines)
    )


def product_recommendations(
    spark: SparkSession, folder: str, cutoff: date = HOLIDAY_QUARTER_START
) -> DataFrame:
    """Recommend five products per Shopify customer, excluding those they purchased before ``cutoff``."""
    tables = Lineage.from_folder(spark, folder)
    purchase_history_df = reporting_slice(tables.shopify_lines, end=cutoff)
    return recommendations.recommend_products(purchase_history_df, tables.dim_products)


def order_anomaly_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Rank orders that pass the data quality rules by anomalies in price, quantity, discount, tax or fees."""
    tables = Lineage.from_folder(spark, folder)
    rules = standard_rules(BUSINESS_START, BUSINESS_END)
    return anomalies.score_order_anomalies(
        tables.fact_orders,
        tables.fact_financials,
        tables.raw("tiktok_orders"),
        tables.dim_products,
        rules,
    )
