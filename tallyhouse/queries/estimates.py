"""Approximate aggregation and sampling queries."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.incremental.sketches import DailyCustomerSketches
from tallyhouse.operators import sampling, sketches
from tallyhouse.plans.lineage import Lineage
from tallyhouse.session import create_scratch_folder


def approx_active_customers(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Estimate distinct customers and orders per month, per quarter and overall from persisted daily sketches."""
    sketch_store = DailyCustomerSketches(
        spark, target or create_scratch_folder(spark, "daily-customer-sketches")
    )
    sketch_store.backfill(Lineage.from_folder(spark, folder).raw)
    return sketches.active_customers(sketch_store.read())


def approx_order_value_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the median, 90th and 99th percentiles of order value per platform and month."""
    return sketches.order_value_quantiles(
        Lineage.from_folder(spark, folder).order_headers
    )


def approx_heavy_hitters(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the top ten customers, SKUs and creators by raw row count."""
    read_raw = Lineage.from_folder(spark, folder).raw
    return sketches.heavy_hitters(
        {
            "customer": read_raw("shopify_orders").select("email"),
            "sku": read_raw("amazon_settlement").select("sku"),
            "creator": read_raw("tiktok_orders").select("affiliate_creator"),
        }
    )


def order_audit_sample(spark: SparkSession, folder: str, seed: int = 1) -> DataFrame:
    """Return a reproducible 1% sample of orders, stratified by platform and month, for manual review."""
    return sampling.order_audit_sample(
        Lineage.from_folder(spark, folder).order_headers, seed
    )
