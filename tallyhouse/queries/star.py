"""Queries for the cleaned feeds and the star schema."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.operators import filters
from tallyhouse.plans.lineage import Lineage
from tallyhouse.plans.silver import validate_products


def dim_products(spark: SparkSession, folder: str) -> DataFrame:
    """Return the schema-validated product dimension, logging SKUs that map to multiple products."""
    products_df = Lineage.from_folder(spark, folder, check_schemas=True).dim_products
    validate_products(products_df)
    return products_df


def dim_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Return each known Shopify customer with the billing details from their first order."""
    return Lineage.from_folder(spark, folder).dim_customers


def clean_shopify(spark: SparkSession, folder: str) -> DataFrame:
    """Return Shopify order lines, excluding test orders, normalized to UTC and mapped to products."""
    return Lineage.from_folder(spark, folder).clean_shopify


def clean_amazon(spark: SparkSession, folder: str) -> DataFrame:
    """Return the earliest record for each Amazon order, normalized to UTC and mapped to a product."""
    return Lineage.from_folder(spark, folder).clean_amazon


def clean_tiktok(spark: SparkSession, folder: str) -> DataFrame:
    """Return TikTok order lines converted to USD, normalized to UTC and mapped to products."""
    return Lineage.from_folder(spark, folder).clean_tiktok


def amazon_settlement_wide(spark: SparkSession, folder: str) -> DataFrame:
    """Pivot Amazon's settlement ledger to one row per settled item, with a column per amount type and net revenue."""
    return Lineage.from_folder(spark, folder).settled_items


def fact_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Return order lines from all channels in a common schema."""
    return Lineage.from_folder(spark, folder).fact_orders


def fact_financials(spark: SparkSession, folder: str) -> DataFrame:
    """Return revenue and fees from all channels in a common schema."""
    return Lineage.from_folder(spark, folder).fact_financials


def order_headers(spark: SparkSession, folder: str) -> DataFrame:
    """Return the order fact table aggregated to one row per order."""
    return Lineage.from_folder(spark, folder).order_headers


def refunded_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Return the lines of refunded and cancelled orders for individual follow-up."""
    return filters.refunded_lines(Lineage.from_folder(spark, folder).fact_orders)
