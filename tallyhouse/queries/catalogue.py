"""Queries for cross-channel product analysis and SKU mapping maintenance."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.operators import baskets, catalogue
from tallyhouse.plans.lineage import Lineage


def cross_channel_products(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each product's units sold and realised price across the three platforms."""
    lineage = Lineage.from_folder(spark, folder)
    return catalogue.cross_channel_products(lineage.fact_orders, lineage.dim_products)


def sku_mapping_review(spark: SparkSession, folder: str) -> DataFrame:
    """Return sold SKUs that are missing or duplicated in the mapping, with the affected sales."""
    lineage = Lineage.from_folder(spark, folder)
    return catalogue.sku_mapping_review(lineage.clean_orders, lineage.dim_products)


def product_title_match(spark: SparkSession, folder: str) -> DataFrame:
    """Return the best-matching product for each title on an unmapped order line."""
    lineage = Lineage.from_folder(spark, folder)
    return catalogue.product_title_match(lineage.fact_orders, lineage.dim_products)


def frequent_product_sets(spark: SparkSession, folder: str) -> DataFrame:
    """Return sets of products that Shopify customers frequently order together."""
    return baskets.frequent_product_sets(
        Lineage.from_folder(spark, folder).shopify_lines
    )
