"""The star schema: two dimension tables, and two fact tables to which every channel is conformed.

A channel is conformed by a mapping from fact columns to SQL expressions over its cleaned rows.
Fact columns omitted from a mapping are selected by name. To add a channel, pass its
cleaned DataFrame and mapping to ``to_order_lines`` and ``to_financial_lines``.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.channels import AMAZON, SHOPIFY, TIKTOK, Channel
from tallyhouse.functions import money
from tallyhouse.functions.money import MONEY_TYPE
from tallyhouse.functions.text import UNKNOWN
from tallyhouse.operators.cleaning import map_sku
from tallyhouse.operators.filters import is_refunded
from tallyhouse.operators.frames import first_per_group
from tallyhouse.operators.settlement import backfill_order_date
from tallyhouse.sources.feeds import PRODUCT_MASTER_TYPES

_LINE_KEY_TYPES = {
    "order_id": "string",
    "platform": "string",
    "order_date_utc": "timestamp",
    "product_id": "string",
}
ORDER_AMOUNTS = ("gross_sales", "discount_amount", "shipping", "tax", "total")
FEE_COLUMNS = ("platform_fee", "fulfillment_fee", "affiliate_commission")
FINANCIAL_AMOUNTS = ("gross_revenue", *FEE_COLUMNS, "net_revenue")

ORDER_FACT_TYPES = {
    **_LINE_KEY_TYPES,
    "product_name": "string",
    "quantity": "int",
    "unit_price": "double",
    **dict.fromkeys(ORDER_AMOUNTS, MONEY_TYPE),
    **dict.fromkeys(("order_status", "customer_email", "state", "currency"), "string"),
}
FINANCIAL_FACT_TYPES = {
    **_LINE_KEY_TYPES,
    **dict.fromkeys(FINANCIAL_AMOUNTS, MONEY_TYPE),
}

SHOPIFY_ORDER_MAPPING = {
    "order_id": "order_name",
    "product_name": "lineitem_name",
    "quantity": "lineitem_quantity",
    "unit_price": "lineitem_price",
    "gross_sales": "subtotal",
    "tax": "taxes",
    "order_status": "financial_status",
    "state": "billing_province",
}
AMAZON_ORDER_MAPPING = {
    "order_id": "amazon_order_id",
    "unit_price": "try_divide(double(item_price), quantity)",
    "gross_sales": "item_price",
    "discount_amount": "0",
    "shipping": "shipping_price",
    "tax": "item_tax",
    "total": "item_price + shipping_price + item_tax",
    "customer_email": f"'{UNKNOWN}'",
    "state": "ship_state",
}
# TikTok does not report what the buyer paid, so its total is the seller's payout.
TIKTOK_ORDER_MAPPING = {
    "unit_price": "try_divide(double(gross_sales), quantity)",
    "discount_amount": "seller_discount",
    "shipping": "0",
    "tax": "0",
    "total": "settlement_amount",
    "order_status": "'completed'",
    "customer_email": f"'{UNKNOWN}'",
    "state": f"'{UNKNOWN}'",
}
_ORDER_MAPPINGS = {
    SHOPIFY: SHOPIFY_ORDER_MAPPING,
    AMAZON: AMAZON_ORDER_MAPPING,
    TIKTOK: TIKTOK_ORDER_MAPPING,
}
SOURCE_SKU = "source_sku"

_ZERO_FEE_MAPPING = dict.fromkeys(FEE_COLUMNS, "0")
SHOPIFY_FINANCIAL_MAPPING = _ZERO_FEE_MAPPING | {
    "order_id": "order_name",
    "gross_revenue": "subtotal",
    "net_revenue": "subtotal",
}
AMAZON_FINANCIAL_MAPPING = _ZERO_FEE_MAPPING | {
    "gross_revenue": "item_revenue",
    "platform_fee": "referral_fee",
    "fulfillment_fee": "fba_fee",
}
TIKTOK_FINANCIAL_MAPPING = {
    "gross_revenue": "net_sales",
    "platform_fee": "transaction_fee + referral_fee",
    "fulfillment_fee": "0",
    "net_revenue": "settlement_amount",
}


def fact_expressions(
    fact_schema: Mapping[str, str], platform: str, mapping: Mapping[str, str]
) -> list[str]:
    """Build the SQL expressions that select and cast a channel's columns to a fact schema."""
    sources = {"platform": f"'{platform}'", "currency": "'USD'", **mapping}
    return [
        f"CAST({sources.get(name, name)} AS {spark_type}) AS {name}"
        for name, spark_type in fact_schema.items()
    ]


def to_order_lines(
    clean_df: DataFrame, platform: str, mapping: Mapping[str, str]
) -> DataFrame:
    """Conform a channel's cleaned rows to the order fact schema."""
    return clean_df.selectExpr(*fact_expressions(ORDER_FACT_TYPES, platform, mapping))


def to_order_lines_with_sku(channel: Channel, clean_df: DataFrame) -> DataFrame:
    """Conform a built-in channel's cleaned rows to the order fact schema and append the source SKU column."""
    columns = fact_expressions(
        ORDER_FACT_TYPES, channel.platform, _ORDER_MAPPINGS[channel]
    )
    return clean_df.selectExpr(*columns, f"{channel.sku} AS {SOURCE_SKU}")


def to_financial_lines(
    clean_df: DataFrame, platform: str, mapping: Mapping[str, str]
) -> DataFrame:
    """Conform a channel's cleaned rows to the financial fact schema. Fees are negative."""
    return clean_df.selectExpr(
        *fact_expressions(FINANCIAL_FACT_TYPES, platform, mapping)
    )


def shopify_order_lines(clean_df: DataFrame) -> DataFrame:
    """Conform cleaned Shopify lines to the order fact schema."""
    return to_order_lines(clean_df, SHOPIFY.platform, SHOPIFY_ORDER_MAPPING)


def amazon_order_lines(clean_df: DataFrame) -> DataFrame:
    """Conform cleaned Amazon orders to the order fact schema. They have no discount and no known customer."""
    return to_order_lines(clean_df, AMAZON.platform, AMAZON_ORDER_MAPPING)


def tiktok_order_lines(clean_df: DataFrame) -> DataFrame:
    """Conform cleaned TikTok lines to the order fact schema. All are settled, so their status is ``completed``."""
    return to_order_lines(clean_df, TIKTOK.platform, TIKTOK_ORDER_MAPPING)


def shopify_financials(clean_df: DataFrame) -> DataFrame:
    """Conform cleaned Shopify lines to the financial fact schema. The export has no fees, so net equals gross."""
    return to_financial_lines(clean_df, SHOPIFY.platform, SHOPIFY_FINANCIAL_MAPPING)


def amazon_financials(
    items: DataFrame, products: DataFrame, order_dates: DataFrame
) -> DataFrame:
    """Conform settled items to the financial fact schema, looking up products by ledger SKU and dates by order ID."""
    enriched_items = backfill_order_date(map_sku(items, products, AMAZON), order_dates)
    return to_financial_lines(enriched_items, AMAZON.platform, AMAZON_FINANCIAL_MAPPING)


def tiktok_financials(clean_df: DataFrame) -> DataFrame:
    """Conform cleaned TikTok lines to the financial fact schema. Gross revenue is after the seller's discount."""
    return to_financial_lines(clean_df, TIKTOK.platform, TIKTOK_FINANCIAL_MAPPING)


def dim_products(product_master: DataFrame) -> DataFrame:
    """Build the product dimension. Raises ``ValueError`` on schema drift in the manually maintained master."""
    actual_types = dict(product_master.dtypes)
    schema_errors = [
        f"{name} should be {spark_type} but is {actual_types.get(name, 'missing')}"
        for name, spark_type in PRODUCT_MASTER_TYPES.items()
        if actual_types.get(name) != spark_type
    ]
    if schema_errors:
        raise ValueError(f"product master: {'; '.join(schema_errors)}")
    return product_master.select(*PRODUCT_MASTER_TYPES)


def dim_customers(clean_shopify: DataFrame) -> DataFrame:
    """Build the customer dimension: one row per known email, with the billing details of its earliest line."""
    return earliest_details(extract_billing_details(clean_shopify)).drop(
        "order_date_utc"
    )


def extract_billing_details(clean_shopify: DataFrame) -> DataFrame:
    """Select the billing name, address and order date from each line with a known customer email."""
    column_renames = {
        "billing_name": "customer_name",
        "billing_city": "city",
        "billing_province": "state",
        "billing_zip": "zip_code",
    }
    identified_lines = clean_shopify.filter(F.col("customer_email") != UNKNOWN)
    return identified_lines.select(
        "customer_email", *column_renames, "order_date_utc"
    ).withColumnsRenamed(column_renames)


def earliest_details(billing_details: DataFrame) -> DataFrame:
    """Deduplicate billing details to the earliest row per customer, breaking ties by ascending name and address."""
    sort_order = map(
        F.asc_nulls_last,
        ["order_date_utc", "customer_name", "city", "state", "zip_code"],
    )
    return first_per_group(billing_details, ["customer_email"], list(sort_order))


def order_headers(lines: DataFrame) -> DataFrame:
    """Roll order lines up to one row per platform and order."""
    known_email = F.nullif("customer_email", F.lit(UNKNOWN))
    # A string min forces a sort-based aggregation, which is fastest with the high-cardinality key first.
    orders = lines.groupBy("order_id", "platform").agg(
        F.min("order_date_utc").alias("order_date_utc"),
        F.coalesce(F.min(known_email), F.lit(UNKNOWN)).alias("customer_email"),
        F.count("*").alias("line_count"),
        # collect_set is bounded by the product catalog size and avoids the second shuffle of a distinct count.
        F.size(F.collect_set("product_id")).cast("bigint").alias("product_count"),
        F.sum("quantity").alias("units"),
        *(money.total(name).alias(name) for name in ORDER_AMOUNTS),
        F.bool_or(is_refunded()).alias("refunded"),
    )
    return orders.selectExpr("platform", "* EXCEPT (platform)")
