"""Schema definitions for the five export feeds and their supporting tables."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame

from tallyhouse.functions.money import MONEY_TYPE


def to_schema_ddl(column_types: Mapping[str, str]) -> str:
    """Convert a mapping of column names to types into a Spark DDL schema string."""
    return ", ".join(
        f"{name} {spark_type}" for name, spark_type in column_types.items()
    )


class Field(NamedTuple):
    """An export column, defined by its source header name, table column name and Spark type."""

    header: str
    name: str
    type: str = "string"


@dataclass(frozen=True)
class Feed:
    """An export feed definition: delimited text if ``separator`` is set, otherwise a workbook ``sheet``.

    ``control_column`` is the amount column summed as a control total during ingestion. ``date_column``
    is the sheet column whose numeric values are interpreted as Excel serial dates.
    """

    name: str
    fields: tuple[Field, ...]
    control_column: str | None = None
    separator: str | None = None
    sheet: str | None = None
    date_column: str | None = None

    @property
    def columns(self) -> list[str]:
        """All column names, in export order."""
        return [field.name for field in self.fields]

    @property
    def money_columns(self) -> list[str]:
        """The names of the monetary columns."""
        return [field.name for field in self.fields if field.type == MONEY_TYPE]

    @property
    def control_header(self) -> str:
        """The source header name of the control column."""
        return self.fields[self.columns.index(self.control_column)].header

    @property
    def schema(self) -> str:
        """The DDL schema of the raw table: the export columns plus the ``loaded_at`` timestamp."""
        return to_schema_ddl(
            {field.name: field.type for field in self.fields}
            | {"loaded_at": "timestamp"}
        )

    @property
    def raw_table(self) -> str:
        """The name of the raw table that the feed is ingested into."""
        return f"{self.name}_raw"

    def with_header_names(self, df: DataFrame) -> DataFrame:
        """Rename columns to their source header names, including spaces and hyphens."""
        return df.withColumnsRenamed(
            {field.name: field.header for field in self.fields}
        )

    def with_column_names(self, df: DataFrame) -> DataFrame:
        """Rename source headers to table column names, reversing ``with_header_names``."""
        return df.withColumnsRenamed(
            {field.header: field.name for field in self.fields}
        )


def _hyphenated_field(name: str, spark_type: str = "string") -> Field:
    return Field(name.replace("_", "-"), name, spark_type)


# Header names and field order match each channel's export format.
SHOPIFY_ORDERS = Feed(
    "shopify_orders",
    (
        Field("Name", "order_name"),
        Field("Email", "email"),
        Field("Financial Status", "financial_status"),
        Field("Paid at", "paid_at"),
        Field("Currency", "currency"),
        Field("Subtotal", "subtotal", MONEY_TYPE),
        Field("Shipping", "shipping", MONEY_TYPE),
        Field("Taxes", "taxes", MONEY_TYPE),
        Field("Total", "total", MONEY_TYPE),
        Field("Discount Code", "discount_code"),
        Field("Discount Amount", "discount_amount", MONEY_TYPE),
        Field("Lineitem quantity", "lineitem_quantity", "int"),
        Field("Lineitem name", "lineitem_name"),
        Field("Lineitem price", "lineitem_price", MONEY_TYPE),
        Field("Lineitem sku", "lineitem_sku"),
        Field("Billing Name", "billing_name"),
        Field("Billing City", "billing_city"),
        Field("Billing Province", "billing_province"),
        Field("Billing Zip", "billing_zip"),
        Field("Billing Country", "billing_country"),
        Field("Shipping Name", "shipping_name"),
        Field("Shipping City", "shipping_city"),
        Field("Shipping Province", "shipping_province"),
        Field("Shipping Zip", "shipping_zip"),
        Field("Shipping Country", "shipping_country"),
    ),
    control_column="subtotal",
    separator=",",
)

AMAZON_ORDERS = Feed(
    "amazon_orders",
    (
        _hyphenated_field("amazon_order_id"),
        _hyphenated_field("purchase_date"),
        _hyphenated_field("order_status"),
        _hyphenated_field("fulfillment_channel"),
        _hyphenated_field("sku"),
        _hyphenated_field("asin"),
        _hyphenated_field("product_name"),
        _hyphenated_field("quantity", "int"),
        _hyphenated_field("currency"),
        _hyphenated_field("item_price", MONEY_TYPE),
        _hyphenated_field("item_tax", MONEY_TYPE),
        _hyphenated_field("shipping_price", MONEY_TYPE),
        _hyphenated_field("ship_city"),
        _hyphenated_field("ship_state"),
        _hyphenated_field("ship_postal_code"),
        _hyphenated_field("ship_country"),
    ),
    control_column="item_price",
    separator="\t",
)

AMAZON_SETTLEMENT = Feed(
    "amazon_settlement",
    (
        _hyphenated_field("settlement_id", "bigint"),
        _hyphenated_field("order_id"),
        _hyphenated_field("sku"),
        _hyphenated_field("amount_type"),
        _hyphenated_field("amount_description"),
        _hyphenated_field("amount", MONEY_TYPE),
    ),
    control_column="amount",
    separator="\t",
)

TIKTOK_ORDERS = Feed(
    "tiktok_orders",
    (
        Field("Order ID", "order_id"),
        Field("Order Date", "order_date"),
        Field("SKU ID", "sku_id"),
        Field("Product Name", "product_name"),
        Field("Quantity", "quantity", "int"),
        Field("Currency", "currency"),
        Field("Gross Sales", "gross_sales", MONEY_TYPE),
        Field("Seller Discount", "seller_discount", MONEY_TYPE),
        Field("Net Sales", "net_sales", MONEY_TYPE),
        Field("Transaction Fee", "transaction_fee", MONEY_TYPE),
        Field("Referral Fee", "referral_fee", MONEY_TYPE),
        Field("Affiliate Creator", "affiliate_creator"),
        Field("Affiliate Commission", "affiliate_commission", MONEY_TYPE),
        Field("Settlement Amount", "settlement_amount", MONEY_TYPE),
    ),
    control_column="gross_sales",
    sheet="Orders",
    date_column="order_date",
)

TIKTOK_ADJUSTMENTS = Feed(
    "tiktok_adjustments",
    (
        Field("Adjustment ID", "adjustment_id"),
        Field("Adjustment Date", "adjustment_date"),
        Field("Related Order ID", "related_order_id"),
        Field("Adjustment Type", "adjustment_type"),
        Field("Adjustment Amount", "adjustment_amount", MONEY_TYPE),
        Field("Currency", "currency"),
    ),
    control_column="adjustment_amount",
    sheet="Adjustments",
    date_column="adjustment_date",
)

TEXT_FEEDS = (SHOPIFY_ORDERS, AMAZON_ORDERS, AMAZON_SETTLEMENT)
SHEET_FEEDS = (TIKTOK_ORDERS, TIKTOK_ADJUSTMENTS)
FEEDS = {feed.name: feed for feed in TEXT_FEEDS + SHEET_FEEDS}

PRODUCT_MASTER_TYPES = {
    "product_id": "string",
    "product_name": "string",
    "category": "string",
    "shopify_sku": "string",
    "amazon_sku": "string",
    "tiktok_sku": "string",
    "base_price_usd": MONEY_TYPE,
    "weight_oz": "int",
}

TABLE_SCHEMAS = {
    **{name: feed.schema for name, feed in FEEDS.items()},
    "product_master": to_schema_ddl(PRODUCT_MASTER_TYPES),
    "fx_rates": "rate_date date, currency string, usd_rate decimal(12,6)",
    "export_files": "file_id bigint, feed string, file_name string, content string, loaded_at timestamp",
    "export_workbooks": "file_id bigint, file_name string, content binary, loaded_at timestamp",
}
