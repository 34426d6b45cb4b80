"""Clean each channel's order feed: filter statuses, parse dates, convert currencies, deduplicate and map SKUs.

All string comparisons are exact. An unparseable value becomes null and its row is kept, so
that the quality reports can account for it.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.channels import AMAZON, SHOPIFY, TIKTOK, Channel
from tallyhouse.functions import dates, money
from tallyhouse.functions.text import UNKNOWN, default_if_blank
from tallyhouse.operators.frames import first_per_group
from tallyhouse.operators.joins import look_up
from tallyhouse.sources.feeds import AMAZON_ORDERS, TIKTOK_ORDERS

# Fixed exchange rates, in USD per unit of each currency.
FIXED_RATES: Mapping[str, Decimal] = {"CAD": Decimal("0.74")}


def drop_voided(
    orders: DataFrame,
    status_column: str = "financial_status",
    voided_statuses: Sequence[str] = ("voided",),
) -> DataFrame:
    """Drop voided (test) orders and rows with a null status."""
    return orders.filter(~F.col(status_column).isin(*voided_statuses))


def parse_iso_timestamp(orders: DataFrame, column: str) -> DataFrame:
    """Add ``order_date_utc``, parsed from an ISO 8601 string with an offset."""
    return orders.withColumn("order_date_utc", dates.parse_instant(F.col(column)))


def parse_us_date(orders: DataFrame, column: str) -> DataFrame:
    """Add ``order_date_utc``, parsed from a month/day/year string as midnight UTC."""
    return orders.withColumn(
        "order_date_utc", dates.utc_midnight(dates.parse_us_day(F.col(column)))
    )


def fill_unknown(orders: DataFrame, column: str, output_column: str) -> DataFrame:
    """Copy ``column`` to ``output_column``, replacing null and empty values with ``unknown``."""
    return orders.withColumn(output_column, default_if_blank(F.col(column), UNKNOWN))


def convert_currency(
    df: DataFrame,
    amount_columns: Sequence[str],
    rates: Mapping[str, Decimal] = FIXED_RATES,
) -> DataFrame:
    """Convert each amount independently, set ``currency`` to USD and keep its old value in ``original_currency``."""
    converted = {
        name: money.convert_to_usd(name, "currency", rates) for name in amount_columns
    }
    return df.withColumns(
        {**converted, "currency": F.lit("USD"), "original_currency": F.col("currency")}
    )


def report_dedup_order(
    keep: str, tie_breakers: Sequence[str] = tuple(AMAZON_ORDERS.columns)
) -> list[Column]:
    """Return the sort order for deduplicating an order's reports: ``earliest`` or ``latest`` date first.

    Null dates sort last. Ties are broken by the latest load and then by ``tie_breakers`` ascending, so the
    result is deterministic regardless of input order.
    """
    date_orderings = {"earliest": F.asc_nulls_last, "latest": F.desc_nulls_last}
    if keep not in date_orderings:
        raise ValueError(f"keep must be 'earliest' or 'latest', not {keep!r}")
    return [
        date_orderings[keep]("order_date_utc"),
        F.desc("loaded_at"),
        *map(F.asc_nulls_last, tie_breakers),
    ]


def dedup_orders(
    reports: DataFrame, keys: Sequence[str] = (AMAZON.order_id,), keep: str = "earliest"
) -> DataFrame:
    """Deduplicate Amazon reports on ``keys``. Include ``sku`` in the keys to keep every line item."""
    return first_per_group(reports, keys, report_dedup_order(keep))


def map_sku(df: DataFrame, products: DataFrame, channel: Channel) -> DataFrame:
    """Add the ``product_id`` for each row's SKU, or null if the SKU is not in the product master.

    A duplicated SKU maps to its smallest ``product_id``, so the join preserves the row count.
    """
    listings = products.filter(f"{channel.master_sku} != ''").withColumnRenamed(
        channel.master_sku, channel.sku
    )
    lookup = listings.groupBy(channel.sku).agg(F.min("product_id").alias("product_id"))
    return look_up(df, lookup, [channel.sku])


def prepare_shopify(raw: DataFrame) -> DataFrame:
    """Apply the ``clean_shopify`` steps except product mapping, for jobs that only need customer data."""
    return fill_unknown(
        parse_iso_timestamp(drop_voided(raw), SHOPIFY.date_text),
        "email",
        "customer_email",
    )


def clean_shopify(raw: DataFrame, products: DataFrame) -> DataFrame:
    """Drop Shopify test orders, parse payment times to UTC, map SKUs and add a non-null ``customer_email``."""
    lines = parse_iso_timestamp(drop_voided(raw), SHOPIFY.date_text)
    return fill_unknown(map_sku(lines, products, SHOPIFY), "email", "customer_email")


def clean_amazon(raw: DataFrame, products: DataFrame) -> DataFrame:
    """Parse Amazon dates to UTC, keep the earliest report of each order and map SKUs."""
    return map_sku(
        dedup_orders(parse_iso_timestamp(raw, AMAZON.date_text)), products, AMAZON
    )


def clean_tiktok(
    raw: DataFrame, products: DataFrame, rates: Mapping[str, Decimal] = FIXED_RATES
) -> DataFrame:
    """Parse TikTok dates to UTC, convert amounts to USD and map SKUs."""
    converted = convert_currency(
        parse_us_date(raw, TIKTOK.date_text), TIKTOK_ORDERS.money_columns, rates
    )
    return map_sku(converted, products, TIKTOK)
