"""Currency conversion at the historical exchange rate as of each order's date."""

from __future__ import annotations

from collections.abc import Mapping
from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.channels import TIKTOK
from tallyhouse.functions import dates, money
from tallyhouse.operators.cleaning import FIXED_RATES, map_sku, parse_us_date
from tallyhouse.operators.joins import look_up
from tallyhouse.sources.feeds import TIKTOK_ORDERS


def attach_rate_asof(df: DataFrame, rates: DataFrame, date_column: str) -> DataFrame:
    """Add ``rate_date`` and ``usd_rate``: the latest rate for the row's currency on or before ``date_column``.

    Rates are forward-filled to one row per currency and calendar day, and dates after the last rate are
    clamped to it. The as-of join thus becomes two equi-joins on tables that grow only with the date range,
    and ``df`` is never sorted or grouped by currency. USD rows get a rate of 1 and a null ``rate_date``.
    """
    foreign_rates = rates.filter(F.col("currency") != "USD").select(
        "currency", "rate_date", "usd_rate"
    )
    next_date = F.lead("rate_date").over(
        Window.partitionBy("currency").orderBy("rate_date", "usd_rate")
    )
    daily_rates = (
        foreign_rates.withColumn(
            "valid_until", F.coalesce(F.date_sub(next_date, 1), "rate_date")
        )
        .filter(F.col("valid_until") >= F.col("rate_date"))
        .withColumn("lookup_day", F.explode(F.sequence("rate_date", "valid_until")))
    )
    latest_rate_dates = foreign_rates.groupBy("currency").agg(
        F.max("rate_date").alias("newest_date")
    )
    lookup_day = F.when(
        F.col(date_column) > F.col("newest_date"), F.col("newest_date")
    ).otherwise(F.col(date_column))
    with_join_key = look_up(df, latest_rate_dates, ["currency"]).withColumn(
        "lookup_day", lookup_day
    )
    rate = F.when(F.col("currency") == "USD", F.lit(Decimal(1))).otherwise(
        F.col("usd_rate")
    )
    return look_up(with_join_key, daily_rates, ["currency", "lookup_day"]).select(
        *df.columns,
        "rate_date",
        rate.cast(rates.schema["usd_rate"].dataType).alias("usd_rate"),
    )


def convert_currency_asof(
    df: DataFrame, rates: DataFrame, amount_columns: Mapping[str, str], date_column: str
) -> DataFrame:
    """Add the as-of rate and a USD column for each ``output: source`` pair in ``amount_columns``."""
    converted = {
        output: money.round_to_cents(F.col(source) * F.col("usd_rate"))
        for output, source in amount_columns.items()
    }
    return attach_rate_asof(df, rates, date_column).withColumns(converted)


def clean_tiktok_asof(
    raw: DataFrame, products: DataFrame, rates: DataFrame
) -> DataFrame:
    """Clean lines like ``clean_tiktok``, but at each line's as-of ``usd_rate``, falling back to the fixed rates."""
    lines = parse_us_date(raw, TIKTOK.date_text).withColumn(
        "order_day", dates.to_utc_date()
    )
    converted = {
        name: F.coalesce(
            money.round_to_cents(F.col(name) * F.col("usd_rate")),
            money.convert_to_usd(name, "currency", FIXED_RATES),
        )
        for name in TIKTOK_ORDERS.money_columns
    }
    currency_columns = {
        "currency": F.lit("USD"),
        "original_currency": F.col("currency"),
    }
    return map_sku(
        attach_rate_asof(lines, rates, "order_day").withColumns(
            converted | currency_columns
        ),
        products,
        TIKTOK,
    )


def historical_fx_conversion(
    tiktok_orders: DataFrame,
    rates: DataFrame,
    fixed_rates: Mapping[str, Decimal] = FIXED_RATES,
) -> DataFrame:
    """Convert raw TikTok lines at historical rates and report the gross sales difference from the fixed rate."""
    amount_columns = {
        "gross_sales_usd": "gross_sales",
        "net_sales_usd": "net_sales",
        "settlement_usd": "settlement_amount",
    }
    orders = tiktok_orders.withColumn(
        "order_day", dates.parse_us_day(F.col(TIKTOK.date_text))
    )
    fixed_rate_gap = F.col("gross_sales_usd") - money.convert_to_usd(
        "gross_sales", "currency", fixed_rates
    )
    return convert_currency_asof(orders, rates, amount_columns, "order_day").select(
        "order_id",
        "order_day",
        "currency",
        "rate_date",
        "usd_rate",
        *amount_columns,
        money.round_to_cents(fixed_rate_gap).alias("fixed_rate_gap"),
    )
