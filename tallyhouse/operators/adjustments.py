"""TikTok refunds and corrections, which arrive in a separate feed and never change an order's status."""

from __future__ import annotations

from collections.abc import Mapping
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.channels import TIKTOK
from tallyhouse.functions import dates, money
from tallyhouse.operators.cleaning import FIXED_RATES
from tallyhouse.operators.frames import union_by_name
from tallyhouse.sources.feeds import TIKTOK_ADJUSTMENTS

REFUND = "Refund"
CORRECTION = "Correction"


def deduplicate_adjustments(adjustments: DataFrame) -> DataFrame:
    """Deduplicate adjustments across loads, keeping only the feed's columns."""
    return adjustments.select(*TIKTOK_ADJUSTMENTS.columns).distinct()


def refunded_orders(adjustments: DataFrame) -> DataFrame:
    """Return the distinct ``(platform, order_id)`` keys of orders with a refund."""
    refunds = adjustments.filter(
        (F.col("adjustment_type") == REFUND) & F.isnotnull("related_order_id")
    )
    order_ids = refunds.select(F.col("related_order_id").alias("order_id")).distinct()
    return order_ids.select(F.lit(TIKTOK.platform).alias("platform"), "order_id")


def order_adjustments(
    clean_tiktok: DataFrame,
    adjustments: DataFrame,
    rates: Mapping[str, Decimal] = FIXED_RATES,
) -> DataFrame:
    """Compute each order's USD settlement before and after adjustments. Unmatched adjustments are dropped."""
    lines = clean_tiktok.select(
        "order_id", "order_date_utc", "settlement_amount", F.lit(True).alias("ordered")
    )
    usd_adjustments = deduplicate_adjustments(adjustments).select(
        F.col("related_order_id").alias("order_id"),
        F.col("adjustment_type").eqNullSafe(REFUND).alias("is_refund"),
        money.convert_to_usd("adjustment_amount", "currency", rates).alias("amount"),
    )
    by_order = union_by_name([lines, usd_adjustments]).groupBy("order_id")
    totals = by_order.agg(
        F.min("order_date_utc").alias("order_date_utc"),
        money.sum_or_zero("settlement_amount").alias("settlement_amount"),
        F.count("is_refund").alias("adjustment_count"),
        F.count_if("is_refund").alias("refund_count"),
        money.sum_or_zero("amount", where="is_refund").alias("refund_usd"),
        money.sum_or_zero("amount", where="NOT is_refund").alias("correction_usd"),
        F.bool_or("ordered").alias("ordered"),
    )
    adjusted_settlement = money.round_to_cents(
        "settlement_amount + refund_usd + correction_usd"
    )
    return (
        totals.filter("ordered")
        .drop("ordered")
        .withColumn("adjusted_settlement", adjusted_settlement)
    )


def daily_adjustment_totals(
    adjustments: DataFrame, rates: Mapping[str, Decimal] = FIXED_RATES
) -> DataFrame:
    """Aggregate adjustment count and USD amount by day and kind. The input must already be deduplicated."""
    adjustment_type = F.col("adjustment_type")
    kind = (
        F.when(adjustment_type == REFUND, "refund")
        .when(adjustment_type == CORRECTION, "correction")
        .otherwise("other")
    )
    day = dates.parse_us_day(F.col("adjustment_date"))
    converted = adjustments.withColumn(
        "dollars", money.convert_to_usd("adjustment_amount", "currency", rates)
    )
    return converted.groupBy(day.alias("adjustment_day"), kind.alias("kind")).agg(
        F.count("*").alias("adjustments"),
        money.sum_or_zero("dollars").alias("amount_usd"),
    )
