"""Finance queries for payouts, fees, margins and exchange rates."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.operators import exchange, fees, settlement, star
from tallyhouse.plans.lineage import Lineage
from tallyhouse.queries.settings import PlatformFilter


def tiktok_order_adjustments(spark: SparkSession, folder: str) -> DataFrame:
    """Return each TikTok order's payout before and after refunds and corrections."""
    return Lineage.from_folder(spark, folder).adjusted_tiktok_orders


def historical_fx_conversion(spark: SparkSession, folder: str) -> DataFrame:
    """Convert TikTok order lines at historical daily exchange rates and report the variance from the fixed rate."""
    tables = Lineage.from_folder(spark, folder)
    return exchange.historical_fx_conversion(
        tables.raw("tiktok_orders"), tables.raw("fx_rates")
    )


def shopify_processing_fees(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate Shopify's monthly margin after payment processing fees, which its export omits."""
    return fees.estimate_processing_fees(
        star.order_headers(Lineage.from_folder(spark, folder).shopify_lines)
    )


def channel_profitability(
    spark: SparkSession,
    folder: str,
    start: date | None = None,
    end: date | None = None,
    platforms: PlatformFilter = None,
) -> DataFrame:
    """Return comparable platform margins, net of discounts, all fees, refunds and corrections."""
    tables = Lineage.from_folder(spark, folder).sliced(start, end, platforms)
    return fees.channel_profitability(
        tables.fact_orders, tables.fact_financials, tables.adjusted_tiktok_orders
    )


def order_net_margin(spark: SparkSession, folder: str) -> DataFrame:
    """Return the net margin per order."""
    tables = Lineage.from_folder(spark, folder)
    return fees.order_net_margin(tables.fact_orders, tables.fact_financials)


def settlement_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile Amazon orders with the settlement ledger as matched, unpaid, orphaned or mismatched in amount."""
    tables = Lineage.from_folder(spark, folder)
    return settlement.reconcile_settlements(
        tables.clean_amazon, tables.raw("amazon_settlement")
    )


def fee_schedule_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Report marketplace fees that deviate from the fee schedule."""
    tables = Lineage.from_folder(spark, folder)
    return fees.fee_schedule_audit(
        tables.settled_items, tables.clean_amazon, tables.clean_tiktok
    )


def product_profitability(spark: SparkSession, folder: str) -> DataFrame:
    """Return the net margin per product and platform."""
    tables = Lineage.from_folder(spark, folder)
    return fees.product_profitability(tables.fact_financials, tables.dim_products)


def settlement_payouts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each Amazon payout and its component amounts for bank reconciliation."""
    return settlement.settlement_payouts(
        Lineage.from_folder(spark, folder).settled_items
    )
