"""Pivot Amazon's settlement ledger from one row per amount type to one row per settled item, and reconcile it."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.channels import AMAZON
from tallyhouse.functions import dates, money
from tallyhouse.operators.joins import skew_aware_join

ITEM_KEYS = ("settlement_id", "order_id", "sku")
PRINCIPAL = "Principal"
SHIPPED = "Shipped"

# Maps each Amazon amount description to the column it is summed into.
AMOUNT_KINDS: Mapping[str, str] = {
    PRINCIPAL: "item_revenue",
    "Tax": "item_tax",
    "Shipping": "shipping_revenue",
    "Commission": "referral_fee",
    "FBAPerUnitFulfillmentFee": "fba_fee",
}


def pivot_settlement(
    ledger: DataFrame, amount_kinds: Mapping[str, str] = AMOUNT_KINDS
) -> DataFrame:
    """Pivot to one row per batch, order and SKU, with a column per amount kind and ``other_amount`` for the rest.

    Conditional sums need one shuffle where ``pivot`` needs two, and keep the schema independent of the data.
    """
    conditions = {
        name: f"amount_description <=> {kind!r}" for kind, name in amount_kinds.items()
    }
    conditions["other_amount"] = f"NOT ({' OR '.join(conditions.values())})"
    sums = [
        money.sum_or_zero("amount", where=condition).alias(name)
        for name, condition in conditions.items()
    ]
    return ledger.groupBy(*ITEM_KEYS).agg(*sums)


def settlement_net(items: DataFrame) -> DataFrame:
    """Add ``net_revenue``, excluding tax (a pass-through) and ``other_amount`` (unattributed)."""
    return items.withColumn(
        "net_revenue",
        money.round_to_cents(
            "item_revenue + shipping_revenue + referral_fee + fba_fee"
        ),
    )


def settlement_payouts(items: DataFrame) -> DataFrame:
    """Aggregate amounts per settlement batch. ``payout`` is their total and should match the bank statement."""
    amount_columns = [*AMOUNT_KINDS.values(), "other_amount"]
    batches = items.groupBy("settlement_id").agg(
        F.count_if(F.col("item_revenue") > 0).alias("sold_items"),
        F.count_if(F.col("item_revenue") < 0).alias("reversed_items"),
        *(money.total(name).alias(name) for name in amount_columns),
    )
    return batches.withColumn(
        "payout", money.round_to_cents(" + ".join(amount_columns))
    )


def amazon_order_dates(raw_amazon: DataFrame) -> DataFrame:
    """Return each order's ``order_date_utc`` from the raw Amazon order reports.

    Deduplication keeps the earliest report, so a ``min`` aggregate gives the same date while reading
    only two columns and avoiding a sort.
    """
    return raw_amazon.groupBy(F.col(AMAZON.order_id).alias("order_id")).agg(
        F.min(dates.parse_instant(F.col(AMAZON.date_text))).alias("order_date_utc")
    )


def backfill_order_date(items: DataFrame, order_dates: DataFrame) -> DataFrame:
    """Join order dates onto settled items. Unmatched items and account-level charges get a null date.

    The ledger is pivoted first, so even a hot order key contributes only one row per batch and SKU to the join.
    """
    return skew_aware_join(items, order_dates, ["order_id"])


def reconcile_settlements(orders: DataFrame, ledger: DataFrame) -> DataFrame:
    """Reconcile each cleaned Amazon order's item price against its settled principal."""
    principal = money.total("amount", where=f"amount_description = '{PRINCIPAL}'")
    settled_amounts = (
        ledger.filter(F.isnotnull("order_id"))
        .groupBy("order_id")
        .agg(
            F.count_distinct("settlement_id").alias("batches"),
            principal.alias("settled_amount"),
        )
    )
    order_amounts = orders.select(
        F.col(AMAZON.order_id).alias("order_id"),
        "order_status",
        "item_price",
        F.lit(True).alias("reported"),
    )
    difference = money.round_to_cents(
        money.or_zero("settled_amount") - money.or_zero("item_price")
    )
    is_shipped = F.col("order_status").eqNullSafe(SHIPPED)
    is_unpaid = F.isnull("batches")
    outcome = (
        F.when(F.isnull("reported"), "orphan")
        .when(is_unpaid & is_shipped, "unsettled")
        .when(is_unpaid, "not_due")
        .when(~is_shipped, "unexpected")
        .when(difference == 0, "matched")
        .otherwise("amount_differs")
    )
    return order_amounts.join(settled_amounts, "order_id", "full").select(
        "order_id",
        "order_status",
        F.col("item_price").alias("ordered_amount"),
        F.zeroifnull("batches").alias("batches"),
        money.or_zero("settled_amount").alias("settled_amount"),
        difference.alias("difference"),
        outcome.alias("outcome"),
    )
