"""The subsets of the order fact that reports are built on."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.channels import SHOPIFY
from tallyhouse.functions import dates
from tallyhouse.functions.text import UNKNOWN
from tallyhouse.operators.frames import drop_null_rows

# How Shopify and Amazon spell the status of an order whose money went back.
REFUND_STATUSES = ("refunded", "Cancelled")
# The column by which stored facts are divided, as in 2025-07. Reports do not show it.
STORED_MONTH = "stored_month"


def is_refunded(statuses: Sequence[str] = REFUND_STATUSES) -> Column:
    """Whether a line's status is a refund. Never null."""
    return F.isnotnull("order_status") & F.col("order_status").isin(*statuses)


def refunded_lines(
    lines: DataFrame, statuses: Sequence[str] = REFUND_STATUSES
) -> DataFrame:
    """The lines of refunded and cancelled orders."""
    return lines.filter(is_refunded(statuses))


def mark_as_stored(table: DataFrame) -> DataFrame:
    """Note that a table's dates come from storage, where a filter on them can skip files."""
    return (
        table.withMetadata("order_date_utc", {"stored": True})
        if "order_date_utc" in table.columns
        else table
    )


def dated(lines: DataFrame) -> DataFrame:
    """The lines that can be placed in time."""
    if lines.schema["order_date_utc"].metadata.get("stored"):
        return drop_null_rows(lines, "order_date_utc")
    # A bare filter is pushed below the step that parses the date, and every date is then parsed twice.
    # No filter is pushed through a generator.
    parsed_once = lines.withColumn(
        "order_date_utc", F.explode(F.array("order_date_utc"))
    )
    return drop_null_rows(parsed_once, "order_date_utc")


def identified_orders(
    lines: DataFrame, platforms: Sequence[str] = (SHOPIFY.platform,)
) -> DataFrame:
    """Dated lines of known customers. This also removes ``unknown``, the hottest email, before any shuffle."""
    return dated(lines).filter(
        F.col("platform").isin(*platforms) & (F.col("customer_email") != UNKNOWN)
    )


def reporting_slice(
    lines: DataFrame,
    start: date | None = None,
    end: date | None = None,
    platforms: Sequence[str] | None = None,
) -> DataFrame:
    """The lines of ``platforms`` from ``start`` up to but excluding ``end``, in UTC. ``None`` leaves a side open."""
    if start is not None:
        lines = lines.filter(F.col("order_date_utc") >= dates.utc_midnight(start))
    if end is not None:
        lines = lines.filter(F.col("order_date_utc") < dates.utc_midnight(end))
    if STORED_MONTH in lines.columns and (start or end):
        first = start or date.min
        last = end - timedelta(days=1) if end else date.max
        lines = lines.filter(
            F.col(STORED_MONTH).between(first.isoformat()[:7], last.isoformat()[:7])
        )
    if platforms is not None:
        lines = lines.filter(F.col("platform").isin(list(platforms)))
    return lines
