"""Customer billing address history as a type 2 slowly changing dimension (SCD2)."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions import dates
from tallyhouse.functions.text import UNKNOWN
from tallyhouse.operators.asof import asof_join
from tallyhouse.operators.filters import dated, identified_orders
from tallyhouse.operators.frames import first_per_group

_ADDRESS_COLUMN_MAPPING = {
    "billing_city": "city",
    "billing_province": "state",
    "billing_zip": "zip_code",
}


def extract_address_observations(shopify: DataFrame) -> DataFrame:
    """Return the distinct order timestamps and billing addresses of identified customers from cleaned Shopify lines."""
    valid_lines = dated(shopify).filter(
        (F.col("customer_email") != UNKNOWN)
        & F.coalesce(*_ADDRESS_COLUMN_MAPPING).isNotNull()
    )
    return (
        valid_lines.select("customer_email", "order_date_utc", *_ADDRESS_COLUMN_MAPPING)
        .withColumnsRenamed(_ADDRESS_COLUMN_MAPPING)
        .distinct()
    )


def address_history(observations: DataFrame) -> DataFrame:
    """Build one SCD2 version per run of identical addresses of a customer. Timestamp ties keep the smallest address.

    To avoid skew, no window partition holds all of a customer's observations. Changes are detected within each
    week; a second window over one summary row per week detects changes between weeks and numbers the versions.
    """
    address_columns = list(_ADDRESS_COLUMN_MAPPING.values())
    keys = ["customer_email", "week"]
    week_window = Window.partitionBy(*keys).orderBy("valid_from")
    deduplicated = first_per_group(
        observations,
        ["customer_email", "order_date_utc"],
        [*map(F.asc_nulls_last, address_columns)],
    ).select(
        "customer_email",
        dates.period_start("week").alias("week"),
        F.col("order_date_utc").alias("valid_from"),
        F.struct(*address_columns).alias("address"),
    )
    runs = (
        deduplicated.withColumn(
            "moved", ~F.col("address").eqNullSafe(F.lag("address").over(week_window))
        )
        .filter("moved")
        .withColumns(
            {
                "run": F.row_number().over(week_window),
                "next_in_week": F.lead("valid_from").over(week_window),
            }
        )
    )
    valid_to = F.coalesce("next_in_week", "next_after_week")
    return (
        runs.join(_link_weekly_runs(runs), keys)
        .filter("run > continued")
        .select(
            "customer_email",
            F.expr("int(earlier_versions + run - continued)").alias("version"),
            "address.*",
            "valid_from",
            valid_to.alias("valid_to"),
            valid_to.isNull().alias("is_current"),
        )
    )


def _link_weekly_runs(runs: DataFrame) -> DataFrame:
    """Link address runs across week boundaries, returning one row per customer and week.

    ``continued`` is 1 if the week's first run continues the previous address, ``earlier_versions`` counts the
    versions started in earlier weeks, and ``next_after_week`` is the time of the first change in a later week.
    """
    weekly_summary = runs.groupBy("customer_email", "week").agg(
        F.count("*").alias("runs"),
        F.min_by("address", "run").alias("first_address"),
        F.max_by("address", "run").alias("last_address"),
        F.min("valid_from").alias("first_start"),
        F.min("next_in_week").alias("second_start"),
    )
    customer_window = Window.partitionBy("customer_email").orderBy("week")
    is_continuation = F.col("first_address").eqNullSafe(
        F.lag("last_address").over(customer_window)
    )
    new_versions = F.col("runs") - F.col("continued")
    first_change = F.when(F.col("continued") == 1, F.col("second_start")).otherwise(
        F.col("first_start")
    )
    return weekly_summary.withColumn("continued", is_continuation.cast("int")).select(
        "customer_email",
        "week",
        "continued",
        (F.sum(new_versions).over(customer_window) - new_versions).alias(
            "earlier_versions"
        ),
        F.min(first_change)
        .over(customer_window.rowsBetween(1, Window.unboundedFollowing))
        .alias("next_after_week"),
    )


def order_addresses(lines: DataFrame, history: DataFrame) -> DataFrame:
    """As-of join identified customers' orders, even those with no billing address, to the version valid at order time."""
    grouped_lines = identified_orders(lines).groupBy("order_id", "customer_email")
    orders = grouped_lines.agg(F.min("order_date_utc").alias("order_date_utc"))
    return asof_join(
        orders, history, ["customer_email"], "order_date_utc", "valid_from"
    )
