"""Cohort and retention analysis, with customers grouped by the month of their first order.

The cohort mart has at most one row per pair of calendar months, so its size, and that of every
report derived from it, does not grow with the number of orders.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions import dates, money
from tallyhouse.operators.filters import identified_orders
from tallyhouse.operators.frames import add_row_number, drop_null_rows
from tallyhouse.operators.joins import skew_aware_join


def first_purchase(lines: DataFrame) -> DataFrame:
    """Return each identified customer's first order month as ``cohort_month``."""
    first_month = dates.period_label(
        "month", dates.to_utc_date(F.min("order_date_utc"))
    )
    return (
        identified_orders(lines)
        .groupBy("customer_email")
        .agg(first_month.alias("cohort_month"))
    )


def cohort_sizes(first_purchases: DataFrame) -> DataFrame:
    """Count the customers acquired in each month."""
    return first_purchases.groupBy("cohort_month").agg(
        F.count("*").alias("cohort_size")
    )


def assign_cohort(lines: DataFrame) -> DataFrame:
    """Return identified customers' lines with ``cohort_month`` and ``months_since_first``, for drill-down."""
    cohort_lines = skew_aware_join(
        identified_orders(lines), first_purchase(lines), ["customer_email"], "inner"
    )
    months_since_first = dates.month_index(dates.to_utc_date()) - dates.month_index(
        dates.parse_month_label("cohort_month")
    )
    return cohort_lines.withColumn("months_since_first", months_since_first)


def customer_months(lines: DataFrame) -> DataFrame:
    """Aggregate ``lines`` and ``revenue`` per identified ``customer`` and ``month``.

    Pre-aggregating to this grain bounds the window partition of even the largest account, and turns a distinct
    count of customers into a plain count.
    """
    return (
        identified_orders(lines)
        .groupBy(
            F.col("customer_email").alias("customer"),
            dates.period_start("month").alias("month"),
        )
        .agg(F.count("*").alias("lines"), money.total("gross_sales").alias("revenue"))
    )


def customer_cohort(lines: DataFrame) -> DataFrame:
    """Compute active customers, line count, revenue and retention per cohort and month since the first order."""
    return cohort_mart(add_cohort_column(customer_months(lines)))


def person_cohort(lines: DataFrame, identities: DataFrame) -> DataFrame:
    """Build the cohort mart by person instead of email, so that a buyer with a new email is not counted as new.

    ``identities`` maps each ``customer_email`` to a ``person_id``. Unmatched emails are dropped.
    """
    person_lookup = identities.select(
        F.col("customer_email").alias("customer"), "person_id"
    )
    person_months = (
        customer_months(lines)
        .join(person_lookup, "customer")
        .groupBy(F.col("person_id").alias("customer"), "month")
        .agg(F.sum("lines").alias("lines"), money.total("revenue").alias("revenue"))
    )
    return cohort_mart(add_cohort_column(person_months))


def add_cohort_column(active_months: DataFrame) -> DataFrame:
    """Add each customer's first month as ``cohort`` to the output of ``customer_months``."""
    return active_months.withColumn(
        "cohort", F.min("month").over(Window.partitionBy("customer"))
    )


def cohort_mart(active_months: DataFrame) -> DataFrame:
    """Build the cohort mart from the output of ``add_cohort_column``."""
    activity = active_months.groupBy("cohort", "month").agg(
        dates.period_label("month", "cohort").alias("cohort_month"),
        (dates.month_index("month") - dates.month_index("cohort")).alias(
            "months_since_first"
        ),
        F.count("*").alias("active_customers"),
        F.sum("lines").alias("order_count"),
        money.total("revenue").alias("cohort_revenue"),
    )
    return add_retention_rate(activity.drop("cohort", "month"))


def add_retention_rate(activity: DataFrame) -> DataFrame:
    """Add ``cohort_size`` (active customers at offset 0) and ``retention_rate_pct`` relative to that size."""
    initial_customers = F.when(
        F.col("months_since_first") == 0, F.col("active_customers")
    )
    with_cohort_size = activity.withColumn(
        "cohort_size", F.max(initial_customers).over(Window.partitionBy("cohort_month"))
    )
    return with_cohort_size.withColumn(
        "retention_rate_pct", money.percent("active_customers", "cohort_size")
    )


def early_retention(cohorts: DataFrame, max_offset: int = 3) -> DataFrame:
    """Return offsets 0 to ``max_offset`` of each cohort, with row numbers ordered by cohort and offset."""
    return add_row_number(
        cohorts.filter(F.col("months_since_first") <= max_offset),
        ["cohort_month", "months_since_first"],
    )


def retention_matrix(cohorts: DataFrame, max_offset: int = 12) -> DataFrame:
    """Pivot retention to one row per cohort with columns ``m0`` to ``m<max_offset>``, null for inactive months."""
    offset_columns = [
        F.max(
            F.when(F.col("months_since_first") == offset, F.col("retention_rate_pct"))
        ).alias(f"m{offset}")
        for offset in range(max_offset + 1)
    ]
    return cohorts.groupBy("cohort_month", "cohort_size").agg(*offset_columns)


def cohort_lifetime_value(cohorts: DataFrame) -> DataFrame:
    """Compute cumulative revenue per acquired customer, for every month up to the latest with any order."""
    offset = F.col("months_since_first")
    cohort_start = dates.month_index(dates.parse_month_label("cohort_month"))
    cohort_window = Window.partitionBy("cohort_month").orderBy("months_since_first")
    last_offset = F.max(cohort_start + offset).over(Window.partitionBy()) - cohort_start
    # Fill gaps by extending each active month over the inactive months that follow it.
    spans = cohorts.withColumn("last_offset", last_offset).withColumns(
        {
            "span_end": F.coalesce(
                F.lead(offset).over(cohort_window) - 1, "last_offset"
            ),
            "cumulative_revenue": money.or_zero(
                F.sum("cohort_revenue").over(cohort_window)
            ),
        }
    )
    return spans.withColumn("month", F.explode(F.sequence(offset, "span_end"))).select(
        "cohort_month",
        F.col("month").alias("months_since_first"),
        "cohort_size",
        money.or_zero(F.when(F.col("month") == offset, F.col("cohort_revenue"))).alias(
            "revenue"
        ),
        "cumulative_revenue",
        money.per_unit("cumulative_revenue", "cohort_size").alias("value_per_customer"),
    )


def customer_lifecycle(lines: DataFrame) -> DataFrame:
    """Aggregate monthly customers and GMV by lifecycle ``stage``, for growth accounting.

    An active customer is ``new``, ``retained`` from the previous month, or ``reactivated`` after a gap.
    ``lapsed`` counts those active in the previous month but not in this one, with their previous month's spend.
    Lapses are not reported for the month of the latest order, as that month may be incomplete.
    """
    customer_window = Window.partitionBy("customer").orderBy("month")
    prev_active_month = F.lag("month").over(customer_window)
    next_active_month = F.lead("month").over(customer_window)
    next_month = F.add_months("month", 1)
    stage = F.when(prev_active_month.isNull(), "new").when(
        prev_active_month == F.add_months("month", -1), "retained"
    )
    active_months = customer_months(lines).withColumns(
        {
            "active_as": stage.otherwise("reactivated"),
            "lapses_in": F.when(~next_active_month.eqNullSafe(next_month), next_month),
        }
    )
    events = active_months.selectExpr(
        "revenue", "stack(2, month, active_as, lapses_in, 'lapsed') AS (month, stage)"
    )
    stage_totals = (
        drop_null_rows(events, "month")
        .groupBy("month", "stage")
        .agg(F.count("*").alias("customers"), money.sum_or_zero("revenue").alias("gmv"))
        .withColumn(
            "current_month",
            F.expr("max(if(stage = 'lapsed', NULL, month))").over(Window.partitionBy()),
        )
    )
    month_label = dates.period_label("month", "month").alias("order_month")
    observed = stage_totals.filter("stage != 'lapsed' OR month < current_month")
    return observed.select(month_label, "stage", "customers", "gmv")
