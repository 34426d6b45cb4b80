"""Customer analytics: RFM scores, time to second order, discount code performance and first-product retention."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions import dates, money
from tallyhouse.functions.text import UNKNOWN, fold_upper, default_if_blank
from tallyhouse.operators.filters import dated, identified_orders
from tallyhouse.operators.frames import union_by_name, top_per_group
from tallyhouse.operators.marts import enrich_products
from tallyhouse.operators.skew import compute_block_offsets
from tallyhouse.session import materialize

# Quantile ranking buckets values into this many blocks per factor of e, giving at most about 40,000 blocks.
_BLOCKS_PER_LOG_UNIT = 512


def customer_activity(lines: DataFrame) -> DataFrame:
    """Compute each identified customer's recency in days, order count and total spend.

    Recency is measured from the latest order date across these customers. The aggregates are materialized
    because callers read them several times.
    """
    by_customer = identified_orders(lines).groupBy("customer_email")
    totals = by_customer.agg(
        dates.to_utc_date(F.max("order_date_utc")).alias("last_day"),
        F.count_distinct("order_id").alias("frequency"),
        money.sum_or_zero("gross_sales").alias("monetary"),
    )
    materialized = materialize(totals, "customer-activity")
    recency = F.datediff(materialized.select(F.max("last_day")).scalar(), "last_day")
    return materialized.select(
        "customer_email", recency.alias("recency_days"), "frequency", "monetary"
    )


def customer_rfm(activity: DataFrame, levels: int = 5) -> DataFrame:
    """Score recency, frequency and spend from 1 (worst) to ``levels`` (best) using exact quantile boundaries."""
    measures = {
        "r_score": -F.col("recency_days"),
        "f_score": F.col("frequency"),
        "m_score": F.col("monetary"),
    }
    boundaries = compute_exact_quantiles(activity, measures, levels).collect()
    scores = {
        name: sum(
            (
                (value > row.value).cast("int")
                for row in boundaries
                if row.measure == name
            ),
            F.lit(1),
        )
        for name, value in measures.items()
    }
    return activity.withColumns(scores)


def compute_exact_quantiles(
    df: DataFrame, measures: Mapping[str, Column], levels: int
) -> DataFrame:
    """Return the ``levels - 1`` exact quantiles of each measure as ``(measure, level, value)`` rows.

    Equal values are pre-aggregated into counts, and only the narrow blocks that contain a quantile are sorted.
    """
    measure_structs = [
        F.struct(F.lit(name).alias("measure"), money.round_to_cents(v).alias("value"))
        for name, v in measures.items()
    ]
    block = F.floor(F.signum("value") * F.log1p(F.abs("value")) * _BLOCKS_PER_LOG_UNIT)
    values = df.select(F.inline(F.array(*measure_structs))).withColumn("block", block)
    quantile_blocks = (
        compute_block_offsets(values, ["measure"], F.lit(1))
        .withColumn(
            "level", F.explode(F.sequence(F.lit(1), F.lit(levels - 1), F.lit(1)))
        )
        .withColumn(
            "rank_in_block",
            F.expr(
                f"(level * group_weight + {levels - 1}) DIV {levels} - block_offset"
            ),
        )
        .filter("rank_in_block BETWEEN 1 AND block_weight")
    )
    # Safe to broadcast: one row per measure and level, regardless of data volume.
    cumulative_counts = (
        values.join(F.broadcast(quantile_blocks), ["measure", "block"])
        .groupBy("measure", "level", "rank_in_block", "value")
        .count()
        .withColumn(
            "reached",
            F.sum("count").over(
                Window.partitionBy("measure", "level").orderBy("value")
            ),
        )
    )
    return (
        cumulative_counts.filter("reached >= rank_in_block")
        .groupBy("measure", "level")
        .agg(F.min("value").alias("value"))
    )


def time_to_second_order(lines: DataFrame) -> DataFrame:
    """Compute the Kaplan-Meier curve of whole weeks from a customer's first order to their second.

    Customers without a second order are right-censored at the latest order date across identified customers.
    """
    identified_lines = identified_orders(lines).select(
        "customer_email", "order_id", dates.to_utc_date().alias("day")
    )
    orders = identified_lines.groupBy("customer_email", "order_id").agg(
        F.min("day").alias("day")
    )
    customers = (
        top_per_group(orders, ["customer_email"], ["day"], 2)
        .groupBy("customer_email")
        .agg(
            F.min("day").alias("first_day"),
            F.when(F.count("*") == 2, F.max("day")).alias("second_day"),
        )
    )
    end_date = F.coalesce("second_day", identified_lines.select(F.max("day")).scalar())
    duration_counts = customers.groupBy(
        F.floor(F.datediff(end_date, "first_day") / 7).cast("int").alias("wait")
    ).agg(
        F.count("second_day").alias("reordered"),
        F.count_if(F.isnull("second_day")).alias("censored"),
    )
    return _kaplan_meier_curve(duration_counts)


def _kaplan_meier_curve(duration_counts: DataFrame) -> DataFrame:
    """Expand per-duration counts into a weekly survival curve. The date range bounds the input size."""
    duration_window = Window.orderBy("wait")
    at_risk_window = duration_window.rowsBetween(
        Window.currentRow, Window.unboundedFollowing
    )
    spans = duration_counts.withColumns(
        {
            "span_start": F.lag("wait", 1, -1).over(duration_window) + 1,
            "at_risk": F.sum(F.col("reordered") + F.col("censored")).over(
                at_risk_window
            ),
        }
    )
    is_observed = F.col("week_number") == F.col("wait")
    weeks = spans.withColumn(
        "week_number", F.explode(F.sequence("span_start", "wait"))
    ).select(
        "week_number",
        "at_risk",
        *(
            F.when(is_observed, F.col(name)).otherwise(0).alias(name)
            for name in ("reordered", "censored")
        ),
    )
    conditional_survival = 1 - F.col("reordered") / F.col("at_risk")
    return weeks.withColumn(
        "survival", F.product(conditional_survival).over(Window.orderBy("week_number"))
    )


def discount_code_performance(clean_shopify: DataFrame) -> DataFrame:
    """Compute each code's orders, GMV and discounts, the customers whose first order used it, and how many reordered."""
    with_code = clean_shopify.withColumn(
        "code", default_if_blank(fold_upper("discount_code"), "none")
    )
    usage = with_code.groupBy("code").agg(
        F.count_distinct("order_name").alias("unique_orders"),
        money.total("subtotal").alias("gmv"),
        money.total("discount_amount").alias("discounts"),
    )
    customers = (
        dated(with_code)
        .filter(F.col("customer_email") != UNKNOWN)
        .groupBy("customer_email")
        .agg(
            F.min(F.struct("order_date_utc", "code"))["code"].alias("code"),
            (F.min("order_name") != F.max("order_name")).alias("returned"),
        )
    )
    by_code = union_by_name([usage, customers]).groupBy("code")
    return by_code.agg(
        F.sum("unique_orders").alias("unique_orders"),
        money.sum_or_zero("gmv").alias("gmv"),
        money.sum_or_zero("discounts").alias("discounts"),
        F.count("customer_email").alias("new_customers"),
        F.count_if("returned").alias("returning_customers"),
    )


def first_product_retention(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Compute customer retention by first product purchased.

    Per product: the customers who bought it on their first order date, how many of them ordered again on a later
    date, and their mean spend on all products. A customer counts towards every product bought on that first date.
    """
    # One row per customer and product, so the catalogue size bounds each window partition.
    purchases = (
        identified_orders(lines)
        .groupBy("customer_email", "product_id")
        .agg(
            dates.to_utc_date(F.min("order_date_utc")).alias("first_day"),
            dates.to_utc_date(F.max("order_date_utc")).alias("last_day"),
            money.sum_or_zero("gross_sales").alias("spend"),
        )
    )
    customer_window = Window.partitionBy("customer_email")
    first_purchases = purchases.withColumns(
        {
            "customer_since": F.min("first_day").over(customer_window),
            "last_seen": F.max("last_day").over(customer_window),
            "customer_spend": F.sum("spend").over(customer_window),
        }
    ).filter("first_day = customer_since AND product_id IS NOT NULL")
    product_metrics = first_purchases.groupBy("product_id").agg(
        F.count("*").alias("new_customers"),
        F.count_if(F.col("last_seen") > F.col("first_day")).alias(
            "returning_customers"
        ),
        money.mean("customer_spend").alias("spend_per_customer"),
    )
    retention = product_metrics.withColumn(
        "return_rate_pct", money.percent("returning_customers", "new_customers")
    )
    return enrich_products(retention, products, "product_name", "category")
