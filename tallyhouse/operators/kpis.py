"""The ten business KPIs.

``grain`` is ``day``, ``week``, ``month``, ``quarter`` or ``year``, in UTC. KPIs that take several
``grains`` also accept ``total``; they aggregate the fact table by day once and roll up from there. An order is
identified by its platform and order ID.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.channels import ALL_PLATFORMS, TIKTOK
from tallyhouse.functions import dates, money
from tallyhouse.operators.filters import dated, identified_orders, is_refunded
from tallyhouse.operators.frames import drop_null_rows, union_by_name, top_per_group
from tallyhouse.operators.marts import aggregate_by_period, enrich_products
from tallyhouse.operators.star import FEE_COLUMNS


def add_all_platforms_rows(totals: DataFrame) -> DataFrame:
    """Duplicate each row with platform ``All``, so the next aggregation also produces cross-platform totals."""
    return totals.withColumn(
        "platform", F.explode(F.array("platform", F.lit(ALL_PLATFORMS)))
    )


def _explode_periods(daily_totals: DataFrame, grains: Sequence[str]) -> DataFrame:
    return daily_totals.select("*", dates.explode_periods(grains, "day"))


def total_fees() -> Column:
    """Return an aggregate expression for the signed sum of all fees in the financial fact, treating nulls as 0."""
    return money.sum_or_zero(
        " + ".join(f"coalesce({fee_col}, 0)" for fee_col in FEE_COLUMNS)
    )


def gmv(
    lines: DataFrame,
    grains: Sequence[str] = ("day", "month", "total"),
    by: Sequence[str] = (),
) -> DataFrame:
    """Compute sales before deductions, per platform and overall. Undated lines count only in the ``total`` grain."""
    daily_totals = lines.groupBy(dates.to_utc_date().alias("day"), "platform", *by).agg(
        F.count("*").alias("lines"), money.total("gross_sales").alias("gmv")
    )
    exploded_periods = drop_null_rows(
        _explode_periods(add_all_platforms_rows(daily_totals), grains), "period"
    )
    return exploded_periods.groupBy("grain", "period", "platform", *by).agg(
        F.sum("lines").alias("line_count"), money.total("gmv").alias("gmv")
    )


def net_revenue(
    lines: DataFrame,
    financials: DataFrame,
    adjusted_orders: DataFrame,
    grains: Sequence[str] = ("day", "month"),
    by: Sequence[str] = (),
) -> DataFrame:
    """Compute GMV less fees, commissions and refunds. Deductions are negative; undated rows have a null period.

    If an input lacks a ``by`` column (e.g. TikTok refunds have no product), its amounts are grouped under null.
    """

    def select_amounts(df: DataFrame, **amount_exprs: Column) -> DataFrame:
        keys = [
            name for name in ("order_date_utc", "platform", *by) if name in df.columns
        ]
        return df.select(
            *keys, *(amount.alias(name) for name, amount in amount_exprs.items())
        )

    sales = select_amounts(
        lines,
        gmv=F.col("gross_sales"),
        refunds=F.when(is_refunded(), -F.col("gross_sales")),
    )
    fee_names = ("platform_fees", "fulfillment_fees", "creator_commissions")
    fees = select_amounts(financials, **dict(zip(fee_names, map(F.col, FEE_COLUMNS))))
    adjustments = select_amounts(
        adjusted_orders.withColumn("platform", F.lit(TIKTOK.platform)),
        refunds=F.col("refund_usd"),
    )
    amount_cols = ("gmv", *fee_names, "refunds")
    sum_exprs = [money.sum_or_zero(name).alias(name) for name in amount_cols]
    daily_totals = (
        union_by_name([sales, fees, adjustments])
        .groupBy(dates.to_utc_date().alias("day"), "platform", *by)
        .agg(*sum_exprs)
    )
    period_totals = (
        _explode_periods(daily_totals, grains)
        .groupBy("grain", "period", "platform", *by)
        .agg(*sum_exprs)
    )
    return period_totals.withColumn(
        "net_revenue", money.round_to_cents(" + ".join(amount_cols))
    )


def revenue_growth_mom(lines: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute month-over-month GMV growth. Growth is null if the previous calendar month had no sales."""
    keys = ["platform", *by]
    per_platform = aggregate_by_period(
        dated(lines), "month", keys, money.total("gross_sales").alias("gmv")
    )
    monthly_gmv = (
        add_all_platforms_rows(per_platform)
        .groupBy("order_month", *keys)
        .agg(money.total("gmv").alias("gmv"))
    )
    month_window = Window.partitionBy(*keys).orderBy(
        dates.month_index(dates.parse_month_label("order_month"))
    )
    with_previous_gmv = monthly_gmv.withColumn(
        "previous_gmv", F.max("gmv").over(month_window.rangeBetween(-1, -1))
    )
    return with_previous_gmv.withColumn(
        "growth_pct", money.growth_percent("gmv", "previous_gmv")
    )


def average_order_value(
    lines: DataFrame, grain: str = "month", by: Sequence[str] = ()
) -> DataFrame:
    """Compute total revenue divided by distinct orders, per platform and overall."""
    per_platform = aggregate_by_period(
        dated(lines),
        grain,
        ["platform", *by],
        F.count_distinct("order_id").alias("orders"),
        money.total("total").alias("revenue"),
    )
    # Each order belongs to one platform, so the distinct counts are additive across platforms.
    grouped_by_period = add_all_platforms_rows(per_platform).groupBy(
        f"order_{grain}", "platform", *by
    )
    return grouped_by_period.agg(
        F.sum("orders").alias("unique_orders"),
        money.total("revenue").alias("total_revenue"),
        money.per_unit(money.total("revenue"), F.sum("orders")).alias("aov"),
    )


def top_skus(
    lines: DataFrame,
    products: DataFrame,
    grains: Sequence[str] = ("month", "quarter"),
    k: int = 5,
    by: Sequence[str] = (),
) -> DataFrame:
    """Return the top ``k`` products by revenue in each period, across all platforms."""
    sum_exprs = [
        money.total("gross_sales").alias("gross_sales"),
        F.sum("quantity").alias("quantity"),
    ]
    mapped_lines = drop_null_rows(dated(lines), "product_id")
    daily_totals = mapped_lines.groupBy(
        dates.to_utc_date().alias("day"), "product_id", *by
    ).agg(*sum_exprs)
    period_totals = (
        _explode_periods(daily_totals, grains)
        .groupBy("grain", "period", "product_id", *by)
        .agg(*sum_exprs)
    )
    top_products = top_per_group(
        period_totals,
        ["grain", "period", *by],
        [F.desc("gross_sales"), "product_id"],
        k,
    )
    return enrich_products(top_products, products, "product_name").select(
        "grain",
        "period",
        *by,
        "position",
        "product_id",
        "product_name",
        F.col("gross_sales").alias("revenue"),
        F.col("quantity").alias("units_sold"),
    )


def refund_rate(
    lines: DataFrame,
    refunded_orders: DataFrame,
    grain: str = "month",
    by: Sequence[str] = (),
) -> DataFrame:
    """Compute the share of orders refunded, per platform and per product, as labeled in the ``grain`` column.

    ``refunded_orders`` must have one row per ``(platform, order_id)`` whose refund is not reflected in its
    order status. Undated lines are kept with a null period.
    """
    period_col = f"order_{grain}"
    # Duplicate each line with a null product_id, which represents the order-level rollup.
    orders = (
        lines.withColumn("product_id", F.explode(F.array("product_id", F.lit(None))))
        .groupBy(
            "order_id",
            "platform",
            dates.period_start(grain).alias(period_col),
            "product_id",
            *by,
        )
        .agg(F.bool_or(is_refunded()).alias("by_status"))
    )
    order_counts = (
        orders.join(
            refunded_orders.withColumn("adjusted", F.lit(True)),
            ["order_id", "platform"],
            "left",
        )
        .groupBy(period_col, "platform", "product_id", *by)
        .agg(
            F.count("*").alias("total_orders"),
            F.count_if(F.expr("by_status OR adjusted")).alias("refunded_orders"),
        )
    )
    return order_counts.select(
        F.when(F.isnull("product_id"), "platform").otherwise("product").alias("grain"),
        dates.period_label(grain, period_col).alias(period_col),
        "platform",
        "product_id",
        *by,
        "total_orders",
        "refunded_orders",
        money.percent("refunded_orders", "total_orders").alias("refund_rate_pct"),
    )


def platform_fee_ratio(
    lines: DataFrame,
    financials: DataFrame,
    grain: str = "month",
    by: Sequence[str] = (),
) -> DataFrame:
    """Compute total fees as a positive amount and as a percentage of GMV."""
    period_totals = aggregate_by_period(
        dated(union_by_name([lines, financials])),
        grain,
        ["platform", *by],
        money.sum_or_zero("gross_sales").alias("gmv"),
        (-total_fees()).alias("total_fees"),
    )
    return period_totals.withColumn("fee_ratio_pct", money.percent("total_fees", "gmv"))


def channel_revenue_mix(
    lines: DataFrame, grain: str = "month", by: Sequence[str] = ()
) -> DataFrame:
    """Compute each platform's share of GMV per period."""
    per_platform = aggregate_by_period(
        dated(lines), grain, ["platform", *by], money.total("gross_sales").alias("gmv")
    )
    total_col = f"{grain}_gmv"
    with_total = per_platform.withColumn(
        total_col,
        money.round_to_cents(
            F.sum("gmv").over(Window.partitionBy(f"order_{grain}", *by))
        ),
    )
    return with_total.withColumn("share_pct", money.percent("gmv", total_col))


def repeat_purchase_rate(
    lines: DataFrame, grain: str = "quarter", by: Sequence[str] = ()
) -> DataFrame:
    """Compute the share of known customers with at least two orders in the period."""
    period_col = f"order_{grain}"
    # min != max implies at least two orders and avoids the extra shuffle of a distinct count.
    customers = (
        identified_orders(lines)
        .groupBy("customer_email", dates.period_start(grain).alias(period_col), *by)
        .agg((F.min("order_id") != F.max("order_id")).alias("repeats"))
    )
    rates = customers.groupBy(period_col, *by).agg(
        F.count("*").alias("customers"),
        F.count_if("repeats").alias("repeat_customers"),
        money.percent(F.count_if("repeats"), F.count("*")).alias("repeat_rate_pct"),
    )
    return rates.withColumn(period_col, dates.period_label(grain, period_col))


def creator_roi(
    clean_tiktok: DataFrame,
    grain: str = "month",
    by: Sequence[str] = ("affiliate_creator",),
) -> DataFrame:
    """Compute GMV per commission dollar by TikTok creator, or overall if ``by`` is empty. Excludes organic sales."""
    period_totals = aggregate_by_period(
        dated(clean_tiktok).filter(F.col("affiliate_creator") != ""),
        grain,
        list(by),
        F.count_distinct("order_id").alias("unique_orders"),
        money.total("gross_sales").alias("gmv"),
        F.abs(money.total("affiliate_commission")).alias("commission"),
    )
    return period_totals.withColumn(
        "roi", money.per_unit("gmv", "commission").cast("double")
    )
