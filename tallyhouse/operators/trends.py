"""Sales trends by period and region. All window functions run over period aggregates, never over order lines."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions import dates, money
from tallyhouse.functions.text import UNKNOWN
from tallyhouse.operators.filters import dated, is_refunded
from tallyhouse.operators.frames import drop_null_rows, union_by_name
from tallyhouse.operators.kpis import add_all_platforms_rows, total_fees
from tallyhouse.operators.marts import aggregate_by_period, enrich_products

WEEK_DAYS = 7
YEAR_DAYS = 52 * WEEK_DAYS
BASELINE_DAYS = 4 * WEEK_DAYS


def period_over_period(
    weekly_df: DataFrame, metrics: Mapping[str, str], keys: Sequence[str]
) -> DataFrame:
    """Add ``prior_week_<name>`` and ``last_year_<name>`` for each ``name: column`` of ``metrics``.

    ``weekly_df`` has one row per ``week_start`` and ``keys``. A missing comparison week yields null
    rather than an earlier week's value.
    """
    week_window = Window.partitionBy(*keys).orderBy(F.unix_date("week_start"))
    return weekly_df.withColumns(
        {
            f"{prefix}_{name}": F.max(column).over(
                week_window.rangeBetween(-lag_days, -lag_days)
            )
            for prefix, lag_days in (
                ("prior_week", WEEK_DAYS),
                ("last_year", YEAR_DAYS),
            )
            for name, column in metrics.items()
        }
    )


def weekly_period_comparison(lines: DataFrame) -> DataFrame:
    """Compare each platform's weekly GMV and order count week over week and year over year."""
    weekly_df = (
        dated(lines)
        .groupBy("platform", dates.period_start("week").alias("week_start"))
        .agg(
            money.total("gross_sales").alias("gmv"),
            F.count_distinct("order_id").alias("unique_orders"),
        )
    )
    return period_over_period(
        weekly_df, {"gmv": "gmv", "orders": "unique_orders"}, ["platform"]
    ).withColumns(
        {
            "gmv_wow_pct": money.growth_percent("gmv", "prior_week_gmv"),
            "gmv_yoy_pct": money.growth_percent("gmv", "last_year_gmv"),
        }
    )


def weekly_scorecard(
    lines: DataFrame,
    financials: DataFrame,
    refunded_orders: DataFrame,
    products: DataFrame,
) -> DataFrame:
    """Compute weekly dashboard metrics per platform and overall, with prior-week and prior-year comparisons.

    ``card`` is ``gmv``, ``orders``, ``aov`` or ``net_revenue`` as in ``executive_summary``; ``refund_rate_pct`` or
    ``fee_ratio_pct`` as in the KPIs; ``net_margin_pct`` as in the channel mart; or ``gmv:<category>``.
    """
    keys = ["platform", dates.period_start("week").alias("week_start")]
    orders = dated(lines).groupBy("order_id", *keys)
    orders = orders.agg(
        money.total("gross_sales").alias("gmv"),
        money.total("total").alias("paid"),
        F.bool_or(is_refunded()).alias("by_status"),
    )
    orders = orders.join(
        refunded_orders.withColumn("adjusted", F.lit(True)),
        ["order_id", "platform"],
        "left",
    )
    sales = orders.groupBy("platform", "week_start").agg(
        *(money.total(name).alias(name) for name in ("gmv", "paid")),
        F.count("order_id").alias("orders"),
        F.count_if(F.expr("by_status OR adjusted")).alias("refunded"),
    )
    revenue = dated(financials).groupBy(*keys)
    revenue = revenue.agg(
        *(money.total(name).alias(name) for name in ("gross_revenue", "net_revenue")),
        total_fees().alias("fees"),
    )
    metrics = {
        "gmv": money.total("gmv"),
        "orders": F.sum("orders"),
        "aov": money.per_unit(money.total("paid"), F.sum("orders")),
        "net_revenue": money.total("net_revenue"),
        "refund_rate_pct": money.percent(F.sum("refunded"), F.sum("orders")),
        "fee_ratio_pct": money.percent(-money.sum_or_zero("fees"), money.total("gmv")),
        "net_margin_pct": money.percent(
            money.total("net_revenue"), money.total("gross_revenue")
        ),
    }
    grouped_by_week = add_all_platforms_rows(union_by_name([sales, revenue])).groupBy(
        "platform", "week_start"
    )
    totals = grouped_by_week.agg(
        *(money.round_to_cents(metric).alias(name) for name, metric in metrics.items())
    )

    product_gmv = (
        dated(lines)
        .groupBy(*keys, "product_id")
        .agg(money.total("gross_sales").alias("gmv"))
    )
    product_gmv = add_all_platforms_rows(
        drop_null_rows(enrich_products(product_gmv, products, "category"), "category")
    )
    categories = product_gmv.groupBy(
        "platform", "week_start", F.concat(F.lit("gmv:"), "category").alias("card")
    )
    cards = totals.unpivot(["platform", "week_start"], None, "card", "value").union(
        categories.agg(money.total("gmv"))
    )
    return period_over_period(
        cards, {"value": "value"}, ["platform", "card"]
    ).withColumns(
        {
            "wow_pct": money.growth_percent("value", "prior_week_value"),
            "yoy_pct": money.growth_percent("value", "last_year_value"),
        }
    )


def gmv_variance_bridge(product_performance: DataFrame) -> DataFrame:
    """Decompose each platform's month-over-month GMV change into five effects that sum to it exactly.

    For products with units in both months, ``volume_effect`` is the change in units at the previous
    average price, ``mix_effect`` the shift to higher- or lower-priced products, and ``price_effect`` the change
    in each product's own price. Other products count as ``new_products`` if they have units in the current month,
    and as ``lost_products`` otherwise. ``is_complete`` is false for the latest month, which may be partial.
    """
    month = dates.parse_month_label("order_month")
    sales = drop_null_rows(product_performance, "order_month").select(
        "platform",
        "product_id",
        month.alias("month"),
        "units_sold",
        "gmv",
        F.explode(F.lit([0, 1])).alias("age"),
    )
    products = sales.groupBy(
        "platform", F.add_months("month", "age").alias("month"), "product_id"
    ).agg(
        F.min("age").alias("least_age"),
        F.max("age").alias("greatest_age"),
        money.sum_or_zero("gmv", where="age = 0").alias("now"),
        money.sum_or_zero("gmv", where="age = 1").alias("before"),
        F.sum(F.expr("if(age = 0, coalesce(units_sold, 0), 0)")).alias("units_now"),
        F.sum(F.expr("if(age = 1, coalesce(units_sold, 0), 0)")).alias("units_before"),
    )
    is_continuing = "units_now > 0 AND units_before > 0"
    monthly_effects = (
        products.withColumn(
            "at_old_price", money.prorate("before", "units_now", "units_before")
        )
        .groupBy("platform", "month")
        .agg(
            F.expr("min(least_age) = 0 AND max(greatest_age) = 1").alias(
                "sold_in_both"
            ),
            money.total("before").alias("previous_gmv"),
            money.total("now").alias("gmv"),
            money.sum_or_zero("before", where=is_continuing).alias("base"),
            F.expr(f"sum(units_before) FILTER (WHERE {is_continuing})").alias(
                "base_units"
            ),
            F.expr(
                f"sum(units_now - units_before) FILTER (WHERE {is_continuing})"
            ).alias("more_units"),
            money.sum_or_zero("at_old_price - before", where=is_continuing).alias(
                "volume_and_mix"
            ),
            money.sum_or_zero("now - at_old_price", where=is_continuing).alias(
                "price_effect"
            ),
            money.sum_or_zero(
                "now - before", where="units_now > 0 AND units_before <= 0"
            ).alias("new_products"),
            money.sum_or_zero("now - before", where="units_now <= 0").alias(
                "lost_products"
            ),
        )
        .withColumn(
            "volume_effect",
            money.or_zero(money.prorate("base", "more_units", "base_units")),
        )
        .withColumn(
            "is_complete",
            F.add_months("month", 1) < F.max("month").over(Window.partitionBy()),
        )
    )
    return monthly_effects.filter("sold_in_both").select(
        "platform",
        dates.period_label("month", "month").alias("order_month"),
        "previous_gmv",
        "volume_effect",
        money.round_to_cents("volume_and_mix - volume_effect").alias("mix_effect"),
        "price_effect",
        "new_products",
        "lost_products",
        "gmv",
        "is_complete",
    )


def daily_gmv_trend(daily_sales: DataFrame) -> DataFrame:
    """Return zero-filled daily GMV per active month, with moving averages and a flag for sale spikes and feed outages.

    A day is a ``spike`` above twice the mean of the preceding four weeks, and a ``drop`` below half of it.
    """
    gmv_by_day = F.map_from_entries(
        F.collect_list(F.struct(F.col("order_date").cast("date"), "gmv"))
    )
    months = daily_sales.groupBy("platform", "order_month").agg(
        gmv_by_day.alias("gmv_by_day")
    )
    first_day = dates.parse_month_label("order_month")
    days = months.withColumn(
        "order_day", F.explode(F.sequence(first_day, F.last_day(first_day)))
    ).select(
        "platform",
        "order_day",
        F.unix_date("order_day").alias("day_number"),
        money.or_zero(F.try_element_at("gmv_by_day", "order_day")).alias("gmv"),
    )
    platform_window = Window.partitionBy("platform").orderBy("day_number")
    month_window = Window.partitionBy(
        "platform", F.trunc("order_day", "month")
    ).orderBy("day_number")
    rolling_7d_sum = F.sum("gmv").over(platform_window.rangeBetween(1 - WEEK_DAYS, 0))
    baseline_sum = F.sum("gmv").over(platform_window.rangeBetween(-BASELINE_DAYS, -1))
    trend = days.select(
        "platform",
        "order_day",
        "gmv",
        money.round_to_cents(F.sum("gmv").over(month_window)).alias("month_to_date"),
        money.per_unit(rolling_7d_sum, F.lit(WEEK_DAYS)).alias("avg_7d"),
        money.per_unit(money.or_zero(baseline_sum), F.lit(BASELINE_DAYS)).alias(
            "baseline"
        ),
    )
    gmv, baseline = F.col("gmv"), F.col("baseline")
    flag = (
        F.when(baseline <= 0, "normal")
        .when(gmv > baseline * 2, "spike")
        .when(gmv * 2 < baseline, "drop")
    )
    return trend.withColumn("flag", flag.otherwise("normal"))


def category_seasonality(
    product_performance: DataFrame, years: Sequence[int]
) -> DataFrame:
    """Compute a seasonal index per category and calendar month over ``years``, where 100 is the average month."""
    month = dates.parse_month_label("order_month")
    monthly_sums = [
        money.sum_or_zero("gmv", where=f"month = {month_number}")
        for month_number in range(1, 13)
    ]
    categories = (
        product_performance.filter(F.year(month).isin(list(years)))
        .withColumn("month", F.month(month))
        .groupBy("category")
        .agg(
            F.array(*monthly_sums).alias("months"),
            money.total("gmv").alias("category_gmv"),
        )
    )
    month_of_year = F.col("index") + 1
    return categories.select("*", F.posexplode("months").alias("index", "gmv")).select(
        "category",
        month_of_year.alias("month_of_year"),
        "gmv",
        money.percent(F.col("gmv") * 12, "category_gmv").alias("seasonal_index"),
        (month_of_year == F.array_position("months", F.array_max("months"))).alias(
            "is_peak"
        ),
    )


def state_sales(lines: DataFrame, grain: str = "quarter") -> DataFrame:
    """Aggregate orders, sales, shipping and collected tax per state, excluding refunds.

    State values that are not two-letter codes are grouped under ``UNKNOWN``.
    """
    state = F.when(
        F.col("state").rlike(r"^ *[A-Za-z]{2} *\z"), F.upper(F.trim("state"))
    ).otherwise(UNKNOWN)
    amount_columns = {
        "gmv": "gross_sales",
        "discounts": "discount_amount",
        "shipping": "shipping",
        "tax": "tax",
    }
    return aggregate_by_period(
        dated(lines).filter(~is_refunded()),
        grain,
        ["platform", state.alias("state")],
        F.count_distinct("order_id").alias("unique_orders"),
        *(
            money.sum_or_zero(column).alias(name)
            for name, column in amount_columns.items()
        ),
    )
