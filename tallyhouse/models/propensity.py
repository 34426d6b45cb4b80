"""Repeat-purchase propensity model."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions import dates, money
from tallyhouse.models.logistic import fit_logistic_regression
from tallyhouse.operators.filters import identified_orders
from tallyhouse.session import materialize

_YEAR = timedelta(weeks=52)

# Recency and tenure are the days since the customer's last and first order, respectively.
_FEATURES = {
    "orders": "ln(prior_orders)",
    "has_repeated": "prior_orders > 1",
    "recent_orders": "log1p(recent_orders)",
    "spend": "log1p(greatest(spend, 0))",
    "log_recency": "ln(recency)",
    "root_recency": "sqrt(recency)",
    "tenure": "ln(tenure)",
    "regular_gone_quiet": "ln(prior_orders) * sqrt(recency)",
}


def predict_repeat_purchase(
    lines: DataFrame, cutoff: date, horizon_days: int = 90
) -> DataFrame:
    """Predict the probability that each customer seen before ``cutoff`` orders again within the horizon.

    The actual outcome is returned too. The model is trained on two customer snapshots whose label windows
    end by the cutoff: the latest such date, and one year before the cutoff, which captures seasonality.
    """
    horizon = timedelta(days=horizon_days)
    if not timedelta(0) < horizon < _YEAR:
        raise ValueError("the horizon must be positive and shorter than a year")
    off_season_date = cutoff - horizon
    snapshots = materialize(
        _build_customer_snapshots(
            lines, [cutoff, off_season_date, cutoff - _YEAR], horizon_days
        ),
        "customer-snapshots",
    )
    is_current = F.col("as_of") == cutoff
    features = _FEATURES | {"off_season": f"as_of = DATE '{off_season_date}'"}
    probability = fit_logistic_regression(
        snapshots.filter(~is_current), features, "bought_again"
    )
    return snapshots.filter(is_current).select(
        "customer_email",
        "prior_orders",
        "bought_again",
        probability.alias("probability"),
    )


def _build_customer_snapshots(
    lines: DataFrame, snapshot_dates: list[date], horizon_days: int
) -> DataFrame:
    """Build point-in-time features per customer and snapshot date, labelled by any order within the horizon."""
    orders = (
        identified_orders(lines)
        .groupBy("customer_email", "order_id", dates.to_utc_date().alias("day"))
        .agg(money.total("gross_sales").alias("spend"))
        .withColumn("as_of", F.explode(F.lit(snapshot_dates)))
    )
    age_days = F.datediff("as_of", "day")
    return (
        orders.groupBy("customer_email", "as_of")
        .agg(
            F.count_distinct(F.when(age_days > 0, F.col("order_id"))).alias(
                "prior_orders"
            ),
            F.count_if(age_days.between(1, horizon_days)).alias("recent_orders"),
            F.min(F.when(age_days > 0, age_days)).alias("recency"),
            F.max(age_days).alias("tenure"),
            money.total("spend", where="day < as_of").alias("spend"),
            F.bool_or(age_days.between(1 - horizon_days, 0)).alias("bought_again"),
        )
        .filter("tenure > 0")
    )
