"""Sales forecasts. Each also returns the actuals and a constant baseline for later evaluation."""

from __future__ import annotations

from datetime import date, timedelta

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions import dates, money
from tallyhouse.functions.money import MONEY_TYPE
from tallyhouse.models import seasonal
from tallyhouse.operators.frames import drop_null_rows

cloudpickle.register_pickle_by_value(seasonal)

_BASELINE_DAYS = 28
_BASELINE_WEEKS = 8
_WEEKS_PER_YEAR = 52
# Smoothing strength: a seasonal lift based on fewer weekly units than this shrinks mostly to the parent estimate.
_PRIOR_UNITS = 20


def forecast_gmv(
    daily_sales: DataFrame, history_start: date, start: date, end: date
) -> DataFrame:
    """Forecast each platform's daily GMV from ``start`` (inclusive) to ``end`` (exclusive), using earlier days.

    Each platform is fitted in its own task, on one row per calendar day. Days without sales are filled with 0.
    """

    def forecast_platform(pdf: pd.DataFrame) -> pd.DataFrame:
        past, future = (
            pd.date_range(*span, inclusive="left")
            for span in ((history_start, start), (start, end))
        )
        gmv = pd.Series(pdf["gmv"].to_numpy(), pd.DatetimeIndex(pdf["order_day"]))
        history = gmv.astype(float).reindex(past, fill_value=0)
        forecast_pdf = pd.DataFrame(
            {
                "platform": pdf["platform"].iloc[0],
                "order_day": future.date,
                "actual_gmv": [gmv.get(day) for day in future],
                "baseline_gmv": history.iloc[-_BASELINE_DAYS:].sum() / _BASELINE_DAYS,
                "forecast_gmv": seasonal.forecast_daily_series(history, future).round(
                    2
                ),
            }
        )
        return forecast_pdf if gmv.index.isin(past).any() else forecast_pdf.iloc[:0]

    day = F.col("order_date").try_cast("date")
    schema = f"platform string, order_day date, actual_gmv {MONEY_TYPE}, baseline_gmv double, forecast_gmv double"
    return (
        daily_sales.select(
            "platform", day.alias("order_day"), money.or_zero("gmv").alias("gmv")
        )
        .where(F.col("order_day").between(history_start, end - timedelta(days=1)))
        .groupBy("platform")
        .applyInPandas(forecast_platform, schema)
        .withColumn("actual_gmv", money.or_zero("actual_gmv"))
    )


def forecast_product_demand(
    lines: DataFrame, products: DataFrame, start: date, weeks: int = 8
) -> DataFrame:
    """Forecast weekly units per product for ``weeks`` weeks from ``start`` (a Monday), using earlier weeks.

    Product-level sales are too sparse to estimate seasonality, so the forecast is made per category and
    allocated by each product's share of units over the past year. A category's recent level is multiplied by
    its seasonal lift in the same weeks a year earlier; small categories shrink towards the overall lift.
    """
    if start.weekday() != 0 or not 0 < weeks <= _WEEKS_PER_YEAR:
        raise ValueError(
            f"the forecast must start on a Monday and cover 1 to {_WEEKS_PER_YEAR} weeks"
        )

    def sum_units(first_week: int, num_weeks: int) -> Column:
        return F.sum(
            F.when(
                F.col("week").between(first_week, first_week + num_weeks - 1),
                F.col("units"),
            )
        )

    week = F.floor(F.datediff(dates.to_utc_date(), F.lit(start)) / 7).alias("week")
    sales = (
        drop_null_rows(lines, "product_id")
        .groupBy("product_id", week)
        .agg(F.sum("quantity").alias("units"))
        .groupBy("product_id")
        .agg(
            sum_units(-_WEEKS_PER_YEAR, _WEEKS_PER_YEAR).alias("year_units"),
            (sum_units(-_BASELINE_WEEKS, _BASELINE_WEEKS) / _BASELINE_WEEKS).alias(
                "level"
            ),
            (
                sum_units(-_WEEKS_PER_YEAR - _BASELINE_WEEKS, _BASELINE_WEEKS)
                / _BASELINE_WEEKS
            ).alias("earlier_level"),
            F.array(*(sum_units(offset, 1) for offset in range(weeks))).alias("actual"),
            F.array(
                *(sum_units(offset - _WEEKS_PER_YEAR, 1) for offset in range(weeks))
            ).alias("earlier"),
        )
    )
    # From here on, the grain is one row per catalogue product and forecast week.
    product_weeks = (
        products.select("product_id", "category")
        .join(sales, "product_id", "left")
        .withColumn("ahead", F.explode(F.sequence(F.lit(0), F.lit(weeks - 1))))
        .withColumns({name: F.get(name, "ahead") for name in ("actual", "earlier")})
        .fillna(0)
    )

    def weekly_total(name: str, *keys: str) -> Column:
        return F.greatest(
            F.sum(name).over(Window.partitionBy("ahead", *keys)), F.lit(0)
        )

    def smoothed_lift(prior: Column | int, *keys: str) -> Column:
        return (weekly_total("earlier", *keys) + prior * _PRIOR_UNITS) / (
            weekly_total("earlier_level", *keys) + _PRIOR_UNITS
        )

    share = F.try_divide("year_units", weekly_total("year_units", "category"))
    return product_weeks.select(
        "product_id",
        F.date_add(F.lit(start), F.col("ahead") * 7).alias("week_start"),
        F.col("actual").alias("actual_units"),
        F.col("level").alias("baseline_units"),
        F.greatest(
            share
            * weekly_total("level", "category")
            * smoothed_lift(smoothed_lift(1), "category"),
            F.lit(0.0),
        ).alias("forecast_units"),
    )
