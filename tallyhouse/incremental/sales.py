"""Incremental sales marts that handle late-arriving and updated orders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions import dates, money
from tallyhouse.functions.money import MONEY_TYPE
from tallyhouse.incremental.loads import IncrementalStore, Load
from tallyhouse.incremental.orders import (
    ORDER_FEEDS,
    AmazonLines,
    OrderLines,
    build_append_only_lines,
)
from tallyhouse.incremental.tables import MergeTable, MonthlyMart, PartitionSpec
from tallyhouse.operators.filters import dated
from tallyhouse.operators.frames import drop_null_rows, union_by_name
from tallyhouse.operators.marts import daily_sales_summary
from tallyhouse.session import cached, materialize

_DAILY_SALES_INPUTS = (
    "order_id",
    "platform",
    "order_date_utc",
    "quantity",
    "gross_sales",
    "discount_amount",
    "total",
)
_WINDOW_TOTALS_SCHEMA = f"window_start date, window_end date, product_id string, line_count bigint, units_sold bigint, gmv {MONEY_TYPE}"


class DailySales(IncrementalStore):
    """Daily sales mart, partitioned by month and aggregated from stored order lines.

    Distinct order counts are not additive and cannot be updated from deltas, so each month with inserted
    or retracted lines is recomputed from that month's lines. Other partitions are not read or written.
    """

    feeds = ORDER_FEEDS

    def __init__(self, spark: SparkSession, location: str, products: DataFrame):
        super().__init__(spark, location)
        self._lines = OrderLines(spark, self.location, products, _DAILY_SALES_INPUTS)
        path = f"{self.location}/daily_sales_summary"
        keys = ["order_date", "platform"]
        self._mart = MonthlyMart(path, self._lines.read, daily_sales_summary, keys)

    def read(self) -> DataFrame:
        """Return one row per day and platform."""
        return self._mart.read()

    def _merge(self, load: Load) -> None:
        self._mart.restate(load.load_id, self._lines.merge(load))

    def restate(self, *loads: Load) -> DataFrame:
        """Apply loads and return the before and after line count and GMV for each day and platform."""
        before_df = materialize(self.read(), "daily-sales-before")
        for load in loads:
            self.apply(load)
        return compare_daily_sales(before_df, self.read())


def compare_daily_sales(before_df: DataFrame, after_df: DataFrame) -> DataFrame:
    """Diff two snapshots of the mart, classifying each row as ``added``, ``removed``, ``restated`` or ``same``."""
    keys = ["order_date", "platform"]
    old_df, new_df = (
        mart.selectExpr(*keys, f"order_count AS lines_{suffix}", f"gmv AS gmv_{suffix}")
        for suffix, mart in (("before", before_df), ("after", after_df))
    )
    change_type = (
        F.when(F.col("lines_before") == 0, "added")
        .when(F.col("lines_after") == 0, "removed")
        .when(F.expr("lines_before = lines_after AND gmv_before <=> gmv_after"), "same")
        .otherwise("restated")
    )
    joined_df = old_df.join(new_df, keys, "full").fillna(
        0, ["lines_before", "lines_after"]
    )
    return joined_df.select(
        *keys,
        "lines_before",
        "lines_after",
        "gmv_before",
        "gmv_after",
        change_type.alias("change"),
    )


class ProductVelocity(IncrementalStore):
    """Per-product sales in sliding windows of ``weeks`` weeks, with a new window starting every Monday.

    Totals are updated from each load's inserted and retracted lines, however late they arrive. Only
    Amazon lines are stored, because only they can be retracted.
    """

    feeds = ORDER_FEEDS

    def __init__(
        self, spark: SparkSession, location: str, products: DataFrame, weeks: int = 4
    ):
        super().__init__(spark, location)
        self._products = products
        self._weeks = weeks
        self._amazon = AmazonLines(spark, f"{self.location}/amazon_lines")
        partition_spec = PartitionSpec(
            "quarter", dates.period_label("quarter", "window_start")
        )
        keys = ["window_start", "product_id"]
        self._totals = MergeTable(
            spark,
            f"{self.location}/windows",
            _WINDOW_TOTALS_SCHEMA,
            keys,
            partition_spec,
        )

    def read(self) -> DataFrame:
        """Return one row per window and product with sales."""
        return self._totals.read().drop("quarter")

    def _merge(self, load: Load) -> None:
        inserts = build_append_only_lines(load, self._products).withColumn(
            "sign", F.lit(1)
        )
        changes = drop_null_rows(
            dated(union_by_name([inserts, self._amazon.merge(load, self._products)])),
            "product_id",
        )
        deltas = changes.groupBy(
            dates.period_start("week").alias("week"), "product_id"
        ).agg(
            F.sum("sign").alias("line_count"),
            F.sum(F.col("sign") * F.col("quantity").cast("bigint")).alias("units_sold"),
            money.total("sign * gross_sales").alias("gmv"),
        )
        start_dates = F.explode(
            F.array(
                *(
                    F.date_sub("week", 7 * week_offset)
                    for week_offset in range(self._weeks)
                )
            )
        )
        with cached(deltas):
            self._totals.upsert(
                load.load_id,
                deltas.withColumn("window_start", start_dates).drop("week"),
                self._add_up,
            )

    def _add_up(self, totals: DataFrame) -> DataFrame:
        window_totals = totals.groupBy("window_start", "product_id").agg(
            F.date_add("window_start", 7 * self._weeks).alias("window_end"),
            F.sum("line_count").alias("line_count"),
            F.zeroifnull(F.sum("units_sold")).alias("units_sold"),
            money.sum_or_zero("gmv").alias("gmv"),
        )
        return window_totals.filter("line_count > 0")
