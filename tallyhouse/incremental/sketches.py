"""Daily customer and order sketches for approximate distinct counts over any period."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.channels import SHOPIFY
from tallyhouse.functions import dates
from tallyhouse.incremental.loads import IncrementalStore, Load
from tallyhouse.incremental.tables import MergeTable, PartitionSpec
from tallyhouse.operators import sketches, star
from tallyhouse.operators.cleaning import prepare_shopify

_SKETCHES_SCHEMA = (
    "order_day date, line_count bigint, customers binary, unique_orders binary"
)


class DailyCustomerSketches(IncrementalStore):
    """Stores one bounded-size row per day. Late-arriving order lines are merged without rereading earlier lines."""

    feeds = (SHOPIFY.feed,)

    def __init__(self, spark: SparkSession, location: str):
        super().__init__(spark, location)
        partitioning = PartitionSpec(
            "order_year", dates.period_label("year", "order_day")
        )
        self._days = MergeTable(
            spark,
            f"{self.location}/days",
            _SKETCHES_SCHEMA,
            ["order_day"],
            partitioning,
        )

    def read(self) -> DataFrame:
        """Return the daily sketches in the format expected by ``sketches.active_customers``."""
        return self._days.read().drop("order_year")

    def _merge(self, load: Load) -> None:
        column_mapping = star.SHOPIFY_ORDER_MAPPING | {"product_id": "NULL"}
        lines_df = star.to_order_lines(
            prepare_shopify(load.tables[SHOPIFY.feed]), SHOPIFY.platform, column_mapping
        )
        self._days.upsert(
            load.load_id,
            sketches.daily_customer_sketches(lines_df),
            sketches.merge_daily_sketches,
        )
