"""Incremental stores for the order fact table and Amazon order reports."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.channels import AMAZON, CHANNELS, SHOPIFY, TIKTOK
from tallyhouse.incremental.loads import IncrementalStore, Load
from tallyhouse.incremental.tables import AppendTable, MergeTable, partition_by_month
from tallyhouse.operators import cleaning, star
from tallyhouse.operators.frames import union_by_name
from tallyhouse.session import run_concurrently
from tallyhouse.sources.feeds import AMAZON_ORDERS, to_schema_ddl

ORDER_FEEDS = tuple(channel.feed for channel in CHANNELS)


def build_append_only_lines(load: Load, products: DataFrame) -> DataFrame:
    """Build a load's Shopify and TikTok order lines, which later loads never update."""
    shopify = cleaning.clean_shopify(load.tables[SHOPIFY.feed], products)
    tiktok = cleaning.clean_tiktok(load.tables[TIKTOK.feed], products)
    return union_by_name(
        [star.shopify_order_lines(shopify), star.tiktok_order_lines(tiktok)]
    )


class AmazonLines:
    """Amazon rows of the order fact. Stores each deduplicated report in full, since every column is a tiebreaker."""

    def __init__(self, spark: SparkSession, path: str):
        schema = f"{AMAZON_ORDERS.schema}, order_date_utc timestamp, product_id string"
        self._reports = MergeTable(
            spark, path, schema, [AMAZON.order_id], partition_by_month()
        )
        self._as_line = star.fact_expressions(
            star.ORDER_FACT_TYPES, AMAZON.platform, star.AMAZON_ORDER_MAPPING
        )

    def merge(self, load: Load, products: DataFrame) -> DataFrame:
        """Upsert a load's reports and return the retracted and inserted lines, with ``order_month`` and ``sign``."""
        reports = cleaning.parse_iso_timestamp(
            load.tables[AMAZON.feed], AMAZON.date_text
        )
        changes = self._reports.upsert(
            load.load_id,
            cleaning.map_sku(reports, products, AMAZON),
            cleaning.dedup_orders,
        )
        return changes.selectExpr(*self._as_line, "order_month", "sign")

    def read(self) -> DataFrame:
        """Return the stored lines, including the ``order_month`` partition column."""
        return self._reports.read().selectExpr(*self._as_line, "order_month")


class OrderLines:
    """Order lines for all channels, partitioned by month and projected to the given order fact ``columns``.

    Shopify and TikTok lines are append-only. An Amazon line replaces the order's existing line if
    deduplication ranks it higher, even if that moves the order to another month's partition.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        products: DataFrame,
        columns: Iterable[str],
    ):
        self._spark = spark
        self._products = products
        self._columns = {name: star.ORDER_FACT_TYPES[name] for name in columns}
        self._inserted = AppendTable(
            spark,
            f"{location}/lines",
            to_schema_ddl(self._columns),
            partition_by_month(),
        )
        self._amazon = AmazonLines(spark, f"{location}/amazon_lines")

    def merge(self, load: Load) -> DataFrame:
        """Merge a load and return every line that it inserted (``sign`` 1) or retracted (``sign`` -1)."""

        def insert() -> DataFrame:
            self._inserted.add(
                load.load_id,
                build_append_only_lines(load, self._products).select(*self._columns),
            )
            return self._inserted.read(load.load_id).withColumn("sign", F.lit(1))

        return union_by_name(
            run_concurrently(
                self._spark, [insert, lambda: self._amazon.merge(load, self._products)]
            )
        )

    def read(self) -> DataFrame:
        """Return the stored lines, including the ``order_month`` partition column."""
        return union_by_name(
            [
                self._inserted.read(),
                self._amazon.read().select(*self._columns, "order_month"),
            ]
        )


class OrderFact(IncrementalStore):
    """Order fact table. After any sequence of loads it matches a full rebuild from those loads."""

    feeds = ORDER_FEEDS

    def __init__(self, spark: SparkSession, location: str, products: DataFrame):
        super().__init__(spark, location)
        self._lines = OrderLines(spark, self.location, products, star.ORDER_FACT_TYPES)

    def read(self) -> DataFrame:
        """Return one row per order line across all channels."""
        return self._lines.read().drop("order_month")

    def _merge(self, load: Load) -> None:
        self._lines.merge(load)


class LatestAmazonOrders(IncrementalStore):
    """The latest version of each Amazon order, with its version count and first and last load timestamps.

    An older version never overwrites a newer one, so loads can be applied in any order.
    """

    feeds = (AMAZON.feed,)

    def __init__(self, spark: SparkSession, location: str):
        super().__init__(spark, location)
        audit_schema = (
            "versions bigint, first_loaded_at timestamp, last_loaded_at timestamp"
        )
        schema = f"{AMAZON_ORDERS.schema}, order_date_utc timestamp, {audit_schema}"
        self._orders = MergeTable(
            spark,
            f"{self.location}/orders",
            schema,
            [AMAZON.order_id],
            partition_by_month(),
        )

    def read(self) -> DataFrame:
        """Return one row per order."""
        return self._orders.read().select(
            AMAZON.order_id,
            "order_date_utc",
            "order_status",
            "sku",
            "quantity",
            "item_price",
            "versions",
            "first_loaded_at",
            "last_loaded_at",
        )

    def _merge(self, load: Load) -> None:
        reports = cleaning.parse_iso_timestamp(
            load.tables[AMAZON.feed], AMAZON.date_text
        ).selectExpr(
            "*",
            "1L AS versions",
            "loaded_at AS first_loaded_at",
            "loaded_at AS last_loaded_at",
        )
        self._orders.upsert(load.load_id, reports, self._combine)

    @staticmethod
    def _combine(reports: DataFrame) -> DataFrame:
        agg_fns = {"versions": F.sum, "first_loaded_at": F.min, "last_loaded_at": F.max}
        audit_df = reports.groupBy(AMAZON.order_id).agg(
            *(agg_fn(name).alias(name) for name, agg_fn in agg_fns.items())
        )
        return cleaning.dedup_orders(reports.drop(*agg_fns), keep="latest").join(
            audit_df, AMAZON.order_id
        )
