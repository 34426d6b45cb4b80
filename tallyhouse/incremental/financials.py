"""Incremental financial fact table, handling settlements that arrive weeks apart from their orders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.channels import AMAZON, SHOPIFY, TIKTOK
from tallyhouse.functions import money
from tallyhouse.incremental.loads import IncrementalStore, Load
from tallyhouse.incremental.orders import ORDER_FEEDS
from tallyhouse.incremental.tables import AppendTable, MergeTable, partition_by_month
from tallyhouse.operators import cleaning, settlement, star
from tallyhouse.operators.frames import union_by_name
from tallyhouse.session import run_concurrently
from tallyhouse.sources.feeds import AMAZON_SETTLEMENT, to_schema_ddl


class FinancialFact(IncrementalStore):
    """Financial fact table. After any sequence of loads it matches a full rebuild from those loads.

    Shopify and TikTok rows are append-only. Amazon rows are aggregated by settlement, order and SKU, and
    their order date is backfilled or updated whenever a load contains an earlier-dated report of the order.
    """

    feeds = (*ORDER_FEEDS, AMAZON_SETTLEMENT.name)

    def __init__(self, spark: SparkSession, location: str, products: DataFrame):
        super().__init__(spark, location)
        self._products = products
        fact_schema = to_schema_ddl(star.FINANCIAL_FACT_TYPES)
        self._inserted = AppendTable(
            spark, f"{self.location}/lines", fact_schema, partition_by_month()
        )
        self._order_dates = AppendTable(
            spark,
            f"{self.location}/amazon_order_dates",
            "order_id string, order_date_utc timestamp",
        )
        self._settled = MergeTable(
            spark,
            f"{self.location}/amazon_lines",
            f"{fact_schema}, settlement_id bigint, sku string",
            settlement.ITEM_KEYS,
            partition_by_month(),
        )

    def read(self) -> DataFrame:
        """Return one row per Shopify line, settled Amazon item and TikTok line."""
        return self.read_by_month().select(*star.FINANCIAL_FACT_TYPES)

    def read_by_month(self) -> DataFrame:
        """Return the stored rows, including the ``order_month`` partition column."""
        return union_by_name([self._inserted.read(), self._settled.read()])

    def merge_rows(self, load: Load) -> DataFrame:
        """Merge a load without logging it and return the changed rows. For jobs that keep their own load log."""
        tasks = [
            lambda: self._insert_lines(load),
            lambda: self._merge_settlements(load),
        ]
        return union_by_name(run_concurrently(self.spark, tasks))

    def _merge(self, load: Load) -> None:
        self.merge_rows(load)

    def _insert_lines(self, load: Load) -> DataFrame:
        shopify = star.shopify_financials(
            cleaning.clean_shopify(load.tables[SHOPIFY.feed], self._products)
        )
        tiktok = star.tiktok_financials(
            cleaning.clean_tiktok(load.tables[TIKTOK.feed], self._products)
        )
        self._inserted.add(load.load_id, union_by_name([shopify, tiktok]))
        return self._inserted.read(load.load_id)

    def _merge_settlements(self, load: Load) -> DataFrame:
        order_reports = load.tables[AMAZON.feed]
        ledger = load.tables[AMAZON_SETTLEMENT.name]
        self._order_dates.add(
            load.load_id, settlement.amazon_order_dates(order_reports)
        )
        affected_order_ids = union_by_name(
            [ledger, self._order_dates.read(load.load_id)]
        ).select("order_id")
        order_dates = (
            self._order_dates.read_related(load.load_id, affected_order_ids)
            .groupBy("order_id")
            .agg(F.min("order_date_utc").alias("order_date_utc"))
            # Use a sort-merge join: one row per order in the load is too large to broadcast through the driver.
            .hint("merge")
        )

        def aggregate_and_backfill_dates(existing_df: DataFrame) -> DataFrame:
            items = union_by_name([existing_df, self._undated_lines(ledger)]).groupBy(
                *settlement.ITEM_KEYS, "platform"
            )
            totals = items.agg(
                *(money.total(name).alias(name) for name in star.FINANCIAL_AMOUNTS)
            )
            return settlement.backfill_order_date(
                cleaning.map_sku(totals, self._products, AMAZON), order_dates
            )

        return self._settled.merge(
            load.load_id, affected_order_ids, aggregate_and_backfill_dates
        )

    @staticmethod
    def _undated_lines(ledger: DataFrame) -> DataFrame:
        """Convert a load's ledger rows to per-item amount deltas, with a null order date and product ID."""
        mapping = star.AMAZON_FINANCIAL_MAPPING | {
            "order_date_utc": "NULL",
            "product_id": "NULL",
        }
        fact_exprs = star.fact_expressions(
            star.FINANCIAL_FACT_TYPES, AMAZON.platform, mapping
        )
        items = settlement.settlement_net(settlement.pivot_settlement(ledger))
        return items.selectExpr(*fact_exprs, "settlement_id", "sku")
