"""Match shipped Amazon orders to their payments, regardless of which arrives first."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.channels import AMAZON
from tallyhouse.functions import money
from tallyhouse.functions.money import MONEY_TYPE
from tallyhouse.incremental.loads import IncrementalStore, Load
from tallyhouse.incremental.tables import AppendTable, MergeTable, partition_by_month
from tallyhouse.operators.frames import union_by_name
from tallyhouse.operators.joins import skew_aware_join
from tallyhouse.operators.settlement import PRINCIPAL, SHIPPED
from tallyhouse.session import run_concurrently
from tallyhouse.sources.feeds import AMAZON_SETTLEMENT

_ORDER_ID_COLUMN = AMAZON.order_id
_PAYMENTS_SCHEMA = f"{_ORDER_ID_COLUMN} string, settled_at timestamp, ledger_rows bigint, amount {MONEY_TYPE}"
_MATCHES_SCHEMA = f"{_ORDER_ID_COLUMN} string, shipped_seen_at timestamp, matched_rows bigint, principal {MONEY_TYPE}, first_settled_at timestamp"


class SettlementMatches(IncrementalStore):
    """Incremental interval join of shipped orders to their principal payments.

    A payment matches if it was loaded at most ``early`` before or ``due`` after the order was first seen as shipped.
    An unpaid order is ``waiting`` until the latest load time is more than ``due`` past that point, then ``overdue``.
    """

    feeds = (AMAZON.feed, AMAZON_SETTLEMENT.name)

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        early: timedelta = timedelta(weeks=10),
        due: timedelta = timedelta(weeks=4),
    ):
        super().__init__(spark, location)
        self._early, self._due = (
            interval // timedelta(microseconds=1) for interval in (early, due)
        )
        self._clock = AppendTable(spark, f"{self.location}/clock", "latest timestamp")
        self._payments = AppendTable(
            spark, f"{self.location}/payments", _PAYMENTS_SCHEMA
        )
        partitioning = partition_by_month("shipped_seen_at", "shipped_month")
        self._matches = MergeTable(
            spark,
            f"{self.location}/matches",
            _MATCHES_SCHEMA,
            [_ORDER_ID_COLUMN],
            partitioning,
        )

    def read(self) -> DataFrame:
        """Return one row per shipped order. Status is derived on read, so advancing the watermark rewrites no rows."""
        watermark = self._clock.read().select(F.max("latest")).scalar()
        is_overdue = (
            F.unix_micros(watermark) - F.unix_micros("shipped_seen_at") > self._due
        )
        status = (
            F.when(F.col("matched_rows") > 0, "settled")
            .when(is_overdue, "overdue")
            .otherwise("waiting")
        )
        return self._matches.read().drop("shipped_month").withColumn("status", status)

    def _merge(self, load: Load) -> None:
        reports_df, ledger_df = (load.tables[feed] for feed in self.feeds)
        shipped_df = reports_df.filter(F.col("order_status") == SHIPPED).selectExpr(
            _ORDER_ID_COLUMN, "loaded_at AS shipped_seen_at"
        )
        payments_df = (
            ledger_df.filter(
                (F.col("amount_description") == PRINCIPAL) & F.isnotnull("order_id")
            )
            .groupBy(
                F.col("order_id").alias(_ORDER_ID_COLUMN),
                F.col("loaded_at").alias("settled_at"),
            )
            .agg(
                F.count("*").alias("ledger_rows"), money.total("amount").alias("amount")
            )
        )
        watermark_df = union_by_name([reports_df, ledger_df]).agg(
            F.max("loaded_at").alias("latest")
        )
        writes = [
            lambda: self._payments.add(load.load_id, payments_df),
            lambda: self._clock.add(load.load_id, watermark_df),
        ]
        run_concurrently(self.spark, writes)
        affected_keys = union_by_name(
            [shipped_df, self._payments.read(load.load_id)]
        ).select(_ORDER_ID_COLUMN)
        candidates_df = self._payments.read_related(load.load_id, affected_keys)
        self._matches.merge(
            load.load_id,
            affected_keys,
            lambda existing_df: self._match(
                union_by_name([existing_df, shipped_df]), candidates_df
            ),
        )

    def _match(self, shipped_df: DataFrame, payments_df: DataFrame) -> DataFrame:
        """Aggregate matching payments per shipped order. Payments are the left side of the join so skewed keys can be split."""
        orders_df = shipped_df.groupBy(_ORDER_ID_COLUMN).agg(
            F.min("shipped_seen_at").alias("shipped_seen_at")
        )
        within_window = (
            F.unix_micros("settled_at") - F.unix_micros("shipped_seen_at")
        ).between(-self._early, self._due)
        matched_df = skew_aware_join(
            payments_df, orders_df, [_ORDER_ID_COLUMN], "inner"
        ).filter(within_window)
        return (
            union_by_name([orders_df, matched_df])
            .groupBy(_ORDER_ID_COLUMN, "shipped_seen_at")
            .agg(
                F.zeroifnull(F.sum("ledger_rows")).alias("matched_rows"),
                money.sum_or_zero("amount").alias("principal"),
                F.min("settled_at").alias("first_settled_at"),
            )
        )
