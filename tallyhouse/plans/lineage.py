"""The lineage from the raw tables to the marts, as lazy DataFrames."""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping, Sequence
from datetime import date
from functools import cache, cached_property, partial, wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.channels import AMAZON, CHANNELS, SHOPIFY, TIKTOK, Channel
from tallyhouse.operators import adjustments, cleaning, cohorts, marts, settlement, star
from tallyhouse.operators.filters import STORED_MONTH, mark_as_stored, reporting_slice
from tallyhouse.operators.frames import union_by_name
from tallyhouse.plans import bronze
from tallyhouse.sources.feeds import AMAZON_SETTLEMENT, FEEDS, TIKTOK_ADJUSTMENTS
from tallyhouse.sources.tables import scan_checked_table, scan_table
from tallyhouse.sources.warehouse import BRONZE, Warehouse

log = logging.getLogger(__name__)

CATALOG_PREFIX = "catalog:"

_INTERNAL_COLUMNS = (STORED_MONTH, star.SOURCE_SKU)


def _published_or_derived(derive: Callable[[Lineage], DataFrame]) -> cached_property:
    """Like ``cached_property``, but a published table of the same name is read instead of being derived again."""
    name = derive.__name__

    @wraps(derive)
    def table(lineage: Lineage) -> DataFrame:
        return (
            lineage.stored(name).drop(*_INTERNAL_COLUMNS)
            if lineage.is_published(name)
            else derive(lineage)
        )

    return cached_property(table)


class Lineage:
    """Every table that derives from one set of raw tables.

    ``raw`` maps a raw table's name to its rows, and is asked only for the tables that a result needs.
    ``published`` has a reader for each derived table that is already stored. Nothing is computed or
    cached here, so Spark optimizes each report end to end.
    """

    def __init__(
        self,
        raw: Callable[[str], DataFrame],
        published: Mapping[str, Callable[[], DataFrame]] | None = None,
    ):
        self.raw = cache(raw)
        self._published = published or {}

    @classmethod
    def from_folder(
        cls, spark: SparkSession, folder: str, check_schemas: bool = False
    ) -> Lineage:
        """Start from a folder of landed Parquet tables, the location of a warehouse, or ``catalog:<namespace>,...``.

        ``check_schemas`` spends a small job per landed table on making sure that it has its declared columns.
        """
        if folder.startswith(CATALOG_PREFIX):
            return cls.from_catalog(
                spark, folder.removeprefix(CATALOG_PREFIX).split(",")
            )
        warehouse = Warehouse(spark, folder)
        if warehouse.exists():
            return cls.from_warehouse(warehouse)
        return cls(
            partial(scan_checked_table if check_schemas else scan_table, spark, folder)
        )

    @classmethod
    def from_warehouse(cls, warehouse: Warehouse) -> Lineage:
        """Start from what the refresh job has published, so that a report does not clean the feeds again."""
        if layer := warehouse.first_stale_layer():
            log.warning(
                "%s is not up to date from its %s layer on; its tables may disagree",
                warehouse.location,
                layer,
            )
        published = {
            name: partial(layer.stored, name)
            for name, layer in warehouse.published_tables().items()
        }
        return cls(
            lambda feed: bronze.raw_table(warehouse.published(BRONZE), feed), published
        )

    @classmethod
    def from_catalog(cls, spark: SparkSession, namespaces: Sequence[str]) -> Lineage:
        """Start from tables of the session's catalog, each from the first namespace that has it.

        A feed's table is called ``<feed>_raw``, and may name its columns as the export does.
        """
        readers = {}
        for namespace in reversed(namespaces):
            listed = spark.sql("SHOW TABLES IN IDENTIFIER(?)", [namespace]).collect()
            names = [table.tableName for table in listed if not table.isTemporary]
            readers |= {
                name: partial(spark.table, f"{namespace}.{name}") for name in names
            }

        def raw(name: str) -> DataFrame:
            table = FEEDS[name].raw_table if name in FEEDS else name
            if table not in readers:
                raise LookupError(f"no table {table} in {', '.join(namespaces)}")
            if name not in FEEDS:
                return readers[table]()
            return (
                FEEDS[name]
                .with_column_names(readers[table]())
                .select(*FEEDS[name].columns, "loaded_at")
            )

        return cls(raw, readers)

    def sliced(
        self,
        start: date | None = None,
        end: date | None = None,
        platforms: Sequence[str] | None = None,
    ) -> Lineage:
        """The same facts and marts for ``platforms`` from ``start`` up to ``end``. The filter follows cleaning."""
        return (
            self
            if (start, end, platforms) == (None, None, None)
            else _FilteredLineage(self, start, end, platforms)
        )

    def is_published(self, name: str) -> bool:
        """Whether a table is read from storage rather than derived."""
        return name in self._published

    def stored(self, name: str) -> DataFrame:
        """A published table, with any columns that it hides."""
        return mark_as_stored(self._published[name]())

    @property
    def raw_orders(self) -> dict[Channel, DataFrame]:
        """Each channel's order feed as it landed."""
        return {channel: self.raw(channel.feed) for channel in CHANNELS}

    @property
    def clean_orders(self) -> dict[Channel, DataFrame]:
        """Each channel's order feed after cleaning, still under its own columns."""
        return {
            SHOPIFY: self.clean_shopify,
            AMAZON: self.clean_amazon,
            TIKTOK: self.clean_tiktok,
        }

    @cached_property
    def clean_shopify(self) -> DataFrame:
        """One row per Shopify line that is not a test order."""
        return cleaning.clean_shopify(self.raw(SHOPIFY.feed), self.dim_products)

    @cached_property
    def clean_amazon(self) -> DataFrame:
        """One row per Amazon order."""
        return cleaning.clean_amazon(self.raw(AMAZON.feed), self.dim_products)

    @cached_property
    def clean_tiktok(self) -> DataFrame:
        """One row per TikTok line, in dollars."""
        return cleaning.clean_tiktok(self.raw(TIKTOK.feed), self.dim_products)

    @cached_property
    def settled_items(self) -> DataFrame:
        """One row per Amazon payout batch, order and SKU."""
        return settlement.settlement_net(
            settlement.pivot_settlement(self.raw(AMAZON_SETTLEMENT.name))
        )

    @cached_property
    def adjusted_tiktok_orders(self) -> DataFrame:
        """One row per TikTok order, with its refunds and corrections."""
        return adjustments.order_adjustments(
            self.clean_tiktok, self.raw(TIKTOK_ADJUSTMENTS.name)
        )

    @_published_or_derived
    def dim_products(self) -> DataFrame:
        """One row per product."""
        return star.dim_products(self.raw("product_master"))

    @_published_or_derived
    def dim_customers(self) -> DataFrame:
        """One row per known email."""
        return star.dim_customers(self.clean_shopify)

    @cached_property
    def shopify_lines(self) -> DataFrame:
        """The Shopify part of the order fact, which is the only part that names customers."""
        if self.is_published("fact_orders"):
            return reporting_slice(self.fact_orders, platforms=[SHOPIFY.platform])
        return star.shopify_order_lines(self.clean_shopify)

    @_published_or_derived
    def fact_orders(self) -> DataFrame:
        """One row per order line of any channel."""
        amazon = star.amazon_order_lines(self.clean_amazon)
        tiktok = star.tiktok_order_lines(self.clean_tiktok)
        return union_by_name([self.shopify_lines, amazon, tiktok])

    @_published_or_derived
    def fact_financials(self) -> DataFrame:
        """One row per Shopify line, settled Amazon item and TikTok line."""
        order_dates = settlement.amazon_order_dates(self.raw(AMAZON.feed))
        amazon = star.amazon_financials(
            self.settled_items, self.dim_products, order_dates
        )
        return union_by_name(
            [
                star.shopify_financials(self.clean_shopify),
                amazon,
                star.tiktok_financials(self.clean_tiktok),
            ]
        )

    @cached_property
    def order_headers(self) -> DataFrame:
        """One row per platform and order."""
        return star.order_headers(self.fact_orders)

    @_published_or_derived
    def daily_sales_summary(self) -> DataFrame:
        """One row per day and platform."""
        return marts.daily_sales_summary(self.fact_orders)

    @_published_or_derived
    def product_performance(self) -> DataFrame:
        """One row per product, platform and month."""
        return marts.product_performance(self.fact_orders, self.dim_products)

    @_published_or_derived
    def channel_analysis(self) -> DataFrame:
        """One row per platform and month."""
        return marts.channel_analysis(self.fact_financials)

    @_published_or_derived
    def customer_cohort(self) -> DataFrame:
        """One row per cohort and month since the first order."""
        return cohorts.customer_cohort(self.shopify_lines)


class _FilteredLineage(Lineage):
    """A period and some platforms of another lineage. Its marts are derived from its facts, never read."""

    def __init__(
        self,
        whole: Lineage,
        start: date | None,
        end: date | None,
        platforms: Sequence[str] | None,
    ):
        super().__init__(whole.raw)
        if unknown := set(platforms or ()) - {channel.platform for channel in CHANNELS}:
            raise ValueError(f"unknown platforms: {', '.join(sorted(unknown))}")
        self._whole = whole
        self._within = partial(
            reporting_slice, start=start, end=end, platforms=platforms
        )

    def is_published(self, name: str) -> bool:
        return name.startswith(("dim_", "fact_")) and self._whole.is_published(name)

    def stored(self, name: str) -> DataFrame:
        return self._whole.stored(name)

    @cached_property
    def fact_orders(self) -> DataFrame:
        return self._fact("fact_orders")

    @cached_property
    def fact_financials(self) -> DataFrame:
        return self._fact("fact_financials")

    @cached_property
    def shopify_lines(self) -> DataFrame:
        return reporting_slice(self.fact_orders, platforms=[SHOPIFY.platform])

    @cached_property
    def clean_tiktok(self) -> DataFrame:
        return self._of_tiktok(self._whole.clean_tiktok)

    @cached_property
    def adjusted_tiktok_orders(self) -> DataFrame:
        return self._of_tiktok(self._whole.adjusted_tiktok_orders)

    def _fact(self, name: str) -> DataFrame:
        return self._within(
            self.stored(name) if self.is_published(name) else getattr(self._whole, name)
        ).drop(*_INTERNAL_COLUMNS)

    def _of_tiktok(self, rows: DataFrame) -> DataFrame:
        return self._within(rows.withColumn("platform", F.lit(TIKTOK.platform))).drop(
            "platform"
        )
