"""Incrementally maintain the thirteen tables of the weekly refresh from new files in a drop folder."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.channels import SHOPIFY
from tallyhouse.functions import dates, money
from tallyhouse.incremental.financials import FinancialFact
from tallyhouse.incremental.loads import IncrementalStore, Load
from tallyhouse.incremental.orders import OrderLines
from tallyhouse.incremental.tables import (
    AppendTable,
    MergeTable,
    MonthlyMart,
    PartitionSpec,
)
from tallyhouse.operators import cleaning, cohorts, marts, star
from tallyhouse.operators.frames import union_by_name
from tallyhouse.operators.joins import matching
from tallyhouse.plans import gold, silver
from tallyhouse.plans.validation import compute_control_totals
from tallyhouse.session import (
    LISTING_PARALLELISM_KEY,
    default_setting,
    run_concurrently,
    temporary_tables,
)
from tallyhouse.sources import dropfolder
from tallyhouse.sources.feeds import FEEDS, SHEET_FEEDS, TABLE_SCHEMAS, TEXT_FEEDS, Feed
from tallyhouse.sources.folders import escape_glob
from tallyhouse.sources.warehouse import BRONZE, GOLD, SILVER

FILES_PER_LOAD = 10_000

_CUSTOMERS_SCHEMA = "customer_email string, customer_name string, city string, state string, zip_code string"
_CUSTOMER_MONTHS_SCHEMA = f"customer string, month date, lines bigint, revenue {money.MONEY_TYPE}, cohort date"


class IncrementalWarehouse(IncrementalStore):
    """Raw tables, star schema and marts that always match a full refresh of all files ingested so far.

    A load is a list of files. Each file is parsed once, and downstream steps read the load's raw rows. Facts and
    customers are merged, and marts are recomputed only for the affected months and cohorts.
    """

    feeds = ()

    def __init__(self, spark: SparkSession, location: str, products: DataFrame):
        super().__init__(spark, location)
        self._products = products = star.dim_products(products)
        table_path = f"{self.location}/{{}}".format
        self._files = AppendTable(
            spark, table_path("files"), "path string, feed string"
        )
        self._raw = {
            feed: AppendTable(
                spark,
                table_path(feed.raw_table),
                f"file_id bigint, {feed.schema}, malformed boolean",
            )
            for feed in FEEDS.values()
        }
        self._catalogue = MergeTable(
            spark,
            table_path("dim_products"),
            TABLE_SCHEMAS["product_master"],
            ["product_id"],
        )
        customers_schema = f"{_CUSTOMERS_SCHEMA}, order_date_utc timestamp"
        self._customers = MergeTable(
            spark, table_path("dim_customers"), customers_schema, ["customer_email"]
        )
        self._lines = OrderLines(
            spark, table_path("fact_orders"), products, star.ORDER_FACT_TYPES
        )
        self._financials = FinancialFact(spark, table_path("fact_financials"), products)
        cohort_partitioning = PartitionSpec(
            "cohort_month", dates.period_label("month", "cohort")
        )
        self._activity = MergeTable(
            spark,
            table_path("customer_months"),
            _CUSTOMER_MONTHS_SCHEMA,
            ["customer", "month"],
            cohort_partitioning,
        )
        mart_definitions = {
            "daily_sales_summary": (self._lines.read, marts.daily_sales_summary),
            "product_performance": (
                self._lines.read,
                partial(marts.product_performance, products=products),
            ),
            "channel_analysis": (
                self._financials.read_by_month,
                marts.channel_analysis,
            ),
            "customer_cohort": (self._activity.read, cohorts.cohort_mart),
        }
        self._marts = {
            name: MonthlyMart(
                table_path(name), *mart_definitions[name], mart.keys, mart.month_column
            )
            for name, mart in gold.MARTS.items()
        }

    def take_in(self, source: str, files_per_load: int = FILES_PER_LOAD) -> int:
        """Ingest every file in the drop folder whose path is new, and return the number of files ingested.

        A load's file manifest is saved before the load starts, so an interrupted load resumes with the same files.
        """
        silver.validate_products(self._products)
        source_files_df = dropfolder.DropFolder(self.spark, source).files()
        ingested_count = 0
        while True:
            load_id = f"files-{len(self.applied_loads()) + 1:08d}"
            pending_loads = self._logged("pending")
            if not pending_loads:
                new_files_df = matching(
                    source_files_df,
                    self._files.read_others(load_id).select("path"),
                    "anti",
                )
                if new_files_df.isEmpty():
                    return ingested_count
                self._files.add(
                    load_id, new_files_df.orderBy("path").limit(files_per_load)
                )
            manifest_df = self._files.read(load_id)
            self.apply(Load(load_id, {"files": manifest_df}))
            ingested_count += manifest_df.count()

    def table(self, name: str) -> DataFrame:
        """Return the named table with the same columns as in a full refresh."""
        readers = {
            **{
                feed.raw_table: partial(self._with_header_names, feed)
                for feed in self._raw
            },
            "dim_products": self._catalogue.read,
            "dim_customers": lambda: self._customers.read().drop("order_date_utc"),
            "fact_orders": lambda: self._lines.read().drop("order_month"),
            "fact_financials": self._financials.read,
            **{mart_name: mart.read for mart_name, mart in self._marts.items()},
        }
        return readers[name]()

    def read(self) -> DataFrame:
        """Return the layer, row count and control total of each table."""
        control_specs = [
            *(
                (BRONZE, feed.raw_table, f"`{feed.control_header}`")
                for feed in self._raw
            ),
            *(
                (SILVER, name, column)
                for name, column in silver.CONTROL_COLUMNS.items()
            ),
            *((GOLD, name, mart.control_column) for name, mart in gold.MARTS.items()),
        ]
        control_totals = [
            compute_control_totals(name, self.table(name), column, layer=F.lit(layer))
            for layer, name, column in control_specs
        ]
        return union_by_name(control_totals).select(
            "layer", "table_name", "row_count", "control_total"
        )

    def _with_header_names(self, feed: Feed) -> DataFrame:
        return feed.with_header_names(self._raw[feed].read())

    def _merge(self, load: Load) -> None:
        self._land(load)
        load = Load(
            load.load_id,
            {
                feed.name: raw_table.read(load.load_id)
                for feed, raw_table in self._raw.items()
            },
        )
        steps = (
            self._merge_orders,
            self._merge_financials,
            self._merge_cohorts,
            self._merge_dimensions,
        )
        run_concurrently(self.spark, [partial(step, load) for step in steps])

    def _land(self, load: Load) -> None:
        files = load.tables["files"].collect()

        def get_paths(feed_name: str | None) -> list[str]:
            return [
                escape_glob(unquote(file.path))
                for file in files
                if file.feed == feed_name
            ]

        def ingest_feeds(feeds: Sequence[Feed]) -> None:
            if feeds[0].sheet:
                chunks_df = materialize(
                    dropfolder.read_sheet_chunks(self.spark, get_paths(None))
                )
            else:
                chunks_df = dropfolder.read_text_chunks(
                    self.spark, get_paths(feeds[0].name), feeds[0], store=materialize
                )
            for feed in feeds:
                self._raw[feed].add(
                    load.load_id, dropfolder.typed_records(chunks_df, feed)
                )

        with default_setting(self.spark, LISTING_PARALLELISM_KEY), temporary_tables(
            self.spark, "exports"
        ) as materialize:
            run_concurrently(
                self.spark,
                [
                    partial(ingest_feeds, feeds)
                    for feeds in (SHEET_FEEDS, *zip(TEXT_FEEDS))
                ],
            )

    def _merge_orders(self, load: Load) -> None:
        changes_df = self._lines.merge(load)
        mart_names = ("daily_sales_summary", "product_performance")
        run_concurrently(
            self.spark,
            [
                partial(self._marts[name].restate, load.load_id, changes_df)
                for name in mart_names
            ],
        )

    def _merge_financials(self, load: Load) -> None:
        self._marts["channel_analysis"].restate(
            load.load_id, self._financials.merge_rows(load)
        )

    def _merge_cohorts(self, load: Load) -> None:
        """Recompute all months for the load's customers, since a late-arriving order can move one to an earlier cohort."""
        lines_df = star.shopify_order_lines(
            cleaning.clean_shopify(load.tables[SHOPIFY.feed], self._products)
        )
        new_activity_df = cohorts.customer_months(lines_df)

        def aggregate_activity(existing_df: DataFrame) -> DataFrame:
            grouped = union_by_name([existing_df, new_activity_df]).groupBy(
                "customer", "month"
            )
            totals_df = grouped.agg(
                F.sum("lines").alias("lines"), money.total("revenue").alias("revenue")
            )
            return cohorts.add_cohort_column(totals_df)

        changes_df = self._activity.merge(
            load.load_id, new_activity_df.select("customer"), aggregate_activity
        )
        self._marts["customer_cohort"].restate(load.load_id, changes_df)

    def _merge_dimensions(self, load: Load) -> None:
        self._catalogue.merge(
            load.load_id, F.lit(True), lambda existing_df: self._products
        )
        billing_df = star.extract_billing_details(
            cleaning.prepare_shopify(load.tables[SHOPIFY.feed])
        )
        self._customers.upsert(load.load_id, billing_df, star.earliest_details)
