"""Jobs that persist tables. If ``target`` is omitted, they write to the session's shared scratch folder.

When rerun on an existing target, an incremental store ingests only the rows loaded since the previous run.
"""

from collections.abc import Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.incremental.addresses import AddressHistory
from tallyhouse.incremental.loads import microsecond_of
from tallyhouse.incremental.orders import LatestAmazonOrders
from tallyhouse.incremental.sales import DailySales
from tallyhouse.operators.expectations import standard_rules
from tallyhouse.plans import corrections, quarantine, refresh, silver
from tallyhouse.plans.lineage import Lineage
from tallyhouse.queries.settings import (
    BLOCKING_RULES,
    BUSINESS_END,
    BUSINESS_START,
    LOAD_CUTOFFS,
    MID_YEAR_LOAD,
    YEAR_END_LOAD,
)
from tallyhouse.session import create_scratch_folder
from tallyhouse.sources.warehouse import Warehouse


def silver_build(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Publish the star schema and return a per-platform summary of the persisted fact tables."""
    warehouse = Warehouse(spark, target or create_scratch_folder(spark, "warehouse"))
    return refresh.publish_star(
        warehouse, Lineage.from_folder(spark, folder, check_schemas=True)
    )


def gold_build(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Publish the star schema, rebuild the marts from only the persisted tables, and return a summary of the marts."""
    target = target or create_scratch_folder(spark, "warehouse")
    silver_build(spark, folder, target)
    return refresh.publish_marts(Warehouse(spark, target))


def order_quarantine(
    spark: SparkSession,
    folder: str,
    target: str | None = None,
    blocking_rules: Sequence[str] = BLOCKING_RULES,
) -> DataFrame:
    """Quarantine orders that violate a blocking rule, recording the reasons, and publish facts and marts without them."""
    rules = {rule.name: rule for rule in standard_rules(BUSINESS_START, BUSINESS_END)}
    warehouse = Warehouse(spark, target or create_scratch_folder(spark, "warehouse"))
    return quarantine.publish(
        warehouse,
        Lineage.from_folder(spark, folder),
        [rules[name] for name in blocking_rules],
    )


def fx_restatement(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Publish a warehouse, restate it at historical exchange rates, and report the monthly impact on TikTok."""
    tables = Lineage.from_folder(spark, folder)
    warehouse = Warehouse(spark, target or create_scratch_folder(spark, "warehouse"))
    refresh.ingest_tables(warehouse, tables)
    refresh.publish_star_and_marts(warehouse, partial(silver.build, tables))
    return corrections.restate_exchange_rates(warehouse)


def product_mapping_backfill(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Publish a warehouse, backfill missing product mappings by SKU and title, and report recovered sales per product."""
    warehouse = Warehouse(spark, target or create_scratch_folder(spark, "warehouse"))
    refresh.publish_star_and_marts(
        warehouse, partial(silver.build, Lineage.from_folder(spark, folder))
    )
    return corrections.backfill_products(warehouse)


def daily_sales_restatement(
    spark: SparkSession,
    folder: str,
    target: str | None = None,
    cutoff: date = YEAR_END_LOAD,
) -> DataFrame:
    """Persist the daily sales mart as of ``cutoff``, apply all later loads, and report the resulting changes."""
    tables = Lineage.from_folder(spark, folder)
    mart = DailySales(
        spark,
        target or create_scratch_folder(spark, "daily-sales"),
        tables.dim_products,
    )
    pending_loads = mart.new_loads(tables.raw, [cutoff])
    for load_end in [
        load_end for load_end in pending_loads if load_end <= microsecond_of(cutoff)
    ]:
        mart.apply(pending_loads.pop(load_end))
    return mart.restate(*pending_loads.values())


def amazon_order_upsert(
    spark: SparkSession,
    folder: str,
    target: str | None = None,
    cutoffs: Sequence[date] = LOAD_CUTOFFS,
) -> DataFrame:
    """Incrementally upsert Amazon order records and return the latest version of each order."""
    order_store = LatestAmazonOrders(
        spark, target or create_scratch_folder(spark, "latest-orders")
    )
    order_store.backfill(Lineage.from_folder(spark, folder).raw, cutoffs)
    return order_store.read()


def customer_address_history(
    spark: SparkSession,
    folder: str,
    target: str | None = None,
    cutoffs: Sequence[date] = (MID_YEAR_LOAD,),
) -> DataFrame:
    """Incrementally merge Shopify orders and return each customer's addresses with validity periods (SCD Type 2)."""
    address_history = AddressHistory(
        spark, target or create_scratch_folder(spark, "address-history")
    )
    address_history.backfill(Lineage.from_folder(spark, folder).raw, cutoffs)
    return address_history.read()
