"""Silver layer: the cleaned star schema, with two dimension tables and two fact tables."""

from __future__ import annotations

import logging
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.channels import AMAZON, SHOPIFY, TIKTOK
from tallyhouse.functions import dates
from tallyhouse.operators.catalogue import find_ambiguous_skus
from tallyhouse.operators.cleaning import FIXED_RATES, drop_voided
from tallyhouse.operators.filters import STORED_MONTH
from tallyhouse.operators.frames import union_by_name
from tallyhouse.operators.quality import (
    aggregate_channel_metrics,
    merge_platform_reports,
    star_summary,
    table_row_counts,
)
from tallyhouse.operators.star import SOURCE_SKU, to_order_lines_with_sku
from tallyhouse.plans.lineage import Lineage
from tallyhouse.plans.validation import (
    ValidationError,
    compute_control_totals,
    require_no_violations,
)
from tallyhouse.sources.warehouse import LayerTables

log = logging.getLogger(__name__)

CONTROL_COLUMNS = {
    "dim_products": "base_price_usd",
    "dim_customers": None,
    "fact_orders": "gross_sales",
    "fact_financials": "net_revenue",
}
DIMENSIONS = ("dim_products", "dim_customers")
FACTS = ("fact_orders", "fact_financials")
_FOLDERS = ("platform", STORED_MONTH)
_HIDDEN = (STORED_MONTH, SOURCE_SKU)


def build(lineage: Lineage, tables: LayerTables) -> None:
    """Write the dimensions, facts and reports in that order, then reconcile ``fact_orders`` against the raw rows."""
    write_dimensions(lineage, tables)
    write_facts(tables, prepare_facts(lineage))
    row_counts_df = table_row_counts(
        {name: tables.table(name) for name in CONTROL_COLUMNS}
    )
    tables.write(
        {
            "report_cleaning": reconcile_row_counts(
                lineage, tables.table("fact_orders")
            ),
            "report_row_counts": row_counts_df,
        }
    )
    validate(tables)


def write_dimensions(lineage: Lineage, tables: LayerTables) -> None:
    """Write both dimension tables and a report of SKUs that map to multiple products."""
    validate_products(lineage.dim_products)
    dimensions = {name: getattr(lineage, name) for name in DIMENSIONS}
    tables.write(
        dimensions | {"report_shared_skus": find_ambiguous_skus(lineage.dim_products)}
    )


def prepare_facts(lineage: Lineage) -> dict[str, DataFrame]:
    """Return both fact tables. Order lines keep their source SKU so that unmapped lines can be backfilled later."""
    lines_df = union_by_name(
        to_order_lines_with_sku(channel, df)
        for channel, df in lineage.clean_orders.items()
    )
    return {"fact_orders": lines_df, "fact_financials": lineage.fact_financials}


def write_facts(tables: LayerTables, facts: Mapping[str, DataFrame]) -> None:
    """Write the fact tables, partitioned by platform and month."""
    tables.write(
        {name: _rebalance_partitions(fact_df) for name, fact_df in facts.items()},
        _FOLDERS,
        _HIDDEN,
    )


def _rebalance_partitions(fact_df: DataFrame) -> DataFrame:
    """Add the month partition column and rebalance, so small partitions get one file and large ones many tasks."""
    return fact_df.withColumn(
        STORED_MONTH, dates.period_label("month", dates.to_utc_date())
    ).hint("rebalance", *_FOLDERS)


def update_tables(
    current_tables: LayerTables,
    tables: LayerTables,
    updates: Mapping[str, DataFrame],
    platform: str | None = None,
) -> None:
    """Write the tables in ``updates``, and copy the layer's other tables unchanged.

    If ``platform`` is given, an updated fact replaces only that platform's rows. Copied rows are already
    partitioned by platform and month, so they are not shuffled again.
    """

    def build_fact(name: str) -> DataFrame:
        if name not in updates:
            return current_tables.stored(name)
        unchanged_dfs = (
            [current_tables.stored(name).filter(F.col("platform") != platform)]
            if platform
            else []
        )
        return union_by_name([*unchanged_dfs, _rebalance_partitions(updates[name])])

    tables.write({name: build_fact(name) for name in FACTS}, _FOLDERS, _HIDDEN)
    merged_tables = {
        name: current_tables.table(name) for name in current_tables.schemas
    } | dict(updates)
    tables.write({name: df for name, df in merged_tables.items() if name not in FACTS})


def validate_products(products: DataFrame) -> None:
    """Raise on null or duplicate product IDs, which would fan out mart rows. Log a warning for each ambiguous SKU."""
    id_counts_df = products.groupBy("product_id").count()
    require_no_violations(
        id_counts_df.filter("product_id IS NULL OR count > 1"),
        "product master: ids must be present and unique",
    )
    for ambiguous_sku in find_ambiguous_skus(products).toLocalIterator():
        log.warning(
            "%s SKU %r is listed under several products (%d); its sales go to %s",
            *ambiguous_sku,
        )


def validate(tables: LayerTables) -> None:
    """Log the stored reports, and raise if ``fact_orders`` does not have the expected line counts."""
    channel_counts = [row.asDict() for row in tables.table("report_cleaning").collect()]
    for counts in channel_counts:
        log.info("cleaned %s", counts)
    log.info("stored %s", dict(tables.table("report_row_counts").collect()))
    if mismatches := [
        counts
        for counts in channel_counts
        if counts["stored_lines"] != counts["expected_lines"]
    ]:
        raise ValidationError(
            f"fact_orders does not account for the raw rows: {mismatches}"
        )


def reconcile_row_counts(lineage: Lineage, stored_lines_df: DataFrame) -> DataFrame:
    """Reconcile raw and stored row counts per channel. Removed rows are voided lines or duplicate orders.

    Expected line counts are computed directly from one or two raw columns, without cleaning the feeds again.
    """
    raw_orders = lineage.raw_orders
    row_count = F.count("*")
    converted_count = F.count_if(F.col("currency").isin(*FIXED_RATES))
    rows_per_order_df = raw_orders[AMAZON].groupBy(AMAZON.order_id).count()
    expected_dfs = [
        aggregate_channel_metrics(raw_orders[SHOPIFY], SHOPIFY, raw_rows=row_count),
        aggregate_channel_metrics(
            drop_voided(raw_orders[SHOPIFY]), SHOPIFY, expected_lines=row_count
        ),
        aggregate_channel_metrics(
            rows_per_order_df, AMAZON, raw_rows=F.sum("count"), expected_lines=row_count
        ),
        aggregate_channel_metrics(
            raw_orders[TIKTOK],
            TIKTOK,
            raw_rows=row_count,
            expected_lines=row_count,
            converted_rows=converted_count,
        ),
    ]
    actual_df = stored_lines_df.groupBy("platform").agg(
        row_count.alias("stored_lines"),
        F.count_if(F.isnull("order_date_utc")).alias("undated_lines"),
        F.count_if(F.isnull("product_id")).alias("unmapped_lines"),
    )
    return (
        merge_platform_reports([*expected_dfs, actual_df])
        .fillna(0)
        .withColumn("removed_rows", F.expr("raw_rows - stored_lines"))
    )


def report(tables: LayerTables) -> DataFrame:
    """Return the line count, GMV, date range, revenue and fees per platform from the stored fact tables."""
    return star_summary(tables.table("fact_orders"), tables.table("fact_financials"))


def summary(tables: LayerTables) -> DataFrame:
    """Return the row count and control total of each stored table."""
    return union_by_name(
        compute_control_totals(name, tables.table(name), column)
        for name, column in CONTROL_COLUMNS.items()
    )
