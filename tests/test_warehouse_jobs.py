"""Tests for the warehouse jobs: catalog build, dashboard, corrections, quarantine and incremental refresh."""

import re
from decimal import Decimal

import pytest

from tallyhouse.cli import main
from tallyhouse.plans import catalog, corrections, gold, silver
from tallyhouse.queries import kpis, sql, storage
from tallyhouse.sources.feeds import FEEDS
from tallyhouse.sources.warehouse import LayerTables, Warehouse
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    get_physical_plan,
    records,
    run_sql,
    collect_tuples,
    write_tables,
)

DERIVED_TABLES = (*silver.CONTROL_COLUMNS, *gold.MARTS)
# Maps each dashboard report to its metric columns and its dimensions (period, platform, item).
DASHBOARD_REPORTS = {
    "executive_summary": ("total_gmv total_orders aov net_revenue", "NULL, NULL, NULL"),
    "revenue_growth_mom": ("gmv growth_pct", "order_month, platform, NULL"),
    "net_revenue_after_refunds": ("net_revenue", "period, platform, NULL"),
    "average_order_value": ("aov", "order_month, platform, NULL"),
    "top_skus": ("revenue", "period, NULL, product_id"),
    "category_revenue": ("gmv", "NULL, NULL, category"),
    "order_refund_rate": ("refund_rate_pct", "order_month, platform, product_id"),
    "platform_fee_ratio": ("fee_ratio_pct", "order_month, platform, NULL"),
    "channel_revenue_mix": ("share_pct", "order_month, platform, NULL"),
    "repeat_purchase_rate": ("repeat_rate_pct", "order_quarter, NULL, NULL"),
    "creator_roi": ("roi", "order_month, NULL, affiliate_creator"),
}


def build_filtered_statement(name, selection):
    """Return a report's SQL filtered to 2025 and the selected platform, or every platform for ``All``."""
    statement = sql.load(name)
    platform_exprs = dict.fromkeys(silver.FACTS, "platform") | dict.fromkeys(
        ["tiktok_order_adjustments"], "'TikTok'"
    )
    for table, platform_expr in (
        {"clean_tiktok": "'TikTok'"} if name == "creator_roi" else platform_exprs
    ).items():
        predicate = (
            f"year(order_date_utc) = 2025 AND '{selection}' IN ('All', {platform_expr})"
        )
        statement = statement.replace(
            f"FROM {table}", f"FROM (FROM {table} WHERE {predicate}) AS {table}"
        )
    return statement


def test_dashboard_matches_filtered_reports(spark, awkward_tables, empty_tables):
    expected = []
    for selection in ("Shopify", "Amazon", "TikTok", "All"):
        for name, (metrics, dimensions) in DASHBOARD_REPORTS.items():
            metric_exprs = ", ".join(
                f"{metric}::DECIMAL(18, 2)" for metric in metrics.split()
            )
            statement = f"SELECT {dimensions}, {metric_exprs} FROM ({build_filtered_statement(name, selection)})"
            rows = collect_tuples(run_sql(awkward_tables, statement))
            for row in (row for row in rows if len(row[0] or "") < len("2025-01-01")):
                metric_values = zip(metrics.split(), row[3:])
                expected += [
                    (selection, name, metric, *row[:3], value)
                    for metric, value in metric_values
                ]
    assert_same_rows(kpis.dashboard_report(spark, awkward_tables), expected)
    summary_df = kpis.dashboard_report(
        spark, empty_tables, selections=["Amazon+TikTok"]
    ).select("metric", "value")
    assert_same_rows(
        summary_df,
        [
            ("total_gmv", None),
            ("total_orders", 0),
            ("aov", None),
            ("net_revenue", None),
        ],
    )


@pytest.mark.parametrize(
    "name", ["top_skus", "net_revenue_after_refunds", "category_revenue", "creator_roi"]
)
def test_single_report_applies_date_and_platform_filters(
    spark, awkward_tables, tmp_path, name
):
    filters = [
        "--set",
        "start=2025-01-01",
        "--set",
        "end=2026-01-01",
        "--set",
        "platforms=TikTok",
    ]
    assert (
        main(
            [
                "query",
                name,
                "--tables",
                awkward_tables,
                "--output",
                f"{tmp_path}/out",
                *filters,
            ]
        )
        == 0
    )
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/out"),
        run_sql(awkward_tables, build_filtered_statement(name, "TikTok")),
    )


def test_publish_builds_catalog_tables_that_serve_reports(spark, awkward_tables):
    for namespace in ("landed", "served"):
        spark.sql(f"CREATE NAMESPACE {namespace}")
    for name in (*FEEDS, "product_master"):
        table = FEEDS[name].raw_table if name in FEEDS else name
        spark.catalog.createTable(f"landed.{table}", f"{awkward_tables}/{name}.parquet")
    data_dictionary = collect_tuples(catalog.publish(spark, "landed", "served"))
    assert_same_rows(catalog.publish(spark, "landed", "served"), data_dictionary)
    for name in DERIVED_TABLES:
        assert_matches_sql(
            spark.newSession().table(f"served.{name}"), awkward_tables, name
        )
    column_stats = run_sql(
        awkward_tables,
        "SELECT count(*), count(*) - count(tax), sum(tax) FROM fact_orders",
    )
    assert (
        "fact_orders",
        "tax",
        "decimal(18,2)",
        *collect_tuples(column_stats)[0],
    ) in data_dictionary
    assert_matches_sql(
        kpis.top_skus(spark, "catalog:served"), awkward_tables, "top_skus"
    )
    assert_matches_sql(
        kpis.order_refund_rate(spark, "catalog:served,landed"),
        awkward_tables,
        "order_refund_rate",
    )


def test_backfill_matches_unmapped_lines_by_sku_then_unambiguous_title(spark, tmp_path):
    folder = write_tables(
        tmp_path,
        product_master=records(
            "product_id product_name tiktok_sku",
            ("P1", "Green tea", "T-1"),
            ("P2", "Mug A", None),
            ("P3", "Mug B", "T-3"),
        ),
        tiktok_orders=records(
            "order_id sku_id product_name gross_sales",
            ("a", "T-1", None, 1),
            ("b", " t-1", "Mug A", 2),
            ("c", None, "Gren tea", 4),
            ("d", "old", "Mug C", 8),
            ("e", "old", "MUG A ", 16),
        ),
    )
    warehouse = Warehouse(spark, f"{tmp_path}/warehouse")
    assert_same_rows(
        storage.product_mapping_backfill(spark, folder, warehouse.location).drop(
            "platform"
        ),
        [
            ("P1", 1, 1, 1, 3, 1, 7),
            ("P2", 0, 0, 1, 1, 0, 16),
            (None, 4, 0, 0, 1, 30, 8),
        ],
    )
    assert (
        corrections.backfill_products(warehouse)
        .filter("lines_before != lines_after")
        .isEmpty()
    )
    assert_same_rows(
        warehouse.table("product_performance").select("product_id", "gmv"),
        [("P1", 7), ("P2", 16)],
    )
    assert_same_rows(
        warehouse.table(corrections.APPLIED_MATCHES_TABLE).drop("platform"),
        [
            ("P1", "sku", " t-1", 1),
            ("P1", "title", "gren tea", 1),
            ("P2", "title", "mug a", 1),
        ],
    )


def test_fx_restatement_changes_only_tiktok_and_is_idempotent(
    spark, awkward_tables, tmp_path
):
    warehouse = Warehouse(spark, str(tmp_path))
    first_run = storage.fx_restatement(
        spark, awkward_tables, warehouse.location
    ).collect()
    assert any(row.gmv_before != row.gmv_after for row in first_run)
    rerun_df = corrections.restate_exchange_rates(warehouse).select(
        "order_month", "gmv_before", "gmv_after"
    )
    assert_same_rows(
        rerun_df, [(row.order_month, row.gmv_after, row.gmv_after) for row in first_run]
    )
    non_tiktok_rows = run_sql(
        awkward_tables, "SELECT * FROM fact_orders WHERE platform != 'TikTok'"
    )
    assert_same_rows(
        warehouse.table("fact_orders").filter("platform != 'TikTok'"), non_tiktok_rows
    )


def test_quarantine_excludes_entire_order_from_marts(spark, tmp_path):
    orders = records(
        "order_id order_date quantity currency gross_sales",
        ("held", "01/05/2025", 0, "USD", 1),
        ("held", "01/05/2025", 1, "GBP", 2),
        ("held", "01/05/2025", 1, "USD", 4),
        ("fine", "01/05/2025", 1, "CAD", 10),
    )
    warehouse = Warehouse(spark, f"{tmp_path}/warehouse")
    storage.order_quarantine(
        spark, write_tables(tmp_path, tiktok_orders=orders), warehouse.location
    )
    quarantined_df = warehouse.table("quarantined_fact_orders").select(
        "order_id", "reasons"
    )
    assert_same_rows(
        quarantined_df, [("held", "bad_quantity+unconverted_currency")] * 3
    )
    assert_same_rows(
        warehouse.table("daily_sales_summary").select("gmv"), [(Decimal("7.40"),)]
    )


def test_fx_restatement_copies_other_platforms_without_shuffle(
    spark, awkward_tables, tmp_path, monkeypatch
):
    plans, original_write = {}, LayerTables.write

    def spy_write(layer, tables, *args, **kwargs):
        plans.update(
            {
                name: get_physical_plan(df)
                for name, df in tables.items()
                if name in DERIVED_TABLES
            }
        )
        original_write(layer, tables, *args, **kwargs)

    monkeypatch.setattr(LayerTables, "write", spy_write)
    warehouse = Warehouse(spark, str(tmp_path))
    storage.fx_restatement(spark, awkward_tables, warehouse.location)
    for name in DERIVED_TABLES:
        assert re.search("Exchange|FileScan", plans[name])[0] == "FileScan", name
    assert_matches_sql(
        warehouse.table("customer_cohort"), awkward_tables, "customer_cohort"
    )
    for name in gold.MARTS.keys() - {"customer_cohort"}:
        non_tiktok_rows = run_sql(
            awkward_tables, f"SELECT * FROM {name} WHERE platform != 'TikTok'"
        )
        assert_same_rows(
            warehouse.table(name).filter("platform != 'TikTok'"), non_tiktok_rows
        )
