"""Tests for the refresh job, from export files to the thirteen published tables."""

import logging
import re
from datetime import date

import pyarrow.parquet as pq
import pytest

from tallyhouse.cli import get_available_queries
from tallyhouse.plans import gold, refresh, silver
from tallyhouse.plans.validation import ValidationError
from tallyhouse.sources.warehouse import Warehouse
from tests.awkward import PRODUCTS
from tests.support import (
    build_arrow_table,
    assert_matches_sql,
    assert_same_rows,
    create_dataframe,
    run_sql,
    collect_tuples,
    write_tables,
)


@pytest.fixture
def products(spark):
    return create_dataframe(spark, "product_master", PRODUCTS)


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"))


def test_layer_reports_are_written_regardless_of_log_level(
    spark, warehouse, awkward_tables
):
    get_available_queries()["gold_build"](spark, awkward_tables, warehouse.location)
    for report in ("monthly_gmv", "top_products", "early_retention"):
        assert_matches_sql(warehouse.table(f"report_{report}"), awkward_tables, report)
    assert_matches_sql(
        warehouse.table("report_channel_margins"),
        awkward_tables,
        "channel_margin_summary",
    )
    for name, mart in gold.MARTS.items():
        first_rows = run_sql(
            awkward_tables,
            f"SELECT * FROM {name} ORDER BY {', '.join(mart.keys)} LIMIT 10",
        )
        assert collect_tuples(
            warehouse.table(f"preview_{name}").orderBy("position").drop("position")
        ) == collect_tuples(first_rows)
    counts_sql = " UNION ".join(
        f"SELECT '{name}', count(*) FROM {name}" for name in silver.CONTROL_COLUMNS
    )
    assert_same_rows(
        warehouse.table("report_row_counts"), run_sql(awkward_tables, counts_sql)
    )
    assert_same_rows(
        warehouse.table("report_cleaning").select(
            "platform", "stored_lines", "unmapped_lines"
        ),
        run_sql(
            awkward_tables,
            "SELECT platform, order_count, unmapped_lines FROM platform_order_summary",
        ),
    )


def test_logs_every_duplicate_sku(spark, caplog):
    products = [
        {"product_id": f"P{i}", "amazon_sku": f"twin-{i // 2}"} for i in range(22)
    ]
    silver.validate_products(create_dataframe(spark, "product_master", products))
    assert all(f"'twin-{i}'" in caplog.text for i in range(11))


def test_empty_drop_folder_produces_empty_tables(warehouse, products, tmp_path):
    summary = refresh.refresh(warehouse, str(tmp_path), products).collect()
    assert len(summary) == 13
    assert {row.table_name: row.row_count for row in summary if row.row_count} == {
        "dim_products": len(PRODUCTS)
    }


def test_rejects_duplicate_product_id(products):
    with pytest.raises(ValidationError, match="P2"):
        silver.validate_products(
            products.unionByName(products.filter("product_id = 'P2'"))
        )


@pytest.mark.parametrize(
    ("query", "table"),
    [("dim_products", "product_master"), ("silver_build", "tiktok_orders")],
)
def test_rejects_raw_table_with_missing_column(spark, tmp_path, query, table):
    folder = write_tables(tmp_path)
    pq.write_table(
        build_arrow_table(table, []).drop_columns("product_name"),
        tmp_path / f"{table}.parquet",
    )
    with pytest.raises(
        (ValueError, refresh.LayerFailed),
        match=f"{table} lacks the declared columns product_name",
    ):
        get_available_queries()[query](spark, folder)
