"""Tests that incremental stores match a full rebuild after duplicate, out-of-order or interrupted loads."""

from datetime import date
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter

from tallyhouse.incremental import tables as tables_module
from tallyhouse.incremental.addresses import AddressHistory
from tallyhouse.incremental.financials import FinancialFact
from tallyhouse.incremental.loads import Load, split_into_batches
from tallyhouse.incremental.orders import LatestAmazonOrders, OrderFact
from tallyhouse.incremental.sales import DailySales, ProductVelocity
from tallyhouse.incremental.settlements import SettlementMatches
from tallyhouse.queries import estimates, storage
from tallyhouse.sources.tables import scan_table
from tests.awkward import generate_edge_case_rows
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    create_dataframe,
    records,
    collect_tuples,
    utc,
    write_tables,
)

STATEMENT_BY_STORE = {
    OrderFact: "fact_orders",
    FinancialFact: "fact_financials",
    DailySales: "daily_sales_summary",
    ProductVelocity: "product_velocity",
    LatestAmazonOrders: "latest_amazon_orders",
    AddressHistory: "customer_address_history",
    SettlementMatches: "settlement_matches",
}
parametrize_stores = pytest.mark.parametrize(
    "kind", STATEMENT_BY_STORE, ids=lambda store_cls: store_cls.__name__
)


class Crash(Exception):
    pass


def open_store(spark, store_cls, location, tables_dir):
    if store_cls in (LatestAmazonOrders, AddressHistory, SettlementMatches):
        return store_cls(spark, str(location))
    return store_cls(
        spark, str(location), scan_table(spark, tables_dir, "product_master")
    )


def build_loads(spark, store_cls, tables_dir, *cutoffs):
    return split_into_batches(
        {feed: scan_table(spark, tables_dir, feed) for feed in store_cls.feeds}, cutoffs
    )


def list_parquet_files(folder):
    return set(folder.rglob("*.parquet"))


@parametrize_stores
def test_out_of_order_and_duplicate_loads_match_full_rebuild(
    spark, awkward_tables, tmp_path, kind
):
    cutoffs = (date(2020, 1, 1), date(2025, 7, 1), date(2025, 12, 1))
    empty, first, second, third = build_loads(spark, kind, awkward_tables, *cutoffs)
    store = open_store(spark, kind, tmp_path, awkward_tables)
    assert store.read().isEmpty()
    assert store.apply(empty) and store.read().isEmpty()
    assert all(store.apply(load) for load in (second, third, first))
    files = list_parquet_files(tmp_path)
    assert not open_store(spark, kind, tmp_path, awkward_tables).apply(second)
    assert list_parquet_files(tmp_path) == files
    assert_matches_sql(store.read(), awkward_tables, STATEMENT_BY_STORE[kind])


@parametrize_stores
def test_load_is_applied_exactly_once_despite_crash_after_each_write(
    spark, awkward_tables, tmp_path, monkeypatch, kind
):
    first, second = build_loads(spark, kind, awkward_tables, date(2025, 7, 1))
    open_store(spark, kind, tmp_path, awkward_tables).apply(first)
    original_write = DataFrameWriter.parquet
    crashed_paths = set()

    def write_and_crash_once(writer, path, **options):
        original_write(writer, path, **options)
        if path.startswith(str(tmp_path)) and path not in crashed_paths:
            crashed_paths.add(path)
            raise Crash

    monkeypatch.setattr(DataFrameWriter, "parquet", write_and_crash_once)
    while (
        second.load_id
        not in (
            store := open_store(spark, kind, tmp_path, awkward_tables)
        ).applied_loads()
    ):
        try:
            store.apply(second)
        except Crash:
            with pytest.raises(RuntimeError, match="deliver it again first"):
                store.apply(Load("another", second.tables))
    assert len(crashed_paths) >= (1 if kind is LatestAmazonOrders else 2)
    assert_matches_sql(store.read(), awkward_tables, STATEMENT_BY_STORE[kind])


def test_partial_write_loses_no_data_even_during_compaction(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(tables_module, "LOADS_PER_COMPACTION", 1)
    store = LatestAmazonOrders(spark, str(tmp_path))
    original_write = DataFrameWriter.parquet
    failed_writes = set()

    def corrupt_and_crash_once(writer, path):
        original_write(writer, path)
        if (load_num, path) not in failed_writes:
            failed_writes.add((load_num, path))
            for file in list_parquet_files(Path(path)):
                file.write_bytes(b"cut off, made up for the test")
            raise Crash

    def read_prices():
        return dict(store.read().select("amazon_order_id", "item_price").collect())

    monkeypatch.setattr(DataFrameWriter, "parquet", corrupt_and_crash_once)
    expected = {}
    for load_num in range(1, 5):
        orders = (f"new{load_num}", "2025-01-05", 1), (
            "moves",
            f"2025-0{load_num}-06",
            load_num,
        )
        load = build_amazon_load(spark, str(load_num), *orders)
        while load.load_id not in store.applied_loads():
            try:
                store.apply(load)
            except Crash:
                assert read_prices() == expected
        expected |= {f"new{load_num}": 1, "moves": load_num}
    assert (
        len(failed_writes) == 6
        and read_prices() == expected
        and store.read().count() == len(expected)
    )


@pytest.mark.parametrize(
    ("query", "kind"),
    [
        (storage.amazon_order_upsert, LatestAmazonOrders),
        (storage.customer_address_history, AddressHistory),
        (storage.daily_sales_restatement, DailySales),
        (estimates.approx_active_customers, None),
    ],
)
def test_existing_target_ingests_newly_loaded_rows(
    spark, awkward_tables, tmp_path, query, kind
):
    target = str(tmp_path / "store")
    rows = generate_edge_case_rows(seed=1)
    early_rows = {
        feed: [row for row in rows[feed] if row["loaded_at"] < utc(2025, 7, 1)]
        for feed in DailySales.feeds
    }
    query(spark, write_tables(tmp_path, **rows | early_rows), target)
    result = collect_tuples(query(spark, awkward_tables, target))
    files = list_parquet_files(tmp_path)
    if kind:
        assert_matches_sql(
            open_store(spark, kind, target, awkward_tables).read(),
            awkward_tables,
            STATEMENT_BY_STORE[kind],
        )
    else:
        assert_same_rows(result, query(spark, awkward_tables))
    query(spark, awkward_tables, target)
    assert list_parquet_files(tmp_path) == files
    with pytest.raises(ValueError, match="rows were added"):
        query(
            spark,
            write_tables(
                tmp_path, **rows | {feed: rows[feed] * 2 for feed in early_rows}
            ),
            target,
        )


def build_amazon_load(spark, load_id, *orders):
    rows = records(
        "amazon_order_id purchase_date item_price",
        *((o, f"{day}T12:00:00Z", p) for o, day, p in orders),
    )
    tables = {
        feed: create_dataframe(spark, feed, rows if feed == "amazon_orders" else [])
        for feed in DailySales.feeds
    }
    return Load(load_id, tables)


def test_restate_rewrites_only_changed_month_partitions(spark, tmp_path):
    mart = DailySales(spark, str(tmp_path), create_dataframe(spark, "product_master"))
    mart.apply(
        build_amazon_load(
            spark,
            "1",
            ("stays", "2025-01-05", 1),
            ("moves", "2025-03-05", 2),
            ("x", "2025-04-05", 3),
        )
    )
    january_files = set(tmp_path.rglob("order_month=2025-01/*.parquet"))
    late_load = build_amazon_load(
        spark,
        "2",
        ("stays", "2025-01-20", 9),
        ("moves", "2025-02-05", 2),
        ("y", "2025-04-05", 4),
    )
    assert_same_rows(
        mart.restate(late_load).drop("platform"),
        [
            ("2025-01-05", 1, 1, 1, 1, "same"),
            ("2025-02-05", 0, 1, None, 2, "added"),
            ("2025-03-05", 1, 0, 2, None, "removed"),
            ("2025-04-05", 1, 2, 3, 7, "restated"),
        ],
    )
    assert (
        january_files
        and set(tmp_path.rglob("order_month=2025-01/*.parquet")) == january_files
    )
    assert {row.change for row in mart.restate(late_load).collect()} == {"same"}


@pytest.mark.parametrize("load_id", ["", "../elsewhere", "a/b", "_hidden", "a=b"])
def test_rejects_path_unsafe_load_id(load_id):
    with pytest.raises(ValueError):
        Load(load_id, {})
