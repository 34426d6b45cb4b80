"""Tests that streaming results match batch results regardless of micro-batch boundaries or replays."""

import pyarrow.parquet as pq
import pytest

from tallyhouse.incremental.sales import DailySales, ProductVelocity
from tallyhouse.incremental.settlements import SettlementMatches
from tallyhouse.sources.feeds import FEEDS, TEXT_FEEDS
from tallyhouse.sources.tables import scan_table
from tallyhouse.streaming.customers import CustomerProfiles
from tallyhouse.streaming.exports import ExportIngestion
from tallyhouse.streaming.refunds import RefundTotals
from tallyhouse.streaming.stores import follow
from tests.exports import deliver, expected_records
from tests.support import build_arrow_table, assert_matches_sql, assert_same_rows

BATCH_COUNT = 3
SPECIAL_CHARS_FILENAME = "export [1] {a}+100%.txt"


def delete_checkpoint_commit(location, batch_id):
    """Delete a batch's commit files to simulate a crash after the batch is written but before it is committed."""
    for name in (f"{batch_id}", f".{batch_id}.crc"):
        (location / "checkpoint" / "commits" / name).unlink()


def replay_in_batches(tables, folder, start):
    """Split each feed round-robin into batches, ignoring event time, and restart the stream after every batch."""
    for batch_id in range(BATCH_COUNT):
        for feed in FEEDS:
            (folder / "landing" / feed).mkdir(parents=True, exist_ok=True)
            rows = pq.read_table(f"{tables}/{feed}.parquet")[batch_id::BATCH_COUNT]
            pq.write_table(
                rows, folder / "landing" / feed / f"{batch_id} [a]+100%.parquet"
            )
        start(str(folder / "store"), str(folder / "landing")).awaitTermination()
        if batch_id == 1:
            delete_checkpoint_commit(folder / "store", batch_id)


@pytest.mark.parametrize(
    ("kind", "statement"),
    [
        (DailySales, "daily_sales_summary"),
        (ProductVelocity, "product_velocity"),
        (SettlementMatches, "settlement_matches"),
    ],
)
def test_streamed_stores_match_batch_results(
    spark, awkward_tables, tmp_path, kind, statement
):
    extra_args = (
        []
        if kind is SettlementMatches
        else [scan_table(spark, awkward_tables, "product_master")]
    )
    replay_in_batches(
        awkward_tables,
        tmp_path,
        lambda location, landing: follow(kind(spark, location, *extra_args), landing),
    )
    assert_matches_sql(
        kind(spark, str(tmp_path / "store"), *extra_args).read(),
        awkward_tables,
        statement,
    )


@pytest.mark.parametrize(
    ("kind", "statement"),
    [
        (RefundTotals, "daily_adjustment_totals"),
        (CustomerProfiles, "customer_profiles"),
    ],
)
def test_stateful_jobs_preserve_state_across_restarts(
    spark, awkward_tables, tmp_path, kind, statement
):
    replay_in_batches(
        awkward_tables,
        tmp_path,
        lambda location, landing: kind(spark, location).follow(landing),
    )
    assert_matches_sql(
        kind(spark, str(tmp_path / "store")).read(), awkward_tables, statement
    )


def test_small_batch_appends_only_changed_customers_without_rewriting_files(
    spark, tmp_path
):
    profiles = CustomerProfiles(spark, str(tmp_path / "store"))
    file_snapshots = []
    for buyer_count in (50, 1):
        order = {
            "order_name": f"#{buyer_count}",
            "financial_status": "paid",
            "paid_at": "2025-01-05T10:00:00Z",
        }
        rows = [order | {"email": f"buyer{i}@example.com"} for i in range(buyer_count)]
        pq.write_table(
            build_arrow_table("shopify_orders", rows),
            tmp_path / f"shopify_orders_{buyer_count}.parquet",
        )
        profiles.follow(str(tmp_path)).awaitTermination()
        file_snapshots.append(set((tmp_path / "store").rglob("*.parquet")))
    assert (
        file_snapshots[0] < file_snapshots[1]
        and sum(
            pq.read_metadata(file).num_rows
            for file in file_snapshots[1] - file_snapshots[0]
        )
        == 1
    )
    assert_same_rows(
        profiles.read().groupBy("unique_orders").count(), [(1, 49), (2, 1)]
    )


def test_exports_are_ingested_exactly_once(spark, sample_tables, tmp_path):
    files = (
        pq.read_table(f"{sample_tables}/export_files.parquet")
        .sort_by("loaded_at")
        .to_pylist()
    )
    drop_folder = tmp_path / "drop"
    location = tmp_path / "store"
    for new_files, files_per_batch in ((files[:12], 100), (files[12:], 3)):
        for file in new_files:
            deliver(
                drop_folder,
                file["feed"],
                file["file_id"],
                file["content"],
                file["loaded_at"],
                SPECIAL_CHARS_FILENAME,
            )
        ingestion = ExportIngestion(spark, str(location))
        ingestion.follow(
            str(drop_folder), files_per_batch=files_per_batch
        ).awaitTermination()
        if files_per_batch == 100:
            delete_checkpoint_commit(location, 0)
    reader = ExportIngestion(spark, str(location))
    expected_summaries = []
    for feed in TEXT_FEEDS:
        expected, control_index = [], 1 + feed.columns.index(feed.control_column)
        for file in (file for file in files if file["feed"] == feed.name):
            if rows := list(
                expected_records(
                    feed, file["file_id"], file["content"], file["loaded_at"]
                )
            ):
                totals = (
                    len(rows),
                    sum(row[-1] for row in rows),
                    sum(row[control_index] or 0 for row in rows),
                )
                expected_summaries.append((file["file_id"], feed.name, *totals))
                expected += rows
        assert_same_rows(reader.read(feed), expected)
    assert_same_rows(reader.landed_files(), expected_summaries)


def test_stream_allows_late_feed_but_requires_landing_folder(spark, tmp_path):
    store = SettlementMatches(spark, str(tmp_path / "store"))
    with pytest.raises(FileNotFoundError):
        follow(store, str(tmp_path / "landing"))
    (tmp_path / "landing").mkdir()
    for feed, row, expected_status in (
        (
            "amazon_orders",
            {"amazon_order_id": "A1", "order_status": "Shipped"},
            "waiting",
        ),
        (
            "amazon_settlement",
            {"order_id": "A1", "amount_description": "Principal"},
            "settled",
        ),
    ):
        pq.write_table(
            build_arrow_table(feed, [row]),
            tmp_path / "landing" / f"{feed}_week1.parquet",
        )
        follow(store, str(tmp_path / "landing")).awaitTermination()
        assert_same_rows(
            store.read().select("amazon_order_id", "status"), [("A1", expected_status)]
        )
