"""The bronze layer: all export records, ingested uncleaned with their source column names."""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.frames import union_by_name
from tallyhouse.plans.validation import (
    compute_control_totals,
    collect_sample_rows,
    require_no_violations,
)
from tallyhouse.session import run_concurrently, temporary_tables
from tallyhouse.sources.audit import UNCLOSED_QUOTE, UNREADABLE, export_inventory
from tallyhouse.sources.dropfolder import DropFolder, typed_records
from tallyhouse.sources.feeds import FEEDS, SHEET_FEEDS, TEXT_FEEDS, Feed
from tallyhouse.sources.fields import RECORD_CHECKS
from tallyhouse.sources.warehouse import LayerTables

log = logging.getLogger(__name__)

INVENTORY, RATES = "export_inventory", "fx_rates"


def build(source: DropFolder, tables: LayerTables) -> None:
    """Ingest the five raw tables, write the file inventory, and reconcile the two."""

    def write_raw_tables(chunks: DataFrame, feeds: Sequence[Feed]) -> None:
        records = {
            feed.raw_table: feed.with_header_names(
                typed_records(chunks, feed, RECORD_CHECKS)
            )
            for feed in feeds
        }
        tables.write(records, hidden=RECORD_CHECKS)

    def ingest_text_feed(feed: Feed) -> DataFrame:
        chunks = source.text_chunks(feed, include_empty=True)
        write_raw_tables(chunks.filter("length > 0"), [feed])
        return chunks

    def ingest_sheet_feeds() -> DataFrame:
        chunks = write_temp_table(source.sheet_chunks(include_empty=True))
        write_raw_tables(chunks, SHEET_FEEDS)
        return chunks

    with temporary_tables(tables.spark, "workbook-cells") as write_temp_table:
        file_chunks = run_concurrently(
            tables.spark,
            [
                ingest_sheet_feeds,
                *(partial(ingest_text_feed, feed) for feed in TEXT_FEEDS),
            ],
        )
        ingested_records = union_by_name(
            tables.stored(feed.raw_table).select(
                F.lit(name).alias("feed"), "file_id", *RECORD_CHECKS
            )
            for name, feed in FEEDS.items()
        )
        tables.write({INVENTORY: export_inventory(file_chunks, ingested_records)})
    validate(tables)


def validate(tables: LayerTables) -> None:
    """Fail if any file's ingested line count differs from its source line count. Corrupt files only log a warning."""
    inventory = tables.table(INVENTORY)
    corrupt_files = inventory.filter(F.col("status").isin(UNREADABLE, UNCLOSED_QUOTE))
    if sample_rows := collect_sample_rows(
        corrupt_files.select("feed", "file_id", "file_name", "status")
    ):
        log.warning(
            "some files are damaged; %s lists them all, among them %s",
            INVENTORY,
            sample_rows,
        )
    require_no_violations(
        inventory.filter("file_lines != landed_lines"),
        "stored rows differ from the files' records",
    )


def copy_landed_tables(
    read_raw: Callable[[str], DataFrame], tables: LayerTables
) -> None:
    """Copy already landed tables into the raw tables, for feeds that are not delivered as files."""
    tables.write(
        {
            feed.raw_table: feed.with_header_names(read_raw(name))
            for name, feed in FEEDS.items()
        }
    )


def raw_table(tables: LayerTables, name: str) -> DataFrame:
    """Read a raw feed with the schema that cleaning expects, or the exchange rates table."""
    if name in FEEDS:
        return (
            FEEDS[name]
            .with_column_names(tables.table(FEEDS[name].raw_table))
            .drop("file_id", "malformed")
        )
    if name not in tables.schemas:
        raise LookupError(
            f"{name} is not an export feed, and this warehouse was not given it"
        )
    return tables.table(name)


def summary(tables: LayerTables) -> DataFrame:
    """Return the file count, row count, malformed row count and control total of each raw table."""
    return union_by_name(
        compute_control_totals(
            feed.raw_table,
            feed.with_column_names(tables.table(feed.raw_table)),
            feed.control_column,
            file_count=F.count_distinct("file_id"),
            malformed_rows=F.count_if("malformed"),
        )
        for feed in FEEDS.values()
    ).select("table_name", "file_count", "row_count", "malformed_rows", "control_total")
