"""File-level validation of exports before their records are transformed."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.frames import union_by_name
from tallyhouse.operators.skew import with_group_aggregates
from tallyhouse.session import materialize
from tallyhouse.sources.dropfolder import DropFolder, typed_chunk_rows
from tallyhouse.sources.feeds import SHEET_FEEDS, TEXT_FEEDS, Feed
from tallyhouse.sources.fields import FILE_COLUMNS

UNREADABLE = "unreadable"
UNCLOSED_QUOTE = "unclosed_quote"


def _header_error() -> Column:
    return F.when(~F.col("readable"), UNREADABLE).when(F.isnull("header"), "no_header")


def _file_status() -> Column:
    content_error = F.when(F.col("record_count") == 0, "no_records").when(
        F.col("unclosed_quotes") > 0, UNCLOSED_QUOTE
    )
    return F.coalesce("problem", content_error, F.lit("ok")).alias("status")


def export_inventory(
    chunk_dfs: Sequence[DataFrame], ingested_df: DataFrame
) -> DataFrame:
    """Return the status of each file and sheet, with its source and ingested line counts.

    ``ingested_df`` holds the ``feed``, ``file_id`` and ``RECORD_CHECKS`` columns of the ingested records.
    ``file_lines`` counts the lines after the header without parsing them into records, so it is independent
    of ``landed_lines``, the lines spanned by the ingested records. The two match if no data was lost.
    """
    file_dfs = (
        df.select(*FILE_COLUMNS, _header_error().alias("problem"), "lines")
        for df in chunk_dfs
    )
    grouped_by_file = union_by_name([*file_dfs, ingested_df]).groupBy("feed", "file_id")
    counts_df = grouped_by_file.agg(
        *(F.max(name).alias(name) for name in ("file_name", "loaded_at", "problem")),
        F.count("source_lines").alias("record_count"),
        F.count_if("unclosed_quote").alias("unclosed_quotes"),
        F.zeroifnull(F.sum("lines")).alias("file_lines"),
        F.zeroifnull(F.sum("source_lines")).alias("landed_lines"),
    )
    return counts_df.select(
        *FILE_COLUMNS, _file_status(), "record_count", "file_lines", "landed_lines"
    )


def export_file_audit(
    text_chunks_df: DataFrame, sheet_chunks_df: DataFrame
) -> DataFrame:
    """Report the status, total and malformed record counts, header drift and duplicates per file and feed.

    ``copy_of`` is the lowest ``file_id`` in the feed with identical content, or null for that file itself.
    """
    files_df = materialize(
        union_by_name(
            [
                _inspect_files(text_chunks_df, TEXT_FEEDS),
                _inspect_files(sheet_chunks_df, SHEET_FEEDS),
            ]
        ),
        "export-audit",
    )
    return with_group_aggregates(
        files_df, ["feed", "digest"], ["file_id"], original=(F.min, "file_id")
    ).select(
        "feed",
        "file_id",
        "file_name",
        _file_status(),
        "record_count",
        "malformed_count",
        "missing_columns",
        "extra_columns",
        F.nullif("original", "file_id").alias("copy_of"),
    )


def audit_drop_folder(source: DropFolder) -> DataFrame:
    """Run ``export_file_audit`` on all files in a drop folder."""
    text_chunks_df = union_by_name(
        source.text_chunks(feed, include_empty=True) for feed in TEXT_FEEDS
    )
    return export_file_audit(text_chunks_df, source.sheet_chunks(include_empty=True))


def _inspect_files(chunks_df: DataFrame, feeds: Sequence[Feed]) -> DataFrame:
    """Return one row per file and feed with its header issues and its total and malformed record counts."""
    header_map = F.coalesce(
        *(
            F.when(F.col("feed") == feed.name, _header_to_column_map(feed))
            for feed in feeds
        )
    )
    # A file without a header has nothing to compare, so fall back to the declared header.
    header = F.coalesce(F.array_compact("header"), F.map_keys("declared"))
    missing_columns = F.map_values(
        F.map_filter("declared", lambda name, _: ~F.array_contains(header, name))
    )
    header_checks = {
        "problem": _header_error(),
        "missing_columns": F.sort_array(missing_columns),
        "extra_columns": F.sort_array(F.array_except(header, F.map_keys("declared"))),
    }
    checked_df = chunks_df.withColumn("declared", header_map).withColumns(header_checks)
    records_df = typed_chunk_rows(
        checked_df,
        feeds,
        keep=["feed", "file_name", "digest", "unclosed_quote", *header_checks],
    )
    return records_df.groupBy(
        "feed", "file_id", "file_name", "digest", *header_checks
    ).agg(
        F.count_if("is_record").alias("record_count"),
        F.count_if(F.col("is_record") & F.col("malformed")).alias("malformed_count"),
        F.count_if("unclosed_quote").alias("unclosed_quotes"),
    )


def _header_to_column_map(feed: Feed) -> Column:
    return F.map_from_arrays(
        F.lit([field.header for field in feed.fields]), F.lit(feed.columns)
    )
