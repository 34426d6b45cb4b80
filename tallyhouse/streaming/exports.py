"""Streaming ingestion of text exports from the drop folder."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.functions import money
from tallyhouse.incremental.tables import AppendTable
from tallyhouse.operators.frames import union_by_name
from tallyhouse.session import run_concurrently, temporary_tables
from tallyhouse.sources.dropfolder import BINARY_FILE_SCHEMA, feed_pattern, read_export
from tallyhouse.sources.feeds import FEEDS, TEXT_FEEDS, Feed
from tallyhouse.sources.folders import escape_glob
from tallyhouse.streaming.streams import FILES_PER_BATCH, read_file_stream, start


class ExportIngestion:
    """Maintains one raw table per text feed, appending each new file exactly once."""

    def __init__(self, spark: SparkSession, location: str):
        self._spark = spark
        self._location = location

    def follow(
        self,
        drop_folder: str,
        trigger_interval: str | None = None,
        files_per_batch: int = FILES_PER_BATCH,
    ) -> StreamingQuery:
        """Watch a drop folder, ingesting at most ``files_per_batch`` files per feed in each micro-batch.

        The stream contains only the paths of new files. Their contents are loaded by the batch reader,
        which can split a large file across many tasks.
        """
        path_streams = []
        for feed in TEXT_FEEDS:
            pattern = feed_pattern(feed)
            files = read_file_stream(
                self._spark,
                drop_folder,
                pattern,
                "binaryFile",
                BINARY_FILE_SCHEMA,
                files_per_batch,
            )
            path_streams.append(files.select(F.lit(feed.name).alias("feed"), "path"))
        return start(
            union_by_name(path_streams),
            self._land,
            f"{self._location}/checkpoint",
            trigger_interval,
        )

    def read(self, feed: Feed) -> DataFrame:
        """Read the records ingested so far for a feed."""
        return self._table(feed).read()

    def landed_files(self) -> DataFrame:
        """Return the row count, malformed row count and control total of each ingested file."""
        records = union_by_name(
            self.read(feed).withColumns(
                {"feed": F.lit(feed.name), "control": F.col(feed.control_column)}
            )
            for feed in TEXT_FEEDS
        )
        return records.groupBy("file_id", "feed").agg(
            F.count("*").alias("row_count"),
            F.count_if("malformed").alias("malformed_rows"),
            money.sum_or_zero("control").alias("control_total"),
        )

    def _table(self, feed: Feed) -> AppendTable:
        schema = f"file_id bigint, {feed.schema}, malformed boolean"
        return AppendTable(self._spark, f"{self._location}/{feed.raw_table}", schema)

    def _land(self, batch_df: DataFrame, load_id: str) -> None:
        paths_by_feed: dict[Feed, list[str]] = {}
        for feed, path in batch_df.collect():
            paths_by_feed.setdefault(FEEDS[feed], []).append(escape_glob(path))

        def ingest_feed(feed: Feed) -> None:
            with temporary_tables(self._spark, "export") as store:
                self._table(feed).add(
                    load_id,
                    read_export(self._spark, paths_by_feed[feed], feed, store=store),
                )

        run_concurrently(
            self._spark, [partial(ingest_feed, feed) for feed in paths_by_feed]
        )
