"""Streaming updates for any incremental store."""

from __future__ import annotations

from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.incremental.loads import IncrementalStore, Load
from tallyhouse.operators.frames import union_by_name
from tallyhouse.sources.feeds import FEEDS
from tallyhouse.sources.folders import escape_glob
from tallyhouse.sources.tables import empty_table
from tallyhouse.streaming.streams import FILES_PER_BATCH, read_feed_stream, start


def follow(
    store: IncrementalStore,
    landing_path: str,
    trigger_interval: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> StreamingQuery:
    """Apply each micro-batch to the store as one load, with at most ``files_per_batch`` files per feed.

    The feeds are unioned into a single query, so they share a checkpoint and a replayed batch contains
    the same files. The store tracks the loads it has applied, which makes replays idempotent.

    A merge reads its load several times, each time selecting a few columns of one feed. A micro-batch
    DataFrame has no column pruning or size statistics, so the load scans the source files directly instead.
    """

    def apply_batch(batch_df: DataFrame, load_id: str) -> None:
        files = batch_df.distinct().collect()
        tables = {
            feed: _read_feed_files(
                store.spark, feed, [file.uri for file in files if file.feed == feed]
            )
            for feed in store.feeds
        }
        store.apply(Load(load_id, tables))

    uri_stream = union_by_name(
        read_feed_stream(store.spark, landing_path, feed, files_per_batch).select(
            F.lit(feed).alias("feed"), F.col("_metadata.file_path").alias("uri")
        )
        for feed in store.feeds
    )
    return start(
        uri_stream, apply_batch, f"{store.location}/checkpoint", trigger_interval
    )


def _read_feed_files(spark: SparkSession, feed: str, uris: list[str]) -> DataFrame:
    if not uris:
        return empty_table(spark, FEEDS[feed].schema)
    return spark.read.schema(FEEDS[feed].schema).parquet(
        *(escape_glob(unquote(uri)) for uri in uris)
    )
