"""Helpers for reading landed feeds as streams and starting streaming queries.

Loads arrive in a landing area as Parquet files. As in a drop folder, files and subfolders are matched
to a feed by name prefix.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.session import DEFAULT_SETTINGS, STATE_STORE_PROVIDER_KEY
from tallyhouse.sources.feeds import FEEDS
from tallyhouse.sources.folders import Folder, escape_glob

FILES_PER_BATCH = 10_000

# By default, the file source ignores files more than a week older than the newest one it has seen.
_MAX_FILE_AGE = "36500d"


def read_file_stream(
    spark: SparkSession,
    folder: str,
    pattern: str,
    file_format: str,
    schema: str,
    files_per_batch: int,
) -> DataFrame:
    """Stream new files under the entries of ``folder`` matching ``pattern``, up to ``files_per_batch`` per batch.

    The pattern does not have to match anything yet, but a missing folder raises ``FileNotFoundError``.
    """
    if not Folder(spark, folder).exists():
        raise FileNotFoundError(f"no folder to watch at {folder}")
    options = {
        "maxFilesPerTrigger": files_per_batch,
        "maxFileAge": _MAX_FILE_AGE,
        "recursiveFileLookup": True,
    }
    return spark.readStream.load(
        f"{escape_glob(folder)}/{pattern}", file_format, schema, **options
    )


def read_feed_stream(
    spark: SparkSession,
    landing_path: str,
    feed: str,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Stream a feed's rows from the landing area, using its declared schema."""
    return read_file_stream(
        spark, landing_path, f"{feed}*", "parquet", FEEDS[feed].schema, files_per_batch
    )


def deduplicate_stream(stream: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Select ``columns`` and deduplicate without a watermark, so duplicates are dropped however late they arrive.

    Streaming deduplication has no map-side step, so a single task would receive every duplicate of a hot key.
    To limit skew, rows are first deduplicated within each Arrow batch, which needs no state or shuffle.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from pa.table(batch).group_by(
                batch.schema.names, use_threads=False
            ).aggregate([]).to_batches()

    keys_df = stream.select(*columns)
    return keys_df.mapInArrow(deduplicate_batches, keys_df.schema).dropDuplicates()


def start(
    stream: DataFrame,
    on_batch: Callable[[DataFrame, str], None],
    checkpoint_path: str,
    trigger_interval: str | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a query that calls ``on_batch(df, load_id)`` for each micro-batch. Replays keep the same load ID.

    The query processes all available data and stops, unless ``trigger_interval`` (e.g. ``5 minutes``) is set,
    in which case it keeps polling. State is stored off-heap unless the session sets its own state store provider.
    """
    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    writer = stream.writeStream.foreachBatch(
        lambda df, batch_id: on_batch(df, f"batch-{batch_id:08d}")
    )
    writer = (
        writer.outputMode(output_mode)
        .option("checkpointLocation", checkpoint_path)
        .trigger(**trigger)
    )
    conf = stream.sparkSession.conf
    if conf.get(STATE_STORE_PROVIDER_KEY, None):
        return writer.start()
    conf.set(STATE_STORE_PROVIDER_KEY, DEFAULT_SETTINGS[STATE_STORE_PROVIDER_KEY])
    try:
        return writer.start()
    finally:
        conf.unset(STATE_STORE_PROVIDER_KEY)
