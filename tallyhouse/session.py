"""Utilities for Spark session setup, shared scratch storage and concurrent job execution."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from tallyhouse.sources.folders import TemporaryFolder

Result = TypeVar("Result")
Materializer = Callable[[DataFrame], DataFrame]

STATE_STORE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"
LISTING_PARALLELISM_KEY = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
DEFAULT_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    # Spark's default timestamp encoding (INT96) has no statistics, so date filters cannot skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Reports share most of their stages, and cached generated code has already been JIT-compiled.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Capturing the Python call site of every column expression doubles the time it takes to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # By default, Spark launches a separate listing task for each file in a micro-batch.
    LISTING_PARALLELISM_KEY: "32",
    # None of the streams use a watermark, so state grows without bound and must be stored off-heap.
    STATE_STORE_PROVIDER_KEY: "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. If ``master`` is omitted, the value from spark-submit is used."""
    builder = SparkSession.builder.appName("tallyhouse").config(
        map=DEFAULT_SETTINGS | (settings or {})
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def default_setting(spark: SparkSession, key: str) -> Iterator[None]:
    """Temporarily set ``key`` to its value in ``DEFAULT_SETTINGS``, unless it is already set on the session."""
    if spark.conf.get(key, None) is not None:
        yield
        return
    spark.conf.set(key, DEFAULT_SETTINGS[key])
    try:
        yield
    finally:
        spark.conf.unset(key)


def create_scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Create a temporary folder accessible to all executors. It is removed when the application ends."""
    return TemporaryFolder(spark, _get_shared_scratch_root(spark), prefix).path


def _get_shared_scratch_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tallyhouse-"))
    return sc.getCheckpointDir()


def materialize(df: DataFrame, prefix: str) -> DataFrame:
    """Write ``df`` to shared storage and read it back so that it is computed only once.

    Unlike a cache, the copy survives executor loss, truncates the lineage, and gives the optimizer
    accurate size statistics, so it is broadcast only if it is actually small.
    """
    return _stored(df, create_scratch_folder(df.sparkSession, prefix))


@contextmanager
def temporary_tables(spark: SparkSession, prefix: str) -> Iterator[Materializer]:
    """Yield a function like ``materialize`` whose tables are deleted when the context exits."""
    folder = TemporaryFolder(spark, _get_shared_scratch_root(spark), prefix)
    try:
        yield lambda df: _stored(df, folder.path)
    finally:
        folder.remove()


def _stored(df: DataFrame, folder: str) -> DataFrame:
    path = f"{folder}/{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Persist ``df`` until the context exits. Streams use this to avoid accumulating data across micro-batches."""
    try:
        yield df.persist()
    finally:
        df.unpersist()


def run_concurrently(
    spark: SparkSession, jobs: Iterable[Callable[[], Result]]
) -> list[Result]:
    """Run a small number of independent jobs concurrently so that straggler tasks do not leave the cluster idle.

    Waits for all jobs to finish, then returns their results or raises the first failure in submission order.
    """
    with ThreadPoolExecutor() as pool:
        futures = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
    return [future.result() for future in futures]
