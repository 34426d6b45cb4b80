"""Tests for scratch storage, caching and concurrent job execution."""

import time
from contextlib import contextmanager

import pytest

from tallyhouse.session import (
    cached,
    materialize,
    run_concurrently,
    create_scratch_folder,
)
from tests.support import assert_same_rows, settings


@contextmanager
def shared_folder(spark, path):
    """Temporarily set ``spark.checkpoint.dir``, which a running session only allows with a legacy flag disabled."""
    with settings(spark, {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": False}):
        with settings(spark, {"spark.checkpoint.dir": path}):
            yield


def test_materialize_writes_to_configured_checkpoint_dir(spark, tmp_path):
    df = spark.range(100)
    with shared_folder(spark, str(tmp_path)):
        materialized_df = materialize(df, "numbers")
    assert materialized_df.inputFiles() and all(
        file.startswith(tmp_path.as_uri()) for file in materialized_df.inputFiles()
    )
    assert_same_rows(materialized_df, df)


def test_scratch_folder_requires_checkpoint_dir_on_cluster(spark, monkeypatch):
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    with shared_folder(spark, ""), pytest.raises(
        RuntimeError, match="spark.checkpoint.dir"
    ):
        create_scratch_folder(spark, "numbers")


def test_cached_unpersists_on_exception(spark):
    with pytest.raises(ZeroDivisionError), cached(spark.range(3)) as df:
        assert df.storageLevel.useDisk
        raise ZeroDivisionError
    assert not df.storageLevel.useDisk


def test_run_concurrently_waits_for_all_jobs_before_raising(spark):
    results = []

    def slow_job():
        time.sleep(0.2)
        results.append(spark.range(3).count())

    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, [lambda: 1 / 0, slow_job])
    assert results == [3]
