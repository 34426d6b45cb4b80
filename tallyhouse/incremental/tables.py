"""Append and upsert tables backed by Parquet folders. A load only adds files, so an interrupted job is safe to rerun."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions import dates
from tallyhouse.operators.frames import first_per_group, union_by_name
from tallyhouse.operators.joins import matching
from tallyhouse.sources.feeds import to_schema_ddl
from tallyhouse.sources.folders import Folder
from tallyhouse.sources.tables import empty_table

UNDATED_PARTITION = "undated"
# Compact a merge table after this many loads to limit the number of delta folders a reader has to merge.
LOADS_PER_COMPACTION = 32


class PartitionSpec(NamedTuple):
    """A partition column and the expression that computes it. Values are collected, so cardinality must be low."""

    column: str
    value: Column


def partition_by_month(
    instant: str = "order_date_utc", column: str = "order_month"
) -> PartitionSpec:
    """Return a monthly partition spec. Suits data where updates mostly hit recent rows, leaving old partitions untouched."""
    return PartitionSpec(
        column,
        F.coalesce(
            dates.period_label("month", dates.to_utc_date(instant)),
            F.lit(UNDATED_PARTITION),
        ),
    )


class AppendTable:
    """An append-only table. Each load overwrites its own folder, so writes are idempotent."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        partitioning: PartitionSpec | None = None,
    ):
        self._spark = spark
        self._folder = Folder(spark, path)
        self._partitioning = partitioning
        self._schema = schema + (
            f", {partitioning.column} string" if partitioning else ""
        )

    def add(self, load_id: str, rows: DataFrame) -> None:
        """Write the rows of one load."""
        _build_writer(rows, self._partitioning).parquet(
            f"{self._folder.path}/load={load_id}"
        )

    def read(self, load_id: str | None = None) -> DataFrame:
        """Return the rows of the given load, or of all loads if ``load_id`` is None."""
        if load_id is None:
            return self._with_loads().drop("load")
        return read_parquet_or_empty(
            self._spark,
            Folder(self._spark, f"{self._folder.path}/load={load_id}"),
            self._schema,
        )

    def read_others(self, load_id: str) -> DataFrame:
        """Return the rows of all loads except ``load_id``."""
        return self._with_loads().filter(F.col("load") != load_id).drop("load")

    def read_related(self, load_id: str, keys: DataFrame) -> DataFrame:
        """Return the rows of the given load, plus rows from other loads that match ``keys``."""
        if self._folder.count("load=*") <= 1:
            return self.read()
        return union_by_name(
            [self.read(load_id), matching(self.read_others(load_id), keys)]
        )

    def _with_loads(self) -> DataFrame:
        return read_parquet_or_empty(
            self._spark, self._folder, f"{self._schema}, load string"
        )


class _Commit(NamedTuple):
    """A merge table commit: its sequence number, its generation, and the number of that generation's base commit."""

    number: int
    generation: int
    base: int


class MergeTable:
    """A merge-on-read table with one row per key, stored as a base snapshot plus one delta per load.

    A load writes its deletes (``sign`` -1) and inserts (``sign`` 1) to a new folder, then writes a commit marker
    that makes them visible. Readers take the latest change for each key. Periodic compaction rewrites the table as
    the base of a new generation. Generations alternate between two folders, so the active one is never overwritten.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str],
        partitioning: PartitionSpec | None = None,
    ):
        self._spark = spark
        self._path = path
        self._markers = Folder(spark, f"{path}/steps")
        self._keys = list(keys)
        self._partitioning = partitioning
        self._nothing = empty_table(spark, schema)
        self._types = dict(self._nothing.dtypes) | (
            {partitioning.column: "string"} if partitioning else {}
        )
        # A row that changes partition is deleted from the old one, so partitions can be merged and pruned independently.
        self._identity = list(
            dict.fromkeys([*keys, *(partitioning[:1] if partitioning else ())])
        )

    def read(self) -> DataFrame:
        """Return the current snapshot, including the partition column."""
        last_commit = self._last_step()
        committed_df = self._stored(last_commit)
        base_df = committed_df.filter(F.col("step") == last_commit.base)
        if last_commit.base == last_commit.number:
            return base_df.drop("step", "sign")
        changes_df = committed_df.filter(F.col("step") > last_commit.base)
        unchanged_df = matching(base_df, changes_df.select(self._identity), "anti")
        return union_by_name([unchanged_df, self._newest(changes_df)]).drop(
            "step", "sign"
        )

    def upsert(
        self, load_id: str, rows: DataFrame, combine: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        """Upsert ``rows``, using ``combine`` to reduce the new and existing rows to one row per key."""
        return self.merge(
            load_id,
            rows.select(*self._keys),
            lambda existing_df: combine(union_by_name([existing_df, rows])),
        )

    def merge(
        self,
        load_id: str,
        affected: DataFrame | Column,
        update_fn: Callable[[DataFrame], DataFrame],
    ) -> DataFrame:
        """Replace the ``affected`` rows with ``update_fn(rows)``. ``affected`` is key values or a predicate on key columns.

        Returns the changes with their ``sign``. If the load is already committed, returns its original changes.
        """

        def compute_changes() -> DataFrame:
            if not (last_commit := self._last_step()).number:
                return update_fn(self._nothing).withColumn("sign", F.lit(1))
            existing_df = self._newest(
                self._narrowed(self._stored(last_commit), affected)
            ).select(self._nothing.columns)
            signed_df = union_by_name(
                [
                    update_fn(existing_df).withColumn("sign", F.lit(1)),
                    existing_df.withColumn("sign", F.lit(-1)),
                ]
            )
            return (
                signed_df.groupBy(existing_df.columns)
                .agg(F.sum("sign").cast("int").alias("sign"))
                .filter("sign != 0")
            )

        return self._add(load_id, compute_changes)

    def replace(self, load_id: str, rows: DataFrame) -> None:
        """Overwrite rows by key without reading the existing ones. Keys must not change partition."""
        self._add(load_id, lambda: rows.withColumn("sign", F.lit(1)))

    def _add(self, load_id: str, compute_changes: Callable[[], DataFrame]) -> DataFrame:
        if not (commit := self._last_step(load_id)).number:
            last_commit = self._last_step()
            if last_commit.number - last_commit.base >= LOADS_PER_COMPACTION:
                last_commit = self._compact(last_commit)
            commit = last_commit._replace(
                number=last_commit.number + 1, base=last_commit.base or 1
            )
            changes_df = compute_changes().select(*self._nothing.columns, "sign")
            _build_writer(changes_df, self._partitioning).parquet(
                f"{self._folder(commit).path}/step={commit.number}"
            )
            self._mark(commit, load_id)
        return self._stored(commit).filter(F.col("step") == commit.number).drop("step")

    def _compact(self, last: _Commit) -> _Commit:
        commit = _Commit(last.number + 1, last.generation + 1, last.number + 1)
        snapshot_df = self.read().withColumns(
            {"sign": F.lit(1), "step": F.lit(commit.number)}
        )
        _build_writer(snapshot_df, self._partitioning, "step").parquet(
            self._folder(commit).path
        )
        self._mark(commit, "_compaction")
        return commit

    def _narrowed(self, rows: DataFrame, affected: DataFrame | Column) -> DataFrame:
        if isinstance(affected, Column):
            return rows.filter(affected)
        if self._partitioning:
            # Scan the key columns first to prune unaffected partitions and avoid reading their wide rows.
            affected_partitions = get_partition_values(
                matching(rows, affected), self._partitioning.column
            )
            rows = rows.filter(
                F.col(self._partitioning.column).isin(affected_partitions)
            )
        return matching(rows, affected)

    def _newest(self, rows: DataFrame) -> DataFrame:
        return first_per_group(
            rows, self._identity, [F.desc("step"), F.desc("sign")]
        ).filter("sign > 0")

    def _stored(self, step: _Commit) -> DataFrame:
        column_types = self._types | {"sign": "int", "step": "int"}
        df = read_parquet_or_empty(
            self._spark, self._folder(step), to_schema_ddl(column_types)
        )
        return df.filter(F.col("step") <= step.number).select(*column_types)

    def _folder(self, step: _Commit) -> Folder:
        return Folder(
            self._spark, f"{self._path}/{('blue', 'green')[step.generation % 2]}"
        )

    def _mark(self, step: _Commit, load_id: str) -> None:
        self._markers.add_text(
            f"{step.number:010d}.{step.generation}.{step.base}.{load_id}"
        )

    def _last_step(self, load_id: str = "*") -> _Commit:
        marker_name = self._markers.last_name(f"[0-9]*.{load_id}") or "0.0.0"
        return _Commit(*map(int, marker_name.split(".")[:3]))


class MonthlyMart:
    """A mart partitioned by month, in which each row depends only on that month's input rows."""

    def __init__(
        self,
        path: str,
        rows: Callable[[], DataFrame],
        aggregate_fn: Callable[[DataFrame], DataFrame],
        keys: Sequence[str],
        month: str = "order_month",
    ):
        self._rows = rows
        self._summarise = aggregate_fn
        self._month = month
        mart_df = aggregate_fn(rows())
        schema = to_schema_ddl(dict(mart_df.dtypes))
        partitioning = PartitionSpec(month, F.col(month))
        self._table = MergeTable(mart_df.sparkSession, path, schema, keys, partitioning)

    def read(self) -> DataFrame:
        """Return the mart's rows."""
        return self._table.read().replace(UNDATED_PARTITION, None, [self._month])

    def restate(self, load_id: str, changes_df: DataFrame) -> None:
        """Recompute the months that appear in ``changes_df``. No other partition is read or written."""
        in_changed_months = F.col(self._month).isin(
            get_partition_values(changes_df, self._month)
        )
        recomputed_df = self._summarise(self._rows().filter(in_changed_months)).fillna(
            UNDATED_PARTITION, [self._month]
        )
        self._table.merge(load_id, in_changed_months, lambda existing_df: recomputed_df)


def get_partition_values(rows: DataFrame, column: str) -> list[str]:
    """Collect the distinct values of a partition column. Partitions are calendar periods, so the result is small."""
    return [row[0] for row in rows.select(column).distinct().collect()]


def read_parquet_or_empty(
    spark: SparkSession, folder: Folder, schema: str
) -> DataFrame:
    """Read a Parquet table, or return an empty DataFrame if its folder does not exist yet."""
    return (
        spark.read.schema(schema).parquet(folder.path)
        if folder.exists()
        else empty_table(spark, schema)
    )


def _build_writer(
    rows: DataFrame, partitioning: PartitionSpec | None, *partition_columns: str
) -> DataFrameWriter:
    """Build an overwrite-mode writer. Rebalancing writes one file per small partition and splits large ones across tasks."""
    if partitioning:
        rows = rows.withColumn(*partitioning).hint("rebalance", partitioning.column)
        partition_columns = (*partition_columns, partitioning.column)
    return (
        rows.write.partitionBy(*partition_columns)
        .mode("overwrite")
        .option("partitionOverwriteMode", "static")
    )
