"""Warehouse storage for the refresh job: blue/green folders and an append-only run log.

Each layer has two folders. A run overwrites the inactive one, then commits by writing a success
entry to the log, which switches readers over. All tables in a layer are therefore published
atomically, a failed run leaves the previous version intact, and storage is limited to two copies.
A warehouse supports only one writer at a time.
"""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from datetime import datetime, timezone
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructField, StructType

from tallyhouse.session import run_concurrently
from tallyhouse.sources.folders import Folder

BRONZE, SILVER, GOLD = LAYERS = ("bronze", "silver", "gold")
STARTED = "started"
SUCCEEDED = "succeeded"
FAILED = "failed"
SKIPPED = "skipped"


@dataclass
class LayerTables:
    """The tables in a layer's blue or green folder."""

    spark: SparkSession
    folder: str
    table_format: str
    schemas: dict[str, dict] = field(default_factory=dict)

    def write(
        self,
        tables: Mapping[str, DataFrame],
        partition_by: Sequence[str] = (),
        hidden: Sequence[str] = (),
    ) -> None:
        """Overwrite the given tables concurrently. ``hidden`` columns are stored for internal use only."""

        def write_table(name: str) -> None:
            writer = tables[name].write.option("partitionOverwriteMode", "static")
            writer.save(
                f"{self.folder}/{name}",
                self.table_format,
                "overwrite",
                list(partition_by),
            )
            self.schemas[name] = tables[name].schema.jsonValue() | {
                "hidden": list(hidden)
            }

        run_concurrently(self.spark, [partial(write_table, name) for name in tables])

    def table(self, name: str) -> DataFrame:
        """Read a table's visible columns. The schema is preserved even if the table is empty."""
        return self.stored(name).select(*self._shown(name))

    def stored(self, name: str) -> DataFrame:
        """Read a table, including its hidden columns."""
        schema = StructType.fromJson(self.schemas[name])
        return self.spark.read.load(
            f"{self.folder}/{name}", self.table_format, schema
        ).select(*schema.names)

    def _shown(self, name: str) -> dict[str, StructField]:
        fields = StructType.fromJson(self.schemas[name]).fields
        hidden = self.schemas[name].get("hidden", ())
        return {column.name: column for column in fields if column.name not in hidden}

    def statement(self, name: str) -> str:
        """Build a SELECT statement that reads the table's visible columns from any session."""
        fields = self._shown(name).values()
        if not Folder(self.spark, f"{self.folder}/{name}").count():
            null_columns = [
                f"CAST(NULL AS {column.dataType.simpleString()}) AS `{column.name}`"
                for column in fields
            ]
            return f"SELECT {', '.join(null_columns)} WHERE false"
        columns = [f"`{column.name}`" for column in fields]
        return f"SELECT {', '.join(columns)} FROM {self.table_format}.`{self.folder}/{name}`"


class Warehouse:
    """The bronze, silver and gold tables under one location, in a file format such as Parquet or ORC.

    If ``database`` is set, each published table is also registered there as a view of the same name, so
    dashboards and other applications can find it through the catalog. The database must already exist.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        table_format: str = "parquet",
        database: str | None = None,
    ):
        self.spark = spark
        self.location = location.rstrip("/")
        self.table_format = table_format
        self.database = database
        self._log = Folder(spark, f"{self.location}/runs")

    def exists(self) -> bool:
        """Return whether any run has been started at this location."""
        return self._log.exists()

    def published_tables(self) -> dict[str, LayerTables]:
        """Map each published table name to the layer that contains it."""
        published_layers = [
            self.published(layer) for layer in LAYERS if self.last_run(layer, SUCCEEDED)
        ]
        return {name: tables for tables in published_layers for name in tables.schemas}

    def table(self, name: str) -> DataFrame:
        """Read a published table by name, from whichever layer contains it."""
        if tables := self.published_tables().get(name):
            return tables.table(name)
        raise LookupError(f"no table {name} has been published at {self.location}")

    def register_views(self) -> None:
        """Register every published table as a temporary view in this session."""
        for name, tables in self.published_tables().items():
            tables.table(name).createOrReplaceTempView(name)

    def published(self, layer: str) -> LayerTables:
        """Return the tables from the layer's last successful run."""
        run_id = self.last_run(layer, SUCCEEDED)
        if not run_id:
            raise LookupError(f"no {layer} layer has been published at {self.location}")
        entry = json.loads(
            self._log.read_text(_log_entry_name(run_id, layer, SUCCEEDED))
        )
        return LayerTables(
            self.spark,
            f"{self.location}/{entry['folder']}",
            entry["format"],
            entry["schemas"],
        )

    def draft(self, layer: str) -> LayerTables:
        """Return a staging target in the layer's inactive folder."""
        blue, green = (
            f"{self.location}/{layer}/{colour}" for colour in ("blue", "green")
        )
        if not self.last_run(layer, SUCCEEDED):
            return LayerTables(self.spark, blue, self.table_format)
        current = self.published(layer)
        # If the last run crashed before updating the views, they still point at the folder about to be overwritten.
        self._point_views_at(current)
        return LayerTables(
            self.spark, green if current.folder == blue else blue, self.table_format
        )

    def publish(self, run_id: int, layer: str, tables: LayerTables) -> None:
        """Commit the staged tables by logging the layer's success, then update the catalog views."""
        folder = tables.folder.removeprefix(f"{self.location}/")
        self.record(
            run_id,
            layer,
            SUCCEEDED,
            folder=folder,
            format=tables.table_format,
            schemas=tables.schemas,
        )
        self._point_views_at(tables)

    def _point_views_at(self, tables: LayerTables) -> None:
        if self.database:
            for name in tables.schemas:
                self.spark.sql(
                    f"CREATE OR REPLACE VIEW {self.database}.{name} AS {tables.statement(name)}"
                )

    def record(self, run_id: int, layer: str, status: str, **details: object) -> None:
        """Append an entry to the run log. Entries are never updated or deleted."""
        entry = {
            "run": run_id,
            "layer": layer,
            "status": status,
            "recorded_at": datetime.now(timezone.utc).isoformat(),
        }
        self._log.add_text(
            _log_entry_name(run_id, layer, status), json.dumps(entry | details)
        )

    def last_run(self, layer: str = "*", status: str = "*") -> int:
        """Return the latest run ID logged with the given layer and status, or 0 if there is none."""
        return max(
            (
                int(name.partition("-")[0])
                for name in self._log.names(f"*-{layer}-{status}.json")
            ),
            default=0,
        )

    def first_stale_layer(self) -> str | None:
        """Return the first layer whose last attempt did not succeed, or that is older than its upstream layer."""
        upstream_run_id = 1
        for layer in LAYERS:
            last_success_id = self.last_run(layer, SUCCEEDED)
            if last_success_id < max(upstream_run_id, self.last_run(layer, STARTED)):
                return layer
            upstream_run_id = last_success_id
        return None

    def history(self) -> DataFrame:
        """Read the run log, with one row per run, layer and status."""
        schema = (
            "run int, layer string, status string, recorded_at timestamp, error string"
        )
        return self.spark.read.json(self._log.path, schema)


def _log_entry_name(run_id: int, layer: str, status: str) -> str:
    return f"{run_id:08d}-{layer}-{status}.json"
