"""Readers for landed tables: one Parquet table per feed in a folder, read with its declared schema."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyhouse.sources.feeds import TABLE_SCHEMAS


def scan_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet`` with its declared schema, which avoids a schema inference job."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(f"{folder}/{name}.parquet")


def scan_checked_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Like ``scan_table``, but raise ``ValueError`` for a missing column instead of reading it as null."""
    df = scan_table(spark, folder, name)
    if missing_columns := set(df.columns) - set(
        spark.read.parquet(f"{folder}/{name}.parquet").columns
    ):
        raise ValueError(
            f"{name} lacks the declared columns {', '.join(sorted(missing_columns))}"
        )
    return df


def empty_table(spark: SparkSession, schema: str) -> DataFrame:
    """Create a DataFrame that the optimizer knows is empty, so it can eliminate joins and unions with it."""
    return spark.sql(
        f"SELECT empty.* FROM (SELECT CAST(NULL AS STRUCT<{schema}>) AS empty) WHERE false"
    )


def product_master(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Build the SKU mapping from manually maintained rows, each in the declared column order."""
    # A DataFrame created from an Arrow table has size statistics, so Spark can broadcast it.
    schema = to_arrow_schema(StructType.fromDDL(TABLE_SCHEMAS["product_master"]))
    products = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(products, schema))


def read_product_master(spark: SparkSession, path: str) -> DataFrame:
    """Read the SKU mapping from a Parquet table, or from a CSV file whose header matches the declared columns."""
    if not path.endswith(".csv"):
        return spark.read.parquet(path)
    options = {
        "header": True,
        "enforceSchema": False,
        "mode": "FAILFAST",
        "escape": '"',
        "multiLine": True,
    }
    return spark.read.schema(TABLE_SCHEMAS["product_master"]).csv(path, **options)
