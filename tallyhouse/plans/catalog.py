"""Build the star schema and marts from raw tables in the session catalog, and publish them to it."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions import dates, money
from tallyhouse.operators.frames import union_by_name
from tallyhouse.plans import gold, silver
from tallyhouse.plans.lineage import Lineage
from tallyhouse.session import run_concurrently


def publish(
    spark: SparkSession, source: str, target: str, table_format: str = "parquet"
) -> DataFrame:
    """Overwrite the dimensions, facts and marts in the ``target`` namespace, and return their data dictionary.

    ``source`` contains ``product_master`` and each feed as ``<feed>_raw``. Each step reads the tables written by
    earlier steps. Tables are overwritten individually, so readers are isolated from in-progress writes only if
    ``table_format`` is transactional.
    """

    def write_table(name: str, df: DataFrame) -> None:
        if name in silver.FACTS:
            # Cluster by platform and month so that date-filtered queries can skip files using their statistics.
            df = df.withColumn("month", dates.period_start("month")).hint(
                "rebalance", "platform", "month"
            )
            df = df.sortWithinPartitions("platform", "order_date_utc").drop("month")
        df.write.saveAsTable(f"{target}.{name}", table_format, "overwrite")

    read_raw, table_readers = Lineage.from_catalog(spark, [source]).raw, {}
    silver.validate_products(Lineage(read_raw).dim_products)
    for table_names in (silver.DIMENSIONS, silver.FACTS, gold.MARTS):
        lineage = Lineage(read_raw, dict(table_readers))
        run_concurrently(
            spark,
            [
                partial(write_table, name, getattr(lineage, name))
                for name in table_names
            ],
        )
        table_readers |= {
            name: partial(spark.table, f"{target}.{name}") for name in table_names
        }
    return build_data_dictionary(
        {name: read_table() for name, read_table in table_readers.items()}
    )


def build_data_dictionary(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Profile each column's data type, row count, null count and (for money columns) total, in one scan per table."""

    def profile_table(name: str, df: DataFrame) -> DataFrame:
        column_stats = [
            F.struct(
                F.lit(name).alias("table_name"),
                F.lit(column).alias("column_name"),
                F.lit(dtype).alias("data_type"),
                F.count("*").alias("row_count"),
                (F.count("*") - F.count(column)).alias("null_count"),
                (
                    money.sum_or_zero(column)
                    if dtype == money.MONEY_TYPE
                    else money.round_to_cents("NULL")
                ).alias("column_total"),
            )
            for column, dtype in df.dtypes
        ]
        return df.agg(F.array(*column_stats).alias("columns")).select(
            F.inline("columns")
        )

    return union_by_name(profile_table(name, df) for name, df in tables.items())
