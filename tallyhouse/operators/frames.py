"""General-purpose DataFrame helpers."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null.

    A union followed by an aggregation combines tables without a join, so duplicate keys cannot cause fan-out
    and hot keys are partially aggregated before the shuffle.
    """
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def drop_null_rows(df: DataFrame, *columns: str) -> DataFrame:
    """Drop rows with a null in any of ``columns``."""
    return df.filter(
        reduce(
            lambda left, right: left & right, (F.isnotnull(name) for name in columns)
        )
    )


def top_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], k: int
) -> DataFrame:
    """Return the first ``k`` rows of each group, with a 1-based row number in ``position``.

    Spark also applies this limit before the shuffle, so even a very large group shuffles only ``k`` rows per task.
    """
    position = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("position", position).filter(F.col("position") <= k)


def first_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the first row of each group."""
    return top_per_group(df, keys, order_by, 1).drop("position")


def add_row_number(df: DataFrame, order_by: Sequence[Column | str]) -> DataFrame:
    """Prepend a row number as ``position``. The window runs in a single task, so ``df`` must be bounded in size."""
    return df.select(
        F.row_number().over(Window.orderBy(*order_by)).alias("position"), "*"
    )


def top_k(df: DataFrame, order_by: Sequence[Column | str], k: int) -> DataFrame:
    """Return the first ``k`` rows with their ``position``. Safe for inputs of any size."""
    return add_row_number(df.orderBy(*order_by).limit(k), order_by)
