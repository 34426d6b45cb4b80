"""Skew-resistant alternatives to window functions, for groups that may be too large for one task."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

NUM_SALT_BUCKETS = 4096

MergeFunction = Callable[[Column | str], Column]


def with_group_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    salt_columns: Sequence[str],
    **aggregates: tuple[MergeFunction, Column | str],
) -> DataFrame:
    """Add group-level aggregates to every row. Each aggregate pairs ``F.min``, ``F.max`` or ``F.sum`` with a column.

    Each group is salted into at most ``NUM_SALT_BUCKETS`` buckets by hashing ``salt_columns``. Only the partial
    aggregates are merged in a single task, and rows join back on the keys and salt, so nothing is replicated.
    Rows of a group with equal ``salt_columns`` share a bucket, which adaptive query execution splits if needed.
    The keys must not be null.
    """
    salted = df.withColumn(
        "salt", F.pmod(F.xxhash64(*salt_columns), F.lit(NUM_SALT_BUCKETS))
    )
    partial_aggs = [
        merge_fn(column).alias(name) for name, (merge_fn, column) in aggregates.items()
    ]
    buckets = salted.groupBy(*keys, "salt").agg(*partial_aggs)
    final_aggs = {
        name: merge_fn(name).over(Window.partitionBy(*keys))
        for name, (merge_fn, _) in aggregates.items()
    }
    return salted.join(buckets.withColumns(final_aggs), [*keys, "salt"]).drop("salt")


def compute_block_offsets(
    df: DataFrame, keys: Sequence[str], weight: Column
) -> DataFrame:
    """Compute cumulative block offsets, the first step of an exact ranking that avoids sorting a whole group.

    ``df`` must have a ``block`` column that splits each group's sort order into a bounded number of ranges.
    Returns, per group and block, the total weight of the block (``block_weight``), of all preceding blocks
    (``block_offset``) and of the group (``group_weight``). A row's rank is its block's offset plus
    its rank within the block, so blocks that contain no requested rank do not need to be sorted.
    """
    group_window = Window.partitionBy(*keys)
    blocks = df.groupBy(*keys, "block").agg(F.sum(weight).alias("block_weight"))
    return blocks.withColumns(
        {
            "block_offset": F.sum("block_weight").over(group_window.orderBy("block"))
            - F.col("block_weight"),
            "group_weight": F.sum("block_weight").over(group_window),
        }
    )
