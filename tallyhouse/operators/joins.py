"""Joins that tolerate key skew on the larger side.

All of them preserve the column order of ``rows``, followed by any non-key columns from the right side.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Size estimates are based on compressed files, so a table of this size takes at most a few hundred MB in memory.
BROADCAST_LIMIT = 32 << 20
# Key sets grow with the data, a job joins on them many times, and every broadcast goes through the driver.
KEY_BROADCAST_LIMIT = 64 << 10


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate without triggering a job. The value is very large if the size is unknown."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def look_up(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``rows`` to a lookup table that is usually small, such as the product master or exchange rates.

    The table is broadcast if it is within ``BROADCAST_LIMIT``, which avoids shuffling ``rows``.
    Falls back to ``skew_aware_join`` if the table is larger or its size is unknown.
    """
    if estimate_size_bytes(table) <= BROADCAST_LIMIT:
        return _join_on_comparison(rows, F.broadcast(table), keys, how, "{0} = {1}")
    return skew_aware_join(rows, table, keys, how)


def skew_aware_join(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join so that adaptive query execution (AQE) can split skewed partitions of ``rows`` across tasks.

    AQE only does this if both sides come directly from a shuffle, and a table that was just grouped by the
    join keys is not shuffled again. Adding the key hashes to the join condition forces that shuffle.
    """
    return _join_on_comparison(
        rows, table, keys, how, "xxhash64({0}) = xxhash64({1}) AND {0} = {1}"
    )


def matching(rows: DataFrame, keys: DataFrame, how: str = "semi") -> DataFrame:
    """Perform a null-safe ``semi`` or ``anti`` join on all columns of ``keys``.

    Key sets above ``KEY_BROADCAST_LIMIT`` use a sort-merge join, even if Spark would auto-broadcast them.
    """
    if estimate_size_bytes(keys) <= KEY_BROADCAST_LIMIT:
        return _join_on_comparison(
            rows, F.broadcast(keys.distinct()), keys.columns, how, "{0} <=> {1}"
        )
    hinted_keys = keys.distinct().hint("merge")
    return _join_on_comparison(
        rows,
        hinted_keys,
        keys.columns,
        how,
        "xxhash64({0}) = xxhash64({1}) AND {0} <=> {1}",
    )


def _join_on_comparison(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str,
    condition_template: str,
) -> DataFrame:
    """Join on all ``keys``, formatting the SQL ``condition_template`` with each key's left and right column names."""
    key_aliases = {key: f"joined_{key}" for key in keys}
    condition = F.expr(
        " AND ".join(
            condition_template.format(*key_pair) for key_pair in key_aliases.items()
        )
    )
    return rows.join(table.withColumnsRenamed(key_aliases), condition, how).drop(
        *key_aliases.values()
    )
