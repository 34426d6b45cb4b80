"""Frequent itemset mining to find products that are ordered together, as candidates for bundles.

Itemsets grow by one product per level, as in Eclat (Zaki, "Scalable Algorithms for Association Mining", 2000). A row
represents all baskets that share a frequent prefix (``items``) and the same suffix (``later``). Each level prunes the
suffix products that are not frequent extensions, so more rows can be merged. Counts are partially aggregated before
every shuffle, so a bestseller causes no task skew. MLlib's FPGrowth shuffles baskets by product, and its recursive
trees overflow the stack on a wholesale order of a few hundred products.
"""

from __future__ import annotations

import math
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.frames import drop_null_rows, union_by_name
from tallyhouse.operators.joins import look_up
from tallyhouse.session import materialize, temporary_tables


def frequent_product_sets(
    lines: DataFrame, min_baskets: int = 3, min_support: Decimal = Decimal("0.0002")
) -> DataFrame:
    """Find all itemsets of two or more products that meet both ``min_baskets`` and ``min_support``.

    A basket is the set of an order's mapped products, so the catalogue bounds its size. ``lift`` is
    the ratio of an itemset's support to its expected support if its products sold independently.
    """
    by_order = drop_null_rows(lines, "product_id").groupBy("order_id", "platform")
    baskets = by_order.agg(F.sort_array(F.collect_set("product_id")).alias("later"))
    with temporary_tables(lines.sparkSession, "baskets") as materialize_temp:
        projected = materialize_temp(
            _merged(
                baskets.withColumns(
                    {"items": F.array().cast("array<string>"), "baskets": F.lit(1)}
                )
            )
        )
        total_baskets = projected.select(F.sum("baskets")).first()[0] or 0
        min_count = max(min_baskets, math.ceil(min_support * total_baskets))
        levels = []
        while not levels or not projected.isEmpty():
            candidates = projected.withColumn("product_id", F.explode("later")).groupBy(
                "items", "product_id"
            )
            frequent = candidates.agg(F.sum("baskets").alias("baskets")).filter(
                F.col("baskets") >= min_count
            )
            levels.append(materialize(frequent, "product-sets"))
            projected = materialize_temp(_extend_itemsets(projected, levels[-1]))
    itemsets = union_by_name(levels).select(
        F.array_append("items", F.col("product_id")).alias("items"), "baskets"
    )
    return _with_support_and_lift(
        itemsets.filter(F.size("items") > 1), levels[0], total_baskets
    )


def _merged(projected: DataFrame) -> DataFrame:
    return projected.groupBy("items", "later").agg(F.sum("baskets").alias("baskets"))


def _extend_itemsets(projected: DataFrame, frequent: DataFrame) -> DataFrame:
    """Append each frequent extension to its prefix, keeping the extensions after it as the new suffix."""
    extensions = frequent.groupBy("items").agg(
        F.collect_list("product_id").alias("extensions")
    )
    pruned = look_up(projected, extensions, ["items"], "inner").withColumn(
        "later", F.array_intersect("later", "extensions")
    )
    exploded = pruned.select(
        "*", F.posexplode("later").alias("place", "product_id")
    ).filter("place + 1 < size(later)")
    extension_exprs = [
        "array_append(items, product_id) AS items",
        "slice(later, place + 2, size(later)) AS later",
    ]
    return _merged(exploded.selectExpr(*extension_exprs, "baskets"))


def _with_support_and_lift(
    itemsets: DataFrame, item_counts: DataFrame, total_baskets: int
) -> DataFrame:
    support = F.try_divide("baskets", F.lit(total_baskets))
    item_supports = item_counts.select("product_id", support.alias("own_support"))
    itemset_members = look_up(
        itemsets.withColumn("product_id", F.explode("items")),
        item_supports,
        ["product_id"],
    )
    expected_supports = itemset_members.groupBy("items", "baskets").agg(
        F.product("own_support").alias("if_independent")
    )
    return expected_supports.select(
        F.array_join("items", "+").alias("products"),
        F.size("items").alias("set_size"),
        "baskets",
        support.alias("support"),
        (support / F.col("if_independent")).alias("lift"),
    )
