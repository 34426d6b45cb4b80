"""Top-k product recommendations per customer."""

from __future__ import annotations

from math import ceil

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.operators.filters import identified_orders
from tallyhouse.operators.frames import drop_null_rows, top_per_group
from tallyhouse.operators.joins import look_up
from tallyhouse.session import materialize

_WHOLE_CATALOGUE = 0
_CANDIDATES_PER_TASK = 1_000_000


def recommend_products(
    lines: DataFrame, products: DataFrame, k: int = 5, prior_weight: float = 3.0
) -> DataFrame:
    """Return the top ``k`` products for each identified customer, excluding those already purchased.

    The score is the customer's category affinity times the product's popularity within that category.
    Affinity is the customer's own category distribution, smoothed towards the global distribution with
    ``prior_weight`` pseudo-purchases.

    The ranking is exact without scoring every customer-product pair. Within a category, and across all
    categories the customer has not bought from, score is monotonic in popularity. It is therefore enough
    to scan each popularity list to a depth that guarantees ``k`` unpurchased products.
    """
    purchases = drop_null_rows(identified_orders(lines), "product_id").select(
        "customer_email", "product_id"
    )
    purchases = materialize(purchases.distinct(), "purchases")
    popularity = materialize(
        _compute_product_popularity(purchases, products), "popularity"
    )
    # Spark would size partitions by purchases alone, but each fans out to up to k + 1 candidates from two lists.
    num_partitions = ceil(purchases.count() * 2 * (k + 1) / _CANDIDATES_PER_TASK)
    num_partitions = max(
        num_partitions, lines.sparkSession.sparkContext.defaultParallelism
    )
    # The collected set is bounded by the catalogue size, even for the largest customer.
    customers = (
        look_up(purchases, popularity, ["product_id"], "inner")
        .repartition(num_partitions, "customer_email")
        .groupBy("customer_email")
        .agg(F.collect_set(F.struct("product_id", "category_id")).alias("owned"))
    )

    def count_owned(category_col: str) -> Column:
        return F.size("owned") - F.size(
            F.array_remove("owned.category_id", F.col(category_col))
        )

    scan_depth = k + F.when(
        F.col("list_id") == _WHOLE_CATALOGUE, F.size("owned")
    ).otherwise(count_owned("list_id"))
    candidate_ranks = customers.withColumn(
        "list_id",
        F.explode(F.array_union("owned.category_id", F.lit([_WHOLE_CATALOGUE]))),
    ).withColumn("place", F.explode(F.sequence(F.lit(1), scan_depth)))
    ranked_lists = popularity.selectExpr(
        "*",
        f"stack(2, category_id, place_in_category, {_WHOLE_CATALOGUE}, place_overall) AS (list_id, place)",
    )
    affinity = (count_owned("category_id") + prior_weight * F.col("category_share")) / (
        F.size("owned") + prior_weight
    )
    # Avoid duplicates: candidates in a category the customer has bought from come only from that category's list.
    is_primary_list = (F.col("list_id") != _WHOLE_CATALOGUE) | ~F.array_contains(
        "owned.category_id", F.col("category_id")
    )
    candidates = (
        look_up(candidate_ranks, ranked_lists, ["list_id", "place"], "inner")
        .filter(
            is_primary_list & ~F.array_contains("owned.product_id", F.col("product_id"))
        )
        .select(
            "customer_email",
            "product_id",
            (affinity * F.col("share_in_category")).alias("score"),
        )
    )
    top_k = top_per_group(
        candidates, ["customer_email"], [F.desc("score"), "product_id"], k
    )
    return top_k.select("customer_email", "position", "product_id", "score")


def _compute_product_popularity(purchases: DataFrame, products: DataFrame) -> DataFrame:
    """Return each catalogue product's shares and ranks by buyer count. Unsold products get a pseudo-count of 0.5."""
    buyer_counts = products.join(
        purchases.groupBy("product_id").count(), "product_id", "left"
    ).select("product_id", "category", F.coalesce("count", F.lit(0.5)).alias("buyers"))
    global_window = Window.partitionBy()
    category_window = Window.partitionBy("category")
    popularity_order = [F.desc("buyers"), "product_id"]
    return buyer_counts.select(
        "product_id",
        F.dense_rank().over(global_window.orderBy("category")).alias("category_id"),
        F.row_number()
        .over(global_window.orderBy(*popularity_order))
        .alias("place_overall"),
        F.row_number()
        .over(category_window.orderBy(*popularity_order))
        .alias("place_in_category"),
        (
            F.sum("buyers").over(category_window) / F.sum("buyers").over(global_window)
        ).alias("category_share"),
        (F.col("buyers") / F.sum("buyers").over(category_window)).alias(
            "share_in_category"
        ),
    )
