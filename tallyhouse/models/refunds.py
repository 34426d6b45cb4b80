"""Refund risk model for new Shopify orders."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions import dates, money
from tallyhouse.functions.text import UNKNOWN
from tallyhouse.models.logistic import fit_logistic_regression
from tallyhouse.operators.joins import look_up
from tallyhouse.operators.marts import enrich_products
from tallyhouse.operators.skew import with_group_aggregates
from tallyhouse.session import materialize

_NUM_FOLDS = 5
# Smoothing strength: a refund rate based on fewer orders than this shrinks mostly to the parent rate.
_PRIOR_ORDERS = 200
# Pseudo-count added to the denominator of a customer's refund rate, to limit the effect of a single refund.
_CUSTOMER_PRIOR = 10

_FEATURES = {
    "mean_product_risk": "ln(mean_product_lift)",
    "highest_product_risk": "ln(max_product_lift)",
    "lines": "ln(line_count)",
    "sales": "log1p(greatest(sales, 0))",
    "discount_share": "least(greatest(try_divide(discount, sales), 0), 1)",
    "new_customer": "loaded_at = customer_since",
    "guest": f"customer_email = '{UNKNOWN}'",
    "other_orders_refunded": f"(customer_refunds - int(known_refund)) / (other_orders + {_CUSTOMER_PRIOR})",
}


def score_refund_risk(
    clean_shopify: DataFrame, products: DataFrame, cutoff: date
) -> DataFrame:
    """Score orders first loaded on or after ``cutoff``, using a model trained on the orders loaded before it.

    Features cover an order's products, size and discount, and the customer's other orders. Payment
    timestamps are excluded: most refunded orders lack one, so they would leak the label.
    """
    orders = materialize(_orders(clean_shopify, cutoff), "refund-orders")
    order_products = orders.withColumn("product_id", F.explode("products")).drop(
        "products"
    )
    lifts = materialize(
        _compute_product_lifts(order_products, products), "refund-lifts"
    )
    with_product_features = (
        look_up(order_products, lifts, ["product_id", "fold"])
        .groupBy(*orders.drop("products").columns)
        .agg(
            F.avg("lift").alias("mean_product_lift"),
            F.max("lift").alias("max_product_lift"),
        )
    )
    with_customer_features = with_group_aggregates(
        with_product_features,
        ["customer_email"],
        ["order_name"],
        customer_since=(F.min, "loaded_at"),
        customer_orders=(F.sum, F.col("known").cast("int")),
        customer_refunds=(F.sum, F.col("known_refund").cast("int")),
    )
    other_orders = F.col("customer_orders") - F.col("known").cast("int")
    features_df = materialize(with_customer_features, "refund-features").withColumn(
        "other_orders", other_orders
    )
    risk = fit_logistic_regression(features_df.filter("known"), _FEATURES, "refunded")
    return features_df.filter("NOT known").select(
        "order_name", "line_count", "refunded", risk.alias("risk")
    )


def _orders(clean_shopify: DataFrame, cutoff: date) -> DataFrame:
    """Aggregate to one row per order. ``known`` marks the training set: orders first loaded before the cutoff."""
    is_train = F.min("loaded_at") < dates.utc_midnight(cutoff)
    is_refunded = F.bool_or(F.col("financial_status") == "refunded")
    return clean_shopify.groupBy("order_name").agg(
        F.when(is_train, F.pmod(F.xxhash64("order_name"), F.lit(_NUM_FOLDS)))
        .otherwise(-1)
        .alias("fold"),
        is_train.alias("known"),
        is_refunded.alias("refunded"),
        (is_train & is_refunded).alias("known_refund"),
        F.min("loaded_at").alias("loaded_at"),
        F.min("customer_email").alias("customer_email"),
        F.count("*").alias("line_count"),
        money.total("subtotal").alias("sales"),
        money.total("discount_amount").alias("discount"),
        # The set is bounded by the catalogue size. All unmapped lines share one placeholder product.
        F.collect_set(F.coalesce("product_id", F.lit(""))).alias("products"),
    )


def _compute_product_lifts(order_products: DataFrame, products: DataFrame) -> DataFrame:
    """Compute each product's smoothed refund rate relative to the overall rate, per fold.

    This is out-of-fold target encoding: each fold's own orders are excluded to prevent label leakage.
    """
    counts = order_products.groupBy("product_id", "fold").agg(
        F.count_if("known").alias("orders"), F.count_if("known_refund").alias("refunds")
    )

    def out_of_fold_sum(name: str, *keys: str) -> Column:
        return F.sum(name).over(Window.partitionBy(*keys)) - F.sum(name).over(
            Window.partitionBy("fold", *keys)
        )

    def smoothed_rate(prior: Column, key: str) -> Column:
        return (out_of_fold_sum("refunds", key) + prior * _PRIOR_ORDERS) / (
            out_of_fold_sum("orders", key) + _PRIOR_ORDERS
        )

    overall_rate = (out_of_fold_sum("refunds") + 1) / (out_of_fold_sum("orders") + 2)
    lift = (
        smoothed_rate(smoothed_rate(overall_rate, "category"), "product_id")
        / overall_rate
    )
    return enrich_products(counts, products, "category").select(
        "product_id", "fold", lift.cast("decimal(18,9)").alias("lift")
    )
