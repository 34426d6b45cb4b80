"""Anomaly detection for orders that pass the data quality rules but are outliers for their channel."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.channels import TIKTOK
from tallyhouse.functions import money
from tallyhouse.operators.expectations import Rule, first_violated_rule_index
from tallyhouse.operators.frames import drop_null_rows, union_by_name
from tallyhouse.operators.joins import look_up
from tallyhouse.operators.marts import enrich_products
from tallyhouse.operators.skew import compute_block_offsets
from tallyhouse.operators.star import FEE_COLUMNS
from tallyhouse.session import materialize

# Per-order metrics. Each is a ratio or a logarithm, so a difference of 0.01 is about one per cent.
METRIC_EXPRESSIONS = {
    "price": "ln(try_divide(greatest(priced_sales, 0.01), double(list_value)))",
    "quantity": "ln(largest_quantity)",
    "discount": "try_divide(discount, double(gross_sales))",
    "tax": "try_divide(tax, double(gross_sales))",
    "platform_fee": "try_divide(-platform_fee, double(gross_revenue))",
    "commission": "try_divide(-affiliate_commission, double(gross_revenue))",
    "fulfillment_fee": "ln(try_divide(-double(fulfillment_fee), units))",
}

_ORDER_COLUMNS = (
    "platform",
    "order_id",
    "order_date_utc",
    "gross_sales",
    "failed_rule",
)
_TAIL_PROBABILITY = 0.025
_TAIL_Z_SCORE = 1.96
_MIN_STDDEV = 0.02
# Values are rounded to this many significant digits before computing baselines, to keep their cardinality low.
_BASELINE_DECIMALS = 4


def score_order_anomalies(
    lines: DataFrame,
    financials: DataFrame,
    tiktok_orders: DataFrame,
    products: DataFrame,
    rules: Sequence[Rule],
) -> DataFrame:
    """Score each order by the metric that deviates most from its platform's baseline.

    ``anomaly_score`` is the absolute robust z-score of that metric, ``reason`` is its name, and ``observed``
    and ``usual`` are its value and the platform median. Standard deviations are estimated separately on each
    side of the median from the central 95% of orders, which makes them robust to skew and outliers.

    An order with a fact line or raw TikTok row that violates one of ``rules`` is a known issue: it has
    ``failed_rule`` set and is excluded from the baselines and the ranking. All other orders get an
    ``anomaly_rank`` within their platform, with ties sharing a rank.
    """
    orders = materialize(
        _compute_metrics(
            _aggregate_order_totals(lines, financials, tiktok_orders, products, rules)
        ),
        "order-measures",
    )
    baselines = materialize(
        _compute_platform_baselines(orders.filter(F.isnull("failed_rule"))),
        "order-norms",
    )
    scored = materialize(_score_orders(orders, baselines), "order-scores")
    ranks = materialize(_ranks(scored.filter(F.isnull("failed_rule"))), "order-ranks")
    rank = F.when(F.isnull("failed_rule"), F.col("rank")).alias("anomaly_rank")
    return look_up(scored, ranks, ["platform", "anomaly_score"]).select(
        *_ORDER_COLUMNS, "anomaly_score", rank, "reason", "observed", "usual"
    )


def _aggregate_order_totals(
    lines: DataFrame,
    financials: DataFrame,
    tiktok_orders: DataFrame,
    products: DataFrame,
    rules: Sequence[Rule],
) -> DataFrame:
    """Aggregate to one row per order, excluding reversals and amounts with no sales figure to compare against."""
    order_lines = enrich_products(lines, products, "base_price_usd").withColumns(
        {
            "ordered": F.lit(True),
            "failed_rule": first_violated_rule_index(rules, "fact_orders"),
        }
    )
    settlements = financials.filter("gross_revenue > 0").drop("order_date_utc")
    tiktok_checks = tiktok_orders.select(
        F.lit(TIKTOK.platform).alias("platform"),
        "order_id",
        first_violated_rule_index(rules, TIKTOK.feed).alias("failed_rule"),
    )
    has_sales = "gross_sales IS NOT NULL"
    has_price = f"{has_sales} AND quantity > 0 AND base_price_usd > 0"
    return (
        union_by_name(
            [order_lines, settlements, drop_null_rows(tiktok_checks, "failed_rule")]
        )
        .groupBy("platform", "order_id")
        .agg(
            F.bool_or("ordered").alias("ordered"),
            F.min("failed_rule").alias("failed_rule"),
            F.min("order_date_utc").alias("order_date_utc"),
            F.sum("quantity").alias("units"),
            F.max("quantity").alias("largest_quantity"),
            money.total("gross_sales").alias("gross_sales"),
            money.total("gross_sales", where=has_price).alias("priced_sales"),
            money.total("base_price_usd * quantity", where=has_price).alias(
                "list_value"
            ),
            money.total("discount_amount", where=has_sales).alias("discount"),
            money.total("tax", where=has_sales).alias("tax"),
            *(
                money.total(name).alias(name)
                for name in ("gross_revenue", *FEE_COLUMNS)
            ),
        )
        .filter("ordered")
        .withColumn(
            "failed_rule",
            F.get(
                F.lit([rule.name for rule in rules]).cast("array<string>"),
                "failed_rule",
            ),
        )
    )


def _compute_metrics(totals: DataFrame) -> DataFrame:
    return totals.select(
        *_ORDER_COLUMNS,
        *(
            _fast_round(F.expr(expr), 3).alias(name)
            for name, expr in METRIC_EXPRESSIONS.items()
        ),
    )


def _compute_platform_baselines(orders: DataFrame) -> DataFrame:
    """Return one row per platform, with each metric's lower quantile, median and upper quantile as ``<metric>_norm``."""
    values = orders.select(
        "platform", F.posexplode(F.array(*METRIC_EXPRESSIONS)).alias("measure", "value")
    )
    scale = F.pow(
        10.0,
        _BASELINE_DECIMALS
        - 1
        - F.floor(F.log10(F.greatest(F.abs("value"), F.lit(1.0)))),
    )
    quantiles = (
        values.groupBy(
            "platform",
            "measure",
            (F.rint(F.col("value") * scale) / scale).alias("value"),
        )
        .count()
        .groupBy("platform", "measure")
        .agg(
            F.percentile(
                "value", [_TAIL_PROBABILITY, 0.5, 1 - _TAIL_PROBABILITY], F.col("count")
            ).alias("norm")
        )
    )
    baseline_columns = [
        F.max(F.when(F.col("measure") == index, F.col("norm"))).alias(f"{name}_norm")
        for index, name in enumerate(METRIC_EXPRESSIONS)
    ]
    return quantiles.groupBy("platform").agg(*baseline_columns)


def _score_orders(orders: DataFrame, baselines: DataFrame) -> DataFrame:
    """Return each order's highest score and the corresponding metric. Ties go to the alphabetically last metric.

    Baselines are flattened to scalar columns before the join. With arrays and structs, Spark's generated
    code exceeds the JVM's JIT compilation size limit and runs many times slower.
    """
    scalar_columns = {}
    for name in METRIC_EXPRESSIONS:
        low, median, high = (F.col(f"{name}_norm")[index] for index in range(3))
        scalar_columns[f"{name}_usual"] = median
        for side, spread in {"below": median - low, "above": high - median}.items():
            scalar_columns[f"{name}_{side}"] = F.greatest(
                spread / _TAIL_Z_SCORE, F.lit(_MIN_STDDEV)
            )
    baselines = baselines.select(
        "platform", *(value.alias(name) for name, value in scalar_columns.items())
    )
    scores = {f"{name}_score": _robust_z_score(name) for name in METRIC_EXPRESSIONS}
    scored = (
        look_up(orders, baselines, ["platform"])
        .withColumns(scores)
        .withColumn("worst", F.greatest(*scores))
    )

    def select_for_top_metric(template: str) -> Column:
        cases = (
            f"WHEN {name}_score THEN {template.format(name)}"
            for name in sorted(METRIC_EXPRESSIONS, reverse=True)
        )
        return F.expr(f"CASE worst {' '.join(cases)} END")

    return scored.select(
        *_ORDER_COLUMNS,
        F.coalesce("worst", F.lit(0.0)).alias("anomaly_score"),
        select_for_top_metric("'{}'").alias("reason"),
        select_for_top_metric("{}").alias("observed"),
        select_for_top_metric("{}_usual").alias("usual"),
    )


def _robust_z_score(name: str) -> Column:
    value = F.col(name)
    median = F.col(f"{name}_usual")
    stddev = F.when(value > median, F.col(f"{name}_above")).otherwise(
        F.col(f"{name}_below")
    )
    return _fast_round(F.abs(value - median) / stddev, 2)


def _ranks(scored: DataFrame) -> DataFrame:
    """Return the ``rank`` of each score within its platform. Sorts only the distinct scores, not the orders."""
    block = -F.floor(64 * F.log1p("anomaly_score"))
    score_counts = (
        scored.groupBy("platform", "anomaly_score").count().withColumn("block", block)
    )
    with_offsets = score_counts.join(
        compute_block_offsets(score_counts, ["platform"], F.col("count")),
        ["platform", "block"],
    )
    block_window = Window.partitionBy("platform", "block").orderBy(
        F.desc("anomaly_score")
    )
    rank = (
        F.col("block_offset") + F.sum("count").over(block_window) - F.col("count") + 1
    )
    return with_offsets.select("platform", "anomaly_score", rank.alias("rank"))


def _fast_round(value: Column, decimals: int) -> Column:
    """Round with ``rint``. This is many times faster than ``round``, which converts each double to a decimal."""
    return F.rint(value * 10**decimals) / 10**decimals
