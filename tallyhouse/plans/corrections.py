"""Corrections to a published warehouse, computed only from its stored tables.

Like a refresh, a correction writes the star schema and the marts to the inactive directories and then
publishes them. The raw tables are not modified, so the next full refresh reverts the correction.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.channels import TIKTOK
from tallyhouse.functions import money
from tallyhouse.operators import catalogue, exchange, star
from tallyhouse.operators.frames import union_by_name
from tallyhouse.operators.marts import aggregate_by_period
from tallyhouse.plans import refresh, silver
from tallyhouse.plans.lineage import Lineage
from tallyhouse.session import materialize
from tallyhouse.sources.warehouse import SILVER, Warehouse

APPLIED_MATCHES_TABLE = "applied_product_matches"


def restate_exchange_rates(warehouse: Warehouse) -> DataFrame:
    """Restate TikTok amounts using the stored exchange rate as of each order date instead of the fixed rate.

    Returns, per month, the counts of non-USD lines with and without a rate, and GMV, fees and net revenue
    before and after the restatement.
    """
    lineage = Lineage.from_warehouse(warehouse)
    is_tiktok = F.col("platform") == TIKTOK.platform
    clean_df = exchange.clean_tiktok_asof(
        lineage.raw(TIKTOK.feed), lineage.dim_products, lineage.raw("fx_rates")
    )
    restated_facts = {
        "fact_orders": star.to_order_lines_with_sku(TIKTOK, clean_df),
        "fact_financials": star.tiktok_financials(clean_df),
    }

    def compute_monthly_metrics(suffix: str) -> DataFrame:
        sales_by_month = (
            warehouse.table("daily_sales_summary")
            .filter(is_tiktok)
            .groupBy("order_month")
        )
        revenue_df = warehouse.table("channel_analysis").filter(is_tiktok)
        revenue_df = revenue_df.selectExpr(
            "order_month",
            f"total_fees AS fees_{suffix}",
            f"net_revenue AS net_{suffix}",
        )
        return revenue_df.join(
            sales_by_month.agg(money.total("gmv").alias(f"gmv_{suffix}")),
            "order_month",
            "left",
        )

    before_df = materialize(compute_monthly_metrics("before"), "before-restatement")
    refresh.overwrite_platform_facts(warehouse, TIKTOK.platform, restated_facts)

    non_usd_df = clean_df.filter("original_currency IS DISTINCT FROM 'USD'")
    count_exprs = [
        F.count("usd_rate").alias("restated_lines"),
        F.count_if(F.isnull("usd_rate")).alias("unrated_lines"),
    ]
    comparison_df = before_df.join(compute_monthly_metrics("after"), "order_month")
    return comparison_df.join(
        aggregate_by_period(non_usd_df, "month", [], *count_exprs),
        "order_month",
        "left",
    ).select(
        "order_month",
        *(
            F.zeroifnull(name).alias(name)
            for name in ("restated_lines", "unrated_lines")
        ),
        *(
            f"{metric}_{suffix}"
            for metric in ("gmv", "fees", "net")
            for suffix in ("before", "after")
        ),
    )


def backfill_products(warehouse: Warehouse) -> DataFrame:
    """Backfill product IDs on unmapped order lines with an unambiguous SKU or title match, and record each match.

    Returns line counts and GMV per platform and product before and after, and the lines gained per match method.
    """
    current_tables = warehouse.published(SILVER)
    group_keys = ["platform", "product_id"]

    def build_sales_aggs(suffix: str) -> list[Column]:
        return [
            F.count("*").alias(f"lines_{suffix}"),
            money.sum_or_zero("gross_sales").alias(f"gmv_{suffix}"),
        ]

    lines_df = current_tables.stored("fact_orders")
    before_df = materialize(
        lines_df.groupBy(group_keys).agg(*build_sales_aggs("before")), "before-backfill"
    )
    repaired_df = catalogue.repair_unmapped_lines(
        lines_df, current_tables.table("dim_products")
    )
    matches = repaired_df.filter("matched_by IS NOT NULL").groupBy(
        *group_keys, "matched_by", "matched_text"
    )
    matches = materialize(
        matches.agg(F.count("*").alias("line_count")), "product-matches"
    )
    previous_matches = (
        [current_tables.table(APPLIED_MATCHES_TABLE)]
        if APPLIED_MATCHES_TABLE in current_tables.schemas
        else []
    )
    updates = {
        "fact_orders": repaired_df.select(lines_df.columns),
        APPLIED_MATCHES_TABLE: union_by_name([*previous_matches, matches]),
    }
    refresh.publish_star_and_marts(
        warehouse, lambda draft: silver.update_tables(current_tables, draft, updates)
    )

    after_df = (
        warehouse.table("fact_orders")
        .groupBy(group_keys)
        .agg(*build_sales_aggs("after"))
    )
    count_exprs = {
        "lines_before": "lines_before",
        **{
            f"gained_by_{method}": F.when(
                F.col("matched_by") == method, F.col("line_count")
            )
            for method in ("sku", "title")
        },
        "lines_after": "lines_after",
    }
    by_product = union_by_name([before_df, matches, after_df]).groupBy(group_keys)
    return by_product.agg(
        *(F.zeroifnull(F.sum(expr)).alias(name) for name, expr in count_exprs.items()),
        *(money.sum_or_zero(name).alias(name) for name in ("gmv_before", "gmv_after")),
    )
