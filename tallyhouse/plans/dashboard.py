"""All dashboard metrics in one long-format table, computed for each platform selection."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.channels import ALL_PLATFORMS, TIKTOK
from tallyhouse.functions import money
from tallyhouse.operators import dashboards, kpis
from tallyhouse.operators.adjustments import refunded_orders
from tallyhouse.operators.frames import drop_null_rows, union_by_name
from tallyhouse.operators.marts import enrich_products
from tallyhouse.plans.lineage import Lineage
from tallyhouse.session import Materializer, run_concurrently, temporary_tables

_GROUP_KEYS = ["selection"]
# Maps each output dimension to the report columns that can populate it.
_LABEL_COLUMNS = {
    "period": ("period", "order_month", "order_quarter"),
    "platform": ("platform",),
    "item": ("product_id", "category", "affiliate_creator"),
}


def publish(
    lineage: Lineage,
    path: str,
    start: date | None,
    end: date | None,
    selections: Sequence[str],
) -> DataFrame:
    """Overwrite the Parquet table at ``path`` with the metrics from ``start`` up to ``end``, and return it.

    A selection is one platform, several joined by ``+``, or ``All``. Rows are filtered before computing ranks or shares.
    """
    spark = lineage.dim_products.sparkSession
    with temporary_tables(spark, "dashboard") as materializer:
        metrics_df = _compute_metrics(
            lineage.sliced(start, end), list(dict.fromkeys(selections)), materializer
        )
        metrics_df.hint("rebalance").write.parquet(path, mode="overwrite")
    return spark.read.schema(metrics_df.schema).parquet(path)


def _compute_metrics(
    lineage: Lineage, selections: list[str], materializer: Materializer
) -> DataFrame:
    """Compute all metrics, exploding rows by matching selection so each report runs once for all selections."""

    def explode_selections(df: DataFrame) -> DataFrame:
        conditions = [
            F.lit(name == ALL_PLATFORMS) | F.col("platform").isin(name.split("+"))
            for name in selections
        ]
        return df.withColumn(
            "selection",
            F.explode(F.array_compact(F.array(*map(F.when, conditions, selections)))),
        )

    def load_fact(name: str) -> DataFrame:
        return explode_selections(
            getattr(lineage, name)
            if lineage.is_published(name)
            else materializer(getattr(lineage, name))
        )

    products_df = lineage.dim_products
    tiktok_columns = {"platform": F.lit(TIKTOK.platform)}
    spark = products_df.sparkSession
    lines_df, financials_df = run_concurrently(
        spark, [lambda: load_fact("fact_orders"), lambda: load_fact("fact_financials")]
    )
    adjusted_df = explode_selections(
        lineage.adjusted_tiktok_orders.withColumns(tiktok_columns)
    )
    refunded_df = refunded_orders(lineage.raw("tiktok_adjustments"))
    # Ensure the executive summary has a row for every selection, even one without sales.
    selections_df = spark.range(1).select(
        F.explode(F.lit(selections)).alias("selection")
    )
    summary_df = dashboards.executive_summary(
        lines_df, union_by_name([financials_df, selections_df]), _GROUP_KEYS
    )
    sales_df = drop_null_rows(lines_df, "product_id").withColumnsRenamed(
        {"gross_sales": "gmv", "quantity": "units_sold"}
    )
    reports = {
        "executive_summary": (
            summary_df,
            "total_gmv",
            "total_orders",
            "aov",
            "net_revenue",
        ),
        "revenue_growth_mom": (
            kpis.revenue_growth_mom(lines_df, _GROUP_KEYS),
            "gmv",
            "growth_pct",
        ),
        "net_revenue_after_refunds": (
            kpis.net_revenue(
                lines_df, financials_df, adjusted_df, ["month"], _GROUP_KEYS
            ),
            "net_revenue",
        ),
        "average_order_value": (
            kpis.average_order_value(lines_df, by=_GROUP_KEYS),
            "aov",
        ),
        "top_skus": (kpis.top_skus(lines_df, products_df, by=_GROUP_KEYS), "revenue"),
        "category_revenue": (
            dashboards.category_revenue(
                enrich_products(sales_df, products_df, "category"), _GROUP_KEYS
            ),
            "gmv",
        ),
        "order_refund_rate": (
            kpis.refund_rate(lines_df, refunded_df, by=_GROUP_KEYS),
            "refund_rate_pct",
        ),
        "platform_fee_ratio": (
            kpis.platform_fee_ratio(lines_df, financials_df, by=_GROUP_KEYS),
            "fee_ratio_pct",
        ),
        "channel_revenue_mix": (
            kpis.channel_revenue_mix(lines_df, by=_GROUP_KEYS),
            "share_pct",
        ),
        "repeat_purchase_rate": (
            kpis.repeat_purchase_rate(lines_df, by=_GROUP_KEYS),
            "repeat_rate_pct",
        ),
        "creator_roi": (
            kpis.creator_roi(
                explode_selections(lineage.clean_tiktok.withColumns(tiktok_columns)),
                by=[*_GROUP_KEYS, "affiliate_creator"],
            ),
            "roi",
        ),
    }
    return union_by_name(
        _unpivot_metrics(name, *report) for name, report in reports.items()
    )


def _unpivot_metrics(
    report_name: str, report_df: DataFrame, *metrics: str
) -> DataFrame:
    label_exprs = [
        F.coalesce(
            *(column for column in columns if column in report_df.columns),
            F.lit(None).cast("string"),
        ).alias(label)
        for label, columns in _LABEL_COLUMNS.items()
    ]
    metric_structs = [
        F.struct(
            F.lit(metric).alias("metric"), money.round_to_cents(metric).alias("value")
        )
        for metric in metrics
    ]
    unpivoted_df = report_df.select(
        *_GROUP_KEYS,
        F.lit(report_name).alias("report"),
        *label_exprs,
        F.inline(F.array(*metric_structs)),
    )
    return unpivoted_df.select(
        *_GROUP_KEYS, "report", "metric", *_LABEL_COLUMNS, "value"
    )
