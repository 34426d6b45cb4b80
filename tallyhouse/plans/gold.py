"""Gold layer: the four dashboard marts, built only from the stored star schema."""

from __future__ import annotations

import logging
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.channels import SHOPIFY
from tallyhouse.functions import money
from tallyhouse.functions.text import UNKNOWN
from tallyhouse.operators import cohorts, dashboards, marts
from tallyhouse.operators.frames import union_by_name
from tallyhouse.plans.validation import compute_control_totals, require_no_violations
from tallyhouse.session import run_concurrently
from tallyhouse.sources.warehouse import LayerTables

log = logging.getLogger(__name__)


class MartSpec(NamedTuple):
    """A mart's grain and reconciliation rule: ``control_column`` sums the ``fact`` rows matching the ``covers`` predicate."""

    keys: tuple[str, ...]
    control_column: str
    covers: str
    fact: str = "fact_orders"
    month_column: str = "order_month"


_HAS_ORDER_DATE = "order_date_utc IS NOT NULL"
_FACT_CONTROL_COLUMNS = {
    "fact_orders": "gross_sales",
    "fact_financials": "gross_revenue",
}

MARTS = {
    "daily_sales_summary": MartSpec(
        ("order_date", "platform"), "gmv", covers=_HAS_ORDER_DATE
    ),
    "product_performance": MartSpec(
        ("product_id", "platform", "order_month"),
        "gmv",
        covers="product_id IS NOT NULL",
    ),
    "channel_analysis": MartSpec(
        ("platform", "order_month"),
        "gross_revenue",
        covers=_HAS_ORDER_DATE,
        fact="fact_financials",
    ),
    "customer_cohort": MartSpec(
        ("cohort_month", "months_since_first"),
        "cohort_revenue",
        covers=f"{_HAS_ORDER_DATE} AND platform = '{SHOPIFY.platform}' AND customer_email != '{UNKNOWN}'",
        month_column="cohort_month",
    ),
}


def build(silver_tables: LayerTables, tables: LayerTables) -> None:
    """Write the marts, reconcile them against the fact tables, and write the business reports."""
    _store(silver_tables, tables, _marts(silver_tables, F.lit(True)))


def revise(
    current_tables: LayerTables,
    platform: str,
    silver_tables: LayerTables,
    tables: LayerTables,
) -> None:
    """Rebuild the marts incrementally when only one platform's facts have changed since ``current_tables`` was built."""
    platform_filter = F.col("platform") == platform
    updated_marts = _marts(silver_tables, platform_filter)
    for name, spec in MARTS.items():
        if "platform" in spec.keys:
            updated_marts[name] = union_by_name(
                [
                    current_tables.table(name).filter(~platform_filter),
                    updated_marts[name],
                ]
            )
        elif platform != SHOPIFY.platform:
            updated_marts[name] = current_tables.table(name)
    _store(silver_tables, tables, updated_marts)


def _marts(silver_tables: LayerTables, predicate: Column) -> dict[str, DataFrame]:
    lines_df = silver_tables.table("fact_orders").filter(predicate)
    return {
        "daily_sales_summary": marts.daily_sales_summary(lines_df),
        "product_performance": marts.product_performance(
            lines_df, silver_tables.table("dim_products")
        ),
        "channel_analysis": marts.channel_analysis(
            silver_tables.table("fact_financials").filter(predicate)
        ),
        "customer_cohort": cohorts.customer_cohort(lines_df),
    }


def _store(
    silver_tables: LayerTables, tables: LayerTables, mart_dfs: dict[str, DataFrame]
) -> None:
    tables.write(mart_dfs)
    run_concurrently(
        tables.spark,
        [
            lambda: validate(silver_tables, tables),
            lambda: tables.write(reports(tables)),
        ],
    )
    log.info(
        "stored the reports %s",
        ", ".join(name for name in tables.schemas if name not in MARTS),
    )


def validate(silver_tables: LayerTables, tables: LayerTables) -> None:
    """Raise if a mart's line count or control total differs from that of its source fact rows."""
    expected_df = union_by_name(
        _expected_mart_totals(silver_tables.table(fact_name), fact_name)
        for fact_name in _FACT_CONTROL_COLUMNS
    )
    comparison_df = summary(tables).join(expected_df, "table_name")
    require_no_violations(
        comparison_df.filter("line_count != fact_lines OR control_total != fact_total"),
        "marts differ from facts",
    )


def _expected_mart_totals(fact_df: DataFrame, fact_name: str) -> DataFrame:
    """Compute the expected line count and control total of each mart built from a fact table, in a single scan."""
    total_structs = [
        F.struct(
            F.lit(name).alias("table_name"),
            F.count_if(F.expr(spec.covers)).alias("fact_lines"),
            money.sum_or_zero(
                _FACT_CONTROL_COLUMNS[fact_name], where=spec.covers
            ).alias("fact_total"),
        )
        for name, spec in MARTS.items()
        if spec.fact == fact_name
    ]
    return fact_df.agg(F.array(*total_structs).alias("figures")).select(
        F.inline("figures")
    )


def summary(tables: LayerTables) -> DataFrame:
    """Return the row count, line count, control total and month range of each stored mart."""
    return union_by_name(
        compute_control_totals(
            name,
            tables.table(name),
            spec.control_column,
            line_count=F.zeroifnull(F.sum("order_count")),
            first_month=F.min(spec.month_column),
            last_month=F.max(spec.month_column),
        )
        for name, spec in MARTS.items()
    ).select(
        "table_name",
        "row_count",
        "line_count",
        "control_total",
        "first_month",
        "last_month",
    )


def reports(tables: LayerTables) -> dict[str, DataFrame]:
    """Build the reports for review after a refresh. Each is a top-k list or has a few rows per calendar month."""
    mart_dfs = {name: tables.table(name) for name in MARTS}
    return {
        "report_monthly_gmv": dashboards.monthly_gmv(mart_dfs["daily_sales_summary"]),
        "report_top_products": dashboards.top_products(mart_dfs["product_performance"]),
        "report_channel_margins": dashboards.channel_margin_summary(
            mart_dfs["channel_analysis"]
        ),
        "report_early_retention": cohorts.early_retention(mart_dfs["customer_cohort"]),
        **{
            f"preview_{name}": dashboards.ordered_preview(
                mart_dfs[name], MARTS[name].keys
            )
            for name in MARTS
        },
    }
