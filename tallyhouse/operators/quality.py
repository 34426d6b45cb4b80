"""Data quality reports that reconcile row counts and amounts between the raw tables and the marts."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.channels import AMAZON, TIKTOK, Channel
from tallyhouse.functions import dates, money
from tallyhouse.functions.text import is_blank
from tallyhouse.operators.cleaning import FIXED_RATES, parse_iso_timestamp
from tallyhouse.operators.frames import union_by_name
from tallyhouse.operators.joins import skew_aware_join
from tallyhouse.operators.marts import aggregate_by_period, financial_totals


def table_row_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count the rows in each named table."""
    return union_by_name(
        df.agg(F.lit(name).alias("table_name"), F.count("*").alias("row_count"))
        for name, df in tables.items()
    )


def aggregate_channel_metrics(
    rows: DataFrame, channel: Channel, **aggregates: Column
) -> DataFrame:
    """Return exactly one row of aggregates for a channel, even if the input is empty."""
    return rows.agg(
        F.lit(channel.platform).alias("platform"),
        *(v.alias(name) for name, v in aggregates.items()),
    )


def merge_platform_reports(reports: Iterable[DataFrame]) -> DataFrame:
    """Merge reports with different metric columns into one row per platform found in any of them."""
    unioned = union_by_name(reports)
    return unioned.groupBy("platform").agg(
        *(F.max(name).alias(name) for name in unioned.columns if name != "platform")
    )


def cleaning_audit(
    raw_dfs: Mapping[Channel, DataFrame], clean_dfs: Mapping[Channel, DataFrame]
) -> DataFrame:
    """Count removed rows, missing or unparseable dates, currency conversions and unmapped SKUs per channel."""
    raw_counts = [
        aggregate_channel_metrics(df, channel, raw_rows=F.count("*"))
        for channel, df in raw_dfs.items()
    ]
    clean_counts = [_clean_row_counts(df, channel) for channel, df in clean_dfs.items()]
    return merge_platform_reports(raw_counts + clean_counts).selectExpr(
        "platform",
        "raw_rows",
        "raw_rows - clean_rows AS removed_rows",
        "clean_rows",
        "missing_dates",
        "failed_dates",
        "converted_rows",
        "missing_skus",
        "unknown_skus",
    )


def _clean_row_counts(clean_df: DataFrame, channel: Channel) -> DataFrame:
    is_date_missing = is_blank(channel.date_text)
    is_sku_missing = is_blank(channel.sku)
    is_converted = (
        F.col("original_currency").isin(*FIXED_RATES)
        if channel == TIKTOK
        else F.lit(False)
    )
    return aggregate_channel_metrics(
        clean_df,
        channel,
        clean_rows=F.count("*"),
        missing_dates=F.count_if(is_date_missing),
        failed_dates=F.count_if(~is_date_missing & F.isnull("order_date_utc")),
        converted_rows=F.count_if(is_converted),
        missing_skus=F.count_if(is_sku_missing),
        unknown_skus=F.count_if(~is_sku_missing & F.isnull("product_id")),
    )


def dropped_report_review(raw_amazon: DataFrame, clean_amazon: DataFrame) -> DataFrame:
    """Summarize the rows dropped by Amazon order deduplication, by the retained row's month and ``reason``.

    The reason is ``other_item`` (a real sale missing from the order fact), ``other_status``,
    ``other_date``, or ``resent`` (a duplicate with the same SKU, status and date).
    """
    reason_by_column = {
        "sku": "other_item",
        "order_status": "other_status",
        "order_date_utc": "other_date",
    }
    versions = (
        parse_iso_timestamp(raw_amazon, AMAZON.date_text)
        .groupBy(AMAZON.order_id, F.struct(*reason_by_column).alias("version"))
        .agg(
            F.count("*").alias("reports"),
            money.sum_or_zero("item_price").alias("sales"),
        )
    )
    reasons = [
        F.when(F.expr(f"NOT version.{name} <=> {name}"), reason)
        for name, reason in reason_by_column.items()
    ]
    joined = skew_aware_join(versions, clean_amazon, [AMAZON.order_id], "inner")
    # The retained row matches itself and falls under "resent", so subtract it from that group.
    dropped_by_reason = aggregate_by_period(
        joined.withColumn("reason", F.coalesce(*reasons, F.lit("resent"))),
        "month",
        ["reason"],
        F.sum(F.expr("reports - int(reason = 'resent')")).alias("dropped_rows"),
        money.total("sales - if(reason = 'resent', coalesce(item_price, 0), 0)").alias(
            "dropped_sales"
        ),
    )
    return dropped_by_reason.filter("dropped_rows > 0")


def load_timeliness(
    clean_dfs: Mapping[Channel, DataFrame], late_after_days: int = 7
) -> DataFrame:
    """Report late-arriving lines and the range of order dates affected, per platform and load day."""
    lines = union_by_name(
        df.select(
            F.lit(channel.platform).alias("platform"),
            dates.to_utc_date("loaded_at").alias("load_day"),
            dates.to_utc_date().alias("order_day"),
            F.col(channel.gross_sales).alias("gross_sales"),
        )
        for channel, df in clean_dfs.items()
    ).withColumn("late", F.datediff("load_day", "order_day") > late_after_days)
    return lines.groupBy("platform", "load_day").agg(
        F.count("*").alias("line_count"),
        F.count_if(F.isnull("order_day")).alias("undated_lines"),
        F.count_if("late").alias("late_lines"),
        money.sum_or_zero("gross_sales", where="late").alias("late_gmv"),
        F.min("order_day").alias("earliest_order_day"),
        F.max("order_day").alias("latest_order_day"),
    )


def platform_order_summary(lines: DataFrame) -> DataFrame:
    """Summarize the order fact per platform: line count, unmapped lines, GMV, mean line value and date range."""
    return lines.groupBy("platform").agg(
        F.count("*").alias("order_count"),
        F.count_if(F.isnull("product_id")).alias("unmapped_lines"),
        money.total("gross_sales").alias("total_gmv"),
        money.mean("gross_sales").alias("avg_order_value"),
        F.min("order_date_utc").alias("earliest_order"),
        F.max("order_date_utc").alias("latest_order"),
    )


def platform_financial_summary(financials: DataFrame) -> DataFrame:
    """Summarize the financial fact per platform: row count, revenue and each fee type."""
    return financials.groupBy("platform").agg(
        F.count("*").alias("financial_rows"), *financial_totals()
    )


def star_summary(lines: DataFrame, financials: DataFrame) -> DataFrame:
    """Build the star schema validation report by merging the per-platform summaries of both fact tables."""
    report = merge_platform_reports(
        [platform_order_summary(lines), platform_financial_summary(financials)]
    )
    return report.fillna(0, ["order_count", "unmapped_lines", "financial_rows"])


def gmv_layer_bridge(
    raw_dfs: Mapping[Channel, DataFrame],
    clean_dfs: Mapping[Channel, DataFrame],
    lines: DataFrame,
    daily_sales: DataFrame,
    product_performance: DataFrame,
) -> DataFrame:
    """Reconcile each channel's GMV from its raw table through the order fact to the daily and product marts.

    Each layer is aggregated from its own table, so drift in a fact or mart shows up as a mismatch.
    """
    feed_totals = [
        aggregate_channel_metrics(
            df, channel, **{name: money.total(channel.gross_sales)}
        )
        for name, layer in (("raw_gmv", raw_dfs), ("clean_gmv", clean_dfs))
        for channel, df in layer.items()
    ]
    fact_totals = lines.groupBy("platform").agg(
        money.total("gross_sales").alias("fact_gmv"),
        money.total("gross_sales", where="order_date_utc IS NULL").alias("undated_gmv"),
        money.total("gross_sales", where="product_id IS NULL").alias("unmapped_gmv"),
    )
    mart_totals = [
        mart.groupBy("platform").agg(money.total("gmv").alias(name))
        for name, mart in (
            ("daily_mart_gmv", daily_sales),
            ("product_mart_gmv", product_performance),
        )
    ]
    totals = merge_platform_reports([*feed_totals, fact_totals, *mart_totals])
    amounts = totals.withColumns(
        {name: money.or_zero(name) for name in totals.columns if name != "platform"}
    )
    # Cleaning changes TikTok's GMV only by currency conversion, and other channels' GMV only by dropping rows.
    is_converted = f"platform = '{TIKTOK.platform}'"
    return amounts.select(
        "platform",
        "raw_gmv",
        money.round_to_cents(f"if({is_converted}, 0, raw_gmv - clean_gmv)").alias(
            "removed_gmv"
        ),
        money.round_to_cents(f"if({is_converted}, clean_gmv - raw_gmv, 0)").alias(
            "conversion_change"
        ),
        "fact_gmv",
        "undated_gmv",
        "daily_mart_gmv",
        "unmapped_gmv",
        "product_mart_gmv",
    )
