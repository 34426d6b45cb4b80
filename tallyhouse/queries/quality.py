"""Data quality checks for export files, cleaned feeds and fact tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.operators import quality
from tallyhouse.operators.expectations import Rule, check_expectations, standard_rules
from tallyhouse.plans.lineage import Lineage
from tallyhouse.queries.settings import BUSINESS_END, BUSINESS_START
from tallyhouse.sources import audit, delimited, inference, workbooks
from tallyhouse.sources.feeds import FEEDS
from tallyhouse.sources.tables import scan_table


def _archived_text_chunks(spark: SparkSession, folder: str) -> DataFrame:
    return delimited.balanced(
        delimited.whole_file_chunks(scan_table(spark, folder, "export_files"))
    )


def export_file_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Audit each archived export file for record counts, malformed records, header drift and duplicate content."""
    # Parsing a workbook costs far more than shuffling it, so repartition before parsing.
    workbooks_df = scan_table(spark, folder, "export_workbooks")
    sheets_df = workbooks.sheet_chunks(
        workbooks_df.repartition(spark.sparkContext.defaultParallelism, "file_id")
    )
    return audit.export_file_audit(
        _archived_text_chunks(spark, folder), sheets_df
    ).drop("file_name")


def export_schema_inference(spark: SparkSession, folder: str) -> DataFrame:
    """Infer the column types of the archived text exports."""
    return inference.infer_export_schema(_archived_text_chunks(spark, folder))


def cleaning_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Report dropped rows, unparsed dates, conversions and unmapped rows from cleaning, per platform."""
    tables = Lineage.from_folder(spark, folder)
    return quality.cleaning_audit(tables.raw_orders, tables.clean_orders)


def platform_order_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Return total and unmapped line counts, GMV and date range per platform for the full order fact table."""
    return quality.platform_order_summary(
        Lineage.from_folder(spark, folder).fact_orders
    )


def platform_financial_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Return revenue and fees by type per platform for the full financial fact table."""
    return quality.platform_financial_summary(
        Lineage.from_folder(spark, folder).fact_financials
    )


def data_expectations(
    spark: SparkSession, folder: str, rules: Sequence[Rule] | None = None
) -> DataFrame:
    """Report violations of each data quality rule. The default rules cover known data issues."""
    tables = Lineage.from_folder(spark, folder)
    sources = {name: tables.raw(name) for name in FEEDS}
    sources |= {
        "fact_orders": tables.fact_orders,
        "fact_financials": tables.fact_financials,
    }
    return check_expectations(
        sources, rules or standard_rules(BUSINESS_START, BUSINESS_END)
    )


def gmv_layer_bridge(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile each platform's GMV from the raw tables to the marts, itemizing the amounts excluded at each layer."""
    tables = Lineage.from_folder(spark, folder)
    return quality.gmv_layer_bridge(
        tables.raw_orders,
        tables.clean_orders,
        tables.fact_orders,
        tables.daily_sales_summary,
        tables.product_performance,
    )


def dropped_report_review(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize Amazon records dropped by deduplication, by month and by how they differ from the retained record."""
    tables = Lineage.from_folder(spark, folder)
    return quality.dropped_report_review(
        tables.raw("amazon_orders"), tables.clean_amazon
    )


def load_timeliness(spark: SparkSession, folder: str) -> DataFrame:
    """Report the late-arriving lines in each load and how far back they date."""
    return quality.load_timeliness(Lineage.from_folder(spark, folder).clean_orders)
