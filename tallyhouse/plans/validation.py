"""Shared helpers for validating a layer's stored tables before they are published."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions import money

# Maximum number of violating rows included in a message; the stored tables contain all of them.
MAX_SAMPLE_ROWS = 10


class ValidationError(Exception):
    """Raised when a layer's stored tables do not reconcile with their source data."""


def compute_control_totals(
    table_name: str, df: DataFrame, control_column: str | None, **extra_aggs: Column
) -> DataFrame:
    """Return one row with ``row_count``, ``control_total`` and any ``extra_aggs``, even for an empty table."""
    control_total = (
        money.zero_amount()
        if control_column is None
        else money.sum_or_zero(control_column)
    )
    agg_exprs = {
        "table_name": F.lit(table_name),
        "row_count": F.count("*"),
        "control_total": control_total,
        **extra_aggs,
    }
    return df.agg(*(expr.alias(name) for name, expr in agg_exprs.items()))


def collect_sample_rows(df: DataFrame) -> list[dict]:
    """Collect up to ``MAX_SAMPLE_ROWS`` rows as dicts to include in a message."""
    return [row.asDict() for row in df.take(MAX_SAMPLE_ROWS)]


def require_no_violations(violations_df: DataFrame, message: str) -> None:
    """Raise ``ValidationError`` if ``violations_df`` is not empty."""
    if sample_rows := collect_sample_rows(violations_df):
        raise ValidationError(f"{message}: {sample_rows}")
