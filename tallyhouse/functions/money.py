"""Exact money arithmetic.

Amounts are never floating-point numbers, so totals do not depend on how rows are partitioned. All
rounding is half away from zero, and division by zero returns null. An operand is a column, a column
name or a SQL expression.
"""

from __future__ import annotations

from collections.abc import Mapping
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY_TYPE = "decimal(18,2)"

# Wide enough for any amount or row count, but narrow enough for Spark to keep 18 decimal places in a quotient.
_OPERAND_TYPE = "decimal(20,2)"


def _cast(value: Column | str, spark_type: str) -> Column:
    return (
        F.expr(f"CAST({value} AS {spark_type})")
        if isinstance(value, str)
        else value.cast(spark_type)
    )


def round_to_cents(amount: Column | str) -> Column:
    """Round a decimal to whole cents."""
    return _cast(amount, MONEY_TYPE)


def zero_amount() -> Column:
    """Return 0.00 as a ``MONEY_TYPE`` column."""
    return round_to_cents("0")


def or_zero(amount: Column | str) -> Column:
    """Return the amount rounded to cents, or 0.00 if it is null."""
    return F.coalesce(round_to_cents(amount), zero_amount())


def _sum_cents_sql(amount: str, where: str | None) -> str:
    """Build a SQL expression that sums whole cents as 64-bit integers.

    Spark widens a decimal sum to 28 digits, which costs a big-integer conversion for every row and
    triples its shuffle size. Any total that fits in ``MONEY_TYPE`` also fits in 64 bits.
    """
    filter_clause = f" FILTER (WHERE {where})" if where else ""
    return f"sum(CAST(({amount}) * 100 AS bigint)){filter_clause} * 0.01"


def total(amount: str, where: str | None = None) -> Column:
    """Sum a whole-cent amount over the rows matching ``where``. Returns null if there are no non-null values."""
    return round_to_cents(_sum_cents_sql(amount, where))


def sum_or_zero(amount: str, where: str | None = None) -> Column:
    """Sum like ``total``, but return 0.00 if there are no non-null values."""
    return round_to_cents(f"coalesce({_sum_cents_sql(amount, where)}, 0)")


def mean(amount: str) -> Column:
    """Average an amount, rounded to cents. Spark's ``avg`` would round twice, first to six decimal places."""
    return per_unit(_sum_cents_sql(amount, None), f"count({amount})")


def _safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    return F.try_divide(
        _cast(numerator, _OPERAND_TYPE), _cast(denominator, _OPERAND_TYPE)
    )


def per_unit(amount: Column | str, units: Column | str) -> Column:
    """Return ``amount / units`` rounded to two decimal places."""
    return round_to_cents(_safe_divide(amount, units))


def prorate(amount: str, units: str, total_units: str) -> Column:
    """Return ``amount * units / total_units`` rounded to cents, for integer units.

    The intermediate product may be far larger than any amount.
    """
    # Truncating the quotient to a tenth of a cent keeps enough precision to round correctly.
    tenths_of_cent = f"CAST(({amount}) * 1000 AS decimal(19,0)) * ({units}) DIV nullif({total_units}, 0)"
    return round_to_cents(f"({tenths_of_cent}) * 0.001")


def percent(numerator: Column | str, denominator: Column | str) -> Column:
    """Return ``100 * numerator / denominator`` as a double, rounded to two decimal places."""
    return (F.round(_safe_divide(numerator, denominator), 4) * 100).cast("double")


def growth_percent(current: str, previous: str) -> Column:
    """Return the percentage change from ``previous`` to ``current``."""
    return percent(f"({current}) - ({previous})", previous)


def convert_to_usd(amount: str, currency: str, rates: Mapping[str, Decimal]) -> Column:
    """Convert to USD at fixed ``rates`` (dollars per unit). Amounts in currencies without a rate are unchanged."""
    cases = " ".join(
        f"WHEN {code!r} THEN CAST(({amount}) * {rate:f} AS {MONEY_TYPE})"
        for code, rate in rates.items()
    )
    return F.expr(f"CASE {currency} {cases} ELSE {amount} END" if rates else amount)
