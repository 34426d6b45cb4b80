"""Strict date parsing and the UTC reporting calendar.

All functions are independent of the session time zone: timestamps and dates are converted via epoch seconds.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime, time, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

_SECONDS_PER_DAY = 86_400
_ISO_TIMESTAMP_PATTERN = r"^(?!0000)\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(?:Z|[+-]\d\d:\d\d)\z"
_US_DATE_PATTERN = r"^\d\d/\d\d/(?!0000)\d{4}\z"

GRAINS = ("day", "week", "month", "quarter", "year")


def parse_instant(text: Column) -> Column:
    """Parse a timestamp like ``2025-03-15T14:30:00-05:00`` or ``...Z``. Other formats and invalid values give null."""
    return F.when(text.rlike(_ISO_TIMESTAMP_PATTERN), text.try_cast("timestamp"))


def parse_us_day(text: Column) -> Column:
    """Parse a date like ``03/15/2025``. Other formats and invalid values give null."""
    iso_date = F.concat_ws("-", text.substr(7, 4), text.substr(1, 2), text.substr(4, 2))
    return F.when(text.rlike(_US_DATE_PATTERN), iso_date.try_cast("date"))


def to_utc_date(timestamp: Column | str = "order_date_utc") -> Column:
    """Convert a timestamp to its UTC date."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp) / _SECONDS_PER_DAY).cast("int")
    )


def utc_midnight(day: Column | date) -> Column:
    """Return the timestamp of midnight UTC at the start of a date."""
    if isinstance(day, date):
        return F.lit(datetime.combine(day, time(), timezone.utc))
    return F.timestamp_seconds(F.unix_date(day).cast("bigint") * _SECONDS_PER_DAY)


def period_start(grain: str, timestamp: Column | str = "order_date_utc") -> Column:
    """Truncate a timestamp to the first date of its UTC day, week (starting Monday), month, quarter or year.

    Group by this column and add labels after aggregating, to avoid formatting a string for every row.
    """
    _validate_grain(grain)
    return (
        to_utc_date(timestamp)
        if grain == "day"
        else F.trunc(to_utc_date(timestamp), grain)
    )


def period_label(grain: str, day: Column | str) -> Column:
    """Return a date's period label: ``2025-07-14``, ``2025-07``, ``2025-Q3``, or ``all`` for grain ``total``.

    Weeks are labelled with the date of their Monday.
    """
    if grain == "total":
        return F.lit("all")
    _validate_grain(grain)
    text = (F.trunc(day, grain) if grain == "week" else F.to_date(day)).cast("string")
    if grain == "quarter":
        return F.concat(F.substring(text, 1, 4), F.lit("-Q"), F.quarter(day))
    return F.substring(text, 1, {"year": 4, "month": 7}.get(grain, 10))


def explode_periods(grains: Sequence[str], day: Column | str) -> Column:
    """Explode a date into one ``(grain, period)`` row per grain, so one aggregation can cover several grains."""
    periods = [
        F.struct(F.lit(grain).alias("grain"), period_label(grain, day).alias("period"))
        for grain in grains
    ]
    return F.inline(F.array(*periods))


def parse_month_label(label: Column | str) -> Column:
    """Parse a month label like ``2025-07`` into the first date of that month."""
    return F.concat(label, F.lit("-01")).try_cast("date")


def month_index(day: Column | str) -> Column:
    """Return a sequential month index that increases by one each calendar month."""
    return F.year(day) * 12 + F.month(day)


def _validate_grain(grain: str) -> None:
    if grain not in GRAINS:
        raise ValueError(f"unknown grain {grain!r}; choose from {', '.join(GRAINS)}")
