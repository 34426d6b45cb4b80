"""Tests for the money, date and text column expressions."""

import math
from datetime import date
from decimal import Decimal
from fractions import Fraction

import pytest
from hypothesis import example, given, strategies
from hypothesis import settings as search
from pyspark.sql import functions as F

from tallyhouse.functions import dates, money, text
from tests.support import settings, collect_tuples, utc

AMOUNTS = strategies.integers(-(10**12), 10**12).map(lambda cents: Decimal(cents) / 100)
UNITS = strategies.integers(-99, 99)


def round_to_two_places(fraction):
    rounded = Decimal(math.floor(abs(fraction) * 100 + Fraction(1, 2))) / 100
    return -rounded if fraction < 0 else rounded


@search(max_examples=15, deadline=None, database=None)
@given(strategies.lists(strategies.tuples(AMOUNTS, AMOUNTS), min_size=1, max_size=50))
@example(
    [
        (Decimal("2.01"), Decimal(2)),
        (Decimal("-2.01"), Decimal(200)),
        (Decimal("49999.99"), Decimal(10**7)),
    ]
)
def test_per_unit_and_percent_round_half_up(spark, pairs):
    df = spark.createDataFrame(pairs, f"a {money.MONEY_TYPE}, b {money.MONEY_TYPE}")
    for a, b, per_unit, percent in df.select(
        "a", "b", money.per_unit("a", "b"), money.percent("a", "b")
    ).collect():
        assert per_unit == (
            round_to_two_places(Fraction(a) / Fraction(b)) if b else None
        )
        assert percent == (
            float(round_to_two_places(100 * Fraction(a) / Fraction(b))) if b else None
        )


@search(max_examples=15, deadline=None, database=None)
@given(strategies.lists(strategies.tuples(AMOUNTS, UNITS, UNITS), min_size=1))
@example(
    [
        (Decimal("-0.01"), 1, 2),
        (Decimal("0.01"), 499, 1000),
        (Decimal(10**13), 10**12, 3 * 10**12),
    ]
)
def test_prorate_rounds_half_up(spark, triples):
    df = spark.createDataFrame(
        triples, f"amount {money.MONEY_TYPE}, units bigint, whole bigint"
    )
    for amount, units, total_units, share in df.select(
        "*", money.prorate("amount", "units", "whole")
    ).collect():
        assert share == (
            round_to_two_places(Fraction(amount) * units / total_units)
            if total_units
            else None
        )


def apply_column_function(spark, func, values):
    df = spark.createDataFrame([(value,) for value in values], "value string")
    return dict(collect_tuples(df.select("value", func(F.col("value")))))


@pytest.mark.parametrize("ansi", [True, False])
def test_parse_instant_accepts_only_valid_timestamps_in_strict_format(spark, ansi):
    expected = {
        "2025-12-31T20:00:00-08:00": utc(2026, 1, 1, 4),
        "2025-03-09T02:30:00Z": utc(2025, 3, 9, 2, 30),
        "2024-02-29T00:00:00+05:45": utc(2024, 2, 28, 18, 15),
    } | dict.fromkeys(
        [
            *(
                None,
                "",
                "2025-03-01",
                "2025-03-01T10:00:00",
                "2025-03-01 10:00:00Z",
                "2025-3-01T10:00:00Z",
            ),
            *(
                "2025-02-29T10:00:00Z",
                "2025-03-01T24:00:00Z",
                "2025-03-01T10:60:00Z",
                "2025-03-01T10:00:60Z",
            ),
            *(
                "2025-03-01T10:00:00+19:00",
                "2025-03-01T10:00:00+01:60",
                "2025-03-01T10:00:00+0100",
            ),
            *(
                "2025-03-01T10:00:00.5Z",
                " 2025-03-01T10:00:00Z",
                "2025-03-01T10:00:00Z\n",
                "0000-01-01T00:00:00Z",
            ),
        ]
    )
    with settings(spark, {"spark.sql.ansi.enabled": ansi}):
        assert apply_column_function(spark, dates.parse_instant, expected) == expected


def test_parse_us_day_accepts_only_valid_dates_in_strict_format(spark):
    expected = {
        "02/29/2024": date(2024, 2, 29),
        "01/01/1970": date(1970, 1, 1),
    } | dict.fromkeys(
        [
            None,
            "",
            "3/7/2025",
            "23/06/2025",
            "02/29/2025",
            "00/10/2025",
            "03/07/25",
            "03/07/2025 ",
            "2025-03-07",
        ]
    )
    assert apply_column_function(spark, dates.parse_us_day, expected) == expected


@pytest.mark.parametrize(
    ("grain", "label"),
    [
        ("day", "1969-12-31"),
        ("week", "1969-12-29"),
        ("month", "1969-12"),
        ("quarter", "1969-Q4"),
        ("year", "1969"),
    ],
)
def test_period_labels_handle_pre_epoch_timestamps(spark, grain, label):
    def to_period_label(value):
        return dates.period_label(
            grain, dates.period_start(grain, dates.parse_instant(value))
        )

    assert apply_column_function(spark, to_period_label, ["1969-12-31T23:59:59Z"]) == {
        "1969-12-31T23:59:59Z": label
    }


def test_case_folding_affects_only_spaces_and_ascii_letters(spark):
    expected_lower = {" A b ": "a b", "\tA": "\ta", "ÉCLAIR İ": "Éclair İ", None: None}
    expected_upper = {" ny": "NY", "straße": "STRAßE"}
    assert (
        apply_column_function(spark, text.fold_lower, expected_lower) == expected_lower
    )
    assert (
        apply_column_function(spark, text.fold_upper, expected_upper) == expected_upper
    )
