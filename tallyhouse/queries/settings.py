"""Default dates and parameters for the built-in queries."""

from collections.abc import Sequence
from datetime import date

# Platforms to include in a report; None selects all platforms.
PlatformFilter = Sequence[str] | None

BUSINESS_START = date(2024, 1, 1)
BUSINESS_END = date(2026, 1, 1)
BUSINESS_YEARS = tuple(range(BUSINESS_START.year, BUSINESS_END.year))
REPORTING_START = date(2025, 1, 1)

# Cutoff dates that split historical data into loads when backfilling an incremental store.
MID_YEAR_LOAD = date(2025, 7, 1)
YEAR_END_LOAD = date(2025, 12, 1)
LOAD_CUTOFFS = (MID_YEAR_LOAD, YEAR_END_LOAD)

HOLIDAY_QUARTER_START = date(2025, 10, 1)
PEAK_WEEKS_START = date(2025, 11, 3)

# Orders that violate any of these data quality rules are excluded from the marts.
BLOCKING_RULES = (
    "out_of_period",
    "bad_quantity",
    "total_mismatch",
    "unconverted_currency",
)
