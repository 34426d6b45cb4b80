"""Running totals of TikTok refunds and corrections."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.functions.money import MONEY_TYPE
from tallyhouse.incremental.tables import read_parquet_or_empty
from tallyhouse.operators.adjustments import daily_adjustment_totals
from tallyhouse.sources.feeds import TIKTOK_ADJUSTMENTS
from tallyhouse.sources.folders import Folder
from tallyhouse.streaming.streams import read_feed_stream, deduplicate_stream, start

_TOTALS_SCHEMA = (
    f"adjustment_day date, kind string, adjustments bigint, amount_usd {MONEY_TYPE}"
)


class RefundTotals:
    """Adjustment counts and USD amounts per day and kind. Redelivered rows are deduplicated."""

    def __init__(self, spark: SparkSession, location: str):
        self._spark = spark
        self._location = location
        self._totals = Folder(spark, f"{location}/totals")

    def follow(
        self, landing_path: str, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Start or resume streaming adjustments from a landing area."""
        adjustments = read_feed_stream(
            self._spark, landing_path, TIKTOK_ADJUSTMENTS.name
        )
        totals = daily_adjustment_totals(
            deduplicate_stream(adjustments, TIKTOK_ADJUSTMENTS.columns)
        )
        return start(
            totals,
            self._store,
            f"{self._location}/checkpoint",
            trigger_interval,
            output_mode="complete",
        )

    def _store(self, totals: DataFrame, load_id: str) -> None:
        """Overwrite the whole table, which is cheap because it has at most three rows per calendar day."""
        totals.write.parquet(self._totals.path, mode="overwrite")

    def read(self) -> DataFrame:
        """Read the totals, with one row per day and adjustment kind."""
        return read_parquet_or_empty(self._spark, self._totals, _TOTALS_SCHEMA)
