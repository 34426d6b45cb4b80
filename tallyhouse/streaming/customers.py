"""Streaming aggregation of Shopify customer profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.channels import SHOPIFY
from tallyhouse.functions import dates, money
from tallyhouse.functions.money import MONEY_TYPE
from tallyhouse.functions.text import UNKNOWN
from tallyhouse.incremental.tables import MergeTable
from tallyhouse.operators.cleaning import prepare_shopify
from tallyhouse.operators.filters import dated
from tallyhouse.operators.frames import union_by_name
from tallyhouse.session import cached
from tallyhouse.streaming.streams import read_feed_stream, deduplicate_stream, start

_PROFILE_SCHEMA = (
    "customer_email string, cohort_month string, first_order_at timestamp, last_order_at timestamp, "
    f"unique_orders bigint, line_count bigint, gmv {MONEY_TYPE}, is_repeat boolean"
)


def aggregate_customer_profiles(shopify_stream: DataFrame) -> DataFrame:
    """Aggregate each customer's cohort, first and last order times, order and line counts, and GMV to date.

    Streaming aggregations do not support distinct counts, so orders are deduplicated separately and unioned
    in as one extra row each. The aggregation state per customer stays a fixed size regardless of order volume.
    """
    order_lines = dated(prepare_shopify(shopify_stream)).filter(
        F.col("customer_email") != UNKNOWN
    )
    distinct_orders = deduplicate_stream(order_lines, ["customer_email", "order_name"])
    events = union_by_name(
        [
            order_lines.select("customer_email", "order_date_utc", "subtotal"),
            distinct_orders,
        ]
    )
    return events.groupBy("customer_email").agg(
        dates.period_label("month", dates.to_utc_date(F.min("order_date_utc"))).alias(
            "cohort_month"
        ),
        F.min("order_date_utc").alias("first_order_at"),
        F.max("order_date_utc").alias("last_order_at"),
        F.count("order_name").alias("unique_orders"),
        F.count("order_date_utc").alias("line_count"),
        money.sum_or_zero("subtotal").alias("gmv"),
        (F.count("order_name") > 1).alias("is_repeat"),
    )


class CustomerProfiles:
    """The customer profile table. Each micro-batch upserts the profiles that changed."""

    def __init__(self, spark: SparkSession, location: str):
        self._spark = spark
        self._location = location
        self._profiles = MergeTable(
            spark, f"{location}/profiles", _PROFILE_SCHEMA, ["customer_email"]
        )

    def follow(
        self, landing_path: str, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Start or resume streaming Shopify orders from a landing area."""
        profiles = aggregate_customer_profiles(
            read_feed_stream(self._spark, landing_path, SHOPIFY.feed)
        )
        return start(
            profiles,
            self._upsert,
            f"{self._location}/checkpoint",
            trigger_interval,
            output_mode="update",
        )

    def read(self) -> DataFrame:
        """Read the profiles, with one row per customer."""
        return self._profiles.read()

    def _upsert(self, batch_df: DataFrame, load_id: str) -> None:
        with cached(batch_df):
            # Force evaluation: a replayed batch may already be stored, but Spark only commits state if it is computed.
            batch_df.count()
            self._profiles.replace(load_id, batch_df)
