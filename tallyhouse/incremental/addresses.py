"""Incrementally maintained customer address history (SCD Type 2)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.channels import SHOPIFY
from tallyhouse.incremental.loads import IncrementalStore, Load
from tallyhouse.incremental.tables import AppendTable, MergeTable
from tallyhouse.operators.addresses import address_history, extract_address_observations
from tallyhouse.operators.cleaning import prepare_shopify

_OBSERVATIONS_SCHEMA = "customer_email string, order_date_utc timestamp, city string, state string, zip_code string"
_HISTORY_SCHEMA = (
    "customer_email string, version int, city string, state string, zip_code string, "
    "valid_from timestamp, valid_to timestamp, is_current boolean"
)


class AddressHistory(IncrementalStore):
    """Address history store. A late-arriving order can close, split or backdate a customer's versions.

    Handling this requires the customer's earlier address observations, so those are stored too. History
    is recomputed only for the customers in each load.
    """

    feeds = (SHOPIFY.feed,)

    def __init__(self, spark: SparkSession, location: str):
        super().__init__(spark, location)
        self._sightings = AppendTable(
            spark, f"{self.location}/sightings", _OBSERVATIONS_SCHEMA
        )
        self._history = MergeTable(
            spark,
            f"{self.location}/history",
            _HISTORY_SCHEMA,
            ["customer_email", "version"],
        )

    def read(self) -> DataFrame:
        """Return one row per customer and address version."""
        return self._history.read()

    def _merge(self, load: Load) -> None:
        self._sightings.add(
            load.load_id,
            extract_address_observations(prepare_shopify(load.tables[SHOPIFY.feed])),
        )
        affected_customers = self._sightings.read(load.load_id).select("customer_email")
        versions = address_history(
            self._sightings.read_related(load.load_id, affected_customers)
        )
        self._history.merge(
            load.load_id, affected_customers, lambda existing_df: versions
        )
