"""Identity resolution for customers who use multiple email addresses."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions import dates
from tallyhouse.functions.text import UNKNOWN, fold_lower
from tallyhouse.operators.components import connected_components
from tallyhouse.operators.joins import look_up
from tallyhouse.operators.skew import with_group_aggregates
from tallyhouse.session import materialize


def resolve_identities(clean_shopify: DataFrame) -> DataFrame:
    """Map each raw email to a person ID, along with that person's email count and cohort month.

    Emails are linked if they differ only in case and surrounding whitespace, or share a billing name
    and zip code. Links are transitive to any depth. The person ID is the lexicographically smallest email.
    """
    identity_records = materialize(
        clean_shopify.groupBy(
            "customer_email",
            fold_lower("billing_name").alias("name"),
            fold_lower("billing_zip").alias("zip"),
        )
        .agg(F.min("order_date_utc").alias("first_order"))
        .withColumn("mailbox", fold_lower("customer_email"))
        .filter(~F.col("mailbox").isin("", UNKNOWN)),
        "identity-sightings",
    )
    # Link each normalized email to the smallest one with the same name and zip, so each needs only one edge per group.
    billing_records = identity_records.filter("name != '' AND zip != ''").select(
        "name", "zip", "mailbox"
    )
    edges = with_group_aggregates(
        billing_records, ["name", "zip"], ["mailbox"], anchor=(F.min, "mailbox")
    )
    components = connected_components(edges, "mailbox", "anchor").withColumnRenamed(
        "node", "mailbox"
    )
    email_variants = identity_records.groupBy("customer_email", "mailbox").agg(
        F.min("first_order").alias("first_order")
    )
    resolved_emails = look_up(email_variants, components, ["mailbox"]).withColumn(
        "person", F.coalesce("component", "mailbox")
    )
    identities = with_group_aggregates(
        resolved_emails,
        ["person"],
        ["customer_email"],
        person_id=(F.min, "customer_email"),
        email_count=(F.sum, F.lit(1)),
        first_day=(F.min, dates.to_utc_date("first_order")),
    )
    return identities.select(
        "customer_email",
        "person_id",
        "email_count",
        dates.period_label("month", "first_day").alias("cohort_month"),
    )
