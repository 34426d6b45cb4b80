"""Queries for cohorts and customer behaviour. Only Shopify provides customer identifiers."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.operators import addresses, cohorts, customers, identity
from tallyhouse.plans.lineage import Lineage
from tallyhouse.session import materialize


def customer_cohort(spark: SparkSession, folder: str) -> DataFrame:
    """Return the number of customers in each first-purchase cohort who buy again in each later month."""
    return Lineage.from_folder(spark, folder).customer_cohort


def first_purchase(spark: SparkSession, folder: str) -> DataFrame:
    """Return each customer's first-purchase cohort."""
    return cohorts.first_purchase(Lineage.from_folder(spark, folder).shopify_lines)


def cohort_sizes(spark: SparkSession, folder: str) -> DataFrame:
    """Return the number of new customers per month."""
    return cohorts.cohort_sizes(first_purchase(spark, folder))


def assign_cohort(spark: SparkSession, folder: str) -> DataFrame:
    """Return the order lines that feed the cohort mart, each with its cohort and month offset."""
    return cohorts.assign_cohort(Lineage.from_folder(spark, folder).shopify_lines)


def early_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Return each cohort's retention for month offsets 0 to 3."""
    return cohorts.early_retention(customer_cohort(spark, folder))


def retention_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Return the matrix for the first-year retention heatmap."""
    return cohorts.retention_matrix(customer_cohort(spark, folder))


def cohort_lifetime_value(spark: SparkSession, folder: str) -> DataFrame:
    """Return cumulative revenue per acquired customer for each cohort and month."""
    return cohorts.cohort_lifetime_value(customer_cohort(spark, folder))


def customer_rfm(spark: SparkSession, folder: str) -> DataFrame:
    """Score each customer from 1 to 5 on recency, frequency and monetary value (RFM)."""
    return customers.customer_rfm(
        customers.customer_activity(Lineage.from_folder(spark, folder).shopify_lines)
    )


def time_to_second_order(spark: SparkSession, folder: str) -> DataFrame:
    """Return the share of customers who have not placed a second order after each week."""
    return customers.time_to_second_order(
        Lineage.from_folder(spark, folder).shopify_lines
    )


def discount_code_performance(spark: SparkSession, folder: str) -> DataFrame:
    """Return the cost and customers acquired for each discount code."""
    return customers.discount_code_performance(
        Lineage.from_folder(spark, folder).clean_shopify
    )


def customer_identity_resolution(spark: SparkSession, folder: str) -> DataFrame:
    """Map each customer email to a resolved identity."""
    return identity.resolve_identities(Lineage.from_folder(spark, folder).clean_shopify)


def person_cohort(spark: SparkSession, folder: str) -> DataFrame:
    """Return the cohort mart, counting all emails with the same resolved identity as one customer."""
    lineage = Lineage.from_folder(spark, folder)
    return cohorts.person_cohort(
        lineage.shopify_lines, identity.resolve_identities(lineage.clean_shopify)
    )


def customer_lifecycle(spark: SparkSession, folder: str) -> DataFrame:
    """Return new, retained, reactivated and lapsed customers per month, with their GMV."""
    return cohorts.customer_lifecycle(Lineage.from_folder(spark, folder).shopify_lines)


def first_product_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Return customer retention and spend by first product purchased."""
    lineage = Lineage.from_folder(spark, folder)
    return customers.first_product_retention(
        lineage.shopify_lines, lineage.dim_products
    )


def order_addresses(spark: SparkSession, folder: str) -> DataFrame:
    """Join each order to the version of the customer's address that was valid at order time."""
    lineage = Lineage.from_folder(spark, folder)
    history_df = addresses.address_history(
        addresses.extract_address_observations(lineage.clean_shopify)
    )
    return addresses.order_addresses(
        lineage.shopify_lines, materialize(history_df, "address-history")
    )
