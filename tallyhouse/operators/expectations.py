"""Declarative data quality rules for known issues in the source data."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.frames import union_by_name


@dataclass(frozen=True)
class RuleLookup:
    """Restricts a rule to rows whose ``column`` is missing from ``table.key``, or found in it if ``present`` is set."""

    column: str
    table: str
    key: str
    where: str = "true"
    present: bool = False


@dataclass(frozen=True)
class Rule:
    """A data quality rule, violated by rows of ``source`` that match the SQL condition and the optional lookup."""

    name: str
    source: str
    violated_when: str = "true"
    lookup: RuleLookup | None = None


def standard_rules(start: date, end: date) -> list[Rule]:
    """Return rules for known issues in the channel exports, from ``start`` (inclusive) to ``end`` (exclusive)."""
    return [
        Rule("undated", "fact_orders", "order_date_utc IS NULL"),
        Rule(
            "out_of_period",
            "fact_orders",
            f"order_date_utc < TIMESTAMP '{start}T00:00:00Z' OR order_date_utc >= TIMESTAMP '{end}T00:00:00Z'",
        ),
        Rule("unmapped_product", "fact_orders", "product_id IS NULL"),
        Rule("bad_quantity", "fact_orders", "quantity IS NULL OR quantity < 1"),
        Rule(
            "total_mismatch",
            "fact_orders",
            "platform = 'Shopify' AND total != gross_sales - discount_amount + shipping + tax",
        ),
        Rule(
            "missed_refund",
            "fact_orders",
            "platform = 'TikTok'",
            RuleLookup(
                "order_id",
                "tiktok_adjustments",
                "related_order_id",
                "adjustment_type = 'Refund'",
                present=True,
            ),
        ),
        Rule(
            "full_margin",
            "fact_financials",
            "gross_revenue > 0 AND gross_revenue = net_revenue",
        ),
        Rule(
            "unconverted_currency",
            "tiktok_orders",
            "currency IS NULL OR currency NOT IN ('USD', 'CAD')",
        ),
        Rule(
            "orphan_settlement",
            "amazon_settlement",
            "order_id IS NOT NULL",
            RuleLookup("order_id", "amazon_orders", "amazon_order_id"),
        ),
        Rule(
            "orphan_adjustment",
            "tiktok_adjustments",
            lookup=RuleLookup("related_order_id", "tiktok_orders", "order_id"),
        ),
    ]


def check_expectations(
    tables: Mapping[str, DataFrame], rules: Sequence[Rule]
) -> DataFrame:
    """Count the checked and violating rows for each rule. Violations are reported without failing the job.

    Rules without a lookup are evaluated in a single scan per table.
    """
    if len({rule.name for rule in rules}) < len(rules):
        raise ValueError("rule names must be unique")
    sources = dict.fromkeys(rule.source for rule in rules)
    row_results = [
        _evaluate_row_rules(
            tables[source], [rule for rule in rules if rule.source == source]
        )
        for source in sources
    ]
    lookup_results = [
        _count_lookup_violations(tables, rule) for rule in rules if rule.lookup
    ]
    return (
        union_by_name(row_results + lookup_results)
        .groupBy("rule_name")
        .agg(
            F.sum("checked_rows").alias("checked_rows"),
            F.sum("violations").alias("violations"),
        )
        .withColumn("passed", F.col("violations") == 0)
    )


def first_violated_rule_index(rules: Sequence[Rule], source: str) -> Column:
    """Return the index in ``rules`` of the first non-lookup rule that a ``source`` row violates, or null if none."""
    violated_indexes = [
        F.when(F.expr(rule.violated_when), index)
        for index, rule in enumerate(rules)
        if rule.source == source and not rule.lookup
    ]
    return F.coalesce(*violated_indexes, F.lit(None).cast("int"))


def _evaluate_row_rules(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    results = [
        F.struct(
            F.lit(rule.name).alias("rule_name"),
            F.count("*").alias("checked_rows"),
            F.count_if(
                F.lit(False) if rule.lookup else F.expr(rule.violated_when)
            ).alias("violations"),
        )
        for rule in rules
    ]
    return df.agg(F.array(*results).alias("results")).select(F.inline("results"))


def _count_lookup_violations(tables: Mapping[str, DataFrame], rule: Rule) -> DataFrame:
    lookup = rule.lookup
    candidate_keys = (
        tables[rule.source]
        .filter(rule.violated_when)
        .select(F.col(lookup.column).alias("key"))
    )
    lookup_keys = (
        tables[lookup.table]
        .filter(lookup.where)
        .select(F.col(lookup.key).alias("key"))
        .dropna()
    )
    key_stats = (
        union_by_name(
            [
                candidate_keys.withColumn("listed", F.lit(False)),
                lookup_keys.withColumn("listed", F.lit(True)),
            ]
        )
        .groupBy("key")
        .agg(
            F.count_if(~F.col("listed")).alias("violations"),
            F.bool_or("listed").alias("present"),
        )
    )
    return key_stats.filter(F.col("present") == lookup.present).select(
        F.lit(rule.name).alias("rule_name"), "violations"
    )
