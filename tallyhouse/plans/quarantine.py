"""Publish the star schema, routing orders that fail blocking data quality rules to quarantine tables."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.channels import Channel
from tallyhouse.functions import money
from tallyhouse.operators.expectations import Rule
from tallyhouse.operators.frames import union_by_name
from tallyhouse.operators.joins import look_up
from tallyhouse.operators.star import SOURCE_SKU
from tallyhouse.plans import refresh, silver
from tallyhouse.plans.lineage import Lineage
from tallyhouse.session import temporary_tables
from tallyhouse.sources.tables import empty_table
from tallyhouse.sources.warehouse import SILVER, LayerTables, Warehouse

_ORDER_KEYS = ["platform", "order_id"]


def publish(warehouse: Warehouse, lineage: Lineage, rules: Sequence[Rule]) -> DataFrame:
    """Rebuild the facts and marts, moving orders flagged by ``find_quarantined_orders`` to ``quarantined_<fact>``.

    Returns the row count, order count and control total per fact table, platform and ``reasons``, which is ``none``
    for the published rows.
    """

    def build_silver(tables: LayerTables) -> None:
        silver.write_dimensions(lineage, tables)
        with temporary_tables(warehouse.spark, "quarantine") as materializer:
            facts = {
                name: materializer(df)
                for name, df in silver.prepare_facts(lineage).items()
            }
            failed_orders_df = materializer(
                find_quarantined_orders(facts, lineage.raw_orders, rules)
            )
            silver.write_facts(
                tables,
                {
                    name: look_up(df, failed_orders_df, _ORDER_KEYS, "anti")
                    for name, df in facts.items()
                },
            )
            quarantined_facts = {
                f"quarantined_{name}": look_up(
                    df, failed_orders_df, _ORDER_KEYS, "inner"
                )
                for name, df in facts.items()
            }
            tables.write(quarantined_facts, hidden=[SOURCE_SKU])

    refresh.publish_star_and_marts(warehouse, build_silver)
    return union_by_name(
        _summarise_quarantine(warehouse.published(SILVER), fact_name)
        for fact_name in silver.FACTS
    )


def find_quarantined_orders(
    facts: Mapping[str, DataFrame],
    feeds: Mapping[Channel, DataFrame],
    rules: Sequence[Rule],
) -> DataFrame:
    """Return each order with a row that violates a rule, listing the sorted names of the violated rules in ``reasons``."""
    sources = dict(facts)
    for channel, feed_df in feeds.items():
        key_columns = {
            "platform": F.lit(channel.platform),
            "order_id": F.col(channel.order_id),
        }
        sources[channel.feed] = feed_df.withColumns(key_columns)
    if unsupported_rules := [
        rule.name for rule in rules if rule.lookup or rule.source not in sources
    ]:
        raise ValueError(
            f"a blocking rule must test single rows of a fact or an order feed, unlike {unsupported_rules}"
        )

    violation_dfs = [
        empty_table(
            facts["fact_orders"].sparkSession,
            "platform string, order_id string, rule string",
        )
    ]
    for source in dict.fromkeys(rule.source for rule in rules):
        rule_exprs = [
            F.when(F.expr(rule.violated_when), rule.name)
            for rule in rules
            if rule.source == source
        ]
        violation_dfs.append(
            sources[source].select(
                *_ORDER_KEYS,
                F.explode(F.array_compact(F.array(*rule_exprs))).alias("rule"),
            )
        )
    return (
        union_by_name(violation_dfs)
        .groupBy(_ORDER_KEYS)
        .agg(F.array_join(F.sort_array(F.collect_set("rule")), "+").alias("reasons"))
    )


def _summarise_quarantine(tables: LayerTables, fact_name: str) -> DataFrame:
    combined_df = union_by_name(
        [
            tables.table(fact_name).withColumn("reasons", F.lit("none")),
            tables.table(f"quarantined_{fact_name}"),
        ]
    )
    return combined_df.groupBy(
        F.lit(fact_name).alias("table_name"), "platform", "reasons"
    ).agg(
        F.count("*").alias("row_count"),
        F.count_distinct("order_id").alias("unique_orders"),
        money.sum_or_zero(silver.CONTROL_COLUMNS[fact_name]).alias("control_total"),
    )
