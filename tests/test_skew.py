"""Tests for joins and group aggregates on skewed data, where one key holds a third of the rows."""

import pyarrow.parquet as pq
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tallyhouse.incremental.tables import AppendTable, PartitionSpec
from tallyhouse.operators import joins
from tallyhouse.operators.skew import with_group_aggregates
from tallyhouse.plans.lineage import Lineage
from tallyhouse.queries import star
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    create_dataframe,
    get_physical_plan,
    settings,
)

ROW_COUNT = 60_000


@pytest.fixture(autouse=True)
def as_on_a_cluster(spark):
    """Lower Spark's size thresholds so that it plans the small test data as it would terabytes."""
    thresholds = {
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.adaptive.coalescePartitions.enabled": False,
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
        "spark.sql.shuffle.partitions": 32,
    }
    with settings(spark, thresholds):
        yield


@pytest.fixture
def rows(spark):
    return spark.range(ROW_COUNT, numPartitions=16).selectExpr(
        "if(id % 3 = 0, 0, id) AS key", "md5(string(id)) AS value"
    )


def get_max_partition_rows(df):
    return df.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]


def test_skew_aware_join_splits_hot_key_against_aggregated_table(rows):
    aggregated_df = rows.groupBy("key").agg(F.min("value").alias("smallest"))
    plain_df = rows.join(aggregated_df, "key")
    skew_aware_df = joins.skew_aware_join(rows, aggregated_df, ["key"], "inner")
    assert get_max_partition_rows(plain_df.filter("value >= smallest")) >= ROW_COUNT / 3
    assert (
        get_max_partition_rows(skew_aware_df.filter("value >= smallest"))
        < ROW_COUNT / 20
    )
    assert_same_rows(skew_aware_df, plain_df)


def test_group_aggregates_match_window_with_balanced_partitions(rows):
    salted_df = with_group_aggregates(
        rows, ["key"], ["value"], smallest=(F.min, "value"), members=(F.sum, F.lit(1))
    )
    window = Window.partitionBy("key")
    assert_same_rows(
        salted_df,
        rows.select("*", F.min("value").over(window), F.count("*").over(window)),
    )
    assert get_max_partition_rows(salted_df) < ROW_COUNT / 20


def test_order_date_join_is_balanced_for_order_with_many_settlements(spark, rows):
    raw_tables = {
        name: create_dataframe(spark, name)
        for name in ("product_master", "shopify_orders", "tiktok_orders")
    }
    raw_tables["amazon_orders"] = rows.selectExpr(
        "string(key) AS amazon_order_id", "'2025-01-01T00:00:00Z' AS purchase_date"
    )
    raw_tables["amazon_settlement"] = rows.selectExpr(
        "xxhash64(value) AS settlement_id",
        "string(key) AS order_id",
        "'a' AS sku",
        "'Principal' AS amount_description",
        "CAST(hash(value) AS decimal(18,2)) AS amount",
    )
    by_partition = Lineage(raw_tables.get).fact_financials.groupBy(
        F.spark_partition_id()
    )
    partition_stats = by_partition.agg(
        F.count("order_date_utc").alias("dated"), F.sum("gross_revenue")
    ).collect()
    assert sum(row.dated for row in partition_stats) == ROW_COUNT
    assert max(row.dated for row in partition_stats) < ROW_COUNT / 20


def test_append_table_splits_hot_partition_across_write_tasks(spark, rows, tmp_path):
    partition_spec = PartitionSpec("bucket", (F.col("key") % 64).cast("string"))
    table = AppendTable(
        spark, str(tmp_path), "key bigint, value string", partition_spec
    )
    table.add("only", rows)
    assert (
        max(pq.read_metadata(file).num_rows for file in tmp_path.rglob("*.parquet"))
        < ROW_COUNT / 20
    )
    assert_same_rows(table.read().drop("bucket"), rows)


def test_semi_and_anti_joins_are_null_safe(spark):
    df = spark.createDataFrame(
        [("a", None), (None, "a"), (None, None), ("a", "a")], "x string, y string"
    )
    keys_df = spark.createDataFrame(
        [("a", None), ("a", None), (None, None)], "x string, y string"
    )
    assert_same_rows(joins.matching(df, keys_df), [("a", None), (None, None)])
    assert_same_rows(joins.matching(df, keys_df, "anti"), [(None, "a"), ("a", "a")])


def test_fact_orders_is_unchanged_when_products_exceed_broadcast_limit(
    spark, awkward_tables, monkeypatch
):
    monkeypatch.setattr(joins, "BROADCAST_LIMIT", 0)
    fact_df = star.fact_orders(spark, awkward_tables)
    assert "Broadcast" not in get_physical_plan(fact_df)
    assert_matches_sql(fact_df, awkward_tables, "fact_orders")


def test_large_key_set_is_not_broadcast(spark, rows, tmp_path):
    rows.filter("key > 0").select("value").write.parquet(f"{tmp_path}/keys")
    keys_df = spark.read.parquet(f"{tmp_path}/keys")
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "10m"}):
        for how, expected_filter in {"semi": "key > 0", "anti": "key = 0"}.items():
            result = joins.matching(rows, keys_df, how)
            assert_same_rows(result, rows.filter(expected_filter))
            assert "Broadcast" not in get_physical_plan(result)
