"""Tests that sketch estimates stay within their error bounds and samples have the exact expected size."""

import math
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import date

import pytest
from pyspark.sql import functions as F

from tallyhouse.incremental.sketches import DailyCustomerSketches
from tallyhouse.operators.sampling import order_audit_sample
from tallyhouse.operators.sketches import active_customers, heavy_hitters
from tallyhouse.plans.lineage import Lineage
from tallyhouse.queries import estimates
from tests.support import assert_same_rows, run_sql, settings, collect_tuples


@pytest.fixture(params=["large", "awkward", "empty"])
def tables(request):
    return request.getfixturevalue(f"{request.param}_tables")


def test_active_customers(spark, tables):
    statement = """
        SELECT period, count(*), count(DISTINCT customer_email), count(DISTINCT order_id)
        FROM identified_orders, unnest([
            strftime(order_date_utc, '%Y-%m'), year(order_date_utc) || '-Q' || quarter(order_date_utc), 'all'
        ]) AS periods (period)
        GROUP BY period"""
    exact = {
        period: counts for period, *counts in collect_tuples(run_sql(tables, statement))
    }
    rows = estimates.approx_active_customers(spark, tables).collect()
    assert sorted(row.period for row in rows) == sorted(exact)
    for row in rows:
        assert row.line_count == exact[row.period][0]
        assert [row.customers, row.unique_orders] == pytest.approx(
            exact[row.period][1:], rel=0.04, abs=1
        )


def test_incremental_sketches_match_full_rebuild_within_tolerance(
    spark, sample_tables, tmp_path
):
    store = DailyCustomerSketches(spark, str(tmp_path))
    store.backfill(
        Lineage.from_folder(spark, sample_tables).raw,
        [date(2024, 12, 1), date(2025, 7, 1)],
    )
    assert store.read().groupBy("order_day").count().filter("count > 1").isEmpty()
    merged = sorted(active_customers(store.read()).collect())
    rebuilt = sorted(estimates.approx_active_customers(spark, sample_tables).collect())
    for row, expected in zip(merged, rebuilt, strict=True):
        assert row[:3] == expected[:3] and row[3:] == pytest.approx(
            expected[3:], rel=0.02
        )


def test_order_value_quantiles(spark, tables):
    statement = """
        SELECT platform, period, list(total ORDER BY total)
        FROM order_headers, unnest([strftime(order_date_utc, '%Y-%m'), 'all']) AS periods (period)
        WHERE order_date_utc IS NOT NULL AND total IS NOT NULL
        GROUP BY ALL"""
    exact = {
        (platform, period): totals
        for platform, period, totals in collect_tuples(run_sql(tables, statement))
    }
    rows = estimates.approx_order_value_quantiles(spark, tables).collect()
    assert sorted(row[:2] for row in rows) == sorted(exact)
    for platform, period, count, *values in rows:
        totals, tolerance = exact[platform, period], 0.002 * count + 1
        assert count == len(totals)
        for quantile, value in zip((0.5, 0.9, 0.99), values):
            min_rank = bisect_left(totals, value) + 1
            max_rank = bisect_right(totals, value)
            assert (
                min_rank <= max_rank
                and min_rank - tolerance <= quantile * count <= max_rank + tolerance
            )


def assert_heavy_hitters(rows, exact, max_error):
    assert [row.position for row in rows] == list(range(1, min(10, len(exact)) + 1))
    assert [row.estimated_rows for row in rows] == sorted(
        (row.estimated_rows for row in rows), reverse=True
    )
    max_omitted_count = max(
        (exact[value] for value in exact.keys() - {row.key_value for row in rows}),
        default=0,
    )
    for row in rows:
        assert row.total_rows == exact.total()
        assert (
            0 <= exact[row.key_value] - row.estimated_rows <= max_error * row.total_rows
        )
        assert max_omitted_count - exact[row.key_value] <= max_error * row.total_rows


def test_heavy_hitters(spark, tables):
    rows = sorted(estimates.approx_heavy_hitters(spark, tables).collect())
    for dimension, column, table in (
        ("customer", "email", "shopify_orders"),
        ("sku", "sku", "amazon_settlement"),
        ("creator", "affiliate_creator", "tiktok_orders"),
    ):
        exact = run_sql(
            tables,
            f"SELECT {column}, count(*) FROM {table} WHERE {column} <> '' GROUP BY ALL",
        )
        assert_heavy_hitters(
            [row for row in rows if row.dimension == dimension],
            Counter(dict(collect_tuples(exact))),
            0.0005,
        )


@pytest.mark.parametrize(
    "value",
    [
        "CASE WHEN id % 3 = 0 THEN 0 WHEN id > 20000 AND id % 5 = 0 THEN 1 ELSE id END",
        "id",
        "7",
    ],
)
def test_heavy_hitters_when_cardinality_exceeds_capacity(spark, value):
    values_df = spark.range(0, 30_000, numPartitions=3).select(
        F.expr(value).cast("string")
    )
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 500}):
        rows = sorted(heavy_hitters({"number": values_df}, capacity=50).collect())
    assert_heavy_hitters(
        rows, Counter(value for (value,) in values_df.collect()), 1 / 50
    )


def test_audit_sample_has_exact_sizes_and_no_bias_by_id(spark, tables):
    statement = """
        SELECT platform, strftime(order_date_utc, '%Y-%m'), list(order_id ORDER BY order_id)
        FROM order_headers GROUP BY ALL"""
    strata = {
        (platform, month): ids
        for platform, month, ids in collect_tuples(run_sql(tables, statement))
    }
    samples_by_stratum = defaultdict(list)
    in_first_half = []
    for row in estimates.order_audit_sample(spark, tables).collect():
        samples_by_stratum[row.platform, row.order_month].append(row)
    assert samples_by_stratum.keys() == strata.keys()
    for stratum, rows in samples_by_stratum.items():
        ids = strata[stratum]
        sample_size = min(len(ids), max(5, math.ceil(len(ids) / 100)))
        assert sorted(row.draw for row in rows) == list(range(1, sample_size + 1))
        assert len({row.order_id for row in rows} & set(ids)) == sample_size
        assert {(row.stratum_orders, row.weight) for row in rows} == {
            (len(ids), len(ids) / sample_size)
        }
        in_first_half += [row.order_id < ids[len(ids) // 2] for row in rows]
    if len(in_first_half) >= 1_000:
        assert sum(in_first_half) / len(in_first_half) == pytest.approx(0.5, abs=0.06)


def test_audit_sample_depends_on_seed_not_partitioning(spark, sample_tables):
    headers_df = Lineage.from_folder(spark, sample_tables).order_headers
    sample = collect_tuples(order_audit_sample(headers_df, seed=5))
    assert_same_rows(
        order_audit_sample(
            headers_df.repartition(5).sortWithinPartitions("total"), seed=5
        ),
        sample,
    )
    assert (
        len(set(sample) & set(collect_tuples(order_audit_sample(headers_df, seed=6))))
        < len(sample) / 5
    )
