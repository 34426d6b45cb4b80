"""Tests that models beat their baselines on a holdout period, avoid data leakage, and are deterministic."""

import re
from collections import Counter, defaultdict
from datetime import date

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tallyhouse.models import (
    anomalies,
    forecasts,
    propensity,
    recommendations,
    refunds,
    seasonal,
    segments,
)
from tallyhouse.operators.filters import reporting_slice
from tallyhouse.plans.lineage import Lineage
from tallyhouse.queries import predictions
from tallyhouse.session import materialize
from tests.support import assert_same_rows, run_sql, settings, collect_tuples

OCTOBER = date(2025, 10, 1)


def compute_roc_auc(labels, scores):
    positives = labels.sum()
    negatives = (~labels).sum()
    return (scores.rank()[labels].sum() - positives * (positives + 1) / 2) / (
        positives * negatives
    )


def compute_relative_mae(result, metric):
    pdf = result.toPandas()
    actual = pdf[f"actual_{metric}"].astype(float)
    return (pdf[f"forecast_{metric}"] - actual).abs().sum() / (
        pdf[f"baseline_{metric}"] - actual
    ).abs().sum()


def assert_between(result, column, lower_bound, upper_bound):
    assert all(
        lower_bound <= value <= upper_bound
        for (value,) in result.select(column).collect()
    )


def test_gmv_forecast_rows_match_sql(spark, any_tables):
    statement = """
        WITH platforms AS (
            SELECT platform, coalesce(sum(gmv) FILTER (order_date >= '2025-09-03'), 0) / 28 AS baseline,
                DATE '2025-10-01' + unnest(range(92))::INTEGER AS order_day
            FROM daily_sales_summary WHERE order_date BETWEEN '2024-01-01' AND '2025-09-30' GROUP BY platform)
        SELECT p.platform, order_day, coalesce(gmv, 0), baseline
        FROM platforms p LEFT JOIN daily_sales_summary d ON d.platform = p.platform AND order_date::DATE = order_day"""
    result = predictions.gmv_forecast(spark, any_tables)
    assert_same_rows(result.drop("forecast_gmv"), run_sql(any_tables, statement))
    assert_between(result, "forecast_gmv", 0, 1e9)


def test_demand_forecast_rows_match_sql(spark, any_tables):
    statement = """
        SELECT product_id, week_start,
            coalesce(sum(quantity) FILTER (date_trunc('week', order_date_utc) = week_start), 0),
            coalesce(sum(quantity) FILTER (order_date_utc::DATE BETWEEN '2025-09-08' AND '2025-11-02'), 0) / 8
        FROM (SELECT product_id, DATE '2025-11-03' + unnest(range(0, 56, 7))::INTEGER AS week_start FROM dim_products)
        LEFT JOIN fact_orders USING (product_id) GROUP BY ALL"""
    result = predictions.product_demand_forecast(spark, any_tables)
    assert_same_rows(result.drop("forecast_units"), run_sql(any_tables, statement))
    assert_between(result, "forecast_units", 0, 1e9)


def test_forecasts_beat_flat_baseline(spark, large_tables):
    assert (
        compute_relative_mae(predictions.gmv_forecast(spark, large_tables), "gmv")
        <= 0.8
    )
    assert (
        compute_relative_mae(
            predictions.product_demand_forecast(spark, large_tables), "units"
        )
        <= 0.95
    )


def test_forecast_error_is_bounded_on_sparse_history(spark, sample_tables):
    assert (
        compute_relative_mae(predictions.gmv_forecast(spark, sample_tables), "gmv")
        <= 1.2
    )
    assert (
        compute_relative_mae(
            predictions.product_demand_forecast(spark, sample_tables), "units"
        )
        <= 1.25
    )


def test_forecast_aligns_black_friday_peak_with_thanksgiving():
    history = pd.Series(100.0, pd.date_range("2024-01-01", "2025-09-30"))
    history["2024-11-29"] = 400
    forecast_dates = pd.date_range("2025-10-01", "2025-12-31")
    forecast = pd.Series(
        seasonal.forecast_daily_series(history, forecast_dates), forecast_dates
    )
    assert forecast.idxmax() == pd.Timestamp("2025-11-28") and forecast.max() > 300
    assert forecast.drop(forecast.idxmax()).between(95, 105).all()


def test_predictions_do_not_leak_data_after_cutoff(spark, sample_tables):
    tables = Lineage.from_folder(spark, sample_tables)
    weekly_cutoff = date(2025, 11, 3)
    daily_df = tables.daily_sales_summary
    for predict, full_df, history_df in (
        (
            lambda df: forecasts.forecast_gmv(
                df, date(2024, 1, 1), OCTOBER, date(2026, 1, 1)
            ).drop("actual_gmv"),
            daily_df,
            daily_df.where("order_date < '2025-10-01'"),
        ),
        (
            lambda df: forecasts.forecast_product_demand(
                df, tables.dim_products, weekly_cutoff
            ).drop("actual_units"),
            tables.fact_orders,
            reporting_slice(tables.fact_orders, end=weekly_cutoff),
        ),
        (
            lambda df: propensity.predict_repeat_purchase(df, OCTOBER).drop(
                "bought_again"
            ),
            tables.shopify_lines,
            reporting_slice(tables.shopify_lines, end=OCTOBER),
        ),
    ):
        assert sorted(predict(full_df).collect()) == sorted(
            predict(history_df.repartition(3)).collect()
        )


def test_propensity_rows_match_sql(spark, any_tables):
    statement = """
        SELECT customer_email, count(DISTINCT order_id) FILTER (order_date_utc < '2025-10-01') AS earlier,
            bool_or(order_date_utc >= '2025-10-01' AND order_date_utc < '2025-12-30')
        FROM identified_orders GROUP BY ALL HAVING earlier > 0"""
    result = predictions.repeat_purchase_propensity(spark, any_tables)
    assert_same_rows(result.drop("probability"), run_sql(any_tables, statement))
    assert_between(result, "probability", 0, 1)


def test_propensity_meets_auc_threshold_and_is_calibrated(spark, large_tables):
    pdf = predictions.repeat_purchase_propensity(spark, large_tables).toPandas()
    assert compute_roc_auc(pdf.bought_again, pdf.probability) >= 0.8
    assert pdf.probability.mean() == pytest.approx(pdf.bought_again.mean(), abs=0.1)


def test_refund_risk_rows_match_sql(spark, any_tables):
    statement = """
        SELECT order_name, count(*), bool_or(financial_status = 'refunded')
        FROM clean_shopify GROUP BY ALL HAVING min(loaded_at) >= '2025-07-01'"""
    result = predictions.refund_risk(spark, any_tables)
    assert_same_rows(result.drop("risk"), run_sql(any_tables, statement))
    assert_between(result, "risk", 0, 1)


def test_refund_risk_meets_auc_threshold_and_is_calibrated(spark, large_tables):
    pdf = predictions.refund_risk(spark, large_tables).toPandas()
    assert compute_roc_auc(pdf.refunded, pdf.risk) >= 0.62
    assert pdf.risk.mean() == pytest.approx(pdf.refunded.mean(), abs=0.01)


def test_refund_risk_ignores_payment_timestamps_and_holdout_labels(
    spark, sample_tables
):
    tables = Lineage.from_folder(spark, sample_tables)
    scored_df = predictions.refund_risk(spark, sample_tables).select(
        "order_name", "risk"
    )
    status = F.when(F.isnull("risk"), F.col("financial_status")).otherwise("refunded")
    masked_df = tables.clean_shopify.join(scored_df, "order_name", "left").withColumn(
        "financial_status", status
    )
    rescored_df = refunds.score_refund_risk(
        masked_df.drop("risk", "paid_at", "order_date_utc"),
        tables.dim_products,
        date(2025, 7, 1),
    )
    assert sorted(rescored_df.select("order_name", "risk").collect()) == sorted(
        scored_df.collect()
    )


def test_segments_cover_all_customers_and_are_ordered_by_spend(spark, any_tables):
    result = predictions.customer_segments(spark, any_tables)
    expected = run_sql(
        any_tables,
        "SELECT customer_email, recency_days, frequency, monetary FROM customer_rfm",
    )
    assert_same_rows(result.drop("segment"), expected)
    by_spend = (
        result.groupBy("segment")
        .agg(F.avg("monetary").alias("spend"))
        .orderBy(F.desc("spend"))
        .collect()
    )
    assert [row.segment for row in by_spend] == (
        [1, 2, 3, 4, 5] if expected.num_rows else []
    )


def test_segments_have_low_inertia_and_are_deterministic(spark, sample_tables):
    result = predictions.customer_segments(spark, sample_tables)
    pdf = result.toPandas()
    features = np.log1p(
        pdf[["recency_days", "frequency", "monetary"]].astype(float).clip(lower=0)
    )
    features = (features - features.mean()) / features.std(ddof=0)
    distances = (
        (features.to_numpy()[:, None] - features.groupby(pdf.segment).mean().to_numpy())
        ** 2
    ).sum(axis=2)
    assert (
        distances[pdf.index, pdf.segment - 1].sum()
        <= 0.35 * (features.to_numpy() ** 2).sum()
    )
    assert (distances.argmin(axis=1) == pdf.segment - 1).mean() >= 0.95
    assert_same_rows(
        segments.customer_segments(result.drop("segment").repartition(7)), result
    )


@pytest.mark.parametrize("distinct", [1, 3, 6])
def test_segment_count_is_capped_by_distinct_points(spark, distinct):
    rfm_df = spark.range(300).selectExpr(
        "0 AS recency_days",
        "1 AS frequency",
        f"least(id, {distinct - 1}) * 10 AS monetary",
    )
    pairs = (
        segments.customer_segments(rfm_df)
        .select("monetary", "segment")
        .distinct()
        .collect()
    )
    assert len(pairs) == distinct and {segment for _, segment in pairs} == set(
        range(1, min(distinct, 5) + 1)
    )


def test_recommendations_match_brute_force_scoring(spark, any_tables):
    categories = dict(
        collect_tuples(
            run_sql(any_tables, "SELECT product_id, category FROM dim_products")
        )
    )
    purchased = purchases(any_tables, "<")
    buyer_counts = dict.fromkeys(categories, 0.5) | Counter(
        product for products in purchased.values() for product in products
    )
    category_totals = Counter()
    for product, count in buyer_counts.items():
        category_totals[categories[product]] += count
    recommended = defaultdict(list)
    for row in sorted(predictions.product_recommendations(spark, any_tables).collect()):
        recommended[row.customer_email].append(row)
    assert recommended.keys() == purchased.keys()
    for email, rows in recommended.items():
        customer_counts = Counter(categories[product] for product in purchased[email])
        affinity = {
            c: (customer_counts[c] + 3 * n / category_totals.total())
            / (customer_counts.total() + 3)
            / n
            for c, n in category_totals.items()
        }
        scores = {
            p: affinity[categories[p]] * buyer_counts[p]
            for p in categories.keys() - purchased[email]
        }
        assert [row.position for row in rows] == list(
            range(1, len({row.product_id for row in rows}) + 1)
        )
        assert [row.score for row in rows] == pytest.approx(
            sorted(scores.values(), reverse=True)[:5]
        )
        assert [row.score for row in rows] == pytest.approx(
            [scores[row.product_id] for row in rows]
        )


def purchases(folder, comparison_op):
    statement = f"""
        SELECT customer_email, list(product_id) FROM identified_orders
        WHERE product_id IS NOT NULL AND order_date_utc {comparison_op} '2025-10-01' GROUP BY ALL"""
    return {
        email: set(products)
        for email, products in collect_tuples(run_sql(folder, statement))
    }


def test_recommendations_beat_bestseller_baseline(spark, large_tables):
    purchased = purchases(large_tables, "<")
    holdout = purchases(large_tables, ">=")
    buyer_counts = Counter(
        product for products in purchased.values() for product in products
    )
    bestsellers = sorted(
        buyer_counts, key=lambda product: (-buyer_counts[product], product)
    )
    baseline_hits = sum(
        len(
            holdout[email].intersection(
                [p for p in bestsellers if p not in purchased[email]][:5]
            )
        )
        for email in purchased.keys() & holdout.keys()
    )
    rows = predictions.product_recommendations(spark, large_tables).collect()
    assert (
        sum(row.product_id in holdout.get(row.customer_email, ()) for row in rows)
        >= 1.05 * baseline_hits
    )


def test_every_order_has_anomaly_rank_or_failed_rule(spark, any_tables):
    result = predictions.order_anomaly_scores(spark, any_tables)
    expected = run_sql(
        any_tables,
        "SELECT platform, order_id, order_date_utc, gross_sales FROM order_headers",
    )
    assert_same_rows(result.select(*expected.column_names), expected)
    pdf = result.where("failed_rule IS NULL").toPandas()
    assert list(pdf.anomaly_rank) == list(
        pdf.groupby("platform").anomaly_score.rank(method="min", ascending=False)
    )
    violations_sql = """
        SELECT platform, order_id, NULL FROM fact_orders
        WHERE coalesce(year(order_date_utc), 0) NOT IN (2024, 2025) OR product_id IS NULL OR coalesce(quantity, 0) < 1
            OR (platform = 'Shopify' AND total <> gross_sales - discount_amount + shipping + tax)
        UNION SELECT 'TikTok', order_id, NULL FROM tiktok_orders WHERE coalesce(currency, '') NOT IN ('USD', 'CAD')"""
    violations_df = result.where("failed_rule IS NOT NULL").select(
        "platform", "order_id", "anomaly_rank"
    )
    assert_same_rows(violations_df, run_sql(any_tables, violations_sql))


def test_injected_anomalies_rank_highest_with_expected_reason(spark, sample_tables):
    tables = Lineage.from_folder(spark, sample_tables)
    normal_filter = (
        "platform = 'Amazon' AND product_id IS NOT NULL AND quantity = 1 AND tax > 0"
    )
    template_df = tables.fact_orders.where(normal_filter).orderBy("order_id").limit(1)

    def scale_columns(factor, *columns):
        return {name: F.col(name) * factor for name in columns}

    injected = {
        "price": scale_columns(50, "gross_sales", "tax"),
        "quantity": scale_columns(9_000, "gross_sales", "tax", "quantity"),
        "discount": {"discount_amount": F.col("gross_sales")},
        "tax": {"tax": F.col("gross_sales")},
    }
    lines_df = tables.fact_orders
    for reason, overrides in injected.items():
        lines_df = lines_df.unionByName(
            template_df.withColumns({**overrides, "order_id": F.lit(reason)})
        )
    financials_df = tables.fact_financials
    for reason, fee_column in {
        "platform_fee": "platform_fee",
        "commission": "affiliate_commission",
    }.items():
        injected[reason] = order_df = template_df.withColumn("order_id", F.lit(reason))
        settlement_df = order_df.selectExpr(
            "order_id",
            "platform",
            "gross_sales AS gross_revenue",
            f"-gross_sales AS {fee_column}",
        )
        lines_df = lines_df.unionByName(order_df)
        financials_df = financials_df.unionByName(
            settlement_df, allowMissingColumns=True
        )
    for multiplier in (25, 2_500):
        overtaxed_df = template_df.withColumns(
            {
                "tax": F.col("gross_sales") * multiplier,
                "order_id": F.lit(f"x{multiplier}"),
            }
        )
        lines_df = lines_df.unionByName(overtaxed_df)
    scores_df = anomalies.score_order_anomalies(
        lines_df, financials_df, tables.raw("tiktok_orders"), tables.dim_products, []
    )
    outliers_df = scores_df.where("order_id LIKE 'x%'").select(
        "observed", "anomaly_rank"
    )
    assert_same_rows(outliers_df, [(2_500.0, 1), (25.0, 2)])
    detected = scores_df.where(F.col("order_id").isin(*injected)).collect()
    assert sorted((row.order_id, row.reason) for row in detected) == sorted(
        zip(injected, injected)
    )
    assert all(
        row.anomaly_rank <= 0.01 * scores_df.where("platform = 'Amazon'").count()
        for row in detected
    )


def test_anomaly_scoring_codegen_stays_within_jit_limit(
    spark, awkward_tables, monkeypatch, capsys
):
    """The JVM does not JIT-compile methods larger than 8,000 bytes, so they always run interpreted."""
    monkeypatch.setattr(
        anomalies,
        "materialize",
        lambda df, name: df.explain("codegen") or materialize(df, name),
    )
    with settings(spark, {"spark.sql.adaptive.enabled": False}):
        predictions.order_anomaly_scores(spark, awkward_tables).explain("codegen")
    assert (
        max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)))
        <= 8000
    )


def test_recommendation_partition_count_scales_with_purchases(spark, monkeypatch):
    products_df = spark.range(20).selectExpr(
        "string(id) AS product_id", "string(id % 3) AS category"
    )
    lines_df = spark.range(4000).selectExpr(
        "'Shopify' AS platform",
        "timestamp_seconds(id) AS order_date_utc",
        "string(id DIV 2) AS customer_email",
        "string(id % 20) AS product_id",
    )
    monkeypatch.setattr(recommendations, "_CANDIDATES_PER_TASK", 1200, raising=False)
    recommended_df = recommendations.recommend_products(lines_df, products_df)
    partition_sizes = Counter(
        partition_id
        for (partition_id,) in recommended_df.select(F.spark_partition_id()).collect()
    )
    assert partition_sizes.total() == 5 * 2000 and max(partition_sizes.values()) <= 600
