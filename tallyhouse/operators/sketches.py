"""Approximate aggregates based on mergeable sketches whose size is independent of the row count."""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions import dates
from tallyhouse.operators.filters import identified_orders
from tallyhouse.operators.frames import drop_null_rows, union_by_name, top_per_group

_SKETCH_COLUMNS = ("customers", "unique_orders")
# A task merges and prunes its buffered counters once their number exceeds this multiple of the capacity.
_MERGE_THRESHOLD = 16


def daily_customer_sketches(lines: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Count known customers' order lines per day and build HyperLogLog sketches of their emails and order IDs.

    The default ``lg_config_k`` uses about 8 KB per sketch and has a standard error below 1%.
    """
    grouped_by_day = identified_orders(lines).groupBy(
        dates.to_utc_date().alias("order_day")
    )
    return grouped_by_day.agg(
        F.count("*").alias("line_count"),
        F.hll_sketch_agg("customer_email", lg_config_k).alias("customers"),
        F.hll_sketch_agg("order_id", lg_config_k).alias("unique_orders"),
    )


def merge_daily_sketches(sketches: DataFrame) -> DataFrame:
    """Merge sketches for the same day, such as those from different loads, into one row per day."""
    return sketches.groupBy("order_day").agg(
        F.sum("line_count").alias("line_count"),
        *(F.hll_union_agg(name).alias(name) for name in _SKETCH_COLUMNS),
    )


def active_customers(
    sketches: DataFrame, grains: Sequence[str] = ("month", "quarter", "total")
) -> DataFrame:
    """Estimate distinct customers and orders per period from daily sketches. Pre-filter for a custom date range."""
    periods = sketches.select("*", dates.explode_periods(grains, "order_day")).groupBy(
        "grain", "period"
    )
    return periods.agg(
        F.sum("line_count").alias("line_count"),
        *(
            F.hll_sketch_estimate(F.hll_union_agg(name)).alias(name)
            for name in _SKETCH_COLUMNS
        ),
    )


def order_value_quantiles(
    headers: DataFrame,
    percentiles: Sequence[int] = (50, 90, 99),
    grains: Sequence[str] = ("month", "total"),
    accuracy: int = 2_000,
) -> DataFrame:
    """Estimate order total percentiles per platform and period, with relative rank error at most ``1 / accuracy``."""
    orders = drop_null_rows(headers, "order_date_utc", "total")
    periods = orders.select(
        "platform", "total", dates.explode_periods(grains, dates.to_utc_date())
    )
    summaries = periods.groupBy("platform", "grain", "period").agg(
        F.count("*").alias("order_count"),
        F.percentile_approx(
            "total", [percentile / 100 for percentile in percentiles], accuracy
        ).alias("totals"),
    )
    quantiles = [
        F.col("totals")[index].alias(f"p{percentile}")
        for index, percentile in enumerate(percentiles)
    ]
    return summaries.select("platform", "period", "order_count", *quantiles)


def heavy_hitters(
    dimensions: Mapping[str, DataFrame], k: int = 10, capacity: int = 4_096
) -> DataFrame:
    """Estimate the ``k`` most frequent non-blank values of each named single-column DataFrame.

    Each task reduces its rows to a Misra-Gries summary of ``capacity`` values, and only the summaries are shuffled.
    Estimates never overcount, and undercount by at most ``1 / capacity`` of the dimension's rows.
    """
    summaries = union_by_name(
        _misra_gries_summary(df, capacity).withColumn("dimension", F.lit(name))
        for name, df in dimensions.items()
    )
    estimates = summaries.groupBy("dimension", "key_value").agg(
        F.sum("seen").alias("estimated_rows")
    )
    # The null key holds the total row count, so it always ranks first in its dimension. Take k + 1 to allow for it.
    top_values = top_per_group(
        estimates, ["dimension"], [F.desc("estimated_rows"), "key_value"], k + 1
    )
    return top_values.selectExpr(
        "dimension",
        "position - 1 AS position",
        "key_value",
        "estimated_rows",
        "max(estimated_rows) OVER (PARTITION BY dimension) AS total_rows",
    ).filter("position > 0")


def _misra_gries_summary(df: DataFrame, capacity: int) -> DataFrame:
    """Return each partition's frequent values with their counts while tracked, plus its row count under a null key."""

    def merge_summaries(summaries: list[pa.Table]) -> pa.Table:
        """Sum the counters (``credit``), keep the top ``capacity``, and decrement them by the largest evicted one."""
        grouped = pa.concat_tables(summaries).group_by("key_value", use_threads=False)
        ranked = grouped.aggregate([("seen", "sum"), ("credit", "sum")]).sort_by(
            [("credit_sum", "descending")]
        )
        decrement = ranked["credit_sum"][capacity] if len(ranked) > capacity else 0
        top_values = ranked[:capacity]
        counters = pc.subtract(top_values["credit_sum"], decrement)
        return pa.table(
            {
                "key_value": top_values["key_value"],
                "seen": top_values["seen_sum"],
                "credit": counters,
            }
        )

    def summarize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        row_count, summaries = 0, []
        for batch in batches:
            row_count += len(batch)
            distinct_values, counts = batch["key_value"].value_counts().flatten()
            summaries.append(
                pa.table(
                    {"key_value": distinct_values, "seen": counts, "credit": counts}
                )
            )
            if sum(map(len, summaries)) > _MERGE_THRESHOLD * capacity:
                summaries = [merge_summaries(summaries)]
        if row_count:
            summary = merge_summaries(summaries).drop_columns("credit")
            yield from summary.to_batches()
            yield pa.RecordBatch.from_pylist([{"seen": row_count}], summary.schema)

    return (
        df.toDF("key_value")
        .filter("key_value != ''")
        .mapInArrow(summarize_partition, "key_value string, seen bigint")
    )
