"""Deterministic stratified sampling with exact sample sizes."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions import dates
from tallyhouse.operators.skew import compute_block_offsets
from tallyhouse.session import materialize

_BLOCK_BITS = 12


def order_audit_sample(
    headers: DataFrame,
    seed: int,
    fraction: Decimal = Decimal("0.01"),
    min_sample_size: int = 5,
) -> DataFrame:
    """Sample ``fraction`` of the orders per platform and month, rounded up.

    Each stratum contributes at least ``min_sample_size`` orders, or all of them if it has fewer.
    Orders are hashed on the seed, platform and order ID, and the lowest hashes are selected. The hash's
    leading bits partition a stratum into blocks; only blocks containing sampled orders are ranked, each
    independently. ``weight`` is the number of orders that each sampled order represents.
    """
    month = dates.period_label("month", dates.to_utc_date())
    order_hash = F.xxhash64(F.lit(seed), "platform", "order_id")
    orders = materialize(
        headers.select(
            F.struct("platform", month.alias("order_month")).alias("stratum"),
            F.shiftright(order_hash, 64 - _BLOCK_BITS).alias("block"),
            order_hash.alias("ticket"),
            "order_id",
            "gross_sales",
        ),
        "sample-tickets",
    )
    stratum_size = F.col("group_weight")
    selected_blocks = (
        compute_block_offsets(orders, ["stratum"], F.lit(1))
        .withColumn(
            "quota",
            F.least(
                stratum_size,
                F.greatest(
                    F.ceil(stratum_size * fraction).cast("bigint"),
                    F.lit(min_sample_size),
                ),
            ),
        )
        .filter("block_offset < quota")
    )
    rank_in_block = F.row_number().over(
        Window.partitionBy("stratum", "block").orderBy("ticket", "order_id")
    )
    sampled_orders = (
        orders.join(selected_blocks, ["stratum", "block"])
        .withColumn("draw", (F.col("block_offset") + rank_in_block).cast("int"))
        .filter("draw <= quota")
    )
    return sampled_orders.select(
        "stratum.platform",
        "stratum.order_month",
        "draw",
        "order_id",
        "gross_sales",
        stratum_size.alias("stratum_orders"),
        (stratum_size / F.col("quota")).alias("weight"),
    )
