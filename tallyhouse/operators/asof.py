"""An as-of join between two large tables that tolerates key skew on either side."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions import dates
from tallyhouse.operators.frames import union_by_name
from tallyhouse.operators.joins import skew_aware_join


def asof_join(
    df: DataFrame, versions: DataFrame, keys: Sequence[str], time: str, valid_from: str
) -> DataFrame:
    """Join each row to the latest version of its key as of ``time``. Version columns are null if none matches.

    A range join would pair every row of a key with every version of it. Instead, the distinct timestamps and
    the versions are unioned into one timeline and forward-filled. The fill runs within each week, and across
    weeks over one summary row per week, so that no window partition holds all the rows of a hot key.
    """
    value_columns = [name for name in versions.columns if name not in keys]
    version_starts = versions.select(
        *keys, F.col(valid_from).alias(time), F.struct(*value_columns).alias("asof")
    )
    timeline = (
        union_by_name([version_starts, df.select(*keys, time)])
        .groupBy(*keys, time)
        .agg(F.max("asof").alias("asof"))
        .withColumn("week", dates.period_start("week", time))
    )
    week_window = Window.partitionBy(*keys, "week").orderBy(time)
    prior_weeks_window = (
        Window.partitionBy(*keys)
        .orderBy("week")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    opening_versions = (
        timeline.groupBy(*keys, "week")
        .agg(
            F.max_by("asof", F.when(F.isnotnull("asof"), F.col(time))).alias("closing")
        )
        .select(
            *keys,
            "week",
            F.last("closing", ignorenulls=True)
            .over(prior_weeks_window)
            .alias("opening"),
        )
    )
    forward_filled = timeline.join(opening_versions, [*keys, "week"]).select(
        *keys,
        time,
        F.coalesce(F.last("asof", ignorenulls=True).over(week_window), "opening").alias(
            "asof"
        ),
    )
    return (
        skew_aware_join(df, forward_filled, [*keys, time])
        .select("*", "asof.*")
        .drop("asof")
    )
