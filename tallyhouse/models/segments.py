"""Customer segmentation by recency, frequency and monetary value (RFM)."""

from __future__ import annotations

import math

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions import money
from tallyhouse.session import materialize

_RFM_COLUMNS = ("recency_days", "frequency", "monetary")
_MAX_STARTS = 50


def customer_segments(activity: DataFrame, k: int = 5, seed: int = 1) -> DataFrame:
    """Add each customer's ``segment``: one of ``k`` clusters, numbered by descending mean spend.

    The RFM features are skewed, so they are log-transformed and standardised before k-means. There are
    fewer than ``k`` segments only if there are fewer than ``k`` distinct feature vectors.
    """
    features = _standardised_log_features(activity)
    points = materialize(
        activity.groupBy(F.array(*features).alias("point")).agg(
            F.count("*").alias("customers"), money.total("monetary").alias("spend")
        ),
        "segment-points",
    )
    num_points = points.count()
    if num_points == 0:
        return activity.withColumn("segment", F.lit(1))
    for attempt_seed in range(seed, seed + _MAX_STARTS):
        centres = _fit_cluster_centres(points, num_points, k, attempt_seed)
        clusters = points.groupBy(
            _nearest_centre_index(
                [F.col("point")[axis] for axis in range(len(_RFM_COLUMNS))], centres
            )
        )
        mean_spend = dict(clusters.agg(F.sum("spend") / F.sum("customers")).collect())
        # K-means can leave a cluster empty on small inputs. If so, retry with the next seed.
        if len(mean_spend) == min(k, num_points):
            break
    else:
        raise RuntimeError(
            f"k-means left a cluster empty in each of {_MAX_STARTS} starts"
        )
    ranked_clusters = sorted(
        mean_spend, key=lambda cluster: (-mean_spend[cluster], cluster)
    )
    return activity.withColumn(
        "segment",
        F.array_position(
            F.lit(ranked_clusters), _nearest_centre_index(features, centres)
        ).cast("int"),
    )


def _standardised_log_features(activity: DataFrame) -> list[Column]:
    log_features = [F.log1p(F.greatest(name, F.lit(0))) for name in _RFM_COLUMNS]
    # Round for reproducibility: the last digits of a distributed floating-point sum vary between runs.
    moments = activity.agg(
        *(
            F.array(F.round(F.avg(x), 8), F.round(F.stddev_pop(x), 8))
            for x in log_features
        )
    ).first()
    return [
        (x - mean) / stddev if stddev else F.lit(0.0)
        for x, (mean, stddev) in zip(log_features, moments)
    ]


def _fit_cluster_centres(
    points: DataFrame, num_points: int, k: int, seed: int
) -> list[list[float]]:
    if num_points <= k:
        return sorted(row.point for row in points.collect())
    # Random initialisation depends on partitioning and row order, so derive both from the data.
    # A million points give 20 partitions, and a billion about 600.
    partitioned = points.repartition(
        math.ceil(math.sqrt(num_points) / 50), "point"
    ).sortWithinPartitions("point")
    kmeans = KMeans(k=k, seed=seed, weightCol="customers", maxIter=40, tol=5e-3)
    model = kmeans.fit(
        partitioned.select(array_to_vector("point").alias("features"), "customers")
    )
    return sorted(centre.round(8).tolist() for centre in model.clusterCenters())


def _nearest_centre_index(
    coordinates: list[Column], centres: list[list[float]]
) -> Column:
    """Return the 1-based index of the cluster centre nearest to a point."""
    distances = F.array(
        *(sum((x - c) ** 2 for x, c in zip(coordinates, centre)) for centre in centres)
    )
    return F.array_position(distances, F.array_min(distances))
