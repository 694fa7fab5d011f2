"""K-means segmentation of buyers by recency, frequency and monetary value (RFM)."""

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    avg,
    greatest,
    lit,
    log1p,
    posexplode,
    stddev_pop,
    struct,
)

from orderloom.learning.linear import feature_vector
from orderloom.session import run_concurrently

# Maps each standardized feature to its source RFM column.
FEATURES = {
    "recency_z": "recency_days",
    "frequency_z": "frequency",
    "monetary_z": "monetary_usd",
}


def standardize_buyers(buyers: DataFrame) -> DataFrame:
    """Log-transform each RFM metric and convert it to a z-score. A constant metric becomes 0."""
    log_cols = {
        name: log1p(greatest(F.col(metric).cast("double"), lit(0.0)))
        for name, metric in FEATURES.items()
    }
    stats = buyers.agg(
        *[
            struct(avg(col), stddev_pop(col), F.min(col) < F.max(col))
            for col in log_cols.values()
        ]
    )
    z_scores = [
        ((col - mean) / stddev if has_variance else lit(0.0)).alias(name)
        for (name, col), (mean, stddev, has_variance) in zip(
            log_cols.items(), stats.first(), strict=True
        )
    ]
    return buyers.select("customer_id", *z_scores)


def fit_centroids(
    standardized: DataFrame, n_segments: int = 5, n_runs: int = 3
) -> DataFrame:
    """Return each ``segment``'s centroid from the lowest-cost k-means run, numbered by ascending monetary value.

    If there are at most ``n_segments`` distinct feature vectors, each becomes a centroid.
    """
    points = standardized.select(
        feature_vector([F.col(name) for name in FEATURES]).alias("features")
    )
    centroids = [
        row.features.toArray() for row in points.distinct().take(n_segments + 1)
    ]
    if len(centroids) > n_segments:
        fit_jobs = [
            partial(KMeans(k=n_segments, seed=seed, maxIter=25, tol=5e-3).fit, points)
            for seed in range(n_runs)
        ]
        best_model = min(
            run_concurrently(points.sparkSession, *fit_jobs),
            key=lambda model: model.summary.trainingCost,
        )
        centroids = best_model.clusterCenters()
    centroids = sorted(
        (centroid.tolist() for centroid in centroids),
        key=lambda centroid: centroid[::-1],
    )
    exploded = posexplode(lit(centroids).cast("array<array<double>>")).alias(
        "segment", "centre"
    )
    coordinates = [
        F.col("centre")[index].alias(name) for index, name in enumerate(FEATURES)
    ]
    centroids_df = points.sparkSession.range(1, numPartitions=1).select(exploded)
    return centroids_df.select(F.col("segment").cast("long"), *coordinates)


def assign_segments(standardized: DataFrame, centroids: DataFrame) -> DataFrame:
    """Add the ``segment`` of the nearest centroid. ``centroids`` must be small enough to collect to the driver."""
    distances = [
        struct(
            sum((F.col(name) - centroid[name]) ** 2 for name in FEATURES),
            lit(centroid.segment).cast("long"),
        )
        for centroid in centroids.collect()
    ]
    nearest = array_min(
        array(*distances).cast("array<struct<distance: double, segment: bigint>>")
    )
    return standardized.withColumn("segment", nearest["segment"])
