"""Cluster tags by the shape of their average daily profile."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_size,
    avg,
    broadcast,
    col,
    collect_list,
    lit,
    nanvl,
    sort_array,
    sqrt,
    stddev_pop,
    struct,
    transform,
    zip_with,
)

from tagrhythm.functions.clock import hour_of_day
from tagrhythm.functions.numeric import TOLERANCE, snap_to_zero
from tagrhythm.sources.scratch import materialize

_HOURS = 24
# Shapes that match to this many decimal places are treated as identical.
_DECIMALS = 9
_MAX_ITERATIONS = 300
_MAX_STARTS = 5


def daily_shapes(readings: DataFrame) -> DataFrame:
    """Return each tag's 24 standardised hourly means as ``shape``, excluding incomplete or constant profiles."""
    hourly = readings.groupBy("tag_id", hour_of_day(col("wall_s")).alias("hour")).agg(
        avg("value").alias("mean")
    )
    profiles = hourly.groupBy("tag_id").agg(
        sort_array(collect_list(struct("hour", "mean")))["mean"].alias("means"),
        avg("mean").alias("center"),
        nanvl(stddev_pop("mean"), lit(0.0)).alias("scale"),
    )
    shape = transform(
        "means", lambda mean: F.round((mean - col("center")) / col("scale"), _DECIMALS)
    )
    valid_profiles = profiles.where(
        (array_size("means") == _HOURS) & (col("scale") > TOLERANCE)
    )
    return valid_profiles.select("tag_id", shape.alias("shape"))


def _euclidean_distance(left: Column, right: Column) -> Column:
    squared_diffs = zip_with(left, right, lambda a, b: F.pow(a - b, 2))
    return snap_to_zero(
        sqrt(aggregate(squared_diffs, lit(0.0), lambda acc, x: acc + x))
    )


def _assign_clusters(shapes: DataFrame, k: int, seed: int) -> DataFrame:
    """Add a k-means ``cluster`` column, retrying with a new seed in the rare case that a cluster is empty."""
    features = array_to_vector("shape")
    distinct_shapes = materialize(shapes.groupBy("shape").count(), "shapes").withColumn(
        "features", features
    )
    k = min(k, distinct_shapes.count())
    if k < 2:
        return shapes.withColumn("cluster", lit(0))
    kmeans = KMeans(
        k=k,
        weightCol="count",
        predictionCol="cluster",
        maxIter=_MAX_ITERATIONS,
        initSteps=k,
    )
    for attempt in range(_MAX_STARTS):
        model = kmeans.setSeed(seed + attempt).fit(distinct_shapes)
        if sum(size > 0 for size in model.summary.clusterSizes) == k:
            return model.transform(shapes.withColumn("features", features))
    raise RuntimeError(f"k-means left a cluster empty in each of {_MAX_STARTS} starts")


def cluster_shapes(shapes: DataFrame, k: int, seed: int) -> DataFrame:
    """Return each tag's ``cluster`` (one of at most ``k``) and its ``distance`` from the cluster centroid."""
    assignments = _assign_clusters(materialize(shapes, "shapes"), k, seed).select(
        "tag_id", "shape", "cluster"
    )
    mean_shape = array(*(avg(col("shape")[hour]) for hour in range(_HOURS)))
    centroids = assignments.groupBy("cluster").agg(mean_shape.alias("center"))
    distance = _euclidean_distance(col("shape"), col("center")).alias("distance")
    # Safe to broadcast: there are at most k centroids, regardless of the number of tags.
    return assignments.join(broadcast(centroids), "cluster").select(
        "tag_id", "cluster", distance
    )
