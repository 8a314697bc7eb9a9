"""Cluster locations by the shape of their daily particle profile."""

from __future__ import annotations

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_min,
    array_position,
    avg,
    broadcast,
    col,
    collect_list,
    lit,
    log1p,
    sort_array,
    sqrt,
    struct,
    transform,
    when,
    zip_with,
)

from sensorlake.analytics.common import (
    merged_means,
    outdoor_p_1,
    partial_means,
    join_time_dimension,
)
from sensorlake.functions.clock import local_time
from sensorlake.runtime import pin, run_concurrently
from sensorlake.star import StarSchema

HOURS_PER_DAY = 24
# k-means only finds a local optimum, so run it with several seeds and keep the lowest-cost model.
_KMEANS_RUNS = 4


def build_daily_profiles(star: StarSchema) -> DataFrame:
    """Build a mean-centred `profile` of average log(1 + p_1) by local hour for each location with all 24 hours."""
    levels_df = outdoor_p_1(star).withColumn("level", log1p("p_1"))
    hourly_df = levels_df.groupBy("location_id", "time_id").agg(
        *partial_means(["level"])
    )
    with_timezone_df = join_time_dimension(hourly_df, star, "ts").join(
        star.locations.select("location_id", "timezone"), "location_id"
    )
    local_hour = F.hour(local_time(col("ts"), col("timezone")))
    profiles_df = (
        with_timezone_df.groupBy("location_id", local_hour.alias("hour"))
        .agg(*merged_means(["level"]))
        .groupBy("location_id")
        .agg(
            sort_array(collect_list(struct("hour", "mean_level")))["mean_level"].alias(
                "levels"
            )
        )
        .filter(F.size("levels") == HOURS_PER_DAY)
    )
    with_mean_df = profiles_df.withColumn(
        "mean", aggregate("levels", lit(0.0), lambda acc, x: acc + x) / HOURS_PER_DAY
    )
    return with_mean_df.select(
        "location_id",
        transform("levels", lambda level: level - col("mean")).alias("profile"),
    )


def cluster_profiles(profiles_df: DataFrame, num_clusters: int) -> DataFrame:
    """Run k-means and return each profile's amplitude, cluster and distance to the cluster centroid.

    No cluster is left empty unless there are fewer distinct profiles than clusters.
    """
    clustered_df = _assign_clusters(pin(profiles_df), num_clusters)
    mean_profile = array(*(avg(col("profile")[hour]) for hour in range(HOURS_PER_DAY)))
    # Small enough to broadcast: one row per cluster.
    centroids_df = broadcast(
        clustered_df.groupBy("cluster_no").agg(mean_profile.alias("centre"))
    )
    squared_diffs = zip_with(
        "profile", "centre", lambda value, centroid: (value - centroid) ** 2
    )
    return clustered_df.join(centroids_df, "cluster_no").select(
        "location_id",
        (array_max("profile") - array_min("profile")).alias("amplitude"),
        "cluster_no",
        sqrt(aggregate(squared_diffs, lit(0.0), lambda acc, x: acc + x)).alias(
            "centre_distance"
        ),
    )


def _assign_clusters(profiles_df: DataFrame, num_clusters: int) -> DataFrame:
    """Add `cluster_no`. Spark's k-means fails unless initialization finds k distinct profiles, so use k init steps,
    each of which finds at least one more. With k or fewer distinct profiles, each becomes its own cluster.
    """
    distinct_profiles = sorted(
        row.profile
        for row in profiles_df.select("profile").distinct().take(num_clusters + 1)
    )
    if len(distinct_profiles) <= num_clusters:
        position = array_position(
            lit(distinct_profiles).cast("array<array<double>>"), col("profile")
        )
        return profiles_df.withColumn("cluster_no", (position - 1).cast("int"))
    features_df = profiles_df.withColumn("features", array_to_vector("profile"))
    make_kmeans = partial(
        KMeans,
        predictionCol="cluster_no",
        k=num_clusters,
        initSteps=num_clusters,
        maxIter=100,
    )
    estimators = (make_kmeans(seed=seed) for seed in range(_KMEANS_RUNS))
    models = run_concurrently(
        profiles_df.sparkSession,
        *(partial(estimator.fit, features_df) for estimator in estimators),
    )
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    clustered_df = best_model.transform(features_df)
    cluster_sizes = best_model.summary.clusterSizes
    for empty_cluster_no in (
        cluster_no for cluster_no, size in enumerate(cluster_sizes) if size == 0
    ):
        clustered_df = _fill_empty_cluster(clustered_df, empty_cluster_no)
    return clustered_df


def _fill_empty_cluster(clustered_df: DataFrame, empty_cluster_no: int) -> DataFrame:
    """Reassign all copies of one profile to the empty cluster, from a cluster with several distinct profiles, if any."""
    bounds_df = clustered_df.groupBy("cluster_no").agg(
        F.min("profile").alias("lowest"), F.max("profile").alias("highest")
    )
    source_cluster = bounds_df.filter("lowest != highest").orderBy("cluster_no").first()
    if source_cluster is None:
        return clustered_df
    should_reassign = col("profile") == lit(source_cluster.highest)
    return clustered_df.withColumn(
        "cluster_no",
        when(should_reassign, empty_cluster_no).otherwise(col("cluster_no")),
    )
