"""Cluster authors by their hourly activity profiles."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chattally.functions.text import all_non_empty
from chattally.functions.times import utc_hour
from chattally.sources.store import Store
from chattally.sources.tables import AppendTable
from chattally.workspace import materialize, materialize_with_metrics

_HOURS = range(24)
_SEEDS = range(10)


def build_hourly_profiles(messages: DataFrame, min_messages: int = 20) -> DataFrame:
    """Compute each regular author's ``peak_hour`` and ``profile`` (message share per UTC hour)."""
    hourly_counts = F.array(*(F.count_if(F.col("hour") == hour) for hour in _HOURS))
    peak_hour = F.array_position("per_hour", F.array_max("per_hour")) - 1
    return (
        messages.filter(all_non_empty("user_id") & F.col("sent_at").isNotNull())
        .withColumn("hour", utc_hour("sent_at"))
        .groupBy("user_id")
        .agg(F.count("*").alias("message_count"), hourly_counts.alias("per_hour"))
        .filter(F.col("message_count") >= min_messages)
        .select(
            "user_id",
            "message_count",
            peak_hour.cast("int").alias("peak_hour"),
            F.transform("per_hour", lambda count: count / F.col("message_count")).alias(
                "profile"
            ),
        )
    )


def get_mean_profile_table(store: Store) -> AppendTable:
    return store.table(
        "rhythms", "cluster_id int, user_count bigint, profile array<double>"
    )


def cluster_activity_profiles(
    messages: DataFrame, store: Store, k: int = 4
) -> DataFrame:
    """Assign each regular author a k-means ``cluster_id`` and save each cluster's mean profile."""
    users = materialize(build_hourly_profiles(messages)).withColumn(
        "vector", array_to_vector("profile")
    )
    clustered = _fit_kmeans(users, k)
    mean_profile = F.array(*(F.avg(F.col("profile")[hour]) for hour in _HOURS))
    get_mean_profile_table(store).overwrite(
        clustered.groupBy("cluster_id").agg(
            F.count("*").alias("user_count"), mean_profile.alias("profile")
        )
    )
    return clustered.select("user_id", "message_count", "peak_hour", "cluster_id")


def _fit_kmeans(users: DataFrame, k: int) -> DataFrame:
    """Fit k-means on distinct profiles weighted by user count, and assign users to clusters.

    Retries with a new seed if any cluster is empty.
    """
    profiles, metrics = materialize_with_metrics(
        users.groupBy("profile").count(), count=F.count("*")
    )
    k = min(k, metrics["count"])
    if k < 2:
        return users.withColumn("cluster_id", F.lit(0))
    kmeans = KMeans(k=k, maxIter=100, tol=1e-4, weightCol="count", solver="row")
    kmeans.setFeaturesCol("vector").setPredictionCol("cluster_id")
    for seed in _SEEDS:
        model = kmeans.setSeed(seed).fit(
            profiles.withColumn("vector", array_to_vector("profile"))
        )
        if all(model.summary.clusterSizes):
            return model.transform(users)
    raise RuntimeError(f"k-means did not find {k} non-empty clusters")
