"""K-means clustering of pickup zones by hourly demand profile."""

from __future__ import annotations

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from tripmart.sources.scratch import materialize

_HOURS = range(24)

# Iterate until no centroid moves by more than floating-point error.
_CONVERGENCE_TOLERANCE = 1e-12
_MAX_ITERATIONS = 10_000
_MAX_INIT_ATTEMPTS = 50


def demand_profiles(fact: DataFrame, min_trips: int = 20) -> DataFrame:
    """Return trip count, peak hour and hourly shares per pickup zone with at least `min_trips`."""
    return (
        fact.filter("pickup_location_id IS NOT NULL")
        .groupBy("pickup_location_id", F.hour("pickup_at").alias("hour"))
        .count()
        .groupBy("pickup_location_id")
        .agg(
            F.sum("count").alias("trip_count"),
            F.map_from_entries(F.collect_list(F.struct("hour", "count"))).alias(
                "by_hour"
            ),
        )
        .filter(F.col("trip_count") >= min_trips)
        .selectExpr(
            "pickup_location_id",
            "trip_count",
            "transform(sequence(0, 23), hour -> coalesce(by_hour[hour], 0) / trip_count) AS shares",
        )
        .withColumn(
            "peak_hour", F.expr("int(array_position(shares, array_max(shares)) - 1)")
        )
    )


def demand_clusters(
    fact: DataFrame, num_clusters: int = 4, min_trips: int = 20
) -> DataFrame:
    """Assign zones to non-empty clusters by running k-means on their profiles until convergence.

    Returns fewer than `num_clusters` only if there are fewer distinct profiles. Clusters are
    numbered from 1 by lowest zone ID. `centre_distance` is the Euclidean distance to the centroid.
    """
    profiles = materialize(demand_profiles(fact, min_trips))
    assignments, summaries = _assign_clusters(profiles, num_clusters)
    cluster_id = F.lit(None).cast("int")
    distance = F.lit(None).cast("double")
    for number, summary in enumerate(
        sorted(summaries, key=lambda row: row.first_zone), start=1
    ):
        is_member = F.col("prediction") == summary.prediction
        cluster_id = F.when(is_member, number).otherwise(cluster_id)
        distance = F.when(is_member, _distance_to(summary.centre)).otherwise(distance)
    return assignments.select(
        "pickup_location_id",
        "trip_count",
        "peak_hour",
        cluster_id.alias("cluster_id"),
        distance.alias("centre_distance"),
    )


def _assign_clusters(
    profiles: DataFrame, num_clusters: int
) -> tuple[DataFrame, list[Row]]:
    """Return the profiles with their cluster in `prediction`, and one summary row per cluster."""
    distinct_profiles = [
        row.shares
        for row in profiles.select("shares").distinct().take(num_clusters + 1)
    ]
    if len(distinct_profiles) <= num_clusters:
        centroids = F.array(
            *(F.lit(np.array(profile)) for profile in distinct_profiles)
        ).cast("array<array<double>>")
        assignments = profiles.withColumn(
            "prediction", F.array_position(centroids, F.col("shares"))
        )
        return assignments, _summarise_clusters(assignments)
    features = profiles.withColumn("features", array_to_vector("shares"))
    # K-means can leave a cluster empty, in which case retry with a different seed.
    for seed in range(_MAX_INIT_ATTEMPTS):
        model = KMeans(
            k=num_clusters,
            seed=seed,
            tol=_CONVERGENCE_TOLERANCE,
            maxIter=_MAX_ITERATIONS,
        ).fit(features)
        assignments = model.transform(features)
        summaries = _summarise_clusters(assignments)
        if len(summaries) == num_clusters:
            return assignments, summaries
    raise RuntimeError(
        f"k-means left a cluster empty in each of {_MAX_INIT_ATTEMPTS} starts"
    )


def _summarise_clusters(assignments: DataFrame) -> list[Row]:
    centroid = F.expr(
        f"array({', '.join(f'avg(shares[{hour}])' for hour in _HOURS)}) AS centre"
    )
    min_zone_id = F.min("pickup_location_id").alias("first_zone")
    return assignments.groupBy("prediction").agg(min_zone_id, centroid).collect()


def _distance_to(centroid: list[float]) -> Column:
    squared_diffs = F.zip_with(
        "shares", F.lit(np.array(centroid)), lambda a, b: (a - b) * (a - b)
    )
    return F.sqrt(F.aggregate(squared_diffs, F.lit(0.0), lambda acc, x: acc + x))
