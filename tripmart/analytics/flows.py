"""Zone-to-zone trip flow analytics: net inflow, PageRank and shortest travel times."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripmart.functions.times import (
    hour_start,
    month_label,
    month_start,
    seconds_between,
)
from tripmart.operators.joins import broadcast_if_small
from tripmart.operators.ordered import compute_order_statistics
from tripmart.operators.pagerank import pagerank
from tripmart.operators.paths import find_shortest_paths
from tripmart.sources.scratch import materialize


def flow_balance(fact: DataFrame) -> DataFrame:
    """Count pickups and dropoffs per zone and hour, with cumulative net inflow since midnight."""
    events = (
        F.struct(
            F.col(f"{event_type}_location_id").alias("zone_id"),
            hour_start(f"{event_type}_at").alias("hour_start"),
            F.lit(inflow).alias("inflow"),
        )
        for event_type, inflow in (("pickup", -1), ("dropoff", 1))
    )
    zone_day_window = Window.partitionBy(
        "zone_id", F.col("hour_start").cast("date")
    ).orderBy("hour_start")
    return (
        fact.select(F.inline(F.array(*events)))
        .filter("zone_id IS NOT NULL")
        .groupBy("zone_id", "hour_start")
        .agg(
            F.expr("count_if(inflow < 0) AS pickups"),
            F.expr("count_if(inflow > 0) AS dropoffs"),
            F.sum("inflow").alias("net_inflow"),
        )
        .withColumn("day_balance", F.sum("net_inflow").over(zone_day_window))
    )


def flow_rank(fact: DataFrame, damping: float = 0.85) -> DataFrame:
    """Compute each zone's monthly PageRank, with edges weighted by trip count."""
    edges = materialize(
        fact.filter("pickup_location_id IS NOT NULL")
        .groupBy(month_start("pickup_at").alias("month"), *_route_columns())
        .agg(F.count("*").alias("weight"))
        .select(month_label("month").alias("graph"), "source", "target", "weight")
    )
    endpoints_expr = (
        "stack(2, source, weight, 0L, target, 0L, weight) AS (node, leaving, coming)"
    )
    traffic = (
        edges.selectExpr("graph", endpoints_expr)
        .groupBy("graph", "node")
        .agg(F.sum("leaving").alias("departures"), F.sum("coming").alias("arrivals"))
    )
    return traffic.join(pagerank(edges, damping), ["graph", "node"]).selectExpr(
        "graph AS year_month", "node AS zone_id", "departures", "arrivals", "score"
    )


def shortest_travel_times(fact: DataFrame, min_trips: int = 3) -> DataFrame:
    """Compute the shortest direct or multi-hop travel time from each zone to every reachable zone.

    An edge (leg) is a route between two different zones with at least `min_trips` trips. Its cost
    is the lower median of their durations in seconds.
    """
    duration_counts = (
        fact.filter("pickup_location_id <> dropoff_location_id")
        .groupBy(
            *_route_columns(),
            seconds_between("pickup_at", "dropoff_at").alias("seconds"),
        )
        .count()
    )
    median_rank = {"cost": lambda n: F.ceil(n / 2)}
    edges = materialize(
        compute_order_statistics(
            duration_counts,
            ["source", "target"],
            "seconds",
            "count",
            median_rank,
            min_trips,
        )
    )
    direct_routes = broadcast_if_small(
        edges.withColumnRenamed("cost", "direct_seconds")
    )
    return (
        find_shortest_paths(edges)
        .join(direct_routes, ["source", "target"], "left")
        .selectExpr(
            "source AS from_zone_id",
            "target AS to_zone_id",
            "cost AS best_seconds",
            "hops AS legs",
            "direct_seconds",
        )
    )


def _route_columns() -> list[Column]:
    return [
        F.expr("pickup_location_id AS source"),
        F.expr("dropoff_location_id AS target"),
    ]
