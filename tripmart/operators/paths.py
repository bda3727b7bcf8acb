"""All-pairs shortest paths in a weighted directed graph."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.operators.joins import broadcast_if_small
from tripmart.sources.scratch import Scratch


def find_shortest_paths(edges_df: DataFrame) -> DataFrame:
    """Find the minimum `cost` from each node to every other reachable one; fewest `hops` breaks ties.

    `edges_df` has one row per bigint `source` and `target`, no self-loops, and a non-negative
    bigint `cost`; it is read several times. Each pass extends only the paths the last one improved.
    """
    next_hops_df = broadcast_if_small(
        edges_df.selectExpr("source AS via", "target", "cost AS extra")
    )
    with Scratch() as scratch:
        paths_df = edges_df.selectExpr(
            "source", "target", "cost", "1 AS hops", "true AS is_new"
        )
        paths_df = scratch.store(paths_df)
        while not paths_df.filter("is_new").isEmpty():
            paths_df = scratch.replace(paths_df, _extend_paths(paths_df, next_hops_df))
        return scratch.keep(paths_df).drop("is_new")


def _extend_paths(paths_df: DataFrame, next_hops_df: DataFrame) -> DataFrame:
    extended_df = (
        paths_df.filter("is_new")
        .withColumnRenamed("target", "via")
        .join(next_hops_df, "via")
        .filter("source <> target")
        .selectExpr(
            "source", "target", "cost + extra AS cost", "hops + 1 AS hops", "is_new"
        )
    )
    return (
        paths_df.withColumn("is_new", F.lit(False))
        .unionByName(extended_df)
        .groupBy("source", "target")
        .agg(F.min(F.struct("cost", "hops", "is_new")).alias("chain"))
        .select("source", "target", "chain.*")
    )
