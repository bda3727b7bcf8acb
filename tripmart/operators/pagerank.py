"""Join-based weighted PageRank over many independent graphs at once."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.operators.joins import broadcast_if_small
from tripmart.sources.scratch import Scratch, materialize

_STEPS_PER_PASS = 12

# Teleports are routed through one virtual hub state per graph, whose `node` is a placeholder.
_STATE_KEYS = ["graph", "is_hub", "node"]


def pagerank(
    edges_df: DataFrame, damping: float = 0.85, tolerance: float = 1e-9
) -> DataFrame:
    """Compute PageRank scores, the stationary distribution of a random walk on each graph.

    `edges_df` has one row per `graph` and bigint `source` and `target`, with a positive `weight`;
    it is read several times. With probability `damping` the walk follows an edge in proportion to
    its weight. Otherwise, and always from a dangling node, it teleports to a random node of its
    graph. Returns `graph`, `node` and `score`.

    Each step is one join and one aggregation. Results are materialized after each pass of
    `_STEPS_PER_PASS` steps, until no score's relative change in a pass exceeds `tolerance`.
    """
    if not 0 <= damping < 1:
        raise ValueError("damping must be at least 0 and below 1")
    with Scratch() as scratch:
        nodes_df = scratch.store(_compute_node_outflow(edges_df, damping))
        transitions_df = scratch.store(_moves(edges_df, nodes_df, damping, scratch))
        state_df = scratch.store(
            transitions_df.groupBy(*_STATE_KEYS).agg(F.lit(1.0).alias("visits"))
        )
        while True:
            state_df = scratch.replace(state_df, _run_pass(state_df, transitions_df))
            if state_df.filter(
                f"abs(visits - before) > {tolerance} * visits"
            ).isEmpty():
                break
        raw_scores_df = scratch.store(
            state_df.filter("NOT is_hub")
            .join(broadcast_if_small(nodes_df), ["graph", "node"])
            .selectExpr("graph", "node", "visits / leaves AS steps")
        )
        totals_df = scratch.store(
            raw_scores_df.groupBy("graph").agg(F.sum("steps").alias("total"))
        )
        scores_df = raw_scores_df.join(broadcast_if_small(totals_df), "graph")
        return materialize(
            scores_df.selectExpr("graph", "node", "steps / total AS score")
        )


def _compute_node_outflow(edges_df: DataFrame, damping: float) -> DataFrame:
    """Compute each node's total outgoing weight (`outflow`) and exit probability (`leaves`)."""
    endpoints_sql = "stack(2, source, double(weight), target, 0D) AS (node, weight)"
    return (
        edges_df.selectExpr("graph", "source = target AS is_loop", endpoints_sql)
        .groupBy("graph", "node")
        .agg(
            F.sum("weight").alias("outflow"),
            F.expr("sum(if(is_loop, weight, 0)) AS looped"),
        )
        .withColumn(
            "leaves", 1 - damping * F.zeroifnull(F.try_divide("looped", "outflow"))
        )
    )


def _moves(
    edges_df: DataFrame, nodes_df: DataFrame, damping: float, scratch: Scratch
) -> DataFrame:
    """Build the transition probabilities, excluding self-loop edges to speed up convergence.

    Each hub retains half of its probability mass per step, so that the walk cannot oscillate.
    """
    graph_sizes_df = scratch.store(nodes_df.groupBy("graph").count())
    edge_transitions_df = (
        edges_df.filter("source <> target")
        .withColumnRenamed("source", "node")
        .join(broadcast_if_small(nodes_df), ["graph", "node"])
        .selectExpr(
            *("graph", "false AS is_hub", "node", "false AS to_hub", "target"),
            f"{damping}D * weight / outflow / leaves AS share",
        )
    )
    teleport_prob_sql = f"if(outflow > 0, 1 - {damping}D, 1) / leaves"
    nodes_with_size_df = nodes_df.join(broadcast_if_small(graph_sizes_df), "graph")
    return (
        edge_transitions_df.union(
            nodes_df.selectExpr(
                "graph", "false", "node", "true", "0", teleport_prob_sql
            )
        )
        .union(
            nodes_with_size_df.selectExpr(
                "graph", "true", "0", "false", "node", "0.5D / count"
            )
        )
        .union(graph_sizes_df.selectExpr("graph", "true", "0", "true", "0", "0.5D"))
    )


def _run_pass(state_df: DataFrame, transitions_df: DataFrame) -> DataFrame:
    hinted_transitions_df = broadcast_if_small(transitions_df)
    visits_df = state_df.select(*_STATE_KEYS, "visits")
    for _ in range(_STEPS_PER_PASS - 1):
        visits_df = (
            _propagate_visits(visits_df, hinted_transitions_df)
            .groupBy(*_STATE_KEYS)
            .agg(F.sum("visits").alias("visits"))
        )
    previous_df = state_df.selectExpr(*_STATE_KEYS, "0D", "visits")
    combined_df = (
        _propagate_visits(visits_df, hinted_transitions_df)
        .withColumn("before", F.lit(0.0))
        .union(previous_df)
    )
    return combined_df.groupBy(*_STATE_KEYS).agg(
        *(F.sum(name).alias(name) for name in ("visits", "before"))
    )


def _propagate_visits(visits_df: DataFrame, transitions_df: DataFrame) -> DataFrame:
    return visits_df.join(transitions_df, _STATE_KEYS).selectExpr(
        "graph", "to_hub AS is_hub", "target AS node", "visits * share AS visits"
    )
