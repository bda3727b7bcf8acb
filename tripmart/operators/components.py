"""Connected components using the large-star/small-star algorithm.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (SoCC 2014). The number of passes
is logarithmic in the component size, and the number of edges never grows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.operators.joins import broadcast_if_small
from tripmart.sources.scratch import Scratch

# Large-star steps between materializations; each one further shortens the path to the root.
_HOPS_PER_PASS = 3


def find_connected_components(
    edges_df: DataFrame, src_col: str, dst_col: str
) -> DataFrame:
    """Map each `node` to `root`, the smallest node in its component. Root nodes get no row."""
    pairs_df = edges_df.select(
        F.greatest(src_col, dst_col).alias("node"),
        F.least(src_col, dst_col).alias("root"),
    )
    with Scratch() as scratch:
        graph_df = scratch.store(pairs_df.filter("node <> root").distinct())
        while not _is_star_forest(graph_df):
            min_roots_df = scratch.store(
                _get_min_roots(graph_df).withColumnRenamed("node", "root")
            )
            graph_df = scratch.replace(
                graph_df, _small_star(_large_star(graph_df, min_roots_df))
            )
            scratch.release(min_roots_df)
        return scratch.keep(graph_df)


def _get_min_roots(edges_df: DataFrame) -> DataFrame:
    return edges_df.groupBy("node").agg(F.min("root").alias("least"))


def _large_star(edges_df: DataFrame, min_roots_df: DataFrame) -> DataFrame:
    """Replace each edge's smaller endpoint with that endpoint's smallest neighbour."""
    min_roots_df = broadcast_if_small(min_roots_df)
    for _ in range(_HOPS_PER_PASS):
        edges_df = edges_df.join(min_roots_df, "root", "left").selectExpr(
            "node", "nvl(least, root) AS root"
        )
    return edges_df


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node and all its smaller neighbours to the smallest of them."""
    return (
        edges_df.join(_get_min_roots(edges_df), "node")
        .selectExpr("if(root = least, node, root) AS node", "least AS root")
        .distinct()
    )


def _is_star_forest(edges_df: DataFrame) -> bool:
    """Return whether every non-root node has exactly one edge."""
    endpoints_df = edges_df.selectExpr(
        "stack(2, node, true, root, false) AS (node, hangs)"
    )
    degrees_df = endpoints_df.groupBy("node").agg(
        F.bool_or("hangs").alias("hangs"), F.count("*").alias("n")
    )
    return degrees_df.filter("hangs AND n > 1").isEmpty()
