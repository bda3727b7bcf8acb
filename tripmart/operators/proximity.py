"""Grid-based clustering of nearby points, without pairwise comparisons."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripmart.operators.components import find_connected_components
from tripmart.operators.joins import broadcast_if_small
from tripmart.sources.scratch import materialize

# Offsets to four of a grid cell's eight neighbours; the other four are covered by symmetry.
_DIRECTIONS = ((1, 0), (0, 1), (1, 1), (1, -1))


def cluster_by_proximity(
    points_df: DataFrame,
    blocking_keys: Sequence[str],
    x_col: str,
    y_col: str,
    max_distance: int,
) -> DataFrame:
    """Add a cluster ID, `_group`, shared by points that are directly or transitively linked.

    Two points are linked if they match on `blocking_keys` (null-safe) and differ by at most
    `max_distance` in both `x_col` and `y_col`, which hold non-negative integers. Every linked point
    is returned; an unlinked one is either dropped or alone in its cluster. The input is read twice.

    The plane is divided into cells of side `max_distance`. All points in a cell are linked, so only
    cells need connecting, and each has at most eight neighbours however many points it holds.
    """
    candidates_df = materialize(
        _drop_isolated_points(points_df, blocking_keys, x_col, max_distance).selectExpr(
            "*",
            f"struct({', '.join(blocking_keys)}) AS _block",
            f"{x_col} div {max_distance} AS _i",
            f"{y_col} div {max_distance} AS _j",
            f"{x_col} % {max_distance} AS _x",
            f"{y_col} % {max_distance} AS _y",
        )
    )
    components_df = find_connected_components(
        _find_linked_cells(candidates_df), "near", "far"
    )
    return (
        candidates_df.withColumn("node", F.struct("_block", "_i", "_j"))
        .join(broadcast_if_small(components_df), "node", "left")
        .select(*points_df.columns, F.coalesce("root", "node").alias("_group"))
    )


def _drop_isolated_points(
    points_df: DataFrame, blocking_keys: Sequence[str], x_col: str, max_distance: int
) -> DataFrame:
    """Drop the many points that cannot be linked, at the cost of shuffling two hashes per point.

    Two values within `max_distance` share a bucket of twice that width on one of two staggered
    grids. A hash collision only keeps an extra candidate.
    """
    bucket_hashes = [
        F.xxhash64(
            *blocking_keys,
            F.lit(offset),
            F.expr(f"({x_col} + {offset}) div {2 * max_distance}"),
        )
        for offset in (0, max_distance)
    ]
    bucketed_df = points_df.withColumn("_slot", F.explode(F.array(*bucket_hashes)))
    shared_buckets_df = materialize(
        bucketed_df.groupBy("_slot").count().filter("count > 1").select("_slot")
    )
    return (
        bucketed_df.join(broadcast_if_small(shared_buckets_df), "_slot", "left_semi")
        .drop("_slot")
        .distinct()
    )


def _find_linked_cells(points_df: DataFrame) -> DataFrame:
    """Return pairs of adjacent cells, `near` and `far`, connected by a linked pair of points.

    Let (u, v) be a point's offset in its cell, signed by the direction from near to far. A link
    exists if some far point is at or below some near point in both u and v. One sweep along u
    with a running minimum of v checks this, over at most `max_distance` distinct values.
    """
    stack_args = ", ".join(
        f"{di}, {dj}, {is_far}" for di, dj in _DIRECTIONS for is_far in (0, 1)
    )
    cell_pair_keys = ["_block", "_i", "_j", "di", "dj"]
    return (
        points_df.selectExpr(
            "*", f"stack({2 * len(_DIRECTIONS)}, {stack_args}) AS (di, dj, far)"
        )
        .selectExpr(
            "_block",
            "_i - far * di AS _i",
            "_j - far * dj AS _j",
            "di",
            "dj",
            "di * _x AS u",
            "if(far = 0, dj * _y, NULL) AS near_v",
            "if(far = 1, dj * _y, NULL) AS far_v",
        )
        .groupBy(*cell_pair_keys, "u")
        .agg(F.max("near_v").alias("near_v"), F.min("far_v").alias("far_v"))
        .withColumn(
            "far_v",
            F.min("far_v").over(Window.partitionBy(*cell_pair_keys).orderBy("u")),
        )
        .filter("far_v <= near_v")
        .selectExpr(
            "struct(_block, _i, _j) AS near",
            "struct(_block, _i + di AS _i, _j + dj AS _j) AS far",
        )
    )
