"""An exact self-join of sets under Jaccard distance, using recursive Voronoi partitioning.

Each region has two join sides: *residents* (query points) and *partners* (candidate matches).
Initially every point is on both sides. Pivots split a region into cells. A resident is assigned to
the cell of its nearest pivot, and a partner is replicated to every cell whose window contains it.
The triangle inequality rules out matches in other cells. Each ordered pair is therefore evaluated
in at most one region.

The triangle inequality also guarantees that all points within half the radius of a pivot match each
other. This *core* is resolved by aggregation, so dense clusters of near-duplicates need no pairwise
comparisons.

Cells too large for one task are split recursively as long as they keep shrinking. Each cell is then
joined exactly, in bounded tiles if necessary. Tasks return match counts and spanning edges rather
than all matching pairs.

See Jacox and Samet, "Metric Space Similarity Joins" (TODS 2008), and Das Sarma et al.,
"ClusterJoin" (VLDB 2014).
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from fractions import Fraction
from functools import reduce
from itertools import batched, count, groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripmart.llm.tasks import (
    ddl_to_arrow_schema,
    map_batches,
    to_record_batch,
    iter_tuples,
)
from tripmart.operators.joins import broadcast_if_small
from tripmart.sources.scratch import Scratch

_PIVOT_CANDIDATES = 16
# A cell is split again only if it retains at most this fraction of its parent's partner load.
_SHRINKAGE = 0.75
# Minimum load per point, in elements. This also bounds the number of points in a tile.
_LEAST_LOAD = 256
# Tolerance that widens windows and narrows cores by more than any floating-point error.
_SLACK = 1e-9
_MATRIX_CELLS = 2_000_000


class Point(NamedTuple):
    point: int
    weight: int
    resident: bool
    partner: bool
    elements: np.ndarray


def metric_join(
    points_df: DataFrame,
    regions_df: DataFrame,
    threshold: Fraction,
    tile_load: int,
    scratch: Scratch,
) -> DataFrame:
    """Self-join each region on a Jaccard similarity of at least `threshold`.

    `points_df` has `point`, `elements` (distinct longs) and `weight`. `regions_df` assigns each
    `point` to one `region` and gives its element count as `size`. A task holds about `tile_load`
    elements per join side.

    Returns rows of `point`, `reach` and `neighbour`. A point's `reach` values sum to the total
    weight of its matches, including itself. The edges to `neighbour` span each connected component.
    The result reads from `scratch`.
    """
    radius = float(1 - threshold)
    pending_df = regions_df.select(
        F.col("region").cast("string"),
        "point",
        F.greatest("size", F.lit(_LEAST_LOAD)).alias("load"),
        F.lit(True).alias("resident"),
        F.lit(True).alias("partner"),
    )
    pending_df = pending_df.join(
        broadcast_if_small(scratch.store(_compute_region_loads(pending_df))), "region"
    )
    core_dfs, leaf_dfs = [], []
    for depth in count():
        cells_df = scratch.store(
            _partition_regions(pending_df, points_df, radius, tile_load, depth)
        )
        core_dfs.append(cells_df.filter("core"))
        non_core_df = cells_df.filter("NOT core")
        loads_df = scratch.store(_compute_region_loads(non_core_df, "parent_load"))
        has_shrunk = F.col("partner_load") <= _SHRINKAGE * F.col("parent_load")
        should_split = has_shrunk & (
            F.least("resident_load", "partner_load") > tile_load
        )
        assignments_df = non_core_df.drop("parent_load", "weight").join(
            broadcast_if_small(loads_df), "region"
        )
        leaf_dfs.append(assignments_df.filter(~should_split))
        pending_df = assignments_df.filter(should_split)
        if loads_df.filter(should_split).isEmpty():
            break
    joined_df = _join_tiles(
        reduce(DataFrame.unionByName, leaf_dfs), points_df, threshold, tile_load
    )
    return scratch.store(
        joined_df.unionByName(
            _link_cores(reduce(DataFrame.unionByName, core_dfs), scratch)
        )
    )


def _compute_region_loads(
    assignments_df: DataFrame, *passthrough_cols: str
) -> DataFrame:
    """Sum the resident and partner loads per region, dropping regions with an empty side."""
    load_aggs = [
        F.sum(F.when(F.col(side), F.col("load"))).alias(f"{side}_load")
        for side in ("resident", "partner")
    ]
    return assignments_df.groupBy("region", *passthrough_cols).agg(*load_aggs).dropna()


def _block(blocks: Column) -> Column:
    return F.pmod(F.xxhash64("point"), blocks)


def _block_indices(blocks: Column) -> Column:
    return F.sequence(F.lit(0).cast("long"), blocks - 1)


def _partition_regions(
    assignments_df: DataFrame,
    points_df: DataFrame,
    radius: float,
    tile_load: int,
    depth: int,
) -> DataFrame:
    """Assign points to cells, replicating each region's pivot candidates to all of its slices."""
    num_slices = F.ceil(
        (F.col("resident_load") + F.col("partner_load")) / (2 * tile_load)
    )
    sample_window = Window.partitionBy("region").orderBy(
        F.xxhash64("point", F.lit(depth)), "point"
    )
    candidates_df = (
        assignments_df.filter("resident")
        .withColumn("draw", F.row_number().over(sample_window))
        .filter(F.col("draw") <= _PIVOT_CANDIDATES)
        # Cap the sample at about sqrt(resident count), since small regions gain nothing from more.
        .filter("draw = 1 OR draw * draw * load <= resident_load")
        .withColumns({"resident": F.lit(False), "partner": F.lit(False)})
        .withColumn("part", F.explode(_block_indices(num_slices)))
        .drop("draw")
    )
    return _map_region_parts(
        assignments_df.withColumn("part", _block(num_slices)).unionByName(
            candidates_df
        ),
        points_df,
        lambda region, load, members: _assign_cells(region, load, members, radius),
        "region string, core boolean, point long, weight long, load long, "
        "resident boolean, partner boolean, parent_load long",
    )


def _assign_cells(
    region: str, parent_load: int, members: list[Point], radius: float
) -> Iterator[tuple]:
    """Yield cell assignments for one slice. Members on neither join side are pivot candidates."""
    candidates = [m.elements for m in members if not (m.resident or m.partner)]
    members = [m for m in members if m.resident or m.partner]
    if not members:
        return
    # Unrelated texts are at distance 1 from every pivot and would be replicated to every window.
    # Cap cells at `cell_radius` and assign points outside all cells to a separate region.
    cell_radius = min(2 * radius, 0.5)
    distances = _jaccard_distances(
        [m.elements for m in members], _compute_pivots(candidates, cell_radius)
    )
    nearest_pivot = distances.argmin(axis=1)
    min_distance = distances.min(axis=1)
    is_resident = np.array([m.resident for m in members])
    is_partner = np.array([m.partner for m in members])

    cells = [
        (
            "beyond",
            False,
            min_distance > cell_radius,
            min_distance > cell_radius - radius - _SLACK,
        )
    ]
    for pivot, distance in enumerate(distances.T):
        in_cell = (nearest_pivot == pivot) & (min_distance <= cell_radius)
        in_window = (
            distance
            <= np.minimum(min_distance + 2 * radius, cell_radius + radius) + _SLACK
        )
        in_core = distance <= radius / 2 - _SLACK
        near_core = in_window & ~in_core & (distance <= 1.5 * radius + _SLACK)
        cells += [
            (f"{pivot}core", True, in_cell & in_core, in_core),
            (f"{pivot}inner", False, in_cell & in_core, near_core),
            (f"{pivot}outer", False, in_cell & ~in_core, in_window),
        ]
    for name, is_core, resident_mask, partner_mask in cells:
        resident_mask = resident_mask & is_resident
        partner_mask = partner_mask & is_partner
        for i in np.flatnonzero(resident_mask | partner_mask):
            member = members[i]
            side_flags = (bool(resident_mask[i]), bool(partner_mask[i]))
            point_load = max(len(member.elements), _LEAST_LOAD)
            yield f"{region}/{name}", is_core, member.point, member.weight, point_load, *side_flags, parent_load


def _compute_pivots(
    candidates: list[np.ndarray], cell_radius: float
) -> list[np.ndarray]:
    """Cluster the candidates and build one pivot per cluster by majority vote on its elements.

    A majority pivot is closer to a cluster of near-duplicates than any single member is, so more
    points fall in its core.
    """
    if len(candidates) == 1:
        return candidates
    is_close = _jaccard_distances(candidates, candidates) <= cell_radius
    unassigned = np.ones(len(candidates), bool)
    pivots = []
    while unassigned.any():
        cluster = np.flatnonzero(is_close[unassigned.argmax()] & unassigned)
        unassigned[cluster] = False
        cluster_elements = np.concatenate([candidates[i] for i in cluster])
        elements, counts = np.unique(cluster_elements, return_counts=True)
        pivots.append(elements[2 * counts > len(cluster)])
    return pivots


def _link_cores(cores_df: DataFrame, scratch: Scratch) -> DataFrame:
    """Link all points in each core by aggregation, without pairwise comparisons."""
    core_stats_df = cores_df.groupBy("region").agg(
        F.sum(F.col("weight") * F.col("partner").cast("long")).alias("core_weight"),
        F.min("point").alias("neighbour"),
    )
    return cores_df.join(
        broadcast_if_small(scratch.store(core_stats_df)), "region"
    ).selectExpr("point", "if(resident, core_weight, 0) AS reach", "neighbour")


def _join_tiles(
    assignments_df: DataFrame, points_df: DataFrame, threshold: Fraction, tile_load: int
) -> DataFrame:
    """Join each region as a tile grid, replicating residents by row and partners by column."""
    num_rows, num_columns = (
        F.ceil(F.col(f"{side}_load") / tile_load) for side in ("resident", "partner")
    )
    row = _block(num_rows)
    column = _block(num_columns)
    empty_array = F.array().cast("array<long>")
    row_tiles = F.transform(
        _block_indices(num_columns), lambda j: row * num_columns + j
    )
    column_tiles = F.transform(
        _block_indices(num_rows), lambda i: i * num_columns + column
    )
    tile_ids = F.array_union(
        F.when(F.col("resident"), row_tiles).otherwise(empty_array),
        F.when(F.col("partner"), column_tiles).otherwise(empty_array),
    )
    tiled_df = assignments_df.withColumn("part", F.explode(tile_ids)).withColumns(
        {
            "resident": F.col("resident")
            & (F.floor(F.col("part") / num_columns) == row),
            "partner": F.col("partner") & (F.col("part") % num_columns == column),
        }
    )
    return _map_region_parts(
        tiled_df,
        points_df,
        lambda _region, _load, members: _join_tile(members, threshold),
        "point long, reach long, neighbour long",
    )


def _join_tile(members: list[Point], threshold: Fraction) -> Iterator[tuple]:
    residents = [m for m in members if m.resident]
    partners = [m for m in members if m.partner]
    if not residents or not partners:
        return
    intersection_sizes, union_sizes = _intersection_and_union_sizes(
        [m.elements for m in residents], [m.elements for m in partners]
    )
    is_match = (
        intersection_sizes * threshold.denominator >= union_sizes * threshold.numerator
    )
    match_weights = is_match @ np.array([m.weight for m in partners])

    # Find connected components by propagating the minimum point id until convergence.
    left_labels, right_labels = (
        np.array([m.point for m in side]) for side in (residents, partners)
    )
    while True:
        right_labels = np.minimum(
            right_labels,
            np.where(is_match, left_labels[:, None], right_labels).min(axis=0),
        )
        new_labels = np.minimum(
            left_labels,
            np.where(is_match, right_labels, left_labels[:, None]).min(axis=1),
        )
        if np.array_equal(new_labels, left_labels):
            break
        left_labels = new_labels
    for member, weight, component_id in zip(
        residents, match_weights.tolist(), left_labels.tolist()
    ):
        if weight:
            yield member.point, weight, component_id
    for member, component_id in zip(partners, right_labels.tolist()):
        if component_id != member.point:
            yield member.point, 0, component_id


def _jaccard_distances(
    left: Sequence[np.ndarray], right: Sequence[np.ndarray]
) -> np.ndarray:
    intersection_sizes, union_sizes = _intersection_and_union_sizes(left, right)
    return 1 - intersection_sizes / union_sizes


def _intersection_and_union_sizes(
    left: Sequence[np.ndarray], right: Sequence[np.ndarray]
) -> tuple[np.ndarray, np.ndarray]:
    """Compute intersection and union sizes by multiplying indicator matrices of shared elements."""
    sizes = np.array([len(elements) for elements in (*left, *right)])
    set_idx = np.repeat(np.arange(len(sizes)), sizes)
    vocabulary, element_idx = np.unique(
        np.concatenate([*left, *right]), return_inverse=True
    )
    is_present = np.zeros((2, len(vocabulary)), bool)
    is_present[(set_idx >= len(left)).astype(int), element_idx] = True
    is_shared = is_present[0] & is_present[1]
    set_idx = set_idx[is_shared[element_idx]]
    column_idx = (np.cumsum(is_shared) - 1)[element_idx[is_shared[element_idx]]]

    intersection_sizes = np.zeros((len(left), len(right)), np.int64)
    num_columns = int(is_shared.sum())
    chunk_size = max(1, _MATRIX_CELLS // len(sizes))
    for start in range(0, num_columns, chunk_size):
        in_chunk = (column_idx >= start) & (column_idx < start + chunk_size)
        matrix = np.zeros(
            (len(sizes), min(chunk_size, num_columns - start)), np.float32
        )
        matrix[set_idx[in_chunk], column_idx[in_chunk] - start] = 1
        intersection_sizes += (matrix[: len(left)] @ matrix[len(left) :].T).astype(
            np.int64
        )
    return (
        intersection_sizes,
        sizes[: len(left), None] + sizes[len(left) :] - intersection_sizes,
    )


def _map_region_parts(
    assignments_df: DataFrame,
    points_df: DataFrame,
    func: Callable[[str, int, list[Point]], Iterable[tuple]],
    output_ddl: str,
) -> DataFrame:
    """Join in the element sets and apply `func` to each (region, part) group, sorted by point id.

    Most groups are small, so they are streamed in one sorted pass to avoid a UDF call per group.
    """
    schema = ddl_to_arrow_schema(output_ddl)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        results = (
            result
            for (region, _, load), rows in groupby(
                iter_tuples(batches), lambda row: row[:3]
            )
            for result in func(region, load, [Point(*row[3:]) for row in rows])
        )
        for rows in batched(results, 10_000):
            yield to_record_batch(rows, schema)

    sorted_df = (
        points_df.join(broadcast_if_small(assignments_df), "point")
        .select("region", "part", "partner_load", *Point._fields)
        .repartition("region", "part")
        .sortWithinPartitions("region", "part", "point")
    )
    return map_batches(sorted_df, process_partition, output_ddl)
