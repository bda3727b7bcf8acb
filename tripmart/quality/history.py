"""Integrity checks for a stored SCD Type 2 history table."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripmart.operators.ordered import SLICE_COLUMN, with_range_slices
from tripmart.quality.suite import IS_OPEN_VERSION

# Compare a version's `valid_to` with `next_from`, the start of the next version, if any.
_OVERLAP_FLAG_SQL = (
    "int(next_from IS NOT NULL AND coalesce(valid_to > next_from, true))"
)
_GAP_FLAG_SQL = "int(coalesce(valid_to < next_from, false))"
_COUNT_COLUMNS = ("version_count", "empty_count", "overlap_count", "gap_count")


def find_multiple_open_versions(history: DataFrame) -> DataFrame:
    """Find trips with more than one open version. Trips with no open version are not flagged."""
    open_versions = history.filter(IS_OPEN_VERSION).groupBy("trip_id")
    return open_versions.agg(F.count("*").alias("open_versions")).filter(
        "open_versions > 1"
    )


def find_interval_violations(history: DataFrame) -> DataFrame:
    """Find trips with empty validity intervals, or overlaps or gaps between consecutive versions.

    Consecutive versions are compared within range slices and then across slice boundaries, so a
    skewed trip with many versions is distributed across multiple tasks.
    """
    sort_order = ["valid_from", F.asc_nulls_last("valid_to")]
    intervals = history.groupBy("trip_id", "valid_from", "valid_to").agg(
        F.count("*").alias("n")
    )
    slice_window = Window.partitionBy("trip_id", SLICE_COLUMN).orderBy(*sort_order)
    # Of n identical intervals, the first n - 1 are followed by a duplicate with the same start.
    slice_stats = (
        with_range_slices(intervals, ["trip_id", *sort_order])
        .withColumn("next_from", F.lead("valid_from").over(slice_window))
        .withColumn("is_empty", F.expr("coalesce(valid_to <= valid_from, false)"))
        .groupBy("trip_id", SLICE_COLUMN)
        .agg(
            F.expr("min(valid_from) AS valid_from"),
            F.expr("max(valid_to) FILTER (WHERE next_from IS NULL) AS valid_to"),
            F.expr("sum(n) AS version_count"),
            F.expr("sum(if(is_empty, n, 0)) AS empty_count"),
            F.expr(
                f"sum(if(is_empty, 0, n - 1) + {_OVERLAP_FLAG_SQL}) AS overlap_count"
            ),
            F.expr(
                f"sum(if(valid_to < valid_from, n - 1, 0) + {_GAP_FLAG_SQL}) AS gap_count"
            ),
        )
    )
    trip_window = Window.partitionBy("trip_id").orderBy(SLICE_COLUMN)
    return (
        slice_stats.withColumn("next_from", F.lead("valid_from").over(trip_window))
        .withColumn("overlap_count", F.expr(f"overlap_count + {_OVERLAP_FLAG_SQL}"))
        .withColumn("gap_count", F.expr(f"gap_count + {_GAP_FLAG_SQL}"))
        .groupBy("trip_id")
        .agg(*(F.sum(name).alias(name) for name in _COUNT_COLUMNS))
        .filter("empty_count + overlap_count + gap_count > 0")
    )
