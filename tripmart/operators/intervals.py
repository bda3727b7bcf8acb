"""Point-in-time lookups and sessionization that scale linearly, even on hot keys."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripmart.functions.times import MICROSECOND, time_bucket
from tripmart.operators.joins import broadcast_if_small
from tripmart.operators.ordered import (
    SLICE_COLUMN,
    with_range_slices,
    with_preceding_aggregates,
)
from tripmart.sources.scratch import materialize

# Sentinel end time for open intervals, in microseconds; later than any date.
_OPEN_END = 2**62


def lookup_versions_as_of(
    probes_df: DataFrame,
    versions_df: DataFrame,
    *,
    probe_id: str,
    key: str,
    at: str,
    precedence: Sequence[str],
    join_limit: int = 64,
) -> DataFrame:
    """For each probe row, count the versions of its key valid at time `at` and pick the best match.

    Returns `probe_id`, `matches` and the `precedence` columns of the highest-ranked match (nulls
    lowest), which are null if nothing matches. Keys with up to `join_limit` distinct intervals use
    a plain join. That would be quadratic for hot keys, so they use `_match_by_sweep`, which gives
    the same result.
    """
    intervals_df = materialize(
        versions_df.filter("valid_to IS NULL OR valid_to > valid_from")
        .groupBy(key, "valid_from", "valid_to")
        .agg(F.count("*").alias("_copies"), F.max(F.struct(*precedence)).alias("_best"))
    )
    valid_probes_df = probes_df.filter(
        F.col(key).isNotNull() & F.col(at).isNotNull()
    ).select(probe_id, key, at)
    match_cols = [probe_id, "_copies", "_best"]
    matches_df = probes_df.select(
        probe_id, F.lit(0).alias("_copies"), F.lit(None).alias("_best")
    )

    hot_keys_df = (
        intervals_df.groupBy(key)
        .count()
        .filter(F.col("count") > join_limit)
        .select(key)
    )
    if not hot_keys_df.isEmpty():
        hot_keys_df = broadcast_if_small(materialize(hot_keys_df))
        hot_dfs = (
            df.join(hot_keys_df, key, "left_semi")
            for df in (valid_probes_df, intervals_df)
        )
        matches_df = matches_df.union(
            _match_by_sweep(*hot_dfs, key, at).select(match_cols)
        )
        valid_probes_df, intervals_df = (
            df.join(hot_keys_df, key, "left_anti")
            for df in (valid_probes_df, intervals_df)
        )

    in_interval = f"valid_from <= {at} AND (valid_to IS NULL OR valid_to > {at})"
    return (
        matches_df.union(
            valid_probes_df.join(broadcast_if_small(intervals_df), key)
            .filter(in_interval)
            .select(match_cols)
        )
        .groupBy(probe_id)
        .agg(F.sum("_copies").alias("matches"), F.max("_best").alias("_best"))
        .select(probe_id, "matches", "_best.*")
    )


def _match_by_sweep(
    probes_df: DataFrame, spans: DataFrame, key: str, at: str
) -> DataFrame:
    """Match probes to intervals using running aggregates over an implicit centred interval tree.

    An interval's level is the highest bit in which its first and last microsecond differ. The
    interval is split into two segments: one ends at the end of a block of size 2**level, and the
    other starts at the start of the next. All segments in a block touch the same boundary, so when
    sweeping towards it, the segments that contain a timestamp are exactly those seen so far. Each
    interval produces two rows, and each probe one row per level in use.
    """

    def with_sweep_position(df: DataFrame) -> DataFrame:
        blocked_df = df.withColumn("_block", F.expr("shiftright(_time, _level)"))
        return blocked_df.withColumn(
            "_position", F.expr("if(_block % 2 = 0, _time, -_time)")
        )

    first = time_bucket("valid_from", MICROSECOND)
    last = F.coalesce(time_bucket("valid_to", MICROSECOND), F.lit(_OPEN_END)) - 1
    levelled_df = spans.withColumn(
        "_level", F.length(F.bin(first.bitwiseXOR(last))) - 1
    )
    levels = [row[0] for row in levelled_df.select("_level").distinct().collect()]

    sweep_keys = [key, "_level", "_block"]
    segments_df = (
        with_sweep_position(
            levelled_df.withColumn(
                "_time", F.explode(F.array_distinct(F.array(first, last)))
            )
        )
        .groupBy(*sweep_keys, "_position")
        .agg(F.sum("_copies").alias("_copies"), F.max("_best").alias("_best"))
    )
    probe_events_df = with_sweep_position(
        probes_df.withColumns(
            {"_time": time_bucket(at, MICROSECOND), "_level": F.explode(F.lit(levels))}
        )
    )
    # Segments have nulls in the probe columns, so they sort before probes at the same position.
    order = ["_position", *(name for name in probes_df.columns if name != key)]
    events_df = with_range_slices(
        segments_df.unionByName(probe_events_df, allowMissingColumns=True),
        [*sweep_keys, *order],
    )
    aggregates = {
        "_copies": (F.sum, F.col("_copies")),
        "_best": (F.max, F.col("_best")),
    }
    running_df = with_preceding_aggregates(
        events_df, aggregates, keys=sweep_keys, order=order, bucket=F.col(SLICE_COLUMN)
    )
    return running_df.filter(f"{at} IS NOT NULL AND _copies IS NOT NULL")


def merge_spells(
    spans: DataFrame,
    *,
    keys: Sequence[str],
    first: str,
    last: str,
    count: str,
    gap: timedelta,
) -> DataFrame:
    """Merge each key's intervals that are less than `gap` apart into sessions.

    A single event is a zero-length interval. Intervals that start in the same time bucket of length
    `gap` always share a session and are pre-aggregated, so the window's rows per key are bounded by
    the time range, even for hot keys.
    """
    aggregates = [
        F.min(first).alias(first),
        F.max(last).alias(last),
        F.sum(count).alias(count),
    ]
    window = Window.partitionBy(*keys).orderBy(first)
    max_previous_end = F.max(last).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spans.groupBy(*keys, time_bucket(first, gap))
        .agg(*aggregates)
        .withColumn("_after_gap", F.col(first) >= max_previous_end + F.lit(gap))
        .withColumn("_spell", F.count_if("_after_gap").over(window))
        .groupBy(*keys, "_spell")
        .agg(*aggregates)
        .drop("_spell")
    )
