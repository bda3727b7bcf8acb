"""Deduplication of rows by key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.functions.columns import quoted
from tripmart.operators.joins import join_null_safe
from tripmart.operators.ranges import repartition_by_range
from tripmart.sources.scratch import materialize

# Row count at which a key is too large for one task, and that key's expected count in the sample.
_HOT_KEY_THRESHOLD = 100_000
_SAMPLES_PER_HOT_KEY = 50


def row_number_sql(keys: Sequence[str], precedence: Sequence[str]) -> str:
    """Build SQL that numbers each key's rows from 1, by `precedence` descending with nulls last."""
    partition_by = ", ".join(map(quoted, keys))
    order_by = ", ".join(f"{quoted(name)} DESC NULLS LAST" for name in precedence)
    return f"row_number() OVER (PARTITION BY {partition_by} ORDER BY {order_by})"


def keep_latest(
    df: DataFrame, keys: Sequence[str], precedence: Sequence[str]
) -> DataFrame:
    """Deduplicate by key, keeping the first row by `precedence` descending with nulls last.

    Spark also applies the top-1 limit before the shuffle, so a hot key shuffles one row per input
    task instead of sending all its duplicates to a single task.
    """
    ranked_df = df.selectExpr("*", f"{row_number_sql(keys, precedence)} AS _rank")
    return ranked_df.filter("_rank = 1").drop("_rank")


def estimate_size_and_skew(df: DataFrame, keys: Sequence[str]) -> tuple[float, bool]:
    """Estimate from a sample the row count and whether any key is too large for one task."""
    fraction = _SAMPLES_PER_HOT_KEY / _HOT_KEY_THRESHOLD
    sample_df = df.select(*map(quoted, keys)).sample(fraction, seed=0)
    key_counts_df = sample_df.groupBy(*map(quoted, keys)).agg(
        F.count("*").alias("_copies")
    )
    sample_size, max_key_count = (
        key_counts_df.agg(F.sum("_copies"), F.max("_copies")).fillna(0).first()
    )
    return sample_size / fraction, max_key_count >= _SAMPLES_PER_HOT_KEY


def keep_latest_range_partitioned(
    df: DataFrame,
    keys: Sequence[str],
    precedence: Sequence[str],
    range_cols: Sequence[str],
) -> DataFrame:
    """Deduplicate like `keep_latest`, range-partitioning by `range_cols`, a subset of `keys`.

    One shuffle serves both the deduplication and a partitioned write. It cannot drop duplicates
    map-side, so if sampling finds a hot key, `keep_latest` runs first. The same sample determines
    the number of partitions.
    """
    expected_rows, has_hot_key = estimate_size_and_skew(df, keys)
    if has_hot_key:
        df = keep_latest(df, keys, precedence)
    return keep_latest(
        repartition_by_range(df, range_cols, expected_rows), keys, precedence
    )


def keep_latest_batch(df: DataFrame, keys: Sequence[str], time_col: str) -> DataFrame:
    """Return all rows with the latest `time_col` for their key, such as a file's latest load.

    Aggregates to one row per key and joins back, since a window would sort a whole file in one task.
    """
    latest_df = materialize(df.groupBy(*keys).agg(F.max(time_col).alias(time_col)))
    return join_null_safe(df, latest_df, [*keys, time_col], "left_semi")
