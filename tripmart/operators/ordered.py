"""Skew-resistant running aggregates and exact order statistics.

A plain window sorts all rows of a key in one task. Here each key is split into ordered buckets that
are processed in parallel, and only one subtotal per bucket is combined across them.
"""

from __future__ import annotations

import operator
from collections.abc import Callable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tripmart.functions.columns import ColumnOrName
from tripmart.operators.joins import join_null_safe
from tripmart.sources.scratch import materialize

SLICE_COLUMN = "_slice"

# Buckets per factor of e: each has a relative width of about 3%, and 46,000 cover all doubles.
_BUCKETS_PER_LOG = 32


def with_range_slices(df: DataFrame, order: Sequence[ColumnOrName]) -> DataFrame:
    """Split the rows into roughly equal ranges of `order`, numbered ascending in `SLICE_COLUMN`.

    Range boundaries are sampled, so the result is materialized to keep them stable across reads.
    """
    return materialize(
        df.repartitionByRange(*order).withColumn(SLICE_COLUMN, F.spark_partition_id())
    )


def with_preceding_aggregates(
    df: DataFrame,
    aggregates: Mapping[str, tuple[Callable[[str], Column], Column]],
    *,
    keys: Sequence[str],
    order: Sequence[ColumnOrName],
    bucket: Column,
) -> DataFrame:
    """Add running aggregates over the preceding rows of the same key; null if there are none.

    `aggregates` maps each output column to an aggregate function and its input. The function must
    be able to combine its own partial results, like `F.sum` or `F.max`. `bucket` must be
    non-decreasing in `order`. The input is read twice.
    """

    def aggregate_preceding(window: WindowSpec) -> dict[str, Column]:
        preceding = window.rowsBetween(Window.unboundedPreceding, -1)
        return {
            name: agg_func(name).over(preceding)
            for name, (agg_func, _) in aggregates.items()
        }

    input_cols = {name: value for name, (_, value) in aggregates.items()}
    bucketed_df = df.withColumns(
        input_cols | {"_bucket": bucket, "_is_row": F.lit(True)}
    )
    bucket_prefixes_df = (
        bucketed_df.groupBy(*keys, "_bucket")
        .agg(
            *(agg_func(name).alias(name) for name, (agg_func, _) in aggregates.items())
        )
        .withColumns(aggregate_preceding(Window.partitionBy(*keys).orderBy("_bucket")))
        .filter(" OR ".join(f"{name} IS NOT NULL" for name in aggregates))
        .withColumn("_is_row", F.lit(False))
    )
    return (
        bucketed_df.unionByName(bucket_prefixes_df, allowMissingColumns=True)
        .withColumns(
            aggregate_preceding(
                Window.partitionBy(*keys, "_bucket").orderBy("_is_row", *order)
            )
        )
        .filter("_is_row")
        .drop("_bucket", "_is_row")
    )


def compute_order_statistics(
    histogram_df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    weight_col: str,
    ranks: Mapping[str, Callable[[Column], Column]],
    min_count: int = 1,
) -> DataFrame:
    """Compute exact order statistics per key, given one row per key and distinct finite value.

    `weight_col` holds each value's frequency. `ranks` maps each output column to a function that
    takes the key's total count and returns a 1-based ascending rank. Keys with fewer than
    `min_count` values are omitted. Only buckets that contain a requested rank are sorted.
    """
    log_value = F.signum(value_col) * F.log1p(F.abs(value_col)) * _BUCKETS_PER_LOG
    bucketed_df = histogram_df.select(
        *keys, value_col, weight_col, F.floor(log_value).alias("_bucket")
    )
    target_ranks = {
        name: rank_func(F.col("_count")) for name, rank_func in ranks.items()
    }

    key_window = Window.partitionBy(*keys)
    end_rank = F.sum("_size").over(key_window.orderBy("_bucket"))
    contains_rank = [
        (rank > F.col("_start")) & (rank <= F.col("_end"))
        for rank in target_ranks.values()
    ]
    target_buckets_df = (
        bucketed_df.groupBy(*keys, "_bucket")
        .agg(F.sum(weight_col).alias("_size"))
        .withColumns({"_end": end_rank, "_count": F.sum("_size").over(key_window)})
        .withColumn("_start", F.col("_end") - F.col("_size"))
        .filter((F.col("_count") >= min_count) & reduce(operator.or_, contains_rank))
    )

    bucket_window = Window.partitionBy(*keys, "_bucket").orderBy(value_col)
    statistics = [
        F.min(F.when(F.col("_reached") >= rank, F.col(value_col))).alias(name)
        for name, rank in target_ranks.items()
    ]
    return (
        join_null_safe(bucketed_df, target_buckets_df, [*keys, "_bucket"])
        .withColumn("_reached", F.col("_start") + F.sum(weight_col).over(bucket_window))
        .groupBy(*keys)
        .agg(*statistics)
    )
