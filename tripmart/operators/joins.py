"""Join helpers that choose between broadcast and shuffle based on input size."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.functions.columns import quoted

BROADCAST_LIMIT_OPTION = "spark.tripmart.broadcastLimitBytes"
_DEFAULT_LIMIT_BYTES = 10 * 1024 * 1024


def broadcast_limit(spark: SparkSession) -> int:
    """Return the broadcast threshold, in bytes of input files."""
    return int(spark.conf.get(BROADCAST_LIMIT_OPTION, str(_DEFAULT_LIMIT_BYTES)))


def is_broadcastable(df: DataFrame) -> bool:
    """Return whether the total size of the DataFrame's input files is within the broadcast limit.

    The planner's estimate of the result is not used, because it assumes that all columns are about
    equally wide and can be far too low for a single wide one.
    """
    leaves = df._jdf.queryExecution().optimizedPlan().collectLeaves()
    sizes = (
        leaves.apply(index).stats().sizeInBytes() for index in range(leaves.size())
    )
    return sum(int(str(size)) for size in sizes) <= broadcast_limit(df.sparkSession)


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint if the DataFrame's input files are within the broadcast limit.

    Larger inputs use a shuffle join, where adaptive execution handles skew. Materialize aggregates
    first: otherwise they are sized by their input, and Spark will not apply skew join optimization
    when one side comes directly from an aggregation on the join key.
    """
    return F.broadcast(df) if is_broadcastable(df) else df


def join_null_safe(
    left_df: DataFrame, right_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on `keys` using null-safe equality, keeping the left side's key columns."""
    right_aliases = {key: f"_right_{index}" for index, key in enumerate(keys)}
    condition = " AND ".join(
        f"{quoted(key)} <=> {alias}" for key, alias in right_aliases.items()
    )
    aliased_df = broadcast_if_small(right_df.withColumnsRenamed(right_aliases))
    return left_df.join(aliased_df, F.expr(condition), how).drop(
        *right_aliases.values()
    )


def with_dimension_labels(
    df: DataFrame,
    foreign_key: str,
    dimension_df: DataFrame,
    dimension_key: str,
    labels: Mapping[str, str],
    how: str = "left",
) -> DataFrame:
    """Add label columns from a dimension table by joining `foreign_key` to `dimension_key`.

    `labels` maps output column names to dimension columns. A left join gives unmatched rows null
    labels, and an inner join drops them.
    """
    label_exprs = [f"{source} AS {name}" for name, source in labels.items()]
    lookup_df = dimension_df.selectExpr(
        f"{dimension_key} AS {foreign_key}", *label_exprs
    )
    return df.join(broadcast_if_small(lookup_df), foreign_key, how)
