"""Range partitioning that keeps each partition small enough to sort in memory."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame

from tripmart.functions.columns import quoted

_ROWS_PER_TASK = 400_000


def repartition_by_range(
    df: DataFrame, order: Sequence[str], expected_rows: float
) -> DataFrame:
    """Range-partition by `order`, using more partitions than the session default for large inputs.

    Adaptive execution coalesces small range partitions but never splits a large one, which would
    spill to disk in every subsequent sort.
    """
    num_partitions = math.ceil(expected_rows / _ROWS_PER_TASK)
    if num_partitions > int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")):
        return df.repartitionByRange(num_partitions, *map(quoted, order))
    return df.repartitionByRange(*map(quoted, order))
