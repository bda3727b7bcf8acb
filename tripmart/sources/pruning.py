"""File pruning for time filters on bronze data.

Spark pushes TIMESTAMP_NTZ predicates down to the scan, but Parquet statistics are not used for that
type, so every row group is still read. They are used for strings, and bronze is clustered by source
file, with names that sort by date, so the filter is converted to a `_source_file` range predicate.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def build_file_range_predicate(df: DataFrame) -> Column:
    """Build a predicate that restricts `_source_file` to its min/max range in `df`."""
    min_file, max_file = df.agg(F.min("_source_file"), F.max("_source_file")).first()
    return (
        F.lit(False)
        if min_file is None
        else F.col("_source_file").between(min_file, max_file)
    )


def filter_with_file_pruning(bronze_df: DataFrame, condition: Column) -> DataFrame:
    """Filter external bronze data that has no index. Equivalent to `bronze_df.where(condition)`.

    An initial scan of only the required columns finds the range of files to read in full.
    """
    filtered_df = bronze_df.filter(condition)
    return filtered_df.filter(build_file_range_predicate(filtered_df))
