"""MERGE and UPDATE as DataFrame functions, since plain Parquet tables support neither."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmart.functions.columns import ColumnOrName, quoted
from tripmart.operators.joins import broadcast_if_small, is_broadcastable
from tripmart.operators.marks import POSITION_COLUMN, semi_join_prefiltered
from tripmart.operators.ranges import repartition_by_range
from tripmart.sources.scratch import Scratch

# Columns added by `repartition_for_write`. A groupBy that starts with these needs no extra shuffle.
PARTITION_BUCKET_COLUMNS = ("_folder", "_folder_slice")
_NUM_BUCKETS = 4096
# Minimum ratio of stored rows to changes at which a Bloom filter is worth building.
_SPARSITY_FACTOR = 8


@dataclass(frozen=True)
class MergeRule:
    """A merge rule that is evaluated per key, so it needs no shuffle of its own.

    `outcome` takes arrays of a key's stored rows and incoming changes, and returns the merged rows.
    """

    outcome: Callable[[Column, Column], Column]


def upsert(preserve: Sequence[str] = ()) -> MergeRule:
    """Return a rule that replaces stored rows with matching changes and inserts the other changes.

    Keys must be unique on each side. The columns in `preserve` keep their stored value when a row
    is replaced.
    """

    def merge_rows(stored: Column, changes: Column) -> Column:
        def preserve_field(row: Column, name: str) -> Column:
            return row.withField(
                quoted(name), F.coalesce(F.get(stored, 0)[name], row[name])
            )

        if not preserve:
            return changes
        return F.transform(changes, lambda row: reduce(preserve_field, preserve, row))

    return MergeRule(merge_rows)


def upsert_if_newer(precedence: Sequence[str]) -> MergeRule:
    """Return an upsert rule that replaces a stored row only with one of greater `precedence`.

    The merge is idempotent and independent of the order in which changes arrive.
    """

    def with_rank(row: Column) -> Column:
        rank = F.struct(*(row[name].alias(name) for name in precedence))
        return F.struct(rank.alias("rank"), row.alias("row"))

    def merge_rows(stored: Column, changes: Column) -> Column:
        return F.array(
            F.array_max(F.transform(F.concat(stored, changes), with_rank))["row"]
        )

    return MergeRule(merge_rows)


def find_candidate_matches(
    stored_df: DataFrame,
    changes_df: DataFrame,
    keys: Sequence[str],
    scratch: Scratch,
    output_cols: Sequence[ColumnOrName],
) -> DataFrame:
    """Return stored rows whose key appears in the changes; hash collisions can add false positives.

    Only a 64-bit hash is compared, regardless of key width, and only `output_cols` are returned.
    When there are relatively few changes, most stored rows are filtered out before the shuffle.
    """
    key_hash = F.xxhash64(*map(quoted, keys)).alias("_hash")
    hashed_df = stored_df.select(*output_cols, key_hash)
    change_hashes_df = changes_df.select(key_hash)
    if (
        not is_broadcastable(change_hashes_df)
        and change_hashes_df.count() * _SPARSITY_FACTOR <= hashed_df.count()
    ):
        return semi_join_prefiltered(
            hashed_df, change_hashes_df, ["_hash"], scratch
        ).drop("_hash")
    return hashed_df.join(
        broadcast_if_small(change_hashes_df), "_hash", "left_semi"
    ).drop("_hash")


def repartition_for_write(
    df: DataFrame, partition_col: Column, keys: Sequence[str], expected_rows: int = 0
) -> DataFrame:
    """Co-locate each key's rows and prepare them for a partitioned write in a single shuffle.

    Each task gets a range of table partitions, and large partitions are split by key hash.
    """
    bucket = F.pmod(F.hash(*map(quoted, keys)), F.lit(_NUM_BUCKETS))
    bucketed_df = df.withColumns(
        dict(zip(PARTITION_BUCKET_COLUMNS, (partition_col, bucket)))
    )
    return repartition_by_range(bucketed_df, PARTITION_BUCKET_COLUMNS, expected_rows)


def differences(
    before_df: DataFrame,
    after_df: DataFrame,
    keys: Sequence[str],
    label_col: str,
    partition_col: Column,
    rule: MergeRule | None = None,
    expected_rows: int = 0,
) -> DataFrame:
    """Return both sides' rows for every changed key, tagged "before" or "after" in `label_col`.

    If `rule` is given, `after_df` holds changes, which are merged before the comparison. The
    comparison is null-safe and collects each key's rows into arrays, so keys must have few rows.
    `before_df` must include `POSITION_COLUMN`, which is passed through but not compared. The result
    is partitioned by `repartition_for_write`, with tasks sized for a total of `expected_rows`.
    """
    row_struct = F.struct(*map(quoted, before_df.drop(POSITION_COLUMN).columns))
    aligned_after_df = after_df.withColumn(POSITION_COLUMN, F.lit(None))
    combined_df = union_with_label(
        label_col, {"before": before_df, "after": aligned_after_df}
    )

    def collect_sorted(side: str, value: Column) -> Column:
        return F.sort_array(F.collect_list(F.when(F.col(label_col) == side, value)))

    grouped_df = (
        repartition_for_write(combined_df, partition_col, keys, expected_rows)
        .groupBy(*PARTITION_BUCKET_COLUMNS, *map(quoted, keys))
        .agg(
            collect_sorted("before", row_struct).alias("_before"),
            collect_sorted("after", row_struct).alias("_after"),
            collect_sorted("before", F.col(POSITION_COLUMN)).alias("_places"),
        )
    )
    if rule:
        merged_rows = F.sort_array(rule.outcome(F.col("_before"), F.col("_after")))
        grouped_df = grouped_df.filter("size(_after) > 0").withColumn(
            "_after", merged_rows
        )
    side = F.expr("if(pos < size(_places), 'before', 'after')").alias(label_col)
    return (
        grouped_df.filter("_before <> _after")
        .select("_places", F.posexplode(F.concat("_before", "_after")))
        .select(side, "col.*", F.get("_places", F.col("pos")).alias(POSITION_COLUMN))
    )


def update_where(
    df: DataFrame, condition: Column, assignments: Mapping[str, Column]
) -> DataFrame:
    """Update the rows that match `condition`. Every assignment reads the pre-update values."""
    return df.withColumns(
        {
            name: F.when(condition, value).otherwise(F.col(name))
            for name, value in assignments.items()
        }
    )


def union_with_label(
    label_col: str, dfs_by_label: Mapping[object, DataFrame]
) -> DataFrame:
    """Union DataFrames with the same schema, prepending each one's label as `label_col`."""
    labelled_dfs = (
        df.select(F.lit(label).alias(label_col), "*")
        for label, df in dfs_by_label.items()
    )
    return reduce(DataFrame.unionByName, labelled_dfs)
