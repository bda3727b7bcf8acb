"""SCD Type 2 history: rows are valid from `valid_from` (inclusive) to `valid_to` (exclusive)."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripmart.functions.columns import pack_hex, unpack_hex
from tripmart.operators.changes import (
    PARTITION_BUCKET_COLUMNS,
    MergeRule,
    repartition_for_write,
    union_with_label,
)


def open_versions(df: DataFrame, valid_from: Column) -> DataFrame:
    """Turn each row into an open version that starts at `valid_from` and has a null `valid_to`."""
    return df.withColumns(
        {"valid_from": valid_from, "valid_to": F.lit(None).cast("timestamp_ntz")}
    )


def find_changed_partitions(
    current_df: DataFrame,
    history_df: DataFrame,
    compare_cols: Sequence[str],
    partition_col: Column,
) -> DataFrame:
    """Return the partitions whose current rows and open versions differ in `compare_cols`.

    Compares per-partition sums of 64-bit row hashes, so the rows themselves are not shuffled.
    """
    # xxhash64 skips nulls, so include null flags to detect a value moving to an adjacent column.
    row_hash = F.xxhash64(*compare_cols, *map(F.isnull, compare_cols)).cast(
        "decimal(20, 0)"
    )
    open_df = history_df.filter("valid_to IS NULL").select(partition_col, -row_hash)
    combined_df = current_df.select(
        partition_col.alias("folder"), row_hash.alias("digest")
    ).union(open_df)
    checksum_diffs_df = combined_df.groupBy("folder").agg(
        F.sum("digest").alias("difference")
    )
    return checksum_diffs_df.filter("difference <> 0").select("folder")


def find_changed_rows(
    current_df: DataFrame,
    history_df: DataFrame,
    keys: Sequence[str],
    tracked_cols: Sequence[str],
    partition_col: Column,
) -> DataFrame:
    """Return the current rows that are new or differ from their open version in a tracked column.

    All rows of a key must have the same `partition_col` value. The result is partitioned by
    `repartition_for_write`.
    """
    open_df = history_df.filter("valid_to IS NULL").select(*current_df.columns)
    combined_df = union_with_label("_stored", {False: current_df, True: open_df})
    string_keys = [key for key in keys if dict(combined_df.dtypes)[key] == "string"]
    packed_df = combined_df.withColumns({key: pack_hex(key) for key in string_keys})
    match_window = Window.partitionBy(*PARTITION_BUCKET_COLUMNS, *keys, *tracked_cols)
    return (
        repartition_for_write(
            packed_df, partition_col, keys, expected_rows=2 * history_df.count()
        )
        .withColumn("_known", F.max("_stored").over(match_window))
        .filter("NOT _known")
        .withColumns({key: unpack_hex(key) for key in string_keys})
        .select(*current_df.columns)
    )


def build_scd2_versions(
    snapshots_df: DataFrame, keys: Sequence[str], tracked_cols: Sequence[str]
) -> DataFrame:
    """Build contiguous, non-overlapping versions from snapshots, leaving each key's last one open.

    A row whose tracked columns equal the previous row's (null-safe) creates no version, so
    reprocessing a history with snapshots it already contains changes nothing. A key may have at
    most one row per `valid_from`, which bounds its rows by the number of snapshots.
    """
    window = Window.partitionBy(*keys).orderBy("valid_from")
    tracked_values = F.struct(*tracked_cols)
    return (
        snapshots_df.withColumn(
            "_unchanged", tracked_values.eqNullSafe(F.lag(tracked_values).over(window))
        )
        .filter("NOT _unchanged")
        .withColumn("valid_to", F.lead("valid_from").over(window))
        .drop("_unchanged")
    )


def scd2_merge_rule(tracked_cols: Sequence[str]) -> MergeRule:
    """Return a rule that merges a key's stored and incoming versions like `build_scd2_versions`.

    An incoming version replaces a stored one with the same `valid_from`.
    """

    def with_sort_keys(versions: Column, is_incoming: bool) -> Column:
        def add_sort_key(row: Column) -> Column:
            tiebreaker = F.lit(is_incoming).alias("is_later")
            return F.struct(
                row["valid_from"].alias("since"), tiebreaker, row.alias("row")
            )

        return F.transform(versions, add_sort_key)

    def drop_adjacent_duplicates(
        rows: Column, offset: int, fields: Sequence[str]
    ) -> Column:
        def differs_from_neighbour(row: Column, index: Column) -> Column:
            neighbour = F.get(rows, index + offset)
            row_values, neighbour_values = (
                F.struct(*(side[name] for name in fields)) for side in (row, neighbour)
            )
            return neighbour.isNull() | ~row_values.eqNullSafe(neighbour_values)

        return F.filter(rows, differs_from_neighbour)

    def set_valid_to(rows: Column) -> Column:
        return F.transform(
            rows,
            lambda row, index: row.withField(
                "valid_to", F.get(rows, index + 1)["valid_from"]
            ),
        )

    def merge_versions(stored: Column, incoming: Column) -> Column:
        versions = F.sort_array(
            F.concat(with_sort_keys(stored, False), with_sort_keys(incoming, True))
        )["row"]
        versions = _bind_once(
            versions, lambda rows: drop_adjacent_duplicates(rows, 1, ["valid_from"])
        )
        return _bind_once(
            _bind_once(
                versions, lambda rows: drop_adjacent_duplicates(rows, -1, tracked_cols)
            ),
            set_valid_to,
        )

    return MergeRule(merge_versions)


def _bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` only once however often `func` references it."""
    return F.transform(F.array(value), func)[0]
