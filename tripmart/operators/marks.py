"""Row bitmaps and Bloom filters for filtering wide rows based on a few of their columns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.functions.columns import quoted
from tripmart.operators.joins import broadcast_limit, is_broadcastable, join_null_safe
from tripmart.sources.scratch import Scratch

POSITION_COLUMN = "_position"

_WORDS_PER_BLOCK = 64
_BLOCK_KEY_EXPRESSIONS = {
    "_run": f"{POSITION_COLUMN}.run",
    "_block": f"{POSITION_COLUMN}.number div {64 * _WORDS_PER_BLOCK}",
}
_WORD_INDEX_SQL = f"int({POSITION_COLUMN}.number div 64 % {_WORDS_PER_BLOCK})"
_BIT_MASK_SQL = f"shiftleft(1L, int({POSITION_COLUMN}.number % 64))"
# The broadcast limit applies to compressed files, which expand by about this factor in memory.
_BROADCAST_EXPANSION_FACTOR = 8
_BITS_PER_KEY = 16


def position(run_id: Column, row_index: Column) -> Column:
    """Build a row identifier from its index within a run of consecutively numbered rows."""
    return F.struct(run_id.alias("run"), row_index.alias("number")).alias(
        POSITION_COLUMN
    )


def file_position() -> Column:
    """Return the `position` of a row read directly from Parquet; the run is its file path's hash."""
    return position(F.xxhash64("_metadata.file_path"), F.col("_metadata.row_index"))


class RowBitmap:
    """A set of row positions, stored as one bit per row.

    The bitmap can be broadcast at far higher row counts than the keys, so wide rows are filtered
    without a shuffle. If it is too large, a shuffle join is used and `keeps_order` is false.
    `labels` holds the distinct values of `label` on the marked rows; `label` must be constant
    within a run.
    """

    def __init__(
        self, df: DataFrame, scratch: Scratch, label: Column | None = None
    ) -> None:
        label = (F.lit("") if label is None else label).alias("_label")
        dense_words_sql = f"transform(sequence(0, {_WORDS_PER_BLOCK - 1}), n -> nvl(try_element_at(_words, n), 0L))"
        blocks_df = scratch.store(
            _with_block_key(df)
            .groupBy(
                label, *_BLOCK_KEY_EXPRESSIONS, F.expr(f"{_WORD_INDEX_SQL} AS _word")
            )
            .agg(F.expr(f"bit_or({_BIT_MASK_SQL}) AS _bits"))
            .groupBy("_label", *_BLOCK_KEY_EXPRESSIONS)
            .agg(
                F.expr("map_from_entries(collect_list(struct(_word, _bits))) AS _words")
            )
            .withColumn("_words", F.expr(dense_words_sql))
        )
        block_counts = dict(blocks_df.groupBy("_label").count().collect())
        self.labels = sorted(block_counts)
        self.keeps_order = _can_broadcast(df.sparkSession, sum(block_counts.values()))
        self._blocks = blocks_df.drop("_label")

    def only(self, df: DataFrame) -> DataFrame:
        """Return the rows whose position is in the bitmap."""
        return self._where(df, f"_words[{_WORD_INDEX_SQL}] & {_BIT_MASK_SQL} <> 0")

    def without(self, df: DataFrame) -> DataFrame:
        """Return the rows whose position is not in the bitmap."""
        return self._where(
            df, f"nvl(_words[{_WORD_INDEX_SQL}], 0L) & {_BIT_MASK_SQL} = 0"
        )

    def _where(self, df: DataFrame, condition: str) -> DataFrame:
        blocks_df = F.broadcast(self._blocks) if self.keeps_order else self._blocks
        joined_df = _with_block_key(df).join(
            blocks_df, list(_BLOCK_KEY_EXPRESSIONS), "left"
        )
        return joined_df.filter(condition).drop(*_BLOCK_KEY_EXPRESSIONS, "_words")


def split_by_bloom_filter(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], scratch: Scratch
) -> tuple[DataFrame, DataFrame]:
    """Split `df`, without shuffling it, into rows that may match `lookup_df` and rows that cannot.

    The false positive rate is about 1/16. All rows are returned as candidates if `lookup_df` can
    itself be broadcast, or if the filter (two bytes per lookup row) cannot. `lookup_df` should be
    materialized, and the keys must have the same types on both sides.
    """
    if is_broadcastable(lookup_df):
        return df, df.limit(0)
    num_blocks = lookup_df.count() * _BITS_PER_KEY // (64 * _WORDS_PER_BLOCK) + 1
    if not _can_broadcast(df.sparkSession, num_blocks):
        return df, df.limit(0)
    bit_position = position(
        F.lit(0),
        F.pmod(
            F.xxhash64(*map(quoted, keys)), F.lit(num_blocks * 64 * _WORDS_PER_BLOCK)
        ),
    )
    bitmap = RowBitmap(lookup_df.select(bit_position), scratch)
    hashed_df = df.select(F.struct("*").alias("_row"), bit_position)
    return bitmap.only(hashed_df).select("_row.*"), bitmap.without(hashed_df).select(
        "_row.*"
    )


def left_join_prefiltered(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], scratch: Scratch
) -> DataFrame:
    """Run a null-safe left join in which rows rejected by a Bloom filter skip the shuffle."""
    candidates_df, unmatched_df = split_by_bloom_filter(df, lookup_df, keys, scratch)
    joined_df = join_null_safe(candidates_df, lookup_df, keys, "left")
    return joined_df.unionByName(unmatched_df, allowMissingColumns=True)


def semi_join_prefiltered(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], scratch: Scratch
) -> DataFrame:
    """Run a null-safe semi join in which rows rejected by a Bloom filter skip the shuffle."""
    candidates_df, _ = split_by_bloom_filter(df, lookup_df, keys, scratch)
    if candidates_df is not df:
        # Materialize to stop Spark from pushing the join below the Bloom filter.
        candidates_df = scratch.store(candidates_df)
    return join_null_safe(
        candidates_df, lookup_df.select(*map(quoted, keys)), keys, "left_semi"
    )


def _can_broadcast(spark: SparkSession, num_blocks: int) -> bool:
    return (
        num_blocks * _WORDS_PER_BLOCK * 8
        <= _BROADCAST_EXPANSION_FACTOR * broadcast_limit(spark)
    )


def _with_block_key(df: DataFrame) -> DataFrame:
    return df.selectExpr(
        "*", *(f"{expr} AS {name}" for name, expr in _BLOCK_KEY_EXPRESSIONS.items())
    )
