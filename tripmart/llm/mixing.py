"""Mix sources by temperature sampling and build a training stream that matches those weights.

A source's weight is proportional to its token share raised to an exponent: 1 preserves the original
distribution, and 0 makes it uniform. Each source's token budget is filled epoch by epoch. Documents
are hashed into blocks, the blocks are reshuffled every epoch, and the stream is truncated at the
budget. A document is therefore repeated only after all others in its source have been sampled.

Only ids and token counts are shuffled, and no source is ever sorted in one task. All row-level
processing uses Spark expressions.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripmart.functions.columns import ColumnOrName, as_column
from tripmart.llm.expressions import or_empty, split_words
from tripmart.operators.joins import broadcast_if_small
from tripmart.operators.ordered import with_preceding_aggregates
from tripmart.sources.scratch import Scratch, materialize

_RESULT_COLUMNS = ("n_tokens", "source_weight", "epoch", "source_offset", "position")
# Blocks are ordered by a 64-bit hash, which is split into 256 range buckets for the prefix sum.
_RANGE_SHIFT = 56
_BISECTION_STEPS = 40


@dataclass(frozen=True)
class Temperature:
    """Sampling parameters: a source with n tokens gets `n ** exponent / normaliser` of `budget`."""

    exponent: float
    normaliser: float
    budget: int


def choose_temperature(
    size_counts: Sequence[tuple[int, int]],
    budget: int | None = None,
    target_entropy: float = 0.95,
    max_epochs: float = 4.0,
) -> Temperature:
    """Find the largest exponent that meets `target_entropy` by bisection, subject to `max_epochs`.

    `size_counts` pairs each positive token count with the number of sources of that size.
    `target_entropy` is a fraction of the entropy of uniform weights. If meeting it would repeat the
    smallest source more than `max_epochs` times, the epoch limit takes precedence.

    `budget` defaults to the total token count. Raises ValueError if it exceeds `max_epochs` times
    that total, since no mix could then satisfy the limit.
    """
    total_tokens = sum(n * count for n, count in size_counts)
    num_sources = sum(count for _, count in size_counts)
    budget = total_tokens if budget is None else budget
    if not 0 <= target_entropy <= 1 or budget < 0:
        raise ValueError(
            "target_entropy must lie between 0 and 1, and budget not be negative"
        )
    if not size_counts:
        return Temperature(1.0, 1.0, 0)
    if budget > max_epochs * total_tokens:
        raise ValueError(
            f"{budget} tokens are more than {max_epochs} epochs of all {total_tokens}"
        )
    min_size = min(n for n, _ in size_counts)

    def compute_normaliser(exponent: float) -> float:
        return math.fsum(count * n**exponent for n, count in size_counts)

    def is_below_target_entropy(exponent: float) -> bool:
        normaliser = compute_normaliser(exponent)
        mean_log = (
            math.fsum(count * n**exponent * math.log(n) for n, count in size_counts)
            / normaliser
        )
        return (
            math.log(normaliser) - exponent * mean_log
            < target_entropy * math.log(num_sources) - 1e-12
        )

    def is_within_epoch_limit(exponent: float) -> bool:
        return (
            budget * min_size ** (exponent - 1) / compute_normaliser(exponent)
            <= max_epochs
        )

    exponent = max(
        _bisect(is_below_target_entropy)[0], _bisect(is_within_epoch_limit)[1]
    )
    return Temperature(exponent, compute_normaliser(exponent), budget)


def mix_sources(
    documents_df: DataFrame,
    *,
    tokens: ColumnOrName | None = None,
    budget: int | None = None,
    target_entropy: float = 0.95,
    max_epochs: float = 4.0,
    block_documents: int = 256,
    seed: int = 0,
) -> DataFrame:
    """Return one row per sampled occurrence of a document, with its original columns plus:

    - `n_tokens`: the value of `tokens`, which defaults to the word count of `text`.
    - `source_weight`: the share of the budget for its `source` (see `choose_temperature`).
    - `epoch`: the zero-based epoch number.
    - `source_offset`: the number of preceding tokens from the same source.
    - `position`: a sort key from 0 to 1 that maintains the source weights throughout the stream.

    A document is included if its midpoint falls within the budget, so each source is within half a
    document of its share. The result depends on `seed` but not on input order or partitioning.

    Null is treated as its own source. Documents without tokens (null, empty or a count below 1) use
    no budget and are dropped. Rows with the same id, source and text are included or excluded
    together.
    """
    token_count = F.size(split_words("text")) if tokens is None else as_column(tokens)
    source_key = F.to_json(F.array(F.col("source").cast("string")))
    row_hash = F.xxhash64(
        "doc_id",
        or_empty("text"),
        source_key,
        *([] if tokens is None else [token_count]),
    )
    with Scratch() as scratch:
        token_counts_df = documents_df.select(
            "doc_id", row_hash, source_key, token_count.cast("long")
        )
        token_counts_df = scratch.store(
            token_counts_df.toDF("id", "key", "name", "n")
        ).filter("n > 0")
        sources_df = scratch.store(
            token_counts_df.groupBy("name").agg(
                F.sum("n").alias("size"), F.count("*").alias("documents")
            )
        )
        # Safe to collect: T tokens allow at most sqrt(2T) distinct sizes for any number of sources.
        size_counts = [
            tuple(row) for row in sources_df.groupBy("size").count().collect()
        ]
        temperature = choose_temperature(
            size_counts, budget, target_entropy, max_epochs
        )
        weight = F.pow("size", temperature.exponent) / temperature.normaliser
        budgets_df = sources_df.withColumns(
            {
                "source_weight": weight,
                "budget": F.round(weight * temperature.budget).cast("long"),
                "blocks": F.ceil(F.col("documents") / block_documents),
            }
        )
        schedule_df = materialize(
            _build_schedule(
                token_counts_df, budgets_df.filter("budget > 0"), seed, scratch
            )
        )

    passthrough_cols = documents_df.drop(*_RESULT_COLUMNS).columns
    keyed_df = documents_df.select(F.struct("*").alias("row"), row_hash.alias("same"))
    sampled_df = keyed_df.join(
        broadcast_if_small(schedule_df), F.expr("row.doc_id <=> id AND same = key")
    )
    return sampled_df.select(
        *(F.col("row")[name].alias(name) for name in passthrough_cols), *_RESULT_COLUMNS
    )


def _build_schedule(
    token_counts_df: DataFrame, budgets_df: DataFrame, seed: int, scratch: Scratch
) -> DataFrame:
    """Schedule each distinct row per epoch, at its block's offset plus its offset in the block."""

    def hash_with_seed(*columns: str) -> Column:
        return F.xxhash64(F.lit(seed), *columns)

    assignments_df = (
        token_counts_df.join(
            broadcast_if_small(budgets_df.select("name", "blocks")), "name"
        )
        .withColumn("block", F.pmod(hash_with_seed("key"), F.col("blocks")))
        .drop("blocks")
    )
    last_epoch = F.ceil(F.col("budget") / F.col("size")).cast("int") - 1
    block_epochs_df = scratch.store(
        assignments_df.groupBy("name", "block")
        .agg(F.sum("n").alias("length"))
        .join(broadcast_if_small(budgets_df), "name")
        .withColumn("epoch", F.explode(F.sequence(F.lit(0), last_epoch)))
        .withColumn("turn", hash_with_seed("name", "epoch", "block"))
    )
    block_offsets_df = scratch.store(
        with_preceding_aggregates(
            block_epochs_df,
            {"start": (F.sum, F.col("length"))},
            keys=["name", "epoch"],
            order=["turn", "block"],
            bucket=F.shiftright("turn", _RANGE_SHIFT),
        )
        .withColumn("start", F.expr("epoch * size + nvl(start, 0)"))
        .filter("start < budget")
        .select("name", "block", "epoch", "start", "budget", "source_weight")
    )
    block_window = Window.partitionBy("name", "block", "epoch").orderBy(
        hash_with_seed("epoch", "key"), "id"
    )
    return (
        assignments_df.groupBy(
            "name", "block", "id", "key", F.col("n").alias("n_tokens")
        )
        .agg(F.sum("n").alias("length"))
        .join(broadcast_if_small(block_offsets_df), ["name", "block"])
        .withColumn(
            "source_offset",
            F.expr("start - length") + F.sum("length").over(block_window),
        )
        .withColumn("position", F.expr("(source_offset + length / 2) / budget"))
        .filter("position < 1")
        .select("id", "key", *_RESULT_COLUMNS)
    )


def _bisect(predicate: Callable[[float], bool]) -> tuple[float, float]:
    """Return lower and upper bounds on the exponent in [0, 1] at which `predicate` becomes true."""
    if predicate(0.0):
        return 0.0, 0.0
    if not predicate(1.0):
        return 1.0, 1.0
    low, high = 0.0, 1.0
    for _ in range(_BISECTION_STEPS):
        middle = (low + high) / 2
        low, high = (low, middle) if predicate(middle) else (middle, high)
    return low, high
