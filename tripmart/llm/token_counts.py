"""Exact token statistics computed from a histogram of document lengths.

The corpus is tokenized once and pre-aggregated to one row per distinct length before the shuffle.
A corpus of T tokens has at most about sqrt(2T) distinct lengths, and suffix sums over them give
totals, quantiles and context-limit truncation statistics without rescanning the documents.
"""

from __future__ import annotations

import base64
import math
import os
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from fractions import Fraction
from pathlib import Path

import regex
import sentencepiece
import tiktoken
import tokenizers
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmart.llm.tasks import compute_columns, to_utf8_bytes
from tripmart.operators.ordered import with_preceding_aggregates
from tripmart.sources.scratch import materialize

# Pre-tokenization pattern that byte-level BPE applies before merging.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# tiktoken's regex engine overflows its stack on a run of about a million same-class characters.
_SAFE_TEXT_CHARS = 250_000
_LENGTHS_PER_BUCKET = 1024


@dataclass(frozen=True)
class Vocabulary:
    """A tokenizer file: `.tiktoken` ranks (pre-tokenizing with `pattern`), `.json` or `.model`."""

    kind: str
    content: bytes
    pattern: str = SPLIT_PATTERN

    @classmethod
    def read(cls, name: str, directory: str | None = None) -> Vocabulary:
        """Load a tokenizer file from `directory`, which defaults to TOKENIZER_DIR.

        The file only needs to exist on the driver.
        """
        path = Path(name)
        if not path.is_absolute():
            path = Path(directory or os.environ.get("TOKENIZER_DIR", "."), name)
        if path.suffix not in (".tiktoken", ".json", ".model"):
            raise ValueError(f"{name} is not a .tiktoken, .json or .model file")
        return cls(path.suffix, path.read_bytes())


def count_tokens(
    documents: DataFrame, vocabulary: Vocabulary, keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Return the `keep` columns and the untruncated token count, `n_tokens`, of each document.

    Null or empty text counts as 0. No special tokens are added, and special-token strings in the
    input are encoded as ordinary text.
    """
    broadcast_content = documents.sparkSession.sparkContext.broadcast(
        vocabulary.content
    )
    kind = vocabulary.kind
    pattern = vocabulary.pattern

    def make_row_counter() -> Callable[[bytes], tuple]:
        count = _make_token_counter(kind, broadcast_content.value, pattern)
        return lambda text: (count(text.decode(errors="replace")),)

    return compute_columns(
        documents, keep, [to_utf8_bytes("text")], "n_tokens long", make_row_counter
    )


def length_histogram(lengths: DataFrame) -> DataFrame:
    """Build a histogram with one row per distinct `n_tokens`.

    Null lengths count as 0, and input rows are not deduplicated. The other output columns are:

    - `n_documents`: the number of documents of that length;
    - `longer_documents` and `longer_tokens`: the suffix sums over all greater lengths;
    - `truncated_tokens`: the tokens remaining if every document is truncated to that length;
    - `cumulative_share`: the fraction of documents of at most that length;
    - `total_documents` and `total_tokens`: the corpus totals.
    """
    length = F.coalesce(F.col("n_tokens").cast("long"), F.lit(0)).alias("n_tokens")
    counts = materialize(lengths.groupBy(length).agg(F.count("*").alias("n_documents")))
    tokens = F.col("n_tokens") * F.col("n_documents")
    totals = counts.agg(F.sum("n_documents"), F.sum(tokens)).first()
    total_documents, total_tokens = (F.lit(value).cast("long") for value in totals)
    suffix_sums = with_preceding_aggregates(
        counts,
        {
            "longer_documents": (F.sum, F.col("n_documents")),
            "longer_tokens": (F.sum, tokens),
        },
        keys=[],
        order=[F.desc("n_tokens")],
        bucket=-F.floor(F.col("n_tokens") / _LENGTHS_PER_BUCKET),
    ).fillna(0)
    dropped_tokens = F.col("longer_tokens") - F.col("n_tokens") * F.col(
        "longer_documents"
    )
    return suffix_sums.withColumns(
        {
            "truncated_tokens": total_tokens - dropped_tokens,
            "cumulative_share": (total_documents - F.col("longer_documents"))
            / total_documents,
            "total_documents": total_documents,
            "total_tokens": total_tokens,
        }
    )


def length_quantiles(histogram: DataFrame, probabilities: Sequence[float]) -> DataFrame:
    """Compute exact document length quantiles.

    Each row has a probability, `share`, and the smallest `n_tokens` that covers at least that
    fraction of documents.
    """
    if not all(0 <= p <= 1 for p in probabilities):
        raise ValueError("shares must lie between 0 and 1")
    total_documents = histogram.agg(F.max("total_documents")).first()[0] or 0
    ranks = [math.ceil(Fraction(str(p)) * total_documents) for p in probabilities]
    targets = F.arrays_zip(
        _array_literal(map(float, probabilities), "double"),
        _array_literal(ranks, "long"),
    )
    return (
        histogram.select("*", F.inline(targets).alias("share", "rank"))
        .filter("total_documents - longer_documents >= rank")
        .groupBy("share")
        .agg(F.min("n_tokens").alias("n_tokens"))
    )


def truncated_totals(histogram: DataFrame, limits: Sequence[int]) -> DataFrame:
    """Compute truncation statistics for each `context_limit`.

    Returns the number of documents over the limit (`cut_documents`), tokens dropped (`cut_tokens`)
    and tokens remaining (`truncated_tokens`).
    """
    if any(limit < 0 for limit in limits):
        raise ValueError("context limits must not be negative")
    exceeds_limit = F.col("n_tokens") > F.col("context_limit")

    def suffix_sum(inclusive_sum_sql: str) -> Column:
        return F.max(F.when(exceeds_limit, F.expr(inclusive_sum_sql)).otherwise(0))

    num_truncated = suffix_sum("longer_documents + n_documents")
    dropped_tokens = suffix_sum(
        "longer_tokens + n_documents * n_tokens"
    ) - num_truncated * F.col("context_limit")
    return (
        histogram.withColumn("context_limit", F.explode(_array_literal(limits, "long")))
        .groupBy("context_limit")
        .agg(
            num_truncated.alias("cut_documents"),
            dropped_tokens.alias("cut_tokens"),
            (F.max("total_tokens") - dropped_tokens).alias("truncated_tokens"),
        )
    )


def _array_literal(values, element_type: str) -> Column:
    return F.array(*map(F.lit, values)).cast(f"array<{element_type}>")


def _make_token_counter(
    kind: str, content: bytes, pattern: str
) -> Callable[[str], int]:
    if kind == ".model":
        processor = sentencepiece.SentencePieceProcessor(model_proto=content)
        return lambda text: len(processor.encode(text))
    if kind == ".json":
        tokenizer = tokenizers.Tokenizer.from_buffer(content)
        tokenizer.encode_special_tokens = True
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return lambda text: len(tokenizer.encode(text, add_special_tokens=False))

    lines = map(bytes.split, content.strip().splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    encoding = tiktoken.Encoding(
        "ranks", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    )

    def count(text: str) -> int:
        if len(text) <= _SAFE_TEXT_CHARS:
            return len(encoding.encode_ordinary(text))
        matches = regex.finditer(pattern, text)
        return sum(len(encoding._encode_single_piece(match[0])) for match in matches)

    return count
