"""Per-document text statistics, computed with native Spark expressions only."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmart.functions.columns import quoted
from tripmart.llm.expressions import (
    let,
    or_empty,
    group_into_ranges,
    total,
    split_words,
)

REPEAT_WINDOW = 8

_SYMBOL_PATTERN = "[#*$%&|<>]"


def text_statistics(
    documents: DataFrame, keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Return the `keep` columns and these counts over each full text, all 0 if it is null or empty:

    - `n_words`, split on ASCII whitespace, and `word_chars`, the code points in those words;
    - `n_symbols` (any of `#*$%&|<>`) and `n_capitals`;
    - `n_dup_lines`: non-blank lines that duplicate an earlier line;
    - `n_repeat_words`: words covered by a repeated 8-gram, including its first occurrence.
    """
    text = or_empty("text")

    def compute_counts(words: Column) -> Column:
        counts = {
            "n_words": F.size(words),
            "word_chars": F.length(F.array_join(words, "")),
            "n_symbols": F.regexp_count(text, F.lit(_SYMBOL_PATTERN)),
            "n_dup_lines": let(_non_blank_lines(text), _count_duplicates),
            "n_repeat_words": _count_repeated_words(words),
            "n_capitals": F.regexp_count(text, F.lit(r"\p{Lu}")),
        }
        return F.struct(
            *(count.cast("long").alias(name) for name, count in counts.items())
        )

    # Emit the counts from a generator so they are evaluated once, regardless of downstream use.
    stats = documents.select(
        F.struct(*map(quoted, keep)).alias("kept"),
        F.inline(F.transform(F.array(split_words("text")), compute_counts)),
    )
    result_cols = stats.columns[1:]
    keep_cols = (
        F.col("kept")[c].alias(c) for c in keep if c.lower() not in result_cols
    )
    return stats.select(*keep_cols, *result_cols)


def _non_blank_lines(text: Column) -> Column:
    return F.filter(
        F.split(text, "\n"), lambda line: F.btrim(line, F.lit(" \t\v\f\r")) != ""
    )


def _count_duplicates(values: Column) -> Column:
    """Count the array elements that duplicate an earlier element."""
    return F.size(values) - F.size(F.array_distinct(values))


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by repeated n-grams.

    A cheap hash check rules out most texts; for the rest, n-grams are sorted and compared exactly.
    """
    starts = F.sequence(F.lit(0), F.size(words) - REPEAT_WINDOW)

    def hash_ngrams(hashes: Column) -> Column:
        return F.transform(
            starts,
            lambda start: F.xxhash64(
                *(hashes[start + i] for i in range(REPEAT_WINDOW))
            ),
        )

    def build_ngram(start: Column) -> Column:
        ngram_text = F.array_join(F.slice(words, start + 1, REPEAT_WINDOW), " ")
        return F.struct(ngram_text.alias("words"), start.alias("at"))

    def count_covered_words(sorted_ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, index: Column) -> Column:
            before, after = (
                F.get(sorted_ngrams, index + offset)["words"] for offset in (-1, 1)
            )
            return before.eqNullSafe(ngram["words"]) | after.eqNullSafe(ngram["words"])

        spans = group_into_ranges(
            F.filter(sorted_ngrams, is_duplicate)["at"], REPEAT_WINDOW
        )
        lengths = F.transform(
            spans, lambda span: span["last"] - span["first"] + REPEAT_WINDOW
        )
        return total(lengths, "int")

    hashes = F.transform(words, lambda word: F.xxhash64(word))
    return (
        F.when(F.size(words) <= REPEAT_WINDOW, 0)
        .when(let(let(hashes, hash_ngrams), _count_duplicates) == 0, 0)
        .otherwise(
            let(F.sort_array(F.transform(starts, build_ngram)), count_covered_words)
        )
    )
