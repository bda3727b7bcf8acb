"""Test token statistics against reference tokenizers that encode each text individually."""

from __future__ import annotations

import math

import pytest
import sentencepiece
import tokenizers

from tests.compare import collect_sorted_rows
from tests.llm.corpus import documents, generate_text, with_conflicting_columns
from tripmart.llm.token_counts import (
    Vocabulary,
    count_tokens,
    length_histogram,
    length_quantiles,
    truncated_totals,
)
from tripmart.sources.schemas import create_summary_df

EDGE_CASE_TEXTS = [
    None,
    "",
    " \n\n ",
    "it's 1234 <|endoftext|> <s>",
    "é漢字🙂\0",
    "same",
    "same",
]


@pytest.mark.parametrize("name", ["byte_bpe_50k.tiktoken", "byte_bpe_50k.json"])
def test_both_vocabulary_formats_match_full_text_token_counts(spark, rng, name):
    reference = tokenizers.Tokenizer.from_buffer(
        Vocabulary.read("byte_bpe_50k.json").content
    )
    reference.encode_special_tokens = True
    texts = [*EDGE_CASE_TEXTS, generate_text(rng, 60_000), "a" + " " * 1_200_000 + "b"]
    counts_df = count_tokens(
        with_conflicting_columns(documents(spark, texts)), Vocabulary.read(name)
    )
    assert collect_sorted_rows(counts_df) == [
        (i, len(reference.encode(text or ""))) for i, text in enumerate(texts)
    ]


def test_sentencepiece_counts(spark):
    vocabulary = Vocabulary.read("piece_bpe_32k.model")
    reference = sentencepiece.SentencePieceProcessor(model_proto=vocabulary.content)
    expected = [
        (i, len(reference.encode(text or ""))) for i, text in enumerate(EDGE_CASE_TEXTS)
    ]
    assert (
        collect_sorted_rows(count_tokens(documents(spark, EDGE_CASE_TEXTS), vocabulary))
        == expected
    )


def test_histogram_truncated_totals_and_quantiles_match_brute_force(spark, rng):
    token_counts = [
        None,
        0,
        7,
        7,
        7,
        *(int(rng.expovariate(1 / 1500)) for _ in range(195)),
    ]
    lengths = sorted(length or 0 for length in token_counts)
    histogram_df = length_histogram(
        create_summary_df(spark, zip(token_counts), "n_tokens long")
    )

    def count_retained(limit):
        return sum(min(length, limit) for length in lengths)

    actual = collect_sorted_rows(
        histogram_df, "n_tokens", "n_documents", "truncated_tokens", "total_tokens"
    )
    assert actual == [
        (n, lengths.count(n), count_retained(n), sum(lengths))
        for n in sorted(set(lengths))
    ]
    limits = [0, 6, 7, 1024, 2047, 10**9]
    assert collect_sorted_rows(truncated_totals(histogram_df, limits)) == [
        (
            limit,
            sum(n > limit for n in lengths),
            sum(lengths) - count_retained(limit),
            count_retained(limit),
        )
        for limit in limits
    ]
    percentiles = [0, 7, 50, 99, 100]
    assert sorted(
        collect_sorted_rows(
            length_quantiles(histogram_df, [p / 100 for p in percentiles])
        )
    ) == [
        (p / 100, lengths[max(math.ceil(p * len(lengths) / 100) - 1, 0)])
        for p in percentiles
    ]


def test_empty_corpus_returns_empty_histogram(spark):
    counts_df = count_tokens(
        documents(spark, []), Vocabulary.read("byte_bpe_50k.tiktoken")
    )
    histogram_df = length_histogram(counts_df)
    assert histogram_df.isEmpty()
    assert length_quantiles(histogram_df, [0.5]).isEmpty()
    assert truncated_totals(histogram_df, [8]).isEmpty()
