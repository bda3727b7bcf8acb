"""Test the temperature exponent against its definition and the mixture against target weights."""

from __future__ import annotations

import math
from collections import Counter
from itertools import accumulate

import pytest

from tests.compare import assert_same_rows, collect_sorted_rows
from tests.llm.corpus import documents, with_conflicting_columns
from tripmart.llm.mixing import choose_temperature, mix_sources

SOURCE_SIZES = [(90_000, 1), (4_000, 2), (500, 4)]


def weights(temperature):
    return [
        n**temperature.exponent / temperature.normaliser
        for n, k in SOURCE_SIZES
        for _ in range(k)
    ]


def test_exponent_meets_target_entropy_unless_limited_by_max_epochs():
    unconstrained_weights = weights(
        choose_temperature(SOURCE_SIZES, target_entropy=0.9, max_epochs=100)
    )
    assert sum(unconstrained_weights) == pytest.approx(1)
    assert -sum(w * math.log(w) for w in unconstrained_weights) == pytest.approx(
        0.9 * math.log(7)
    )
    constrained = choose_temperature(SOURCE_SIZES, target_entropy=0.9, max_epochs=3)
    assert 2.999 < weights(constrained)[-1] * constrained.budget / 500 <= 3
    assert choose_temperature(SOURCE_SIZES, target_entropy=0.1).exponent == 1
    assert choose_temperature([(10, 3)], target_entropy=1).exponent == 1
    with pytest.raises(ValueError, match="epochs"):
        choose_temperature(SOURCE_SIZES, budget=500_000)


@pytest.mark.usefixtures("as_if_large")
def test_stream_fills_source_budgets_evenly_with_contiguous_offsets(spark, rng):
    doc_counts = {"hot": 1500, "middle": 200, None: 60}
    sources = [source for source, count in doc_counts.items() for _ in range(count)]
    rows = [
        (n, "w " * rng.randint(1, 20), "en", source) for n, source in enumerate(sources)
    ]
    docs_df = documents(spark, rows)
    options = {"budget": 12_000, "target_entropy": 0.9, "block_documents": 16}
    mixed_df = mix_sources(docs_df, **options)
    stream = sorted(mixed_df.collect(), key=lambda row: row.position)

    for source, count in doc_counts.items():
        source_rows = [row for row in stream if row.source == source]
        offsets = list(accumulate((row.n_tokens for row in source_rows), initial=0))
        assert [row.source_offset for row in source_rows] == offsets[:-1]
        assert offsets[-1] == pytest.approx(
            source_rows[0].source_weight * 12_000, abs=10.5
        )
        first_half_tokens = sum(
            row.n_tokens for row in source_rows if row.position < 0.5
        )
        assert first_half_tokens == pytest.approx(offsets[-1] / 2, abs=20)
        assert [row.epoch for row in source_rows] == [
            i // count for i in range(len(source_rows))
        ]
        assert len({(row.doc_id, row.epoch) for row in source_rows}) == len(source_rows)
    small_source_doc_ids = [row.doc_id for row in stream if row.source is None]
    assert len(small_source_doc_ids) > 120
    assert small_source_doc_ids[:60] != small_source_doc_ids[60:120]

    assert_same_rows(mix_sources(docs_df.repartition(5), **options), mixed_df)
    assert collect_sorted_rows(
        mix_sources(docs_df, seed=1, **options), "doc_id"
    ) != collect_sorted_rows(mixed_df, "doc_id")


def test_handles_edge_case_rows_in_single_source(spark):
    rows = [(1, "a b"), (1, "a b"), (1, "c"), (None, "d e f"), (2, None), (3, " ")]
    mixed_df = mix_sources(
        with_conflicting_columns(documents(spark, [*rows, (4, "w " * 10**5)]))
    )
    assert Counter(
        collect_sorted_rows(mixed_df, "doc_id", "n_tokens", "epoch", "key")
    ) == {
        (None, 3, 0, "theirs"): 1,
        (1, 1, 0, "theirs"): 1,
        (1, 2, 0, "theirs"): 2,
        (4, 10**5, 0, "theirs"): 1,
    }


def test_handles_precomputed_token_counts_and_empty_corpus(spark):
    mixed_df = mix_sources(documents(spark, ["abc", "de"]), tokens="n_chars", budget=10)
    assert collect_sorted_rows(mixed_df, "n_tokens", "epoch") == [
        (2, 0),
        (2, 1),
        (3, 0),
        (3, 1),
    ]
    assert mix_sources(documents(spark, [])).isEmpty()
