"""Test anchor-and-extend substring deduplication against a brute-force window comparison."""

from __future__ import annotations

import math

import pytest

from tests.compare import collect_sorted_rows
from tests.llm.corpus import documents, numbered_words, with_conflicting_columns, words
from tripmart.llm.substrings import DIFFERENCE_COVERS, remove_repeated_passages


def brute_force_removal(rows, window):
    def get_ngrams(text):
        tokens = words(text)
        return [
            tuple(tokens[pos : pos + window]) for pos in range(len(tokens) - window + 1)
        ]

    min_doc_ids = {}
    for doc_id, text in rows:
        for ngram in get_ngrams(text):
            min_doc_ids[ngram] = min(min_doc_ids.get(ngram, math.inf), doc_id)
    for doc_id, text in rows:
        starts = [
            pos
            for pos, ngram in enumerate(get_ngrams(text))
            if min_doc_ids[ngram] < doc_id
        ]
        removed = {pos + offset for pos in starts for offset in range(window)}
        yield doc_id, len(removed), [
            word for pos, word in enumerate(words(text)) if pos not in removed
        ]


def run_passage_removal(spark, rows, window):
    result_df = remove_repeated_passages(documents(spark, rows).repartition(3), window)
    return sorted(
        (row.doc_id, row.n_removed, words(row.text)) for row in result_df.collect()
    )


@pytest.mark.parametrize(("period", "cover"), DIFFERENCE_COVERS.items())
def test_difference_cover_generates_all_residues(period, cover):
    assert {(a - b) % period for a in cover for b in cover} == set(range(period))


def test_removes_50_word_but_not_49_word_repeats_at_every_alignment(spark):
    rows = []
    for length in (49, 50):
        for offsets in ((left, right) for left in range(31) for right in range(31)):
            passage = numbered_words(f"p{len(rows)}x", length)
            for offset in offsets:
                rows.append(
                    (len(rows), f"{numbered_words(f'd{len(rows)}x', offset)} {passage}")
                )
    actual = run_passage_removal(spark, rows, 50)
    assert actual == list(brute_force_removal(rows, 50))
    assert sum(n_removed for _, n_removed, _ in actual) == 31 * 31 * 50


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("window", [1, 6, 12, 50])
def test_overlapping_and_periodic_copies_match_brute_force(spark, rng, window):
    source = rng.choices("abc", k=600) + ["a", "b"] * 60

    def concat_random_slices():
        starts = [rng.randrange(len(source)) for _ in range(rng.randint(1, 3))]
        return " ".join(
            word for pos in starts for word in source[pos : pos + rng.randint(1, 110)]
        )

    rows = [(rng.randint(-20, 40), concat_random_slices()) for _ in range(60)]
    assert run_passage_removal(spark, rows, window) == sorted(
        brute_force_removal(rows, window)
    )


def test_preserves_whitespace_and_handles_edge_cases(spark):
    rows = [
        (1, "a b c"),
        (1, "a b c"),
        (2, "x\ny  a\tb c\nz é\n"),
        (3, "A b c"),
        (None, "a b c"),
    ]
    docs_df = with_conflicting_columns(
        documents(spark, [*rows, (4, None), (5, " "), (6, "q r s q r s")])
    )
    result_df = remove_repeated_passages(docs_df, 3)
    assert collect_sorted_rows(
        result_df, "doc_id", "text", "n_words", "n_removed", "owner"
    ) == [
        (None, "", 3, 3, "theirs"),
        *[(1, "a b c", 3, 0, "theirs")] * 2,
        (2, "x\ny  z é", 7, 3, "theirs"),
        (3, "A b c", 3, 0, "theirs"),
        (4, None, 0, 0, "theirs"),
        (5, " ", 0, 0, "theirs"),
        (6, "q r s q r s", 6, 0, "theirs"),
    ]
    assert [tuple(span) for span in result_df.filter("doc_id = 2").first().removed] == [
        (2, 5)
    ]
    assert remove_repeated_passages(documents(spark, [])).isEmpty()


def test_very_long_texts_are_compared_in_full(spark):
    long_text = numbered_words("w", 600_000)
    result_df = remove_repeated_passages(
        documents(spark, [long_text, f"own {long_text} end", long_text[-800:]])
    )
    assert collect_sorted_rows(result_df, "doc_id", "n_removed") == [
        (0, 0),
        (1, 600_000),
        (2, 100),
    ]
