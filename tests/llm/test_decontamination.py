"""Test the matching automaton against a brute-force n-gram search on synthetic benchmark items."""

from __future__ import annotations

import re

import pytest

from tests.compare import collect_sorted_rows
from tests.llm.corpus import documents, numbered_words, with_conflicting_columns
from tripmart.llm.decontamination import drop_contaminated, find_benchmark_overlap
from tripmart.sources.schemas import create_summary_df


def items(spark, *rows):
    return create_summary_df(spark, rows, "item_id long, text string")


def normalized_words(text):
    lowered = (text or "").encode().lower().decode()
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)


def brute_force_overlap(text, benchmark, window):
    doc_words = normalized_words(text)
    matched_positions = set()
    matched_ids = set()
    for item_id, item_text in benchmark:
        item_words = normalized_words(item_text)
        width = min(window, len(item_words))
        ngrams = [
            item_words[i : i + width]
            for i in range(len(item_words) - width + 1)
            if width
        ]
        for i in range(len(doc_words)):
            if doc_words[i : i + width] in ngrams:
                matched_positions.update(range(i, i + width))
                matched_ids.add(str(item_id))
    return len(doc_words), len(matched_positions), sorted(matched_ids - {"None"})


@pytest.mark.parametrize(
    "automaton_words", [400_000, 25], ids=["one automaton", "blocks"]
)
def test_overlap_matches_brute_force(spark, rng, automaton_words):
    def random_text(count):
        tokens = (rng.choice(["a", "A", "b", "é", "É", "1"]) for _ in range(count))
        return "".join(
            token + rng.choice([" ", ", ", "_", "\n", "\0"]) for token in tokens
        )

    benchmark = [(item_id, random_text(rng.randint(3, 8))) for item_id in range(12)]
    benchmark += [benchmark[0], (20, None), (21, "?!"), (None, "b b"), (22, "🙂")]
    texts = [
        None,
        "",
        "...",
        "ab b",
        "🙂 🙂x",
        *(random_text(rng.randint(1, 60)) for _ in range(150)),
    ]
    overlap_df = find_benchmark_overlap(
        with_conflicting_columns(documents(spark, texts)),
        with_conflicting_columns(items(spark, *benchmark)),
        window=4,
        automaton_words=automaton_words,
    )
    rows = sorted(tuple(row) for row in overlap_df.drop("spans").collect())
    assert rows == [
        (n, *brute_force_overlap(text, benchmark, 4)) for n, text in enumerate(texts)
    ]


def test_question_and_answer_spans_use_original_text_offsets(spark):
    schema = "item_id string, question string, answer string"
    benchmark_df = create_summary_df(
        spark, [("q1", "What is é plus two?", "Forty two")], schema
    )
    text = (
        f"{numbered_words('ü', 200_000)} 🙂 WHAT is\n é, plus two... well: forty-two!"
    )
    fields = ["question", "answer"]
    (row,) = find_benchmark_overlap(
        documents(spark, [text]), benchmark_df, fields=fields
    ).collect()
    matched_texts = [text[span.start : span.end] for span in row.spans]
    assert matched_texts == ["WHAT is\n é, plus two", "forty-two"]
    assert (row.n_hit, row.item_ids) == (7, ["q1"])


def test_large_vocabulary_has_no_word_collisions(spark):
    item_text = numbered_words("w", 6000)
    texts = [
        item_text,
        " ".join(reversed(item_text.split())),
        " ".join(item_text.split()[5990:]),
    ]
    overlap_df = find_benchmark_overlap(
        documents(spark, texts), items(spark, (1, item_text))
    )
    assert collect_sorted_rows(overlap_df, "doc_id", "n_hit") == [
        (0, 6000),
        (1, 0),
        (2, 10),
    ]


def test_drop_contaminated_preserves_clean_rows(spark):
    docs_df = with_conflicting_columns(
        documents(spark, [(1, "x y"), (2, "y x"), (2, "y x"), (None, None)])
    )
    clean_df = drop_contaminated(docs_df, items(spark, (1, "X, Y")))
    assert clean_df.columns == docs_df.columns
    assert collect_sorted_rows(clean_df, "doc_id", "spans") == [
        (None, "theirs"),
        (2, "theirs"),
        (2, "theirs"),
    ]
    assert drop_contaminated(docs_df, items(spark)).count() == 4
    assert drop_contaminated(documents(spark, []), items(spark, (1, "x"))).isEmpty()
