"""Test the metric join against a brute-force all-pairs comparison."""

from __future__ import annotations

from fractions import Fraction

import pytest

from tests.compare import collect_sorted_rows
from tests.llm.corpus import documents, numbered_words, with_conflicting_columns, words
from tripmart.llm import jaccard
from tripmart.llm import metric_join as join
from tripmart.llm.jaccard import drop_near_duplicates, jaccard_groups
from tripmart.sources.schemas import create_summary_df
from tripmart.sources.scratch import Scratch


def shingles(text, width):
    tokens = words((text or "").encode().lower().decode())
    count = max(len(tokens) - width + 1, 1) if tokens else 0
    return {tuple(tokens[i : i + width]) for i in range(count)}


def meets_jaccard_threshold(left, right, threshold):
    return bool(left) and len(left & right) >= Fraction(str(threshold)) * len(
        left | right
    )


def brute_force_groups(texts, width, threshold):
    sets = [shingles(text, width) for text in texts]
    adjacency = [
        [
            n
            for n, right in enumerate(sets)
            if meets_jaccard_threshold(left, right, threshold)
        ]
        for left in sets
    ]
    labels, previous_labels = list(range(len(sets))), None
    while labels != previous_labels:
        previous_labels = labels
        labels = [
            min(previous_labels[n] for n in [node, *neighbours])
            for node, neighbours in enumerate(adjacency)
        ]
    return [
        (n, len(sets[n]), labels[n], max(len(adjacency[n]) - 1, 0))
        for n in range(len(sets))
    ]


def apply_random_edits(rng, text, num_edits):
    tokens = text.split()
    for _ in range(num_edits):
        tokens[rng.randrange(len(tokens))] = f"edit{rng.randrange(30)}"
    return " ".join(tokens)


def generate_near_duplicate_corpus(rng):
    """Generate near-duplicates, overlapping windows, texts sharing a passage, and unique texts."""
    base = numbered_words("b", 90)
    passage = numbered_words("p", 50)
    chain_text = numbered_words("r", 400)
    texts = [
        apply_random_edits(rng, base, rng.choice([0, 1, 1, 2, 3, 6])) for _ in range(80)
    ]
    texts += [" ".join(chain_text.split()[i : i + 60]) for i in range(0, 340, 7)]
    texts += [
        f"{passage} {numbered_words(f'o{n}x', rng.randint(1, 25))}" for n in range(40)
    ]
    texts += [numbered_words(f"l{n}x", rng.randint(1, 30)) for n in range(20)]
    texts += [
        None,
        "",
        " \n",
        "A b",
        "a\tB ",
        "a b c",
        "É",
        "é",
        "a\u00a0b",
        "x " * 40,
        "x " * 5,
    ]
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize(("width", "threshold"), [(5, 0.75), (2, 0.4)])
def test_groups_and_link_counts_match_brute_force(spark, rng, width, threshold):
    texts = generate_near_duplicate_corpus(rng)
    groups_df = jaccard_groups(
        with_conflicting_columns(documents(spark, texts)), width, threshold
    )
    assert collect_sorted_rows(groups_df) == brute_force_groups(texts, width, threshold)


@pytest.mark.usefixtures("as_if_large")
def test_small_tiles_without_broadcast_match_brute_force(spark, rng):
    texts = generate_near_duplicate_corpus(rng)
    groups_df = jaccard_groups(documents(spark, texts), tile_load=2000)
    assert collect_sorted_rows(groups_df) == brute_force_groups(texts, 5, 0.75)


def test_shingle_sets_are_shuffled_only_for_joins(spark, rng, shuffles_of):
    docs_df = documents(spark, generate_near_duplicate_corpus(rng)).coalesce(1)
    assert shuffles_of("elements", lambda: jaccard_groups(docs_df)) == 4


def test_texts_that_share_only_a_phrase_are_not_shuffled(spark, rows_shuffled):
    texts = [
        f"{numbered_words('p', 20)} {numbered_words(f'l{n}x', 400)}" for n in range(100)
    ]
    shingler = jaccard._Shingler(5, Fraction(3, 4))
    with Scratch() as scratch:
        shingled_df = jaccard._shingle_documents(
            documents(spark, [*texts, texts[0]]), shingler, scratch
        )
        assert rows_shuffled("text", shingled_df) < 10
        assert collect_sorted_rows(
            shingled_df.filter("elements IS NOT NULL"), "doc_id"
        ) == [(0,), (100,)]


def test_multi_pass_shingle_counting_matches_brute_force(spark, rng, monkeypatch):
    monkeypatch.setattr(jaccard, "_SHINGLES_PER_PASS", 4000)
    texts = generate_near_duplicate_corpus(rng)
    assert collect_sorted_rows(
        jaccard_groups(documents(spark, texts))
    ) == brute_force_groups(texts, 5, 0.75)


def count_neighbours_in_region(spark, sets, tile_load):
    rows = [(point_id, sorted(elements), 1) for point_id, elements in enumerate(sets)]
    points_df = create_summary_df(
        spark, rows, "point long, elements array<long>, weight long"
    )
    regions_df = points_df.selectExpr(
        "0 AS region", "point", "bigint(size(elements)) AS size"
    )
    with Scratch() as scratch:
        links_df = join.metric_join(
            points_df, regions_df, Fraction(3, 4), tile_load, scratch
        )
        return [
            count
            for _, count in collect_sorted_rows(links_df.groupBy("point").sum("reach"))
        ]


def test_pivot_partitioning_of_single_region_matches_brute_force(spark, rng):
    sets = [
        set(rng.sample(range(start, start + 16), 13))
        for start in rng.choices(range(0, 60, 3), k=200)
    ]
    expected = [
        sum(meets_jaccard_threshold(left, right, 0.75) for right in sets)
        for left in sets
    ]
    assert count_neighbours_in_region(spark, sets, 4000) == expected


def test_dense_cluster_skips_pairwise_comparison(spark, monkeypatch):
    def fail_if_called(*_):
        raise AssertionError("a tile was joined")

    monkeypatch.setattr(join, "_join_tile", fail_if_called)
    cluster = [{*range(100), 1000 + i} - {i % 100} for i in range(3000)]
    assert count_neighbours_in_region(spark, cluster, 50_000) == [3000] * 3000


def test_threshold_is_inclusive_and_long_texts_are_not_truncated(spark):
    long_text = numbered_words("w", 120_000)
    shared_prefix_text = f"{numbered_words('w', 60_000)} {numbered_words('z', 60_000)}"
    boundary_texts = list(map(numbered_words, "aabb", (7, 8, 6, 7)))
    groups_df = jaccard_groups(
        documents(
            spark, [*boundary_texts, long_text, f"x {long_text}", shared_prefix_text]
        )
    )
    assert [row[2] for row in collect_sorted_rows(groups_df)] == [0, 0, 2, 3, 4, 4, 6]


def test_deduplication_keeps_one_row_per_group(spark):
    text = numbered_words("w", 60)
    rows = [
        (3, text),
        (3, text),
        (5, f"{text} x"),
        (None, text),
        (6, None),
        (7, ""),
        (7, ""),
    ]
    rows += [(None, "own"), (8, "one"), (8, "two"), (8, text), (9, "two")]
    docs_df = with_conflicting_columns(documents(spark, rows))
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    expected = [(None, "own"), (3, text), (6, None), (7, ""), (8, "one"), (8, "two")]
    assert collect_sorted_rows(deduplicated_df, "doc_id", "text") == expected


def test_deduplication_avoids_shuffling_unique_texts(spark, rows_shuffled):
    unique_rows = [(n, numbered_words(f"l{n}x", 20)) for n in range(200)]
    duplicates = [
        unique_rows[0],
        (200, unique_rows[1][1]),
        (None, unique_rows[2][1]),
        (None, "own"),
        (None, "own"),
    ]
    deduplicated_df = drop_near_duplicates(
        documents(spark, [*unique_rows, *duplicates])
    )
    assert rows_shuffled("text", deduplicated_df) < 30
    assert collect_sorted_rows(deduplicated_df, "doc_id", "text") == [
        (None, "own"),
        *unique_rows,
    ]


def test_handles_empty_corpus(spark):
    assert collect_sorted_rows(jaccard_groups(documents(spark, []))) == []
