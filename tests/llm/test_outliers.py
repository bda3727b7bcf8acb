"""Test text statistics against plain Python and robust distances against NumPy concentration steps."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.compare import collect_sorted_rows
from tests.llm.corpus import (
    documents,
    numbered_words,
    generate_text,
    with_conflicting_columns,
    words,
)
from tripmart.llm.outliers import reject_outliers, robust_distances
from tripmart.llm.queries import read_table
from tripmart.llm.text_statistics import text_statistics
from tripmart.sources.schemas import create_summary_df


def brute_force(text):
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    ngrams = [tuple(tokens[i : i + 8]) for i in range(len(tokens) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        i + offset
        for i, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(8)
    }
    symbol_count = sum(character in "#*$%&|<>" for character in text or "")
    return (
        len(tokens),
        sum(map(len, tokens)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_statistics_match_brute_force(spark, rng):
    def random_text():
        tokens = rng.choices(
            ["a", "a", "a", "a", "É🙂", "<#>", "\u00a0"], k=rng.randint(1, 90)
        )
        return "".join(
            token + rng.choice([" ", " ", "\n", "\r\n", " \v\f\n\t"])
            for token in tokens
        )

    long_text = numbered_words("w", 60_000)
    texts = [
        None,
        "",
        "\n \n \n",
        "a " * 8,
        "a " * 9,
        f"{long_text} x {long_text[:999]}",
        "a " * 60_000,
    ]
    texts += [random_text() for _ in range(200)]
    actual = collect_sorted_rows(
        text_statistics(with_conflicting_columns(documents(spark, texts)))
    )
    assert [row[1:6] for row in actual] == list(map(brute_force, texts))


def run_concentration_steps(points, inliers, support_fraction):
    """Return Mahalanobis distances after exact concentration steps from known inliers."""
    for _ in range(50):
        deviations = points - inliers.mean(axis=0)
        squared_distances = (
            deviations @ np.linalg.inv(np.cov(inliers.T)) * deviations
        ).sum(axis=1)
        inliers = points[
            np.argsort(squared_distances)[: int(support_fraction * len(points))]
        ]
    return np.sqrt(squared_distances)


@pytest.mark.usefixtures("as_if_large")
def test_clustered_outliers_are_not_masked(spark):
    rng = np.random.default_rng(5)
    inliers = rng.normal(size=(850, 3)) @ np.array(
        [[1, 0.95, 0], [0, 0.3, 0], [0, 0, 2]]
    )
    # The outliers are typical in each dimension but break the correlation between the first two.
    points = np.vstack([inliers, rng.normal([1.5, -1.5, 0], 0.1, size=(150, 3))])
    groups = {"plain": points, "moved": points * [5, -1, 0.2] + 40}
    rows = [
        (name, n, list(p))
        for name, group in groups.items()
        for n, p in enumerate(group)
    ]
    vectors_df = create_summary_df(
        spark, rows, "group string, n long, vector array<double>"
    )
    actual = collect_sorted_rows(
        robust_distances(vectors_df, [1e-4] * 3), "group", "n", "distance"
    )
    for name in groups:
        distances = np.array(
            [distance for group, _, distance in actual if group == name]
        )
        assert distances[:850].max() < 5 < distances[850:].min()
        assert (
            np.corrcoef(distances, run_concentration_steps(points, inliers, 0.75))[0, 1]
            > 0.999
        )


def test_detects_outliers_per_source(spark, rng):
    def generate_table_text():
        return generate_text(rng, 100).replace(" ", " | ")

    inliers = [
        (0, generate_text(rng, rng.randint(60, 300)), "en", "news") for _ in range(80)
    ]
    inliers += [(0, generate_table_text(), "en", "tables") for _ in range(80)]
    anomalies = [
        (1, generate_table_text(), "en", "news"),
        (2, generate_table_text(), None, None),
        (3, None),
        (4, "a b " * 50),
    ]
    boundary_rows = [
        (5, numbered_words("w", 19), "x", "y"),
        (6, numbered_words("w", 20), "x", "y"),
    ]
    flagged_df = reject_outliers(
        with_conflicting_columns(
            documents(spark, [*inliers, inliers[0], *anomalies, *boundary_rows])
        )
    )
    assert Counter(
        collect_sorted_rows(flagged_df, "doc_id", "base_failed", "kept")
    ) == {
        (0, False, True): 161,
        (1, False, False): 1,
        (2, False, True): 1,
        (3, True, False): 1,
        (4, True, False): 1,
        (5, True, False): 1,
        (6, False, True): 1,
    }


def test_outlier_flags_agree_with_held_out_labels(spark, medium_dir):
    docs_df, labels_df = (
        read_table(spark, medium_dir, name) for name in ("documents", "labels")
    )
    flagged_df = (
        reject_outliers(docs_df).filter("NOT base_failed").join(labels_df, "doc_id")
    )
    keep_rates = dict(
        flagged_df.groupBy("quality").agg(F.avg(F.col("kept").cast("int"))).collect()
    )
    assert keep_rates[1] > 0.98
    assert keep_rates[0] < 0.2


def test_handles_empty_corpus(spark):
    assert reject_outliers(documents(spark, [])).isEmpty()
