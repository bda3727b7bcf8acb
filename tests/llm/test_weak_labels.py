"""Test the EM label model on labellers of known accuracy and the scorer on held-out labels."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.compare import collect_sorted_rows
from tests.llm.corpus import documents, generate_text, with_conflicting_columns
from tripmart.llm.queries import read_table
from tripmart.llm.weak_labels import (
    fit_label_model,
    score_quality,
    train_quality_scorer,
)


def test_em_recovers_accuracies_and_outperforms_majority_vote():
    rng = np.random.default_rng(3)
    accuracies = np.array([0.95, 0.9, 0.7, 0.6, 0.5])
    coverage = np.array([0.6, 0.7, 0.9, 1, 1])
    y_true = np.where(rng.random((40_000, 1)) < 0.7, 1, -1)
    votes = np.where(rng.random((40_000, 5)) < accuracies, y_true, -y_true)
    votes *= rng.random(votes.shape) < coverage
    model = fit_label_model(*np.unique(votes, axis=0, return_counts=True))
    assert model.accuracies == pytest.approx(accuracies, abs=0.02)
    assert model.good_share == pytest.approx(0.7, abs=0.02)
    model_preds = model.posterior(votes) > 0.5
    majority_preds = votes.sum(axis=1) >= 0
    assert (
        np.mean(model_preds == (y_true.T > 0))
        > np.mean(majority_preds == (y_true.T > 0)) + 0.03
    )


def test_abstentions_do_not_affect_posterior():
    patterns = np.array([[1, 1, 1, 1], [-1, -1, 0, 0], [1, 1, 0, 0]])
    model = fit_label_model(patterns, np.array([800, 150, 50]))
    assert model.posterior(patterns).round(1).tolist() == [1, 0, 1]
    assert model.posterior(np.zeros(4, int)) == pytest.approx(model.good_share)


def test_scorer_agrees_with_held_out_labels(spark, medium_dir):
    docs_df, labels_df = (
        read_table(spark, medium_dir, name) for name in ("documents", "labels")
    )
    scorer = train_quality_scorer(
        docs_df.join(labels_df, "doc_id", "left_anti"), sample_size=500
    )
    scored_df = score_quality(docs_df, scorer).drop("quality").join(labels_df, "doc_id")
    keep_rate_by_label = dict(
        scored_df.groupBy("quality").agg(F.avg(F.col("kept").cast("int"))).collect()
    )
    assert keep_rate_by_label[1] > 0.97
    assert keep_rate_by_label[0] < 0.1


def test_training_handles_edge_cases_and_is_order_independent(spark, rng):
    # Synthetic spam: all-caps text with exclamation marks, and a single repeated word.
    spam = [generate_text(rng, 80).upper().replace(" ", "!! ") for _ in range(10)] + [
        "buy " * 90
    ] * 5
    texts = (
        [generate_text(rng, 120) for _ in range(60)]
        + spam
        + [generate_text(rng, 150_000), None, "", " \n"]
    )
    docs_df = with_conflicting_columns(
        documents(spark, [*texts, (None, texts[0], None, None)])
    )
    scorer = train_quality_scorer(docs_df)
    assert np.array_equal(
        train_quality_scorer(docs_df.repartition(5)).weights, scorer.weights
    )
    scores = collect_sorted_rows(score_quality(docs_df, scorer))
    assert [kept for *_, kept in scores] == [True] * 61 + [False] * 15 + [True] + [
        False
    ] * 3
    assert [quality for _, quality, _ in scores[-3:]] == [0, 0, 0]


def test_scorer_trained_on_empty_corpus_returns_neutral_score(spark):
    scorer = train_quality_scorer(documents(spark, []))
    assert score_quality(documents(spark, []), scorer).isEmpty()
    assert collect_sorted_rows(
        score_quality(documents(spark, ["Some text."]), scorer)
    ) == [(0, 0.5, True)]
