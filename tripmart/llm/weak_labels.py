"""A document quality classifier trained with weak supervision.

Cheap labelling functions (labellers) vote on each document or abstain. Expectation-maximisation
estimates their accuracies from their agreement, mapping each vote pattern to the probability that
the document is good. These soft labels then train a linear model over hashed features, which
generalises to documents that no labeller covers.

See Dawid and Skene, "Maximum Likelihood Estimation of Observer Error-Rates Using the EM Algorithm"
(1979), and Ratner et al., "Data Programming" (NeurIPS 2016).
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.llm.expressions import or_empty
from tripmart.llm.hashing import hash_words
from tripmart.llm.tasks import compute_columns, iter_tuples, to_utf8_bytes
from tripmart.operators.joins import broadcast_if_small
from tripmart.sources.scratch import Scratch

BAD, ABSTAIN, GOOD = -1, 0, 1

# The driver collects one count per vote pattern, so at most 3 ** MAX_LABELLERS rows.
MAX_LABELLERS = 11

_NUM_FEATURES = 1 << 18
_WORD_FEATURE_WEIGHT = 0.3
_EPOCHS = 4
_MIN_STEPS = 5_000
_LEARNING_RATE = 0.5

# Character class of each byte value. Non-ASCII bytes are treated as lowercase.
_LOWER, _UPPER, _DIGIT, _SPACE, _NEWLINE, _PUNCTUATION, _SYMBOL = range(7)
_CHAR_CLASS_LOOKUP = np.full(256, _SYMBOL, np.uint8)
_CHAR_CLASS_LOOKUP[[*range(ord("a"), ord("z") + 1), *range(128, 256)]] = _LOWER
_CHAR_CLASS_LOOKUP[ord("A") : ord("Z") + 1] = _UPPER
_CHAR_CLASS_LOOKUP[ord("0") : ord("9") + 1] = _DIGIT
_CHAR_CLASS_LOOKUP[list(b" \t\v\f\r")] = _SPACE
_CHAR_CLASS_LOOKUP[ord("\n")] = _NEWLINE
_CHAR_CLASS_LOOKUP[list(b""".,;:?'"()-""")] = _PUNCTUATION


class Text:
    """Labeller input: the UTF-8 `content` and its `words` and `lines`.

    Labellers only receive texts with at least one word and one line.
    """

    def __init__(self, content: bytes) -> None:
        self.content = content
        self.words = content.split()
        self.lines = [line for line in map(bytes.strip, content.split(b"\n")) if line]
        self.classes = np.bincount(
            _CHAR_CLASS_LOOKUP.take(np.frombuffer(content, np.uint8)), minlength=7
        )


Labeller = Callable[[Text], int]


def _vote(is_good: bool, is_bad: bool) -> int:
    return BAD if is_bad else GOOD if is_good else ABSTAIN


def _label_by_symbol_ratio(text: Text) -> int:
    ratio = text.classes[_SYMBOL] / len(text.words)
    return _vote(ratio < 0.03, ratio > 0.2)


def _label_by_uppercase_ratio(text: Text) -> int:
    ratio = text.classes[_UPPER] / max(text.classes[_UPPER] + text.classes[_LOWER], 1)
    return _vote(0.005 < ratio < 0.08, ratio > 0.3)


def _label_by_letter_ratio(text: Text) -> int:
    ratio = text.classes[_LOWER] / len(text.content)
    return _vote(ratio > 0.74, ratio < 0.6)


def _label_by_punctuation_ratio(text: Text) -> int:
    ratio = text.classes[_PUNCTUATION] / len(text.words)
    return _vote(0.08 < ratio < 0.3, len(text.words) >= 30 and not 0.03 < ratio < 0.6)


def _label_by_line_endings(text: Text) -> int:
    ratio = sum(line[-1] in b'.?!"' for line in text.lines) / len(text.lines)
    return _vote(ratio > 0.85, ratio < 0.6)


def _label_by_top_word_ratio(text: Text) -> int:
    if len(text.words) < 20:
        return ABSTAIN
    ratio = np.unique(hash_words(text.words), return_counts=True)[1].max() / len(
        text.words
    )
    return _vote(ratio < 0.12, ratio > 0.2)


def _label_by_word_repetition(text: Text) -> int:
    """Vote on the fraction of words that repeat two positions later, as in `a a a` or `a | b | c`."""
    if len(text.words) < 10:
        return ABSTAIN
    ratio = sum(map(bytes.__eq__, text.words, text.words[2:])) / len(text.words)
    return _vote(ratio < 0.05, ratio > 0.15)


def _label_by_compression_ratio(text: Text) -> int:
    if len(text.content) < 200:
        return ABSTAIN
    ratio = len(zlib.compress(text.content, 1)) / len(text.content)
    return _vote(0.38 < ratio < 0.7, ratio < 0.28)


def _label_by_word_count(text: Text) -> int:
    return _vote(len(text.words) >= 50, len(text.words) < 3)


LABELLERS: Mapping[str, Labeller] = {
    "symbols": _label_by_symbol_ratio,
    "capitals": _label_by_uppercase_ratio,
    "letters": _label_by_letter_ratio,
    "punctuation": _label_by_punctuation_ratio,
    "line_ends": _label_by_line_endings,
    "commonest_word": _label_by_top_word_ratio,
    "stutter": _label_by_word_repetition,
    "compression": _label_by_compression_ratio,
    "length": _label_by_word_count,
}


@dataclass(frozen=True)
class LabelModel:
    """The class prior `good_share` and the vote likelihoods `chances[is_good, labeller, vote + 1]`."""

    good_share: float
    chances: np.ndarray

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the posterior probability of the good class for each row of votes."""
        log_lik_bad, log_lik_good = np.log(self.chances)[
            :, np.arange(votes.shape[-1]), votes + 1
        ].sum(axis=-1)
        return _sigmoid(
            log_lik_good
            - log_lik_bad
            + math.log(self.good_share / (1 - self.good_share))
        )

    @property
    def accuracies(self) -> np.ndarray:
        """The estimated accuracy of each labeller, excluding abstentions."""
        joint = (
            self.chances
            * np.array([1 - self.good_share, self.good_share])[:, None, None]
        )
        correct = joint[0, :, 0] + joint[1, :, 2]
        incorrect = joint[0, :, 2] + joint[1, :, 0]
        return correct / (correct + incorrect)


@dataclass(frozen=True)
class QualityScorer:
    label_model: LabelModel
    weights: np.ndarray


def fit_label_model(
    patterns: np.ndarray, counts: np.ndarray, max_iterations: int = 500
) -> LabelModel:
    """Fit the label model with EM over the distinct vote patterns and their counts.

    Patterns with any BAD vote are initialised as probably bad, which also prevents label
    switching. Each labeller has a weak prior of being better than chance. Both classes share one
    abstention rate; otherwise short texts would be penalised because many labellers skip them.
    """
    one_hot_votes = (patterns[:, :, None] == np.array([BAD, ABSTAIN, GOOD])).astype(
        float
    )
    prior = np.array([[[1.0, 0, 0.5]], [[0.1, 0, 2.0]]])
    abstain_rates = (counts @ one_hot_votes[:, :, 1] + 1) / (counts.sum() + 2)
    one_hot_votes[:, :, 1] = 0
    p_good = 0.95 * 0.1 ** (patterns == BAD).sum(axis=1)
    for _ in range(max_iterations):
        class_counts = np.stack([1 - p_good, p_good]) * counts
        vote_counts = np.einsum("cp,plv->clv", class_counts, one_hot_votes) + prior
        class_prior = (class_counts[1].sum() + 1) / (counts.sum() + 2)
        likelihoods = (
            vote_counts
            / vote_counts.sum(axis=2, keepdims=True)
            * (1 - abstain_rates[:, None])
        )
        likelihoods[:, :, 1] = abstain_rates
        model = LabelModel(float(class_prior), likelihoods)
        previous_p_good = p_good
        p_good = model.posterior(patterns)
        if np.allclose(previous_p_good, p_good, rtol=0, atol=1e-8):
            break
    return model


def train_quality_scorer(
    documents: DataFrame,
    labellers: Mapping[str, Labeller] = LABELLERS,
    sample_size: int = 20_000,
) -> QualityScorer:
    """Fit the label model on the votes for all documents, then train the scorer on a sample.

    The sample is the `sample_size` distinct texts with the smallest hashes, so it is independent of
    row order. Texts that are null or have no words are excluded. If none remain, the scorer
    predicts 0.5 for every non-blank text.
    """
    if not 0 < len(labellers) <= MAX_LABELLERS:
        raise ValueError(f"there must be 1 to {MAX_LABELLERS} labellers")
    labeller_fns = list(labellers.values())

    def apply_labellers(content: bytes) -> tuple:
        text = Text(content)
        return (
            [int(labeller(text)) for labeller in labeller_fns] if text.words else None,
        )

    texts = documents.select(
        F.xxhash64(or_empty("text")).alias("key"), to_utf8_bytes("text").alias("text")
    )
    with Scratch() as scratch:
        votes = compute_columns(
            texts,
            ["key"],
            [F.col("text")],
            "votes array<byte>",
            lambda: apply_labellers,
        )
        votes = scratch.store(votes.filter("votes IS NOT NULL"))
        pattern_counts = sorted(votes.groupBy("votes").count().collect())
        model = fit_label_model(
            np.array([row[0] for row in pattern_counts], int).reshape(
                -1, len(labeller_fns)
            ),
            np.array([row[1] for row in pattern_counts], float),
        )
        sampled_votes = scratch.store(
            votes.distinct().orderBy("key").limit(sample_size)
        )
        examples = compute_columns(
            texts.join(broadcast_if_small(sampled_votes), "key"),
            ["key", "votes"],
            [F.col("text")],
            "slots array<int>, values array<float>",
            lambda: _extract_features,
        )

        def fit_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            rows = sorted(iter_tuples(batches), key=lambda row: row[0])
            labelled = [
                (float(model.posterior(votes)), *features)
                for _, votes, *features in rows
            ]
            yield pa.record_batch(
                {"weights": [_fit_logistic_regression(labelled).tobytes()]}
            )

        sample = examples.dropDuplicates(["key"]).repartition(1)
        weight_rows = sample.mapInArrow(fit_partition, "weights binary").collect()
    weights = (
        np.frombuffer(weight_rows[0].weights, np.float32)
        if weight_rows
        else _fit_logistic_regression([])
    )
    return QualityScorer(model, weights)


def score_quality(
    documents: DataFrame,
    scorer: QualityScorer,
    threshold: float = 0.5,
    keep: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Score the full text of each document.

    Returns the `keep` columns, `quality` (0 to 1) and `kept` (`quality >= threshold`). Text that is
    null or has no words scores 0. The weights (1 MB) are broadcast, so no shuffle is needed.
    """
    broadcast_weights = documents.sparkSession.sparkContext.broadcast(scorer.weights)

    def score(content: bytes) -> tuple:
        indices, values = _extract_features(content)
        quality = (
            round(float(_sigmoid(broadcast_weights.value[indices] @ values)), 6)
            if len(indices)
            else 0.0
        )
        return quality, quality >= threshold

    output_schema = "quality double, kept boolean"
    return compute_columns(
        documents, keep, [to_utf8_bytes("text")], output_schema, lambda: score
    )


def _extract_features(content: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Return a sparse feature vector as (indices, values).

    The features are hashed words, character-class trigrams, a bias term, and bucketed lexical
    diversity and word repetition ratios.
    """
    word_hashes = hash_words(content.split())
    if not len(word_hashes):
        return np.empty(0, np.int32), np.empty(0, np.float32)
    word_indices, word_counts = np.unique(
        word_hashes % _NUM_FEATURES, return_counts=True
    )
    char_classes = _CHAR_CLASS_LOOKUP.take(
        np.frombuffer(b"\n" + content + b"\n", np.uint8)
    ).astype(np.int16)
    trigram_counts = np.bincount(
        char_classes[:-2] << 6 | char_classes[1:-1] << 3 | char_classes[2:]
    )
    trigram_indices = np.flatnonzero(trigram_counts)
    diversity = int(10 * math.log1p(len(word_indices)) / math.log1p(len(word_hashes)))
    repetition = (
        10 * np.count_nonzero(word_hashes[2:] == word_hashes[:-2]) // len(word_hashes)
    )
    indicator_indices = (
        hash_words([b"all texts", b"variety %d" % diversity, b"echo %d" % repetition])
        % _NUM_FEATURES
    )
    values = [
        _WORD_FEATURE_WEIGHT * np.sqrt(word_counts / len(word_hashes)),
        np.sqrt(trigram_counts[trigram_indices] / len(content)),
        np.full(len(indicator_indices), 0.5),
    ]
    indices = [
        part.astype(np.int32)
        for part in (word_indices, trigram_indices, indicator_indices)
    ]
    return np.concatenate(indices), np.concatenate(values).astype(np.float32)


def _fit_logistic_regression(
    examples: Sequence[tuple[float, np.ndarray, np.ndarray]],
) -> np.ndarray:
    """Fit logistic regression weights to soft labels using AdaGrad."""
    weights = np.zeros(_NUM_FEATURES, np.float32)
    squared_grad_sums = np.full(_NUM_FEATURES, 0.01, np.float32)
    for step in range(max(_EPOCHS * len(examples), _MIN_STEPS) if examples else 0):
        label, indices, values = examples[step % len(examples)]
        gradient = (_sigmoid(weights[indices] @ values) - label) * values
        squared_grad_sums[indices] += gradient**2
        weights[indices] -= (
            _LEARNING_RATE * gradient / np.sqrt(squared_grad_sums[indices])
        )
    return weights


def _sigmoid(logits):
    return 0.5 + 0.5 * np.tanh(logits / 2)
