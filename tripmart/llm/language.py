"""Identify languages by combining a text model with declared-language and host metadata.

    P(language | evidence) ∝ P(text | language) · P(declared | language) · P(language | host)

The text model is naive Bayes over hashed byte trigrams. The other two factors are estimated from
the corpus by aggregating the text-only posteriors. Priors are smoothed hierarchically (host,
domain, domain suffix, corpus), so a small or new host backs off to its parent groups. The text
likelihood dominates for long texts, while short texts depend more on the metadata.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmart.functions.columns import ColumnOrName, quoted
from tripmart.llm.expressions import let, or_empty, total
from tripmart.llm.tasks import compute_columns, map_batches, iter_tuples, to_utf8_bytes
from tripmart.operators.joins import broadcast_if_small
from tripmart.sources.scratch import Scratch, materialize

UNDETERMINED = "und"

_HASH_BITS = 16
_NUM_BUCKETS = 1 << _HASH_BITS
_HASH_FACTOR = np.uint32(0x9E3779B1)
_TRIGRAM_BATCH_SIZE = 16_384
# Trigrams overlap and are correlated within words, so each counts as a fraction of an observation.
_TEMPERING_FACTOR = 0.25
# Fraction of each language's probability mass that is distributed uniformly over all trigrams.
_SMOOTHING = 0.01

_ASCII_LETTERS_ONLY = bytes(
    b if b > 127 or chr(b).isalpha() else 0x20 for b in range(256)
)
_LETTER = regex.compile(r"\p{L}")
_MARKUP_LANGUAGE_PATTERNS = (
    r"""(?i)<html\b[^<>]*?[\s:]lang\s*=\s*["']?([a-z_-]+)""",
    r"""(?i)<meta\b(?=[^<>]*content-language)[^<>]*?\scontent\s*=\s*["']?([a-z_-]+)""",
)
# Matches a top-level domain or a country-code second-level domain such as `co.uk`.
_DOMAIN_SUFFIX_PATTERN = r"(?:(?:ac|co|com|edu|gov|net|org)\.[a-z]{2}|[^.]+)"


@dataclass(frozen=True)
class LanguageModel:
    """Log probabilities with a row per trigram bucket and a column per language.

    The last language is `UNDETERMINED`, which has a uniform trigram distribution. It scores highest
    for gibberish and for scripts that no trained language uses.
    """

    languages: tuple[str, ...]
    log_probabilities: np.ndarray


def extract_language_code(tag: ColumnOrName) -> Column:
    """Return the lowercase language code of a tag such as `pt-BR`, or an empty string if absent."""
    return F.lower(
        F.regexp_extract(or_empty(tag), r"^\s*([A-Za-z]{2,3})(?![A-Za-z])", 1)
    )


def extract_markup_language(html: ColumnOrName) -> Column:
    """Return the language declared on the `html` element or in a meta tag, or null if absent."""
    matches = (
        F.regexp_extract(or_empty(html), pattern, 1)
        for pattern in _MARKUP_LANGUAGE_PATTERNS
    )
    return F.coalesce(*(F.nullif(tag, F.lit("")) for tag in matches))


def train_language_model(
    labelled_df: DataFrame,
    label_col: str = "lang",
    min_trigrams: int = 500,
    max_languages: int = 250,
) -> LanguageModel:
    """Train a trigram model on labelled rows. The model takes 256 KB per language.

    Rows without a label or letters are ignored, as are rare labels: those with fewer than
    `min_trigrams` and less than 1% of all trigrams. Raises ValueError if more than `max_languages`
    remain.
    """
    training_df = labelled_df.select(
        extract_language_code(label_col).alias("code"),
        to_utf8_bytes("text").alias("text"),
    )
    training_df = training_df.filter(~F.col("code").isin("", UNDETERMINED))
    with Scratch() as scratch:
        counts_df = scratch.store(
            map_batches(
                training_df, _count_trigrams, "code string, bucket long, n long"
            )
            .groupBy("code", "bucket")
            .agg(F.sum("n").alias("n"))
        )
        min_count = F.least(
            counts_df.agg(F.sum("n") / 100).scalar(), F.lit(min_trigrams)
        )
        languages_df = (
            counts_df.groupBy("code")
            .agg(F.sum("n").alias("seen"))
            .filter(F.col("seen") >= min_count)
        )
        languages = sorted(
            row.code for row in languages_df.limit(max_languages + 1).collect()
        )
        if len(languages) > max_languages:
            raise ValueError(f"the labels name more than {max_languages} languages")
        language_index = (
            F.array_position(F.lit([*languages, UNDETERMINED]), F.col("code")) - 1
        )
        table = (
            counts_df.select("bucket", language_index.alias("at"), "n")
            .filter("at >= 0")
            .toArrow()
        )

    counts = np.zeros((_NUM_BUCKETS, len(languages) + 1))
    counts[table["bucket"].to_numpy(), table["at"].to_numpy()] = table["n"].to_numpy()
    counts[:, -1] = 1
    probabilities = (1 - _SMOOTHING) * counts / counts.sum(
        axis=0
    ) + _SMOOTHING / _NUM_BUCKETS
    return LanguageModel(
        (*languages, UNDETERMINED), np.log(probabilities).astype(np.float32)
    )


def identify_languages(
    df: DataFrame,
    model: LanguageModel,
    *,
    keep: Sequence[str] = ("doc_id",),
    declared: ColumnOrName | None = None,
    host: ColumnOrName | None = None,
    wanted: Sequence[str] | None = None,
    min_confidence: float = 0.65,
    prior_strength: float = 20.0,
) -> DataFrame:
    """Predict the `language` of each row's full `text`, with its posterior as `confidence`.

    `declared` is the row's declared language tag, and `host` is its host or source name.
    `prior_strength` is the number of rows at which a group has the same weight as its parent prior.

    Returns the `keep` columns, `language`, `confidence`, `text_language` (the text-only prediction)
    and `accepted`. A row is accepted if its language is determined, is in `wanted` (if given), and
    has a confidence of at least `min_confidence`.

    Text that is null or has no letters is `UNDETERMINED`, regardless of its declared language. Rows
    with a missing declaration or host form their own group. Ties are broken alphabetically.
    """
    language_codes = F.lit(list(model.languages))
    with Scratch() as scratch:
        scored_df = scratch.store(_score_languages(df, model, keep, declared, host))
        posteriors_df = materialize(
            _apply_priors(scored_df, len(model.languages), prior_strength, scratch)
        )

    def get_top_language(probability_col: str) -> Column:
        return F.get(
            language_codes,
            (F.array_position(probability_col, F.array_max(probability_col)) - 1).cast(
                "int"
            ),
        )

    language = get_top_language("posterior")
    confidence = F.array_max("posterior")
    is_accepted = (language != UNDETERMINED) & (confidence >= min_confidence)
    result_cols = {
        "language": language,
        "confidence": F.round(confidence, 6),
        "text_language": get_top_language("by_text"),
        "accepted": (
            is_accepted if wanted is None else is_accepted & language.isin(*wanted)
        ),
    }
    passthrough_cols = (
        F.col("kept")[name].alias(name)
        for name in keep
        if name.lower() not in result_cols
    )
    return posteriors_df.select(
        *passthrough_cols, *(value.alias(name) for name, value in result_cols.items())
    )


def filter_by_language(
    documents_df: DataFrame, model: LanguageModel, **options
) -> DataFrame:
    """Return the rows accepted by `identify_languages`, with `lang` set to the predicted language.

    Uses the existing `lang` as the declared language and `source` as the host. The join key for
    predictions includes a content hash, so null and duplicate ids are safe.
    """
    row_hash = F.xxhash64("doc_id", *map(or_empty, ("lang", "source", "text")))
    keyed_df = documents_df.select(
        F.struct("*").alias("row"), row_hash.alias("identity")
    )
    predictions_df = identify_languages(
        keyed_df.select("identity", "row.doc_id", "row.text", "row.lang", "row.source"),
        model,
        keep=["doc_id", "identity"],
        declared="lang",
        host="source",
        **options,
    )
    accepted_df = materialize(
        predictions_df.filter("accepted")
        .groupBy(F.col("doc_id").alias("id"), F.col("identity").alias("same"))
        .agg(F.min("language").alias("found"))
    )
    return (
        keyed_df.join(
            broadcast_if_small(accepted_df),
            F.expr("row.doc_id <=> id AND identity = same"),
        )
        .select(F.col("row").withField("lang", F.col("found")).alias("row"))
        .select("row.*")
    )


def _hash_trigrams(text: bytes) -> np.ndarray:
    """Return the hash bucket of each byte trigram in the text's lowercased, space-padded words."""
    decoded = text.decode(errors="replace")
    if not _LETTER.search(decoded):
        return np.empty(0, np.uint32)
    padded = b" " + decoded.lower().encode().translate(_ASCII_LETTERS_ONLY) + b" "
    codes = np.frombuffer(padded, np.uint8).astype(np.uint32)
    trigrams = (codes[:-2] << 16 | codes[1:-1] << 8 | codes[2:])[codes[1:-1] != 0x20]
    return trigrams * _HASH_FACTOR >> 32 - _HASH_BITS


def _count_trigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = defaultdict(lambda: np.zeros(_NUM_BUCKETS, np.int64))

    def flush() -> Iterator[pa.RecordBatch]:
        while counts:
            code, bucket_counts = counts.popitem()
            buckets = np.flatnonzero(bucket_counts)
            codes = pa.repeat(code, len(buckets))
            yield pa.record_batch(
                {"code": codes, "bucket": buckets, "n": bucket_counts[buckets]}
            )

    for code, text in iter_tuples(batches):
        np.add.at(counts[code], _hash_trigrams(text), 1)
        if len(counts) > 128:
            yield from flush()
    yield from flush()


def _score_languages(
    df: DataFrame,
    model: LanguageModel,
    keep: Sequence[str],
    declared: ColumnOrName | None,
    host: ColumnOrName | None,
) -> DataFrame:
    """Return each row's declared language, normalised host and text-only posterior (`by_text`)."""
    broadcast_log_probs = df.sparkSession.sparkContext.broadcast(
        model.log_probabilities
    )

    def score_text(text: bytes) -> tuple:
        log_probs = broadcast_log_probs.value
        trigrams = _hash_trigrams(text)
        scores = np.zeros(log_probs.shape[1])
        if not len(trigrams):
            scores[:-1] = -math.inf
        for start in range(0, len(trigrams), _TRIGRAM_BATCH_SIZE):
            batch = log_probs.take(
                trigrams[start : start + _TRIGRAM_BATCH_SIZE], axis=0
            )
            scores += np.ones(len(batch), np.float32) @ batch
        likelihoods = np.exp(_TEMPERING_FACTOR * (scores - scores.max()))
        return (likelihoods / likelihoods.sum(),)

    hostname = F.lower(or_empty(F.lit(None) if host is None else host))
    features_df = df.select(
        F.struct(*map(quoted, keep)).alias("kept"),
        extract_language_code(F.lit(None) if declared is None else declared).alias(
            "declared"
        ),
        F.regexp_replace(hostname, r"^.*@|\.?(:\d*)?$", "").alias("host"),
        "text",
    )
    passthrough_cols = ["kept", "declared", "host"]
    output_ddl = "by_text array<double>"
    return compute_columns(
        features_df,
        passthrough_cols,
        [to_utf8_bytes("text")],
        output_ddl,
        lambda: score_text,
    )


def _apply_priors(
    scored_df: DataFrame, num_languages: int, prior_strength: float, scratch: Scratch
) -> DataFrame:
    def sum_probabilities(
        df: DataFrame, keys: Sequence[str], probability_col: str
    ) -> DataFrame:
        sums = F.array(
            *(F.sum(F.col(probability_col)[i]) for i in range(num_languages))
        )
        return scratch.store(df.groupBy(*keys).agg(sums.alias("sums")))

    def smooth_prior(group_col: str, parent_prior: Column) -> Column:
        """Smooth the group's prior, excluding the current row to avoid double-counting its text."""
        other_counts = F.zip_with(
            f"{group_col}_sums", "by_text", lambda n, p: F.abs(n - p)
        )
        return _normalise(
            F.zip_with(other_counts, parent_prior, lambda n, p: n + prior_strength * p)
        )

    enriched_df = scored_df.withColumns(
        {
            "suffix": F.regexp_extract("host", rf"\.({_DOMAIN_SUFFIX_PATTERN})$", 1),
            "domain": F.regexp_extract(
                "host", rf"(?:^|\.)([^.]+\.{_DOMAIN_SUFFIX_PATTERN})$", 1
            ),
        }
    )
    group_cols = ["declared", "suffix", "domain", "host"]
    partial_sums_df = sum_probabilities(enriched_df, group_cols, "by_text")
    for group_col in group_cols:
        sums_df = sum_probabilities(
            partial_sums_df, [group_col], "sums"
        ).withColumnRenamed("sums", f"{group_col}_sums")
        enriched_df = enriched_df.join(broadcast_if_small(sums_df), group_col)
    corpus_counts = partial_sums_df.agg(
        *(F.sum(F.col("sums")[i]) for i in range(num_languages))
    ).first()
    corpus_prior = _normalise(F.lit([1.0 + (count or 0) for count in corpus_counts]))

    host_prior = smooth_prior(
        "host", smooth_prior("domain", smooth_prior("suffix", corpus_prior))
    )
    # By Bayes' rule, P(declared | language) ∝ P(language | declared) / P(language).
    declared_likelihood = F.zip_with(
        smooth_prior("declared", corpus_prior), corpus_prior, lambda a, b: a / b
    )
    joint = F.zip_with(
        F.zip_with(host_prior, declared_likelihood, _multiply), "by_text", _multiply
    )
    return enriched_df.select("kept", "by_text", _normalise(joint).alias("posterior"))


def _multiply(left: Column, right: Column) -> Column:
    return left * right


def _normalise(weights: Column) -> Column:
    return let(
        weights,
        lambda values: let(
            total(values), lambda n: F.transform(values, lambda w: w / n)
        ),
    )
