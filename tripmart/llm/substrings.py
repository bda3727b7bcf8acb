"""Deduplicate long passages across documents using difference-cover anchors.

A difference cover contains a pair of residues for every difference modulo its period. Wherever two
copies of a passage start, some offset smaller than the period therefore puts both on a position in
the cover. Hashing short anchors at only those positions, about a fifth of the total, finds an
aligned anchor inside every match.

Each repeated anchor is then extended to the full windows that contain it, which are compared by
hash with their first occurrence. Document pairs are never generated, however many share a passage.

See Burkhardt and Kärkkäinen, "Fast Lightweight Suffix Array Construction and Checking" (CPM 2003).
"""

from __future__ import annotations

import math
import re
import zlib

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.llm.expressions import group_into_ranges
from tripmart.llm.hashing import WindowHasher, hash_words
from tripmart.llm.repeats import (
    DocumentKeys,
    owner_id,
    find_repeated_keys,
    count_text_bytes,
)
from tripmart.llm.tasks import compute_columns, to_utf8_bytes
from tripmart.operators.joins import broadcast_if_small
from tripmart.sources.scratch import Scratch, materialize

# Perfect difference sets, keyed by period. These are the smallest possible covers.
DIFFERENCE_COVERS = {
    1: (0,),
    3: (0, 1),
    7: (0, 1, 3),
    13: (0, 1, 3, 9),
    21: (0, 1, 4, 14, 16),
    31: (0, 1, 3, 8, 12, 18),
    57: (0, 1, 3, 13, 32, 36, 43, 52),
    73: (0, 1, 3, 7, 15, 31, 36, 54, 63),
}

_BYTES_PER_WORD = 5
_POSITION_BITS = 32
_WORD_AND_SPACE = re.compile(rb"\S+\s*")
_RESULT_SCHEMA = "text string, n_words long, n_removed long, removed array<struct<start:long,end:long>>"


def remove_repeated_passages(documents: DataFrame, window: int = 50) -> DataFrame:
    """Remove every span of `window` words that also occurs in a document with a smaller `doc_id`.

    Words are split on ASCII whitespace and compared without normalization. Windows are matched on
    the original text, before any removal, and repeats within a single document are kept.

    Returns all rows and columns, with the matched words removed from `text` and its formatting
    otherwise preserved. Adds `n_words` (before removal), `n_removed` and `removed` (word ranges,
    end exclusive).

    Null, empty and short texts are returned unchanged. Rows that share an id are never deduplicated
    against each other, and a null id sorts last.
    """
    if window < 1:
        raise ValueError("window must be at least 1")
    est_words = count_text_bytes(documents) / _BYTES_PER_WORD
    # Keep anchors at least a third of the window length to limit chance matches.
    period = max(
        size for size in DIFFERENCE_COVERS if size <= math.ceil(window * 2 / 3)
    )
    with Scratch() as scratch:
        anchors = scratch.store(
            _find_repeated_anchors(documents, window, period, est_words)
        )
        matches = materialize(
            _extend_anchors(documents, anchors, window, period, est_words)
        )

    def remove_matches(text: bytes | None, match_spans: list[dict] | None) -> tuple:
        if text is None:
            return None, 0, 0, []
        return _remove_ranges(text, match_spans or [], window)

    df = documents.drop("n_removed", "removed")
    match_lookup = broadcast_if_small(matches.toDF("n_removed", "removed"))
    joined = df.join(match_lookup, owner_id() == F.col("n_removed"), "left")
    inputs = [F.col("text").cast("string").cast("binary"), F.col("removed")]
    return compute_columns(
        joined, df.columns, inputs, _RESULT_SCHEMA, lambda: remove_matches
    )


def _find_repeated_anchors(
    documents: DataFrame, window: int, period: int, est_words: float
) -> DataFrame:
    """Return each document's ranges of positions where a repeated anchor starts."""
    cover = np.array(DIFFERENCE_COVERS[period])
    width = window - period + 1
    hasher = WindowHasher(width, lanes=2)

    def hash_anchors(text: bytes) -> DocumentKeys:
        hashes = hash_words(text.split())
        limit = len(hashes) - width + 1 if len(hashes) >= window else 0
        starts = (np.arange(0, limit, period)[:, None] + cover).ravel()
        starts = starts[starts < limit]
        return DocumentKeys(*hasher(hashes, starts).T, starts)

    expected_keys = est_words * len(cover) / period
    duplicates = find_repeated_keys(
        documents,
        [to_utf8_bytes("text")],
        hash_anchors,
        expected_keys,
        after_first_owner=False,
    )
    return _collect_position_ranges(duplicates, period)


def _extend_anchors(
    documents: DataFrame, anchors: DataFrame, window: int, period: int, est_words: float
) -> DataFrame:
    """Return each document's ranges of start positions for windows seen in an earlier document."""
    hasher = WindowHasher(window, lanes=2)

    def hash_windows(text: bytes, anchor_spans: list[dict]) -> DocumentKeys:
        hashes = hash_words(text.split())
        has_anchor = np.zeros(max(len(hashes) - window + 1, 0), bool)
        for span in anchor_spans:
            has_anchor[max(span["first"] - period + 1, 0) : span["last"] + 1] = True
        starts = np.flatnonzero(has_anchor)
        return DocumentKeys(*hasher(hashes, starts).T, _base_position(text) + starts)

    candidates = documents.select("doc_id", "text").join(
        broadcast_if_small(anchors), owner_id() == F.col("owner")
    )
    inputs = [to_utf8_bytes("text"), F.col("stretches")]
    duplicates = find_repeated_keys(
        candidates, inputs, hash_windows, est_words, after_first_owner=True
    )
    return _collect_position_ranges(duplicates, window)


def _collect_position_ranges(duplicates: DataFrame, max_gap: int) -> DataFrame:
    """Merge each document's positions into ranges. Group size is bounded by document length."""
    positions = duplicates.groupBy("owner").agg(
        F.flatten(F.collect_list("places")).alias("places")
    )
    return positions.select(
        "owner", group_into_ranges(F.col("places"), max_gap).alias("stretches")
    )


def _base_position(text: bytes) -> int:
    """Return a checksum-based position offset that distinguishes texts sharing an id."""
    return zlib.crc32(text) >> 1 << _POSITION_BITS


def _remove_ranges(text: bytes, match_spans: list[dict], window: int) -> tuple:
    base = _base_position(text) if match_spans else 0
    ranges = [
        (span["first"] - base, span["last"] - base + window)
        for span in match_spans
        if 0 <= span["first"] - base < 1 << _POSITION_BITS
    ]
    if not ranges:
        return text.decode(errors="replace"), len(text.split()), 0, []
    words = _WORD_AND_SPACE.findall(text)
    n_words = len(words)
    for start, end in reversed(ranges):
        del words[start:end]
    return (
        b"".join(words).rstrip().decode(errors="replace"),
        n_words,
        n_words - len(words),
        ranges,
    )
