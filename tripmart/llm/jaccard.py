"""Group near-duplicate documents by the exact Jaccard similarity of their word shingle sets.

The similarity join is `metric_join`, which uses pivots, Voronoi cells and triangle-inequality
windows. Pivots cannot prune texts that share no shingle with them, and nearly all pairs in a corpus
are at distance 1. Documents are therefore first partitioned into initial join regions such that no
similar pair spans two regions. Prefix filtering guarantees this: under any global shingle order,
two similar sets share a shingle among the first `size - ceil(threshold * size) + 1` of each.
"""

from __future__ import annotations

import math
from fractions import Fraction
from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from tripmart.llm.hashing import WindowHasher, hash_words
from tripmart.llm.metric_join import metric_join
from tripmart.llm.repeats import (
    DocumentKeys,
    owner_id,
    find_repeated_keys,
    count_text_bytes,
)
from tripmart.llm.tasks import compute_columns, to_utf8_bytes
from tripmart.operators.components import find_connected_components
from tripmart.operators.joins import broadcast_if_small
from tripmart.operators.marks import (
    POSITION_COLUMN,
    RowBitmap,
    left_join_prefiltered,
    position,
)
from tripmart.sources.scratch import Scratch, materialize

_BYTES_PER_WORD = 5
# Exploded shingles are several times larger than the text, so only one shard is on disk at a time.
_SHINGLES_PER_PASS = 16_000_000
_MAX_PASSES = 6
# Sentinel key added to every non-empty text so that it is returned as a repeat. Its position field
# carries the number of repeated witnesses the text needs to be a candidate.
_COMMON_KEY = np.uint64(0)


def jaccard_groups(
    documents: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.75,
    tile_load: int = 250_000,
) -> DataFrame:
    """Link documents whose shingle sets have a Jaccard similarity of at least `threshold`.

    Text is split on ASCII whitespace, with A-Z lowercased. A document's set holds the 64-bit hashes
    of its distinct runs of `shingle_words` words; a shorter text is a single shingle.
    `tile_load` limits the number of shingles per task and does not affect the result.

    Returns `doc_id`, `n_shingles`, `component_id` (the minimum id in the row's connected component,
    including its own) and `n_links` (the number of other rows directly linked to it) for each row.

    A text that is null or has no words has no links. Duplicate rows link to each other like any
    identical texts. A row with a null id links as usual, but never provides the component id.
    """
    grouped = _assign_groups(documents, shingle_words, threshold, tile_load)
    return grouped.select("doc_id", "n_shingles", "component_id", "n_links")


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.75,
    tile_load: int = 250_000,
) -> DataFrame:
    """Deduplicate each `jaccard_groups` group, keeping the row with the lowest id (nulls last).

    Columns are unchanged. Texts without words belong to no group and are kept. Otherwise, rows with
    the same id and text are deduplicated too.
    """
    join_keys = ["doc_id", "text_hash"]
    # Most rows are kept, so only join against the keys that need dropping or deduplicating.
    duplicate_keys = materialize(
        _assign_groups(documents, shingle_words, threshold, tile_load)
        .groupBy(*join_keys)
        .agg(F.count_if("is_first").alias("winners"))
        .filter("winners <> 1")
    )
    packed = documents.select(
        F.struct("*").alias("row"), "doc_id", _text_hash().alias("text_hash")
    )
    joined = left_join_prefiltered(packed, duplicate_keys, join_keys, Scratch())
    deduplicated = joined.filter("winners IS NULL")
    if not duplicate_keys.filter("winners > 1").isEmpty():
        row_number = F.row_number().over(
            Window.partitionBy(*join_keys).orderBy("text_hash")
        )
        exact_duplicates = joined.filter("winners > 1").withColumn("place", row_number)
        deduplicated = deduplicated.union(
            exact_duplicates.filter("place = 1").drop("place")
        )
    return deduplicated.select("row.*")


def _assign_groups(
    documents: DataFrame, width: int, threshold: float, tile_load: int
) -> DataFrame:
    if width < 1 or not 0 < threshold <= 1:
        raise ValueError(
            "shingle_words must be at least 1, and threshold above 0 and at most 1"
        )
    shingler = _Shingler(width, Fraction(threshold).limit_denominator(10**6))
    with Scratch() as scratch:
        shingled = scratch.store(_shingle_documents(documents, shingler, scratch))
        unique_sets = scratch.store(
            shingled.filter("digest IS NOT NULL")
            .groupBy("digest")
            .agg(F.min("row").alias("point"), F.count("*").alias("weight"))
        )
        regions = _assign_regions(
            _load_shingle_sets(unique_sets, shingled, scratch),
            shingler.threshold,
            scratch,
        )
        weights = broadcast_if_small(scratch.store(unique_sets.drop("digest")))
        points = _load_shingle_sets(regions, shingled, scratch).join(weights, "point")
        links = metric_join(points, regions, shingler.threshold, tile_load, scratch)
        return materialize(_label(shingled, unique_sets, links, scratch))


def _load_shingle_sets(
    wanted: DataFrame, shingled: DataFrame, scratch: Scratch
) -> DataFrame:
    """Load `size` and `elements` for each `point` in `wanted` without shuffling the sets."""
    row_position = position(F.lit(0), F.col("point"))
    sets = shingled.selectExpr("row AS point", "n_shingles AS size", "elements")
    return (
        RowBitmap(wanted.select(row_position), scratch)
        .only(sets.select("*", row_position))
        .drop(POSITION_COLUMN)
    )


def _text_hash() -> Column:
    return F.xxhash64(F.col("text").cast("string"))


class _Shingler:
    def __init__(self, width: int, threshold: Fraction) -> None:
        self.width, self.threshold = width, threshold
        self.witness_share = min(1.0, 1.5 * float(1 - threshold))
        self._last_witness = np.uint64(min(int(self.witness_share * 2**64), 2**64 - 1))
        self._hasher = WindowHasher(width)

    def shingles(self, text: bytes) -> np.ndarray:
        """Return the sorted, distinct shingle hashes of `text`."""
        words = text.lower().split()
        if len(words) < self.width:
            return hash_words([b" ".join(words)] if words else [])
        starts = np.arange(len(words) - self.width + 1)
        hashes = np.sort(self._hasher(hash_words(words), starts).ravel())
        return hashes[np.concatenate(([True], hashes[1:] != hashes[:-1]))]

    def prefix_length(self, size: int) -> int:
        distance_numerator = self.threshold.denominator - self.threshold.numerator
        return size * distance_numerator // self.threshold.denominator + 1

    def witnesses(self, shingles: np.ndarray) -> np.ndarray:
        """Return the witnesses: all shingles up to the hash cutoff, and at least a full prefix.

        A document cannot have a link if `prefix_length` or more of its witnesses are unique to it.
        """
        cutoff_index = shingles.searchsorted(self._last_witness, side="right")
        return shingles[: max(cutoff_index, self.prefix_length(len(shingles)))]


def _shingle_documents(
    documents: DataFrame, shingler: _Shingler, scratch: Scratch
) -> DataFrame:
    """Assign each document a `row` id and shingle count. Only candidates keep their shingle set."""

    def extract_witness_keys(text: bytes) -> DocumentKeys:
        shingles = shingler.shingles(text)
        keys = shingler.witnesses(shingles)
        positions = np.zeros(len(keys), np.int64)
        if len(keys):
            min_repeats = len(keys) - shingler.prefix_length(len(shingles)) + 1
            keys = np.append(keys, _COMMON_KEY)
            positions = np.append(positions, min_repeats)
        return DocumentKeys(keys, keys, positions)

    def build_shingle_set(text: bytes, num_repeated: int | None) -> tuple:
        shingles = shingler.shingles(text)
        num_unique = len(shingler.witnesses(shingles)) - (num_repeated or 0)
        if not len(shingles) or num_unique >= shingler.prefix_length(len(shingles)):
            return len(shingles), None, None
        return len(shingles), xxh3_128_digest(shingles), shingles.view(np.int64)

    estimated_keys = (
        count_text_bytes(documents)
        / _BYTES_PER_WORD
        * max(shingler.witness_share, 0.05)
    )
    repeats = find_repeated_keys(
        documents,
        [to_utf8_bytes("text")],
        extract_witness_keys,
        estimated_keys,
        after_first_owner=False,
    )
    texts = documents.select("doc_id", "text")
    texts = texts.withColumns({"text_hash": _text_hash(), "owner": owner_id()})
    joined = left_join_prefiltered(
        texts, scratch.store(_find_candidates(repeats)), ["owner"], scratch
    )
    result_schema = "n_shingles long, digest binary, elements array<long>"
    inputs = [to_utf8_bytes("text"), F.col("repeated")]
    shingled = compute_columns(
        joined,
        ["doc_id", "text_hash"],
        inputs,
        result_schema,
        lambda: build_shingle_set,
    )
    # Each partition has its own id range, so ids stay unique across task retries.
    return shingled.withColumn("row", F.monotonically_increasing_id())


def _find_candidates(repeats: DataFrame) -> DataFrame:
    """Return each `owner` with enough `repeated` witnesses for one of its texts to have a link.

    In a large corpus nearly every text has some repeated witness, but few reach this minimum.
    """
    min_repeats = F.array_remove("places", 0)
    return (
        repeats.groupBy("owner")
        .agg(
            F.sum(F.size("places") - F.size(min_repeats)).alias("repeated"),
            F.min(F.array_min(min_repeats)).alias("needed"),
        )
        .filter("repeated >= needed")
        .drop("needed")
    )


def _assign_regions(
    points: DataFrame, threshold: Fraction, scratch: Scratch
) -> DataFrame:
    """Assign a `region` to each point with a shared shingle in its prefix, ordered rarest first.

    A point gets an edge to the first point containing each such shingle rather than to all of them.
    Passages common to many documents sort last, so they only connect documents that consist mostly
    of those passages.
    """
    sizes = scratch.store(points.select("point", "size"))
    num_shingles = sizes.agg(F.sum("size")).first()[0] or 1
    num_shards = min(math.ceil(num_shingles / _SHINGLES_PER_PASS), _MAX_PASSES)
    counts = [
        _count_shared_shingles(points, shard, num_shards, scratch)
        for shard in range(num_shards)
    ]
    frequency_window = Window.partitionBy("point").orderBy(
        F.desc("holders"), F.desc("first")
    )
    suffix_length = F.sum("count").over(frequency_window)
    edges = scratch.store(
        reduce(DataFrame.union, counts)
        .join(broadcast_if_small(sizes), "point")
        .withColumn("rest", suffix_length)
        .filter(
            F.col("rest") * threshold.denominator >= F.col("size") * threshold.numerator
        )
        .select("point", "size", "first")
        .distinct()
    )
    roots = find_connected_components(edges, "point", "first").withColumnRenamed(
        "node", "point"
    )
    return scratch.store(
        edges.select("point", "size")
        .distinct()
        .join(broadcast_if_small(roots), "point", "left")
        .selectExpr("nvl(root, point) AS region", "point", "size")
    )


def _count_shared_shingles(
    points: DataFrame, share: int, num_shards: int, scratch: Scratch
) -> DataFrame:
    """Count each point's shared shingles in the hash shard with index `share`.

    Counts are grouped by shingle frequency (`holders`) and the lowest point containing the shingle
    (`first`).
    """
    exploded = points.select("point", F.explode("elements").alias("shingle"))
    exploded = exploded.filter(F.pmod("shingle", F.lit(num_shards)) == share)
    shared_shingles = scratch.store(
        exploded.groupBy("shingle")
        .agg(F.count("*").alias("holders"), F.min("point").alias("first"))
        .filter("holders > 1")
    )
    counts = (
        exploded.join(shared_shingles, "shingle")
        .groupBy("point", "holders", "first")
        .count()
    )
    return scratch.replace(shared_shingles, counts)


def _label(
    shingled: DataFrame, unique_sets: DataFrame, links: DataFrame, scratch: Scratch
) -> DataFrame:
    roots = find_connected_components(links, "point", "neighbour").withColumnRenamed(
        "node", "point"
    )
    match_counts = links.groupBy("point").agg(F.sum("reach").alias("reach"))
    set_labels = scratch.store(
        unique_sets.join(match_counts, "point", "left")
        .join(broadcast_if_small(roots), "point", "left")
        .selectExpr(
            "digest", "nvl(root, point) AS root", "nvl(reach, weight) - 1 AS n_links"
        )
    )
    candidates = shingled.join(broadcast_if_small(set_labels), "digest")
    sort_key = F.struct(F.isnull("doc_id").alias("last"), "doc_id", "text_hash")
    representatives = scratch.store(
        candidates.groupBy("root").agg(F.min(sort_key).alias("least"))
    )
    doc_columns = ("doc_id", "text_hash", "n_shingles")
    singletons = shingled.filter("digest IS NULL").selectExpr(
        *doc_columns, "doc_id AS component_id", "0L AS n_links", "true AS is_first"
    )
    grouped = candidates.join(broadcast_if_small(representatives), "root")
    return singletons.union(
        grouped.select(
            *doc_columns, "least.doc_id", "n_links", sort_key == F.col("least")
        )
    )
