"""Find benchmark questions and answers in documents with an Aho-Corasick automaton.

Each normalised word is encoded as a fixed-width code of two or three symbols. This keeps the
automaton smaller than a character-level one, and match offsets map directly to word positions.
"""

from __future__ import annotations

import math
import re
from collections import defaultdict
from collections.abc import Iterable, Sequence
from itertools import count, repeat

import ahocorasick
import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.llm.expressions import or_empty
from tripmart.llm.tasks import compute_columns, to_utf8_bytes
from tripmart.sources.scratch import Scratch

# A word is a run of ASCII letters, digits and non-ASCII characters.
_WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
_NORMALISATION_TABLE = bytes(
    byte if _WORD.match(chr(byte)) else 0x20 for byte in range(256)
).lower()
# Alphabet size per code position. Kept small because a trie node's children are searched linearly.
_RADIX = 64

_SPANS_TYPE = "array<struct<first_word:long,end_word:long,start:long,end:long>>"
_RESULT_SCHEMA = (
    f"n_words long, n_hit long, item_ids array<string>, spans {_SPANS_TYPE}"
)


def find_benchmark_overlap(
    documents: DataFrame,
    benchmark: DataFrame,
    *,
    fields: Sequence[str] = ("text",),
    window: int = 10,
    keep: Sequence[str] = ("doc_id",),
    automaton_words: int = 150_000,
) -> DataFrame:
    """Find the words in each document that are covered by an n-gram from a benchmark item.

    `benchmark` has `item_id` and the text columns in `fields`, such as a question and an answer. An
    n-gram is `window` consecutive words of one field, or the entire field if it is shorter.
    Matching ignores case (A-Z), ASCII punctuation and spacing.

    Returns the `keep` columns plus:
      - `n_words` and `n_hit`: the total word count and the number covered by a matching n-gram;
      - `item_ids`: the ids of the matched items, as sorted strings;
      - `spans`: each contiguous run of matched words, as word positions and as `start` and `end`
        code point offsets in the original text, zero-based and end-exclusive.

    The benchmark's words are counted before it is broadcast. If the count exceeds `automaton_words`
    (about 200 MB per worker), the benchmark is split into blocks of that size, with one scan per
    block. This does not affect the result.

    Texts and items that are null or have no words match nothing. Duplicate items count once. An
    item with a null id still matches words but is omitted from `item_ids`.
    """
    if window < 1:
        raise ValueError("window must be at least 1")
    items = benchmark.select(
        F.col("item_id").cast("string"),
        F.explode(F.array(*map(or_empty, fields))).alias("text"),
    ).distinct()
    num_words = (
        items.agg(F.sum(F.regexp_count("text", F.lit(_WORD.pattern)))).first()[0] or 1
    )
    num_blocks = math.ceil(num_words / automaton_words)

    def scan_block(df: DataFrame, block: int, columns: Sequence[str]) -> DataFrame:
        block_items = items.filter(
            F.pmod(F.xxhash64("text"), F.lit(num_blocks)) == block
        )
        items_bc = df.sparkSession.sparkContext.broadcast(
            [tuple(row) for row in block_items.collect()]
        )
        inputs = [to_utf8_bytes("text"), F.col("item_ids"), F.col("spans")]
        return compute_columns(
            df,
            columns,
            inputs,
            _RESULT_SCHEMA,
            lambda: _BenchmarkMatcher(items_bc.value, window).scan,
        )

    df = documents.withColumns(
        {
            "item_ids": F.lit(None).cast("array<string>"),
            "spans": F.lit(None).cast(_SPANS_TYPE),
        }
    )
    if num_blocks > 1:
        passthrough_columns = list(dict.fromkeys([*keep, "text"]))
        with Scratch() as scratch:
            df = scratch.store(scan_block(df, 1, passthrough_columns))
            for block in range(2, num_blocks):
                df = scratch.replace(df, scan_block(df, block, passthrough_columns))
            scratch.keep(df)
    return scan_block(df, 0, keep)


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, **options
) -> DataFrame:
    """Drop rows in which `find_benchmark_overlap` finds a match, leaving the columns unchanged."""
    packed = documents.select(F.struct("*").alias("row"), "text")
    scanned = find_benchmark_overlap(packed, benchmark, keep=["row"], **options)
    return scanned.filter("n_hit = 0").select("row.*")


class _BenchmarkMatcher:
    def __init__(self, items: Iterable[tuple[str | None, str]], window: int) -> None:
        items = [
            (item_id, text.encode().translate(_NORMALISATION_TABLE).split())
            for item_id, text in items
        ]
        vocabulary = {word for _, words in items for word in words}
        self._width = width = next(n for n in count(1) if _RADIX**n > len(vocabulary))
        self._codes = {
            word: self._code(n) for n, word in enumerate(vocabulary, start=1)
        }
        ids_by_pattern = defaultdict(set)
        for item_id, words in items:
            encoded = "".join(map(self._codes.get, words))
            for start in range(max(len(words) - window + 1, bool(words))):
                ids_by_pattern[encoded[start * width : (start + window) * width]].add(
                    item_id
                )
        self._automaton = ahocorasick.Automaton()
        interned_id_sets: dict[frozenset, frozenset] = {}
        while ids_by_pattern:
            pattern, ids = ids_by_pattern.popitem()
            non_null_ids = frozenset(ids - {None})
            non_null_ids = interned_id_sets.setdefault(non_null_ids, non_null_ids)
            self._automaton.add_word(pattern, (len(pattern) // width, non_null_ids))
        self._automaton.make_automaton()

    def _code(self, word_id: int) -> str:
        """Encode a word id with a separate alphabet per position, so no match starts mid-word."""
        digits = (word_id // _RADIX**pos % _RADIX for pos in range(self._width))
        return "".join(
            chr(1 + pos * _RADIX + digit) for pos, digit in enumerate(digits)
        )

    def scan(
        self, text: bytes, previous_ids: list | None, previous_spans: list | None
    ) -> tuple:
        """Find matches in `text` and merge them with the matches from earlier blocks."""
        words = text.translate(_NORMALISATION_TABLE).split()
        encoded = "".join(map(self._codes.get, words, repeat(self._code(0))))
        hit_mask = np.zeros(len(words), bool)
        id_sets = set()
        for span in previous_spans or ():
            hit_mask[span["first_word"] : span["end_word"]] = True
        for last_index, (length, ids) in (
            self._automaton.iter(encoded) if self._codes else ()
        ):
            end = (last_index + 1) // self._width
            hit_mask[end - length : end] = True
            id_sets.add(ids)
        if not id_sets and not previous_spans:
            return len(words), 0, [], []

        offsets = [
            word.span() for word in _WORD.finditer(text.decode(errors="replace"))
        ]
        bounds = (
            np.flatnonzero(np.diff(hit_mask, prepend=False, append=False))
            .reshape(-1, 2)
            .tolist()
        )
        spans = [
            (first, end, offsets[first][0], offsets[end - 1][1])
            for first, end in bounds
        ]
        return (
            len(words),
            int(hit_mask.sum()),
            sorted(set(previous_ids or ()).union(*id_sets)),
            spans,
        )
