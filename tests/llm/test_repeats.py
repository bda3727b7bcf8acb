"""Repeated-key detection must return the same result for any number of shuffle passes."""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from tripmart.llm.hashing import hash_words
from tripmart.llm.repeats import DocumentKeys, find_repeated_keys
from tripmart.llm.tasks import to_utf8_bytes


def find_repeated_words(spark, rows, expected_keys, after_first_owner):
    def extract_word_keys(text):
        hashes = hash_words(text.split())
        return DocumentKeys(hashes, hashes, np.arange(len(hashes)))

    docs_df = spark.createDataFrame(rows, "doc_id long, text string").repartition(5)
    repeats_df = find_repeated_keys(
        docs_df,
        [to_utf8_bytes("text")],
        extract_word_keys,
        expected_keys,
        after_first_owner=after_first_owner,
    )
    return repeats_df.select("owner", F.explode("places"))


@pytest.mark.parametrize("after_first_owner", [False, True])
@pytest.mark.parametrize(
    "expected_keys", [0, 2e13, 1e15], ids=["1 pass", "2 passes", "3 passes"]
)
def test_repeated_keys_match_brute_force(spark, rng, expected_keys, after_first_owner):
    rows = [
        (
            doc_id,
            " ".join(["everywhere", *(f"w{rng.randrange(900)}" for _ in range(12))]),
        )
        for doc_id in range(-5, 55)
    ]
    rows += [rows[0], (70, ""), (71, None)]
    occurrences = [
        (doc_id, pos, word)
        for doc_id, text in rows
        for pos, word in enumerate((text or "").split())
    ]
    doc_ids_by_word = defaultdict(list)
    for doc_id, _, word in occurrences:
        doc_ids_by_word[word].append(doc_id)
    expected = [
        (doc_id, pos)
        for doc_id, pos, word in occurrences
        if (
            doc_id > min(doc_ids_by_word[word])
            if after_first_owner
            else len(doc_ids_by_word[word]) > 1
        )
    ]
    repeats_df = find_repeated_words(spark, rows, expected_keys, after_first_owner)
    assert sorted(map(tuple, repeats_df.collect())) == sorted(expected)


def test_multi_chunk_task_emits_each_key_once(spark):
    length, step = 300_002, 300_000

    def make_sequential_keys(start):
        keys = np.arange(start, start + length, dtype=np.uint64)
        return DocumentKeys(keys, keys, np.arange(length))

    docs_df = spark.range(5, numPartitions=1).toDF("doc_id")
    repeats_df = find_repeated_keys(
        docs_df,
        [F.col("doc_id") * step],
        make_sequential_keys,
        0,
        after_first_owner=False,
    )
    heads = [(doc_id, pos) for doc_id in range(1, 5) for pos in (0, 1)]
    tails = [(doc_id, step + pos) for doc_id in range(4) for pos in (0, 1)]
    positions = repeats_df.select("owner", F.explode("places")).collect()
    assert sorted(map(tuple, positions)) == sorted(heads + tails)


def test_enables_full_retry_on_shuffle_checksum_mismatch(spark):
    config_key = "spark.sql.shuffle.orderIndependentChecksum.enableFullRetryOnMismatch"
    spark.conf.unset(config_key)
    assert find_repeated_words(spark, [], 0, True).collect() == []
    assert spark.conf.isModifiable(config_key) and spark.conf.get(config_key) == "true"
