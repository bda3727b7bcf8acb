"""Find duplicate hash keys in a corpus that has about one key per word.

One Spark row per key would be several times the size of the text, so keys are shuffled in packed
arrays, one per hash bucket. Duplicates within a chunk are resolved map-side, and each key is
forwarded only for the smallest document id that has it in the chunk.

The fan-out of a chunk is capped at `_MAX_WAYS`, or its packed rows would shrink to single keys.
Higher bucket counts use multi-pass radix partitioning: one pass handles 8e9 keys and two handle
1e14. Every pass resolves the duplicates it sees, so even a hot key found in a third of all
documents reaches a bucket only a few thousand times.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import partial
from itertools import count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh32_intdigest

from tripmart.llm.tasks import (
    ddl_to_arrow_schema,
    map_batches,
    map_groups,
    to_record_batch,
    iter_tuples,
    with_consistent_retries,
)

_KEYS_PER_CHUNK = 500_000
_MIN_WAYS, _MAX_WAYS = 64, 16_384
# Positions that need no further comparison are distributed round-robin in blocks of this size.
_KEYS_PER_PACKED_ROW = 256

_PACKED_SCHEMA = "bucket long, keys binary, routes binary, places binary, owners binary, settled binary"


class DocumentKeys(NamedTuple):
    """A document's keys, with their partitioning hashes (`routes`) and positions (`places`).

    Equal keys must have equal routes. If routes come from an independent hash, a key can collide
    only within its chunk or bucket, so the collision probability stays near 1e-13 at any scale.
    """

    keys: np.ndarray
    routes: np.ndarray
    places: np.ndarray


class _KeyBatch(NamedTuple):
    """Keys from many documents; `owners` holds document ids and `settled` flags known duplicates."""

    keys: np.ndarray
    routes: np.ndarray
    places: np.ndarray
    owners: np.ndarray
    settled: np.ndarray


_KEY_BATCH_DTYPES = _KeyBatch(np.uint64, np.uint64, np.int64, np.int64, np.bool_)


def owner_id() -> Column:
    """Return the id that links keys to their document. A null `doc_id` sorts last."""
    return F.coalesce(F.col("doc_id").cast("long"), F.lit(2**63 - 1))


def count_text_bytes(documents: DataFrame) -> int:
    return (
        documents.agg(F.sum(F.octet_length(F.col("text").cast("string")))).first()[0]
        or 0
    )


def find_repeated_keys(
    documents: DataFrame,
    inputs: Sequence[Column],
    extract_keys: Callable[..., DocumentKeys],
    expected_keys: float,
    *,
    after_first_owner: bool,
) -> DataFrame:
    """Return duplicate key positions (`places`), in any number of rows per `owner` (see `owner_id`).

    `extract_keys` is called with a document's `inputs`. With `after_first_owner`, a key is a
    duplicate only if a document with a smaller id also has it; otherwise every occurrence of a
    repeated key is reported. `expected_keys` is used only to size the buckets.
    """
    partitioner = _KeyPartitioner(expected_keys, after_first_owner)

    def partition_chunk(chunk: _KeyBatch, chunk_index: int) -> pa.RecordBatch:
        salt = xxh32_intdigest(
            f"{TaskContext.get().partitionId()}:{chunk_index}".encode()
        )
        return partitioner.deal(chunk, salt, passes_left=partitioner.passes - 1)

    def partition_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        doc_keys = (
            (owner, extract_keys(*values)) for owner, *values in iter_tuples(batches)
        )
        return map(partition_chunk, _iter_chunks(doc_keys), count())

    # A position's bucket depends on the rest of its chunk, and therefore on row order.
    df = with_consistent_retries(documents.select(owner_id(), *inputs))
    packed = map_batches(
        df.toDF(*(f"_{i}" for i in range(1 + len(inputs)))),
        partition_keys,
        _PACKED_SCHEMA,
    )
    for passes_left in reversed(range(partitioner.passes - 1)):
        repartition_bucket = partial(partitioner.deal_again, passes_left=passes_left)
        packed = map_groups(packed, "bucket", repartition_bucket, _PACKED_SCHEMA)
    return map_groups(
        packed, "bucket", partitioner.settle, "owner long, places array<long>"
    )


def _iter_chunks(documents: Iterable[tuple[int, DocumentKeys]]) -> Iterator[_KeyBatch]:
    buffer, size = [], 0
    for owner, doc_keys in documents:
        if n_keys := len(doc_keys.keys):
            buffer.append((*doc_keys, np.full(n_keys, owner), np.zeros(n_keys, bool)))
            size += n_keys
        if size >= _KEYS_PER_CHUNK or len(buffer) >= _KEYS_PER_CHUNK // 10:
            yield _drain_buffer(buffer)
            size = 0
    if buffer:
        yield _drain_buffer(buffer)


def _drain_buffer(buffer: list[tuple]) -> _KeyBatch:
    """Concatenate the entries and clear the buffer, so that a chunk is not kept in memory twice."""
    entries = _KeyBatch(*map(np.concatenate, zip(*buffer)))
    buffer.clear()
    return entries


class _KeyPartitioner:
    """Co-locates equal keys in one of `ways ** passes` buckets, each about the size of a chunk."""

    def __init__(self, expected_keys: float, after_first_owner: bool) -> None:
        n_buckets = expected_keys / _KEYS_PER_CHUNK
        self.passes = next(
            passes for passes in count(1) if _MAX_WAYS**passes >= n_buckets
        )
        self.ways = max(_MIN_WAYS, math.ceil(n_buckets ** (1 / self.passes)))
        self._after_first_owner = after_first_owner
        self._schema = ddl_to_arrow_schema(_PACKED_SCHEMA)

    def deal(self, entries: _KeyBatch, origin: int, passes_left: int) -> pa.RecordBatch:
        """Emit up to two rows per bucket: keys left to compare, and resolved positions without keys.

        Each pass shifts one digit of the route into the bucket id and one digit of `origin` out.
        """
        is_duplicate, resolved = self._judge(entries)
        next_routes, digits = np.divmod(entries.routes, np.uint64(self.ways))
        digits[resolved] = (
            origin + np.arange(resolved.sum()) // _KEYS_PER_PACKED_ROW
        ) % self.ways
        row_ids = (2 * digits + resolved).astype(np.uint16)
        order = np.argsort(row_ids, kind="stable")
        rows = [
            (
                (origin * self.ways + int(digits[indices[0]])) % self.ways**self.passes,
                b"" if resolved[indices[0]] else entries.keys[indices].tobytes(),
                (
                    b""
                    if resolved[indices[0]] or not passes_left
                    else next_routes[indices].tobytes()
                ),
                entries.places[indices].tobytes(),
                entries.owners[indices].tobytes(),
                is_duplicate[indices].tobytes(),
            )
            for indices in np.split(order, np.flatnonzero(np.diff(row_ids[order])) + 1)
            if len(indices)
        ]
        return to_record_batch(rows, self._schema)

    def deal_again(self, bucket: pa.Table, passes_left: int) -> pa.Table:
        rows = bucket.to_pylist()
        resolved = pa.RecordBatch.from_pylist(
            [r for r in rows if not r["keys"]], self._schema
        )
        pending = _unpack([row for row in rows if row["keys"]])
        return pa.Table.from_batches(
            [resolved, self.deal(pending, rows[0]["bucket"], passes_left)]
        )

    def settle(self, bucket: pa.Table) -> pa.Table:
        entries = _unpack(sorted(bucket.to_pylist(), key=lambda row: not row["keys"]))
        repeated = entries.settled
        keyed = slice(len(entries.keys))
        repeated[keyed], _ = self._judge(
            _KeyBatch(*(column[keyed] for column in entries))
        )

        order = np.flatnonzero(repeated)[
            np.argsort(entries.owners[repeated], kind="stable")
        ]
        unique_owners, starts = np.unique(entries.owners[order], return_index=True)
        offsets = np.append(starts, len(order)).astype(np.int32)
        positions = pa.ListArray.from_arrays(offsets, entries.places[order])
        return pa.table({"owner": unique_owners, "places": positions})

    def _judge(self, entries: _KeyBatch) -> tuple[np.ndarray, np.ndarray]:
        """Return masks of known duplicates and of entries whose key a smaller owner id also has."""
        _, group, counts = np.unique(
            entries.keys, return_inverse=True, return_counts=True
        )
        first_owner = np.full(len(counts), np.iinfo(np.int64).max)
        np.minimum.at(first_owner, group, entries.owners)
        is_later = entries.owners > first_owner[group]
        return (
            entries.settled
            | (is_later if self._after_first_owner else counts[group] > 1),
            is_later,
        )


def _unpack(rows: list[dict]) -> _KeyBatch:
    columns = (
        bytearray().join(row.pop(name) for row in rows) for name in _KeyBatch._fields
    )
    return _KeyBatch(*map(np.frombuffer, columns, _KEY_BATCH_DTYPES))
