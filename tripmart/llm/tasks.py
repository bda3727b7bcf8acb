"""Helpers for running Python functions over small Arrow batches to keep worker memory bounded."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tripmart.functions.columns import ColumnOrName, quoted
from tripmart.llm.expressions import or_empty

_SLICE_BYTES = 2 * 1024 * 1024
_BATCH_BYTES_OPTION = "spark.sql.execution.arrow.maxBytesPerBatch"
_RETRY_OPTIONS = (
    "spark.sql.shuffle.orderIndependentChecksum.enabled",
    "spark.sql.shuffle.orderIndependentChecksum.enableFullRetryOnMismatch",
)


def to_utf8_bytes(text: ColumnOrName) -> Column:
    """Cast text to bytes, so Python's `split` and `lower` are ASCII-only. Null becomes empty."""
    return or_empty(text).cast("binary")


def with_small_batches(df: DataFrame) -> DataFrame:
    """Lower the session's Arrow batch size, unless it is already configured.

    Full texts fill Spark's default 64 MB batch, and a task holds several copies of each batch
    off-heap.
    """
    _set_conf_if_unset(df, _BATCH_BYTES_OPTION, _SLICE_BYTES)
    return df


def with_consistent_retries(df: DataFrame) -> DataFrame:
    """Enable shuffle checksums for the session, unless they are already configured.

    A task retried after executor loss may receive its rows in a different order. If its output
    changes, Spark also reruns all downstream tasks, so the two attempts are never mixed.
    """
    for option in _RETRY_OPTIONS:
        _set_conf_if_unset(df, option, True)
    return df


def release_memory() -> None:
    """Return memory freed by Arrow and numpy to the operating system.

    Their allocators cannot share freed pages. Spark reuses workers, so a worker would otherwise
    retain the sum of both peaks for the rest of the application.
    """
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[pa.RecordBatch]],
    schema: StructType | str,
) -> DataFrame:
    """Run `mapInArrow` with small batches, releasing worker memory after each task."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from func(batches)
        release_memory()

    return with_small_batches(df).mapInArrow(run, schema)


def map_groups(
    df: DataFrame, key: str, func: Callable[[pa.Table], pa.Table], schema: str
) -> DataFrame:
    """Run `applyInArrow` on large but bounded groups, releasing memory after each group."""

    def run(group: pa.Table) -> pa.Table:
        result = func(group)
        release_memory()
        return result

    return df.groupBy(key).applyInArrow(run, schema)


def slice_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches into slices of about 2 MB, each with at least one row."""
    for batch in batches:
        step = max(1, batch.num_rows // max(batch.nbytes // _SLICE_BYTES, 1))
        for start in range(0, batch.num_rows, step):
            yield batch.slice(start, step)


def iter_tuples(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    """Yield each row as a Python tuple. Numeric arrays become numpy arrays, empty if null."""
    for batch in slice_batches(batches):
        yield from zip(*map(_column_to_list, batch.columns))


def to_record_batch(rows: Sequence[tuple], schema: pa.Schema) -> pa.RecordBatch:
    columns = [
        pa.array([row[i] for row in rows], field.type) for i, field in enumerate(schema)
    ]
    return pa.RecordBatch.from_arrays(columns, schema=schema)


def ddl_to_arrow_schema(ddl: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(ddl))


def compute_columns(
    df: DataFrame,
    keep: Sequence[str],
    inputs: Sequence[Column],
    result_ddl: str,
    make_row_func: Callable[[], Callable[..., tuple]],
) -> DataFrame:
    """Return the `keep` columns, then those in `result_ddl`, which replace any of the same name.

    `make_row_func` runs once per task and returns a function mapping a row's `inputs` to results.
    """
    result_schema = StructType.fromDDL(result_ddl)
    result_names = {name.lower() for name in result_schema.names}
    keep_cols = [name for name in keep if name.lower() not in result_names]
    selected = df.select(*map(quoted, keep_cols), *inputs)
    schema = StructType(selected.schema.fields[: len(keep_cols)] + result_schema.fields)
    arrow_schema = to_arrow_schema(result_schema)
    names = schema.names

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row_func = None
        for batch in slice_batches(batches):
            row_func = row_func or make_row_func()
            rows = list(
                map(row_func, *map(_column_to_list, batch.columns[len(keep_cols) :]))
            )
            columns = (
                batch.columns[: len(keep_cols)]
                + to_record_batch(rows, arrow_schema).columns
            )
            yield pa.RecordBatch.from_arrays(columns, names=names)

    renamed = selected.toDF(*(f"_{i}" for i in range(len(keep_cols) + len(inputs))))
    return map_batches(renamed, run, schema)


def _set_conf_if_unset(df: DataFrame, option: str, value: int | bool) -> None:
    conf = df.sparkSession.conf
    if conf.get(option, None) is None:
        conf.set(option, value)


def _column_to_list(column: pa.Array) -> list:
    if pa.types.is_list(column.type) and pa.types.is_primitive(column.type.value_type):
        values = column.values.to_numpy(zero_copy_only=False)
        offsets = column.offsets.to_pylist()
        return [values[start:end] for start, end in zip(offsets, offsets[1:])]
    return column.to_pylist()
