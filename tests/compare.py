"""Helpers for comparing results with each other and with DuckDB, ignoring row order."""

from __future__ import annotations

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from tripmart.sources.schemas import INPUT_COLUMNS
from tripmart.sources.table import Table


def run_sql(data_dir: str, statement: str) -> pa.Table:
    """Run DuckDB SQL against the input tables in a data directory."""
    with duckdb.connect() as connection:
        for name in INPUT_COLUMNS:
            if name in statement:
                path = Path(data_dir, f"{name}.parquet")
                files = path / "*.parquet" if path.is_dir() else path
                # Materialize first: Parquet statistics omit NaN, so filter pushdown is unsafe.
                connection.read_parquet(str(files)).create(name)
        return connection.sql(statement).to_arrow_table()


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert equal column names, types and rows, ignoring row order and floating-point error."""
    actual, expected = (
        data if isinstance(data, pa.Table) else data.toArrow()
        for data in (actual, expected)
    )
    assert _get_column_types(actual) == _get_column_types(expected)
    assert actual.num_rows == expected.num_rows, (actual.num_rows, expected.num_rows)
    for got, wanted in zip(_sorted_rows(actual), _sorted_rows(expected)):
        assert got == wanted or all(map(_values_match, got, wanted)), (got, wanted)


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as sorted tuples, nulls first."""
    return _sorted_rows((df.select(*columns) if columns else df).toArrow())


def list_data_files(table: Table) -> set[Path]:
    """Return a table's data files. Spark gives every file it writes a unique name."""
    return set(Path(table.folder.path).rglob("*.parquet"))


def read_raw_parquet(table: Table) -> DataFrame:
    """Read a table's files as plain Parquet, exposing any partially applied change."""
    return table.spark.read.parquet(table.folder.pattern, recursiveFileLookup=True)


def _get_column_types(table: pa.Table) -> list[tuple[str, pa.DataType]]:
    return [(field.name, field.type) for field in table.schema]


def _sorted_rows(table: pa.Table) -> list[tuple]:
    """Sort rows, comparing floats last so that rounding error cannot reorder distinct keys."""
    sort_keys = sorted(
        table.column_names, key=lambda name: pa.types.is_floating(table[name].type)
    )
    sorted_table = table.sort_by(
        [(name, "ascending") for name in sort_keys], null_placement="at_start"
    )
    return list(zip(*(column.to_pylist() for column in sorted_table.columns)))


def _values_match(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        both_nan = math.isnan(got) and math.isnan(wanted)
        return both_nan or math.isclose(got, wanted, rel_tol=1e-11, abs_tol=1e-11)
    return got == wanted
