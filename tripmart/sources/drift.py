"""Lossless type casts for handling schema drift."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType, DataType, NullType, NumericType, StringType

from tripmart.functions.columns import quoted

# These casts are always lossless, so they need no row-level validation.
_WIDENING_CASTS = {
    "tinyint": ("smallint", "int", "bigint", "double"),
    "smallint": ("int", "bigint", "double"),
    "int": ("bigint", "double"),
    "float": ("double",),
    "date": ("timestamp_ntz",),
}


class SchemaDriftError(ValueError):
    """Raised when a value cannot be cast to its target type without loss."""


def cast_without_loss(df: DataFrame, target_types: Mapping[str, DataType]) -> DataFrame:
    """Cast columns to `target_types`, which is keyed by lowercase column name.

    Raises `SchemaDriftError` if a round-trip cast changes any value. The error reports the column,
    a sample value and its `_source_file`, if available.
    """
    casts, checks = {}, []
    for field in df.schema:
        source = field.dataType
        target = target_types.get(field.name.lower(), field.dataType)
        if source.simpleString() == target.simpleString():
            continue
        value = F.col(quoted(field.name))
        if source == NullType() or target.simpleString() in _WIDENING_CASTS.get(
            source.simpleString(), ()
        ):
            casts[field.name] = value.cast(target)
            continue
        casts[field.name] = _try_cast(value, source, target)
        is_lossy = ~_try_cast(casts[field.name], target, source).eqNullSafe(value)
        details = F.lit(field.name), value.cast("string"), F.lit(target.simpleString())
        checks.append(F.when(is_lossy, F.array(*details)))
    if checks:
        file_col = (
            F.col("_source_file")
            if "_source_file" in df.columns
            else F.lit("the input")
        )
        lossy_df = df.select(file_col, F.coalesce(*checks).alias("loss")).filter(
            "loss IS NOT NULL"
        )
        for file, (name, value, dtype) in lossy_df.take(1):
            raise SchemaDriftError(
                f"{file} is refused: {dtype} cannot hold its {name} of {value!r}"
            )
    return df.withColumns(casts)


def _try_cast(value: Column, source: DataType, target: DataType) -> Column:
    """Cast to `target`, returning null if the conversion fails or is unsupported."""
    dtypes = (source, target)
    both_numeric = all(isinstance(dtype, NumericType) for dtype in dtypes)
    is_string_cast = StringType() in dtypes and all(
        isinstance(dtype, AtomicType) for dtype in dtypes
    )
    return (
        value.try_cast(target)
        if both_numeric or is_string_cast
        else F.lit(None).cast(target)
    )
