"""Helpers for referencing, sanitising and encoding columns."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    """Convert a column name to a Column, passing an existing Column through unchanged."""
    return F.col(value) if isinstance(value, str) else value


def quoted(name: str) -> str:
    """Quote a column name. Names from source files may contain dots, spaces or backticks."""
    return "`" + name.replace("`", "``") + "`"


def finite_or_null(value: ColumnOrName) -> Column:
    """Replace NaN and infinite values with null. Relies on Spark ordering NaN above infinity."""
    return F.when(F.abs(value) < math.inf, as_column(value))


def pack_hex(name: str) -> Column:
    """Losslessly encode a string as binary, packing a lower-case hex MD5 from 32 bytes into 16.

    Shuffle compression does not shrink hex digests. Other strings are padded to more than 16
    bytes, so the two encodings can be distinguished by length.
    """
    text = F.col(quoted(name))
    padded = F.concat(F.lit(bytes(17)), text.cast("binary"))
    return F.when(text.rlike(r"\A[0-9a-f]{32}\z"), F.unhex(text)).otherwise(padded)


def unpack_hex(name: str) -> Column:
    """Decode a column encoded by `pack_hex` back to the original string."""
    packed = F.col(quoted(name))
    text = F.substr(packed, F.lit(18)).cast("string")
    return F.when(F.length(packed) == 16, F.lower(F.hex(packed))).otherwise(text)
