"""Column expressions for words, URLs and arrays."""

from __future__ import annotations

import string
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from tripmart.functions.columns import ColumnOrName, as_column

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_URL_PATTERN = r"://([^/?#]*)([^?#]*)"


def or_empty(text: ColumnOrName) -> Column:
    return F.coalesce(as_column(text).cast("string"), F.lit(""))


def split_words(text: ColumnOrName) -> Column:
    """Split text into words on ASCII whitespace. Null text gives an empty array."""
    return F.regexp_extract_all(or_empty(text), F.lit(WORD_PATTERN), 0)


def extract_host(url: ColumnOrName) -> Column:
    """Return the URL host with A-Z lowercased, or an empty string if there is none.

    The host is everything after the first `://` up to `/`, `?` or `#`.
    """
    host = F.regexp_extract(or_empty(url), _URL_PATTERN, 1)
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase)


def extract_path(url: ColumnOrName) -> Column:
    """Return the URL path (after the host, up to `?` or `#`), or an empty string if absent."""
    return F.regexp_extract(or_empty(url), _URL_PATTERN, 2)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once for `body`, avoiding per-element re-evaluation in array lambdas."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def total(numbers: Column, data_type: str = "double") -> Column:
    """Return the sum of an array."""
    return F.aggregate(numbers, F.lit(0).cast(data_type), lambda acc, x: acc + x)


def group_into_ranges(numbers: Column, max_gap: int) -> Column:
    """Sort integers and group them into (`first`, `last`) ranges, split at gaps over `max_gap`."""

    def build_ranges(sorted_values: Column) -> Column:
        def find_boundaries(offset: int) -> Column:
            def is_boundary(x: Column, i: Column) -> Column:
                return F.coalesce(
                    F.abs(F.get(sorted_values, i + offset) - x) > max_gap, F.lit(True)
                )

            return F.filter(sorted_values, is_boundary)

        return F.zip_with(
            find_boundaries(-1),
            find_boundaries(1),
            lambda a, b: F.struct(a.alias("first"), b.alias("last")),
        )

    return let(F.sort_array(numbers), build_ranges)
