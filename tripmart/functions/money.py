"""Exact money arithmetic.

A sum of doubles depends on the order in which tasks finish. Amounts are therefore rounded to cents
and summed as decimals, which is deterministic regardless of partitioning.

Doubles can exceed the decimal range, so a *total* is a struct of two accumulators: `exact`, a
decimal, and `vast`, a double for magnitudes of 1e26 and above. Only NaN and infinities are skipped.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F

from tripmart.functions.columns import ColumnOrName, as_column, finite_or_null

LARGE_AMOUNT_THRESHOLD = 1e26


def exact_part(amount: ColumnOrName) -> Column:
    """Cast an amount to a decimal rounded to cents, with ties away from zero.

    Returns null unless its magnitude is below `LARGE_AMOUNT_THRESHOLD`.
    """
    return as_column(amount).try_cast("decimal(28,2)")


def vast_part(amount: ColumnOrName) -> Column:
    """Return the amount if it is finite but too large for `exact_part`, otherwise null."""
    return F.when(F.abs(amount) >= LARGE_AMOUNT_THRESHOLD, finite_or_null(amount))


def exact_cents(amount: str) -> Column:
    """Return `exact_part` in cents, which is much faster for row-wise arithmetic on many amounts.

    Nearly all amounts are far from a half-cent tie and take a fast path that rounds as a double.
    """
    scaled_sql = f"{amount} * 100"
    rounded_sql = f"rint({amount} * 100)"
    use_fast_path = F.expr(
        f"abs({amount}) < 1e12 AND abs({scaled_sql} - {rounded_sql}) < 0.25"
    )
    fast_path_cents = F.expr(f"CAST(bigint({rounded_sql}) AS DECIMAL(28,0))")
    return F.when(use_fast_path, fast_path_cents).otherwise(
        (exact_part(amount) * 100).cast("decimal(28,0)")
    )


def make_total_struct(exact: Column, large: Column) -> Column:
    return F.struct(exact.alias("exact"), large.alias("vast"))


def exact_sum(amount: ColumnOrName) -> Column:
    """Sum amounts into a total struct, for subtotals that will be re-aggregated."""
    return make_total_struct(F.sum(exact_part(amount)), F.sum(vast_part(amount)))


def sum_totals(total: ColumnOrName, window: WindowSpec | None = None) -> Column:
    """Sum total structs within a group or over a window."""
    sums = (F.sum(as_column(total)[field]) for field in ("exact", "vast"))
    return make_total_struct(
        *(agg if window is None else agg.over(window) for agg in sums)
    )


def total_to_double(total: ColumnOrName) -> Column:
    """Convert a total struct to a double, or null if it is empty. Fails the job on overflow."""
    exact = as_column(total)["exact"].cast("double")
    large = as_column(total)["vast"]
    return F.when(large.isNull(), exact).otherwise(
        fail_on_overflow(large + F.zeroifnull(exact))
    )


def fail_on_overflow(amount: Column) -> Column:
    """Return an amount computed from finite inputs, failing the job if it overflowed."""
    overflow_error = F.raise_error("a sum of money is too large for a double")
    return F.when(F.abs(amount) >= math.inf, overflow_error).otherwise(amount)


def money_sum(amount: ColumnOrName) -> Column:
    """Sum amounts exactly and return the result as a double, or null if there are none."""
    return total_to_double(exact_sum(amount))


def money_mean(total: ColumnOrName, count: ColumnOrName) -> Column:
    """Divide a total by a count and round to cents, with ties away from zero.

    Decimal division rounds its quotient, so rounding again can be off by a cent. Subtracting the
    remainder first truncates the quotient to tenths of a cent, which avoids double rounding.
    """
    total = as_column(total)
    mills = (total["exact"] * 1000).cast("decimal(38,0)")
    divisor = F.nullif(as_column(count), F.lit(0))
    exact_mean = F.round((mills - mills % divisor) / divisor / 1000, 2).cast("double")
    return F.when(
        total["vast"] != 0, F.round(total_to_double(total) / divisor, 2)
    ).otherwise(exact_mean)


def add_total_to_amount(amount: ColumnOrName, total: ColumnOrName) -> Column:
    """Add a total to an amount, rounding to cents only afterwards. A null amount stays null."""
    amount = as_column(amount)
    total = as_column(total)
    decimal_sum = F.round(
        amount.try_cast("decimal(36,12)") + total["exact"].try_cast("decimal(26,2)"), 2
    )
    exact_result = F.when(F.zeroifnull(total["vast"]) == 0, decimal_sum.cast("double"))
    return F.coalesce(exact_result, fail_on_overflow(amount + total_to_double(total)))
