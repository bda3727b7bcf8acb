"""Measure month-over-month distribution drift for each column."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.functions.times import month_label, month_start
from tripmart.operators.joins import broadcast_if_small
from tripmart.operators.ordered import (
    SLICE_COLUMN,
    with_range_slices,
    with_preceding_aggregates,
)
from tripmart.sources.scratch import materialize

MEASURE_COLUMNS = (
    "trip_distance_miles",
    "trip_duration_minutes",
    "fare_amount",
    "tip_amount",
    "total_amount",
    "passenger_count",
)
CATEGORICAL_COLUMNS = (
    "vendor_id",
    "rate_code_id",
    "payment_type_id",
    "pickup_location_id",
    "dropoff_location_id",
)


def compute_monthly_drift(
    fact: DataFrame,
    measure_columns: Sequence[str] = MEASURE_COLUMNS,
    categorical_columns: Sequence[str] = CATEGORICAL_COLUMNS,
) -> DataFrame:
    """Compute each column's `drift` from the previous month, where both months have values.

    Measures use the Kolmogorov-Smirnov distance and categorical columns use the total variation
    distance. Both are exact and computed from counts per distinct value, ignoring nulls. Cumulative
    counts are computed in range slices, so no task sorts a whole month.
    """
    stack_args = [f"'{name}', double({name}), bigint(NULL)" for name in measure_columns]
    stack_args += [
        f"'{name}', double(NULL), bigint({name})" for name in categorical_columns
    ]
    group_keys = ["month", "column_name"]
    unpivot_expr = f"stack({len(stack_args)}, {', '.join(stack_args)}) AS (column_name, value, code)"
    month_pair_expr = "stack(2, month, count, 0L, add_months(month, 1), 0L, count)"
    value_counts = with_range_slices(
        fact.withColumn("month", month_start("pickup_at"))
        .selectExpr("month", unpivot_expr)
        .filter("value IS NOT NULL OR code IS NOT NULL")
        .groupBy(*group_keys, "value", "code")
        .count()
        .selectExpr(
            "column_name",
            "value",
            "code",
            f"{month_pair_expr} AS (month, now, earlier)",
        )
        .groupBy(*group_keys, "value", "code")
        .agg(F.sum("now").alias("now"), F.sum("earlier").alias("earlier")),
        [*group_keys, "value", "code"],
    )
    totals = materialize(
        value_counts.groupBy(*group_keys)
        .agg(
            F.sum("now").alias("value_count"), F.sum("earlier").alias("previous_count")
        )
        .filter("value_count > 0 AND previous_count > 0")
    )
    preceding_sums = {
        f"{name}_below": (F.sum, F.col(name)) for name in ("now", "earlier")
    }
    pmf_diff = "abs(now / value_count - earlier / previous_count)"
    cdf_diff = """abs((now + nvl(now_below, 0)) / value_count
                          - (earlier + nvl(earlier_below, 0)) / previous_count)"""
    drift_expr = (
        f"if(count(code) > 0, least(sum({pmf_diff}) / 2, 1), max({cdf_diff})) AS drift"
    )
    return (
        with_preceding_aggregates(
            value_counts,
            preceding_sums,
            keys=group_keys,
            order=["value"],
            bucket=F.col(SLICE_COLUMN),
        )
        .join(broadcast_if_small(totals), group_keys)
        .groupBy(month_label("month").alias("year_month"), *totals.columns[1:])
        .agg(F.expr(drift_expr))
    )
