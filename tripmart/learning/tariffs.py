"""Estimate meter tariffs from recorded fares."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.functions.times import month_label, month_start

STANDARD_RATE = 1
PLAUSIBLE_FARE_FILTER = "fare_amount > 0 AND fare_amount <= 500"
PLAUSIBLE_DISTANCE_FILTER = "trip_distance_miles > 0 AND trip_distance_miles <= 100"

# Distance and duration count as collinear once 1 - r^2 is within floating-point error of zero.
_COLLINEARITY_TOLERANCE = 1e-12


def monthly_tariffs(fact: DataFrame, min_trips: int = 30) -> DataFrame:
    """Fit monthly base, per-mile and per-minute prices to standard-rate trips by least squares.

    The fit needs only means and covariances, so a single aggregation covers all months. The prices
    and `rmse` are null when distance or duration is constant, or the two are collinear.
    """
    moments = (
        fact.filter(
            f"rate_code_id = {STANDARD_RATE} AND {PLAUSIBLE_FARE_FILTER} AND {PLAUSIBLE_DISTANCE_FILTER}"
        )
        .withColumnsRenamed(
            {
                "trip_distance_miles": "d",
                "trip_duration_minutes": "t",
                "fare_amount": "f",
            }
        )
        .groupBy(month_start("pickup_at").alias("month"))
        .agg(
            F.count("*").alias("trip_count"),
            F.expr("min(d) < max(d) AND min(t) < max(t) AS both_vary"),
            *(F.avg(name).alias(f"mean_{name}") for name in "dtf"),
            *(
                F.covar_pop(a, b).alias(a + b)
                for a, b in ("dd", "dt", "df", "tt", "tf", "ff")
            ),
        )
        .filter(F.col("trip_count") >= min_trips)
    )
    is_full_rank = (
        f"both_vary AND dd * tt - dt * dt > {_COLLINEARITY_TOLERANCE} * dd * tt"
    )
    return (
        moments.withColumn(
            "determinant", F.expr(f"if({is_full_rank}, dd * tt - dt * dt, NULL)")
        )
        .withColumn("per_mile", F.expr("(df * tt - tf * dt) / determinant"))
        .withColumn("per_minute", F.expr("(tf * dd - df * dt) / determinant"))
        .select(
            month_label("month").alias("year_month"),
            "trip_count",
            F.expr("mean_f - per_mile * mean_d - per_minute * mean_t AS base_fare"),
            "per_mile",
            "per_minute",
            F.expr("sqrt(abs(ff - per_mile * df - per_minute * tf)) AS rmse"),
        )
    )
