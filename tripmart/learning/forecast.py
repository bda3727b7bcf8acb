"""Daily pickup forecasts per zone."""

from __future__ import annotations

from collections import Counter
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripmart.functions.times import DAY, date_range
from tripmart.learning.evaluation import EvaluationResult, evaluate
from tripmart.operators.joins import broadcast_if_small
from tripmart.settings import DEFAULT_SETTINGS, Settings
from tripmart.sources.scratch import materialize

_ZONE_COLUMN = "pickup_location_id"


def forecast_demand(
    fact: DataFrame, horizon_start: date, settings: Settings = DEFAULT_SETTINGS
) -> EvaluationResult:
    """Forecast daily pickups from `horizon_start` to the period end, training on earlier days.

    The baseline is the zone's mean for that weekday, which is noisy for low-volume zones. The
    gamma-Poisson model uses the citywide weekly seasonality as its prior, and gives the zone's own
    counts more weight the more the observed variance exceeds Poisson noise.
    """
    if not settings.period_start < horizon_start < settings.period_end:
        raise ValueError("the horizon must start inside the reporting period")
    daily_trips = materialize(
        fact.filter(f"{_ZONE_COLUMN} IS NOT NULL")
        .groupBy(_ZONE_COLUMN, F.col("pickup_date_id").alias("date_id"))
        .agg(F.count("*").alias("trips"))
    )
    fitted = _fit_weekdays(daily_trips.filter(F.col("date_id") < horizon_start))
    training_days = _weekday_counts(settings.period_start, horizon_start)[
        F.col("weekday")
    ]
    horizon = date_range(horizon_start, settings.period_end)
    forecast_dates = F.filter(horizon, lambda day: F.weekday(day) == F.col("weekday"))
    predictions = (
        fitted.withColumn("date_id", F.explode(forecast_dates))
        .join(broadcast_if_small(daily_trips), [_ZONE_COLUMN, "date_id"], "left")
        .select(
            _ZONE_COLUMN,
            "date_id",
            F.zeroifnull("trips").alias("actual_trips"),
            F.zeroifnull(F.try_divide("observed", training_days)).alias(
                "baseline_trips"
            ),
            F.zeroifnull(F.try_divide("smoothed", training_days)).alias(
                "forecast_trips"
            ),
        )
    )
    return evaluate(
        predictions, "rmse", "actual_trips", "forecast_trips", F.col("baseline_trips")
    )


def _fit_weekdays(daily_trips: DataFrame) -> DataFrame:
    """Return `observed` and `smoothed` trip counts per zone and weekday (Monday is 0)."""
    city_totals = dict(
        daily_trips.groupBy(F.weekday("date_id")).agg(F.sum("trips")).collect()
    )
    seasonality = [
        city_totals.get(day, 0) / (sum(city_totals.values()) or 1) for day in range(7)
    ]
    weekday_sums = ", ".join(
        f"sum(if(weekday(date_id) = {day}, trips, 0))" for day in range(7)
    )
    zone_total = F.sum("observed").over(Window.partitionBy(_ZONE_COLUMN))
    counts = materialize(
        daily_trips.groupBy(_ZONE_COLUMN)
        .agg(F.expr(f"array({weekday_sums}) AS week"))
        .selectExpr(_ZONE_COLUMN, "posexplode(week) AS (weekday, observed)")
        .withColumn("expected", zone_total * F.lit(seasonality)[F.col("weekday")])
    )
    # Method-of-moments estimate of overdispersion: variance across zones beyond Poisson noise.
    dispersion_sql = (
        "try_divide(sum(pow(observed - expected, 2) - expected), sum(pow(expected, 2)))"
    )
    dispersion = counts.selectExpr(f"greatest({dispersion_sql}, 0)").first()[0]
    weight = F.col("expected") * dispersion / (F.col("expected") * dispersion + 1)
    return counts.withColumn(
        "smoothed", weight * F.col("observed") + (1 - weight) * F.col("expected")
    )


def _weekday_counts(start: date, end: date) -> Column:
    counts = Counter(
        (start + offset * DAY).weekday() for offset in range((end - start).days)
    )
    return F.lit([counts[weekday] for weekday in range(7)])
