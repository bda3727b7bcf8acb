"""Trip duration prediction from features available at pickup."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.functions.times import timestamp_ntz_lit
from tripmart.learning.evaluation import EvaluationResult, evaluate
from tripmart.learning.tariffs import PLAUSIBLE_DISTANCE_FILTER
from tripmart.operators.joins import with_dimension_labels
from tripmart.settings import DEFAULT_SETTINGS, Settings
from tripmart.sources.scratch import materialize

# Factors that scale trip duration, in fitting order. Factors within a stage are nearly
# independent, so they are fitted in a single pass over the training data.
_FACTOR_STAGES = (
    {
        "distance_band": "floor(2 * log2(trip_distance_miles))",
        "hour": "hour(pickup_at)",
        "weekday": "dayofweek(pickup_at)",
    },
    {"origin": "pickup_location_id"},
    {"destination": "dropoff_location_id"},
)

# Shrinkage prior: an effect fitted on this many trips is halved, keeping rare zones near the mean.
_PRIOR_TRIPS = 10


def predict_durations(
    fact: DataFrame, holdout_start: date, settings: Settings = DEFAULT_SETTINGS
) -> EvaluationResult:
    """Train on trips before `holdout_start` and predict holdout trip durations in minutes.

    Distance, traffic and location have multiplicative effects, so the model is additive in log
    duration: a power law in distance, plus one effect per factor level, fitted stagewise to the
    residuals. Null or unseen levels have no effect.
    """
    is_training = F.col("pickup_at") < timestamp_ntz_lit(holdout_start)
    trips = fact.filter(PLAUSIBLE_DISTANCE_FILTER).withColumns(
        {
            "target": F.log1p("trip_duration_minutes"),
            "log_miles": F.ln("trip_distance_miles"),
        }
    )
    training_stats = trips.filter(is_training).selectExpr(
        "coalesce(regr_slope(target, log_miles), 0) AS slope",
        "coalesce(regr_intercept(target, log_miles), avg(target), 0) AS intercept",
        "percentile_approx(trip_duration_minutes, 0.5, 1000) AS median",
    )
    slope, intercept, median = training_stats.first()
    trips = trips.withColumn("fitted", intercept + slope * F.col("log_miles"))
    for factors in _FACTOR_STAGES:
        trips = _add_effects(
            trips, _fit_effects(trips.filter(is_training), factors), factors
        )

    max_minutes = settings.max_duration / timedelta(minutes=1)
    predictions = trips.filter(~is_training).selectExpr(
        "trip_id",
        "trip_duration_minutes AS actual_minutes",
        f"least(greatest(expm1(fitted), 0), {max_minutes}D) AS predicted_minutes",
    )
    return evaluate(
        predictions, "mae", "actual_minutes", "predicted_minutes", F.lit(median)
    )


def _fit_effects(training_trips: DataFrame, factors: Mapping[str, str]) -> DataFrame:
    """Compute the mean residual per `factor` and `level`, shrunk towards zero."""
    stack_args = ", ".join(
        f"'{name}', bigint({level_sql})" for name, level_sql in factors.items()
    )
    return materialize(
        training_trips.selectExpr(
            "target - fitted AS residual",
            f"stack({len(factors)}, {stack_args}) AS (factor, level)",
        )
        .groupBy("factor", "level")
        .agg(F.expr(f"sum(residual) / (count(*) + {_PRIOR_TRIPS}) AS effect"))
    )


def _add_effects(
    trips: DataFrame, effects: DataFrame, factors: Mapping[str, str]
) -> DataFrame:
    for name, level_sql in factors.items():
        factor_effects = effects.filter(F.col("factor") == name)
        trips = trips.withColumn("level", F.expr(level_sql))
        trips = with_dimension_labels(
            trips, "level", factor_effects, "level", {"effect": "effect"}
        )
        trips = trips.withColumn("fitted", F.expr("fitted + coalesce(effect, 0)")).drop(
            "effect"
        )
    return trips
