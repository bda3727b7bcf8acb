"""Estimate cash tips, which meters do not record, from tips on card trips."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmart.functions.times import timestamp_ntz_lit
from tripmart.learning.evaluation import EvaluationResult, evaluate
from tripmart.learning.tariffs import PLAUSIBLE_FARE_FILTER
from tripmart.sources.schemas import CARD_PAYMENT, CASH_PAYMENT

# Bucket fares by powers of two up to the plausible maximum, and split each day into eight parts.
_FARE_BANDS = 9
_DAY_PARTS = 8

# Segments with fewer trips than this fall back to the overall rate.
_MIN_SEGMENT_TRIPS = 30


def estimate_cash_tips(fact: DataFrame, holdout_start: date) -> EvaluationResult:
    """Train on card trips before `holdout_start`; predict tips for later card and all cash trips.

    The estimate is the fare times the median tip rate for the trip's fare band and time of day. The
    median suits an absolute error metric and is robust to outliers.
    """
    is_card = F.expr(f"payment_type_id = {CARD_PAYMENT} AND tip_amount >= 0")
    trip_set = (
        F.when(F.col("payment_type_id") == CASH_PAYMENT, "cash")
        .when(
            is_card & (F.col("pickup_at") < timestamp_ntz_lit(holdout_start)),
            "training",
        )
        .when(is_card, "holdout")
    )
    trips = fact.filter(PLAUSIBLE_FARE_FILTER).select(
        "trip_id",
        trip_set.alias("trip_set"),
        F.when(is_card, F.col("tip_amount")).alias("recorded_tip"),
        "fare_amount",
        _segment_id().alias("segment"),
    )
    rates, mean_tip = _fit_tip_rates(trips.filter("trip_set = 'training'"))
    estimate = F.col("fare_amount") * F.lit(rates)[F.col("segment")]
    predictions = trips.filter("trip_set <> 'training'").select(
        "trip_id", "trip_set", "recorded_tip", estimate.alias("estimated_tip")
    )
    return evaluate(
        predictions, "mae", "recorded_tip", "estimated_tip", F.lit(mean_tip)
    )


def _segment_id() -> Column:
    fare_band = f"least(floor(log2(greatest(fare_amount, 1))), {_FARE_BANDS - 1})"
    return F.expr(
        f"int({fare_band} * {_DAY_PARTS} + hour(pickup_at) * {_DAY_PARTS} div 24)"
    )


def _fit_tip_rates(training_trips: DataFrame) -> tuple[list[float], float]:
    """Return the tip rate for each segment and the mean tip used as the baseline."""
    summary = training_trips.rollup("segment").agg(
        F.count("*").alias("trips"),
        F.expr("percentile_approx(recorded_tip / fare_amount, 0.5, 1000) AS rate"),
        F.avg("recorded_tip").alias("mean_tip"),
    )
    segment_stats = {row.segment: row for row in summary.collect()}
    overall_stats = segment_stats.pop(None, None)
    rates = [overall_stats.rate if overall_stats else 0.0] * (_FARE_BANDS * _DAY_PARTS)
    for segment, row in segment_stats.items():
        if row.trips >= _MIN_SEGMENT_TRIPS:
            rates[segment] = row.rate
    return rates, overall_stats.mean_tip if overall_stats else 0.0
