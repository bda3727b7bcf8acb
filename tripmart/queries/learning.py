"""Queries that fit machine learning models to the year's trips."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tripmart.learning.anomalies import anomaly_scores
from tripmart.learning.clusters import demand_clusters
from tripmart.learning.durations import predict_durations
from tripmart.learning.forecast import forecast_demand
from tripmart.learning.tariffs import monthly_tariffs
from tripmart.learning.tips import estimate_cash_tips
from tripmart.models.fact import CHARGE_COLUMNS
from tripmart.queries.inputs import Inputs

HOLDOUT_START = date(2024, 11, 1)
HORIZON_START = date(2024, 12, 1)
_TRIP_LENGTH_COLUMNS = ("trip_distance_miles", "trip_duration_minutes")


def fare_formula_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each month's base fare, per-mile and per-minute rates to detect tariff changes."""
    fact_df = Inputs(spark, data_dir).fact(
        "pickup_at", "rate_code_id", "fare_amount", *_TRIP_LENGTH_COLUMNS
    )
    return monthly_tariffs(fact_df)


def cash_tip_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate tips for all cash trips and for a holdout set of card trips from November onward."""
    fact_df = Inputs(spark, data_dir).stored_fact(
        "payment_type_id", "fare_amount", "tip_amount"
    )
    return estimate_cash_tips(fact_df, HOLDOUT_START).predictions


def trip_duration_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on trips before November and return predicted and actual minutes for the holdout."""
    fact_df = Inputs(spark, data_dir).stored_fact(*_TRIP_LENGTH_COLUMNS)
    return predict_durations(fact_df, HOLDOUT_START).predictions


def zone_demand_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group pickup zones into four clusters by their time-of-day demand profile."""
    return demand_clusters(
        Inputs(spark, data_dir).fact("pickup_at", "pickup_location_id")
    )


def zone_demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast December's daily pickups per zone from the preceding months."""
    fact_df = Inputs(spark, data_dir).fact("pickup_date_id", "pickup_location_id")
    return forecast_demand(fact_df, HORIZON_START).predictions


def trip_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an anomaly score for each trip from its distance, duration, charges and time."""
    fact_df = Inputs(spark, data_dir).stored_fact(
        *_TRIP_LENGTH_COLUMNS, *CHARGE_COLUMNS, "total_amount"
    )
    return anomaly_scores(fact_df)
