"""The trip fact table: one row per trip, with dimension foreign keys and derived measures."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmart.functions.times import seconds_between
from tripmart.models.staging import CLEAN_COLUMNS, clean_trips
from tripmart.operators.joins import broadcast_if_small
from tripmart.settings import DEFAULT_SETTINGS, Settings

# Charges in the fact table. These plus the airport fee, which is not included, sum to the total.
CHARGE_COLUMNS = (
    "fare_amount",
    "extra_amount",
    "mta_tax_amount",
    "tip_amount",
    "tolls_amount",
    "improvement_surcharge_amount",
    "congestion_surcharge_amount",
)
FACT_COLUMNS = (
    "trip_id",
    "pickup_date_id",
    "pickup_location_id",
    "dropoff_location_id",
    "payment_type_id",
    "vendor_id",
    "rate_code_id",
    "store_and_fwd_flag",
    "pickup_at",
    "dropoff_at",
    "passenger_count",
    "trip_distance_miles",
    *CHARGE_COLUMNS,
    "total_amount",
    "trip_duration_minutes",
    "amount_per_mile",
    "tip_percentage",
)

# The clean columns that each derived measure depends on, excluding the trip key columns.
_MEASURE_INPUTS = {
    "amount_per_mile": ("total_amount", "trip_distance_miles"),
    "tip_percentage": ("tip_amount", "fare_amount"),
}


def trip_duration_minutes() -> Column:
    """Return the wall-clock minutes from pickup to dropoff, to two decimals."""
    return F.round(seconds_between("pickup_at", "dropoff_at") / 60, 2)


def amount_per_mile() -> Column:
    """Return the total amount per mile, to two decimals; null unless the distance is positive."""
    return F.expr(
        "if(trip_distance_miles > 0, round(total_amount / trip_distance_miles, 2), NULL)"
    )


def tip_percentage() -> Column:
    """Return the tip as a percentage of the fare, to two decimals; null unless the fare is positive."""
    return F.expr("if(fare_amount > 0, round(tip_amount / fare_amount * 100, 2), NULL)")


def trip_fact(
    trips: DataFrame,
    calendar: DataFrame | None = None,
    columns: Collection[str] = FACT_COLUMNS,
) -> DataFrame:
    """Build the fact table from clean trips, appending any input columns not in `CLEAN_COLUMNS`.

    If `calendar` is given, trips whose pickup date is missing from it are dropped. Nothing is
    dropped when the trips and the calendar were built with the same settings.
    """
    column_builders = {
        "pickup_date_id": lambda: F.col("pickup_at").cast("date"),
        "trip_duration_minutes": trip_duration_minutes,
        "amount_per_mile": amount_per_mile,
        "tip_percentage": tip_percentage,
    }
    extra_columns = [name for name in trips.columns if name not in CLEAN_COLUMNS]
    if calendar is not None:
        dates = broadcast_if_small(calendar.select("date_id"))
        trips = trips.join(
            dates, F.expr("CAST(pickup_at AS DATE) = date_id"), "left_semi"
        )
    derived_columns = {
        name: build() for name, build in column_builders.items() if name in columns
    }
    return trips.withColumns(derived_columns).selectExpr(*columns, *extra_columns)


def fact_from_bronze(
    bronze: DataFrame,
    settings: Settings = DEFAULT_SETTINGS,
    columns: Collection[str] = FACT_COLUMNS,
    *,
    in_order: bool = False,
) -> DataFrame:
    """Build the given fact columns from bronze, reading and shuffling only the required inputs."""
    required_columns = {
        source for name in columns for source in _MEASURE_INPUTS.get(name, (name,))
    }
    trips = clean_trips(bronze, settings, needed=required_columns, in_order=in_order)
    return trip_fact(trips, columns=columns)
