"""The date, zone and payment dimensions of the star schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.functions.times import date_range, is_weekend
from tripmart.operators.joins import with_dimension_labels
from tripmart.settings import DEFAULT_SETTINGS, Settings


def dim_date(spark: SparkSession, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Build the date dimension, with one row per day of the reporting period.

    Days without trips are included. `day_of_week` is 1 for Sunday.
    """
    dates = F.explode(date_range(settings.period_start, settings.period_end))
    return (
        spark.range(0, 1, numPartitions=1)
        .select(dates.alias("date_id"))
        .selectExpr(
            "date_id",
            "year(date_id) AS year",
            "month(date_id) AS month",
            "day(date_id) AS day",
            "dayofweek(date_id) AS day_of_week",
            "quarter(date_id) AS quarter",
        )
        .withColumn("is_weekend", is_weekend("date_id"))
    )


def dim_zone(zone_lookup: DataFrame) -> DataFrame:
    """Build the zone dimension, with one row per zone id, used for both pickup and dropoff."""
    return zone_lookup.selectExpr(
        "locationid AS zone_id", "borough", "zone_name", "service_zone"
    )


def dim_payment_type(payment_lookup: DataFrame) -> DataFrame:
    """Build the payment type dimension, with one row per payment code."""
    return payment_lookup.select("payment_type_id", "payment_type_description")


def with_zone(
    df: DataFrame, zones: DataFrame, end: str, how: str = "left", **labels: str
) -> DataFrame:
    """Join attributes of the "pickup" or "dropoff" zone, given as `new_name="dimension_column"`."""
    return with_dimension_labels(
        df, f"{end}_location_id", zones, "zone_id", labels, how
    )


def with_payment(df: DataFrame, payments: DataFrame, how: str = "left") -> DataFrame:
    """Join the payment type description on `payment_type_id`."""
    labels = {"payment_type_description": "payment_type_description"}
    return with_dimension_labels(
        df, "payment_type_id", payments, "payment_type_id", labels, how
    )
