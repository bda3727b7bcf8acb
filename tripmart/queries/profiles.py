"""Data profiling queries: previews, column profiles and simple outlier checks."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tripmart.models.staging import CLEAN_COLUMNS, clean_trips, get_valid_trips
from tripmart.operators.changes import union_with_label
from tripmart.quality import profiling
from tripmart.queries import sql_parts as sql
from tripmart.queries.inputs import Inputs
from tripmart.sources.schemas import INPUT_COLUMNS

_STRING_COLUMNS = ("trip_id", "store_and_fwd_flag", "_source_file")
_TIME_SUFFIXES = ("_datetime", "_at")


def _profile_bronze_and_silver(
    bronze_df: DataFrame, profile_fn: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    profiles = {
        "bronze": profile_fn(bronze_df),
        "silver": profile_fn(clean_trips(bronze_df)),
    }
    return union_with_label("layer", profiles)


def _column_profile_sql(
    build_aggregates: Callable[[str], str], skip_suffixes: tuple[str, ...] = ()
) -> str:
    columns_by_layer = {
        "bronze": INPUT_COLUMNS["bronze_trips"],
        "silver": CLEAN_COLUMNS,
    }
    selects = (
        f"SELECT '{layer}' AS layer, '{name}' AS column_name, {build_aggregates(name)} FROM {layer}"
        for layer, column_names in columns_by_layer.items()
        for name in column_names
        if not name.endswith(skip_suffixes)
    )
    union_sql = " UNION ALL ".join(selects)
    return (
        f"WITH bronze AS (FROM bronze_trips), silver AS {sql.CLEAN_TRIPS} {union_sql}"
    )


def trip_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return 20 arbitrary bronze rows."""
    return profiling.preview(Inputs(spark, data_dir).bronze)


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count null, non-null and NaN values in each column of the bronze and silver trips."""
    return _profile_bronze_and_silver(
        Inputs(spark, data_dir).whole_bronze, profiling.null_profile
    )


NULL_PROFILE_SQL = _column_profile_sql(
    lambda name: f"""count(*) AS row_count, count(*) FILTER ({name} IS NULL) AS null_count,
        count({name}) AS non_null_count,
        count(*) FILTER (typeof({name}) = 'DOUBLE' AND {name}::VARCHAR LIKE '%nan') AS nan_count"""
)


def summary_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return count, mean, stddev, min and max per column of the bronze and silver trips."""
    return _profile_bronze_and_silver(
        Inputs(spark, data_dir).whole_bronze, profiling.summary_stats
    )


def _summary_aggregates_sql(name: str) -> str:
    text_expr = name if name in _STRING_COLUMNS else "NULL::VARCHAR"
    numeric_expr = (
        "NULL::DOUBLE"
        if name in _STRING_COLUMNS
        else sql.finite_or_null(f"{name}::DOUBLE")
    )
    return f"""count({text_expr}) + count({numeric_expr}) AS value_count, avg({numeric_expr}) AS mean_value,
        stddev_samp({numeric_expr}) AS stddev_value, min({numeric_expr}) AS min_value,
        max({numeric_expr}) AS max_value, min({text_expr}) AS min_text, max({text_expr}) AS max_text"""


SUMMARY_STATS_SQL = _column_profile_sql(
    _summary_aggregates_sql, skip_suffixes=_TIME_SUFFIXES
)


def dates_outside_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count bronze rows per pickup date outside the reporting period, sorted by date."""
    return profiling.dates_outside_period(Inputs(spark, data_dir).bronze)


DATES_OUTSIDE_PERIOD_SQL = """
    SELECT tpep_pickup_datetime::DATE AS pickup_date, count(*) AS row_count
    FROM bronze_trips WHERE year(tpep_pickup_datetime) <> 2024 GROUP BY ALL ORDER BY pickup_date"""


def lossy_cast_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count bronze rows whose passenger count or rate code cannot be cast losslessly to integer."""
    return profiling.lossy_cast_count(Inputs(spark, data_dir).bronze)


LOSSY_CAST_COUNT_SQL = """
    SELECT count(*) AS row_count, count(*) FILTER (passengers OR rate_code) AS lossy_rows,
           count(*) FILTER (passengers) AS lossy_passenger_rows,
           count(*) FILTER (rate_code) AS lossy_rate_code_rows
    FROM (
        SELECT NOT isnan(passenger_count)
                   AND TRY_CAST(passenger_count AS INTEGER) IS DISTINCT FROM passenger_count
                   AS passengers,
               NOT isnan(ratecodeid)
                   AND TRY_CAST(ratecodeid AS INTEGER) IS DISTINCT FROM ratecodeid AS rate_code
        FROM bronze_trips)"""


def undocumented_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find vendor IDs, rate codes and flags in valid rows that the source does not document."""
    return profiling.undocumented_codes(get_valid_trips(Inputs(spark, data_dir).bronze))


UNDOCUMENTED_CODES_SQL = f"""
    WITH valid AS {sql.valid()}, strays (column_name, code, _ingested_at) AS (
        SELECT 'vendor_id', vendor_id::VARCHAR, _ingested_at
        FROM valid WHERE vendor_id NOT IN (1, 2)
        UNION ALL SELECT 'store_and_fwd_flag', store_and_fwd_flag, _ingested_at
        FROM valid WHERE store_and_fwd_flag NOT IN ('N', 'Y')
        UNION ALL SELECT 'rate_code_id', rate_code_id::VARCHAR, _ingested_at
        FROM valid WHERE rate_code_id NOT IN (1, 2, 3, 4, 5, 6))
    SELECT column_name, code, count(*) AS row_count, min(_ingested_at) AS first_ingested_at,
           max(_ingested_at) AS last_ingested_at
    FROM strays GROUP BY ALL"""


def passenger_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return bronze rows with more than four passengers."""
    return profiling.passenger_outliers(Inputs(spark, data_dir).whole_bronze)


PASSENGER_OUTLIERS_SQL = """
    FROM bronze_trips WHERE passenger_count > 4 AND NOT isnan(passenger_count)"""


def long_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return bronze trips longer than 10 km, with the distance converted to kilometres."""
    return profiling.long_trips(Inputs(spark, data_dir).whole_bronze)


LONG_TRIPS_SQL = f"""
    SELECT {sql.cents("trip_distance * 1.60934")}::DOUBLE AS trip_km, *
    FROM bronze_trips WHERE trip_km > 10"""


def approx_trip_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate monthly medians and tail quantiles of total amount, distance and duration."""
    fact_df = Inputs(spark, data_dir).fact("pickup_at", *profiling.QUANTILE_MEASURES)
    return profiling.monthly_quantiles(fact_df)
