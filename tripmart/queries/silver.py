"""Silver layer queries: dimensions, cleaned trips, and rejected and quarantined rows."""

from __future__ import annotations

import zlib

from pyspark.sql import DataFrame, SparkSession

from tripmart.models import staging
from tripmart.models.dimensions import dim_date
from tripmart.plans.bronze import load_lookup_csv
from tripmart.plans.build import build_dimension, rebuild_model
from tripmart.plans.quarantine import quarantine_invalid_rows
from tripmart.quality.checks import relationship
from tripmart.quality.suite import build_primary_key_checks, run_suite
from tripmart.queries import sql_parts as sql
from tripmart.queries.inputs import Inputs
from tripmart.sources.catalog import Catalog
from tripmart.sources.lookups import write_csv
from tripmart.sources.schemas import INPUT_COLUMNS, to_ddl, input_location
from tripmart.sources.warehouse import Warehouse


def build_dim_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the date dimension and validate its primary key and coverage of clean trip dates."""
    warehouse = Warehouse.temporary(spark)
    warehouse.table("dim_date").replace(dim_date(spark, warehouse.settings))
    # Deduplication never removes a pickup date, so the check can use valid rows directly.
    valid_df = staging.get_valid_trips(
        Inputs(spark, data_dir).bronze, warehouse.settings
    )
    pickup_dates_df = valid_df.selectExpr("CAST(pickup_at AS DATE) AS pickup_date")
    foreign_key_check = relationship(
        "clean_trips", "pickup_date", "dim_date", "date_id"
    )
    run_suite(
        warehouse,
        [*build_primary_key_checks("dim_date"), foreign_key_check],
        clean_trips=pickup_dates_df,
    ).enforce()
    return warehouse.read("dim_date")


BUILD_DIM_DATE_SQL = f"""
    SELECT date_id, year(date_id)::INTEGER AS year, month(date_id)::INTEGER AS month,
           day(date_id)::INTEGER AS day, dayofweek(date_id)::INTEGER + 1 AS day_of_week,
           quarter(date_id)::INTEGER AS quarter, isodow(date_id) > 5 AS is_weekend
    FROM {sql.days()}"""


def build_dim_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the zone lookup, build the zone dimension, and validate its primary key."""
    warehouse = Warehouse.temporary(spark)
    build_dimension(warehouse, "dim_zone", Inputs(spark, data_dir).table("zone_lookup"))
    run_suite(warehouse, build_primary_key_checks("dim_zone")).enforce()
    return warehouse.read("dim_zone")


BUILD_DIM_ZONE_SQL = """
    SELECT locationid AS zone_id, borough, zone_name, service_zone FROM zone_lookup"""


def build_dim_payment_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the payment lookup via CSV, build the dimension, and validate its primary key."""
    warehouse = Warehouse.temporary(spark)
    csv_path = (warehouse.root / "payment_lookup_csv").path
    write_csv(Inputs(spark, data_dir).table("payment_lookup"), csv_path)
    load_lookup_csv(warehouse, "payment_lookup", csv_path)
    rebuild_model(warehouse, "dim_payment_type")
    run_suite(warehouse, build_primary_key_checks("dim_payment_type")).enforce()
    return warehouse.read("dim_payment_type")


BUILD_DIM_PAYMENT_TYPE_SQL = (
    "SELECT payment_type_id, payment_type_description FROM payment_lookup"
)


def clean_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return a silver view of valid, deduplicated trips with surrogate keys.

    Each layer's database name is derived from the input path, so reruns reuse the same databases.
    """
    bronze_path = input_location(spark, data_dir, "bronze_trips").qualified
    catalog = Catalog(
        Warehouse.temporary(spark),
        prefix=f"trips_{zlib.crc32(bronze_path.encode()):x}_",
    )
    bronze_table = catalog.publish_files(
        "bronze", "trips", bronze_path, to_ddl(INPUT_COLUMNS["bronze_trips"])
    )
    return catalog.publish_view(
        "silver", "clean_trips", staging.clean_trips_view_sql(bronze_table)
    )


CLEAN_TRIPS_SQL = f"FROM {sql.CLEAN_TRIPS}"


def trip_surrogate_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the surrogate key for each distinct bronze natural key (vendor, times and zones)."""
    return staging.get_distinct_trip_keys(Inputs(spark, data_dir).bronze)


TRIP_SURROGATE_KEY_SQL = f"""
    SELECT DISTINCT {sql.TRIP_ID} AS trip_id,
           vendorid, tpep_pickup_datetime, tpep_dropoff_datetime, pulocationid, dolocationid
    FROM bronze_trips"""


def rejected_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write rows with pickups outside the reporting period to an audit table and return it."""
    audit_table = Warehouse.temporary(spark).table("rejected_trips")
    audit_table.replace(staging.rejected_trips(Inputs(spark, data_dir).whole_bronze))
    return audit_table.read()


REJECTED_TRIPS_SQL = """
    SELECT *, 'pickup_out_of_period' AS reject_reason
    FROM bronze_trips WHERE year(tpep_pickup_datetime) <> 2024"""


def quarantine_all_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all invalid bronze rows and their reasons to the quarantine table and return it."""
    warehouse = Warehouse.temporary(spark)
    quarantine_invalid_rows(warehouse, Inputs(spark, data_dir).whole_bronze)
    return warehouse.read("quarantined_trips")


QUARANTINE_ALL_REASONS_SQL = """
    WITH faults AS (
        SELECT *, [reason FOR reason IN [
            if(year(tpep_pickup_datetime) <> 2024, 'pickup_out_of_period', NULL),
            if(tpep_pickup_datetime IS NULL, 'missing_pickup', NULL),
            if(tpep_dropoff_datetime IS NULL, 'missing_dropoff', NULL),
            if(tpep_dropoff_datetime <= tpep_pickup_datetime, 'dropoff_not_after_pickup', NULL),
            if(tpep_dropoff_datetime > tpep_pickup_datetime + INTERVAL 3 HOUR,
               'duration_over_limit', NULL),
            if(dolocationid IS NULL, 'missing_dropoff_zone', NULL),
            if(payment_type IS NULL, 'missing_payment_type', NULL),
            if(TRY_CAST(trunc(passenger_count) AS INTEGER) IS NULL,
               'missing_passenger_count', NULL),
            if(isfinite(trip_distance), NULL, 'missing_distance')
        ] IF reason IS NOT NULL] AS reasons
        FROM bronze_trips)
    SELECT * EXCLUDE (reasons), reasons[1] AS reject_reason, len(reasons)::INTEGER AS broken_rules
    FROM faults WHERE len(reasons) > 0"""
