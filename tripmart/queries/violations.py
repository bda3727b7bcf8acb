"""Data quality checks that return violating rows. An empty result means the check passes."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tripmart.models.dimensions import dim_date
from tripmart.models.fact import fact_from_bronze
from tripmart.models.marts import trips_by_month
from tripmart.parallel import run_in_parallel
from tripmart.plans.build import rebuild_model
from tripmart.quality import history, violations
from tripmart.quality.suite import FOREIGN_KEYS
from tripmart.queries import sql_parts as sql
from tripmart.queries.inputs import Inputs, get_cumulative_snapshots


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the trip id and column name for each null in a required fact table column."""
    return violations.find_missing_values(
        Inputs(spark, data_dir).fact(*violations.REQUIRED_IN_FACT)
    )


CHECK_NOT_NULL_SQL = f"WITH fact AS {sql.FACT} " + " UNION ALL ".join(
    f"SELECT trip_id, '{name}' AS column_name FROM fact WHERE {name} IS NULL"
    for name in violations.REQUIRED_IN_FACT
)


def check_unique_trip_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duplicate trip ids before deduplication, with their row and load counts."""
    return violations.find_duplicate_trips(Inputs(spark, data_dir).bronze)


CHECK_UNIQUE_TRIP_ID_SQL = f"""
    SELECT trip_id, count(*) AS row_count,
           count(DISTINCT (_source_file, _ingested_at)) AS load_count
    FROM {sql.valid()} GROUP BY ALL HAVING row_count > 1"""


def check_relationships(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per trip and foreign key that has no matching dimension row."""
    inputs = Inputs(spark, data_dir)
    dimensions = {
        "dim_date": dim_date(spark),
        "dim_zone": inputs.zones,
        "dim_payment_type": inputs.payments,
    }
    return violations.find_orphan_keys(
        inputs.fact("trip_id", *FOREIGN_KEYS), dimensions
    )


CHECK_RELATIONSHIPS_SQL = f"WITH fact AS {sql.FACT} " + " UNION ALL ".join(
    f"""SELECT trip_id, '{name}' AS column_name, {name}::VARCHAR AS missing_value
        FROM fact WHERE {name} IS NOT NULL AND {name} NOT IN {dim_keys_sql}"""
    for name, dim_keys_sql in {
        "pickup_date_id": sql.days(),
        "pickup_location_id": "(SELECT locationid FROM zone_lookup)",
        "dropoff_location_id": "(SELECT locationid FROM zone_lookup)",
        "payment_type_id": "(SELECT payment_type_id FROM payment_lookup)",
    }.items()
)


def check_zone_name_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return (borough, zone name) pairs shared by multiple ids, with their combined trip counts."""
    inputs = Inputs(spark, data_dir)
    return violations.find_duplicate_zone_names(
        inputs.zones, inputs.fact("pickup_location_id")
    )


CHECK_ZONE_NAME_PAIRS_SQL = f"""
    SELECT borough, zone_name, count(DISTINCT locationid) AS zone_count,
           min(locationid) AS first_zone_id, max(locationid) AS last_zone_id,
           count(trip_id) AS trip_count
    FROM zone_lookup LEFT JOIN {sql.FACT} ON pickup_location_id = locationid
    GROUP BY ALL HAVING zone_count > 1"""


def check_time_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return bronze rows whose dropoff time is at or before their pickup time."""
    return violations.find_time_order_violations(Inputs(spark, data_dir).bronze)


CHECK_TIME_ORDER_SQL = f"""
    SELECT {sql.TRIP_ID} AS trip_id, tpep_pickup_datetime AS pickup_at,
           tpep_dropoff_datetime AS dropoff_at
    FROM bronze_trips WHERE dropoff_at <= pickup_at"""


def check_mart_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stored marts whose trip count differs from the fact table's.

    The monthly mart is built from the previous run's snapshot to simulate a stale mart.
    """
    inputs = Inputs(spark, data_dir)
    _, previous_bronze_df, _ = get_cumulative_snapshots(inputs.bronze)
    stale_fact_df = fact_from_bronze(
        previous_bronze_df, columns=["pickup_at", "total_amount"]
    )
    warehouse = inputs.warehouse_with_fact(
        dim_zone=inputs.zones,
        dim_payment_type=inputs.payments,
        trips_by_month=trips_by_month(stale_fact_df),
    )
    fresh_marts = ["trips_by_vendor", "revenue_by_zone", "revenue_by_payment"]
    run_in_parallel(
        spark, *(partial(rebuild_model, warehouse, name) for name in fresh_marts)
    )
    marts = {name: warehouse.read(name) for name in ("trips_by_month", *fresh_marts)}
    return violations.find_unreconciled_marts(warehouse.read("trip_fact"), marts)


CHECK_MART_RECONCILIATION_SQL = f"""
    WITH fact AS {sql.FACT}, marts (mart, mart_trips) AS (
        SELECT 'trips_by_month', count(*) FROM {sql.fact(sql.BEFORE_OCTOBER)}
        UNION ALL SELECT 'trips_by_vendor', count(*) FROM fact
        UNION ALL SELECT 'revenue_by_zone', count(*)
                  FROM fact JOIN zone_lookup ON pickup_location_id = locationid
        UNION ALL SELECT 'revenue_by_payment', count(*)
                  FROM fact JOIN payment_lookup USING (payment_type_id))
    FROM (SELECT mart, (SELECT count(*) FROM fact) AS fact_trips, mart_trips FROM marts)
    WHERE mart_trips <> fact_trips"""


def check_single_current(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trips with more than one open version in the history table."""
    return history.find_multiple_open_versions(
        Inputs(spark, data_dir).table("fare_versions")
    )


CHECK_SINGLE_CURRENT_SQL = """
    SELECT trip_id, count(*) AS open_versions
    FROM fare_versions WHERE valid_to IS NULL GROUP BY ALL HAVING open_versions > 1"""


def check_version_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trips whose validity intervals are empty, overlap or have gaps."""
    return history.find_interval_violations(
        Inputs(spark, data_dir).table("fare_versions")
    )


CHECK_VERSION_INTERVALS_SQL = """
    SELECT trip_id, count(*) AS version_count,
           count(*) FILTER (valid_to <= valid_from) AS empty_count,
           count(*) FILTER (coalesce(valid_to, 'infinity') > next_from) AS overlap_count,
           count(*) FILTER (valid_to < next_from) AS gap_count
    FROM (
        SELECT *, lead(valid_from) OVER (
                      PARTITION BY trip_id ORDER BY valid_from, valid_to) AS next_from
        FROM fare_versions)
    GROUP BY ALL HAVING empty_count + overlap_count + gap_count > 0"""


def check_negative_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trips with a negative total amount (warning only)."""
    fact_df = Inputs(spark, data_dir).fact("trip_id", "payment_type_id", "total_amount")
    return violations.negative_totals(fact_df)


CHECK_NEGATIVE_TOTAL_SQL = f"""
    SELECT trip_id, payment_type_id, total_amount FROM {sql.FACT} WHERE total_amount < 0"""


def check_tip_without_card(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trips with a recorded tip that were not paid by card (warning only)."""
    fact_df = Inputs(spark, data_dir).fact("trip_id", "payment_type_id", "tip_amount")
    return violations.tips_without_card(fact_df)


CHECK_TIP_WITHOUT_CARD_SQL = f"""
    SELECT trip_id, payment_type_id, tip_amount
    FROM {sql.FACT} WHERE tip_amount > 0 AND payment_type_id <> 1"""
