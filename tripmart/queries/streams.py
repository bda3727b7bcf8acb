"""Streaming jobs that replay the year's data in batches, restarting between batches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.models.fact import FACT_COLUMNS
from tripmart.operators.changes import union_with_label
from tripmart.queries import sql_parts as sql
from tripmart.queries.history import scd2_versions_sql
from tripmart.queries.ingestion import rows_and_pickups
from tripmart.queries.inputs import Inputs, split_by_delivery_time, split_by_load_time
from tripmart.sources.bronze import streamed_trips
from tripmart.sources.schemas import DELIVERY_COLUMNS
from tripmart.sources.warehouse import Warehouse
from tripmart.streaming import aggregates, ingest, trips
from tripmart.streaming.runner import BatchHandler, replay_bronze


def _build_replayed_warehouse(
    spark: SparkSession, data_dir: str, handler: BatchHandler
) -> Warehouse:
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    replay_bronze(warehouse, split_by_load_time(inputs.bronze), handler)
    return warehouse


def stream_bronze_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream extracts into bronze and return the row count and pickup range per delivery.

    The stream runs twice with new files and a third time with none.
    """
    warehouse = Warehouse.temporary(spark)
    inbox_path = (warehouse.root / "inbox").path
    extracts_df = Inputs(spark, data_dir).table("trip_extracts")
    for deliveries_df in split_by_delivery_time(extracts_df):
        ingest.write_to_inbox(deliveries_df, inbox_path)
        ingest.ingest_arrivals(warehouse, inbox_path)
    ingest.ingest_arrivals(warehouse, inbox_path)
    return streamed_trips(warehouse).groupBy(*DELIVERY_COLUMNS).agg(*rows_and_pickups())


STREAM_BRONZE_INGEST_SQL = """
    SELECT extract_year, extract_month, delivered_at, count(*) AS row_count,
           min(tpep_pickup_datetime) AS first_pickup, max(tpep_pickup_datetime) AS last_pickup
    FROM trip_extracts GROUP BY ALL"""


def stream_fact_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the fact table with streaming upserts. The result matches a full rebuild."""
    warehouse = _build_replayed_warehouse(spark, data_dir, trips.upsert_fact)
    return warehouse.read("live_trip_fact").select(*FACT_COLUMNS)


STREAM_FACT_UPSERT_SQL = f"FROM {sql.FACT}"


def stream_trip_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the SCD Type 2 history of each trip's financial changes, dated by ingestion time."""
    return _build_replayed_warehouse(spark, data_dir, trips.record_history).read(
        "live_trip_history"
    )


STREAM_TRIP_HISTORY_SQL = scd2_versions_sql(
    f"SELECT *, _ingested_at AS valid_from FROM {sql.winners(per='trip_id, _ingested_at')}"
)


def stream_hourly_zone_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly trip count and revenue per pickup zone, retracting superseded amounts."""
    warehouse = _build_replayed_warehouse(
        spark, data_dir, aggregates.update_hourly_revenue
    )
    hourly_revenue_df = warehouse.read("hourly_zone_revenue")
    return hourly_revenue_df.select(
        "hour_start", "pickup_location_id", "trip_count", "revenue"
    )


STREAM_HOURLY_ZONE_REVENUE_SQL = f"""
    SELECT date_trunc('hour', pickup_at) AS hour_start, pickup_location_id, count(*) AS trip_count,
           {sql.REVENUE}
    FROM {sql.FACT} GROUP BY ALL"""


def stream_late_trip_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count on-time trips and late-arriving rows per pickup date."""
    warehouse = _build_replayed_warehouse(spark, data_dir, trips.split_late_trips)
    tables = {name: warehouse.read(name) for name in ("on_time_trips", "late_trips")}
    return (
        union_with_label("origin", tables)
        .groupBy(F.col("pickup_at").cast("date").alias("pickup_date"))
        .agg(
            F.expr("count_if(origin = 'on_time_trips') AS on_time_trips"),
            F.expr("count_if(origin = 'late_trips') AS late_rows"),
        )
    )


STREAM_LATE_TRIP_SPLIT_SQL = f"""
    SELECT pickup_at::DATE AS pickup_date,
           count(DISTINCT trip_id) FILTER (is_late IS NOT true) AS on_time_trips,
           count(*) FILTER (is_late) AS late_rows
    FROM (
        SELECT *, pickup_at + INTERVAL 72 HOUR < max(pickup_at) OVER (
                      ORDER BY _ingested_at >= '2024-07-01', _ingested_at >= '2024-10-01'
                      RANGE UNBOUNDED PRECEDING EXCLUDE GROUP) AS is_late
        FROM {sql.valid()})
    GROUP BY ALL"""


def stream_quality_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows, invalid rows and warnings per vendor in 24-hour windows sliding every 6 hours."""
    return _build_replayed_warehouse(
        spark, data_dir, aggregates.update_quality_monitor
    ).read("quality_monitor")


STREAM_QUALITY_MONITOR_SQL = f"""
    SELECT time_bucket(INTERVAL 6 HOUR, tpep_pickup_datetime) - to_hours(back) AS window_start,
           vendorid, count(*) AS row_count, count(*) FILTER (NOT is_valid) AS invalid_rows,
           count(*) FILTER (is_valid AND {sql.finite_or_null("total_amount")} < 0) AS negative_totals,
           count(*) FILTER (is_valid AND {sql.finite_or_null("tip_amount")} > 0 AND payment_type <> 1)
               AS tips_without_card
    FROM (
        SELECT *, {sql.is_valid()} AS is_valid, unnest([0, 6, 12, 18]) AS back
        FROM bronze_trips WHERE year(tpep_pickup_datetime) = 2024)
    GROUP BY ALL"""


def stream_zone_busy_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize pickups per zone, starting a new session after a gap of 10 minutes or more."""
    return aggregates.busy_spells(
        _build_replayed_warehouse(spark, data_dir, aggregates.update_busy_spells)
    )


STREAM_ZONE_BUSY_SPELLS_SQL = f"""
    WITH pickups AS (
        SELECT pickup_location_id, pickup_at,
               pickup_at - lag(pickup_at) OVER (PARTITION BY pickup_location_id ORDER BY pickup_at)
                   AS gap
        FROM {sql.FACT} WHERE pickup_location_id IS NOT NULL),
    numbered AS (
        SELECT *, count(*) FILTER (gap >= INTERVAL 10 MINUTE)
                      OVER (PARTITION BY pickup_location_id ORDER BY pickup_at) AS spell
        FROM pickups)
    SELECT pickup_location_id, min(pickup_at) AS first_pickup, max(pickup_at) AS last_pickup,
           count(*) AS trip_count
    FROM numbered GROUP BY pickup_location_id, spell"""
