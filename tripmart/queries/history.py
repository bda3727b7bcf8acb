"""Queries that capture and analyze the SCD Type 2 financial history of trips."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from tripmart.analytics import history
from tripmart.models.fact import fact_from_bronze
from tripmart.plans.corrections import apply_corrections
from tripmart.plans.cycles import run_cycle
from tripmart.plans.history import CAPTURED, capture_history
from tripmart.queries import sql_parts as sql
from tripmart.queries.facts import APPLY_FARE_CORRECTIONS_SQL, DRILL_DOWN_DATE
from tripmart.queries.inputs import (
    MONTHLY_PARTITION_SETTINGS,
    Inputs,
    get_cumulative_snapshots,
)
from tripmart.sources.warehouse import Warehouse

SNAPSHOT_TIMES = (datetime(2024, 4, 1), datetime(2024, 10, 1), datetime(2025, 2, 1))
CYCLE_TIMES = (datetime(2024, 6, 20), datetime(2025, 1, 20), datetime(2025, 2, 1))
CLOSING_DATES = tuple(
    date(2023 + months // 12, months % 12 + 1, 1) for months in range(1, 16)
)


def scd2_versions_sql(snapshots_sql: str) -> str:
    """Return SQL that converts snapshot rows with a `valid_from` into SCD Type 2 versions."""
    return f"""
    SELECT *, lead(valid_from) OVER (PARTITION BY trip_id ORDER BY valid_from) AS valid_to
    FROM (
        SELECT trip_id, fare_amount, total_amount, payment_type_id, pickup_at, valid_from
        FROM ({snapshots_sql})
        WINDOW trip AS (PARTITION BY trip_id ORDER BY valid_from)
        QUALIFY fare_amount IS DISTINCT FROM lag(fare_amount) OVER trip
             OR total_amount IS DISTINCT FROM lag(total_amount) OVER trip
             OR payment_type_id IS DISTINCT FROM lag(payment_type_id) OVER trip)"""


def trip_history_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trip history after three fact snapshots, each built from bronze as of that run."""
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse.temporary(spark, MONTHLY_PARTITION_SETTINGS)
    bronze_snapshots = get_cumulative_snapshots(inputs.bronze, SNAPSHOT_TIMES[:-1])
    for captured_at, bronze_df in zip(SNAPSHOT_TIMES, bronze_snapshots):
        fact_df = fact_from_bronze(bronze_df, columns=CAPTURED, in_order=True)
        capture_history(warehouse, captured_at, fact=fact_df, in_order=True)
    return warehouse.read("trip_history")


TRIP_HISTORY_SNAPSHOT_SQL = scd2_versions_sql(f"""
    SELECT *, TIMESTAMP '2024-04-01' AS valid_from
    FROM {sql.fact("(FROM bronze_trips WHERE _ingested_at < '2024-04-01')")}
    UNION ALL SELECT *, TIMESTAMP '2024-10-01' FROM {sql.fact(sql.BEFORE_OCTOBER)}
    UNION ALL SELECT *, TIMESTAMP '2025-02-01' FROM {sql.FACT}""")


def day_snapshot_correction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one day's trip history from snapshots taken before and after manual corrections."""
    inputs = Inputs(spark, data_dir)
    warehouse = inputs.warehouse_with_fact()
    capture_history(warehouse, datetime(2025, 2, 1), DRILL_DOWN_DATE)
    apply_corrections(warehouse, inputs.table("fare_corrections"))
    capture_history(warehouse, datetime(2025, 2, 2), DRILL_DOWN_DATE)
    return warehouse.read("trip_history")


DAY_SNAPSHOT_CORRECTION_SQL = scd2_versions_sql(f"""
    WITH day AS (FROM {sql.FACT} WHERE pickup_date_id = '2024-01-15')
    SELECT *, TIMESTAMP '2025-02-01' AS valid_from FROM day
    UNION ALL BY NAME
    SELECT corrected.*, payment_type_id, pickup_at, TIMESTAMP '2025-02-02' AS valid_from
    FROM day JOIN ({APPLY_FARE_CORRECTIONS_SQL}) AS corrected USING (trip_id)""")


def scheduled_warehouse_cycles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trip history after three cycles of merge, corrections, mart refresh and snapshot."""
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    cutoffs = CYCLE_TIMES[:-1]
    bronze_snapshots = get_cumulative_snapshots(inputs.bronze, cutoffs)
    correction_snapshots = get_cumulative_snapshots(
        inputs.table("fare_corrections"), cutoffs, "requested_at"
    )
    for cycle_time, corrections_df, bronze_df in zip(
        CYCLE_TIMES, correction_snapshots, bronze_snapshots
    ):
        run_cycle(spark, warehouse.root.path, cycle_time, corrections_df, bronze_df)
    return warehouse.read("trip_history")


def _cycle_sql(cycle_no: int, cutoff: str) -> str:
    bronze_sql = f"(FROM bronze_trips WHERE _ingested_at < '{cutoff}')"
    corrections_sql = f"(FROM fare_corrections WHERE requested_at < '{cutoff}')"
    return f"""
    merged_{cycle_no} AS {sql.merge_with_lookback(f"(FROM merged_{cycle_no - 1})", sql.fact(bronze_sql))},
    seen_{cycle_no} AS (
        SELECT *, TIMESTAMP '{CYCLE_TIMES[cycle_no - 1]}' AS valid_from
        FROM {sql.with_corrections(f"merged_{cycle_no}", corrections_sql)})"""


SCHEDULED_WAREHOUSE_CYCLES_SQL = scd2_versions_sql(f"""
    WITH merged_0 AS (FROM {sql.FACT} LIMIT 0),
    {_cycle_sql(1, "2024-06-20")}, {_cycle_sql(2, "2025-01-20")}, {_cycle_sql(3, "infinity")}
    FROM seen_1 UNION ALL FROM seen_2 UNION ALL FROM seen_3""")


def version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored versions of each trip with a fare inquiry, numbered oldest first."""
    inputs = Inputs(spark, data_dir)
    return history.number_versions(
        inputs.table("fare_versions"), inputs.table("fare_inquiries")
    )


VERSION_HISTORY_SQL = """
    SELECT trip_id,
           row_number() OVER (
               PARTITION BY trip_id
               ORDER BY valid_from, valid_to, total_amount, fare_amount, payment_type_id, pickup_at
           )::INTEGER AS version_no,
           fare_amount, total_amount, payment_type_id, pickup_at, valid_from, valid_to
    FROM (SELECT DISTINCT * FROM fare_versions SEMI JOIN fare_inquiries USING (trip_id))"""


def trip_value_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the trip amounts for each inquiry as of its requested timestamp."""
    inputs = Inputs(spark, data_dir)
    return history.values_as_of(
        inputs.table("fare_versions"), inputs.table("fare_inquiries")
    )


_FINITE_VERSIONS = f"""(
    SELECT * REPLACE ({sql.finite_or_null("fare_amount")} AS fare_amount,
                      {sql.finite_or_null("total_amount")} AS total_amount)
    FROM fare_versions)"""
TRIP_VALUE_AS_OF_SQL = f"""
    SELECT inquiry_id, count(valid_from) OVER (PARTITION BY inquiry_id) AS matches,
           valid_from, fare_amount, total_amount, payment_type_id
    FROM fare_inquiries AS asked
    LEFT JOIN {_FINITE_VERSIONS} AS held
        ON asked.trip_id = held.trip_id
        AND valid_from <= asked_for AND coalesce(valid_to, 'infinity') > asked_for
    QUALIFY row_number() OVER (
        PARTITION BY inquiry_id
        ORDER BY valid_from DESC, total_amount DESC, fare_amount DESC, payment_type_id DESC) = 1"""


def revenue_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly revenue as of each monthly close from February 2023 to April 2024."""
    versions_df = Inputs(spark, data_dir).table("fare_versions")
    return history.revenue_at_closings(versions_df, CLOSING_DATES)


REVENUE_RESTATEMENT_SQL = f"""
    WITH holding AS (
        SELECT range::DATE AS as_of, pickup_at, total_amount
        FROM range(DATE '2023-02-01', DATE '2024-05-01', INTERVAL 1 MONTH)
        JOIN {_FINITE_VERSIONS} ON valid_from <= range AND coalesce(valid_to, 'infinity') > range
        QUALIFY row_number() OVER (
            PARTITION BY trip_id, range
            ORDER BY valid_from DESC, total_amount DESC, pickup_at DESC) = 1)
    SELECT as_of, {sql.YEAR_MONTH} AS year_month, count(*) AS trip_count, {sql.REVENUE}
    FROM holding GROUP BY ALL"""
