"""Queries that build, persist and validate the gold marts from the stored fact table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tripmart.models.marts import sort_for_report
from tripmart.models.staging import rejected_trips
from tripmart.plans.build import rebuild_model
from tripmart.plans.marts import refresh_month_zone_mart
from tripmart.quality.checks import reconciliation
from tripmart.quality.suite import run_suite, select_checks
from tripmart.queries import sql_parts as sql
from tripmart.queries.inputs import (
    MONTHLY_PARTITION_SETTINGS,
    Inputs,
    get_cumulative_snapshots,
)
from tripmart.sources.warehouse import Warehouse


def _published(
    warehouse: Warehouse,
    mart_name: str,
    *,
    reconcile: bool = False,
    report_only: bool = False,
) -> DataFrame:
    """Rebuild a mart, run its data quality checks, and return it in report order.

    With `report_only`, failed checks are logged instead of raised. Use it for marts whose key
    columns are nullable in the source.
    """
    rebuild_model(warehouse, mart_name)
    checks = select_checks([mart_name])
    if reconcile:
        checks.append(reconciliation(mart_name, "trip_fact", [mart_name], "trip_count"))
    report = run_suite(warehouse, checks)
    if not report_only:
        report.enforce()
    return sort_for_report(warehouse.read(mart_name), mart_name)


def trips_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trip count, average ticket and revenue per pickup month, sorted by month."""
    warehouse = Inputs(spark, data_dir).warehouse_with_fact(MONTHLY_PARTITION_SETTINGS)
    return _published(warehouse, "trips_by_month", reconcile=True)


TRIPS_BY_MONTH_SQL = f"""
    SELECT {sql.YEAR_MONTH} AS year_month, date_trunc('month', pickup_at)::TIMESTAMP AS month_start,
           count(*) AS trip_count, {sql.AVG_TICKET}, {sql.REVENUE}
    FROM {sql.FACT} GROUP BY ALL ORDER BY month_start"""


def trips_by_vendor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trip count, average ticket and revenue per vendor, sorted by vendor, nulls first."""
    warehouse = Inputs(spark, data_dir).warehouse_with_fact(MONTHLY_PARTITION_SETTINGS)
    return _published(warehouse, "trips_by_vendor", reconcile=True, report_only=True)


TRIPS_BY_VENDOR_SQL = f"""
    SELECT vendor_id, count(*) AS trip_count, {sql.AVG_TICKET}, {sql.REVENUE}
    FROM {sql.FACT} GROUP BY ALL ORDER BY vendor_id NULLS FIRST"""


def revenue_by_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trip count, revenue and average ticket per pickup borough and zone name.

    Rows are sorted by revenue, descending.
    """
    inputs = Inputs(spark, data_dir)
    warehouse = inputs.warehouse_with_fact(
        MONTHLY_PARTITION_SETTINGS, dim_zone=inputs.zones
    )
    return _published(warehouse, "revenue_by_zone", report_only=True)


REVENUE_BY_ZONE_SQL = f"""
    SELECT borough, zone_name, count(*) AS trip_count, {sql.REVENUE}, {sql.AVG_TICKET}
    FROM {sql.FACT} JOIN zone_lookup ON pickup_location_id = locationid
    GROUP BY ALL ORDER BY revenue DESC"""


def revenue_by_payment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trip count, revenue and tips per payment type, sorted by revenue, descending."""
    inputs = Inputs(spark, data_dir)
    warehouse = inputs.warehouse_with_fact(
        MONTHLY_PARTITION_SETTINGS, dim_payment_type=inputs.payments
    )
    return _published(warehouse, "revenue_by_payment")


REVENUE_BY_PAYMENT_SQL = f"""
    SELECT payment_type_description, count(*) AS trip_count, {sql.REVENUE}, {sql.AVG_TICKET},
           {sql.money_sum("tip_amount")} AS total_tips, {sql.money_mean("tip_amount")} AS avg_tip
    FROM {sql.FACT} JOIN payment_lookup USING (payment_type_id)
    GROUP BY ALL ORDER BY revenue DESC"""


def ingestion_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rejected and accepted row counts and the rejection rate per reject reason."""
    inputs = Inputs(spark, data_dir)
    rejected_df = rejected_trips(inputs.bronze)
    warehouse = inputs.warehouse_with_fact(
        MONTHLY_PARTITION_SETTINGS, rejected_trips=rejected_df
    )
    return _published(warehouse, "ingestion_quality")


INGESTION_QUALITY_SQL = f"""
    WITH counts AS (
        SELECT count(*) AS rejected_rows, (SELECT count(*) FROM {sql.FACT}) AS accepted_rows
        FROM bronze_trips WHERE year(tpep_pickup_datetime) <> 2024)
    SELECT 'pickup_out_of_period' AS reject_reason, rejected_rows, accepted_rows,
           (rejected_rows * 10000000 // (rejected_rows + accepted_rows) + 5) // 10 / 10000
               AS reject_pct
    FROM counts WHERE rejected_rows > 0"""


def mart_incremental_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally refresh the month-zone mart over three runs and return its change log."""
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    for run_no, bronze_df in enumerate(
        get_cumulative_snapshots(inputs.bronze), start=1
    ):
        refresh_month_zone_mart(warehouse, bronze_df, run_no)
    return warehouse.read("month_zone_changes")


_MART_AFTER_EACH_RUN = " UNION ALL ".join(
    f"""
    SELECT {run_no} AS run_no, {sql.YEAR_MONTH} AS year_month, pickup_location_id,
           count(*) AS trip_count, {sql.REVENUE}
    FROM {sql.fact(bronze_sql)} GROUP BY ALL"""
    for run_no, bronze_sql in enumerate(
        (sql.BEFORE_JULY, sql.BEFORE_OCTOBER, "bronze_trips"), start=1
    )
)
MART_INCREMENTAL_REFRESH_SQL = f"""
    SELECT run_no, year_month, pickup_location_id,
           if(row_number() OVER runs = 1, 'insert', 'update') AS change_kind, trip_count, revenue
    FROM ({_MART_AFTER_EACH_RUN})
    WINDOW runs AS (PARTITION BY year_month, pickup_location_id ORDER BY run_no)
    QUALIFY trip_count IS DISTINCT FROM lag(trip_count) OVER runs
         OR revenue IS DISTINCT FROM lag(revenue) OVER runs"""
