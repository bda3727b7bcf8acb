"""Queries that build and maintain the trip fact table."""

from __future__ import annotations

from contextlib import suppress
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.analytics import revenue
from tripmart.functions.columns import pack_hex, unpack_hex
from tripmart.functions.money import money_sum
from tripmart.functions.times import month_label, month_start
from tripmart.models.staging import rejected_trips
from tripmart.operators.marks import left_join_prefiltered
from tripmart.parallel import run_in_parallel
from tripmart.plans.backfill import rebuild_period_tables, widen_period
from tripmart.plans.build import rebuild_model
from tripmart.plans.corrections import applied_corrections, apply_corrections
from tripmart.plans.fact import merge_new_loads, refresh_fact
from tripmart.plans.withdrawal import withdraw_loads
from tripmart.quality.loads import missed_by_merge
from tripmart.quality.suite import COMPLETE_MARTS
from tripmart.queries import sql_parts as sql
from tripmart.queries.inputs import (
    MONTHLY_PARTITION_SETTINGS,
    RUN_DATES,
    Inputs,
    get_cumulative_snapshots,
)
from tripmart.sources.drills import SimulatedStop, FaultInjectingWarehouse
from tripmart.sources.scratch import Scratch, materialize
from tripmart.sources.warehouse import Warehouse

DRILL_DOWN_DATE = date(2024, 1, 15)
WITHDRAWN_MONTH = date(2024, 10, 1)
EXTENDED_PERIOD = {"period_start": date(2023, 1, 1), "period_end": date(2026, 1, 1)}


def trip_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fully refresh the fact table, validate its key and return the stored rows."""
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse.temporary(spark, MONTHLY_PARTITION_SETTINGS)
    refresh_fact(warehouse, inputs.bronze, full_refresh=True)
    return warehouse.read("trip_fact")


TRIP_FACT_SQL = f"FROM {sql.FACT}"


def trip_fact_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fact table after three incremental runs with a 3-day lookback for late data."""
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    for bronze_df in get_cumulative_snapshots(inputs.bronze):
        refresh_fact(warehouse, bronze_df)
    return warehouse.read("trip_fact")


TRIP_FACT_INCREMENTAL_SQL = f"FROM {sql.INCREMENTAL_FACT}"


def trip_fact_new_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fact table after a second run adds the airport fee column (null in older rows)."""
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    first_run_df, second_run_df = get_cumulative_snapshots(inputs.bronze, RUN_DATES[:1])
    refresh_fact(warehouse, first_run_df)
    refresh_fact(
        warehouse, second_run_df, extra_charges={"airport_fee_amount": "airport_fee"}
    )
    return warehouse.read("trip_fact")


TRIP_FACT_NEW_COLUMN_SQL = "FROM " + sql.merge_with_lookback(
    sql.fact(sql.BEFORE_JULY, more_columns="NULL::DOUBLE AS airport_fee_amount"),
    sql.fact(more_columns="airport_fee_amount"),
)


def fact_merge_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inject a failure during the second of three merges, retry it and return daily totals."""
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    first_run_df, second_run_df, third_run_df = get_cumulative_snapshots(inputs.bronze)
    refresh_fact(warehouse, first_run_df)
    with suppress(SimulatedStop):
        refresh_fact(FaultInjectingWarehouse(spark, warehouse.root.path), second_run_df)
    reopened_warehouse = Warehouse(spark, warehouse.root.path)
    refresh_fact(reopened_warehouse, second_run_df)
    refresh_fact(reopened_warehouse, third_run_df)
    return (
        reopened_warehouse.read("trip_fact")
        .groupBy("pickup_date_id")
        .agg(
            F.count("*").alias("trip_count"),
            F.count_distinct("trip_id").alias("distinct_trips"),
            money_sum("total_amount").alias("revenue"),
        )
    )


FACT_MERGE_RESTART_SQL = f"""
    SELECT pickup_date_id, count(*) AS trip_count, count(DISTINCT trip_id) AS distinct_trips,
           {sql.REVENUE}
    FROM {sql.INCREMENTAL_FACT} GROUP BY ALL"""


def lookback_missed_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trips missing or stale after three incremental runs, compared with a full refresh."""
    return missed_by_merge(
        trip_fact_incremental(spark, data_dir), Inputs(spark, data_dir).fact()
    )


LOOKBACK_MISSED_TRIPS_SQL = f"""
    WITH merged AS {sql.INCREMENTAL_FACT}
    SELECT rebuilt.trip_id, if(merged.trip_id IS NULL, 'missing', 'stale') AS difference,
           rebuilt.pickup_at, merged.total_amount AS merged_total,
           rebuilt.total_amount AS rebuilt_total
    FROM (FROM {sql.FACT} EXCEPT FROM merged) AS rebuilt LEFT JOIN merged USING (trip_id)"""


def fact_merge_by_ingestion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fact table after three runs that each merge only newly ingested rows."""
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    for run_no, bronze_df in enumerate(
        get_cumulative_snapshots(inputs.bronze), start=1
    ):
        merge_new_loads(warehouse, bronze_df, run_no)
    return warehouse.read("trip_fact")


FACT_MERGE_BY_INGESTION_SQL = f"""
    WITH runs AS (
        SELECT trip_id, 1 + (_ingested_at >= '2024-07-01')::INTEGER
                          + (_ingested_at >= '2024-10-01')::INTEGER AS run_no
        FROM {sql.valid()})
    FROM {sql.FACT}
    JOIN (SELECT trip_id, min(run_no) AS first_run, max(run_no) AS last_run FROM runs GROUP BY ALL)
    USING (trip_id)"""


def extend_period_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build 2024 from the extracts, backfill to cover 2023-2025 and compare monthly counts."""
    warehouse = Warehouse.temporary(spark)
    rebuild_period_tables(warehouse, Inputs(spark, data_dir).deliveries_as_bronze)

    def aggregate_by_month(
        table: str, time_column: str, count_alias: str, *extra_aggs
    ) -> DataFrame:
        by_month = warehouse.read(table).groupBy(
            month_start(time_column).alias("month")
        )
        return by_month.agg(F.count("*").alias(count_alias), *extra_aggs)

    rejected_df = aggregate_by_month(
        "rejected_trips", "tpep_pickup_datetime", "rejected_before"
    )
    accepted_df = aggregate_by_month("trip_fact", "pickup_at", "trips_before")
    before_df = materialize(rejected_df.join(accepted_df, "month", "full"))
    widen_period(warehouse.with_settings(**EXTENDED_PERIOD))
    revenue_agg = money_sum("total_amount").alias("revenue")
    after_df = aggregate_by_month("trip_fact", "pickup_at", "trips_after", revenue_agg)
    count_columns = ["rejected_before", "trips_before", "trips_after"]
    return (
        aggregate_by_month("dim_date", "date_id", "calendar_days")
        .join(before_df, "month", "left")
        .join(after_df, "month", "left")
        .fillna(0, count_columns)
        .withColumn("year_month", month_label("month"))
        .select(
            "year_month", F.col("calendar_days").cast("int"), *count_columns, "revenue"
        )
    )


EXTEND_PERIOD_BACKFILL_SQL = f"""
    WITH months AS (
        SELECT strftime(date_id, '%Y-%m') AS year_month, count(*)::INTEGER AS calendar_days
        FROM {sql.days("2023-01-01", "2026-01-01")} GROUP BY ALL),
    rejected AS (
        SELECT strftime(tpep_pickup_datetime, '%Y-%m') AS year_month, count(*) AS rejects
        FROM trip_extracts WHERE year(tpep_pickup_datetime) <> 2024 GROUP BY ALL),
    widened AS (
        SELECT {sql.YEAR_MONTH} AS year_month, count(*) AS trips, {sql.REVENUE},
               count(*) FILTER (year(pickup_at) = 2024) AS earlier_trips
        FROM {sql.fact(sql.DELIVERIES_AS_BRONZE, "2023, 2024, 2025")} GROUP BY ALL)
    SELECT year_month, calendar_days, coalesce(rejects, 0) AS rejected_before,
           coalesce(earlier_trips, 0) AS trips_before, coalesce(trips, 0) AS trips_after, revenue
    FROM months LEFT JOIN rejected USING (year_month) LEFT JOIN widened USING (year_month)"""


def apply_fare_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply manual corrections and return each trip's amounts and applied correction count."""
    inputs = Inputs(spark, data_dir)
    warehouse = inputs.warehouse_with_fact()
    apply_corrections(warehouse, inputs.table("fare_corrections"))
    counts_df = materialize(applied_corrections(warehouse).groupBy("trip_id").count())
    amounts_df = warehouse.read("trip_fact").select(
        "trip_id", "fare_amount", "total_amount", "amount_per_mile", "tip_percentage"
    )
    joined_df = left_join_prefiltered(amounts_df, counts_df, ["trip_id"], Scratch())
    return joined_df.select(
        *amounts_df.columns, F.zeroifnull("count").alias("corrections_applied")
    )


APPLY_FARE_CORRECTIONS_SQL = f"""
    SELECT trip_id, fare_amount, total_amount, amount_per_mile, tip_percentage,
           coalesce(corrections, 0) AS corrections_applied
    FROM {sql.with_corrections(sql.FACT)}"""


def withdraw_bad_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll back the October 2024 loads and classify each trip as removed, kept or restored."""
    inputs = Inputs(spark, data_dir)
    warehouse = inputs.warehouse_with_fact(rejected_trips=rejected_trips(inputs.bronze))
    run_in_parallel(
        spark, *(partial(rebuild_model, warehouse, name) for name in COMPLETE_MARTS)
    )

    fact_table = warehouse.table("trip_fact")
    fact_df = fact_table.read()
    original_files = fact_df.inputFiles()
    before_df = materialize(fact_df)
    bad_loads_df = inputs.bronze.filter(month_start("_ingested_at") == WITHDRAWN_MONTH)
    withdraw_loads(warehouse, bad_loads_df, inputs.bronze).enforce()

    def select_as_structs(df: DataFrame, *aliases: str) -> DataFrame:
        value_struct = F.struct(*before_df.drop("trip_id").columns)
        return df.select("trip_id", *(value_struct.alias(name) for name in aliases))

    def pack_trip_id(df: DataFrame) -> DataFrame:
        return df.withColumn("trip_id", pack_hex("trip_id"))

    # Data files are immutable, so daily partitions with an unchanged file list can skip the join.
    changed_partitions = fact_table.changed_since(original_files)
    old_df = select_as_structs(
        before_df.filter(
            F.col("pickup_date_id").cast("string").isin(changed_partitions)
        ),
        "old",
    )
    joined_df = pack_trip_id(old_df).join(
        pack_trip_id(select_as_structs(fact_table.read(changed_partitions), "new")),
        "trip_id",
        "left",
    )
    joined_df = joined_df.withColumn("trip_id", unpack_hex("trip_id"))
    unchanged_df = select_as_structs(
        fact_table.read(set(fact_table.partitions()) - set(changed_partitions)),
        "old",
        "new",
    )
    return joined_df.union(unchanged_df).selectExpr(
        "trip_id",
        "old.pickup_date_id AS pickup_date_id",
        "if(new IS NULL, 'removed', if(new = old, 'kept', 'restored')) AS outcome",
        "old.total_amount AS old_total",
        "new.total_amount AS new_total",
    )


_WITHOUT_OCTOBER = (
    "(FROM bronze_trips WHERE strftime(_ingested_at, '%Y-%m') <> '2024-10')"
)
WITHDRAW_BAD_LOADS_SQL = f"""
    WITH earlier AS {sql.FACT}, later AS {sql.fact(_WITHOUT_OCTOBER)}
    SELECT trip_id, earlier.pickup_date_id,
           CASE WHEN later.pickup_at IS NULL THEN 'removed'
                WHEN trip_id IN (SELECT trip_id FROM (FROM earlier INTERSECT FROM later))
                THEN 'kept' ELSE 'restored' END AS outcome,
           earlier.total_amount AS old_total, later.total_amount AS new_total
    FROM earlier LEFT JOIN later USING (trip_id)"""


def trips_of_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one day's trips with zone and payment labels, reading only that day's partition."""
    inputs = Inputs(spark, data_dir)
    warehouse = inputs.warehouse_with_fact()
    fact_df = warehouse.read("trip_fact")
    return revenue.trips_for_day(
        fact_df, inputs.zones, inputs.payments, DRILL_DOWN_DATE
    )


TRIPS_OF_DAY_SQL = f"""
    SELECT trip_id, pickup_at, dropoff_at, origin.zone_name AS pickup_zone,
           destination.zone_name AS dropoff_zone, payment_type_description,
           fare_amount, total_amount
    FROM {sql.FACT}
    LEFT JOIN zone_lookup AS origin ON pickup_location_id = origin.locationid
    LEFT JOIN zone_lookup AS destination ON dropoff_location_id = destination.locationid
    LEFT JOIN payment_lookup USING (payment_type_id)
    WHERE pickup_date_id = '2024-01-15'"""
