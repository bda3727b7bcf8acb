"""Backfill that extends the reporting period of an existing warehouse."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.models.dimensions import dim_date
from tripmart.models.fact import fact_from_bronze
from tripmart.models.staging import is_out_of_period, rejected_trips
from tripmart.parallel import run_in_parallel
from tripmart.plans.build import refresh_marts
from tripmart.plans.corrections import with_corrections
from tripmart.plans.fact import store_fact
from tripmart.quality.suite import foreign_key_check, run_suite
from tripmart.sources.bronze import Bronze
from tripmart.sources.warehouse import Warehouse


def rebuild_period_tables(warehouse: Warehouse, bronze_df: DataFrame) -> None:
    """Rebuild the tables that depend on the period: `dim_date`, `rejected_trips` and `trip_fact`."""
    spark = warehouse.spark
    settings = warehouse.settings
    rejected_df = rejected_trips(Bronze(warehouse, bronze_df).rows(), settings)
    run_in_parallel(
        spark,
        partial(warehouse.table("dim_date").replace, dim_date(spark, settings)),
        partial(warehouse.table("rejected_trips").replace, rejected_df),
        partial(store_fact, warehouse, bronze_df, full_refresh=True),
    )


def widen_period(warehouse: Warehouse) -> None:
    """Backfill tables built for a shorter period to the configured one, and persist the settings.

    `rejected_trips` holds every bronze row that the old period excluded, so the backfill reads it
    instead of bronze. It is pruned last, so an interrupted run is safe to retry. Existing marts
    are then refreshed.
    """
    settings = warehouse.settings
    date_table = warehouse.table("dim_date")
    rejected_table = warehouse.table("rejected_trips")
    date_table.recover()
    rejected_table.recover()
    min_date, max_date = (
        date_table.read().agg(F.min("date_id"), F.max("date_id")).first()
    )
    if min_date < settings.period_start or max_date >= settings.period_end:
        raise ValueError(
            f"the new period must include {min_date} to {max_date}; rebuild to narrow it"
        )

    warehouse.store_settings()
    date_table.replace(dim_date(warehouse.spark, settings))
    backfill_df = with_corrections(
        warehouse, fact_from_bronze(rejected_table.read(), settings)
    )
    warehouse.table("trip_fact").merge(backfill_df, ["trip_id"], period=settings.period)
    rejected_table.replace(rejected_table.read().filter(is_out_of_period(settings)))
    report = run_suite(
        warehouse, [foreign_key_check("pickup_date_id")]
    ) + refresh_marts(warehouse)
    report.enforce()
