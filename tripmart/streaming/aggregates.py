"""Incremental aggregates over the bronze stream. Late-arriving rows are never dropped."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.functions.columns import finite_or_null
from tripmart.functions.times import hour_start
from tripmart.models.marts import compute_subtotal_deltas
from tripmart.models.staging import (
    TRIP_KEY,
    is_out_of_period,
    is_valid,
    get_valid_trips,
)
from tripmart.operators.intervals import merge_spells
from tripmart.plans.marts import apply_subtotal_deltas, merge_trip_totals
from tripmart.quality.suite import WARNING_CONDITIONS
from tripmart.sources.warehouse import Warehouse
from tripmart.streaming.runner import is_batch_committed

MONITOR_WINDOW = "24 hours"
MONITOR_SLIDE = "6 hours"
SESSION_GAP = timedelta(minutes=10)

_MONITOR_KEY = ["window_start", "vendorid"]
_ZONE_DAY_KEY = ["pickup_location_id", "pickup_date"]
_merge_pickup_sessions = partial(
    merge_spells,
    first="first_pickup",
    last="last_pickup",
    count="trip_count",
    gap=SESSION_GAP,
)


def update_hourly_revenue(
    warehouse: Warehouse, bronze: DataFrame, batch_id: int
) -> None:
    """Update `hourly_zone_revenue`, with corrected amounts replacing earlier ones.

    Only the batch's deltas against the per-trip totals are applied. The hourly table commits the
    batch ID before the per-trip totals are updated, so a replayed batch is not double-counted.
    """
    totals_table = warehouse.table("live_trip_totals")
    hourly_table = warehouse.table("hourly_zone_revenue")

    def apply_hourly_deltas(added_df: DataFrame, removed_df: DataFrame) -> None:
        group_columns = (
            hour_start("pickup_at").alias("hour_start"),
            "pickup_location_id",
        )
        apply_subtotal_deltas(
            hourly_table,
            compute_subtotal_deltas(added_df, removed_df, *group_columns),
            last_batch=batch_id,
        )

    listener = (
        None if is_batch_committed(hourly_table, batch_id) else apply_hourly_deltas
    )
    merge_trip_totals(warehouse, totals_table, bronze, listener)


def update_quality_monitor(
    warehouse: Warehouse, bronze: DataFrame, batch_id: int
) -> None:
    """Add a batch's per-vendor counts of rows, invalid rows and warnings to their sliding windows.

    The batch ID is committed with the counts, so a replayed batch is skipped. The table has one row
    per window and vendor regardless of trip volume, and is fully overwritten.
    """
    monitor_table = warehouse.table("quality_monitor")
    if is_batch_committed(monitor_table, batch_id):
        return
    settings = warehouse.settings
    trips_df = bronze.filter(~is_out_of_period(settings)).select(
        F.window("tpep_pickup_datetime", MONITOR_SLIDE).start.alias("slot"),
        "vendorid",
        is_valid(settings).alias("is_valid"),
        F.col("payment_type").alias("payment_type_id"),
        *(finite_or_null(name).alias(name) for name in ("total_amount", "tip_amount")),
    )
    # Pre-aggregate by slide interval so that only counts are replicated to overlapping windows.
    slot_counts_df = trips_df.groupBy("slot", "vendorid").agg(
        F.expr("count(*) AS row_count"),
        F.expr("count_if(NOT is_valid) AS invalid_rows"),
        F.expr(
            f"count_if(is_valid AND {WARNING_CONDITIONS['negative_total']}) AS negative_totals"
        ),
        F.expr(
            f"count_if(is_valid AND {WARNING_CONDITIONS['tip_without_card']}) AS tips_without_card"
        ),
    )
    window_start = F.window("slot", MONITOR_WINDOW, MONITOR_SLIDE).start
    window_counts_df = slot_counts_df.withColumn("window_start", window_start).drop(
        "slot"
    )
    if monitor_table.exists():
        window_counts_df = window_counts_df.unionByName(monitor_table.read())
    sum_exprs = (
        F.sum(name).alias(name)
        for name in window_counts_df.columns
        if name not in _MONITOR_KEY
    )
    monitor_table.replace(
        window_counts_df.groupBy(*_MONITOR_KEY).agg(*sum_exprs), last_batch=batch_id
    )


def update_busy_spells(warehouse: Warehouse, bronze: DataFrame, batch_id: int) -> None:
    """Update `zone_day_spells` with per-zone sessions of pickups less than `SESSION_GAP` apart.

    Trips are deduplicated against an insert-only table of trip keys. New trips are merged into the
    existing sessions for their zone and day, where a late trip can bridge two sessions. Sessions
    are split at midnight so that one lasting weeks is not rewritten as it grows; `busy_spells`
    recombines them on read.
    """
    trip_keys_table = warehouse.table("spell_trips")
    sessions_table = warehouse.table("zone_day_spells")

    def merge_sessions(
        target_df: DataFrame, source_df: DataFrame, keys: Sequence[str]
    ) -> DataFrame:
        return _merge_pickup_sessions(target_df.unionByName(source_df), keys=keys)

    def update_sessions(new_trips_df: DataFrame, _removed_df: DataFrame) -> None:
        pickups_df = new_trips_df.selectExpr(
            "pickup_location_id",
            "CAST(pickup_at AS DATE) AS pickup_date",
            "pickup_at AS first_pickup",
            "pickup_at AS last_pickup",
            "1L AS trip_count",
        )
        sessions_table.merge(
            _merge_pickup_sessions(pickups_df, keys=_ZONE_DAY_KEY),
            _ZONE_DAY_KEY,
            merge_sessions,
            last_batch=batch_id,
        )

    valid_df = get_valid_trips(bronze, warehouse.settings).filter(
        "pickup_location_id IS NOT NULL"
    )
    listener = None if is_batch_committed(sessions_table, batch_id) else update_sessions
    trip_keys_table.merge(
        valid_df.select(*TRIP_KEY).distinct(), TRIP_KEY, on_change=listener
    )


def busy_spells(warehouse: Warehouse) -> DataFrame:
    """Return each zone's sessions, merged across days. Only those near midnight are shuffled."""
    sessions_df = warehouse.read("zone_day_spells").drop("pickup_date")
    gap = F.lit(SESSION_GAP)
    is_intraday = (F.col("first_pickup") - gap).cast("date") == (
        F.col("last_pickup") + gap
    ).cast("date")
    overnight_df = _merge_pickup_sessions(
        sessions_df.filter(~is_intraday), keys=["pickup_location_id"]
    )
    return sessions_df.filter(is_intraday).unionByName(overnight_df)
