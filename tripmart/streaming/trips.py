"""Micro-batch handlers that incrementally update trip-level tables.

Corrections can arrive months late, so no watermark could safely evict a trip from Spark's state
store. Per-trip state is kept in partitioned tables instead.
"""

from __future__ import annotations

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.functions.times import timestamp_ntz_lit
from tripmart.models.fact import FACT_COLUMNS, trip_fact
from tripmart.models.staging import (
    PRECEDENCE,
    TRIP_KEY,
    clean_trips,
    prune_precedence,
    rejected_trips,
    trip_id,
    get_valid_trips,
)
from tripmart.operators.changes import upsert_if_newer
from tripmart.operators.dedup import keep_latest, keep_latest_range_partitioned
from tripmart.operators.joins import broadcast_if_small
from tripmart.operators.versions import build_scd2_versions
from tripmart.parallel import run_in_parallel
from tripmart.plans.history import CAPTURED, TRACKED, record_versions
from tripmart.sources.schemas import LINEAGE_COLUMNS
from tripmart.sources.table import Table
from tripmart.sources.warehouse import Warehouse
from tripmart.streaming.runner import is_batch_committed, write_batch


def upsert_fact(warehouse: Warehouse, bronze: DataFrame, batch_id: int) -> None:
    """Upsert a batch into `live_trip_fact` and write out-of-period rows to the audit table.

    The fact table stores lineage columns, so a stale row that arrives out of order is ignored.
    """
    settings = warehouse.settings
    cleaned_df = clean_trips(bronze, settings, in_order=True)
    fact_df = trip_fact(cleaned_df, columns=[*FACT_COLUMNS, *LINEAGE_COLUMNS])
    fact_table = warehouse.table("live_trip_fact")
    audit_table = warehouse.table("live_rejected_trips")
    run_in_parallel(
        warehouse.spark,
        partial(
            fact_table.merge,
            fact_df,
            TRIP_KEY,
            upsert_if_newer(PRECEDENCE),
            in_order=True,
        ),
        partial(write_batch, audit_table, rejected_trips(bronze, settings), batch_id),
    )


def record_history(warehouse: Warehouse, bronze: DataFrame, batch_id: int) -> None:
    """Record financial changes in `live_trip_history` as SCD2 versions valid from their load time.

    A batch may contain several loads, and a load may span batches, so the latest load's trip states
    are retained until a newer load arrives. Rows from an earlier load raise `ValueError`, since
    they would rewrite existing history.
    """
    history_table = warehouse.table("live_trip_history")
    state_table = warehouse.table("latest_load_states")
    if is_batch_committed(state_table, batch_id):
        return
    valid_df = get_valid_trips(bronze, warehouse.settings).select(
        *TRIP_KEY, *prune_precedence(TRACKED)
    )
    high_water_mark = _get_timestamp_property(state_table, "loaded_through")
    min_ingested_at, max_ingested_at = valid_df.agg(
        F.min("_ingested_at"), F.max("_ingested_at")
    ).first()
    min_ingested_at = min_ingested_at or high_water_mark
    max_ingested_at = max_ingested_at or high_water_mark
    if min_ingested_at < high_water_mark:
        raise ValueError(
            f"rows loaded at {min_ingested_at} came after history had reached {high_water_mark}"
        )
    if min_ingested_at == high_water_mark and state_table.exists():
        valid_df = valid_df.unionByName(state_table.read())

    states_df = keep_latest_range_partitioned(
        valid_df, [*TRIP_KEY, "_ingested_at"], prune_precedence(TRACKED), TRIP_KEY
    )
    versions_df = (
        build_scd2_versions(
            states_df.withColumnRenamed("_ingested_at", "valid_from"), TRIP_KEY, TRACKED
        )
        .withColumn("trip_id", trip_id())
        .select(*CAPTURED, "valid_from", "valid_to")
    )
    if not is_batch_committed(history_table, batch_id):
        record_versions(
            warehouse, history_table, versions_df, in_order=True, last_batch=batch_id
        )
    latest_states_df = states_df.filter(
        F.col("_ingested_at") == timestamp_ntz_lit(max_ingested_at)
    )
    state_table.replace(
        latest_states_df,
        last_batch=batch_id,
        loaded_through=max_ingested_at.isoformat(),
    )


def split_late_trips(warehouse: Warehouse, bronze: DataFrame, batch_id: int) -> None:
    """Append deduplicated on-time trips to `on_time_trips` and all late rows to `late_trips`.

    A row is late if its pickup time is more than the lookback before the latest pickup of earlier
    batches. A watermark would drop these rows; this handler keeps them. Deduplication state holds
    only trips that could still arrive again on time. It is written last, which commits the batch.
    """
    lookback = warehouse.settings.lookback
    state_table = warehouse.table("recent_trips")
    on_time_table = warehouse.table("on_time_trips")
    valid_df = get_valid_trips(bronze, warehouse.settings)
    state_table.create(valid_df.select(trip_id(), "pickup_at").schema)
    if is_batch_committed(state_table, batch_id):
        return
    cutoff = _get_timestamp_property(state_table, "cutoff")

    is_late = F.col("pickup_at") < timestamp_ntz_lit(cutoff)
    late_df = valid_df.filter(is_late).select(trip_id(), "*")
    new_trips_df = (
        keep_latest(valid_df.filter(~is_late), TRIP_KEY, PRECEDENCE)
        .select(trip_id(), "*")
        .join(broadcast_if_small(state_table.read()), "trip_id", "left_anti")
    )
    *_, (max_pickup_at,) = run_in_parallel(
        warehouse.spark,
        partial(write_batch, warehouse.table("late_trips"), late_df, batch_id),
        partial(write_batch, on_time_table, new_trips_df, batch_id),
        valid_df.agg(F.max("pickup_at")).first,
    )

    if max_pickup_at:
        cutoff = max(cutoff, max_pickup_at - lookback)
    seen_trips_df = state_table.read().union(
        on_time_table.read([str(batch_id)]).select("trip_id", "pickup_at")
    )
    recent_trips_df = seen_trips_df.filter(
        F.col("pickup_at") >= timestamp_ntz_lit(cutoff)
    )
    state_table.replace(recent_trips_df, last_batch=batch_id, cutoff=cutoff.isoformat())


def _get_timestamp_property(table: Table, name: str) -> datetime:
    return datetime.fromisoformat(
        table.properties().get(name, datetime.min.isoformat())
    )
