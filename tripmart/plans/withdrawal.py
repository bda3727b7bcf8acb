"""Roll back bad loads from a warehouse without deleting their bronze rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmart.functions.times import DAY
from tripmart.models.fact import fact_from_bronze
from tripmart.models.staging import clean_trips
from tripmart.operators.changes import MergeRule
from tripmart.operators.joins import broadcast_if_small
from tripmart.operators.marks import semi_join_prefiltered
from tripmart.plans.build import refresh_marts
from tripmart.plans.corrections import with_corrections
from tripmart.quality.checks import Report
from tripmart.sources.bronze import Bronze
from tripmart.sources.schemas import LINEAGE_COLUMNS
from tripmart.sources.scratch import Scratch
from tripmart.sources.warehouse import Warehouse


def withdraw_loads(
    warehouse: Warehouse, loads: DataFrame, bronze: DataFrame | None = None
) -> Report:
    """Exclude `loads` (`_source_file`, `_ingested_at`) from this and all future builds.

    Trips found only in those loads are deleted. Trips they overwrote revert to their latest
    remaining row, with corrections reapplied. Only affected partitions are rewritten. The audit
    table and marts are then refreshed, and the report reconciles the marts. History is unchanged.

    The withdrawn loads are recorded first, so an interrupted run can be completed by rerunning it.
    """
    withdrawn_table = warehouse.table("withdrawn_loads")
    lineage_columns = list(LINEAGE_COLUMNS)
    source = Bronze(warehouse, bronze)
    audit_table = warehouse.table("rejected_trips")
    withdrawn_table.recover()
    audit_table.recover()
    with Scratch() as scratch:
        loads = scratch.store(loads.select(*lineage_columns).distinct())
        withdrawn_table.replace(
            loads.union(withdrawn_table.read()).distinct()
            if withdrawn_table.exists()
            else loads
        )
        withdrawn_rows = source.with_withdrawn().join(
            broadcast_if_small(loads), lineage_columns, "left_semi"
        )
        affected_trips = clean_trips(withdrawn_rows, warehouse.settings, needed=())
        _restore_affected_trips(
            warehouse,
            source,
            scratch.store(affected_trips.select("trip_id", "pickup_at")),
            scratch,
        )
    if audit_table.exists():
        audit_table.replace(Bronze(warehouse, audit_table.read()).rows())
    return refresh_marts(warehouse)


def _restore_affected_trips(
    warehouse: Warehouse, source: Bronze, affected_trips: DataFrame, scratch: Scratch
) -> None:
    min_pickup, max_pickup = affected_trips.agg(
        F.min("pickup_at"), F.max("pickup_at")
    ).first()
    if min_pickup is None:
        return
    fact = warehouse.table("trip_fact")
    pickups = affected_trips.select(F.col("pickup_at").alias("tpep_pickup_datetime"))
    remaining_rows = semi_join_prefiltered(
        source.picked_up(min_pickup, max_pickup.date() + DAY),
        pickups,
        pickups.columns,
        scratch,
    )
    restored_trips = with_corrections(
        warehouse, fact_from_bronze(remaining_rows, warehouse.settings)
    )
    restored_trips = broadcast_if_small(scratch.store(restored_trips.drop("pickup_at")))

    # Valid trips always have a dropoff, so a null is a tombstone for a trip with no rows left.
    def restore_or_delete(_existing: Column, changes: Column) -> Column:
        return F.slice(
            F.filter(changes, lambda row: row["dropoff_at"].isNotNull()), 1, 1
        )

    existing_keys = fact.read(fact.partitions_of(affected_trips)).select(
        "trip_id", "pickup_at"
    )
    matched_keys = existing_keys.join(
        broadcast_if_small(affected_trips), "trip_id", "left_semi"
    )
    fact.merge(
        matched_keys.join(restored_trips, "trip_id", "left"),
        ["trip_id"],
        MergeRule(restore_or_delete),
    )
