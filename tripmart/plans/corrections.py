"""Apply manual fare corrections to the fact table exactly once.

A corrected trip's amounts are its source amounts plus all its deltas in the ledger. The source
amounts are preserved in the `uncorrected` column. Every job that merges into the fact table uses
`merge_with_corrections` or `with_corrections`, so overwriting a trip does not lose its corrections.
"""

from __future__ import annotations

import uuid
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.functions.columns import finite_or_null, quoted
from tripmart.functions.money import total_to_double, exact_sum, add_total_to_amount
from tripmart.functions.times import timestamp_ntz_lit
from tripmart.models.staging import trip_id
from tripmart.operators.changes import MergeRule, update_where, upsert
from tripmart.operators.joins import broadcast_if_small, is_broadcastable
from tripmart.sources.schemas import SOURCE_KEY
from tripmart.sources.warehouse import Warehouse

CORRECTED_COLUMNS = ("fare_amount", "total_amount")


def apply_corrections(warehouse: Warehouse, corrections: DataFrame) -> None:
    """Add each new correction's delta to its trip's fare and total; derived ratios do not change.

    Corrections with a null or non-finite delta are ignored. Those with no matching trip are skipped
    and must be resubmitted. The rest are written to the ledger as one batch, which is committed
    only when its ID is recorded in the fact table's properties. The ID and the updated rows are
    written together, so reruns are idempotent. A full refresh discards all corrections, after
    which they can be applied again.
    """
    fact = warehouse.table("trip_fact")
    ledger = warehouse.table("applied_corrections")
    fact.recover()
    batch_id = uuid.uuid4().hex
    valid_corrections = corrections.select(
        "correction_id",
        trip_id(SOURCE_KEY),
        F.col("tpep_pickup_datetime").alias("pickup_at"),
        finite_or_null("fare_delta").alias("delta"),
        F.lit(batch_id).alias("batch_id"),
    ).filter("delta IS NOT NULL")
    ledger.create(valid_corrections.schema)
    with warehouse.scratch() as scratch:
        already_applied = applied_corrections(warehouse)
        new_corrections = scratch.store(
            valid_corrections.distinct().join(
                already_applied, "correction_id", "left_anti"
            )
        )
        matched_trips = scratch.store(
            fact.matching(new_corrections, ["trip_id"], scratch)
        )
        matched_corrections = matched_trips.select("trip_id").join(
            broadcast_if_small(new_corrections), "trip_id"
        )
        ledger.overwrite_partitions(matched_corrections)
        if matched_trips.isEmpty():
            return
        batch_ids = [*_get_applied_batches(warehouse), batch_id]
        changes = _apply_ledger_corrections(
            _revert_corrections(matched_trips), ledger.read(batch_ids)
        )
        fact.merge(changes, ["trip_id"], correction_batches=batch_ids)


def applied_corrections(warehouse: Warehouse) -> DataFrame:
    """Return the corrections already applied to the fact table."""
    return warehouse.table("applied_corrections").read(_get_applied_batches(warehouse))


def with_corrections(warehouse: Warehouse, trips: DataFrame) -> DataFrame:
    """Reapply committed corrections to fact rows rebuilt from the source."""
    warehouse.table("trip_fact").recover()
    return (
        _apply_ledger_corrections(trips, applied_corrections(warehouse))
        if _get_applied_batches(warehouse)
        else trips
    )


def merge_with_corrections(
    warehouse: Warehouse,
    trips: DataFrame,
    rule: MergeRule = upsert(),
    since: datetime | None = None,
    **properties,
) -> list[str]:
    """Reapply committed corrections to `trips` and merge the result into the fact table.

    `trips` must be uncorrected and sorted by pickup time. If `since` gives a lower bound on their
    pickup times, only that part of the ledger is joined. When the joined ledger is small enough to
    broadcast, the sort order is preserved and the write needs no extra shuffle.
    """
    fact = warehouse.table("trip_fact")
    in_order = True
    fact.recover()
    with warehouse.scratch() as scratch:
        if _get_applied_batches(warehouse):
            ledger = applied_corrections(warehouse)
            if since:
                ledger = scratch.store(
                    ledger.filter(F.col("pickup_at") >= timestamp_ntz_lit(since))
                )
            trips, in_order = _apply_ledger_corrections(
                trips, ledger
            ), is_broadcastable(ledger)
        return fact.merge(trips, ["trip_id"], rule, in_order=in_order, **properties)


def _get_applied_batches(warehouse: Warehouse) -> list[str]:
    return warehouse.table("trip_fact").properties().get("correction_batches", [])


def _apply_ledger_corrections(trips: DataFrame, ledger: DataFrame) -> DataFrame:
    deltas = broadcast_if_small(
        ledger.groupBy("trip_id").agg(exact_sum("delta").alias("delta"))
    )
    has_delta = total_to_double("delta") != 0
    df = trips.join(deltas, "trip_id", "left")
    df = df.withColumn("uncorrected", F.when(has_delta, F.struct(*CORRECTED_COLUMNS)))
    df = update_where(
        df,
        has_delta,
        {name: add_total_to_amount(name, "delta") for name in CORRECTED_COLUMNS},
    )
    return df.select(*map(quoted, trips.columns), "uncorrected")


def _revert_corrections(trips: DataFrame) -> DataFrame:
    if "uncorrected" not in trips.columns:
        return trips
    original_amounts = {name: F.col("uncorrected")[name] for name in CORRECTED_COLUMNS}
    return update_where(trips, F.col("uncorrected").isNotNull(), original_amounts).drop(
        "uncorrected"
    )
