"""Maintain aggregates incrementally instead of recomputing them from all trips.

A narrow ledger table stores each trip's deduplicated total. Merging a batch into it yields the
added and removed totals, and only that delta is applied to the stored subtotals.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.functions.times import month_label, timestamp_ntz_lit
from tripmart.models.marts import (
    SUBTOTAL_COLUMNS,
    roll_up_subtotals,
    revenue,
    compute_subtotal_deltas,
)
from tripmart.models.staging import TRIP_KEY, clean_trips, prune_precedence
from tripmart.operators.changes import upsert_if_newer
from tripmart.operators.joins import join_null_safe
from tripmart.plans.fact import get_rows_since_watermark
from tripmart.sources.table import ChangeListener, Table
from tripmart.sources.warehouse import Warehouse

_GROUP_KEYS = ["year_month", "pickup_location_id"]
_MEASURES = ["trip_count", "revenue"]


def merge_trip_totals(
    warehouse: Warehouse,
    ledger: Table,
    bronze: DataFrame,
    on_change: ChangeListener | None,
    **properties,
) -> None:
    """Upsert trip totals from bronze into a ledger. Idempotent and independent of batch order."""
    totals = clean_trips(bronze, warehouse.settings, needed=["total_amount"]).drop(
        "trip_id"
    )
    merge_rule = upsert_if_newer(prune_precedence(["total_amount"]))
    ledger.merge(totals, TRIP_KEY, merge_rule, on_change, **properties)


def apply_subtotal_deltas(
    table: Table,
    deltas: DataFrame,
    on_change: ChangeListener | None = None,
    **properties,
) -> None:
    """Add the output of `compute_subtotal_deltas` to a subtotal table and recompute `revenue`."""

    def merge_subtotals(
        existing_df: DataFrame, incoming_df: DataFrame, keys: Sequence[str]
    ) -> DataFrame:
        return roll_up_subtotals(existing_df.unionByName(incoming_df), *keys).select(
            "*", revenue()
        )

    keys = [name for name in deltas.columns if name not in SUBTOTAL_COLUMNS]
    has_delta = " OR ".join(
        f"{name} <> 0"
        for name in (
            "trip_count",
            "priced_trips",
            "exact_revenue.exact",
            "exact_revenue.vast",
        )
    )
    nonzero_deltas = deltas.filter(has_delta).select("*", revenue())
    table.merge(nonzero_deltas, keys, merge_subtotals, on_change, **properties)


def refresh_month_zone_mart(
    warehouse: Warehouse, bronze: DataFrame | None, run_no: int
) -> None:
    """Apply the rows ingested since the last run to the mart, and log the groups that changed.

    The change log is written first, under `run_no`, then the mart and then the ledger. Each tracks
    its own progress, so restarting a run interrupted between writes does not double-count.
    """
    mart = warehouse.table("month_zone_revenue")
    change_log = warehouse.table("month_zone_changes")
    ledger = warehouse.table("mart_trip_totals")
    _sync_ledger_with_mart(warehouse, ledger, mart, bronze)
    new_rows, watermark_props = get_rows_since_watermark(warehouse, ledger, bronze)
    if mart.exists() and not watermark_props:
        return

    def log_changes(updated_df: DataFrame, previous_df: DataFrame) -> None:
        entries = _build_change_log(updated_df, previous_df).select(
            F.lit(run_no).alias("run_no"), "*"
        )
        change_log.overwrite_partitions(entries)

    def update_mart(added: DataFrame, removed: DataFrame) -> None:
        group_keys = month_label("pickup_at").alias("year_month"), "pickup_location_id"
        apply_subtotal_deltas(
            mart,
            compute_subtotal_deltas(added, removed, *group_keys),
            log_changes,
            **watermark_props,
        )

    merge_trip_totals(warehouse, ledger, new_rows, update_mart, **watermark_props)


def _sync_ledger_with_mart(
    warehouse: Warehouse, ledger: Table, mart: Table, bronze: DataFrame | None
) -> None:
    mart.recover()
    ledger.recover()
    if (watermark_props := mart.properties()) != ledger.properties():
        mart_watermark = timestamp_ntz_lit(
            datetime.fromisoformat(watermark_props["merged_through"])
        )
        missing_rows, _ = get_rows_since_watermark(warehouse, ledger, bronze)
        missing_rows = missing_rows.filter(F.col("_ingested_at") <= mart_watermark)
        merge_trip_totals(warehouse, ledger, missing_rows, None, **watermark_props)


def _build_change_log(updated_df: DataFrame, previous_df: DataFrame) -> DataFrame:
    before_df = previous_df.select(*_GROUP_KEYS, F.struct(*_MEASURES).alias("before"))
    return (
        join_null_safe(updated_df, before_df, _GROUP_KEYS, "left")
        .filter(~F.struct(*_MEASURES).eqNullSafe(F.col("before")))
        .selectExpr(
            *_GROUP_KEYS,
            "if(before IS NULL, 'insert', 'update') AS change_kind",
            *_MEASURES,
        )
    )
