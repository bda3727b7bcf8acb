"""Capture SCD Type 2 history of trip amounts and payment types."""

from __future__ import annotations

import logging
from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.functions.times import timestamp_ntz_lit
from tripmart.operators.versions import (
    scd2_merge_rule,
    find_changed_partitions,
    find_changed_rows,
    open_versions,
)
from tripmart.quality.suite import run_suite, select_checks
from tripmart.sources.table import Table
from tripmart.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

# A change in any tracked column creates a new version. `pickup_at` is stored but not compared.
TRACKED = ("fare_amount", "total_amount", "payment_type_id")
CAPTURED = ("trip_id", *TRACKED, "pickup_at")


def capture_history(
    warehouse: Warehouse,
    captured_at: datetime,
    day: date | None = None,
    fact: DataFrame | None = None,
    *,
    in_order: bool = False,
) -> None:
    """Insert a version for each new or changed trip, closing any version it supersedes.

    Trips missing from the snapshot stay current. Only partitions with changes are rewritten.

    Args:
        captured_at: End time of the old versions and start time of the new ones. Must be later
            than the last capture, except that a rerun with the same time and day is skipped.
        day: Capture only the trips picked up on this day.
        fact: The trips to capture. Defaults to the stored fact table.
        in_order: Whether `fact` is range-partitioned by pickup time, as the stored table is. If
            so, trips in partitions not yet in the history table are written without a shuffle.
    """
    history = warehouse.table("trip_history")
    history.recover()
    capture_props = {
        "captured_at": captured_at.isoformat(),
        "day": day and day.isoformat(),
    }
    previous_props = history.properties()
    if previous_props == capture_props:
        log.info("history was already captured at %s", captured_at)
        return
    if (
        previous_props
        and datetime.fromisoformat(previous_props["captured_at"]) >= captured_at
    ):
        raise ValueError(
            f"a capture must be later than the last one, at {previous_props['captured_at']}"
        )

    partitions = [warehouse.partition_of(day)] if day else None
    partition_expr = F.expr(history.layout.expression)
    if fact is None:
        fact_table = warehouse.table("trip_fact")
        if history.exists() and not day:
            changed_partitions = find_changed_partitions(
                fact_table.read(), history.read(), ["trip_id", *TRACKED], partition_expr
            )
            partitions = fact_table.partitions_of(changed_partitions.toDF("pickup_at"))
        fact, in_order = fact_table.read(partitions), True
    if day:
        fact = fact.filter(F.col("pickup_date_id") == day)
    snapshot = fact.select(*CAPTURED)
    valid_from = timestamp_ntz_lit(captured_at)
    existing_versions = (
        history.read(partitions)
        if history.exists()
        else open_versions(snapshot, valid_from).limit(0)
    )
    is_new_partition = ~history.has_partition() if in_order else F.lit(False)
    changed_rows = find_changed_rows(
        snapshot.filter(~is_new_partition),
        existing_versions,
        ["trip_id"],
        TRACKED,
        partition_expr,
    )
    changed_rows = changed_rows.union(snapshot.filter(is_new_partition))
    record_versions(
        warehouse,
        history,
        open_versions(changed_rows, valid_from),
        in_order=True,
        **capture_props,
    )


def record_versions(
    warehouse: Warehouse,
    history: Table,
    versions: DataFrame,
    *,
    in_order: bool = False,
    **properties,
) -> None:
    """Merge newer versions into a history table, aborting if a trip would have two current ones.

    Only trips with a newer version are merged and validated.
    """

    def validate_versions(merged_df: DataFrame, _previous_df: DataFrame) -> None:
        run_suite(
            warehouse, select_checks(["trip_history"]), trip_history=merged_df
        ).enforce()

    rule = scd2_merge_rule(TRACKED)
    history.merge(
        versions, ["trip_id"], rule, validate_versions, in_order=in_order, **properties
    )
