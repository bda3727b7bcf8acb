"""Load the trip fact table. When `bronze` is None, the warehouse's bronze layer is read."""

from __future__ import annotations

import logging
from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.functions.times import timestamp_ntz_lit
from tripmart.models.fact import fact_from_bronze, trip_fact
from tripmart.models.staging import clean_trips
from tripmart.operators.changes import upsert
from tripmart.plans.corrections import merge_with_corrections
from tripmart.quality.suite import build_primary_key_checks, run_suite
from tripmart.sources.bronze import Bronze
from tripmart.sources.table import Table
from tripmart.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


def refresh_fact(
    warehouse: Warehouse,
    bronze: DataFrame | None = None,
    *,
    full_refresh: bool = False,
    extra_charges: Mapping[str, str] | None = None,
) -> None:
    """Run `store_fact`, then enforce primary key checks on the written partitions."""
    written_partitions = store_fact(
        warehouse, bronze, full_refresh=full_refresh, extra_charges=extra_charges
    )
    written_df = warehouse.table("trip_fact").read(written_partitions)
    run_suite(
        warehouse, build_primary_key_checks("trip_fact"), trip_fact=written_df
    ).enforce()


def store_fact(
    warehouse: Warehouse,
    bronze: DataFrame | None = None,
    *,
    full_refresh: bool = False,
    extra_charges: Mapping[str, str] | None = None,
    calendar: DataFrame | None = None,
) -> list[str]:
    """Merge recent bronze trips into the fact table and return the written partitions.

    The cutoff is the latest stored pickup time minus the lookback window. Older late-arriving trips
    are intentionally skipped and need `merge_new_loads` or a full refresh. If the period has been
    extended since the last run, all of bronze is merged. Settings are persisted for later runs.

    Args:
        full_refresh: Rebuild from all of bronze instead, overwriting the existing table.
        extra_charges: Columns to add to the model. Null for existing rows that are not merged.
        calendar: Date dimension. Trips on dates missing from it are excluded.
    """
    table = warehouse.table("trip_fact")
    settings = warehouse.settings
    warehouse.store_settings(rebuilding=full_refresh)
    table.recover()
    source = Bronze(warehouse, bronze)
    stored_period = table.properties().get("period", settings.period)
    if (
        not full_refresh
        and stored_period == settings.period
        and (latest_pickup := _get_latest_pickup(table))
    ):
        since = latest_pickup - settings.lookback
        bronze = source.picked_up(since, settings.period_end)
    else:
        since, bronze = None, source.rows()
    clean_df = clean_trips(bronze, settings, extra_charges=extra_charges, in_order=True)
    fact_df = trip_fact(clean_df, calendar)
    if full_refresh:
        table.replace(fact_df, in_order=True, period=settings.period)
        return table.partitions()
    if stored_period[0] < settings.period[0] or stored_period[1] > settings.period[1]:
        raise ValueError(f"the fact still covers {stored_period}; rebuild to narrow it")
    return merge_with_corrections(
        warehouse, fact_df, since=since, period=settings.period
    )


def merge_new_loads(
    warehouse: Warehouse, bronze: DataFrame | None, run_no: int
) -> None:
    """Upsert the bronze rows ingested since the last run, regardless of pickup time.

    Each trip records the first and last run that contained a valid row for it. The watermark is
    committed together with the rows, so reruns and restarts are idempotent.
    """
    table = warehouse.table("trip_fact")
    new_rows, watermark_props = get_rows_since_watermark(warehouse, table, bronze)
    if table.exists() and not watermark_props:
        log.info("no new bronze rows for %s", table.name)
        return
    run_columns = dict.fromkeys(("first_run", "last_run"), F.lit(run_no))
    changes = fact_from_bronze(new_rows, warehouse.settings, in_order=True).withColumns(
        run_columns
    )
    merge_with_corrections(
        warehouse, changes, upsert(preserve=["first_run"]), **watermark_props
    )


def get_rows_since_watermark(
    warehouse: Warehouse, table: Table, bronze: DataFrame | None
) -> tuple[DataFrame, dict]:
    """Return the bronze rows after the table's watermark, and the properties that advance it.

    The properties are empty if there are no new rows. The rows are bounded by the new watermark,
    so a concurrent load is left entirely for the next run.
    """
    table.recover()
    source = Bronze(warehouse, bronze)
    watermark = table.properties().get("merged_through")
    bronze = (
        source.loaded_after(datetime.fromisoformat(watermark))
        if watermark
        else source.rows()
    )
    new_watermark = bronze.agg(F.max("_ingested_at")).first()[0]
    if new_watermark is None:
        return bronze.limit(0), {}
    new_rows = bronze.filter(F.col("_ingested_at") <= timestamp_ntz_lit(new_watermark))
    return new_rows, {"merged_through": new_watermark.isoformat()}


def _get_latest_pickup(table: Table) -> datetime | None:
    """Return the latest pickup time from the last non-empty partition, avoiding a full scan."""
    for partition in reversed(table.partitions() if table.exists() else []):
        if latest_pickup := table.read([partition]).agg(F.max("pickup_at")).first()[0]:
            return latest_pickup
    return None
