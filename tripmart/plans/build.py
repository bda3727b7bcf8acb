"""Build and test the silver and gold models in dependency order."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame

from tripmart.functions.times import utc_now
from tripmart.models import dimensions, marts, staging
from tripmart.parallel import run_in_parallel
from tripmart.plans.bronze import ingest_raw
from tripmart.plans.fact import store_fact
from tripmart.plans.history import capture_history
from tripmart.quality.checks import Check, Report, get_required_models, reconciliation
from tripmart.quality.suite import (
    ALL_CHECKS,
    COMPLETE_MARTS,
    foreign_key_check,
    run_suite,
    select_checks,
    build_clean_trips_for_checks,
)
from tripmart.sources.bronze import DELIVERY_FOLDER, Bronze
from tripmart.sources.catalog import Catalog
from tripmart.sources.raw import MONTH_FOLDER, land_extracts
from tripmart.sources.schemas import SOURCE_COLUMNS
from tripmart.sources.scratch import Scratch
from tripmart.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

OK, FAILED, SKIPPED = "ok", "failed", "skipped"

# Models derived from stored tables: model name -> (transformation, input tables).
_DERIVED_MODELS = {
    "dim_zone": (dimensions.dim_zone, ["zone_lookup"]),
    "dim_payment_type": (dimensions.dim_payment_type, ["payment_lookup"]),
    "trips_by_month": (marts.trips_by_month, ["trip_fact"]),
    "trips_by_vendor": (marts.trips_by_vendor, ["trip_fact"]),
    "revenue_by_zone": (marts.revenue_by_zone, ["trip_fact", "dim_zone"]),
    "revenue_by_payment": (marts.revenue_by_payment, ["trip_fact", "dim_payment_type"]),
    "ingestion_quality": (marts.ingestion_quality, ["rejected_trips", "trip_fact"]),
}
_MODEL_DEPENDENCIES = {name: inputs for name, (_, inputs) in _DERIVED_MODELS.items()}
_MODEL_DEPENDENCIES["trip_fact"] = ["clean_trips", "dim_date"]

_STAGING_SOURCE_COLUMNS = [name for name in SOURCE_COLUMNS if name != "airport_fee"]

# Models in each stage depend only on models in earlier stages.
STAGES = (
    ("dim_date", "dim_zone", "dim_payment_type", "clean_trips", "rejected_trips"),
    ("trip_fact",),
    tuple(marts.REPORT_ORDER),
)


@dataclass(frozen=True)
class Sources:
    """Input DataFrames for a build. If `bronze` is None, the warehouse's bronze layer is read."""

    bronze: DataFrame | None
    zone_lookup: DataFrame
    payment_lookup: DataFrame


@dataclass(frozen=True)
class BuildResult:
    """Each model's status and final row count (None if never built), plus the check report."""

    status: dict[str, str]
    row_counts: dict[str, int | None]
    report: Report


def rebuild_model(warehouse: Warehouse, name: str) -> None:
    """Rebuild a lookup dimension or a mart from its stored input tables."""
    transform, inputs = _DERIVED_MODELS[name]
    warehouse.table(name).replace(transform(*map(warehouse.read, inputs)))


def refresh_marts(warehouse: Warehouse) -> Report:
    """Rebuild existing marts after the fact table changes, and reconcile them against it."""
    existing_marts = [
        name for name in marts.REPORT_ORDER if warehouse.table(name).exists()
    ]
    run_in_parallel(
        warehouse.spark,
        *(partial(rebuild_model, warehouse, name) for name in existing_marts),
    )
    complete_marts = [name for name in COMPLETE_MARTS if name in existing_marts]
    return run_suite(
        warehouse, [reconciliation("marts", "trip_fact", complete_marts, "trip_count")]
    )


def build_dimension(warehouse: Warehouse, name: str, lookup: DataFrame) -> None:
    """Write a lookup table to bronze and rebuild "dim_zone" or "dim_payment_type" from it."""
    (bronze_name,) = _MODEL_DEPENDENCIES[name]
    warehouse.table(bronze_name).replace(lookup)
    rebuild_model(warehouse, name)


def build_warehouse(
    warehouse: Warehouse, sources: Sources, *, full_refresh: bool = False
) -> BuildResult:
    """Build and validate each model before building its downstream models.

    A model fails if any of its "error" checks has violations; its new data is not rolled back.
    Its downstream models are skipped and keep their existing data. The fact table is merged
    incrementally unless `full_refresh` is set.
    """
    warehouse.store_settings(rebuilding=full_refresh)
    status, report = {}, Report((), {})
    for stage in STAGES:
        failed_or_skipped = {
            name for name, model_status in status.items() if model_status != OK
        }
        ready = [
            name
            for name in stage
            if failed_or_skipped.isdisjoint(_MODEL_DEPENDENCIES.get(name, ()))
        ]
        _build_stage(warehouse, sources, ready, full_refresh)
        report += run_tests(warehouse, select_checks(ready), sources.bronze)
        failed = {model for result in report.errors for model in result.check.models}
        for name in stage:
            status[name] = (
                SKIPPED if name not in ready else FAILED if name in failed else OK
            )
            log.info("%s: %s", name, status[name])

    row_counts = {name: report.row_counts.get(name) for name in status}
    for name in row_counts.keys() - report.row_counts.keys():
        skipped_table = warehouse.table(name)
        skipped_table.recover()
        if skipped_table.exists():
            row_counts[name] = skipped_table.read().count()
    _log_outcome(report)
    return BuildResult(status, row_counts, report)


def build_models(
    warehouse: Warehouse, sources: Sources, *, full_refresh: bool = False
) -> Report:
    """Build all models, then check that the date dimension, fact table and marts are consistent.

    Failed checks do not affect the data. The warehouse settings are persisted, so later builds
    default to the same period.
    """
    warehouse.store_settings(rebuilding=full_refresh)
    for stage in STAGES:
        _build_stage(warehouse, sources, stage, full_refresh)
    consistency_checks = [
        foreign_key_check("pickup_date_id"),
        *select_checks(kinds=["reconciliation"]),
    ]
    return run_suite(warehouse, consistency_checks)


def run_tests(
    warehouse: Warehouse, checks: Sequence[Check], bronze: DataFrame | None = None
) -> Report:
    """Run the given checks, materializing the staging view once if any of them reads it."""
    if "clean_trips" not in get_required_models(checks):
        return run_suite(warehouse, checks)
    with Scratch() as scratch:
        clean_df = scratch.store(
            build_clean_trips_for_checks(warehouse, Bronze(warehouse, bronze).rows())
        )
        return run_suite(warehouse, checks, clean_trips=clean_df)


def build_then_test(
    warehouse: Warehouse,
    sources: Sources,
    captured_at: datetime,
    *,
    full_refresh: bool = True,
) -> Report:
    """Build all models, capture history and run all checks. Failures do not affect the data."""
    warehouse.store_settings(rebuilding=full_refresh)
    *silver_stages, gold_stage = STAGES
    for stage in silver_stages:
        _build_stage(warehouse, sources, stage, full_refresh)
    run_in_parallel(
        warehouse.spark,
        partial(_build_stage, warehouse, sources, gold_stage, full_refresh),
        partial(capture_history, warehouse, captured_at),
    )
    if full_refresh:
        # The rebuilt fact table matches the staging view row for row, so check it instead.
        report = run_suite(warehouse, clean_trips=warehouse.read("trip_fact"))
    else:
        report = run_tests(warehouse, ALL_CHECKS, sources.bronze)
    warehouse.table("test_results").replace(
        report.to_frame(warehouse.spark).coalesce(1)
    )
    _log_outcome(report)
    return report


def run_raw_to_gold(
    warehouse: Warehouse,
    extracts: DataFrame,
    zone_lookup: DataFrame,
    payment_lookup: DataFrame,
    started_at: datetime | None = None,
    *,
    full_refresh: bool = True,
) -> Report:
    """Land the extracts, append them to bronze, and run `build_then_test`.

    Safe to rerun after an interruption: duplicates appended to bronze are removed in staging.
    """
    started_at = started_at or utc_now()
    land_extracts(extracts, warehouse.raw.path)
    ingest_raw(warehouse, started_at)
    sources = Sources(None, zone_lookup, payment_lookup)
    return build_then_test(warehouse, sources, started_at, full_refresh=full_refresh)


def publish_to_catalog(warehouse: Warehouse, prefix: str = "") -> None:
    """Register the stored tables and the `clean_trips` view in the catalog by layer and name."""
    catalog = Catalog(warehouse, prefix)
    published = catalog.publish_tables()
    columns = ", ".join([*_STAGING_SOURCE_COLUMNS, "_ingested_at"])
    source_queries = [
        f"SELECT {columns}, {partition_col} AS _source_file FROM {name}"
        for table, partition_col in (
            ("trips", MONTH_FOLDER),
            ("streamed_trips", DELIVERY_FOLDER),
        )
        if (name := catalog.name("bronze", table)) in published
    ]
    if source_queries:
        bronze_sql = f"({' UNION ALL '.join(source_queries)})"
        if (withdrawn_table := catalog.name("bronze", "withdrawn_loads")) in published:
            bronze_sql += (
                f" ANTI JOIN {withdrawn_table} USING (_ingested_at, _source_file)"
            )
        view_sql = staging.clean_trips_view_sql(bronze_sql, warehouse.settings)
        catalog.publish_view("silver", "clean_trips", view_sql)


def _build_stage(
    warehouse: Warehouse, sources: Sources, names: list[str], full_refresh: bool
) -> None:
    tasks = (
        partial(_build_model, warehouse, sources, name, full_refresh) for name in names
    )
    run_in_parallel(warehouse.spark, *tasks)


def _build_model(
    warehouse: Warehouse, sources: Sources, name: str, full_refresh: bool
) -> None:
    settings = warehouse.settings
    match name:
        case "clean_trips":
            log.debug("clean_trips is a view over bronze, and has nothing to store")
        case "dim_date":
            warehouse.table(name).replace(
                dimensions.dim_date(warehouse.spark, settings)
            )
        case "dim_zone":
            build_dimension(warehouse, name, sources.zone_lookup)
        case "dim_payment_type":
            build_dimension(warehouse, name, sources.payment_lookup)
        case "rejected_trips":
            bronze = Bronze(warehouse, sources.bronze).rows()
            warehouse.table(name).replace(staging.rejected_trips(bronze, settings))
        case "trip_fact":
            calendar = warehouse.read("dim_date")
            store_fact(
                warehouse, sources.bronze, full_refresh=full_refresh, calendar=calendar
            )
        case _:
            rebuild_model(warehouse, name)


def _log_outcome(report: Report) -> None:
    if report.failed:
        log.error(
            "run failed: errors in %d of %d tests",
            len(report.errors),
            len(report.outcomes),
        )
    else:
        log.info("run passed: no error in %d tests", len(report.outcomes))
