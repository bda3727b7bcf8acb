"""Collect the failing rows of all warehouse data quality checks in a common schema."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmart.models.staging import clean_trips
from tripmart.operators.joins import broadcast_if_small
from tripmart.quality.checks import Check, Report
from tripmart.quality.suite import (
    ALL_CHECKS,
    read_models,
    run_suite,
    build_clean_trips_for_checks,
)
from tripmart.sources.bronze import Bronze
from tripmart.sources.schemas import LINEAGE_COLUMNS, create_empty_df
from tripmart.sources.scratch import Scratch
from tripmart.sources.warehouse import Warehouse

_FAILURE_SCHEMA = """test_kind string, target string, severity string, row_key string, sub_key string,
    missing_value string, amount double, trip_id string, pickup_at timestamp_ntz"""

_LINEAGE_MODELS = ("clean_trips", "trip_fact")
# (row_key, sub_key) expressions per model. Other models use the checked column as the row key.
_ROW_KEYS = {
    **dict.fromkeys((*_LINEAGE_MODELS, "trip_history"), ("trip_id", "NULL")),
    "revenue_by_zone": ("borough", "zone_name"),
}
_AMOUNT_COLUMN_BY_KIND = {
    "negative_total": "total_amount",
    "tip_without_card": "tip_amount",
}


def store_failures(
    warehouse: Warehouse,
    selected_checks: Sequence[Check] = ALL_CHECKS,
    bronze: DataFrame | None = None,
) -> Report:
    """Run checks against the current warehouse and replace their rows in `test_failures`.

    Writes one row per counted violation. Trip violations include the load lineage of the cleaned
    trip. Failing rows are queried only for checks with violations. Raises if a model is missing.
    """
    table = warehouse.table("test_failures")
    bronze_df = Bronze(warehouse, bronze).rows()
    models = read_models(
        warehouse,
        selected_checks,
        clean_trips=build_clean_trips_for_checks(warehouse, bronze_df),
    )
    report = run_suite(warehouse, selected_checks, **models)
    failure_dfs = (
        _build_failure_rows(outcome.check, models)
        for outcome in report.outcomes
        if outcome.violations
    )
    table.recover()
    with Scratch() as scratch:
        failures = reduce(
            DataFrame.union,
            failure_dfs,
            create_empty_df(warehouse.spark, _FAILURE_SCHEMA),
        )
        output_df = _with_lineage(scratch.store(failures), bronze_df, warehouse)
        if table.exists():
            output_df = output_df.unionByName(
                table.read().filter(~_matches_checks(selected_checks))
            )
        table.replace(output_df)
    return report


def read_failures(
    warehouse: Warehouse, selected_checks: Sequence[Check] = ALL_CHECKS
) -> DataFrame:
    """Return the rows that `store_failures` last wrote for the selected checks."""
    return warehouse.read("test_failures").filter(_matches_checks(selected_checks))


def _matches_checks(selected_checks: Sequence[Check]) -> Column:
    check_names = [f"{check.kind} {check.target}" for check in selected_checks]
    return F.concat_ws(" ", "test_kind", "target").isin(check_names)


def _build_failure_rows(check: Check, models: Mapping[str, DataFrame]) -> DataFrame:
    model = check.models[0]
    column = check.target.partition(".")[2] or "summary"
    row_key, sub_key = _ROW_KEYS.get(model, (column, "NULL"))
    return check.violating_rows(models).selectExpr(
        *(f"'{value}'" for value in (check.kind, check.target, check.severity)),
        f"string({row_key})",
        f"string({sub_key})",
        f"string({column if check.kind == 'relationship' else 'NULL'})",
        _AMOUNT_COLUMN_BY_KIND.get(check.kind, "NULL"),
        *(("trip_id", "pickup_at") if model in _LINEAGE_MODELS else ("NULL", "NULL")),
    )


def _with_lineage(
    failures: DataFrame, bronze: DataFrame, warehouse: Warehouse
) -> DataFrame:
    """Add lineage columns, re-cleaning only bronze rows that match a failing trip's pickup time."""
    pickup_times = broadcast_if_small(
        failures.select(F.col("pickup_at").alias("tpep_pickup_datetime"))
    )
    candidates = bronze.join(pickup_times, "tpep_pickup_datetime", "left_semi")
    lineage = clean_trips(candidates, warehouse.settings, needed=LINEAGE_COLUMNS)
    lineage = lineage.select("trip_id", "_source_file", "_ingested_at")
    return failures.join(lineage, "trip_id", "left").drop("trip_id", "pickup_at")
