"""Entry point for scheduled incremental warehouse runs."""

from __future__ import annotations

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tripmart.parallel import run_in_parallel
from tripmart.plans.build import rebuild_model
from tripmart.plans.corrections import apply_corrections
from tripmart.plans.fact import store_fact
from tripmart.plans.history import capture_history
from tripmart.quality.checks import Report
from tripmart.quality.suite import COMPLETE_MARTS, run_suite, select_checks
from tripmart.sources.warehouse import Warehouse


def run_cycle(
    spark: SparkSession,
    root: str,
    captured_at: datetime,
    corrections: DataFrame,
    bronze: DataFrame | None = None,
) -> Report:
    """Merge recent trips, correct them, rebuild the month and vendor marts, and capture history.

    Tables and settings are loaded from `root`. Pass every correction requested so far: those
    already applied are skipped, and those whose trip has not arrived are deferred to a later cycle.
    The report covers mart reconciliation and history checks; failures are non-blocking.
    """
    warehouse = Warehouse(spark, root)
    store_fact(warehouse, bronze)
    apply_corrections(warehouse, corrections)
    mart_tasks = (partial(rebuild_model, warehouse, name) for name in COMPLETE_MARTS)
    run_in_parallel(
        spark, *mart_tasks, partial(capture_history, warehouse, captured_at)
    )
    return run_suite(
        warehouse, select_checks(kinds=["reconciliation", "single_current"])
    )
