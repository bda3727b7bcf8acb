"""Data quality check suite for the warehouse."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame

from tripmart.models.staging import clean_trips
from tripmart.quality import checks
from tripmart.quality.checks import WARN, Check, Report
from tripmart.sources.schemas import CARD_PAYMENT
from tripmart.sources.warehouse import Warehouse

INVALID_TIME_ORDER = "dropoff_at <= pickup_at"
IS_OPEN_VERSION = "valid_to IS NULL"

# Refunds and occasional non-card tips are expected, so these only warn and never block a build.
WARNING_CONDITIONS = {
    "negative_total": "total_amount < 0",
    "tip_without_card": f"tip_amount > 0 AND payment_type_id <> {CARD_PAYMENT}",
}

PRIMARY_KEYS = {
    "clean_trips": "trip_id",
    "trip_fact": "trip_id",
    "dim_date": "date_id",
    "dim_zone": "zone_id",
    "dim_payment_type": "payment_type_id",
    "trips_by_month": "year_month",
    "trips_by_vendor": "vendor_id",
    "revenue_by_payment": "payment_type_description",
    "ingestion_quality": "reject_reason",
}

_REQUIRED_TRIP_COLUMNS = (
    "pickup_location_id",
    "dropoff_location_id",
    "pickup_at",
    "dropoff_at",
    "total_amount",
)
REQUIRED_COLUMNS = {
    "clean_trips": _REQUIRED_TRIP_COLUMNS,
    "trip_fact": (*_REQUIRED_TRIP_COLUMNS, "pickup_date_id", "payment_type_id"),
    "revenue_by_zone": ("borough", "zone_name"),
}

# Maps each foreign key of the fact table to the dimension whose primary key it references.
FOREIGN_KEYS = {
    "pickup_date_id": "dim_date",
    "pickup_location_id": "dim_zone",
    "dropoff_location_id": "dim_zone",
    "payment_type_id": "dim_payment_type",
}

# These marts have no dimension joins, so they must account for every trip.
COMPLETE_MARTS = ("trips_by_month", "trips_by_vendor")


def build_primary_key_checks(model: str) -> list[Check]:
    """Build the not-null and uniqueness checks for a model's primary key."""
    return [
        checks.not_null(model, PRIMARY_KEYS[model]),
        checks.unique(model, PRIMARY_KEYS[model]),
    ]


def foreign_key_check(column: str) -> Check:
    """Build the referential integrity check for a foreign key of the fact table."""
    dimension = FOREIGN_KEYS[column]
    return checks.relationship("trip_fact", column, dimension, PRIMARY_KEYS[dimension])


ALL_CHECKS = (
    *(check for model in PRIMARY_KEYS for check in build_primary_key_checks(model)),
    *(
        checks.not_null(model, column)
        for model, columns in REQUIRED_COLUMNS.items()
        for column in columns
    ),
    *map(foreign_key_check, FOREIGN_KEYS),
    checks.expect_no_rows("time_order", "trip_fact", INVALID_TIME_ORDER),
    *(
        checks.expect_no_rows(kind, "trip_fact", condition, WARN)
        for kind, condition in WARNING_CONDITIONS.items()
    ),
    checks.unique_combination("revenue_by_zone", ["borough", "zone_name"]),
    checks.reconciliation("marts", "trip_fact", COMPLETE_MARTS, "trip_count"),
    checks.expect_no_duplicates(
        "single_current", "trip_history", "trip_history", "trip_id", IS_OPEN_VERSION
    ),
)
KINDS = tuple(dict.fromkeys(check.kind for check in ALL_CHECKS))


def select_checks(
    models: Collection[str] | None = None, kinds: Collection[str] | None = None
) -> list[Check]:
    """Return all checks, optionally filtered by model, kind or both."""
    if unknown_kinds := set(kinds or ()) - set(KINDS):
        raise ValueError(f"no tests of kind {sorted(unknown_kinds)}; there are {KINDS}")
    return [
        check
        for check in ALL_CHECKS
        if (models is None or set(check.models) <= set(models))
        and (kinds is None or check.kind in kinds)
    ]


def build_clean_trips_for_checks(warehouse: Warehouse, bronze: DataFrame) -> DataFrame:
    """Recompute the staging view with only the columns that its checks need."""
    return clean_trips(
        bronze, warehouse.settings, needed=REQUIRED_COLUMNS["clean_trips"]
    )


def read_models(
    warehouse: Warehouse, selected_checks: Collection[Check], **overrides: DataFrame
) -> dict[str, DataFrame]:
    """Read the models the checks require. `overrides` supplies views or replaces stored tables."""
    table_names = checks.get_required_models(selected_checks) - set(overrides)
    return {name: warehouse.read(name) for name in table_names} | overrides


def run_suite(
    warehouse: Warehouse,
    selected_checks: Collection[Check] = ALL_CHECKS,
    **overrides: DataFrame,
) -> Report:
    """Run checks on the models from `read_models`. Raises if a required table has not been built."""
    return checks.run_checks(
        selected_checks, read_models(warehouse, selected_checks, **overrides)
    )
