"""Storage locations and layouts of the warehouse tables."""

from __future__ import annotations

from dataclasses import dataclass, replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tripmart.settings import DEFAULT_SETTINGS, Settings
from tripmart.sources.files import Location
from tripmart.sources.scratch import Scratch, create_scratch_folder
from tripmart.sources.table import Layout, Table


@dataclass(frozen=True)
class _PickupPartitioning:
    """Partitioning by pickup time at the configured grain.

    Pickup time is part of the trip key, so a trip never changes partition and a merge searches only
    one. Daily partitions use the table's own `day_column`, so filters on it prune partitions.
    """

    column: str = "pickup_at"
    day_column: str = "pickup_day"

    def at(self, grain: str) -> Layout:
        date_expr = f"CAST({self.column} AS DATE)"
        if grain == "day":
            return Layout(self.day_column, date_expr, (self.column,), rebalance=True)
        return Layout(
            "pickup_month",
            f"trunc({date_expr}, 'month')",
            (self.column,),
            rebalance=True,
        )


_DEFAULT_LAYOUT = Layout()
# For small subsets of bronze, which would otherwise produce one tiny file per input split.
_REBALANCED_LAYOUT = Layout(rebalance=True)
# One partition per batch, so a retried batch overwrites its rows instead of duplicating them.
_BATCH_LAYOUT = Layout("batch", "batch_id")
_REBALANCED_BATCH_LAYOUT = Layout("batch", "batch_id", rebalance=True)

LAYERS = {
    "bronze": {
        "trips": Layout("load_day", "CAST(_ingested_at AS DATE)"),
        "load_days": Layout("load_day", "CAST(_ingested_at AS DATE)"),
        "withdrawn_loads": _REBALANCED_LAYOUT,
        # Hash the path: it may be too long for a directory name or differ from another only in case.
        "trips_by_file": Layout("source", "md5(_source_file)"),
        "distinct_trips": _PickupPartitioning("tpep_pickup_datetime"),
        "zone_lookup": _DEFAULT_LAYOUT,
        "payment_lookup": _DEFAULT_LAYOUT,
        "zone_editions": _DEFAULT_LAYOUT,
        "zone_invalid_lines": _DEFAULT_LAYOUT,
    },
    "silver": {
        "dim_date": _DEFAULT_LAYOUT,
        "dim_zone": _DEFAULT_LAYOUT,
        "dim_payment_type": _DEFAULT_LAYOUT,
        "rejected_trips": _REBALANCED_LAYOUT,
        "quarantined_trips": _REBALANCED_LAYOUT,
        "trip_fact": _PickupPartitioning(day_column="pickup_date_id"),
        "trip_history": _PickupPartitioning(),
        "applied_corrections": _REBALANCED_BATCH_LAYOUT,
        "live_trip_fact": _PickupPartitioning(day_column="pickup_date_id"),
        "live_rejected_trips": _REBALANCED_BATCH_LAYOUT,
        "live_trip_history": _PickupPartitioning(),
        "latest_load_states": _REBALANCED_LAYOUT,
        "live_trip_totals": _PickupPartitioning(),
        "mart_trip_totals": _PickupPartitioning(),
        "on_time_trips": _BATCH_LAYOUT,
        "late_trips": _REBALANCED_BATCH_LAYOUT,
        "recent_trips": _REBALANCED_LAYOUT,
        "spell_trips": _PickupPartitioning(),
    },
    "gold": {
        "trips_by_month": _DEFAULT_LAYOUT,
        "trips_by_vendor": _DEFAULT_LAYOUT,
        "revenue_by_zone": _DEFAULT_LAYOUT,
        "revenue_by_payment": _DEFAULT_LAYOUT,
        "ingestion_quality": _DEFAULT_LAYOUT,
        "month_zone_revenue": Layout("month", "year_month"),
        "month_zone_changes": Layout("run", "run_no"),
        "hourly_zone_revenue": _PickupPartitioning("hour_start"),
        "quality_monitor": _DEFAULT_LAYOUT,
        "zone_day_spells": _PickupPartitioning("first_pickup"),
        "file_sketches": _DEFAULT_LAYOUT,
        "test_results": _DEFAULT_LAYOUT,
        "test_failures": _REBALANCED_LAYOUT,
    },
}
_PICKUP_PARTITIONED_TABLES = [
    name
    for layouts in LAYERS.values()
    for name, layout in layouts.items()
    if isinstance(layout, _PickupPartitioning)
]


class Warehouse:
    """A root directory containing a raw zone and the bronze, silver and gold layers.

    The root path is all a new process needs to open the warehouse. If `settings` is omitted, the
    settings saved by the last build are used, falling back to the defaults.
    """

    def __init__(
        self, spark: SparkSession, root: str, settings: Settings | None = None
    ):
        self.spark = spark
        self.root = Location(spark, root)
        self.raw = self.root / "raw"
        self._settings_file = self.root / "_settings.json"
        self.settings = settings or self._stored_settings() or DEFAULT_SETTINGS

    @classmethod
    def temporary(
        cls, spark: SparkSession, settings: Settings = DEFAULT_SETTINGS
    ) -> Warehouse:
        """Create an empty warehouse on shared storage that lasts until the application ends."""
        return cls(spark, create_scratch_folder(spark, "warehouse").path, settings)

    def with_settings(self, **overrides) -> Warehouse:
        """Return a copy with the non-None setting overrides applied, without persisting them."""
        provided_overrides = {
            name: value for name, value in overrides.items() if value is not None
        }
        return type(self)(
            self.spark, self.root.path, replace(self.settings, **provided_overrides)
        )

    def store_settings(self, rebuilding: bool = False) -> None:
        """Persist the current settings for later runs.

        Only a job that is `rebuilding` the tables may narrow the period. Changing the grain
        repartitions every pickup-partitioned table without changing its rows.
        """
        stored_settings = self._stored_settings()
        if stored_settings == self.settings:
            return
        if (
            stored_settings
            and not rebuilding
            and not self.settings.covers(stored_settings)
        ):
            raise ValueError(
                f"the period must include {stored_settings.period}; rebuild to narrow it"
            )
        for table in map(self.table, _PICKUP_PARTITIONED_TABLES):
            if table.exists() and table.partitioned_by() != table.layout.partition:
                table.recover()
                table.replace(table.read(), **table.properties())
        self._settings_file.write_text(self.settings.to_json())

    def _stored_settings(self) -> Settings | None:
        if not self._settings_file.exists():
            return None
        return Settings.from_json(self._settings_file.read_text())

    def table(self, name: str) -> Table:
        """Return the named table from `LAYERS`, whether or not it has been built yet."""
        for layer, layouts in LAYERS.items():
            if layout := layouts.get(name):
                if isinstance(layout, _PickupPartitioning):
                    layout = layout.at(self.settings.partition_grain)
                return Table(self.root / layer, name, layout)
        raise ValueError(f"the warehouse has no table named {name!r}")

    def read(self, name: str) -> DataFrame:
        """Read all rows of the named table."""
        return self.table(name).read()

    def scratch(self) -> Scratch:
        """Return scratch space under the root, so intermediate results need no other shared path."""
        return Scratch(self.root / "_scratch")

    def partition_of(self, pickup_date: date) -> str:
        """Return the partition value for a pickup date."""
        partition_start = (
            pickup_date.replace(day=1)
            if self.settings.partition_grain == "month"
            else pickup_date
        )
        return partition_start.isoformat()
