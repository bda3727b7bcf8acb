"""Readers and helpers that prepare job inputs from a data directory."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from functools import cached_property, partial
from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.functions.times import timestamp_ntz_lit
from tripmart.models.dimensions import dim_payment_type, dim_zone
from tripmart.models.fact import FACT_COLUMNS, fact_from_bronze
from tripmart.models.staging import TRIP_KEY, trip_id
from tripmart.parallel import run_in_parallel
from tripmart.plans.build import Sources
from tripmart.settings import DEFAULT_SETTINGS, Settings
from tripmart.sources.pruning import filter_with_file_pruning
from tripmart.sources.schemas import read_all_columns, read_input
from tripmart.sources.scratch import materialize
from tripmart.sources.warehouse import Warehouse

# Incremental jobs replay the year as three runs: mid-year, a quarter later, and at the end.
RUN_DATES = (date(2024, 7, 1), date(2024, 10, 1))

# Daily partitions offer no benefit for jobs that write their tables once, or whose updates arrive
# as fully republished months.
MONTHLY_PARTITION_SETTINGS = Settings(partition_grain="month")


class Inputs:
    """Lazy readers for the input tables in a data directory."""

    def __init__(self, spark: SparkSession, data_dir: str) -> None:
        self.spark = spark
        self.data_dir = data_dir

    def table(self, name: str) -> DataFrame:
        """Read an input table with its declared schema."""
        return read_input(self.spark, self.data_dir, name)

    @cached_property
    def bronze(self) -> DataFrame:
        return self.table("bronze_trips")

    @cached_property
    def whole_bronze(self) -> DataFrame:
        """The bronze table including columns added by schema evolution, for pass-through jobs."""
        return read_all_columns(self.spark, self.data_dir, "bronze_trips")

    @cached_property
    def deliveries_as_bronze(self) -> DataFrame:
        """Extracts with delivery time as `_ingested_at` and extract month as `_source_file`."""
        year_month = F.format_string("%04d-%02d", "extract_year", "extract_month")
        lineage_columns = {
            "_ingested_at": F.col("delivered_at"),
            "_source_file": year_month,
        }
        return self.table("trip_extracts").withColumns(lineage_columns)

    @cached_property
    def zones(self) -> DataFrame:
        return dim_zone(self.table("zone_lookup"))

    @cached_property
    def payments(self) -> DataFrame:
        return dim_payment_type(self.table("payment_lookup"))

    def fact(self, *columns: str) -> DataFrame:
        """Derive the given fact columns (default: all) from bronze without materializing them."""
        return fact_from_bronze(self.bronze, columns=columns or FACT_COLUMNS)

    def stored_fact(self, *columns: str) -> DataFrame:
        """Materialize the trip key and given columns for reuse, and return them with `trip_id`.

        `trip_id` is the widest column, so it is computed on read, only for the rows that need it.
        """
        return materialize(self.fact(*TRIP_KEY, *columns)).select(trip_id(), "*")

    def warehouse_with_fact(
        self, settings: Settings = DEFAULT_SETTINGS, **extra_tables: DataFrame
    ) -> Warehouse:
        """Create a temporary warehouse containing the full fact table and any extra tables."""
        warehouse = Warehouse.temporary(self.spark, settings)
        fact_df = fact_from_bronze(self.bronze, in_order=True)
        write_fact = partial(
            warehouse.table("trip_fact").replace, fact_df, in_order=True
        )
        extra_writes = (
            partial(warehouse.table(name).replace, df)
            for name, df in extra_tables.items()
        )
        run_in_parallel(self.spark, write_fact, *extra_writes)
        return warehouse

    def sources(self, bronze_df: DataFrame | None = None) -> Sources:
        """Return the source tables for a build; `bronze_df` overrides the full bronze table."""
        bronze_df = self.whole_bronze if bronze_df is None else bronze_df
        return Sources(
            bronze_df, self.table("zone_lookup"), self.table("payment_lookup")
        )


def get_cumulative_snapshots(
    df: DataFrame,
    cutoffs: Sequence[date] = RUN_DATES,
    time_column: str = "_ingested_at",
) -> list[DataFrame]:
    """Return a snapshot of the rows before each cutoff, followed by the full DataFrame."""
    return [
        *(
            df.filter(F.col(time_column) < timestamp_ntz_lit(cutoff))
            for cutoff in cutoffs
        ),
        df,
    ]


def split_by_load_time(
    bronze_df: DataFrame, cutoffs: Sequence[date] = RUN_DATES
) -> list[DataFrame]:
    """Split bronze rows into non-overlapping batches at the given ingestion time cutoffs."""
    return [
        filter_with_file_pruning(bronze_df, condition)
        for condition in _build_time_range_filters("_ingested_at", cutoffs)
    ]


def split_by_delivery_time(extracts_df: DataFrame) -> list[DataFrame]:
    """Split the extracts into two batches by delivery time at the mid-year cutoff."""
    return [
        extracts_df.filter(condition)
        for condition in _build_time_range_filters("delivered_at", RUN_DATES[:1])
    ]


def _build_time_range_filters(
    time_column: str, cutoffs: Sequence[date]
) -> list[Column]:
    cutoff_filters = [
        F.lit(False),
        *(F.col(time_column) < timestamp_ntz_lit(cutoff) for cutoff in cutoffs),
        F.lit(True),
    ]
    return [
        before_end & ~before_start
        for before_start, before_end in pairwise(cutoff_filters)
    ]
