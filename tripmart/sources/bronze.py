"""Bronze layer access: appends, full reads and incremental reads."""

from __future__ import annotations

from datetime import date, datetime
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmart.functions.times import timestamp_ntz_lit
from tripmart.operators.joins import broadcast_if_small
from tripmart.sources.files import Location
from tripmart.sources.pruning import (
    build_file_range_predicate,
    filter_with_file_pruning,
)
from tripmart.sources.raw import MONTH_FOLDER
from tripmart.sources.schemas import INPUT_COLUMNS, LINEAGE_COLUMNS, to_ddl
from tripmart.sources.warehouse import Warehouse

STREAMED_COLUMNS = INPUT_COLUMNS["trip_extracts"] | LINEAGE_COLUMNS

# Files in the warehouse's bronze layer have random names, so cleaning uses only their folders: the
# month folder for landed files and the delivery folder for streamed files.
DELIVERY_FOLDER = "substring_index(_source_file, '/', 1)"


def append_to_bronze(warehouse: Warehouse, df: DataFrame) -> None:
    """Append rows with lineage columns and index each file's pickup dates in `load_days`.

    The index is written first because an orphaned entry only causes extra reads in a later run.
    """
    bronze_table = warehouse.table("trips")
    df = bronze_table.fit(df)
    pickup = "tpep_pickup_datetime" if "tpep_pickup_datetime" in df.columns else "NULL"
    index_df = df.selectExpr(
        *LINEAGE_COLUMNS, f"CAST({pickup} AS DATE) AS pickup_day"
    ).distinct()
    warehouse.table("load_days").append(index_df)
    bronze_table.append(df)


def get_stream_location(warehouse: Warehouse) -> Location:
    """Return the ingestion stream's sink location, which other streams can use as a source."""
    return warehouse.root / "bronze" / "streamed_trips"


def streamed_trips(warehouse: Warehouse) -> DataFrame:
    """Read the bronze rows committed by the ingestion stream."""
    reader = warehouse.spark.read.schema(to_ddl(STREAMED_COLUMNS))
    return reader.parquet(get_stream_location(warehouse).pattern)


class Bronze:
    """Reader for the warehouse's landed and streamed rows, or for `source_df` if provided.

    In both cases, loads withdrawn from the warehouse are excluded.
    """

    def __init__(
        self, warehouse: Warehouse, source_df: DataFrame | None = None
    ) -> None:
        self.warehouse = warehouse
        self.given = source_df

    def exists(self) -> bool:
        sources = self.warehouse.table("trips"), get_stream_location(self.warehouse)
        return self.given is not None or any(source.exists() for source in sources)

    def with_withdrawn(self) -> DataFrame:
        """Return all rows, including those from withdrawn loads."""
        return self._own() if self.given is None else self.given

    def rows(self) -> DataFrame:
        return self._in_force(self.with_withdrawn())

    def picked_up(self, start: date, end: date) -> DataFrame:
        """Return rows with a pickup time in [start, end). Only `start` may have a time of day."""
        pickup = F.col("tpep_pickup_datetime")
        day = F.col("pickup_day")
        return self._where(
            (pickup >= timestamp_ntz_lit(start)) & (pickup < timestamp_ntz_lit(end)),
            (day >= timestamp_ntz_lit(start).cast("date")) & (day < end),
        )

    def loaded_after(self, cutoff: datetime) -> DataFrame:
        is_after_cutoff = F.col("_ingested_at") > timestamp_ntz_lit(cutoff)
        return self._where(is_after_cutoff, is_after_cutoff)

    def _where(self, condition: Column, index_filter: Column) -> DataFrame:
        if self.given is not None:
            return self._in_force(filter_with_file_pruning(self.given, condition))
        return self._in_force(self._own(index_filter).filter(condition))

    def _own(self, index_filter: Column | None = None) -> DataFrame:
        dfs = []
        if get_stream_location(self.warehouse).exists():
            streamed_df = streamed_trips(self.warehouse)
            dfs.append(streamed_df.withColumn("_source_file", F.expr(DELIVERY_FOLDER)))
        if not dfs or self.warehouse.table("trips").exists():
            dfs.insert(
                0,
                self._landed(index_filter).withColumn(
                    "_source_file", F.expr(MONTH_FOLDER)
                ),
            )
        return reduce(
            lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs
        )

    def _landed(self, index_filter: Column | None) -> DataFrame:
        """Read landed trips, pruning partitions and files with the `load_days` index.

        Partitions with no index entries are read in full.
        """
        trips = self.warehouse.table("trips")
        index = self.warehouse.table("load_days")
        if index_filter is None or not index.exists():
            return trips.read()
        matches = index.read().filter(index_filter)
        df = trips.read(index.partitions_of(matches)).filter(
            build_file_range_predicate(matches)
        )
        return df.union(trips.read(set(trips.partitions()) - set(index.partitions())))

    def _in_force(self, df: DataFrame) -> DataFrame:
        withdrawn = self.warehouse.table("withdrawn_loads")
        if not withdrawn.exists():
            return df
        withdrawn_df = broadcast_if_small(
            withdrawn.read().toDF("_withdrawn_at", "_withdrawn_file")
        )
        join_condition = F.expr(
            "_ingested_at = _withdrawn_at AND _source_file = _withdrawn_file"
        )
        return df.join(withdrawn_df, join_condition, "left_anti")
