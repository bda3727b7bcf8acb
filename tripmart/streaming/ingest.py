"""Exactly-once streaming ingestion of raw files into bronze."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.functions.times import utc_now
from tripmart.sources.bronze import get_stream_location
from tripmart.sources.files import Location
from tripmart.sources.raw import add_lineage_columns
from tripmart.sources.schemas import INPUT_COLUMNS, to_ddl
from tripmart.sources.warehouse import Warehouse
from tripmart.streaming.runner import run_available_now, read_parquet_stream

_EXTRACT_COLUMNS = INPUT_COLUMNS["trip_extracts"]


def write_to_inbox(extracts_df: DataFrame, inbox: str) -> None:
    """Append extracts to the inbox as Parquet files, partitioned by delivery."""
    delivery_timestamp = F.translate(F.col("delivered_at").cast("string"), " :-", "T")
    delivery_id = F.concat_ws("-", "extract_year", "extract_month", delivery_timestamp)
    deliveries_df = extracts_df.withColumn("delivery", delivery_id)
    deliveries_df.write.mode("append").partitionBy("delivery").parquet(inbox)


def ingest_arrivals(
    warehouse: Warehouse,
    inbox: str,
    loaded_at: datetime | None = None,
    files_per_batch: int | None = None,
) -> None:
    """Append new inbox files to bronze, adding only lineage columns, then stop.

    The file source tracks processed files and the file sink tracks committed batches, so an
    interruption at any point neither loses nor duplicates rows.
    """
    source = Location(warehouse.spark, inbox)
    raw_df = read_parquet_stream(source, to_ddl(_EXTRACT_COLUMNS), files_per_batch)
    bronze_df = add_lineage_columns(raw_df, source, loaded_at or utc_now())
    writer = bronze_df.writeStream.format("parquet").option(
        "path", get_stream_location(warehouse).path
    )
    run_available_now(warehouse, "ingest_arrivals", writer)
