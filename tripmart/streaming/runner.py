"""Helpers for running streaming queries, writing batches exactly once and replaying stored rows."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tripmart.sources.files import Location
from tripmart.sources.schemas import INPUT_COLUMNS, to_ddl
from tripmart.sources.table import Table
from tripmart.sources.warehouse import Warehouse

# Takes the warehouse, a micro-batch of bronze rows and the batch ID. Handlers must be idempotent,
# because Spark replays the uncommitted batch after a restart.
BatchHandler = Callable[[Warehouse, DataFrame, int], None]


def read_parquet_stream(
    inbox: Location, schema: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream Parquet files recursively from a directory, using an explicit schema."""
    reader = inbox.spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(
        inbox.pattern, recursiveFileLookup=True, pathGlobFilter="*.parquet"
    )


def run_available_now(
    warehouse: Warehouse, checkpoint_name: str, writer: DataStreamWriter
) -> None:
    """Resume from the named checkpoint, process all available data, and stop."""
    checkpoint_dir = warehouse.root / "_streams" / checkpoint_name
    query = (
        writer.option("checkpointLocation", checkpoint_dir.path)
        .trigger(availableNow=True)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()


def consume_bronze(
    warehouse: Warehouse,
    inbox: str,
    handler: BatchHandler,
    files_per_batch: int | None = None,
) -> None:
    """Pass the bronze rows added to `inbox` since the last call to `handler` in micro-batches."""
    schema = to_ddl(INPUT_COLUMNS["bronze_trips"])
    bronze_df = read_parquet_stream(
        Location(warehouse.spark, inbox), schema, files_per_batch
    )
    writer = bronze_df.writeStream.foreachBatch(partial(handler, warehouse))
    run_available_now(warehouse, handler.__name__, writer)


def write_batch(table: Table, rows: DataFrame, batch_id: int) -> None:
    """Append a batch idempotently: a retry overwrites the batch's own partition."""
    table.overwrite_partitions(
        rows.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
    )


def is_batch_committed(table: Table, batch_id: int) -> bool:
    """Return whether the table's `last_batch` property shows this batch as already committed."""
    table.recover()
    last_batch = table.properties().get("last_batch", -1)
    if last_batch > batch_id:
        raise RuntimeError(
            f"{table.name} is ahead of its stream, whose saved progress was lost"
        )
    return last_batch == batch_id


def replay_bronze(
    warehouse: Warehouse, batches: Iterable[DataFrame], handler: BatchHandler
) -> None:
    """Replay each bronze DataFrame through `handler` as one batch, restarting the stream for each."""
    inbox = (warehouse.root / "inbox").path
    for batch_df in batches:
        batch_df.write.mode("append").parquet(inbox)
        consume_bronze(warehouse, inbox, handler)
