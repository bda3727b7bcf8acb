"""Input schema definitions and readers."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tripmart.sources.files import Location

# The columns of a monthly trip file, in the publisher's order.
SOURCE_COLUMNS = {
    "vendorid": "bigint",
    "tpep_pickup_datetime": "timestamp_ntz",
    "tpep_dropoff_datetime": "timestamp_ntz",
    "passenger_count": "double",
    "trip_distance": "double",
    "ratecodeid": "double",
    "store_and_fwd_flag": "string",
    "pulocationid": "bigint",
    "dolocationid": "bigint",
    "payment_type": "bigint",
    "fare_amount": "double",
    "extra": "double",
    "mta_tax": "double",
    "tip_amount": "double",
    "tolls_amount": "double",
    "improvement_surcharge": "double",
    "total_amount": "double",
    "congestion_surcharge": "double",
    "airport_fee": "double",
}
TRIP_COLUMNS = SOURCE_COLUMNS | {"core_zone_fee": "double"}
LINEAGE_COLUMNS = {"_ingested_at": "timestamp_ntz", "_source_file": "string"}
DELIVERY_COLUMNS = {
    "extract_year": "int",
    "extract_month": "int",
    "delivered_at": "timestamp_ntz",
}

# The source has no trip id. These columns form the natural key and are hashed in this order.
SOURCE_KEY = (
    "vendorid",
    "tpep_pickup_datetime",
    "tpep_dropoff_datetime",
    "pulocationid",
    "dolocationid",
)

# Payment type codes referenced by business rules.
CARD_PAYMENT = 1
CASH_PAYMENT = 2

INPUT_COLUMNS = {
    "bronze_trips": SOURCE_COLUMNS | LINEAGE_COLUMNS,
    "trip_extracts": DELIVERY_COLUMNS | TRIP_COLUMNS,
    "fare_corrections": {
        "correction_id": "bigint",
        **{name: SOURCE_COLUMNS[name] for name in SOURCE_KEY},
        "fare_delta": "double",
        "requested_at": "timestamp_ntz",
        "note": "string",
    },
    "fare_versions": {
        "trip_id": "string",
        "fare_amount": "double",
        "total_amount": "double",
        "payment_type_id": "bigint",
        "pickup_at": "timestamp_ntz",
        "valid_from": "timestamp_ntz",
        "valid_to": "timestamp_ntz",
    },
    "fare_inquiries": {
        "inquiry_id": "bigint",
        "trip_id": "string",
        "asked_for": "timestamp_ntz",
    },
    "zone_lookup": {
        "locationid": "bigint",
        "borough": "string",
        "zone_name": "string",
        "service_zone": "string",
    },
    "payment_lookup": {
        "payment_type_id": "bigint",
        "payment_type_description": "string",
    },
    "zone_csv_lines": {"edition_date": "date", "line_no": "int", "line_text": "string"},
    "access_grants": {"user_id": "bigint", "role_name": "string", "borough": "string"},
}


def to_ddl(columns: Mapping[str, str]) -> str:
    """Convert a mapping of column names to types into a DDL schema string."""
    return ", ".join(f"{name} {dtype}" for name, dtype in columns.items())


def input_location(spark: SparkSession, data_dir: str, name: str) -> Location:
    """Return the input location `<data_dir>/<name>.parquet`, which may be a file or a folder."""
    return Location(spark, data_dir) / f"{name}.parquet"


def read_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input with its declared schema, avoiding schema inference from file footers."""
    location = input_location(spark, data_dir, name)
    return spark.read.schema(to_ddl(INPUT_COLUMNS[name])).parquet(location.pattern)


def read_all_columns(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input with schema merging, including any undeclared columns."""
    return spark.read.parquet(
        input_location(spark, data_dir, name).pattern, mergeSchema=True
    )


def create_empty_df(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Create an empty DataFrame. `limit(0)` lets the optimizer prune downstream operations."""
    return spark.createDataFrame([], schema).limit(0)


def create_summary_df(
    spark: SparkSession, rows: Iterable[tuple], schema: str
) -> DataFrame:
    """Create a small summary DataFrame via Arrow to avoid starting Python workers."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )
