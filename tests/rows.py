"""Builders for test input rows. All trips are synthetic."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import datetime, timedelta

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tripmart.models.fact import fact_from_bronze
from tripmart.sources.schemas import INPUT_COLUMNS, to_ddl

PICKUP_AT = datetime(2024, 1, 15, 10)
INGESTED_AT = datetime(2024, 2, 5)

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}


def trip(pickup: datetime = PICKUP_AT, seconds: float = 1200, **changes) -> dict:
    """Build a bronze row, by default a valid card trip: 4 miles, 20 minutes, fare 20, tip 4, total 26."""
    return {
        "vendorid": 1,
        "tpep_pickup_datetime": pickup,
        "tpep_dropoff_datetime": pickup + timedelta(seconds=seconds),
        "passenger_count": 1.0,
        "trip_distance": 4.0,
        "ratecodeid": 1.0,
        "store_and_fwd_flag": "N",
        "pulocationid": 1,
        "dolocationid": 2,
        "payment_type": 1,
        "fare_amount": 20.0,
        "extra": 1.2,
        "mta_tax": 0.5,
        "tip_amount": 4.0,
        "tolls_amount": 0.0,
        "improvement_surcharge": 0.3,
        "total_amount": 26.0,
        "congestion_surcharge": 0.0,
        "airport_fee": 0.0,
        "_ingested_at": INGESTED_AT,
        "_source_file": "january.parquet",
    } | changes


def make_extract_row(
    month: int, delivered_day: int = 1, year: int = 2024, **changes
) -> dict:
    """Build a monthly extract row delivered on the given day of March 2025."""
    delivered_at = datetime(2025, 3, delivered_day)
    metadata = {
        "extract_year": year,
        "extract_month": month,
        "delivered_at": delivered_at,
    }
    return trip(changes.pop("pickup", datetime(year, month, 10)), **metadata, **changes)


def make_arrow_table(table_name: str, rows: Iterable[dict]) -> pa.Table:
    """Build an Arrow table with the named input schema. Extra keys are ignored; missing keys become null."""
    schema = pa.schema(
        {
            column: _ARROW_TYPES[dtype]
            for column, dtype in INPUT_COLUMNS[table_name].items()
        }
    )
    return pa.Table.from_pylist(list(rows), schema)


def make_input_df(
    spark: SparkSession, table_name: str, rows: Iterable[dict]
) -> DataFrame:
    return spark.createDataFrame(
        make_arrow_table(table_name, rows), to_ddl(INPUT_COLUMNS[table_name])
    )


def bronze(spark: SparkSession, *rows: dict) -> DataFrame:
    return make_input_df(spark, "bronze_trips", rows)


def fact(spark: SparkSession, *rows: dict) -> DataFrame:
    return fact_from_bronze(bronze(spark, *rows))


def make_lookups(spark: SparkSession) -> tuple[DataFrame, DataFrame]:
    """Build zone and payment lookup tables containing IDs 1 and 2."""
    zones = [
        {"locationid": n, "borough": "North", "zone_name": f"Z{n}"} for n in (1, 2)
    ]
    payments = [
        {"payment_type_id": n, "payment_type_description": f"P{n}"} for n in (1, 2)
    ]
    return make_input_df(spark, "zone_lookup", zones), make_input_df(
        spark, "payment_lookup", payments
    )
