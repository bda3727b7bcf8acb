"""Hand-computed boundary cases for cleaning, fact table measures and monetary arithmetic."""

from __future__ import annotations

import hashlib
import math
from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same_rows, collect_sorted_rows
from tests.rows import INGESTED_AT, PICKUP_AT, bronze, fact, trip
from tripmart import Settings
from tripmart.functions.money import make_total_struct, money_mean, money_sum
from tripmart.models.dimensions import dim_date
from tripmart.models.staging import (
    TRIP_KEY,
    clean_trips,
    quarantined_trips,
    rejected_trips,
)
from tripmart.sources.schemas import read_input

REINGESTED_AT = INGESTED_AT + timedelta(days=1)

# (bronze row, first validation rule it fails); the rule is None for a valid row.
BOUNDARY_CASES = [
    (trip(seconds=0), "dropoff_not_after_pickup"),
    (trip(seconds=-1), "dropoff_not_after_pickup"),
    (trip(seconds=10800), None),
    (trip(seconds=10800.000001), "duration_over_limit"),
    (trip(datetime(2024, 1, 1)), None),
    (trip(datetime(2024, 12, 31, 23, 59)), None),
    (trip(datetime(2025, 1, 1)), "pickup_out_of_period"),
    (trip(datetime(2002, 1, 1), passenger_count=None), "pickup_out_of_period"),
    (trip(tpep_pickup_datetime=None), "missing_pickup"),
    (trip(tpep_dropoff_datetime=None), "missing_dropoff"),
    (trip(dolocationid=None), "missing_dropoff_zone"),
    (trip(payment_type=None), "missing_payment_type"),
    (trip(passenger_count=math.nan), "missing_passenger_count"),
    (trip(passenger_count=2.0**31), "missing_passenger_count"),
    (trip(passenger_count=2.0**31 - 0.5), None),
    (trip(trip_distance=math.inf), "missing_distance"),
    (trip(pulocationid=None, total_amount=None), None),
    (trip(trip_distance=-1.0, passenger_count=0.0, total_amount=-26.0), None),
]


def test_each_row_is_clean_or_quarantined_with_first_reject_reason(spark):
    df = bronze(
        spark,
        *(row | {"vendorid": case} for case, (row, _) in enumerate(BOUNDARY_CASES)),
    )
    outcomes = collect_sorted_rows(quarantined_trips(df), "vendorid", "reject_reason")
    outcomes += [
        (case, None) for (case,) in collect_sorted_rows(clean_trips(df), "vendor_id")
    ]
    assert sorted(outcomes) == [
        (case, reason) for case, (_, reason) in enumerate(BOUNDARY_CASES)
    ]


def test_rejected_trips_preserve_duplicates_and_new_columns(spark):
    old_trip = trip(datetime(2002, 1, 1), passenger_count=None)
    df = bronze(spark, old_trip, old_trip, trip(seconds=0)).withColumn(
        "core_zone_fee", F.lit(0.75)
    )
    rejected = collect_sorted_rows(rejected_trips(df), "core_zone_fee", "reject_reason")
    assert rejected == [(0.75, "pickup_out_of_period")] * 2


@pytest.mark.parametrize(
    ("other", "total"),
    [
        (trip(total_amount=21.0, _ingested_at=REINGESTED_AT), 21.0),
        (
            trip(total_amount=21.0, _ingested_at=REINGESTED_AT, passenger_count=None),
            26.0,
        ),
        (trip(total_amount=21.0, _source_file="later.parquet"), 21.0),
        (trip(total_amount=-26.0), 26.0),
        (trip(total_amount=math.nan), 26.0),
    ],
    ids=["reload", "invalid reload", "later file", "reversal", "not a number"],
)
def test_deduplication_precedence(spark, other, total):
    assert collect_sorted_rows(
        clean_trips(bronze(spark, trip(), other)), "total_amount"
    ) == [(total,)]


def test_trip_id_hashes_key_columns_as_strings(spark):
    row = trip(PICKUP_AT + timedelta(milliseconds=250), 59.75, vendorid=None)
    key_bytes = b"_null_-2024-01-15 10:00:00.25-2024-01-15 10:01:00-1-2"
    df = bronze(spark, row).withColumn(
        "pulocationid", F.col("pulocationid").cast("double")
    )
    assert collect_sorted_rows(clean_trips(df), "trip_id") == [
        (hashlib.md5(key_bytes).hexdigest(),)
    ]


@pytest.mark.parametrize(
    "needed", [[], ["total_amount"], ["passenger_count"], ["tip_amount"]]
)
def test_column_pruning_does_not_change_cleaned_values(spark, awkward_dir, needed):
    df = read_input(spark, awkward_dir, "bronze_trips")
    columns = ["trip_id", *TRIP_KEY, *needed]
    pruned_df = clean_trips(df.repartition(5), needed=needed)
    assert_same_rows(pruned_df.select(columns), clean_trips(df).select(columns))


def test_fact_measures(spark):
    df = fact(
        spark,
        trip(vendorid=1),
        trip(vendorid=2, trip_distance=0.0, fare_amount=-20.0),
        trip(vendorid=3, trip_distance=-4.0, fare_amount=0.0),
        trip(vendorid=4, trip_distance=1.0, total_amount=1.005, tip_amount=None),
        trip(datetime(2024, 3, 10, 1, 50), 4800, vendorid=5),
        trip(PICKUP_AT + timedelta(seconds=0.9), 0.2, vendorid=6),
    )
    measures = (
        "vendor_id",
        "trip_duration_minutes",
        "amount_per_mile",
        "tip_percentage",
    )
    assert collect_sorted_rows(df, *measures) == [
        (1, 20.0, 6.5, 20.0),
        (2, 20.0, None, None),
        (3, 20.0, None, None),
        (4, 20.0, 1.01, None),
        (5, 80.0, 6.5, 20.0),
        (6, 0.02, 6.5, 20.0),
    ]


def test_dim_date_covers_configured_period(spark):
    leap_weekend = Settings(date(2024, 2, 29), date(2024, 3, 4))
    assert collect_sorted_rows(dim_date(spark, leap_weekend)) == [
        (date(2024, 2, 29), 2024, 2, 29, 5, 1, False),
        (date(2024, 3, 1), 2024, 3, 1, 6, 1, False),
        (date(2024, 3, 2), 2024, 3, 2, 7, 1, True),
        (date(2024, 3, 3), 2024, 3, 3, 1, 1, True),
    ]


@pytest.mark.parametrize(
    "fault",
    [
        {"period_end": date(2024, 1, 1)},
        {"max_duration": timedelta(0)},
        {"lookback": timedelta(days=-1)},
        {"partition_grain": "week"},
    ],
)
def test_settings_reject_invalid_values(fault):
    with pytest.raises(ValueError):
        Settings(**fault)


def test_settings_json_round_trip():
    settings = Settings(max_duration=timedelta(minutes=90.5), partition_grain="month")
    assert Settings.from_json(settings.to_json()) == settings


def test_money_sum_is_exact_and_rounds_half_away_from_zero(spark):
    amounts = [1e17, 1.005, 0.1, 0.2, -2.675, -1e17, math.nan, None]
    df = bronze(spark, *(trip(total_amount=amount) for amount in amounts))
    assert df.agg(money_sum("total_amount")).first()[0] == -1.37


@pytest.mark.parametrize(
    ("total", "count", "mean"),
    [
        ("0.01", 2, 0.01),
        ("-0.01", 2, -0.01),
        ("50000.00", 10_000_001, 0.0),
        (None, 0, None),
    ],
)
def test_mean_is_rounded_only_once(spark, total, count, mean):
    decimal_total = F.lit(total and Decimal(total)).cast("decimal(38,2)")
    total_struct = make_total_struct(decimal_total, F.lit(None).cast("double"))
    assert (
        spark.range(1).select(money_mean(total_struct, F.lit(count))).first()[0] == mean
    )
