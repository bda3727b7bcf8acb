"""Queries that return the violating rows for debugging check failures and warnings."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.models.staging import TRIP_KEY, trip_id, get_valid_trips
from tripmart.operators.dedup import estimate_size_and_skew
from tripmart.operators.joins import with_dimension_labels
from tripmart.quality.checks import reconciliation
from tripmart.quality.suite import (
    FOREIGN_KEYS,
    PRIMARY_KEYS,
    REQUIRED_COLUMNS,
    INVALID_TIME_ORDER,
    WARNING_CONDITIONS,
)
from tripmart.settings import DEFAULT_SETTINGS, Settings
from tripmart.sources.schemas import LINEAGE_COLUMNS, SOURCE_KEY

REQUIRED_IN_FACT = ("trip_id", *REQUIRED_COLUMNS["trip_fact"])
_ROWS_PER_TASK = 250_000

# Hash partitioning needs several buckets per task to distribute a skewed trip evenly.
_SHARES_PER_TASK = 16


def find_missing_values(
    fact: DataFrame, required: Sequence[str] = REQUIRED_IN_FACT
) -> DataFrame:
    """Return one row per trip and required column with a null value."""
    null_checks_sql = ", ".join(
        f"if({name} IS NULL, '{name}', NULL)" for name in required
    )
    exploded = fact.selectExpr(
        "trip_id", f"explode(array({null_checks_sql})) AS column_name"
    )
    return exploded.filter("column_name IS NOT NULL")


def find_orphan_keys(fact: DataFrame, dimensions: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row per trip and non-null foreign key with no matching dimension row."""
    for column, dimension_name in FOREIGN_KEYS.items():
        match_flag = {f"has_{column}": "true"}
        fact = with_dimension_labels(
            fact,
            column,
            dimensions[dimension_name],
            PRIMARY_KEYS[dimension_name],
            match_flag,
        )
    orphan_conditions = {
        key: f"({key} IS NOT NULL AND has_{key} IS NULL)" for key in FOREIGN_KEYS
    }
    value_exprs = [
        f"if({condition}, string({column}), NULL) AS {column}"
        for column, condition in orphan_conditions.items()
    ]
    return (
        fact.filter(" OR ".join(orphan_conditions.values()))
        .selectExpr("trip_id", *value_exprs)
        .unpivot("trip_id", list(FOREIGN_KEYS), "column_name", "missing_value")
        .filter("missing_value IS NOT NULL")
    )


def find_duplicate_trips(
    bronze: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return row and load counts for trips with more than one valid row.

    Nearly every key is unique, so rows are repartitioned to a fixed target size before any
    aggregation. This takes one shuffle, unless sampling detects a skewed trip with too many rows
    for one task. The counts are exact either way.
    """
    min_partitions = bronze.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(min_partitions, math.ceil(bronze.count() / _ROWS_PER_TASK))
    valid_trips = get_valid_trips(bronze, settings)
    df = valid_trips.select(*TRIP_KEY, *LINEAGE_COLUMNS, F.lit(1).alias("row_count"))
    _, is_skewed = estimate_size_and_skew(df, TRIP_KEY)
    partial_counts = (
        _count_by_load_bucket(df, num_partitions)
        if is_skewed
        else _count_by_load(df, TRIP_KEY, num_partitions)
    )
    duplicates = _sum_counts(partial_counts, TRIP_KEY).filter("row_count > 1")
    return duplicates.select(trip_id(), "row_count", "load_count")


def find_duplicate_zone_names(zones: DataFrame, fact: DataFrame) -> DataFrame:
    """Find borough and zone name pairs shared by multiple zone IDs, with their pickup counts."""
    pickup_counts = fact.groupBy(F.col("pickup_location_id").alias("zone_id")).count()
    return (
        zones.join(pickup_counts, "zone_id", "left")
        .groupBy("borough", "zone_name")
        .agg(
            F.count("*").alias("zone_count"),
            F.min("zone_id").alias("first_zone_id"),
            F.max("zone_id").alias("last_zone_id"),
            F.coalesce(F.sum("count"), F.lit(0)).alias("trip_count"),
        )
        .filter("zone_count > 1")
    )


def find_time_order_violations(bronze: DataFrame) -> DataFrame:
    """Find bronze rows whose dropoff is not after the pickup. Cleaned trips never include these."""
    return bronze.select(
        trip_id(SOURCE_KEY),
        F.col("tpep_pickup_datetime").alias("pickup_at"),
        F.col("tpep_dropoff_datetime").alias("dropoff_at"),
    ).filter(INVALID_TIME_ORDER)


def find_unreconciled_marts(
    fact: DataFrame, marts: Mapping[str, DataFrame]
) -> DataFrame:
    """Find marts whose trip counts do not sum to the fact row count. An empty mart sums to 0."""
    check = reconciliation("marts", "trip_fact", list(marts), "trip_count")
    violations = check.violating_rows({"trip_fact": fact, **marts})
    return violations.toDF("mart", "fact_trips", "mart_trips")


def negative_totals(fact: DataFrame) -> DataFrame:
    """Return trips with a negative total, such as refunds and disputes."""
    refunds = fact.filter(WARNING_CONDITIONS["negative_total"])
    return refunds.select("trip_id", "payment_type_id", "total_amount")


def tips_without_card(fact: DataFrame) -> DataFrame:
    """Return trips that have a recorded tip but were not paid by card."""
    non_card_tips = fact.filter(WARNING_CONDITIONS["tip_without_card"])
    return non_card_tips.select("trip_id", "payment_type_id", "tip_amount")


def _count_by_load(
    df: DataFrame, keys: Sequence[str], num_partitions: int
) -> DataFrame:
    """Count rows per key and load. The result is partitioned by `keys`."""
    grouped = df.repartition(num_partitions, *keys).groupBy(*keys, *LINEAGE_COLUMNS)
    return grouped.agg(
        F.sum("row_count").alias("row_count"), F.lit(1).alias("load_count")
    )


def _count_by_load_bucket(df: DataFrame, num_partitions: int) -> DataFrame:
    """Count rows and loads per trip and load hash bucket. The result is partitioned by trip key.

    Each load hashes to exactly one bucket, so buckets can be counted in separate tasks and summed.
    Duplicates within a single load are also distributed, by pre-aggregating per input partition.
    """
    bucket = F.pmod(
        F.xxhash64(*LINEAGE_COLUMNS), F.lit(num_partitions * _SHARES_PER_TASK)
    )
    keys = (*TRIP_KEY, "share")
    salted = df.withColumns({"share": bucket, "split": F.spark_partition_id()})
    by_partition = _count_by_load(salted, (*keys, "split"), num_partitions)
    by_load = _count_by_load(by_partition, keys, num_partitions)
    return _sum_counts(by_load, keys).repartition(num_partitions, *TRIP_KEY)


def _sum_counts(partial_counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    sums = (F.sum(name).alias(name) for name in ("row_count", "load_count"))
    return partial_counts.groupBy(*keys).agg(*sums)
