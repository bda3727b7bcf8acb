"""Detect amount anomalies and duplicates that the cleaning rules miss or mask."""

from __future__ import annotations

import operator
from collections.abc import Callable
from datetime import timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmart.functions.columns import finite_or_null
from tripmart.functions.money import (
    sum_totals,
    make_total_struct,
    total_to_double,
    exact_cents,
    exact_part,
    vast_part,
)
from tripmart.functions.times import MICROSECOND, time_bucket
from tripmart.models.staging import TRIP_KEY, trip_id
from tripmart.operators.joins import broadcast_if_small
from tripmart.operators.ordered import compute_order_statistics
from tripmart.operators.proximity import cluster_by_proximity
from tripmart.quality.loads import LOAD
from tripmart.sources.schemas import SOURCE_KEY
from tripmart.sources.scratch import materialize

# The bronze charges that should add up to total_amount.
_CHARGE_COLUMNS = (
    "fare_amount",
    "extra",
    "mta_tax",
    "tip_amount",
    "tolls_amount",
    "improvement_surcharge",
    "congestion_surcharge",
    "airport_fee",
)
ROUTE_KEYS = ["pickup_location_id", "dropoff_location_id"]
NEAR_DUPLICATE_KEYS = ["vendor_id", *ROUTE_KEYS, "trip_distance_miles"]


def summarize_fare_discrepancies(bronze: DataFrame) -> DataFrame:
    """Count and measure discrepancies between totals and summed charges, per file and vendor."""

    def compute_discrepancy(extract_part: Callable[[str], Column]) -> Column:
        amounts = (
            F.zeroifnull(extract_part(name))
            for name in ("total_amount", *_CHARGE_COLUMNS)
        )
        return reduce(operator.sub, amounts)

    discrepancy = make_total_struct(
        (compute_discrepancy(exact_cents) / 100).cast("decimal(30,2)"),
        compute_discrepancy(vast_part),
    )
    return (
        bronze.filter(finite_or_null("total_amount").isNotNull())
        .select("_source_file", "vendorid", discrepancy.alias("gap"))
        .groupBy("_source_file", "vendorid")
        .agg(
            F.count("*").alias("checked_rows"),
            F.count_if(total_to_double("gap") != 0).alias("gap_rows"),
            total_to_double(sum_totals("gap")).alias("net_gap"),
            F.max(F.abs(total_to_double("gap"))).alias("largest_gap"),
        )
    )


def find_reversal_pairs(bronze: DataFrame) -> DataFrame:
    """Find charges with a matching reversal in the same load. Deduplication keeps only the charge.

    Charges and reversals are counted per absolute amount, avoiding a self-join. The job fails if
    a pair's amount in cents overflows bigint.
    """
    overflow_message = F.concat(
        F.lit("a reversed charge has too many cents to list in "), "_source_file"
    )
    cents = F.coalesce(
        F.col("cents").try_cast("bigint"), F.raise_error(overflow_message)
    )
    amount_columns = {
        "cents": F.abs(exact_cents("total_amount")),
        "vast": F.abs(vast_part("total_amount")),
    }
    return (
        bronze.withColumns(amount_columns)
        .groupBy(*LOAD, *SOURCE_KEY, *amount_columns)
        .agg(
            F.count_if(F.col("total_amount") > 0).alias("charge_rows"),
            F.count_if(F.col("total_amount") < 0).alias("reversal_rows"),
        )
        .filter("charge_rows > 0 AND reversal_rows > 0 AND (cents > 0 OR vast > 0)")
        .withColumn("amount_cents", cents)
        .select(
            *LOAD, trip_id(SOURCE_KEY), "amount_cents", "charge_rows", "reversal_rows"
        )
    )


def classify_corrections(corrections: DataFrame, fact: DataFrame) -> DataFrame:
    """Classify each correction as 'applicable', 'unusable_delta' or 'unknown_trip'.

    The last two are skipped when corrections are applied, so use this result to report them to
    the requester. The fact table is first filtered to the trips that the corrections reference.
    """
    requests = corrections.select("correction_id", trip_id(SOURCE_KEY), "fare_delta")
    trip_ids = broadcast_if_small(requests.select("trip_id").distinct())
    matched_trips = fact.join(trip_ids, "trip_id", "left_semi").selectExpr(
        "trip_id", "true AS is_stored"
    )
    outcome = (
        F.when(finite_or_null("fare_delta").isNull(), "unusable_delta")
        .when(F.col("is_stored").isNull(), "unknown_trip")
        .otherwise("applicable")
    )
    return (
        requests.distinct()
        .join(broadcast_if_small(materialize(matched_trips)), "trip_id", "left")
        .select("correction_id", "trip_id", "fare_delta", outcome.alias("outcome"))
    )


def find_route_outliers(fact: DataFrame, min_trips: int = 8) -> DataFrame:
    """Find trips whose fare is more than 1.5 interquartile ranges outside their route's quartiles.

    The quartiles are exact, and routes with fewer than `min_trips` positive fares are skipped.
    The fact table is scanned twice, and trip IDs are computed only for outliers.
    """
    trips = fact.filter("fare_amount > 0 AND pickup_location_id IS NOT NULL").select(
        *TRIP_KEY, "fare_amount", F.round("fare_amount", 2).alias("fare")
    )
    quartiles = compute_order_statistics(
        trips.groupBy(*ROUTE_KEYS, "fare").count(),
        ROUTE_KEYS,
        "fare",
        "count",
        {"q1": lambda n: F.ceil(n / 4), "q3": lambda n: F.ceil(3 * n / 4)},
        min_count=min_trips,
    )

    def classify_outlier(to_numeric: Callable[[str], Column]) -> Column:
        fare, q1, q3 = map(to_numeric, ("fare", "q1", "q3"))
        is_low = 2 * (q1 - fare) > 3 * (q3 - q1)
        is_high = 2 * (fare - q3) > 3 * (q3 - q1)
        return F.when(is_low, "low").when(is_high, "high")

    # Compare amounts outside the decimal range as doubles, scaled down to avoid overflow.
    exceeds_decimal = vast_part(F.greatest("fare", "q3")).isNotNull()
    side = F.when(
        exceeds_decimal, classify_outlier(lambda name: F.col(name) / 4)
    ).otherwise(classify_outlier(exact_part))
    return (
        trips.join(broadcast_if_small(materialize(quartiles)), ROUTE_KEYS)
        .filter("fare < q1 OR fare > q3")
        .select(trip_id(), *ROUTE_KEYS, "fare_amount", "q1", "q3", side.alias("side"))
        .filter("side IS NOT NULL")
    )


def find_near_duplicates(
    fact: DataFrame, max_clock_skew: timedelta = timedelta(seconds=5)
) -> DataFrame:
    """Group trips that were resubmitted with slightly different timestamps, and so with new IDs.

    Trips are linked if vendor, route and distance match and both timestamps are within
    `max_clock_skew`. Each group is a connected component, identified by its earliest trip's ID.
    The fact table is scanned twice, and trip IDs are computed only for candidate duplicates.
    """
    points = fact.select(
        *TRIP_KEY,
        "trip_distance_miles",
        time_bucket("pickup_at", MICROSECOND).alias("pickup"),
        time_bucket("dropoff_at", MICROSECOND).alias("dropoff"),
    )
    candidates = cluster_by_proximity(
        points, NEAR_DUPLICATE_KEYS, "pickup", "dropoff", max_clock_skew // MICROSECOND
    )
    candidates = materialize(candidates.select(trip_id(), "pickup", "_group"))
    groups = materialize(
        candidates.groupBy("_group")
        .agg(
            F.min(F.struct("pickup", "trip_id"))["trip_id"].alias("group_id"),
            F.count("*").alias("group_size"),
        )
        .filter("group_size > 1")
    )
    near_duplicates = candidates.join(broadcast_if_small(groups), "_group")
    return near_duplicates.select("trip_id", "group_id", "group_size")
