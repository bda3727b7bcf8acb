"""Queries over the SCD Type 2 fare history. They tolerate data quality issues in the history."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.functions.columns import finite_or_null
from tripmart.functions.times import month_label, month_start, timestamp_ntz_sql
from tripmart.models.marts import revenue, compute_subtotals
from tripmart.operators.dedup import keep_latest
from tripmart.operators.intervals import lookup_versions_as_of
from tripmart.operators.joins import broadcast_if_small
from tripmart.operators.ordered import (
    SLICE_COLUMN,
    with_range_slices,
    with_preceding_aggregates,
)
from tripmart.sources.scratch import materialize

_VERSION_COLUMNS = (
    "fare_amount",
    "total_amount",
    "payment_type_id",
    "pickup_at",
    "valid_from",
    "valid_to",
)
_VERSION_SORT_COLUMNS = (
    "valid_from",
    "valid_to",
    "total_amount",
    "fare_amount",
    "payment_type_id",
    "pickup_at",
)


def number_versions(history: DataFrame, trips: DataFrame) -> DataFrame:
    """Return the distinct versions of each `trip_id` in `trips`, numbered from 1, oldest first."""
    order = [F.asc_nulls_last(name) for name in _VERSION_SORT_COLUMNS]
    trip_ids = materialize(trips.select("trip_id").distinct())
    versions = history.join(broadcast_if_small(trip_ids), "trip_id", "left_semi")
    sliced = with_range_slices(
        versions.select("trip_id", *_VERSION_COLUMNS).distinct(), ["trip_id", *order]
    )
    aggregates = {"older": (F.sum, F.lit(1))}
    with_counts = with_preceding_aggregates(
        sliced, aggregates, keys=["trip_id"], order=order, bucket=F.col(SLICE_COLUMN)
    )
    return with_counts.selectExpr(
        "trip_id", "int(coalesce(older, 0) + 1) AS version_no", *_VERSION_COLUMNS
    )


def values_as_of(history: DataFrame, inquiries: DataFrame) -> DataFrame:
    """Look up the trip version that was valid at each inquiry's `asked_for` timestamp.

    `matches` counts the valid versions. If several overlap, the latest `valid_from` is used.
    """
    amounts = {name: finite_or_null(name) for name in ("fare_amount", "total_amount")}
    as_of_versions = lookup_versions_as_of(
        inquiries,
        history.withColumns(amounts),
        probe_id="inquiry_id",
        key="trip_id",
        at="asked_for",
        precedence=["valid_from", "total_amount", "fare_amount", "payment_type_id"],
    )
    return as_of_versions.select(
        "inquiry_id", "matches", "valid_from", *amounts, "payment_type_id"
    )


def revenue_at_closings(history: DataFrame, closing_dates: Sequence[date]) -> DataFrame:
    """Return trip count and revenue per pickup month as of midnight on each closing date.

    A version is valid for a contiguous range of closing dates. Deduplicating by trip and range
    bounds the number of versions per trip, and the ranges are only exploded after the shuffle.
    """
    closing_dates = sorted(set(closing_dates))
    precedence = ["valid_from", "total_amount", "pickup_at"]

    def count_closings_before(column: str) -> str:
        return " + ".join(
            f"int({timestamp_ntz_sql(day)} < {column})" for day in closing_dates
        )

    version_ranges = (
        history.withColumn("total_amount", finite_or_null("total_amount"))
        .selectExpr(
            "trip_id",
            *precedence,
            f"{count_closings_before('valid_from')} AS first",
            f"coalesce({count_closings_before('valid_to')}, {len(closing_dates)}) - 1 AS last",
        )
        .filter("first <= last")
    )
    valid_versions = (
        keep_latest(version_ranges, ["trip_id", "first", "last"], precedence)
        .repartition("trip_id")
        .withColumn("closing", F.explode(F.sequence("first", "last")))
    )
    latest_versions = keep_latest(valid_versions, ["trip_id", "closing"], precedence)
    return compute_subtotals(
        latest_versions, "closing", month_start("pickup_at").alias("month")
    ).select(
        F.lit(closing_dates)[F.col("closing")].alias("as_of"),
        month_label("month").alias("year_month"),
        "trip_count",
        revenue(),
    )
