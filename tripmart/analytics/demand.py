"""Demand time series. Window functions run over time-bucketed aggregates, never individual trips."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripmart.functions.money import sum_totals, total_to_double, money_sum
from tripmart.functions.times import (
    HOUR,
    SECOND,
    WEEKEND_DAYS,
    date_range,
    time_bucket,
    timestamp_ntz_lit,
)
from tripmart.models.marts import revenue, compute_subtotals
from tripmart.quality.profiling import SEATS
from tripmart.quality.suite import WARNING_CONDITIONS
from tripmart.settings import DEFAULT_SETTINGS, Settings


def trips_by_hour(fact: DataFrame) -> DataFrame:
    """Aggregate trip count, revenue and mean duration by day of week (Sunday is 1) and hour."""
    return fact.groupBy(
        F.dayofweek("pickup_at").alias("day_of_week"),
        F.hour("pickup_at").alias("pickup_hour"),
        F.dayofweek("pickup_at").isin(*WEEKEND_DAYS).alias("is_weekend"),
    ).agg(
        F.count("*").alias("trip_count"),
        money_sum("total_amount").alias("revenue"),
        F.avg("trip_duration_minutes").alias("avg_duration_minutes"),
    )


def hourly_occupancy(fact: DataFrame) -> DataFrame:
    """Compute active trips, occupied seconds and peak concurrent trips for each clock hour.

    Timestamps are truncated to whole seconds, and the dropoff time is exclusive. Trips are
    converted to start and end events that are pre-aggregated per second before the shuffle, so
    each hour's running sum covers at most 3,601 rows regardless of trip volume.
    """
    hour_seconds = HOUR // SECOND
    start_offset = F.col("since")
    end_offset = F.col("until")
    hourly_segments = (
        fact.select(
            time_bucket("pickup_at", SECOND).alias("a"),
            time_bucket("dropoff_at", SECOND).alias("b"),
        )
        .filter("a < b")
        .selectExpr(
            "*",
            f"explode(sequence(a div {hour_seconds}, (b - 1) div {hour_seconds})) AS hour",
        )
        .withColumn(
            "since", F.greatest(F.col("a") - F.col("hour") * hour_seconds, F.lit(0))
        )
        .withColumn(
            "until",
            F.least(F.col("b") - F.col("hour") * hour_seconds, F.lit(hour_seconds)),
        )
    )
    events = F.stack(F.lit(2), start_offset, F.lit(1), end_offset, F.lit(-1)).alias(
        "second", "step"
    )
    hour_start = timestamp_ntz_lit(date.min) + F.col("hour") * F.lit(HOUR)
    peak_second = F.max_by(
        "second", F.col("under_way") * 2 * hour_seconds - F.col("second")
    )
    return (
        hourly_segments.select("hour", events)
        .groupBy("hour", "second")
        .agg(F.sum("step").alias("net"), F.expr("count_if(step > 0) AS started"))
        .withColumn(
            "under_way", F.sum("net").over(Window.partitionBy("hour").orderBy("second"))
        )
        .groupBy("hour")
        .agg(
            hour_start.alias("hour_start"),
            F.sum("started").alias("active_trips"),
            F.expr("-sum(net * second) AS occupied_seconds"),
            F.max("under_way").alias("peak_trips"),
            (hour_start + peak_second * F.lit(SECOND)).alias("peak_at"),
        )
        .drop("hour")
    )


def calendar_coverage(fact: DataFrame, calendar: DataFrame) -> DataFrame:
    """Add a trip count to every calendar row, so days with no data appear with a count of zero."""
    daily_counts = fact.groupBy(F.col("pickup_date_id").alias("date_id")).count()
    return calendar.join(daily_counts, "date_id", "left").select(
        *calendar.columns, F.coalesce("count", F.lit(0)).alias("trip_count")
    )


def daily_series(
    fact: DataFrame, zones: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return a row per known zone and day in the period, with rolling 7-day and running totals."""
    days = F.explode(date_range(settings.period_start, settings.period_end))
    daily_totals = compute_subtotals(
        fact,
        F.col("pickup_date_id").alias("date_id"),
        F.col("pickup_location_id").alias("zone_id"),
    )
    zone_window = Window.partitionBy("zone_id").orderBy("date_id")
    return (
        zones.select(days.alias("date_id"), "zone_id")
        .join(daily_totals, ["date_id", "zone_id"], "left")
        .fillna(0, ["trip_count"])
        .select(
            "date_id",
            "zone_id",
            "trip_count",
            F.zeroifnull(revenue()).alias("revenue"),
            F.sum("trip_count").over(zone_window.rowsBetween(-6, 0)).alias("trips_7d"),
            F.zeroifnull(
                total_to_double(sum_totals("exact_revenue", zone_window))
            ).alias("revenue_to_date"),
        )
    )


def warning_rate_spikes(
    fact: DataFrame, baseline_days: int = 28, factor: int = 3, min_violations: int = 5
) -> DataFrame:
    """Compare each warning check's daily violation rate with its baseline and flag spikes.

    The baseline is the pooled rate over the preceding `baseline_days` days. A spike has at least
    `min_violations` violations and a rate above `factor` times the baseline.
    """
    daily_counts = fact.groupBy("pickup_date_id").agg(
        F.count("*").alias("trip_count"),
        *(
            F.count_if(F.expr(condition)).alias(name)
            for name, condition in WARNING_CONDITIONS.items()
        ),
    )
    warning_window = Window.partitionBy("warning").orderBy(
        F.unix_date("pickup_date_id")
    )
    baseline_window = warning_window.rangeBetween(-baseline_days, -1)
    # Cross-multiply as decimals so a rate of exactly `factor` times the baseline is not flagged.
    exceeds_threshold = f"violations * 1BD * earlier_trips > {factor}BD * earlier_violations * trip_count"
    return (
        daily_counts.unpivot(
            ["pickup_date_id", "trip_count"],
            list(WARNING_CONDITIONS),
            "warning",
            "violations",
        )
        .withColumn("earlier_trips", F.sum("trip_count").over(baseline_window))
        .withColumn("earlier_violations", F.sum("violations").over(baseline_window))
        .selectExpr(
            "pickup_date_id",
            "warning",
            "trip_count",
            "violations",
            "earlier_violations / earlier_trips AS baseline_rate",
            f"coalesce(violations >= {min_violations} AND {exceeds_threshold}, false) AS is_spike",
        )
    )


def large_party_rates(fact: DataFrame, seats: int = SEATS) -> DataFrame:
    """Compute each rate code's share of parties above `seats` and its lift over the overall share."""
    rate_code_counts = fact.groupBy("rate_code_id").agg(
        F.count("*").alias("trip_count"),
        F.count_if(F.col("passenger_count") > seats).alias("large_trips"),
    )
    overall_share = rate_code_counts.selectExpr(
        "sum(large_trips) / sum(trip_count)"
    ).scalar()
    shares = rate_code_counts.withColumn(
        "large_share", F.col("large_trips") / F.col("trip_count")
    )
    return shares.withColumn("lift", F.try_divide("large_share", overall_share))
