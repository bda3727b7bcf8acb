"""Revenue reports. Aggregations group by dimension key first and join the labels afterwards."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripmart.functions.money import sum_totals, total_to_double
from tripmart.functions.times import date_range, month_label, month_start
from tripmart.models.dimensions import with_payment, with_zone
from tripmart.models.marts import roll_up_subtotals, revenue, compute_subtotals
from tripmart.operators.dedup import keep_latest
from tripmart.operators.joins import broadcast_if_small, join_null_safe
from tripmart.operators.ordered import compute_order_statistics
from tripmart.settings import DEFAULT_SETTINGS, Settings
from tripmart.sources.lookups import parse_zone_lines
from tripmart.sources.schemas import CARD_PAYMENT
from tripmart.sources.scratch import materialize

BOROUGH_WILDCARD = "*"


def trips_for_day(
    fact: DataFrame, zones: DataFrame, payments: DataFrame, day: date
) -> DataFrame:
    """Return the trips picked up on `day` with dimension labels, null for unmatched keys."""
    trips = fact.filter(F.col("pickup_date_id") == day)
    trips = with_zone(trips, zones, "pickup", pickup_zone="zone_name")
    trips = with_zone(trips, zones, "dropoff", dropoff_zone="zone_name")
    return with_payment(trips, payments).select(
        "trip_id",
        "pickup_at",
        "dropoff_at",
        "pickup_zone",
        "dropoff_zone",
        "payment_type_description",
        "fare_amount",
        "total_amount",
    )


def revenue_cube(fact: DataFrame, zones: DataFrame, payments: DataFrame) -> DataFrame:
    """Cube trip count and revenue by quarter, pickup borough, dropoff borough and payment type.

    `rolled_up` is the grouping ID bitmask, which distinguishes a total from a null label. The
    16 grouping sets are computed from pre-aggregated subtotals rather than individual trips.
    """
    attributes = [
        "quarter",
        "pickup_borough",
        "dropoff_borough",
        "payment_type_description",
    ]
    dimension_keys = ["pickup_location_id", "dropoff_location_id", "payment_type_id"]
    subtotals = compute_subtotals(
        fact, F.quarter("pickup_date_id").alias("quarter"), *dimension_keys
    )
    subtotals = with_zone(subtotals, zones, "pickup", pickup_borough="borough")
    subtotals = with_zone(subtotals, zones, "dropoff", dropoff_borough="borough")
    return (
        roll_up_subtotals(with_payment(subtotals, payments), *attributes)
        .cube(*map(F.col, attributes))
        .agg(
            F.grouping_id().cast("int").alias("rolled_up"),
            F.sum("trip_count").alias("trip_count"),
            sum_totals("exact_revenue").alias("exact_revenue"),
            F.sum("priced_trips").alias("priced_trips"),
        )
        .select("rolled_up", *attributes, "trip_count", revenue())
    )


def top_routes(fact: DataFrame, zones: DataFrame, count: int = 10) -> DataFrame:
    """Return the top routes by revenue per month and pickup borough, breaking ties by lowest ID."""
    route_keys = ["pickup_location_id", "dropoff_location_id"]
    routes = compute_subtotals(
        fact, month_start("pickup_at").alias("month"), *route_keys
    )
    revenue_desc = total_to_double("exact_revenue").desc(), F.desc(
        "exact_revenue.exact"
    )
    rank_window = Window.partitionBy("month", "borough").orderBy(
        *revenue_desc, *route_keys
    )
    return (
        with_zone(
            routes,
            zones.filter("borough IS NOT NULL"),
            "pickup",
            "inner",
            borough="borough",
        )
        .withColumn("route_rank", F.row_number().over(rank_window))
        .filter(F.col("route_rank") <= count)
        .withColumn("year_month", month_label("month"))
        .select(
            "year_month", "borough", "route_rank", *route_keys, "trip_count", revenue()
        )
    )


def card_tip_rate(fact: DataFrame, zones: DataFrame) -> DataFrame:
    """Compute card tip statistics per month and pickup borough. Only card trips record tips.

    The exact median is computed from a histogram, so no task has to hold all of a borough's trips.
    """
    keys = ["month", "borough"]
    trips = fact.filter(
        f"payment_type_id = {CARD_PAYMENT} AND tip_percentage IS NOT NULL"
    )
    histogram = materialize(
        with_zone(trips, zones, "pickup", borough="borough")
        .groupBy(month_start("pickup_at").alias("month"), "borough", "tip_percentage")
        .agg(
            F.count("*").alias("trips"),
            F.count_if(F.col("tip_amount") > 0).alias("tipped"),
        )
    )
    median_ranks = {
        "lower": lambda n: F.ceil(n / 2),
        "upper": lambda n: F.floor(n / 2) + 1,
    }
    medians = compute_order_statistics(
        histogram, keys, "tip_percentage", "trips", median_ranks
    )
    totals = histogram.groupBy(*keys).agg(
        F.sum("trips").alias("card_trips"),
        F.sum("tipped").alias("tipped_trips"),
        F.expr("sum(tip_percentage * trips) / sum(trips) AS avg_tip_percentage"),
    )
    return join_null_safe(totals, medians, keys).select(
        month_label("month").alias("year_month"),
        *totals.columns[1:],
        F.expr("(lower + upper) / 2 AS median_tip_percentage"),
    )


def revenue_by_user_grants(
    fact: DataFrame, zones: DataFrame, grants: DataFrame
) -> DataFrame:
    """Return monthly trip count and revenue per user for the pickup boroughs they can access.

    Overlapping grants are deduplicated to avoid double counting, then joined to monthly
    subtotals rather than individual trips. A null `scope` means unrestricted access.
    """
    wildcard_users = grants.filter(F.col("borough") == BOROUGH_WILDCARD).select(
        "user_id"
    )
    user_scopes = (
        grants.filter("borough IS NOT NULL")
        .join(broadcast_if_small(wildcard_users), "user_id", "left_anti")
        .selectExpr("user_id", "borough AS scope")
        .unionByName(wildcard_users, allowMissingColumns=True)
        .distinct()
    )
    zone_subtotals = compute_subtotals(
        fact, month_start("pickup_at").alias("month"), "pickup_location_id"
    )
    zone_scopes = F.explode(F.array_distinct(F.array("borough", F.lit(None))))
    labelled = with_zone(zone_subtotals, zones, "pickup", borough="borough")
    scoped = labelled.withColumn("scope", zone_scopes)
    user_subtotals = join_null_safe(
        roll_up_subtotals(scoped, "month", "scope"), user_scopes, ["scope"]
    )
    return roll_up_subtotals(
        user_subtotals, "user_id", month_label("month").alias("year_month")
    ).select("user_id", "year_month", "trip_count", revenue())


def revenue_by_zone_edition(
    fact: DataFrame, zone_lines: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Aggregate trips and revenue by zone name as of the pickup date, keeping unmatched trips.

    The effective lookup edition is resolved once per day of the period, which turns the as-of join
    into an equi-join. Zones missing from that edition do not fall back to older editions.
    """
    period_dates = date_range(settings.period_start, settings.period_end)
    dates_since_edition = F.filter(
        period_dates, lambda day: day >= F.col("edition_date")
    )
    effective_editions = (
        zone_lines.groupBy(F.greatest("edition_date", F.lit(settings.period_start)))
        .agg(F.max("edition_date").alias("edition_date"))
        .withColumn("pickup_date_id", F.explode(dates_since_edition))
        .groupBy("pickup_date_id")
        .agg(F.max("edition_date").alias("edition_date"))
    )
    valid_records = parse_zone_lines(zone_lines).filter("is_valid")
    zone_names = keep_latest(
        valid_records, ["edition_date", "locationid"], ["line_no"]
    ).selectExpr(
        "edition_date", "locationid AS pickup_location_id", "borough", "zone_name"
    )
    labelled = (
        compute_subtotals(fact, "pickup_date_id", "pickup_location_id")
        .join(broadcast_if_small(effective_editions), "pickup_date_id", "left")
        .join(
            broadcast_if_small(zone_names),
            ["edition_date", "pickup_location_id"],
            "left",
        )
    )
    keys = ["edition_date", "borough", "zone_name"]
    return roll_up_subtotals(labelled, *keys).select(*keys, "trip_count", revenue())
