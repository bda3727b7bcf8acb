"""Reports on revenue, demand and the flow of cabs between zones."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tripmart.analytics import demand, flows, revenue
from tripmart.models.dimensions import dim_date
from tripmart.models.marts import revenue_by_zone
from tripmart.queries import sql_parts as sql
from tripmart.queries.ingestion import LOAD_ZONE_CSV_SQL
from tripmart.queries.inputs import Inputs

_ROUTE_KEYS = ("pickup_location_id", "dropoff_location_id")
_WITH_PICKUP_ZONE = (
    f"{sql.FACT} LEFT JOIN zone_lookup ON pickup_location_id = locationid"
)


def revenue_by_destination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trip count, revenue and average ticket per dropoff borough and zone name."""
    inputs = Inputs(spark, data_dir)
    return revenue_by_zone(
        inputs.fact(*_ROUTE_KEYS, "total_amount"), inputs.zones, end="dropoff"
    )


REVENUE_BY_DESTINATION_SQL = f"""
    SELECT borough, zone_name, count(*) AS trip_count, {sql.REVENUE}, {sql.AVG_TICKET}
    FROM {sql.FACT} JOIN zone_lookup ON dropoff_location_id = locationid GROUP BY ALL"""


def trips_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trip count, revenue and average duration by day of week and pickup hour."""
    fact_df = Inputs(spark, data_dir).fact(
        "pickup_at", "total_amount", "trip_duration_minutes"
    )
    return demand.trips_by_hour(fact_df)


TRIPS_BY_HOUR_SQL = f"""
    SELECT dayofweek(pickup_at)::INTEGER + 1 AS day_of_week,
           hour(pickup_at)::INTEGER AS pickup_hour,
           isodow(pickup_at) > 5 AS is_weekend, count(*) AS trip_count, {sql.REVENUE},
           avg(trip_duration_minutes) AS avg_duration_minutes
    FROM {sql.FACT} GROUP BY ALL"""


def calendar_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join daily trip counts to the date dimension to reveal dates with no loaded data."""
    return demand.calendar_coverage(
        Inputs(spark, data_dir).fact("pickup_date_id"), dim_date(spark)
    )


CALENDAR_COVERAGE_SQL = f"""
    SELECT date_id, year(date_id)::INTEGER AS year, month(date_id)::INTEGER AS month,
           day(date_id)::INTEGER AS day, dayofweek(date_id)::INTEGER + 1 AS day_of_week,
           quarter(date_id)::INTEGER AS quarter, isodow(date_id) > 5 AS is_weekend,
           count(trip_id) AS trip_count
    FROM {sql.days()} LEFT JOIN {sql.FACT} ON date_id = pickup_date_id GROUP BY ALL"""


def card_tip_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean and median tip percentage of card trips per month and pickup borough."""
    inputs = Inputs(spark, data_dir)
    columns = (
        "pickup_at",
        "pickup_location_id",
        "payment_type_id",
        "tip_amount",
        "tip_percentage",
    )
    return revenue.card_tip_rate(inputs.fact(*columns), inputs.zones)


CARD_TIP_RATE_SQL = f"""
    SELECT {sql.YEAR_MONTH} AS year_month, borough, count(*) AS card_trips,
           count(*) FILTER (tip_amount > 0) AS tipped_trips,
           avg(tip_percentage) AS avg_tip_percentage,
           median(tip_percentage) AS median_tip_percentage
    FROM {_WITH_PICKUP_ZONE}
    WHERE payment_type_id = 1 AND tip_percentage IS NOT NULL GROUP BY ALL"""


def star_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cube trip count and revenue by quarter, pickup borough, dropoff borough and payment type."""
    inputs = Inputs(spark, data_dir)
    fact_df = inputs.fact(
        "pickup_date_id", *_ROUTE_KEYS, "payment_type_id", "total_amount"
    )
    return revenue.revenue_cube(fact_df, inputs.zones, inputs.payments)


_CUBE_DIMENSIONS = "quarter, pickup_borough, dropoff_borough, payment_type_description"
STAR_CUBE_SQL = f"""
    SELECT grouping({_CUBE_DIMENSIONS})::INTEGER AS rolled_up, {_CUBE_DIMENSIONS}, count(*) AS trip_count, {sql.REVENUE}
    FROM (
        SELECT quarter(pickup_at)::INTEGER AS quarter, origin.borough AS pickup_borough,
               destination.borough AS dropoff_borough, payment_type_description, total_amount
        FROM {sql.FACT}
        LEFT JOIN zone_lookup AS origin ON pickup_location_id = origin.locationid
        LEFT JOIN zone_lookup AS destination ON dropoff_location_id = destination.locationid
        LEFT JOIN payment_lookup USING (payment_type_id))
    GROUP BY CUBE ({_CUBE_DIMENSIONS}) HAVING trip_count > 0"""


def top_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 routes by revenue per month and pickup borough."""
    inputs = Inputs(spark, data_dir)
    return revenue.top_routes(
        inputs.fact("pickup_at", *_ROUTE_KEYS, "total_amount"), inputs.zones
    )


TOP_ROUTES_SQL = f"""
    SELECT year_month, borough,
           row_number() OVER (
               PARTITION BY year_month, borough
               ORDER BY revenue DESC, pickup_location_id, dropoff_location_id
           )::INTEGER AS route_rank,
           pickup_location_id, dropoff_location_id, trip_count, revenue
    FROM (
        SELECT {sql.YEAR_MONTH} AS year_month, borough, pickup_location_id, dropoff_location_id,
               count(*) AS trip_count, {sql.REVENUE}
        FROM {_WITH_PICKUP_ZONE} WHERE borough IS NOT NULL GROUP BY ALL)
    QUALIFY route_rank <= 10"""


def daily_calendar_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a gap-filled daily series per zone, with rolling 7-day and year-to-date totals."""
    inputs = Inputs(spark, data_dir)
    fact_df = inputs.fact("pickup_date_id", "pickup_location_id", "total_amount")
    return demand.daily_series(fact_df, inputs.zones)


DAILY_CALENDAR_SERIES_SQL = f"""
    WITH daily AS (
        SELECT date_id, zone_id, count(trip_id) AS trip_count,
               coalesce(sum({sql.cents("total_amount")}), 0) AS earned
        FROM (
            SELECT locationid AS zone_id, DATE '2024-01-01' + unnest(range(366))::INTEGER AS date_id
            FROM zone_lookup)
        LEFT JOIN {sql.FACT} ON date_id = pickup_date_id AND zone_id = pickup_location_id
        GROUP BY ALL)
    SELECT date_id, zone_id, trip_count, earned::DOUBLE AS revenue,
           sum(trip_count) OVER (in_zone ROWS 6 PRECEDING)::BIGINT AS trips_7d,
           sum(earned) OVER (in_zone)::DOUBLE AS revenue_to_date
    FROM daily WINDOW in_zone AS (PARTITION BY zone_id ORDER BY date_id)"""


def warning_rate_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily violations of the two warning checks and flag spikes in the violation rate."""
    columns = ("pickup_date_id", "payment_type_id", "tip_amount", "total_amount")
    return demand.warning_rate_spikes(Inputs(spark, data_dir).fact(*columns))


WARNING_RATE_SPIKES_SQL = f"""
    WITH daily AS (
        SELECT pickup_date_id, unnest(['negative_total', 'tip_without_card']) AS warning,
               count(*) AS trip_count,
               unnest([count(*) FILTER (total_amount < 0),
                       count(*) FILTER (tip_amount > 0 AND payment_type_id <> 1)]) AS violations
        FROM {sql.FACT} GROUP BY pickup_date_id)
    SELECT today.*, sum(past.violations) / sum(past.trip_count) AS baseline_rate,
           coalesce(
               today.violations >= 5
               AND today.violations * sum(past.trip_count)
                   > 3 * sum(past.violations) * today.trip_count,
               false) AS is_spike
    FROM daily AS today LEFT JOIN daily AS past
        ON today.warning = past.warning
        AND today.pickup_date_id - past.pickup_date_id BETWEEN 1 AND 28
    GROUP BY today.pickup_date_id, today.warning, today.trip_count, today.violations"""


def large_group_rate_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the share and lift of trips with more than four passengers per rate code.

    Shows whether large parties are associated with the group-ride rate code.
    """
    return demand.large_party_rates(
        Inputs(spark, data_dir).fact("rate_code_id", "passenger_count")
    )


LARGE_GROUP_RATE_CODES_SQL = f"""
    SELECT *, large_trips / trip_count AS large_share,
           large_share / nullif(sum(large_trips) OVER () / sum(trip_count) OVER (), 0) AS lift
    FROM (
        SELECT rate_code_id, count(*) AS trip_count,
               count(*) FILTER (passenger_count > 4) AS large_trips
        FROM {sql.FACT} GROUP BY ALL)"""


def user_visible_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly trip count and revenue per report user, applying row-level security."""
    inputs = Inputs(spark, data_dir)
    fact_df = inputs.fact("pickup_at", "pickup_location_id", "total_amount")
    return revenue.revenue_by_user_grants(
        fact_df, inputs.zones, inputs.table("access_grants")
    )


USER_VISIBLE_REVENUE_SQL = f"""
    WITH cells AS (
        SELECT {sql.YEAR_MONTH} AS year_month, borough, count(*) AS trips,
               sum({sql.cents("total_amount")}) AS earned
        FROM {_WITH_PICKUP_ZONE} GROUP BY ALL)
    SELECT user_id, year_month, sum(trips)::BIGINT AS trip_count, sum(earned)::DOUBLE AS revenue
    FROM (
        SELECT DISTINCT user_id, cells.*
        FROM cells JOIN access_grants ON access_grants.borough IN ('*', cells.borough))
    GROUP BY ALL"""


def revenue_by_zone_edition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate revenue by the zone name in effect on each trip's pickup date."""
    inputs = Inputs(spark, data_dir)
    fact_df = inputs.fact("pickup_date_id", "pickup_location_id", "total_amount")
    return revenue.revenue_by_zone_edition(fact_df, inputs.table("zone_csv_lines"))


REVENUE_BY_ZONE_EDITION_SQL = f"""
    WITH names AS (
        SELECT edition_date, locationid AS pickup_location_id, borough, zone_name
        FROM ({LOAD_ZONE_CSV_SQL}) WHERE is_valid
        QUALIFY line_no = max(line_no) OVER (PARTITION BY edition_date, locationid)),
    dated AS (
        SELECT *, (SELECT max(lines.edition_date) FROM zone_csv_lines AS lines
                   WHERE lines.edition_date <= pickup_date_id) AS edition_date
        FROM {sql.FACT})
    SELECT edition_date, borough, zone_name, count(*) AS trip_count, {sql.REVENUE}
    FROM dated LEFT JOIN names USING (edition_date, pickup_location_id) GROUP BY ALL"""


def zone_flow_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly net inflow (dropoffs minus pickups) per zone, with a daily running total."""
    return flows.flow_balance(
        Inputs(spark, data_dir).fact("pickup_at", "dropoff_at", *_ROUTE_KEYS)
    )


ZONE_FLOW_BALANCE_SQL = f"""
    WITH fact AS {sql.FACT}, ends (zone_id, moment, is_pickup) AS (
        SELECT pickup_location_id, pickup_at, true FROM fact WHERE pickup_location_id IS NOT NULL
        UNION ALL SELECT dropoff_location_id, dropoff_at, false FROM fact),
    hourly AS (
        SELECT zone_id, date_trunc('hour', moment) AS hour_start,
               count(*) FILTER (is_pickup) AS pickups, count(*) FILTER (NOT is_pickup) AS dropoffs
        FROM ends GROUP BY ALL)
    SELECT *, dropoffs - pickups AS net_inflow,
           sum(dropoffs - pickups) OVER (
               PARTITION BY zone_id, hour_start::DATE ORDER BY hour_start)::BIGINT AS day_balance
    FROM hourly"""


def zone_flow_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score zones by their centrality in each month's pickup-to-dropoff flow graph."""
    return flows.flow_rank(Inputs(spark, data_dir).fact("pickup_at", *_ROUTE_KEYS))


def zone_travel_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return zone-to-zone travel times, using shortest paths to fill in unobserved pairs."""
    return flows.shortest_travel_times(
        Inputs(spark, data_dir).fact("pickup_at", "dropoff_at", *_ROUTE_KEYS)
    )


def occupied_cabs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return active trips, occupied seconds and peak concurrent trips per hour."""
    return demand.hourly_occupancy(
        Inputs(spark, data_dir).fact("pickup_at", "dropoff_at")
    )


OCCUPIED_CABS_SQL = f"""
    WITH trips AS (
        SELECT date_trunc('second', pickup_at) AS a, date_trunc('second', dropoff_at) AS b
        FROM {sql.FACT}),
    pieces AS (
        SELECT hour_start, greatest(a, hour_start) AS a, least(b, hour_start + INTERVAL 1 HOUR) AS b
        FROM (SELECT *, unnest(range(date_trunc('hour', a), b, INTERVAL 1 HOUR)) AS hour_start
              FROM trips WHERE a < b)),
    peaks AS (
        SELECT hour_start, count(*) AS peak_trips, peak_at
        FROM (SELECT DISTINCT hour_start, a AS peak_at FROM pieces) JOIN pieces USING (hour_start)
        WHERE a <= peak_at AND peak_at < b GROUP BY hour_start, peak_at
        QUALIFY row_number() OVER (PARTITION BY hour_start ORDER BY peak_trips DESC, peak_at) = 1)
    SELECT hour_start, count(*) AS active_trips,
           sum(date_diff('second', a, b))::BIGINT AS occupied_seconds, peak_trips, peak_at
    FROM pieces JOIN peaks USING (hour_start) GROUP BY ALL"""
