"""DuckDB SQL fragments shared by the jobs' SQL statements."""

from __future__ import annotations

BEFORE_JULY = "(FROM bronze_trips WHERE _ingested_at < '2024-07-01')"
BEFORE_OCTOBER = "(FROM bronze_trips WHERE _ingested_at < '2024-10-01')"
YEAR_MONTH = "strftime(pickup_at, '%Y-%m')"
PARTITION_PATH = "printf('year=%d/month=%02d', extract_year, extract_month)"

LATEST_DELIVERIES = """(
    FROM trip_extracts
    QUALIFY delivered_at = max(delivered_at) OVER (PARTITION BY extract_year, extract_month))"""

LANDED_BRONZE = f"""(
    SELECT * EXCLUDE (extract_year, extract_month, delivered_at),
           TIMESTAMP '2025-04-01' AS _ingested_at, {PARTITION_PATH} AS _source_file
    FROM {LATEST_DELIVERIES})"""

DELIVERIES_AS_BRONZE = """(
    SELECT *, delivered_at AS _ingested_at,
           printf('%04d-%02d', extract_year, extract_month) AS _source_file
    FROM trip_extracts)"""

TRIP_ID = """md5(concat_ws('-',
    coalesce(vendorid::VARCHAR, '_null_'),
    coalesce(tpep_pickup_datetime::VARCHAR, '_null_'),
    coalesce(tpep_dropoff_datetime::VARCHAR, '_null_'),
    coalesce(pulocationid::VARCHAR, '_null_'),
    coalesce(dolocationid::VARCHAR, '_null_')))"""

# DuckDB sorts nulls last in both directions.
DEDUP_ORDER_BY = """
    _ingested_at DESC, _source_file DESC, total_amount DESC, payment_type_id DESC,
    rate_code_id DESC, store_and_fwd_flag DESC, passenger_count DESC, trip_distance_miles DESC,
    fare_amount DESC, extra_amount DESC, mta_tax_amount DESC, tip_amount DESC, tolls_amount DESC,
    improvement_surcharge_amount DESC, congestion_surcharge_amount DESC, airport_fee_amount DESC"""


def finite_or_null(expr: str) -> str:
    """Build an expression that replaces NaN and infinite values with null."""
    return f"CASE WHEN isfinite({expr}) THEN {expr} END"


def cents(expr: str) -> str:
    """Build an expression that rounds to two decimal places.

    Casting via VARCHAR rounds the double's shortest decimal representation, not its binary value.
    """
    return f"round(({finite_or_null(expr)})::VARCHAR::DECIMAL(38,20), 2)::DECIMAL(20,2)"


def money_sum(expr: str) -> str:
    """Build an expression that sums monetary amounts using exact decimal arithmetic."""
    return f"sum({cents(expr)})::DOUBLE"


def money_mean(expr: str) -> str:
    """Build an expression that averages amounts to the nearest cent using integer arithmetic."""
    total_cents = f"(sum({cents(expr)}) * 100)::HUGEINT"
    count = f"nullif(count({expr}), 0)"
    return f"sign({total_cents}) * ((2 * abs({total_cents}) + {count}) // (2 * {count})) / 100"


REVENUE = f"{money_sum('total_amount')} AS revenue"
AVG_TICKET = f"{money_mean('total_amount')} AS avg_ticket"


def is_valid(years: str = "2024") -> str:
    """Build a predicate that matches valid bronze rows with a pickup in one of `years`."""
    return f"""coalesce(
        year(tpep_pickup_datetime) IN ({years})
        AND tpep_dropoff_datetime > tpep_pickup_datetime
        AND tpep_dropoff_datetime <= tpep_pickup_datetime + INTERVAL 3 HOUR
        AND dolocationid IS NOT NULL AND payment_type IS NOT NULL
        AND TRY_CAST(trunc(passenger_count) AS INTEGER) IS NOT NULL
        AND isfinite(trip_distance), false)"""


def valid(bronze_sql: str = "bronze_trips", years: str = "2024") -> str:
    """Build a subquery of valid rows with silver column names and the airport fee appended."""
    return f"""(
        SELECT {TRIP_ID} AS trip_id, vendorid AS vendor_id, pulocationid AS pickup_location_id,
               dolocationid AS dropoff_location_id, payment_type AS payment_type_id,
               TRY_CAST(trunc(ratecodeid) AS INTEGER) AS rate_code_id, store_and_fwd_flag,
               tpep_pickup_datetime AS pickup_at, tpep_dropoff_datetime AS dropoff_at,
               TRY_CAST(trunc(passenger_count) AS INTEGER) AS passenger_count,
               trip_distance AS trip_distance_miles,
               {finite_or_null("fare_amount")} AS fare_amount,
               {finite_or_null("extra")} AS extra_amount,
               {finite_or_null("mta_tax")} AS mta_tax_amount,
               {finite_or_null("tip_amount")} AS tip_amount,
               {finite_or_null("tolls_amount")} AS tolls_amount,
               {finite_or_null("improvement_surcharge")} AS improvement_surcharge_amount,
               {finite_or_null("congestion_surcharge")} AS congestion_surcharge_amount,
               {finite_or_null("total_amount")} AS total_amount,
               _ingested_at, _source_file,
               {finite_or_null("airport_fee")} AS airport_fee_amount
        FROM {bronze_sql} WHERE {is_valid(years)})"""


def winners(
    bronze_sql: str = "bronze_trips", years: str = "2024", per: str = "trip_id"
) -> str:
    """Build a subquery that deduplicates valid rows on the `per` columns, keeping the latest."""
    return f"""(
        FROM {valid(bronze_sql, years)}
        QUALIFY row_number() OVER (PARTITION BY {per} ORDER BY {DEDUP_ORDER_BY}) = 1)"""


def fact(
    bronze_sql: str = "bronze_trips", years: str = "2024", more_columns: str = ""
) -> str:
    """Build a subquery for a full rebuild of the fact table."""
    duration_minutes = "date_diff('second', pickup_at, dropoff_at) / 60"
    amount_per_mile = (
        "CASE WHEN trip_distance_miles > 0 THEN total_amount / trip_distance_miles END"
    )
    tip_percentage = "CASE WHEN fare_amount > 0 THEN tip_amount / fare_amount * 100 END"
    return f"""(
        SELECT trip_id, pickup_at::DATE AS pickup_date_id, pickup_location_id, dropoff_location_id,
               payment_type_id, vendor_id, rate_code_id, store_and_fwd_flag, pickup_at, dropoff_at,
               passenger_count, trip_distance_miles, fare_amount, extra_amount, mta_tax_amount,
               tip_amount, tolls_amount, improvement_surcharge_amount, congestion_surcharge_amount,
               total_amount,
               {cents(duration_minutes)}::DOUBLE AS trip_duration_minutes,
               {cents(amount_per_mile)}::DOUBLE AS amount_per_mile,
               {cents(tip_percentage)}::DOUBLE AS tip_percentage, {more_columns}
        FROM {winners(bronze_sql, years)})"""


def merge_with_lookback(target_sql: str, source_sql: str) -> str:
    """Build a subquery that upserts source fact rows into the target with a 72-hour lookback."""
    return f"""(
        WITH kept AS {target_sql},
        taken AS (
            FROM {source_sql}
            WHERE coalesce(pickup_at >= (SELECT max(pickup_at) FROM kept) - INTERVAL 72 HOUR, true))
        FROM taken UNION ALL FROM kept ANTI JOIN taken USING (trip_id))"""


def with_corrections(trips_sql: str, corrections_sql: str = "fare_corrections") -> str:
    """Build a subquery that applies fare deltas to fact rows and counts corrections per trip."""
    corrected_amounts = ", ".join(
        f"if(delta <> 0, round({name}::VARCHAR::DECIMAL(38,20) + delta, 2)::DOUBLE, {name})"
        f" AS {name}"
        for name in ("fare_amount", "total_amount")
    )
    return f"""(
        SELECT * REPLACE ({corrected_amounts}) FROM {trips_sql} LEFT JOIN (
            SELECT {TRIP_ID} AS trip_id, sum({cents("fare_delta")})::DECIMAL(18,2) AS delta,
                   count(*) AS corrections
            FROM (SELECT DISTINCT * FROM {corrections_sql}) WHERE isfinite(fare_delta) GROUP BY ALL
        ) USING (trip_id))"""


def days(start: str = "2024-01-01", end: str = "2025-01-01") -> str:
    """Build a subquery of dates from `start` (inclusive) to `end` (exclusive)."""
    return f"""(
        SELECT range::DATE AS date_id FROM range(DATE '{start}', DATE '{end}', INTERVAL 1 DAY))"""


CLEAN_TRIPS = f"(SELECT * EXCLUDE (airport_fee_amount) FROM {winners()})"
FACT = fact()
INCREMENTAL_FACT = merge_with_lookback(
    merge_with_lookback(fact(BEFORE_JULY), fact(BEFORE_OCTOBER)), FACT
)
