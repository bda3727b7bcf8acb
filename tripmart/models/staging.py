"""Validate and deduplicate bronze rows into clean trips, with an audit trail of rejected rows.

The validation rules and column mapping are SQL strings, so DataFrames, streams and the catalog
view share one definition.
"""

from __future__ import annotations

from collections.abc import Collection, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmart.functions.times import timestamp_ntz_sql
from tripmart.operators.dedup import (
    keep_latest,
    keep_latest_range_partitioned,
    row_number_sql,
)
from tripmart.settings import DEFAULT_SETTINGS, Settings
from tripmart.sources.schemas import LINEAGE_COLUMNS, SOURCE_KEY

OUT_OF_PERIOD = "pickup_out_of_period"


def _is_finite_sql(column: str) -> str:
    return f"abs({column}) < double('infinity')"


def _fits_int_sql(column: str) -> str:
    return f"{column} > {-(2**31) - 1} AND {column} < {2**31}"


def _finite_or_null_sql(column: str) -> str:
    return f"CASE WHEN {_is_finite_sql(column)} THEN {column} END"


def _safe_cast_int_sql(column: str) -> str:
    return f"CASE WHEN {_fits_int_sql(column)} THEN CAST({column} AS INT) END"


def _code(column: str) -> str:
    """Return SQL that casts a code column to BIGINT.

    Some writers store integer columns that contain nulls as doubles, which must not change the key.
    """
    return f"try_cast({column} AS BIGINT)"


# Maps each clean column, in output order, to its SQL expression over bronze.
_COLUMN_EXPRESSIONS = {
    "vendor_id": _code("vendorid"),
    "pickup_location_id": _code("pulocationid"),
    "dropoff_location_id": _code("dolocationid"),
    "payment_type_id": _code("payment_type"),
    "rate_code_id": _safe_cast_int_sql("ratecodeid"),
    "store_and_fwd_flag": "store_and_fwd_flag",
    "pickup_at": "tpep_pickup_datetime",
    "dropoff_at": "tpep_dropoff_datetime",
    "passenger_count": _safe_cast_int_sql("passenger_count"),
    "trip_distance_miles": _finite_or_null_sql("trip_distance"),
    "fare_amount": _finite_or_null_sql("fare_amount"),
    "extra_amount": _finite_or_null_sql("extra"),
    "mta_tax_amount": _finite_or_null_sql("mta_tax"),
    "tip_amount": _finite_or_null_sql("tip_amount"),
    "tolls_amount": _finite_or_null_sql("tolls_amount"),
    "improvement_surcharge_amount": _finite_or_null_sql("improvement_surcharge"),
    "congestion_surcharge_amount": _finite_or_null_sql("congestion_surcharge"),
    "total_amount": _finite_or_null_sql("total_amount"),
    "_ingested_at": "_ingested_at",
    "_source_file": "_source_file",
}

# The clean column names for SOURCE_KEY, in the same order.
_TRIP_ID_HASH_COLUMNS = (
    "vendor_id",
    "pickup_at",
    "dropoff_at",
    "pickup_location_id",
    "dropoff_location_id",
)

# The same columns as a deduplication key. Grouping by them instead of their hash allows predicate
# pushdown on the pickup time, which comes first because it resolves nearly every sort comparison.
TRIP_KEY = (
    "pickup_at",
    "dropoff_at",
    "vendor_id",
    "pickup_location_id",
    "dropoff_location_id",
)

# Deduplication order: the latest load, then the higher total (so a charge outranks its reversal),
# then all remaining columns as tie-breakers, so the result never depends on row order.
_PRIMARY_PRECEDENCE = (*LINEAGE_COLUMNS, "total_amount")
PRECEDENCE = (
    *_PRIMARY_PRECEDENCE,
    *(
        name
        for name in _COLUMN_EXPRESSIONS
        if name not in _PRIMARY_PRECEDENCE + TRIP_KEY
    ),
)
CLEAN_COLUMNS = ("trip_id", *_COLUMN_EXPRESSIONS)


def _hash_sql(columns: Sequence[str]) -> str:
    vendor, pickup, dropoff, origin, destination = columns
    values = (_code(vendor), pickup, dropoff, _code(origin), _code(destination))
    concat_args = ", ".join(
        f"coalesce(CAST({value} AS STRING), '_null_')" for value in values
    )
    return f"md5(concat_ws('-', {concat_args}))"


def trip_id(columns: Sequence[str] = _TRIP_ID_HASH_COLUMNS) -> Column:
    """Return a surrogate key hashed from the vendor and the pickup and dropoff times and zones.

    The key is independent of the code columns' data types. Amounts are excluded, so a corrected
    trip keeps its id.
    """
    return F.expr(f"{_hash_sql(columns)} AS trip_id")


def get_distinct_trip_keys(bronze: DataFrame) -> DataFrame:
    """Return each distinct natural key with its `trip_id`, including those of invalid rows."""
    return (
        bronze.select(*SOURCE_KEY).distinct().select(trip_id(SOURCE_KEY), *SOURCE_KEY)
    )


def get_validation_rules(settings: Settings = DEFAULT_SETTINGS) -> dict[str, str]:
    """Return the predicates a bronze row must satisfy, keyed by reject reason in reporting order.

    A rule is violated only when it is false. Null means a missing value, which another rule reports.
    """
    pickup = "tpep_pickup_datetime"
    dropoff = "tpep_dropoff_datetime"
    start = timestamp_ntz_sql(settings.period_start)
    end = timestamp_ntz_sql(settings.period_end)
    max_duration = f"INTERVAL '{settings.max_duration.total_seconds():f}' SECOND"
    return {
        OUT_OF_PERIOD: f"{pickup} >= {start} AND {pickup} < {end}",
        "missing_pickup": f"{pickup} IS NOT NULL",
        "missing_dropoff": f"{dropoff} IS NOT NULL",
        "dropoff_not_after_pickup": f"{dropoff} > {pickup}",
        "duration_over_limit": f"{dropoff} <= {pickup} + {max_duration}",
        "missing_dropoff_zone": f"{_code('dolocationid')} IS NOT NULL",
        "missing_payment_type": f"{_code('payment_type')} IS NOT NULL",
        "missing_passenger_count": f"isnotnull(passenger_count) AND {_fits_int_sql('passenger_count')}",
        "missing_distance": f"isnotnull(trip_distance) AND {_is_finite_sql('trip_distance')}",
    }


def is_valid(settings: Settings = DEFAULT_SETTINGS) -> Column:
    """Return whether a bronze row passes every validation rule; never null."""
    return F.expr(_valid_sql(settings))


def is_out_of_period(settings: Settings = DEFAULT_SETTINGS) -> Column:
    """Return whether a bronze row's pickup time is outside the reporting period; null if missing."""
    return F.expr(f"NOT ({get_validation_rules(settings)[OUT_OF_PERIOD]})")


def get_valid_trips(
    bronze: DataFrame,
    settings: Settings = DEFAULT_SETTINGS,
    extra_charges: Mapping[str, str] | None = None,
) -> DataFrame:
    """Return the valid rows with clean names and types, without deduplicating or adding `trip_id`."""
    return bronze.filter(is_valid(settings)).selectExpr(*_select_list(extra_charges))


def prune_precedence(
    needed: Collection[str], precedence: Sequence[str] = PRECEDENCE
) -> Sequence[str]:
    """Return the prefix of `precedence` that determines the `needed` columns after deduplication.

    Every column is a tie-breaker, so Spark cannot prune any on its own. Columns after the last
    needed one are safe to drop, as they only order rows whose needed values are identical.
    """
    positions = [
        position for position, name in enumerate(precedence, start=1) if name in needed
    ]
    return precedence[: max(positions, default=0)]


def clean_trips(
    bronze: DataFrame,
    settings: Settings = DEFAULT_SETTINGS,
    *,
    needed: Collection[str] | None = None,
    extra_charges: Mapping[str, str] | None = None,
    in_order: bool = False,
) -> DataFrame:
    """Return valid trips deduplicated by `PRECEDENCE`, with clean names, types and a `trip_id`.

    Invalid rows are dropped first, so a newer invalid row never replaces an older valid one.

    Args:
        needed: The columns that the caller uses besides the id and `TRIP_KEY`; all by default.
            Only the columns that determine them are read and shuffled (see `prune_precedence`).
        extra_charges: Additional amount columns, mapping clean name to bronze name. They are the
            last tie-breakers.
        in_order: Range-partition by pickup time, so the result can be written without another
            shuffle.
    """
    precedence = [*PRECEDENCE, *(extra_charges or ())]
    if needed is not None:
        precedence = prune_precedence(needed, precedence)
    valid_trips = get_valid_trips(bronze, settings, extra_charges)
    valid_trips = valid_trips.selectExpr(
        *(name for name in valid_trips.columns if name in (*TRIP_KEY, *precedence))
    )
    if in_order:
        deduplicated = keep_latest_range_partitioned(
            valid_trips, TRIP_KEY, precedence or TRIP_KEY, TRIP_KEY
        )
    else:
        deduplicated = (
            keep_latest(valid_trips, TRIP_KEY, precedence)
            if precedence
            else valid_trips.distinct()
        )
    return deduplicated.select(trip_id(), "*")


def clean_trips_view_sql(
    bronze_table: str, settings: Settings = DEFAULT_SETTINGS
) -> str:
    """Return the SQL equivalent of `clean_trips`, for a view over a catalog table."""
    return f"""
        WITH valid AS (
            SELECT {", ".join(_select_list())} FROM {bronze_table} WHERE {_valid_sql(settings)}
        ), ranked AS (
            SELECT *, {row_number_sql(TRIP_KEY, PRECEDENCE)} AS _rank FROM valid
        )
        SELECT {_hash_sql(_TRIP_ID_HASH_COLUMNS)} AS trip_id, {", ".join(_COLUMN_EXPRESSIONS)} FROM ranked WHERE _rank = 1
    """


def rejected_trips(
    bronze: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return bronze rows with an out-of-period pickup for auditing, regardless of other violations."""
    out_of_period = bronze.filter(is_out_of_period(settings))
    return out_of_period.withColumn("reject_reason", F.lit(OUT_OF_PERIOD))


def quarantined_trips(
    bronze: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return each invalid bronze row with its first violated rule and its number of violations."""
    violations = {
        reason: f"({rule}) IS FALSE"
        for reason, rule in get_validation_rules(settings).items()
    }
    when_clauses = " ".join(
        f"WHEN {condition} THEN '{reason}'" for reason, condition in violations.items()
    )
    violation_count = " + ".join(
        f"int({condition})" for condition in violations.values()
    )
    return bronze.filter(~is_valid(settings)).selectExpr(
        "*",
        f"CASE {when_clauses} END AS reject_reason",
        f"{violation_count} AS broken_rules",
    )


def _valid_sql(settings: Settings) -> str:
    return " AND ".join(f"({rule})" for rule in get_validation_rules(settings).values())


def _select_list(extra_charges: Mapping[str, str] | None = None) -> list[str]:
    extra_expressions = {
        name: _finite_or_null_sql(source)
        for name, source in (extra_charges or {}).items()
    }
    return [
        f"{source} AS {name}"
        for name, source in (_COLUMN_EXPRESSIONS | extra_expressions).items()
    ]
