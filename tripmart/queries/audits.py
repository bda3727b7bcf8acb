"""Load and fare audit queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tripmart.models.staging import clean_trips
from tripmart.operators.changes import union_with_label
from tripmart.quality import distributions, fares, loads
from tripmart.queries import sql_parts as sql
from tripmart.queries.inputs import Inputs
from tripmart.sources.warehouse import Warehouse


def load_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return row count, earliest ingestion time and distinct file count for bronze and silver."""
    bronze = Inputs(spark, data_dir).bronze
    layers = {"bronze": bronze, "silver": clean_trips(bronze, needed=loads.LOAD)}
    return union_with_label(
        "layer", {name: loads.load_audit(df) for name, df in layers.items()}
    )


LOAD_AUDIT_SQL = " UNION ALL ".join(
    f"""SELECT '{layer}' AS layer, count(*) AS row_count, min(_ingested_at) AS first_ingested_at,
               count(DISTINCT _source_file) AS source_files
        FROM {relation}"""
    for layer, relation in {"bronze": "bronze_trips", "silver": sql.CLEAN_TRIPS}.items()
)


def load_rejection_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each load's rows by outcome and compare its rejection rate with the previous load's."""
    return loads.rejection_trend(Inputs(spark, data_dir).bronze)


LOAD_REJECTION_TREND_SQL = f"""
    WITH loads AS (
        SELECT _source_file, _ingested_at, count(*) AS bronze_rows,
               count(*) FILTER (year(tpep_pickup_datetime) <> 2024) AS out_of_period_rows,
               count(*) FILTER (NOT {sql.is_valid()}) AS invalid
        FROM bronze_trips GROUP BY ALL),
    survivors AS (SELECT _source_file, _ingested_at, count(*) AS kept FROM {sql.CLEAN_TRIPS} GROUP BY ALL)
    SELECT _source_file, _ingested_at, bronze_rows, out_of_period_rows,
           invalid - out_of_period_rows AS other_invalid_rows,
           bronze_rows - invalid - coalesce(kept, 0) AS superseded_rows,
           coalesce(kept, 0) AS accepted_rows, 100 * invalid / bronze_rows AS reject_pct,
           lag(reject_pct) OVER (ORDER BY _ingested_at, _source_file) AS previous_reject_pct
    FROM loads LEFT JOIN survivors USING (_source_file, _ingested_at)"""


def late_arrival_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile late-arriving trips per ingestion time, to help size the lookback window."""
    return loads.late_arrivals(Inputs(spark, data_dir).bronze)


LATE_ARRIVAL_PROFILE_SQL = f"""
    WITH arrivals AS (
        SELECT trip_id, pickup_at, min(_ingested_at) AS _ingested_at
        FROM {sql.valid()} GROUP BY ALL),
    marked AS (
        SELECT *, max(pickup_at) OVER (
                      ORDER BY _ingested_at RANGE UNBOUNDED PRECEDING EXCLUDE GROUP) AS high_mark
        FROM arrivals)
    SELECT _ingested_at, high_mark, count(*) AS new_trips,
           count(*) FILTER (pickup_at < high_mark) AS late_trips,
           count(*) FILTER (pickup_at < high_mark - INTERVAL 72 HOUR) AS beyond_lookback,
           max(epoch_us(high_mark) - epoch_us(pickup_at)) FILTER (pickup_at < high_mark) // 1000000
               AS max_late_seconds
    FROM marked GROUP BY ALL"""


def republished_file_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the trips that were added, removed or changed each time a file was reloaded."""
    return loads.republished_changes(Inputs(spark, data_dir).bronze)


REPUBLISHED_FILE_DIFF_SQL = f"""
    WITH loaded AS (
        SELECT * EXCLUDE (airport_fee_amount)
        FROM {sql.winners(per="_source_file, _ingested_at, trip_id")}),
    reloads AS (
        SELECT _source_file AS file, _ingested_at AS later,
               lag(_ingested_at) OVER (PARTITION BY _source_file ORDER BY _ingested_at) AS earlier
        FROM (SELECT DISTINCT _source_file, _ingested_at FROM bronze_trips)
        QUALIFY earlier IS NOT NULL),
    was AS (
        SELECT loaded.* REPLACE (later AS _ingested_at)
        FROM loaded JOIN reloads ON _source_file = file AND _ingested_at = earlier),
    became AS (
        SELECT loaded.* FROM loaded JOIN reloads ON _source_file = file AND _ingested_at = later)
    SELECT _source_file, _ingested_at, trip_id,
           CASE WHEN lost.trip_id IS NULL THEN 'added'
                WHEN gained.trip_id IS NULL THEN 'removed' ELSE 'changed' END AS change_kind,
           lost.total_amount AS old_total, gained.total_amount AS new_total
    FROM (FROM was EXCEPT FROM became) AS lost
    FULL JOIN (FROM became EXCEPT FROM was) AS gained USING (_source_file, _ingested_at, trip_id)"""


def approx_distinct_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct trips and routes per file and overall from stored per-file sketches."""
    sketch_table = Warehouse.temporary(spark).table("file_sketches")
    sketch_table.replace(loads.file_sketches(Inputs(spark, data_dir).bronze))
    return loads.distinct_estimates(sketch_table.read())


def fare_component_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize discrepancies between totals and summed charges, per file and vendor."""
    return fares.summarize_fare_discrepancies(Inputs(spark, data_dir).bronze)


_CHARGE_COLUMNS = (
    """fare_amount extra mta_tax tip_amount tolls_amount improvement_surcharge
              congestion_surcharge airport_fee""".split()
)
FARE_COMPONENT_GAPS_SQL = f"""
    SELECT _source_file, vendorid, count(*) AS checked_rows, count(*) FILTER (gap <> 0) AS gap_rows,
           sum(gap)::DOUBLE AS net_gap, max(abs(gap))::DOUBLE AS largest_gap
    FROM (
        SELECT *, {sql.cents("total_amount")}
                  - {" - ".join(f"coalesce({sql.cents(name)}, 0)" for name in _CHARGE_COLUMNS)} AS gap
        FROM bronze_trips WHERE isfinite(total_amount))
    GROUP BY ALL"""


def charge_reversal_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find charges with a matching reversal in the same load."""
    return fares.find_reversal_pairs(Inputs(spark, data_dir).bronze)


CHARGE_REVERSAL_PAIRS_SQL = f"""
    WITH totals AS (
        SELECT _source_file, _ingested_at, {sql.TRIP_ID} AS trip_id,
               ({sql.cents("total_amount")} * 100)::BIGINT AS cents, count(*) AS copies
        FROM bronze_trips GROUP BY ALL)
    SELECT _source_file, _ingested_at, trip_id, charge.cents AS amount_cents,
           charge.copies AS charge_rows, reversal.copies AS reversal_rows
    FROM totals AS charge JOIN totals AS reversal USING (_source_file, _ingested_at, trip_id)
    WHERE charge.cents > 0 AND reversal.cents = -charge.cents"""


def correction_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each manual fare correction can be applied, with the reason if it cannot."""
    inputs = Inputs(spark, data_dir)
    return fares.classify_corrections(
        inputs.table("fare_corrections"), inputs.fact("trip_id")
    )


CORRECTION_OUTCOMES_SQL = f"""
    SELECT *, CASE WHEN isfinite(fare_delta) IS NOT true THEN 'unusable_delta'
                   WHEN trip_id IN (SELECT trip_id FROM {sql.FACT}) THEN 'applicable'
                   ELSE 'unknown_trip' END AS outcome
    FROM (SELECT DISTINCT correction_id, {sql.TRIP_ID} AS trip_id, fare_delta
          FROM fare_corrections)"""


def route_fare_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find trips whose fare is an outlier for their route."""
    return fares.find_route_outliers(Inputs(spark, data_dir).stored_fact("fare_amount"))


ROUTE_FARE_OUTLIERS_SQL = f"""
    WITH ranked AS (
        SELECT trip_id, pickup_location_id, dropoff_location_id, fare_amount,
               {sql.cents("fare_amount")} AS fare, count(*) OVER route AS n,
               row_number() OVER (route ORDER BY fare_amount) AS position
        FROM {sql.FACT} WHERE fare_amount > 0 AND pickup_location_id IS NOT NULL
        WINDOW route AS (PARTITION BY pickup_location_id, dropoff_location_id)),
    fenced AS (
        SELECT *, max(fare) FILTER (position = ceil(n / 4)) OVER route AS low,
                  max(fare) FILTER (position = ceil(3 * n / 4)) OVER route AS high
        FROM ranked WHERE n >= 8
        WINDOW route AS (PARTITION BY pickup_location_id, dropoff_location_id))
    SELECT trip_id, pickup_location_id, dropoff_location_id, fare_amount,
           low::DOUBLE AS q1, high::DOUBLE AS q3, if(fare < low, 'low', 'high') AS side
    FROM fenced WHERE fare NOT BETWEEN low - 1.5 * (high - low) AND high + 1.5 * (high - low)"""


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group trips that were resubmitted with timestamps a few seconds apart."""
    return fares.find_near_duplicates(
        Inputs(spark, data_dir).stored_fact("trip_distance_miles")
    )


NEAR_DUPLICATE_GROUPS_SQL = f"""
    WITH RECURSIVE fact AS {sql.FACT},
    links AS MATERIALIZED (
        SELECT a.trip_id, b.trip_id AS other
        FROM fact AS a JOIN fact AS b
            ON a.vendor_id IS NOT DISTINCT FROM b.vendor_id
            AND a.pickup_location_id IS NOT DISTINCT FROM b.pickup_location_id
            AND a.dropoff_location_id = b.dropoff_location_id
            AND a.trip_distance_miles = b.trip_distance_miles
        WHERE a.trip_id <> b.trip_id
            AND abs(epoch_us(a.pickup_at) - epoch_us(b.pickup_at)) <= 5000000
            AND abs(epoch_us(a.dropoff_at) - epoch_us(b.dropoff_at)) <= 5000000),
    reached AS (
        FROM links
        UNION
        SELECT reached.trip_id, links.other
        FROM reached JOIN links ON reached.other = links.trip_id)
    SELECT reached.trip_id, first(other ORDER BY pickup_at, other) AS group_id,
           count(*) AS group_size
    FROM reached JOIN fact ON other = fact.trip_id GROUP BY ALL"""


def monthly_distribution_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute month-over-month distribution drift for each measure and categorical column."""
    columns = (
        "pickup_at",
        *distributions.MEASURE_COLUMNS,
        *distributions.CATEGORICAL_COLUMNS,
    )
    return distributions.compute_monthly_drift(Inputs(spark, data_dir).fact(*columns))


_VALUES_BY_MONTH = " UNION ALL ".join(
    f"""SELECT date_trunc('month', pickup_at) AS month, '{name}' AS column_name,
               {name}::DOUBLE AS value FROM fact WHERE {name} IS NOT NULL"""
    for name in (*distributions.MEASURE_COLUMNS, *distributions.CATEGORICAL_COLUMNS)
)
MONTHLY_DISTRIBUTION_DRIFT_SQL = f"""
    WITH fact AS {sql.FACT}, seen AS ({_VALUES_BY_MONTH}), counts AS (
        SELECT month + to_months(back) AS later, column_name, value,
               count(*) FILTER (back = 0) AS a, count(*) FILTER (back = 1) AS b
        FROM (SELECT *, unnest([0, 1]) AS back FROM seen) GROUP BY ALL),
    shares AS (
        SELECT *, (sum(a) OVER whole)::BIGINT AS value_count,
               (sum(b) OVER whole)::BIGINT AS previous_count,
               sum(a) OVER (whole ORDER BY value) AS a_so_far,
               sum(b) OVER (whole ORDER BY value) AS b_so_far
        FROM counts WINDOW whole AS (PARTITION BY later, column_name))
    SELECT strftime(later, '%Y-%m') AS year_month, column_name, value_count, previous_count,
           if(ends_with(column_name, '_id'), sum(abs(a / value_count - b / previous_count)) / 2,
              max(abs(a_so_far / value_count - b_so_far / previous_count))) AS drift
    FROM shares WHERE value_count > 0 AND previous_count > 0
    GROUP BY later, column_name, value_count, previous_count"""
