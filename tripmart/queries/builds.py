"""End-to-end warehouse build queries."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tripmart.operators.changes import union_with_label
from tripmart.plans.build import (
    build_models,
    build_then_test,
    build_warehouse,
    run_raw_to_gold,
)
from tripmart.plans.history import capture_history
from tripmart.quality.failures import store_failures, read_failures
from tripmart.queries import sql_parts as sql
from tripmart.queries.ingestion import LOAD_TIMES
from tripmart.queries.inputs import (
    MONTHLY_PARTITION_SETTINGS,
    RUN_DATES,
    Inputs,
    get_cumulative_snapshots,
)
from tripmart.sources.schemas import create_summary_df
from tripmart.sources.warehouse import Warehouse

# The (label, sub_label) expressions used to union the marts into a common schema.
_MART_LABELS = {
    "trips_by_month": ("year_month", "NULL"),
    "trips_by_vendor": ("vendor_id", "NULL"),
    "revenue_by_zone": ("borough", "zone_name"),
    "revenue_by_payment": ("payment_type_description", "NULL"),
}


def warehouse_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return model statuses and row counts after mid-year and final builds of one warehouse."""
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    summary_rows = []
    for run_no, bronze_df in enumerate(
        get_cumulative_snapshots(inputs.whole_bronze, RUN_DATES[:1]), start=1
    ):
        reopened_warehouse = Warehouse(spark, warehouse.root.path)
        result = build_warehouse(reopened_warehouse, inputs.sources(bronze_df))
        for model, status in result.status.items():
            summary_rows.append((run_no, model, status, result.row_counts[model]))
    return create_summary_df(
        spark, summary_rows, "run_no int, model string, status string, row_count long"
    )


def _build_run_sql(run_no: int, bronze_sql: str) -> str:
    """Return CTEs for one run's fact table and each model's built/fails flags and row count."""
    clean_ok_sql = f"""NOT EXISTS (
        FROM {sql.winners(bronze_sql)} WHERE pickup_location_id IS NULL OR total_amount IS NULL)"""
    fact_cte = f"fact_{run_no}"
    source_sql = f"(FROM {sql.fact(bronze_sql)} WHERE {clean_ok_sql})"
    has_orphans_sql = f"""EXISTS (
        FROM {fact_cte}
        WHERE pickup_location_id NOT IN (SELECT locationid FROM zone_lookup)
           OR dropoff_location_id NOT IN (SELECT locationid FROM zone_lookup)
           OR payment_type_id NOT IN (SELECT payment_type_id FROM payment_lookup))"""
    fact_ok_sql = f"(SELECT built AND NOT fails FROM gate_{run_no})"
    rejected_sql = f"{bronze_sql} WHERE year(tpep_pickup_datetime) <> 2024"
    return f"""
    {fact_cte} AS {sql.merge_with_lookback(f"(FROM fact_{run_no - 1})", source_sql)},
    gate_{run_no} AS (SELECT {clean_ok_sql} AS built, {has_orphans_sql} AS fails),
    run_{run_no} (model, built, fails, rows) AS (
        SELECT 'dim_date', true, false, 366
        UNION ALL SELECT 'dim_zone', true, false, count(*) FROM zone_lookup
        UNION ALL SELECT 'dim_payment_type', true, false, count(*) FROM payment_lookup
        UNION ALL SELECT 'rejected_trips', true, false, count(*) FROM {rejected_sql}
        UNION ALL SELECT 'clean_trips', true, (SELECT NOT built FROM gate_{run_no}), count(*)
                  FROM {sql.winners(bronze_sql)}
        UNION ALL SELECT 'trip_fact', built, fails, (SELECT count(*) FROM {fact_cte}) FROM gate_{run_no}
        UNION ALL SELECT 'trips_by_month', {fact_ok_sql}, false, count(DISTINCT {sql.YEAR_MONTH})
                  FROM {fact_cte}
        UNION ALL SELECT 'trips_by_vendor', {fact_ok_sql}, count(vendor_id) < count(*), count(*)
                  FROM (SELECT DISTINCT vendor_id FROM {fact_cte})
        UNION ALL SELECT 'revenue_by_zone', {fact_ok_sql}, count(borough || zone_name) < count(*),
                         count(*)
                  FROM (SELECT DISTINCT borough, zone_name
                        FROM {fact_cte} JOIN zone_lookup ON pickup_location_id = locationid)
        UNION ALL SELECT 'revenue_by_payment', {fact_ok_sql}, false,
                         count(DISTINCT payment_type_description)
                  FROM {fact_cte} JOIN payment_lookup USING (payment_type_id)
        UNION ALL SELECT 'ingestion_quality', {fact_ok_sql}, false, least(count(*), 1)
                  FROM {rejected_sql})"""


WAREHOUSE_BUILD_SQL = f"""
    WITH fact_0 AS (FROM {sql.FACT} LIMIT 0),
    {_build_run_sql(1, sql.BEFORE_JULY)}, {_build_run_sql(2, "bronze_trips")}
    SELECT run_no, model,
           CASE WHEN NOT built THEN 'skipped' WHEN fails THEN 'failed' ELSE 'ok' END AS status,
           last_value(if(built, rows, NULL) IGNORE NULLS)
               OVER (PARTITION BY model ORDER BY run_no) AS row_count
    FROM (SELECT 1 AS run_no, * FROM run_1 UNION ALL SELECT 2, * FROM run_2)"""


def stored_period_builds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return model counts after four builds: 2024, 2023-2024, then twice with the stored period."""
    inputs = Inputs(spark, data_dir)
    root = Warehouse.temporary(spark).root.path
    mid_year_df, full_df = get_cumulative_snapshots(
        inputs.deliveries_as_bronze, RUN_DATES[:1]
    )
    runs = (
        (
            mid_year_df,
            {"period_start": date(2024, 1, 1), "period_end": date(2025, 1, 1)},
            False,
        ),
        (mid_year_df, {"period_start": date(2023, 1, 1)}, False),
        (full_df, {}, False),
        (full_df, {}, True),
    )
    summary_rows = []
    for run_no, (bronze_df, period, full_refresh) in enumerate(runs, start=1):
        warehouse = Warehouse(spark, root).with_settings(**period)
        build_models(warehouse, inputs.sources(bronze_df), full_refresh=full_refresh)
        summary_rows += (
            (run_no, *row) for row in _collect_model_counts(Warehouse(spark, root))
        )
    schema = "run_no int, model string, period_start date, period_end date"
    return create_summary_df(
        spark, summary_rows, f"{schema}, row_count long, trip_count long"
    )


def _collect_model_counts(warehouse: Warehouse) -> list[tuple]:
    period = warehouse.settings.period_start, warehouse.settings.period_end
    trip_count_exprs = dict.fromkeys(
        ("dim_date", "rejected_trips", "trip_fact"), "bigint(NULL)"
    )
    trip_count_exprs |= dict.fromkeys(_MART_LABELS, "nvl(sum(trip_count), 0)")
    count_dfs = {
        model: warehouse.read(model).selectExpr(
            "count(*) AS rows", f"{count_expr} AS trips"
        )
        for model, count_expr in trip_count_exprs.items()
    }
    count_rows = union_with_label("model", count_dfs).collect()
    return [(model, *period, *counts) for model, *counts in count_rows]


def _period_run_sql(
    run_no: int, bronze_sql: str, first_year: int, fact_sql: str
) -> str:
    return f"""(
    WITH fact AS {fact_sql}, sizes (model, row_count, trip_count) AS (
        SELECT 'dim_date', count(*), NULL::BIGINT FROM {sql.days(f"{first_year}-01-01")}
        UNION ALL SELECT 'rejected_trips', count(*), NULL FROM {bronze_sql}
                  WHERE year(tpep_pickup_datetime) NOT BETWEEN {first_year} AND 2024
        UNION ALL SELECT 'trip_fact', count(*), NULL FROM fact
        UNION ALL SELECT 'trips_by_month', count(DISTINCT {sql.YEAR_MONTH}), count(*) FROM fact
        UNION ALL SELECT 'trips_by_vendor', count(DISTINCT [vendor_id]), count(*) FROM fact
        UNION ALL SELECT 'revenue_by_zone', count(DISTINCT [borough, zone_name]), count(*)
                  FROM fact JOIN zone_lookup ON pickup_location_id = locationid
        UNION ALL SELECT 'revenue_by_payment', count(DISTINCT payment_type_description), count(*)
                  FROM fact JOIN payment_lookup USING (payment_type_id))
    SELECT {run_no} AS run_no, model, DATE '{first_year}-01-01' AS period_start,
           DATE '2025-01-01' AS period_end, row_count, trip_count
    FROM sizes)"""


_DELIVERIES_BEFORE_JULY = (
    f"(FROM {sql.DELIVERIES_AS_BRONZE} WHERE delivered_at < '2024-07-01')"
)
_TWO_YEAR_FACTS = [
    sql.fact(bronze_sql, "2023, 2024")
    for bronze_sql in (_DELIVERIES_BEFORE_JULY, sql.DELIVERIES_AS_BRONZE)
]
STORED_PERIOD_BUILDS_SQL = " UNION ALL ".join(
    [
        _period_run_sql(
            1, _DELIVERIES_BEFORE_JULY, 2024, sql.fact(_DELIVERIES_BEFORE_JULY)
        ),
        _period_run_sql(2, _DELIVERIES_BEFORE_JULY, 2023, _TWO_YEAR_FACTS[0]),
        _period_run_sql(
            3, sql.DELIVERIES_AS_BRONZE, 2023, sql.merge_with_lookback(*_TWO_YEAR_FACTS)
        ),
        _period_run_sql(4, sql.DELIVERIES_AS_BRONZE, 2023, _TWO_YEAR_FACTS[1]),
    ]
)


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build all models and return the severity, violation count and status of all 42 data tests."""
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse.temporary(spark, MONTHLY_PARTITION_SETTINGS)
    build_then_test(warehouse, inputs.sources(), captured_at=LOAD_TIMES[0])
    return warehouse.read("test_results")


def _violation_count_sql(test_kind: str, target: str, violations_sql: str) -> str:
    return f"SELECT '{test_kind}', '{target}', count(*) FROM {violations_sql}"


def _not_null_check_sql(target: str) -> str:
    model, column = target.split(".")
    return _violation_count_sql("not_null", target, f"{model} WHERE {column} IS NULL")


def _unique_check_sql(target: str) -> str:
    model, column = target.split(".")
    duplicates_sql = (
        f"(SELECT {column} FROM {model} GROUP BY ALL HAVING count({column}) > 1)"
    )
    return _violation_count_sql("unique", target, duplicates_sql)


def _relationship_check_sql(column: str, parent_keys_sql: str) -> str:
    orphans_sql = f"trip_fact WHERE {column} IS NOT NULL AND {column} NOT IN (SELECT {parent_keys_sql})"
    return _violation_count_sql("relationship", f"trip_fact.{column}", orphans_sql)


_PRIMARY_KEYS = (
    "clean_trips.trip_id",
    "trip_fact.trip_id",
    "dim_date.date_id",
    "dim_zone.zone_id",
    "dim_payment_type.payment_type_id",
    "trips_by_month.year_month",
    "trips_by_vendor.vendor_id",
    "revenue_by_payment.payment_type_description",
    "ingestion_quality.reject_reason",
)
_REQUIRED_TRIP_COLUMNS = (
    "pickup_location_id",
    "dropoff_location_id",
    "pickup_at",
    "dropoff_at",
    "total_amount",
)
_VIOLATION_COUNT_QUERIES = (
    *map(_not_null_check_sql, _PRIMARY_KEYS),
    *map(_unique_check_sql, _PRIMARY_KEYS),
    *(
        _not_null_check_sql(f"{model}.{column}")
        for model in ("clean_trips", "trip_fact")
        for column in _REQUIRED_TRIP_COLUMNS
    ),
    _not_null_check_sql("trip_fact.pickup_date_id"),
    _not_null_check_sql("trip_fact.payment_type_id"),
    _not_null_check_sql("revenue_by_zone.borough"),
    _not_null_check_sql("revenue_by_zone.zone_name"),
    _relationship_check_sql("pickup_date_id", "date_id FROM dim_date"),
    _relationship_check_sql("pickup_location_id", "zone_id FROM dim_zone"),
    _relationship_check_sql("dropoff_location_id", "zone_id FROM dim_zone"),
    _relationship_check_sql("payment_type_id", "payment_type_id FROM dim_payment_type"),
    _violation_count_sql(
        "time_order", "trip_fact", "trip_fact WHERE dropoff_at <= pickup_at"
    ),
    _violation_count_sql(
        "negative_total", "trip_fact", "trip_fact WHERE total_amount < 0"
    ),
    _violation_count_sql(
        "tip_without_card",
        "trip_fact",
        "trip_fact WHERE tip_amount > 0 AND payment_type_id <> 1",
    ),
    _violation_count_sql(
        "unique_combination",
        "revenue_by_zone",
        "(SELECT borough, zone_name FROM revenue_by_zone GROUP BY ALL HAVING count(*) > 1)",
    ),
    _violation_count_sql(
        "reconciliation",
        "marts",
        """(SELECT sum(trips) AS trips FROM trips_by_month
            UNION ALL SELECT sum(trips) FROM trips_by_vendor)
           WHERE coalesce(trips, 0) <> (SELECT count(*) FROM trip_fact)""",
    ),
    _violation_count_sql(
        "single_current",
        "trip_history",
        "(SELECT trip_id FROM trip_fact GROUP BY ALL HAVING count(*) > 1)",
    ),
)
QUALITY_REPORT_SQL = f"""
    WITH clean_trips AS {sql.CLEAN_TRIPS}, trip_fact AS {sql.FACT}, dim_date AS {sql.days()},
    dim_zone AS (SELECT locationid AS zone_id, borough, zone_name FROM zone_lookup),
    dim_payment_type AS (FROM payment_lookup),
    trips_by_month AS (
        SELECT {sql.YEAR_MONTH} AS year_month, count(*) AS trips FROM trip_fact GROUP BY ALL),
    trips_by_vendor AS (SELECT vendor_id, count(*) AS trips FROM trip_fact GROUP BY ALL),
    revenue_by_zone AS (
        SELECT DISTINCT borough, zone_name
        FROM trip_fact JOIN dim_zone ON pickup_location_id = zone_id),
    revenue_by_payment AS (
        SELECT DISTINCT payment_type_description
        FROM trip_fact JOIN dim_payment_type USING (payment_type_id)),
    ingestion_quality AS (
        SELECT DISTINCT 'pickup_out_of_period' AS reject_reason
        FROM bronze_trips WHERE year(tpep_pickup_datetime) <> 2024),
    counts (test_kind, target, violations) AS ({" UNION ALL ".join(_VIOLATION_COUNT_QUERIES)})
    SELECT test_kind, target,
           if(test_kind IN ('negative_total', 'tip_without_card'), 'warn', 'error') AS severity,
           violations, if(violations = 0, 'pass', severity) AS status
    FROM counts"""


def failed_test_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build all models and return every violation of the 42 data tests with its load lineage."""
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse.temporary(spark, MONTHLY_PARTITION_SETTINGS)
    build_models(warehouse, inputs.sources(), full_refresh=True)
    capture_history(warehouse, LOAD_TIMES[0])
    store_failures(warehouse, bronze=inputs.bronze)
    return read_failures(warehouse)


def _trip_violations_sql() -> str:
    """Return SQL selecting violations of the row-level tests that a newly built trip can fail."""
    checks = [
        ("not_null", f"{model}.{column}", f"{column} IS NULL", "NULL", "NULL")
        for model in ("clean_trips", "trip_fact")
        for column in ("pickup_location_id", "total_amount")
    ]
    for column, parent_keys_sql in (
        ("pickup_location_id", "locationid FROM zone_lookup"),
        ("dropoff_location_id", "locationid FROM zone_lookup"),
        ("payment_type_id", "payment_type_id FROM payment_lookup"),
    ):
        is_orphan_sql = (
            f"{column} IS NOT NULL AND {column} NOT IN (SELECT {parent_keys_sql})"
        )
        checks.append(
            ("relationship", f"trip_fact.{column}", is_orphan_sql, column, "NULL")
        )
    tip_without_card_sql = "tip_amount > 0 AND payment_type_id <> 1"
    checks.append(
        ("negative_total", "trip_fact", "total_amount < 0", "NULL", "total_amount")
    )
    checks.append(
        ("tip_without_card", "trip_fact", tip_without_card_sql, "NULL", "tip_amount")
    )
    return " UNION ALL ".join(
        f"""SELECT '{test_kind}' AS test_kind, '{target}' AS target, trip_id AS row_key,
                   {missing_value}::VARCHAR AS missing_value, {amount}::DOUBLE AS amount,
                   _source_file, _ingested_at
            FROM trips WHERE {condition}"""
        for test_kind, target, condition, missing_value, amount in checks
    )


FAILED_TEST_ROWS_SQL = f"""
    WITH trips AS {sql.CLEAN_TRIPS}, faults AS (
        ({_trip_violations_sql()})
        UNION ALL BY NAME
        SELECT DISTINCT 'not_null' AS test_kind, 'trips_by_vendor.vendor_id' AS target
        FROM trips WHERE vendor_id IS NULL
        UNION ALL BY NAME
        SELECT DISTINCT 'not_null' AS test_kind, borough AS row_key, zone_name AS sub_key,
               'revenue_by_zone.' || unnest([if(borough IS NULL, 'borough', NULL),
                                             if(zone_name IS NULL, 'zone_name', NULL)]) AS target
        FROM trips JOIN zone_lookup ON pickup_location_id = locationid)
    SELECT test_kind, target, if(amount IS NULL, 'error', 'warn') AS severity, row_key, sub_key,
           missing_value, amount, _source_file, _ingested_at
    FROM faults WHERE target IS NOT NULL"""


def raw_to_gold_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full pipeline from the raw extracts and return the union of the four trip marts."""
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse.temporary(spark, MONTHLY_PARTITION_SETTINGS)
    source_dfs = map(inputs.table, ("trip_extracts", "zone_lookup", "payment_lookup"))
    run_raw_to_gold(warehouse, *source_dfs, started_at=LOAD_TIMES[0])
    mart_dfs = {
        mart: warehouse.read(mart).selectExpr(
            f"string({label}) AS label",
            f"string({sub_label}) AS sub_label",
            "trip_count",
            "revenue",
            "avg_ticket",
        )
        for mart, (label, sub_label) in _MART_LABELS.items()
    }
    return union_with_label("mart", mart_dfs)


RAW_TO_GOLD_RUN_SQL = f"""
    WITH fact AS {sql.fact(sql.LANDED_BRONZE)}, labelled (mart, label, sub_label, total_amount) AS (
        SELECT 'trips_by_month', {sql.YEAR_MONTH}, NULL::VARCHAR, total_amount FROM fact
        UNION ALL SELECT 'trips_by_vendor', vendor_id::VARCHAR, NULL, total_amount FROM fact
        UNION ALL SELECT 'revenue_by_zone', borough, zone_name, total_amount
                  FROM fact JOIN zone_lookup ON pickup_location_id = locationid
        UNION ALL SELECT 'revenue_by_payment', payment_type_description, NULL, total_amount
                  FROM fact JOIN payment_lookup USING (payment_type_id))
    SELECT mart, label, sub_label, count(*) AS trip_count, {sql.REVENUE}, {sql.AVG_TICKET}
    FROM labelled GROUP BY ALL"""
