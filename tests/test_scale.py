"""Tests for query plan properties that affect performance at cluster scale."""

from __future__ import annotations

import re
from datetime import date, datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.compare import list_data_files
from tests.rows import make_arrow_table, bronze, trip
from tripmart.analytics.history import values_as_of
from tripmart.models.dimensions import dim_date
from tripmart.models.staging import clean_trips
from tripmart.operators.joins import BROADCAST_LIMIT_OPTION, with_dimension_labels
from tripmart.plans.fact import store_fact
from tripmart.quality.checks import build_aggregate_queries
from tripmart.quality.suite import select_checks
from tripmart.queries import reports, violations
from tripmart.queries.inputs import Inputs
from tripmart.sources.pruning import filter_with_file_pruning
from tripmart.sources.scratch import materialize
from tripmart.streaming.aggregates import update_busy_spells, update_hourly_revenue
from tripmart.streaming.runner import replay_bronze

# Low enough that AQE splits a partition holding a few thousand rows for one key.
TINY_PARTITION_CONF = {
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
}


def plan_of(rows) -> str:
    """Return the physical plan, or the final adaptive plan if the DataFrame has been collected."""
    return (
        rows._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


@pytest.fixture
def inputs(spark, small_dir, set_options) -> Inputs:
    set_options({"spark.sql.maxMetadataStringLength": "5000"})
    return Inputs(spark, small_dir)


def test_pickup_filter_is_pushed_down_below_deduplication(inputs):
    plan = plan_of(inputs.fact().filter("pickup_at >= TIMESTAMP_NTZ '2024-06-01'"))
    assert "GreaterThanOrEqual(tpep_pickup_datetime,2024-06-01T00:00)" in plan


def count_scanned_rows(rows) -> int:
    """Run the query and return its Parquet scan's output row count. The query must not shuffle."""
    rows.collect()
    scan = rows._jdf.queryExecution().executedPlan().collectLeaves().head()
    return scan.metrics().apply("numOutputRows").value()


def test_time_filter_prunes_non_matching_files(spark, tmp_path):
    trips = (
        trip(datetime(2024, n, 1), _source_file=f"month={n:02}/part")
        for n in range(1, 13)
    )
    path = tmp_path / "bronze_trips.parquet"
    pq.write_table(make_arrow_table("bronze_trips", trips), path, row_group_size=1)
    pruned_df = filter_with_file_pruning(
        Inputs(spark, str(tmp_path)).bronze, F.month("tpep_pickup_datetime") > 10
    )
    assert count_scanned_rows(pruned_df) == pruned_df.count() == 2


def test_date_filter_prunes_fact_partitions(spark, warehouse):
    store_fact(warehouse, bronze(spark, trip(), trip(datetime(2024, 1, 16))))
    filtered_df = warehouse.read("trip_fact").filter("pickup_date_id = '2024-01-16'")
    assert re.search(r"PartitionFilters: \[[^\]]*pickup_date_id", plan_of(filtered_df))
    assert count_scanned_rows(filtered_df) == 1


def test_updated_trip_rewrites_only_its_partition(spark, warehouse):
    unchanged_trips = [trip(datetime(2024, 1, day)) for day in (14, 16)]
    store_fact(warehouse, bronze(spark, trip(), *unchanged_trips))
    files_before = list_data_files(warehouse.table("trip_fact"))
    store_fact(warehouse, bronze(spark, trip(total_amount=30.0), *unchanged_trips))
    removed_files = files_before - list_data_files(warehouse.table("trip_fact"))
    assert {path.parent.name for path in removed_files} == {"pickup_date_id=2024-01-15"}


@pytest.mark.parametrize("handler", [update_hourly_revenue, update_busy_spells])
def test_late_trips_across_months_do_not_rewrite_existing_files(
    spark, warehouse, handler
):
    def make_trips(hour):
        return [
            trip(datetime(2024, month, 5, hour), pulocationid=hour)
            for month in (1, 2, 3)
        ]

    handler(warehouse, bronze(spark, *make_trips(8)), 0)
    files_before = set(Path(warehouse.root.path).rglob("*.parquet"))
    handler(warehouse, bronze(spark, *make_trips(8), *make_trips(9)), 1)
    assert files_before < set(Path(warehouse.root.path).rglob("*.parquet"))


def test_cleaning_shuffles_once_with_map_side_deduplication(inputs):
    _, before_shuffle = plan_of(clean_trips(inputs.bronze)).split("Exchange")
    assert re.search(r"WindowGroupLimit.*Partial", before_shuffle)


def test_revenue_report_prunes_unused_columns_and_skips_id_hashing(spark, inputs):
    plan = plan_of(reports.trips_by_hour(spark, inputs.data_dir))
    assert "total_amount" in plan
    assert not re.search("tip_amount|fare_amount|md5", plan)


@pytest.mark.parametrize(
    "query",
    [
        reports.daily_calendar_series,
        reports.large_group_rate_codes,
        reports.revenue_by_zone_edition,
        reports.star_cube,
        reports.user_visible_revenue,
        violations.check_relationships,
    ],
)
def test_reports_use_only_equi_joins_and_no_python_udfs(spark, inputs, query):
    assert not re.search(
        "Cartesian|NestedLoop|Python", plan_of(query(spark, inputs.data_dir))
    )


def test_dimension_is_broadcast_only_below_size_limit(inputs, set_options):
    def get_join_plan(limit: int) -> str:
        set_options(
            {
                "spark.sql.autoBroadcastJoinThreshold": "-1",
                BROADCAST_LIMIT_OPTION: limit,
            }
        )
        labels = {"borough": "borough"}
        return plan_of(
            with_dimension_labels(
                inputs.bronze, "pulocationid", inputs.zones, "zone_id", labels
            )
        )

    assert "BroadcastHashJoin" in get_join_plan(1_000_000)
    assert "Broadcast" not in get_join_plan(100)


def test_row_level_checks_share_one_scan_without_fan_out(spark, inputs):
    models = {"dim_zone": inputs.zones, "dim_payment_type": inputs.payments}
    models |= {
        "trip_fact": materialize(inputs.fact()),
        "dim_date": materialize(dim_date(spark)),
    }
    row_level_plan, uniqueness_plan = map(
        plan_of, build_aggregate_queries(select_checks(["trip_fact"]), models).values()
    )
    assert len(re.findall(r"FileScan parquet \[trip_id", row_level_plan)) == 1
    assert not re.search("Generate|Expand|hashpartitioning|NestedLoop", row_level_plan)
    assert "ReadSchema: struct<trip_id:string>" in uniqueness_plan


@pytest.mark.usefixtures("as_if_large")
def test_as_of_lookup_uses_skew_join_for_hot_trip_id(spark, inputs, set_options):
    set_options(
        TINY_PARTITION_CONF | {"spark.sql.adaptive.forceOptimizeSkewedJoin": "false"}
    )
    versions_df = inputs.table("fare_versions")
    inquiries_df = spark.range(0, 40_000, numPartitions=8).select(
        F.col("id").alias("inquiry_id"),
        F.when(F.col("id") % 100 > 0, versions_df.first().trip_id)
        .otherwise(F.col("id").cast("string"))
        .alias("trip_id"),
        F.expr("TIMESTAMP_NTZ '2024-06-01'").alias("asked_for"),
    )
    result_df = values_as_of(versions_df, inquiries_df)
    assert len(result_df.collect()) == 40_000
    assert "skew=true" in plan_of(result_df)


def test_skewed_date_partition_is_written_by_multiple_tasks(
    spark, warehouse, set_options
):
    set_options(TINY_PARTITION_CONF)
    pickup_expr = (
        "TIMESTAMP_NTZ '2024-01-15' + make_dt_interval(0, 0, 0, id) AS pickup_at"
    )
    table = warehouse.table("trip_fact")
    table.replace(spark.range(0, 40_000, numPartitions=8).selectExpr(pickup_expr))
    assert table.partitions() == ["2024-01-15"]
    assert len(table.read().inputFiles()) >= 4


def test_micro_batches_use_adaptive_query_execution(spark, warehouse):
    plans = []

    def capture_plan(_, batch_df, batch_id):
        plans.append(plan_of(clean_trips(batch_df)))

    replay_bronze(warehouse, [bronze(spark, trip())], capture_plan)
    assert plans[0].startswith("AdaptiveSparkPlan")
