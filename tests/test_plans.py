"""Tests for the batch jobs: late data, reruns, crash recovery, and skips after failed checks."""

from __future__ import annotations

from datetime import date, datetime, timedelta

import pytest
from pyspark.sql import functions as F

from tests.compare import (
    assert_same_rows,
    list_data_files,
    collect_sorted_rows,
    read_raw_parquet,
)
from tests.rows import (
    PICKUP_AT,
    bronze,
    make_extract_row,
    make_input_df,
    make_lookups,
    trip,
)
from tripmart import Settings, Warehouse
from tripmart.plans.backfill import rebuild_period_tables, widen_period
from tripmart.plans.build import (
    STAGES,
    Sources,
    build_models,
    build_warehouse,
    run_raw_to_gold,
)
from tripmart.plans.corrections import applied_corrections, apply_corrections
from tripmart.plans.cycles import run_cycle
from tripmart.plans.fact import merge_new_loads, refresh_fact
from tripmart.plans.history import capture_history
from tripmart.plans.marts import refresh_month_zone_mart
from tripmart.plans.withdrawal import withdraw_loads
from tripmart.quality.failures import store_failures, read_failures
from tripmart.quality.suite import select_checks
from tripmart.queries.builds import warehouse_build
from tripmart.sources.drills import SimulatedStop, FaultInjectingWarehouse
from tripmart.sources.table import UnfinishedWriteError

MARCH, APRIL, MAY = (datetime(2024, month, 2) for month in (3, 4, 5))
FIRST, SECOND, THIRD = (datetime(2025, 2, day) for day in (1, 2, 3))
MARTS = STAGES[-1]


def run_with_simulated_stop(job, warehouse: Warehouse, *args) -> None:
    with pytest.raises(SimulatedStop):
        job(
            FaultInjectingWarehouse(
                warehouse.spark, warehouse.root.path, warehouse.settings
            ),
            *args,
        )


def corrections(spark, *deltas: float):
    rows = (
        trip(correction_id=correction_id, fare_delta=delta, requested_at=FIRST)
        for correction_id, delta in enumerate(deltas)
    )
    return make_input_df(spark, "fare_corrections", rows)


@pytest.mark.parametrize("grain", ["month", "day"])
def test_lookback_is_exactly_three_days_unless_full_refresh(spark, tmp_path, grain):
    warehouse = Warehouse(spark, str(tmp_path), Settings(partition_grain=grain))
    cutoff = MARCH - timedelta(days=3)
    refresh_fact(warehouse, bronze(spark, trip(), trip(MARCH)))
    january_file = min(list_data_files(warehouse.table("trip_fact")))
    late_df = bronze(
        spark,
        trip(),
        trip(MARCH),
        trip(cutoff),
        trip(cutoff - timedelta(microseconds=1)),
    )
    for _ in range(2):
        refresh_fact(warehouse, late_df)
        assert collect_sorted_rows(warehouse.read("trip_fact"), "pickup_at") == [
            (PICKUP_AT,),
            (cutoff,),
            (MARCH,),
        ]
    assert january_file.exists()
    refresh_fact(warehouse, late_df, full_refresh=True)
    assert warehouse.read("trip_fact").count() == 4


def test_interrupted_merge_does_not_advance_cutoff(spark, warehouse):
    refresh_fact(warehouse, bronze(spark, trip(MARCH)))
    updates_df = bronze(spark, trip(MARCH, total_amount=30.0), trip(APRIL), trip(MAY))
    run_with_simulated_stop(refresh_fact, warehouse, updates_df)
    assert collect_sorted_rows(
        read_raw_parquet(warehouse.table("trip_fact")), "pickup_at"
    ) == [(MARCH,), (MAY,)]
    with pytest.raises(UnfinishedWriteError):
        capture_history(warehouse, FIRST)
    refresh_fact(warehouse, updates_df)
    actual = collect_sorted_rows(
        warehouse.read("trip_fact"), "pickup_at", "total_amount"
    )
    assert actual == [(MARCH, 30.0), (APRIL, 26.0), (MAY, 26.0)]


def test_merge_new_loads_recovers_from_interruption_and_is_idempotent(spark, warehouse):
    initial_rows = [trip(), trip(MAY)]
    merge_new_loads(warehouse, bronze(spark, *initial_rows), 1)
    republished_rows = [
        trip(total_amount=20.0, _ingested_at=FIRST),
        trip(MARCH, _ingested_at=FIRST),
    ]
    bronze_df = bronze(spark, *initial_rows, *republished_rows)
    run_with_simulated_stop(merge_new_loads, warehouse, bronze_df, 2)
    merge_new_loads(warehouse, bronze_df, 2)
    files = list_data_files(warehouse.table("trip_fact"))
    merge_new_loads(warehouse, bronze_df, 3)
    assert list_data_files(warehouse.table("trip_fact")) == files
    assert collect_sorted_rows(
        warehouse.read("trip_fact"), "pickup_at", "first_run", "last_run"
    ) == [
        (PICKUP_AT, 1, 2),
        (MARCH, 2, 2),
        (MAY, 1, 1),
    ]


def test_each_correction_is_applied_once_until_full_refresh(spark, warehouse):
    def read_amounts():
        return collect_sorted_rows(
            warehouse.read("trip_fact"), "fare_amount", "total_amount", "tip_percentage"
        )

    refresh_fact(warehouse, bronze(spark, trip()))
    run_with_simulated_stop(apply_corrections, warehouse, corrections(spark, 5.0))
    apply_corrections(warehouse, corrections(spark, 5.0))
    assert read_amounts() == [(25.0, 31.0, 20.0)]
    apply_corrections(warehouse, corrections(spark, 5.0, -0.5))
    assert read_amounts() == [(24.5, 30.5, 20.0)]

    refresh_fact(warehouse, bronze(spark, trip()), full_refresh=True)
    assert read_amounts() == [(20.0, 26.0, 20.0)]
    apply_corrections(warehouse, corrections(spark, 5.0, -0.5))
    assert read_amounts() == [(24.5, 30.5, 20.0)]


def test_corrections_persist_across_merges(spark, warehouse):
    def read_totals():
        return collect_sorted_rows(warehouse.read("trip_fact"), "total_amount")

    refresh_fact(warehouse, bronze(spark, trip()))
    apply_corrections(warehouse, corrections(spark, 5.0))
    files = list_data_files(warehouse.table("trip_fact"))
    refresh_fact(warehouse, bronze(spark, trip()))
    apply_corrections(warehouse, corrections(spark, 5.0))
    assert read_totals() == [(31.0,)]
    assert list_data_files(warehouse.table("trip_fact")) == files
    assert applied_corrections(warehouse).count() == 1

    refresh_fact(
        warehouse, bronze(spark, trip(total_amount=40.005, _ingested_at=FIRST))
    )
    assert read_totals() == [(45.01,)]
    apply_corrections(warehouse, corrections(spark, 5.0, -5.0))
    assert read_totals() == [(40.005,)]


def test_corrections_handle_double_typed_keys_and_very_large_amounts(spark, warehouse):
    refresh_fact(warehouse, bronze(spark, trip(fare_amount=1e30)))
    key_casts = {
        name: F.expr(f"double({name})") for name in ("vendorid", "pulocationid")
    }
    apply_corrections(warehouse, corrections(spark, 1e30).withColumns(key_casts))
    assert collect_sorted_rows(
        warehouse.read("trip_fact"), "fare_amount", "total_amount"
    ) == [(2e30, 1e30)]


def test_cycle_defers_unmatched_corrections_and_is_noop_without_new_data(
    spark, warehouse
):
    def run_cycle_at(run_at, *rows):
        inputs = corrections(spark, 5.0), bronze(spark, *rows)
        return run_cycle(spark, warehouse.root.path, run_at, *inputs)

    earlier_trip = trip(PICKUP_AT - timedelta(days=1))
    run_cycle_at(FIRST, earlier_trip)
    run_cycle_at(SECOND, earlier_trip, trip())
    files = [
        list_data_files(warehouse.table(name)) for name in ("trip_fact", "trip_history")
    ]
    assert not run_cycle_at(THIRD, earlier_trip, trip()).failed
    assert [
        list_data_files(warehouse.table(name)) for name in ("trip_fact", "trip_history")
    ] == files
    versions = collect_sorted_rows(
        warehouse.read("trip_history"), "valid_from", "valid_to", "total_amount"
    )
    assert versions == [(FIRST, None, 26.0), (SECOND, None, 31.0)]
    assert collect_sorted_rows(warehouse.read("trips_by_month"), "revenue") == [(57.0,)]


def test_withdrawn_loads_are_rolled_back_and_excluded_from_refreshes(spark, warehouse):
    bad_rows = [
        trip(ts, total_amount=99.0, _ingested_at=FIRST)
        for ts in (PICKUP_AT, MAY, THIRD)
    ]
    bronze_df = bronze(spark, trip(), trip(MARCH), *bad_rows)
    sources = Sources(bronze_df, *make_lookups(spark))
    build_models(warehouse, sources)
    apply_corrections(warehouse, corrections(spark, 5.0))
    run_with_simulated_stop(
        withdraw_loads, warehouse, bronze(spark, *bad_rows), bronze_df
    )
    for _ in range(2):
        assert not withdraw_loads(warehouse, bronze(spark, *bad_rows), bronze_df).failed
        actual = collect_sorted_rows(
            warehouse.read("trip_fact"), "pickup_at", "total_amount"
        )
        assert actual == [(PICKUP_AT, 31.0), (MARCH, 26.0)]
    assert warehouse.read("rejected_trips").isEmpty()
    assert collect_sorted_rows(
        warehouse.read("trips_by_vendor"), "trip_count", "revenue"
    ) == [(2, 57.0)]

    refresh_fact(warehouse, bronze_df.union(bronze(spark, trip(APRIL))))
    assert collect_sorted_rows(warehouse.read("trip_fact"), "pickup_at") == [
        (PICKUP_AT,),
        (MARCH,),
        (APRIL,),
    ]
    refresh_fact(warehouse, bronze_df, full_refresh=True)
    assert collect_sorted_rows(warehouse.read("trip_fact"), "total_amount") == [
        (26.0,),
        (26.0,),
    ]


def test_store_failures_overwrites_only_selected_checks(spark, warehouse):
    def build(*trips):
        bronze_df = bronze(spark, *trips)
        build_models(
            warehouse, Sources(bronze_df, *make_lookups(spark)), full_refresh=True
        )
        return bronze_df

    bronze_df = build(trip(total_amount=-26.0, dolocationid=9))
    with pytest.raises(FileNotFoundError, match="trip_history"):
        store_failures(warehouse, bronze=bronze_df)
    store_failures(warehouse, select_checks(["trip_fact"]), bronze_df)
    columns = ("test_kind", "missing_value", "amount", "_source_file")
    orphan = ("relationship", "9", None, "january.parquet")
    refund = ("negative_total", None, -26.0, "january.parquet")
    assert collect_sorted_rows(read_failures(warehouse), *columns) == [refund, orphan]
    store_failures(warehouse, select_checks(kinds=["negative_total"]), build(trip()))
    assert collect_sorted_rows(read_failures(warehouse), *columns) == [orphan]


def test_history_tracks_only_financial_changes(spark, warehouse):
    def rebuild(*rows):
        refresh_fact(warehouse, bronze(spark, *rows), full_refresh=True)

    rebuild(trip(), trip(MARCH), trip(APRIL))
    capture_history(warehouse, FIRST)
    rebuild(trip(total_amount=31.0), trip(MARCH, tip_amount=9.0), trip(MAY))
    run_with_simulated_stop(capture_history, warehouse, SECOND)
    capture_history(warehouse, SECOND)
    rebuild(trip())
    capture_history(warehouse, THIRD)

    columns = ("pickup_at", "valid_from", "valid_to", "total_amount")
    assert collect_sorted_rows(warehouse.read("trip_history"), *columns) == [
        (PICKUP_AT, FIRST, SECOND, 26.0),
        (PICKUP_AT, SECOND, THIRD, 31.0),
        (PICKUP_AT, THIRD, None, 26.0),
        (MARCH, FIRST, None, 26.0),
        (APRIL, FIRST, None, 26.0),
        (MAY, SECOND, None, 26.0),
    ]
    with pytest.raises(ValueError, match="later than the last"):
        capture_history(warehouse, SECOND)


def test_mart_refresh_skips_unchanged_months_and_recovers_from_interruption(
    spark, warehouse
):
    initial_rows = [trip(), trip(MARCH)]
    refresh_month_zone_mart(warehouse, bronze(spark, *initial_rows), 1)
    mart = warehouse.table("month_zone_revenue")
    january_file = min(list_data_files(mart))
    new_rows = [
        trip(MARCH, total_amount=20.0, _ingested_at=FIRST),
        trip(MAY, _ingested_at=FIRST),
    ]
    bronze_df = bronze(spark, *initial_rows, *new_rows)
    run_with_simulated_stop(refresh_month_zone_mart, warehouse, bronze_df, 2)
    refresh_month_zone_mart(warehouse, bronze_df, 2)

    assert january_file.exists()
    revenue = [("2024-01", 26.0), ("2024-03", 20.0), ("2024-05", 26.0)]
    assert collect_sorted_rows(mart.read(), "year_month", "revenue") == revenue
    changelog_df = warehouse.read("month_zone_changes").filter("run_no = 2")
    changes = collect_sorted_rows(changelog_df, "year_month", "change_kind")
    assert changes == [("2024-03", "update"), ("2024-05", "insert")]


def test_widen_period_matches_full_rebuild(spark, tmp_path):
    old_trip = trip(datetime(2023, 5, 5))
    bronze_df = bronze(
        spark,
        trip(),
        old_trip,
        old_trip,
        old_trip | {"dolocationid": None},
        trip(datetime(2002, 1, 1)),
    )
    settings = Settings(date(2023, 1, 1), date(2025, 1, 1))
    widened, rebuilt = (
        Warehouse(spark, str(tmp_path / name), settings) for name in ("old", "new")
    )
    rebuild_period_tables(Warehouse(spark, widened.root.path), bronze_df)
    run_with_simulated_stop(widen_period, widened)
    widen_period(widened)
    rebuild_period_tables(rebuilt, bronze_df)
    for name in ("dim_date", "rejected_trips", "trip_fact"):
        assert_same_rows(widened.read(name), rebuilt.read(name))
    with pytest.raises(ValueError, match="rebuild to narrow"):
        widen_period(Warehouse(spark, widened.root.path, Settings()))


def test_failed_check_skips_only_downstream_models(spark, warehouse):
    def build(*rows):
        reopened = Warehouse(spark, warehouse.root.path)
        result = build_warehouse(
            reopened, Sources(bronze(spark, *rows), *make_lookups(spark))
        )
        return {
            name: state for name, state in result.status.items() if state != "ok"
        }, result

    passing_rows = [trip(), trip(MARCH, total_amount=-26.0), trip(datetime(2002, 1, 1))]
    not_ok, result = build(*passing_rows)
    assert not_ok == {}
    assert not result.report.failed
    assert len(result.report.outcomes) == 41
    assert [
        outcome.status for outcome in result.report.outcomes if outcome.violations
    ] == ["warn"]

    not_ok, result = build(*passing_rows, trip(APRIL, dolocationid=999))
    assert not_ok == {"trip_fact": "failed"} | dict.fromkeys(MARTS, "skipped")
    assert (result.row_counts["trip_fact"], result.row_counts["trips_by_month"]) == (
        3,
        2,
    )

    not_ok, result = build(*passing_rows, trip(APRIL), trip(MAY, total_amount=None))
    assert not_ok == {"clean_trips": "failed"} | dict.fromkeys(
        ("trip_fact", *MARTS), "skipped"
    )
    assert (result.row_counts["clean_trips"], result.row_counts["trip_fact"]) == (4, 3)


def test_failed_dimension_skips_only_dependent_mart(spark, warehouse):
    zones, payments = make_lookups(spark)
    sources = Sources(bronze(spark, trip(vendorid=None)), zones.union(zones), payments)
    result = build_warehouse(warehouse, sources)
    assert {name: state for name, state in result.status.items() if state != "ok"} == {
        "dim_zone": "failed",
        "trips_by_vendor": "failed",
        "revenue_by_zone": "skipped",
    }
    assert result.row_counts["revenue_by_zone"] is None


def test_build_query_lists_every_model_per_run(spark, awkward_dir):
    results = {
        row[:2]: row[2:]
        for row in collect_sorted_rows(warehouse_build(spark, awkward_dir))
    }
    assert len(results) == 22
    assert results[1, "dim_date"] == ("ok", 366)
    assert results[2, "trip_fact"] == ("skipped", None)
    assert (
        ("failed", 0)
        < results[1, "clean_trips"]
        < results[2, "clean_trips"]
        < ("ok", 0)
    )


def test_pipeline_rerun_after_interruption_produces_same_marts(spark, warehouse):
    duplicate_rows = [
        make_extract_row(1),
        make_extract_row(2, pickup=datetime(2024, 1, 10), total_amount=20.0),
    ]
    inputs = (
        make_input_df(spark, "trip_extracts", duplicate_rows),
        *make_lookups(spark),
    )
    assert not run_raw_to_gold(warehouse, *inputs, FIRST).failed
    run_with_simulated_stop(run_raw_to_gold, warehouse, *inputs, SECOND)
    assert not run_raw_to_gold(warehouse, *inputs, THIRD).failed
    assert collect_sorted_rows(
        warehouse.read("trips_by_month"), "trip_count", "revenue"
    ) == [(1, 20.0)]
    assert warehouse.read("trips").count() == 6
    assert warehouse.read("trip_history").count() == 1
