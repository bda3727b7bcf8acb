"""Tests for shuffle counts with broadcast joins disabled, and for the files jobs leave on disk."""

from __future__ import annotations

import time
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from tests.compare import collect_sorted_rows
from tests.rows import INGESTED_AT, bronze, make_input_df, trip
from tripmart.functions.columns import pack_hex, unpack_hex
from tripmart.operators import ranges
from tripmart.operators.changes import find_candidate_matches
from tripmart.operators.dedup import keep_latest_range_partitioned
from tripmart.plans import history, withdrawal
from tripmart.plans.corrections import apply_corrections
from tripmart.plans.fact import merge_new_loads, store_fact
from tripmart.plans.history import capture_history
from tripmart.quality import violations
from tripmart.queries.facts import apply_fare_corrections, withdraw_bad_loads
from tripmart.sources.files import Location
from tripmart.sources.schemas import create_summary_df
from tripmart.sources.scratch import Scratch, materialize
from tripmart.sources.table import Layout, Table
from tripmart.streaming.trips import record_history, upsert_fact

SECOND_LOAD_AT = datetime(2024, 10, 5)


def make_first_load(spark):
    return bronze(spark, trip(), trip(vendorid=2))


def make_second_load(spark):
    return bronze(spark, trip(total_amount=30.0, _ingested_at=SECOND_LOAD_AT))


def test_materialize_cleans_up_shuffle_files(spark):
    disk_manager = spark.sparkContext._jsc.sc().env().blockManager().diskBlockManager()

    def list_shuffle_files() -> set[str]:
        return {
            path
            for path in disk_manager.getAllFiles().mkString("|").split("|")
            if "shuffle_" in path
        }

    files_before = list_shuffle_files()
    deadline = time.monotonic() + 60
    materialized_df = materialize(spark.range(100).repartition(3))
    while list_shuffle_files() - files_before and time.monotonic() < deadline:
        time.sleep(0.5)
    assert not list_shuffle_files() - files_before
    assert materialized_df.count() == 100


def test_merge_shuffles_only_matched_rows(spark, tmp_path, shuffles_of):
    layout = Layout("half", "id div 5000", ("id",), rebalance=True)
    table = Table(Location(spark, tmp_path), "numbers", layout)
    table.replace(spark.range(10_000).selectExpr("id", "'old' AS value"))
    changes = spark.range(0, 10_000, 3).selectExpr("id", "'new' AS value")
    assert shuffles_of("value", lambda: table.merge(changes, ["id"])) == 2
    assert collect_sorted_rows(table.read()) == [
        (n, "old" if n % 3 else "new") for n in range(10_000)
    ]


def test_skewed_key_is_partially_deduplicated_before_range_partitioning(spark):
    df = spark.range(400_000).selectExpr("id", "least(id, 1) AS key")
    latest_df = keep_latest_range_partitioned(df, ["key"], ["id"], ["key"])
    assert (
        ", Partial"
        in latest_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("Exchange")[-1]
    )
    assert collect_sorted_rows(latest_df) == [(0, 0), (399_999, 1)]


def test_range_partition_count_scales_with_row_count(spark, monkeypatch):
    monkeypatch.setattr(ranges, "_ROWS_PER_TASK", 20_000)
    latest_df = keep_latest_range_partitioned(
        spark.range(400_000), ["id"], ["id"], ["id"]
    )
    partition_sizes = [
        size for _, size in latest_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 400_000
    assert max(partition_sizes) < 40_000


def test_new_load_is_shuffled_once_to_clean_and_once_to_compare(
    spark, warehouse, shuffles_of
):
    merge_new_loads(warehouse, make_first_load(spark), 1)
    assert (
        shuffles_of(
            "tip_amount", lambda: merge_new_loads(warehouse, make_second_load(spark), 2)
        )
        == 2
    )
    stored_rows = collect_sorted_rows(
        warehouse.read("trip_fact"), "first_run", "last_run", "total_amount"
    )
    assert stored_rows == [(1, 1, 26.0), (1, 2, 30.0)]


def test_withdrawal_joins_only_affected_days(spark, tmp_path):
    bad_trips = [
        trip(vendorid=n, total_amount=30.0, _ingested_at=SECOND_LOAD_AT) for n in (1, 2)
    ]
    other_day_trips = [
        trip(datetime(2024, 1, 16)),
        trip(datetime(2024, 1, 17), _ingested_at=SECOND_LOAD_AT),
    ]
    bronze(spark, trip(), *bad_trips, *other_day_trips).write.parquet(
        str(tmp_path / "bronze_trips.parquet")
    )
    outcomes = withdraw_bad_loads(spark, str(tmp_path))
    assert (
        "IN (2024-01-15,2024-01-17)"
        in outcomes._jdf.queryExecution().analyzed().toString()
    )
    assert collect_sorted_rows(outcomes, "outcome", "old_total", "new_total") == [
        ("kept", 26.0, 26.0),
        ("removed", 26.0, None),
        ("removed", 30.0, None),
        ("restored", 30.0, 26.0),
    ]


def test_withdrawal_shuffles_only_affected_trips(
    spark, warehouse, rows_shuffled, monkeypatch
):
    pickups = [datetime(2024, 1, 15, 8, minute) for minute in range(60)]
    bad_load = bronze(
        spark,
        *(
            trip(ts, total_amount=30.0, _ingested_at=SECOND_LOAD_AT)
            for ts in pickups[::59]
        ),
    )
    bronze_df = bronze(spark, *map(trip, pickups)).union(bad_load)
    store_fact(warehouse, bronze_df)
    original_fact_from_bronze = withdrawal.fact_from_bronze
    shuffled_row_counts = []

    def spy_fact_from_bronze(remaining_df, settings):
        shuffled_row_counts.append(rows_shuffled("total_amount", remaining_df))
        return original_fact_from_bronze(remaining_df, settings)

    monkeypatch.setattr(withdrawal, "fact_from_bronze", spy_fact_from_bronze)
    withdrawal.withdraw_loads(warehouse, bad_load, bronze_df)
    assert shuffled_row_counts == [2]
    assert (
        collect_sorted_rows(warehouse.read("trip_fact"), "total_amount")
        == [(26.0,)] * 60
    )


def test_merge_task_count_scales_with_change_count(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(ranges, "_ROWS_PER_TASK", 200)
    table = Table(Location(spark, tmp_path), "numbers", Layout("all", "id div 1000"))
    table.replace(spark.range(1000).selectExpr("id", "'old' AS value"))
    table.merge(spark.range(1000).selectExpr("id", "'new' AS value"), ["id"])
    assert len(table.read().inputFiles()) == 10
    assert collect_sorted_rows(table.read()) == [(n, "new") for n in range(1000)]


def test_streaming_upsert_shuffles_twice_and_keeps_latest_row(
    spark, warehouse, shuffles_of
):
    upsert_fact(warehouse, make_second_load(spark), 0)
    assert (
        shuffles_of(
            "extra_amount", lambda: upsert_fact(warehouse, make_first_load(spark), 1)
        )
        == 2
    )
    stored_rows = collect_sorted_rows(
        warehouse.read("live_trip_fact"), "vendor_id", "total_amount"
    )
    assert stored_rows == [(1, 30.0), (2, 26.0)]


def test_upsert_does_not_rewrite_replaced_row(spark, warehouse, monkeypatch):
    upsert_fact(warehouse, make_first_load(spark), 0)
    original_stage_kept = Table._stage_kept
    staged_rows = []

    def spy_stage_kept(table, stage, stored, outdated) -> None:
        staged_rows.extend(
            collect_sorted_rows(
                spark.read.parquet(outdated.path), "trip_id", "total_amount"
            )
        )
        original_stage_kept(table, stage, stored, outdated)

    monkeypatch.setattr(Table, "_stage_kept", spy_stage_kept)
    upsert_fact(warehouse, make_second_load(spark), 1)
    assert staged_rows == [(None, None)]
    stored_rows = collect_sorted_rows(
        warehouse.read("live_trip_fact"), "vendor_id", "total_amount"
    )
    assert stored_rows == [(1, 30.0), (2, 26.0)]


def test_streaming_history_selects_links_and_partitions_versions_in_one_shuffle(
    spark, warehouse, shuffles_of
):
    batch_df = make_first_load(spark).union(make_second_load(spark))
    state_shuffles = 2
    shuffle_count = shuffles_of(
        "total_amount", lambda: record_history(warehouse, batch_df, 0)
    )
    assert shuffle_count == 1 + state_shuffles
    stored_rows = collect_sorted_rows(
        warehouse.read("live_trip_history"), "valid_from", "valid_to"
    )
    assert stored_rows == [
        (INGESTED_AT, None),
        (INGESTED_AT, SECOND_LOAD_AT),
        (SECOND_LOAD_AT, None),
    ]


def test_extending_existing_history_takes_one_extra_shuffle(
    spark, warehouse, shuffles_of
):
    record_history(warehouse, make_first_load(spark), 0)
    batch_df = make_second_load(spark).union(
        bronze(spark, trip(vendorid=2, _ingested_at=SECOND_LOAD_AT))
    )
    state_shuffles = 2
    shuffle_count = shuffles_of(
        "total_amount", lambda: record_history(warehouse, batch_df, 1)
    )
    assert shuffle_count == 2 + state_shuffles
    stored_rows = collect_sorted_rows(
        warehouse.read("live_trip_history"), "valid_from", "valid_to"
    )
    assert stored_rows == [
        (INGESTED_AT, None),
        (INGESTED_AT, SECOND_LOAD_AT),
        (SECOND_LOAD_AT, None),
    ]


def test_corrections_filter_trips_before_shuffling(spark, warehouse, shuffles_of):
    store_fact(warehouse, make_first_load(spark))
    request = trip(correction_id=1, fare_delta=2.0, requested_at=SECOND_LOAD_AT)
    corrections = make_input_df(spark, "fare_corrections", [request])
    assert (
        shuffles_of("tip_amount", lambda: apply_corrections(warehouse, corrections))
        == 3
    )
    stored_rows = collect_sorted_rows(
        warehouse.read("trip_fact"), "vendor_id", "total_amount"
    )
    assert stored_rows == [(1, 28.0), (2, 26.0)]


def test_small_change_set_is_matched_without_shuffling_all_keys(spark, rows_shuffled):
    changes = materialize(spark.range(0, 10_000, 100))
    with Scratch() as scratch:
        candidates = find_candidate_matches(
            spark.range(10_000), changes, ["id"], scratch, ["id"]
        )
        assert rows_shuffled("id", candidates) < 1000
        assert collect_sorted_rows(candidates) == collect_sorted_rows(changes)


def test_uncorrected_trips_are_read_back_without_a_shuffle(
    spark, tmp_path, rows_shuffled
):
    trips = bronze(spark, *(trip(vendorid=n) for n in range(50)))
    trips.write.parquet(str(tmp_path / "bronze_trips.parquet"))
    request = trip(correction_id=1, fare_delta=2.0, requested_at=SECOND_LOAD_AT)
    corrections = make_input_df(spark, "fare_corrections", [request])
    corrections.write.parquet(str(tmp_path / "fare_corrections.parquet"))
    corrected_df = apply_fare_corrections(spark, str(tmp_path))
    assert rows_shuffled("total_amount", corrected_df) == 1
    actual = collect_sorted_rows(corrected_df, "corrections_applied", "total_amount")
    assert actual == [(0, 26.0)] * 49 + [(1, 28.0)]


def test_capture_history_compares_and_partitions_trips_in_one_shuffle(
    spark, warehouse, shuffles_of
):
    store_fact(warehouse, bronze(spark, trip()))
    capture_history(warehouse, INGESTED_AT)
    store_fact(warehouse, make_first_load(spark))
    assert (
        shuffles_of("total_amount", lambda: capture_history(warehouse, SECOND_LOAD_AT))
        == 1
    )
    stored_rows = collect_sorted_rows(
        warehouse.read("trip_history"), "valid_from", "valid_to"
    )
    assert stored_rows == [(INGESTED_AT, None), (SECOND_LOAD_AT, None)]


@pytest.fixture
def compared_by_captures(monkeypatch, rows_shuffled) -> list[int]:
    """Record how many rows each history capture shuffles with `trip_id` for change detection."""
    original_record_versions = history.record_versions
    shuffled_row_counts = []

    def spy_record_versions(warehouse, table, versions, **options) -> None:
        shuffled_row_counts.append(rows_shuffled("trip_id", versions))
        original_record_versions(warehouse, table, versions, **options)

    monkeypatch.setattr(history, "record_versions", spy_record_versions)
    return shuffled_row_counts


def test_capture_history_compares_only_changed_days(
    spark, warehouse, compared_by_captures
):
    unchanged_trips = [trip(datetime(2024, 1, 16), vendorid=n) for n in range(10)]
    for captured_at, fare, total in [
        (INGESTED_AT, None, 5.0),
        (SECOND_LOAD_AT, 5.0, None),
    ]:
        bronze_df = bronze(
            spark, trip(fare_amount=fare, total_amount=total), *unchanged_trips
        )
        store_fact(warehouse, bronze_df, full_refresh=True)
        capture_history(warehouse, captured_at)
    assert compared_by_captures[-1] == 2
    history_df = warehouse.table("trip_history").read(["2024-01-15"])
    assert collect_sorted_rows(history_df, "valid_to", "fare_amount") == [
        (None, 5.0),
        (SECOND_LOAD_AT, None),
    ]
    assert warehouse.read("trip_history").count() == 12


def test_capture_history_skips_shuffle_for_new_days(
    spark, warehouse, compared_by_captures
):
    store_fact(warehouse, make_first_load(spark))
    capture_history(warehouse, INGESTED_AT)
    store_fact(
        warehouse,
        make_second_load(spark).union(bronze(spark, trip(datetime(2024, 1, 16)))),
    )
    capture_history(warehouse, SECOND_LOAD_AT)
    assert compared_by_captures == [0, 4]
    stored_rows = collect_sorted_rows(
        warehouse.read("trip_history"), "valid_from", "valid_to"
    )
    assert stored_rows == [
        (INGESTED_AT, None),
        (INGESTED_AT, SECOND_LOAD_AT),
        (SECOND_LOAD_AT, None),
        (SECOND_LOAD_AT, None),
    ]


def test_pack_hex_halves_digest_size_and_is_lossless(spark):
    digest = "0123456789abcdef" * 2
    texts = [digest, digest.upper(), f"{digest}\n", digest[:16], "", "é", None]
    df = create_summary_df(spark, enumerate(texts), "id long, text string")
    packed_df = df.withColumn("text", pack_hex("text"))
    assert collect_sorted_rows(packed_df.filter(F.length("text") == 16), "id") == [(0,)]
    assert collect_sorted_rows(
        packed_df.withColumn("text", unpack_hex("text"))
    ) == list(enumerate(texts))


def test_duplicates_are_counted_in_fixed_size_partitions(spark, monkeypatch):
    monkeypatch.setattr(violations, "_ROWS_PER_TASK", 2)
    rows = [trip(vendorid=n) for n in range(40)] + [
        trip(),
        trip(_ingested_at=SECOND_LOAD_AT),
    ] * 10
    duplicates = violations.find_duplicate_trips(bronze(spark, *rows))
    assert duplicates.rdd.getNumPartitions() == 30
    assert collect_sorted_rows(duplicates, "row_count", "load_count") == [(21, 2)]


def shuffle_bytes_per_task(plan) -> list[list[int]]:
    """Return the bytes sent to each reduce task for every shuffle in an executed adaptive plan."""
    if plan.nodeName() == "AdaptiveSparkPlan":
        return shuffle_bytes_per_task(plan.executedPlan().plan())
    if plan.nodeName() == "ShuffleQueryStage":
        return [
            list(plan.mapStats().get().bytesByPartitionId()),
            *shuffle_bytes_per_task(plan.plan()),
        ]
    children = plan.children()
    return [
        task_bytes
        for i in range(children.size())
        for task_bytes in shuffle_bytes_per_task(children.apply(i))
    ]


@pytest.mark.parametrize("loads", [1, 200_000])
def test_duplicate_check_spreads_skewed_key_across_tasks(spark, monkeypatch, loads):
    monkeypatch.setattr(violations, "_ROWS_PER_TASK", 20_000)
    # Synthetic skew: copies of one trip with a null vendor, in numbered source files.
    copies = spark.range(0, 400_000, 1, 20).crossJoin(
        bronze(spark, trip(vendorid=None))
    )
    skewed_df = copies.withColumn("_source_file", F.expr(f"string(id % {loads})")).drop(
        "id"
    )
    duplicates = violations.find_duplicate_trips(
        skewed_df.union(make_first_load(spark)).union(make_second_load(spark))
    )
    assert sorted(row[1:] for row in duplicates.collect()) == [(2, 2), (400_000, loads)]
    shuffle_bytes = shuffle_bytes_per_task(
        duplicates._jdf.queryExecution().executedPlan()
    )
    assert max(map(max, shuffle_bytes)) < max(map(sum, shuffle_bytes)) / 3


def test_duplicate_check_without_skew_takes_one_shuffle(spark, rows_shuffled):
    duplicates = violations.find_duplicate_trips(
        make_first_load(spark).union(make_second_load(spark))
    )
    assert rows_shuffled("pickup_at", duplicates) == 3
    assert collect_sorted_rows(duplicates, "row_count", "load_count") == [(2, 2)]
