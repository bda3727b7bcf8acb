"""Tests that streaming output is independent of batch boundaries and idempotent on replay."""

from __future__ import annotations

from datetime import datetime, timedelta
from functools import wraps
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from tests.compare import assert_same_rows, collect_sorted_rows, run_sql
from tests.rows import PICKUP_AT, bronze, make_extract_row, make_input_df, trip
from tripmart.plans.build import publish_to_catalog
from tripmart.plans.fact import store_fact
from tripmart.queries import streams
from tripmart.queries.inputs import Inputs, split_by_load_time
from tripmart.queries.silver import REJECTED_TRIPS_SQL
from tripmart.sources.bronze import get_stream_location, streamed_trips
from tripmart.sources.drills import SimulatedStop, FaultInjectingWarehouse
from tripmart.streaming import aggregates, trips
from tripmart.streaming.aggregates import busy_spells
from tripmart.streaming.ingest import write_to_inbox, ingest_arrivals
from tripmart.streaming.runner import consume_bronze, replay_bronze


def replay_with_interruptions(warehouse, batches, handler) -> None:
    """Replay `batches`, failing the last one twice: mid-publish, then before Spark commits it."""

    def make_failing_handler(target_warehouse):
        @wraps(handler)
        def write_then_fail(_, batch_df, batch_id):
            handler(target_warehouse, batch_df, batch_id)
            raise SimulatedStop("stopped after the batch was written")

        return write_then_fail

    *earlier_batches, last_batch = batches
    replay_bronze(warehouse, earlier_batches, handler)
    inbox = (warehouse.root / "inbox").path
    last_batch.write.mode("append").parquet(inbox)
    for target_warehouse in (
        FaultInjectingWarehouse(warehouse.spark, warehouse.root.path),
        warehouse,
    ):
        with pytest.raises(StreamingQueryException, match="SimulatedStop"):
            consume_bronze(warehouse, inbox, make_failing_handler(target_warehouse))
    consume_bronze(warehouse, inbox, handler)


@pytest.mark.parametrize(
    ("handler", "tables"),
    [
        (
            trips.upsert_fact,
            {
                "live_trip_fact": streams.STREAM_FACT_UPSERT_SQL,
                "live_rejected_trips": REJECTED_TRIPS_SQL,
            },
        ),
        (
            aggregates.update_hourly_revenue,
            {"hourly_zone_revenue": streams.STREAM_HOURLY_ZONE_REVENUE_SQL},
        ),
        (
            aggregates.update_quality_monitor,
            {"quality_monitor": streams.STREAM_QUALITY_MONITOR_SQL},
        ),
        (
            aggregates.update_busy_spells,
            {"busy_spells": streams.STREAM_ZONE_BUSY_SPELLS_SQL},
        ),
    ],
)
def test_out_of_order_and_replayed_batches_do_not_change_results(
    spark, warehouse, awkward_dir, handler, tables
):
    batches = split_by_load_time(
        Inputs(spark, awkward_dir).bronze, [datetime(2024, 8, 1)]
    )
    replay_with_interruptions(warehouse, reversed(batches), handler)
    for table_name, reference_sql in tables.items():
        expected = run_sql(awkward_dir, reference_sql)
        actual = (
            busy_spells(warehouse)
            if table_name == "busy_spells"
            else warehouse.read(table_name)
        )
        assert_same_rows(actual.select(expected.column_names), expected)


def test_history_does_not_depend_on_batch_boundaries_or_replays(
    spark, warehouse, awkward_dir
):
    batches = split_by_load_time(
        Inputs(spark, awkward_dir).bronze, [datetime(2024, 5, 1)]
    )
    replay_with_interruptions(warehouse, batches, trips.record_history)
    expected = run_sql(awkward_dir, streams.STREAM_TRIP_HISTORY_SQL)
    assert_same_rows(warehouse.read("live_trip_history"), expected)


def test_history_rejects_out_of_order_load(spark, warehouse):
    out_of_order = [
        bronze(spark, trip(_ingested_at=datetime(2024, 9, 1))),
        bronze(spark, trip()),
    ]
    with pytest.raises(StreamingQueryException, match="after history had reached"):
        replay_bronze(warehouse, out_of_order, trips.record_history)
    assert collect_sorted_rows(warehouse.read("live_trip_history"), "valid_from") == [
        (datetime(2024, 9, 1),)
    ]


def test_history_accepts_load_split_across_batches(spark, warehouse):
    reloaded_at = datetime(2024, 9, 1)
    other_pickup = PICKUP_AT + timedelta(hours=1)
    batches = [
        [trip(), trip(other_pickup)],
        [
            trip(ts, total_amount=20.0, _ingested_at=reloaded_at)
            for ts in (PICKUP_AT, other_pickup)
        ],
        [
            trip(_ingested_at=reloaded_at),
            trip(other_pickup, total_amount=-20.0, _ingested_at=reloaded_at),
        ],
    ]
    replay_with_interruptions(
        warehouse, [bronze(spark, *rows) for rows in batches], trips.record_history
    )
    versions = collect_sorted_rows(
        warehouse.read("live_trip_history"), "pickup_at", "valid_to", "total_amount"
    )
    assert versions == [
        (PICKUP_AT, None, 26.0),
        (other_pickup, None, 20.0),
        (other_pickup, reloaded_at, 26.0),
    ]


def test_batch_id_reset_raises_instead_of_skipping(spark, warehouse):
    aggregates.update_quality_monitor(warehouse, bronze(spark, trip()), 5)
    with pytest.raises(RuntimeError, match="ahead of its stream"):
        aggregates.update_quality_monitor(warehouse, bronze(spark, trip()), 0)


def test_late_rows_are_routed_to_late_table_and_expired_state_is_evicted(
    spark, warehouse
):
    watermark = PICKUP_AT - timedelta(days=3)
    too_late = watermark - timedelta(microseconds=1)
    next_week = PICKUP_AT + timedelta(days=7)
    second_batch = bronze(
        spark, trip(), trip(watermark), trip(too_late), trip(too_late), trip(next_week)
    )
    replay_with_interruptions(
        warehouse, [bronze(spark, trip(), trip()), second_batch], trips.split_late_trips
    )

    def read_pickup_times(table_name):
        return [
            pickup
            for (pickup,) in collect_sorted_rows(
                warehouse.read(table_name), "pickup_at"
            )
        ]

    assert read_pickup_times("on_time_trips") == [watermark, PICKUP_AT, next_week]
    assert read_pickup_times("late_trips") == [too_late, too_late]
    assert read_pickup_times("recent_trips") == [next_week]


def test_each_file_is_ingested_once_with_its_lineage(spark, warehouse, tmp_path):
    inbox = str(tmp_path / "in box")
    first_load_at = datetime(2025, 4, 1)
    second_load_at = datetime(2025, 4, 2)
    write_to_inbox(
        make_input_df(
            spark,
            "trip_extracts",
            [make_extract_row(1), make_extract_row(1), make_extract_row(2)],
        ),
        inbox,
    )
    ingest_arrivals(warehouse, inbox, first_load_at, files_per_batch=1)
    write_to_inbox(
        make_input_df(spark, "trip_extracts", [make_extract_row(1, delivered_day=2)]),
        inbox,
    )
    for loaded_at in (second_load_at, None):
        ingest_arrivals(warehouse, inbox, loaded_at)

    ingested_df = streamed_trips(warehouse)
    loads = collect_sorted_rows(ingested_df, "extract_month", "_ingested_at")
    assert loads == [
        (1, first_load_at),
        (1, first_load_at),
        (1, second_load_at),
        (2, first_load_at),
    ]
    assert all(
        Path(inbox, file).is_file()
        for (file,) in collect_sorted_rows(ingested_df, "_source_file")
    )


def test_streamed_bronze_feeds_downstream_stream(spark, warehouse, tmp_path):
    inbox = str(tmp_path / "inbox")
    for day, total in ((1, 26.0), (2, 20.0)):
        write_to_inbox(
            make_input_df(
                spark, "trip_extracts", [make_extract_row(1, day, total_amount=total)]
            ),
            inbox,
        )
        ingest_arrivals(warehouse, inbox)
        consume_bronze(
            warehouse, get_stream_location(warehouse).path, trips.upsert_fact
        )
        assert collect_sorted_rows(
            warehouse.read("live_trip_fact"), "total_amount"
        ) == [(total,)]


def test_streamed_bronze_is_visible_to_batch_builds_and_sql(spark, warehouse, tmp_path):
    write_to_inbox(
        make_input_df(
            spark, "trip_extracts", [make_extract_row(1), make_extract_row(2)]
        ),
        str(tmp_path / "inbox"),
    )
    ingest_arrivals(warehouse, str(tmp_path / "inbox"))
    store_fact(warehouse)
    publish_to_catalog(warehouse, "streamed_")
    for table_name in (
        "bronze.streamed_trips",
        "silver.clean_trips",
        "silver.trip_fact",
    ):
        assert spark.table(f"streamed_{table_name}").count() == 2
