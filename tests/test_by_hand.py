"""Test marts, reports, profiles and audits on a few synthetic trips against hand-computed results."""

from __future__ import annotations

import math
from datetime import date, datetime, timedelta

import pytest
from pyspark.errors import PySparkException

from tests.compare import collect_sorted_rows
from tests.rows import PICKUP_AT, bronze, fact, make_input_df, make_lookups, trip
from tripmart import Settings
from tripmart.analytics import demand, flows, history, revenue
from tripmart.models import marts
from tripmart.models.dimensions import dim_date, dim_payment_type, dim_zone
from tripmart.models.fact import trip_fact
from tripmart.models.staging import clean_trips, rejected_trips, get_valid_trips
from tripmart.quality import distributions, fares

DAY = PICKUP_AT.date()
NEXT_DAY = PICKUP_AT + timedelta(days=1)
THREE_DAY_SETTINGS = Settings(date(2024, 1, 14), date(2024, 1, 17))
REINGESTED_AT = datetime(2024, 3, 5)
SOURCE_FILE = "january.parquet"


@pytest.fixture(scope="module")
def zones(spark):
    """Return a zone dimension in which zones 1 and 2 have the same borough and name."""
    zone_values = [(1, "North", "Quay"), (2, "North", "Quay"), (3, "South", "Mill")]
    rows = (
        dict(zip(("locationid", "borough", "zone_name"), zone)) for zone in zone_values
    )
    return dim_zone(make_input_df(spark, "zone_lookup", rows))


@pytest.fixture(scope="module")
def payments(spark):
    return dim_payment_type(make_lookups(spark)[1])


def trips(spark, *overrides: dict):
    """Build a fact table with one trip per dict of overrides. Default pickups are a minute apart."""
    pickups = (PICKUP_AT + timedelta(minutes=i) for i in range(len(overrides)))
    return fact(
        spark,
        *(
            trip(**({"pickup": pickup} | override))
            for pickup, override in zip(pickups, overrides)
        ),
    )


def test_fact_drops_trips_missing_from_date_dimension(spark):
    calendar_df = dim_date(spark).filter("date_id <> '2024-01-15'")
    fact_df = trip_fact(clean_trips(bronze(spark, trip(), trip(NEXT_DAY))), calendar_df)
    assert collect_sorted_rows(fact_df, "pickup_at") == [(NEXT_DAY,)]


def test_revenue_by_zone_groups_by_name_and_drops_unknown_zones(spark, zones):
    fact_df = trips(
        spark,
        {"total_amount": 10.01},
        {"pulocationid": 2, "total_amount": 20.0},
        {"pulocationid": 2, "total_amount": None},
        {"pulocationid": 3, "total_amount": None},
        {"pulocationid": 9},
    )
    assert collect_sorted_rows(marts.revenue_by_zone(fact_df, zones)) == [
        ("North", "Quay", 3, 30.01, 15.01),
        ("South", "Mill", 1, None, None),
    ]


def test_revenue_and_tips_by_payment(spark, payments):
    cash = {"payment_type": 2, "total_amount": -5.0, "tip_amount": None}
    fact_df = trips(spark, {}, {"tip_amount": 1.01}, cash, {"payment_type": 0})
    assert collect_sorted_rows(marts.revenue_by_payment(fact_df, payments)) == [
        ("P1", 2, 52.0, 26.0, 5.01, 2.51),
        ("P2", 1, -5.0, -5.0, None, None),
    ]


def test_rejection_rate_uses_raw_rejected_rows_and_deduplicated_trips(spark):
    bronze_df = bronze(spark, trip(), trip(), *[trip(datetime(2002, 1, 1))] * 2)
    quality_df = marts.ingestion_quality(
        rejected_trips(bronze_df), trip_fact(clean_trips(bronze_df))
    )
    assert collect_sorted_rows(quality_df) == [("pickup_out_of_period", 2, 1, 66.6667)]


def test_revenue_includes_amounts_outside_decimal_range(spark):
    monthly_df = marts.trips_by_month(trips(spark, {}, {"total_amount": 1e26}))
    assert collect_sorted_rows(monthly_df, "revenue", "avg_ticket") == [(1e26, 5e25)]
    offsetting_df = trips(spark, {}, {"total_amount": 1e300}, {"total_amount": -1e300})
    assert collect_sorted_rows(
        marts.trips_by_vendor(offsetting_df), "revenue", "avg_ticket"
    ) == [(26.0, 8.67)]
    with pytest.raises(PySparkException, match="too large for a double"):
        marts.trips_by_vendor(trips(spark, *[{"total_amount": 1e308}] * 2)).collect()


def test_cube_distinguishes_totals_from_null_dimension_values(spark, zones, payments):
    cube_df = revenue.revenue_cube(
        trips(spark, {}, {"pulocationid": 9}), zones, payments
    )
    assert cube_df.count() == 24
    assert collect_sorted_rows(cube_df.filter("rolled_up IN (11, 15)")) == [
        (11, None, None, None, None, 1, 26.0),
        (11, None, "North", None, None, 1, 26.0),
        (15, None, None, None, None, 2, 52.0),
    ]


def test_top_routes_break_ties_by_zone_id(spark, zones):
    fact_df = trips(
        spark, {"dolocationid": 3}, {}, {"pulocationid": 2, "total_amount": 1e27}
    )
    assert collect_sorted_rows(revenue.top_routes(fact_df, zones, count=2)) == [
        ("2024-01", "North", 1, 2, 2, 1, 1e27),
        ("2024-01", "North", 2, 1, 2, 1, 26.0),
    ]


def test_tip_rates_of_card_trips(spark, zones):
    tips = [{"tip_amount": tip} for tip in (0.0, 2.0, 4.0, 10.0)]
    fact_df = trips(spark, *tips, {"payment_type": 2}, {"fare_amount": 0.0})
    assert collect_sorted_rows(revenue.card_tip_rate(fact_df, zones)) == [
        ("2024-01", "North", 4, 3, 20.0, 15.0)
    ]


def test_overlapping_grants_do_not_duplicate_trips(spark, zones):
    grants = [(1, "North"), (1, "North"), (2, "*"), (2, "South"), (3, "north")]
    grants_df = make_input_df(
        spark, "access_grants", ({"user_id": u, "borough": b} for u, b in grants)
    )
    fact_df = trips(spark, {}, {"pulocationid": 3}, {"pulocationid": None})
    revenue_df = revenue.revenue_by_user_grants(fact_df, zones, grants_df)
    assert collect_sorted_rows(revenue_df) == [
        (1, "2024-01", 1, 26.0),
        (2, "2024-01", 3, 78.0),
    ]


def test_trips_use_zone_names_as_of_pickup_date(spark):
    editions = [(DAY, "1,North,Quay,Core"), (NEXT_DAY.date(), "1,North,Wharf,Core")]
    lines = (
        {"edition_date": day, "line_no": 2, "line_text": text} for day, text in editions
    )
    fact_df = trips(
        spark, {"pickup": datetime(2024, 1, 14)}, {}, {"pickup": datetime(2024, 6, 1)}
    )
    revenue_df = revenue.revenue_by_zone_edition(
        fact_df, make_input_df(spark, "zone_csv_lines", lines)
    )
    assert collect_sorted_rows(revenue_df) == [
        (None, None, None, 1, 26.0),
        (DAY, "North", "Quay", 1, 26.0),
        (NEXT_DAY.date(), "North", "Wharf", 1, 26.0),
    ]


def test_daily_series_and_coverage_keep_days_without_trips(spark, zones):
    fact_df = trips(spark, {}, {})
    assert collect_sorted_rows(
        demand.daily_series(fact_df, zones, THREE_DAY_SETTINGS).filter("zone_id = 1")
    ) == [
        (date(2024, 1, 14), 1, 0, 0.0, 0, 0.0),
        (date(2024, 1, 15), 1, 2, 52.0, 2, 52.0),
        (date(2024, 1, 16), 1, 0, 0.0, 2, 52.0),
    ]
    coverage_df = demand.calendar_coverage(fact_df, dim_date(spark, THREE_DAY_SETTINGS))
    days = collect_sorted_rows(coverage_df, "day", "is_weekend", "trip_count")
    assert days == [(14, True, 0), (15, False, 2), (16, False, 0)]


@pytest.mark.parametrize(("sound_before", "is_spike"), [(2, False), (3, True)])
def test_spike_requires_more_than_three_times_baseline_rate(
    spark, sound_before, is_spike
):
    refund = {"total_amount": -26.0}
    next_day_refunds = [
        refund | {"pickup": NEXT_DAY + timedelta(minutes=i)} for i in range(5)
    ]
    spikes_df = demand.warning_rate_spikes(
        trips(spark, refund, *[{}] * sound_before, *next_day_refunds)
    )
    assert collect_sorted_rows(
        spikes_df.filter("warning = 'negative_total'").drop("warning")
    ) == [
        (DAY, sound_before + 1, 1, None, False),
        (NEXT_DAY.date(), 5, 5, 1 / (sound_before + 1), is_spike),
    ]


def test_flow_balance_resets_at_midnight(spark):
    return_trip = {
        "pickup": datetime(2024, 1, 15, 23, 50),
        "pulocationid": 2,
        "dolocationid": 1,
    }
    assert collect_sorted_rows(
        flows.flow_balance(trips(spark, {}, {}, return_trip))
    ) == [
        (1, PICKUP_AT, 2, 0, -2, -2),
        (1, datetime(2024, 1, 16), 0, 1, 1, 1),
        (2, PICKUP_AT, 0, 2, 2, 2),
        (2, datetime(2024, 1, 15, 23), 1, 0, -1, 1),
    ]


def test_occupancy_interval_excludes_dropoff_time(spark):
    def time_at(minutes):
        return PICKUP_AT + timedelta(minutes=minutes)

    fact_df = fact(
        spark,
        trip(),
        trip(time_at(20), 3000),
        trip(time_at(50), 600),
        trip(time_at(5), 0.5),
    )
    assert collect_sorted_rows(demand.hourly_occupancy(fact_df)) == [
        (time_at(0), 3, 1200 + 2400 + 600, 2, time_at(50)),
        (time_at(60), 1, 600, 1, time_at(60)),
    ]


def test_monthly_drift_for_numeric_and_categorical_columns(spark):
    def make_month_trips(month, *values):
        return [
            trip(datetime(2024, month, day), fare_amount=float(value), vendorid=value)
            for day, value in enumerate(values, start=1)
        ]

    fact_df = fact(
        spark,
        *make_month_trips(1, 1, 3),
        *make_month_trips(2, 2, 2, 2, 3),
        *make_month_trips(4, 1),
    )
    assert collect_sorted_rows(
        distributions.compute_monthly_drift(fact_df, ["fare_amount"], ["vendor_id"])
    ) == [
        ("2024-02", "fare_amount", 4, 2, 0.5),
        ("2024-02", "vendor_id", 4, 2, 0.75),
    ]


def test_revenue_at_closings_treats_valid_from_as_inclusive(spark):
    corrected_at = datetime(2024, 3, 1)
    versions = [(26.0, datetime(2024, 1, 20), corrected_at), (31.0, corrected_at, None)]
    rows = (
        {
            "trip_id": "a",
            "pickup_at": PICKUP_AT,
            "total_amount": total,
            "valid_from": start,
            "valid_to": end,
        }
        for total, start, end in versions
    )
    closing_dates = [date(2024, month, 1) for month in (1, 2, 3)]
    assert collect_sorted_rows(
        history.revenue_at_closings(
            make_input_df(spark, "fare_versions", rows), closing_dates
        )
    ) == [
        (closing_dates[1], "2024-01", 1, 26.0),
        (closing_dates[2], "2024-01", 1, 31.0),
    ]


@pytest.fixture(scope="module")
def two_loads(spark):
    """Return two bronze loads. The second updates one trip, deletes another and inserts one five days late."""
    first_load = [
        trip(),
        trip(NEXT_DAY),
        trip(datetime(2002, 1, 1)),
        trip(dolocationid=None),
    ]
    second_load = [trip(total_amount=30.0), trip(datetime(2024, 1, 11, 10), vendorid=7)]
    return bronze(
        spark,
        *first_load,
        *(row | {"_ingested_at": REINGESTED_AT} for row in second_load),
    )


def test_summarizes_discrepancies_between_total_and_charges(spark):
    rows = [
        trip(),
        trip(total_amount=26.505),
        trip(tip_amount=math.nan),
        trip(airport_fee=1.75),
    ]
    bronze_df = bronze(
        spark, *rows, trip(total_amount=None), trip(vendorid=2, extra=1e30)
    )
    assert collect_sorted_rows(fares.summarize_fare_discrepancies(bronze_df)) == [
        (SOURCE_FILE, 1, 4, 3, 2.76, 4.0),
        (SOURCE_FILE, 2, 1, 1, -1e30, 1e30),
    ]


def test_reversals_are_paired_only_within_same_load(spark):
    rows = [
        trip(total_amount=total)
        for total in (26.0, 26.0, -25.995, 0.001, -0.001, 9.0, 1e30)
    ]
    bronze_df = bronze(
        spark, *rows, trip(total_amount=-9.0, _ingested_at=REINGESTED_AT)
    )
    pairs = collect_sorted_rows(
        fares.find_reversal_pairs(bronze_df),
        "amount_cents",
        "charge_rows",
        "reversal_rows",
    )
    assert pairs == [(2600, 2, 1)]
    for overflow_amount in (1e17, 1e30):
        overflow_df = bronze(
            spark,
            trip(total_amount=overflow_amount),
            trip(total_amount=-overflow_amount),
        )
        with pytest.raises(PySparkException, match="too many cents"):
            fares.find_reversal_pairs(overflow_df).collect()


def test_fare_equal_to_iqr_bound_is_not_an_outlier(spark):
    amounts = (6.99, 7.0, *[10.0] * 4, *[12.0] * 3, 15.0, 15.01, 1e30)
    outliers_df = fares.find_route_outliers(
        trips(spark, *({"fare_amount": fare} for fare in amounts))
    )
    assert collect_sorted_rows(outliers_df, "side", "fare_amount", "q1", "q3") == [
        ("high", 15.01, 10.0, 12.0),
        ("high", 1e30, 10.0, 12.0),
        ("low", 6.99, 10.0, 12.0),
    ]


def test_classify_corrections_reports_rejection_reasons(spark):
    requests = [
        trip(fare_delta=1e30),
        trip(fare_delta=math.nan),
        trip(NEXT_DAY, fare_delta=1.0),
    ]
    rows = (row | {"correction_id": i} for i, row in enumerate(requests))
    corrections_df = make_input_df(spark, "fare_corrections", rows)
    outcomes_df = fares.classify_corrections(corrections_df, trips(spark, {}))
    assert collect_sorted_rows(outcomes_df, "correction_id", "outcome") == [
        (0, "applicable"),
        (1, "unusable_delta"),
        (2, "unknown_trip"),
    ]
