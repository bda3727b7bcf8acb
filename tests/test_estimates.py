"""Test queries with no SQL equivalent against brute force or their documented error bounds."""

from __future__ import annotations

import bisect
import statistics

import pytest

from tests import brute_force
from tests.compare import collect_sorted_rows, run_sql
from tripmart.queries import sql_parts as sql
from tripmart.queries.audits import approx_distinct_audit
from tripmart.queries.profiles import approx_trip_quantiles
from tripmart.queries.reports import zone_flow_rank, zone_travel_times


@pytest.fixture(params=["medium_dir", "awkward_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def fetch_rows(data_dir: str, statement: str) -> list[tuple]:
    return [tuple(row.values()) for row in run_sql(data_dir, statement).to_pylist()]


def test_distinct_estimates_are_within_five_percent(spark, data_dir):
    expected = fetch_rows(
        data_dir,
        f"""SELECT _source_file, count(*), count(DISTINCT {sql.TRIP_ID}),
                   count(DISTINCT (pulocationid, dolocationid))
            FROM bronze_trips GROUP BY ROLLUP (_source_file)""",
    )
    actual = {
        file: counts
        for file, *counts in collect_sorted_rows(approx_distinct_audit(spark, data_dir))
    }
    assert len(actual) == len(expected)
    for file, row_count, *distinct_counts in expected:
        assert actual[file][0] == row_count
        assert actual[file][1:] == pytest.approx(distinct_counts, rel=0.05, abs=2)


def test_quantiles_are_observed_values_within_rank_tolerance(spark, data_dir):
    sorted_values = {
        (month, measure): values
        for month, measure, values in fetch_rows(
            data_dir,
            f"""SELECT {sql.YEAR_MONTH}, name, list(value ORDER BY value)
                FROM (UNPIVOT {sql.FACT}
                      ON total_amount, trip_distance_miles, trip_duration_minutes)
                GROUP BY ALL""",
        )
    }
    actual = collect_sorted_rows(approx_trip_quantiles(spark, data_dir))
    assert len(actual) == 4 * len(sorted_values)
    for month, measure, percentile, count, value in actual:
        values = sorted_values[month, measure]
        min_rank = bisect.bisect_left(values, value) + 1
        max_rank = bisect.bisect_right(values, value)
        tolerance = 0.002 * count + 1
        assert count == len(values)
        assert min_rank <= max_rank
        assert min_rank - tolerance <= count * percentile / 100 <= max_rank + tolerance


def test_flow_rank_matches_monthly_stationary_distribution(spark, data_dir):
    flows = fetch_rows(
        data_dir,
        f"""SELECT {sql.YEAR_MONTH}, pickup_location_id, dropoff_location_id, count(*)
            FROM {sql.FACT} WHERE pickup_location_id IS NOT NULL GROUP BY ALL""",
    )
    expected = []
    for month in sorted({flow[0] for flow in flows}):
        graph = {
            (source, target): n
            for flow_month, source, target, n in flows
            if flow_month == month
        }
        for zone, probability in sorted(
            brute_force.stationary_distribution(graph, 0.85).items()
        ):
            trip_counts = (
                sum(n for edge, n in graph.items() if edge[endpoint] == zone)
                for endpoint in (0, 1)
            )
            expected.append(
                (month, zone, *trip_counts, pytest.approx(probability, rel=1e-9))
            )
    assert collect_sorted_rows(zone_flow_rank(spark, data_dir)) == expected


def test_travel_times_match_shortest_paths_over_median_durations(spark, data_dir):
    routes = fetch_rows(
        data_dir,
        f"""SELECT pickup_location_id, dropoff_location_id,
                   list(date_diff('second', pickup_at, dropoff_at))
            FROM {sql.FACT} WHERE pickup_location_id <> dropoff_location_id
            GROUP BY ALL HAVING count(*) >= 3""",
    )
    edge_weights = {
        (source, target): statistics.median_low(seconds)
        for source, target, seconds in routes
    }
    shortest_paths = sorted(brute_force.all_pairs_shortest_paths(edge_weights).items())
    assert shortest_paths
    assert collect_sorted_rows(zone_travel_times(spark, data_dir)) == [
        (*pair, *path, edge_weights.get(pair)) for pair, path in shortest_paths
    ]
