"""Compare the skew-safe operators with brute-force results on synthetic data with a hot key."""

from __future__ import annotations

import itertools
import math
import random
from collections import Counter, defaultdict
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from tests import brute_force
from tests.compare import assert_same_rows, collect_sorted_rows, run_sql
from tripmart.operators.changes import update_where
from tripmart.operators.components import find_connected_components
from tripmart.operators.intervals import merge_spells, lookup_versions_as_of
from tripmart.operators.ordered import (
    SLICE_COLUMN,
    with_range_slices,
    compute_order_statistics,
    with_preceding_aggregates,
)
from tripmart.operators.pagerank import pagerank
from tripmart.operators.paths import find_shortest_paths
from tripmart.operators.proximity import cluster_by_proximity
from tripmart.queries.history import version_history
from tripmart.queries.listing import get_reference_sql
from tripmart.queries.violations import check_version_intervals
from tripmart.sources.schemas import create_summary_df

pytestmark = pytest.mark.usefixtures("as_if_large")

SKEWED_KEYS = ["hot", "hot", "hot", "warm", None]


@pytest.fixture
def rng() -> random.Random:
    return random.Random(11)


def test_update_where_evaluates_assignments_against_original_values(spark):
    df = create_summary_df(spark, [(1, 2), (3, 4), (None, 5)], "a long, b long")
    swapped_df = update_where(df, F.col("a") == 1, {"a": F.col("b"), "b": F.col("a")})
    assert collect_sorted_rows(swapped_df) == [(None, 5), (2, 1), (3, 4)]


def test_running_totals_carry_over_between_slices(spark, rng):
    rows = [
        (rng.choice(SKEWED_KEYS), position, rng.randint(1, 9))
        for position in range(500)
    ]
    sliced_df = with_range_slices(
        create_summary_df(spark, rows, "key string, at long, n long"), ["key", "at"]
    )
    assert sliced_df.filter("key = 'hot'").select(SLICE_COLUMN).distinct().count() > 3
    aggregates = {"before": (F.sum, F.col("n"))}
    totals_df = with_preceding_aggregates(
        sliced_df, aggregates, keys=["key"], order=["at"], bucket=F.col(SLICE_COLUMN)
    )
    expected = [
        (pos, sum(n for k, _, n in rows[:pos] if k == key) or None)
        for key, pos, _ in rows
    ]
    assert collect_sorted_rows(totals_df, "at", "before") == expected


@pytest.mark.parametrize("query", [version_history, check_version_intervals])
def test_history_results_are_independent_of_slice_boundaries(spark, awkward_dir, query):
    assert_same_rows(
        query(spark, awkward_dir), run_sql(awkward_dir, get_reference_sql(query))
    )


def test_order_statistics_are_exact(spark, rng):
    values = defaultdict(list, rare=[1.0])
    for _ in range(2000):
        magnitude = rng.choice(
            [0.0, 20.0, rng.uniform(19, 21), 10 ** rng.uniform(-300, 300)]
        )
        values[rng.choice(SKEWED_KEYS)].append(magnitude * rng.choice([1, 1, -1]) + 0.0)
    histogram = [
        (key, value, n) for key in values for value, n in Counter(values[key]).items()
    ]
    ranks = {
        "least": lambda n: F.lit(1),
        "middle": lambda n: F.ceil(n / 2),
        "most": lambda n: n,
    }
    result_df = compute_order_statistics(
        create_summary_df(spark, histogram, "key string, value double, n long"),
        ["key"],
        "value",
        "n",
        ranks,
        min_count=2,
    )
    assert {key: tuple(stats) for key, *stats in collect_sorted_rows(result_df)} == {
        key: (min(group), sorted(group)[math.ceil(len(group) / 2) - 1], max(group))
        for key, group in values.items()
        if key != "rare"
    }


@pytest.mark.parametrize("join_limit", [0, 50, 10_000], ids=["sweep", "both", "join"])
def test_point_in_time_lookup_matches_brute_force_for_each_strategy(
    spark, rng, join_limit
):
    def random_ts():
        base = rng.choice(
            [datetime(1, 1, 1), datetime(2023, 5, 1), datetime(9999, 1, 1)]
        )
        return base + timedelta(
            microseconds=rng.choice([0, 1, 2, 3, 1024, 10**9, 10**12])
        )

    versions = [
        (rng.choice(SKEWED_KEYS), random_ts(), rng.choice([None, random_ts()]), n)
        for n in range(400)
    ]
    probes = [
        (n, rng.choice(SKEWED_KEYS), rng.choice([None, random_ts(), random_ts()]))
        for n in range(200)
    ]
    result_df = lookup_versions_as_of(
        create_summary_df(spark, probes, "id long, key string, at timestamp_ntz"),
        create_summary_df(
            spark,
            versions,
            "key string, valid_from timestamp_ntz, valid_to timestamp_ntz, n long",
        ),
        probe_id="id",
        key="key",
        at="at",
        precedence=["valid_from", "n"],
        join_limit=join_limit,
    )
    expected = []
    for probe_id, key, ts in probes:
        matches = [
            (start, n)
            for version_key, start, end, n in versions
            if key
            and ts
            and version_key == key
            and start <= ts
            and (end is None or ts < end)
        ]
        expected.append((probe_id, len(matches), *max(matches, default=(None, None))))
    assert collect_sorted_rows(result_df) == expected


def test_merge_spells_splits_when_gap_equals_threshold(spark):
    def to_ts(minutes):
        return datetime(2024, 1, 1, 23) + timedelta(minutes=minutes)

    intervals = [
        (0, 0),
        (9.99, 9.99),
        (19.99, 19.99),
        (25, 90),
        (40, 41),
        (99, 99),
        (109, 109),
    ]
    df = create_summary_df(
        spark,
        [(1, to_ts(start), to_ts(end), 1) for start, end in intervals],
        "zone long, first timestamp_ntz, last timestamp_ntz, n long",
    )
    gap = timedelta(minutes=10)
    merged_df = merge_spells(
        df, keys=["zone"], first="first", last="last", count="n", gap=gap
    )
    assert collect_sorted_rows(merged_df) == [
        (1, to_ts(0), to_ts(9.99), 2),
        (1, to_ts(19.99), to_ts(99), 4),
        (1, to_ts(109), to_ts(109), 1),
    ]


def test_connected_components_on_chain_star_and_random_graphs(spark, rng):
    chain = rng.sample(range(300), 300)
    edges = [
        *itertools.pairwise(chain),
        *((999, leaf) for leaf in range(900, 999)),
        *((rng.randrange(400, 600), rng.randrange(400, 600)) for _ in range(150)),
    ]
    roots_df = find_connected_components(
        create_summary_df(spark, edges, "a long, b long"), "a", "b"
    )
    components = brute_force.connected_components(edges)
    assert collect_sorted_rows(roots_df) == sorted(
        (node, min(nodes))
        for nodes in components
        for node in nodes
        if node != min(nodes)
    )


def test_proximity_clusters_match_pairwise_comparison(spark, rng):
    points = [
        (n, rng.choice(SKEWED_KEYS), rng.randrange(400), rng.randrange(60))
        for n in range(900)
    ]
    edges = [
        (a[0], b[0])
        for a, b in itertools.combinations(points, 2)
        if a[1] == b[1] and abs(a[2] - b[2]) <= 5 and abs(a[3] - b[3]) <= 5
    ]
    df = create_summary_df(spark, points, "id long, key string, x long, y long")
    clusters_df = (
        cluster_by_proximity(df, ["key"], "x", "y", 5)
        .groupBy("_group")
        .agg(F.collect_list("id"))
    )
    actual = {
        frozenset(members) for _, members in clusters_df.collect() if len(members) > 1
    }
    assert actual == brute_force.connected_components(edges)


def test_pagerank_matches_stationary_distribution(spark, rng):
    graphs = {
        name: Counter((rng.randrange(12), rng.randrange(15)) for _ in range(trip_count))
        for name, trip_count in {"large": 80, "small": 5}.items()
    }
    graphs["only loops"] = Counter({(0, 0): 1, (1, 1): 5})
    edges = [
        (name, *pair, n) for name, graph in graphs.items() for pair, n in graph.items()
    ]
    edges_df = create_summary_df(
        spark, edges, "graph string, source long, target long, weight long"
    )
    scores = collect_sorted_rows(pagerank(edges_df, damping=0.3, tolerance=1e-6))
    for name, graph in graphs.items():
        actual = {
            node: score for graph_name, node, score in scores if graph_name == name
        }
        assert actual == pytest.approx(
            brute_force.stationary_distribution(graph, 0.3), rel=1e-5
        )


def test_shortest_paths_prefer_fewer_hops_at_equal_cost(spark, rng):
    costs = {tuple(rng.sample(range(-3, 22), 2)): rng.randint(0, 3) for _ in range(60)}
    edges = [(*pair, cost) for pair, cost in costs.items()]
    edges_df = create_summary_df(spark, edges, "source long, target long, cost long")
    actual = {
        row[:2]: row[2:] for row in collect_sorted_rows(find_shortest_paths(edges_df))
    }
    assert actual == brute_force.all_pairs_shortest_paths(costs)
