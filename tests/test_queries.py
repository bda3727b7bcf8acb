"""Compare each built-in query with the result of its DuckDB reference SQL."""

from __future__ import annotations

from collections import Counter
from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.compare import assert_same_rows, run_sql
from tripmart.queries.listing import all_queries, get_reference_sql

QUERIES = all_queries()
WITH_SQL = [name for name, query in QUERIES.items() if get_reference_sql(query)]
INPUT_FIXTURES = ["small_dir", "awkward_dir", "empty_dir"]

# Sort column for each report whose row order is part of the expected result.
SORT_COLUMNS = {
    "trips_by_month": "month_start",
    "trips_by_vendor": "vendor_id",
    "revenue_by_zone": "revenue",
    "revenue_by_payment": "revenue",
    "dates_outside_period": "pickup_date",
}


@pytest.fixture(scope="module")
def results(spark, request):
    """Run the selected cases concurrently, as one query on tiny inputs leaves most cores idle."""

    def run_query(name: str, data_dir: str):
        return QUERIES[name](spark, data_dir).toArrow()

    cases = [
        (item.callspec.params["name"], item.callspec.params["inputs"])
        for item in request.session.items
        if "results" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        case: pool.submit(run_query, case[0], request.getfixturevalue(case[1]))
        for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("inputs", INPUT_FIXTURES)
@pytest.mark.parametrize("name", WITH_SQL)
def test_query_matches_reference_sql(results, request, name, inputs):
    actual = results[name, inputs].result()
    expected = run_sql(
        request.getfixturevalue(inputs), get_reference_sql(QUERIES[name])
    )
    assert_same_rows(actual, expected)
    if name in SORT_COLUMNS:
        assert (
            actual[SORT_COLUMNS[name]].to_pylist()
            == expected[SORT_COLUMNS[name]].to_pylist()
        )
    if inputs == "awkward_dir":
        assert actual.num_rows, "two empty results would match without proving anything"


@pytest.mark.parametrize("name", [name for name in QUERIES if name not in WITH_SQL])
def test_query_without_sql_accepts_empty_inputs(spark, empty_dir, name):
    expected_count = 1 if name == "approx_distinct_audit" else 0
    assert QUERIES[name](spark, empty_dir).toArrow().num_rows == expected_count


def test_preview_returns_twenty_unchanged_rows(spark, awkward_dir):
    preview = Counter(
        map(repr, QUERIES["trip_preview"](spark, awkward_dir).toArrow().to_pylist())
    )
    source = Counter(map(repr, run_sql(awkward_dir, "FROM bronze_trips").to_pylist()))
    assert preview.total() == 20
    assert preview <= source
