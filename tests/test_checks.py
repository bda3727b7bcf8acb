"""Test on synthetic data that each data quality check flags only the violations it targets."""

from __future__ import annotations

from collections import Counter

import pytest

from tripmart.quality import checks
from tripmart.quality.checks import DataTestError, run_checks
from tripmart.quality.suite import ALL_CHECKS, select_checks
from tripmart.sources.schemas import create_summary_df


@pytest.fixture(scope="module")
def models(spark):
    rows = [
        (1, "a", None),
        (1, None, "a"),
        (1, "a", None),
        (None, "b", "b"),
        (None, "c", "c"),
    ]
    return {
        "detail": create_summary_df(
            spark, [*rows, (2, "d", "d")], "id long, x string, y string"
        ),
        "parent": create_summary_df(spark, [(2,), (2,), (3,), (None,)], "id long"),
        "whole": create_summary_df(spark, [(4,), (2,)], "n long"),
        "short": create_summary_df(spark, [(5,)], "n long"),
        "empty": create_summary_df(spark, [], "n long"),
    }


def test_violations_are_counted_per_check(models):
    expected = {
        checks.not_null("detail", "id"): 2,
        checks.not_null("empty", "n"): 0,
        checks.unique("detail", "id"): 1,
        checks.unique("detail", "y"): 0,
        checks.unique_combination("detail", ["x", "y"]): 1,
        checks.relationship("detail", "id", "parent", "id"): 3,
        checks.expect_no_rows("large", "detail", "id > 1"): 1,
        checks.expect_no_duplicates("open", "detail", "detail", "id", "x IS NULL"): 0,
        checks.reconciliation("right", "detail", ["whole"], "n"): 0,
        checks.reconciliation("mixed", "detail", ["whole", "short", "empty"], "n"): 2,
    }
    report = run_checks(list(expected), models)
    assert {
        outcome.check: outcome.violations for outcome in report.outcomes
    } == expected
    assert report.row_counts == {"detail": 6, "whole": 2, "short": 1, "empty": 0}
    assert {
        check: check.violating_rows(models).count() for check in expected
    } == expected


def test_only_errors_fail_a_run(models):
    warning_report = run_checks(
        [checks.expect_no_rows("large", "detail", "id > 1", checks.WARN)], models
    )
    assert [outcome.status for outcome in warning_report.outcomes] == ["warn"]
    warning_report.enforce()
    with pytest.raises(DataTestError, match="not_null on detail.id"):
        (
            warning_report + run_checks([checks.not_null("detail", "id")], models)
        ).enforce()


def test_select_checks_filters_by_kind_and_model():
    assert Counter(check.severity for check in ALL_CHECKS) == {"error": 40, "warn": 2}
    assert len(select_checks(kinds=["not_null"])) == 23
    assert len(select_checks(["trip_fact"], ["relationship", "unique"])) == 5
    with pytest.raises(ValueError, match="no tests of kind"):
        select_checks(kinds=["spelling"])
