"""Data quality checks that share table scans.

Running checks individually scans a table once per check. Instead, each check declares the totals it
needs and their scope. All row-level checks on a model, including foreign keys, then share one
aggregation that shuffles a single row per task. Only uniqueness checks need a group-by, each on its
own typed key.
"""

from __future__ import annotations

import logging
from abc import ABC, abstractmethod
from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.operators.changes import union_with_label
from tripmart.operators.joins import broadcast_if_small
from tripmart.parallel import run_in_parallel
from tripmart.sources.schemas import create_summary_df

log = logging.getLogger(__name__)

ERROR = "error"
WARN = "warn"
PASS = "pass"
_LOG_LEVELS = {ERROR: logging.ERROR, WARN: logging.WARNING, PASS: logging.DEBUG}


class DataTestError(RuntimeError):
    """Raised when a check with severity "error" finds violations."""


Models = Mapping[str, DataFrame]


class CheckScope(NamedTuple):
    """A model's rows or, if `key` is set, the duplicate keys among the rows matching `where`."""

    model: str
    key: tuple[str, ...] = ()
    where: str = "true"

    def rows(self, models: Models) -> DataFrame:
        df = models[self.model]
        if not self.key:
            return df
        key_counts = (
            df.filter(self.where).groupBy(*self.key).agg(F.count("*").alias("_rows"))
        )
        return key_counts.filter("_rows > 1").drop("_rows")

    def is_surely_empty(self, models: Models) -> bool:
        """Return True if hashing rules out duplicate string keys; hashes are cheaper to shuffle."""
        keys_df = models[self.model].filter(self.where).select(*self.key)
        if "string" not in dict(keys_df.dtypes).values():
            return False
        return (
            keys_df.groupBy(F.xxhash64(*self.key)).count().filter("count > 1").isEmpty()
        )


@dataclass(frozen=True)
class Check(ABC):
    """Base class for data quality checks.

    Attributes:
        models: The models marked as failed when the check fails.
        severity: "error" for an invariant; "warn" for an assumption that is only monitored.
    """

    kind: str
    target: str
    models: tuple[str, ...]
    severity: str

    @property
    def reads(self) -> tuple[str, ...]:
        return self.models

    @abstractmethod
    def totals(self, models: Models) -> list[tuple[CheckScope, Column]]:
        """Return (scope, expression) pairs; each expression is summed over its scope's rows."""

    def violations(self, *totals: int) -> int:
        return sum(totals)

    @abstractmethod
    def violating_rows(self, models: Models) -> DataFrame:
        """Return one row per violation."""


@dataclass(frozen=True)
class _RowCheck(Check):
    where: str

    def is_violated(self, models: Models) -> Column:
        return F.expr(self.where)

    def totals(self, models: Models) -> list[tuple[CheckScope, Column]]:
        return [(CheckScope(self.models[0]), self.is_violated(models))]

    def violating_rows(self, models: Models) -> DataFrame:
        return models[self.models[0]].filter(self.is_violated(models))


@dataclass(frozen=True)
class _RelationshipCheck(_RowCheck):
    column: str
    parent: str
    parent_column: str

    @property
    def reads(self) -> tuple[str, ...]:
        return (*self.models, self.parent)

    def is_violated(self, models: Models) -> Column:
        parent_keys = broadcast_if_small(models[self.parent].select(self.parent_column))
        return F.expr(self.where) & ~F.coalesce(
            F.col(self.column).isin(parent_keys), F.lit(False)
        )


@dataclass(frozen=True)
class _UniquenessCheck(Check):
    repeats: CheckScope

    def totals(self, models: Models) -> list[tuple[CheckScope, Column]]:
        return [(self.repeats, F.lit(1))]

    def violating_rows(self, models: Models) -> DataFrame:
        return self.repeats.rows(models)


@dataclass(frozen=True)
class _ReconciliationCheck(Check):
    detail: str
    count: str

    @property
    def reads(self) -> tuple[str, ...]:
        return (*self.models, self.detail)

    def totals(self, models: Models) -> list[tuple[CheckScope, Column]]:
        summary_counts = [(CheckScope(name), F.col(self.count)) for name in self.models]
        return [(CheckScope(self.detail), F.lit(1)), *summary_counts]

    def violations(self, *totals: int) -> int:
        return sum(total != totals[0] for total in totals)

    def violating_rows(self, models: Models) -> DataFrame:
        sum_expr = F.zeroifnull(F.sum(self.count)).alias("summed")
        summary_totals = union_with_label(
            "summary", {name: models[name].agg(sum_expr) for name in self.models}
        )
        detail_count = (
            models[self.detail].agg(F.count("*")).scalar().alias("detail_rows")
        )
        return summary_totals.select("summary", detail_count, "summed").filter(
            "summed <> detail_rows"
        )


def expect_no_rows(kind: str, model: str, where: str, severity: str = ERROR) -> Check:
    """Build a check that counts rows matching `where` as violations."""
    return _RowCheck(kind, model, (model,), severity, where)


def not_null(model: str, column: str) -> Check:
    """Build a check that counts nulls in `column`."""
    return _RowCheck(
        "not_null", f"{model}.{column}", (model,), ERROR, f"{column} IS NULL"
    )


def expect_no_duplicates(
    kind: str, target: str, model: str, key: str, where: str = "true"
) -> Check:
    """Build a check that counts duplicate keys among the rows matching `where`."""
    return _UniquenessCheck(
        kind, target, (model,), ERROR, CheckScope(model, (key,), where)
    )


def unique(model: str, column: str) -> Check:
    """Build a check that counts duplicate values. Nulls are ignored; see `not_null`."""
    return expect_no_duplicates(
        "unique", f"{model}.{column}", model, column, f"{column} IS NOT NULL"
    )


def unique_combination(model: str, columns: Sequence[str]) -> Check:
    """Build a check that counts duplicate composite keys, treating nulls as equal."""
    return _UniquenessCheck(
        "unique_combination", model, (model,), ERROR, CheckScope(model, tuple(columns))
    )


def relationship(model: str, column: str, parent: str, parent_column: str) -> Check:
    """Build a foreign key check that counts orphaned rows. Nulls are ignored; see `not_null`."""
    base_args = ("relationship", f"{model}.{column}", (model,), ERROR)
    return _RelationshipCheck(
        *base_args, f"{column} IS NOT NULL", column, parent, parent_column
    )


def reconciliation(
    target: str, detail: str, summaries: Sequence[str], count: str
) -> Check:
    """Build a check that each summary's total `count` (0 if empty) equals the detail row count."""
    return _ReconciliationCheck(
        "reconciliation", target, tuple(summaries), ERROR, detail, count
    )


@dataclass(frozen=True)
class CheckResult:
    """The result of a single check."""

    check: Check
    violations: int

    @property
    def status(self) -> str:
        return self.check.severity if self.violations else PASS

    def __str__(self) -> str:
        return f"{self.check.kind} on {self.check.target} ({self.violations})"


@dataclass(frozen=True)
class Report:
    """Check results and the row count of each checked model."""

    outcomes: tuple[CheckResult, ...]
    row_counts: Mapping[str, int]

    def __add__(self, other: Report) -> Report:
        return Report(
            self.outcomes + other.outcomes, {**self.row_counts, **other.row_counts}
        )

    @property
    def errors(self) -> list[CheckResult]:
        return [result for result in self.outcomes if result.status == ERROR]

    @property
    def failed(self) -> bool:
        """Whether any check has status "error". Warnings never fail a run."""
        return bool(self.errors)

    def enforce(self) -> None:
        """Raise `DataTestError` if the run failed."""
        if self.failed:
            raise DataTestError("failed tests: " + ", ".join(map(str, self.errors)))

    def to_frame(self, spark: SparkSession) -> DataFrame:
        """Return a DataFrame with one row per check."""
        rows = (
            (
                result.check.kind,
                result.check.target,
                result.check.severity,
                result.violations,
                result.status,
            )
            for result in self.outcomes
        )
        schema = "test_kind string, target string, severity string, violations long, status string"
        return create_summary_df(spark, rows, schema)


def get_required_models(checks: Sequence[Check]) -> set[str]:
    """Return the names of the models that the checks read."""
    return {model for check in checks for model in check.reads}


def run_checks(checks: Sequence[Check], models: Models) -> Report:
    """Run all checks without failing fast, and log any violations."""
    if not checks:
        return Report((), {})
    queries = build_aggregate_queries(checks, models)
    spark = next(iter(queries.values())).sparkSession

    def collect_metrics(scope: CheckScope) -> dict[str, int | None]:
        if scope.is_surely_empty(models):
            return dict.fromkeys(queries[scope].columns, 0)
        return queries[scope].collect()[0].asDict()

    scope_metrics = run_in_parallel(
        spark, *(partial(collect_metrics, scope) for scope in queries)
    )
    totals, row_counts = defaultdict(dict), {}
    for scope, metrics in zip(queries, scope_metrics):
        row_counts[scope] = metrics.pop("rows")
        for name, total in metrics.items():
            check_idx, total_idx = map(int, name.split("_")[1:])
            totals[check_idx][total_idx] = total or 0

    results = tuple(
        CheckResult(
            check,
            check.violations(
                *(total for _, total in sorted(totals[check_idx].items()))
            ),
        )
        for check_idx, check in enumerate(checks)
    )
    for result in results:
        log.log(_LOG_LEVELS[result.status], "%s", result)
    checked_models = sorted({model for check in checks for model in check.models})
    return Report(
        results, {model: row_counts[CheckScope(model)] for model in checked_models}
    )


def build_aggregate_queries(
    checks: Sequence[Check], models: Models
) -> dict[CheckScope, DataFrame]:
    """Build a one-row query per scope, with `rows` and `total_<check_idx>_<total_idx>` columns."""
    exprs_by_scope = defaultdict(
        dict, {CheckScope(model): {} for check in checks for model in check.models}
    )
    for check_idx, check in enumerate(checks):
        for total_idx, (scope, expr) in enumerate(check.totals(models)):
            exprs_by_scope[scope][f"total_{check_idx}_{total_idx}"] = expr
    return {
        scope: scope.rows(models)
        .withColumns(exprs)
        .selectExpr(
            "count(*) AS rows", *(f"sum(bigint({name})) AS {name}" for name in exprs)
        )
        for scope, exprs in exprs_by_scope.items()
    }
