"""The command line. It exits with status 1 when a job cannot finish or an "error" test fails."""

from __future__ import annotations

import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.functions.times import utc_now, timestamp_ntz_lit
from tripmart.plans.backfill import widen_period
from tripmart.plans.bronze import ingest_raw
from tripmart.plans.build import (
    Sources,
    build_warehouse,
    publish_to_catalog,
    run_raw_to_gold,
    run_tests,
)
from tripmart.plans.corrections import apply_corrections
from tripmart.plans.cycles import run_cycle
from tripmart.plans.history import capture_history
from tripmart.plans.withdrawal import withdraw_loads
from tripmart.quality.checks import Check, DataTestError
from tripmart.quality.failures import store_failures, read_failures
from tripmart.quality.suite import KINDS, select_checks
from tripmart.queries.listing import all_queries
from tripmart.session import build_session
from tripmart.settings import PARTITION_GRAINS
from tripmart.sources.bronze import Bronze
from tripmart.sources.lookups import read_csv
from tripmart.sources.raw import LandingError, land_extracts
from tripmart.sources.schemas import INPUT_COLUMNS, to_ddl
from tripmart.sources.warehouse import Warehouse
from tripmart.streaming import aggregates, trips
from tripmart.streaming.ingest import ingest_arrivals
from tripmart.streaming.runner import consume_bronze

log = logging.getLogger(__name__)

_STREAM_HANDLERS = {
    "fact": trips.upsert_fact,
    "history": trips.record_history,
    "late-split": trips.split_late_trips,
    "hourly-revenue": aggregates.update_hourly_revenue,
    "quality-monitor": aggregates.update_quality_monitor,
    "busy-spells": aggregates.update_busy_spells,
}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one command, in the given session or a new one, and return the exit status."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("tripmart").setLevel(logging.INFO)
    try:
        args.run(spark or build_session(args.local), args)
    except (DataTestError, LandingError, OSError, ValueError) as error:
        log.error("%s", error)
        return 1
    return 0


def _land(spark: SparkSession, args: Namespace) -> None:
    """Put each month's latest delivery in the raw zone."""
    raw = _open_warehouse(spark, args).raw.path
    land_extracts(spark.read.parquet(args.extracts), raw, args.year, args.months)


def _ingest(spark: SparkSession, args: Namespace) -> None:
    """Append the raw files to bronze."""
    ingest_raw(_open_warehouse(spark, args), args.at, args.under)


def _build(spark: SparkSession, args: Namespace) -> None:
    """Build and test silver and gold; a failed test holds back what depends on it."""
    warehouse = _open_warehouse(spark, args)
    sources = Sources(_read_bronze(spark, args), *_read_lookups(spark, args))
    build_warehouse(warehouse, sources, full_refresh=args.full_refresh).report.enforce()


def _test(spark: SparkSession, args: Namespace) -> None:
    """Run the data tests, or some of them. One whose model has not been built fails the run."""
    warehouse = _open_warehouse(spark, args)
    bronze = _read_bronze(spark, args)

    def is_built(model: str) -> bool:
        stored = (
            Bronze(warehouse, bronze)
            if model == "clean_trips"
            else warehouse.table(model)
        )
        return stored.exists()

    absent = {
        check: [m for m in check.reads if not is_built(m)]
        for check in _select_checks(args)
    }
    report = run_tests(
        warehouse, [check for check in absent if not absent[check]], bronze
    )
    for outcome in report.outcomes:
        print(f"{outcome.status}: {outcome}")
    for check, models in absent.items():
        if models:
            print(
                f"skipped: {check.kind} on {check.target} (needs {', '.join(models)})"
            )
    report.enforce()
    if missing := sorted(set().union(*absent.values())):
        raise DataTestError(
            f"tests were skipped, because {missing} have not been built"
        )


def _failures(spark: SparkSession, args: Namespace) -> None:
    """Store and list the rows that violate the data tests, or some of them; nothing is rebuilt."""
    warehouse = _open_warehouse(spark, args)
    selected = _select_checks(args)
    store_failures(warehouse, selected, _read_bronze(spark, args))
    _write_or_show(read_failures(warehouse, selected), args)


def _snapshot(spark: SparkSession, args: Namespace) -> None:
    """Capture the fact's fares, totals and payment types in the history."""
    capture_history(_open_warehouse(spark, args), args.at or utc_now(), args.day)


def _correct(spark: SparkSession, args: Namespace) -> None:
    """Apply manual fare corrections to the fact."""
    apply_corrections(
        _open_warehouse(spark, args), spark.read.parquet(args.corrections)
    )


def _cycle(spark: SparkSession, args: Namespace) -> None:
    """Merge recent trips, correct them, refresh the month and vendor marts, and capture history."""
    corrections = spark.read.parquet(args.corrections)
    run_cycle(
        spark, args.root, args.at or utc_now(), corrections, _read_bronze(spark, args)
    ).enforce()


def _withdraw(spark: SparkSession, args: Namespace) -> None:
    """Take what was loaded at one time back out of the fact, the audit trail and the marts."""
    warehouse = _open_warehouse(spark, args)
    bronze = _read_bronze(spark, args)
    chosen = F.col("_ingested_at") == timestamp_ntz_lit(args.loaded_at)
    if args.source:
        chosen &= F.col("_source_file").isin(args.source)
    loads = Bronze(warehouse, bronze).with_withdrawn().filter(chosen)
    if loads.isEmpty():
        raise ValueError(f"bronze has no such load at {args.loaded_at}")
    withdraw_loads(warehouse, loads, bronze).enforce()


def _widen(spark: SparkSession, args: Namespace) -> None:
    """Grow the stored period to --start and --end, and backfill the fact and the marts."""
    widen_period(_open_warehouse(spark, args))


def _run(spark: SparkSession, args: Namespace) -> None:
    """Land, ingest, build everything, capture history, and then run all tests."""
    inputs = (spark.read.parquet(args.extracts), *_read_lookups(spark, args))
    warehouse = _open_warehouse(spark, args)
    run_raw_to_gold(
        warehouse, *inputs, args.at, full_refresh=not args.incremental
    ).enforce()


def _stream(spark: SparkSession, args: Namespace) -> None:
    """Resume a streaming job, process the files that have reached its inbox, and stop."""
    if args.job == "history" and args.files_per_batch:
        raise ValueError(
            "history needs its rows in load order, which --files-per-batch can break"
        )
    warehouse = _open_warehouse(spark, args)
    warehouse.store_settings()
    if args.job == "ingest":
        ingest_arrivals(warehouse, args.inbox, files_per_batch=args.files_per_batch)
    else:
        consume_bronze(
            warehouse, args.inbox, _STREAM_HANDLERS[args.job], args.files_per_batch
        )


def _sql(spark: SparkSession, args: Namespace) -> None:
    """Publish the layers as databases in the catalog, and run a statement over them."""
    publish_to_catalog(_open_warehouse(spark, args), args.prefix)
    _write_or_show(spark.sql(args.statement), args)


def _query(spark: SparkSession, args: Namespace) -> None:
    """Run a ready-made query over a folder of inputs."""
    _write_or_show(all_queries()[args.name](spark, args.data_dir), args)


def _open_warehouse(spark: SparkSession, args: Namespace) -> Warehouse:
    """The warehouse with its stored settings, except for those that the command line names."""
    named = vars(args)
    days = named.get("lookback_days")
    return Warehouse(spark, args.root).with_settings(
        period_start=named.get("start"),
        period_end=named.get("end"),
        lookback=None if days is None else timedelta(days=days),
        partition_grain=named.get("grain"),
    )


def _read_bronze(spark: SparkSession, args: Namespace) -> DataFrame | None:
    return spark.read.parquet(args.bronze) if args.bronze else None


def _select_checks(args: Namespace) -> list[Check]:
    of_kind = select_checks(kinds=args.kind)
    chosen = [
        check for check in of_kind if args.target in (None, check.target, *check.models)
    ]
    if not chosen:
        raise ValueError(f"there is no such test on {args.target}")
    return chosen


def _read_lookups(spark: SparkSession, args: Namespace) -> list[DataFrame]:
    def read(name: str, path: str) -> DataFrame:
        if path.lower().endswith(".csv"):
            return read_csv(spark, path, to_ddl(INPUT_COLUMNS[name]))
        return spark.read.parquet(path)

    return [read("zone_lookup", args.zones), read("payment_lookup", args.payments)]


def _write_or_show(rows: DataFrame, args: Namespace) -> None:
    if args.output:
        rows.write.parquet(args.output)
    else:
        rows.show(args.show, truncate=False)


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        "tripmart", description="A warehouse for metered cab trips."
    )
    commands = parser.add_subparsers(required=True, metavar="command")
    day = date.fromisoformat
    time = datetime.fromisoformat
    options = {
        "--root": dict(required=True, help="the warehouse's folder"),
        "--start": dict(type=day, help="first day of the period; stays set"),
        "--end": dict(type=day, help="first day after the period; stays set"),
        "--lookback-days": dict(type=float, help="how far merges look back; stays set"),
        "--grain": dict(
            choices=PARTITION_GRAINS, help="time covered by one folder; stays set"
        ),
        "--extracts": dict(required=True, help="Parquet with the delivered extracts"),
        "--year": dict(type=int, help="only the extracts of this year"),
        "--months": dict(
            type=int, nargs="+", default=(), help="only these, or else an error"
        ),
        "--under": dict(default="", help="only this subfolder of the raw zone"),
        "--at": dict(type=time, help="load or capture time; now, in UTC, by default"),
        "--bronze": dict(
            help="Parquet to use in place of the warehouse's bronze table"
        ),
        "--zones": dict(required=True, help="the zone lookup, as Parquet or .csv"),
        "--payments": dict(
            required=True, help="the payment lookup, as Parquet or .csv"
        ),
        "--full-refresh": dict(
            action="store_true", help="rebuild the fact instead of merging"
        ),
        "--incremental": dict(
            action="store_true", help="merge the fact instead of rebuilding"
        ),
        "--kind": dict(choices=KINDS, nargs="+", help="only the tests of these kinds"),
        "--target": dict(help="only the tests of this model, or of this model.column"),
        "--loaded-at": dict(
            type=time, required=True, help="the load time of the bad loads"
        ),
        "--source": dict(
            nargs="+", help="only these sources, such as year=2024/month=10"
        ),
        "--day": dict(type=day, help="only the trips picked up on this day"),
        "--corrections": dict(required=True, help="Parquet with the corrections"),
        "job": dict(choices=["ingest", *_STREAM_HANDLERS]),
        "--inbox": dict(required=True, help="the folder in which files arrive"),
        "--files-per-batch": dict(type=int, help="all that have arrived, by default"),
        "statement": dict(
            help="Spark SQL, such as 'SELECT * FROM gold.trips_by_month'"
        ),
        "--prefix": dict(
            default="", help="put before the names of the layers' databases"
        ),
        "name": dict(choices=all_queries(), metavar="name", help="one of: %(choices)s"),
        "--data-dir": dict(
            required=True, help="a folder with the inputs as <name>.parquet"
        ),
        "--output": dict(help="write the whole result to this new Parquet folder"),
        "--show": dict(
            type=int, default=20, help="rows to print when there is no --output"
        ),
        "--local": dict(type=int, metavar="CORES", help="run on this machine"),
    }

    def command(run: Callable[[SparkSession, Namespace], None], *flags: str) -> None:
        name = run.__name__.lstrip("_")
        own = commands.add_parser(name, help=run.__doc__, description=run.__doc__)
        own.set_defaults(run=run)
        for flag in (*flags, "--local"):
            own.add_argument(flag, **options[flag])

    settings = ("--start", "--end", "--lookback-days", "--grain")
    result = ("--output", "--show")
    lookups = ("--zones", "--payments")
    command(_land, "--root", "--extracts", "--year", "--months")
    command(_ingest, "--root", "--under", "--at")
    command(_build, "--root", *settings, *lookups, "--bronze", "--full-refresh")
    command(_test, "--root", "--kind", "--target", "--bronze")
    command(_failures, "--root", "--kind", "--target", "--bronze", *result)
    command(_snapshot, "--root", "--at", "--day")
    command(_correct, "--root", "--corrections")
    command(_cycle, "--root", "--corrections", "--at", "--bronze")
    command(_withdraw, "--root", "--loaded-at", "--source", "--bronze")
    command(_widen, "--root", "--start", "--end")
    command(_run, "--root", *settings, "--extracts", *lookups, "--at", "--incremental")
    command(_stream, "job", "--root", *settings, "--inbox", "--files-per-batch")
    command(_sql, "statement", "--root", "--prefix", *result)
    command(_query, "name", "--data-dir", *result)
    return parser
