"""End-to-end tests of routine CLI workflows on a few synthetic trips."""

from __future__ import annotations

from datetime import datetime

import pyarrow.parquet as pq
import pytest

from tests.rows import make_arrow_table, make_extract_row
from tripmart import Warehouse
from tripmart.cli import main


@pytest.fixture
def run(spark, tmp_path):
    prior_year_row = make_extract_row(2, pickup=datetime(2023, 6, 1))
    rows = [
        make_extract_row(1),
        make_extract_row(2),
        prior_year_row,
        make_extract_row(3, vendorid=None),
    ]
    pq.write_table(
        make_arrow_table("trip_extracts", rows), tmp_path / "extracts.parquet"
    )
    correction = make_extract_row(1, correction_id=1, fare_delta=5.0)
    pq.write_table(
        make_arrow_table("fare_corrections", [correction]),
        tmp_path / "corrections.parquet",
    )
    (tmp_path / "zones.csv").write_text(
        'id,borough,zone,service\n1,North,"A, B",N/A\n2,South,C,\n'
    )
    (tmp_path / "payments.csv").write_text("id,description\n1,Card")

    def run_command(command: str, *extra_args: str) -> int:
        args = [
            arg.replace("@", f"{tmp_path}/")
            for arg in f"{command} --root @root".split()
        ]
        return main([*args, *extra_args], spark)

    return run_command


def test_pipeline_runs_step_by_step(run, tmp_path, capsys):
    assert run("land --extracts @extracts.parquet --year 2024 --months 1 2") == 0
    assert run("ingest") == 0
    assert run("build --grain day --zones @zones.csv --payments @payments.csv") == 0
    assert run("snapshot --at 2025-02-01") == 0
    assert run("correct --corrections @corrections.parquet") == 0
    assert run("build --grain month --zones @zones.csv --payments @payments.csv") == 0
    assert run("snapshot --at 2025-02-02 --day 2024-01-10") == 0
    assert run("widen --start 2023-01-01") == 0
    assert run("test --kind relationship single_current reconciliation") == 0
    assert capsys.readouterr().out.count("pass: ") == 6

    statement = "SELECT total_amount FROM cli_silver.trip_history"
    assert run("sql --prefix cli_ --output @totals", statement) == 0
    assert sorted(pq.read_table(tmp_path / "totals")[0].to_pylist()) == [
        26.0,
        26.0,
        31.0,
    ]


def test_period_persists_until_narrowed_by_full_refresh(run, spark, tmp_path):
    def get_row_counts():
        warehouse = Warehouse(spark, str(tmp_path / "root"))
        return warehouse.read("dim_date").count(), warehouse.read("trip_fact").count()

    build_command = "build --zones @zones.csv --payments @payments.csv"
    for command in (
        "land --extracts @extracts.parquet --year 2024 --months 1 2",
        "ingest",
        build_command,
    ):
        assert run(command) == 0
    for command in (
        "widen --start 2023-01-01",
        build_command,
        f"{build_command} --full-refresh",
    ):
        assert run(command) == 0
        assert get_row_counts() == (731, 3)
    assert run(f"{build_command} --start 2024-01-01") == 1
    assert get_row_counts() == (731, 3)
    assert run(f"{build_command} --start 2024-01-01 --grain month --full-refresh") == 0
    assert get_row_counts() == (366, 2)


def test_bad_load_is_detected_and_rolled_back(run, tmp_path):
    input_args = (
        "--extracts @extracts.parquet --zones @zones.csv --payments @payments.csv"
    )
    assert run(f"run {input_args} --at 2025-04-01") == 1
    assert run("failures --target trips_by_vendor --output @failed") == 0
    assert pq.read_table(tmp_path / "failed")["target"].to_pylist() == [
        "trips_by_vendor.vendor_id"
    ]
    assert run("withdraw --loaded-at 2025-04-02") == 1
    assert run("withdraw --loaded-at 2025-04-01 --source year=2024/month=03") == 0
    assert run("test") == 0
    assert (
        run("sql --prefix bad_ --output @left", "SELECT * FROM bad_silver.clean_trips")
        == 0
    )
    assert pq.read_table(tmp_path / "left").num_rows == 2


def test_checks_on_unbuilt_models_fail_the_run(run, small_dir, capsys):
    assert run(f"test --kind unique --bronze {small_dir}/bronze_trips.parquet") == 1
    stdout = capsys.readouterr().out
    assert (stdout.count("pass: "), stdout.count("skipped: ")) == (1, 8)


def test_history_stream_rejects_files_per_batch(run, tmp_path):
    assert run("stream history --inbox @inbox --files-per-batch 1") == 1
    assert not (tmp_path / "root").exists()


def test_failures_return_exit_code_one(run):
    assert run("land --extracts @extracts.parquet --year 2024 --months 4") == 1
    assert run("snapshot") == 1
    assert (
        run(
            "run --extracts @extracts.parquet --zones @zones.csv --payments @payments.csv"
        )
        == 1
    )


def test_runs_predefined_query_by_name(spark, small_dir, capsys):
    assert main(["query", "load_audit", "--data-dir", small_dir], spark) == 0
    assert "silver" in capsys.readouterr().out
