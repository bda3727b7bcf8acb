from __future__ import annotations

import os
import re
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter

from tests.awkward import write_edge_case_inputs, write_empty_inputs
from tripmart import Warehouse
from tripmart.session import build_session


@pytest.fixture(scope="session")
def spark():
    """Create a session in a time zone with DST, which must not affect wall-clock results."""
    options = {
        "spark.sql.session.timeZone": "America/New_York",
        "spark.sql.shuffle.partitions": "4",
        "spark.driver.memory": "4g",
    }
    session = build_session(min(os.cpu_count(), 8), options)
    session.sparkContext.setLogLevel("OFF")
    return session


def get_data_dir(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"], name))


@pytest.fixture(scope="session")
def small_dir() -> str:
    return get_data_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_dir() -> str:
    return get_data_dir("sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return write_edge_case_inputs(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_empty_inputs(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def set_options(spark):
    """Override Spark session options for one test and restore them afterwards."""
    original_values = {}

    def apply_overrides(options: dict[str, str]) -> None:
        for key, value in options.items():
            original_values.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield apply_overrides
    for key, value in original_values.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def as_if_large(set_options) -> None:
    """Simulate large inputs by disabling broadcast joins and partition coalescing."""
    set_options(
        {
            "spark.tripmart.broadcastLimitBytes": "-1",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.shuffle.partitions": "7",
        }
    )


@pytest.fixture
def shuffles_of(spark, set_options, monkeypatch):
    """Return a function that runs a job and counts the shuffles of a column in its write plans.

    The broadcast limit is below any file's size, simulating tables whose keys alone exceed it.
    """
    set_options(
        {
            "spark.tripmart.broadcastLimitBytes": "400",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )
    original_write = DataFrameWriter.parquet
    plans = []

    def capture_plan_and_write(writer, *args, **kwargs) -> None:
        execution = writer._df._jdf.queryExecution()
        plans.append(spark._jvm.PythonSQLUtils.explainString(execution, "formatted"))
        original_write(writer, *args, **kwargs)

    def count_shuffles(column: str, job) -> int:
        plans.clear()
        job()
        exchange_inputs = re.findall(r"\) Exchange\nInput.*", "".join(plans))
        return sum(bool(re.search(rf"\b{column}#", line)) for line in exchange_inputs)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)
    return count_shuffles


@pytest.fixture
def rows_shuffled(set_options):
    """Return a function that collects a DataFrame and counts shuffled rows containing a column.

    As with `shuffles_of`, the broadcast limit is below any file's size.
    """
    set_options(
        {
            "spark.tripmart.broadcastLimitBytes": "400",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.enabled": "false",
        }
    )

    def sum_shuffle_records(plan, column: str) -> int:
        children = plan.children()
        child_total = sum(
            sum_shuffle_records(children.apply(i), column)
            for i in range(children.size())
        )
        if plan.nodeName() == "Exchange" and re.search(
            rf"\b{column}\b", plan.schema().toDDL()
        ):
            return child_total + plan.metrics().apply("shuffleRecordsWritten").value()
        return child_total

    def count_shuffled_rows(column: str, df) -> int:
        df.collect()
        return sum_shuffle_records(df._jdf.queryExecution().executedPlan(), column)

    return count_shuffled_rows
