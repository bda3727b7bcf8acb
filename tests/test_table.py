"""Tests for table writes: which files they modify and how interrupted writes are recovered."""

from __future__ import annotations

import itertools
from contextlib import suppress
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tests.compare import list_data_files, collect_sorted_rows, read_raw_parquet
from tripmart.sources.drift import SchemaDriftError
from tripmart.sources.drills import SimulatedStop, FaultInjectingTable
from tripmart.sources.files import Location
from tripmart.sources.schemas import create_summary_df
from tripmart.sources.scratch import Scratch, materialize
from tripmart.sources.table import Layout, Table

TENS_LAYOUT = Layout("tens", "id div 10", ("id",), rebalance=True)
EXISTING_ROWS = [(1, "old"), (11, "old"), (21, "old")]


def values(spark, *rows, schema="id bigint, value string"):
    return create_summary_df(spark, rows, schema)


@pytest.fixture
def table(spark, tmp_path) -> Table:
    seeded_table = Table(
        Location(spark, tmp_path / "a [layer]"), "numbers", TENS_LAYOUT
    )
    seeded_table.replace(values(spark, *EXISTING_ROWS), step=1)
    return seeded_table


def test_merge_rewrites_only_partitions_with_matching_keys(spark, table):
    files_before = list_data_files(table)
    changed_partitions = table.merge(
        values(spark, (12, "new"), (21, "new"), (31, "new")), ["id"], step=2
    )
    assert changed_partitions == ["1", "2", "3"]
    assert collect_sorted_rows(table.read()) == [
        (1, "old"),
        (11, "old"),
        (12, "new"),
        (21, "new"),
        (31, "new"),
    ]
    assert {path.parent.name for path in files_before - list_data_files(table)} == {
        "tens=2"
    }
    assert table.properties() == {"step": 2}
    assert not list(Path(table.layer.path, "_staging").rglob("*.parquet"))


def test_merge_matches_null_keys_in_the_null_partition(spark, table):
    for value in ("first", "second"):
        table.merge(values(spark, (None, value)), ["id"])
    assert collect_sorted_rows(table.read()) == [(None, "second"), *EXISTING_ROWS]


def test_merge_evolves_schema_without_dropping_columns(spark, table):
    table.merge(values(spark, (0.5, 21), schema="fee double, ID bigint"), ["id"])
    assert table.read().columns == ["id", "value", "fee"]
    assert collect_sorted_rows(table.read()) == [
        (1, "old", None),
        (11, "old", None),
        (21, None, 0.5),
    ]


def test_noop_merge_does_not_rewrite_files(spark, table):
    files_before = list_data_files(table)
    assert table.merge(values(spark, *EXISTING_ROWS), ["id"], step=2) == []
    assert table.merge(values(spark, (11, "old"), (12, "new")), ["id"]) == ["1"]
    assert files_before < list_data_files(table)
    assert table.properties() == {"step": 2}


def test_on_change_receives_added_and_removed_rows_and_can_abort_merge(spark, table):
    def reject_changes(added, removed):
        raise ValueError(collect_sorted_rows(added), collect_sorted_rows(removed))

    changes = values(spark, (1, "old"), (11, "new"), (12, "new"), (31, "new"))
    with pytest.raises(ValueError) as exc_info:
        table.merge(changes, ["id"], on_change=reject_changes)
    assert exc_info.value.args == (
        [(11, "new"), (12, "new"), (31, "new")],
        [(11, "old")],
    )
    assert collect_sorted_rows(table.read()) == EXISTING_ROWS


def test_merge_can_delete_rows_and_entire_partitions(spark, table):
    table.merge(values(spark, (12, "kept")), ["id"])
    table.merge(
        values(spark, (11, ""), (21, "")),
        ["id"],
        lambda existing_df, *_: existing_df.limit(0),
    )
    assert collect_sorted_rows(table.read()) == [(1, "old"), (12, "kept")]


def test_compaction_leaves_one_file_with_the_same_rows(spark, table):
    table.merge(values(spark, (12, "late")), ["id"])
    table.compact(["1"])
    assert len(table.read(["1"]).inputFiles()) == 1
    assert collect_sorted_rows(table.read(["1"])) == [(11, "old"), (12, "late")]


def test_type_mismatch_is_accepted_only_if_cast_is_lossless(spark, tmp_path):
    table = Table(Location(spark, tmp_path), "numbers", TENS_LAYOUT)
    table.append(values(spark, (1, 2), schema="id bigint, riders bigint"))
    fractional_df = values(spark, (2, 2.5), schema="id bigint, riders double")
    for write in (
        lambda: table.merge(fractional_df, ["id"]),
        lambda: table.append(fractional_df),
    ):
        with pytest.raises(SchemaDriftError, match="riders"):
            write()
    table.append(values(spark, (2, 3.0), schema="id bigint, riders double"))
    assert collect_sorted_rows(table.read()) == [(1, 2), (2, 3)]
    assert dict(table.read().dtypes)["riders"] == "bigint"


def test_replace_drops_other_partitions_and_can_read_from_target_table(table):
    table.replace(table.read().filter("id > 20"))
    assert table.partitions() == ["2"]
    table.replace(table.read().limit(0))
    assert table.exists()
    assert collect_sorted_rows(table.read()) == []


def test_failed_write_leaves_table_unchanged(table):
    failing_df = table.read().withColumn(
        "value", F.raise_error("made-up fault").cast("string")
    )
    for write in (
        lambda: table.replace(failing_df),
        lambda: table.merge(failing_df, ["id"], step=2),
    ):
        with pytest.raises(PySparkException, match="made-up fault"):
            write()
    table.recover()
    assert collect_sorted_rows(table.read()) == EXISTING_ROWS
    assert table.properties() == {"step": 1}


def test_partially_published_merge_is_completed_exactly_once(spark, table):
    changes = values(spark, (11, "new"), (22, "new"), (31, "new"))
    with pytest.raises(SimulatedStop):
        FaultInjectingTable(table.layer, table.name, TENS_LAYOUT).merge(
            changes, ["id"], step=2
        )
    assert collect_sorted_rows(read_raw_parquet(table)) == [*EXISTING_ROWS, (31, "new")]

    table.merge(values(spark, (11, "newer")), ["id"])
    table.recover()
    expected = [(1, "old"), (11, "newer"), (21, "old"), (22, "new"), (31, "new")]
    assert collect_sorted_rows(table.read()) == expected
    assert table.properties() == {"step": 2}


def test_recovery_restores_partition_lost_during_overwrite(spark, table):
    table.merge(values(spark, (12, "kept")), ["id"])
    with pytest.raises(SimulatedStop):
        FaultInjectingTable(table.layer, table.name, TENS_LAYOUT).merge(
            values(spark, (11, "new")), ["id"]
        )
    for path in Path(table.folder.path, "tens=1").iterdir():
        path.unlink()
    table.recover()
    assert collect_sorted_rows(table.read(["1"])) == [(11, "new"), (12, "kept")]


def test_merge_is_applied_exactly_once_after_failure_at_any_step(
    spark, tmp_path, monkeypatch
):
    def make_amounts_df(*rows):
        return values(spark, *rows, schema="id bigint, amount bigint")

    def sum_amounts(existing_df, changes, keys):
        return (
            existing_df.union(changes)
            .groupBy(*keys)
            .agg(F.sum("amount").alias("amount"))
        )

    def merge_once(table):
        table.recover()
        if not table.properties().get("added"):
            table.merge(
                make_amounts_df((1, 5), (12, 5), (21, 5)),
                ["id"],
                sum_amounts,
                added=True,
            )

    def fail_after(failure_step, step_counter, step_fn):
        def wrapper(*args, **kwargs):
            step_fn(*args, **kwargs)
            if next(step_counter) == failure_step:
                raise SimulatedStop

        return wrapper

    for failure_step in itertools.count():
        table = Table(Location(spark, tmp_path), f"attempt_{failure_step}", TENS_LAYOUT)
        table.replace(make_amounts_df((1, 1), (11, 1)))
        step_counter = itertools.count()
        with monkeypatch.context() as patch, suppress(SimulatedStop):
            patch.setattr(
                Table, "_write", fail_after(failure_step, step_counter, Table._write)
            )
            for method_name in ("write_text", "move_to"):
                step_fn = getattr(Location, method_name)
                patch.setattr(
                    Location,
                    method_name,
                    fail_after(failure_step, step_counter, step_fn),
                )
            merge_once(table)
            break
        merge_once(table)
        assert collect_sorted_rows(table.read()) == [(1, 6), (11, 1), (12, 5), (21, 5)]
    assert failure_step >= 7


def test_replace_does_not_overwrite_non_table_directory(spark, tmp_path):
    unrelated_file = tmp_path / "numbers" / "notes.txt"
    unrelated_file.parent.mkdir()
    unrelated_file.write_text("not a table")
    with pytest.raises(FileExistsError):
        Table(Location(spark, tmp_path), "numbers").replace(
            values(spark, *EXISTING_ROWS)
        )
    assert unrelated_file.exists()


def test_changing_partitioning_requires_rebuild(spark, table):
    repartitioned_table = Table(
        table.layer, table.name, Layout("hundreds", "id div 100")
    )
    with pytest.raises(ValueError, match="partitioned by tens"):
        repartitioned_table.merge(values(spark, (1, "new")), ["id"])
    repartitioned_table.replace(repartitioned_table.read())
    assert repartitioned_table.partitions() == ["0"]


def test_materialize_writes_to_shared_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir", "")
    files = materialize(spark.range(3)).inputFiles()
    assert files
    assert all(checkpoint_dir in path for path in files)


def test_scratch_deletes_intermediate_results_unless_explicitly_kept(spark):
    def exists_on_disk(df) -> bool:
        return Path(df.inputFiles()[0].removeprefix("file:")).exists()

    with Scratch() as scratch:
        original_df = scratch.store(spark.range(3))
        other_df = scratch.store(spark.range(1))
        retained_df = scratch.keep(
            scratch.replace(original_df, original_df.filter("id > 0"))
        )
        assert (exists_on_disk(original_df), exists_on_disk(other_df)) == (False, True)
    assert not exists_on_disk(other_df)
    assert collect_sorted_rows(retained_df) == [(1,), (2,)]
