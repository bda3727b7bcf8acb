"""Parquet tables with staged, recoverable writes.

A table is a plain Parquet directory plus `_table.json`, which stores its schema and properties such
as job progress. Spark's overwrite modes are not atomic, so new data for an existing table is first
written to a staging directory and marked ready. Publishing is idempotent: the next writer completes
an interrupted publish, and reads fail until it has done so. Concurrent writers are not supported.

To publish, Spark overwrites each target directory with its smallest staged file, and the remaining
files are moved into place. Most of the data is therefore encoded only once.
"""

from __future__ import annotations

import json
import logging
from collections.abc import Callable, Iterable, Sequence
from dataclasses import asdict, dataclass, field
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from tripmart.functions.columns import quoted
from tripmart.operators.changes import (
    MergeRule,
    differences,
    find_candidate_matches,
    upsert,
)
from tripmart.operators.joins import join_null_safe
from tripmart.operators.marks import POSITION_COLUMN, RowBitmap, file_position
from tripmart.sources.drift import cast_without_loss
from tripmart.sources.files import Location, TempFolder, move_all
from tripmart.sources.schemas import create_empty_df
from tripmart.sources.scratch import Scratch

log = logging.getLogger(__name__)

_METADATA_FILE = "_table.json"
_READY_MARKER = "_ready.json"
_OVERWRITTEN_NAME = "_overwritten"
_PUBLISHED_NAME = "_published"
_MERGE_SIDE_COLUMN = "merge_side"

# Spark's directory name for a null partition value.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

# Takes the matched target rows, the source rows and the merge keys, and returns the merged rows.
MergeFunction = Callable[[DataFrame, DataFrame, Sequence[str]], DataFrame]

# Receives all new rows and all previous rows for the keys that a merge actually changes.
ChangeListener = Callable[[DataFrame, DataFrame], None]


class UnfinishedWriteError(OSError):
    """Raised when a table is read while a write is only partially published."""


@dataclass(frozen=True)
class Layout:
    """Partitioning and file layout of a table.

    Attributes:
        partition: Partition column name, or None if unpartitioned. If it is one of the table's
            columns, filters on it enable partition pruning.
        expression: SQL expression for a row's partition value. Rows must be in the same partition
            to match in a merge.
        sort_by: Sort order within each file, which lets readers skip row groups.
        rebalance: Shuffle before writing to produce well-sized files, splitting large partitions
            across tasks. Not needed for bulk input that is already clustered by partition.
    """

    partition: str | None = None
    expression: str | None = None
    sort_by: tuple[str, ...] = ()
    rebalance: bool = False


@dataclass(frozen=True)
class StagedWrite:
    """Manifest of a fully staged write. Paths are relative to the staging directory.

    Attributes:
        replacing: Subdirectories that overwrite their partitions, or the entire table if
            `whole_table` is set.
        adding: Subdirectories whose files are appended to their partitions.
        emptied: Partitions to truncate.
    """

    schema: dict
    properties: dict
    replacing: list[str]
    adding: list[str] = field(default_factory=list)
    whole_table: bool = False
    emptied: list[str] = field(default_factory=list)


class Table:
    """A path-based Parquet table. Extra keyword arguments to a write are saved as properties."""

    def __init__(self, layer: Location, name: str, layout: Layout = Layout()) -> None:
        if not name.isidentifier() or name.startswith("_"):
            raise ValueError(f"not a table name: {name!r}")
        self.spark = layer.spark
        self.layer = layer
        self.name = name
        self.layout = layout
        self.folder = layer / name
        self._staging = layer / "_staging" / name

    def exists(self) -> bool:
        """Return whether the table's first write has completed."""
        return (self.folder / _METADATA_FILE).exists()

    def schema(self) -> StructType:
        """Return the table schema. Columns added after a file was written are read as null."""
        return StructType.fromJson(self._description()["schema"])

    def properties(self) -> dict:
        """Return the table properties, or an empty dict if the table does not exist."""
        return self._description()["properties"] if self.exists() else {}

    def partitioned_by(self) -> str | None:
        """Return the stored partition column, which may differ from the current layout's."""
        return self._description()["partitioned_by"]

    def partitions(self) -> list[str]:
        """Return the existing partition values in sorted order."""
        self._require_same_partitioning()
        return self._partitions_in(self.folder)

    def partitions_of(self, df: DataFrame) -> list[str]:
        """Return the existing partitions that the rows of `df` belong to."""
        input_partitions = {
            row[0] for row in df.select(self._partition_name()).distinct().collect()
        }
        return [
            partition
            for partition in self.partitions()
            if partition in input_partitions
        ]

    def has_partition(self) -> Column:
        """Return a predicate that is true for rows whose partition already exists."""
        return (
            self._partition_name().isin(self.partitions())
            if self.exists()
            else F.lit(False)
        )

    def read(self, partitions: Iterable[str] | None = None) -> DataFrame:
        """Read the whole table, or only the given partitions without listing the others' files."""
        if self._unfinished():
            raise UnfinishedWriteError(
                f"{self.name} is half published; wait for or rerun its job"
            )
        if partitions is None:
            return _read_files(
                self.folder, [self.folder], self.schema(), self.partitioned_by()
            )
        return self._scan(
            self.folder, self.schema(), set(partitions) & set(self.partitions())
        )

    def changed_since(self, previous_files: Iterable[str]) -> list[str]:
        """Return partitions with files added or removed since a full `inputFiles()` snapshot."""
        changed_dirs = {
            file.split("/")[-2]
            for file in set(previous_files) ^ set(self.read().inputFiles())
        }
        return sorted(unquote(dir_name).partition("=")[2] for dir_name in changed_dirs)

    def matching(
        self, lookup_df: DataFrame, keys: Sequence[str], scratch: Scratch
    ) -> DataFrame:
        """Return the rows whose key is in `lookup_df`. For other rows, only a hash is shuffled."""
        bitmap = self._mark_matches(
            self.partitions_of(lookup_df), self.schema(), lookup_df, keys, scratch
        )
        if not bitmap:
            return self.read([])
        candidates_df = bitmap.only(
            self._positioned(bitmap.labels, self.schema())
        ).drop(POSITION_COLUMN)
        return _filter_exact_matches(candidates_df, lookup_df, keys, scratch)

    def create(self, schema: StructType) -> None:
        """Create an empty table if it does not exist."""
        if not self._open_for_writing():
            self._describe(schema, {})

    def fit(self, df: DataFrame) -> DataFrame:
        """Align `df` with the table's column order, casing and types, placing new columns last.

        Existing rows are never modified: a value that cannot be cast losslessly to its column's
        type raises `SchemaDriftError`.
        """
        if not self.exists():
            return df
        self._require_same_partitioning()
        table_schema = self.schema()
        if df.dtypes == [
            (column.name, column.dataType.simpleString()) for column in table_schema
        ]:
            return df
        df = cast_without_loss(
            df, {column.name.lower(): column.dataType for column in table_schema}
        )
        return create_empty_df(self.spark, table_schema).unionByName(
            df, allowMissingColumns=True
        )

    def append(self, df: DataFrame) -> None:
        """Append rows, matching column names case-insensitively and adding any new columns."""
        self._write(self._grown_for(df), self.folder, "append")

    def overwrite_partitions(self, df: DataFrame) -> None:
        """Dynamically overwrite the partitions present in `df`, in one write without staging.

        `df` must not be derived from this table, so that a rerun can repair an interrupted write.
        """
        self._write(
            self._grown_for(df), self.folder, "overwrite", keep_other_partitions=True
        )

    def replace(self, df: DataFrame, *, in_order: bool = False, **properties) -> None:
        """Replace all rows and properties. `df` may be derived from the table itself.

        Set `in_order` to skip the shuffle if `df` is already range-partitioned by table partition.
        """
        if not self._open_for_writing():
            self._write(df, self.folder, "overwrite", as_they_are=in_order)
            self._describe(df.schema, properties)
            return
        staging_dir = TempFolder(self._staging, "write")
        self._write(df, staging_dir / "rows", as_they_are=in_order)
        subdirs = (
            self._parts(staging_dir, "rows") if self.layout.partition else ["rows"]
        )
        manifest = StagedWrite(
            df.schema.jsonValue(), properties, subdirs, whole_table=True
        )
        self._commit(staging_dir, manifest)

    def compact(self, partitions: Iterable[str]) -> None:
        """Rewrite the given partitions to compact the small files left by late-arriving rows."""
        self.recover()
        df = self.read(partitions)
        staging_dir = TempFolder(self._staging, "write")
        self._write(df, staging_dir / "rows")
        subdirs = self._parts(staging_dir, "rows")
        self._commit(
            staging_dir, StagedWrite(df.schema.jsonValue(), self.properties(), subdirs)
        )

    def merge(
        self,
        source_df: DataFrame,
        keys: Sequence[str],
        strategy: MergeRule | MergeFunction = upsert(),
        on_change: ChangeListener | None = None,
        *,
        in_order: bool = False,
        **properties,
    ) -> list[str]:
        """Merge `source_df` into the table and return the partitions that actually changed.

        `strategy` receives only the target rows that match a source row, and is a no-op where it
        leaves them unchanged. New keys are appended as files, so a partition is rewritten only if
        an existing row changes, and its other rows are then copied without a shuffle. `source_df`
        is evaluated once. `on_change` is called before publishing and may raise to abort the merge.
        See `replace` for `in_order`.
        """
        if not self._open_for_writing() and on_change is None:
            self.replace(source_df, in_order=in_order, **properties)
            return self.partitions()
        self.create(source_df.schema)
        source_df = self.fit(source_df)
        schema = source_df.schema
        staging_dir = TempFolder(self._staging, "write")
        self._write(source_df, staging_dir / "changes", as_they_are=in_order)
        source_partitions = self._partitions_in(staging_dir / "changes")

        matched_partitions = self._stage_differences(
            staging_dir, schema, keys, strategy, with_former=bool(on_change)
        )
        before_dir, after_dir = (
            f"differences/{_MERGE_SIDE_COLUMN}={side}" for side in ("before", "after")
        )
        rewritten_partitions, upserted_partitions = (
            self._partitions_in(staging_dir / subdir)
            for subdir in (before_dir, after_dir)
        )
        unmatched_partitions = sorted(set(source_partitions) - set(matched_partitions))
        if rewritten_partitions:
            self._stage_kept(
                staging_dir,
                self._positioned(rewritten_partitions, schema),
                staging_dir / before_dir,
            )
        if on_change:
            inserts_df = self._scan(
                staging_dir / "changes", schema, unmatched_partitions
            )
            before_df = self._scan(
                staging_dir / before_dir, schema, rewritten_partitions
            )
            on_change(
                inserts_df.union(
                    self._scan(staging_dir / after_dir, schema, upserted_partitions)
                ),
                before_df,
            )

        retained_partitions = self._partitions_in(staging_dir / "kept")
        manifest = StagedWrite(
            schema.jsonValue(),
            self.properties() | properties,
            replacing=self._subfolders(retained_partitions, "kept")
            + self._subfolders(
                set(upserted_partitions) & set(rewritten_partitions), after_dir
            ),
            adding=self._subfolders(
                set(upserted_partitions) - set(rewritten_partitions), after_dir
            )
            + self._subfolders(unmatched_partitions, "changes"),
            emptied=sorted(
                set(rewritten_partitions) - {*retained_partitions, *upserted_partitions}
            ),
        )
        self._commit(staging_dir, manifest)
        return sorted(
            {*unmatched_partitions, *rewritten_partitions, *upserted_partitions}
        )

    def _mark_matches(
        self,
        partitions: Sequence[str],
        schema: StructType,
        lookup_df: DataFrame,
        keys: Sequence[str],
        scratch: Scratch,
    ) -> RowBitmap | None:
        """Return a partition-labelled bitmap of `find_candidate_matches` rows, or None if empty."""
        if not partitions:
            return None
        target_df = self._positioned(partitions, schema)
        label = self._partition_name().alias("label")
        candidates_df = find_candidate_matches(
            target_df, lookup_df, keys, scratch, [POSITION_COLUMN, label]
        )
        bitmap = RowBitmap(candidates_df, scratch, F.col("label"))
        return bitmap if bitmap.labels else None

    def _stage_differences(
        self,
        staging_dir: Location,
        schema: StructType,
        keys: Sequence[str],
        strategy: MergeRule | MergeFunction,
        with_former: bool,
    ) -> list[str]:
        """Stage the diff of source and matching target rows, and return the matched partitions.

        Only the position of a superseded row is staged, unless `with_former` requests its values.
        """
        common_partitions = sorted(
            set(self._partitions_in(staging_dir / "changes")) & set(self.partitions())
        )
        with Scratch(staging_dir) as scratch:
            source_df = self._scan(staging_dir / "changes", schema, common_partitions)
            if not (
                bitmap := self._mark_matches(
                    common_partitions, schema, source_df, keys, scratch
                )
            ):
                return []
            matched_df = bitmap.only(self._positioned(bitmap.labels, schema))
            source_df = self._scan(staging_dir / "changes", schema, bitmap.labels)
            # Each source row matches roughly one target row.
            partition_expr = F.expr(self.layout.expression)
            expected_rows = 2 * source_df.count()
            if isinstance(strategy, MergeRule):
                diff_df = differences(
                    matched_df,
                    source_df,
                    keys,
                    _MERGE_SIDE_COLUMN,
                    partition_expr,
                    strategy,
                    expected_rows,
                )
            else:
                matched_df = _filter_exact_matches(matched_df, source_df, keys, scratch)
                merged_df = strategy(matched_df.drop(POSITION_COLUMN), source_df, keys)
                diff_df = differences(
                    matched_df,
                    merged_df,
                    keys,
                    _MERGE_SIDE_COLUMN,
                    partition_expr,
                    expected_rows=expected_rows,
                )
            keep_values = F.lit(with_former) | (F.col(_MERGE_SIDE_COLUMN) == "after")
            data_columns = (
                name for name in schema.names if name != self.layout.partition
            )
            values = {
                name: F.when(keep_values, F.col(quoted(name))) for name in data_columns
            }
            diff_dir = staging_dir / "differences"
            self._write(
                diff_df,
                diff_dir,
                as_they_are=True,
                split_by=[_MERGE_SIDE_COLUMN],
                values=values,
            )
        return bitmap.labels

    def _stage_kept(
        self, staging_dir: Location, target_df: DataFrame, before_dir: Location
    ) -> None:
        positions_df = self._scan(
            before_dir, target_df.schema, self._partitions_in(before_dir)
        )
        with Scratch(staging_dir) as scratch:
            bitmap = RowBitmap(positions_df, scratch)
            unchanged_df = bitmap.without(target_df).drop(POSITION_COLUMN)
            self._write(
                unchanged_df, staging_dir / "kept", as_they_are=bitmap.keeps_order
            )

    def recover(self) -> None:
        """Finish publishing any write that an interrupted run had fully staged.

        Write methods call this automatically. A job that reads the table to decide what to write
        must call it first. The recovered staging directory is marked as published and not deleted.
        """
        for staging_dir in self._unfinished():
            log.warning("finishing an interrupted write to %s", self.folder.path)
            manifest = StagedWrite(
                **json.loads((staging_dir / _READY_MARKER).read_text())
            )
            for subdir in (*manifest.replacing, *manifest.adding):
                if (
                    partition_column := _basename(subdir).rpartition("=")[0] or None
                ) != self.layout.partition:
                    raise ValueError(
                        f"first rerun the job that wrote {self.name} by {partition_column}"
                    )
            self._publish(staging_dir, manifest)
            (staging_dir / _PUBLISHED_NAME).write_text("")

    def _unfinished(self) -> list[Location]:
        staging_dirs = (self._staging / name for name in self._staging.names())
        return [
            d
            for d in staging_dirs
            if (d / _READY_MARKER).exists() and not (d / _PUBLISHED_NAME).exists()
        ]

    def _open_for_writing(self) -> bool:
        """Recover pending writes, reject a non-table directory, and return whether the table exists."""
        self.recover()
        if self.exists():
            return True
        if self.folder.names() and not self._staging.exists():
            raise FileExistsError(
                f"{self.folder.path} holds files that are not a tripmart table"
            )
        self._staging.make_folder()
        return False

    def _commit(self, staging_dir: TempFolder, manifest: StagedWrite) -> None:
        (staging_dir / _READY_MARKER).write_text(json.dumps(asdict(manifest)))
        self._publish(staging_dir, manifest)
        staging_dir.discard(first=_READY_MARKER)

    def _publish(self, staging_dir: Location, manifest: StagedWrite) -> None:
        self._publish_rows(staging_dir, manifest)
        self._describe(StructType.fromJson(manifest.schema), manifest.properties)

    def _publish_rows(self, staging_dir: Location, manifest: StagedWrite) -> None:
        if not (staging_dir / _OVERWRITTEN_NAME).exists():
            if copied_files := self._overwrite(staging_dir, manifest):
                (staging_dir / _OVERWRITTEN_NAME).write_text(json.dumps(copied_files))
        else:
            copied_files = json.loads((staging_dir / _OVERWRITTEN_NAME).read_text())
        subdirs = (*manifest.replacing, *manifest.adding)
        move_all(
            [
                move
                for subdir in subdirs
                for move in self._moves(staging_dir / subdir, copied_files.get(subdir))
            ]
        )

    def _moves(
        self, source_dir: Location, excluded_file: str | None
    ) -> list[tuple[Location, Location]]:
        """Return a staged directory's pending moves, so that an interrupted publish can resume."""
        target_dir = (
            self.folder / _basename(source_dir.path)
            if self.layout.partition
            else self.folder
        )
        if not target_dir.exists():
            return [(source_dir, target_dir)]
        return [
            (source_dir / name, target_dir / name)
            for name in set(source_dir.names()) - {excluded_file, *target_dir.names()}
        ]

    def _overwrite(
        self, staging_dir: Location, manifest: StagedWrite
    ) -> dict[str, str]:
        """Overwrite each target directory with its smallest staged file.

        Return the names of the copied files, keyed by staging subdirectory.
        """
        schema = StructType.fromJson(manifest.schema)
        smallest_files = {}
        for subdir in (
            manifest.replacing[:1] if manifest.whole_table else manifest.replacing
        ):
            files = [
                ((staging_dir / subdir / name).size(), subdir, name)
                for name in (staging_dir / subdir).names()
            ]
            smallest_files[_basename(subdir)] = min(
                [*files, smallest_files.get(_basename(subdir), files[0])]
            )
        copied_files = {subdir: name for _, subdir, name in smallest_files.values()}

        df = create_empty_df(self.spark, schema)
        for base_dir in {
            subdir.partition(f"/{self.layout.partition}=")[0] for subdir in copied_files
        }:
            files = [
                staging_dir / subdir / name
                for subdir, name in copied_files.items()
                if subdir.startswith(base_dir)
            ]
            df = df.union(
                _read_files(
                    staging_dir / base_dir, files, schema, self.layout.partition
                )
            )
        for name in self._subfolders(manifest.emptied):
            empty_df = df.drop(self.layout.partition).limit(0)
            empty_df.write.parquet((self.folder / name).path, mode="overwrite")
        if copied_files or manifest.whole_table:
            self._write(
                df, self.folder, "overwrite", not manifest.whole_table, as_they_are=True
            )
        return copied_files

    def _write(
        self,
        df: DataFrame,
        target_dir: Location,
        mode: str = "error",
        keep_other_partitions: bool = False,
        as_they_are: bool = False,
        split_by: Sequence[str] = (),
        values: dict[str, Column] | None = None,
    ) -> None:
        """Write `df` as Parquet. `values` overrides columns after the partition value is derived."""
        layout = self.layout
        partition_columns = [*split_by, layout.partition] if layout.partition else []
        if partition_columns:
            df = df.withColumn(layout.partition, F.expr(layout.expression))
        if values:
            df = df.withColumns(values)
        if layout.rebalance and not as_they_are:
            df = df.hint("rebalance", *partition_columns)
        if layout.sort_by:
            df = df.sortWithinPartitions(*partition_columns, *layout.sort_by)
        overwrite_mode = "dynamic" if keep_other_partitions else "static"
        writer = df.write.mode(mode).option("partitionOverwriteMode", overwrite_mode)
        writer.partitionBy(*partition_columns).parquet(
            target_dir.path, compression="zstd"
        )

    def _scan(
        self, base_dir: Location, schema: StructType, partitions: Iterable[str]
    ) -> DataFrame:
        partition_dirs = [base_dir / name for name in self._subfolders(partitions)]
        return _read_files(base_dir, partition_dirs, schema, self.layout.partition)

    def _positioned(self, partitions: Iterable[str], schema: StructType) -> DataFrame:
        return self._scan(self.folder, schema, partitions).select("*", file_position())

    def _partition_name(self) -> Column:
        return F.expr(
            f"coalesce(string({self.layout.expression}), '{_NULL_PARTITION}')"
        )

    def _grown_for(self, df: DataFrame) -> DataFrame:
        """Create the table or evolve its schema for incoming rows, and return them aligned to it."""
        self.create(df.schema)
        aligned_df = self.fit(df)
        if len(aligned_df.columns) > len(self.schema()):
            self._describe(aligned_df.schema, self.properties())
        return aligned_df

    def _require_same_partitioning(self) -> None:
        partition_column = self.partitioned_by()
        if partition_column != self.layout.partition:
            raise ValueError(
                f"{self.name} is partitioned by {partition_column}; rebuild it to change that"
            )

    def _subfolders(self, partitions: Iterable[str], parent_dir: str = "") -> list[str]:
        prefix = f"{parent_dir}/{self.layout.partition}=".lstrip("/")
        return [prefix + value for value in sorted(partitions)]

    def _parts(self, staging_dir: Location, name: str) -> list[str]:
        return self._subfolders(self._partitions_in(staging_dir / name), name)

    def _partitions_in(self, base_dir: Location) -> list[str]:
        if not self.layout.partition:
            raise ValueError(f"{self.name} has no partitions")
        prefix = f"{self.layout.partition}="
        return [
            name.removeprefix(prefix)
            for name in base_dir.names()
            if name.startswith(prefix)
        ]

    def _description(self) -> dict:
        if not self.exists():
            raise FileNotFoundError(f"no table at {self.folder.path}")
        return json.loads((self.folder / _METADATA_FILE).read_text())

    def _describe(self, schema: StructType, properties: dict) -> None:
        normalized_schema = StructType(
            [StructField(column.name, column.dataType) for column in schema]
        )
        metadata = {
            "schema": normalized_schema.jsonValue(),
            "partitioned_by": self.layout.partition,
            "properties": properties,
        }
        (self.folder / _METADATA_FILE).write_text(json.dumps(metadata))


def _filter_exact_matches(
    candidates_df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    scratch: Scratch,
) -> DataFrame:
    """Return the candidate rows whose key is in `lookup_df`.

    The candidates are materialized so that Spark cannot push the join below their selection. Only
    their keys are shuffled, unless a hash collision has produced a false positive.
    """
    candidates_df = scratch.store(candidates_df)
    lookup_df = lookup_df.select(*map(quoted, keys))
    if join_null_safe(candidates_df, lookup_df, keys, "left_anti").isEmpty():
        return candidates_df
    return join_null_safe(candidates_df, lookup_df, keys, "left_semi")


def _read_files(
    base_dir: Location,
    paths: list[Location],
    schema: StructType,
    partition_column: str | None,
) -> DataFrame:
    """Read Parquet files. A partition column in `schema` is parsed from paths under `base_dir`."""
    if not paths:
        return create_empty_df(base_dir.spark, schema)
    reader = base_dir.spark.read.schema(schema)
    patterns = [path.pattern for path in paths]
    if partition_column not in schema.names:
        return reader.parquet(*patterns, recursiveFileLookup=True)
    df = reader.option("basePath", base_dir.path).parquet(*patterns)
    return df.selectExpr(*map(quoted, schema.names))


def _basename(path: str) -> str:
    return path.rpartition("/")[2]
