"""Materialize intermediate results on shared storage so they survive executor loss."""

from __future__ import annotations

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from tripmart.session import is_local
from tripmart.sources.files import Location, TempFolder

_SHUFFLE_CLEANUP_OPTION = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def create_scratch_folder(spark: SparkSession, label: str) -> TempFolder:
    """A new folder under `spark.checkpoint.dir` that lasts until the application ends."""
    folder = TempFolder(
        Location(spark, _get_checkpoint_root(spark)), f"tripmart-{label}"
    )
    folder.discard_on_exit()
    return folder


def materialize(df: DataFrame) -> DataFrame:
    """Write a DataFrame to scratch storage and read it back.

    This truncates lineage, lets several consumers share one computation, and replaces the planner's
    size estimate with actual file sizes, which `broadcast_if_small` relies on.
    """
    return _write_and_reload(df, create_scratch_folder(df.sparkSession, "rows"))


class Scratch:
    """Context manager that materializes intermediate results and deletes them on exit.

    Each result gets a new folder in the shared location `under` (default: `spark.checkpoint.dir`).
    Outside a `with` block, results in the default location are kept until the application exits.
    """

    def __init__(self, under: Location | None = None) -> None:
        self._under = under
        self._folders: dict[DataFrame, TempFolder] = {}

    def __enter__(self) -> Scratch:
        return self

    def __exit__(self, *_: object) -> None:
        self.release(*self._folders)

    def store(self, df: DataFrame) -> DataFrame:
        """Materialize a DataFrame for the duration of the `with` block."""
        if self._under:
            folder = TempFolder(self._under, "rows")
        else:
            folder = create_scratch_folder(df.sparkSession, "rows")
        materialized_df = _write_and_reload(df, folder)
        self._folders[materialized_df] = folder
        return materialized_df

    def replace(self, previous_df: DataFrame, df: DataFrame) -> DataFrame:
        """Materialize the next iteration's result and delete the previous one."""
        materialized_df = self.store(df)
        self.release(previous_df)
        return materialized_df

    def release(self, *dfs: DataFrame) -> None:
        """Delete materialized results that are no longer needed."""
        for df in dfs:
            self._folders.pop(df).discard()

    def keep(self, df: DataFrame) -> DataFrame:
        """Retain a materialized result beyond the `with` block, until the application exits."""
        del self._folders[df]
        return df


def _write_and_reload(df: DataFrame, folder: TempFolder) -> DataFrame:
    target = folder / "data"
    with _shuffle_cleanup_enabled(df.sparkSession):
        df.write.parquet(target.path, compression="zstd")
    return df.sparkSession.read.schema(df.schema).parquet(target.pattern)


@contextmanager
def _shuffle_cleanup_enabled(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable shuffle file cleanup after writes, unless the option is already set.

    Otherwise shuffle files remain until the next full garbage collection, and a multi-step job
    needs enough disk space for all of them at once.
    """
    is_configured = spark.conf.get(_SHUFFLE_CLEANUP_OPTION, None) is not None
    if not is_configured:
        spark.conf.set(_SHUFFLE_CLEANUP_OPTION, True)
    try:
        yield
    finally:
        if not is_configured:
            spark.conf.unset(_SHUFFLE_CLEANUP_OPTION)


def _get_checkpoint_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if is_local(spark):
        return tempfile.gettempdir()
    raise RuntimeError(
        "set spark.checkpoint.dir to a folder that all executors can reach"
    )
