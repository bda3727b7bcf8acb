"""Utilities for folders and small text files on any Hadoop-compatible file system."""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterable
from concurrent.futures import ThreadPoolExecutor
from functools import cache, cached_property

from pyspark.sql import SparkSession

_PARALLEL_RENAMES = 32


class Location:
    """A path on a Hadoop file system. Deletion is only supported by `TempFolder`."""

    def __init__(
        self, spark: SparkSession, path: str, parent: Location | None = None
    ) -> None:
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._parent = parent

    def __truediv__(self, name: str) -> Location:
        return Location(self.spark, f"{self.path}/{name}", self)

    @property
    def pattern(self) -> str:
        """The path with glob characters escaped, so Spark readers treat it literally."""
        return re.sub(r"([\\*?\[\]{}])", r"\\\1", self.path)

    @property
    def qualified(self) -> str:
        """The fully qualified path, including the file system scheme."""
        return self._fs.makeQualified(self._path).toString()

    @property
    def uri_path(self) -> str:
        """The absolute, percent-encoded path, as it appears inside a file's URI."""
        return self._fs.makeQualified(self._path).toUri().getRawPath()

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def size(self) -> int:
        """Return the file size in bytes."""
        return self._fs.getFileStatus(self._path).getLen()

    def names(self) -> list[str]:
        """Return sorted names of non-hidden entries, or an empty list if the folder is missing."""
        if not self.exists():
            return []
        # Concatenate the paths in the JVM to avoid a Py4J round trip per entry.
        paths = self._java("FileUtil").stat2Paths(self._fs.listStatus(self._path))
        listing = (
            _java_class(self.spark._jvm, "scala.Predef")
            .genericWrapArray(paths)
            .mkString("\0")
        )
        names = (path.rpartition("/")[2] for path in listing.split("\0") if path)
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def make_folder(self) -> None:
        if not self._fs.mkdirs(self._path):
            raise OSError(f"cannot create {self.path}")

    def read_text(self) -> str:
        stream = self._fs.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        """Write to a temporary file and rename it, so readers never see a partial write."""
        parent, _, name = self.path.rpartition("/")
        temp_path = self._java("Path")(f"{parent}/_{name}.{uuid.uuid4().hex}")
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if not self.exists():
            self._rename(temp_path, self._path)
            return
        options = self.spark.sparkContext._gateway.new_array(
            self._java("Options$Rename"), 1
        )
        options[0] = self._java("Options$Rename").OVERWRITE
        context = self._java("FileContext").getFileContext(
            self._fs.getUri(), self._fs.getConf()
        )
        context.rename(temp_path, self._path, options)

    def move_to(self, target: Location) -> None:
        """Rename this file or folder. The target's parent must exist, and the target must not."""
        self._rename(self._path, target._path)

    def _rename(self, source, target) -> None:
        if not self._fs.rename(source, target):
            raise OSError(f"cannot rename {source} to {target}")

    def _java(self, name: str):
        return _java_class(self.spark._jvm, f"org.apache.hadoop.fs.{name}")

    @cached_property
    def _path(self):
        return self._java("Path")(self.path)

    @cached_property
    def _fs(self):
        if self._parent:
            return self._parent._fs
        return self._path.getFileSystem(self.spark._jsc.hadoopConfiguration())


class TempFolder(Location):
    """A uniquely named folder created on construction. This is the only deletable `Location`."""

    def __init__(self, parent: Location, prefix: str) -> None:
        super().__init__(
            parent.spark, f"{parent.path}/{prefix}-{uuid.uuid4().hex}", parent
        )
        self.make_folder()

    def discard(self, first: str | None = None) -> None:
        """Delete the folder recursively, starting with the entry named by `first`, if provided."""
        if first:
            self._fs.delete((self / first)._path, False)
        self._fs.delete(self._path, True)

    def discard_on_exit(self) -> None:
        """Delete the folder on application exit; lazy DataFrames may read it until then."""
        self._fs.deleteOnExit(self._path)


def move_all(moves: Iterable[tuple[Location, Location]]) -> None:
    """Rename files or folders in parallel, since each rename is a slow copy on object stores."""
    with ThreadPoolExecutor(_PARALLEL_RENAMES) as pool:
        list(pool.map(lambda move: Location.move_to(*move), moves))


@cache
def _java_class(jvm, name: str):
    return getattr(jvm, name)
