"""File system helpers for listing, opening and moving files inside Spark tasks.

Python workers cannot access Spark's file systems, so they use pyarrow's instead. These support mounted directories,
HDFS and the common object stores, and authenticate with the host's credentials.
"""

import re
from dataclasses import dataclass
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileInfo, FileSelector, FileSystem, FileType
from pyspark.sql import DataFrame, SparkSession

from nichemap.sources import storage


@dataclass(frozen=True)
class TaskFolder:
    """A directory accessible from Spark tasks. Paths are relative to the root, and '' is the root itself."""

    file_system: FileSystem
    root: str

    @classmethod
    def of(cls, spark: SparkSession, path: str) -> "TaskFolder | None":
        """Return a handle to an existing directory or file, or None if pyarrow cannot access it."""
        uri = quote(
            re.sub("^s3[an]:", "s3:", storage.resolve_uri(spark, path)), safe=":/@%"
        )
        try:
            folder = cls(*FileSystem.from_uri(uri.rstrip("/")))
            return folder if folder.has("") else None
        except (OSError, pa.ArrowException):
            return None

    def has(self, path: str) -> bool:
        """Return whether a file or directory exists."""
        return (
            self.file_system.get_file_info(self._full(path)).type != FileType.NotFound
        )

    def entries(self, path: str, recursive: bool = False) -> dict[str, FileInfo]:
        """List a directory's entries, keyed by path. A file returns its own entry; a missing path has no entries."""
        file_infos = [self.file_system.get_file_info(self._full(path))]
        if not file_infos[0].is_file:
            selector = FileSelector(
                self._full(path), allow_not_found=True, recursive=recursive
            )
            file_infos = self.file_system.get_file_info(selector)
        return {entry.path[len(self.root) + 1 :]: entry for entry in file_infos}

    def open(self, path: str) -> pa.NativeFile:
        """Open a file for random access, fetching only the byte ranges that are read."""
        return self.file_system.open_input_file(self._full(path))

    def create(self, path: str, content: bytes | pa.Buffer) -> None:
        """Create a file atomically. The path must not already exist."""
        temp_path = re.sub("([^/]+)$", r"_\1", path)
        self._make_parent(path)
        with self.file_system.open_output_stream(self._full(temp_path)) as stream:
            stream.write(content)
        self.file_system.move(self._full(temp_path), self._full(path))

    def move(self, source: str, target: str) -> None:
        """Move a file, ignoring the error if another task attempt has already moved it."""
        self._make_parent(target)
        try:
            self.file_system.move(self._full(source), self._full(target))
        except OSError:
            if not self.has(target):
                raise

    def _make_parent(self, path: str) -> None:
        self.file_system.create_dir(self._full(path.rpartition("/")[0]))

    def _full(self, path: str) -> str:
        return f"{self.root}/{path}" if path else self.root


def run_tasks(df: DataFrame) -> None:
    """Evaluate a DataFrame for its side effects and discard the output."""
    df.write.format("noop").mode("append").save()
