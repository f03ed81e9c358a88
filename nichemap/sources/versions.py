"""Atomic, versioned commits of a directory's contents.

Data is first written to unique paths. A small numbered JSON file that references the data is created
last, and readers use the highest version number. Partial writes are therefore never visible, and
nothing that a reader may be using is overwritten.

Concurrency is optimistic: only one writer can create a given version file, and writers share no other
state. There is no lock for a failed writer to leave behind.
"""

import json
import logging
from bisect import bisect_left
from collections.abc import Callable
from dataclasses import dataclass
from uuid import uuid4

from pyspark.sql import SparkSession

from nichemap.sources import storage

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Version:
    """A committed snapshot of a directory. Version 0 is the empty state before the first commit."""

    spark: SparkSession
    root: str
    number: int
    content: dict

    @classmethod
    def latest(cls, spark: SparkSession, root: str) -> "Version":
        """Load the latest version. Numbers are contiguous, so exponential search avoids a directory listing."""

        def is_unused(number: int) -> bool:
            return not storage.exists(spark, _path(root, number))

        upper = 1
        while not is_unused(upper):
            upper *= 2
        return cls.at(
            spark,
            root,
            bisect_left(range(upper), True, lo=upper // 2 + 1, key=is_unused) - 1,
        )

    @classmethod
    def at(cls, spark: SparkSession, root: str, number: int) -> "Version":
        """Load the given version. Raises `FileNotFoundError` if it does not exist yet."""
        return cls(
            spark,
            root,
            number,
            (
                json.loads(storage.read_bytes(spark, _path(root, number)))
                if number
                else {}
            ),
        )

    def new_data_name(self) -> str:
        """Generate a unique path, relative to the root, for the next version's data."""
        return f"data/{self.number + 1:010d}-{uuid4().hex}"

    def publish_next(self, content: dict) -> None:
        """Commit `content` as the next version. Raises `FileExistsError` if another writer committed first."""
        encoded = json.dumps(content, ensure_ascii=False).encode()
        storage.create_file_atomically(
            self.spark, _path(self.root, self.number + 1), encoded
        )

    def publish_revised(
        self, update_fn: Callable[["Version"], dict | None]
    ) -> "Version":
        """Apply `update_fn` to this version and commit the result, retrying from the latest version on conflict.

        Returns the committed version, or the latest one read if `update_fn` returns None for it. A conflict
        means that another writer succeeded, so at least one writer always makes progress.
        """
        version = self
        while (content := update_fn(version)) is not None:
            try:
                version.publish_next(content)
            except FileExistsError:
                log.info(
                    "Another writer has published version %d of %s",
                    version.number + 1,
                    self.root,
                )
                version = Version.latest(self.spark, self.root)
            else:
                return Version(self.spark, self.root, version.number + 1, content)
        return version


def _path(root: str, number: int) -> str:
    return f"{root}/versions/{number:010d}.json"
