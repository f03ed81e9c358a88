"""A keyed Parquet table that supports atomic upserts from concurrent writers."""

import logging
from collections.abc import Callable
from dataclasses import dataclass, field
from functools import reduce

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, lag, lit, struct
from pyspark.sql.types import StructType

from nichemap.sources import storage
from nichemap.sources.parquet_files import empty_table
from nichemap.sources.upserts import UpsertReport, checked_report, key_actions
from nichemap.sources.versions import Version

log = logging.getLogger(__name__)

# Size-tiered compaction: merge the newest parts once this many are of similar size. This keeps both the number
# of rewrites per row and the number of parts per read logarithmic.
PARTS_PER_MERGE = 4


@dataclass(frozen=True)
class StoredTable:
    """A directory-backed `UpsertTarget` that is empty until the first write.

    Each write stores only its own rows as a new part, then publishes a part list with that part appended (see
    `versions`), so readers see only committed writes. On a commit conflict, the writer retries with the same
    part against the newer version. A failed or interrupted write is never visible and blocks no one.

    A row replaces the existing row with the same key unless `combine` is given. `combine` must be an associative
    function that reduces a DataFrame to one row per key.

    Data written by this instance is deleted once the last `keep_versions` versions no longer reference it. Data
    written by other runs is never deleted.
    """

    spark: SparkSession
    root: str
    schema: StructType
    key: str
    combine: Callable[[DataFrame], DataFrame] | None = None
    keep_versions: int = 16
    # Parts published by this instance, each with the first version that references it.
    _own_parts: dict[str, tuple[storage.OwnFolder, int]] = field(
        default_factory=dict, init=False, repr=False
    )

    def read(self, version: int | None = None) -> DataFrame:
        """Read the table as of `version` (default: latest).

        The result is an immutable snapshot that remains readable for `keep_versions` more writes.
        """
        return self._overlay(
            _parts(
                self._latest()
                if version is None
                else Version.at(self.spark, self.root, version)
            )
        )

    def changes(self, since: int = 0) -> DataFrame:
        """Return the change feed after version `since`: the key, `version`, and full `before` and `after` rows.

        `before` is null for inserts. This takes one shuffle regardless of the number of writes. As with `read`,
        history is available for at least the last `keep_versions` writes.
        """
        if self.combine:
            raise ValueError(
                "The rows of this table are combined with each other, so none replaces another"
            )
        later_versions = (
            Version.at(self.spark, self.root, number)
            for number in range(since + 1, self._latest().number + 1)
        )
        dfs_by_version = {since: self.read(since)} | {
            version.number: self._part(version.content["written"])
            for version in later_versions
        }
        versioned_dfs = (
            df.select(
                self.key, lit(number).alias("version"), struct("*").alias("after")
            )
            for number, df in dfs_by_version.items()
        )
        before = (
            lag("after")
            .over(Window.partitionBy(self.key).orderBy("version"))
            .alias("before")
        )
        history_df = reduce(DataFrame.union, versioned_dfs).select(
            self.key, "version", before, "after"
        )
        return history_df.where(col("version") > since)

    def progress(self) -> dict:
        """Return the progress metadata committed with batches, such as the completed weeks."""
        return _get_progress(self._latest())

    def create_if_absent(self, rows: DataFrame) -> None:
        """Initialize the table from rows with unique keys. Does nothing if the table already exists."""
        if self._latest().number == 0:
            write = PendingWrite(self, rows)
            write.publish(
                lambda version: None if version.number else {"parts": [write.part]}
            )

    def begin_upsert(self, rows: DataFrame) -> "PendingWrite":
        """Compute and stage the rows for an upsert. The table is unchanged until the write is committed."""
        return PendingWrite(self, rows)

    def upsert(self, rows: DataFrame) -> UpsertReport:
        """Insert rows with new keys and replace existing ones. Nulls also overwrite stored values."""
        return self.begin_upsert(rows).commit()

    def upsert_batch(self, rows: DataFrame, **progress: object) -> None:
        """Upsert one batch of a series and record `progress` with it. Keys must be unique.

        Rows and progress are committed atomically, so a restarted writer knows exactly where to resume. Each
        series must have a single writer: a concurrent update to the same progress key raises `FileExistsError`.
        A batch reads no table data and writes only its own rows, unless it triggers compaction.
        """
        write = PendingWrite(self, rows)

        def apply_batch(version: Version) -> dict:
            if any(
                _get_progress(version).get(name) != _get_progress(write.base).get(name)
                for name in progress
            ):
                raise FileExistsError(
                    f"Another writer has recorded {', '.join(progress)} in {self.root}"
                )
            return {
                "parts": write.on_top_of(version),
                "progress": _get_progress(version) | progress,
            }

        write.publish(apply_batch)

    def _latest(self) -> Version:
        return Version.latest(self.spark, self.root)

    def _expire(self, latest_version: int) -> None:
        """Delete this instance's expired parts.

        Parts are never re-added, so any part dropped by the oldest retained version is safe to delete.
        """
        oldest_retained = Version.at(
            self.spark, self.root, max(latest_version - self.keep_versions, 0)
        )
        for name, (folder, first_version) in list(self._own_parts.items()):
            if (
                first_version <= oldest_retained.number
                and name not in _parts(oldest_retained)
                and self._own_parts.pop(name, None)
            ):
                folder.remove()

    def _of_like_size(self, parts: list[str]) -> bool:
        oldest_size, *newer_sizes = (
            storage.get_folder_size(self.spark, f"{self.root}/{name}") for name in parts
        )
        return oldest_size <= sum(newer_sizes)

    def _typed(self, rows: DataFrame) -> DataFrame:
        return rows.select(
            *(rows[column.name].cast(column.dataType) for column in self.schema)
        )

    def _part(self, name: str) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(f"{self.root}/{name}")

    def _overlay(self, parts: list[str]) -> DataFrame:
        """Merge parts on read, keeping the latest row for each key or applying `combine` if it is set."""
        if not parts:
            return empty_table(self.spark, self.schema)
        if self.combine and len(parts) > 1:
            return self._typed(
                self.combine(reduce(DataFrame.union, map(self._part, parts)))
            )
        merged_df = self._part(parts[0])
        for newer_df in map(self._part, parts[1:]):
            merged_df = merged_df.join(
                newer_df,
                merged_df[self.key].eqNullSafe(newer_df[self.key]),
                "left_anti",
            ).union(newer_df)
        return merged_df


class PendingWrite:
    """Uncommitted rows staged as `part` in the table directory. `base` is the latest version at staging time."""

    def __init__(self, table: StoredTable, rows: DataFrame):
        self._table, self._folders = table, {}
        self.base = table._latest()
        self.part = self._write(rows)
        self.published: int | None = None

    def commit(self) -> UpsertReport:
        """Upsert the staged rows into the latest version. The report reflects the version they were applied to."""
        table, reports = self._table, []

        def apply_upsert(version: Version) -> dict:
            # Keys are never deleted, so a plain union of the parts is enough to find the existing keys.
            existing_df = reduce(
                DataFrame.union, map(table._part, _parts(version)), table._overlay([])
            )
            reports.append(
                checked_report(
                    key_actions(table._part(self.part), existing_df, table.key),
                    table.key,
                )
            )
            return version.content | {"parts": self.on_top_of(version)}

        self.publish(apply_upsert)
        return reports[-1]

    def on_top_of(self, version: Version) -> list[str]:
        """Return the version's parts with this part appended, compacting trailing parts of similar size."""
        parts = [*_parts(version), self.part]
        while len(parts) >= PARTS_PER_MERGE and self._table._of_like_size(
            parts[-PARTS_PER_MERGE:]
        ):
            parts[-PARTS_PER_MERGE:] = [
                self._write(
                    self._table._overlay(parts[-PARTS_PER_MERGE:]).hint("rebalance")
                )
            ]
        return parts

    def publish(self, build_content: Callable[[Version], dict | None]) -> None:
        """Publish via `Version.publish_revised`, then delete data left by attempts that hit a commit conflict."""
        if self.published is not None:
            raise RuntimeError("These rows have been committed already")

        def build_content_with_part(version: Version) -> dict | None:
            return (content := build_content(version)) and content | {
                "written": self.part
            }

        version = self.base.publish_revised(build_content_with_part)
        self.published = version.number
        try:
            for name, folder in self._folders.items():
                if name in _parts(version):
                    self._table._own_parts[name] = folder, version.number
                elif name == self.part:
                    # This part was compacted immediately, but the upsert report still reads it.
                    self._table._own_parts[name] = folder, version.number + 1
                else:
                    folder.remove()
            self._table._expire(version.number)
        except (OSError, Py4JJavaError):
            log.exception(
                "Version %d of %s is published, but unused data was left",
                version.number,
                version.root,
            )

    def _write(self, rows: DataFrame) -> str:
        table = self._table
        folder = storage.OwnFolder(
            table.spark, f"{self.base.number + 1:010d}", f"{table.root}/data"
        )
        table._typed(rows).write.parquet(folder.path)
        name = folder.path.removeprefix(f"{table.root}/")
        self._folders[name] = folder
        return name


def _parts(version: Version) -> list[str]:
    return version.content.get("parts", [])


def _get_progress(version: Version) -> dict:
    return version.content.get("progress", {})
