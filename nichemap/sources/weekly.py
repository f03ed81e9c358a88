"""Weekly data sources, stored as FEED/year=Y/week=W/ partitions or as a single flat table."""

import re
from collections.abc import Collection
from dataclasses import dataclass, replace
from datetime import date
from functools import reduce
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    exists,
    from_json,
    lit,
    lower,
    nullif,
    regexp_extract,
    size,
    when,
)
from pyspark.sql.types import StructType

from nichemap.functions.columns import map_lookup
from nichemap.functions.weeks import IsoWeek
from nichemap.sources import storage
from nichemap.sources.manifest import Prefix, inspect_files
from nichemap.sources.parquet_files import (
    Scan,
    Skipped,
    append_once,
    empty_table,
    read_if_present,
    scan_parquet,
)
from nichemap.sources.schemas import FOLDER, VOTING_COLUMNS

MAIN_FEED = "main"

DateOrWeek = date | tuple[int, int]


class WeeklySource(Protocol):
    """A source of profiles or posts partitioned by feed and ISO week."""

    def weeks(self, feed: str) -> list[IsoWeek]:
        """List the weeks available for a feed, oldest first."""

    def read(
        self,
        period: DateOrWeek,
        feed: str | None = None,
        columns: Collection[str] | None = None,
    ) -> Scan:
        """Read one week, given as a date or a (year, week) pair, from one feed or all feeds.

        If `columns` is given, other columns may be pruned.
        """


@dataclass(frozen=True)
class WeekFolders:
    """A `WeeklySource` backed by partition directories. Feed, year and week come from the path, not the file contents."""

    spark: SparkSession
    root: str
    schema: StructType

    def feeds(self) -> list[str]:
        """List the feeds that have partition directories."""
        return [
            name
            for name in storage.list_names(self.spark, self.root)
            if self._numbers(name, "year")
        ]

    def weeks(self, feed: str) -> list[IsoWeek]:
        """List a feed's week partitions, oldest first."""
        return [
            IsoWeek(year, week)
            for year in self._numbers(feed, "year")
            for week in self._numbers(f"{feed}/year={year}", "week")
        ]

    def read(
        self,
        period: DateOrWeek,
        feed: str | None = None,
        columns: Collection[str] | None = None,
    ) -> Scan:
        """Read one week with partition and column pruning. See `scan_parquet` for what is skipped."""
        if columns is not None:
            pruned_schema = StructType(
                [field for field in self.schema if field.name in (*columns, *FOLDER)]
            )
            return replace(self, schema=pruned_schema).read(period, feed)
        year, week = IsoWeek.of(period)
        schema = self._file_schema()
        required = [name for name in schema.names if name in VOTING_COLUMNS]
        dfs, skipped = [], Skipped()
        for name in self.feeds() if feed is None else [feed]:
            partition_dir = f"{self.root}/{name}/year={year}/week={week}"
            scan = scan_parquet(self.spark, [partition_dir], schema, required=required)
            dfs.append(
                scan.rows.withColumns(dict(zip(FOLDER, map(lit, (name, year, week)))))
            )
            skipped += scan.skipped
        return Scan(self._stack(dfs), skipped)

    def read_all(self) -> DataFrame:
        """Read all feeds and weeks. Filters on feed, year or week prune the files that are scanned."""
        schema = self._file_schema()
        week_cols = {
            name: regexp_extract(
                "_metadata.file_path", r".*/year=(\d+)/week=(\d+)/", group
            ).try_cast("int")
            for group, name in enumerate(("iso_year", "iso_week"), 1)
        }
        feed_dfs = {
            feed: read_if_present(self.spark, f"{self.root}/{feed}", schema)
            for feed in self.feeds()
        }
        return self._stack(
            [
                df.withColumns(week_cols | {"feed": lit(feed)})
                for feed, df in feed_dfs.items()
            ]
        )

    def audit(self) -> DataFrame:
        """Audit every partition in a single pass over the files, to find problems before they break a job.

        Reports `files`, `bytes`, `unreadable_files` and the `row_count` of the readable files. Of those rows,
        `retyped_rows` are in files with a column type mismatch, and `incomplete_rows` in files with a missing column.
        Files outside any week partition, which no job reads, are counted under a null feed and week.
        """
        schema = self._file_schema()
        roots = (
            [Prefix.of(self.spark, self.root)]
            if storage.exists(self.spark, self.root)
            else []
        )
        values = (
            regexp_extract("path", r"^([^/]+)/year=(\d+)/week=(\d+)(/|$)", group)
            for group in (1, 2, 3)
        )
        partition_cols = (
            nullif(v, lit("")).try_cast(self.schema[k].dataType)
            for k, v in zip(FOLDER, values)
        )

        file_fields = from_json(
            "layout", "fields array<struct<name: string, type: string>>"
        )["fields"]
        expected_types = {
            field.name.lower(): field.dataType.jsonValue() for field in schema
        }
        conditions = {
            "row_count": file_fields.isNotNull(),
            "retyped_rows": exists(
                file_fields,
                lambda f: f["type"] != map_lookup(lower(f["name"]), expected_types),
            ),
            "incomplete_rows": size(file_fields) < len(schema),
        }
        files_df = inspect_files(self.spark, roots, schema.names).withColumns(
            dict(zip(FOLDER, partition_cols))
        )
        return files_df.groupBy(*FOLDER).agg(
            count("bytes").alias("files"),
            F.sum("bytes").alias("bytes"),
            count("problem").alias("unreadable_files"),
            *(
                F.sum(when(condition, col("rows")).otherwise(0)).alias(name)
                for name, condition in conditions.items()
            ),
        )

    def append(self, df: DataFrame, load_id: str) -> None:
        """Append rows, partitioned by feed and week. The write is idempotent per `load_id`."""
        output_df = df.select(*self.schema.names).withColumnsRenamed(
            {"iso_year": "year", "iso_week": "week"}
        )
        append_once(
            output_df,
            self.root,
            load_id,
            ("feed", "year", "week"),
            lambda path: path.removeprefix("feed="),
        )

    def _file_schema(self) -> StructType:
        return StructType([field for field in self.schema if field.name not in FOLDER])

    def _numbers(self, parent_dir: str, key: str) -> list[int]:
        names = storage.list_names(self.spark, f"{self.root}/{parent_dir}")
        return sorted(
            int(match[1])
            for name in names
            if (match := re.fullmatch(rf"{key}=(\d+)", name))
        )

    def _stack(self, dfs: list[DataFrame]) -> DataFrame:
        if not dfs:
            return empty_table(self.spark, self.schema)
        return reduce(DataFrame.unionByName, dfs).select(*self.schema.names)


@dataclass(frozen=True)
class WeekTable:
    """A `WeeklySource` backed by a single table with feed, iso_year and iso_week columns."""

    rows: DataFrame

    def weeks(self, feed: str) -> list[IsoWeek]:
        """List the weeks in which a feed has rows, oldest first."""
        weeks_df = (
            self.rows.where(col("feed") == feed)
            .select("iso_year", "iso_week")
            .distinct()
        )
        return sorted(IsoWeek(*week) for week in weeks_df.collect())

    def read(
        self,
        period: DateOrWeek,
        feed: str | None = None,
        columns: Collection[str] | None = None,
    ) -> Scan:
        """Read one week, using a filter that is pushed down to the scan."""
        year, week = IsoWeek.of(period)
        df = self.rows.where((col("iso_year") == year) & (col("iso_week") == week))
        return Scan(df if feed is None else df.where(col("feed") == feed))
