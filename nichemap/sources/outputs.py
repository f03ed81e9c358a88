"""Write a job's tables and reports to its output directory."""

import json
import logging
from collections.abc import Callable
from datetime import datetime, timezone
from functools import partial
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from nichemap.sources import storage
from nichemap.sources.csv_files import write_csv, write_sheet

log = logging.getLogger(__name__)


class JobOutput:
    """A job's output directory, which defaults to a new path in the shared scratch directory.

    Each output is written to a hidden staging path and then moved into place, so readers never see partial
    results. Rerunning a job in the same directory is safe: replaced outputs are archived under `_earlier`, and
    nothing is deleted.
    """

    def __init__(self, spark: SparkSession, job: str, folder: str | None = None):
        self.spark = spark
        self.job = job
        self.folder = folder or storage.new_scratch_path(spark, job)
        log.info("%s writes to %s", job, self.folder)

    def table(self, name: str, df: DataFrame) -> DataFrame:
        """Write NAME.parquet for downstream jobs and return a DataFrame that reads it back."""
        return self.spark.read.schema(df.schema).parquet(
            self._publish(f"{name}.parquet", df.write.parquet)
        )

    def table_once(self, name: str, df: DataFrame) -> DataFrame:
        """Like `table`, but reuse the output if a previous run finished writing it."""
        path = f"{self.folder}/{name}.parquet"
        if storage.exists(self.spark, path):
            return self.spark.read.schema(df.schema).parquet(path)
        return self.table(name, df)

    def csv_sheet(self, name: str, df: DataFrame) -> str:
        """Write NAME.csv with row IDs for manual review and external tools, and return its path."""
        return self._publish(f"{name}.csv", partial(write_sheet, df))

    def sheet(self, name: str, df: DataFrame) -> DataFrame:
        """Write both Parquet (`table`) and CSV (`csv_sheet`), and return the Parquet-backed DataFrame."""
        written_df = self.table(name, df)
        self.csv_sheet(name, written_df)
        return written_df

    def report_table(self, name: str, df: DataFrame) -> None:
        """Write a report of any length as NAME.csv."""
        self._publish(f"{name}.csv", partial(write_csv, df))

    def report(self, **metrics: object) -> None:
        """Log metrics and write them to reports/TIMESTAMP.json, so a resumed job keeps earlier reports."""
        metrics_json = json.dumps(metrics, ensure_ascii=False)
        log.info("%s: %s", self.job, metrics_json)
        storage.create_file_atomically(
            self.spark,
            f"{self.folder}/reports/{_utc_timestamp()}.json",
            metrics_json.encode(),
        )

    def _publish(self, name: str, write: Callable[[str], None]) -> str:
        staging_path = f"{self.folder}/_drafts/{uuid4().hex}"
        path = f"{self.folder}/{name}"
        write(staging_path)
        if storage.exists(self.spark, path):
            storage.move(
                self.spark, path, f"{self.folder}/_earlier/{_utc_timestamp()}-{name}"
            )
        storage.move(self.spark, staging_path, path)
        return path


def _utc_timestamp() -> str:
    return f"{datetime.now(timezone.utc):%Y%m%dT%H%M%S.%f}Z"
