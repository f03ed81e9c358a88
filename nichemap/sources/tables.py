"""Read tables by name from a directory, preferring NAME.parquet and falling back to NAME.csv."""

from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession

from nichemap.sources import storage
from nichemap.sources.csv_files import read_csv
from nichemap.sources.schemas import TABLE_SCHEMAS, require_columns


def _find_table_path(spark: SparkSession, data_dir: str, name: str) -> str:
    for path in (f"{data_dir}/{name}.parquet", f"{data_dir}/{name}.csv"):
        if storage.exists(spark, path):
            return path
    raise FileNotFoundError(f"There is no table {name} in {data_dir}")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table from a single file or a directory using its declared schema."""
    path = _find_table_path(spark, data_dir, name)
    if path.endswith(".csv"):
        return read_csv(spark, path, TABLE_SCHEMAS[name])
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(path)


class TableSource(Protocol):
    """Interface for reading tables by name, implemented by `TableFolder` and `Database`."""

    def read(self, name: str) -> DataFrame:
        """Read the table's declared columns."""

    def check(self, name: str) -> None:
        """Raise if the table or one of its declared columns is missing."""


@dataclass(frozen=True)
class TableFolder:
    """A `TableSource` backed by a directory of tables."""

    spark: SparkSession
    data_dir: str

    def read(self, name: str) -> DataFrame:
        """Read the table's declared columns. Missing Parquet columns are filled with nulls; see `check`."""
        return read_table(self.spark, self.data_dir, name)

    def check(self, name: str) -> None:
        """Raise if the table or one of its declared columns is missing."""
        path = _find_table_path(self.spark, self.data_dir, name)
        df = self.read(name) if path.endswith(".csv") else self.spark.read.parquet(path)
        require_columns(name, df.columns, TABLE_SCHEMAS[name].names)
