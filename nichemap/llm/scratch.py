"""Intermediate tables materialized on shared storage, so that they survive executor loss.

During a write, the session is configured to delete a query's shuffle files when the query ends. Spark only offers
this as a session-level setting, so it also affects queries that other threads start during the write: their results
are unchanged, but rerunning them repeats the shuffle. Use `newSession()` to isolate such threads.
"""

from collections.abc import Iterator
from contextlib import contextmanager
from threading import Lock

from pyspark.sql import DataFrame, SparkSession

from nichemap.sources import storage

_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# Per-session stack of config values to restore, one per active write. The first entry is the user's original value.
_previous_settings: dict[SparkSession, list[str]] = {}
_lock = Lock()


@contextmanager
def _enable_shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Delete shuffle files without waiting for garbage collection, as materialized tables are never recomputed."""
    with _lock:
        _previous_settings.setdefault(spark, []).append(
            spark.conf.get(_SHUFFLE_CLEANUP_KEY)
        )
        spark.conf.set(_SHUFFLE_CLEANUP_KEY, "true")
    try:
        yield
    finally:
        with _lock:
            spark.conf.set(_SHUFFLE_CLEANUP_KEY, _previous_settings[spark].pop())
            if not _previous_settings[spark]:
                del _previous_settings[spark]


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write a DataFrame to a new Parquet directory and read it back."""
    with _enable_shuffle_cleanup(df.sparkSession):
        return storage.write_and_read(df, path)


def store(df: DataFrame, purpose: str) -> DataFrame:
    """Materialize a DataFrame as a table that is retained until the application ends."""
    with _enable_shuffle_cleanup(df.sparkSession):
        return storage.materialize(df, purpose)


class Scratch:
    """Context manager for an operator's temporary tables, which are deleted on exit."""

    def __init__(self, spark: SparkSession, purpose: str):
        self._folder = storage.OwnFolder(spark, purpose)
        self._tables: dict[DataFrame, storage.OwnFolder] = {}

    def __enter__(self) -> "Scratch":
        return self

    def __exit__(self, *_: object) -> None:
        self._folder.remove()

    def store(self, df: DataFrame) -> DataFrame:
        """Materialize a DataFrame as a temporary table and read it back."""
        table_dir = storage.OwnFolder(df.sparkSession, "table", self._folder.path)
        materialized = write_table(df, table_dir.path)
        self._tables[materialized] = table_dir
        return materialized

    def discard(self, *tables: DataFrame) -> None:
        """Delete tables created by `store`. Call this as soon as they will no longer be read."""
        for table in tables:
            self._tables.pop(table).remove()
