"""Helpers for reading incoming post files as a stream and processing each micro-batch."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery

from nichemap.sources.schemas import WEEKLY_POSTS
from nichemap.sources.stored_table import StoredTable
from nichemap.sources.task_files import run_tasks

BatchWriter = Callable[[DataFrame, int], None]

_ROCKSDB_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def read_post_stream(
    spark: SparkSession, input_dir: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream Parquet files from `input_dir` and its subdirectories, using the weekly posts schema."""
    reader = spark.readStream.schema(WEEKLY_POSTS).options(
        pathGlobFilter="*.parquet", recursiveFileLookup=True
    )
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(input_dir)


def start(
    stream: DataFrame,
    write_batch: BatchWriter,
    output_dir: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Start a query that processes the available files and stops, or triggers every `interval` if one is given.

    The checkpoint is stored under `output_dir` because the batch ids that the writers record there
    are only valid for that checkpoint.
    """
    trigger = (
        {"availableNow": True} if interval is None else {"processingTime": interval}
    )
    writer = (
        stream.writeStream.outputMode("update")
        .foreachBatch(write_batch)
        .trigger(**trigger)
    )
    return writer.option("checkpointLocation", f"{output_dir}/_checkpoint").start()


@contextmanager
def state_on_disk(spark: SparkSession) -> Iterator[None]:
    """Use the RocksDB state store for queries started in this context, unless the session already configures a store."""
    unset_keys = [key for key in _ROCKSDB_CONFIG if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, _ROCKSDB_CONFIG[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def filter_to_batch_weeks(df: DataFrame, batch: DataFrame) -> DataFrame:
    """Filter `df` to the few weeks present in `batch`, so that the join input doesn't grow with the full history."""
    weeks = batch.select("iso_year", "iso_week").distinct().collect()
    predicates = (
        (col("iso_year") == year) & (col("iso_week") == week) for year, week in weeks
    )
    return df.where(reduce(or_, predicates, lit(False)))


def rebuild_state(batch: DataFrame) -> None:
    """Evaluate a replayed batch whose output is already written, so that a stateful query still updates its state."""
    run_tasks(batch)


def upsert_each_batch(
    table: StoredTable, compute_updates: Callable[[DataFrame], DataFrame]
) -> BatchWriter:
    """Return a batch writer that upserts the result of `compute_updates`, skipping batches already committed."""

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        if batch_id > table.progress().get("last_batch", -1):
            table.upsert_batch(compute_updates(batch), last_batch=batch_id)
        else:
            rebuild_state(batch)

    return write_batch
