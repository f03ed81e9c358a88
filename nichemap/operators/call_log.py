"""A persistent log of service call results, used to avoid paying for the same request twice.

Each task writes small chunks to its own journal in `journals/RUN/TASK/`. When the run ends, or failing that when
the next run starts, its journals are compacted into a stored table with one row per request. As a result, a task
lists only its own chunks, and later runs read a few large files regardless of how many calls were made.
"""

import time
from collections.abc import Iterator
from contextlib import contextmanager, suppress
from dataclasses import dataclass
from datetime import datetime, timezone
from functools import cached_property
from threading import Lock
from uuid import uuid4

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import unix_micros
from pyspark.sql.types import TimestampType

from nichemap.functions.columns import all_not_null
from nichemap.operators.relational import first_per_key
from nichemap.sources import storage
from nichemap.sources.parquet_files import read_if_present
from nichemap.sources.schemas import TEXT, build_schema
from nichemap.sources.stored_table import StoredTable
from nichemap.sources.task_files import TaskFolder

CALL_LOG_SCHEMA = build_schema(
    request_id=TEXT, reply=TEXT, error=TEXT, called_at=TimestampType()
)


@dataclass(frozen=True)
class CallLog:
    """A call log stored in a directory accessible to tasks (see `task_files`)."""

    spark: SparkSession
    folder: str

    def outcomes(self) -> DataFrame:
        """Return one row per compacted request with its reply (or latest error) and write timestamp."""
        return self._table.read()

    def recover(self) -> None:
        """Compact journals left by interrupted runs. They are retained, but reread only if they have grown."""
        compacted_sizes = self._table.progress()
        for run in storage.list_names(self.spark, self._journals):
            size = storage.get_folder_size(self.spark, f"{self._journals}/{run}")
            if size > compacted_sizes.get(run, 0):
                with suppress(
                    FileExistsError
                ):  # A concurrent run has already compacted these journals.
                    self._compact(f"{self._journals}/{run}", **{run: size})

    @contextmanager
    def run(self) -> Iterator[TaskFolder]:
        """Yield the journal directory for a new run, then compact and delete it unless the block raises."""
        run_folder = storage.OwnFolder(self.spark, "run", self._journals)
        storage.create_file_atomically(self.spark, f"{run_folder.path}/_started", b"")
        if not (task_folder := TaskFolder.of(self.spark, run_folder.path)):
            raise OSError(
                f"Tasks cannot write to {self.folder}; choose a storage that pyarrow reaches"
            )
        yield task_folder
        if storage.list_names(self.spark, run_folder.path):
            self._compact(run_folder.path)
        run_folder.remove()

    def _compact(self, run_folder: str, **progress: int) -> None:
        # Recovery can ignore missing files: an active run deletes its chunks only after they are in the table.
        calls = read_if_present(
            self.spark, run_folder, CALL_LOG_SCHEMA, ignoreMissingFiles=bool(progress)
        )
        self._table.upsert_batch(_deduplicate_calls(calls), **progress)

    @property
    def _journals(self) -> str:
        return f"{self.folder}/journals"

    @cached_property
    def _table(self) -> StoredTable:
        return StoredTable(
            self.spark, self.folder, CALL_LOG_SCHEMA, "request_id", _deduplicate_calls
        )


class CallLogWriter:
    """A buffered writer for one task's calls. Flushes after `chunk_calls` calls or `chunk_seconds` seconds."""

    def __init__(self, run: TaskFolder, chunk_calls: int, chunk_seconds: float):
        self._run = run
        self._shard = f"task-{TaskContext.get().partitionId()}"
        self._chunk_calls = chunk_calls
        self._chunk_seconds = chunk_seconds
        self._waiting = []
        self._stored_at = time.monotonic()
        self._lock = Lock()

    def made_already(self) -> set[str]:
        """Return the request IDs logged by earlier attempts of this task, such as before an executor was lost."""
        request_ids = set()
        for path, entry in self._run.entries(self._shard).items():
            if not entry.base_name.startswith("_"):
                with self._run.open(path) as chunk:
                    request_ids.update(
                        pq.ParquetFile(chunk).read(["request_id"]).column(0).to_pylist()
                    )
        return request_ids

    def add(self, request_id: str, reply: str | None, error: str | None) -> None:
        """Record a call. This method is thread-safe."""
        with self._lock:
            self._waiting.append((request_id, reply, error))
            if (
                len(self._waiting) >= self._chunk_calls
                or time.monotonic() - self._stored_at >= self._chunk_seconds
            ):
                self.store()

    def store(self) -> None:
        """Flush the buffered calls to a single Parquet file."""
        if self._waiting:
            columns = [pa.array(values, pa.string()) for values in zip(*self._waiting)]
            columns.append(pa.repeat(datetime.now(timezone.utc), len(self._waiting)))
            pq.write_table(
                pa.table(columns, CALL_LOG_SCHEMA.names),
                sink := pa.BufferOutputStream(),
            )
            self._run.create(f"{self._shard}/{uuid4().hex}.parquet", sink.getvalue())
        self._waiting, self._stored_at = [], time.monotonic()


def _deduplicate_calls(calls: DataFrame) -> DataFrame:
    return first_per_key(
        calls,
        ["request_id"],
        [all_not_null("error"), -unix_micros("called_at"), "reply"],
    )
