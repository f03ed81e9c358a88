"""Cached calls to a slow or paid service, such as a chat model or spell checker, for a text column."""

from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import partial
from threading import Event
from typing import Protocol

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import any_value, array, col, lit, sha2, to_json

from nichemap.operators.call_log import CallLog, CallLogWriter
from nichemap.operators.partitioning import lookup_join
from nichemap.operators.relational import exclude_known_keys
from nichemap.sources.storage import materialize
from nichemap.sources.task_files import TaskFolder, run_tasks


class ChatClient(Protocol):
    """Client for a chat model. It is pickled and sent to the executors, so it should connect lazily."""

    name: str  # Identifies the model and its settings. Cached replies are reused only for the same name.

    def check(self) -> None:
        """Raise if the client is not configured, for example without credentials."""

    def complete(self, prompt: str, temperature: float) -> str:
        """Return the model's reply, or raise if the call fails."""


@dataclass(frozen=True)
class Pace:
    """Concurrency and flush settings for service calls.

    Calls run in `tasks` parallel tasks (by default, the cluster's parallelism) with `threads` threads each.
    A task flushes its replies whenever `chunk_calls` are buffered or `chunk_seconds` have elapsed, and when
    it exits for any reason. If a task is killed, at most one chunk of calls is repeated.
    """

    tasks: int | None = None
    threads: int = 1
    chunk_calls: int = 200
    chunk_seconds: float = 10.0


@dataclass(frozen=True)
class Service:
    """An expensive text-to-text function that should be called only once per distinct input.

    `name` must identify everything that affects the replies, such as the version and dictionary. Cached
    replies are reused only for the same name.
    """

    name: str
    call: Callable[[str | None], str]
    pace: Pace = Pace()

    @classmethod
    def of_chat(
        cls, client: ChatClient, temperature: float, pace: Pace = Pace()
    ) -> "Service":
        """A chat client at one temperature. Raises at once if the client is not configured."""
        client.check()
        return cls(
            f"{client.name} at {temperature}",
            partial(client.complete, temperature=temperature),
            pace,
        )


def call_service_cached(
    df: DataFrame, request_col: str, service: Service, log_dir: str
) -> DataFrame:
    """Call the service on `request_col` and add its `reply`, or the `error` it raised, to each row.

    Each distinct request is sent once, and every result is appended to the `CallLog` in `log_dir`. Later
    runs send only requests with no cached reply, so failed requests are retried. Calls are made eagerly,
    before this function returns.
    """
    spark = df.sparkSession
    cache_key = sha2(to_json(array(lit(service.name), request_col)), 256)
    keyed_df = materialize(df.withColumn("request_id", cache_key), "requests")
    requests_df = keyed_df.groupBy("request_id").agg(
        any_value(request_col).alias("request")
    )

    call_log = CallLog(spark, log_dir)
    call_log.recover()
    pending_df = exclude_known_keys(
        requests_df, call_log.outcomes().where(col("error").isNull()), "request_id"
    )
    partitioned_df = pending_df.repartition(
        service.pace.tasks or spark.sparkContext.defaultParallelism, "request_id"
    )
    with call_log.run() as journals:
        run_tasks(
            partitioned_df.mapInArrow(
                partial(_process_request_batches, service, journals), "done boolean"
            )
        )

    results_df = call_log.outcomes().drop("called_at")
    return lookup_join(keyed_df, results_df, ["request_id"], "left").select(
        *df.columns, "reply", "error"
    )


def _process_request_batches(
    service: Service, journals: TaskFolder, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    log_writer = CallLogWriter(
        journals, service.pace.chunk_calls, service.pace.chunk_seconds
    )
    stop_event = Event()
    logged_ids = log_writer.made_already()

    def process_requests(requests: Iterator[dict]) -> None:
        try:
            for request in requests:
                if stop_event.is_set():
                    return
                log_writer.add(
                    request["request_id"], *_try_call(service, request["request"])
                )
        except BaseException:
            stop_event.set()
            raise

    try:
        with ThreadPoolExecutor(service.pace.threads) as pool:
            for batch in batches:
                shared_queue = iter(
                    [
                        request
                        for request in batch.to_pylist()
                        if request["request_id"] not in logged_ids
                    ]
                )
                list(pool.map(process_requests, [shared_queue] * service.pace.threads))
    finally:
        log_writer.store()
    yield pa.record_batch({"done": [True]})


def _try_call(service: Service, request: str | None) -> tuple[str | None, str | None]:
    try:
        reply = service.call(request)
    except Exception as error:
        return None, f"{type(error).__name__}: {error}"
    return (
        (reply, None)
        if isinstance(reply, str)
        else (None, f"Not text: {type(reply).__name__}")
    )
