"""Tests for chat client and spell corrector calls. All clients and responses are fakes."""

import os
import sys
import time
from dataclasses import dataclass, replace
from functools import partial
from pathlib import Path
from types import SimpleNamespace
from uuid import uuid4

import pytest
from py4j.protocol import Py4JJavaError
from pyspark import TaskContext, cloudpickle
from pyspark.errors import PySparkException

from nichemap.operators.call_log import CallLog, CallLogWriter
from nichemap.operators.services import Pace, Service, call_service_cached
from nichemap.plans import enrichment
from nichemap.sources.task_files import TaskFolder
from nichemap.taxonomy import LABELS, RARE_LABELS
from tests.comparing import assert_same_rows
from tests.tables import RUN_WEEK, read_latest_report, write_tables

cloudpickle.register_pickle_by_value(sys.modules[__name__])


@dataclass(frozen=True)
class CountingClient:
    """Fake chat client that records each call in a file, since calls run in separate worker processes."""

    folder: Path
    fails_for: str = "nothing"
    reply: str = " 푸드@일상\n"
    configured: bool = True
    name: str = "counting"

    def check(self):
        if not self.configured:
            raise RuntimeError("not configured")

    def complete(self, prompt, temperature):
        (self.folder / uuid4().hex).write_text(str(temperature))
        if self.fails_for in prompt:
            raise TimeoutError("too slow")
        return self.reply

    def temperatures(self):
        return [float(path.read_text()) for path in self.folder.iterdir()]


@pytest.fixture
def client(tmp_path):
    (tmp_path / "calls").mkdir()
    return CountingClient(tmp_path / "calls")


@pytest.mark.usefixtures("no_broadcasts")
def test_responses_are_cached_and_only_failures_are_retried(spark, tmp_path, client):
    captions = ["rice", "RICE!", "rice", "slow", None]
    tables = write_tables(
        tmp_path / "tables",
        weekly_posts=[{"media_cn": text} | RUN_WEEK for text in captions],
    )
    log_dir = str(tmp_path / "log")

    def run_labelling(chat_client):
        labelled_df = enrichment.label_candidates(
            spark, tables, chat_client, log_dir, pace=Pace(threads=2)
        )
        return labelled_df.drop("media_id").collect()

    successful_rows = [("rice", "푸드@일상", False), ("RICE!", "푸드@일상", False)]
    assert_same_rows(
        run_labelling(replace(client, fails_for="slow")),
        [*successful_rows, ("slow", "Unknown", True)],
    )
    assert client.temperatures() == [0, 0]
    assert {row.error for row in CallLog(spark, log_dir).outcomes().collect()} == {
        None,
        "TimeoutError: too slow",
    }

    for _ in range(2):
        assert_same_rows(
            run_labelling(client), [*successful_rows, ("slow", "푸드@일상", False)]
        )
        assert len(client.temperatures()) == 3

    run_labelling(replace(client, name="another model"))
    assert len(client.temperatures()) == 5


@pytest.mark.parametrize(
    "job", [enrichment.label_candidates, enrichment.augment_short_classes]
)
def test_unconfigured_client_fails_before_reading_input(spark, tmp_path, client, job):
    with pytest.raises(RuntimeError, match="not configured"):
        job(
            spark,
            str(tmp_path / "absent"),
            replace(client, configured=False),
            str(tmp_path / "log"),
        )


@dataclass(frozen=True)
class CrashingClient(CountingClient):
    """Fake client that aborts its task after 450 calls, with an interrupt or a hard exit simulating node loss."""

    killed: bool = False

    def complete(self, prompt, temperature):
        if len(os.listdir(self.folder)) == 450:
            if self.killed:
                os._exit(1)
            raise KeyboardInterrupt
        return super().complete(prompt, temperature)


@pytest.mark.parametrize(("killed", "paid_twice"), [(False, 0), (True, 50)])
def test_logged_responses_are_reused_after_task_crash(
    spark, tmp_path, client, killed, paid_twice
):
    tables = write_tables(
        tmp_path / "tables",
        weekly_posts=[{"media_cn": str(n)} | RUN_WEEK for n in range(600)],
    )
    run_labelling = partial(
        enrichment.label_candidates,
        spark,
        tables,
        log_dir=str(tmp_path / "log"),
        pace=Pace(tasks=1),
    )
    with pytest.raises((Py4JJavaError, PySparkException)):
        run_labelling(CrashingClient(client.folder, killed=killed))
    assert [row.chat_labels for row in run_labelling(client).collect()] == [
        "푸드@일상"
    ] * 600

    # The failed run's chunks remain on disk. Corrupt them to verify that later runs never read them.
    chunks = list(tmp_path.glob("log/journals/*/task-0/*.parquet"))
    for chunk in chunks:
        chunk.write_bytes(b"just words")
    assert chunks and run_labelling(client).where("NOT failed").count() == 600
    assert len(client.temperatures()) == 600 + paid_twice


def test_call_log_is_compacted_across_runs(spark, tmp_path):
    service = Service("upper case", str.upper, Pace(tasks=4, chunk_calls=1))
    for run in range(1, 6):
        requests_df = spark.range(40 * run).selectExpr("concat('a', id) AS text")
        assert (
            call_service_cached(requests_df, "text", service, str(tmp_path))
            .where("reply = upper(text)")
            .count()
            == 40 * run
        )
    outcomes_df = CallLog(spark, str(tmp_path)).outcomes()
    assert outcomes_df.count() == 200 and len(outcomes_df.inputFiles()) == 2
    assert not list((tmp_path / "journals").iterdir())


def test_retried_task_lists_only_its_own_call_log(spark, tmp_path, monkeypatch):
    def make_log_writer(partition_id):
        monkeypatch.setattr(
            TaskContext,
            "get",
            lambda: SimpleNamespace(partitionId=lambda: partition_id),
        )
        return CallLogWriter(
            TaskFolder.of(spark, str(tmp_path)), chunk_calls=1, chunk_seconds=10
        )

    for partition_id in (1, 11, 2):
        make_log_writer(partition_id).add(f"request {partition_id}", "reply", None)
    listed_paths = []
    original_entries = TaskFolder.entries
    monkeypatch.setattr(
        TaskFolder,
        "entries",
        lambda folder, path: listed_paths.append(path)
        or original_entries(folder, path),
    )
    assert (make_log_writer(1).made_already(), make_log_writer(3).made_already()) == (
        {"request 1"},
        set(),
    )
    assert listed_paths == ["task-1", "task-3"]


def test_corrections_are_cached_per_corrector_version(spark, tmp_path):
    tables = write_tables(
        tmp_path / "tables", reviewed_labels=[{"row_id": 1, "media_cn_cleaned": "teh"}]
    )
    dictionary_path = tmp_path / "dictionary"
    job_dirs = (str(tmp_path / "log"), str(tmp_path / "output"))

    def run_correction(correction, version):
        dictionary_path.write_text(correction)
        corrected_df = enrichment.correct_captions(
            spark, tables, lambda _: dictionary_path.read_text(), *job_dirs, version
        )
        return corrected_df.first().spelled_checked_text

    assert [run_correction("the", None), run_correction("ten", None)] == ["the", "ten"]
    assert [
        run_correction("tea", "v1"),
        run_correction("unasked", "v1"),
        run_correction("tech", "v2"),
    ] == ["tea", "tea", "tech"]


def test_calls_respect_concurrency_limit(spark, tmp_path):
    running_dir = tmp_path / "running"
    running_dir.mkdir()

    def count_running_calls(text):
        (running_dir / text).touch()
        time.sleep(0.05)
        count = len(list(running_dir.iterdir()))
        (running_dir / text).unlink()
        return str(count)

    requests_df = spark.range(30).selectExpr("cast(id AS string) AS text")
    service = Service("counter", count_running_calls, Pace(tasks=2))
    responses = [
        row.reply
        for row in call_service_cached(
            requests_df, "text", service, str(tmp_path / "log")
        ).collect()
    ]
    assert len(responses) == 30 and set(responses) <= {"1", "2"}


def test_augments_only_underrepresented_classes_and_reports_failures(
    spark, tmp_path, client
):
    full_class_rows = [
        {"row_id": row_id, "revised_label": "IT"} for row_id in range(500)
    ]
    tables = write_tables(tmp_path / "tables", reviewed_labels=full_class_rows)
    chat_client = replace(client, fails_for="셀럽", reply="- one\n\n- two\n")
    generated_df = enrichment.augment_short_classes(
        spark, tables, chat_client, str(tmp_path / "log"), str(tmp_path / "output")
    )

    augmented_labels = set(RARE_LABELS) - {"IT", "셀럽"}
    expected = [
        (label, *line, LABELS.index(label))
        for label in augmented_labels
        for line in [(1, "one"), (2, "two")]
    ]
    assert_same_rows(generated_df.collect(), expected)
    assert client.temperatures() == [0.7] * (len(RARE_LABELS) - 1)
    assert read_latest_report(tmp_path / "output") == {
        "failed_classes": {"셀럽": "TimeoutError: too slow"}
    }


def test_failed_correction_falls_back_to_original_caption(spark, tmp_path):
    captions = ["teh", "teh", "", "null", None, "silent"]
    reviewed_rows = [
        {"row_id": row_id, "media_cn_cleaned": text}
        for row_id, text in enumerate(captions)
    ]
    tables = write_tables(tmp_path / "tables", reviewed_labels=reviewed_rows)

    def fake_corrector(text):
        return None if text == "silent" else text.replace("teh", "the")

    corrected_df = enrichment.correct_captions(
        spark, tables, fake_corrector, str(tmp_path / "log"), str(tmp_path / "output")
    )
    assert [row[2:] for row in sorted(corrected_df.collect())] == [
        ("the", False),
        ("the", False),
        ("", False),
        ("null", False),
        (None, True),
        ("silent", True),
    ]
    output_df = spark.read.parquet(str(tmp_path / "output/spell_checked.parquet"))
    assert sorted(
        row.error.split(":")[0] for row in output_df.collect() if row.error
    ) == ["AttributeError", "Not text"]

    rerun_df = enrichment.correct_captions(
        spark, tables, str.upper, str(tmp_path / "log"), str(tmp_path / "output")
    )
    assert min(rerun_df.collect()).spelled_checked_text == "TEH"
