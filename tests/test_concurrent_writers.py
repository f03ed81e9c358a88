"""Tests for concurrent writers that run in separate threads and share only the table directory."""

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, replace
from functools import partial
from itertools import permutations
from threading import Barrier

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit
from nichemap.plans.weekly_sql import CATEGORIES_BY_FEED
from nichemap.sources.schemas import BIGINT, build_schema
from nichemap.sources.stored_table import PendingWrite, StoredTable
from nichemap.sources.versions import Version
from nichemap.sources.weekly import WeeklySource
from tests.comparing import assert_same_rows, run_sql

NUM_WRITERS = 4


def run_concurrently(writer_fn):
    with ThreadPoolExecutor(NUM_WRITERS) as pool:
        return list(pool.map(writer_fn, range(NUM_WRITERS)))


@pytest.fixture
def open_table(spark, tmp_path):
    return partial(
        StoredTable,
        spark,
        str(tmp_path / "table"),
        build_schema(id=BIGINT, value=BIGINT),
        "id",
    )


def make_constant_value_df(spark, ids: range, value: int):
    return spark.range(ids.start, ids.stop, numPartitions=1).withColumn(
        "value", lit(value)
    )


def add_values(rows):
    return rows.groupBy("id").agg(F.sum("value").alias("value"))


def test_each_version_is_published_by_exactly_one_writer(spark, tmp_path):
    barrier = Barrier(NUM_WRITERS, timeout=60)

    def publish_versions(writer_id):
        published = []
        for version in range(1, 61):
            barrier.wait()
            try:
                Version(spark, str(tmp_path), version - 1, {}).publish_next(
                    {"by": writer_id}
                )
            except FileExistsError:
                continue
            published.append((version, writer_id))
        return published

    acknowledged = sorted(
        commit
        for published in run_concurrently(publish_versions)
        for commit in published
    )
    assert acknowledged == [
        (version, Version.at(spark, str(tmp_path), version).content["by"])
        for version in range(1, 61)
    ]
    assert len(list((tmp_path / "versions").iterdir())) == 60


def test_overlapping_upserts_are_serializable(spark, open_table):
    key_ranges = [
        range(10 * writer_id, 10 * writer_id + 25) for writer_id in range(NUM_WRITERS)
    ]
    barrier = Barrier(NUM_WRITERS, timeout=60)

    def upsert(writer_id):
        write = open_table().begin_upsert(
            make_constant_value_df(spark, key_ranges[writer_id], writer_id)
        )
        barrier.wait()
        report = write.commit()
        return write.published, writer_id, report

    expected, expected_changes = {}, []
    for expected_version, (version, writer_id, report) in enumerate(
        sorted(run_concurrently(upsert)), 1
    ):
        actions = {
            key: "updated" if key in expected else "inserted"
            for key in key_ranges[writer_id]
        }
        expected_changes += [
            (key, version, expected.get(key), writer_id)
            for key in key_ranges[writer_id]
        ]
        expected |= dict.fromkeys(key_ranges[writer_id], writer_id)
        assert (version, dict(report.actions.collect())) == (expected_version, actions)
        assert sorted(open_table().read(version).collect()) == sorted(expected.items())
    for since in (0, 2):
        actual_changes = (
            open_table()
            .changes(since)
            .select("id", "version", "before.value", "after.value")
            .collect()
        )
        assert_same_rows(
            actual_changes, [change for change in expected_changes if change[1] > since]
        )


def test_batches_apply_exactly_once_during_compaction_and_version_expiry(
    spark, open_table
):
    table = open_table(add_values, keep_versions=8)

    def upsert_batches(writer_id):
        for batch_id in range(3):
            table.upsert_batch(
                make_constant_value_df(
                    spark, range(5), 4 ** (3 * writer_id + batch_id)
                ),
                **{f"writer {writer_id}": batch_id},
            )

    run_concurrently(upsert_batches)
    assert dict(table.read().collect()) == dict.fromkeys(
        range(5), sum(4**n for n in range(3 * NUM_WRITERS))
    )
    assert table.progress() == {
        f"writer {writer_id}": 2 for writer_id in range(NUM_WRITERS)
    }


def test_rejects_duplicate_batch_from_concurrent_writer(spark, open_table, monkeypatch):
    original_publish = PendingWrite.publish

    def publish_after_concurrent_commit(write, revise):
        monkeypatch.undo()
        open_table(add_values).upsert_batch(
            make_constant_value_df(spark, range(1), 1), last_batch=0
        )
        original_publish(write, revise)

    monkeypatch.setattr(PendingWrite, "publish", publish_after_concurrent_commit)
    with pytest.raises(FileExistsError, match="last_batch"):
        open_table(add_values).upsert_batch(
            make_constant_value_df(spark, range(1), 1), last_batch=0
        )
    assert open_table(add_values).read().collect() == [(0, 1)]


def test_table_is_created_once_and_uncommitted_upsert_does_not_block_writers(
    spark, open_table
):
    run_concurrently(
        lambda writer_id: open_table().create_if_absent(
            make_constant_value_df(spark, range(writer_id, writer_id + 1), writer_id)
        )
    )
    (initial_row,) = open_table().read().collect()

    open_table().begin_upsert(make_constant_value_df(spark, range(9), -1))
    write = open_table().begin_upsert(make_constant_value_df(spark, range(8, 9), 8))
    write.commit()
    with pytest.raises(RuntimeError, match="already"):
        write.commit()
    assert sorted(open_table().read().collect()) == [initial_row, (8, 8)]


def compute_serial_outcomes(data_dir, feeds):
    """Yield the expected table contents for each serial ordering of the feed runs."""
    _, rows = run_sql(data_dir, CATEGORIES_BY_FEED)
    for order in permutations(feeds):
        yield set(
            {
                row[0]: row
                for feed in (None, *order)
                for row in rows
                if row[-1] == feed
            }.values()
        )


@dataclass(frozen=True)
class FailingFeedSource:
    source: WeeklySource

    def read(self, week, feed, *args):
        if feed == "external":
            raise ConnectionError("unreachable")
        return self.source.read(week, feed, *args)
