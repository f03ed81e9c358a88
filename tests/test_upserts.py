"""Tests for upserts into a file-based table and a database (embedded Derby), and for database reads."""

from dataclasses import replace
from statistics import median

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, lit, raise_error, when
from nichemap.sources.schemas import ACCOUNT_CATEGORIES
from nichemap.sources.stored_table import StoredTable
from nichemap.sources.versions import Version
from tests.comparing import assert_same_rows

RETAINED_ROW = ("01", "kept", "패션", "패션", 1, "y")
STALE_ROW = ("1", "old", "패션", "패션@뷰티", 2, "y")
UNCHANGED_ROW = ("2", "same", "푸드", "푸드", 0, "n")
FALLBACK_ROW = ("1", None, "일상", None, 0, None)
NEW_ROW = (" 1", "it's 😀 ", "게임", "", 3, "n")
BEFORE = [RETAINED_ROW, STALE_ROW, UNCHANGED_ROW]
INCOMING = [FALLBACK_ROW, UNCHANGED_ROW, NEW_ROW]
AFTER = [RETAINED_ROW, FALLBACK_ROW, UNCHANGED_ROW, NEW_ROW]


def make_categories_df(spark, rows):
    return spark.createDataFrame(rows, ACCOUNT_CATEGORIES)


@pytest.fixture
def in_folder(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path / "table"), ACCOUNT_CATEGORIES, "acnt_id")
    table.create_if_absent(make_categories_df(spark, BEFORE))
    return table


@pytest.fixture(params=["in_folder", "in_database"])
def target(request):
    return request.getfixturevalue(request.param)


def test_failed_or_interrupted_upsert_leaves_table_unchanged(
    spark, in_folder, monkeypatch
):
    failing_col = when(col("acnt_id") == "2", raise_error(lit("lost"))).otherwise(
        col("acnt_nm")
    )
    with pytest.raises(PySparkException):
        in_folder.upsert(
            make_categories_df(spark, INCOMING).withColumn("acnt_nm", failing_col)
        )

    def raise_interrupt(*_):
        raise KeyboardInterrupt

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(Version, "publish_next", raise_interrupt)
        in_folder.upsert(make_categories_df(spark, INCOMING))

    snapshot_df = in_folder.read()
    in_folder.upsert(make_categories_df(spark, INCOMING))
    in_folder.create_if_absent(make_categories_df(spark, BEFORE))
    assert_same_rows(snapshot_df.collect(), BEFORE)
    assert_same_rows(in_folder.read().collect(), AFTER)


def test_second_concurrent_writer_fails(spark, tmp_path):
    first, second = (Version.latest(spark, str(tmp_path)) for _ in range(2))
    first.publish_next({"by": "first"})
    with pytest.raises(FileExistsError):
        second.publish_next({"by": "second"})
    assert Version.latest(spark, str(tmp_path)).content == {"by": "first"}


def test_batch_upsert_bounds_write_amplification_and_expires_only_own_files(
    spark, in_folder, tmp_path
):
    def get_file_sizes():
        return {
            path: path.stat().st_size
            for path in tmp_path.glob("table/data/*/*.parquet")
        }

    table = replace(in_folder, keep_versions=2)
    previous_run_files = get_file_sizes()
    bytes_written = []
    for batch_id in range(20):
        batch_df = spark.range(
            batch_id * 900, batch_id * 900 + 1000, numPartitions=1
        ).selectExpr(
            "concat('new ', id)",
            "sha(string(id))",
            f"'batch {batch_id}'",
            "null",
            "id",
            "'n'",
        )
        existing_files = get_file_sizes()
        table.upsert_batch(
            batch_df.toDF(*ACCOUNT_CATEGORIES.names), last_batch=batch_id
        )
        bytes_written.append(
            sum(
                size
                for path, size in get_file_sizes().items()
                if path not in existing_files
            )
        )
        assert len(Version.latest(spark, table.root).content["parts"]) <= 6

    assert (
        median(bytes_written[10:]) < 1.2 * bytes_written[0]
        and sum(bytes_written) < 4 * 20 * bytes_written[0]
    )
    assert (
        sum(get_file_sizes().values()) < 0.8 * sum(bytes_written)
        and previous_run_files.keys() <= get_file_sizes().keys()
    )
    expected_counts = {f"batch {batch_id}": 900 for batch_id in range(19)} | {
        "batch 19": 1000,
        "패션": 2,
        "푸드": 1,
    }
    assert (
        dict(table.read().groupBy("main_category").count().collect()) == expected_counts
    )
    assert table.progress() == {"last_batch": 19}
