"""Tests that each stream matches its batch SQL equivalent despite out-of-order data and a crash."""

from collections.abc import Callable
from typing import NamedTuple

import pyarrow.parquet as pq
import pytest

from nichemap import cli
from nichemap.streaming import accounts, accounts_sql, posts, posts_sql
from tests.comparing import assert_matches_sql
from tests.tables import (
    RUN_WEEK,
    make_arrow_table,
    make_topic_weights,
    topic_word,
    write_tables,
)


class StreamCase(NamedTuple):
    read: Callable
    sql: str


STREAMS = {
    "land": StreamCase(
        lambda spark, output_dir: posts.landed_posts_source(
            spark, output_dir
        ).read_all(),
        posts_sql.LANDED_POSTS,
    ),
    "classify": StreamCase(
        lambda spark, output_dir: posts.post_predictions_source(
            spark, output_dir
        ).read_all(),
        posts_sql.POST_PREDICTIONS,
    ),
    "dedup": StreamCase(
        lambda spark, output_dir: posts.first_versions_table(spark, output_dir).read(),
        posts_sql.FIRST_VERSIONS,
    ),
    "queue": StreamCase(posts.labelling_queue, posts_sql.LABELLING_QUEUE),
    "categories": StreamCase(
        lambda spark, output_dir: accounts.current_categories_table(spark, output_dir)
        .read()
        .drop("label_votes"),
        accounts_sql.CURRENT_CATEGORIES,
    ),
}


@pytest.mark.usefixtures("no_broadcasts")
@pytest.mark.parametrize("kind", STREAMS)
def test_stream_handles_late_data_and_batch_replay(spark, odd_dir, tmp_path, kind):
    input_dir = tmp_path / "inbox"
    output_dir = tmp_path / "output"
    input_dir.mkdir()
    # The latest week arrives first, and batch boundaries do not align with week boundaries.
    table = pq.read_table(f"{odd_dir}/weekly_posts.parquet")
    table = table.sort_by([("iso_year", "descending"), ("iso_week", "descending")])
    batch_size = len(table) // 3 + 1

    def ingest_batches(*batch_ids):
        for batch_id in batch_ids:
            pq.write_table(
                table.slice(batch_id * batch_size, batch_size),
                input_dir / f"{batch_id}.parquet",
            )
        path_args = [
            "--inbox",
            str(input_dir),
            "--output-dir",
            str(output_dir),
            "--tables",
            odd_dir,
        ]
        cli.main(["stream", kind, *path_args, "--files-per-batch", "1"])

    ingest_batches(0)
    # Delete the checkpoint commit so Spark treats the batch as interrupted after the write and replays it.
    for commit in (output_dir / "_checkpoint/commits").iterdir():
        commit.unlink()
    ingest_batches(1, 2)

    assert_matches_sql(
        STREAMS[kind].read(spark, str(output_dir)), odd_dir, STREAMS[kind].sql
    )
    if kind == "land":
        week_sql = f"""SELECT * EXCLUDE (feed, iso_year, iso_week) FROM ({posts_sql.LANDED_POSTS})
            WHERE feed = 'main' AND iso_year = 2025 AND iso_week = 1"""
        assert_matches_sql(
            spark.read.parquet(f"{output_dir}/main/year=2025/week=1"), odd_dir, week_sql
        )
    elif kind == "queue":
        assert_matches_sql(
            spark.read.parquet(str(output_dir)), odd_dir, posts_sql.LABELLING_QUEUE
        )


def test_account_switches_to_voting_profile_handle_on_first_vote(spark, tmp_path):
    account = {"acnt_id": "1", "acnt_sub_nm": "name"} | RUN_WEEK
    profiles = [
        account | {"acnt_nm": "lowest"},
        account | {"acnt_nm": "voting", "intro_txt": "bio"},
    ]
    tables = write_tables(
        tmp_path / "tables",
        weekly_profiles=profiles,
        model_weights=make_topic_weights(),
    )
    input_dir = str(tmp_path / "inbox")
    output_dir = str(tmp_path / "output")

    states = []
    for caption in ("😀", topic_word("푸드"), "😀"):
        pq.write_to_dataset(
            make_arrow_table("weekly_posts", [account | {"media_cn": caption}]),
            input_dir,
        )
        cli.main(
            [
                "stream",
                "categories",
                "--inbox",
                input_dir,
                "--output-dir",
                output_dir,
                "--tables",
                tables,
            ]
        )
        states += (
            accounts.current_categories_table(spark, output_dir)
            .read()
            .select("acnt_nm", "votes")
            .collect()
        )
    assert states == [("lowest", 0), ("voting", 1), ("voting", 1)]


@pytest.mark.parametrize("kind", ["dedup", "queue", "categories"])
def test_micro_batch_does_not_read_previous_output(spark, tmp_path, kind):
    tables = write_tables(tmp_path / "tables", model_weights=make_topic_weights())
    input_dir = str(tmp_path / "inbox")
    output_dir = tmp_path / "output"

    def ingest_posts(*keys):
        rows = [
            {"acnt_id": key, "media_id": key, "media_cn": key} | RUN_WEEK
            for key in keys
        ]
        pq.write_to_dataset(make_arrow_table("weekly_posts", rows), input_dir)
        cli.main(
            [
                "stream",
                kind,
                "--inbox",
                input_dir,
                "--output-dir",
                str(output_dir),
                "--tables",
                tables,
            ]
        )

    ingest_posts("a", "b")
    # Temporarily corrupt the existing output so the second batch fails if it reads these files.
    original_contents = {
        path: path.read_bytes() for path in output_dir.rglob("*.parquet")
    }
    for path, content in original_contents.items():
        path.write_bytes(bytes(len(content)))
    ingest_posts("b", "c")
    for path, content in original_contents.items():
        path.write_bytes(content)
    assert sorted(
        row[0] for row in STREAMS[kind].read(spark, str(output_dir)).collect()
    ) == ["a", "b", "c"]


@pytest.mark.parametrize("kind", STREAMS)
def test_output_is_empty_before_first_batch(spark, tmp_path, kind):
    assert STREAMS[kind].read(spark, str(tmp_path)).collect() == []
