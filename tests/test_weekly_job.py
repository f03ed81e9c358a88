"""Tests for the weekly job and the backfill, using accounts with hand-computed expected results."""

from dataclasses import replace
from datetime import date
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from nichemap import cli
from nichemap.functions.text import PROFILE_URL
from nichemap.plans import accounts
from nichemap.plans.inputs import AccountSources, load_supplied_model
from nichemap.sources.schemas import TABLE_SCHEMAS
from nichemap.sources.tables import TableFolder, read_table
from nichemap.sources.weekly import WeekFolders
from tests.comparing import assert_same_rows
from tests.tables import RUN_WEEK, make_topic_weights, topic_word, write_tables

RUN_DATE = date(2024, 12, 30)
PREVIOUS_WEEK = {"iso_year": 2024, "iso_week": 52}

EXPECTED = [
    ("four labels", "ann", "푸드", "푸드@패션@게임", 3, None),
    ("tie", "bo", "게임", "게임@패션", 0, "n"),
    ("two handles", "b", "뷰티", "뷰티@셀럽", 0, "n"),
    ("emoji posts", "ax", "일상", None, 0, "n"),
    ("no bio", "di", "일상", None, 0, "n"),
    ("no handle", None, "일상", None, 0, "n"),
    ("no profile", None, "일상", None, 0, "n"),
    ("9007199254740993", "connected", "IT", "IT", 5, "y"),
]


def make_profile(account_id, handle, bio="hello", **overrides):
    return (
        {
            "acnt_id": account_id,
            "acnt_nm": handle,
            "acnt_sub_nm": "name",
            "intro_txt": bio,
        }
        | RUN_WEEK
        | overrides
    )


def posts(account_id, *captions, **overrides):
    return [
        {"acnt_id": account_id, "media_cn": caption} | RUN_WEEK | overrides
        for caption in captions
    ]


def make_topic_posts(account_id, *labels, **overrides):
    return posts(account_id, *map(topic_word, labels), **overrides)


@pytest.fixture(scope="module")
def tables(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("weekly"),
        weekly_profiles=[
            make_profile("four labels", "ann"),
            make_profile("tie", "bo"),
            make_profile("two handles", "a", bio="😀"),
            *[make_profile("two handles", "b", bio=topic_word("뷰티"))] * 2,
            make_profile("two handles", "b", bio=topic_word("셀럽")),
            *[make_profile("two handles", "c", bio=topic_word("게임"))] * 5,
            make_profile("emoji posts", "cy"),
            make_profile("emoji posts", "ax", bio=""),
            make_profile("emoji posts", "cy", **PREVIOUS_WEEK),
            make_profile("no bio", "di", bio=None),
            make_profile("no handle", None),
            make_profile("no posts", "ed"),
        ],
        weekly_posts=[
            *make_topic_posts(
                "four labels", *["푸드"] * 4, *["패션"] * 3, *["게임"] * 2, "IT"
            ),
            *make_topic_posts("four labels", *["IT"] * 9, feed="external"),
            *make_topic_posts("tie", "패션", "게임"),
            *posts("two handles", "plain"),
            *posts("emoji posts", "😀", None),
            *make_topic_posts("emoji posts", "푸드", **PREVIOUS_WEEK),
            *make_topic_posts("only earlier", "푸드", **PREVIOUS_WEEK),
            *(
                post
                for account_id in ("no bio", "no handle", "no profile", None)
                for post in make_topic_posts(account_id, "푸드")
            ),
        ],
        connected_profiles=[make_profile(9007199254740993, "connected")],
        connected_posts=make_topic_posts(9007199254740993, "IT"),
        members=[
            {"uid": 4, "add1": "ann", "add1_connected": "y"},
            {"uid": 3, "add1": "ann"},
            {"uid": 2, "add1": f"{PROFILE_URL}bo", "add1_connected": "y"},
            {"uid": 1, "add1_connected": "y"},
            {"uid": 5, "add1": "connected", "add1_connected": "y"},
        ],
        model_weights=make_topic_weights(),
    )


@pytest.fixture(scope="module")
def sources(spark, tables, tmp_path_factory):
    weekly_sources = []
    for table_name in ("weekly_profiles", "weekly_posts"):
        weekly_sources.append(
            WeekFolders(
                spark,
                str(tmp_path_factory.mktemp(table_name)),
                TABLE_SCHEMAS[table_name],
            )
        )
        weekly_sources[-1].append(read_table(spark, tables, table_name), "all")
    # Add a deliberately corrupt Parquet file.
    Path(weekly_sources[1].root, "main/year=2025/week=1/broken.parquet").write_bytes(
        b"just words"
    )
    return AccountSources(*weekly_sources, TableFolder(spark, tables))


@pytest.fixture(scope="module")
def model(spark, tables):
    return load_supplied_model(spark, tables)


def test_fallback_accounts_include_reason(spark, tables):
    assert {
        row.acnt_id: row.reason
        for row in accounts.fallback_accounts(spark, tables).collect()
    } == {
        "no profile": "no_profile",
        "no handle": "no_handle",
        "no bio": "empty_profile",
        "emoji posts": "empty_captions",
    }


def assert_backfilled(target):
    previous_week_row = ("only earlier", None, "일상", None, 0, "n", 2024, 52)
    assert_same_rows(
        target.read().collect(),
        [previous_week_row, *((*row, 2025, 1) for row in EXPECTED)],
    )


def test_cli_passes_options_to_table_jobs(spark, tables, tmp_path):
    cli.main(
        [
            "top-k-per-account",
            tables,
            "--count",
            "4",
            "--save",
            str(tmp_path / "result"),
        ]
    )
    fourth_rank_df = spark.read.parquet(str(tmp_path / "result")).where(
        "label_rank = 4"
    )
    assert fourth_rank_df.select("acnt_id", "label").collect() == [
        ("four labels", "IT")
    ]
