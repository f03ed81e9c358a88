"""Helpers for building small test tables. All accounts, posts and chat replies are synthetic."""

import json
import random
from collections.abc import Callable, Sequence
from datetime import datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from nichemap.functions.text import PROFILE_URL
from nichemap.sources.schemas import TABLE_SCHEMAS
from nichemap.taxonomy import LABELS

KEYCAP_ONE = "1\N{VARIATION SELECTOR-16}\N{COMBINING ENCLOSING KEYCAP}"
RUN_WEEK = {
    "feed": "main",
    "iso_year": 2025,
    "iso_week": 1,
    "load_dt": datetime(2025, 1, 1),
}

# Edge cases for text cleaning, splitting, sorting and CSV handling.
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\N{IDEOGRAPHIC SPACE}\x1f\x85",
    "NA",
    "null",
    "😀 ㅋㅋ",
    KEYCAP_ONE,
    f"{KEYCAP_ONE}2 TOP",
    '"',
    '""',
    'say "hi", then\nleave\\',
    "\r",
    "a\r\nb\rc\n",
    "#tag#꼬리표",
    "  padded  ",
    "H.T.T.P link HTTPS://a.example/b",
    "\N{ZERO WIDTH NO-BREAK SPACE}café\N{NO-BREAK SPACE}Ｗide",
    "\N{KELVIN SIGN}\N{LATIN CAPITAL LETTER I WITH DOT ABOVE}",
    "[SEP] [CLS] <|endoftext|> </s>",
]


def topic_word(label: str) -> str:
    """Return the token that predicts `label` in `make_topic_weights`."""
    return f"topic{LABELS.index(label)}"


def make_topic_weights(model_name: str = "fields") -> list[dict]:
    """Build model weight rows with one token per label."""
    return [
        {
            "model_nm": model_name,
            "token": topic_word(label),
            "label_idx": index,
            "weight_milli": 1000,
        }
        for index, label in enumerate(LABELS)
    ]


def make_arrow_table(table_name: str, rows: Sequence[dict]) -> pa.Table:
    """Build an Arrow table with the named table's schema. Columns omitted from a row are null."""
    return pa.Table.from_pylist(list(rows), to_arrow_schema(TABLE_SCHEMAS[table_name]))


def make_df(spark: SparkSession, table_name: str, rows: Sequence[dict]) -> DataFrame:
    """Return the result of `make_arrow_table` as a Spark DataFrame."""
    return spark.createDataFrame(
        make_arrow_table(table_name, rows), TABLE_SCHEMAS[table_name]
    )


def write_tables(output_dir: Path, **tables: Sequence[dict]) -> str:
    """Write every table in `TABLE_SCHEMAS` to `output_dir` as Parquet. Omitted tables are written empty."""
    output_dir.mkdir(exist_ok=True)
    for name in TABLE_SCHEMAS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


def evaluate_column_function(
    spark: SparkSession,
    function: Callable[[str], Column],
    values: Sequence,
    data_type: str = "string",
) -> list:
    """Apply a column function to each value and collect the results."""
    df = spark.createDataFrame([(value,) for value in values], f"value {data_type}")
    return [result for (result,) in df.select(function("value")).collect()]


def read_latest_report(output_dir: Path) -> dict:
    """Return the metrics from a job's latest report."""
    return json.loads(
        max((output_dir / "reports").glob("[0-9]*.json")).read_text(encoding="utf-8")
    )


def make_edge_case_rows(seed: int = 7) -> dict[str, list[dict]]:
    """Generate rows for every table, using low-cardinality values to force duplicates, ties and unmatched keys."""
    rng = random.Random(seed)
    choice = rng.choice
    words = ["밥", "여행", "cat", "Dog", "x1", "고양이cat"]
    bigint_ids = [None, 1, 2, 10, 9007199254740993]
    string_ids = [
        *(None if value is None else str(value) for value in bigint_ids),
        "1",
        "1",
        "01",
        " 1",
        "1 ",
        "abc",
        "3",
        "5",
    ]
    handles = [None, "", "ann", "Ann", "bo", "bo ", "\N{FULLWIDTH TILDE}", "😀"]
    post_ids = [None, *(f"m{i}" for i in range(40))]
    labels = [None, "", " ", "기타", "패션 ", "IT", "게임", "셀럽", "일상", "푸드"]
    replies = [
        None,
        "",
        "@",
        " 푸드 @@IT",
        "'여행/관광'",
        "IT",
        "N/A",
        "음악골프@패션",
        "부동산",
        "죄송하지만 패션",
        "캠핑\n",
    ]
    timestamps = [
        datetime(2024, 12, 29, 23, 59, 59, 999999),
        datetime(2024, 12, 30),
        datetime(2025, 3, 10, 1, 2, 3, 4),
    ]

    def make_text() -> str | None:
        if rng.random() < 0.35:
            return choice(EDGE_CASE_TEXTS)
        return " ".join(rng.choices(words, k=choice([1, 1, 2, 3, 4, 5, 130, 520])))

    def make_load_metadata() -> dict:
        year, week = choice([(2024, 52), (2025, 1), (2025, 1), (2025, 10)])
        feed = choice(["main", "main", "external", "external_2"])
        return {
            "feed": feed,
            "iso_year": year,
            "iso_week": week,
            "load_dt": choice(timestamps),
        }

    def make_profile(account_id: object) -> dict:
        return {
            "acnt_id": account_id,
            "acnt_nm": choice(handles),
            "acnt_conn_yn": choice([None, "N", "n", "Y"]),
            "acnt_sub_nm": make_text(),
            "intro_txt": make_text(),
            "follower_cnt": choice([None, -1, 0, 5]),
        }

    def make_post(account_id: object) -> dict:
        posted_at = choice([None, datetime(1970, 1, 1), *timestamps])
        return {
            "acnt_id": account_id,
            "media_id": choice(post_ids),
            "media_cn": make_text(),
            "reg_dt": posted_at,
        }

    def add_duplicates(rows: list[dict]) -> list[dict]:
        return rows + rng.choices(rows, k=len(rows) // 4)

    def make_reviewed_row(row_id: int) -> dict:
        return {
            "row_id": row_id,
            "acnt_id": choice([None, "", "1"]),
            "acnt_nm": choice([None, "ann"]),
            "acnt_sub_nm_cleaned": make_text(),
            "intro_txt_cleaned": make_text(),
            "media_cn_cleaned": make_text(),
            "label_list": choice(
                [None, [], rng.choices(labels + replies + EDGE_CASE_TEXTS, k=3)]
            ),
            "revised_label": choice(labels),
        }

    def make_spell_checked_row(row_id: int) -> dict:
        label_id = choice([None, -1, 26, 0, 1, 1, 2, 25])
        return {
            "row_id": row_id,
            "media_cn_cleaned": make_text(),
            "label_id": label_id,
            "spelled_checked_text": make_text(),
        }

    def make_chat_reply(call_id: int) -> dict:
        if call_id % 4:
            return {
                "call_id": call_id,
                "task": "label",
                "media_id": choice(post_ids[:30]),
                "reply": choice(replies),
            }
        reply = choice(
            [None, " \n", "- a\n\n-\n\t- b \r\n1. c\n - -d\n- a\n", "\t- first"]
        )
        return {
            "call_id": call_id,
            "task": "augment",
            "asked_label": choice(labels),
            "reply": reply,
        }

    raw_handles = [
        *handles,
        " ",
        "-",
        "/",
        f"{PROFILE_URL}ann/",
        f"{PROFILE_URL}bo?x=1",
    ]
    user_ids = [None, "a", "A", "a ", "b"]
    # Single-post accounts often get no category vote, a case that accounts with many posts never cover.
    single_post_accounts = [
        make_load_metadata() | {"acnt_id": f"quiet{i}"} for i in range(80)
    ]
    profiles = [
        make_profile(choice(string_ids[:-1])) | make_load_metadata() for _ in range(110)
    ]
    profiles += [
        make_profile(None) | account
        for account in single_post_accounts
        for _ in range(choice([0, 1, 2, 3, 4]))
    ]
    posts = [make_post(choice(string_ids)) | make_load_metadata() for _ in range(400)]
    posts += [
        make_post(None) | account | {"media_cn": choice([make_text(), "😀"])}
        for account in single_post_accounts
    ]
    return {
        "weekly_profiles": add_duplicates(profiles),
        "weekly_posts": add_duplicates(posts),
        "connected_profiles": add_duplicates(
            [make_profile(choice(bigint_ids)) for _ in range(6)]
        ),
        "connected_posts": add_duplicates(
            [make_post(choice([*bigint_ids, 77])) for _ in range(60)]
        ),
        "members": [
            {
                "uid": uid,
                "user_id": choice(user_ids),
                "add1": choice(raw_handles),
                "add1_connected": choice([None, "y", "Y", "n"]),
            }
            for uid in rng.sample(range(40), 30)
        ],
        "seller_stats": [
            {"user_id": choice(user_ids[:-1]), "member_uid": choice([None, 0, 1, 2])}
            for _ in range(20)
        ],
        "account_categories": [
            {
                "acnt_id": account_id,
                "acnt_nm": "old",
                "main_category": "패션",
                "top_3_category": "패션",
                "member_uid": 9,
            }
            for account_id in ("1", "01", "5", "gone")
        ],
        "chat_replies": [
            make_chat_reply(call_id) for call_id in rng.sample(range(200), 120)
        ],
        "label_overrides": [
            {
                "edit_id": edit_id,
                "media_id": choice(post_ids),
                "revised_label": choice(labels),
            }
            for edit_id in rng.sample(range(60), 40)
        ],
        "reviewed_labels": [
            make_reviewed_row(row_id) for row_id in rng.sample(range(250), 200)
        ],
        "spell_checked": [
            make_spell_checked_row(row_id) for row_id in rng.sample(range(250), 200)
        ],
        "model_weights": [
            {
                "model_nm": model_name,
                "token": token,
                "label_idx": index,
                "weight_milli": choice([-100, 100, 200, 300]),
            }
            for model_name in ("fields", "text_a", "text_b")
            for token in (*words, "dog", "[CLS]", "[SEP]")
            for index in rng.sample([0, 1, 2, 19, 25], 3)
        ],
    }
