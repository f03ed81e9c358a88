"""Schema definitions for all input tables."""

from collections.abc import Iterable

from pyspark.sql.types import (
    ArrayType,
    DataType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
INT = IntegerType()
BIGINT = LongType()
TIME = TimestampNTZType()

# Partition columns of the weekly tables.
FOLDER = ("feed", "iso_year", "iso_week")

# The cleaned display name, bio and caption columns, used as input to models and prompts.
NAME = "acnt_sub_nm_cleaned"
BIO = "intro_txt_cleaned"
CAPTION = "media_cn_cleaned"

# Input files may omit other columns, but without any one of these every account would get the fallback category.
VOTING_COLUMNS = ("acnt_id", "acnt_nm", "acnt_sub_nm", "intro_txt", "media_cn")


def build_schema(**columns: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


WEEKLY_PROFILES = build_schema(
    acnt_id=TEXT,
    acnt_nm=TEXT,
    acnt_conn_yn=TEXT,
    acnt_sub_nm=TEXT,
    intro_txt=TEXT,
    follower_cnt=BIGINT,
    feed=TEXT,
    iso_year=INT,
    iso_week=INT,
    load_dt=TIME,
)
WEEKLY_POSTS = build_schema(
    acnt_id=TEXT,
    media_id=TEXT,
    media_type_nm=TEXT,
    reg_dt=TIME,
    media_cn=TEXT,
    acnt_conn_yn=TEXT,
    feed=TEXT,
    iso_year=INT,
    iso_week=INT,
    load_dt=TIME,
)
CONNECTED_PROFILES = build_schema(
    acnt_id=BIGINT,
    acnt_nm=TEXT,
    web_addr=TEXT,
    acnt_sub_nm=TEXT,
    intro_txt=TEXT,
    profile_photo_url_addr=TEXT,
    acnt_conn_yn=TEXT,
    category_nm=TEXT,
    follower_cnt=BIGINT,
    follow_cnt=BIGINT,
    media_cnt=BIGINT,
)
CONNECTED_POSTS = build_schema(
    acnt_id=BIGINT,
    media_id=TEXT,
    media_type_nm=TEXT,
    reels_feed_type_nm=TEXT,
    media_url_addr=TEXT,
    media_unq_url_addr=TEXT,
    tmnl_url_addr=TEXT,
    reg_dt=TIME,
    media_cn=TEXT,
    acnt_conn_yn=TEXT,
    feed_share_yn=TEXT,
    cmnt_actvtn_yn=TEXT,
)
MEMBERS = build_schema(uid=BIGINT, user_id=TEXT, add1=TEXT, add1_connected=TEXT)
SELLER_STATS = build_schema(user_id=TEXT, member_uid=BIGINT)
ACCOUNT_CATEGORIES = build_schema(
    acnt_id=TEXT,
    acnt_nm=TEXT,
    main_category=TEXT,
    top_3_category=TEXT,
    member_uid=BIGINT,
    is_connected=TEXT,
)
CHAT_REPLIES = build_schema(
    call_id=BIGINT,
    task=TEXT,
    media_id=TEXT,
    asked_label=TEXT,
    reply=TEXT,
    error_code=TEXT,
)
LABEL_OVERRIDES = build_schema(edit_id=BIGINT, media_id=TEXT, revised_label=TEXT)
REVIEWED_LABELS = build_schema(
    row_id=BIGINT,
    acnt_id=TEXT,
    acnt_nm=TEXT,
    acnt_sub_nm_cleaned=TEXT,
    intro_txt_cleaned=TEXT,
    media_cn_cleaned=TEXT,
    label_list=ArrayType(TEXT),
    revised_label=TEXT,
)
SPELL_CHECKED = build_schema(
    row_id=BIGINT, media_cn_cleaned=TEXT, label_id=INT, spelled_checked_text=TEXT
)
MODEL_WEIGHTS = build_schema(model_nm=TEXT, token=TEXT, label_idx=INT, weight_milli=INT)

TABLE_SCHEMAS = {
    "weekly_profiles": WEEKLY_PROFILES,
    "weekly_posts": WEEKLY_POSTS,
    "connected_profiles": CONNECTED_PROFILES,
    "connected_posts": CONNECTED_POSTS,
    "members": MEMBERS,
    "seller_stats": SELLER_STATS,
    "account_categories": ACCOUNT_CATEGORIES,
    "chat_replies": CHAT_REPLIES,
    "label_overrides": LABEL_OVERRIDES,
    "reviewed_labels": REVIEWED_LABELS,
    "spell_checked": SPELL_CHECKED,
    "model_weights": MODEL_WEIGHTS,
}


class MissingColumnsError(ValueError):
    """Raised when an input is missing columns declared in its schema."""


def require_columns(
    table_name: str, actual_columns: Iterable[str], required_columns: Iterable[str]
) -> None:
    """Raise `MissingColumnsError` if any required column is missing. Names are case-insensitive, as in Spark."""
    present = {name.lower() for name in actual_columns}
    missing = [name for name in required_columns if name.lower() not in present]
    if missing:
        raise MissingColumnsError(
            f"{table_name} lacks the columns {', '.join(missing)}"
        )
