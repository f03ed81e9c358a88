"""Build labelled training data from raw posts: select candidates, attach labels, apply corrections and filter."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    length,
    lit,
    max_by,
    when,
)

from nichemap.functions.columns import all_not_null
from nichemap.functions.labels import (
    merge_labels,
    primary_label,
    replace_reject_with_fallback,
    repair_label,
    split_labels,
)
from nichemap.functions.text import clean_text, is_blank, or_empty
from nichemap.operators.pairing import cleaned_profile_text
from nichemap.operators.partitioning import lookup_join
from nichemap.operators.relational import first_per_key, add_row_number
from nichemap.sources.schemas import BIO, CAPTION, NAME
from nichemap.taxonomy import LABELS, NO_REPLY, REJECT_LABEL

MIN_CAPTION_LENGTH = 7


def select_candidates(profiles: DataFrame, posts: DataFrame) -> DataFrame:
    """Return one post per distinct raw caption, joined to one profile row, with name, bio and caption cleaned.

    Both sides are deduplicated before the join, so multiple profile rows per account cause no fan-out.
    """
    captioned_posts = posts.where(all_not_null("media_cn")).select(
        "media_cn", "media_id", "acnt_id"
    )
    unique_posts = first_per_key(captioned_posts, ["media_cn"], ["media_id", "acnt_id"])

    profile_cols = ["acnt_nm", "acnt_sub_nm", "intro_txt"]
    unique_profiles = first_per_key(
        profiles.select("acnt_id", *profile_cols), ["acnt_id"], profile_cols
    )
    cleaned_profiles = unique_profiles.withColumns(cleaned_profile_text()).select(
        "acnt_id", "acnt_nm", NAME, BIO
    )

    return (
        lookup_join(unique_posts, cleaned_profiles, ["acnt_id"], "left", like=posts)
        .fillna("", [NAME, BIO])
        .select(
            *captioned_posts.columns,
            "acnt_nm",
            NAME,
            BIO,
            clean_text("media_cn").alias(CAPTION)
        )
    )


def get_latest_replies(calls: DataFrame, key_col: str) -> DataFrame:
    """Return the `call_id` and `reply` of the latest successful call per key, or nulls if all calls failed."""
    successful_call_id = when(all_not_null("reply"), col("call_id"))
    return (
        calls.where(all_not_null(key_col))
        .groupBy(key_col)
        .agg(
            F.max(successful_call_id).alias("call_id"),
            max_by("reply", successful_call_id).alias("reply"),
        )
    )


def parse_replies(df: DataFrame, reply_col: Column | str = "reply") -> DataFrame:
    """Parse each reply into `label_list` and add its first entry as `label`."""
    return df.withColumn("label_list", split_labels(reply_col)).withColumn(
        "label", primary_label("label_list")
    )


def attach_chat_labels(
    posts: DataFrame,
    calls: DataFrame,
    keep: Sequence[str] = (),
    like: DataFrame | None = None,
) -> DataFrame:
    """Add `label_list`, `label` and the repaired `clean_label` from each post's latest reply.

    See `repair_label` for `keep` and `lookup_join` for `like`.
    """
    replies = get_latest_replies(calls, "media_id").drop("call_id")
    joined = lookup_join(posts, replies, ["media_id"], "left", like)
    parsed = parse_replies(joined, coalesce("reply", lit(NO_REPLY)))
    return parsed.select(
        *posts.columns,
        "label_list",
        "label",
        repair_label("label", keep).alias("clean_label")
    )


def _get_latest_corrections(overrides: DataFrame) -> DataFrame:
    valid_overrides = overrides.where(
        all_not_null("media_id") & ~is_blank("revised_label")
    )
    return valid_overrides.groupBy("media_id").agg(
        max_by("revised_label", "edit_id").alias("correction")
    )


def resolve_revised_labels(
    calls: DataFrame, overrides: DataFrame, keep: Sequence[str] = (), how: str = "left"
) -> DataFrame:
    """Return `auto_label`, `revised_label` and an `overridden` flag for each post in `calls`.

    `auto_label` is the repaired label from the latest reply. `revised_label` is the latest non-blank correction,
    falling back to `auto_label`. Set `how` to 'full' to include posts that have only a correction.
    """
    replies = get_latest_replies(calls, "media_id").join(
        _get_latest_corrections(overrides), "media_id", how
    )
    return (
        parse_replies(replies)
        .withColumn("auto_label", repair_label("label", keep))
        .select(
            "media_id",
            "auto_label",
            coalesce("correction", "auto_label").alias("revised_label"),
            all_not_null("correction").alias("overridden"),
        )
    )


def attach_revised_labels(
    posts: DataFrame,
    calls: DataFrame,
    overrides: DataFrame,
    keep: Sequence[str] = (),
    like: DataFrame | None = None,
) -> DataFrame:
    """Add each post's `revised_label`, defaulting to the reject label if it has no reply or correction.

    Replies and corrections are merged first, so the post texts are shuffled only once.
    """
    labels = resolve_revised_labels(calls, overrides, keep, "full").select(
        "media_id", "revised_label"
    )
    return lookup_join(posts, labels, ["media_id"], "left", like).fillna(
        {"revised_label": REJECT_LABEL}
    )


def deduplicate_examples(df: DataFrame, order_col: str) -> DataFrame:
    """Keep the first row by `order_col` per account, handle and cleaned caption; map rejects to the fallback label."""
    deduplicated = first_per_key(df, ["acnt_id", "acnt_nm", CAPTION], [order_col])
    return deduplicated.withColumn(
        "revised_label", replace_reject_with_fallback("revised_label")
    )


def exclusion_reason() -> Column:
    """Return why a row is excluded from training: 'blank' (bio and caption), 'short' (caption), or null if it isn't."""
    is_short = length(or_empty(CAPTION)) < MIN_CAPTION_LENGTH
    return when(is_blank(BIO) & is_blank(CAPTION), "blank").when(is_short, "short")


def count_trainable_rows(examples: DataFrame) -> DataFrame:
    """Count trainable (`row_count`) and excluded (`blank_rows`, `short_rows`) rows per label, including null."""
    reason = col("reason")
    return (
        examples.withColumn("reason", exclusion_reason())
        .groupBy("revised_label")
        .agg(
            count_if(reason.isNull()).alias("row_count"),
            count_if(reason == "blank").alias("blank_rows"),
            count_if(reason == "short").alias("short_rows"),
        )
    )


def assign_label_ids(counts: DataFrame) -> DataFrame:
    """Assign a `label_id` in code-point order to labels from `count_trainable_rows`, with trainable and dropped counts.

    Labels without trainable rows still get an ID, so the IDs in a corpus may have gaps.
    """
    dropped_count = (col("blank_rows") + col("short_rows")).alias("dropped_rows")
    labels = counts.where(all_not_null("revised_label")).select(
        "revised_label", "row_count", dropped_count
    )
    return _add_int_row_number(labels, ["revised_label"], "label_id")


def select_training_rows(examples: DataFrame, label_ids: DataFrame) -> DataFrame:
    """Return the trainable examples with their `label_id`. Null labels get a null ID."""
    trainable = examples.where(exclusion_reason().isNull())
    id_lookup = label_ids.select("revised_label", "label_id")
    return lookup_join(
        trainable, id_lookup, ["revised_label"], "left", examples
    ).select(*examples.columns, "label_id")


def build_label_histogram(df: DataFrame, label_col: str) -> DataFrame:
    """Count rows per non-null label, and add a 1-based `size_rank` and a 0-based `dense_id`."""
    counts = (
        df.where(all_not_null(label_col))
        .groupBy(label_col)
        .agg(count("*").alias("row_count"))
    )
    ranked = _add_int_row_number(
        counts, [desc("row_count"), label_col], "size_rank", start=1
    )
    return _add_int_row_number(ranked, [label_col], "dense_id")


def build_label_vocabulary(
    df: DataFrame, label_col: str, label_list_col: str
) -> DataFrame:
    """Return the distinct labels across both columns, numbered in sorted order, with their row counts."""
    labels = df.select(explode(merge_labels(label_col, label_list_col)).alias("label"))
    counts = labels.groupBy("label").agg(count("*").alias("row_count"))
    return add_row_number(counts, ["label"], "label_no").select(
        "label", "label_no", "row_count"
    )


def find_unknown_labels(calls: DataFrame) -> DataFrame:
    """Return repaired labels that are neither a category nor the reject label, with their call and post counts."""
    repaired = parse_replies(calls).withColumn("final_label", repair_label("label"))
    return (
        repaired.where(~col("final_label").isin(*LABELS, REJECT_LABEL))
        .groupBy("final_label")
        .agg(
            count("*").alias("calls"),
            count_distinct("media_id").alias("posts"),
            F.min("call_id").alias("first_call_id"),
        )
    )


def compute_chat_agreement(reviewed: DataFrame) -> DataFrame:
    """Compute each manually reviewed label's agreement rate with the chat model's repaired primary label."""
    labels = reviewed.where(all_not_null("revised_label")).select(
        replace_reject_with_fallback("revised_label").alias("revised_label"),
        replace_reject_with_fallback(repair_label(primary_label("label_list"))).alias(
            "chat_label"
        ),
    )
    counts = labels.groupBy("revised_label").agg(
        count("*").alias("row_count"),
        count_if(labels.chat_label == labels.revised_label).alias("agreed"),
    )
    return counts.withColumn("agreement", col("agreed") / col("row_count"))


def _add_int_row_number(
    df: DataFrame, order_by: Sequence[Column | str], output_col: str, start: int = 0
) -> DataFrame:
    return add_row_number(df, order_by, output_col, start).withColumn(
        output_col, col(output_col).cast("int")
    )
