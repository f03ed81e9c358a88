"""Join posts to their account's name and bio, and classify the resulting pairs."""

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import asc_nulls_last, col, row_number

from nichemap.functions.columns import all_not_null
from nichemap.functions.text import clean_text, is_nonempty_after_cleaning
from nichemap.models.classifier import Classifier
from nichemap.operators.partitioning import SkewReference, many_to_many_join
from nichemap.operators.prediction import with_prediction
from nichemap.sources.schemas import BIO, CAPTION, FOLDER, NAME

# Join keys that match a post to its account's profile rows from the same collection partition.
PARTITION_ACCOUNT_KEYS = (*FOLDER, "acnt_id")


def has_profile_text() -> Column:
    """Return whether a profile's name and bio are both non-empty after cleaning."""
    return is_nonempty_after_cleaning("acnt_sub_nm") & is_nonempty_after_cleaning(
        "intro_txt"
    )


def cleaned_profile_text() -> dict[str, Column]:
    """Return expressions for the cleaned name and bio, keyed by output column name."""
    return {NAME: clean_text("acnt_sub_nm"), BIO: clean_text("intro_txt")}


def select_valid_profiles(profiles: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Select `columns` plus the cleaned name and bio, dropping profiles where either text is empty."""
    return (
        profiles.where(has_profile_text())
        .withColumns(cleaned_profile_text())
        .select(*columns, NAME, BIO)
    )


def select_valid_posts(
    posts: DataFrame, keys: Sequence[str], carried: Sequence[str] = ()
) -> DataFrame:
    """Select `keys`, `carried`, `media_id` and the cleaned caption, dropping posts with null keys or empty captions."""
    valid_posts = posts.where(
        all_not_null(*keys) & is_nonempty_after_cleaning("media_cn")
    )
    return valid_posts.select(
        *keys, *carried, "media_id", clean_text("media_cn").alias(CAPTION)
    )


def join_posts(
    cleaned_profiles: DataFrame,
    posts: DataFrame,
    keys: Sequence[str],
    carried: Sequence[str] = (),
    profile_skew_reference: SkewReference = None,
) -> DataFrame:
    """Inner join cleaned profiles to the output of `select_valid_posts` on `keys`."""
    captions = select_valid_posts(posts, keys, carried)
    return many_to_many_join(
        captions,
        cleaned_profiles,
        keys,
        like=posts,
        partners_like=profile_skew_reference,
    )


def build_profile_post_pairs(
    profiles: DataFrame,
    posts: DataFrame,
    keys: Sequence[str] = PARTITION_ACCOUNT_KEYS,
    carried: Sequence[str] = (),
) -> DataFrame:
    """Return the profile-post pairs whose cleaned name, bio and caption are all non-empty. Duplicates are preserved.

    Profiles are cleaned before the join to avoid repeating the work for every post.
    """
    return join_posts(
        select_valid_profiles(profiles, [*keys, "acnt_nm"]),
        posts,
        keys,
        carried,
        profiles,
    )


def classify_pairs(pairs: DataFrame, model: Classifier) -> DataFrame:
    """Score each pair, adding the model's logits and the columns from `with_prediction`."""
    return with_prediction(
        model.score(pairs, model.settings.model_input(NAME, BIO, CAPTION)), model.labels
    )


def get_first_pairs(profiles: DataFrame, posts: DataFrame, limit: int) -> DataFrame:
    """Return the first `limit` pairs ordered by partition, account, post ID and texts, with a 1-based `trial_no`.

    Only the first `limit` partition-account keys that have a pair can contribute. These keys are collected
    first and pushed down as a scan filter, which avoids cleaning or shuffling other accounts' texts.
    For each key, only the first `limit` posts and the first `limit` profile rows are joined.
    """
    post_keys = (
        posts.where(is_nonempty_after_cleaning("media_cn"))
        .select(*PARTITION_ACCOUNT_KEYS)
        .distinct()
    )
    profile_keys = (
        profiles.where(has_profile_text()).select(*PARTITION_ACCOUNT_KEYS).distinct()
    )
    first_keys = (
        post_keys.join(profile_keys, list(PARTITION_ACCOUNT_KEYS))
        .orderBy(*PARTITION_ACCOUNT_KEYS)
        .take(limit)
    )
    key_filter = reduce(
        and_,
        (
            col(key).isin(*{row[key] for row in first_keys})
            for key in PARTITION_ACCOUNT_KEYS
        ),
    )

    def limit_per_account(df: DataFrame, *order_by: str) -> DataFrame:
        rank = row_number().over(
            Window.partitionBy(*PARTITION_ACCOUNT_KEYS).orderBy(
                *map(asc_nulls_last, order_by)
            )
        )
        return df.withColumn("place", rank).where(col("place") <= limit).drop("place")

    captions = limit_per_account(
        select_valid_posts(posts.where(key_filter), PARTITION_ACCOUNT_KEYS),
        "media_id",
        CAPTION,
    )
    profile_texts = limit_per_account(
        select_valid_profiles(profiles.where(key_filter), PARTITION_ACCOUNT_KEYS),
        NAME,
        BIO,
    )
    sort_cols = [
        asc_nulls_last(name)
        for name in (*PARTITION_ACCOUNT_KEYS, "media_id", NAME, BIO, CAPTION)
    ]
    first_pairs = (
        captions.join(profile_texts, list(PARTITION_ACCOUNT_KEYS))
        .orderBy(*sort_cols)
        .limit(limit)
    )
    # An unpartitioned window is safe here because it processes at most `limit` rows.
    return first_pairs.withColumn(
        "trial_no", row_number().over(Window.orderBy(*sort_cols))
    )
