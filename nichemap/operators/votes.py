"""Aggregate post classifications into account categories.

Each profile-post pair votes for its top label. An account's vote counts are stored in one row: the total in
`votes`, and one count per label in `label_votes`. Any number of posts can therefore be aggregated with a
single shuffle of small rows.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    bool_or,
    coalesce,
    col,
    count,
    get,
    lit,
    max_by,
    posexplode,
    sort_array,
    struct,
    when,
    zip_with,
)

from nichemap.functions.columns import all_not_null
from nichemap.functions.scores import argmax, vector_sum
from nichemap.functions.text import clean_text, is_nonempty_after_cleaning
from nichemap.models.classifier import Classifier
from nichemap.operators.pairing import (
    join_posts,
    classify_pairs,
    cleaned_profile_text,
    has_profile_text,
    select_valid_profiles,
)
from nichemap.operators.partitioning import (
    HotKeyCounts,
    SkewReference,
    lookup_join,
    many_to_many_join,
)
from nichemap.sources.schemas import BIO, CAPTION, NAME
from nichemap.taxonomy import FALLBACK_LABEL, LABEL_SEPARATOR

TOP_LABELS = 3
ACCOUNT_KEYS = ("acnt_id",)
_PROFILE_TEXT_COLUMNS = ("acnt_nm", "acnt_sub_nm", "intro_txt")


def _can_vote() -> Column:
    return all_not_null("acnt_nm") & has_profile_text()


def select_primary_profiles(
    profiles_df: DataFrame,
    keys: Sequence[str] = ACCOUNT_KEYS,
    like: SkewReference = None,
) -> DataFrame:
    """Select the distinct profile texts used to classify each account, with their row counts in `copies`.

    These are the cleaned names and bios for the account's lowest handle that is eligible to vote. An account
    with no eligible handle gets one row with its lowest handle and null texts. Selecting these before the
    join avoids scoring posts for other handles or for duplicate profile rows.
    `lowest_handle` is the minimum of all the account's handles, and is used if none of its posts votes.
    """
    precedence = struct(
        (~_can_vote()).alias("is_mute"),
        col("acnt_nm").isNull().alias("is_null"),
        "acnt_nm",
    )
    ranked_df = profiles_df.where(all_not_null(*keys)).select(
        *keys, *_PROFILE_TEXT_COLUMNS, precedence.alias("precedence")
    )
    best_df = ranked_df.groupBy(*keys).agg(
        F.min("precedence").alias("precedence"), F.min("acnt_nm").alias("lowest_handle")
    )
    primary_df = lookup_join(ranked_df, best_df, [*keys, "precedence"], like=like)
    texts = (
        when(~col("precedence.is_mute"), text).alias(name)
        for name, text in cleaned_profile_text().items()
    )
    return primary_df.groupBy(*keys, "acnt_nm", "lowest_handle", *texts).agg(
        count("*").alias("copies")
    )


def count_votes_by_account(
    primary_df: DataFrame,
    posts_df: DataFrame,
    model: Classifier,
    keys: Sequence[str] = ACCOUNT_KEYS,
    leading_like: SkewReference = None,
) -> DataFrame:
    """Count votes for every account that has posts, given the output of `select_primary_profiles`.

    A single outer join covers both accounts with votes and accounts that will get the fallback label.
    """
    captions_df = posts_df.where(all_not_null(*keys)).select(
        *keys, clean_text("media_cn").alias(CAPTION)
    )
    pairs_df = many_to_many_join(
        captions_df, primary_df, keys, "left", like=posts_df, partners_like=leading_like
    )
    is_vote = all_not_null(NAME) & (col(CAPTION) != "")
    scored_df = model.score(
        pairs_df, when(is_vote, model.settings.model_input(NAME, BIO, CAPTION))
    )
    weight = when(is_vote, col("copies")).otherwise(0)
    votes_df = _aggregate_votes(
        scored_df, [*keys, "acnt_nm", "lowest_handle"], weight, len(model.labels)
    )
    handle = when(col("votes") > 0, col("acnt_nm")).otherwise(col("lowest_handle"))
    return votes_df.withColumn("acnt_nm", handle).drop("lowest_handle")


def count_votes_by_group(
    profiles_df: DataFrame,
    posts_df: DataFrame,
    model: Classifier,
    join_keys: Sequence[str],
    group_cols: Sequence[str],
) -> DataFrame:
    """Join profiles to posts on `join_keys` and count votes by the profile columns in `group_cols`.

    All handles are included, groups with a null key are dropped, and no fallback is applied.
    """
    valid_df = select_valid_profiles(
        profiles_df.where(all_not_null(*group_cols)),
        list(dict.fromkeys([*join_keys, *group_cols])),
    )
    distinct_df = valid_df.groupBy(*valid_df.columns).agg(count("*").alias("copies"))
    scored_df = classify_pairs(join_posts(distinct_df, posts_df, join_keys), model)
    return _aggregate_votes(scored_df, group_cols, col("copies"), len(model.labels))


def _aggregate_votes(
    scored_df: DataFrame, group_cols: Sequence[str], weight: Column, label_count: int
) -> DataFrame:
    predictions_df = scored_df.select(
        *group_cols, argmax("logits").alias("choice"), weight.alias("weight")
    )
    label_votes = vector_sum("if(choice = {k}, weight, 0)", label_count)
    return predictions_df.groupBy(*group_cols).agg(
        F.sum("weight").alias("votes"), label_votes.alias("label_votes")
    )


def merge_vote_counts(
    votes_df: DataFrame, keys: Sequence[str], label_count: int
) -> DataFrame:
    """Merge several `count_votes_by_account` results into one row per account, preferring the handle with votes."""
    return votes_df.groupBy(*keys).agg(
        max_by("acnt_nm", "votes").alias("acnt_nm"),
        F.sum("votes").alias("votes"),
        vector_sum("label_votes[{k}]", label_count).alias("label_votes"),
    )


def _rank_labels(values_col: str, labels: Sequence[str], top_k: int) -> Column:
    """Return the `top_k` labels by descending value as (label, value) entries, breaking ties in code-point order."""

    def build_entry(value: Column, label: Column) -> Column:
        return struct(
            (-value).alias("order"), label.alias("label"), value.alias("value")
        )

    return F.slice(
        sort_array(zip_with(values_col, lit(list(labels)), build_entry)), 1, top_k
    )


def _most_voted_labels(labels: Sequence[str], top_k: int) -> Column:
    return F.filter(
        _rank_labels("label_votes", labels, top_k), lambda entry: entry["value"] > 0
    )


def with_categories(votes_df: DataFrame, labels: Sequence[str]) -> DataFrame:
    """Add `main_category` and `top_3_category`. Rows with no votes get the fallback label and null, respectively."""
    categories = {
        "main_category": coalesce(get("_best", 0), lit(FALLBACK_LABEL)),
        "top_3_category": when(col("votes") > 0, array_join("_best", LABEL_SEPARATOR)),
    }
    return (
        votes_df.withColumn("_best", _most_voted_labels(labels, TOP_LABELS)["label"])
        .withColumns(categories)
        .drop("_best")
    )


def explode_top_labels(
    votes_df: DataFrame, labels: Sequence[str], top_k: int = TOP_LABELS
) -> DataFrame:
    """Explode each account's top labels into rows with the label's rank, its votes and the account's total votes."""
    account_cols = votes_df.drop("votes", "label_votes").columns
    return votes_df.select(
        "*", posexplode(_most_voted_labels(labels, top_k)).alias("position", "entry")
    ).select(
        *account_cols,
        (col("position") + 1).alias("label_rank"),
        "entry.label",
        col("entry.value").alias("votes"),
        col("votes").alias("total_votes"),
    )


def categorize(
    profiles_df: DataFrame, posts_df: DataFrame, model: Classifier
) -> DataFrame:
    """Return one row per account that has posts, with its handle, vote count and categories."""
    key_counts = HotKeyCounts(profiles_df, ACCOUNT_KEYS)
    votes_df = count_votes_by_account(
        select_primary_profiles(profiles_df, like=key_counts),
        posts_df,
        model,
        leading_like=key_counts,
    )
    return with_categories(votes_df, model.labels).drop("label_votes")


def rank_by_probability(
    profiles_df: DataFrame,
    posts_df: DataFrame,
    model: Classifier,
    top_k: int = TOP_LABELS,
) -> DataFrame:
    """Return the top labels for each account with votes, ranked by mean probability over its voting pairs."""
    eligible_df = select_primary_profiles(profiles_df.where(_can_vote()))
    classified_df = classify_pairs(
        join_posts(eligible_df, posts_df, ACCOUNT_KEYS), model
    )
    weighted_sums = vector_sum("probabilities[{k}] * copies", len(model.labels))
    totals_df = classified_df.groupBy(*ACCOUNT_KEYS).agg(
        weighted_sums.alias("sums"), F.sum("copies").alias("votes")
    )
    top_labels_df = totals_df.select(
        "*",
        posexplode(_rank_labels("sums", model.labels, top_k)).alias(
            "position", "entry"
        ),
    )
    return top_labels_df.select(
        *ACCOUNT_KEYS,
        (col("position") + 1).alias("label_rank"),
        "entry.label",
        (col("entry.value") / col("votes")).alias("mean_prob"),
    )


def explain_fallbacks(profiles_df: DataFrame, posts_df: DataFrame) -> DataFrame:
    """Return the accounts that have posts but no votes, each with the first applicable `reason`.

    No model is needed: both sides are aggregated to one row per account before the join.
    """
    profile_stats_df = profiles_df.groupBy(*ACCOUNT_KEYS).agg(
        F.min("acnt_nm").alias("acnt_nm"), bool_or(_can_vote()).alias("can_vote")
    )
    post_stats_df = (
        posts_df.where(all_not_null(*ACCOUNT_KEYS))
        .groupBy(*ACCOUNT_KEYS)
        .agg(
            count("*").alias("post_rows"),
            bool_or(is_nonempty_after_cleaning("media_cn")).alias("has_caption"),
        )
    )
    reason = (
        when(col("can_vote").isNull(), "no_profile")
        .when(col("acnt_nm").isNull(), "no_handle")
        .when(~col("can_vote"), "empty_profile")
        .when(~col("has_caption"), "empty_captions")
    )
    accounts_df = post_stats_df.join(
        profile_stats_df, list(ACCOUNT_KEYS), "left"
    ).select(
        *ACCOUNT_KEYS,
        "acnt_nm",
        reason.alias("reason"),
        "post_rows",
        lit(FALLBACK_LABEL).alias("main_category"),
        lit(None).cast("string").alias("top_3_category"),
    )
    return accounts_df.where(all_not_null("reason"))
