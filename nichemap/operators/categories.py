"""Summary aggregations over categorised accounts."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    col,
    count,
    count_if,
    desc,
    explode,
    lit,
    row_number,
)

from nichemap.functions.columns import all_not_null
from nichemap.functions.labels import merge_labels, split_labels
from nichemap.operators.members import CONNECTED, NO_MEMBER
from nichemap.taxonomy import LABELS


def _is_fallback() -> Column:
    return col("top_3_category").isNull()


def summarize_categories(
    accounts: DataFrame, labels: Sequence[str] = LABELS
) -> DataFrame:
    """Count accounts and top-three occurrences per label, including unused labels."""
    account_labels = accounts.withColumn(
        "top_3", split_labels("top_3_category")
    ).withColumn("label", explode(merge_labels("main_category", "top_3")))
    # A null-padded row per label ensures that every label has a group without affecting the counts.
    all_labels = accounts.sparkSession.range(1, numPartitions=1).select(
        explode(lit(list(labels))).alias("label")
    )
    is_main = col("label") == col("main_category")
    return (
        account_labels.unionByName(all_labels, allowMissingColumns=True)
        .groupBy("label")
        .agg(
            count_if(is_main).alias("accounts"),
            count_if(is_main & _is_fallback()).alias("fallback_accounts"),
            count_if(is_main & (col("member_uid") != NO_MEMBER)).alias(
                "member_accounts"
            ),
            count_if(is_main & (col("is_connected") == CONNECTED)).alias(
                "connected_accounts"
            ),
            count_if(array_contains("top_3", col("label"))).alias("top_3_accounts"),
        )
    )


def count_transitions(stored_accounts: DataFrame, accounts: DataFrame) -> DataFrame:
    """Count accounts by previous and new main category. The previous category is null for new accounts."""
    previous_categories = stored_accounts.select(
        "acnt_id", col("main_category").alias("from_category")
    )
    return (
        accounts.join(previous_categories, "acnt_id", "left")
        .groupBy("from_category", col("main_category").alias("to_category"))
        .agg(
            count("*").alias("accounts"),
            count_if(_is_fallback()).alias("fallback_accounts"),
        )
    )


def get_top_creators(accounts: DataFrame, profiles: DataFrame, top_n: int) -> DataFrame:
    """Return the most followed accounts per main category, excluding those without votes or a follower count.

    Each task keeps only its local `top_n` accounts per category before the shuffle.
    """
    valid_profiles = profiles.where(all_not_null("follower_cnt"))
    follower_counts = valid_profiles.groupBy("acnt_id").agg(
        F.max("follower_cnt").alias("follower_cnt")
    )
    rank_window = Window.partitionBy("main_category").orderBy(
        desc("follower_cnt"), "acnt_id"
    )
    return (
        accounts.where(~_is_fallback())
        .join(follower_counts, "acnt_id")
        .withColumn("creator_rank", row_number().over(rank_window))
        .where(col("creator_rank") <= top_n)
        .select("main_category", "creator_rank", "acnt_id", "acnt_nm", "follower_cnt")
    )
