"""Read-only previews, variants and summaries of the weekly categorization."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from nichemap.models.classifier import Classifier
from nichemap.operators import categories, votes
from nichemap.operators.pairing import PARTITION_ACCOUNT_KEYS
from nichemap.plans.inputs import (
    DEFAULT_RUN_DATE,
    AccountSources,
    load_supplied_model,
    read_weekly_collection,
)
from nichemap.plans.weekly import weekly_categories
from nichemap.sources.schemas import VOTING_COLUMNS
from nichemap.sources.tables import read_table
from nichemap.sources.weekly import WeeklySource
from nichemap.taxonomy import LABELS


def categorize_accounts_dry_run(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Preview the week's categories after deduplicating the connected posts from the database."""
    inputs = AccountSources.of_folder(spark, data_dir).read_week(
        run_date, dedup_connected=True
    )
    return votes.categorize(
        inputs.profiles, inputs.posts, load_supplied_model(spark, data_dir)
    ).drop("votes")


def categorize_feed(
    profiles: WeeklySource,
    posts: WeeklySource,
    model: Classifier,
    feed: str,
    week: date | tuple[int, int],
) -> DataFrame:
    """Categorize one week of any feed by account, handle and connection flag, without fallbacks."""
    group_cols = ["acnt_id", "acnt_nm", "acnt_conn_yn"]
    input_dfs = (
        source.read(week, feed, {*VOTING_COLUMNS, *group_cols, "media_id"}).rows
        for source in (profiles, posts)
    )
    categorized_df = votes.with_categories(
        votes.count_votes_by_group(*input_dfs, model, votes.ACCOUNT_KEYS, group_cols),
        model.labels,
    )
    return categorized_df.select(
        *group_cols, "main_category", "top_3_category", "votes"
    )


def categorize_external_feed(
    spark: SparkSession,
    data_dir: str,
    feed: str = "external_2",
    year: int = 2025,
    week: int = 1,
) -> DataFrame:
    """Categorize one week of an external feed by account, handle and connection flag, without fallbacks."""
    sources = AccountSources.of_folder(spark, data_dir)
    return categorize_feed(
        sources.profiles,
        sources.posts,
        load_supplied_model(spark, data_dir),
        feed,
        (year, week),
    )


def categorize_accounts_by_probability(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Rank each account's top three categories by the model's mean probability instead of by votes."""
    inputs = AccountSources.of_folder(spark, data_dir).read_week(run_date)
    return votes.rank_by_probability(
        inputs.profiles, inputs.posts, load_supplied_model(spark, data_dir)
    )


def fallback_accounts(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """List the accounts that have posts but would get no votes in the weekly run, with the reason for each."""
    inputs = AccountSources.of_folder(spark, data_dir).read_week(run_date)
    return votes.explain_fallbacks(inputs.profiles, inputs.posts)


def top_k_per_account(
    spark: SparkSession, data_dir: str, count: int = votes.TOP_LABELS
) -> DataFrame:
    """Return the most frequent post labels by account, handle and week, across all feeds."""
    group_cols = ["iso_year", "iso_week", "acnt_id", "acnt_nm"]
    model = load_supplied_model(spark, data_dir)
    votes_df = votes.count_votes_by_group(
        *read_weekly_collection(spark, data_dir),
        model,
        PARTITION_ACCOUNT_KEYS,
        group_cols
    )
    return votes.explode_top_labels(votes_df, model.labels, count)


def account_votes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the votes for every label by account, handle and week, across all feeds."""
    return top_k_per_account(spark, data_dir, len(LABELS)).drop(
        "label_rank", "total_votes"
    )


def category_summary(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Count accounts, fallbacks, members and top-three occurrences per category after the weekly run."""
    return categories.summarize_categories(weekly_categories(spark, data_dir, run_date))


def category_transitions(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Count the main category transitions that the weekly run would produce, and how many are due to fallbacks."""
    inputs = AccountSources.of_folder(spark, data_dir).read_week(run_date)
    accounts_df = votes.categorize(
        inputs.profiles, inputs.posts, load_supplied_model(spark, data_dir)
    )
    return categories.count_transitions(
        read_table(spark, data_dir, "account_categories"), accounts_df
    )


def top_creators_per_category(
    spark: SparkSession,
    data_dir: str,
    run_date: date = DEFAULT_RUN_DATE,
    count: int = 10,
) -> DataFrame:
    """Return the top creators by follower count in each main category."""
    inputs = AccountSources.of_folder(spark, data_dir).read_week(run_date)
    accounts_df = votes.categorize(
        inputs.profiles, inputs.posts, load_supplied_model(spark, data_dir)
    )
    return categories.get_top_creators(accounts_df, inputs.profiles, count)
