"""A streaming query that updates each account's categories as posts arrive."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import ArrayType

from nichemap.models.classifier import Classifier
from nichemap.operators import votes
from nichemap.operators.partitioning import HotKeyCounts
from nichemap.operators.relational import first_per_key
from nichemap.sources.schemas import BIGINT, INT, TEXT, build_schema
from nichemap.sources.storage import materialize
from nichemap.sources.stored_table import StoredTable
from nichemap.sources.weekly import MAIN_FEED
from nichemap.streaming.runner import filter_to_batch_weeks, start, upsert_each_batch
from nichemap.taxonomy import LABELS

_ACCOUNT_WEEK = ("acnt_id", "iso_year", "iso_week")

# `label_votes` is persisted so that votes from later batches can be added incrementally.
CURRENT_CATEGORIES = build_schema(
    acnt_id=TEXT,
    iso_year=INT,
    iso_week=INT,
    acnt_nm=TEXT,
    main_category=TEXT,
    top_3_category=TEXT,
    votes=BIGINT,
    label_votes=ArrayType(BIGINT),
)


def current_categories_table(
    spark: SparkSession, output_dir: str, labels: Sequence[str] = LABELS
) -> StoredTable:
    """Return the table maintained by `track_categories`."""
    return StoredTable(
        spark,
        output_dir,
        CURRENT_CATEGORIES,
        "acnt_id",
        partial(add_votes, labels=labels),
    )


def track_categories(
    posts: DataFrame,
    profiles: DataFrame,
    model: Classifier,
    output_dir: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain the categories of each main-feed account, based on the votes from its latest week with posts.

    The output table is the only state. Each micro-batch upserts its own votes without reading the table, and the
    table merges them with the existing counts. `profiles` is read once, at startup.
    """
    in_main_feed = col("feed") == MAIN_FEED
    table = current_categories_table(posts.sparkSession, output_dir, model.labels)
    primary_df = materialize(
        votes.select_primary_profiles(profiles.where(in_main_feed), _ACCOUNT_WEEK),
        "leading-profiles",
    )
    key_counts = HotKeyCounts(primary_df, _ACCOUNT_WEEK)

    def compute_updates(batch: DataFrame) -> DataFrame:
        tallies = votes.count_votes_by_account(
            filter_to_batch_weeks(primary_df, batch),
            batch,
            model,
            _ACCOUNT_WEEK,
            key_counts,
        )
        return add_votes(tallies, model.labels)

    main_posts = posts.where(in_main_feed).select(*_ACCOUNT_WEEK, "media_cn")
    return start(
        main_posts, upsert_each_batch(table, compute_updates), output_dir, interval
    )


def add_votes(tallies: DataFrame, labels: Sequence[str]) -> DataFrame:
    """Sum votes by account and week, and return each account's latest week with its categories."""
    # There is roughly one row per account and week at this point, so both aggregations can share one shuffle.
    summed_df = votes.merge_vote_counts(
        tallies.repartition("acnt_id"), _ACCOUNT_WEEK, len(labels)
    )
    latest_df = first_per_key(
        summed_df, ["acnt_id"], [-col("iso_year"), -col("iso_week")]
    )
    return votes.with_categories(latest_df, labels)
