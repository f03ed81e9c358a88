"""Streaming queries that ingest, classify, deduplicate and queue incoming posts.

None uses a watermark: late data is never dropped, and arrival order does not affect the result.
The static tables joined to a stream are read and prepared once, at startup.
"""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, sha2, struct, unhex, when
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import BooleanType, DoubleType, StructField, StructType

from nichemap.functions.columns import all_not_null
from nichemap.functions.text import clean_text
from nichemap.functions.weeks import is_after_week
from nichemap.models.classifier import Classifier
from nichemap.operators.pairing import (
    PARTITION_ACCOUNT_KEYS,
    join_posts,
    classify_pairs,
    select_valid_profiles,
)
from nichemap.operators.relational import first_per_key
from nichemap.sources.parquet_files import append_once, read_if_present
from nichemap.sources.schemas import (
    BIGINT,
    CAPTION,
    INT,
    TEXT,
    TIME,
    WEEKLY_POSTS,
    build_schema,
)
from nichemap.sources.storage import materialize
from nichemap.sources.stored_table import StoredTable
from nichemap.sources.weekly import WeekFolders
from nichemap.streaming.runner import (
    filter_to_batch_weeks,
    rebuild_state,
    start,
    state_on_disk,
    upsert_each_batch,
)

LANDED_POSTS = StructType([*WEEKLY_POSTS, StructField("late", BooleanType())])
POST_PREDICTIONS = build_schema(
    feed=TEXT,
    iso_year=INT,
    iso_week=INT,
    acnt_id=TEXT,
    acnt_nm=TEXT,
    media_id=TEXT,
    top_label=TEXT,
    top_prob=DoubleType(),
)
FIRST_VERSIONS = build_schema(
    media_id=TEXT, load_dt=TIME, acnt_id=TEXT, media_cn=TEXT, times_seen=BIGINT
)
LABELLING_QUEUE = build_schema(media_cn=TEXT, media_cn_cleaned=TEXT)


def landed_posts_source(spark: SparkSession, output_dir: str) -> WeekFolders:
    """Return the partitioned dataset written by `land_posts`."""
    return WeekFolders(spark, output_dir, LANDED_POSTS)


def land_posts(
    posts: DataFrame, output_dir: str, interval: str | None = None
) -> StreamingQuery:
    """Write each post exactly once to its feed and week partition, flagged as `late` if loaded after that week."""
    sink = landed_posts_source(posts.sparkSession, output_dir)
    flagged_df = posts.withColumn(
        "late", is_after_week("load_dt", "iso_year", "iso_week")
    )
    return start(
        flagged_df,
        lambda batch, batch_id: sink.append(batch, f"batch-{batch_id}"),
        output_dir,
        interval,
    )


def post_predictions_source(spark: SparkSession, output_dir: str) -> WeekFolders:
    """Return the partitioned dataset written by `classify_posts`."""
    return WeekFolders(spark, output_dir, POST_PREDICTIONS)


def classify_posts(
    posts: DataFrame,
    profiles: DataFrame,
    model: Classifier,
    output_dir: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Join each post to its profile rows in the same partition, score it, and append the prediction exactly once."""
    sink = post_predictions_source(posts.sparkSession, output_dir)
    valid_profiles = materialize(
        select_valid_profiles(profiles, [*PARTITION_ACCOUNT_KEYS, "acnt_nm"]),
        "cleaned-profiles",
    )

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        joined_df = join_posts(
            filter_to_batch_weeks(valid_profiles, batch), batch, PARTITION_ACCOUNT_KEYS
        )
        sink.append(classify_pairs(joined_df, model), f"batch-{batch_id}")

    return start(posts, write_batch, output_dir, interval)


def first_versions_table(spark: SparkSession, output_dir: str) -> StoredTable:
    """Return the table maintained by `dedup_posts`."""
    return StoredTable(spark, output_dir, FIRST_VERSIONS, "media_id")


def dedup_posts(
    posts: DataFrame, output_dir: str, interval: str | None = None
) -> StreamingQuery:
    """Deduplicate posts, keeping the earliest loaded version of each and counting its occurrences.

    The state has one entry per post and would exceed executor heap memory, so it is stored on disk.
    """
    order_by = ["load_dt", "acnt_id", "media_cn"]
    earliest_df = first_per_key(
        posts.select("media_id", *order_by),
        ["media_id"],
        order_by,
        count_as="times_seen",
    )
    table = first_versions_table(posts.sparkSession, output_dir)
    with state_on_disk(posts.sparkSession):
        return start(
            earliest_df,
            upsert_each_batch(table, lambda batch: batch),
            output_dir,
            interval,
        )


def labelling_queue(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the captions queued by `queue_captions`."""
    return read_if_present(spark, output_dir, LABELLING_QUEUE)


def queue_captions(
    posts: DataFrame, calls: DataFrame, output_dir: str, interval: str | None = None
) -> StreamingQuery:
    """Queue each distinct caption once for labelling, skipping posts that already have a reply in `calls`.

    An on-disk state store holds the digest of each queued caption, so micro-batches never read the queue.
    """
    answered_df = materialize(
        calls.where(all_not_null("reply")).select("media_id").distinct(),
        "answered-posts",
    )
    captioned_df = _drop_local_duplicates(
        posts.where(all_not_null("media_cn")).select("media_id", "media_cn")
    )
    # Salt null ids to avoid skew. They never match, so they can go to any partition.
    salt = when(col("media_id").isNull(), F.hash("media_cn")).otherwise(0)
    salted_df = captioned_df.withColumn(
        "post", struct("media_id", salt.alias("spreader"))
    )
    answered_keys = answered_df.dropna().select(
        struct("media_id", lit(0).alias("spreader")).alias("post")
    )
    captions = _drop_local_duplicates(
        salted_df.join(answered_keys, "post", "left_anti").select("media_cn")
    )
    new_captions = captions.withColumn(
        "digest", unhex(sha2("media_cn", 256))
    ).dropDuplicates(["digest"])

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        output_df = batch.select("media_cn", clean_text("media_cn").alias(CAPTION))
        if not append_once(output_df, output_dir, f"batch-{batch_id}"):
            rebuild_state(batch)

    with state_on_disk(posts.sparkSession):
        return start(new_captions, write_batch, output_dir, interval)


def _drop_local_duplicates(df: DataFrame) -> DataFrame:
    """Deduplicate each Arrow batch, as streaming joins and deduplication would shuffle every copy of a hot key."""

    def dedup_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from pa.table(batch).group_by(
                batch.column_names, use_threads=False
            ).aggregate([]).to_batches()

    return df.mapInArrow(dedup_batches, df.schema)
