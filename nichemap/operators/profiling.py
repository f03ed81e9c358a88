"""Data profiling statistics for inspecting a collection before running jobs on it."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    greatest,
    inline,
    lit,
    percentile,
    percentile_approx,
    struct,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    when,
    xxhash64,
)

from nichemap.functions.columns import all_not_null

# Maps each distinct-count metric to its source column.
_DISTINCT_COUNT_COLUMNS = {
    "accounts": "acnt_id",
    "posts": "media_id",
    "captions": "media_cn",
}

# A sketch of 2**14 hashes takes 128 KB and has a standard error of 0.8 percent.
_SKETCH_BITS = 14

_PERCENTILES = {"p90": 0.90, "p95": 0.95, "p99": 0.99}


def profile_columns(df: DataFrame) -> DataFrame:
    """Return each column's position, data type and non-null count in a single pass."""
    column_stats = (
        struct(
            lit(name).alias("column_name"),
            lit(position).alias("column_no"),
            lit(data_type).alias("data_type"),
            count("*").alias("row_count"),
            count(df[name]).alias("non_null"),
        )
        for position, (name, data_type) in enumerate(df.dtypes, start=1)
    )
    return df.agg(array(*column_stats).alias("columns")).select(inline("columns"))


def count_posts(posts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return exact counts of rows, captioned rows, and distinct accounts, posts and captions per group."""
    return posts.groupBy(*keys).agg(
        count("*").alias("row_count"),
        count("media_cn").alias("caption_rows"),
        *(
            count_distinct(column).alias(name)
            for name, column in _DISTINCT_COUNT_COLUMNS.items()
        ),
    )


def estimate_post_counts(posts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return row counts and approximate distinct counts per group, plus a grand total row with null keys.

    Only theta sketches are shuffled, and the total is the union of the per-group sketches. A sketch keeps the
    lowest hashes, so it is unaffected by row order or duplicates.
    """

    def build_sketch(column: str) -> Column:
        # Hash values first because the sketch would otherwise ignore empty strings.
        return theta_sketch_agg(
            when(all_not_null(column), xxhash64(column)), _SKETCH_BITS
        )

    group_sketches = posts.groupBy(*keys).agg(
        count("*").alias("row_count"),
        *(
            build_sketch(column).alias(name)
            for name, column in _DISTINCT_COUNT_COLUMNS.items()
        ),
    )
    grand_total = group_sketches.agg(
        coalesce(F.sum("row_count"), lit(0)).alias("row_count"),
        *(
            theta_union_agg(name, _SKETCH_BITS).alias(name)
            for name in _DISTINCT_COUNT_COLUMNS
        ),
    )
    sketches = group_sketches.unionByName(grand_total, allowMissingColumns=True)
    return sketches.withColumns(
        {name: theta_sketch_estimate(name) for name in _DISTINCT_COUNT_COLUMNS}
    )


def compute_account_coverage(
    profiles: DataFrame, posts: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Compute the per-key row count and match status of a full outer join of profiles and posts without running it."""
    combined = profiles.select(*keys, lit(True).alias("is_profile")).union(
        posts.select(*keys, lit(False))
    )
    counts = (
        combined.where(all_not_null(*keys))
        .groupBy(*keys)
        .agg(
            count_if("is_profile").alias("profile_rows"),
            count_if(~col("is_profile")).alias("post_rows"),
        )
    )
    profile_rows = col("profile_rows")
    post_rows = col("post_rows")
    return counts.withColumns(
        {
            "joined_rows": greatest(profile_rows, lit(1)) * greatest(post_rows, lit(1)),
            "status": when(post_rows == 0, "no_posts")
            .when(profile_rows == 0, "no_profile")
            .otherwise("both"),
        }
    )


def profile_lengths(
    lengths: DataFrame, keys: Sequence[str], limit: int, exact: bool = True
) -> DataFrame:
    """Compute the upper percentiles and maximum of `length` per group, and count the rows exceeding `limit`.

    Exact percentiles use linear interpolation and keep one counter per distinct length, which suits
    bounded lengths. Approximate percentiles use a sketch and have a rank error of at most 0.01 percent.
    """
    percentile_fn = percentile if exact else percentile_approx
    percentiles = percentile_fn("length", list(_PERCENTILES.values()))
    return lengths.groupBy(*keys).agg(
        count("length").alias("row_count"),
        *(
            percentiles[index].cast("double").alias(name)
            for index, name in enumerate(_PERCENTILES)
        ),
        F.max("length").alias("max_length"),
        count_if(col("length") > limit).alias(f"over_{limit}"),
    )
