"""Union, deduplication and row numbering operators that do not depend on input row order."""

from collections.abc import Sequence
from functools import reduce
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    count,
    lit,
    min_by,
    monotonically_increasing_id,
    shiftright,
    struct,
)

from nichemap.functions.columns import ColumnOrName, as_column, unique_column_name
from nichemap.sources.storage import materialize

# Number of low bits in which `monotonically_increasing_id` stores a row's position within its partition.
_POSITION_BITS = 33


def stack_accounts(*tables: DataFrame) -> DataFrame:
    """Union profile or post tables by column name, keeping duplicates and filling missing columns with null.

    `acnt_id` is cast to string first, because a union of string and integer ids would coerce them all to integers.
    """
    normalized_dfs = (
        df.withColumn("acnt_id", col("acnt_id").cast("string")) for df in tables
    )
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), normalized_dfs
    )


def first_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    count_as: str | None = None,
) -> DataFrame:
    """Return the first row per key by `order_by`, ascending with nulls last. Null keys are treated as equal.

    This uses an aggregation, so each task shuffles one row per key regardless of duplicates, and it also
    works on streaming DataFrames. If set, `count_as` names an extra column with the row count per key.
    """
    value_struct = struct(*(name for name in df.columns if name not in keys))
    sort_key = struct(
        *(
            field
            for column in map(as_column, order_by)
            for field in (column.isNull(), column)
        )
    )
    aggregated_df = df.groupBy(*keys).agg(
        min_by(value_struct, sort_key).alias("_first"), count("*").alias("_rows")
    )
    columns = [col(name if name in keys else f"_first.{name}") for name in df.columns]
    return aggregated_df.select(
        *columns, *([col("_rows").alias(count_as)] if count_as else [])
    )


def exclude_known_keys(df: DataFrame, known_df: DataFrame, key: str) -> DataFrame:
    """Return the rows whose key is not in `known_df`, for input that was just deduplicated by that key.

    An anti join is avoided because Spark would push it below the aggregation, sending all duplicates of a key
    to one task.
    """
    flag = unique_column_name(df, "_known")
    return (
        df.join(known_df.select(key, lit(True).alias(flag)), key, "left")
        .where(col(flag).isNull())
        .drop(flag)
    )


def deduplicate_posts(posts_df: DataFrame) -> DataFrame:
    """Deduplicate posts by `media_id`, keeping the first row ordered by account, caption, then all other columns."""
    sort_columns = dict.fromkeys(["acnt_id", "media_cn", *posts_df.columns])
    return first_per_key(
        posts_df, ["media_id"], [name for name in sort_columns if name != "media_id"]
    )


def add_row_number(
    df: DataFrame, order_by: Sequence[Column | str], output_col: str, start: int = 0
) -> DataFrame:
    """Add consecutive global row numbers in `order_by` order, without a single-partition window.

    Rows are sorted in parallel and materialized with their position within each partition. The row
    number is that position plus the total size of all preceding partitions.
    """
    sorted_df = materialize(
        df.orderBy(*order_by).withColumn(output_col, monotonically_increasing_id()),
        "numbering",
    )
    partition_id = shiftright(output_col, _POSITION_BITS).cast("int")
    sizes = dict(sorted_df.groupBy(partition_id).count().collect())
    offsets = accumulate(
        (sizes.get(index, 0) for index in range(max(sizes, default=0))), initial=start
    )
    return sorted_df.withColumn(
        output_col,
        lit(list(offsets))[partition_id] + col(output_col) % 2**_POSITION_BITS,
    )
