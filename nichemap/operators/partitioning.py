"""Skew-aware joins that use broadcasting and key salting to balance work across tasks."""

import re
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    explode,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from nichemap.functions.columns import all_not_null, unique_column_name
from nichemap.sources.storage import materialize

# Joins use several equal-sized salt buckets per shuffle partition, so larger clusters get finer-grained salting.
_SALT_BUCKETS_PER_PARTITION = 8


@dataclass(frozen=True, eq=False)
class HotKeyCounts:
    """Hot key statistics for a table, computed lazily and reusable across joins.

    `keys` may be a subset of the join keys. The counts affect only load balancing, never the join result. If
    `rows` is pre-aggregated, `copies` names the column holding the number of records each row represents.
    """

    rows: DataFrame
    keys: Sequence[str]
    copies: str | None = None

    @cached_property
    def heavy_hitters(self) -> DataFrame | None:
        """The hash (`digest`) and salt bucket count (`pieces`) of keys needing multiple buckets, or None if none do.

        Each task shuffles one hash and count per key. There are fewer hot keys than total buckets, so the result
        has fewer than `_SALT_BUCKETS_PER_PARTITION` rows per shuffle partition and is safe to broadcast.
        """
        grouped = self.rows.where(all_not_null(*self.keys)).groupBy(
            xxhash64(*self.keys).alias("digest")
        )
        counts = grouped.agg(F.sum(self.copies or lit(1)).alias("count"))
        row_fraction = col("count") / counts.select(F.sum("count")).scalar()
        num_buckets = least(
            ceil(row_fraction * _total_salt_buckets(self.rows)), col("count")
        ).cast("int")
        hot_keys = (
            counts.select("digest", num_buckets.alias("pieces"))
            .where(col("pieces") > 1)
            .toArrow()
        )
        return (
            self.rows.sparkSession.createDataFrame(hot_keys) if len(hot_keys) else None
        )

    def with_pieces(self, rows: DataFrame, output_col: str) -> DataFrame:
        """Add the salt bucket count for each row's key without a shuffle. The count is null unless the key is hot."""
        if self.heavy_hitters is None:
            return rows.withColumn(output_col, lit(None).cast("int"))
        hash_col = unique_column_name(rows, f"{output_col}_digest")
        key_matches = when(all_not_null(*self.keys), xxhash64(*self.keys)) == col(
            hash_col
        )
        return rows.join(
            broadcast(self.heavy_hitters.toDF(hash_col, output_col)),
            key_matches,
            "left",
        ).drop(hash_col)


SkewReference = DataFrame | HotKeyCounts | None


def lookup_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    like: SkewReference = None,
) -> DataFrame:
    """Join to a lookup table with few rows per key, handling skew from hot or null keys in `rows`.

    If `lookup` is within the session's broadcast threshold, it is broadcast and `rows` is not
    shuffled. Otherwise the keys of `rows` are counted first. Each hot key is salted in proportion
    to its frequency, and only its lookup rows are replicated to each of its salt buckets.
    Either way, the result has the same rows and columns as a regular join.

    `like` is a cheaper table with a similar key distribution, or its counts, used instead of `rows` to estimate
    skew. Filter `rows` and drop unused columns beforehand: this join blocks predicate pushdown and column pruning.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(
            f"A {how} join would return the copies of unmatched lookup rows"
        )
    if fits_broadcast(lookup):
        # Hint explicitly: in a larger plan, Spark may estimate the size differently and shuffle hot keys unsalted.
        return rows.join(broadcast(lookup), list(keys), how)
    salt = unique_column_name(rows, "_piece", lookup)
    salted_rows, replicated_lookup = _salt_hot_keys(
        rows, lookup, _resolve_hot_key_counts(like, rows, keys), salt
    )
    return salted_rows.join(replicated_lookup, [*keys, salt], how).drop(salt)


def many_to_many_join(
    rows: DataFrame,
    partners: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    like: SkewReference = None,
    partners_like: SkewReference = None,
) -> DataFrame:
    """Join like `lookup_join`, but also handle hot keys in the smaller right-side table, `partners`.

    Hot keys are salted on both sides, and each of a key's left buckets is joined to each of its right buckets.
    """
    if how not in ("inner", "left"):
        raise ValueError(f"A {how} join is not supported")
    if fits_broadcast(partners):
        return rows.join(broadcast(partners), list(keys), how)

    if partners_like is None and not _is_plain_scan(partners):
        partners = materialize(partners, "partners")
    partners = partners.where(all_not_null(*keys))
    hot_keys = _resolve_hot_key_counts(partners_like, partners, keys)
    if hot_keys.heavy_hitters is None:
        return lookup_join(rows, partners, keys, how, like)

    # A left row is replicated to all of its key's right buckets, some of which may have no match. Bucket 0 therefore
    # gets a placeholder for every hot key, so a row with no match in that bucket has no match in any bucket.
    left_salt, right_salt, is_real = (
        unique_column_name(rows, name, partners)
        for name in ("_piece", "_partner_piece", "_real")
    )
    right_df = partners.withColumn(is_real, lit(True))
    if how == "left":
        placeholders = (
            hot_keys.with_pieces(partners.select(*keys), left_salt)
            .where(all_not_null(left_salt))
            .drop(left_salt)
            .distinct()
        )
        right_df = right_df.unionByName(
            placeholders.withColumn(is_real, lit(False)), allowMissingColumns=True
        )
    rows, right_df = _salt_hot_keys(
        rows, right_df, _resolve_hot_key_counts(like, rows, keys), left_salt
    )
    right_df, rows = _salt_hot_keys(right_df, rows, hot_keys, right_salt)
    right_df = right_df.withColumn(
        right_salt, when(col(is_real), col(right_salt)).otherwise(0)
    )

    joined = rows.join(right_df, [*keys, left_salt, right_salt], how)
    return joined.where(coalesce(is_real, col(right_salt) == 0)).drop(
        left_salt, right_salt, is_real
    )


def fits_broadcast(rows: DataFrame) -> bool:
    """Return whether the optimizer's size estimate is within the broadcast threshold. False if the size is unknown."""
    threshold = (
        rows.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return (
        int(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
        <= threshold
    )


def _resolve_hot_key_counts(
    like: SkewReference, rows: DataFrame, keys: Sequence[str]
) -> HotKeyCounts:
    return (
        like
        if isinstance(like, HotKeyCounts)
        else HotKeyCounts(rows if like is None else like, keys)
    )


def _is_plain_scan(rows: DataFrame) -> bool:
    """Return whether the plan is just a scan with optional filters, so materializing it would save no work."""
    plan = rows._jdf.queryExecution().analyzed()
    while plan.nodeName() == "Filter":
        plan = plan.child()
    return plan.nodeName() == "LogicalRelation"


def _total_salt_buckets(rows: DataFrame) -> int:
    return (
        int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        * _SALT_BUCKETS_PER_PARTITION
    )


def _salt_hot_keys(
    rows: DataFrame, other: DataFrame, hot_keys: HotKeyCounts, salt: str
) -> tuple[DataFrame, DataFrame]:
    """Add the join column `salt`, assigning each of `rows` to one of its key's buckets and replicating `other` to all.

    Each task assigns hot rows round-robin, which spreads them regardless of file layout, even if they are exact
    duplicates. Rows are first sorted by content hash, so a retried task assigns the same salts even if its
    input arrives in a different order.
    """
    if rows.select(*hot_keys.keys).dtypes != other.select(*hot_keys.keys).dtypes:
        raise TypeError("Keys of different types would have different digests")
    buckets_col = unique_column_name(rows, f"{salt}s", other)
    rows = hot_keys.with_pieces(rows, buckets_col)
    other = hot_keys.with_pieces(other, buckets_col)
    is_hot = all_not_null(buckets_col)
    num_buckets = coalesce(buckets_col, lit(1))
    offset = spark_partition_id()
    if hot_keys.heavy_hitters is not None:
        rows = rows.sortWithinPartitions(when(is_hot, _content_hash(rows)))
        offset += when(is_hot, monotonically_increasing_id()).otherwise(0)
    # Null keys never match, so their rows can be spread across all buckets.
    row_salt = pmod(
        offset,
        when(all_not_null(*hot_keys.keys), num_buckets).otherwise(
            _total_salt_buckets(rows)
        ),
    ).cast("int")
    all_salts = explode(sequence(lit(0), num_buckets - 1))
    return rows.withColumn(salt, row_salt).drop(buckets_col), other.withColumn(
        salt, all_salts
    ).drop(buckets_col)


def _content_hash(rows: DataFrame) -> Column:
    """Hash each row, casting it to a string first if it contains maps or variants, which Spark cannot hash."""
    row_struct = struct(*(col(f"`{name.replace('`', '``')}`") for name in rows.columns))
    return xxhash64(
        row_struct.cast("string")
        if re.search("map<|variant", rows.schema.simpleString())
        else row_struct
    )
