"""Deterministic stratified sampling and splitting.

Rows are sampled by a seeded hash of their keys, so results do not depend on input order,
partitioning or task retries.
"""

import math
from collections import Counter
from collections.abc import Mapping, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    coalesce,
    col,
    collect_list,
    count_if,
    exists,
    get,
    lit,
    row_number,
    shiftrightunsigned,
    sort_array,
    sqrt,
    struct,
    when,
    xxhash64,
)

from nichemap.functions.columns import all_not_null, unique_column_name
from nichemap.operators.partitioning import HotKeyCounts, lookup_join
from nichemap.operators.relational import add_row_number
from nichemap.sources.storage import materialize_small_result

SEED = 42
TRAIN = "train"
VALIDATION = "validation"
TEST = "test"
ONE_FIFTH = Fraction(1, 5)

_SAMPLE_HASH_BITS = 60

# The n-th smallest uniform hash falls outside this margin around its expected value with probability 10 ** -20.
_MARGIN_DEVIATIONS, _MARGIN_ROWS = 10, 50


def sample_per_class(
    df: DataFrame, label_col: str, keys: Sequence[str], size: int, seed: int = SEED
) -> DataFrame:
    """Sample up to `size` rows per class without replacement, numbered from 1 in `sample_no`.

    Each task keeps only its first `size` rows per class before the shuffle.
    """
    window = Window.partitionBy(label_col).orderBy(_sample_hash(keys, seed), *keys)
    return df.withColumn("sample_no", row_number().over(window)).where(
        col("sample_no") <= size
    )


def stratified_split(
    df: DataFrame,
    label_col: str,
    keys: Sequence[str],
    holdouts: Mapping[str, Fraction] | None = None,
    seed: int = SEED,
) -> DataFrame:
    """Add a `split` column with exact stratification, for any number of classes.

    Each of the `holdouts` (by default 20% for 'test') takes its fraction, rounded up, of the rows not assigned to
    earlier holdouts; the rest is 'train'. Class quotas use the largest remainder method: each class gets its
    proportional count rounded down, and the remaining slots go to the classes with the largest remainders, with
    ties broken by ascending label. Rows with a null label are dropped. `keys` must be unique.

    No class is fully sorted. One pass counts rows per class, a second finds the hash cutoff for each class quota,
    and rows are then assigned by comparing their hash with the cutoffs. Each pass rescans `df`, so it should be
    cheap to scan.
    """
    holdouts = holdouts or {TEST: ONE_FIFTH}
    df = df.where(all_not_null(label_col))
    row_hash = _sample_hash(keys, seed)
    hashes_df = df.select(col(label_col).alias("label"), row_hash.alias("draw"))
    class_sizes_df = materialize_small_result(
        hashes_df.groupBy("label").agg(F.count("*").alias("size")), "classes"
    )
    cutoff_ranks = [lit(0)]
    for fraction in holdouts.values():
        cutoff_ranks.append(
            cutoff_ranks[-1]
            + _class_quota(class_sizes_df, col("size") - cutoff_ranks[-1], fraction)
        )

    cutoffs_col = unique_column_name(df, "_cuts")
    cutoffs_df = _find_hash_cutoffs(hashes_df, class_sizes_df, cutoff_ranks[1:]).toDF(
        label_col, cutoffs_col
    )
    split_cases = (
        when(row_hash <= col(cutoffs_col)[index], name)
        for index, name in enumerate(holdouts)
    )
    split = coalesce(*split_cases, lit(TRAIN))
    return lookup_join(df, cutoffs_df, [label_col], "left").select(
        *df.drop("split").columns, split.alias("split")
    )


def _sample_hash(keys: Sequence[str], seed: int) -> Column:
    return shiftrightunsigned(xxhash64(lit(seed), *keys), 64 - _SAMPLE_HASH_BITS)


def _class_quota(
    class_sizes_df: DataFrame, class_size: Column, fraction: Fraction
) -> Column:
    """Return how many of a class's `class_size` rows to allocate to a split that takes `fraction` of the total.

    Remainders depend only on class size, and n rows have fewer than sqrt(2n) distinct class sizes. Only that
    histogram is collected, to find the cutoff remainder for receiving an extra slot.
    """
    histogram = dict(class_sizes_df.groupBy(class_size).count().collect())
    total_rows = sum(size * count for size, count in histogram.items())
    if not total_rows:
        return lit(0)
    split_size = math.ceil(total_rows * fraction)
    remaining_slots = split_size
    remainder_counts = Counter()
    for size, count in histogram.items():
        remaining_slots -= count * (split_size * size // total_rows)
        remainder_counts[split_size * size % total_rows] += count
    for cutoff_remainder in sorted(remainder_counts, reverse=True):
        if remaining_slots < remainder_counts[cutoff_remainder]:
            break
        remaining_slots -= remainder_counts[cutoff_remainder]

    numerator = class_size.cast("decimal(18, 0)") * split_size
    gets_extra_slot = numerator % total_rows > cutoff_remainder
    is_tied = numerator % total_rows == cutoff_remainder
    if remaining_slots:
        tied_df = add_row_number(
            class_sizes_df.where(is_tied).select("label"), ["label"], "place"
        )
        gets_extra_slot |= is_tied & (
            col("label") < tied_df.where(col("place") == remaining_slots).first().label
        )
    return call_function("div", numerator, lit(total_rows)) + gets_extra_slot.cast(
        "int"
    )


def _find_hash_cutoffs(
    hashes_df: DataFrame, class_sizes_df: DataFrame, cutoff_ranks: Sequence[Column]
) -> DataFrame:
    """Return an array per class with its n-th smallest hash for each n in `cutoff_ranks`, or null where n is 0.

    Hashes are uniform, so each cutoff lies in a range holding roughly 10 * sqrt(class size) rows. Only the
    hashes in that range are collected and sorted; those below it are just counted.
    """
    ranks_df = class_sizes_df.select(
        "label", "size", array(*cutoff_ranks).alias("wanted")
    )
    joined_df = lookup_join(
        hashes_df,
        ranks_df,
        ["label"],
        like=HotKeyCounts(class_sizes_df, ["label"], copies="size"),
    )

    def build_cutoff_struct(n: Column) -> Column:
        rank_offset = col("draw") / 2**_SAMPLE_HASH_BITS * col("size") - n
        margin = _MARGIN_DEVIATIONS * sqrt(n) + _MARGIN_ROWS
        rank = F.max(n) - count_if(rank_offset < -margin)
        candidates = sort_array(
            collect_list(when(F.abs(rank_offset) <= margin, col("draw")))
        )
        return struct(
            F.max(n).alias("n"),
            get(candidates, rank - 1).alias("cut"),
            get(candidates, rank).alias("next"),
        )

    cutoffs = array(
        *(
            build_cutoff_struct(col("wanted")[index])
            for index in range(len(cutoff_ranks))
        )
    )
    is_invalid = exists(
        "found", lambda x: (x.n > 0) & (x.cut.isNull() | x.cut.eqNullSafe(x.next))
    )
    cutoffs_df = (
        joined_df.groupBy("label")
        .agg(cutoffs.alias("found"))
        .select("label", "found.cut", is_invalid.alias("missed"))
    )
    cutoffs_df = materialize_small_result(cutoffs_df, "cuts")
    if not cutoffs_df.where("missed").isEmpty():
        raise ValueError("The quotas cannot be met exactly, because keys repeat")
    return cutoffs_df.drop("missed")
