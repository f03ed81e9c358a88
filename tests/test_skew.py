"""Tests that operators return correct results and balanced partitions when one key holds a third of the rows."""

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, lit, spark_partition_id, when

from nichemap.operators.pairing import build_profile_post_pairs
from nichemap.operators.partitioning import HotKeyCounts, lookup_join, many_to_many_join
from nichemap.operators.profiling import estimate_post_counts
from nichemap.operators.relational import first_per_key, add_row_number, stack_accounts
from tests.comparing import assert_same_rows

NUM_ROWS = 48_000


def max_partition_fraction(df: DataFrame) -> float:
    sizes = [count for _, count in df.groupBy(spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


def make_skewed_df(spark, hot_key: int | None) -> DataFrame:
    """Return a DataFrame in which a third of the rows are exact duplicates with key `hot_key`."""
    key = when(col("id") % 3 == 0, lit(hot_key).cast("long")).otherwise(col("id"))
    return spark.range(NUM_ROWS, numPartitions=24).select(key.alias("key"))


@pytest.mark.usefixtures("no_broadcasts", "no_coalescing")
@pytest.mark.parametrize("hot_key", [7, None])
def test_lookup_join_spreads_hot_key_across_partitions(spark, hot_key):
    df = make_skewed_df(spark, hot_key)
    lookup_df = spark.range(NUM_ROWS).select(col("id").alias("key"), "id")
    assert max_partition_fraction(df.join(lookup_df, "key", "left")) > 1 / 3
    assert max_partition_fraction(lookup_join(df, lookup_df, ["key"], "left")) < 1 / 5


@pytest.mark.usefixtures("no_broadcasts")
@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_plain_join(spark, how):
    df = (
        make_skewed_df(spark, 7)
        .union(make_skewed_df(spark, None))
        .where(~(col("key") > 50).eqNullSafe(True))
    )
    lookup_df = spark.createDataFrame(
        [(7, "a"), (7, "b"), (7, "b"), (8, "c"), (None, "d")], "key long, value string"
    )
    assert_same_rows(
        lookup_join(df, lookup_df, ["key"], how).collect(),
        df.join(lookup_df, "key", how).collect(),
    )


@pytest.mark.usefixtures("no_broadcasts", "no_coalescing")
def test_many_to_many_join_balances_right_side_skew(spark):
    joined_df = many_to_many_join(
        spark.range(NUM_ROWS).toDF("key"), make_skewed_df(spark, 7), ["key"]
    )
    assert max_partition_fraction(joined_df) < 1 / 4


@pytest.mark.usefixtures("no_broadcasts")
@pytest.mark.parametrize("how", ["inner", "left"])
@pytest.mark.parametrize(
    "counted", [["odd"], ["key", "odd"]], ids=["shared digests", "own digests"]
)
def test_many_to_many_join_keeps_all_pairs_with_skew_on_both_sides(spark, how, counted):
    key = when(col("id") % 3 == 0, 7).when(col("id") % 5 != 0, col("id")).alias("key")
    join_keys = [key, (key % 2).alias("odd")]
    left_df = spark.range(300, numPartitions=5).select(*join_keys, "id")
    right_df = spark.range(100, numPartitions=2).select(
        *join_keys, col("id").alias("partner")
    )
    key_counts = HotKeyCounts(left_df, counted), HotKeyCounts(right_df, counted)
    joined_df = many_to_many_join(left_df, right_df, ["key", "odd"], how, *key_counts)
    assert_same_rows(
        joined_df.collect(), left_df.join(right_df, ["key", "odd"], how).collect()
    )


@pytest.mark.parametrize("partitions", [8, 1_200])
def test_salt_bucket_count_scales_with_key_frequency_and_shuffle_partitions(
    spark, partitions
):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", partitions)
    key_expr = "CASE WHEN id % 2 = 0 THEN -1 WHEN id % 8 = 1 THEN -2 ELSE id END AS key"
    key_counts = HotKeyCounts(
        session.range(NUM_ROWS, numPartitions=2).selectExpr(key_expr), ["key"]
    )
    salt_buckets_df = key_counts.with_pieces(
        session.range(-2, 4, numPartitions=1).toDF("key"), "pieces"
    ).dropna()
    assert dict(salt_buckets_df.collect()) == {-1: 4 * partitions, -2: partitions}
    preaggregated_counts = HotKeyCounts(
        key_counts.rows.groupBy("key").count(), ["key"], copies="count"
    )
    assert_same_rows(
        preaggregated_counts.heavy_hitters.collect(), key_counts.heavy_hitters.collect()
    )


@pytest.mark.usefixtures("no_broadcasts")
@pytest.mark.parametrize("join", [lookup_join, many_to_many_join])
def test_temporary_columns_do_not_collide_with_input_columns(spark, join):
    def make_df(num_rows, *columns):
        return spark.range(num_rows).selectExpr(
            "id % 2 * id AS key", *(f"'{name}' AS {name}" for name in columns)
        )

    left_df = make_df(40, "_piece", "__PIECE", "_real", "_partner_pieces_digest")
    right_df = make_df(10, "_partner_piece", "_pieces", "___pieces")
    joined_df = join(left_df, right_df, ["key"], "left")
    expected_df = left_df.join(right_df, "key", "left")
    assert joined_df.columns == expected_df.columns
    assert_same_rows(joined_df.collect(), expected_df.collect())


@pytest.mark.usefixtures("no_broadcasts")
def test_inaccurate_skew_hint_does_not_change_result(spark):
    df = spark.range(100).toDF("key")
    for hint_df in (make_skewed_df(spark, 7), df.limit(0)):
        assert_same_rows(
            lookup_join(df, df, ["key"], like=hint_df).collect(), df.collect()
        )


@pytest.mark.usefixtures("no_broadcasts")
def test_salted_join_rejects_mismatched_key_types_and_full_outer_join(spark):
    with pytest.raises(TypeError, match="different types"):
        lookup_join(
            spark.range(1), spark.range(1).selectExpr("cast(id AS int)"), ["id"]
        )
    with pytest.raises(ValueError, match="full"):
        lookup_join(spark.range(1), spark.range(1), ["id"], "full")


def test_pairing_spreads_hot_account_clustered_in_one_partition(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", "32")

    def make_clustered_df(num_rows, *columns):
        account_expr = f"string(if(id < {num_rows // 20}, -1, id % 2000)) AS acnt_id"
        return session.range(num_rows, numPartitions=4).selectExpr(
            account_expr, *(f"'same' AS {name}" for name in columns)
        )

    profiles_df = make_clustered_df(2_000, "acnt_nm", "acnt_sub_nm", "intro_txt")
    posts_df = make_clustered_df(20_000, "media_id", "media_cn")
    pairs_df = build_profile_post_pairs(profiles_df, posts_df, ["acnt_id"])
    assert max_partition_fraction(pairs_df) < 0.15
    expected_df = profiles_df.join(posts_df, "acnt_id")
    assert_same_rows(
        pairs_df.groupBy("acnt_id").count().collect(),
        expected_df.groupBy("acnt_id").count().collect(),
    )


@pytest.mark.usefixtures("no_broadcasts", "no_coalescing")
def test_salting_is_independent_of_row_order_within_partition(spark):
    def get_partition_assignments(ids_df):
        df = ids_df.selectExpr("0L AS key", "id", "map(id, id) AS unhashable")
        joined_df = lookup_join(df, spark.range(1).toDF("key"), ["key"])
        return dict(joined_df.select("id", spark_partition_id()).collect())

    assignments = get_partition_assignments(spark.range(0, 500, 1, numPartitions=1))
    assert assignments == get_partition_assignments(
        spark.range(499, -1, -1, numPartitions=1)
    )
    assert len(set(assignments.values())) > 4


def test_first_per_key_selects_whole_row_with_nulls_last(spark):
    rows = [
        ("k", None, "a"),
        ("k", 10, "b"),
        ("k", 9, None),
        ("k", 9, None),
        (None, None, None),
        (None, None, "z"),
    ]
    df = spark.createDataFrame(rows, "key string, number int, text string")
    first_rows_df = first_per_key(df, ["key"], ["number", "text"], count_as="rows")
    assert_same_rows(first_rows_df.collect(), [("k", 9, None, 4), (None, None, "z", 2)])


@pytest.mark.usefixtures("no_coalescing")
def test_rows_are_numbered_across_partitions(spark):
    numbered_df = add_row_number(spark.range(5_000), [desc("id")], "number", start=1)
    assert numbered_df.rdd.getNumPartitions() > 1
    assert dict(numbered_df.collect()) == {
        value: 5_000 - value for value in range(5_000)
    }
    assert add_row_number(spark.range(0), ["id"], "number").collect() == []


def test_stack_accounts_preserves_large_numeric_and_string_ids(spark):
    numeric_ids_df = spark.createDataFrame([(9007199254740993,)], "acnt_id long")
    string_ids_df = spark.createDataFrame(
        [("007", "x"), ("abc", None)], "acnt_id string, extra string"
    )
    assert stack_accounts(numeric_ids_df, string_ids_df).collect() == [
        ("9007199254740993", None),
        ("007", "x"),
        ("abc", None),
    ]


def test_estimates_are_independent_of_duplicates_and_partitioning(spark):
    posts_df = spark.range(150_000).selectExpr(
        "id % 2 AS week", "'' AS acnt_id", "id AS media_id", "null AS media_cn"
    )
    baseline, with_duplicates = (
        {row.week: row[2:] for row in estimate_post_counts(df, ["week"]).collect()}
        for df in (posts_df, posts_df.union(posts_df).repartition(5))
    )
    assert baseline == with_duplicates
    assert baseline[None] == (1, pytest.approx(150_000, rel=0.03), 0)
