"""Matching accounts to members of the service."""

from pyspark.sql import DataFrame, SparkSession

from nichemap.functions.columns import all_not_null
from nichemap.functions.text import PROFILE_URL
from nichemap.operators import members
from nichemap.operators.pairing import (
    PARTITION_ACCOUNT_KEYS,
    classify_pairs,
    build_profile_post_pairs,
)
from nichemap.plans.inputs import (
    read_collected_data,
    load_supplied_model,
    read_weekly_collection,
)
from nichemap.sources.storage import materialize
from nichemap.sources.tables import read_table


def member_directory(
    spark: SparkSession, data_dir: str, profile_url: str = PROFILE_URL
) -> DataFrame:
    """Return members who registered a handle, with their seller id and the handle stripped of its URL prefix."""
    tables = (read_table(spark, data_dir, name) for name in ("members", "seller_stats"))
    return members.member_directory(*tables, profile_url)


def join_members(
    spark: SparkSession, data_dir: str, profile_url: str = PROFILE_URL
) -> DataFrame:
    """Left join classified posts to the member directory on the normalised handle.

    Posts are scored before the join to avoid repeating inference when several members share a handle.
    """
    classified = classify_pairs(
        build_profile_post_pairs(*read_weekly_collection(spark, data_dir)),
        load_supplied_model(spark, data_dir),
    )
    labelled = materialize(
        classified.select(*PARTITION_ACCOUNT_KEYS, "acnt_nm", "media_id", "top_label"),
        "post-labels",
    )
    joined = members.join_directory(
        labelled, member_directory(spark, data_dir, profile_url)
    )
    return joined.select(*labelled.columns, "user_id", "member_uid")


def lookup_first_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the first matching member for each current or past account handle, using defaults if unmatched."""
    profiles = read_collected_data(spark, data_dir).profiles
    handles = (
        profiles.where(all_not_null("acnt_id")).select("acnt_id", "acnt_nm").distinct()
    )
    return members.attach_first_member(
        handles, read_table(spark, data_dir, "members"), like=profiles
    )


def member_match_audit(
    spark: SparkSession, data_dir: str, profile_url: str = PROFILE_URL
) -> DataFrame:
    """Compare raw and normalised handle matches to find members whose account the raw lookup misses."""
    profiles = read_collected_data(spark, data_dir).profiles
    return members.audit_matches(
        read_table(spark, data_dir, "members"), profiles, profile_url
    )
