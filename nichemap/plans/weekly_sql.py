"""DuckDB reference queries for the jobs in `weekly`."""

from nichemap.plans.shared_sql import (
    RUN_WEEK,
    profile_post_pairs_sql,
    rank_votes_sql,
    score_rows_sql,
    union_posts_sql,
    union_profiles_sql,
)
from nichemap.taxonomy import FALLBACK_LABEL


def voting_pairs_sql(profiles: str, posts: str, join_keys: str = "acnt_id") -> str:
    """Build a subquery that scores profile-post pairs and keeps those with each account's minimum scored handle."""
    return f"""(
        SELECT * FROM {score_rows_sql(profile_post_pairs_sql(profiles, posts, join_keys), "fields", "fields")}
        QUALIFY acnt_nm = min(acnt_nm) OVER (PARTITION BY {join_keys})
    )"""


def categorize_accounts_sql(
    profiles: str, posts: str, join_keys: str = "acnt_id"
) -> str:
    """Build a subquery that returns the handle, categories and vote count of every account with posts."""
    return f"""(
        SELECT {join_keys}, coalesce(voted.acnt_nm, lowest_handle) AS acnt_nm,
            coalesce(main_category, '{FALLBACK_LABEL}') AS main_category, top_3_category, coalesce(votes, 0) AS votes
        FROM (SELECT DISTINCT {join_keys} FROM {posts} WHERE acnt_id IS NOT NULL) posting
        LEFT JOIN {rank_votes_sql(voting_pairs_sql(profiles, posts, join_keys), f"{join_keys}, acnt_nm")} voted USING ({join_keys})
        LEFT JOIN (SELECT {join_keys}, min(acnt_nm) AS lowest_handle FROM {profiles} GROUP BY ALL) handles USING ({join_keys})
    )"""


def with_member_sql(accounts: str) -> str:
    """Build a subquery that adds the member id and connection flag to each account.

    Handles are joined to raw member entries, which are deduplicated by keeping the lowest `uid`.
    """
    return f"""(
        SELECT account.*, coalesce(uid, 0) AS member_uid,
            CASE WHEN uid IS NULL THEN 'n' ELSE add1_connected END AS is_connected
        FROM {accounts} account
        LEFT JOIN (SELECT * FROM members QUALIFY uid = min(uid) OVER (PARTITION BY add1)) ON add1 = acnt_nm
    )"""


RUN_PROFILES = union_profiles_sql(RUN_WEEK)
RUN_POSTS = union_posts_sql(RUN_WEEK)

WEEKLY_CATEGORIES = f"SELECT * EXCLUDE (votes) FROM {with_member_sql(categorize_accounts_sql(RUN_PROFILES, RUN_POSTS))}"

UPSERTED_CATEGORIES = f"""
    WITH incoming AS MATERIALIZED ({WEEKLY_CATEGORIES})
    SELECT *, CASE WHEN acnt_id IN (SELECT acnt_id FROM account_categories) THEN 'updated' ELSE 'inserted' END AS action
    FROM incoming
    UNION ALL
    SELECT *, 'kept' FROM account_categories WHERE acnt_id NOT IN (SELECT acnt_id FROM incoming)
"""

_EACH_WEEK = "unnest((SELECT * FROM weeks), recursive := true)"

_STORED_AND_WEEKLY_ROWS = f"""
    WITH weeks AS (SELECT list(DISTINCT struct_pack(iso_year, iso_week)) FROM weekly_posts WHERE feed = 'main'),
    each_weeks_profiles AS (
        SELECT iso_year, iso_week, acnt_id, acnt_nm, acnt_sub_nm, intro_txt FROM weekly_profiles WHERE feed = 'main'
        UNION ALL
        SELECT {_EACH_WEEK}, acnt_id::VARCHAR, acnt_nm, acnt_sub_nm, intro_txt FROM connected_profiles
    ),
    each_weeks_posts AS (
        SELECT iso_year, iso_week, acnt_id, media_id, media_cn FROM weekly_posts WHERE feed = 'main'
        UNION ALL
        SELECT {_EACH_WEEK}, acnt_id::VARCHAR, media_id, media_cn FROM connected_posts
    ),
    runs AS (
        SELECT * EXCLUDE (votes)
        FROM {with_member_sql(categorize_accounts_sql("each_weeks_profiles", "each_weeks_posts", "acnt_id, iso_year, iso_week"))}
    )
    SELECT * FROM account_categories UNION ALL BY NAME SELECT * FROM runs
"""

BACKFILLED_CATEGORIES = f"""
    SELECT * FROM ({_STORED_AND_WEEKLY_ROWS})
    QUALIFY row_number() OVER (PARTITION BY acnt_id ORDER BY iso_year DESC NULLS LAST, iso_week DESC) = 1
"""

CATEGORY_HISTORY = f"""
    SELECT acnt_id, iso_year, iso_week,
        lag(main_category) OVER (PARTITION BY acnt_id ORDER BY iso_year NULLS FIRST, iso_week) AS previous_category,
        main_category, top_3_category IS NULL AS is_fallback
    FROM ({_STORED_AND_WEEKLY_ROWS})
    QUALIFY iso_year IS NOT NULL AND previous_category IS DISTINCT FROM main_category
"""

_EACH_FEED = "unnest(['main', 'external', 'external_2'])"

# Each feed's results, plus the existing rows with a null feed. Commit order determines which row is kept.
CATEGORIES_BY_FEED = f"""
    WITH each_feeds_profiles AS (
        SELECT feed, acnt_id, acnt_nm, acnt_sub_nm, intro_txt FROM weekly_profiles
        WHERE iso_year = 2025 AND iso_week = 1
        UNION ALL
        SELECT {_EACH_FEED}, acnt_id::VARCHAR, acnt_nm, acnt_sub_nm, intro_txt FROM connected_profiles
    ),
    each_feeds_posts AS (
        SELECT feed, acnt_id, media_id, media_cn FROM weekly_posts WHERE iso_year = 2025 AND iso_week = 1
        UNION ALL
        SELECT {_EACH_FEED}, acnt_id::VARCHAR, media_id, media_cn FROM connected_posts
    )
    SELECT * FROM account_categories
    UNION ALL BY NAME
    SELECT * EXCLUDE (votes) FROM {with_member_sql(categorize_accounts_sql("each_feeds_profiles", "each_feeds_posts", "acnt_id, feed"))}
"""
