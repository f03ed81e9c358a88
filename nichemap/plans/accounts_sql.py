"""Reference SQL queries for `accounts`."""

from nichemap.plans.collection_sql import DISTINCT_CONNECTED_POSTS
from nichemap.plans.posts_sql import SCORED_PAIRS
from nichemap.plans.shared_sql import (
    LABEL_LIST,
    RUN_WEEK,
    clean_text_sql,
    rank_votes_sql,
    union_posts_sql,
)
from nichemap.plans.weekly_sql import (
    RUN_POSTS,
    RUN_PROFILES,
    WEEKLY_CATEGORIES,
    categorize_accounts_sql,
    voting_pairs_sql,
)
from nichemap.taxonomy import FALLBACK_LABEL

PREVIEW_CATEGORIES = f"""
    SELECT * EXCLUDE (votes) FROM {categorize_accounts_sql(RUN_PROFILES, union_posts_sql(RUN_WEEK, f"({DISTINCT_CONNECTED_POSTS})"))}
"""

EXTERNAL_FEED_CATEGORIES = f"""
    WITH voting AS (
        SELECT * FROM {SCORED_PAIRS}
        WHERE feed = 'external_2' AND iso_year = 2025 AND iso_week = 1
            AND acnt_nm IS NOT NULL AND acnt_conn_yn IS NOT NULL
    )
    SELECT acnt_id, acnt_nm, acnt_conn_yn, main_category, top_3_category, votes
    FROM {rank_votes_sql("voting", "acnt_id, acnt_nm, acnt_conn_yn")}
"""

# Sum probabilities in sorted order so that labels with identical probabilities tie exactly.
CATEGORIES_BY_PROBABILITY = f"""
    WITH shares AS (
        SELECT acnt_id, unnest({LABEL_LIST}) AS label, unnest(probabilities) AS share
        FROM {voting_pairs_sql(RUN_PROFILES, RUN_POSTS)}
    ),
    means AS (SELECT acnt_id, label, list_avg(list_sort(list(share))) AS mean_prob FROM shares GROUP BY acnt_id, label)
    SELECT acnt_id, row_number() OVER (PARTITION BY acnt_id ORDER BY mean_prob DESC, label)::INTEGER AS label_rank,
        label, mean_prob
    FROM means
    QUALIFY label_rank <= 3
"""

FALLBACK_ACCOUNTS = f"""
    WITH profiles AS (SELECT * FROM {RUN_PROFILES} WHERE acnt_id IS NOT NULL),
    posts AS (SELECT * FROM {RUN_POSTS} WHERE acnt_id IS NOT NULL),
    handled AS (SELECT * FROM profiles WHERE acnt_nm IS NOT NULL),
    filled AS (SELECT * FROM handled WHERE {clean_text_sql("acnt_sub_nm")} <> '' AND {clean_text_sql("intro_txt")} <> '')
    SELECT acnt_id, acnt_nm,
        CASE WHEN acnt_id NOT IN (SELECT acnt_id FROM profiles) THEN 'no_profile'
            WHEN acnt_id NOT IN (SELECT acnt_id FROM handled) THEN 'no_handle'
            WHEN acnt_id NOT IN (SELECT acnt_id FROM filled) THEN 'empty_profile'
            ELSE 'empty_captions' END AS reason,
        post_rows, '{FALLBACK_LABEL}' AS main_category, top_3_category
    FROM ({WEEKLY_CATEGORIES}) JOIN (SELECT acnt_id, count(*) AS post_rows FROM posts GROUP BY ALL) USING (acnt_id)
    WHERE top_3_category IS NULL
"""

ACCOUNT_VOTES = f"""
    SELECT iso_year, iso_week, acnt_id, acnt_nm, top_label AS label, count(*) AS votes
    FROM {SCORED_PAIRS} WHERE acnt_nm IS NOT NULL GROUP BY ALL
"""

TOP_LABELS_PER_ACCOUNT = f"""
    SELECT iso_year, iso_week, acnt_id, acnt_nm,
        row_number() OVER (account ORDER BY votes DESC, label)::INTEGER AS label_rank,
        label, votes, (sum(votes) OVER account)::BIGINT AS total_votes
    FROM ({ACCOUNT_VOTES})
    WINDOW account AS (PARTITION BY iso_year, iso_week, acnt_id, acnt_nm)
    QUALIFY label_rank <= 3
"""

CATEGORY_SUMMARY = f"""
    WITH run AS MATERIALIZED ({WEEKLY_CATEGORIES}),
    mentions AS (SELECT unnest(string_split(top_3_category, '@')) AS mentioned FROM run)
    SELECT label, count(acnt_id) AS accounts,
        count(acnt_id) FILTER (top_3_category IS NULL) AS fallback_accounts,
        count(*) FILTER (member_uid <> 0) AS member_accounts,
        count(*) FILTER (is_connected = 'y') AS connected_accounts,
        (SELECT count(*) FROM mentions WHERE mentioned = label) AS top_3_accounts
    FROM (SELECT unnest({LABEL_LIST}) AS label) LEFT JOIN run ON main_category = label
    GROUP BY label
"""

CATEGORY_TRANSITIONS = f"""
    SELECT earlier.main_category AS from_category, run.main_category AS to_category, count(*) AS accounts,
        count(*) FILTER (run.top_3_category IS NULL) AS fallback_accounts
    FROM ({WEEKLY_CATEGORIES}) run LEFT JOIN account_categories earlier USING (acnt_id)
    GROUP BY ALL
"""

TOP_CREATORS = f"""
    SELECT main_category,
        row_number() OVER (PARTITION BY main_category ORDER BY follower_cnt DESC, acnt_id)::INTEGER AS creator_rank,
        acnt_id, acnt_nm, follower_cnt
    FROM ({WEEKLY_CATEGORIES})
    JOIN (SELECT acnt_id, max(follower_cnt) AS follower_cnt FROM {RUN_PROFILES} GROUP BY ALL) USING (acnt_id)
    WHERE top_3_category IS NOT NULL AND follower_cnt IS NOT NULL
    QUALIFY creator_rank <= 10
"""
