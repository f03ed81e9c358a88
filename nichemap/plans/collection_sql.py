"""Reference SQL queries for `collection`."""

from nichemap.sources.schemas import TABLE_SCHEMAS

UNIONED_POSTS = """
    SELECT 'connected' AS source, * REPLACE (acnt_id::VARCHAR AS acnt_id) FROM connected_posts
    UNION ALL BY NAME
    SELECT 'weekly' AS source, * FROM weekly_posts
"""

POSTS_WITH_PROFILE_COUNTS = """
    SELECT post.* REPLACE (post.acnt_id::VARCHAR AS acnt_id),
        (SELECT count(*) FROM connected_profiles profile WHERE profile.acnt_id = post.acnt_id) AS profile_rows
    FROM connected_posts post
"""

COLUMN_PROFILE = " UNION ALL ".join(
    f"""
    SELECT '{table}' AS table_name, '{column.name}' AS column_name, {position} AS column_no,
        '{column.dataType.simpleString()}' AS data_type, count(*) AS row_count, count({column.name}) AS non_null
    FROM {table}
    """
    for table in (
        "weekly_profiles",
        "weekly_posts",
        "connected_profiles",
        "connected_posts",
    )
    for position, column in enumerate(TABLE_SCHEMAS[table], start=1)
)

ACCOUNT_COVERAGE = """
    WITH profiles AS (SELECT feed, iso_year, iso_week, acnt_id, count(*) AS n FROM weekly_profiles GROUP BY ALL),
    posts AS (SELECT feed, iso_year, iso_week, acnt_id, count(*) AS n FROM weekly_posts GROUP BY ALL)
    SELECT feed, iso_year, iso_week, acnt_id,
        coalesce(profiles.n, 0) AS profile_rows, coalesce(posts.n, 0) AS post_rows,
        coalesce(profiles.n * posts.n, profiles.n, posts.n) AS joined_rows,
        CASE WHEN posts.n IS NULL THEN 'no_posts' WHEN profiles.n IS NULL THEN 'no_profile' ELSE 'both' END AS status
    FROM profiles FULL JOIN posts USING (feed, iso_year, iso_week, acnt_id)
    WHERE acnt_id IS NOT NULL
"""

DISTINCT_CONNECTED_POSTS = """
    SELECT * FROM connected_posts
    QUALIFY row_number() OVER (
        PARTITION BY media_id
        ORDER BY acnt_id, media_cn, media_type_nm, reels_feed_type_nm, media_url_addr, media_unq_url_addr,
            tmnl_url_addr, reg_dt, acnt_conn_yn, feed_share_yn, cmnt_actvtn_yn
    ) = 1
"""

FOLDER_COUNTS = """
    SELECT feed, iso_year, iso_week, count(*) AS row_count, count(media_cn) AS caption_rows,
        count(DISTINCT acnt_id) AS accounts, count(DISTINCT media_id) AS posts, count(DISTINCT media_cn) AS captions
    FROM weekly_posts
    GROUP BY ALL
"""

# The exact counts that `approx_count_summary` estimates.
WEEK_COUNTS = """
    SELECT iso_year, iso_week, count(*) AS row_count,
        count(DISTINCT acnt_id) AS accounts, count(DISTINCT media_id) AS posts, count(DISTINCT media_cn) AS captions
    FROM weekly_posts
    GROUP BY GROUPING SETS ((iso_year, iso_week), ())
"""
