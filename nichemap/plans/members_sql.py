"""SQL equivalents of the `members` plans."""

from nichemap.plans.posts_sql import CLASSIFIED_POSTS
from nichemap.plans.shared_sql import extract_handle_sql, union_profiles_sql
from nichemap.plans.weekly_sql import with_member_sql

_HANDLES = f"(SELECT DISTINCT acnt_id, acnt_nm FROM {union_profiles_sql()} WHERE acnt_id IS NOT NULL)"

MEMBER_ENTRIES = """
    SELECT DISTINCT user_id, member_uid, add1 FROM members LEFT JOIN seller_stats USING (user_id) WHERE add1 <> ''
"""

MEMBER_DIRECTORY = f"""
    SELECT user_id, coalesce(member_uid, 0) AS member_uid, add1, {extract_handle_sql("add1")} AS acnt_nm FROM ({MEMBER_ENTRIES})
"""

POSTS_WITH_MEMBERS = f"""
    SELECT feed, iso_year, iso_week, acnt_id, acnt_nm, media_id, top_label, user_id, member_uid
    FROM ({CLASSIFIED_POSTS}) LEFT JOIN ({MEMBER_DIRECTORY}) USING (acnt_nm)
"""

FIRST_MEMBER_MATCHES = f"SELECT * FROM {with_member_sql(_HANDLES)}"

MEMBER_MATCH_AUDIT = f"""
    WITH counted AS (
        SELECT uid, {extract_handle_sql("add1")} AS acnt_nm,
            (SELECT count(*) FROM {_HANDLES} known WHERE known.acnt_nm = add1) AS raw_accounts,
            (SELECT count(*) FROM {_HANDLES} known WHERE known.acnt_nm = {extract_handle_sql("add1")}) AS normalized_accounts
        FROM members
        WHERE add1 <> ''
    )
    SELECT *,
        CASE WHEN raw_accounts > 0 THEN 'raw' WHEN normalized_accounts > 0 THEN 'normalized_only' ELSE 'none' END
            AS status
    FROM counted
"""
