"""DuckDB SQL for the expected output of the `posts` streams after all weekly posts are processed."""

from nichemap.plans.posts_sql import CLASSIFIED_POSTS
from nichemap.plans.shared_sql import clean_text_sql

LANDED_POSTS = "SELECT *, [isoyear(load_dt), week(load_dt)] > [iso_year, iso_week] AS late FROM weekly_posts"

POST_PREDICTIONS = (
    f"SELECT * EXCLUDE (probabilities, top_label_idx) FROM ({CLASSIFIED_POSTS})"
)

FIRST_VERSIONS = """
    SELECT media_id, load_dt, acnt_id, media_cn, count(*) OVER (PARTITION BY media_id) AS times_seen FROM weekly_posts
    QUALIFY row_number() OVER (PARTITION BY media_id ORDER BY load_dt, acnt_id, media_cn) = 1
"""

LABELLING_QUEUE = f"""
    SELECT DISTINCT media_cn, {clean_text_sql("media_cn")} AS media_cn_cleaned
    FROM weekly_posts ANTI JOIN (SELECT * FROM chat_replies WHERE task = 'label' AND reply IS NOT NULL) USING (media_id)
    WHERE media_cn IS NOT NULL
"""
