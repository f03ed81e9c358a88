"""SQL equivalents of the `posts` plans."""

from nichemap.plans.shared_sql import (
    clean_text_sql,
    profile_post_pairs_sql,
    score_rows_sql,
)

_PARTITION_ACCOUNT_KEYS = "feed, iso_year, iso_week, acnt_id"
_PAIRS = profile_post_pairs_sql(
    "weekly_profiles", "weekly_posts", _PARTITION_ACCOUNT_KEYS
)

SCORED_PAIRS = score_rows_sql(_PAIRS, "fields", "fields")

CLEANED_CAPTIONS = f"SELECT media_id, media_cn, {clean_text_sql('media_cn')} AS media_cn_cleaned FROM weekly_posts"

CLASSIFIED_POSTS = f"""
    SELECT {_PARTITION_ACCOUNT_KEYS}, acnt_nm, media_id, probabilities, top_label_idx, top_label, top_prob FROM {SCORED_PAIRS}
"""

ENSEMBLE_POST_LABELS = f"""
    SELECT {_PARTITION_ACCOUNT_KEYS}, acnt_nm, media_id, top_label_idx AS predicted_label, top_label AS single_label, top_prob
    FROM {score_rows_sql(_PAIRS, "caption", "text_a", "text_b")}
"""

TRIAL_POSTS = f"""
    SELECT row_number() OVER (ORDER BY {_PARTITION_ACCOUNT_KEYS}, media_id NULLS LAST, name, bio, caption)::INTEGER AS trial_no,
        {_PARTITION_ACCOUNT_KEYS}, media_id, name AS acnt_sub_nm_cleaned, bio AS intro_txt_cleaned,
        caption AS media_cn_cleaned, top_label_idx AS predicted_label, top_label AS single_label
    FROM {SCORED_PAIRS}
    QUALIFY trial_no <= 300
"""
