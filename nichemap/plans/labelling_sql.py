"""SQL equivalents of the `labelling` plans."""

from nichemap.plans.labels_sql import LATEST_CORRECTIONS
from nichemap.plans.shared_sql import (
    is_blank_sql,
    clean_text_sql,
    entries,
    replace_reject_label_sql,
    union_posts_sql,
    union_profiles_sql,
    with_repaired_labels_sql,
)
from nichemap.taxonomy import LABELS, NO_REPLY, REJECT_LABEL

_TEXT_COLUMNS = "acnt_sub_nm_cleaned, intro_txt_cleaned, media_cn_cleaned"
_BOTH_BLANK = (
    f"({is_blank_sql('intro_txt_cleaned')} AND {is_blank_sql('media_cn_cleaned')})"
)
_LABEL_ID = "CASE WHEN revised_label IS NOT NULL THEN dense_rank() OVER (ORDER BY revised_label) - 1 END::INTEGER"

CANDIDATES = f"""
    WITH posts AS (
        SELECT * FROM {union_posts_sql()}
        WHERE media_cn IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY media_cn ORDER BY media_id, acnt_id) = 1
    ),
    profiles AS (
        SELECT * FROM {union_profiles_sql()}
        QUALIFY row_number() OVER (PARTITION BY acnt_id ORDER BY acnt_nm, acnt_sub_nm, intro_txt) = 1
    )
    SELECT media_cn, media_id, acnt_id, acnt_nm, {clean_text_sql("acnt_sub_nm")} AS acnt_sub_nm_cleaned,
        {clean_text_sql("intro_txt")} AS intro_txt_cleaned, {clean_text_sql("media_cn")} AS media_cn_cleaned
    FROM posts LEFT JOIN profiles USING (acnt_id)
"""

CANDIDATES_WITH_LINKS = f"""
    SELECT media_cn, media_id, acnt_nm, media_cn_cleaned FROM ({CANDIDATES}) WHERE contains(media_cn_cleaned, 'http')
"""

LABELLING_PROMPTS = f"""
    SELECT media_cn, media_id, concat_ws(
        chr(10),
        'Labels: {", ".join(LABELS)}',
        'Name: ' || acnt_sub_nm_cleaned,
        'Bio: ' || intro_txt_cleaned,
        'Post: ' || media_cn_cleaned,
        'Give up to 3 labels joined by @, or {REJECT_LABEL} if unsure.'
    ) AS prompt
    FROM ({CANDIDATES})
"""

REVIEW_SHEET = f"""
    WITH replies AS (
        SELECT media_id, reply FROM chat_replies
        WHERE task = 'label' AND reply IS NOT NULL
        QUALIFY call_id = max(call_id) OVER (PARTITION BY media_id)
    ),
    answered AS (
        SELECT *, {entries(f"coalesce(reply, '{NO_REPLY}')")} AS label_list
        FROM ({CANDIDATES}) LEFT JOIN replies USING (media_id)
    )
    SELECT media_id, acnt_id, acnt_nm, {_TEXT_COLUMNS}, label_list, label, final_label AS clean_label
    FROM {with_repaired_labels_sql("answered")}
"""

LABELLED_CORPUS = f"""
    WITH kept AS (
        SELECT acnt_id, acnt_nm, media_id, {_TEXT_COLUMNS}, {replace_reject_label_sql("coalesce(correction, clean_label)")} AS revised_label
        FROM ({REVIEW_SHEET}) LEFT JOIN ({LATEST_CORRECTIONS}) USING (media_id)
        QUALIFY row_number() OVER (PARTITION BY acnt_id, acnt_nm, media_cn_cleaned ORDER BY media_id) = 1
    )
    SELECT *, {_LABEL_ID} AS label_id FROM kept QUALIFY length(media_cn_cleaned) > 6
"""

REVIEWED_CORPUS = f"""
    WITH kept AS (
        SELECT row_id, {_TEXT_COLUMNS}, {replace_reject_label_sql("revised_label")} AS revised_label FROM reviewed_labels
        QUALIFY row_id = min(row_id) OVER (PARTITION BY acnt_id, acnt_nm, media_cn_cleaned)
    )
    SELECT *, {_LABEL_ID} AS label_id FROM kept QUALIFY length(media_cn_cleaned) > 6 AND NOT {_BOTH_BLANK}
"""

EXCLUDED_ROWS = f"""
    SELECT row_id, CASE WHEN {_BOTH_BLANK} THEN 'blank' ELSE 'short' END AS reason,
        length(media_cn_cleaned)::INTEGER AS caption_length, revised_label
    FROM reviewed_labels
    WHERE {_BOTH_BLANK} OR media_cn_cleaned IS NULL OR length(media_cn_cleaned) <= 6
"""
