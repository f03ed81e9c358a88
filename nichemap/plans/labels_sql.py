"""SQL equivalents of the `labels` plans."""

from nichemap.plans.shared_sql import (
    LABEL_LIST,
    is_blank_sql,
    entries,
    replace_reject_label_sql,
    label_id_sql,
    label_name_sql,
    with_repaired_labels_sql,
)
from nichemap.taxonomy import KEYWORD_RULES, REJECT_LABEL

_CALLS = with_repaired_labels_sql(
    f"(SELECT *, {entries('reply')} AS label_list FROM chat_replies WHERE task = 'label')"
)
_KEYWORDS = " ".join(
    f"WHEN contains(clean_label, '{keyword}') THEN '{keyword}'"
    for keyword in KEYWORD_RULES
)

LATEST_CORRECTIONS = f"""
    SELECT media_id, revised_label AS correction FROM label_overrides
    WHERE NOT {is_blank_sql("revised_label")}
    QUALIFY edit_id = max(edit_id) OVER (PARTITION BY media_id)
"""

SPLIT_LABELS = f"SELECT call_id, label_list, label FROM {_CALLS}"

CLEANED_LABELS = f"SELECT call_id, label, clean_label FROM {_CALLS}"

KEYWORD_LABELS = f"SELECT call_id, clean_label, CASE {_KEYWORDS} END AS keyword, final_label FROM {_CALLS}"

OVERRIDDEN_LABELS = f"""
    SELECT media_id, final_label AS auto_label, coalesce(correction, final_label) AS revised_label,
        correction IS NOT NULL AS overridden
    FROM {_CALLS} LEFT JOIN ({LATEST_CORRECTIONS}) USING (media_id)
    WHERE media_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY media_id ORDER BY reply IS NULL, call_id DESC) = 1
"""

STRAY_LABELS = f"""
    SELECT final_label, count(*) AS calls, count(DISTINCT media_id) AS posts, min(call_id) AS first_call_id
    FROM {_CALLS}
    WHERE final_label <> '{REJECT_LABEL}' AND NOT list_contains({LABEL_LIST}, final_label)
    GROUP BY ALL
"""

CHAT_AGREEMENT = f"""
    WITH labels AS (
        SELECT {replace_reject_label_sql("revised_label")} AS revised_label, {replace_reject_label_sql("final_label")} AS chat_label
        FROM {with_repaired_labels_sql("reviewed_labels")}
    )
    SELECT revised_label, count(*) AS row_count, count(*) FILTER (chat_label = revised_label) AS agreed,
        agreed / row_count AS agreement
    FROM labels
    WHERE revised_label IS NOT NULL
    GROUP BY revised_label
"""

LABEL_HISTOGRAM = """
    SELECT revised_label, count(*) AS row_count,
        row_number() OVER (ORDER BY count(*) DESC, revised_label)::INTEGER AS size_rank,
        (row_number() OVER (ORDER BY revised_label) - 1)::INTEGER AS dense_id
    FROM reviewed_labels
    WHERE revised_label IS NOT NULL
    GROUP BY revised_label
"""

LABEL_VOCABULARY = """
    SELECT label, row_number() OVER (ORDER BY label) - 1 AS label_no, count(*) AS row_count
    FROM (
        SELECT row_id, revised_label AS label FROM reviewed_labels
        UNION SELECT row_id, unnest(label_list) FROM reviewed_labels
    )
    WHERE label IS NOT NULL
    GROUP BY label
"""

LABEL_IDS = f"""
    SELECT row_id, revised_label, {label_id_sql("revised_label")} AS revised_label_id,
        label_id, {label_name_sql("label_id")} AS single_label
    FROM reviewed_labels JOIN spell_checked USING (row_id)
"""

LABEL_VECTORS = f"""
    SELECT row_id, list_transform(
        {LABEL_LIST}, lambda name: coalesce(name = revised_label OR list_contains(label_list, name), false)::DOUBLE
    ) AS label_vector
    FROM reviewed_labels
"""
