"""Reference SQL queries for `corpora`. The exact rows selected by sampling cannot be reproduced here."""

from nichemap.plans.shared_sql import (
    CORRECTED_TEXT,
    is_blank_sql,
    label_id_sql,
    label_name_sql,
    strip_whitespace_sql,
    string_list_literal,
)
from nichemap.taxonomy import RARE_LABELS

_FIRST_ROW_PER_CAPTION = (
    "QUALIFY row_id = min(row_id) OVER (PARTITION BY media_cn_cleaned)"
)
_JOINED_BY_CAPTION = f"""(
    SELECT reviewed.*, text, label_id
    FROM (SELECT * FROM reviewed_labels {_FIRST_ROW_PER_CAPTION}) reviewed
    JOIN (SELECT *, {CORRECTED_TEXT} AS text FROM spell_checked {_FIRST_ROW_PER_CAPTION}) checked
        ON reviewed.media_cn_cleaned IS NOT DISTINCT FROM checked.media_cn_cleaned
)"""

SHEETS_JOINED_BY_ROW_ID = f"""
    SELECT coalesce(reviewed.row_id, checked.row_id) AS row_id,
        CASE WHEN checked.row_id IS NULL THEN 'reviewed' WHEN reviewed.row_id IS NULL THEN 'checked' ELSE 'both' END
            AS found_in,
        revised_label, label_id, text
    FROM reviewed_labels reviewed
    FULL JOIN (SELECT *, {CORRECTED_TEXT} AS text FROM spell_checked) checked ON reviewed.row_id = checked.row_id
"""

CLASS_DEFICIT = f"""
    SELECT revised_label, count(row_id) AS row_count, 500 - count(row_id) AS missing
    FROM (SELECT unnest({string_list_literal(RARE_LABELS)}) AS revised_label) LEFT JOIN reviewed_labels USING (revised_label)
    GROUP BY revised_label
    HAVING count(row_id) < 500
"""

GENERATED_LINES = f"""
    WITH replies AS (
        SELECT call_id, asked_label,
            list_filter(string_split({strip_whitespace_sql("reply")}, chr(10)), lambda line: NOT {is_blank_sql("line")}) AS lines
        FROM chat_replies
        WHERE task = 'augment'
    )
    SELECT call_id, line_no::INTEGER AS line_no, asked_label AS revised_label, {strip_whitespace_sql("ltrim(line, '- ')")} AS text
    FROM (SELECT *, unnest(lines) AS line, generate_subscripts(lines, 1) AS line_no FROM replies)
"""

BALANCED_CORPUS = f"""
    SELECT 'real' AS origin, row_id AS source_id, 0 AS line_no, {CORRECTED_TEXT} AS text, label_id FROM spell_checked
    UNION ALL
    SELECT 'generated', call_id, line_no, text, {label_id_sql("revised_label")}
    FROM ({GENERATED_LINES})
    WHERE revised_label IN (SELECT revised_label FROM ({CLASS_DEFICIT}))
        AND call_id IN (
            SELECT max(call_id) FROM chat_replies WHERE task = 'augment' AND reply IS NOT NULL GROUP BY asked_label
        )
"""

MULTILABEL_CORPUS = f"""
    SELECT row_id, text, {label_name_sql("label_id")} AS single_label, label_id, label_list AS multi_label FROM {_JOINED_BY_CAPTION}
"""

MULTICOLUMN_CORPUS = f"""
    SELECT row_id, acnt_sub_nm_cleaned, intro_txt_cleaned, text, revised_label AS single_label, label_id, label_list
    FROM {_JOINED_BY_CAPTION}
"""

REVIEWED_LABELS_FROM_CSV = """
    SELECT row_id, nullif(acnt_id, '') AS acnt_id, nullif(acnt_nm, '') AS acnt_nm,
        nullif(acnt_sub_nm_cleaned, '') AS acnt_sub_nm_cleaned, nullif(intro_txt_cleaned, '') AS intro_txt_cleaned,
        nullif(media_cn_cleaned, '') AS media_cn_cleaned, label_list, nullif(revised_label, '') AS revised_label
    FROM reviewed_labels
"""
