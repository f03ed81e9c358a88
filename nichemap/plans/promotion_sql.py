"""SQL equivalents of the `promotion` plans."""

from nichemap.plans.corpora_sql import MULTICOLUMN_CORPUS
from nichemap.plans.evaluation_sql import MULTICOLUMN_PREDICTIONS
from nichemap.plans.shared_sql import label_name_sql, score_rows_sql

THREE_FIELD_MODEL_GAINS = f"""
    WITH of_captions AS (
        SELECT row_id, top_label_idx = label_id AS was_correct
        FROM {score_rows_sql(f"({MULTICOLUMN_CORPUS})", "text", "text_b")}
    )
    SELECT label_id, {label_name_sql("label_id")} AS label, count(*) AS row_count,
        count(*) FILTER (was_correct AND correct) AS both_correct,
        count(*) FILTER (correct AND NOT was_correct) AS gained, count(*) FILTER (was_correct AND NOT correct) AS lost,
        CASE WHEN gained + lost > 0 THEN (gained - lost) / sqrt(gained + lost) ELSE 0 END AS lead_score
    FROM ({MULTICOLUMN_PREDICTIONS}) JOIN of_captions USING (row_id)
    WHERE label_id BETWEEN 0 AND 25
    GROUP BY label_id
"""
