"""SQL equivalents of the `evaluation` plans."""

from nichemap.plans.corpora_sql import BALANCED_CORPUS, MULTICOLUMN_CORPUS
from nichemap.plans.shared_sql import CORRECTED_TEXT, label_name_sql, score_rows_sql
from nichemap.taxonomy import LABELS

_LABELLED = "(SELECT * FROM spell_checked WHERE label_id BETWEEN 0 AND 25)"
_FIELDS = "concat(acnt_sub_nm_cleaned, ' [SEP] ', intro_txt_cleaned, ' [SEP] ', text)"
_MODELS = {"text_a": ["text_a"], "text_b": ["text_b"], "ensemble": ["text_a", "text_b"]}

MULTICOLUMN_PREDICTIONS = f"""
    SELECT row_id, label_id, probabilities, top_label_idx, top_label, top_prob, top_label_idx = label_id AS correct
    FROM {score_rows_sql(f"({MULTICOLUMN_CORPUS})", _FIELDS, "fields")}
"""

CORPUS_PREDICTIONS = f"""
    SELECT origin, source_id, line_no, text, top_label_idx AS predicted_label
    FROM {score_rows_sql(f"({BALANCED_CORPUS})", "text", "text_b")}
"""

ENSEMBLE_PREDICTIONS = f"""
    SELECT origin, source_id, line_no, text, top_label_idx AS predicted_label, top_prob
    FROM {score_rows_sql(f"({BALANCED_CORPUS})", "text", *_MODELS["ensemble"])}
"""

MODEL_ACCURACIES = " UNION ALL ".join(f"""
    SELECT '{name}' AS model_nm, count(*) AS row_count, count(*) FILTER (top_label_idx = label_id) AS correct,
        avg((top_label_idx = label_id)::INTEGER) AS accuracy
    FROM {score_rows_sql(_LABELLED, CORRECTED_TEXT, *models)}
    """ for name, models in _MODELS.items())

LABEL_ACCURACIES = f"""
    WITH predictions AS MATERIALIZED (SELECT * FROM {score_rows_sql(_LABELLED, CORRECTED_TEXT, *_MODELS["ensemble"])}),
    totals AS (
        SELECT label_id, count(*) AS row_count, count(*) FILTER (top_label_idx = label_id) AS correct
        FROM predictions GROUP BY label_id
    ),
    confusions AS (
        SELECT label_id, top_label_idx AS confused_with, count(*) AS mistakes FROM predictions
        WHERE top_label_idx <> label_id
        GROUP BY label_id, top_label_idx
        QUALIFY row_number() OVER (PARTITION BY label_id ORDER BY count(*) DESC, top_label_idx) = 1
    )
    SELECT label_id, {label_name_sql("label_id")} AS label, row_count, correct, correct / row_count AS accuracy,
        confused_with, coalesce(mistakes, 0) AS confused_rows
    FROM totals LEFT JOIN confusions USING (label_id)
"""

PROBABILITY_COLUMNS = f"""
    SELECT row_id, {", ".join(f"probabilities[{k + 1}] AS prob_{k}" for k in range(len(LABELS)))}
    FROM {score_rows_sql("spell_checked", CORRECTED_TEXT, "text_b")}
"""
