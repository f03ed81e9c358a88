"""Shared DuckDB SQL fragments used to build the reference queries in the `_sql` modules.

The queries favor simplicity over scalability and share only constants with the Spark code.
The tests compare the results of the two implementations.
"""

from collections.abc import Iterable

from nichemap.functions.text import PROFILE_URL
from nichemap.taxonomy import (
    FALLBACK_LABEL,
    KEYWORD_RULES,
    LABELS,
    REFUSAL_PHRASES,
    REJECT_LABEL,
)


def string_list_literal(values: Iterable[str]) -> str:
    """Format strings as a DuckDB list literal."""
    return "[" + ", ".join(f"'{value}'" for value in values) + "]"


WHITE_SPACE = r"\x09-\x0D\x1C-\x20\x85\xA0\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}"
LABEL_LIST = string_list_literal(LABELS)
CORRECTED_TEXT = "coalesce(nullif(spelled_checked_text, ''), media_cn_cleaned)"
RUN_WEEK = "feed = 'main' AND iso_year = 2025 AND iso_week = 1"


def clean_text_sql(text: str) -> str:
    """Build SQL that removes emoji and special characters, lowercases text and normalizes whitespace."""
    no_keycaps = rf"regexp_replace(coalesce({text}, ''), '[0-9#*]\x{{FE0F}}?\x{{20E3}}', '', 'g')"
    filtered_text = (
        f"regexp_replace({no_keycaps}, '[^가-힣A-Za-z0-9{WHITE_SPACE}]', '', 'g')"
    )
    return f"trim(regexp_replace(lower({filtered_text}), '[{WHITE_SPACE}]+', ' ', 'g'), ' ')"


def strip_whitespace_sql(text: str) -> str:
    """Build SQL that strips leading and trailing whitespace."""
    return f"regexp_replace({text}, '^[{WHITE_SPACE}]+|[{WHITE_SPACE}]+$', '', 'g')"


def is_blank_sql(text: str) -> str:
    """Build SQL that checks whether text is null, empty or whitespace-only."""
    return f"(coalesce({strip_whitespace_sql(text)}, '') = '')"


def extract_handle_sql(entry: str) -> str:
    """Build SQL that extracts the handle from a member's entry by removing the profile URL and slashes."""
    return f"replace(replace({entry}, '{PROFILE_URL}', ''), '/', '')"


def label_name_sql(label_id: str) -> str:
    """Build SQL that maps a label id to its name, or null if the id is unknown."""
    return f"(CASE WHEN {label_id} >= 0 THEN {LABEL_LIST}[{label_id} + 1] END)"


def label_id_sql(name: str) -> str:
    """Build SQL that maps a label name to its id, or null if the name is unknown."""
    return f"(list_position({LABEL_LIST}, {name}) - 1)::INTEGER"


def entries(reply: str) -> str:
    """Build SQL that splits an '@'-delimited reply into a list of trimmed, non-empty labels."""
    parts = f"list_transform(string_split(coalesce({reply}, ''), '@'), lambda part: {strip_whitespace_sql('part')})"
    return f"list_filter({parts}, lambda entry: entry <> '')"


def extract_label_sql(label: str) -> str:
    """Build SQL that strips quotes and explanations from a label, using the reject label on a refusal or no match."""
    is_refusal = " OR ".join(
        f"contains({label}, '{phrase}')" for phrase in REFUSAL_PHRASES
    )
    return f"coalesce(CASE WHEN NOT ({is_refusal}) THEN regexp_extract_all({label}, '[가-힣/]+')[-1] END, '{REJECT_LABEL}')"


def keyword_relabel_sql(label: str) -> str:
    """Build SQL that remaps a label using the first matching keyword rule."""
    rules = " ".join(
        f"WHEN contains({label}, '{keyword}') THEN '{target}'"
        for keyword, target in KEYWORD_RULES.items()
    )
    return f"(CASE {rules} ELSE {label} END)"


def replace_reject_label_sql(label: str) -> str:
    """Build SQL that replaces the reject label with the fallback label."""
    return f"(CASE WHEN {label} = '{REJECT_LABEL}' THEN '{FALLBACK_LABEL}' ELSE {label} END)"


def with_repaired_labels_sql(relation: str) -> str:
    """Build a subquery that derives the primary `label`, `clean_label` and `final_label` from `label_list`."""
    return f"""(
        SELECT *, {keyword_relabel_sql("clean_label")} AS final_label
        FROM (SELECT *, {extract_label_sql("label")} AS clean_label FROM (SELECT *, label_list[1] AS label FROM {relation}))
    )"""


def union_profiles_sql(weekly_filter: str = "true") -> str:
    """Build a subquery that unions weekly and connected profiles."""
    columns = (
        "acnt_id::VARCHAR AS acnt_id, acnt_nm, acnt_sub_nm, intro_txt, follower_cnt"
    )
    return f"""(
        SELECT {columns} FROM weekly_profiles WHERE {weekly_filter}
        UNION ALL SELECT {columns} FROM connected_profiles
    )"""


def union_posts_sql(
    weekly_filter: str = "true", connected_table: str = "connected_posts"
) -> str:
    """Build a subquery that unions weekly and connected posts."""
    columns = "acnt_id::VARCHAR AS acnt_id, media_id, media_cn"
    return f"(SELECT {columns} FROM weekly_posts WHERE {weekly_filter} UNION ALL SELECT {columns} FROM {connected_table})"


def profile_post_pairs_sql(profiles: str, posts: str, join_keys: str) -> str:
    """Build a subquery that joins profiles to posts and concatenates cleaned `name`, `bio` and `caption` as `fields`.

    Pairs are dropped if any of the three is empty after cleaning.
    """
    return f"""(
        SELECT profile.*, media_id, caption, name || ' [SEP] ' || bio || ' [SEP] ' || caption AS fields
        FROM (SELECT *, {clean_text_sql("acnt_sub_nm")} AS name, {clean_text_sql("intro_txt")} AS bio FROM {profiles}) profile
        JOIN (SELECT *, {clean_text_sql("media_cn")} AS caption FROM {posts}) post USING ({join_keys})
        WHERE name <> '' AND bio <> '' AND caption <> ''
    )"""


def score_rows_sql(relation: str, text_col: str, *model_names: str) -> str:
    """Build a subquery that scores `text_col` with a model from `model_weights`, or the mean logits of several."""
    max_words = 510 if model_names == ("fields",) else 126
    weight_sums = ", ".join(
        f"coalesce(sum(weight_milli) FILTER (label_idx = {k}), 0)"
        for k in range(len(LABELS))
    )
    words = f"regexp_extract_all(input, '[^{WHITE_SPACE}]+')[:{max_words}]"
    return f"""(
        WITH given AS MATERIALIZED (SELECT *, coalesce({text_col}, '') AS input FROM {relation}),
        inputs AS (SELECT DISTINCT input FROM given),
        tokens AS (SELECT input, unnest(['[CLS]'] || {words} || ['[SEP]']) AS token FROM inputs),
        weights AS (SELECT * FROM model_weights WHERE list_contains({string_list_literal(model_names)}, model_nm)),
        sums AS (SELECT input, [{weight_sums}] AS milli FROM tokens LEFT JOIN weights USING (token) GROUP BY input),
        odds AS (
            SELECT input, (list_position(milli, list_max(milli)) - 1)::INTEGER AS top_label_idx,
                list_transform(milli, lambda total: exp((total - list_max(milli)) / {1000 * len(model_names)})) AS odds
            FROM sums
        )
        SELECT given.*, top_label_idx, {label_name_sql("top_label_idx")} AS top_label, 1 / list_sum(odds) AS top_prob,
            list_transform(odds, lambda share: share / list_sum(odds)) AS probabilities
        FROM given JOIN odds USING (input)
    )"""


def rank_votes_sql(votes: str, group_keys: str) -> str:
    """Build a subquery that aggregates each group's label votes into `votes`, `main_category` and `top_3_category`."""
    return f"""(
        SELECT {group_keys}, sum(votes)::BIGINT AS votes,
            first(top_label ORDER BY votes DESC, top_label) AS main_category,
            array_to_string(list(top_label ORDER BY votes DESC, top_label)[:3], '@') AS top_3_category
        FROM (SELECT {group_keys}, top_label, count(*) AS votes FROM {votes} GROUP BY ALL)
        GROUP BY {group_keys}
    )"""
