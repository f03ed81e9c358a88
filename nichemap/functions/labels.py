"""Parsing, repairing and encoding category labels."""

import re
from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_position,
    array_remove,
    array_union,
    coalesce,
    get,
    lit,
    nullif,
    regexp_extract_all,
    split,
    transform,
    try_element_at,
    when,
)

from nichemap.functions.columns import ColumnOrName, as_column, let, map_lookup
from nichemap.functions.text import or_empty, strip
from nichemap.taxonomy import (
    FALLBACK_LABEL,
    KEYWORD_RULES,
    LABEL_SEPARATOR,
    LABELS,
    REFUSAL_PHRASES,
    REJECT_LABEL,
)


def split_labels(reply: ColumnOrName) -> Column:
    """Split an 'a@b@c' reply into stripped, non-empty labels, preserving order. Null yields an empty array."""
    return array_remove(transform(split(or_empty(reply), LABEL_SEPARATOR), strip), "")


def primary_label(label_list: ColumnOrName) -> Column:
    """Return the first label in the list, or null if there is none."""
    return get(label_list, 0)


def clean_label(label: ColumnOrName, allowlist: Sequence[str] = ()) -> Column:
    """Extract the category from a verbose reply by taking its last run of Hangul and '/' characters.

    Refusals and replies with no match map to the reject label. This includes the category 'IT'
    unless it is in `allowlist`, whose values pass through unchanged.
    """
    refusal_pattern = "|".join(map(re.escape, REFUSAL_PHRASES))

    def extract(reply: Column) -> Column:
        last_match = try_element_at(
            regexp_extract_all(reply, lit("[가-힣/]+"), 0), lit(-1)
        )
        return when(reply.isin(*allowlist), reply).when(
            ~reply.rlike(refusal_pattern), last_match
        )

    return coalesce(let(label, extract), lit(REJECT_LABEL))


def first_keyword(
    label: ColumnOrName, rules: Mapping[str, str] = KEYWORD_RULES
) -> Column:
    """Return the first keyword, in rule order, that the label contains, or null if none matches."""
    return let(
        label,
        lambda text: get(
            F.filter(lit(list(rules)), lambda keyword: text.contains(keyword)), 0
        ),
    )


def relabel(label: ColumnOrName, rules: Mapping[str, str] = KEYWORD_RULES) -> Column:
    """Map the label using the first matching keyword rule. Unmatched labels are unchanged."""
    return let(
        label,
        lambda text: coalesce(map_lookup(first_keyword(text, rules), rules), text),
    )


def repair_label(label: ColumnOrName, allowlist: Sequence[str] = ()) -> Column:
    """Apply `clean_label`, then `relabel`. The result is never null, but may not be a valid category."""
    return relabel(clean_label(label, allowlist))


def replace_reject_with_fallback(label: ColumnOrName) -> Column:
    """Replace the reject label, which no model predicts, with the fallback category."""
    label = as_column(label)
    return when(label == REJECT_LABEL, FALLBACK_LABEL).otherwise(label)


def label_id(name: ColumnOrName, labels: Sequence[str] = LABELS) -> Column:
    """Return the id of a label, or null if it has no exact match in `labels`."""
    return (
        nullif(array_position(lit(list(labels)), as_column(name)), lit(0)) - 1
    ).cast("int")


def label_name(index: ColumnOrName, labels: Sequence[str] = LABELS) -> Column:
    """Return the label for an id, or null if the id is out of range."""
    return get(lit(list(labels)), as_column(index))


def is_label_id(index: ColumnOrName, labels: Sequence[str] = LABELS) -> Column:
    """Check whether `index` is a valid label id."""
    return as_column(index).between(0, len(labels) - 1)


def merge_labels(label: ColumnOrName, label_list: ColumnOrName) -> Column:
    """Merge a single label with a label list, dropping duplicates and nulls."""
    return array_compact(array_union(array(label), coalesce(label_list, array())))


def multi_hot(label_list: ColumnOrName, labels: Sequence[str] = LABELS) -> Column:
    """Multi-hot encode a label list in id order: 1.0 for labels that are present, otherwise 0.0."""

    def encode(row_labels: Column) -> Column:
        return transform(
            lit(list(labels)),
            lambda label: when(array_contains(row_labels, label), 1.0).otherwise(0.0),
        )

    return let(label_list, encode)
