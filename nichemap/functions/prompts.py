"""Chat prompt templates rendered from column values."""

from collections.abc import Sequence
from string import Formatter

from pyspark.sql import Column
from pyspark.sql.functions import array_join, concat, lit, transform

from nichemap.functions.columns import ColumnOrName, as_column
from nichemap.functions.text import or_empty
from nichemap.taxonomy import LABEL_SEPARATOR, LABELS, REJECT_LABEL

LABELLING_TEMPLATE = (
    "Labels: {labels}\n"
    "Name: {name}\n"
    "Bio: {bio}\n"
    "Post: {caption}\n"
    f"Give up to 3 labels joined by {LABEL_SEPARATOR}, or {REJECT_LABEL} if unsure."
)
FEW_SHOT_TEMPLATE = (
    "Examples of {label}:\n{examples}Write {missing} new texts, one per line."
)


def fill_template(template: str, **values: ColumnOrName) -> Column:
    """Substitute each row's values into the template's `{name}` placeholders. Null is treated as ''."""
    parts = []
    for literal, field, _, _ in Formatter().parse(template):
        parts.append(lit(literal))
        if field is None:
            continue
        if field not in values:
            raise ValueError(
                f"The template asks for {{{field}}}, but only {sorted(values)} are available"
            )
        parts.append(or_empty(as_column(values[field]).cast("string")))
    return concat(*parts)


def labelling_prompt(
    name: ColumnOrName,
    bio: ColumnOrName,
    caption: ColumnOrName,
    template: str = LABELLING_TEMPLATE,
    labels: Sequence[str] = LABELS,
) -> Column:
    """Build the prompt for labelling a post. The template may use {labels}, {name}, {bio} and {caption}."""
    return fill_template(
        template, labels=lit(", ".join(labels)), name=name, bio=bio, caption=caption
    )


def few_shot_prompt(
    label: ColumnOrName,
    examples: ColumnOrName,
    num_missing: ColumnOrName,
    template: str = FEW_SHOT_TEMPLATE,
) -> Column:
    """Build a few-shot prompt to generate texts for a class. The template may use {label}, {missing} and {examples}.

    {examples} expands to one bulleted line per example, each ending in a newline.
    """
    bullets = transform(examples, lambda text: concat(lit("- "), text, lit("\n")))
    return fill_template(
        template, label=label, examples=array_join(bullets, ""), missing=num_missing
    )
