"""The common classifier interface used by the jobs."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col

from nichemap.functions.columns import ColumnOrName, as_column
from nichemap.functions.text import join_fields


@dataclass(frozen=True)
class TextSettings:
    """A model's input fields and token limit, which includes the start and end tokens.

    For word models, `max_tokens=None` disables truncation. Neural networks always require a limit.
    If `word_buckets` is set, word models use feature hashing with that many buckets.
    """

    three_fields: bool
    max_tokens: int | None
    word_buckets: int | None = None

    @property
    def max_text_tokens(self) -> int | None:
        """The token limit excluding the start and end tokens, or None if there is no limit."""
        return None if self.max_tokens is None else self.max_tokens - 2

    def model_input(
        self, name: ColumnOrName, bio: ColumnOrName, caption: ColumnOrName
    ) -> Column:
        """Build the model's input text for a post."""
        return (
            join_fields(name, bio, caption) if self.three_fields else as_column(caption)
        )


THREE_FIELDS = TextSettings(three_fields=True, max_tokens=512)
CAPTION_ONLY = TextSettings(three_fields=False, max_tokens=128)
WHOLE_CAPTION = TextSettings(three_fields=False, max_tokens=None)


class Classifier(Protocol):
    """A model that outputs one logit per label for each text."""

    labels: tuple[str, ...]
    settings: TextSettings

    def score(
        self, df: DataFrame, text: ColumnOrName, output_column: str = "logits"
    ) -> DataFrame:
        """Add the logits of `text` as an `array<double>` in label order. Null is scored like ''."""


class LabelMismatchError(ValueError):
    """Raised when a model's labels do not match the expected labels."""


@dataclass(frozen=True)
class _ReorderedClassifier:
    model: Classifier
    labels: tuple[str, ...]
    settings: TextSettings

    def score(
        self, df: DataFrame, text: ColumnOrName, output_column: str = "logits"
    ) -> DataFrame:
        logits = (
            col(output_column)[self.model.labels.index(label)] for label in self.labels
        )
        return self.model.score(df, text, output_column).withColumn(
            output_column, array(*logits)
        )


def align_labels(
    model: Classifier, labels: Sequence[str], model_name: str
) -> Classifier:
    """Return the model with its logits ordered by `labels`. Raises `LabelMismatchError` if the label names differ."""
    if sorted(model.labels) != sorted(labels):
        missing = sorted(set(labels) - set(model.labels))
        unexpected = sorted(set(model.labels) - set(labels))
        raise LabelMismatchError(
            f"The {len(model.labels)} labels of {model_name} lack {missing} and add {unexpected}"
        )
    return (
        model
        if model.labels == tuple(labels)
        else _ReorderedClassifier(model, tuple(labels), model.settings)
    )
