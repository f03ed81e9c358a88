"""Models built from per-label word counts, computed in a single pass over the training data."""

from collections.abc import Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_prepend,
    col,
    explode,
    lit,
    log1p,
    posexplode,
    rint,
)

from nichemap.functions.columns import ColumnOrName
from nichemap.functions.text import START_TOKEN
from nichemap.models.classifier import LabelMismatchError, TextSettings
from nichemap.models.word_model import (
    SPECIAL_TOKENS,
    MAX_BROADCAST_TOKENS,
    MILLI,
    JoinedWordModel,
    WordModel,
    from_weight_table,
    truncate_words,
    word_to_token,
)
from nichemap.sources.storage import materialize
from nichemap.taxonomy import LABELS

DEFAULT_SMOOTHING = 30.0
WORD_BUCKETS = MAX_BROADCAST_TOKENS - len(SPECIAL_TOKENS)


@dataclass(frozen=True, eq=False)
class WordCounts:
    """Word frequencies by label. Only the per-label totals are held in memory."""

    cells: DataFrame  # Columns: `token`, `label_id` and `count`.
    label_rows: np.ndarray
    label_words: np.ndarray
    settings: TextSettings
    labels: tuple[str, ...]

    def naive_bayes(
        self, smoothing: float = DEFAULT_SMOOTHING
    ) -> WordModel | JoinedWordModel:
        """Fit a multinomial naive Bayes model, with no limit on vocabulary size.

        Each word gets `smoothing` pseudo-counts, split across labels in proportion to their total word counts.
        A uniform split would bias rare words towards minority classes.
        """
        totals = self.label_words + 1
        weight = log1p(
            col("count") * lit(totals.sum() / (smoothing * totals))[col("label_id")]
        )
        word_weights = self.cells.select(
            "token",
            col("label_id").alias("label_idx"),
            rint(weight * MILLI).cast("int").alias("weight_milli"),
        )
        priors = posexplode(lit(self._prior_weights()))
        prior_weights = self.cells.sparkSession.range(1, numPartitions=1).select(
            lit(START_TOKEN), priors
        )
        return from_weight_table(
            word_weights.union(prior_weights), self.settings, self.labels
        )

    def untrained(self, word_buckets: int = WORD_BUCKETS) -> WordModel:
        """Return a model initialized with only the class priors, as the starting point for iterative training.

        Every training task holds all the weights, so words are hashed into `word_buckets` features.
        This bounds the model size without dropping any words.
        """
        settings = replace(self.settings, word_buckets=word_buckets)
        start_token_df = self.cells.sparkSession.range(1, numPartitions=1).select(
            lit(START_TOKEN)
        )
        tokens = (
            self.cells.select(word_to_token(col("token"), settings))
            .union(start_token_df)
            .distinct()
        )
        vocabulary = tokens.toArrow().column(0).combine_chunks().sort()
        weights = np.zeros((len(vocabulary), len(self.labels)), np.int64)
        weights[pc.index(vocabulary, START_TOKEN).as_py()] = self._prior_weights()
        return WordModel(vocabulary, weights, settings, self.labels)

    def _prior_weights(self) -> np.ndarray:
        row_counts = self.label_rows + 1
        return np.rint(np.log(row_counts / row_counts.sum()) * MILLI).astype(np.int32)


def count_words(
    examples: DataFrame,
    text: ColumnOrName,
    settings: TextSettings,
    labels: Sequence[str] = LABELS,
) -> WordCounts:
    """Count the words of `text` by `label_id`."""
    words = F.filter(
        truncate_words(text, settings), lambda word: ~word.isin(*SPECIAL_TOKENS)
    )
    occurrences = examples.select(
        explode(array_prepend(words, START_TOKEN)).alias("token"), "label_id"
    )
    token = word_to_token(col("token"), settings).alias("token")
    token_counts = materialize(
        occurrences.groupBy(token, col("label_id").cast("int")).count(), "word-counts"
    )

    is_start = col("token") == START_TOKEN
    totals = np.zeros((2, len(labels)), np.int64)
    for is_row_count, label_id, count in (
        token_counts.groupBy(is_start, "label_id").agg(F.sum("count")).collect()
    ):
        if label_id not in range(len(labels)):
            raise LabelMismatchError(
                f"There are {len(labels)} labels, but a row has the id {label_id}"
            )
        totals[int(is_row_count), label_id] = count
    if not totals.any():
        raise ValueError("There are no rows to make a model of")
    return WordCounts(
        token_counts.where(~is_start), totals[1], totals[0], settings, tuple(labels)
    )
