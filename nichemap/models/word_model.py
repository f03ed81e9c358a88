"""Linear bag-of-words classifiers.

A text is tokenized as the start token, its words (truncated to the model's limit, if any) and a trailing separator.
Each label's logit is the sum of the token weights. Weights are stored as integer thousandths, so sums are exact
and floating-point error cannot break ties between labels.
"""

import zlib
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    count_distinct,
    crc32,
    explode,
    floor,
    inline,
    lit,
    log1p,
    monotonically_increasing_id,
    pmod,
    posexplode,
    size,
    struct,
    when,
    xxhash64,
)

from nichemap.functions.columns import ColumnOrName, unique_column_name
from nichemap.functions.scores import vector_sum
from nichemap.functions.text import SEPARATOR_TOKEN, START_TOKEN, is_blank, words
from nichemap.models.classifier import LabelMismatchError, TextSettings
from nichemap.models.workers import (
    downcast_integers,
    broadcast_loader,
    matrix_to_list_array,
    list_array_to_matrix,
)
from nichemap.operators.partitioning import fits_broadcast, lookup_join
from nichemap.sources.schemas import INT, TEXT, build_schema
from nichemap.sources.storage import materialize
from nichemap.taxonomy import LABELS

MILLI = 1000

# Model storage schema: one row per token and label. A missing row means a weight of 0.
WEIGHT_TABLE_SCHEMA = build_schema(token=TEXT, label_idx=INT, weight_milli=INT)

# Maximum number of tokens to hold in memory and broadcast (55 MB of weights for 26 labels). The rest are joined.
MAX_BROADCAST_TOKENS = 2**18

SPECIAL_TOKENS = (START_TOKEN, SEPARATOR_TOKEN)

# Tokens of similar weight are hashed across this many ranks to break ties, so a subset of them can be broadcast.
_TIE_RANKS = 32

# Approximate number of texts tokenized per chunk during training, regardless of shard size.
_TEXTS_AT_ONCE = 8_192


def word_to_token(word: Column, settings: TextSettings) -> Column:
    """Map a word to its token: the word itself, or its bucket number when feature hashing is enabled."""
    if settings.word_buckets is None:
        return word
    return when(word.isin(*SPECIAL_TOKENS), word).otherwise(
        (crc32(word) % settings.word_buckets).cast("string")
    )


def truncate_words(text: ColumnOrName, settings: TextSettings) -> Column:
    """Split a text into words and truncate them to the model's token limit, if any."""
    if settings.max_tokens is None:
        return words(text)
    return F.slice(words(text), 1, settings.max_text_tokens)


def _words_to_tokens(word_array: pa.Array, settings: TextSettings) -> pa.Array:
    """Apply the `word_to_token` mapping to an Arrow array."""
    if settings.word_buckets is None:
        return word_array
    distinct = word_array.dictionary_encode()
    tokens = (
        (
            word
            if word in SPECIAL_TOKENS
            else str(zlib.crc32(word.encode()) % settings.word_buckets)
        )
        for word in distinct.dictionary.to_pylist()
    )
    return pa.array(tokens, pa.string()).take(distinct.indices)


@dataclass(frozen=True, eq=False)
class WordModel:
    """A `Classifier` that broadcasts its weights to avoid a shuffle during scoring."""

    vocabulary: pa.Array
    weights: np.ndarray  # One row per token and one column per label.
    settings: TextSettings
    labels: tuple[str, ...] = LABELS

    def score(
        self, rows: DataFrame, text: ColumnOrName, output: str = "logits"
    ) -> DataFrame:
        """Add a logits column for `text`. Only the text column is sent to Python, in Arrow batches."""
        return rows.withColumn(output, self._logits_of(text))

    def logits(self, texts: pa.Array) -> np.ndarray:
        """Return one row of logits per text in the batch."""
        return self.weight_sums(texts) / MILLI

    def weight_sums(self, texts: pa.Array) -> np.ndarray:
        """Return the `logits` as integer thousandths."""
        text_indices, token_ids = self._look_up(texts)
        starts = np.flatnonzero(np.diff(text_indices, prepend=-1))
        sums = np.tile(self.weights[self._frame()].sum(axis=0), (len(texts), 1))
        # Sum one label at a time to allocate one weight per token instead of a full row.
        label_sums = [
            np.add.reduceat(column[token_ids], starts, dtype=sums.dtype)
            for column in self.weights.T
        ]
        sums[text_indices[starts]] += np.column_stack(label_sums)
        return sums

    def unknown_tokens(self, texts: pa.Array) -> pa.ListArray:
        """Return each text's out-of-vocabulary tokens within the token limit, keeping duplicates."""
        text_indices, tokens = self._tokens(texts)
        known_tokens = pa.concat_arrays(
            [self.vocabulary, pa.array(["", *SPECIAL_TOKENS], self.vocabulary.type)]
        )
        is_unknown = pc.invert(pc.is_in(tokens, known_tokens))
        offsets = np.searchsorted(
            text_indices.filter(is_unknown).to_numpy(), np.arange(len(texts) + 1)
        )
        return pa.ListArray.from_arrays(
            offsets.astype(np.int32), tokens.filter(is_unknown)
        )

    def features(
        self, texts: pa.Array, batch_size: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the weight row indices used by each training batch, with the matching per-text token counts."""
        chunk_size = max(_TEXTS_AT_ONCE // batch_size, 1) * batch_size
        for start in range(0, len(texts), chunk_size):
            yield from self._token_counts(texts.slice(start, chunk_size), batch_size)

    def weight_table(self, spark: SparkSession) -> DataFrame:
        """Return the non-zero weights as a DataFrame with `WEIGHT_TABLE_SCHEMA`."""
        vectors_df = spark.createDataFrame(
            pa.table(
                {"token": self.vocabulary, "vector": matrix_to_list_array(self.weights)}
            )
        )
        weights_df = vectors_df.select(
            "token", posexplode("vector").alias("label_idx", "weight_milli")
        )
        return weights_df.where(col("weight_milli") != 0).to(WEIGHT_TABLE_SCHEMA)

    @cached_property
    def _logits_of(self) -> Callable[[ColumnOrName], Column]:
        """The scoring UDF, cached so that all micro-batches of a stream share one broadcast."""
        get_model = broadcast_loader(
            partial(
                WordModel,
                self.vocabulary,
                downcast_integers(self.weights),
                self.settings,
                self.labels,
            )
        )

        @arrow_udf("array<double>")
        def word_logits(texts: pa.Array) -> pa.Array:
            return matrix_to_list_array(get_model().logits(texts))

        return word_logits

    def _token_counts(
        self, texts: pa.Array, batch_size: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        text_indices, token_ids = self._look_up(texts)
        special_ids = self._frame()
        for start in range(0, len(texts), batch_size):
            first, last = np.searchsorted(text_indices, [start, start + batch_size])
            unique_ids, columns = np.unique(
                np.concatenate([special_ids, token_ids[first:last]]),
                return_inverse=True,
            )
            counts = np.zeros((min(batch_size, len(texts) - start), len(unique_ids)))
            counts[:, columns[: len(special_ids)]] = 1
            np.add.at(
                counts,
                (text_indices[first:last] - start, columns[len(special_ids) :]),
                1,
            )
            yield unique_ids, counts

    def _tokens(self, texts: pa.Array) -> tuple[pa.Array, pa.Array]:
        """Return the text index and token of each word within the token limit, in order."""
        word_lists = pc.utf8_split_whitespace(pc.utf8_trim_whitespace(texts))
        if self.settings.max_tokens is not None:
            word_lists = pc.list_slice(word_lists, 0, self.settings.max_text_tokens)
        return pc.list_parent_indices(word_lists), _words_to_tokens(
            pc.list_flatten(word_lists), self.settings
        )

    def _look_up(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the text index and weight row index of each in-vocabulary word occurrence, in order."""
        text_indices, tokens = self._tokens(texts)
        token_ids = pc.index_in(tokens, self.vocabulary)
        return text_indices.filter(
            token_ids.is_valid()
        ).to_numpy(), token_ids.drop_null().to_numpy().astype(np.intp)

    def _frame(self) -> np.ndarray:
        """Return the weight row indices of the start and separator tokens, which every text includes."""
        is_special = pc.is_in(self.vocabulary, pa.array(SPECIAL_TOKENS))
        return np.flatnonzero(is_special.to_numpy(zero_copy_only=False))


@dataclass(frozen=True, eq=False)
class JoinedWordModel:
    """A `Classifier` equivalent to `WordModel`, for weight tables too large to broadcast in full.

    Up to `broadcast_tokens` tokens with the largest absolute weights are still broadcast. In a count-based model these
    are the common words, which make up most of any text. Only the remaining words are joined to their weights, and
    only rows containing them are shuffled. The split affects performance but never the logits.
    """

    weights: DataFrame
    settings: TextSettings
    labels: tuple[str, ...] = LABELS
    broadcast_tokens: int = MAX_BROADCAST_TOKENS

    def score(
        self, rows: DataFrame, text: ColumnOrName, output: str = "logits"
    ) -> DataFrame:
        """Add a logits column for `text`. The input is materialized so it is computed once and row ids are stable."""
        temp_names = ("_row_no", "_text", "_rare_tokens", "_rare_sums")
        id_col, text_col, rare_col, sums_col = (
            unique_column_name(rows, name) for name in temp_names
        )
        if not isinstance(text, str):
            rows, text = rows.withColumn(text_col, text), text_col
        get_model, rare_weights_df = self._parts
        label_count = len(self.labels)

        @arrow_udf("array<string>")
        def rare_words(texts: pa.Array) -> pa.Array:
            return get_model().unknown_tokens(texts)

        @arrow_udf("array<double>")
        def word_logits(texts: pa.Array, *joined_sums: pa.Array) -> pa.Array:
            sums = sum(
                (list_array_to_matrix(arr, label_count) for arr in joined_sums),
                get_model().weight_sums(texts),
            )
            return matrix_to_list_array(sums / MILLI)

        nonblank_text = when(~is_blank(text), col(text))
        indexed_df = rows.withColumn(rare_col, rare_words(nonblank_text)).withColumn(
            id_col, monotonically_increasing_id()
        )
        indexed_df = materialize(indexed_df, "model-input")
        rare_tokens_df = indexed_df.select(id_col, explode(rare_col).alias("token"))
        # Rare words have weights for only a few labels, so shuffle them in sparse form and aggregate afterwards.
        matched_df = (
            lookup_join(rare_tokens_df, rare_weights_df, ["token"])
            .select(id_col, "cells")
            .repartition(id_col)
        )
        label_sums = vector_sum("if(label_idx = {k}, weight_milli, 0)", label_count)
        sums_df = (
            matched_df.select(id_col, inline("cells"))
            .groupBy(id_col)
            .agg(label_sums.alias(sums_col))
        )

        has_rare = size(rare_col) > 0
        rare_sums = coalesce(sums_col, array_repeat(lit(0).cast("long"), label_count))
        joined_df = (
            indexed_df.where(has_rare)
            .join(sums_df.hint("merge"), id_col, "left")
            .select(*rows.columns, sums_col)
        )
        joined_df = joined_df.withColumn(
            output, word_logits(nonblank_text, rare_sums)
        ).drop(sums_col)
        common_df = (
            indexed_df.where(~has_rare)
            .drop(id_col, rare_col)
            .withColumn(output, word_logits(nonblank_text))
        )
        return common_df.union(joined_df).drop(text_col)

    def weight_table(self, spark: SparkSession) -> DataFrame:
        """Return the weights as a DataFrame with `WEIGHT_TABLE_SCHEMA`."""
        return self.weights

    @cached_property
    def _parts(self) -> tuple[Callable[[], WordModel], DataFrame]:
        """A loader for the broadcast model, and a DataFrame of sparse weights (`cells`) for each remaining `token`.

        Special tokens are always broadcast. The cutoff comes from a histogram of ranks, to avoid sorting the tokens.
        """
        weight_bucket = floor(
            10 * log1p(F.sum(F.abs(col("weight_milli").cast("long"))))
        )
        rank = coalesce(weight_bucket, lit(0)) * _TIE_RANKS + pmod(
            xxhash64("token"), _TIE_RANKS
        )
        entries = collect_list(struct("label_idx", "weight_milli"))
        ranked_df = materialize(
            self.weights.groupBy("token").agg(
                entries.alias("cells"), rank.alias("rank")
            ),
            "tokens",
        )

        is_common = col("token").isin(*SPECIAL_TOKENS)
        capacity = self.broadcast_tokens - len(SPECIAL_TOKENS)
        histogram = (
            ranked_df.where(~is_common)
            .groupBy("rank")
            .count()
            .toArrow()
            .sort_by([("rank", "descending")])
        )
        broadcast_ranks = histogram["rank"].to_numpy()[
            histogram["count"].to_numpy().cumsum() <= capacity
        ]
        if len(broadcast_ranks):
            is_common |= col("rank") >= int(broadcast_ranks[-1])
        table = (
            ranked_df.where(is_common)
            .select("token", inline("cells"))
            .dropna()
            .toArrow()
        )
        vocabulary = table["token"].unique()
        matrix = np.zeros((len(vocabulary), len(self.labels)), np.int64)
        indices = (
            pc.index_in(table["token"], vocabulary).to_numpy(),
            table["label_idx"].to_numpy(),
        )
        np.add.at(matrix, indices, table["weight_milli"].to_numpy().astype(np.int64))
        get_model = broadcast_loader(
            partial(
                WordModel,
                vocabulary,
                downcast_integers(matrix),
                self.settings,
                self.labels,
            )
        )
        return get_model, ranked_df.where(~is_common).select("token", "cells")


def from_weight_table(
    weights: DataFrame,
    settings: TextSettings,
    labels: Sequence[str] = LABELS,
    max_tokens: int = MAX_BROADCAST_TOKENS,
) -> WordModel | JoinedWordModel:
    """Build a model from a `WEIGHT_TABLE_SCHEMA` table: broadcast up to `max_tokens` tokens, otherwise partly joined.

    Both model types produce the same logits and are saved in the same format. Tokens are counted before the table is
    collected, unless it is known to be small.
    """
    valid_df = weights.where(col("token") != "").select(*WEIGHT_TABLE_SCHEMA.names)
    joined_model = JoinedWordModel(valid_df, settings, tuple(labels), max_tokens)
    if not fits_broadcast(valid_df):
        count, *label_range = valid_df.agg(
            count_distinct("token"), F.min("label_idx"), F.max("label_idx")
        ).first()
        _validate_label_range(*label_range, len(labels))
        if count > max_tokens:
            return joined_model

    tokens, label_indices, values = valid_df.toArrow().columns
    _validate_label_range(
        pc.min(label_indices).as_py(), pc.max(label_indices).as_py(), len(labels)
    )
    vocabulary = tokens.unique().sort()
    if len(vocabulary) > max_tokens:
        return joined_model
    matrix = np.zeros((len(vocabulary), len(labels)), np.int64)
    matrix[pc.index_in(tokens, vocabulary).to_numpy(), label_indices.to_numpy()] = (
        values.to_numpy()
    )
    return WordModel(vocabulary, matrix, settings, tuple(labels))


def _validate_label_range(
    min_index: int | None, max_index: int | None, count: int
) -> None:
    if min_index is None:
        raise ValueError("There are no rows to make a model of")
    if min_index < 0 or max_index >= count:
        raise LabelMismatchError(
            f"Label ids range from {min_index} to {max_index}, but there are {count} labels"
        )
