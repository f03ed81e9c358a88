"""Document-level quality rules, and rejection of hosts with high document failure rates."""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, count, count_if, lit, struct

from nichemap.functions.columns import unique_column_name
from nichemap.llm import arrays, shrinkage
from nichemap.llm.frames import to_utf8_bytes, with_computed_columns
from nichemap.llm.scratch import store
from nichemap.llm.texts import Texts, Words
from nichemap.operators.partitioning import lookup_join

_IS_SYMBOL = np.isin(np.arange(256), list(b"#*$%&|<>"))
_REPEAT_WINDOW = 3


@dataclass(frozen=True)
class QualityRules:
    """Quality thresholds. A document fails if it has too few words or too many words in repeated trigrams.

    Host failure rates also count documents with more than `max_symbol_percent` symbols per hundred words.
    A host is rejected if the lower bound of its failure rate, `z` standard deviations below the posterior
    mean, exceeds `max_host_failure_rate`.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    max_host_failure_rate: float = 0.5
    z: float = 1.645
    max_symbol_percent: int = 10


def with_quality_metrics(
    docs: DataFrame, rules: QualityRules = QualityRules(), text: str = "text"
) -> DataFrame:
    """Add quality metrics for each full text without a shuffle, replacing any columns with the same names.

    - `n_words`: number of words, split on ASCII whitespace; `word_chars`: total code points in those words.
    - `n_symbols`: number of characters from `#*$%&|<>`.
    - `n_dup_lines`: number of non-blank lines that duplicate an earlier line.
    - `n_repeat_words`: number of words in trigrams that occur more than once in the text (by 64-bit hash).
    - `base_failed`: whether the text is too short or repetitive. Null or empty text has all-zero metrics and fails.
    """
    metrics_schema = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long"
    word_count = col("n_words")
    is_failure = (word_count < rules.min_words) | (
        100 * col("n_repeat_words") > rules.max_repeat_percent * word_count
    )
    return with_computed_columns(
        docs, metrics_schema, _compute_metrics, to_utf8_bytes(text)
    ).withColumn("base_failed", is_failure)


def compute_host_verdicts(
    metrics: DataFrame, rules: QualityRules = QualityRules(), host: str = "source"
) -> DataFrame:
    """Return one row per host with `host`, `trials`, `failures`, `host_failure_rate` and `host_rejected`.

    A document counts as a failure if it has `base_failed` set, too many symbols, or both.
    Rates are shrunk toward a beta prior fitted to all hosts, so a few bad documents do not get a host rejected.
    Duplicate rows are counted separately. Rows with a null host are ignored.
    """
    is_failure = col("base_failed") | (
        100 * col("n_symbols") > rules.max_symbol_percent * col("n_words")
    )
    counts = metrics.where(col(host).isNotNull()).groupBy(col(host).alias("host"))
    counts = store(
        counts.agg(count("*").alias("trials"), count_if(is_failure).alias("failures")),
        "hosts",
    )
    posterior = shrinkage.with_posterior(
        counts.withColumn("prior_mean", lit(shrinkage.estimate_pooled_rate(counts)))
    )
    is_rejected = shrinkage.lower_bound(rules.z) > rules.max_host_failure_rate
    return posterior.select(
        *counts.columns,
        col("rate").alias("host_failure_rate"),
        is_rejected.alias("host_rejected")
    )


def with_verdicts(
    metrics: DataFrame, verdicts: DataFrame, host: str = "source"
) -> DataFrame:
    """Add `host_failure_rate`, `host_rejected` and `kept`, replacing any columns with the same names.

    A document is kept unless `base_failed` is set or its host is rejected. A null or unknown host has a null
    rate and is not rejected. The join handles skew, such as one host having most of the documents.
    """
    join_key = unique_column_name(metrics, "host_key")
    keyed_metrics = metrics.withColumn(join_key, col(host)).drop(
        "host_failure_rate", "host_rejected"
    )
    lookup = verdicts.select(
        col("host").alias(join_key), "host_failure_rate", "host_rejected"
    )
    is_rejected = coalesce("host_rejected", lit(False))
    joined = lookup_join(keyed_metrics, lookup, [join_key], "left").drop(join_key)
    return joined.withColumns(
        {"host_rejected": is_rejected, "kept": ~col("base_failed") & ~is_rejected}
    )


def evaluate_quality(
    docs: DataFrame,
    rules: QualityRules = QualityRules(),
    id_column: str = "doc_id",
    text: str = "text",
    host: str = "source",
) -> DataFrame:
    """Return the id, host, quality metrics and verdicts for each row of `docs`, scanning the text once.

    Null or empty text fails, and long text is never truncated. A metric exactly at its threshold passes.
    Null ids are preserved, and a null host is never rejected. Duplicate rows are counted separately, other
    columns are dropped, and empty input returns no rows.
    """
    metrics = store(
        with_quality_metrics(docs.select(id_column, host, text), rules, text).drop(
            text
        ),
        "measures",
    )
    return with_verdicts(metrics, compute_host_verdicts(metrics, rules, host), host)


def drop_low_quality(
    docs: DataFrame,
    rules: QualityRules = QualityRules(),
    text: str = "text",
    host: str = "source",
) -> DataFrame:
    """Drop rows whose own text fails the rules or whose host is rejected, leaving the columns unchanged.

    Metrics are computed twice, for host verdicts and for row filtering, which is cheaper than shuffling the text.
    Null or empty text is dropped, long text is never truncated, and a null host is never rejected. Duplicate
    rows are kept or dropped together, input column names cannot collide, and empty input returns no rows.
    """
    rows = docs.select(
        struct("*").alias("row"), col(text).alias("text"), col(host).alias("host")
    )
    verdicts = compute_host_verdicts(
        with_quality_metrics(rows.drop("row"), rules), rules, "host"
    )
    rejected_hosts = store(
        verdicts.where("host_rejected").select("host"), "rejected-hosts"
    )
    metrics = with_quality_metrics(
        lookup_join(rows, rejected_hosts, ["host"], "left_anti"), rules
    )
    return metrics.where(~col("base_failed")).select("row.*")


def _compute_metrics(texts: Texts) -> list[np.ndarray]:
    words = texts.words()
    word_bytes = np.diff(
        arrays.counts_to_offsets(words.ends - words.starts)[words.offsets]
    )
    return [
        words.counts(),
        word_bytes - texts.count(texts.data & 0xC0 == 0x80),
        texts.count(_IS_SYMBOL.take(texts.data)),
        _count_repeated_lines(texts, words),
        _count_words_in_repeats(words),
    ]


def _count_repeated_lines(texts: Texts, words: Words) -> np.ndarray:
    lines = texts.words(inside=texts.data != ord("\n"))
    nonblank_lines = np.flatnonzero(
        np.searchsorted(words.starts, lines.ends)
        > np.searchsorted(words.starts, lines.starts)
    )
    row_indices = np.repeat(np.arange(len(texts)), lines.counts())[nonblank_lines]
    line_codes = lines.take(nonblank_lines).dictionary_encode().indices.to_numpy()
    sorted_keys = np.sort(row_indices << 32 | line_codes)
    return np.bincount(
        sorted_keys[1:][sorted_keys[1:] == sorted_keys[:-1]] >> 32, minlength=len(texts)
    )


def _count_words_in_repeats(words: Words) -> np.ndarray:
    row_indices, starts = words.windows(_REPEAT_WINDOW)
    row_salts = arrays.mix64(np.arange(len(words.offsets)))
    ngram_hashes = (
        arrays.rolling_hashes(words.hashes(), _REPEAT_WINDOW)[starts]
        + row_salts[row_indices]
    )
    order = arrays.stable_argsort(ngram_hashes)
    duplicates = np.flatnonzero(np.diff(ngram_hashes[order]) == 0)
    repeat_mask = np.zeros(len(words.starts), bool)
    repeat_mask[
        starts[order[np.concatenate([duplicates, duplicates + 1])], None]
        + np.arange(_REPEAT_WINDOW)
    ] = True
    return np.diff(np.searchsorted(np.flatnonzero(repeat_mask), words.offsets))
