"""Mix data sources with weights that vary during training. Pure Spark SQL: no Python runs on the executors.

A schedule lists a source's weights at evenly spaced times from the start of training (0) to the end (1), with
linear interpolation in between. Its integral determines the source's total word count, and its integral up to a given
time determines how many words are due by then. A document's position is the time at which its middle word is due.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    array_join,
    asc_nulls_last,
    call_function,
    coalesce,
    col,
    concat,
    count,
    count_if,
    element_at,
    explode_outer,
    floor,
    greatest,
    least,
    lit,
    raise_error,
    regexp_count,
    sequence,
    size,
    split,
    sqrt,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
    zip_with,
)

from nichemap.functions.columns import all_not_null
from nichemap.llm.scratch import Scratch
from nichemap.operators.partitioning import lookup_join
from nichemap.operators.relational import add_row_number

_WORD = r"[^\x20\x09-\x0D]+"
_WORD_END = r"(?<=[^\x20\x09-\x0D])(?=[\x20\x09-\x0D])"

# Number of hash ranges (the `stretch` column) per shuffle partition, used to compute each source's running totals.
_RANGES_PER_PARTITION = 8


def assign_schedules_round_robin(
    docs_df: DataFrame,
    schedules: Sequence[Sequence[float]],
    source_column: str = "source",
) -> DataFrame:
    """Return one row per `source` with a `schedule`, assigned round-robin in code point order with nulls last."""
    sources_df = docs_df.select(col(source_column).alias("source")).distinct()
    numbered_df = add_row_number(sources_df, [asc_nulls_last("source")], "number")
    schedule_array = lit(
        [[float(weight) for weight in schedule] for schedule in schedules]
    )
    return numbered_df.select(
        "source",
        schedule_array[(col("number") % len(schedules)).cast("int")].alias("schedule"),
    )


def mix_sources(
    docs_df: DataFrame,
    schedules_df: DataFrame,
    budget: float = 1.0,
    max_epochs: int = 3,
    seed: int = 1,
    id_column: str = "doc_id",
    source_column: str = "source",
    text_column: str = "text",
) -> DataFrame:
    """Compute the training order: one row per sample (a use of a document), plus one per unused document.

    A total of `budget` times the corpus word count is allocated to sources in proportion to their schedule integrals.
    Each source is capped at `max_epochs` times its own word count, and the excess is redistributed proportionally.
    A source's documents are ordered by a seeded hash and repeated in that order until its target is met, which
    maximizes the distance between repeats. Only the last sample of a source can be truncated.

    Returns only these columns:
    the id, `digest` (text hash), `source`, `size` (word count, split on ASCII whitespace), `source_size`, `target`
    (the source's word target), `place` (the document's index within its source), `epoch` (zero-based), `words` (words
    used), `position` (time in training) and `step` (zero-based rank by position, with ties broken by source). Unused
    documents have 0 `words` and null `epoch`, `position` and `step`.

    Null or empty texts have no words and are never used, and there is no limit on text length. A null source is
    treated like any other. Duplicate rows and rows with a null id count as separate documents. A source without a
    schedule contributes nothing, and one with several uses the maximum. Null, negative and non-finite weights are
    treated as 0. Empty input returns no rows. The result is independent of input order and partitioning.
    """
    if budget < 0 or max_epochs < 1:
        raise ValueError(
            "The budget cannot be negative, and there is at least one epoch"
        )
    with Scratch(docs_df.sparkSession, "mix") as scratch:
        sizes_df = scratch.store(
            _compute_document_sizes(
                docs_df, seed, id_column, source_column, text_column
            )
        )
        range_totals_df = scratch.store(
            sizes_df.groupBy("origin", "stretch").agg(
                F.sum("size").alias("size"), count("*").alias("documents")
            )
        )
        sources_df = range_totals_df.groupBy("origin").agg(
            F.sum("size").alias("source_size")
        )
        sources_df = scratch.store(
            sources_df.join(
                _integrate_schedules(schedules_df), "origin", "left"
            ).fillna({"weight": 0})
        )
        samples_df = _explode_epochs(
            _with_source_offsets(
                sizes_df, range_totals_df, _with_targets(sources_df, budget, max_epochs)
            )
        )
        sort_keys = [
            asc_nulls_last("position"),
            asc_nulls_last("source"),
            "epoch",
            "place",
        ]
        numbered_df = add_row_number(samples_df, sort_keys, "step").withColumn(
            "step", when(all_not_null("position"), col("step"))
        )
    return numbered_df.withColumnRenamed("id", id_column)


def build_training_texts(
    mix_df: DataFrame,
    docs_df: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return each sample's `step`, id, `source`, `epoch`, `words` and `text`, globally sorted by step.

    When written, the files hold the curriculum in filename order. Texts are unchanged, except that partial samples are
    truncated to `words` words. `docs_df` must hold the documents that were mixed. The join matches the right text even
    for null or duplicate ids, and the job fails if a text is missing. An empty mix returns no rows.
    """
    samples_df = mix_df.where(all_not_null("step")).withColumn(
        "document", struct(col(id_column).alias("id"), "digest")
    )
    join_key = struct(col(id_column).alias("id"), xxhash64(text_column).alias("digest"))
    texts_df = docs_df.select(
        join_key.alias("document"), col(text_column).alias("text")
    ).distinct()
    num_words = col("words").cast("int")
    sample_text = (
        when(
            col("text").isNull(),
            raise_error("A document has changed since it was mixed"),
        )
        .when(
            num_words < col("size"),
            array_join(
                F.slice(split("text", _WORD_END, num_words + 1), 1, num_words), ""
            ),
        )
        .otherwise(col("text"))
    )
    joined_df = lookup_join(samples_df, texts_df, ["document"], "left")
    return joined_df.select(
        "step", id_column, "source", "epoch", "words", sample_text.alias("text")
    ).orderBy("step")


def count_words_by_phase(mix_df: DataFrame, num_phases: int = 10) -> DataFrame:
    """Sum `words` by `source` and training phase. Phases have equal length and are numbered from 0."""
    phase = least(floor(col("position") * num_phases), lit(num_phases - 1)).cast("int")
    return (
        mix_df.where(all_not_null("position"))
        .groupBy(phase.alias("phase"), "source")
        .agg(F.sum("words").alias("words"))
    )


def _compute_document_sizes(
    docs_df: DataFrame, seed: int, id_column: str, source_column: str, text_column: str
) -> DataFrame:
    """Compute each document's word count, digest, sort hash and hash range.

    This is the only mixing step that reads the texts. `origin` wraps the source in a struct for null-safe joins.
    """
    num_ranges = (
        int(docs_df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        * _RANGES_PER_PARTITION
    )
    sizes_df = docs_df.select(
        col(id_column).alias("id"),
        struct(col(source_column).alias("source")).alias("origin"),
        zeroifnull(regexp_count(text_column, lit(_WORD))).cast("long").alias("size"),
        xxhash64(text_column).alias("digest"),
    )
    sort_hash = xxhash64(lit(seed), "id", "digest")
    return sizes_df.withColumns(
        {"draw": sort_hash, "stretch": floor(sort_hash / 2.0**64 * num_ranges)}
    )


def _integrate_schedules(schedules_df: DataFrame) -> DataFrame:
    """Integrate each source's schedule with the trapezoidal rule.

    `areas` is the cumulative integral at each knot, with unit spacing. `weight` is the integral over all of training.
    """

    def sanitize_weight(weight: Column) -> Column:
        return when((weight > 0) & (weight < float("inf")), weight).otherwise(0.0)

    def append_running_total(acc: Column, area: Column) -> Column:
        return array_append(acc, element_at(acc, -1) + area)

    weights = transform(col("schedule").cast("array<double>"), sanitize_weight)
    knots = when(size(weights) == 1, concat(weights, weights)).otherwise(weights)
    by_source = schedules_df.where(size("schedule") > 0).groupBy(
        struct("source").alias("origin")
    )
    num_segments = size("knots") - 1
    segment_areas = zip_with(
        F.slice("knots", 1, num_segments),
        F.slice("knots", 2, num_segments),
        lambda left, right: (left + right) / 2,
    )
    cumulative_areas = aggregate(segment_areas, lit([0.0]), append_running_total)
    integrated_df = by_source.agg(F.max(knots).alias("knots")).withColumn(
        "areas", cumulative_areas
    )
    return integrated_df.withColumn("weight", element_at("areas", -1) / num_segments)


def _with_targets(sources_df: DataFrame, budget: float, max_epochs: int) -> DataFrame:
    """Add each source's `target` by water-filling: raise words per unit weight until no more sources hit their cap."""
    max_words = col("source_size") * max_epochs
    words_per_weight, prev_num_capped = 0.0, None
    while True:
        is_capped = col("weight") * words_per_weight >= max_words
        total_words, num_capped, capped_words, uncapped_weight = sources_df.agg(
            F.sum("source_size"),
            count_if(is_capped),
            F.sum(when(is_capped, max_words).otherwise(0)),
            # Sum as decimals so the total does not depend on row order.
            F.sum(when(~is_capped, col("weight").cast("decimal(38, 18)"))),
        ).first()
        if num_capped == prev_num_capped or not uncapped_weight:
            return sources_df.withColumn(
                "target", least(col("weight") * words_per_weight, max_words)
            )
        words_per_weight = max(
            words_per_weight,
            (budget * total_words - capped_words) / float(uncapped_weight),
        )
        prev_num_capped = num_capped


def _with_source_offsets(
    sizes_df: DataFrame, range_totals_df: DataFrame, sources_df: DataFrame
) -> DataFrame:
    """Add each document's index (`place`) and word offset (`start`) within its source.

    To avoid sorting a whole source, one window runs over the hash range totals and another within each range.
    """

    def exclusive_prefix_sum(
        value: Column, *partition_by: str, order: Sequence[str]
    ) -> Column:
        window = (
            Window.partitionBy(*partition_by)
            .orderBy(*order)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        return coalesce(F.sum(value).over(window), lit(0))

    range_offsets_df = range_totals_df.select(
        "origin",
        "stretch",
        exclusive_prefix_sum(col("documents"), "origin", order=["stretch"]).alias(
            "place"
        ),
        exclusive_prefix_sum(col("size"), "origin", order=["stretch"]).alias("start"),
    )
    return sizes_df.join(
        range_offsets_df.join(sources_df, "origin"), ["origin", "stretch"]
    ).withColumns(
        {
            name: col(name)
            + exclusive_prefix_sum(
                value, "origin", "stretch", order=["draw", "id", "size"]
            )
            for name, value in (("place", lit(1)), ("start", col("size")))
        }
    )


def _explode_epochs(offsets_df: DataFrame) -> DataFrame:
    target_words = F.round("target").cast("long")
    last_epoch = call_function(
        "div", target_words - col("start") - 1, col("source_size")
    ).cast("int")
    epochs = when(
        (col("size") > 0) & (col("start") < target_words), sequence(lit(0), last_epoch)
    )
    word_offset = col("epoch") * col("source_size") + col("start")
    samples_df = offsets_df.withColumn("epoch", explode_outer(epochs))
    samples_df = samples_df.withColumn(
        "words",
        when(
            all_not_null("epoch"), least("size", target_words - word_offset)
        ).otherwise(0),
    )
    samples_df = samples_df.withColumn(
        "due",
        try_divide(word_offset + col("words") / 2, target_words)
        * element_at("areas", -1),
    )
    return _with_position(samples_df).select(
        "id",
        "digest",
        "origin.source",
        "size",
        "source_size",
        "target",
        "place",
        "epoch",
        "words",
        "position",
    )


def _with_position(samples_df: DataFrame) -> DataFrame:
    """Add `position`, the time at which the schedule's integral reaches `due`, by solving a quadratic between knots."""
    knot = col("knot")
    left = col("knots")[knot]
    right = col("knots")[knot + 1]
    remaining_area = col("due") - col("areas")[knot]
    weight_at_position = sqrt(
        greatest(left * left + 2 * (right - left) * remaining_area, lit(0.0))
    )
    segment_index = when(
        all_not_null("due"), size(F.filter("areas", lambda area: area < col("due"))) - 1
    )
    position = (knot + 2 * remaining_area / (left + weight_at_position)) / (
        size("knots") - 1
    )
    return samples_df.withColumn("knot", segment_index).withColumn("position", position)
