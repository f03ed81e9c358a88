"""Build training corpora from the reviewed sheet, its spell-checked texts and generated texts."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    explode,
    lit,
    min_by,
    posexplode,
    size,
    sort_array,
    struct,
    when,
)

from nichemap.functions.columns import map_lookup
from nichemap.functions.labels import label_id
from nichemap.functions.prompts import FEW_SHOT_TEMPLATE, few_shot_prompt
from nichemap.functions.text import corrected_or_original, listed_lines
from nichemap.sources.schemas import CAPTION

# Composite key of the balanced corpus.
BALANCED_CORPUS_KEYS = ("origin", "source_id", "line_no")


def with_corrected_text(spell_checked: DataFrame) -> DataFrame:
    """Replace `spelled_checked_text` with `text`, which falls back to the uncorrected caption."""
    text = corrected_or_original("spelled_checked_text", CAPTION)
    return spell_checked.withColumn("text", text).drop("spelled_checked_text")


def join_by_row_id(reviewed: DataFrame, spell_checked: DataFrame) -> DataFrame:
    """Full outer join labels and corrected texts on `row_id`. `found_in` indicates which inputs contain the row."""
    labels = reviewed.select("row_id", "revised_label", lit(True).alias("is_reviewed"))
    texts = with_corrected_text(spell_checked).select(
        "row_id", "label_id", "text", lit(True).alias("is_checked")
    )
    found_in = (
        when(col("is_checked").isNull(), "reviewed")
        .when(col("is_reviewed").isNull(), "checked")
        .otherwise("both")
    )
    return labels.join(texts, "row_id", "full").select(
        "row_id", found_in.alias("found_in"), "revised_label", "label_id", "text"
    )


def join_by_caption(reviewed: DataFrame, spell_checked: DataFrame) -> DataFrame:
    """Join each caption's first reviewed row to the `text` and `label_id` of its first spell-checked row.

    The join is null-safe. A single aggregation over both tables deduplicates and matches them, so
    captions are shuffled only once and duplicates are dropped map-side.
    """
    inputs = {"reviewed": reviewed, "checked": with_corrected_text(spell_checked)}
    reviewed_structs, checked_structs = (
        df.select(
            CAPTION,
            struct(*(name for name in df.columns if name != CAPTION)).alias(side),
        )
        for side, df in inputs.items()
    )
    return (
        reviewed_structs.unionByName(checked_structs, allowMissingColumns=True)
        .groupBy(CAPTION)
        .agg(*(min_by(side, f"{side}.row_id").alias(side) for side in inputs))
        .dropna(subset=list(inputs))
        .select("reviewed.*", "checked.text", "checked.label_id")
    )


def compute_class_deficit(reviewed: DataFrame, targets: Mapping[str, int]) -> DataFrame:
    """Return the classes below their size in `targets`, with their `row_count` and number of `missing` rows."""
    label = col("revised_label")
    observed = reviewed.where(label.isin(*targets)).select(label, lit(1).alias("rows"))
    zero_counts = reviewed.sparkSession.range(1, numPartitions=1).select(
        explode(lit(list(targets))), lit(0)
    )
    counts = (
        observed.union(zero_counts).groupBy(label).agg(F.sum("rows").alias("row_count"))
    )
    return counts.withColumn(
        "missing", map_lookup(label, targets) - col("row_count")
    ).where(col("missing") > 0)


def build_few_shot_prompts(
    deficit: DataFrame, samples: DataFrame, template: str = FEW_SHOT_TEMPLATE
) -> DataFrame:
    """Build one prompt per underrepresented class, using its few sampled texts as examples in `sample_no` order."""
    sorted_samples = sort_array(collect_list(struct("sample_no", "text")))
    examples_by_label = samples.groupBy("revised_label").agg(
        sorted_samples["text"].alias("examples")
    )
    examples = coalesce("examples", array())
    return deficit.join(examples_by_label, "revised_label", "left").select(
        "revised_label",
        "missing",
        size(examples).alias("example_count"),
        few_shot_prompt("revised_label", examples, "missing", template).alias("prompt"),
    )


def explode_generated_texts(replies: DataFrame) -> DataFrame:
    """Explode each `reply` into one row per listed `text`, with a 1-based `line_no`."""
    passthrough_cols = [name for name in replies.columns if name != "reply"]
    lines = replies.select(
        *passthrough_cols, posexplode(listed_lines("reply")).alias("position", "text")
    )
    return lines.select(
        *passthrough_cols, (col("position") + 1).alias("line_no"), "text"
    )


def union_real_and_generated(spell_checked: DataFrame, replies: DataFrame) -> DataFrame:
    """Union the corrected real rows with the generated lines from `replies` (call_id, revised_label, reply)."""
    real = with_corrected_text(spell_checked).select(
        lit("real"), "row_id", lit(0), "text", "label_id"
    )
    generated = explode_generated_texts(replies).select(
        lit("generated"), "call_id", "line_no", "text", label_id("revised_label")
    )
    return real.union(generated).toDF(*BALANCED_CORPUS_KEYS, "text", "label_id")
