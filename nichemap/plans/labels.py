"""Individual label normalisation steps and reports on the resulting labels."""

from pyspark.sql import DataFrame, SparkSession

from nichemap.functions import labels
from nichemap.operators import labelling
from nichemap.plans.inputs import read_chat_calls, read_corpus_sheets
from nichemap.sources.tables import read_table


def split_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each chat reply into a label list and use the first entry as the primary label."""
    return labelling.parse_replies(read_chat_calls(spark, data_dir, "label")).select(
        "call_id", "label_list", "label"
    )


def clean_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map refusals to the reject label and extract the category from quoted or explanatory text."""
    return split_labels(spark, data_dir).select(
        "call_id", "label", labels.clean_label("label").alias("clean_label")
    )


def keyword_relabel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map labels outside the taxonomy to categories using keyword rules, and include the matched keyword."""
    return clean_label(spark, data_dir).select(
        "call_id",
        "clean_label",
        labels.first_keyword("clean_label").alias("keyword"),
        labels.relabel("clean_label").alias("final_label"),
    )


def apply_overrides(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace each post's automatic label with its latest manual override, if any."""
    overrides = read_table(spark, data_dir, "label_overrides")
    return labelling.resolve_revised_labels(
        read_chat_calls(spark, data_dir, "label"), overrides
    )


def stray_label_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find labels that remain outside the taxonomy after normalisation and need a rule or manual override."""
    return labelling.find_unknown_labels(read_chat_calls(spark, data_dir, "label"))


def review_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-class agreement between the chat model's normalised labels and the manually reviewed labels."""
    return labelling.compute_chat_agreement(
        read_table(spark, data_dir, "reviewed_labels")
    )


def label_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count reviewed rows per label, rank the labels by frequency and assign dense ids."""
    return labelling.build_label_histogram(
        read_table(spark, data_dir, "reviewed_labels"), "revised_label"
    )


def label_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a sorted label vocabulary from the `revised_label` and `label_list` columns of the reviewed rows."""
    return labelling.build_label_vocabulary(
        read_table(spark, data_dir, "reviewed_labels"), "revised_label", "label_list"
    )


def label_id_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each reviewed row's label name to an id, and the matching spell-checked row's label id to a name."""
    reviewed, spell_checked = read_corpus_sheets(spark, data_dir)
    return reviewed.join(spell_checked, "row_id").select(
        "row_id",
        "revised_label",
        labels.label_id("revised_label").alias("revised_label_id"),
        "label_id",
        labels.label_name("label_id").alias("single_label"),
    )


def multi_hot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each reviewed row's labels as a multi-hot vector for multi-label training."""
    vector = labels.multi_hot(labels.merge_labels("revised_label", "label_list"))
    return read_table(spark, data_dir, "reviewed_labels").select(
        "row_id", vector.alias("label_vector")
    )
