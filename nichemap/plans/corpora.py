"""Build the three training corpora and the samples and class counts they depend on."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from nichemap.functions.columns import all_not_null
from nichemap.functions.labels import label_name
from nichemap.functions.prompts import FEW_SHOT_TEMPLATE
from nichemap.operators import corpora, sampling
from nichemap.operators.labelling import get_latest_replies
from nichemap.plans.inputs import read_chat_calls, read_corpus_sheets
from nichemap.sources.csv_files import read_csv
from nichemap.sources.outputs import JobOutput
from nichemap.sources.schemas import BIO, NAME, REVIEWED_LABELS
from nichemap.sources.tables import read_table
from nichemap.taxonomy import CLASS_TARGETS

EXAMPLES_PER_CLASS = 7


def zip_by_row_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the reviewed labels and spell-checked texts on `row_id`, keeping unmatched rows from both sides."""
    return corpora.join_by_row_id(*read_corpus_sheets(spark, data_dir))


def class_deficit(
    spark: SparkSession, data_dir: str, targets: Mapping[str, int] = CLASS_TARGETS
) -> DataFrame:
    """Compute how many more rows each minority class needs to reach its target."""
    return corpora.compute_class_deficit(
        read_table(spark, data_dir, "reviewed_labels"), targets
    )


def sample_per_class(
    spark: SparkSession,
    data_dir: str,
    size: int = EXAMPLES_PER_CLASS,
    seed: int = sampling.SEED,
) -> DataFrame:
    """Deterministically sample example texts from each class, including the number of candidate rows per class."""
    pool_df = _example_pool(spark, data_dir)
    sizes_df = pool_df.groupBy("revised_label").agg(count("*").alias("pool_rows"))
    samples_df = sampling.sample_per_class(
        pool_df, "revised_label", ["row_id"], size, seed
    )
    return samples_df.join(sizes_df, "revised_label").select(
        "revised_label", "sample_no", "pool_rows", "row_id", "text"
    )


def stratified_split(
    spark: SparkSession, data_dir: str, seed: int = sampling.SEED
) -> DataFrame:
    """Split the spell-checked rows 80/20 into train and test sets, with exact stratification by class."""
    labels_df = read_table(spark, data_dir, "spell_checked").select(
        "row_id", "label_id"
    )
    return sampling.stratified_split(labels_df, "label_id", ["row_id"], seed=seed)


def few_shot_prompt(
    spark: SparkSession, data_dir: str, template: str = FEW_SHOT_TEMPLATE
) -> DataFrame:
    """Build one chat prompt per underrepresented class, with sampled examples and the number of texts to generate."""
    pool_df = _example_pool(spark, data_dir).where(
        col("revised_label").isin(*CLASS_TARGETS)
    )
    samples_df = sampling.sample_per_class(
        pool_df, "revised_label", ["row_id"], EXAMPLES_PER_CLASS
    )
    return corpora.build_few_shot_prompts(
        class_deficit(spark, data_dir), samples_df, template
    )


def explode_generated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode the logged multi-line chat replies into one labelled row per generated text."""
    lines_df = corpora.explode_generated_texts(_read_augment_calls(spark, data_dir))
    return lines_df.select("call_id", "line_no", "revised_label", "text")


def balanced_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the corrected real rows with generated rows from the latest logged reply per underrepresented class."""
    replies_df = get_latest_replies(
        _read_augment_calls(spark, data_dir), "revised_label"
    )
    deficit_replies_df = replies_df.join(
        class_deficit(spark, data_dir), "revised_label", "left_semi"
    )
    return corpora.union_real_and_generated(
        read_table(spark, data_dir, "spell_checked"), deficit_replies_df
    )


def multilabel_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the corrected text, training label and chat model's label list for each distinct caption."""
    return corpora.join_by_caption(*read_corpus_sheets(spark, data_dir)).select(
        "row_id",
        "text",
        label_name("label_id").alias("single_label"),
        "label_id",
        col("label_list").alias("multi_label"),
    )


def multicolumn_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the account name, bio, corrected text and labels for each distinct caption."""
    return corpora.join_by_caption(*read_corpus_sheets(spark, data_dir)).select(
        "row_id",
        NAME,
        BIO,
        "text",
        col("revised_label").alias("single_label"),
        "label_id",
        "label_list",
    )


def build_balanced_corpus(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the `balanced_corpus` and report the number of generated rows."""
    output = JobOutput(spark, "balanced-corpus", output_dir)
    corpus_df = output.sheet("corpus", balanced_corpus(spark, data_dir))
    output.report(generated_rows=corpus_df.where(col("origin") == "generated").count())
    return corpus_df


def build_multilabel_corpus(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the `multilabel_corpus`."""
    return JobOutput(spark, "multilabel-corpus", output_dir).sheet(
        "corpus", multilabel_corpus(spark, data_dir)
    )


def build_multicolumn_corpus(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the `multicolumn_corpus`."""
    return JobOutput(spark, "multicolumn-corpus", output_dir).sheet(
        "corpus", multicolumn_corpus(spark, data_dir)
    )


def export_reviewed_labels(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the manually reviewed labels as CSV and return the data read back from those files."""
    output = JobOutput(spark, "reviewed-labels", output_dir)
    path = output.csv_sheet(
        "reviewed_labels", read_table(spark, data_dir, "reviewed_labels")
    )
    return read_csv(spark, path, REVIEWED_LABELS)


def _example_pool(spark: SparkSession, data_dir: str) -> DataFrame:
    examples_df = zip_by_row_id(spark, data_dir).select(
        "row_id", "revised_label", "text"
    )
    return examples_df.where(all_not_null("revised_label", "text"))


def _read_augment_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    calls_df = read_chat_calls(spark, data_dir, "augment")
    return calls_df.select(
        "call_id", col("asked_label").alias("revised_label"), "reply"
    )
