"""Training data labelling: candidate selection, automatic labelling, manual review and corpus export."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, length, zeroifnull

from nichemap.functions import prompts
from nichemap.functions.columns import all_not_null
from nichemap.operators import labelling
from nichemap.plans.inputs import read_chat_calls, read_collected_data
from nichemap.sources.outputs import JobOutput
from nichemap.sources.schemas import BIO, CAPTION, NAME
from nichemap.sources.storage import materialize
from nichemap.sources.tables import read_table


def select_corpus_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select one post per distinct caption for labelling, with its account's cleaned name and bio."""
    collected = read_collected_data(spark, data_dir)
    return labelling.select_candidates(collected.profiles, collected.posts)


def url_caption_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return candidates whose cleaned caption still contains part of a URL."""
    collected = read_collected_data(spark, data_dir)
    # Cleaning only removes characters, so this cheap prefilter keeps every caption that could contain 'http' afterwards.
    prefiltered_posts = collected.posts.where(
        col("media_cn").rlike("(?i)" + "[^a-z]*+".join("http"))
    )
    candidates = labelling.select_candidates(collected.profiles, prefiltered_posts)
    return candidates.where(col(CAPTION).contains("http")).select(
        "media_cn", "media_id", "acnt_nm", CAPTION
    )


def labelling_prompt(
    spark: SparkSession, data_dir: str, template: str = prompts.LABELLING_TEMPLATE
) -> DataFrame:
    """Build a chat prompt for each candidate from the category list, account name, bio and caption."""
    prompt = prompts.labelling_prompt(NAME, BIO, CAPTION, template)
    return select_corpus_candidates(spark, data_dir).select(
        "media_cn", "media_id", prompt.alias("prompt")
    )


def export_review_sheet(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Export the candidates with the chat model's normalised labels as a sheet for manual review.

    Also reports the row count per label. Labels in `keep`, such as 'IT', are exempt from normalisation.
    """
    collected = read_collected_data(spark, data_dir)
    candidates = labelling.select_candidates(collected.profiles, collected.posts).drop(
        "media_cn"
    )
    labelled = labelling.attach_chat_labels(
        candidates, read_chat_calls(spark, data_dir, "label"), keep, collected.posts
    )

    output = JobOutput(spark, "review-sheet", output_dir)
    sheet = output.sheet("review_sheet", labelled)
    output.report_table(
        "labels", sheet.groupBy("clean_label").agg(count("*").alias("row_count"))
    )
    return sheet


def build_labelled_corpus(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Build and write a training corpus from raw posts, chat replies and manual overrides.

    Also reports each label's id and row count. Labels in `keep`, such as 'IT', are exempt from normalisation.
    """
    collected = read_collected_data(spark, data_dir)
    candidates = labelling.select_candidates(collected.profiles, collected.posts)
    calls = read_chat_calls(spark, data_dir, "label")
    overrides = read_table(spark, data_dir, "label_overrides")
    labelled = labelling.attach_revised_labels(
        candidates, calls, overrides, keep, collected.posts
    )
    examples = labelled.select(
        "acnt_id", "acnt_nm", "media_id", NAME, BIO, CAPTION, "revised_label"
    )
    return _write_corpus(
        JobOutput(spark, "labelled-corpus", output_dir),
        examples,
        "media_id",
        examples.columns,
    )


def finalize_reviewed_corpus(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build and write a training corpus from the reviewed rows, dropping duplicates and blank or short texts.

    Also reports each label's id and row count, and the number of blank and short rows.
    """
    reviewed = read_table(spark, data_dir, "reviewed_labels").drop("label_list")
    columns = ["row_id", NAME, BIO, CAPTION, "revised_label"]
    return _write_corpus(
        JobOutput(spark, "reviewed-corpus", output_dir), reviewed, "row_id", columns
    )


def blank_rows_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return reviewed rows that are blank or too short for training, with the exclusion reason."""
    audited = read_table(spark, data_dir, "reviewed_labels").select(
        "row_id",
        labelling.exclusion_reason().alias("reason"),
        length(CAPTION).alias("caption_length"),
        "revised_label",
    )
    return audited.where(all_not_null("reason"))


def _write_corpus(
    output: JobOutput, df: DataFrame, order_by: str, columns: list[str]
) -> DataFrame:
    examples = materialize(labelling.deduplicate_examples(df, order_by), "examples")
    counts = materialize(labelling.count_trainable_rows(examples), "label-counts")
    label_ids = labelling.assign_label_ids(counts)
    corpus = output.sheet(
        "corpus",
        labelling.select_training_rows(examples, label_ids).select(
            *columns, "label_id"
        ),
    )

    output.report_table("labels", label_ids)
    metrics = {
        "rows": "row_count",
        "blank_rows": "blank_rows",
        "short_rows": "short_rows",
    }
    output.report(
        **dict(
            zip(
                metrics,
                counts.agg(
                    *(zeroifnull(F.sum(name)) for name in metrics.values())
                ).first(),
            )
        )
    )
    return corpus
