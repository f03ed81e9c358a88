"""Enrichment jobs that call a user-provided chat client or spell checker.

Each job caches its calls in `log_dir`. A rerun with the same directory reuses cached replies and retries
only the failed calls. The chat jobs also append their replies to `replies_table`, if provided: a
Parquet directory that the corpus jobs read as the `chat_replies` table.
"""

from collections.abc import Callable
from dataclasses import replace
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    monotonically_increasing_id,
    struct,
)

from nichemap.functions.columns import all_not_null
from nichemap.functions.labels import label_id, replace_reject_with_fallback
from nichemap.functions.prompts import FEW_SHOT_TEMPLATE, LABELLING_TEMPLATE
from nichemap.functions.text import strip
from nichemap.operators.corpora import explode_generated_texts
from nichemap.operators.relational import exclude_known_keys
from nichemap.operators.services import ChatClient, Pace, Service, call_service_cached
from nichemap.plans.corpora import few_shot_prompt
from nichemap.plans.labelling import labelling_prompt
from nichemap.sources.outputs import JobOutput
from nichemap.sources.parquet_files import read_if_present
from nichemap.sources.schemas import CAPTION, CHAT_REPLIES
from nichemap.sources.tables import read_table
from nichemap.taxonomy import NO_REPLY

LABELLING_TEMPERATURE = 0.0
WRITING_TEMPERATURE = 0.7


def label_candidates(
    spark: SparkSession,
    data_dir: str,
    client: ChatClient,
    log_dir: str,
    replies_table: str | None = None,
    template: str = LABELLING_TEMPLATE,
    pace: Pace = Pace(),
) -> DataFrame:
    """Label each candidate post with a chat model. Posts whose call fails are labelled 'Unknown'."""
    service = Service.of_chat(client, LABELLING_TEMPERATURE, pace)
    replies = call_service_cached(
        labelling_prompt(spark, data_dir, template), "prompt", service, log_dir
    )
    if replies_table is not None:
        _append_new_replies(
            replies_table, "label", replies.where(all_not_null("media_id"))
        )
    return replies.select(
        "media_cn",
        "media_id",
        coalesce(strip("reply"), lit(NO_REPLY)).alias("chat_labels"),
        all_not_null("error").alias("failed"),
    )


def augment_short_classes(
    spark: SparkSession,
    data_dir: str,
    client: ChatClient,
    log_dir: str,
    output_dir: str | None = None,
    replies_table: str | None = None,
    template: str = FEW_SHOT_TEMPLATE,
    pace: Pace = Pace(),
) -> DataFrame:
    """Generate synthetic texts for each minority class with a chat model and write them as labelled rows.

    A class whose call fails produces no rows and is listed in the report.
    """
    # These replies are few, long and expensive, so persist each one as soon as it arrives.
    service = Service.of_chat(client, WRITING_TEMPERATURE, replace(pace, chunk_calls=1))
    replies = call_service_cached(
        few_shot_prompt(spark, data_dir, template), "prompt", service, log_dir
    )
    if replies_table is not None:
        _append_new_replies(
            replies_table,
            "augment",
            replies.withColumnRenamed("revised_label", "asked_label"),
        )

    output = JobOutput(spark, "generated-rows", output_dir)
    lines = explode_generated_texts(replies.select("revised_label", "reply"))
    generated = output.table(
        "generated_rows", lines.withColumn("label_id", label_id("revised_label"))
    )
    failures = replies.where(all_not_null("error")).select("revised_label", "error")
    output.report(
        failed_classes=dict(failures.collect())
    )  # Safe to collect: at most one row per minority class.
    return generated


def correct_captions(
    spark: SparkSession,
    data_dir: str,
    corrector: Callable[[str | None], str],
    log_dir: str,
    output_dir: str | None = None,
    corrector_version: str | None = None,
    pace: Pace = Pace(),
) -> DataFrame:
    """Spell-correct each caption in `reviewed_labels` and write the `spell_checked` table.

    If the corrector raises, the caption is left unchanged and the failure is recorded in the `error` column.

    `corrector_version` identifies the corrector, including its rules and dictionary, e.g. 'speller 2.1'. Cached
    results are reused only for the same version. There is no other way to tell whether a corrector has changed,
    so every caption is reprocessed if the version is omitted.
    """
    labelled = read_table(spark, data_dir, "reviewed_labels").select(
        "row_id",
        CAPTION,
        label_id(replace_reject_with_fallback("revised_label")).alias("label_id"),
    )
    replies = call_service_cached(
        labelled,
        CAPTION,
        Service(corrector_version or uuid4().hex, corrector, pace),
        log_dir,
    )
    corrected = replies.select(
        *labelled.columns,
        coalesce("reply", CAPTION).alias("spelled_checked_text"),
        "error"
    )
    written = JobOutput(spark, "corrected-captions", output_dir).table(
        "spell_checked", corrected
    )
    return written.select(
        "row_id", CAPTION, "spelled_checked_text", all_not_null("error").alias("failed")
    )


def _append_new_replies(table_path: str, task: str, replies: DataFrame) -> None:
    """Append call outcomes not already in the table, assigning call ids above the current maximum."""

    def select_distinct_outcomes(calls: DataFrame) -> DataFrame:
        return calls.select(
            struct(*calls.drop("call_id").columns).alias("outcome")
        ).distinct()

    existing_calls = read_if_present(replies.sparkSession, table_path, CHAT_REPLIES)
    calls = replies.withColumns({"task": lit(task), "error_code": col("error")}).to(
        CHAT_REPLIES
    )
    new_outcomes = exclude_known_keys(
        select_distinct_outcomes(calls),
        select_distinct_outcomes(existing_calls),
        "outcome",
    )
    call_id = (
        monotonically_increasing_id()
        + (existing_calls.agg(F.max("call_id")).first()[0] or 0)
        + 1
    )
    new_outcomes.select(call_id.alias("call_id"), "outcome.*").write.mode(
        "append"
    ).parquet(table_path)
