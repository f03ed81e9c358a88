"""Pipeline that turns raw documents into packed training sequences.

    spark-submit corpus_pipeline.py TABLE_FOLDER OUTPUT_FOLDER

The table folder contains `documents.parquet` and `labels.parquet`. Each stage consumes the full output of the
previous one, and all but the last preserve their input columns, regardless of column names. Every stage processes
texts of any length without truncation and returns an empty DataFrame for empty input.
"""

import sys
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, length, lit, struct, when

from nichemap.llm.bpe import load_vocabulary
from nichemap.llm.jaccard import drop_near_duplicates
from nichemap.llm.packing import tokenize_and_chunk, pack
from nichemap.llm.quality import drop_low_quality
from nichemap.llm.queries import TOKENIZER_FILE, read_table, training_labels
from nichemap.llm.repeated_bytes import remove_repeated_bytes
from nichemap.llm.stages import StageFolder
from nichemap.llm.toxicity import drop_toxic, train_toxicity_model
from nichemap.session import build_session
from nichemap.sources import storage


def filter_toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity model on the labelled documents and drop the documents it flags.

    Null and empty texts are kept. One toxic passage is enough to drop a document of any length, and duplicate rows
    are kept or dropped together. Other columns pass through unchanged, and empty input yields empty output.
    """
    return drop_toxic(docs, train_toxicity_model(docs, training_labels(spark, sf_dir)))


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop short, repetitive, null and empty texts, plus entire sources that are mostly low quality or symbol-heavy.

    Long texts are evaluated in full, each duplicate row counts towards its source's statistics, and a null source is
    never rejected. Other columns pass through unchanged, and empty input yields empty output.
    """
    return drop_low_quality(docs)


def keep_one_per_class(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents, keeping the lowest id in each cluster of exact and near duplicates.

    Rows with no words or a null id are kept, long texts are compared in full, and rows sharing an id are kept or
    dropped together. Other columns pass through unchanged, and empty input yields empty output.
    """
    return drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages that also occur in an earlier document, and recompute `n_chars`.

    No rows are dropped, null texts stay null, and long texts are searched in full. Rows sharing an id, and rows with
    a null id, are not deduplicated against each other. Other columns pass through unchanged, and empty input yields
    empty output.
    """
    deduped_df = remove_repeated_bytes(
        docs.select(
            "doc_id", "text", struct("*").withField("text", lit("")).alias("row")
        )
    )
    text = when(col("text").isNotNull(), col("kept_text"))
    row = col("row").withField("text", text)
    if "n_chars" in docs.columns:
        row = row.withField(
            "n_chars", length(text).cast(docs.schema["n_chars"].dataType)
        )
    return deduped_df.select(row.alias("row")).select("row.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token ids and its position in a 2048-token sequence.

    A null or empty text becomes a single end token, long texts are split into chunks, and duplicate rows are packed
    separately. Other columns are dropped, and empty input yields empty output. Use
    `nichemap.llm.packing.assemble_sequences` to concatenate the chunks of each sequence.
    """
    return pack(
        tokenize_and_chunk(docs, load_vocabulary(TOKENIZER_FILE)).withColumn(
            "ids_crc32", crc32("ids")
        )
    )


STAGES = [
    ("toxicity", filter_toxicity),
    ("quality_rules", filter_quality),
    ("jaccard_join", keep_one_per_class),
    ("suffix_array_dedup", cut_repeated_passages),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Write each stage's output to NAME.parquet, read it back as the next stage's input, and return the final output.

    `output_dir` defaults to a new folder under `spark.checkpoint.dir`. A rerun with the same folder and input
    tables resumes after the last completed stage.
    """
    input_paths = [f"{sf_dir}/{name}.parquet" for name in ("documents", "labels")]
    stage_folder = StageFolder(
        spark, output_dir or storage.new_scratch_path(spark, "corpus"), input_paths
    )
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stage_folder.table(name, partial(stage, spark, docs, sf_dir))
    return docs


if __name__ == "__main__":
    if len(sys.argv) != 3:
        sys.exit(__doc__)
    run(build_session(), *sys.argv[1:])
