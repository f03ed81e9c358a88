"""Train a toxicity model on labelled documents and use it to score and filter a corpus."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, desc, octet_length, when, xxhash64

from nichemap.functions.columns import unique_column_name
from nichemap.llm.frames import to_utf8_bytes, with_computed_columns
from nichemap.llm.texts import Texts
from nichemap.llm.toxicity_model import NetworkSettings, ToxicityModel
from nichemap.models.workers import broadcast_loader
from nichemap.sources import storage

# Each distinct word is embedded once per block of this size.
_SCORING_BLOCK_BYTES = 2**21

ROWS_PER_CLASS, BYTES_PER_CLASS = 2500, 5 * 2**20

# Texts larger than this percentage of the per-class byte budget are sampled only if budget is left over.
LONG_TEXT_PERCENT = 1


def sample_training_data(
    docs: DataFrame,
    labels: DataFrame,
    rows_per_class: int = ROWS_PER_CLASS,
    bytes_per_class: int = BYTES_PER_CLASS,
    id_column: str = "doc_id",
    text: str = "text",
    label: str = "toxic",
) -> DataFrame:
    """Return a bounded sample of the documents labelled 0 or 1, with columns `id`, `toxic` and binary `text`.

    The candidates for each class are the `rows_per_class` documents with the lowest id hash. Texts are never
    truncated. Those within `LONG_TEXT_PERCENT` of `bytes_per_class` are selected first, in hash order, until one
    would exceed the budget. The other candidates fill the remaining budget, shortest first, so long texts cannot
    dominate the sample and no text that still fits is skipped. The sample is independent of partitioning.

    Null labels and labels without a matching document are ignored. An id with both labels is treated as toxic,
    and documents are deduplicated by id.
    """
    doc_id = col(id_column).cast("long").alias("id")
    labelled = labels.select(doc_id, col(label).cast("int").alias("toxic")).where(
        col("toxic").isin(0, 1)
    )
    labelled = (
        labelled.groupBy("id")
        .agg(F.max("toxic").alias("toxic"))
        .join(docs.select(doc_id).distinct(), "id")
    )
    clean, toxic = (
        labelled.where(col("toxic") == value).orderBy(xxhash64("id"))
        for value in (0, 1)
    )
    candidates = clean.limit(rows_per_class).union(toxic.limit(rows_per_class))

    hash_window = Window.partitionBy("toxic").orderBy(xxhash64("id"))
    size = octet_length("text")
    examples = docs.select(doc_id, to_utf8_bytes(text).alias("text")).join(
        broadcast(candidates), "id"
    )
    examples = (
        examples.groupBy("toxic", "id")
        .agg(F.max("text").alias("text"))
        .where(size <= bytes_per_class)
    )
    is_short = size <= bytes_per_class * LONG_TEXT_PERCENT // 100
    is_preselected = is_short & (
        F.sum(when(is_short, size)).over(hash_window) <= bytes_per_class
    )
    examples = examples.withColumn("drawn", is_preselected)
    priority_window = Window.partitionBy("toxic").orderBy(
        desc("drawn"), size, xxhash64("id")
    )
    examples = examples.withColumn("total", F.sum(size).over(priority_window)).where(
        col("total") <= bytes_per_class
    )
    return examples.select("id", "toxic", "text")


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    settings: NetworkSettings = NetworkSettings(),
    rows_per_class: int = ROWS_PER_CLASS,
    bytes_per_class: int = BYTES_PER_CLASS,
    **columns: str,
) -> ToxicityModel:
    """Fit a model on the output of `sample_training_data`, using the given limits and column names.

    Training runs in a single task and needs about 20 times the sample size in memory. See `ToxicityModel.fit`
    for the behaviour when a class is missing from the sample.
    """
    schema = pa.schema(
        {"id": pa.int64(), "toxic": pa.int32(), "text": pa.large_binary()}
    )

    def fit(batches: Iterator[pa.RecordBatch]) -> bytes:
        sample = pa.Table.from_batches(
            (batch.cast(schema) for batch in batches), schema
        ).sort_by("id")
        return ToxicityModel.fit(
            Texts.of(sample["text"]), sample["toxic"].to_numpy() == 1, settings
        ).to_bytes()

    sample_df = sample_training_data(
        docs, labels, rows_per_class, bytes_per_class, **columns
    ).repartition(1)
    model_rows = sample_df.mapInArrow(
        lambda batches: [pa.record_batch({"model": [fit(batches)]})], "model binary"
    ).collect()
    return ToxicityModel.from_bytes(
        model_rows[0].model if model_rows else fit(iter(()))
    )


def score_toxicity(
    docs: DataFrame,
    model: ToxicityModel,
    text: str = "text",
    score_column: str = "score",
) -> DataFrame:
    """Add a toxicity score from 0 to 1 for each text, replacing `score_column` if it exists. Requires no shuffle.

    Every window is scored, regardless of text length. Null texts and texts without words get the minimum score,
    about 0.007. Duplicate rows are kept and get the same score. Empty input returns no rows.
    """
    get_model = broadcast_loader(lambda: model)
    return with_computed_columns(
        docs,
        f"`{score_column}` double",
        lambda texts: [get_model().scores(texts)],
        to_utf8_bytes(text),
        block_bytes=_SCORING_BLOCK_BYTES,
    )


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5, text: str = "text"
) -> DataFrame:
    """Return the rows that score below `threshold`, preserving all input columns regardless of their names.

    Rows exactly at the threshold are dropped. Null and empty texts are kept, texts are never truncated, and
    duplicate rows are all kept or all dropped. Empty input returns no rows.
    """
    score_column = unique_column_name(docs, "score")
    return (
        score_toxicity(docs, model, text, score_column)
        .where(col(score_column) < threshold)
        .drop(score_column)
    )


def save_toxicity_model(spark: SparkSession, model: ToxicityModel, path: str) -> None:
    """Write the model to a new file on any file system that Spark can access."""
    storage.create_file_atomically(spark, path, model.to_bytes())


def load_toxicity_model(spark: SparkSession, path: str) -> ToxicityModel:
    """Load a model written by `save_toxicity_model`."""
    return ToxicityModel.from_bytes(storage.read_bytes(spark, path, max_bytes=2**30))
