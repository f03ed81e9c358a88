"""Batch inference and model evaluation on the corpora.

Each job accepts directories of saved or exported models and defaults to the supplied models if none are given.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, avg, col, inline, lit, struct

from nichemap.functions.labels import is_label_id
from nichemap.functions.scores import argmax, top_probability
from nichemap.models.classifier import CAPTION_ONLY, Classifier
from nichemap.models.saving import load_model
from nichemap.operators import prediction
from nichemap.operators.corpora import BALANCED_CORPUS_KEYS, with_corrected_text
from nichemap.operators.prediction import ENSEMBLE, PREDICTION_COLUMNS
from nichemap.plans.corpora import balanced_corpus, multicolumn_corpus
from nichemap.plans.inputs import load_caption_models, load_supplied_model
from nichemap.sources.outputs import JobOutput
from nichemap.sources.schemas import BIO, NAME
from nichemap.sources.tables import read_table
from nichemap.taxonomy import LABELS


def score_multicolumn_corpus(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Score the full three-field corpus, write the predictions and report accuracy."""
    model = (
        load_model(spark, model_dir)
        if model_dir
        else load_supplied_model(spark, data_dir)
    )
    scored = model.score(
        multicolumn_corpus(spark, data_dir),
        model.settings.model_input(NAME, BIO, "text"),
    )
    predictions = prediction.with_prediction(scored, model.labels).select(
        "row_id",
        "label_id",
        *PREDICTION_COLUMNS,
        (col("top_label_idx") == col("label_id")).alias("correct"),
    )
    output = JobOutput(spark, "multicolumn-predictions", output_dir)
    written = output.table("predictions", predictions)
    output.report(accuracy=prediction.compute_match_rate(written, col("correct")))
    return written


def export_corpus_predictions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_name: str = "text_b",
    model_dir: str | None = None,
) -> DataFrame:
    """Score the balanced corpus with a single model, write the predictions and report accuracy."""
    corpus = balanced_corpus(spark, data_dir)
    scored = _load_caption_model(spark, data_dir, model_name, model_dir).score(
        corpus, "text"
    )
    predictions = scored.select(
        *corpus.columns, argmax("logits").alias("predicted_label")
    )
    return _export_predictions(
        JobOutput(spark, "corpus-predictions", output_dir), predictions
    )


def export_ensemble_predictions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_dirs: Sequence[str] = (),
) -> DataFrame:
    """Score the balanced corpus with the ensemble, write the predictions and report accuracy."""
    corpus = balanced_corpus(spark, data_dir)
    predictions = prediction.score_ensemble(
        corpus, "text", load_caption_models(spark, data_dir, model_dirs)
    ).select(
        *corpus.columns,
        argmax(ENSEMBLE).alias("predicted_label"),
        top_probability(ENSEMBLE).alias("top_prob"),
    )
    return _export_predictions(
        JobOutput(spark, "ensemble-predictions", output_dir), predictions
    )


def evaluate_saved_models(
    spark: SparkSession,
    data_dir: str,
    model_dirs: Sequence[str],
    output_dir: str | None = None,
) -> DataFrame:
    """Score the balanced corpus with saved models of any type and their ensemble, returning one row per text and model.

    Each model uses its own labels and tokenizer. The ensemble's predictions are also written as CSV. The
    report includes the accuracy of each model and of the ensemble on the labelled rows.
    """
    models = load_caption_models(spark, data_dir, model_dirs)
    prediction_structs = (
        struct(
            lit(name).alias("model_nm"),
            argmax(logits).alias("best"),
            top_probability(logits).alias("share"),
        )
        for name, logits in prediction.logit_columns(models).items()
    )
    scored = prediction.score_ensemble(balanced_corpus(spark, data_dir), "text", models)
    predictions = scored.select("*", inline(array(*prediction_structs))).select(
        *BALANCED_CORPUS_KEYS,
        "model_nm",
        "label_id",
        col("best").alias("predicted_label"),
        col("share").alias("top_prob"),
        (col("best") == col("label_id")).alias("correct"),
    )
    output = JobOutput(spark, "model-evaluation", output_dir)
    written = output.table("predictions", predictions)
    output.csv_sheet(
        "ensemble_predictions",
        written.where(col("model_nm") == ENSEMBLE).drop("model_nm"),
    )
    output.report(
        accuracy=dict(
            written.groupBy("model_nm").agg(avg(col("correct").cast("int"))).collect()
        )
    )
    return written


def compare_models(
    spark: SparkSession, data_dir: str, model_dirs: Sequence[str] = ()
) -> DataFrame:
    """Measure the accuracy of each caption model and of their ensemble on the same rows."""
    models = load_caption_models(spark, data_dir, model_dirs)
    scored = prediction.score_ensemble(
        _read_labelled_texts(spark, data_dir), "text", models
    )
    predicted_labels = {
        name: argmax(logits)
        for name, logits in prediction.logit_columns(models).items()
    }
    return prediction.compare_predictions(scored, "label_id", predicted_labels)


def accuracy_by_label(
    spark: SparkSession, data_dir: str, model_dirs: Sequence[str] = ()
) -> DataFrame:
    """Compute the ensemble's accuracy and top misclassification per class, to find classes that need more data."""
    models = load_caption_models(spark, data_dir, model_dirs)
    scored = prediction.score_ensemble(
        _read_labelled_texts(spark, data_dir), "text", models
    )
    return prediction.compute_accuracy_by_label(
        scored, "label_id", argmax(ENSEMBLE), LABELS
    )


def probability_columns(
    spark: SparkSession,
    data_dir: str,
    model_name: str = "text_b",
    model_dir: str | None = None,
) -> DataFrame:
    """Score the spell-checked rows and return one probability column per label id for inspection."""
    texts = with_corrected_text(read_table(spark, data_dir, "spell_checked"))
    model = _load_caption_model(spark, data_dir, model_name, model_dir)
    return prediction.select_probability_columns(
        model.score(texts, "text"), ["row_id"], range(len(model.labels))
    )


def _load_caption_model(
    spark: SparkSession, data_dir: str, model_name: str, model_dir: str | None
) -> Classifier:
    return (
        load_model(spark, model_dir, reads=CAPTION_ONLY)
        if model_dir
        else load_supplied_model(spark, data_dir, model_name)
    )


def _read_labelled_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return with_corrected_text(read_table(spark, data_dir, "spell_checked")).where(
        is_label_id("label_id")
    )


def _export_predictions(output: JobOutput, predictions: DataFrame) -> DataFrame:
    written = output.sheet("predictions", predictions)
    output.report(
        accuracy=prediction.compute_match_rate(
            written, col("predicted_label") == col("label_id")
        )
    )
    return written.drop("label_id")
