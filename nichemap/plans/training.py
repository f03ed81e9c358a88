"""Jobs that train classifiers on the corpora, run model selection and save models for the weekly job.

Each job saves its models, checkpoints and report in `output_dir`, then reloads the saved models for
prediction. A rerun with the same directory resumes from the last checkpoint. Test rows are never used for
fitting or model selection; jobs that select a model hold out a validation set from the training rows.
"""

from collections.abc import Mapping, Sequence
from contextlib import suppress
from dataclasses import replace
from datetime import date
from fractions import Fraction

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, bit_xor, col, lit, struct, when, xxhash64

from nichemap.functions.columns import ColumnOrName, all_not_null
from nichemap.functions.labels import merge_labels, is_label_id, label_name, multi_hot
from nichemap.functions.scores import (
    indices_meeting_threshold,
    sigmoid,
    argmax,
    top_probability,
)
from nichemap.models.classifier import (
    THREE_FIELDS,
    WHOLE_CAPTION,
    Classifier,
    TextSettings,
)
from nichemap.models.counting import WordCounts, count_words
from nichemap.models.epochs import DescentSettings, Training, train_epochs
from nichemap.models.fine_tuning import Tuning, fine_tune, fine_tune_each
from nichemap.models.neural import (
    CPU_ONLY,
    LinearHead,
    Network,
    NeuralClassifier,
    TunedNetwork,
)
from nichemap.models.saving import (
    TrainedModel,
    export_model,
    load_model,
    load_network,
    save_model,
)
from nichemap.operators.corpora import BALANCED_CORPUS_KEYS, with_corrected_text
from nichemap.operators.prediction import (
    ENSEMBLE,
    compare_predictions,
    logit_columns,
    score_ensemble,
    compute_match_rate,
)
from nichemap.operators.sampling import (
    ONE_FIFTH,
    TEST,
    TRAIN,
    VALIDATION,
    stratified_split,
)
from nichemap.operators.votes import categorize
from nichemap.plans.corpora import (
    balanced_corpus,
    multicolumn_corpus,
    multilabel_corpus,
)
from nichemap.plans.inputs import DEFAULT_RUN_DATE, AccountSources
from nichemap.plans.posts import score_all_posts
from nichemap.sources.outputs import JobOutput
from nichemap.sources.schemas import BIO, NAME
from nichemap.sources.storage import materialize
from nichemap.sources.tables import read_table
from nichemap.taxonomy import LABELS

CAPTION_EPOCHS, THREE_FIELD_EPOCHS = 5, 3
SMOOTHING_CANDIDATES = (3.0, 10.0, 30.0, 100.0)
INPUT_CANDIDATES = {
    "text_128": TextSettings(three_fields=False, max_tokens=128),
    "text_512": TextSettings(three_fields=False, max_tokens=512),
    "fields_128": TextSettings(three_fields=True, max_tokens=128),
    "fields_512": TextSettings(three_fields=True, max_tokens=512),
}
MULTI_LABEL_DESCENT = DescentSettings(multi_label=True, learning_rate=1.2)
MULTI_LABEL_THRESHOLD = 0.5

_TEST_ONLY = {TEST: ONE_FIFTH}
_VALIDATION_ONLY = {VALIDATION: ONE_FIFTH}
_TEST_AND_VALIDATION = {TEST: ONE_FIFTH, VALIDATION: Fraction(1, 10)}
_EPOCH_METRICS_SCHEMA = "epoch int, train_rows long, validation_rows long, train_loss double, accuracy double, is_best boolean"


def train_classifier(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train a naive Bayes caption classifier in a single pass and predict a label for every spell-checked row."""
    output = JobOutput(spark, "caption-model", output_dir)
    texts_df = with_corrected_text(read_table(spark, data_dir, "spell_checked"))
    examples_df = _split_examples(
        _build_caption_examples(texts_df, ["row_id"]), _TEST_ONLY
    )
    model = _save_and_load(
        output, _count_training_words(examples_df, WHOLE_CAPTION).naive_bayes()
    )
    return _predict_and_report(output, model.score(examples_df, "input"))


def train_multicolumn_classifier(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    epochs: int = THREE_FIELD_EPOCHS,
) -> DataFrame:
    """Train the weekly job's model on name, bio and caption, and predict a label for every corpus row."""
    output = JobOutput(spark, "three-field-model", output_dir)
    examples_df = _split_examples(
        _build_three_field_examples(spark, data_dir), _TEST_AND_VALIDATION
    )
    model = _fit_by_epochs(
        output, examples_df, _count_training_words(examples_df, THREE_FIELDS), epochs
    )
    return _predict_and_report(output, model.score(examples_df, "input"))


def retrain_and_categorize(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_date: date = DEFAULT_RUN_DATE,
    epochs: int = THREE_FIELD_EPOCHS,
) -> DataFrame:
    """Train a new three-field model on the manually reviewed sheet and use it to preview the week's categories."""
    output = JobOutput(spark, "three-field-model", output_dir)
    examples_df = _split_examples(
        _build_three_field_examples(spark, data_dir), _TEST_AND_VALIDATION
    )
    model = _fit_by_epochs(
        output, examples_df, _count_training_words(examples_df, THREE_FIELDS), epochs
    )
    weekly_data = AccountSources.of_folder(spark, data_dir).read_week(run_date)
    return categorize(weekly_data.profiles, weekly_data.posts, model)


def train_and_evaluate(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    epochs: int = CAPTION_EPOCHS,
) -> DataFrame:
    """Train two classifiers on the balanced corpus, and compare them and their ensemble on the test set.

    The first is the best epoch of a softmax regression; the second is naive Bayes with the best smoothing value.
    """
    output = JobOutput(spark, "caption-models", output_dir)
    examples_df = _split_examples(
        _build_caption_examples(balanced_corpus(spark, data_dir), BALANCED_CORPUS_KEYS),
        _TEST_AND_VALIDATION,
    )
    word_counts = _count_training_words(examples_df, WHOLE_CAPTION)
    candidates = {
        f"smoothing_{smoothing:.0f}": word_counts.naive_bayes(smoothing)
        for smoothing in SMOOTHING_CANDIDATES
    }
    best_name = _rank_candidates(
        examples_df, candidates, dict.fromkeys(candidates, "input")
    )[0]["model_nm"]
    models = {
        "model_1": _fit_by_epochs(output, examples_df, word_counts, epochs, "model_1"),
        "model_2": _save_and_load(output, candidates[best_name], "model_2"),
    }
    return _report_per_model(
        output,
        materialize(_predict_per_model(examples_df, models), "predictions"),
        models,
    )


def train_multilabel(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    epochs: int = CAPTION_EPOCHS,
) -> DataFrame:
    """Train a multi-label classifier that scores labels independently, and predict a label set for every text."""
    output = JobOutput(spark, "multilabel-model", output_dir)
    examples_df = _split_examples(
        _build_multi_label_examples(spark, data_dir), _TEST_AND_VALIDATION
    )
    model = _fit_by_epochs(
        output,
        examples_df,
        _count_training_words(examples_df, WHOLE_CAPTION),
        epochs,
        descent=MULTI_LABEL_DESCENT,
    )
    return _predict_label_sets_and_report(output, model.score(examples_df, "input"))


def select_best_epoch(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    epochs: int = CAPTION_EPOCHS,
) -> DataFrame:
    """Train a caption classifier on the balanced corpus, save its best epoch, and return per-epoch metrics."""
    output = JobOutput(spark, "best-epoch", output_dir)
    examples_df = _split_examples(
        _build_caption_examples(balanced_corpus(spark, data_dir), BALANCED_CORPUS_KEYS),
        _VALIDATION_ONLY,
    )
    initial_model = _count_training_words(examples_df, WHOLE_CAPTION).untrained()
    result = train_epochs(initial_model, examples_df, epochs, _checkpoint_dir(output))
    save_model(spark, result.model, f"{output.folder}/model")
    return _report_epochs(output, result)


def select_best_model(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compare caption-only and three-field inputs at 128 and 512 tokens, and save the most accurate model."""
    output = JobOutput(spark, "best-model", output_dir)
    examples_df = _split_examples(
        _read_separate_fields(spark, data_dir), _VALIDATION_ONLY
    )
    input_cols = {
        name: settings.model_input(NAME, BIO, "text")
        for name, settings in INPUT_CANDIDATES.items()
    }
    models = {
        name: count_words(
            _part(examples_df, TRAIN), input_cols[name], settings
        ).naive_bayes()
        for name, settings in INPUT_CANDIDATES.items()
    }
    ranking = _rank_candidates(examples_df, models, input_cols)
    best_name = ranking[0]["model_nm"]
    save_model(spark, models[best_name], f"{output.folder}/model")
    output.report(best=best_name, accuracy=ranking[0]["accuracy"])

    return spark.createDataFrame(pa.Table.from_pylist(ranking)).select(
        col("model_nm").alias("candidate"),
        lit(_part(examples_df, TRAIN).count()).cast("long").alias("train_rows"),
        col("row_count").alias("validation_rows"),
        "correct",
        "accuracy",
        (col("model_nm") == best_name).alias("is_best"),
    )


def fine_tune_head(
    spark: SparkSession,
    data_dir: str,
    encoder_dir: str,
    output_dir: str | None = None,
    epochs: int = THREE_FIELD_EPOCHS,
) -> DataFrame:
    """Train a classification head on the three-field corpus and predict a label for every corpus row.

    The head from the most accurate epoch is kept. The exported, pretrained encoder is frozen, so each
    text is embedded only once, regardless of the number of epochs or restarts.
    """
    output = JobOutput(spark, "encoder-head", output_dir)
    encoder = Network(encoder_dir)
    examples_df = _split_examples(
        _build_three_field_examples(spark, data_dir), _TEST_AND_VALIDATION
    )
    corpus_digest = examples_df.agg(
        F.hex(bit_xor(xxhash64(*examples_df.columns)))
    ).first()[0]
    embeddings_name = f"vectors-{corpus_digest}-{encoder.digest(spark)[:16]}"
    embeddings_df = output.table_once(
        embeddings_name, encoder.apply(examples_df, "input", "input")
    )

    initial_head = LinearHead.untrained(
        _part(embeddings_df, TRAIN), "input", len(LABELS)
    )
    head = train_epochs(
        initial_head,
        embeddings_df,
        epochs,
        f"{_checkpoint_dir(output)}/{embeddings_name}",
    ).model
    model = _save_and_load(output, NeuralClassifier(encoder, LABELS, head))
    return _predict_and_report(output, model.head.score(embeddings_df, "input"))


def fine_tune_transformer(
    spark: SparkSession,
    data_dir: str,
    encoder_dir: str,
    output_dir: str | None = None,
    epochs: int = THREE_FIELD_EPOCHS,
    tuning: Tuning = Tuning(),
) -> DataFrame:
    """Fully fine-tune a pretrained encoder on name, bio and caption, and predict a label for every corpus row.

    The most accurate epoch is saved for the weekly job. `encoder_dir` may also point to a classifier or
    a model from an earlier run to continue training it.
    """
    output = JobOutput(spark, "tuned-model", output_dir)
    examples_df = _split_examples(
        _build_three_field_examples(spark, data_dir), _TEST_AND_VALIDATION
    )
    _, model = _fine_tune(
        output, load_network(spark, encoder_dir), examples_df, epochs, tuning
    )
    return _predict_and_report(
        output,
        materialize(model.score(examples_df, "input").drop("input"), "tuned-logits"),
    )


def fine_tune_and_categorize(
    spark: SparkSession,
    data_dir: str,
    encoder_dir: str,
    output_dir: str | None = None,
    run_date: date = DEFAULT_RUN_DATE,
    epochs: int = THREE_FIELD_EPOCHS,
    tuning: Tuning = Tuning(),
) -> DataFrame:
    """Fine-tune an encoder on the manually reviewed sheet and preview the week's categories with the saved model."""
    output = JobOutput(spark, "tuned-model", output_dir)
    examples_df = _split_examples(
        _build_three_field_examples(spark, data_dir), _TEST_AND_VALIDATION
    )
    _, model = _fine_tune(
        output, load_network(spark, encoder_dir), examples_df, epochs, tuning
    )
    weekly_data = AccountSources.of_folder(spark, data_dir).read_week(run_date)
    return categorize(weekly_data.profiles, weekly_data.posts, model)


def fine_tune_and_score_posts(
    spark: SparkSession,
    data_dir: str,
    encoder_dir: str,
    output_dir: str | None = None,
    run_date: date = DEFAULT_RUN_DATE,
    epochs: int = THREE_FIELD_EPOCHS,
    tuning: Tuning = Tuning(),
    providers: Sequence[str] = CPU_ONLY,
) -> DataFrame:
    """Fine-tune an encoder, export it to ONNX, and score every post using only the exported model.

    The export directory is named by content hash so reruns can reuse it. Its path is recorded in the report.
    """
    output = JobOutput(spark, "tuned-model", output_dir)
    examples_df = _split_examples(
        _build_three_field_examples(spark, data_dir), _TEST_AND_VALIDATION
    )
    result, _ = _fine_tune(
        output, load_network(spark, encoder_dir), examples_df, epochs, tuning
    )
    model_dir = f"{output.folder}/model"
    export_dir = (
        f"{output.folder}/export-{load_network(spark, model_dir).digest(spark)[:16]}"
    )
    with suppress(FileExistsError):
        export_model(spark, model_dir, export_dir)
    output.report(export=export_dir, **result.best._asdict())
    return score_all_posts(spark, data_dir, export_dir, run_date, providers)


def fine_tune_and_evaluate(
    spark: SparkSession,
    data_dir: str,
    encoder_dirs: Sequence[str],
    output_dir: str | None = None,
    epochs: int = CAPTION_EPOCHS,
    tuning: Tuning = Tuning(),
) -> DataFrame:
    """Fine-tune several pretrained networks on the balanced corpus, and compare them and their ensemble.

    All networks share the same training and test sets, but each uses its own tokenizer. The n-th model
    is saved as `model_n`, and its predictions are returned in the `predicted_n` column.
    """
    if not encoder_dirs:
        raise ValueError("There is no network to fine-tune")
    output = JobOutput(spark, "tuned-caption-models", output_dir)
    networks = {
        f"model_{index}": load_network(spark, encoder_dir, INPUT_CANDIDATES["text_512"])
        for index, encoder_dir in enumerate(encoder_dirs, 1)
    }
    examples_df = _split_examples(
        _build_caption_examples(balanced_corpus(spark, data_dir), BALANCED_CORPUS_KEYS),
        _TEST_AND_VALIDATION,
    )
    runs = {
        name: (
            network.trainable(spark, LABELS),
            network.tokenize(examples_df, "input", "input"),
        )
        for name, network in networks.items()
    }
    models = {
        name: _save_and_load(output, TunedNetwork(networks[name], result.model), name)
        for name, result in fine_tune_each(
            runs, epochs, _checkpoint_dir(output), tuning
        ).items()
    }
    return _report_per_model(
        output,
        output.table("predictions", _predict_per_model(examples_df, models)),
        models,
    )


def fine_tune_multilabel(
    spark: SparkSession,
    data_dir: str,
    encoder_dir: str,
    output_dir: str | None = None,
    epochs: int = CAPTION_EPOCHS,
    tuning: Tuning = Tuning(),
) -> DataFrame:
    """Fine-tune an encoder to score labels independently, and predict a label set for every text."""
    output = JobOutput(spark, "tuned-multilabel-model", output_dir)
    examples_df = _split_examples(
        _build_multi_label_examples(spark, data_dir), _TEST_AND_VALIDATION
    )
    network = load_network(spark, encoder_dir, INPUT_CANDIDATES["text_512"])
    _, model = _fine_tune(
        output, network, examples_df, epochs, replace(tuning, multi_label=True)
    )
    return _predict_label_sets_and_report(
        output,
        materialize(model.score(examples_df, "input").drop("input"), "tuned-logits"),
    )


def select_best_tuned_epoch(
    spark: SparkSession,
    data_dir: str,
    encoder_dir: str,
    output_dir: str | None = None,
    epochs: int = CAPTION_EPOCHS,
    tuning: Tuning = Tuning(),
) -> DataFrame:
    """Fine-tune an encoder on the balanced corpus, save its best epoch, and return per-epoch metrics."""
    output = JobOutput(spark, "best-tuned-epoch", output_dir)
    examples_df = _split_examples(
        _build_caption_examples(balanced_corpus(spark, data_dir), BALANCED_CORPUS_KEYS),
        _VALIDATION_ONLY,
    )
    network = load_network(spark, encoder_dir, INPUT_CANDIDATES["text_512"])
    result, _ = _fine_tune(output, network, examples_df, epochs, tuning)
    return _report_epochs(output, result)


def select_best_tuned_model(
    spark: SparkSession,
    data_dir: str,
    encoder_dir: str,
    output_dir: str | None = None,
    epochs: int = THREE_FIELD_EPOCHS,
    tuning: Tuning = Tuning(),
) -> DataFrame:
    """Fine-tune an encoder on caption-only and three-field inputs at 128 and 512 tokens, and save the best as `model`.

    Returns the metrics of each candidate's best epoch, measured on the same validation set. Accuracy ties
    are broken by the order of `INPUT_CANDIDATES`, which prefers fewer fields and then fewer tokens.
    """
    output = JobOutput(spark, "best-tuned-model", output_dir)
    examples_df = _split_examples(
        _read_separate_fields(spark, data_dir), _VALIDATION_ONLY
    ).withColumn("targets", array("label_id"))
    networks, runs = {}, {}
    for name, settings in INPUT_CANDIDATES.items():
        networks[name] = network = load_network(spark, encoder_dir, settings)
        text_col = settings.model_input(NAME, BIO, "text")
        runs[name] = network.trainable(spark, LABELS), network.tokenize(
            examples_df, text_col, "input"
        )
    results = fine_tune_each(runs, epochs, _checkpoint_dir(output), tuning)
    best_name = max(results, key=lambda name: results[name].best.accuracy or 0)
    save_model(
        spark,
        TunedNetwork(networks[best_name], results[best_name].model),
        f"{output.folder}/model",
    )
    output.report(best=best_name, accuracy=results[best_name].best.accuracy)
    rows = [
        {"candidate": name, **result.best._asdict(), "is_best": name == best_name}
        for name, result in results.items()
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(rows), f"candidate string, {_EPOCH_METRICS_SCHEMA}"
    )


def _to_training_examples(
    df: DataFrame, keys: Sequence[str], text_col: Column, targets: Column | None = None
) -> DataFrame:
    """Project corpus rows to the training schema. `targets` defaults to an array containing only `label_id`."""
    targets = array("label_id") if targets is None else targets
    return df.select(
        struct(*keys).alias("key"),
        text_col.alias("input"),
        "label_id",
        targets.alias("targets"),
    )


def _build_caption_examples(
    corpus_df: DataFrame, keys: Sequence[str], targets: Column | None = None
) -> DataFrame:
    valid_df = corpus_df.where(all_not_null("text") & is_label_id("label_id"))
    return _to_training_examples(valid_df, keys, col("text"), targets)


def _build_multi_label_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    targets = indices_meeting_threshold(
        multi_hot(merge_labels(label_name("label_id"), "multi_label")), 1.0
    )
    return _build_caption_examples(
        multilabel_corpus(spark, data_dir), ["row_id"], targets
    )


def _read_complete_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return multicolumn_corpus(spark, data_dir).dropna().where(is_label_id("label_id"))


def _read_separate_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    return _read_complete_rows(spark, data_dir).select(
        struct("row_id").alias("key"), NAME, BIO, "text", "label_id"
    )


def _build_three_field_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    return _to_training_examples(
        _read_complete_rows(spark, data_dir),
        ["row_id"],
        THREE_FIELDS.model_input(NAME, BIO, "text"),
    )


def _split_examples(
    examples_df: DataFrame, holdout_fractions: Mapping[str, Fraction]
) -> DataFrame:
    return stratified_split(
        materialize(examples_df, "examples"), "label_id", ["key"], holdout_fractions
    )


def _part(examples_df: DataFrame, split: str) -> DataFrame:
    return examples_df.where(col("split") == split)


def _train_or_test() -> Column:
    """Return the `split` column for job output, reporting validation rows as training rows."""
    return when(col("split") == TEST, TEST).otherwise(TRAIN).alias("split")


def _count_training_words(examples_df: DataFrame, settings: TextSettings) -> WordCounts:
    return count_words(_part(examples_df, TRAIN), "input", settings)


def _checkpoint_dir(output: JobOutput) -> str:
    return f"{output.folder}/checkpoints"


def _fit_by_epochs(
    output: JobOutput,
    examples_df: DataFrame,
    word_counts: WordCounts,
    epochs: int,
    name: str = "model",
    descent: DescentSettings = DescentSettings(),
) -> Classifier:
    result = train_epochs(
        word_counts.untrained(), examples_df, epochs, _checkpoint_dir(output), descent
    )
    return _save_and_load(output, result.model, name)


def _fine_tune(
    output: JobOutput,
    network: Network,
    examples_df: DataFrame,
    epochs: int,
    tuning: Tuning,
) -> tuple[Training, Classifier]:
    pretrained_model = network.trainable(output.spark, LABELS)
    tokenized_df = network.tokenize(examples_df, "input", "input")
    result = fine_tune(
        pretrained_model, tokenized_df, epochs, _checkpoint_dir(output), tuning
    )
    return result, _save_and_load(output, TunedNetwork(network, result.model))


def _save_and_load(
    output: JobOutput, model: TrainedModel, name: str = "model"
) -> Classifier:
    save_model(output.spark, model, f"{output.folder}/{name}")
    return load_model(output.spark, f"{output.folder}/{name}")


def _rank_candidates(
    examples_df: DataFrame,
    models: Mapping[str, Classifier],
    input_cols: Mapping[str, ColumnOrName],
) -> list[dict]:
    """Compute validation metrics for all models in one pass, sorted by descending accuracy and then by name."""
    scored_df = _part(examples_df, VALIDATION)
    for name, model in models.items():
        # Replace the logits with the predicted label, since a later model may materialize and shuffle these rows.
        scored_df = model.score(scored_df, input_cols[name], name).withColumn(
            name, argmax(name)
        )
    metrics = compare_predictions(
        scored_df, "label_id", {name: name for name in models}
    ).collect()
    return [
        row.asDict()
        for row in sorted(metrics, key=lambda row: (-row.correct, row.model_nm))
    ]


def _predict_and_report(output: JobOutput, scored_df: DataFrame) -> DataFrame:
    predictions_df = scored_df.select(
        "key.*",
        "label_id",
        _train_or_test(),
        argmax("logits").alias("predicted_label"),
        top_probability("logits").alias("top_prob"),
    )
    output.report(
        test_accuracy=compute_match_rate(
            _part(predictions_df, TEST), col("predicted_label") == col("label_id")
        )
    )
    return predictions_df


def _prediction_column_names(models: Mapping[str, Classifier]) -> dict[str, str]:
    return {
        name: f"predicted_{name.removeprefix('model_')}" for name in (*models, ENSEMBLE)
    }


def _predict_per_model(
    examples_df: DataFrame, models: Mapping[str, Classifier]
) -> DataFrame:
    column_names = _prediction_column_names(models)
    prediction_cols = (
        argmax(logits).alias(column_names[name])
        for name, logits in logit_columns(models).items()
    )
    return score_ensemble(examples_df, "input", models).select(
        "key.*", "label_id", _train_or_test(), *prediction_cols
    )


def _report_per_model(
    output: JobOutput, predictions_df: DataFrame, models: Mapping[str, Classifier]
) -> DataFrame:
    metrics_df = compare_predictions(
        _part(predictions_df, TEST), "label_id", _prediction_column_names(models)
    )
    output.report(
        test_accuracy=dict(metrics_df.select("model_nm", "accuracy").collect())
    )
    return predictions_df


def _predict_label_sets_and_report(
    output: JobOutput, scored_df: DataFrame
) -> DataFrame:
    probabilities_df = scored_df.select(
        "key.*",
        "label_id",
        "targets",
        _train_or_test(),
        sigmoid("logits").alias("scores"),
    )
    predictions_df = probabilities_df.withColumn(
        "predicted", indices_meeting_threshold("scores", MULTI_LABEL_THRESHOLD)
    )
    output.report(
        test_exact_match=compute_match_rate(
            _part(predictions_df, TEST), col("predicted") == col("targets")
        )
    )
    return predictions_df


def _report_epochs(output: JobOutput, result: Training) -> DataFrame:
    output.report(**result.best._asdict())
    rows = [
        {**epoch._asdict(), "is_best": epoch == result.best} for epoch in result.history
    ]
    return output.spark.createDataFrame(
        pa.Table.from_pylist(rows), _EPOCH_METRICS_SCHEMA
    )
