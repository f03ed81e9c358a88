"""Convert logits to predictions and evaluate them against ground-truth labels."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    avg,
    coalesce,
    col,
    count_if,
    inline,
    lit,
    sqrt,
    struct,
    try_divide,
    when,
)

from nichemap.functions.columns import ColumnOrName, as_column
from nichemap.functions.labels import label_name
from nichemap.functions.scores import mean_logits, softmax, argmax
from nichemap.models.classifier import Classifier

ENSEMBLE = "ensemble"
PREDICTION_COLUMNS = ("probabilities", "top_label_idx", "top_label", "top_prob")


def with_prediction(
    scored: DataFrame, labels: Sequence[str], logits_col: str = "logits"
) -> DataFrame:
    """Add `PREDICTION_COLUMNS`: all class probabilities, and the ID, name and probability of the top label."""
    predictions = scored.withColumns(
        {"probabilities": softmax(logits_col), "top_label_idx": argmax(logits_col)}
    )
    return predictions.withColumns(
        {
            "top_label": label_name("top_label_idx", labels),
            "top_prob": array_max("probabilities"),
        }
    )


def score_ensemble(
    df: DataFrame, text_col: ColumnOrName, models: Mapping[str, Classifier]
) -> DataFrame:
    """Add each model's logits and their mean in a single pass. See `logit_columns` for the column names."""
    if len({model.labels for model in models.values()}) != 1:
        raise ValueError("The models of an ensemble must have the same labels")
    output_cols = logit_columns(models)
    for name, model in models.items():
        df = model.score(df, text_col, output_cols[name])
    return df.withColumn(ENSEMBLE, mean_logits(*(output_cols[name] for name in models)))


def logit_columns(models: Mapping[str, Classifier]) -> dict[str, str]:
    """Map each model and the ensemble to its logits column. Columns are numbered because model names are arbitrary."""
    return {name: f"logits_{index}" for index, name in enumerate(models)} | {
        ENSEMBLE: ENSEMBLE
    }


def select_probability_columns(
    scored: DataFrame, keys: Sequence[str], names: Sequence[object]
) -> DataFrame:
    """Select the key columns and one `prob_NAME` column per label."""
    probability_cols = (
        col("probabilities")[index].alias(f"prob_{name}")
        for index, name in enumerate(names)
    )
    return scored.withColumn("probabilities", softmax("logits")).select(
        *keys, *probability_cols
    )


def compute_match_rate(df: DataFrame, condition: Column) -> float | None:
    """Return the fraction of rows matching `condition`, ignoring null results, or None if no rows remain."""
    return df.agg(avg(condition.cast("int"))).first()[0]


def compare_predictions(
    df: DataFrame, label_col: str, predictions: Mapping[str, ColumnOrName]
) -> DataFrame:
    """Return one row per named prediction with its accuracy on the same dataset."""
    metrics = (
        struct(
            lit(name).alias("model_nm"),
            F.count("*").alias("row_count"),
            count_if(as_column(pred_col) == col(label_col)).alias("correct"),
        )
        for name, pred_col in predictions.items()
    )
    counts = df.agg(array(*metrics).alias("results")).select(inline("results"))
    return counts.withColumn("accuracy", try_divide("correct", "row_count"))


def compute_accuracy_by_label(
    df: DataFrame, label_col: str, pred_col: ColumnOrName, labels: Sequence[str]
) -> DataFrame:
    """Compute the accuracy and the most frequent incorrectly predicted ID for each true label."""
    confusion_counts = df.groupBy(
        label_col, as_column(pred_col).alias("predicted")
    ).count()
    is_correct = col("predicted") == col(label_col)
    count = col("count")
    top_confusion = F.min(when(~is_correct, struct(-count, "predicted", "count")))
    row_count = F.sum(count)
    correct_count = F.sum(when(is_correct, count).otherwise(0))
    return confusion_counts.groupBy(label_col).agg(
        label_name(label_col, labels).alias("label"),
        row_count.alias("row_count"),
        correct_count.alias("correct"),
        (correct_count / row_count).alias("accuracy"),
        top_confusion["predicted"].alias("confused_with"),
        coalesce(top_confusion["count"], lit(0)).alias("confused_rows"),
    )


def count_paired_outcomes(
    df: DataFrame, label_col: str, baseline: ColumnOrName, challenger: ColumnOrName
) -> DataFrame:
    """Count rows per true label that both models, only `challenger` (`gained`) or only `baseline` (`lost`) got right."""
    baseline_correct, challenger_correct = (
        as_column(pred_col) == col(label_col) for pred_col in (baseline, challenger)
    )
    return df.groupBy(label_col).agg(
        F.count("*").alias("row_count"),
        count_if(baseline_correct & challenger_correct).alias("both_correct"),
        count_if(~baseline_correct & challenger_correct).alias("gained"),
        count_if(baseline_correct & ~challenger_correct).alias("lost"),
    )


def lead_score(gained: Column, lost: Column) -> Column:
    """Return McNemar's z-score for the challenger against the baseline, or 0 if there are no discordant pairs."""
    return coalesce(try_divide(gained - lost, sqrt(gained + lost)), lit(0.0))
