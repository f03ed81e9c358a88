"""Champion/challenger evaluation and model promotion for the weekly job.

Both models score the three-field corpus, each using its own input fields. To avoid data leakage, the data
directory should contain rows that neither model was trained on, such as the latest manually reviewed labels.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from nichemap.functions.labels import is_label_id, label_name
from nichemap.functions.scores import argmax
from nichemap.models.saving import load_model, replace_model
from nichemap.operators.prediction import lead_score, count_paired_outcomes
from nichemap.plans.corpora import multicolumn_corpus
from nichemap.plans.inputs import load_supplied_model
from nichemap.sources.outputs import JobOutput
from nichemap.sources.schemas import BIO, NAME
from nichemap.sources.versions import Version

# A challenger with no real improvement reaches this z-score by chance about 2.5% of the time.
PROMOTION_Z_THRESHOLD = 1.96


def challenge_model(
    spark: SparkSession,
    data_dir: str,
    model_dir: str | None = None,
    challenger_dir: str | None = None,
) -> DataFrame:
    """Count the correct predictions a challenger gains and loses per label relative to the current model.

    The challenger defaults to the supplied three-field model, and the current model to the supplied `text_b`.
    """
    scored = multicolumn_corpus(spark, data_dir).where(is_label_id("label_id"))
    for role, path, default_name in (
        ("current", model_dir, "text_b"),
        ("challenger", challenger_dir, "fields"),
    ):
        model = (
            load_model(spark, path)
            if path
            else load_supplied_model(spark, data_dir, default_name)
        )
        scored = model.score(
            scored, model.settings.model_input(NAME, BIO, "text"), role
        )
    outcomes = count_paired_outcomes(
        scored, "label_id", argmax("current"), argmax("challenger")
    )
    z_score = lead_score(col("gained"), col("lost")).alias("lead_score")
    return outcomes.select(
        "label_id",
        label_name("label_id").alias("label"),
        *outcomes.columns[1:],
        z_score,
    )


def promote_model(
    spark: SparkSession,
    data_dir: str,
    model_dir: str,
    challenger_dir: str,
    output_dir: str | None = None,
) -> DataFrame:
    """Run `challenge_model` and promote the challenger to the next version in `model_dir` if significantly better.

    The z-score across all labels must reach `PROMOTION_Z_THRESHOLD`. A weekly run keeps any version it already loaded.
    Raises `FileExistsError` instead of promoting if a new model was saved to either directory during the comparison.
    """
    current_version, challenger_version = (
        Version.latest(spark, path) for path in (model_dir, challenger_dir)
    )
    if not current_version.number:
        raise FileNotFoundError(
            f"{model_dir} has no saved model that a new version could follow"
        )
    output = JobOutput(spark, "model-promotion", output_dir)
    outcomes = output.table(
        "outcomes", challenge_model(spark, data_dir, model_dir, challenger_dir)
    )
    z_score = outcomes.agg(lead_score(F.sum("gained"), F.sum("lost"))).first()[0]
    if promoted := z_score >= PROMOTION_Z_THRESHOLD:
        if Version.latest(spark, challenger_dir) != challenger_version:
            raise FileExistsError(f"Another model has been saved in {challenger_dir}")
        replace_model(current_version, challenger_dir)
    output.report(
        lead_score=z_score, promoted=promoted, challenged_version=current_version.number
    )
    return outcomes.withColumn("promoted", lit(promoted))
