"""Tests that the training jobs produce models that generalize to held-out data."""

import math
from collections import Counter
from functools import partial

import pyarrow as pa
import pytest

from nichemap import cli
from nichemap.models.saving import load_model
from nichemap.operators.sampling import ONE_FIFTH
from nichemap.plans import corpora, training
from tests.comparing import allocate_stratified_counts
from tests.tables import read_latest_report, write_tables


def held_out(rows):
    """Assert that the train/test split is stratified by label and return the test rows."""
    test_rows = [row for row in rows if row.split == "test"]
    assert {row.split for row in rows} == {"train", "test"}
    assert Counter(row.label_id for row in test_rows) == Counter(
        allocate_stratified_counts(Counter(row.label_id for row in rows), ONE_FIFTH)
    )
    return test_rows


def majority_class_fraction(labels):
    counts = Counter(labels)
    return max(counts.values()) / counts.total()


def accuracy(rows, prediction_col):
    return sum(row[prediction_col] == row.label_id for row in rows) / len(rows)


@pytest.mark.parametrize(
    "job", [training.train_classifier, training.train_multicolumn_classifier]
)
def test_classifier_outperforms_majority_class_baseline(spark, data_dir, tmp_path, job):
    rows = job(spark, data_dir, str(tmp_path)).collect()
    test_rows = held_out(rows)
    assert all(
        0 <= row.predicted_label <= 25 and 1 / 26 <= row.top_prob <= 1 for row in rows
    )
    assert (
        accuracy(test_rows, "predicted_label")
        > majority_class_fraction(row.label_id for row in test_rows) + 0.2
    )
    assert read_latest_report(tmp_path) == {
        "test_accuracy": pytest.approx(accuracy(test_rows, "predicted_label"))
    }
    assert load_model(spark, str(tmp_path / "model")).settings.three_fields == (
        job is not training.train_classifier
    )


def test_reading_evaluation_predictions_does_not_rerun_inference(
    spark, data_dir, capsys
):
    training.train_and_evaluate(spark, data_dir, epochs=1).explain()
    plan = capsys.readouterr().out
    assert "Scan" in plan and "Python" not in plan and "Join" not in plan


def test_compares_two_classifiers_and_their_ensemble(spark, data_dir, tmp_path):
    rows = training.train_and_evaluate(spark, data_dir, str(tmp_path)).collect()
    test_rows = held_out(rows)
    assert any(row.predicted_1 != row.predicted_2 for row in rows)
    assert all(
        row.predicted_ensemble == row.predicted_1
        for row in rows
        if row.predicted_1 == row.predicted_2
    )

    test_accuracies = [
        accuracy(test_rows, f"predicted_{suffix}") for suffix in ("1", "2", "ensemble")
    ]
    assert (
        min(test_accuracies)
        > majority_class_fraction(row.label_id for row in test_rows) + 0.2
    )
    assert list(
        read_latest_report(tmp_path)["test_accuracy"].values()
    ) == pytest.approx(test_accuracies)

    model_args = ["--model-dirs", str(tmp_path / "model_1"), str(tmp_path / "model_2")]
    cli.main(
        ["compare-models", data_dir, *model_args, "--save", str(tmp_path / "compared")]
    )
    accuracy_by_model = dict(
        spark.read.parquet(str(tmp_path / "compared"))
        .select("model_nm", "accuracy")
        .collect()
    )
    assert accuracy_by_model.keys() == {"model_1", "model_2", "ensemble"} and min(
        accuracy_by_model.values()
    ) > min(test_accuracies)
    cli.main(
        [
            "export-ensemble-predictions",
            data_dir,
            *model_args,
            "--output-dir",
            str(tmp_path / "exported"),
        ]
    )
    exported_rows = spark.read.parquet(
        str(tmp_path / "exported/predictions.parquet")
    ).collect()
    valid_rows = [
        row
        for row in exported_rows
        if row.text is not None and row.label_id in range(26)
    ]
    assert {row[:3]: row.predicted_label for row in valid_rows} == {
        row[:3]: row.predicted_ensemble for row in rows
    }


def test_multilabel_classifier_scores_labels_independently(spark, data_dir, tmp_path):
    rows = training.train_multilabel(spark, data_dir, str(tmp_path)).collect()
    test_rows = held_out(rows)
    for row in rows:
        assert row.label_id in row.targets and row.targets == sorted(set(row.targets))
        assert len(row.scores) == 26 and 0 <= min(row.scores) <= max(row.scores) <= 1
        assert row.predicted == [
            index for index, score in enumerate(row.scores) if score >= 0.5
        ]

    top1_hits = sum(
        row.scores.index(max(row.scores)) in row.targets for row in test_rows
    )
    baseline_hits = max(
        Counter(target for row in test_rows for target in row.targets).values()
    )
    assert (top1_hits - baseline_hits) / len(test_rows) > 0.1
    exact_match_ratio = sum(row.predicted == row.targets for row in test_rows) / len(
        test_rows
    )
    assert read_latest_report(tmp_path) == {
        "test_exact_match": pytest.approx(exact_match_ratio)
    }


def test_selects_best_epoch_and_preserves_metrics_on_resume(spark, data_dir, tmp_path):
    initial_rows = training.select_best_epoch(
        spark, data_dir, str(tmp_path), epochs=2
    ).collect()
    rows = training.select_best_epoch(spark, data_dir, str(tmp_path)).collect()
    assert [row[:-1] for row in rows[:2]] == [row[:-1] for row in initial_rows]
    assert [row.epoch for row in rows] == [1, 2, 3, 4, 5]
    assert rows[4].train_loss < rows[0].train_loss

    corpus = (
        corpora.balanced_corpus(spark, data_dir)
        .where("text IS NOT NULL AND label_id BETWEEN 0 AND 25")
        .collect()
    )
    (best,) = (row for row in rows if row.is_best)
    assert best == max(rows, key=lambda row: row.accuracy)
    assert (best.train_rows + best.validation_rows, best.validation_rows) == (
        len(corpus),
        math.ceil(len(corpus) / 5),
    )
    assert best.accuracy > majority_class_fraction(row.label_id for row in corpus) + 0.1


def test_saves_best_input_candidate_with_its_settings(spark, data_dir, tmp_path):
    rows = sorted(training.select_best_model(spark, data_dir, str(tmp_path)).collect())
    (best,) = (row for row in rows if row.is_best)
    assert [row.candidate for row in rows] == sorted(training.INPUT_CANDIDATES)
    assert best == max(rows, key=lambda row: row.accuracy)
    assert best.accuracy == best.correct / best.validation_rows > 0.5
    assert (
        load_model(spark, str(tmp_path / "model")).settings
        == training.INPUT_CANDIDATES[best.candidate]
    )


def test_training_handles_edge_cases_and_drops_invalid_rows(spark, odd_dir):
    input_rows = corpora.zip_by_row_id(spark, odd_dir).collect()
    valid_text_by_id = {
        row.row_id: row.text
        for row in input_rows
        if row.text is not None and row.label_id in range(26)
    }
    rows = training.train_classifier(spark, odd_dir).collect()
    assert sorted(row.row_id for row in rows) == sorted(valid_text_by_id)
    assert len(
        {
            (valid_text_by_id[row.row_id], row.predicted_label, row.top_prob)
            for row in rows
        }
    ) == len(set(valid_text_by_id.values()))


@pytest.mark.parametrize(
    ("job", "saved"),
    [
        (training.train_classifier, ["model"]),
        (partial(training.train_and_evaluate, epochs=1), ["model_1", "model_2"]),
        (partial(training.train_multilabel, epochs=1), ["model"]),
        (partial(training.select_best_epoch, epochs=1), ["model"]),
    ],
)
def test_long_captions_are_not_truncated_in_training_or_inference(
    spark, tmp_path, job, saved
):
    # Synthetic captions that differ only after their first 600 words.
    prefix, topics = "hello " * 600, ["meow", "woof"]
    captions = [
        {"row_id": n, "media_cn_cleaned": f"{prefix}{topics[n % 2]} post{n}"}
        for n in range(60)
    ]
    labeled_captions = [row | {"label_id": row["row_id"] % 2} for row in captions]
    job(
        spark,
        write_tables(
            tmp_path / "tables",
            spell_checked=labeled_captions,
            reviewed_labels=captions,
        ),
        str(tmp_path),
    )

    for model_name in saved:
        model = load_model(spark, str(tmp_path / model_name))
        meow_logits, woof_logits = model.logits(
            pa.array("unseen " * 5000 + topic for topic in topics)
        )
        assert meow_logits[0] > woof_logits[0] and woof_logits[1] > meow_logits[1]


def test_candidate_input_excludes_logits_from_previous_candidates(spark):
    input_dtypes = []

    class FixedLogits:
        def score(self, df, text, output):
            input_dtypes.extend(dtype for _, dtype in df.dtypes)
            return df.selectExpr("*", f"{text} AS {output}")

    validation_df = spark.createDataFrame(
        [(label, "validation") for label in (0, 1, 1)], "label_id int, split string"
    )
    logit_exprs = {"first": "array(1d, 0d)", "second": "array(0d, 1d)"}
    ranking = training._rank_candidates(
        validation_df, dict.fromkeys(logit_exprs, FixedLogits()), logit_exprs
    )
    assert [(row["model_nm"], row["correct"]) for row in ranking] == [
        ("second", 2),
        ("first", 1),
    ]
    assert "array<double>" not in input_dtypes
