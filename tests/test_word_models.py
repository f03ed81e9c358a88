"""Tests for word model scoring, word counting, epoch-based training and persistence."""

from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from nichemap.models import epochs, word_model
from nichemap.models.classifier import (
    CAPTION_ONLY,
    WHOLE_CAPTION,
    LabelMismatchError,
    TextSettings,
)
from nichemap.models.counting import count_words
from nichemap.models.epochs import DescentSettings, train_epochs
from nichemap.models.saving import load_model, save_model
from nichemap.models.word_model import (
    WEIGHT_TABLE_SCHEMA,
    JoinedWordModel,
    WordModel,
    from_weight_table,
)
from nichemap.operators.prediction import score_ensemble
from tests.comparing import assert_same_rows
from tests.tables import EDGE_CASE_TEXTS

PET_LABELS = ("cats", "dogs", "fish")
FOUR_WORD_SETTINGS = TextSettings(three_fields=False, max_tokens=6)
WEIGHTS = [
    ("[CLS]", 2, 1),
    ("[SEP]", 1, -20),
    ("meow", 0, 300),
    ("meow", 1, 100),
    ("woof", 1, 2**31 - 1),
    ("", 0, 9),
]


def make_pet_model(spark, weights=WEIGHTS, **options):
    return from_weight_table(
        spark.createDataFrame(weights, WEIGHT_TABLE_SCHEMA),
        FOUR_WORD_SETTINGS,
        PET_LABELS,
        **options,
    )


@pytest.fixture(scope="module")
def examples(spark):
    """Return labeled texts with one class-specific word and one noise word each, plus edge cases."""
    class_words = ["meow", "woof", "blub"]
    rows = [
        (
            key,
            f"{class_words[key % 3]} noise{key % 7}",
            key % 3,
            [key % 3],
            "validation" if key % 5 == 0 else "train",
        )
        for key in range(150)
    ]
    rows += [
        (200, "", 0, [0], "train"),
        (201, "[CLS] [SEP]", 1, [1], "train"),
        (202, "secret", 2, [2], "test"),
    ]
    return spark.createDataFrame(
        rows, "key long, input string, label_id int, targets array<int>, split string"
    ).cache()


@pytest.fixture(scope="module")
def counts(examples):
    return count_words(
        examples.where("split = 'train'"), "input", CAPTION_ONLY, PET_LABELS
    )


@pytest.mark.usefixtures("no_broadcasts")
@pytest.mark.parametrize(
    ("max_tokens", "kind"), [(4, WordModel), (3, JoinedWordModel), (1, JoinedWordModel)]
)
def test_logits_equal_sum_of_token_weights(spark, max_tokens, kind):
    def compute_expected_logits(text):
        tokens = ["[CLS]", *(text or "").split()[:4], "[SEP]"]
        return [
            sum(w * tokens.count(token) for token, k, w in WEIGHTS if k == label) / 1000
            for label in range(3)
        ]

    texts = [
        *EDGE_CASE_TEXTS,
        "meow",
        "meow",
        "Meow",
        " meow\x1fmeow\xa0woof woof\n",
        "a b c meow woof",
    ]
    model = make_pet_model(spark, max_tokens=max_tokens)
    scored_df = model.score(
        spark.createDataFrame([(text,) for text in texts], "text string"), "text"
    )
    assert isinstance(model, kind)
    assert_same_rows(
        scored_df.collect(), [(text, compute_expected_logits(text)) for text in texts]
    )


@pytest.mark.parametrize(("max_tokens", "kind"), [(4, WordModel), (1, JoinedWordModel)])
def test_model_without_truncation_scores_all_tokens(spark, max_tokens, kind):
    def compute_expected_logits(text):
        tokens = ["[CLS]", *(text or "").split(), "[SEP]"]
        return [
            sum(w * tokens.count(token) for token, k, w in WEIGHTS if k == label) / 1000
            for label in range(3)
        ]

    texts = ["meow " * 5000 + "woof", *EDGE_CASE_TEXTS, None, "woof"]
    model = from_weight_table(
        spark.createDataFrame(WEIGHTS, WEIGHT_TABLE_SCHEMA),
        WHOLE_CAPTION,
        PET_LABELS,
        max_tokens,
    )
    scored_df = model.score(
        spark.createDataFrame([(text,) for text in texts], "text string").coalesce(1),
        "text",
    )
    assert isinstance(model, kind)
    assert_same_rows(
        scored_df.collect(), [(text, compute_expected_logits(text)) for text in texts]
    )


@pytest.mark.usefixtures("no_broadcasts")
def test_joins_only_tokens_outside_broadcast_vocabulary(spark, monkeypatch):
    weights = [*WEIGHTS, *((f"rare{i}", i % 3, 1 + i % 2) for i in range(40))]
    rows = [
        (key, "meow [SEP] woof" + (f" rare{key}" if key < 40 else ""))
        for key in range(300)
    ]
    input_df = spark.createDataFrame(
        [*rows, rows[0], (None, "rare1 rare1 unseen")], "_row_no long, text string"
    )
    join_input_counts = []
    original_lookup_join = word_model.lookup_join

    def spy_lookup_join(occurrences_df, *args):
        join_input_counts.append(occurrences_df.count())
        return original_lookup_join(occurrences_df, *args)

    monkeypatch.setattr(word_model, "lookup_join", spy_lookup_join)
    scored_df = make_pet_model(spark, weights, max_tokens=4).score(
        input_df, input_df["text"]
    )
    expected_df = make_pet_model(spark, weights).score(input_df, "text")
    assert join_input_counts == [44]
    assert scored_df.dtypes == expected_df.dtypes
    assert_same_rows(scored_df.collect(), expected_df.collect())


def test_training_rejects_checkpoints_with_different_truncation(
    examples, counts, tmp_path
):
    truncating_model = counts.untrained()
    train_epochs(truncating_model, examples, 1, str(tmp_path))
    with pytest.raises(ValueError, match="other rows or settings"):
        train_epochs(
            replace(
                truncating_model,
                settings=replace(truncating_model.settings, max_tokens=None),
            ),
            examples,
            1,
            str(tmp_path),
        )


def test_rejects_out_of_range_labels_and_empty_weight_table(spark):
    for max_tokens in (1, 10):
        with pytest.raises(LabelMismatchError):
            make_pet_model(spark, [*WEIGHTS, ("hiss", 3, 1)], max_tokens=max_tokens)
    with pytest.raises(ValueError, match="no rows"):
        make_pet_model(spark, [])


def test_ensemble_rejects_mismatched_labels(spark):
    model = make_pet_model(spark)
    with pytest.raises(ValueError, match="same labels"):
        score_ensemble(
            spark.range(1),
            lit(""),
            {"a": model, "b": replace(model, labels=PET_LABELS[::-1])},
        )


def test_naive_bayes_uses_informative_words_and_falls_back_to_majority_class(counts):
    logits = counts.naive_bayes().logits(
        pa.array(["blub", "woof noise1", "meow", "unseen", None])
    )
    assert logits.argmax(axis=1).tolist() == [2, 1, 0, 0, 0]


def test_large_vocabulary_model_predicts_from_rare_words(spark, tmp_path):
    input_expr = "array_join(transform(sequence(0, 99), n -> concat('w', id * 100 + n)), ' ') AS input"
    corpus_df = spark.range(2_700).selectExpr(input_expr, "id % 3 AS label_id")
    word_counts = count_words(corpus_df, "input", CAPTION_ONLY, PET_LABELS)
    save_model(spark, word_counts.naive_bayes(), str(tmp_path))
    loaded_model = load_model(spark, str(tmp_path), PET_LABELS)
    assert isinstance(loaded_model, JoinedWordModel)

    input_df = spark.range(0, 270_000, 997).selectExpr(
        "concat('w', id) AS text", "id div 100 % 3 AS label_id"
    )
    assert all(
        np.argmax(row.logits) == row.label_id
        for row in loaded_model.score(input_df, "text").collect()
    )
    assert len(word_counts.untrained(word_buckets=1000).vocabulary) == 1001


def test_feature_hashed_model_scores_match_when_reloaded_or_joined(
    spark, examples, counts, tmp_path
):
    model = train_epochs(
        counts.untrained(word_buckets=64), examples, 1, str(tmp_path / "checkpoints")
    ).model
    texts = ["meow", "woof [SEP] 고양이", "blub noise1", ""]
    expected_logits = model.logits(pa.array(texts))
    assert expected_logits.argmax(axis=1)[:3].tolist() == [0, 1, 2]

    save_model(spark, model, str(tmp_path))
    assert np.array_equal(
        load_model(spark, str(tmp_path), PET_LABELS).logits(pa.array(texts)),
        expected_logits,
    )
    joined_model = from_weight_table(
        model.weight_table(spark), model.settings, PET_LABELS, max_tokens=1
    )
    scored_df = joined_model.score(
        spark.createDataFrame([(text,) for text in texts], "text string"), "text"
    )
    assert_same_rows(scored_df.collect(), list(zip(texts, expected_logits.tolist())))


def test_save_load_round_trip_preserves_predictions(spark, counts, tmp_path):
    fitted_model = counts.naive_bayes()
    texts = pa.array(["meow noise3", "woof", ""])
    save_model(spark, counts.untrained(), str(tmp_path))
    save_model(spark, fitted_model, str(tmp_path))
    loaded_model = load_model(spark, str(tmp_path), PET_LABELS)
    assert (loaded_model.settings, loaded_model.labels) == (CAPTION_ONLY, PET_LABELS)
    assert np.array_equal(loaded_model.logits(texts), fitted_model.logits(texts))

    with pytest.raises(LabelMismatchError):
        load_model(spark, str(tmp_path))
    with pytest.raises(FileNotFoundError):
        load_model(spark, str(tmp_path / "absent"))


def test_resumed_training_skips_completed_epochs_and_matches_full_run(
    examples, counts, tmp_path, monkeypatch
):
    full_run = train_epochs(counts.untrained(), examples, 3, str(tmp_path / "whole"))
    assert [epoch[:3] for epoch in full_run.history] == [
        (1, 122, 30),
        (2, 122, 30),
        (3, 122, 30),
    ]
    assert (
        full_run.history[0].train_loss
        > full_run.history[1].train_loss
        > full_run.history[2].train_loss
    )
    assert full_run.best == full_run.history[0] and full_run.best.accuracy == 1

    train_epochs(
        counts.untrained(), examples.repartition(3), 2, str(tmp_path / "resumed")
    )
    trained_epochs = []
    original_train_epoch = epochs._train_epoch

    def spy_train_epoch(model, shards, epoch_number, descent_settings):
        trained_epochs.append(epoch_number)
        return original_train_epoch(model, shards, epoch_number, descent_settings)

    monkeypatch.setattr(epochs, "_train_epoch", spy_train_epoch)
    resumed_run = train_epochs(
        counts.untrained(),
        examples.where("split <> 'test'"),
        3,
        str(tmp_path / "resumed"),
    )
    assert trained_epochs == [3]
    assert resumed_run.history == full_run.history
    assert np.array_equal(resumed_run.model.weights, full_run.model.weights)

    for input_df, descent_settings in [
        (examples.where("key <> 1"), DescentSettings()),
        (examples, DescentSettings(learning_rate=0.1)),
    ]:
        with pytest.raises(ValueError, match="other rows or settings"):
            train_epochs(
                counts.untrained(),
                input_df,
                3,
                str(tmp_path / "whole"),
                descent_settings,
            )


def test_train_loss_uses_end_of_epoch_weights(examples, counts, tmp_path):
    result = train_epochs(
        counts.untrained(),
        examples,
        1,
        str(tmp_path),
        DescentSettings(rows_per_shard=10),
    )
    train_table = examples.where("split = 'train'").toArrow()
    logits = result.model.logits(train_table["input"].combine_chunks())
    losses = (
        np.logaddexp.reduce(logits, axis=1)
        - logits[np.arange(len(train_table)), train_table["label_id"].to_numpy()]
    )
    assert result.best.train_loss == pytest.approx(losses.mean())
