"""Tests for the toxicity model's gradients and held-out accuracy. The offensive words are made up."""

import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import xxhash64

from nichemap.llm import recurrent, toxicity, toxicity_model
from nichemap.llm.texts import Texts
from nichemap.llm.toxicity_model import NetworkSettings
from tests.llm.corpora import EDGE_CASE_TEXTS, by_id, documents, words

INSULTS = ["grobnik", "snarfle", "dweezil"]
SMALL_NETWORK_SETTINGS = NetworkSettings(features=2**16, epochs=2)


def make_labelled_texts(seed: int, count: int) -> tuple[list[str], list[int]]:
    rng = random.Random(seed)
    texts = [words(rng, rng.randint(5, 150)) for _ in range(count)]
    for text in texts[::4]:
        for insult in rng.choices(INSULTS, k=rng.randint(1, 3)):
            text.insert(rng.randint(0, len(text)), insult)
    return [" ".join(text) for text in texts], [int(i % 4 == 0) for i in range(count)]


def make_labels_df(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, toxic int")


@pytest.fixture(scope="module")
def model(spark):
    texts, labels = make_labelled_texts(0, 400)
    labels_df = make_labels_df(
        spark,
        [
            *enumerate(labels),
            (0, 0),
            (1, None),
            (None, 1),
            (400, 1),
            (401, 0),
            (9999, 1),
        ],
    )
    return toxicity.train_toxicity_model(
        documents(spark, [*texts, None, ""]), labels_df, SMALL_NETWORK_SETTINGS
    )


def reference_logit(weights: recurrent.Weights, vectors: list[np.ndarray]) -> float:
    def run_gru(direction: int, inputs: list[np.ndarray]) -> list[np.ndarray]:
        states = [np.zeros(weights["state"].shape[2])]
        for vector in inputs:
            input_proj = np.split(
                weights["input"][direction] @ vector
                + weights["gate_bias"][direction, :, 0],
                3,
            )
            hidden_proj = np.split(weights["state"][direction] @ states[-1], 3)
            update, reset = (
                1 / (1 + np.exp(-input_proj[gate] - hidden_proj[gate]))
                for gate in (0, 1)
            )
            states.append(
                (1 - update) * states[-1]
                + update * np.tanh(input_proj[2] + reset * hidden_proj[2])
            )
        return states[1:]

    bidirectional_states = [
        np.concatenate(pair)
        for pair in zip(run_gru(0, vectors), run_gru(1, vectors[::-1])[::-1])
    ]
    attention = [
        np.exp(weights["context"] @ np.tanh(weights["attention"] @ state))
        for state in bidirectional_states
    ]
    return (
        weights["output"] @ np.average(bidirectional_states, axis=0, weights=attention)
        + weights["output_bias"][0]
    )


def test_scores_match_sliding_window_reference(model):
    def embed_word(word: str) -> np.ndarray:
        _, features = toxicity_model._features(
            pa.array([word.encode()]), model.settings.features
        )
        assert len(features) == 1 + sum(
            max(len(word.encode()) + 3 - width, 0) for width in (4, 5, 6)
        )
        return model.embeddings[:, features].sum(axis=1)

    rng, expected = random.Random(3), []
    texts = [
        [*words(rng, count - 1), last_word]
        for count in (1, 24, 25, 42, 43, 150)
        for last_word in ("grobnik", "kalo")
    ]
    for text in texts:
        starts = {*range(0, len(text) - 24, 18), max(len(text) - 24, 0)}
        logits = sorted(
            reference_logit(
                model.weights, list(map(embed_word, text[start : start + 24]))
            )
            for start in starts
        )
        expected.append(1 / (1 + np.exp(5 - np.logaddexp(0, logits[-4:]).sum())))
    assert model.scores(Texts.of(pa.array(map(" ".join, texts)))) == pytest.approx(
        expected, rel=1e-3
    )


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    weights = {
        name: values.astype(float)
        for name, values in recurrent.init_weights(3, 4, rng).items()
    }
    inputs = rng.standard_normal((5, 3, 2))
    mask = np.arange(5)[:, None] < [5, 3]
    logit_grads = np.array([1.0, -2.0])
    weight_grads, input_grads = recurrent.run(
        weights, inputs, mask, learning=True
    ).gradients(logit_grads)
    for values, gradient in [
        (inputs, input_grads),
        *((weights[name], weight_grads[name]) for name in weights),
    ]:
        perturbation = 1e-6 * rng.standard_normal(values.shape)
        baseline_logits = recurrent.run(weights, inputs, mask).logits
        values += perturbation
        finite_difference = (
            recurrent.run(weights, inputs, mask).logits - baseline_logits
        ) @ logit_grads
        values -= perturbation
        assert finite_difference == pytest.approx(
            (gradient * perturbation).sum(), rel=1e-3
        )


def test_classifies_held_out_texts_accurately(spark, model):
    texts, labels = make_labelled_texts(1, 300)
    rows = by_id(
        toxicity.score_toxicity(documents(spark, texts, score=["old"] * 300), model)
    )
    assert (
        sum((rows[n]["score"] >= 0.5) == label for n, label in enumerate(labels)) >= 295
    )


def test_detects_insults_anywhere_in_long_text_and_in_spelling_variants(model):
    clean_words = words(random.Random(2), 20_011)
    texts = [
        [*clean_words[:position], *INSULTS, *clean_words[position:]]
        for position in (0, 17, 10_000, len(clean_words))
    ]
    texts += [["You", "GROBNIKS,", "snarfled", "dweezils!"], clean_words]
    assert (model.scores(Texts.of(pa.array(map(" ".join, texts)))) >= 0.5).tolist() == [
        True
    ] * 5 + [False]


def test_drop_toxic_preserves_edge_case_rows_and_input_columns(spark, model):
    texts = [*EDGE_CASE_TEXTS, " ".join(INSULTS)] * 2
    docs = documents(spark, texts, [None] * len(texts), score=["mine"] * len(texts))
    non_toxic_rows = toxicity.drop_toxic(docs, model).collect()
    assert sorted(map(tuple, non_toxic_rows), key=repr) == sorted(
        ((None, text, "mine") for text in EDGE_CASE_TEXTS * 2), key=repr
    )
    assert toxicity.drop_toxic(docs.limit(0), model).collect() == []
    assert 0 < model.scores(Texts.of(pa.array([None, "", "?!"]))).max() < 0.01


def test_save_and_load_preserves_scores(spark, model, tmp_path):
    toxicity.save_toxicity_model(spark, model, str(tmp_path / "model.npz"))
    texts = Texts.of(pa.array(make_labelled_texts(3, 20)[0]))
    loaded = toxicity.load_toxicity_model(spark, str(tmp_path / "model.npz"))
    assert np.array_equal(loaded.scores(texts), model.scores(texts))


@pytest.mark.parametrize("known", [[], [(0, 1)]])
def test_predicts_non_toxic_when_training_data_lacks_a_class(spark, known):
    texts = make_labelled_texts(0, 8)[0]
    untrained_model = toxicity.train_toxicity_model(
        documents(spark, texts), make_labels_df(spark, known), SMALL_NETWORK_SETTINGS
    )
    assert untrained_model.scores(Texts.of(pa.array(texts))).max() < 0.5


def test_sample_respects_per_class_row_and_byte_limits(spark):
    docs = documents(spark, ["short", "x" * 100] * 20)
    labels_df = make_labels_df(spark, [(n, n % 2) for n in range(40)])
    sample = toxicity.sample_training_data(
        docs, labels_df, rows_per_class=7, bytes_per_class=350
    )
    assert dict(sample.groupBy("toxic").count().collect()) == {0: 7, 1: 3}


@pytest.mark.parametrize(
    ("sizes", "expected"),
    [
        ([50, 9_990] + [50] * 30, [50] * 31),
        ([50, 9_940] + [50] * 30, [50] * 31),
        ([50, 8_000] + [50] * 30, [50] * 31 + [8_000]),
        ([90] * 120 + [10], [10] + [90] * 111),
        ([100] * 100 + [10] * 30, [100] * 100),
    ],
    ids=[
        "long_overflows",
        "long_would_crowd_out",
        "long_has_room",
        "gap_is_filled",
        "short_is_not_preferred",
    ],
)
def test_single_text_does_not_exhaust_sample_byte_budget(spark, sizes, expected):
    ids = [row.id for row in spark.range(len(sizes)).orderBy(xxhash64("id")).collect()]
    docs = documents(spark, ["x" * size for size in sizes], ids)
    labels_df = make_labels_df(spark, [(n, 1) for n in ids])
    sample = toxicity.sample_training_data(docs, labels_df, bytes_per_class=10_000)
    assert sorted(len(row.text) for row in sample.collect()) == expected
