"""Tests that Python worker memory usage does not grow with the unused parts of a model."""

import tracemalloc

import numpy as np
import pyarrow as pa
import pytest

from nichemap.models import epochs, word_model
from nichemap.models.classifier import WHOLE_CAPTION
from nichemap.models.word_model import WordModel
from nichemap.models.workers import downcast_integers, broadcast_loader


def measure_memory_usage(func) -> tuple[int, int]:
    tracemalloc.start()
    try:
        func()
        return tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()


def make_numbered_word_model(vocab_size: int) -> WordModel:
    weights = np.random.default_rng(0).integers(-900, 900, (vocab_size, 26))
    return WordModel(pa.array(map(str, range(vocab_size))), weights, WHOLE_CAPTION)


@pytest.mark.usefixtures("spark")
def test_worker_caches_single_copy_of_broadcast_model():
    weights = np.ones(2**20)
    load_weights = broadcast_loader(lambda: weights)
    retained_bytes, _ = measure_memory_usage(load_weights)
    assert retained_bytes < 1.5 * weights.nbytes
    assert load_weights() is load_weights() and np.array_equal(load_weights(), weights)


def test_shard_training_copies_only_active_feature_weights():
    model = make_numbered_word_model(100_000)
    shard = pa.table({"input": ["7 99999", "7"], "targets": [[0, 3], [1]]})

    def train_shard():
        return epochs._train_shard(
            model, shard, epochs.DescentSettings(multi_label=True), 1.0
        )

    assert train_shard()["feature"].to_pylist() == [7, 99_999]
    _, peak_bytes = measure_memory_usage(train_shard)
    assert peak_bytes < model.weights.nbytes / 3


def test_shard_training_is_independent_of_chunk_size(monkeypatch):
    texts = [f"{i % 50} {i * 7 % 50} unseen" for i in range(100)]
    model = make_numbered_word_model(50)
    shard = pa.table({"input": texts, "targets": [[i % 26] for i in range(100)]})
    expected = epochs._train_shard(
        model, shard, epochs.DescentSettings(batch_size=4), 1.0
    )
    monkeypatch.setattr(word_model, "_TEXTS_AT_ONCE", 10)
    monkeypatch.setattr(epochs, "_SPARE_PLACES", 1)
    assert (
        epochs._train_shard(model, shard, epochs.DescentSettings(batch_size=4), 1.0)
        == expected
    )


@pytest.mark.parametrize(
    ("weight", "size"),
    [(0, 1), (127, 1), (128, 2), (-32_768, 2), (32_768, 4), (2**31, 8)],
)
def test_downcasting_preserves_weight_values_and_sums(weight, size):
    weights = downcast_integers(np.array([[weight], [weight], [weight]]))
    model = WordModel(
        pa.array(["[CLS]", "[SEP]", "a"]), weights, WHOLE_CAPTION, ("only",)
    )
    assert weights.itemsize == size
    assert model.weight_sums(pa.array(["a " * 998])).tolist() == [[1000 * weight]]
