"""Distributed training of a linear model, with a checkpoint and an evaluation after each epoch.

An epoch is one step of iterative parameter mixing (McDonald, Hall and Mann, 2010). Every shard of the
training data starts from the same weights and runs mini-batch gradient descent over its rows, and
Spark averages the weight deltas. Shard assignment and row order are hash-based, and deltas are summed
as integers, so a resumed or retried run produces exactly the same weights.
"""

import hashlib
import io
import json
import logging
import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from typing import Generic, NamedTuple, Protocol, TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_contains,
    avg,
    bit_xor,
    col,
    count,
    count_if,
    lit,
    pmod,
    when,
    xxhash64,
)

from nichemap.functions.columns import ColumnOrName
from nichemap.functions.scores import binary_log_loss, log_loss, argmax, vector_sum
from nichemap.models.word_model import MILLI, WordModel
from nichemap.models.workers import (
    downcast_integers,
    broadcast_loader,
    matrix_to_list_array,
    list_array_to_matrix,
)
from nichemap.operators.sampling import SEED, TRAIN, VALIDATION
from nichemap.sources import storage

log = logging.getLogger(__name__)

# Spare feature slots allocated whenever a shard's local weight buffer grows.
_SPARE_PLACES = 8_192


class Scorer(Protocol):
    """A model that scores preprocessed inputs during training."""

    def score(
        self, rows: DataFrame, inputs: ColumnOrName, output: str = "logits"
    ) -> DataFrame:
        """Add a column with the logits for `inputs`."""


class LinearModel(Scorer, Protocol):
    """A dataclass model whose logits are the input features times `weights`, which are stored in thousandths."""

    weights: np.ndarray

    def features(
        self, inputs: pa.Array, batch_size: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield each batch's active feature ids (row indices into `weights`) and a matrix of their values."""


Model = TypeVar("Model", bound=LinearModel)
Trained = TypeVar("Trained", bound=Scorer)


@dataclass(frozen=True)
class DescentSettings:
    """Gradient descent hyperparameters. With `multi_label`, each label is an independent binary classification."""

    multi_label: bool = False
    learning_rate: float = 0.6
    batch_size: int = 32
    rows_per_shard: int = 50_000  # Each task holds one shard in memory.
    min_shards: int = 8
    seed: int = SEED


class EpochMetrics(NamedTuple):
    """Evaluation metrics after an epoch. `accuracy` is the top-1 accuracy on the validation split."""

    epoch: int
    train_rows: int
    validation_rows: int
    train_loss: float
    accuracy: float | None


@dataclass(frozen=True)
class Training(Generic[Trained]):
    """A training result: per-epoch metrics, the most accurate epoch (the earliest on ties), and its model."""

    history: list[EpochMetrics]
    best: EpochMetrics
    model: Trained


def train_epochs(
    model: Model,
    examples: DataFrame,
    epochs: int,
    checkpoint_dir: str,
    descent: DescentSettings = DescentSettings(),
) -> Training[Model]:
    """Train for the given number of epochs, resuming from any checkpoints in `checkpoint_dir`.

    `examples` has a unique `key`, the model's `input`, the true label ids in `targets`, and `split`. Only the
    'train' and 'validation' splits are read. Checkpoints from different data or settings are rejected.
    """
    if epochs < 1:
        raise ValueError("Training takes at least one epoch")
    examples = examples.where(col("split").isin(TRAIN, VALIDATION))
    train_count, checksum = examples.agg(
        count_if(col("split") == TRAIN),
        bit_xor(xxhash64("key", "input", "targets", "split")),
    ).first()
    fingerprint = (train_count, checksum, descent)
    if isinstance(model, WordModel) and model.settings.max_tokens is None:
        fingerprint += (
            model.settings,
        )  # Its initial weights may equal those of a model that truncates texts.
    run_hash = hashlib.sha256(
        repr(fingerprint).encode() + model.weights.tobytes()
    ).hexdigest()
    checkpoints = _CheckpointStore(examples.sparkSession, checkpoint_dir, run_hash)

    # The rows are shuffled into shards once; every epoch reuses that partitioning.
    shard_count = max(
        descent.min_shards, math.ceil(train_count / descent.rows_per_shard)
    )
    train_df = examples.where(col("split") == TRAIN)
    shards = train_df.withColumn(
        "shard", pmod(xxhash64("key"), shard_count).cast("int")
    )
    shards = shards.repartitionById(shard_count, "shard").persist()

    history, best, best_model = [], None, model
    try:
        for epoch in range(1, epochs + 1):
            if checkpoint := checkpoints.load(epoch):
                weights, metrics = checkpoint
                model = replace(model, weights=weights)
            else:
                model = _train_epoch(model, shards, epoch, descent)
                metrics = evaluate(model, examples, epoch, descent.multi_label)
                checkpoints.save(model.weights, metrics)
            log.info("%s", metrics)
            history.append(metrics)
            if best is None or (metrics.accuracy or 0) > (best.accuracy or 0):
                best, best_model = metrics, model
    finally:
        shards.unpersist()
    return Training(history, best, best_model)


def _train_epoch(
    model: Model, shards: DataFrame, number: int, descent: DescentSettings
) -> Model:
    # Broadcast a copy, which excludes anything the model has cached for this session.
    model_copy = replace(model, weights=downcast_integers(model.weights))
    get_model = broadcast_loader(lambda: model_copy)
    label_count = model.weights.shape[1]

    def compute_shard_deltas(shard: pa.Table) -> pa.Table:
        return _train_shard(
            get_model(),
            shard.sort_by("draw"),
            descent,
            descent.learning_rate / math.sqrt(number),
        )

    epoch_df = shards.select(
        "shard",
        "input",
        "targets",
        xxhash64(lit([descent.seed, number]), "key").alias("draw"),
    )
    deltas = epoch_df.groupBy("shard").applyInArrow(
        compute_shard_deltas, "feature bigint, change array<bigint>"
    )
    # Average each feature over only the shards that updated it, so that updates to rare words are not diluted.
    delta_sums = deltas.groupBy("feature").agg(
        count("*").alias("shards"),
        vector_sum("change[{k}]", label_count).alias("change"),
    )
    table = delta_sums.toArrow()  # No larger than the model itself.
    mean_deltas = (
        list_array_to_matrix(table["change"], label_count)
        / table["shards"].to_numpy()[:, None]
    )
    weights = model.weights.copy()
    weights[table["feature"].to_numpy()] += np.rint(mean_deltas).astype(weights.dtype)
    return replace(model, weights=weights)


def _train_shard(
    model: LinearModel, shard: pa.Table, descent: DescentSettings, rate: float
) -> pa.Table:
    """Run one pass over a shard with per-feature AdaGrad step sizes, and return the weight deltas.

    Only features that occur in the shard are copied to the local weight buffer, each to the next free slot.
    """
    targets = target_matrix(shard["targets"], model.weights.shape[1], bool)
    slots = np.full(len(model.weights), -1)
    next_slot = 0
    weights = np.empty((0, targets.shape[1]))
    squared_gradients = np.zeros(len(slots))

    batches = model.features(shard["input"].combine_chunks(), descent.batch_size)
    for start, (feature_ids, values) in zip(
        range(0, len(shard), descent.batch_size), batches
    ):
        new_ids = feature_ids[slots[feature_ids] < 0]
        slots[new_ids] = np.arange(next_slot, next_slot + len(new_ids))
        next_slot += len(new_ids)
        if next_slot > len(weights):
            weights.resize(
                (min(next_slot + _SPARE_PLACES, len(slots)), targets.shape[1]),
                refcheck=False,
            )
        weights[slots[new_ids]] = model.weights[new_ids] / MILLI

        batch_weights = weights[slots[feature_ids]]
        predicted = probabilities(values @ batch_weights, descent.multi_label)
        gradient = values.T @ (predicted - targets[start : start + len(values)])
        squared_gradients[feature_ids] += np.square(gradient).sum(axis=1)
        weights[slots[feature_ids]] = batch_weights - rate * gradient / np.sqrt(
            squared_gradients[feature_ids, None] + 0.5
        )

    updated_ids = np.flatnonzero(squared_gradients)
    deltas = np.empty((len(updated_ids), targets.shape[1]), np.int64)
    for label in range(targets.shape[1]):
        deltas[:, label] = (
            np.rint(weights[slots[updated_ids], label] * MILLI).astype(np.int64)
            - model.weights[updated_ids, label]
        )
    return pa.table({"feature": updated_ids, "change": matrix_to_list_array(deltas)})


def target_matrix(
    label_ids: pa.ChunkedArray, label_count: int, dtype: type = float
) -> np.ndarray:
    """Multi-hot encode each list of label ids as one matrix row."""
    label_lists = label_ids.combine_chunks()
    targets = np.zeros((len(label_lists), label_count), dtype)
    targets[
        pc.list_parent_indices(label_lists).to_numpy(), label_lists.flatten().to_numpy()
    ] = 1
    return targets


def probabilities(logits: np.ndarray, multi_label: bool) -> np.ndarray:
    """Return the row-wise softmax, or the element-wise sigmoid if `multi_label` is set."""
    if multi_label:
        return np.exp(-np.logaddexp(0, -logits))
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)


def evaluate(
    model: Scorer, examples: DataFrame, number: int, multi_label: bool
) -> EpochMetrics:
    """Compute an epoch's metrics in one pass over the training and validation rows."""
    is_train = col("split") == TRAIN
    loss = (
        binary_log_loss("logits", "targets")
        if multi_label
        else log_loss("logits", col("targets")[0])
    )
    is_correct = array_contains("targets", argmax("logits")).cast("int")
    metrics_df = model.score(examples, "input").agg(
        count_if(is_train),
        count_if(~is_train),
        # Aggregate as decimals so that the result does not depend on summation order.
        avg(when(is_train, loss.cast("decimal(24, 12)"))).cast("double"),
        avg(when(~is_train, is_correct)),
    )
    return EpochMetrics(number, *metrics_df.first())


@dataclass(frozen=True)
class _CheckpointStore:
    """Stores one checkpoint file per completed epoch. `run` is a hash of the data, settings and initial weights."""

    spark: SparkSession
    folder: str
    run: str

    def save(self, weights: np.ndarray, result: EpochMetrics) -> None:
        buffer = io.BytesIO()
        np.savez(
            buffer,
            weights=weights.astype(np.int32),
            run=self.run,
            result=json.dumps(result),
        )
        storage.create_file_atomically(
            self.spark, self._path(result.epoch), buffer.getvalue()
        )

    def load(self, number: int) -> tuple[np.ndarray, EpochMetrics] | None:
        if not storage.exists(self.spark, self._path(number)):
            return None
        checkpoint = np.load(
            io.BytesIO(storage.read_bytes(self.spark, self._path(number)))
        )
        if checkpoint["run"].item() != self.run:
            raise ValueError(
                f"{self.folder} holds checkpoints of other rows or settings"
            )
        return checkpoint["weights"].astype(np.int64), EpochMetrics(
            *json.loads(checkpoint["result"].item())
        )

    def _path(self, number: int) -> str:
        return f"{self.folder}/epoch-{number}.npz"
