"""Distributed full fine-tuning of a transformer, with a checkpoint and an evaluation after each epoch.

One Spark job per mini-batch would be dominated by overhead, so this uses local AdamW with periodic averaging (Stich,
2019). An epoch is split into a few synchronisation rounds (`stretches`). In each round, every shard starts from the
same weights and moments and takes the same number of steps on its own rows, and Spark then averages the deltas.

Rows are assigned to rounds, shards and batches by key hash, and deltas are summed as integers. The weights are
therefore independent of input partitioning, cluster size, executor loss and restarts.
"""

import hashlib
import json
import logging
import math
from collections.abc import Mapping
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, fields, replace

import numpy as np
import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    bit_xor,
    col,
    count,
    count_if,
    lit,
    pmod,
    when,
    xxhash64,
)

from nichemap.functions.scores import vector_sum
from nichemap.models.adamw import AdamW, OptimiserState
from nichemap.models.discriminant import fit_new_labels
from nichemap.models.epochs import (
    EpochMetrics,
    Training,
    evaluate,
    probabilities,
    target_matrix,
)
from nichemap.models.tensor_files import TensorFile
from nichemap.models.transformer import ForwardPass, Transformer
from nichemap.models.workers import matrix_to_list_array, list_array_to_matrix
from nichemap.operators.sampling import SEED, TRAIN, VALIDATION
from nichemap.sources import storage

log = logging.getLogger(__name__)

# The weights and both moments are broadcast, and their summed deltas are collected as int64: six times this size.
MAX_TUNED_BYTES = 128 * 2**20

# Quantisation step for deltas. It is finer than the optimiser's epsilon, and millions of shards can be summed.
_DELTA_UNIT = 2.0**-34
_MAX_DELTA = 2.0**20


@dataclass(frozen=True)
class Tuning:
    """Fine-tuning hyperparameters. With `multi_label`, each label is an independent binary classification.

    Shards synchronise `stretches` times per epoch. The shard count scales with the data so that each shard has at
    most about `rows_per_shard` rows, since a task holds a whole shard in memory.
    """

    optimiser: AdamW = AdamW()
    multi_label: bool = False
    batch_size: int = 16
    stretches: int = 3
    rows_per_shard: int = 8_192
    min_shards: int = 8
    seed: int = SEED

    @classmethod
    def of_text(cls, text: str) -> "Tuning":
        """The defaults, but for settings such as 'learning_rate=0.01,stretches=20'. They may be the optimiser's."""
        overrides = {
            name: json.loads(value)
            for name, _, value in (part.partition("=") for part in text.split(","))
        }
        optimiser_args = {
            field.name: overrides.pop(field.name)
            for field in fields(AdamW)
            if field.name in overrides
        }
        return cls(AdamW(**optimiser_args), **overrides)


@dataclass(frozen=True)
class _TrainingSchedule:
    """Shard and step counts derived from the number of epochs and training rows."""

    tuning: Tuning
    epochs: int
    train_rows: int

    @property
    def shards(self) -> int:
        required_shards = math.ceil(
            self.train_rows / self.tuning.stretches / self.tuning.rows_per_shard
        )
        return max(required_shards, self.tuning.min_shards)

    @property
    def steps_per_stretch(self) -> int:
        return math.ceil(
            self.train_rows
            / (self.tuning.stretches * self.shards * self.tuning.batch_size)
        )

    @property
    def all_steps(self) -> int:
        return self.epochs * self.tuning.stretches * self.steps_per_stretch

    def steps(self, epoch: int, stretch: int) -> range:
        """Return the global step numbers that each shard runs in a synchronisation round."""
        completed_steps = (
            (epoch - 1) * self.tuning.stretches + stretch
        ) * self.steps_per_stretch
        return range(completed_steps + 1, completed_steps + 1 + self.steps_per_stretch)


def fine_tune(
    model: Transformer,
    examples: DataFrame,
    epochs: int,
    checkpoint_dir: str,
    tuning: Tuning = Tuning(),
) -> Training[Transformer]:
    """Train on every training row once per epoch, resuming from any checkpoints in `checkpoint_dir`.

    `examples` has a unique `key`, token ids in `input`, the true label ids in `targets`, and `split`. Only the
    'train' and 'validation' splits are read, and only once. Checkpoints from different data or settings are rejected.
    The epoch count is one of those settings, because the learning rate schedule spans all epochs.

    Labels whose head weights are all zero are first initialised from the encoder's embeddings (see `discriminant`).
    """
    if epochs < 1:
        raise ValueError("Training takes at least one epoch")
    if model.weights.nbytes > MAX_TUNED_BYTES:
        raise ValueError(
            f"A network of more than {MAX_TUNED_BYTES} bytes cannot be tuned"
        )
    spark = examples.sparkSession
    with storage.OwnFolder(spark, "token-ids") as staging_dir:
        examples = _write_partitioned_examples(examples, tuning, staging_dir.path)
        train_count, checksum = examples.agg(
            count_if(col("split") == TRAIN),
            bit_xor(xxhash64("key", "input", "targets", "split")),
        ).first()
        if not train_count:
            raise ValueError("There are no rows to make a model of")
        schedule = _TrainingSchedule(tuning, epochs, train_count)
        run_hash = hashlib.sha256(
            repr((schedule, checksum, model.architecture)).encode()
            + model.weights.tobytes()
        )
        checkpoints = _CheckpointStore(spark, checkpoint_dir, run_hash.hexdigest())

        state, history, best, best_model = None, [], None, model
        for epoch in range(1, epochs + 1):
            if checkpoint := checkpoints.load(epoch):
                state, metrics = checkpoint
            else:
                if state is None:
                    initial_model = fit_new_labels(
                        model, examples.where(col("split") == TRAIN), tuning.multi_label
                    )
                    state = OptimiserState.at_start(initial_model.weights)
                for sync_round in range(tuning.stretches):
                    state = _train_stretch(
                        model, state, examples, schedule, epoch, sync_round
                    )
                metrics = evaluate(
                    replace(model, weights=state.weights),
                    examples,
                    epoch,
                    tuning.multi_label,
                )
                checkpoints.save(state, metrics)
            log.info("%s", metrics)
            history.append(metrics)
            if best is None or (metrics.accuracy or 0) > (best.accuracy or 0):
                best, best_model = metrics, replace(model, weights=state.weights)
    return Training(history, best, best_model)


def fine_tune_each(
    runs: Mapping[str, tuple[Transformer, DataFrame]],
    epochs: int,
    checkpoint_dir: str,
    tuning: Tuning = Tuning(),
) -> dict[str, Training[Transformer]]:
    """Run `fine_tune` on each named model and its examples, checkpointing to a subdirectory of that name.

    A single run leaves cores idle at the end of every round, while straggler shards finish and deltas are averaged.
    Models therefore train concurrently, up to a combined size of `MAX_TUNED_BYTES`. This does not affect the results.
    """
    max_workers = max(
        MAX_TUNED_BYTES // max(model.weights.nbytes for model, _ in runs.values()), 1
    )
    with ThreadPoolExecutor(max_workers) as pool:
        futures = {}
        for name, (model, examples) in runs.items():
            tune = inheritable_thread_target(examples.sparkSession)(fine_tune)
            futures[name] = pool.submit(
                tune, model, examples, epochs, f"{checkpoint_dir}/{name}", tuning
            )
        try:
            return {name: future.result() for name, future in futures.items()}
        finally:
            pool.shutdown(cancel_futures=True)


def _write_partitioned_examples(
    examples: DataFrame, tuning: Tuning, path: str
) -> DataFrame:
    """Stage the examples as Parquet partitioned by round, so that an epoch reads each training row once."""
    sync_round = when(
        col("split") == TRAIN, pmod(_salted_key_hash(tuning.seed), tuning.stretches)
    ).otherwise(-1)
    train_val_df = examples.where(col("split").isin(TRAIN, VALIDATION))
    staged_df = train_val_df.select(
        "key", "input", "targets", "split", sync_round.cast("int").alias("stretch")
    )
    staged_df.write.partitionBy("stretch").parquet(path)
    return examples.sparkSession.read.schema(staged_df.schema).parquet(path)


def _salted_key_hash(*salts: object) -> Column:
    return xxhash64(lit(repr(salts)), "key")


def _train_stretch(
    model: Transformer,
    state: OptimiserState,
    examples: DataFrame,
    course: _TrainingSchedule,
    epoch: int,
    stretch: int,
) -> OptimiserState:
    architecture = model.architecture
    seed = course.tuning.seed
    stacked_state = np.stack(state)
    broadcast_state = examples.sparkSession.sparkContext.broadcast(stacked_state)

    def compute_shard_deltas(shard: pa.Table) -> pa.Table:
        local_state = broadcast_state.value.copy()
        network = Transformer(architecture, local_state[0])
        _train_shard(
            network,
            OptimiserState(*local_state),
            shard.sort_by("draw"),
            course,
            course.steps(epoch, stretch),
        )
        return _compute_state_deltas(broadcast_state.value, local_state)

    round_df = examples.where(col("stretch") == stretch).select(
        "input",
        "targets",
        pmod(_salted_key_hash(seed, epoch, "shard"), course.shards)
        .cast("int")
        .alias("shard"),
        _salted_key_hash(seed, epoch, "order").alias("draw"),
    )
    shards = round_df.repartitionById(course.shards, "shard").groupBy("shard")
    deltas = shards.applyInArrow(
        compute_shard_deltas, "row bigint, change array<bigint>"
    )
    # Average each weight row over only the shards that updated it, so that updates to rare tokens are not diluted.
    delta_sums = deltas.groupBy("row").agg(
        count("*").alias("shards"),
        vector_sum("change[{k}]", architecture.width).alias("change"),
    )
    try:
        table = delta_sums.toArrow()
    finally:
        broadcast_state.destroy()
    mean_deltas = (
        list_array_to_matrix(table["change"], architecture.width)
        * _DELTA_UNIT
        / table["shards"].to_numpy()[:, None]
    )
    stacked_state.reshape(-1, architecture.width)[
        table["row"].to_numpy()
    ] += mean_deltas
    return OptimiserState(*stacked_state)


def _train_shard(
    network: Transformer,
    state: OptimiserState,
    shard: pa.Table,
    course: _TrainingSchedule,
    steps: range,
) -> None:
    """Run one pass over a shard, with one mini-batch per step. `network` and `state` share the same weight array."""
    sequences = shard["input"].combine_chunks()
    roles = network.row_roles()
    targets = target_matrix(shard["targets"], network.architecture.labels).astype(
        np.float32
    )
    for step, batch in zip(
        steps, np.array_split(np.arange(len(shard)), min(len(steps), len(shard)))
    ):
        forward = ForwardPass(network, sequences.slice(batch[0], len(batch)))
        errors = (
            probabilities(forward.logits, course.tuning.multi_label) - targets[batch]
        )
        course.tuning.optimiser.update(
            state, *forward.backward(errors / len(batch)), roles, step, course.all_steps
        )


def _compute_state_deltas(before: np.ndarray, after: np.ndarray) -> pa.Table:
    """Return the quantised deltas between two stacked states, for rows where the weights or either moment changed."""
    deltas = after - before
    if not (np.abs(deltas) < _MAX_DELTA).all():
        raise FloatingPointError("Training has diverged; lower the learning rate")
    changed_rows = np.flatnonzero(np.tile(deltas.any(axis=(0, 2)), len(deltas)))
    quantised = np.rint(deltas.reshape(-1, deltas.shape[2])[changed_rows] / _DELTA_UNIT)
    return pa.table(
        {
            "row": changed_rows,
            "change": matrix_to_list_array(quantised.astype(np.int64)),
        }
    )


@dataclass(frozen=True)
class _CheckpointStore:
    """Stores the full optimiser state in one file per completed epoch. `run` is a hash of the training inputs."""

    spark: SparkSession
    folder: str
    run: str

    def save(self, state: OptimiserState, result: EpochMetrics) -> None:
        checkpoint = TensorFile(
            state._asdict(), {"run": self.run, "result": json.dumps(result)}
        )
        storage.create_file_atomically(
            self.spark, self._path(result.epoch), checkpoint.to_bytes()
        )

    def load(self, epoch: int) -> tuple[OptimiserState, EpochMetrics] | None:
        if not storage.exists(self.spark, self._path(epoch)):
            return None
        checkpoint = TensorFile.parse(
            storage.read_bytes(self.spark, self._path(epoch), 4 * MAX_TUNED_BYTES)
        )
        if checkpoint.metadata["run"] != self.run:
            raise ValueError(
                f"{self.folder} holds checkpoints of other rows or settings"
            )
        return OptimiserState(**checkpoint.tensors), EpochMetrics(
            *json.loads(checkpoint.metadata["result"])
        )

    def _path(self, epoch: int) -> str:
        return f"{self.folder}/epoch-{epoch}.safetensors"
