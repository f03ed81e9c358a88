"""Batch inference with exported transformers on the executors.

An export is a directory with `tokenizer.json`, `config.json` and a model file. `model.onnx` may be any network that
takes `input_ids` and, optionally, `attention_mask` and `token_type_ids`. Its first output is either one row of
logits per text (a classifier) or one embedding per token (an encoder). `model.safetensors` holds weights for the
network defined in `transformer`, and is the only format that can be fine-tuned.
"""

import hashlib
import json
import math
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import cached_property, partial
from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, avg, col, posexplode, sha2

from nichemap.functions.columns import ColumnOrName
from nichemap.functions.text import SEPARATOR_TOKEN
from nichemap.models.classifier import THREE_FIELDS, TextSettings
from nichemap.models.onnx_files import to_onnx
from nichemap.models.subwords import (
    encode_distinct,
    encode_words,
    encodes_by_word,
    parse_tokenizer,
)
from nichemap.models.tensor_files import TensorFile
from nichemap.models.transformer import Architecture, Transformer
from nichemap.models.word_model import MILLI
from nichemap.models.workers import (
    broadcast_loader,
    matrix_to_list_array,
    list_array_to_matrix,
)
from nichemap.sources import storage
from nichemap.taxonomy import LABELS

NETWORK_FILE = "model.onnx"
WEIGHTS_FILE = "model.safetensors"
TOKENIZER_FILE = "tokenizer.json"
CONFIG_FILE = "config.json"
CPU_ONLY = ("CPUExecutionProvider",)

# The whole network is broadcast. This limit fits a base-sized model and is within Spark's default max result size.
MAX_NETWORK_BYTES = 900 * 2**20

# Attention memory is quadratic in sequence length. On a CPU, a batch with more token pairs than this is split up.
_TOKEN_PAIRS_PER_BATCH = 512 * 512

# Tokenize in small batches to limit memory, since the tokenizer keeps a string and offsets for every token.
_FIELDS_PER_BATCH = 256


@dataclass(frozen=True)
class Network:
    """An exported network. `providers` lists onnxruntime execution providers by priority, such as GPU then CPU.

    An export without an ONNX file runs from its weights, which are converted to ONNX for non-CPU providers.
    """

    folder: str
    settings: TextSettings = THREE_FIELDS
    batch_size: int = 16
    providers: tuple[str, ...] = CPU_ONLY

    def config(self, spark: SparkSession) -> dict:
        """Read the export's config, which holds settings such as `id2label`."""
        return json.loads(storage.read_bytes(spark, f"{self.folder}/{CONFIG_FILE}"))

    def labels(self, spark: SparkSession) -> tuple[str, ...]:
        """Return the labels from `id2label` in logit order. An encoder has none."""
        id2label = self.config(spark).get("id2label", {})
        return tuple(id2label[label_id] for label_id in sorted(id2label, key=int))

    def digest(self, spark: SparkSession) -> str:
        """Hash everything that determines the network's outputs: its weights, tokenizer and text settings."""
        paths = [
            f"{self.folder}/{name}" for name in (self._runs_from(spark), TOKENIZER_FILE)
        ]
        file_hashes = sorted(
            spark.read.format("binaryFile")
            .load(paths)
            .select(sha2("content", 256))
            .collect()
        )
        return hashlib.sha256(repr((file_hashes, self.settings)).encode()).hexdigest()

    def apply(self, rows: DataFrame, text: ColumnOrName, output: str) -> DataFrame:
        """Add a column with a classifier's logits for `text`, or an encoder's mean-pooled embedding."""
        return rows.withColumn(output, self._output_of(text))

    def tokenize(self, rows: DataFrame, text: ColumnOrName, output: str) -> DataFrame:
        """Add a column with the unpadded token ids for `text`."""
        tokenizer = storage.read_bytes(
            rows.sparkSession, f"{self.folder}/{TOKENIZER_FILE}"
        )
        get_tokenizer = broadcast_loader(
            partial(_WorkerTokenizer, tokenizer, self.settings)
        )

        @arrow_udf("array<int>")
        def token_ids(texts: pa.Array) -> pa.Array:
            return get_tokenizer().ids(texts.fill_null(""))

        return rows.withColumn(output, token_ids(text))

    def trainable(self, spark: SparkSession, labels: Sequence[str]) -> Transformer:
        """Load a classifier for `labels`. Head weights are matched by label name; new labels are zero-initialised."""
        architecture, tensors = self._weights(spark, len(labels))
        head = np.zeros((architecture.width, len(labels)), np.float32)
        bias = np.zeros(len(labels), np.float32)
        for old_id, label in enumerate(
            self.labels(spark) if "head.weight" in tensors else ()
        ):
            if label in labels:
                new_id = labels.index(label)
                head[:, new_id], bias[new_id] = (
                    tensors["head.weight"][:, old_id],
                    tensors["head.bias"][old_id],
                )
        return Transformer.of_tensors(
            architecture, {**tensors, "head.weight": head, "head.bias": bias}
        )

    def graph(self, spark: SparkSession) -> bytes:
        """Return the export's serialised ONNX graph, or build one from a classifier's weights if it has none."""
        if self._runs_from(spark) == NETWORK_FILE:
            return _read_network(spark, f"{self.folder}/{NETWORK_FILE}")
        return to_onnx(self._transformer(spark))

    def _runs_from(self, spark: SparkSession) -> str:
        return (
            NETWORK_FILE
            if storage.exists(spark, f"{self.folder}/{NETWORK_FILE}")
            else WEIGHTS_FILE
        )

    def _transformer(self, spark: SparkSession) -> Transformer:
        return Transformer.of_tensors(*self._weights(spark, len(self.labels(spark))))

    def _weights(
        self, spark: SparkSession, label_count: int
    ) -> tuple[Architecture, Mapping[str, np.ndarray]]:
        architecture = Architecture.of_config(self.config(spark), label_count)
        if (self.settings.max_tokens or math.inf) > architecture.positions:
            raise ValueError(
                f"The network in {self.folder} reads at most {architecture.positions} tokens"
            )
        return (
            architecture,
            TensorFile.parse(
                _read_network(spark, f"{self.folder}/{WEIGHTS_FILE}")
            ).tensors,
        )

    @cached_property
    def _output_of(self) -> Callable[[ColumnOrName], Column]:
        """The inference UDF, cached so that all micro-batches of a stream share one broadcast."""
        spark = SparkSession.active()
        settings = self.settings
        if self._runs_from(spark) == WEIGHTS_FILE and self.providers == CPU_ONLY:
            load_runtime = partial(_weights_runtime, self._transformer(spark))
        else:
            load_runtime = partial(_OnnxRuntime, replace(self), self.graph(spark))
        tokenizer = storage.read_bytes(spark, f"{self.folder}/{TOKENIZER_FILE}")
        get_pipeline = broadcast_loader(
            lambda: (_WorkerTokenizer(tokenizer, settings), load_runtime())
        )

        @arrow_udf("array<double>")
        def network_output(texts: pa.Array) -> pa.Array:
            worker_tokenizer, predict = get_pipeline()
            distinct = texts.fill_null("").dictionary_encode()
            return matrix_to_list_array(
                predict(worker_tokenizer.ids(distinct.dictionary))[
                    distinct.indices.to_numpy()
                ]
            )

        return network_output


@dataclass(frozen=True, eq=False)
class LinearHead:
    """The classification layer on top of an encoder. The last row of `weights` is the bias.

    Vectors are standardised by `centre` and `spread` first. An encoder's vectors differ so little from their
    mean that a few epochs would otherwise learn nothing but how common each label is.
    """

    weights: np.ndarray
    centre: Sequence[float] | float = 0.0
    spread: float = 1.0

    @classmethod
    def untrained(cls, rows: DataFrame, vectors: str, label_count: int) -> "LinearHead":
        """Create a zero-initialised head, with standardisation fitted on a column of training embeddings."""
        # Decimal sums are order-independent, so a resumed run starts from the same head.
        value = col("col").cast("decimal(12, 6)")
        moments = (
            rows.select(posexplode(vectors))
            .groupBy("pos")
            .agg(avg(value), avg(value * value))
            .collect()
        )
        if not moments:
            raise ValueError("There are no rows to make a model of")
        _, means, mean_squares = np.array(sorted(moments), float).T
        std = float(np.sqrt(max((mean_squares - means**2).mean(), 1e-6)))
        return cls(
            np.zeros((len(means) + 1, label_count), np.int64), means.tolist(), std
        )

    def score(
        self, rows: DataFrame, vectors: ColumnOrName, output: str = "logits"
    ) -> DataFrame:
        """Add a column with the logits for the embeddings in `vectors`."""

        @arrow_udf("array<double>")
        def head_logits(batch: pa.Array) -> pa.Array:
            return matrix_to_list_array(self._values(batch) @ self.weights / MILLI)

        return rows.withColumn(output, head_logits(vectors))

    def features(
        self, vectors: pa.Array, batch_size: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield all feature ids and the dense feature matrix for each training batch."""
        feature_ids = np.arange(len(self.weights))
        for start in range(0, len(vectors), batch_size):
            yield feature_ids, self._values(vectors.slice(start, batch_size))

    def _values(self, vectors: pa.Array) -> np.ndarray:
        standardised = (
            list_array_to_matrix(vectors, len(self.weights) - 1) - self.centre
        ) / self.spread
        return np.column_stack([standardised, np.ones(len(vectors))])


@dataclass(frozen=True, eq=False)
class NeuralClassifier:
    """A `Classifier` backed by an exported classifier, or by an exported encoder with a `head`."""

    network: Network
    labels: tuple[str, ...] = LABELS
    head: LinearHead | None = None

    @classmethod
    def exported(cls, spark: SparkSession, network: Network) -> "NeuralClassifier":
        """Load an exported classifier, using the config's `id2label` and, if present, its `text_settings`."""
        if text_settings := network.config(spark).get("text_settings"):
            network = replace(network, settings=TextSettings(**text_settings))
        return cls(network, network.labels(spark))

    @property
    def settings(self) -> TextSettings:
        """The network's input text settings."""
        return self.network.settings

    def score(
        self, rows: DataFrame, text: ColumnOrName, output: str = "logits"
    ) -> DataFrame:
        """Add a column with the logits for `text`."""
        output_df = self.network.apply(rows, text, output)
        return (
            output_df
            if self.head is None
            else self.head.score(output_df, output, output)
        )


@dataclass(frozen=True, eq=False)
class TunedNetwork:
    """Fine-tuned weights that reuse the tokenizer and text settings of the `pretrained` network."""

    pretrained: Network
    transformer: Transformer
    labels: tuple[str, ...] = LABELS

    @property
    def settings(self) -> TextSettings:
        """The network's input text settings."""
        return self.pretrained.settings

    def export(self, spark: SparkSession, folder: str) -> None:
        """Write a self-contained export that can be fine-tuned further."""
        label2id = {label: label_id for label_id, label in enumerate(self.labels)}
        config = self.pretrained.config(spark) | {
            "id2label": dict(enumerate(self.labels)),
            "label2id": label2id,
        }
        storage.create_file_atomically(
            spark,
            f"{folder}/{CONFIG_FILE}",
            json.dumps(config, ensure_ascii=False).encode(),
        )
        storage.copy_file(
            spark,
            f"{self.pretrained.folder}/{TOKENIZER_FILE}",
            f"{folder}/{TOKENIZER_FILE}",
        )
        storage.create_file_atomically(
            spark,
            f"{folder}/{WEIGHTS_FILE}",
            TensorFile(self.transformer.tensors()).to_bytes(),
        )


def _read_network(spark: SparkSession, path: str) -> bytes:
    file_df = spark.read.format("binaryFile").load(path)
    row = file_df.where(col("length") <= MAX_NETWORK_BYTES).select("content").first()
    if row is None:
        raise ValueError(f"{path} is empty or larger than {MAX_NETWORK_BYTES} bytes")
    return bytes(row.content)


class _WorkerTokenizer:
    """A network's tokenizer, loaded in one worker."""

    def __init__(self, tokenizer: bytes, settings: TextSettings):
        self._room = settings.max_text_tokens
        self._tokenizer = parse_tokenizer(tokenizer)
        self._tokenizer.encode_special_tokens = (
            False  # Handle special tokens the same way as in training.
        )
        self._start_id, self._end_id = self._tokenizer.encode("").ids
        self._encode_fields = (
            encode_words if encodes_by_word(self._tokenizer) else encode_distinct
        )

    def ids(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text, including the start and end tokens.

        Input is deduplicated before encoding: by word if the tokenizer allows it, otherwise by field (name or bio).
        """
        fields = pc.split_pattern(texts, f" {SEPARATOR_TOKEN} ")
        encoded = self._encode_fields(self._encode, fields.flatten())
        token_offsets = encoded.offsets.to_numpy()
        field_offsets = fields.offsets.to_numpy()
        flat_ids = np.insert(encoded.values.to_numpy(), token_offsets[1:], self._end_id)
        text_bounds = token_offsets[field_offsets] + field_offsets

        lengths = (np.diff(text_bounds) - 1).clip(0, self._room) + 2
        offsets = np.concatenate([[0], lengths.cumsum()])
        ids = flat_ids.take(
            np.arange(offsets[-1])
            + np.repeat(text_bounds[:-1] - 1 - offsets[:-1], lengths)
        )
        ids[offsets[:-1]], ids[offsets[1:] - 1] = self._start_id, self._end_id
        return pa.ListArray.from_arrays(offsets, ids)

    def _encode(self, texts: list[str]) -> pa.ListArray:
        encode = partial(self._tokenizer.encode_batch_fast, add_special_tokens=False)
        list_type = pa.list_(pa.int32())
        chunks = [
            pa.array([encoding.ids for encoding in encode(batch)], list_type)
            for batch in batched(texts, _FIELDS_PER_BATCH)
        ]
        return pa.chunked_array(chunks, list_type).combine_chunks()


def _weights_runtime(model: Transformer) -> Callable[[pa.ListArray], np.ndarray]:
    return model.logits


class _OnnxRuntime:
    """An ONNX network, loaded in one worker."""

    def __init__(self, network: Network, graph: bytes):
        import onnxruntime

        options = onnxruntime.SessionOptions()
        options.intra_op_num_threads = 1  # Spark already runs one worker per core.
        options.enable_mem_pattern = (
            False  # Avoid caching a memory plan and allocating a block per batch shape.
        )
        self._batch_size = network.batch_size
        self._session = onnxruntime.InferenceSession(
            graph, options, providers=list(network.providers)
        )
        self._on_cpu = tuple(self._session.get_providers()) == CPU_ONLY

    def __call__(self, sequences: pa.ListArray) -> np.ndarray:
        """Return one output row per sequence. Sequences of similar length are batched together to minimise padding."""
        order = np.argsort(sequences.value_lengths().to_numpy(), kind="stable")
        batches = np.split(order, range(self._batch_size, len(order), self._batch_size))
        outputs = np.concatenate(
            [self._run_batch(sequences.take(batch)) for batch in batches]
        )
        return outputs[np.argsort(order)].astype(np.float64)

    def _run_batch(self, sequences: pa.ListArray) -> np.ndarray:
        lengths = sequences.value_lengths().to_numpy()[:, None]
        mask = np.arange(lengths.max()) < lengths
        ids = np.zeros(mask.shape, np.int64)
        ids[mask] = sequences.flatten().to_numpy()
        chunk_size = (
            max(_TOKEN_PAIRS_PER_BATCH // mask.shape[1] ** 2, 1)
            if self._on_cpu
            else len(ids)
        )
        chunks = (
            slice(start, start + chunk_size) for start in range(0, len(ids), chunk_size)
        )
        return np.concatenate(
            [
                self._run_padded(ids[chunk], mask[chunk], lengths[chunk])
                for chunk in chunks
            ]
        )

    def _run_padded(
        self, ids: np.ndarray, mask: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        inputs = {
            "input_ids": ids,
            "attention_mask": mask.astype(np.int64),
            "token_type_ids": np.zeros_like(ids),
        }
        output = self._session.run(
            None, {node.name: inputs[node.name] for node in self._session.get_inputs()}
        )[0]
        return (
            output
            if output.ndim == 2
            else (output * mask[:, :, None]).sum(axis=1) / lengths
        )
