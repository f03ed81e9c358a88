"""Save and load models of any type, together with their labels and text settings.

Saving to the same folder again publishes a new version, so concurrent readers are unaffected.
"""

import json
from collections.abc import Sequence
from dataclasses import asdict

import numpy as np
from pyspark.sql import SparkSession

from nichemap.models.classifier import (
    THREE_FIELDS,
    Classifier,
    TextSettings,
    align_labels,
)
from nichemap.models.neural import (
    CONFIG_FILE,
    CPU_ONLY,
    NETWORK_FILE,
    TOKENIZER_FILE,
    WEIGHTS_FILE,
    LinearHead,
    Network,
    NeuralClassifier,
    TunedNetwork,
)
from nichemap.models.word_model import (
    WEIGHT_TABLE_SCHEMA,
    JoinedWordModel,
    WordModel,
    from_weight_table,
)
from nichemap.sources import storage
from nichemap.sources.versions import Version
from nichemap.taxonomy import LABELS

TrainedModel = WordModel | JoinedWordModel | NeuralClassifier | TunedNetwork


def save_model(spark: SparkSession, model: TrainedModel, model_dir: str) -> None:
    """Save a word model of any size, a fine-tuned network, or a copy of a network with its optional head."""
    version = Version.latest(spark, model_dir)
    metadata = _write_model_files(model, version)
    version.publish_revised(lambda _: metadata)


def replace_model(version: Version, source_dir: str) -> None:
    """Publish a copy of the saved or exported model in `source_dir` as the direct successor of `version`.

    Raises `FileExistsError`, without affecting readers, if another model has been published since `version`.
    """
    version.publish_next(
        _write_model_files(
            _load_as_saved(version.spark, source_dir, THREE_FIELDS, CPU_ONLY), version
        )
    )


def load_model(
    spark: SparkSession,
    model_dir: str,
    labels: Sequence[str] = LABELS,
    reads: TextSettings = THREE_FIELDS,
    providers: Sequence[str] = CPU_ONLY,
) -> Classifier:
    """Load a model written by `save_model`, or an exported neural classifier.

    `reads` supplies the text settings for exports that do not define their own. Labels are matched by name, in any
    order, and a model with different labels is rejected. A network runs on the first of the execution `providers`
    available on the executor.
    """
    return align_labels(
        _load_as_saved(spark, model_dir, reads, tuple(providers)),
        labels,
        f"the model in {model_dir}",
    )


def load_network(
    spark: SparkSession, model_dir: str, reads: TextSettings = THREE_FIELDS
) -> Network:
    """Load the network from an export or a saved neural model for further training."""
    metadata = Version.latest(spark, model_dir).content
    network = Network(
        _network_folder(model_dir, metadata) if "network" in metadata else model_dir,
        reads,
    )
    if not storage.exists(spark, f"{network.folder}/{CONFIG_FILE}"):
        raise FileNotFoundError(f"There is no network in {model_dir}")
    return network


def export_model(spark: SparkSession, model_dir: str, target_dir: str) -> None:
    """Export a fine-tuned model as a portable ONNX graph with its weights, tokenizer and settings.

    The export is atomic. Raises `FileExistsError` if `target_dir` exists, and `ValueError` for any other
    model type.
    """
    model = _load_as_saved(spark, model_dir, THREE_FIELDS, CPU_ONLY)
    if (
        not isinstance(model, NeuralClassifier)
        or model.head is not None
        or not model.labels
    ):
        raise ValueError(
            f"The model in {model_dir} is not a network with a classification layer of its own"
        )
    network = model.network
    target_dir = target_dir.rstrip("/")
    config = network.config(spark) | {"text_settings": asdict(model.settings)}
    with storage.OwnFolder(
        spark, "draft", target_dir.rpartition("/")[0] or "."
    ) as staging:
        storage.create_file_atomically(
            spark, f"{staging.path}/{NETWORK_FILE}", network.graph(spark)
        )
        storage.create_file_atomically(
            spark,
            f"{staging.path}/{CONFIG_FILE}",
            json.dumps(config, ensure_ascii=False).encode(),
        )
        _copy_existing_files(
            spark, network.folder, staging.path, {WEIGHTS_FILE, TOKENIZER_FILE}
        )
        storage.move(spark, staging.path, target_dir)


def _write_model_files(model: TrainedModel, version: Version) -> dict:
    """Write the model's files to a new subdirectory of the version root and return metadata that references them."""
    spark = version.spark
    data_name = version.new_data_name()
    metadata = {"labels": model.labels, "settings": asdict(model.settings)}
    path = f"{version.root}/{data_name}"
    if isinstance(model, TunedNetwork):
        model.export(spark, path)
        return metadata | {"network": data_name}
    if isinstance(model, NeuralClassifier):
        _copy_existing_files(
            spark,
            model.network.folder,
            path,
            {NETWORK_FILE, WEIGHTS_FILE, TOKENIZER_FILE, CONFIG_FILE},
        )
        if head := model.head:
            metadata |= {
                "head": head.weights.tolist(),
                "scaling": [head.centre, head.spread],
            }
        return metadata | {"network": data_name}
    model.weight_table(spark).write.parquet(path)
    return metadata | {"word_weights": data_name}


def _copy_existing_files(
    spark: SparkSession, source_dir: str, target_dir: str, filenames: set[str]
) -> None:
    for name in filenames.intersection(storage.list_names(spark, source_dir)):
        storage.copy_file(spark, f"{source_dir}/{name}", f"{target_dir}/{name}")


def _load_as_saved(
    spark: SparkSession, model_dir: str, reads: TextSettings, providers: tuple[str, ...]
) -> Classifier:
    if storage.exists(spark, f"{model_dir}/{CONFIG_FILE}"):
        return NeuralClassifier.exported(
            spark, Network(model_dir, reads, providers=providers)
        )
    metadata = Version.latest(spark, model_dir).content
    if not metadata:
        raise FileNotFoundError(f"There is no saved model in {model_dir}")
    labels = tuple(metadata["labels"])
    settings = TextSettings(**metadata["settings"])
    if "word_weights" in metadata:
        weights_df = spark.read.schema(WEIGHT_TABLE_SCHEMA).parquet(
            f"{model_dir}/{metadata['word_weights']}"
        )
        return from_weight_table(weights_df, settings, labels)
    head = (
        LinearHead(np.array(metadata["head"]), *metadata.get("scaling", ()))
        if "head" in metadata
        else None
    )
    return NeuralClassifier(
        Network(_network_folder(model_dir, metadata), settings, providers=providers),
        labels,
        head,
    )


def _network_folder(model_dir: str, metadata: dict) -> str:
    return metadata.get("encoder") or f"{model_dir}/{metadata['network']}"
