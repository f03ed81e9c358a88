"""Tests for the trainable transformer, its optimiser and file format, and the encoder fine-tuning jobs."""

import json
import shutil
import threading
import tracemalloc
from collections import Counter
from dataclasses import replace
from pathlib import Path

import numpy as np
import onnxruntime
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from nichemap import cli
from nichemap.models import fine_tuning
from nichemap.models.adamw import AdamW, OptimiserState, ParameterMasks
from nichemap.models.classifier import CAPTION_ONLY, THREE_FIELDS
from nichemap.models.discriminant import AVERAGE_ROWS, RIDGE, fit_new_labels
from nichemap.models.fine_tuning import Tuning, fine_tune
from nichemap.models.neural import Network
from nichemap.models.onnx_files import to_onnx
from nichemap.models.saving import export_model, load_model, load_network, replace_model
from nichemap.models.tensor_files import TensorFile
from nichemap.models.transformer import Architecture, ForwardPass, Transformer
from nichemap.plans import corpora, evaluation, posts, training
from nichemap.sources.versions import Version
from nichemap.taxonomy import LABELS
from tests.tables import read_latest_report

SMALL_ARCHITECTURE = Architecture(
    vocabulary=130, positions=6, width=8, heads=2, inner_width=12, labels=3
)
FAST_TUNING = Tuning(batch_size=4, stretches=2, min_shards=2)


def make_small_network(dtype=np.float32) -> Transformer:
    sample_normal = np.random.default_rng(0).normal
    tensors = {
        name: sample_normal(0, 0.5, shape).astype(dtype)
        for name, shape in SMALL_ARCHITECTURE.shapes.items()
    }
    return Transformer.of_tensors(SMALL_ARCHITECTURE, tensors)


def remove_heads(network: Transformer, *label_ids: int) -> Transformer:
    network.tensors()["head.weight"][:, label_ids] = 0
    return network


def make_small_examples_df(spark, partitions=2):
    """Build examples with two tokens each: one that identifies the label and one unique to the row."""
    return spark.range(120, numPartitions=partitions).selectExpr(
        "id AS key",
        "array(int(id % 3), int(10 + id)) AS input",
        "array(int(id % 3)) AS targets",
        "CASE WHEN id < 90 THEN 'train' WHEN id < 105 THEN 'validation' ELSE 'test' END AS split",
    )


@pytest.fixture(scope="module")
def supplied(data_dir, tmp_path_factory) -> Path:
    """Return a directory containing the `encoder` and `classifier` exports."""
    exports_dir = tmp_path_factory.mktemp("exports")
    for file in pq.read_table(f"{data_dir}/model_files.parquet").to_pylist():
        (exports_dir / file["model_nm"]).mkdir(exist_ok=True)
        (exports_dir / file["model_nm"] / file["file_nm"]).write_bytes(file["content"])
    return exports_dir


@pytest.fixture(scope="module")
def tuned(spark, data_dir, supplied, tmp_path_factory):
    """Return the output directory and predictions of one fine-tuning run, after moving its source encoder away."""
    run_dir = tmp_path_factory.mktemp("tuned")
    shutil.copytree(supplied / "encoder", run_dir / "encoder")
    rows = training.fine_tune_transformer(
        spark, data_dir, str(run_dir / "encoder"), str(run_dir / "output")
    ).collect()
    (run_dir / "encoder").rename(run_dir / "elsewhere")
    return run_dir / "output", rows


def accuracy_on_test_rows(rows) -> float:
    return np.mean(
        [row.predicted_label == row.label_id for row in rows if row.split == "test"]
    )


@pytest.mark.parametrize("name", ["encoder", "classifier"])
def test_forward_pass_matches_onnx_export(spark, supplied, name):
    network = Network(str(supplied / name)).trainable(spark, LABELS)
    lengths = np.array([1, 2, 17, 512, 90])
    mask = np.arange(512) < lengths[:, None]
    ids = (
        np.random.default_rng(1).integers(
            network.architecture.vocabulary, size=mask.shape
        )
        * mask
    )
    session = onnxruntime.InferenceSession(str(supplied / name / "model.onnx"))
    (expected,) = session.run(
        None, {"input_ids": ids, "attention_mask": mask.astype(np.int64)}
    )

    forward = ForwardPass(
        network, pa.array([row[:length] for row, length in zip(ids, lengths)])
    )
    actual, expected = (
        (forward.hidden, expected[mask])
        if name == "encoder"
        else (forward.logits, expected)
    )
    np.testing.assert_allclose(actual, expected, atol=1e-4)


@pytest.mark.parametrize("sharpness", [1, 10_000])
def test_inference_matches_forward_pass_at_any_attention_scale(sharpness):
    network = make_small_network(np.float64)
    randint = np.random.default_rng(4).integers
    network.tensors()["query.weight"][:] *= sharpness
    sequences = pa.array(
        [
            randint(SMALL_ARCHITECTURE.vocabulary, size=length)
            for length in randint(1, 7, 1000)
        ]
    )[5:]
    np.testing.assert_allclose(
        network.vectors(sequences),
        ForwardPass(network, sequences).pooled,
        rtol=0,
        atol=1e-10,
    )
    assert network.logits(sequences[:0]).shape == (0, SMALL_ARCHITECTURE.labels)


def test_inference_does_not_retain_activations_for_backprop(spark, supplied):
    network = Network(str(supplied / "classifier")).trainable(spark, LABELS)
    sequences = pa.array([list(range(512))] * 32)
    tracemalloc.start()
    network.logits(sequences)
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert peak_bytes < 20 * 2**20


def test_onnx_logits_match_network_regardless_of_padding():
    network = make_small_network()
    lengths = np.array([1, 6, 3])
    mask = np.arange(6) < lengths[:, None]
    ids = np.random.default_rng(3).integers(SMALL_ARCHITECTURE.vocabulary, size=(3, 6))
    session = onnxruntime.InferenceSession(to_onnx(network))
    (logits,) = session.run(
        ["logits"], {"input_ids": ids, "attention_mask": mask.astype(np.int64)}
    )
    expected = network.logits(
        pa.array([row[:length] for row, length in zip(ids, lengths)])
    )
    np.testing.assert_allclose(logits, expected, atol=1e-5)


def test_every_gradient_matches_finite_differences():
    network = make_small_network(np.float64)
    sequences = pa.array([[3], [1, 4, 1, 5, 9, 2], [4, 4, 7]])
    logit_grads = np.random.default_rng(2).normal(size=(3, SMALL_ARCHITECTURE.labels))
    row_indices, row_grads = ForwardPass(network, sequences).backward(logit_grads)
    gradient = np.zeros_like(network.weights)
    gradient[row_indices] = row_grads

    def perturbed_loss(idx, delta):
        weights = network.weights.copy()
        weights[idx] += delta
        return (
            ForwardPass(replace(network, weights=weights), sequences).logits
            * logit_grads
        ).sum()

    numerical = [
        (perturbed_loss(idx, 1e-6) - perturbed_loss(idx, -1e-6)) / 2e-6
        for idx in np.ndindex(gradient.shape)
    ]
    np.testing.assert_allclose(gradient.ravel(), numerical, atol=1e-7)


def test_batch_uses_one_softmax_and_sums_per_text_gradients(monkeypatch):
    network = make_small_network(np.float64)
    texts = [[3], [1, 4, 1, 5, 9, 2], [4, 4, 7], [8, 0, 6]]

    def compute_gradient(batch):
        indices, grads = ForwardPass(network, pa.array(batch)).backward(
            np.ones((len(batch), SMALL_ARCHITECTURE.labels))
        )
        dense_grad = np.zeros_like(network.weights)
        dense_grad[indices] = grads
        return dense_grad

    expected = sum(compute_gradient([text]) for text in texts)
    calls = []
    exp = np.exp
    monkeypatch.setattr(
        np,
        "exp",
        lambda scores, **kwargs: calls.append(scores.size) or exp(scores, **kwargs),
    )
    np.testing.assert_allclose(compute_gradient(texts), expected, atol=1e-12)
    assert calls == [SMALL_ARCHITECTURE.heads * sum(len(text) ** 2 for text in texts)]


def test_optimiser_applies_warmup_and_decay_and_skips_unused_rows():
    optimiser = AdamW(
        learning_rate=0.1,
        shared_pace=0.5,
        warm_up=0.4,
        weight_decay=0.2,
        max_gradient_norm=5,
    )
    rates = [optimiser.rate(step, 5) for step in range(1, 6)]
    assert rates == pytest.approx([0.05, 0.1, 0.075, 0.05, 0.025])

    state = OptimiserState.at_start(np.ones((3, 1)))
    masks = ParameterMasks(
        decaying=np.array([True, False, True]), shared=np.array([False, True, False])
    )
    weights, mean, mean_sq = np.ones(2), 0, 0
    for step, (gradient, clipped) in enumerate(
        [([1, -2], [1, -2]), ([30, 40], [3, 4]), ([0, 1], [0, 1])], 1
    ):
        optimiser.update(
            state, np.array([0, 1]), np.array(gradient, float)[:, None], masks, step, 5
        )
        mean = 0.9 * mean + 0.1 * np.array(clipped)
        mean_sq = 0.999 * mean_sq + 0.001 * np.array(clipped) ** 2
        direction = (
            mean / (1 - 0.9**step) / (np.sqrt(mean_sq / (1 - 0.999**step)) + 1e-8)
        )
        weights = weights - rates[step - 1] * (direction + weights * [0.2, 0]) * [
            1,
            0.5,
        ]
    assert state.weights.ravel() == pytest.approx([*weights, 1])
    assert Tuning.of_text("learning_rate=0.01,stretches=20") == Tuning(
        AdamW(learning_rate=0.01), stretches=20
    )


def test_tensor_file_round_trips_and_rejects_corrupt_input(supplied):
    original = TensorFile.parse(
        (supplied / "classifier/model.safetensors").read_bytes()
    )
    content = TensorFile(original.tensors, {"note": "한글"}).to_bytes()
    restored = TensorFile.parse(content)
    assert restored.metadata == {"note": "한글"} and list(restored.tensors) == list(
        original.tensors
    )
    assert all(
        np.array_equal(restored.tensors[name], original.tensors[name])
        for name in original.tensors
    )
    for corrupt in (content[:-1], content[:100], b"just some words"):
        with pytest.raises(ValueError, match="cut short"):
            TensorFile.parse(corrupt)

    header = json.dumps(
        {"half": {"dtype": "BF16", "shape": [2], "data_offsets": [0, 4]}}
    ).encode()
    bf16_file = TensorFile.parse(
        len(header).to_bytes(8, "little") + header + bytes([0xC0, 0x3F, 0x00, 0xC0])
    )
    assert bf16_file.tensors["half"].tolist() == [1.5, -2.0]


@pytest.mark.parametrize("multi_label", [False, True])
def test_fits_discriminant_for_new_labels_and_preserves_existing_heads(
    spark, multi_label
):
    initial = remove_heads(make_small_network(), 0, 2)
    examples_df = make_small_examples_df(spark).where("key % 6 > 0")
    fitted = fit_new_labels(initial, examples_df, multi_label)
    rows = examples_df.collect()
    assert np.array_equal(
        fit_new_labels(initial, examples_df.repartition(7), multi_label).weights,
        fitted.weights,
    )

    vectors = np.array(
        [
            ForwardPass(initial, pa.array([row.input])).hidden.mean(axis=0)
            for row in rows
        ]
    )
    mean = vectors.mean(axis=0)
    covariance = np.cov(vectors.T, bias=True)
    inverse = np.linalg.inv(
        covariance
        + RIDGE * covariance.diagonal().mean() * np.eye(SMALL_ARCHITECTURE.width)
    )
    expected = {name: tensor.copy() for name, tensor in initial.tensors().items()}
    for label in (0, 2):
        positives = [
            vector for vector, row in zip(vectors, rows) if label in row.targets
        ]
        head = inverse @ (np.mean(positives + [mean] * AVERAGE_ROWS, axis=0) - mean)
        prior_denominator = (
            len(rows) - len(positives) + 1 if multi_label else len(rows) + 2
        )
        expected["head.weight"][:, label] = head
        expected["head.bias"][label] = (
            np.log((len(positives) + 1) / prior_denominator) - mean @ head
        )
    np.testing.assert_allclose(
        fitted.weights,
        Transformer.of_tensors(SMALL_ARCHITECTURE, expected).weights,
        rtol=2e-3,
        atol=5e-3,
    )


def test_single_row_fits_bias_only_head(spark):
    fitted = fit_new_labels(
        remove_heads(make_small_network(), 0, 1, 2),
        make_small_examples_df(spark).where("key = 1"),
        False,
    )
    assert np.exp(fitted.logits(pa.array([[5, 6]]))[0]) == pytest.approx(
        [1 / 3, 2 / 3, 1 / 3]
    )


def test_trains_on_exactly_the_train_split(spark, tmp_path):
    initial = make_small_network()
    result = fine_tune(
        initial, make_small_examples_df(spark), 1, str(tmp_path), FAST_TUNING
    )
    before = initial.tensors()
    after = result.model.tensors()
    updated_token_ids = np.flatnonzero(
        (before["token.weight"] != after["token.weight"]).any(axis=1)
    )
    assert updated_token_ids.tolist() == [0, 1, 2, *range(10, 100)]
    assert all(
        (before[name] != after[name]).any()
        for name in before
        if name.endswith(".weight")
    )
    assert result.best[:3] == (1, 90, 15)


def test_resuming_from_any_checkpoint_gives_identical_weights(spark, tmp_path):
    full_run = fine_tune(
        make_small_network(),
        make_small_examples_df(spark),
        3,
        str(tmp_path / "whole"),
        FAST_TUNING,
    )
    assert (
        full_run.best == max(full_run.history, key=lambda epoch: epoch.accuracy)
        and full_run.best.accuracy > 0.9
    )
    checkpoint = TensorFile.parse(
        (tmp_path / f"whole/epoch-{full_run.best.epoch}.safetensors").read_bytes()
    )
    assert np.array_equal(full_run.model.weights, checkpoint.tensors["weights"])

    for last_epoch in (1, 2):
        resume_dir = tmp_path / f"stopped after {last_epoch}"
        shutil.copytree(
            tmp_path / "whole",
            resume_dir,
            ignore=shutil.ignore_patterns(f"epoch-[{last_epoch + 1}-3].*"),
        )
        resumed = fine_tune(
            make_small_network(),
            make_small_examples_df(spark, partitions=5),
            3,
            str(resume_dir),
            FAST_TUNING,
        )
        assert resumed.history == full_run.history
        assert (resume_dir / "epoch-3.safetensors").read_bytes() == (
            tmp_path / "whole/epoch-3.safetensors"
        ).read_bytes()

    with pytest.raises(ValueError, match="other rows or settings"):
        fine_tune(
            make_small_network(),
            make_small_examples_df(spark).where("key > 0"),
            3,
            str(tmp_path / "whole"),
            FAST_TUNING,
        )
    with pytest.raises(ValueError, match="no rows"):
        fine_tune(
            make_small_network(),
            make_small_examples_df(spark).limit(0),
            3,
            str(tmp_path / "empty"),
            FAST_TUNING,
        )


def test_full_fine_tuning_outperforms_frozen_encoder(spark, data_dir, supplied, tuned):
    output_dir, rows = tuned
    frozen_rows = training.fine_tune_head(
        spark, data_dir, str(supplied / "encoder")
    ).collect()
    assert sorted(row[:3] for row in rows) == sorted(row[:3] for row in frozen_rows)
    label_counts = Counter(row.label_id for row in rows if row.split == "test")
    accuracy = accuracy_on_test_rows(rows)
    assert accuracy > max(
        accuracy_on_test_rows(frozen_rows),
        max(label_counts.values()) / label_counts.total() + 0.2,
    )
    assert read_latest_report(output_dir) == {"test_accuracy": pytest.approx(accuracy)}


def test_saved_model_reproduces_best_epoch_logits_without_source_encoder(
    spark, odd_dir, supplied, tuned
):
    output_dir, _ = tuned
    checkpoints = [
        TensorFile.parse(path.read_bytes())
        for path in sorted(output_dir.glob("checkpoints/epoch-*"))
    ]
    best = max(
        checkpoints,
        key=lambda checkpoint: json.loads(checkpoint.metadata["result"])[-1],
    )
    network = load_network(spark, f"{output_dir}/model").trainable(spark, LABELS)
    assert np.array_equal(network.weights, best.tensors["weights"])

    tokenizer = Tokenizer.from_file(str(supplied / "encoder/tokenizer.json"))
    texts = {
        row[:3]: row.text or ""
        for row in corpora.balanced_corpus(spark, odd_dir).collect()
    }
    scored_df = evaluation.evaluate_saved_models(
        spark, odd_dir, [f"{output_dir}/model", str(supplied / "classifier")]
    )
    rows = scored_df.where("model_nm = 'model'").collect()
    assert len(rows) == len(texts)
    for row in rows:
        ids = [
            2,
            *tokenizer.encode(texts[row[:3]], add_special_tokens=False).ids[:510],
            3,
        ]
        (logits,) = network.logits(pa.array([ids]))
        assert row.predicted_label == logits.argmax()
        assert row.top_prob == pytest.approx(1 / np.exp(logits - logits.max()).sum())


def test_fine_tunes_caption_encoder_for_single_label_and_multilabel(
    spark, data_dir, supplied
):
    encoder_dir = str(supplied / "encoder")
    tuning = Tuning(stretches=1, min_shards=2)
    epochs = training.select_best_tuned_epoch(
        spark, data_dir, encoder_dir, epochs=2, tuning=tuning
    ).collect()
    assert [row.epoch for row in epochs] == [1, 2] and epochs[1].train_loss < epochs[
        0
    ].train_loss
    assert [row for row in epochs if row.is_best] == [
        max(epochs, key=lambda row: row.accuracy)
    ]

    rows = training.fine_tune_multilabel(
        spark, data_dir, encoder_dir, epochs=2, tuning=tuning
    ).collect()
    assert all(
        row.predicted == [k for k, score in enumerate(row.scores) if score >= 0.5]
        for row in rows
    )
    test_rows = [row for row in rows if row.split == "test"]
    majority_count = max(
        Counter(label for row in test_rows for label in row.targets).values()
    )
    assert sum(
        np.argmax(row.scores) in row.targets for row in test_rows
    ) > majority_count + 0.15 * len(test_rows)


def test_reading_multilabel_predictions_does_not_rerun_inference(
    spark, data_dir, supplied, capsys
):
    tuning = Tuning(stretches=1, min_shards=2)
    training.fine_tune_multilabel(
        spark, data_dir, str(supplied / "encoder"), epochs=1, tuning=tuning
    ).explain()
    plan = capsys.readouterr().out
    assert "Scan" in plan and "Python" not in plan


def test_export_and_other_execution_providers_match_saved_model(
    spark, supplied, tuned, tmp_path
):
    saved_dir = f"{tuned[0]}/model"
    export_dir = tmp_path / "export"
    cli.main(["export-model", saved_dir, str(export_dir)])
    with pytest.raises(FileExistsError):
        export_model(spark, saved_dir, str(export_dir))
    with pytest.raises(ValueError, match="classification layer"):
        export_model(spark, str(supplied / "encoder"), str(tmp_path / "other"))
    assert (
        list(tmp_path.iterdir()) == [export_dir]
        and (export_dir / "model.onnx").exists()
    )

    exported = load_model(spark, str(export_dir), reads=CAPTION_ONLY)
    assert exported.settings == THREE_FIELDS
    accelerated = load_model(
        spark, saved_dir, providers=["CUDAExecutionProvider", "CPUExecutionProvider"]
    )
    df = spark.createDataFrame(
        [(None,), ("",), ("여행 [SEP] 맛집 [SEP] 오늘",), ("일상 " * 2_000,)],
        "text string",
    )
    for name, model in {
        "saved": load_model(spark, saved_dir),
        "exported": exported,
        "accelerated": accelerated,
    }.items():
        df = model.score(df, "text", name)
    for row in df.collect():
        np.testing.assert_allclose(
            [row.exported, row.accelerated], [row.saved] * 2, atol=1e-4
        )
    weights = [
        load_network(spark, path).trainable(spark, LABELS).weights
        for path in (saved_dir, str(export_dir))
    ]
    assert np.array_equal(*weights)


def test_replace_model_publishes_tuned_or_exported_model_as_next_version(
    spark, supplied, tuned, tmp_path
):
    df = spark.createDataFrame([("여행 [SEP] 맛집 [SEP] 오늘",)], "text string")
    for source in (f"{tuned[0]}/model", str(supplied / "classifier")):
        replace_model(Version.latest(spark, str(tmp_path)), source)
        copy, original = (
            load_model(spark, path).score(df, "text").first()
            for path in (str(tmp_path), source)
        )
        assert copy == original


def test_scores_all_posts_with_export_and_reuses_it_on_rerun(
    spark, data_dir, supplied, tuned, tmp_path
):
    shutil.copytree(tuned[0] / "checkpoints", tmp_path / "checkpoints")
    for _ in range(2):
        scored_df = training.fine_tune_and_score_posts(
            spark, data_dir, str(supplied / "encoder"), str(tmp_path)
        )
    assert [str(path) for path in tmp_path.glob("export-*")] == [
        read_latest_report(tmp_path)["export"]
    ]

    def sum_top_prob_by_post(df):
        totals_df = df.groupBy(
            "feed", "iso_week", "acnt_id", "acnt_nm", "media_id"
        ).sum("top_prob")
        return {row[:-1]: row[-1] for row in totals_df.collect()}

    expected = sum_top_prob_by_post(
        posts.score_all_posts(spark, data_dir, f"{tuned[0]}/model")
    )
    assert sum_top_prob_by_post(scored_df) == pytest.approx(expected, rel=1e-3)


def test_ensembles_two_networks_tuned_on_same_split(
    spark, data_dir, supplied, tmp_path
):
    model_dirs = [str(supplied / name) for name in ("encoder", "classifier")]
    tuning = Tuning(stretches=1, min_shards=2)
    rows = training.fine_tune_and_evaluate(
        spark, data_dir, model_dirs, str(tmp_path), 1, tuning
    ).collect()
    texts = {
        row[:3]: row.text for row in corpora.balanced_corpus(spark, data_dir).collect()
    }
    logits = {}
    for number, model_dir in enumerate(model_dirs, 1):
        tokenizer = Tokenizer.from_file(f"{model_dir}/tokenizer.json")
        ids = [
            [
                2,
                *tokenizer.encode(texts[row[:3]], add_special_tokens=False).ids[:510],
                3,
            ]
            for row in rows
        ]
        network = load_network(spark, f"{tmp_path}/model_{number}").trainable(
            spark, LABELS
        )
        logits[f"model_{number}"] = network.logits(pa.array(ids))
    logits["ensemble"] = sum(logits.values())

    y_true = np.array([row.label_id for row in rows])
    is_test = np.array([row.split == "test" for row in rows])
    for name, values in logits.items():
        assert [
            row[f"predicted_{name.removeprefix('model_')}"] for row in rows
        ] == values.argmax(axis=1).tolist()
        accuracy = (values.argmax(axis=1) == y_true)[is_test].mean()
        assert read_latest_report(tmp_path)["test_accuracy"][name] == pytest.approx(
            accuracy
        )
        assert accuracy > np.bincount(y_true[is_test]).max() / is_test.sum() + 0.2


def test_saves_model_for_most_accurate_input_candidate(
    spark, data_dir, supplied, tmp_path
):
    encoder_dir = str(supplied / "encoder")
    tuning = Tuning(stretches=1, min_shards=2)
    rows = training.select_best_tuned_model(
        spark, data_dir, encoder_dir, str(tmp_path), 1, tuning
    ).collect()
    assert [row.candidate for row in rows] == list(training.INPUT_CANDIDATES)
    assert len({(row.train_rows, row.validation_rows) for row in rows}) == 1
    assert len({row.train_loss for row in rows}) == len(rows)
    (best,) = (row for row in rows if row.is_best)
    assert best == max(rows, key=lambda row: row.accuracy)

    assert (
        load_model(spark, f"{tmp_path}/model").settings
        == training.INPUT_CANDIDATES[best.candidate]
    )
    checkpoint = TensorFile.parse(
        (tmp_path / f"checkpoints/{best.candidate}/epoch-1.safetensors").read_bytes()
    )
    saved = load_network(spark, f"{tmp_path}/model").trainable(spark, LABELS)
    assert np.array_equal(saved.weights, checkpoint.tensors["weights"])


def synchronize_training_runs(monkeypatch, num_runs: int) -> list[str | None]:
    """Block `_train_stretch` until `num_runs` runs reach it. Return a list that records each call's job group."""
    barrier = threading.Barrier(num_runs)
    job_groups = []
    train_stretch = fine_tuning._train_stretch

    def wait_and_train(model, state, examples_df, *args):
        barrier.wait(timeout=120)
        job_groups.append(
            examples_df.sparkSession.sparkContext.getLocalProperty("spark.jobGroup.id")
        )
        return train_stretch(model, state, examples_df, *args)

    monkeypatch.setattr(fine_tuning, "_train_stretch", wait_and_train)
    return job_groups


@pytest.fixture
def job_group(spark):
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", "tuning")
    yield "tuning"
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)


def test_concurrent_fine_tuning_matches_individual_runs(spark, tmp_path):
    examples_df = make_small_examples_df(spark)
    missing_head = remove_heads(make_small_network(), 1)
    runs = {
        "all": (make_small_network(), examples_df),
        "odd": (missing_head, examples_df.where("key % 2 = 1")),
    }
    concurrent_results = fine_tuning.fine_tune_each(
        runs, 1, str(tmp_path / "together"), FAST_TUNING
    )
    assert list(concurrent_results) == list(runs)
    for name, (model, df) in runs.items():
        assert (
            concurrent_results[name].history
            == fine_tune(model, df, 1, str(tmp_path / name), FAST_TUNING).history
        )
        checkpoint = f"{name}/epoch-1.safetensors"
        assert (tmp_path / "together" / checkpoint).read_bytes() == (
            tmp_path / checkpoint
        ).read_bytes()


def test_models_train_sequentially_when_over_memory_limit(spark, tmp_path, monkeypatch):
    def fake_fine_tune(*_):
        threading.Event().wait(0.3)
        return threading.get_ident()

    monkeypatch.setattr(
        fine_tuning, "MAX_TUNED_BYTES", 2 * make_small_network().weights.nbytes - 1
    )
    monkeypatch.setattr(fine_tuning, "fine_tune", fake_fine_tune)
    runs = dict.fromkeys("abc", (make_small_network(), make_small_examples_df(spark)))
    assert len(set(fine_tuning.fine_tune_each(runs, 1, str(tmp_path)).values())) == 1


def test_candidates_train_concurrently(
    spark, data_dir, supplied, monkeypatch, job_group
):
    job_groups = synchronize_training_runs(monkeypatch, 4)
    tuning = Tuning(stretches=1, min_shards=2)
    training.select_best_tuned_model(
        spark, data_dir, str(supplied / "encoder"), epochs=1, tuning=tuning
    )
    assert job_groups == [job_group] * 4


def test_ensemble_members_train_concurrently(
    spark, data_dir, supplied, monkeypatch, job_group
):
    job_groups = synchronize_training_runs(monkeypatch, 2)
    tuning = Tuning(stretches=1, min_shards=2)
    model_dirs = [str(supplied / name) for name in ("encoder", "classifier")]
    training.fine_tune_and_evaluate(
        spark, data_dir, model_dirs, epochs=1, tuning=tuning
    )
    assert job_groups == [job_group] * 2
