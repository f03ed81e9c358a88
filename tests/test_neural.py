"""Tests for exported networks and subword tokenizers, using a tiny synthetic network and vocabularies."""

import io
import json
from types import SimpleNamespace
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from tokenizers import Regex, Tokenizer, models, normalizers, pre_tokenizers, processors

from nichemap import cli
from nichemap.models import neural
from nichemap.models.classifier import LabelMismatchError, TextSettings
from nichemap.models.neural import Network, NeuralClassifier
from nichemap.models.saving import load_model, save_model
from nichemap.models.subwords import SubwordTokenizer
from nichemap.plans import corpora, evaluation, posts, tokens, training
from nichemap.plans.inputs import load_supplied_model
from nichemap.taxonomy import LABELS
from tests.comparing import assert_same_rows
from tests.tables import (
    EDGE_CASE_TEXTS,
    RUN_WEEK,
    read_latest_report,
    make_topic_weights,
    topic_word,
    write_tables,
)

VOCABULARY = [*map(topic_word, LABELS), "[CLS]", "[SEP]", "[UNK]"]
START, END, UNKNOWN = range(26, 29)


def make_word_tokenizer() -> Tokenizer:
    tokenizer = Tokenizer(
        models.WordLevel(
            {word: index for index, word in enumerate(VOCABULARY)}, "[UNK]"
        )
    )
    tokenizer.pre_tokenizer = pre_tokenizers.Whitespace()
    tokenizer.post_processor = processors.BertProcessing(
        ("[SEP]", END), ("[CLS]", START)
    )
    tokenizer.add_special_tokens(["[CLS]", "[SEP]"])
    return tokenizer


def encode_protobuf_message(*fields) -> bytes:
    """Encode (field number, value) pairs as a protobuf message."""

    def encode_varint(number):
        return (
            bytes([number])
            if number < 128
            else bytes([number % 128 + 128]) + encode_varint(number // 128)
        )

    return b"".join(
        (
            encode_varint(field_number * 8) + encode_varint(value)
            if isinstance(value, int)
            else encode_varint(field_number * 8 + 2) + encode_varint(len(value)) + value
        )
        for field_number, value in fields
    )


def export(path, classifier: bool, labels=LABELS) -> str:
    """Export an ONNX network that embeds each topic word as its one-hot label. The classifier sums the embeddings."""

    def make_node(operator, output, *inputs):
        return 1, encode_protobuf_message(
            *((1, name) for name in inputs), (2, output), (4, operator)
        )

    def make_initializer(name, dtype, array):
        return 5, encode_protobuf_message(
            *((1, size) for size in array.shape),
            (2, dtype),
            (8, name),
            (9, array.tobytes()),
        )

    def make_value_info(field_number, name, dtype):
        return field_number, encode_protobuf_message(
            (1, name),
            (2, encode_protobuf_message((1, encode_protobuf_message((1, dtype))))),
        )

    float_type, int64_type = 1, 7
    graph = encode_protobuf_message(
        make_node(b"Gather", b"hidden", b"embeddings", b"input_ids"),
        make_node(b"CastLike", b"flat_mask", b"attention_mask", b"embeddings"),
        make_node(b"Unsqueeze", b"mask", b"flat_mask", b"axis"),
        make_node(b"MatMul", b"sums", b"mask", b"hidden"),
        make_node(b"Squeeze", b"logits", b"sums", b"axis"),
        make_initializer(
            b"embeddings",
            float_type,
            np.eye(len(VOCABULARY), len(LABELS), dtype=np.float32),
        ),
        make_initializer(b"axis", int64_type, np.array([1])),
        make_value_info(11, b"input_ids", int64_type),
        make_value_info(11, b"attention_mask", int64_type),
        make_value_info(12, b"logits" if classifier else b"hidden", float_type),
    )
    path.mkdir()
    (path / "model.onnx").write_bytes(
        encode_protobuf_message(
            (1, 8), (7, graph), (8, encode_protobuf_message((2, 17)))
        )
    )
    (path / "config.json").write_text(
        json.dumps({"hidden_size": len(LABELS), "id2label": dict(enumerate(labels))})
    )
    make_word_tokenizer().save(str(path / "tokenizer.json"))
    return str(path)


@pytest.fixture(scope="module", params=["words.json", "pieces.model"])
def subwords(request, tmp_path_factory):
    """Return a tokenizer for each format, with a reference function that encodes a text using the native library."""
    path = tmp_path_factory.mktemp("tokenizer") / request.param
    if path.suffix == ".json":
        reference = make_word_tokenizer()
        reference.save(str(path))
        reference.encode_special_tokens = True
        tokenizer = SubwordTokenizer(str(path), START, END, by_word=True)
        return (
            tokenizer,
            lambda text: reference.encode(text, add_special_tokens=False).ids,
        )
    model = io.BytesIO()
    sentences = iter(["밥 여행 cat dog x1 고양이"] * 9)
    sentencepiece.SentencePieceTrainer.train(
        sentence_iterator=sentences,
        model_writer=model,
        model_type="char",
        vocab_size=18,
        minloglevel=2,
    )
    path.write_bytes(model.getvalue())
    return (
        SubwordTokenizer(str(path), 1, 2),
        sentencepiece.SentencePieceProcessor(model_file=str(path)).encode,
    )


def test_batching_and_padding_do_not_affect_scores(spark, tmp_path):
    def expected_logits(text):
        words = (text or "").split()[:6]
        return [float(words.count(topic_word(label))) for label in LABELS]

    texts = [
        None,
        "",
        "topic3 [SEP] topic4",
        "topic3 [SEP] topic4",
        *(f"topic{n} " * n for n in (9, 1, 4, 2, 7)),
    ]
    network = Network(
        export(tmp_path / "export", classifier=True),
        TextSettings(True, max_tokens=8),
        batch_size=3,
    )
    df = spark.createDataFrame([(text,) for text in texts], "text string").coalesce(1)
    scored_df = NeuralClassifier.exported(spark, network).score(df, "text")
    assert_same_rows(
        scored_df.collect(), [(text, expected_logits(text)) for text in texts]
    )

    with pytest.raises(LabelMismatchError):
        load_model(spark, network.folder, LABELS[:-1])


def test_scores_weekly_and_connected_posts_with_exported_model(spark, tmp_path):
    profile = {"acnt_sub_nm": "name", "intro_txt": "bio"} | RUN_WEEK
    tables = write_tables(
        tmp_path / "tables",
        weekly_profiles=[profile | {"acnt_id": "1", "acnt_nm": "weekly"}],
        connected_profiles=[
            profile | {"acnt_id": account_id, "acnt_nm": "connected"}
            for account_id in (1, 2)
        ],
        weekly_posts=[
            {"acnt_id": n, "media_cn": text} | RUN_WEEK
            for n in "123"
            for text in ("#TOPIC24!", "😀")
        ],
        connected_posts=[{"acnt_id": 1, "media_cn": topic_word("게임")}],
    )
    scored_df = posts.score_all_posts(
        spark, tables, export(tmp_path / "export", classifier=True)
    )
    expected = [
        ("main", "1", "weekly", "푸드"),
        ("main", "1", "connected", "푸드"),
        ("main", "2", "connected", "푸드"),
        (None, "1", "weekly", "게임"),
        (None, "1", "connected", "게임"),
    ]
    assert_same_rows(
        scored_df.select("feed", "acnt_id", "acnt_nm", "top_label").collect(), expected
    )


def test_evaluation_matches_labels_by_name_for_both_model_types(spark, tmp_path):
    labelled = [("topic0", 0), ("topic25", 0), (None, None)]
    rows = [
        {"row_id": n, "media_cn_cleaned": text, "label_id": label}
        for n, (text, label) in enumerate(labelled)
    ]
    tables = write_tables(
        tmp_path / "tables",
        spell_checked=rows,
        model_weights=make_topic_weights("text_a"),
    )
    save_model(
        spark, load_supplied_model(spark, tables, "text_a"), str(tmp_path / "words.v1")
    )
    reversed_labels_dir = export(
        tmp_path / "mirror", classifier=True, labels=LABELS[::-1]
    )
    model_dirs = [
        str(tmp_path / "words.v1"),
        export(tmp_path / "text", classifier=True),
        reversed_labels_dir,
    ]

    scored_df = evaluation.evaluate_saved_models(
        spark, tables, model_dirs, str(tmp_path / "output")
    )
    expected = {
        "words.v1": [0, 25, 0],
        "text": [0, 25, 0],
        "mirror": [25, 0, 0],
        "ensemble": [0, 25, 0],
    }
    assert_same_rows(
        scored_df.select(
            "model_nm", "source_id", "predicted_label", "correct"
        ).collect(),
        [
            (name, n, pred, pred == 0 if n < 2 else None)
            for name in expected
            for n, pred in enumerate(expected[name])
        ],
    )
    assert read_latest_report(tmp_path / "output") == {
        "accuracy": dict.fromkeys(expected, 0.5)
    }
    assert (
        spark.read.csv(
            str(tmp_path / "output/ensemble_predictions.csv"), header=True
        ).count()
        == 3
    )
    with pytest.raises(LabelMismatchError, match="LABEL_0"):
        load_model(
            spark, export(tmp_path / "unnamed", True, [f"LABEL_{n}" for n in range(26)])
        )


def test_head_learns_labels_that_differ_from_encoder_labels(spark, tmp_path):
    rows = [
        {
            "row_id": row_id,
            "media_cn_cleaned": f"topic{row_id % 3} post{row_id}",
            "label_id": 10 + row_id % 3,
        }
        | {
            "acnt_sub_nm_cleaned": "",
            "intro_txt_cleaned": "",
            "label_list": [],
            "revised_label": "",
        }
        for row_id in range(150)
    ]
    tables = write_tables(tmp_path / "tables", reviewed_labels=rows, spell_checked=rows)
    encoder_dir = export(tmp_path / "export", classifier=False)
    output_dir = str(tmp_path / "output")
    training.fine_tune_head(spark, tables, encoder_dir, output_dir, epochs=1)
    predictions = training.fine_tune_head(
        spark, tables, encoder_dir, output_dir, epochs=2
    ).collect()
    assert [
        row.predicted_label == row.label_id
        for row in predictions
        if row.split == "test"
    ] == [True] * 30

    (tmp_path / "export").rename(tmp_path / "moved away")
    unseen_df = spark.createDataFrame([("topic2 again",)], "text string")
    assert (
        np.argmax(
            load_model(spark, f"{output_dir}/model")
            .score(unseen_df, "text")
            .first()
            .logits
        )
        == 12
    )

    new_tables = write_tables(
        tmp_path / "changed", reviewed_labels=rows[:75], spell_checked=rows[:75]
    )
    assert (
        training.fine_tune_head(
            spark, new_tables, str(tmp_path / "moved away"), output_dir, epochs=1
        ).count()
        == 75
    )


def test_fields_are_concatenated_truncated_and_padded(spark, odd_dir, subwords):
    tokenizer, encode = subwords

    def build_expected_row(row):
        name, bio, text = (encode(field or "") for field in row[1:4])
        ids = [
            tokenizer.start_id,
            *[*name, tokenizer.end_id, *bio, tokenizer.end_id, *text][:30],
            tokenizer.end_id,
        ]
        padding = [0] * (32 - len(ids))
        return row.row_id, ids + padding, [1] * len(ids) + padding, [0] * 32, len(ids)

    expected = [
        build_expected_row(row)
        for row in corpora.multicolumn_corpus(spark, odd_dir).collect()
    ]
    assert_same_rows(
        tokens.tokenize_three_fields(spark, odd_dir, tokenizer, length=32).collect(),
        expected,
    )


def test_single_text_tokenization_and_length_percentiles(spark, tmp_path, subwords):
    tokenizer, encode = subwords
    texts = [
        *EDGE_CASE_TEXTS,
        *("topic0 " * count for count in (1, 125, 126, 127, 300, 600)),
    ]
    tables = write_tables(
        tmp_path,
        spell_checked=[
            {"row_id": n, "media_cn_cleaned": t} for n, t in enumerate(texts)
        ],
    )
    ids = [encode(text or "") for text in texts]

    for row, expected in zip(
        sorted(tokens.tokenize_corpus(spark, tables, tokenizer).collect()),
        ids,
        strict=True,
    ):
        assert row.input_ids[: row.token_count] == [
            tokenizer.start_id,
            *expected[:126],
            tokenizer.end_id,
        ]
        assert row.attention_mask == [1] * row.token_count + [0] * (
            128 - row.token_count
        )

    cli.main(
        [
            "token-lengths",
            tables,
            "--tokenizers",
            tokenizer.path,
            "--save",
            str(tmp_path / "lengths"),
        ]
    )
    length_rows = sorted(spark.read.parquet(str(tmp_path / "lengths")).collect())
    full_lengths = [row.length for row in length_rows]
    assert full_lengths == [len(token_ids) + 2 for token_ids in ids]
    assert SubwordTokenizer.of_file(spark, tokenizer.path) == replace(
        tokenizer, by_word=False
    )
    for row in length_rows:
        assert row.texts_within == pytest.approx(
            np.mean(np.array(full_lengths) <= row.length)
        )
        assert row.tokens_within == pytest.approx(
            np.minimum(full_lengths, row.length).sum() / sum(full_lengths)
        )

    lengths = np.minimum(full_lengths, 512)
    expected_stats = (
        tokenizer.name,
        len(texts),
        *np.percentile(lengths, [90, 95, 99]),
        512,
        (lengths > 128).sum(),
    )
    assert_same_rows(
        tokens.length_percentiles(spark, tables, [tokenizer]).collect(),
        [expected_stats],
    )


def test_reports_text_and_token_coverage_per_length_limit(spark, tmp_path):
    make_word_tokenizer().save(str(tmp_path / "words.json"))
    tokenizer = SubwordTokenizer(str(tmp_path / "words.json"), START, END)
    texts = [None, "a b", "c d", "a b c d e f g h"]
    tables = write_tables(
        tmp_path,
        spell_checked=[
            {"row_id": n, "media_cn_cleaned": t} for n, t in enumerate(texts)
        ],
    )
    df = tokens.token_lengths(spark, tables, [tokenizer]).drop("tokenizer")
    # Of 2 + 4 + 4 + 10 tokens, a limit of 2 keeps 8 and a limit of 4 keeps 14.
    assert_same_rows(
        df.collect(),
        [(0, 2, 0.25, 0.4), (1, 4, 0.75, 0.7), (2, 4, 0.75, 0.7), (3, 10, 1.0, 1.0)],
    )


def test_weekly_lengths_are_not_capped(spark, tmp_path, subwords):
    tokenizer, encode = subwords
    captions = [" ".join(["cat"] * count) for count in range(1, 700)]
    tables = write_tables(
        tmp_path,
        weekly_posts=[
            {"media_cn": text} | RUN_WEEK for text in [*captions, "😀", None]
        ],
    )
    lengths = np.array([len(encode(text)) + 2 for text in captions])

    (stats,) = tokens.approx_length_percentiles(spark, tables, tokenizer).collect()
    assert (stats.row_count, stats.max_length, stats.over_512) == (
        len(captions),
        lengths.max(),
        (lengths > 512).sum(),
    )
    assert [stats.p90, stats.p95, stats.p99] == pytest.approx(
        np.percentile(lengths, [90, 95, 99]), rel=0.004
    )


def test_onnx_runtime_uses_smaller_batches_for_long_texts(tmp_path, monkeypatch):
    network = Network(export(tmp_path / "export", classifier=True))
    runtime = neural._OnnxRuntime(
        network, (tmp_path / "export/model.onnx").read_bytes()
    )
    shapes, original_run = [], runtime._session.run

    def spy_run(outputs, inputs):
        shapes.append(inputs["input_ids"].shape)
        return original_run(outputs, inputs)

    monkeypatch.setattr(runtime._session, "run", spy_run)
    lengths = [512, 3, 200] * 16
    logits = runtime(pa.array([[0] * length for length in lengths]))
    assert logits[:, 0].tolist() == lengths
    assert (16, 3) in shapes and max(
        batch_size * length**2 for batch_size, length in shapes
    ) == 512**2


@pytest.mark.parametrize("max_tokens", [2, 6, 512])
def test_batch_encoding_matches_per_text_encoding(max_tokens):
    tokenizer = make_word_tokenizer()
    texts = [
        "",
        *(
            f"{VOCABULARY[i % 26]} n{i} [SEP] {' '.join(VOCABULARY[: i % 5])}"
            for i in range(700)
        ),
    ]
    worker_tokenizer = neural._WorkerTokenizer(
        tokenizer.to_str().encode(), TextSettings(True, max_tokens)
    )
    expected = [
        [
            START,
            *tokenizer.encode(text, add_special_tokens=False).ids[: max_tokens - 2],
            END,
        ]
        for text in texts
    ]
    assert worker_tokenizer.ids(pa.array(texts)).to_pylist() == expected


@pytest.mark.parametrize(
    "splitter",
    [pre_tokenizers.Whitespace(), pre_tokenizers.Split(Regex("[\t-\r ]+"), "removed")],
)
def test_each_distinct_word_is_encoded_once(splitter):
    tokenizer = make_word_tokenizer()
    encoded_words = []
    tokenizer.pre_tokenizer = splitter

    def spy_encode(texts, **kwargs):
        encoded_words.extend(texts)
        return tokenizer.encode_batch_fast(texts, **kwargs)

    worker_tokenizer = neural._WorkerTokenizer(
        tokenizer.to_str().encode(), TextSettings(True, 512)
    )
    worker_tokenizer._tokenizer = SimpleNamespace(encode_batch_fast=spy_encode)
    pairs = [(first, second) for first in range(26) for second in range(26)]
    ids = worker_tokenizer.ids(
        pa.array(
            [f"{VOCABULARY[first]} {VOCABULARY[second]}" for first, second in pairs]
        )
    )
    assert ids.to_pylist() == [[START, *pair, END] for pair in pairs]
    assert sorted(encoded_words) == sorted(VOCABULARY[:26])


@pytest.mark.parametrize(
    "change",
    [
        lambda tokenizer: None,
        lambda tokenizer: tokenizer.add_special_tokens(["topic1 topic2"]),
        lambda tokenizer: setattr(
            tokenizer, "normalizer", normalizers.BertNormalizer()
        ),
        lambda tokenizer: setattr(
            tokenizer, "normalizer", normalizers.Replace("1 topic", "")
        ),
        lambda tokenizer: setattr(
            tokenizer, "pre_tokenizer", pre_tokenizers.BertPreTokenizer()
        ),
        lambda tokenizer: setattr(
            tokenizer, "pre_tokenizer", pre_tokenizers.ByteLevel(add_prefix_space=False)
        ),
        lambda tokenizer: setattr(
            tokenizer, "pre_tokenizer", pre_tokenizers.Split(Regex("[,]+"), "removed")
        ),
        lambda tokenizer: setattr(
            tokenizer, "pre_tokenizer", pre_tokenizers.Split(Regex("[ ]+"), "isolated")
        ),
        lambda tokenizer: setattr(
            tokenizer,
            "pre_tokenizer",
            pre_tokenizers.Split(Regex(" (?!topic2)"), "removed"),
        ),
    ],
)
@pytest.mark.parametrize("max_tokens", [5, None])
def test_ids_match_reference_tokenizer_regardless_of_whitespace_handling(
    change, max_tokens
):
    tokenizer = make_word_tokenizer()
    settings = TextSettings(True, max_tokens)
    change(tokenizer)

    def expected_ids(text):
        fields = (
            tokenizer.encode(field, add_special_tokens=False).ids
            for field in text.split(" [SEP] ")
        )
        return [
            START,
            *[token for ids in fields for token in (*ids, END)][:-1][
                : settings.max_text_tokens
            ],
            END,
        ]

    texts = [
        "",
        " ",
        "topic1 topic2",
        " topic3  topic4,\ttopic5 ",
        " [SEP] [SEP]  [SEP] ",
    ]
    texts += filter(None, EDGE_CASE_TEXTS)
    worker_tokenizer = neural._WorkerTokenizer(tokenizer.to_str().encode(), settings)
    for part in (slice(None), slice(2, 5), slice(1), slice(0)):
        assert worker_tokenizer.ids(pa.array(texts)[part]).to_pylist() == [
            expected_ids(text) for text in texts[part]
        ]
