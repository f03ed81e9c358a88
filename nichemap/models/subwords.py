"""Subword tokenizers that convert text to fixed-length token id sequences for neural models."""

import json
import os
import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_repeat, arrow_udf, concat, lit, size

from nichemap.functions.columns import ColumnOrName
from nichemap.models.workers import broadcast_loader
from nichemap.sources.storage import read_bytes

EncodeFn = Callable[[list[str]], list[list[int]] | pa.ListArray]

_PER_CHARACTER_NORMALIZERS = ("BertNormalizer", "Lowercase")
_WHITESPACE_PRE_TOKENIZERS = ("BertPreTokenizer", "Whitespace", "WhitespaceSplit")
_ONE_CHARACTER_CLASS = re.compile(r"(\[[^\[\]]+\]|\\s)\+?")


def parse_tokenizer(content: bytes):
    """Load a `tokenizers.Tokenizer` that neither truncates nor pads and treats special-token strings as plain text."""
    # Spark already runs one worker per core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_buffer(content)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    tokenizer.encode_special_tokens = True
    return tokenizer


def encodes_by_word(tokenizer) -> bool:
    """Return whether a `tokenizers.Tokenizer` is known to discard all spaces and encode each word independently."""
    config = json.loads(tokenizer.to_str())
    normalizer = config["normalizer"]
    pre_tokenizer = config["pre_tokenizer"]
    if not pre_tokenizer or (
        normalizer and normalizer["type"] not in _PER_CHARACTER_NORMALIZERS
    ):
        return False
    added_tokens = tokenizer.get_added_tokens_decoder().values()
    if any(
        " " in token.content or token.lstrip or token.rstrip or token.normalized
        for token in added_tokens
    ):
        return False
    if pre_tokenizer["type"] == "Split" and not pre_tokenizer["invert"]:
        char_class_match = _ONE_CHARACTER_CLASS.fullmatch(
            pre_tokenizer["pattern"].get("Regex", "")
        )
        return bool(char_class_match) and not tokenizer.pre_tokenizer.pre_tokenize_str(
            " "
        )
    return pre_tokenizer["type"] in _WHITESPACE_PRE_TOKENIZERS


def _load_json(content: bytes) -> EncodeFn:
    tokenizer = parse_tokenizer(content)
    return lambda texts: [
        encoding.ids
        for encoding in tokenizer.encode_batch_fast(texts, add_special_tokens=False)
    ]


def _load_sentencepiece(content: bytes) -> EncodeFn:
    from sentencepiece import SentencePieceProcessor

    return partial(SentencePieceProcessor(model_proto=content).encode, num_threads=1)


def encode_distinct(encode: EncodeFn, texts: pa.Array) -> pa.ListArray:
    """Return the token ids of each text, encoding each distinct text only once."""
    distinct = texts.dictionary_encode()
    return pa.array(encode(distinct.dictionary.to_pylist()), pa.list_(pa.int32())).take(
        distinct.indices
    )


def encode_words(encode: EncodeFn, texts: pa.Array) -> pa.ListArray:
    """Return the concatenated token ids of each text's words, encoding each distinct word only once."""
    words = pc.split_pattern(texts, " ")
    word_ids = encode_distinct(encode, words.flatten())
    return pa.ListArray.from_arrays(
        word_ids.offsets.take(words.offsets), word_ids.values
    )


@dataclass(frozen=True)
class SubwordTokenizer:
    """A vocabulary file (`.json` for `tokenizers`, otherwise SentencePiece) and its special token ids.

    The end token also separates fields. Set `by_word` if the tokenizer splits on spaces and encodes each word
    independently, as WordPiece does. Each distinct word in a batch is then encoded once, which is much faster.
    """

    path: str
    start_id: int
    end_id: int
    pad_id: int = 0
    by_word: bool = False

    @classmethod
    def of_file(cls, spark: SparkSession, path: str) -> "SubwordTokenizer":
        """Load a tokenizer from a file that defines its own start and end tokens."""
        content = read_bytes(spark, path)
        if not path.endswith(".json"):
            from sentencepiece import SentencePieceProcessor

            processor = SentencePieceProcessor(model_proto=content)
            boundary_ids = [processor.bos_id(), processor.eos_id()]
            pad_id = max(processor.pad_id(), 0)
        else:
            tokenizer = parse_tokenizer(content)
            boundary_ids = tokenizer.encode("").ids
            pad_id = tokenizer.token_to_id("[PAD]") or tokenizer.token_to_id("<pad>")
        if len(boundary_ids) != 2 or min(boundary_ids) < 0:
            raise ValueError(f"{path} does not name one start and one end token")
        return cls(path, *boundary_ids, pad_id or 0)

    @property
    def name(self) -> str:
        """The name of the vocabulary file."""
        return self.path.rpartition("/")[2]

    def encoder(self, spark: SparkSession) -> Callable[[ColumnOrName], Column]:
        """Return a UDF that encodes text as untruncated token ids without special tokens. Null yields an empty array."""
        load = _load_json if self.path.endswith(".json") else _load_sentencepiece
        get_encoder = broadcast_loader(partial(load, read_bytes(spark, self.path)))

        @arrow_udf("array<int>")
        def subword_ids(texts: pa.Array) -> pa.Array:
            return (encode_words if self.by_word else encode_distinct)(
                get_encoder(), texts.fill_null("")
            )

        return subword_ids

    def length(self, spark: SparkSession, text: ColumnOrName) -> Column:
        """Return the token count of `text`, including the start and end tokens."""
        return size(self.encoder(spark)(text)) + 2

    def tokenize(
        self, df: DataFrame, fields: Sequence[ColumnOrName], seq_len: int
    ) -> DataFrame:
        """Add `input_ids`, `attention_mask` and `token_type_ids` of length `seq_len`, plus `token_count`.

        Fields are concatenated with separators and truncated on the right, so a long field can displace later
        ones. Padding is added in the JVM, so it is never transferred from Python.
        """
        encode = self.encoder(df.sparkSession)
        start = lit([self.start_id])
        end = lit([self.end_id])
        concatenated_ids = concat(
            *[part for field in fields for part in (encode(field), end)][:-1]
        )
        unpadded_df = df.withColumn(
            "input_ids", concat(start, F.slice(concatenated_ids, 1, seq_len - 2), end)
        )

        count = size("input_ids")
        return unpadded_df.withColumns(
            {
                "input_ids": concat(
                    "input_ids", array_repeat(lit(self.pad_id), seq_len - count)
                ),
                "attention_mask": concat(
                    array_repeat(lit(1), count), array_repeat(lit(0), seq_len - count)
                ),
                "token_type_ids": array_repeat(lit(0), seq_len),
                "token_count": count,
            }
        )
