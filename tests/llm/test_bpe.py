"""Tests for BPE encoding and decoding against each vocabulary's reference library."""

import base64
import os
import random
from pathlib import Path

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit

from nichemap.llm import bpe
from nichemap.llm.texts import Texts
from tests.llm.corpora import by_id, documents, make_texts_with_duplicates, words

PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
EDGE_CASE_FRAGMENTS = [
    *"'''  \n\t\x1c\x85\xa0　stmdS1٣Ⅷ!<|é한😀\x00",
    "re",
    "ve",
    "ll",
    "<|endoftext|>",
    "aaa",
    "\U00010d50",
]
TEXTS = st.lists(
    st.lists(
        st.sampled_from(EDGE_CASE_FRAGMENTS) | st.text(max_size=3), max_size=14
    ).map("".join),
    max_size=6,
)


def encode(vocabulary, texts):
    return vocabulary.encode(Texts.of(pa.array(texts, pa.string())))


@settings(deadline=None, max_examples=400)
@given(TEXTS)
def test_encoding_matches_reference_and_round_trips(vocabulary, library, texts):
    ids = encode(vocabulary, texts)
    assert ids.to_pylist() == [
        library.encode(text, add_special_tokens=False).ids for text in texts
    ]
    assert vocabulary.decode(ids).to_pylist() == texts


def test_encodes_boundary_length_and_very_long_words(vocabulary, library):
    rng = random.Random(0)
    texts = [
        unit * count
        for unit in ("a", "=", " ", "ab", "0")
        for count in (63, 64, 65, 127, 128, 129, 5000)
    ]
    texts += ["".join(words(rng, count)) for count in (10, 20, 30, 3000)]
    assert encode(vocabulary, texts).to_pylist() == [
        library.encode(text).ids for text in texts
    ]


def test_rank_file_encoding_matches_tiktoken():
    filename = "byte_bpe_multi_50k.tiktoken"
    lines = Path(os.environ["TOKENIZER_DIR"], filename).read_bytes().splitlines()
    ranks = {
        base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)
    }
    reference = tiktoken.Encoding(
        "ranks", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    texts = [
        *filter(None, make_texts_with_duplicates(3, 40)),
        "".join(EDGE_CASE_FRAGMENTS),
    ]
    assert encode(bpe.load_vocabulary(filename), texts).to_pylist() == list(
        map(reference.encode_ordinary, texts)
    )


def test_dataframe_encode_decode_round_trip(spark, vocabulary, library):
    texts = make_texts_with_duplicates(1, 30)
    encoded_df = bpe.encode(
        documents(spark, texts).withColumn("ids", lit("old")), vocabulary
    )
    decoded_df = encoded_df.withColumn("decoded", bpe.decode(col("ids"), vocabulary))
    rows = by_id(decoded_df)
    for doc_id, text in enumerate(texts):
        assert (rows[doc_id]["ids"], rows[doc_id]["decoded"]) == (
            library.encode(text or "").ids,
            text or "",
        )
    assert (
        bpe.encode(documents(spark, []), vocabulary)
        .select(bpe.decode(col("ids"), vocabulary))
        .collect()
        == []
    )


def test_decode_tolerates_invalid_and_truncated_ids(spark, vocabulary, library):
    truncated_ids = library.encode("a한").ids[:-1]
    id_lists = [None, [], [None, 64, -5, 10**6], truncated_ids]
    decoded_df = spark.createDataFrame(
        [(ids,) for ids in id_lists], "ids array<int>"
    ).select(bpe.decode("ids", vocabulary))
    assert [text for (text,) in decoded_df.collect()] == [
        "",
        "",
        "a",
        library.decode(truncated_ids),
    ]


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        bpe.load_vocabulary("word_bpe_49k.json")
