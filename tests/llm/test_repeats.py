"""Test word-window and byte-level substring deduplication against brute force."""

import os
import random
from itertools import groupby

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from nichemap.llm import arrays, records, repeated_bytes, shared_keys, suffix_arrays
from nichemap.llm.repeated_bytes import remove_repeated_bytes
from nichemap.llm.repeated_windows import remove_repeated_windows
from nichemap.llm.texts import Texts
from tests.llm.corpora import by_id, documents, make_texts_with_duplicates, words
from tests.llm.plain import compute_duplicate_masks, mask_to_intervals, split_words

PASSAGE = " ".join(f"word{number}" for number in range(20))
parametrize_dedup_methods = pytest.mark.parametrize(
    "remove", [remove_repeated_windows, remove_repeated_bytes]
)


def assert_bytes_match(
    rows: dict, ids: list[int], texts: list, min_length: int
) -> None:
    encoded = [(text or "").encode() for text in texts]
    for doc_id, data, mask in zip(
        ids, encoded, compute_duplicate_masks(encoded, min_length)
    ):
        kept_spans = [
            bytes(data[i] for i in run)
            for is_duplicate, run in groupby(range(len(data)), mask.__getitem__)
            if not is_duplicate
        ]
        row = rows[doc_id]
        assert (row["n_bytes"], row["n_removed"], row["removed"]) == (
            len(data),
            sum(mask),
            mask_to_intervals(mask),
        )
        assert row["kept_bytes"] == b"".join(kept_spans)
        assert row["kept_text"] == "".join(
            span.decode(errors="ignore") for span in kept_spans
        )


@pytest.mark.parametrize("window, spacing, fan_out", [(13, 1, 4_096), (3, 2**56, 2)])
def test_windows_match_brute_force(spark, monkeypatch, window, spacing, fan_out):
    monkeypatch.setattr(shared_keys, "_FOLD_KEYS", 300)
    monkeypatch.setattr(shared_keys, "_CROWD_IN_BLOCK", 4)
    monkeypatch.setattr(shared_keys, "_MAX_FAN_OUT", fan_out)
    monkeypatch.setattr(records, "_RECORDS_AT_ONCE", 500)
    texts = make_texts_with_duplicates(window, 200)
    ids = [(number - 100) * spacing for number in range(len(texts))]
    rows = by_id(remove_repeated_windows(documents(spark, texts, ids), window))
    tokenized = [tuple(split_words(text)) for text in texts]
    for doc_id, doc_words, mask in zip(
        ids, tokenized, compute_duplicate_masks(tokenized, window)
    ):
        row = rows[doc_id]
        assert (row["n_words"], row["n_removed"], row["removed"]) == (
            len(doc_words),
            sum(mask),
            mask_to_intervals(mask),
        )
        assert row["kept_text"] == " ".join(
            word for word, is_duplicate in zip(doc_words, mask) if not is_duplicate
        )


@pytest.mark.parametrize("min_length, fan_out", [(50, 3), (7, 512)])
def test_bytes_match_brute_force(spark, monkeypatch, min_length, fan_out):
    monkeypatch.setattr(repeated_bytes, "_FRAGMENTS_AT_ONCE", 200)
    monkeypatch.setattr(repeated_bytes, "_MAX_FAN_OUT", fan_out)
    monkeypatch.setattr(records, "_RECORDS_AT_ONCE", 500)
    texts = make_texts_with_duplicates(min_length, 200)
    ids = [number * 1000 - 5000 for number in range(len(texts))]
    assert_bytes_match(
        by_id(remove_repeated_bytes(documents(spark, texts, ids), min_length)),
        ids,
        texts,
        min_length,
    )


def test_finds_all_matches_when_frequent_phrase_skews_a_bucket(spark):
    rng = random.Random(1)
    phrase = "a phrase of a little under fifty bytes, often"
    texts = [" ".join([*words(rng, 2), phrase, *words(rng, 2)]) for _ in range(600)]
    rows = by_id(
        remove_repeated_bytes(documents(spark, texts), fragments_per_bucket=100)
    )
    assert_bytes_match(rows, list(range(600)), texts, 50)
    assert sum(row["n_removed"] > 0 for row in rows.values()) > 100


@parametrize_dedup_methods
def test_handles_duplicate_and_null_ids(spark, remove):
    other = PASSAGE.upper()
    rows = [
        (1, PASSAGE),
        (1, PASSAGE),
        (None, PASSAGE),
        (None, other),
        (2, PASSAGE),
        (2, other),
    ]
    result_df = remove(
        documents(
            spark,
            [text for _, text in rows],
            [doc_id for doc_id, _ in rows],
            place=range(6),
        )
    )
    assert [row.kept_text for row in result_df.orderBy("place").collect()] == [
        PASSAGE,
        PASSAGE,
        PASSAGE,
        other,
        "",
        other,
    ]


@parametrize_dedup_methods
def test_colliding_columns_are_replaced_or_preserved(spark, remove):
    extra_columns = {
        name: ["x", "y"]
        for name in (
            "N_REMOVED",
            "holder",
            "hashes",
            "matches",
            "new_removed",
            "id",
            "a.b",
        )
    }
    row = by_id(remove(documents(spark, [PASSAGE, PASSAGE], **extra_columns)))[1]
    assert row["n_removed"] > 0 and "N_REMOVED" not in row
    assert [row[name] for name in list(extra_columns)[1:]] == ["y"] * 6


@parametrize_dedup_methods
def test_text_larger_than_block_size_is_fully_processed(spark, remove):
    long_text = " ".join(f"w{number:x}" for number in range(700_000))
    assert len(long_text) > shared_keys._TEXT_BYTES
    rows = by_id(
        remove(documents(spark, [PASSAGE, f"{long_text} {PASSAGE}", long_text[-699:]]))
    )
    assert [rows[n]["kept_text"].strip() for n in range(3)] == [PASSAGE, long_text, ""]


@parametrize_dedup_methods
def test_empty_table(spark, remove):
    assert remove(documents(spark, [])).collect() == []


@settings(deadline=None)
@given(
    st.lists(st.tuples(st.integers(0, 3), st.text("ab\x00é", max_size=8)), max_size=6),
    st.integers(1, 3),
)
def test_longest_previous_factors_match_brute_force(fragments, min_length):
    texts = Texts.of(pa.array([text for _, text in fragments], pa.string()))
    rows, positions = arrays.enumerate_runs(np.diff(texts.offsets))
    starts = texts.offsets[rows] + positions
    order, lcp = suffix_arrays.suffix_array(
        texts.data, starts, texts.offsets[rows + 1] - starts
    )
    suffixes = [
        (fragments[rows[i]][0], fragments[rows[i]][1].encode()[positions[i] :])
        for i in order
    ]
    match_lengths = [
        max(
            (
                len(os.path.commonprefix([suffix, other]))
                for other_id, other in suffixes
                if other_id < doc_id
            ),
            default=0,
        )
        for doc_id, suffix in suffixes
    ]
    factors = suffix_arrays.longest_previous_factors(
        np.array([doc_id for doc_id, _ in suffixes]), lcp, min_length
    )
    assert factors.tolist() == [
        length if length >= min_length else 0 for length in match_lengths
    ]
