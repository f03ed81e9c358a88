"""Tests for the vectorized array helpers against pure Python equivalents."""

import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from nichemap.llm import arrays
from nichemap.llm.texts import Texts

HASHES = st.lists(st.one_of(st.integers(0, 9), st.integers(0, 2**64 - 1)), max_size=40)


@settings(deadline=None)
@given(HASHES)
def test_stable_argsort_matches_python_sort(values):
    hashes = np.array(values, np.uint64)
    assert arrays.stable_argsort(hashes).tolist() == sorted(
        range(len(values)), key=values.__getitem__
    )


@settings(deadline=None)
@given(HASHES, st.integers(1, 15))
def test_rolling_hashes_match_polynomial_hash(values, width):
    windows = [
        values[start : start + width] for start in range(len(values) - width + 1)
    ]
    expected = [
        sum(v * arrays.ROLLING_BASE ** (width - i) for i, v in enumerate(w)) % 2**64
        for w in windows
    ]
    assert (
        arrays.rolling_hashes(np.array(values, np.uint64), width).tolist() == expected
    )


@settings(deadline=None)
@given(st.lists(st.none() | st.text("aaaaaaab\x00é \n\t", max_size=40), max_size=8))
def test_words_match_regex_and_hash_without_collisions(texts):
    words = Texts.of(pa.array(["left out", *texts], pa.string())[1:]).words()
    expected = [
        re.findall(rb"[^\x20\x09-\x0d]+", (text or "").encode()) for text in texts
    ]
    all_words = [word for doc_words in expected for word in doc_words]
    assert words.counts().tolist() == [len(doc_words) for doc_words in expected]
    assert words.take(np.arange(len(all_words))).to_pylist() == all_words
    hashes = words.hashes().tolist()
    assert len(set(zip(all_words, hashes))) == len(set(all_words)) == len(set(hashes))
