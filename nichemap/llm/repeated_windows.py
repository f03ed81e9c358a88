"""Passage deduplication across documents, using Rabin-Karp hashes of sliding word windows."""

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from nichemap.functions.columns import unique_column_name
from nichemap.llm import arrays
from nichemap.llm.frames import (
    INTERVALS_TYPE,
    select_id_and_text,
    to_utf8_bytes,
    with_computed_columns,
)
from nichemap.llm.scratch import Scratch, store
from nichemap.llm.shared_keys import is_shared, find_shared_keys
from nichemap.llm.texts import Texts

_BUCKET_BASE = 0xD6E8FEB86659FD93


def remove_repeated_windows(
    docs: DataFrame, window: int = 13, id_column: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Remove every word covered by a sequence of `window` words that also occurs in a document with a lower id.

    Every window is hashed, and the hashes are counted across the cluster (see `find_shared_keys`). Duplicate
    windows are identified on the original input and merged into maximal intervals per document. Words are split
    on ASCII whitespace and compared without normalisation.

    Adds the following columns, replacing any with the same names:
    `n_words`, `n_removed`, `removed` (half-open intervals of word positions) and `kept_text` (the remaining
    words, joined by single spaces).

    All rows are returned. Null text is treated as empty, and no words are removed from text shorter than a window.
    Duplicates within a document or between rows with the same id are kept. Rows with a null id are excluded from
    matching. A task needs memory of about 30 times the size of a text. Empty input produces empty output.

    Windows are considered equal if their 64-bit hashes match and a second hash assigns them to the same bucket.
    Buckets have a fixed size, so the false positive rate is about one in 10 ** 13 windows at any corpus size.
    """
    if window < 1:
        raise ValueError("A window has at least one word")
    texts = select_id_and_text(docs, id_column, text)
    join_key = unique_column_name(docs, "holder")
    hashes_column = unique_column_name(docs, "hashes")
    with Scratch(docs.sparkSession, "windows") as scratch:
        repeated = store(
            find_shared_keys(texts, partial(_window_hashes, window=window), scratch),
            "windows",
        )
    return with_computed_columns(
        docs.join(
            repeated.toDF(join_key, hashes_column),
            col(id_column) == col(join_key),
            "left",
        ),
        f"n_words long, n_removed long, removed {INTERVALS_TYPE}, kept_text string",
        partial(_remove_repeated_windows, window=window),
        to_utf8_bytes(text),
        col(hashes_column),
    ).drop(join_key, hashes_column)


def _window_hashes(
    texts: Texts, window: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    words = texts.words()
    hashes = words.hashes()
    rows, starts = words.windows(window)
    bucket_hashes = arrays.rolling_hashes(hashes, window, _BUCKET_BASE)[starts] >> 24
    return rows, arrays.rolling_hashes(hashes, window)[starts], bucket_hashes


def _remove_repeated_windows(texts: Texts, repeated: pa.Array, window: int) -> list:
    words = texts.words()
    rows, starts = words.windows(window)
    is_duplicate = is_shared(
        repeated, rows, arrays.rolling_hashes(words.hashes(), window)[starts]
    )
    rows, starts, ends = arrays.merge_intervals(
        rows[is_duplicate], starts[is_duplicate], starts[is_duplicate] + window
    )

    interval_indices, positions = arrays.enumerate_runs(ends - starts)
    kept_indices = np.delete(
        np.arange(len(words.starts)), starts[interval_indices] + positions
    )
    kept_offsets = np.searchsorted(kept_indices, words.offsets)
    return [
        words.counts(),
        words.counts() - np.diff(kept_offsets),
        arrays.to_interval_array(words.offsets, rows, starts, ends),
        pc.binary_join(
            arrays.to_list_array(kept_offsets, words.take(kept_indices)), b" "
        ),
    ]
