"""Exact substring deduplication across documents, using longest-previous-factor (LPF) arrays.

Building one suffix array for a whole corpus would take many times the corpus size. However, two suffixes can
only share a `min_length`-byte prefix if they have the same anchor (minimizer): the minimum hash over the short
n-grams of that prefix. The suffix array can therefore be partitioned by anchor without losing matches:

1. Count anchors across the cluster. A suffix whose anchor occurs in no other document cannot match.
2. Shuffle suffixes to their anchor's bucket. Adjacent suffixes usually share an anchor and go as one text fragment.
3. Sort the suffixes in each bucket and derive the matches from the LPF array.

Hashes are only used for partitioning. Matches are always found by comparing bytes.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, octet_length

from nichemap.functions.columns import unique_column_name
from nichemap.llm import arrays, fragments, records, suffix_arrays
from nichemap.llm.fragments import LOCATION_DTYPE
from nichemap.llm.frames import (
    INTERVALS_TYPE,
    bucket_count,
    select_id_and_text,
    to_utf8_bytes,
    with_computed_columns,
)
from nichemap.llm.records import Parcel, Router, WaveFilter
from nichemap.llm.scratch import Scratch, store
from nichemap.llm.shared_keys import DOC_KEY_DTYPE, is_shared, find_shared_keys
from nichemap.llm.texts import Texts

# Fragments are deduplicated in batches of this size before the shuffle, and again as they stream into a bucket.
_FRAGMENTS_AT_ONCE = 2**17

# Limit the fan-out so that a batch is split into rows of at least 64 fragments.
_MAX_FAN_OUT = _FRAGMENTS_AT_ONCE // 64


def remove_repeated_bytes(
    docs: DataFrame,
    min_length: int = 50,
    id_column: str = "doc_id",
    text: str = "text",
    fragments_per_bucket: int = 20_000,
) -> DataFrame:
    """Remove every byte covered by a `min_length`-byte substring that also occurs in a document with a lower id.

    Matches are computed on the original input and never span documents, so the first occurrence is kept.

    Adds the following columns, replacing any with the same names:
    `n_bytes`, `n_removed`, `removed` (maximal half-open intervals of UTF-8 bytes), `kept_bytes` (the remaining
    bytes) and `kept_text` (the remaining text, excluding characters that were only partially removed).

    All rows are returned. Null text is treated as empty, and text shorter than `min_length` is unchanged.
    Duplicates within a document or between rows with the same id are kept. Rows with a null id are excluded from
    matching. A task needs memory of about 40 times the size of a text. Empty input produces empty output.
    `fragments_per_bucket` controls the task size and does not affect the result.
    """
    if min_length < 1:
        raise ValueError("A match has at least one byte")
    texts = select_id_and_text(docs, id_column, text)
    join_key = unique_column_name(docs, "holder")
    matches_column = unique_column_name(docs, "matches")
    matches = _find_matches(texts, min_length, fragments_per_bucket).toDF(
        join_key, matches_column
    )
    return with_computed_columns(
        docs.join(matches, col(id_column) == col(join_key), "left"),
        f"n_bytes long, n_removed long, removed {INTERVALS_TYPE}, kept_bytes binary, kept_text string",
        _remove_matches,
        to_utf8_bytes(text),
        F.hash(to_utf8_bytes(text)),
        col(matches_column),
    ).drop(join_key, matches_column)


def _find_matches(
    texts: DataFrame, min_length: int, fragments_per_bucket: int
) -> DataFrame:
    """Return one row per `id` that has matches, with the match locations packed in `records`."""
    with Scratch(texts.sparkSession, "suffixes") as scratch:
        # An anchor that would fill a quarter of a bucket is always treated as a hot key.
        key_extractor = partial(_anchor_keys, min_length=min_length)
        hot_key_threshold = fragments_per_bucket // 4
        anchors = scratch.store(
            find_shared_keys(
                texts,
                key_extractor,
                scratch,
                include_first=True,
                crowd=hot_key_threshold,
            )
        )
        num_buckets = bucket_count(
            anchors,
            octet_length("records") / DOC_KEY_DTYPE.itemsize,
            fragments_per_bucket,
        )
        lane_buckets = -(-_FRAGMENTS_AT_ONCE // fragments_per_bucket)
        fragment_router = Router.of(
            LOCATION_DTYPE,
            num_buckets,
            _MAX_FAN_OUT,
            with_texts=True,
            lane_buckets=lane_buckets,
        )
        # A location takes far less memory than a fragment's sorted suffixes, so locations need fewer buckets.
        match_router = Router.of(
            LOCATION_DTYPE, -(-num_buckets // 4), max(_MAX_FAN_OUT // 4, 2)
        )

        # Sort deterministically so that a retried task deduplicates the same fragments as the failed attempt.
        candidates = (
            texts.join(anchors, "id")
            .withColumn("variant", F.hash("text"))
            .sortWithinPartitions("id", "variant")
        )

        def process_bucket(parcels: Iterator[Parcel]) -> Iterator[pa.RecordBatch]:
            return map(match_router.addressed, _match_bucket(parcels, min_length))

        def process_wave(wave_filter: WaveFilter) -> DataFrame:
            packed = candidates.mapInArrow(
                lambda batches: map(
                    fragment_router.pack,
                    _partition_fragments(batches, min_length, wave_filter),
                ),
                records.PACKED_SCHEMA,
            )
            return fragment_router.gather(packed, process_bucket, records.PACKED_SCHEMA)

        return store(
            match_router.deliver(fragment_router.in_waves(process_wave, scratch.store)),
            "matches",
        )


def _anchor_runs(texts: Texts, min_length: int) -> tuple[np.ndarray, ...]:
    """Return the row, start offset, length and anchor of each run of consecutive suffixes with the same anchor."""
    ngram_size = (min_length + 1) // 2
    anchors = arrays.rolling_hashes(texts.data, ngram_size)
    covered = ngram_size
    while covered < min_length:
        step = min(covered - ngram_size + 1, min_length - covered)
        anchors = np.minimum(anchors[:-step], anchors[step:])
        covered = covered + step

    start_limits = np.maximum(texts.offsets[1:] - min_length + 1, texts.offsets[:-1])
    bounds = np.zeros(len(texts.data) + 1, bool)
    bounds[1 : max(len(anchors), 1)] = anchors[1:] != anchors[:-1]
    bounds[texts.offsets] = bounds[start_limits] = True
    bounds = np.flatnonzero(bounds)
    rows = np.repeat(
        np.arange(len(texts)), np.diff(np.searchsorted(bounds, texts.offsets))
    )
    runs = np.flatnonzero(bounds[:-1] < start_limits[rows])
    return (
        rows[runs],
        bounds[runs],
        bounds[runs + 1] - bounds[runs],
        anchors[bounds[runs]],
    )


def _anchor_keys(
    texts: Texts, min_length: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    rows, _, _, anchors = _anchor_runs(texts, min_length)
    keys = arrays.mix64(anchors)
    return rows, keys, keys


def _extract_shared_fragments(
    batches: Iterator[pa.RecordBatch], min_length: int, wave_filter: WaveFilter
) -> Iterator[tuple[Parcel, np.ndarray]]:
    """Yield fragments with shared anchors, each covering at most `min_length` suffixes, and their hot-key mask."""
    buffer, hot_masks = [], []
    for batch in batches:
        for block, texts in Texts.of(batch["text"]).blocks():
            rows, starts, counts, anchors = _anchor_runs(texts, min_length)
            keys = arrays.mix64(anchors)
            shared_mask = is_shared(batch["records"][block], rows, keys) & wave_filter(
                keys
            )
            runs, chunk_indices = arrays.enumerate_runs(
                -(-counts // min_length) * shared_mask
            )
            fragment_starts = starts[runs] + chunk_indices * min_length
            fragment_ends = (
                np.minimum(fragment_starts + min_length, (starts + counts)[runs])
                + min_length
                - 1
            )
            doc_locations = np.zeros(len(texts), LOCATION_DTYPE)
            doc_locations["id"], doc_locations["variant"] = (
                batch["id"][block],
                batch["variant"][block],
            )
            buffer.append(
                fragments.cut(
                    doc_locations,
                    texts,
                    rows[runs],
                    fragment_starts,
                    fragment_ends,
                    keys[runs],
                )
            )
            hot_masks.append(
                is_shared(batch["records"][block], rows[runs], keys[runs], crowded=True)
            )
            if sum(map(len, buffer)) > _FRAGMENTS_AT_ONCE:
                yield Parcel.concat(buffer), np.concatenate(hot_masks)
                buffer, hot_masks = [], []
    if buffer:
        yield Parcel.concat(buffer), np.concatenate(hot_masks)


def _partition_fragments(
    batches: Iterator[pa.RecordBatch], min_length: int, wave_filter: WaveFilter
) -> Iterator[Parcel]:
    """Yield the fragments to shuffle, along with the locations of matches already resolved map-side.

    A common phrase causes skew by giving the same anchor to otherwise different suffixes. Fragments with such a
    hot anchor are split into suffixes, and each is partitioned by a hash of its first `min_length` bytes instead.
    """
    for parcel, is_hot in _extract_shared_fragments(batches, min_length, wave_filter):
        regular, duplicates = fragments.split_duplicates(parcel.where(~is_hot))
        hot, hot_duplicates = fragments.split_duplicates(parcel.where(is_hot))
        suffixes, suffix_duplicates = fragments.split_duplicates(
            _split_into_suffixes(hot, min_length)
        )
        yield Parcel.concat(
            [
                regular,
                suffixes,
                *map(
                    fragments.settled, (duplicates, hot_duplicates, suffix_duplicates)
                ),
            ]
        )


def _split_into_suffixes(crowd: Parcel, min_length: int) -> Parcel:
    texts = Texts.of(crowd.texts)
    rows, positions = arrays.enumerate_runs(np.diff(texts.offsets) - min_length + 1)
    starts = texts.offsets[rows] + positions
    bucket_hashes = arrays.mix64(arrays.rolling_hashes(texts.data, min_length)[starts])
    return fragments.cut(
        crowd.records, texts, rows, starts, starts + min_length, bucket_hashes
    )


def _match_bucket(parcels: Iterator[Parcel], min_length: int) -> Iterator[np.ndarray]:
    """Yield the locations in a bucket's fragments that match text from a document with a lower id."""
    buffer, resolved, num_received = [], [], 0
    for parcel in parcels:
        is_unresolved = np.diff(Texts.of(parcel.texts).offsets) > 0
        buffer.append(parcel.where(is_unresolved))
        resolved.append(parcel.records.compress(~is_unresolved))
        if (num_received := num_received + len(parcel)) > _FRAGMENTS_AT_ONCE:
            deduplicated, duplicates = fragments.split_duplicates(Parcel.concat(buffer))
            yield records.concat([*resolved, duplicates])
            buffer = [deduplicated]
            resolved = []
            num_received = 0

    # Deduplicate fragments, keeping the lowest id, so that their suffixes are only sorted once.
    bucket = Parcel.concat(buffer)
    texts, min_ids, text_indices = fragments.distinct(bucket)
    is_duplicate = bucket.records["id"] > min_ids[text_indices]
    rows, starts, ends = _find_earlier_matches(texts, min_ids, min_length)
    offsets = np.searchsorted(rows, np.arange(len(texts) + 1))
    fragment_indices, positions = arrays.enumerate_runs(
        np.diff(offsets)[text_indices] * ~is_duplicate
    )
    match_indices = offsets[text_indices[fragment_indices]] + positions
    matches = fragments.moved(
        bucket.records.take(fragment_indices),
        (starts - texts.offsets[rows])[match_indices],
        (ends - starts)[match_indices],
    )
    yield records.concat([*resolved, bucket.records.compress(is_duplicate), matches])


def _find_earlier_matches(
    texts: Texts, ids: np.ndarray, min_length: int
) -> tuple[np.ndarray, ...]:
    """Return the intervals covered by longest previous factors, using document ids as suffix positions."""
    rows, suffix_offsets = arrays.enumerate_runs(
        np.diff(texts.offsets) - min_length + 1
    )
    starts = texts.offsets[rows] + suffix_offsets
    order, lcp = suffix_arrays.suffix_array(
        texts.data, starts, texts.offsets[rows + 1] - starts
    )
    lpf = np.empty(len(order), np.int64)
    lpf[order] = suffix_arrays.longest_previous_factors(
        ids[rows[order]], lcp, min_length
    )
    matched = np.flatnonzero(lpf)
    return arrays.merge_intervals(
        rows[matched], starts[matched], starts[matched] + lpf[matched]
    )


def _remove_matches(texts: Texts, variants: pa.Array, matches: pa.Array) -> list:
    rows, locations = records.unpack_record_column(matches, LOCATION_DTYPE)
    starts = texts.offsets[rows] + locations["start"]
    indices = np.flatnonzero(locations["variant"] == variants.to_numpy()[rows])
    indices = indices[np.argsort(starts[indices])]
    rows, starts, ends = arrays.merge_intervals(
        rows[indices], starts[indices], starts[indices] + locations["length"][indices]
    )
    kept_bytes = _remove_intervals(texts, starts, ends)

    aligned_starts = starts.copy()
    aligned_ends = ends.copy()
    is_continuation_byte = np.append(texts.data & 0xC0 == 0x80, False)
    for _ in range(3):
        aligned_starts -= is_continuation_byte[aligned_starts]
        aligned_ends += is_continuation_byte[aligned_ends]
    kept_text = _remove_intervals(
        texts, *arrays.merge_intervals(rows, aligned_starts, aligned_ends)[1:]
    )

    removed_counts = np.bincount(rows, ends - starts, len(texts)).astype(np.int64)
    intervals = arrays.to_interval_array(texts.offsets, rows, starts, ends)
    return [np.diff(texts.offsets), removed_counts, intervals, kept_bytes, kept_text]


def _remove_intervals(
    texts: Texts, starts: np.ndarray, ends: np.ndarray
) -> pa.BinaryArray:
    """Remove the given byte intervals from the texts. The intervals must be sorted and disjoint."""
    segment_lengths = np.diff(
        np.stack([starts, ends], axis=1).ravel(), prepend=0, append=len(texts.data)
    )
    keep_mask = np.repeat(np.arange(len(segment_lengths)) % 2 == 0, segment_lengths)
    removed_before = arrays.counts_to_offsets(ends - starts)[
        np.searchsorted(starts, texts.offsets)
    ]
    return arrays.to_binary_array(texts.offsets - removed_before, texts.data[keep_mask])
