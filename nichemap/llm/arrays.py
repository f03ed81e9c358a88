"""Whole-array building blocks for the work inside tasks."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

ROLLING_BASE = 0x9E3779B97F4A7C13


def mix64(values: np.ndarray) -> np.ndarray:
    """A one-to-one scrambling of 64-bit integers (the finaliser of SplitMix64)."""
    mixed = values.astype(np.uint64)
    mixed ^= mixed >> 30
    mixed *= 0xBF58476D1CE4E5B9
    mixed ^= mixed >> 27
    mixed *= 0x94D049BB133111EB
    mixed ^= mixed >> 31
    return mixed


def rolling_hashes(
    values: np.ndarray, width: int, base: int = ROLLING_BASE
) -> np.ndarray:
    """The Rabin-Karp hash of every `width` consecutive values: sum(v[i] * base ** (width - i)) modulo 2 ** 64.

    The window is widened by doubling, which takes about log2(width) passes and no loop over the values.
    """
    if len(values) < width:
        return np.empty(0, np.uint64)
    single = values * np.uint64(base)
    hashes, covered = single, 1
    for bit in f"{width:b}"[1:]:
        doubled = hashes[:-covered] * np.uint64(pow(base, covered, 2**64))
        doubled += hashes[covered:]
        hashes, covered = doubled, 2 * covered
        if bit == "1":
            hashes = hashes[:-1] * np.uint64(base)
            hashes += single[covered:]
            covered += 1
    return hashes


def stable_argsort(hashes: np.ndarray) -> np.ndarray:
    """The stable argsort of 64-bit hashes.

    numpy sorts values ten times faster than it sorts indices, so the index rides in the low bits. A second
    sort, of almost sorted values, is needed only if two hashes differ in those bits alone.
    """
    low = np.uint64(2 ** len(hashes).bit_length() - 1)
    packed = hashes & ~low
    packed |= np.arange(len(hashes), dtype=np.uint64)
    packed.sort()
    packed &= low
    order = packed.view(np.int64)
    ordered = hashes[order]
    return (
        order[np.argsort(ordered, kind="stable")]
        if (ordered[1:] < ordered[:-1]).any()
        else order
    )


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Where each of consecutive runs of these lengths starts, and where the last one ends."""
    offsets = np.zeros(len(counts) + 1, np.int64)
    np.cumsum(counts, out=offsets[1:])
    return offsets


def run_offsets(*columns: np.ndarray) -> np.ndarray:
    """The offsets of the runs of consecutive rows that are equal in all columns."""
    edges = np.ones(len(columns[0]) + 1, bool)
    edges[1:-1] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return np.flatnonzero(edges)


def enumerate_runs(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each element of consecutive runs of these lengths: its run, and its place in that run."""
    runs = np.repeat(np.arange(len(counts)), counts)
    return runs, np.arange(len(runs)) - counts_to_offsets(counts)[runs]


def iter_bounded_slices(offsets: np.ndarray, size: int) -> Iterator[slice]:
    """Cut consecutive runs into slices that hold at most `size` elements, or else a single run."""
    first = 0
    while first < len(offsets) - 1:
        end = max(
            first + 1, int(np.searchsorted(offsets, offsets[first] + size, "right")) - 1
        )
        yield slice(first, end)
        first = end


def merge_intervals(
    rows: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, ...]:
    """The row, start and end of the maximal runs that half-open intervals cover.

    The intervals are sorted by start, on one axis along which the rows follow each other.
    """
    reach = np.maximum.accumulate(ends)
    edges = np.ones(len(starts) + 1, bool)
    edges[1:-1] = (starts[1:] > reach[:-1]) | (rows[1:] != rows[:-1])
    return rows[edges[:-1]], starts[edges[:-1]], reach[edges[1:]]


def to_list_array(offsets: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    """Consecutive runs of values as an Arrow list column."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def to_binary_array(offsets: np.ndarray, values: np.ndarray) -> pa.BinaryArray:
    """The bytes of consecutive runs of values as an Arrow binary column."""
    byte_offsets = pa.array(offsets * values.itemsize, pa.int32()).buffers()[1]
    data = pa.py_buffer(np.ascontiguousarray(values).view(np.uint8))
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, byte_offsets, data]
    )


def to_interval_array(
    row_offsets: np.ndarray, rows: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> pa.ListArray:
    """Sorted intervals as one list of (start, end) per row, counted from the row's own offset."""
    intervals = pa.StructArray.from_arrays(
        [starts - row_offsets[rows], ends - row_offsets[rows]], ["start", "end"]
    )
    return to_list_array(np.searchsorted(rows, np.arange(len(row_offsets))), intervals)
