"""Text columns stored as contiguous byte arrays, for vectorised processing with NumPy."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from nichemap.llm.arrays import (
    to_binary_array,
    enumerate_runs,
    mix64,
    counts_to_offsets,
    iter_bounded_slices,
)

# Sized so that arrays with one 64-bit value per word or byte of a block roughly fit in the CPU cache.
BLOCK_BYTES = 2**18

_LOW_BYTE_MASKS = np.array(
    [2 ** (8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64
)


@dataclass(frozen=True)
class Texts:
    """UTF-8 texts in a contiguous buffer. Text i is `data[offsets[i]:offsets[i + 1]]`."""

    data: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, column: pa.Array | pa.ChunkedArray) -> "Texts":
        """Create an instance from an Arrow string or binary column, treating nulls as empty."""
        column = column.cast(pa.large_binary()).fill_null(b"")
        if isinstance(column, pa.ChunkedArray):
            column = column.combine_chunks()
        if not len(column):
            return cls(np.empty(0, np.uint8), np.zeros(1, np.int64))
        _, offsets, data = column.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
        return cls(
            np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
            offsets - offsets[0],
        )

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def blocks(self, block_bytes: int = BLOCK_BYTES) -> Iterator[tuple[slice, "Texts"]]:
        """Yield (row slice, texts) blocks of about `block_bytes` bytes, without splitting any text."""
        for rows in iter_bounded_slices(self.offsets, block_bytes):
            offsets = self.offsets[rows.start : rows.stop + 1]
            yield rows, Texts(self.data[offsets[0] : offsets[-1]], offsets - offsets[0])

    def count(self, mask: np.ndarray) -> np.ndarray:
        """Count the bytes selected by `mask` in each text."""
        return np.diff(np.searchsorted(np.flatnonzero(mask), self.offsets))

    def words(self, inside: np.ndarray | None = None) -> "Words":
        """Split into words: maximal runs of bytes in the `inside` mask (default: all but space and U+0009-U+000D)."""
        if inside is None:
            inside = (self.data != 0x20) & ((self.data < 0x09) | (self.data > 0x0D))
        continues_word = np.zeros(len(inside) + 1, bool)
        continues_word[1:-1] = inside[1:] & inside[:-1]
        continues_word[self.offsets] = False
        starts = np.flatnonzero(inside & ~continues_word[:-1])
        ends = np.flatnonzero(inside & ~continues_word[1:]) + 1
        return Words(self.data, starts, ends, np.searchsorted(starts, self.offsets))


@dataclass(frozen=True)
class Words:
    """The words of consecutive texts, as byte ranges in `data`. Text i has words `offsets[i]` to `offsets[i + 1]`."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    def counts(self) -> np.ndarray:
        """Return the number of words in each text."""
        return np.diff(self.offsets)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each full word, computed in eight-byte chunks."""
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        uint64_view = np.ndarray(len(self.data) + 1, "<u8", padded, strides=(1,))
        lengths = self.ends - self.starts
        hashes = mix64(
            uint64_view[self.starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
        ) + lengths.view(np.uint64)

        long_words = np.flatnonzero(lengths > 8)
        extra_chunks = (lengths[long_words] - 1) // 8
        runs, positions = enumerate_runs(extra_chunks)
        word_indices = long_words[runs]
        byte_offsets = 8 * (positions + 1)
        chunks = (
            uint64_view[self.starts[word_indices] + byte_offsets]
            & _LOW_BYTE_MASKS[np.minimum(lengths[word_indices] - byte_offsets, 8)]
        )
        hashes[long_words] += np.add.reduceat(
            mix64(chunks + mix64(byte_offsets)), counts_to_offsets(extra_chunks)[:-1]
        )
        return mix64(hashes)

    def windows(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the row and first word index of every sliding window of `width` words within a text."""
        rows, positions = enumerate_runs(np.maximum(self.counts() - width + 1, 0))
        return rows, self.offsets[rows] + positions

    def take(self, indices: np.ndarray) -> pa.BinaryArray:
        """Return the bytes of the words at the given indices."""
        boundaries = np.append(
            np.stack([self.starts, self.ends], axis=1), len(self.data)
        )
        return to_binary_array(boundaries, self.data).take(2 * indices)
