"""Suffix, longest-common-prefix (LCP) and longest-previous-factor (LPF) arrays over short UTF-8 fragments."""

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from nichemap.llm.arrays import stable_argsort

# This byte never occurs in UTF-8, so it is a safe sentinel that stops matches from crossing fragment boundaries.
_END_MARKER = 0xFF


def to_padded_rows(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Return byte ranges as matrix rows, each right-padded with at least one end marker."""
    width = int(lengths.max(initial=7)) + 1
    rows = sliding_window_view(
        np.concatenate([data, np.zeros(width, np.uint8)]), width
    )[starts]
    rows |= np.triu(np.full((width, width), _END_MARKER, np.uint8)).take(
        lengths, axis=0
    )
    return rows


def unpad_rows(rows: np.ndarray) -> np.ndarray:
    """Strip the padding and flatten the rows into one byte array."""
    return rows[rows != _END_MARKER]


def suffix_array(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytewise sort order of the suffixes and each one's LCP length with its predecessor in that order."""
    suffixes = to_padded_rows(data, starts, lengths)
    # Presort by the first eight bytes as an integer, which leaves little work for the slower string sort.
    presorted = stable_argsort(suffixes[:, :8].view(">u8")[:, 0].astype(np.uint64))
    order = presorted[
        np.argsort(
            suffixes.take(presorted, axis=0).view(f"S{suffixes.shape[1]}")[:, 0],
            kind="stable",
        )
    ]
    suffixes = suffixes.take(order, axis=0)
    mismatches = suffixes[1:] != suffixes[:-1]
    mismatches[:, -1] = True
    lcp = np.zeros(len(order), np.int64)
    lcp[1:] = np.minimum(mismatches.argmax(axis=1), lengths[order[1:]])
    return order, lcp


def longest_previous_factors(
    positions: np.ndarray, lcp: np.ndarray, min_length: int = 1
) -> np.ndarray:
    """For each sorted suffix, return the length of the longest prefix shared with a suffix at a smaller position.

    The LCP never grows with distance in sort order, so the best match is with the previous or next smaller
    position (Crochemore and Ilie, 2008). Factors shorter than `min_length` are returned as 0.
    """
    left_lengths = _match_with_previous_smaller(positions, lcp, min_length)
    right_lengths = _match_with_previous_smaller(
        positions[::-1], np.roll(lcp[::-1], 1), min_length
    )
    return np.maximum(left_lengths, right_lengths[::-1])


def _match_with_previous_smaller(
    positions: np.ndarray, lcp: np.ndarray, min_length: int
) -> np.ndarray:
    """Compute each suffix's LCP with the nearest preceding one at a smaller position, by vectorised pointer jumping."""
    pointers = np.arange(len(positions)) - 1
    lengths = lcp.copy()
    active = np.flatnonzero(lengths >= min_length)
    while len(active := active[positions[pointers[active]] >= positions[active]]):
        skipped = pointers[active]
        lengths[active], pointers[active] = (
            np.minimum(lengths[active], lengths[skipped]),
            pointers[skipped],
        )
        active = active[lengths[active] >= min_length]
    return np.where(lengths >= min_length, lengths, 0)
