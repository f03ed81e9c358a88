"""Word shingling, MinHash signatures and signature-based pruning of candidate pairs."""

from dataclasses import dataclass
from itertools import accumulate
from math import comb

import numpy as np

from nichemap.llm import arrays
from nichemap.llm.texts import Texts

# Number of 16-bit values per signature, and number of values compared in each pruning step.
SIGNATURE_VALUES = 128
_VALUES_PER_STEP = 16


@dataclass(frozen=True)
class Similarity:
    """Settings for linking texts whose sets of `words`-word shingles have Jaccard similarity >= `threshold`.

    `tolerance` bounds the probability that a pair at the threshold matches on no band. It is also the pruning
    cutoff: a pair is dropped without verification if its posterior probability of reaching the threshold is lower.
    """

    words: int = 5
    threshold: float = 0.8
    tolerance: float = 1e-6

    def __post_init__(self) -> None:
        if self.words < 1 or not 0 < self.threshold <= 1 or not 0 < self.tolerance < 1:
            raise ValueError(
                "A shingle has at least one word; threshold and tolerance lie between 0 and 1"
            )
        if (1 - self.threshold) ** SIGNATURE_VALUES > self.tolerance:
            raise ValueError(
                "Signatures are too short to find pairs of so low a similarity within this tolerance"
            )

    @property
    def band_values(self) -> int:
        """The largest supported number of values per band that keeps the false negative rate within `tolerance`."""
        false_negative_rates = {
            size: (1 - self.threshold**size) ** (SIGNATURE_VALUES // size)
            for size in (1, 2, 4)
        }
        return max(
            size
            for size, rate in false_negative_rates.items()
            if rate <= self.tolerance
        )

    def fewest_matches(self, num_compared: int) -> int:
        """Return the minimum number of matches out of `num_compared` values for a pair to remain a candidate.

        Under a uniform prior, m matches give the posterior Beta(m + 1, num_compared - m + 1). Its mass above the
        threshold t equals the probability of at most m successes in num_compared + 1 trials of probability t.
        """
        trials, t = num_compared + 1, self.threshold
        posteriors = accumulate(
            comb(trials, m) * t**m * (1 - t) ** (trials - m)
            for m in range(num_compared)
        )
        return sum(posterior < self.tolerance for posterior in posteriors)


def hash_shingles(texts: Texts, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return per-text offsets and 64-bit shingle hashes. Non-blank texts under `width` words form one shingle."""
    words = texts.words()
    word_counts = words.counts()
    padding = np.maximum(width - word_counts, 0) * (word_counts > 0)
    hashes = np.insert(words.hashes(), np.repeat(words.offsets[1:], padding), 0)
    shingle_counts = np.maximum(word_counts + padding - width + 1, 0)
    text_indices, positions = arrays.enumerate_runs(shingle_counts)
    starts = arrays.counts_to_offsets(word_counts + padding)[text_indices] + positions
    return arrays.counts_to_offsets(shingle_counts), arrays.mix64(
        arrays.rolling_hashes(hashes, width)[starts]
    )


def compute_signatures(offsets: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Return one signature per text, with a 16-bit MinHash per permutation. Texts without shingles get all zeros."""
    seeds = (
        arrays.mix64(np.arange(1, 2 * SIGNATURE_VALUES + 1))
        .astype(np.uint32)
        .reshape(-1, 2)
        | 1
    )
    non_empty_rows = np.flatnonzero(np.diff(offsets))
    starts = offsets[non_empty_rows]
    values = hashes.astype(np.uint32)
    min_hashes = np.empty((SIGNATURE_VALUES, len(non_empty_rows)), np.uint32)
    permuted = np.empty_like(values)
    for (factor, shift), row in zip(seeds, min_hashes):
        np.multiply(values, factor, out=permuted)
        permuted += shift
        np.minimum.reduceat(permuted, starts, out=row)
    signatures = np.zeros((len(offsets) - 1, SIGNATURE_VALUES), np.uint16)
    signatures[non_empty_rows] = arrays.mix64(min_hashes.T)
    return signatures


def filter_by_first_matching_band(
    band: np.ndarray,
    signatures: np.ndarray,
    left: np.ndarray,
    right: np.ndarray,
    similarity: Similarity,
) -> tuple[np.ndarray, np.ndarray]:
    """Keep pairs whose first matching band is `band[left]`, so that each pair is processed in only one bucket."""
    bands = signatures.view(f"u{2 * similarity.band_values}").T.copy()
    for earlier_band in range(band[left].max(initial=0)):
        is_unseen = (band[left] <= earlier_band) | (
            bands[earlier_band, left] != bands[earlier_band, right]
        )
        left, right = left[is_unseen], right[is_unseen]
    is_match = bands[band[left], left] == bands[band[left], right]
    return left[is_match], right[is_match]


def prune_candidate_pairs(
    signatures: np.ndarray, left: np.ndarray, right: np.ndarray, similarity: Similarity
) -> tuple[np.ndarray, ...]:
    """Compare signatures incrementally, dropping each pair as soon as it is unlikely to reach the threshold.

    Implements BayesLSH-Lite (Satuluri and Parthasarathy, 2012). Most false positives are pruned in the first steps.
    """
    match_counts = np.zeros(len(left), np.uint8)
    for num_compared in range(_VALUES_PER_STEP, SIGNATURE_VALUES + 1, _VALUES_PER_STEP):
        chunk = signatures[:, num_compared - _VALUES_PER_STEP : num_compared].copy()
        match_counts += (chunk.take(left, axis=0) == chunk.take(right, axis=0)).sum(
            axis=1, dtype=np.uint8
        )
        is_candidate = match_counts >= similarity.fewest_matches(num_compared)
        left = left[is_candidate]
        right = right[is_candidate]
        match_counts = match_counts[is_candidate]
    return left, right
