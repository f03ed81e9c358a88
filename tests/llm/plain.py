"""Brute-force reference implementations of the operators in pure Python."""

import math
import re
from collections import Counter, defaultdict
from itertools import combinations, groupby

from nichemap.llm.minhash import Similarity


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0d]+", text or "")


def compute_duplicate_masks(sequences: list, width: int) -> list[list[bool]]:
    seen, masks = set(), []
    for sequence in sequences:
        windows = [
            sequence[start : start + width]
            for start in range(len(sequence) - width + 1)
        ]
        masks.append([False] * len(sequence))
        for start, window in enumerate(windows):
            if window in seen:
                masks[-1][start : start + width] = [True] * width
        seen.update(windows)
    return masks


def mask_to_intervals(mask: list[bool]) -> list[dict]:
    runs = [
        list(run)
        for is_masked, run in groupby(range(len(mask)), mask.__getitem__)
        if is_masked
    ]
    return [{"start": run[0], "end": run[-1] + 1} for run in runs]


def compute_text_metrics(text: str) -> dict:
    words = split_words(text)
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0d]", line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": len(re.findall(r"[#*$%&|<>]", text)),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated),
        "base_failed": len(words) < 50 or 100 * len(repeated) > 50 * len(words),
    }


def all_links(texts: list, similarity: Similarity) -> list[tuple[int, int, float]]:
    tokenized = [split_words(text) for text in texts]
    width = similarity.words
    shingles = {
        doc_id: {
            tuple(words[start : start + width])
            for start in range(max(len(words) - width, 0) + 1)
        }
        for doc_id, words in enumerate(tokenized)
        if words
    }
    overlaps = (
        (a, b, len(shingles[a] & shingles[b])) for a, b in combinations(shingles, 2)
    )
    pairs = (
        (a, b, overlap / (len(shingles[a]) + len(shingles[b]) - overlap))
        for a, b, overlap in overlaps
    )
    return [pair for pair in pairs if pair[2] >= similarity.threshold]


def find_connected_components(num_nodes: int, edges: list[tuple]) -> list[int]:
    roots = list(range(num_nodes))
    for a, b, *_ in edges:
        low, high = sorted((roots[a], roots[b]))
        roots = (
            [low if root == high else root for root in roots] if low != high else roots
        )
    return roots


def validate_and_count_sequences(
    placements: list[tuple[int, int, int]], capacity: int
) -> int:
    """Assert that (sequence, offset, length) placements are contiguous and fit `capacity`; return the sequence count."""
    sequence_lengths = defaultdict(int)
    for sequence, offset, length in sorted(placements):
        assert offset == sequence_lengths[sequence]
        sequence_lengths[sequence] += length
    assert max(sequence_lengths.values(), default=0) <= capacity and list(
        sequence_lengths
    ) == list(range(len(sequence_lengths)))
    return len(sequence_lengths)


def reference_targets(
    sizes: dict, weights: dict, word_budget: float, max_epochs: int = 3
) -> dict:
    targets, uncapped = {}, dict(weights)
    while uncapped:
        scale = (word_budget - sum(targets.values())) / sum(uncapped.values())
        over_cap = [
            source
            for source, weight in uncapped.items()
            if weight * scale > max_epochs * sizes[source]
        ]
        if not over_cap:
            return targets | {
                source: weight * scale for source, weight in uncapped.items()
            }
        for source in over_cap:
            targets[source] = max_epochs * sizes[source]
            del uncapped[source]
    return targets


def estimate_posterior_rates(
    outcomes: list[tuple[str, bool | None]], prior_fn=None
) -> dict[str, tuple[float, float]]:
    """Return each group's posterior rate and lower bound, fitting the beta prior's strength by the method of moments."""
    observed = [(group, failed) for group, failed in outcomes if failed is not None]
    trials = Counter(group for group, _ in observed)
    failures = Counter(group for group, failed in observed if failed)
    pooled = sum(failures[group] / (n + 1) for group, n in trials.items()) / sum(
        n / (n + 1) for n in trials.values()
    )
    means = {group: prior_fn(group) if prior_fn else pooled for group, _ in outcomes}

    informative = [
        (n, failures[group], means[group])
        for group, n in trials.items()
        if n > 1 and 0 < means[group] < 1
    ]
    excess_var = sum(
        ((failed - n * mean) ** 2 / (n * mean * (1 - mean)) - 1) / n
        for n, failed, mean in informative
    )
    strength = (
        min(max(sum((n - 1) / n for n, *_ in informative) / excess_var - 1, 1), 1000)
        if excess_var > 0
        else 1000
    )

    results = {}
    for group, mean in means.items():
        rate = (failures[group] + strength * mean) / (trials[group] + strength)
        # Bisect for the bound: 1.645 standard deviations, evaluated at the bound itself, below the posterior mean.
        low, high = 0.0, rate
        for _ in range(60):
            bound = (low + high) / 2
            too_low = rate - bound > 1.645 * math.sqrt(
                bound * (1 - bound) / (trials[group] + strength + 1)
            )
            low, high = (bound, high) if too_low else (low, bound)
        results[group] = rate, low
    return results
