"""Plan sequence packing from a histogram of chunk lengths, using bin packing with linear grouping.

Implements the scheme of Fernandez de la Vega and Lueker (1981). It operates on runs of identical sequences rather
than individual chunks, so runtime and plan size depend on the sequence capacity and not on the corpus size.
"""

from bisect import bisect_left, bisect_right, insort
from collections import Counter
from collections.abc import Mapping
from itertools import accumulate
from typing import NamedTuple

from nichemap.llm.configurations import solve_configuration_lp

# A chunk is small if at least this many fit in a sequence. Best fit packs small chunks with almost no waste.
_SMALL_PER_SEQUENCE = 4


class Slots(NamedTuple):
    """Slots for `count` equal-length chunks in consecutive sequences, `per_sequence` in each, starting at `offset`."""

    length: int
    count: int
    first_sequence: int
    per_sequence: int
    offset: int


class _SequenceRun(NamedTuple):
    """Consecutive sequences with the same remaining capacity."""

    room: int
    first: int
    count: int


def plan_packing(
    counts: Mapping[int, int], capacity: int, num_groups: int
) -> list[Slots]:
    """Allocate slots for exactly `counts[length]` chunks of each length, in sequences numbered from 0.

    1. Split the large chunks into `num_groups` equal-sized groups and round lengths up to each group's maximum.
    2. Solve a linear program for the fewest configurations that cover the rounded sizes.
    3. Replace the rounded sizes with actual chunks.
    4. Pack the small chunks, and those left over from fractional configurations, with best-fit decreasing.

    A run ends only when a length or a configuration is exhausted, so there are O(capacity) runs, each with
    O(sqrt(capacity)) slots: a few thousand in total for a capacity of 2048.
    """
    if any(not 0 < length <= capacity for length in counts):
        raise ValueError(f"A piece has 1 to {capacity} tokens")
    large_counts = {
        length: count
        for length, count in counts.items()
        if capacity // _SMALL_PER_SEQUENCE < length < capacity
    }
    packing = _PackingState(counts, capacity)
    for sizes, copies in sorted(
        solve_configuration_lp(round_up_lengths(large_counts, num_groups), capacity),
        reverse=True,
    ):
        packing.substitute(sizes, copies)
    packing.best_fit_rest()
    return packing.slots


def round_up_lengths(counts: Mapping[int, int], num_groups: int) -> Counter:
    """Return the chunk count for each rounded size, longest first. Groups with the same rounded size are merged."""
    lengths = sorted(counts, reverse=True)
    cumulative_counts = list(accumulate(counts[length] for length in lengths))
    total = sum(counts.values())
    group_size = max(-(-total // num_groups), 1)
    rounded_counts = Counter()
    for start in range(0, total, group_size):
        rounded_counts[lengths[bisect_right(cumulative_counts, start)]] += min(
            group_size, total - start
        )
    return rounded_counts


class _PackingState:
    """Tracks unassigned chunks, allocated slots, and sequence runs sorted by remaining capacity."""

    def __init__(self, counts: Mapping[int, int], capacity: int):
        self.slots: list[Slots] = []
        self._waiting = +Counter(counts)
        self._lengths = sorted(self._waiting)
        self._capacity = capacity
        self._runs: list[_SequenceRun] = []
        self._sequences = 0

    def substitute(self, sizes: list[int], copies: int) -> None:
        """Open sequences for a configuration and replace its rounded sizes with actual chunks.

        Each slot takes the longest chunk that leaves enough space for the later slots. Slack from rounding is
        carried forward instead of wasted, which makes the unassigned chunks easier to fit in the remaining slots.
        If the leftover space can hold another large chunk, it becomes an extra slot.
        """
        while copies:
            selected, free_space = Counter(), self._capacity - sum(sizes)
            for size in sizes + [0] * (_SMALL_PER_SEQUENCE - 1 - len(sizes)):
                free_space += size
                if free_space <= self._capacity // _SMALL_PER_SEQUENCE:
                    break
                candidates = (
                    self._lengths[i]
                    for i in reversed(range(bisect_right(self._lengths, free_space)))
                )
                if length := next(
                    (
                        length
                        for length in candidates
                        if self._waiting[length] > selected[length]
                    ),
                    0,
                ):
                    selected[length] += 1
                    free_space -= length
            if not selected:
                return
            run = self._open(
                min(
                    copies,
                    *(
                        self._waiting[length] // per_sequence
                        for length, per_sequence in selected.items()
                    ),
                )
            )
            for length, per_sequence in selected.items():
                run, _ = self._place(run, length, run.count, per_sequence)
            self._keep(run)
            copies -= run.count

    def best_fit_rest(self) -> None:
        """Pack the remaining chunks with best-fit decreasing, opening new sequences when none has enough space."""
        while self._lengths:
            length = self._lengths[-1]
            count = self._waiting[length]
            best_fit_index = bisect_left(self._runs, (length,))
            if best_fit_index < len(self._runs):
                run = self._runs.pop(best_fit_index)
            else:
                run = self._open(-(-count // (self._capacity // length)))
            per_sequence = min(run.room // length, count)
            self._keep(
                *self._place(
                    run, length, min(run.count, count // per_sequence), per_sequence
                )
            )

    def _open(self, count: int) -> _SequenceRun:
        self._sequences += count
        return _SequenceRun(self._capacity, self._sequences - count, count)

    def _place(
        self, run: _SequenceRun, length: int, num_sequences: int, per_sequence: int
    ) -> tuple[_SequenceRun, _SequenceRun]:
        """Add `per_sequence` chunks to a run's first `num_sequences`. Return those sequences and the rest of the run."""
        self.slots.append(
            Slots(
                length,
                num_sequences * per_sequence,
                run.first,
                per_sequence,
                self._capacity - run.room,
            )
        )
        self._waiting[length] -= num_sequences * per_sequence
        if not self._waiting[length]:
            self._lengths.remove(length)
        remainder = _SequenceRun(
            run.room, run.first + num_sequences, run.count - num_sequences
        )
        return (
            _SequenceRun(run.room - length * per_sequence, run.first, num_sequences),
            remainder,
        )

    def _keep(self, *runs: _SequenceRun) -> None:
        for run in runs:
            if run.room and run.count:
                insort(self._runs, run)
