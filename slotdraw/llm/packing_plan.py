"""Build a sequence packing plan using only the histogram of piece lengths.

Implements the non-negative least squares histogram packing of Krell et al., "Efficient Sequence Packing without
Cross-contamination" (2021). Runtime and plan size depend on the window size, not on the size of the corpus.
"""

from __future__ import annotations

from bisect import insort
from collections import Counter, defaultdict, deque
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np

# Keeps the normal equations solvable when the selected combinations are linearly dependent.
_RIDGE = 1e-9


class Placement(NamedTuple):
    """The assignment of ``count`` pieces of length ``piece_length``, starting at ``first_rank``, to sequences.

    Each piece contributes ``length`` tokens, starting at its token index ``skip``, to one sequence at position
    ``offset``. Sequence IDs are consecutive from ``first_sequence``.
    """

    piece_length: int
    first_rank: int
    count: int
    skip: int
    length: int = 0
    first_sequence: int = 0
    offset: int = 0


def find_exact_fit_combinations(histogram: np.ndarray) -> np.ndarray:
    """Return all combinations of up to three observed lengths that fill the window exactly, as zero-padded rows."""
    window = len(histogram) - 1
    is_available = np.concatenate([[True], histogram[1:] > 0])
    lengths = np.flatnonzero(is_available)
    shortest, middle = np.meshgrid(
        lengths[lengths <= window // 3], lengths[lengths <= window // 2], indexing="ij"
    )
    combinations = np.stack(
        [window - shortest - middle, middle, shortest], axis=-1
    ).reshape(-1, 3)
    return combinations[
        (np.diff(combinations) <= 0).all(axis=1) & is_available[combinations[:, 0]]
    ]


def _compute_residuals(
    combinations: np.ndarray, repeats: np.ndarray, histogram: np.ndarray
) -> np.ndarray:
    """Return the unassigned piece count per length, negative where ``repeats`` requires more pieces than exist."""
    residuals = histogram - np.bincount(
        combinations.ravel(), np.repeat(repeats, 3), len(histogram)
    )
    residuals[0] = 0
    return residuals


def _fit_positive_least_squares(
    combinations: np.ndarray, repeats: np.ndarray, histogram: np.ndarray, bold: bool
) -> np.ndarray:
    """Solve least squares from the feasible point ``repeats``, dropping combinations with negative coefficients.

    If ``bold`` is set, they are all dropped at once. Otherwise one is dropped at a time, which guarantees improvement.
    """
    usage_matrix = np.zeros((len(combinations), len(histogram)), np.float32)
    np.add.at(
        usage_matrix,
        (np.arange(len(combinations))[:, None], combinations),
        combinations > 0,
    )
    gram = usage_matrix @ usage_matrix.T + _RIDGE * np.eye(len(usage_matrix))
    target = usage_matrix @ histogram
    is_active = np.ones(len(usage_matrix), bool)
    while True:
        solution = np.zeros(len(usage_matrix))
        solution[is_active] = np.linalg.solve(
            gram[is_active][:, is_active], target[is_active]
        )
        if not len(negative_indices := np.flatnonzero(solution < 0)):
            return solution
        if not bold:
            step_sizes = repeats[negative_indices] / (
                repeats[negative_indices] - solution[negative_indices]
            )
            repeats = repeats + step_sizes.min() * (solution - repeats)
            negative_indices = negative_indices[step_sizes.argmin()]
        is_active[negative_indices] = False


def _select_disjoint_by_gain(
    combinations: np.ndarray, gains: np.ndarray, limit: int
) -> list[int]:
    """Return the indices of up to ``limit`` combinations with no length in common, in descending order of gain."""
    candidates = np.flatnonzero(gains > gains.max() / 4)
    candidates = candidates[np.argsort(-gains[candidates], kind="stable")]
    selected, used_lengths = [], set()
    for index, lengths in zip(candidates.tolist(), combinations[candidates].tolist()):
        if used_lengths.isdisjoint(lengths):
            selected.append(index)
            used_lengths.update(filter(None, lengths))
    return selected[:limit]


def solve_repeat_counts(
    combinations: np.ndarray, histogram: np.ndarray, tolerance: float = 0.25
) -> np.ndarray:
    """Solve for the non-negative repeat count of each combination, minimising squared error against the histogram.

    Uses the Lawson-Hanson active-set method, adding multiple combinations per iteration while that reduces the error.
    Solutions are sparse, so rounding adds little error. Stops when no gradient exceeds ``tolerance``.
    """
    histogram = histogram.astype(float)
    repeats = np.zeros(len(combinations))
    batch_size = len(histogram)
    residuals = _compute_residuals(combinations, repeats, histogram)
    while batch_size:
        gains = np.where(repeats > 0, 0, residuals[combinations].sum(axis=1))
        if gains.max(initial=0) <= tolerance:
            break
        active = np.concatenate(
            [
                np.flatnonzero(repeats),
                _select_disjoint_by_gain(combinations, gains, batch_size),
            ]
        )
        solution = _fit_positive_least_squares(
            combinations[active], repeats[active], histogram, bold=batch_size > 1
        )
        new_residuals = _compute_residuals(combinations[active], solution, histogram)
        if new_residuals @ new_residuals < residuals @ residuals:
            repeats[active], residuals = solution, new_residuals
        else:
            batch_size = 0 if batch_size == 1 else max(1, batch_size // 4)
    return repeats


class _PackingPlan:
    """A plan under construction: the placements so far and the unassigned pieces, grouped by remaining length."""

    def __init__(self, histogram: np.ndarray):
        self.placements: list[Placement] = []
        self.lengths: list[int] = []
        self.left: Counter[int] = Counter()
        self._waiting: dict[int, deque[Placement]] = defaultdict(deque)
        self._window = len(histogram) - 1
        self._sequences = 0
        for length in np.flatnonzero(histogram).tolist():
            self._put(Placement(length, 0, int(histogram[length]), 0))

    def _put(self, pieces: Placement) -> None:
        length = pieces.piece_length - pieces.skip
        if not self.left[length]:
            insort(self.lengths, length)
        self.left[length] += pieces.count
        self._waiting[length].append(pieces)

    def _take(self, length: int, count: int) -> Iterator[Placement]:
        self.left[length] -= count
        if not self.left[length]:
            self.lengths.remove(length)
        while count:
            pieces = self._waiting[length].popleft()
            if pieces.count > count:
                remainder = pieces._replace(
                    first_rank=pieces.first_rank + count, count=pieces.count - count
                )
                self._waiting[length].appendleft(remainder)
                pieces = pieces._replace(count=count)
            count -= pieces.count
            yield pieces

    def lay_out(
        self, lengths: Sequence[int], max_sequences: float = float("inf")
    ) -> None:
        """Add up to ``max_sequences`` sequences of these lengths while pieces remain, requeuing any overflow."""
        count = min(
            max_sequences,
            *(
                self.left[length] // occurrences
                for length, occurrences in Counter(lengths).items()
            ),
        )
        offset = 0
        for length in lengths if count else ():
            sequence_id = self._sequences
            placed_length = min(length, self._window - offset)
            for pieces in self._take(length, count):
                self.placements.append(
                    pieces._replace(
                        length=placed_length, first_sequence=sequence_id, offset=offset
                    )
                )
                sequence_id += pieces.count
                if placed_length < length:
                    self._put(pieces._replace(skip=pieces.skip + placed_length))
            offset += length
        self._sequences += count

    def greedy_lengths(self, max_padding: int) -> list[int]:
        """Greedily select the longest piece lengths that fit in one sequence.

        If the padding would exceed ``max_padding``, append the shortest remaining piece, which will be split.
        """
        selected, capacity = Counter(), self._window
        for length in reversed(self.lengths):
            if length <= capacity:
                selected[length] = min(self.left[length], capacity // length)
                capacity -= length * selected[length]
        split_candidates = (
            [length for length in self.lengths if self.left[length] > selected[length]]
            if capacity > max_padding
            else []
        )
        return [*selected.elements(), *split_candidates[:1]]


def plan_packing(histogram: np.ndarray, max_padding: int) -> list[Placement]:
    """Assign the ``histogram[n]`` pieces of each length ``n`` to windows of ``len(histogram) - 1`` tokens.

    Only the last sequence may need more than ``max_padding`` padding tokens.
    """
    plan = _PackingPlan(histogram)
    combinations = find_exact_fit_combinations(histogram)
    # A tolerance below 0.1% of the mean count gains nothing, as the greedy step makes up the difference.
    tolerance = max(0.25, histogram[:-1].mean() / 1000)
    repeats = np.rint(solve_repeat_counts(combinations, histogram, tolerance)).astype(
        np.int64
    )
    for lengths, count in zip(
        combinations[repeats > 0].tolist(), repeats[repeats > 0].tolist()
    ):
        plan.lay_out([length for length in lengths if length], count)
    while plan.lengths:
        plan.lay_out(plan.greedy_lengths(max_padding))
    return plan.placements
