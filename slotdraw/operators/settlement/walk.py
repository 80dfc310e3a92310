"""Core all-or-nothing settlement algorithm.

Each withdrawal's outcome depends on earlier outcomes, so the rule cannot be expressed as a window or join.
This implementation handles both integers (cents) and floats, and runs on executors.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Sequence
from itertools import pairwise

import numpy as np

Number = int | float


class Steps:
    """Columnar settlement log: one entry per draw, and one at step 0 per withdrawal that draws nothing."""

    def __init__(self, log: np.ndarray):
        self._log = log
        # ``turn`` and ``slot`` index the inputs of ``walk``. At step 0, ``slot`` is the first slot still open.
        self.slot, self.step = log.T[:2].astype(np.int64, order="C")
        self.turn = (self.step <= 1).cumsum() - 1
        self.value_before, self.owed = log.T[2:].copy(order="C")
        self.is_draw = self.step > 0
        is_covered = self.is_draw & (self.value_before >= self.owed)
        self.taken = np.where(is_covered, self.owed, self.value_before)
        with np.errstate(invalid="ignore", over="ignore"):
            self.value_after = np.where(is_covered, self.value_before - self.owed, 0)
            self.remainder = np.where(is_covered, 0, self.owed - self.value_before)
        self.goes_on = self.is_draw & ~is_covered
        self.head_after = self.slot + (self.is_draw & ~(self.value_after > 0))

    def first(self, count: int) -> Steps:
        return Steps(self._log[:count])

    def slots_after(self, opening_values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each slot's closing value and whether it was drawn on, given its opening value."""
        slots = self.slot[self.is_draw]
        remaining = self.value_after[self.is_draw]
        is_last = np.diff(slots, append=-1) != 0
        closing_values = opening_values.copy()
        was_drawn = np.zeros(len(opening_values), bool)
        closing_values[slots[is_last]], was_drawn[slots] = remaining[is_last], True
        return closing_values, was_drawn


def _max_payable_double(value: float, max_remainder: float) -> float:
    """Return the largest double ``owed`` for which ``owed - value`` rounds to at most ``max_remainder``."""
    if math.isnan(value) or max_remainder == math.inf:
        return math.inf
    if math.isinf(value):
        return value
    try:
        owed = math.fsum((value, max_remainder, math.ulp(max_remainder) / 2))
    except OverflowError:
        return sys.float_info.max
    return owed if owed - value <= max_remainder else math.nextafter(owed, -math.inf)


def compute_max_payable(values: Sequence[Number]) -> list[Number]:
    """Return, for each slot, the largest amount payable from that slot and the ones after it.

    This is the maximum running total starting at the slot, which can differ from the sum if slots are negative.
    Precomputing it allows a withdrawal to be rejected without scanning the slots.
    """
    result, payable = [], 0
    for value in reversed(values):
        max_remainder = payable if payable > 0 else 0
        payable = (
            _max_payable_double(value, max_remainder)
            if isinstance(value, float)
            else value + max_remainder
        )
        result.append(payable)
    result.reverse()
    return result


def walk(
    balances: np.ndarray,
    amounts: np.ndarray,
    slot_offsets: Sequence[int],
    amount_offsets: Sequence[int],
) -> Steps:
    """Settle ``amounts`` against the open slots' ``balances``. The offsets mark account boundaries in each array."""
    values = balances.tolist()
    requested = amounts.tolist()
    log = []
    for (head, end), (amount_start, amount_end) in zip(
        pairwise(slot_offsets), pairwise(amount_offsets)
    ):
        if amount_start == amount_end:
            continue
        max_remainders = [
            limit if limit > 0 else 0
            for limit in compute_max_payable(values[head + 1 : end])
        ] + [0]
        for owed in requested[amount_start:amount_end]:
            if head == end or owed - values[head] > max_remainders[head - end]:
                log += head, 0, 0, owed
                continue
            step, is_covered = 0, False
            while not is_covered and head < end:
                value = values[head]
                step += 1
                log += head, step, value, owed
                is_covered = value >= owed
                remaining = values[head] = value - owed if is_covered else 0
                if not remaining > 0:
                    head += 1
                    owed -= value
    return Steps(np.fromiter(log, amounts.dtype, len(log)).reshape(-1, 4))
