"""Legs of a hot account: segments of its walk that each lie within one withdrawal block and one slot block.

A leg starts at a cursor and ends when either block is exhausted. For amounts in cents, the entry cursors of many
legs can be forecast from block summaries, so the legs can be evaluated in parallel. Forecasts are speculative:
a leg is confirmed only when its entry cursor matches the previous leg's exit cursor.

These functions run inside the tasks of ``waves`` and ``hot_accounts``.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import accumulate
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from slotdraw.operators.settlement.walk import Number, walk

# Leg roles in the search: confirmed, frontier (the latest confirmed), speculative, or past the last withdrawal.
KNOWN = "known"
FRONT = "front"
GUESS = "guess"
END = "end"
# Larger than any outstanding withdrawal amount in cents, with headroom against int64 overflow.
_UNLIMITED_FUNDS = 2**62


class BlockForecast(NamedTuple):
    """Forecast for a withdrawal block: it draws exactly ``net`` when ``peak <= funds < limit``."""

    peak: int | None = (
        None  # maximum running total drawn; None if no withdrawal is paid
    )
    limit: int | None = None  # None if no withdrawal is rejected
    net: int = 0


class Block(NamedTuple):
    """Consecutive slots or withdrawals of one account. The defaults represent an account with no such rows."""

    numbers: np.ndarray | None = (
        None  # withdrawal amounts or open slot values; None if not fetched
    )
    rows: pa.Table | None = None
    rows_before: int = 0
    blocks_after: int = 0
    outlooks: Iterable[BlockForecast] = ()
    open_before: int = 0
    queue_length: int = 0  # number of open slots across all blocks
    later_reach: Number | None = (
        None  # maximum amount payable from later blocks; None if they have no open slot
    )
    # Cents only: total of all open slots, total of those in earlier blocks, and maximum running total in this block.
    capacity: int = 0
    offset: int = 0
    peak: int | None = None


class Cursor(NamedTuple):
    """A position in an account's walk."""

    turns_done: int = 0
    slots_closed: int = 0
    value: Number | None = (
        None  # remaining balance of the next slot, if already visited
    )
    owed: Number | None = (
        None  # outstanding amount of the next withdrawal, if already started
    )
    steps: int = 0  # number of slots that withdrawal has visited


class Leg(NamedTuple):
    """A leg's blocks and entry cursor. The last three fields are positions in the slots' running total, in cents."""

    role: str
    turn_block: int
    slot_block: int
    entry: Cursor | None
    drawn: int | None  # total drawn at the start of the withdrawal block
    ceiling: int | None = (
        None  # upper bound on the total drawn: a withdrawal is paid if it stays within this
    )
    level: int | None = (
        None  # speculative legs only: high-water mark of the total drawn; determines the slot reached
    )


class LegResult:
    """The result of evaluating a leg: its ``steps`` and the ``next`` leg.

    Step indices are relative to ``first_turn`` and ``first_slot`` within the leg's blocks.
    """

    def __init__(self, leg: Leg, slots: Block, withdrawals: Block):
        self.leg = leg
        self._slots = slots
        self._turns = withdrawals
        entry = leg.entry
        self.first_turn = entry.turns_done - withdrawals.rows_before
        self.first_slot = entry.slots_closed - slots.open_before
        amounts = withdrawals.numbers[self.first_turn :].copy()
        self.values = slots.numbers[self.first_slot :].copy()
        if entry.owed is not None:
            amounts[0] = entry.owed
        if entry.value is not None:
            self.values[0] = entry.value

        # Append a sentinel slot representing all later blocks. The leg ends when a withdrawal draws from it.
        queue = self.values
        if slots.later_reach is not None:
            queue = np.append(
                queue,
                (
                    slots.later_reach
                    if leg.drawn is None
                    else min(slots.later_reach, _UNLIMITED_FUNDS)
                ),
            )
        steps = walk(queue, amounts, [0, len(queue)], [0, len(amounts)])
        sentinel_steps = np.flatnonzero(
            steps.is_draw & (steps.slot == len(self.values))
        )
        self.steps = steps.first(sentinel_steps[0]) if len(sentinel_steps) else steps
        self.final, self.walked = self.steps.slots_after(self.values)
        self.walked[:1] |= entry.value is not None
        if len(sentinel_steps):
            withdrawal_idx, step, owed = (
                col[sentinel_steps[0]].item()
                for col in (steps.turn, steps.step, steps.owed)
            )
            self.next = self._in_next_slot_block(withdrawal_idx, step, owed)
        else:
            self.next = self._in_next_turn_block(len(amounts))
        self.steps.step[self.steps.turn == 0] += entry.steps

    def drawn(self, values: np.ndarray) -> int:
        """Return the account's total drawn in cents, given the remaining ``values`` of the leg's slots."""
        return (
            self._slots.offset
            + sum(self._slots.numbers.tolist())
            - sum(values.tolist())
        )

    def _in_next_slot_block(self, withdrawal_idx: int, step: int, owed: Number) -> Leg:
        leg = self.leg
        entry = self.leg.entry
        num_closed = len(self.values)
        steps = step - 1 + (entry.steps if withdrawal_idx == 0 else 0)
        cursor = Cursor(
            entry.turns_done + withdrawal_idx,
            entry.slots_closed + num_closed,
            None,
            owed,
            steps,
        )
        return Leg(
            FRONT,
            leg.turn_block,
            leg.slot_block + 1,
            cursor,
            leg.drawn,
            self._ceiling(num_closed),
        )

    def _in_next_turn_block(self, num_withdrawals: int) -> Leg:
        leg = self.leg
        entry = self.leg.entry
        num_closed = int(self.steps.head_after.max(initial=0))
        value = (
            self.final[num_closed].item() if self.walked[num_closed:].any() else None
        )
        cursor = Cursor(
            entry.turns_done + num_withdrawals, entry.slots_closed + num_closed, value
        )
        drawn = None if leg.drawn is None else self.drawn(self.final)
        role = FRONT if self._turns.blocks_after else END
        return Leg(
            role,
            leg.turn_block + 1,
            leg.slot_block,
            cursor,
            drawn,
            self._ceiling(num_closed),
        )

    def _ceiling(self, num_closed: int) -> int | None:
        later_funds = (
            [] if self._slots.later_reach is None else [self._slots.later_reach]
        )
        open_values = self.final[num_closed:].tolist() + later_funds
        if self.leg.drawn is None or not open_values:
            return None
        return self.drawn(self.final) + max(accumulate(open_values))


def outlooks(amounts: np.ndarray) -> Iterator[BlockForecast]:
    """Yield forecasts that summarise a block of withdrawal amounts in cents.

    Each forecast pays the amounts below a power of two and rejects the rest. Positive amounts that match no
    forecast reduce the funds below the next lower power of two, so few blocks must be processed sequentially.
    """
    powers = 1 << np.unique(np.frexp(amounts[amounts > 0])[1]).astype(np.int64)
    for threshold in {amounts.min(), 1, *powers}:
        paid = amounts < threshold
        drawn = np.where(paid, amounts, 0).cumsum()
        peak = int(drawn[paid].max()) if paid.any() else None
        limit = None if paid.all() else int((drawn + amounts)[~paid].min())
        if peak is None or limit is None or peak < limit:
            yield BlockForecast(peak, limit, int(drawn[-1]))


def _find_block_forecast(funds: int, withdrawals: Block) -> BlockForecast | None:
    for forecast in withdrawals.outlooks:
        if (forecast.peak is None or forecast.peak <= funds) and (
            forecast.limit is None or funds < forecast.limit
        ):
            return forecast
    return None


def forecast_legs(
    frontier: Leg, slots: dict[int, Block], withdrawals: dict[int, Block]
) -> Iterator[Leg]:
    """Yield speculative legs after ``frontier`` for as long as the block summaries can predict the outcome."""
    block = slots.get(frontier.slot_block, Block())
    exhausted = frontier.entry.slots_closed == block.queue_length
    if frontier.drawn is None and not exhausted:
        return
    leg, level = frontier._replace(role=GUESS), None
    max_slot_total = block.offset if block.peak is None else block.peak
    while True:
        forecast = (
            BlockForecast()
            if exhausted
            else _find_block_forecast(
                leg.ceiling - leg.drawn, withdrawals[leg.turn_block]
            )
        )
        if forecast is None or forecast.peak is not None:
            peak_drawn = leg.ceiling if forecast is None else leg.drawn + forecast.peak
            level = peak_drawn if level is None else max(level, peak_drawn)
        while (
            level is not None and max_slot_total < level and leg.slot_block + 1 in slots
        ):
            leg = leg._replace(slot_block=leg.slot_block + 1)
            yield leg._replace(entry=None, level=max_slot_total)
            peak = slots[leg.slot_block].peak
            max_slot_total = (
                max_slot_total if peak is None else max(max_slot_total, peak)
            )
        if forecast is None or leg.turn_block + 1 not in withdrawals:
            return
        leg = leg._replace(
            turn_block=leg.turn_block + 1,
            drawn=leg.drawn if exhausted else leg.drawn + forecast.net,
        )
        entry = Cursor(
            withdrawals[leg.turn_block].rows_before,
            frontier.entry.slots_closed,
            frontier.entry.value,
        )
        yield leg._replace(entry=entry, level=level)


def _find_entry_slot(leg: Leg, slots: Block) -> Cursor | None:
    """Find the entry cursor for a new withdrawal block: the first slot whose running total exceeds ``level``."""
    for num_closed, subtotal in enumerate(
        accumulate(slots.numbers.tolist()), slots.open_before
    ):
        total = slots.offset + subtotal
        if num_closed < leg.entry.slots_closed:
            continue
        if total == leg.level == leg.drawn:
            return Cursor(leg.entry.turns_done, num_closed + 1)
        if total > leg.level:
            return Cursor(leg.entry.turns_done, num_closed, value=total - leg.drawn)
    return None


def _find_entry_withdrawal(leg: Leg, slots: Block, withdrawals: Block) -> Cursor | None:
    """Find the entry cursor for a new slot block: the first paid withdrawal that draws beyond ``level``."""
    drawn = leg.drawn
    for withdrawal_idx, amount in enumerate(
        withdrawals.numbers.tolist(), withdrawals.rows_before
    ):
        if drawn + amount <= leg.ceiling:
            drawn += amount
            if drawn > leg.level:
                return Cursor(
                    withdrawal_idx, slots.open_before, owed=drawn - slots.offset
                )
    return None


def predict_entry_cursor(leg: Leg, slots: Block, withdrawals: Block) -> Cursor | None:
    """Return a speculative leg's entry cursor from its loaded blocks, or None if the forecast is invalid."""
    if leg.level is None:
        return leg.entry
    entry = (
        _find_entry_withdrawal(leg, slots, withdrawals)
        if leg.entry is None
        else _find_entry_slot(leg, slots)
    )
    return (
        entry
        if entry and abs(entry.value or entry.owed or 0) < _UNLIMITED_FUNDS
        else None
    )


def take_confirmed_legs(trials: list[tuple[Leg, Leg]]) -> Iterator[Leg]:
    """Yield the confirmed legs before the first misprediction, then the leg that follows them.

    ``trials`` holds ordered ``(evaluated leg, next leg)`` pairs.
    """

    def get_position(leg: Leg) -> tuple:
        return leg.turn_block, leg.slot_block, leg.entry._replace(steps=0)

    frontier, current = trials[0]
    yield frontier._replace(role=KNOWN)
    for predicted, next_leg in trials[1:]:
        if get_position(predicted) != get_position(current):
            break
        yield current._replace(role=KNOWN)
        # A speculative leg does not know how many slots its first withdrawal has already visited.
        prior_steps = (
            current.entry.steps
            if next_leg.entry.turns_done == current.entry.turns_done
            else 0
        )
        current = next_leg._replace(
            entry=next_leg.entry._replace(steps=next_leg.entry.steps + prior_steps)
        )
    yield current
