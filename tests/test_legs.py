"""Forecasting preserves the entry cursors of a hot account's legs and keeps the number of sequential waves small."""

from itertools import accumulate

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from slotdraw.operators.settlement import legs
from slotdraw.operators.settlement.legs import END, FRONT, Block, Cursor, Leg, LegResult
from tests import by_hand

INITIAL_LEG = Leg(FRONT, 0, 0, Cursor(), drawn=0)


def make_slot_blocks(values, block_size):
    prefix_sums = [0, *accumulate(values)]
    blocks = {}
    for block_index, start in enumerate(range(0, len(values), block_size)):
        stop = min(start + block_size, len(values))
        blocks[block_index] = Block(
            np.array(values[start:stop]),
            open_before=start,
            queue_length=len(values),
            later_reach=(
                max(prefix_sums[stop + 1 :]) - prefix_sums[stop]
                if stop < len(values)
                else None
            ),
            offset=prefix_sums[start],
            peak=max(prefix_sums[start + 1 : stop + 1]),
        )
    return blocks


def make_withdrawal_blocks(amounts, block_size):
    chunks = [
        np.array(amounts[start : start + block_size])
        for start in range(0, len(amounts), block_size)
    ]
    return {
        block_index: Block(
            chunk,
            None,
            block_index * block_size,
            len(chunks) - block_index - 1,
            list(legs.outlooks(chunk)),
        )
        for block_index, chunk in enumerate(chunks)
    }


def run_sequentially(slot_blocks, withdrawal_blocks):
    results, leg = [], INITIAL_LEG
    while leg.role != END:
        results.append(
            LegResult(
                leg, slot_blocks[leg.slot_block], withdrawal_blocks[leg.turn_block]
            )
        )
        leg = results[-1].next
    return results


def run_in_waves(slot_blocks, withdrawal_blocks):
    """Return each leg's entry cursor, found using only forecasts, and the number of waves required."""
    entries = []
    front = INITIAL_LEG._replace(
        ceiling=max(block.peak for block in slot_blocks.values())
    )
    waves = 0
    while front.role != END:
        candidates = []
        for leg in [front, *legs.forecast_legs(front, slot_blocks, withdrawal_blocks)]:
            blocks = slot_blocks[leg.slot_block], withdrawal_blocks[leg.turn_block]
            if entry := legs.predict_entry_cursor(leg, *blocks):
                leg = leg._replace(entry=entry)
                candidates.append((leg, LegResult(leg, *blocks).next))
        *confirmed_legs, front = legs.take_confirmed_legs(candidates)
        entries += [leg.entry for leg in confirmed_legs]
        waves += 1
    return entries, waves


def reference_draws(values, amounts):
    slots = [
        by_hand.Slot(1, order, value, None, {}) for order, value in enumerate(values)
    ]
    withdrawals = [
        by_hand.Withdrawal(1, order, amount, {}) for order, amount in enumerate(amounts)
    ]
    by_hand.settle(slots, withdrawals)
    return [
        (w.order, step, d.slot.order, d.taken)
        for w in withdrawals
        for step, d in enumerate(w.draws, 1)
    ]


small_numbers = st.lists(st.integers(-3, 8), min_size=1, max_size=30)


@settings(max_examples=1000, deadline=None, database=None)
@given(values=small_numbers, amounts=small_numbers, size=st.integers(1, 5))
def test_sequential_and_forecast_legs_match_reference(values, amounts, size):
    slot_blocks = make_slot_blocks(values, size)
    withdrawal_blocks = make_withdrawal_blocks(amounts, size)
    results = run_sequentially(slot_blocks, withdrawal_blocks)
    draws = []
    for result in results:
        steps, entry = result.steps, result.leg.entry
        fields = np.array(
            [
                entry.turns_done + steps.turn,
                steps.step,
                entry.slots_closed + steps.slot,
                steps.taken,
            ]
        )
        draws += map(tuple, fields.T[steps.is_draw].tolist())
    assert draws == reference_draws(values, amounts)
    assert run_in_waves(slot_blocks, withdrawal_blocks)[0] == [
        result.leg.entry for result in results
    ]


@pytest.mark.parametrize(
    "funding, most_waves", [(2.0, 1), (0.5, 20)], ids=["well funded", "running dry"]
)
def test_wave_count_is_bounded_for_hundreds_of_legs(funding, most_waves):
    rng = np.random.default_rng(0)
    amounts = rng.lognormal(9, 1.5, 100_000).astype(int) + 1
    amounts[::5000] = 10**13
    values = (rng.lognormal(9, 1.5, 20_000) * 5 * funding).astype(int)
    values[::100] *= -1
    entries, waves = run_in_waves(
        make_slot_blocks(values.tolist(), 200),
        make_withdrawal_blocks(amounts.tolist(), 200),
    )
    assert len(entries) > 500 and waves <= most_waves
