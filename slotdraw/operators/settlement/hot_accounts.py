"""Settle accounts that are too large for one task, producing the same journal as a single sequential walk.

1. ``blocks`` sorts an account's slots and withdrawals across the cluster and splits both into blocks.
2. ``waves`` splits the walk into legs (one slot block and one withdrawal block each) and finds their entry cursors.
3. All legs are then settled in parallel, each using only its own two blocks.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from slotdraw.functions.money import upcast_for_sum
from slotdraw.operators.joins import lookup_join
from slotdraw.operators.settlement.blocks import (
    LEG_KEY,
    Blocks,
    cogroup,
    deserialize_blocks,
)
from slotdraw.operators.settlement.journal import OPEN_SLOT, JournalLayout, WalkOffsets
from slotdraw.operators.settlement.legs import END, KNOWN, Block, Cursor, Leg, LegResult
from slotdraw.operators.settlement.waves import find_legs, parse_legs
from slotdraw.schemas import to_ddl
from slotdraw.sources.tables import RecordType


def _build_step_rows(
    layout: JournalLayout, result: LegResult, slots: Block, withdrawals: Block
) -> pa.Table:
    entry = result.leg.entry
    capacity = None
    drawn = None
    if result.leg.drawn is not None:
        totals = slots.capacity, result.drawn(result.values)
        capacity, drawn = (
            upcast_for_sum(np.array([total], object)) for total in totals
        )
    offsets = WalkOffsets(
        entry.turns_done, entry.slots_closed, slots.queue_length, capacity, drawn
    )
    queue = slots.rows.filter(slots.rows["kind"].to_numpy() == OPEN_SLOT)
    return layout.step_rows(
        result.steps,
        queue[result.first_slot :],
        withdrawals.rows[result.first_turn :],
        offsets,
    )


def _build_closing_rows(
    layout: JournalLayout, result: LegResult, slots: Block
) -> pa.Table:
    """Build closing rows for the slots this leg finalizes. The last leg in a slot block emits all remaining slots."""
    leg, next_leg = result.leg, result.next
    row_bounds = np.r_[
        0, np.flatnonzero(slots.rows["kind"].to_numpy() == OPEN_SLOT) + 1
    ]
    if leg.role == END or next_leg.slot_block > leg.slot_block:
        open_count = len(result.values)
        stop = len(slots.rows)
    else:
        open_count = next_leg.entry.slots_closed - leg.entry.slots_closed
        stop = row_bounds[result.first_slot + open_count]
    start = row_bounds[result.first_slot]
    slot_seq = slots.rows_before + np.arange(start, stop) + 1
    return layout.closing_rows(
        slots.rows[start:stop],
        slot_seq,
        result.final[:open_count],
        result.walked[:open_count],
    )


def _settle(
    layout: JournalLayout,
    leg: Leg,
    slot_blocks: dict[int, Block],
    withdrawal_blocks: dict[int, Block],
) -> pa.Table:
    template = slot_blocks.get(leg.slot_block) or withdrawal_blocks[leg.turn_block]
    empty = Block(template.numbers[:0], template.rows[:0])
    slots = slot_blocks.get(leg.slot_block, empty)
    withdrawals = withdrawal_blocks.get(leg.turn_block, empty)
    if leg.entry.slots_closed < slots.open_before:
        # The withdrawals ended in an earlier slot block and left this one untouched.
        leg = leg._replace(entry=Cursor(leg.entry.turns_done, slots.open_before))
    result = LegResult(leg, slots, withdrawals)
    tables = []
    if layout.steps is not None:
        tables.append(_build_step_rows(layout, result, slots, withdrawals))
    if layout.closing is not None:
        tables.append(_build_closing_rows(layout, result, slots))
    return layout.together(tables)


def _build_trailing_legs(blocks: Blocks, end_legs: DataFrame) -> DataFrame:
    """Build a leg with no withdrawals for each slot block at or after the one where an account's walk ended."""
    slot_blocks = blocks.index.filter("of_slots").select("account_id", "block")
    remaining = lookup_join(slot_blocks, end_legs, ["account_id"]).filter(
        "block >= slot_block"
    )
    return remaining.selectExpr(
        "* EXCEPT (leg, slot_block, block)",
        "turn_block + block AS leg",
        "block AS slot_block",
    )


def settle_hot_accounts(
    df: DataFrame, sort_cols: Sequence[str], layout: JournalLayout, num_partitions: int
) -> DataFrame:
    """Return the journal for the accounts in ``df``, sorting their rows across ``num_partitions`` tasks.

    ``df`` is the output of ``union_slots_and_withdrawals``.
    """
    blocks = Blocks(df, sort_cols, layout.task_inputs(), num_partitions)
    all_legs = find_legs(blocks)
    legs = all_legs.filter(f"role = '{KNOWN}'")
    if layout.closing is not None:
        legs = legs.unionByName(
            _build_trailing_legs(blocks, all_legs.filter(f"role = '{END}'"))
        )
    journal_type = RecordType(to_ddl(layout.types))

    def settle_leg(leg: pa.Table, leg_blocks: pa.Table) -> pa.Table:
        # Timestamps arrive labelled with the session's time zone, and must be returned labelled UTC.
        return _settle(layout, *parse_legs(leg), *deserialize_blocks(leg_blocks)).cast(
            journal_type.arrow_schema
        )

    return cogroup(
        legs,
        blocks.of_legs(legs, "numbers", "rows"),
        LEG_KEY,
        settle_leg,
        journal_type.schema,
    )
