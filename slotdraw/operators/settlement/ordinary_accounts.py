"""Settle accounts that each fit in one task, using one shuffle, one sort and one pass over Arrow batches."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from slotdraw.functions.money import upcast_for_sum
from slotdraw.operators.settlement.journal import (
    OPEN_SLOT,
    WITHDRAWAL,
    JournalLayout,
    WalkOffsets,
)
from slotdraw.operators.settlement.walk import Steps, walk
from slotdraw.operators.sorted_groups import group_starts, map_sorted_groups


class _Selection:
    """Filtered rows of a multi-account table, with each account's start offset in the result."""

    def __init__(self, table: pa.Table, account_starts: np.ndarray, mask: np.ndarray):
        self.rows = table.filter(mask)
        self.numbers = self.rows["number"].to_numpy()
        self.bounds = np.r_[
            np.searchsorted(np.flatnonzero(mask), account_starts), len(self.rows)
        ]
        self.account = np.repeat(np.arange(len(account_starts)), np.diff(self.bounds))


def _compute_walk_offsets(
    steps: Steps, queue: _Selection, withdrawals: _Selection
) -> WalkOffsets:
    account = withdrawals.account[steps.turn]
    capacity = drawn = None
    if queue.numbers.dtype == np.int64:
        capacity = np.diff(
            np.r_[0, upcast_for_sum(queue.numbers).cumsum()][queue.bounds]
        )[account]
        first_steps = np.searchsorted(steps.turn, withdrawals.bounds)
        drawn = -np.r_[0, upcast_for_sum(steps.taken).cumsum()][first_steps[account]]
    return WalkOffsets(
        -withdrawals.bounds[account],
        -queue.bounds[account],
        np.diff(queue.bounds)[account],
        capacity,
        drawn,
    )


def _settle(layout: JournalLayout, accounts: pa.Table) -> pa.Table:
    select = partial(_Selection, accounts, group_starts(accounts, ["account_id"]))
    kinds = accounts["kind"].to_numpy()
    queue = select(kinds == OPEN_SLOT)
    withdrawals = select(kinds == WITHDRAWAL)
    steps = walk(
        queue.numbers,
        withdrawals.numbers,
        queue.bounds.tolist(),
        withdrawals.bounds.tolist(),
    )
    tables = []
    if layout.steps is not None:
        tables.append(
            layout.step_rows(
                steps,
                queue.rows,
                withdrawals.rows,
                _compute_walk_offsets(steps, queue, withdrawals),
            )
        )
    if layout.closing is not None:
        slots = select(kinds != WITHDRAWAL)
        slot_seq = np.arange(len(slots.rows)) - slots.bounds[slots.account] + 1
        tables.append(
            layout.closing_rows(slots.rows, slot_seq, *steps.slots_after(queue.numbers))
        )
    return layout.together(tables)


def settle_ordinary_accounts(
    df: DataFrame, sort_cols: Sequence[str], layout: JournalLayout
) -> DataFrame:
    """Return the journal for the accounts in ``df``, the output of ``union_slots_and_withdrawals``."""
    return map_sorted_groups(
        df,
        ["account_id"],
        sort_cols,
        partial(_settle, layout),
        layout.task_inputs(),
        layout.types,
    )
