"""Build the input rows and output journal rows of a settlement task."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slotdraw.functions.money import TOTAL_CENTS, to_arrow_totals, upcast_for_sum
from slotdraw.operators.settlement.walk import Steps

# Slots and withdrawals are unioned into one table, with ``kind`` as the discriminator column.
CLOSED_SLOT, OPEN_SLOT, WITHDRAWAL = range(3)


def union_slots_and_withdrawals(slots: DataFrame, withdrawals: DataFrame) -> DataFrame:
    slots = slots.selectExpr(
        "* EXCEPT (open)", f"IF(open, {OPEN_SLOT}, {CLOSED_SLOT}) AS kind"
    )
    return slots.unionByName(
        withdrawals.selectExpr("*", f"{WITHDRAWAL} AS kind"), allowMissingColumns=True
    )


def balance_or_amount() -> Column:
    return F.expr("coalesce(balance, amount) AS number")


class WalkOffsets(NamedTuple):
    """Offsets of a walk's inputs within their accounts. Each field holds per-step values or one shared value."""

    turns_before: (
        np.ndarray | int
    )  # add this or open_before to a walk index to get the 0-based index in the account
    open_before: np.ndarray | int
    queue_length: np.ndarray | int  # the account's initial number of open slots
    capacity: np.ndarray | None  # total balance of those slots (cents only)
    drawn: (
        np.ndarray | None
    )  # add to the walk's running total of draws to get the account's running total


class JournalLayout:
    """Output columns for step rows and closing-slot rows. Pass ``None`` to omit that row type."""

    def __init__(
        self,
        slots: DataFrame,
        withdrawals: DataFrame,
        steps: Sequence[str] | None,
        closing: Sequence[str] | None,
    ):
        self.steps, self.closing = steps, closing
        self._withdrawal_types = dict(withdrawals.dtypes)
        money_type = self._withdrawal_types["amount"]
        computed_types = {
            **dict.fromkeys(
                ["seq", "step", "queue_no", "open_slots", "slot_seq"], "bigint"
            ),
            **dict.fromkeys(
                [
                    "amount",
                    "balance",
                    "value_before",
                    "taken",
                    "value_after",
                    "remainder",
                ],
                money_type,
            ),
            **dict.fromkeys(["paid", "last_step", "open", "walked"], "boolean"),
            **dict.fromkeys(["drawn", "funds_left"], TOTAL_CENTS),
        }
        types = dict(slots.dtypes) | self._withdrawal_types | computed_types
        self.types = {
            name: types[name]
            for name in ["account_id", *(steps or ()), *(closing or ())]
        }
        self._carried = [
            name for name in self.types if name not in ("account_id", *computed_types)
        ]

    def task_inputs(self) -> list[Column | str]:
        """Return the columns a task needs from ``union_slots_and_withdrawals``, excluding ``account_id``."""
        return ["kind", balance_or_amount(), *self._carried]

    def step_rows(
        self, steps: Steps, queue: pa.Table, withdrawals: pa.Table, offsets: WalkOffsets
    ) -> pa.Table:
        """Build the step rows for a walk of ``withdrawals`` over the open slots in ``queue``."""
        amount = withdrawals["number"].to_numpy()[steps.turn]
        open_slots = offsets.queue_length - offsets.open_before - steps.head_after
        step_cols = {
            "seq": offsets.turns_before + steps.turn + 1,
            "amount": amount,
            "paid": steps.is_draw | ((open_slots == 0) & ~(amount > 0)),
            "step": steps.step,
            "last_step": ~steps.goes_on | (open_slots == 0),
            "open_slots": open_slots,
        }
        draw_cols = {
            name: getattr(steps, name)
            for name in ("value_before", "taken", "value_after", "remainder")
        }
        draw_cols["queue_no"] = offsets.open_before + steps.slot + 1

        def build_column(name: str) -> np.ndarray | pa.Array | pa.ChunkedArray:
            if name in step_cols:
                return step_cols[name]
            if name in draw_cols:
                return pa.array(draw_cols[name], mask=~steps.is_draw)
            if name in ("drawn", "funds_left"):
                drawn = offsets.drawn + upcast_for_sum(steps.taken).cumsum()
                return to_arrow_totals(
                    drawn if name == "drawn" else offsets.capacity - drawn
                )
            if name in self._withdrawal_types:
                return withdrawals[name].take(steps.turn)
            return queue[name].take(pa.array(steps.slot, mask=~steps.is_draw))

        return pa.table(
            {name: build_column(name) for name in ["account_id", *self.steps]}
        )

    def closing_rows(
        self,
        slots: pa.Table,
        slot_seq: np.ndarray,
        final: np.ndarray,
        walked: np.ndarray,
    ) -> pa.Table:
        """Build the closing rows for ``slots``, given the ``final`` values and ``walked`` mask of the open slots."""
        balance = slots["number"].to_numpy()
        is_open = slots["kind"].to_numpy() == OPEN_SLOT
        computed_cols = {"slot_seq": slot_seq, "balance": balance, "open": is_open}
        computed_cols |= {"value_after": balance.copy(), "walked": is_open.copy()}
        computed_cols["value_after"][is_open], computed_cols["walked"][is_open] = (
            final,
            walked,
        )
        names = ["account_id", *self.closing]
        return pa.table(
            {
                name: computed_cols[name] if name in computed_cols else slots[name]
                for name in names
            }
        )

    def together(self, tables: Sequence[pa.Table]) -> pa.Table:
        """Concatenate step rows and closing rows, filling missing columns with nulls."""
        return pa.concat_tables(tables, promote_options="default").select(
            list(self.types)
        )
