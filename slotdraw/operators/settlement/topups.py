"""Settle withdrawals interleaved with top-ups (slot inserts) and corrections (slot updates)."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slotdraw.functions.money import TOTAL_CENTS
from slotdraw.operators.settlement.queue import taken
from slotdraw.operators.settlement.replay import AccountReplay, replay
from slotdraw.sources.scratch import materialize

# Break ties on duplicate keys by ascending opening value, so the order stays stable as balances change.
LIVE_SLOT_ORDER = ("balance_order", "opening", "slot_id")
# Event kinds, in the order they are applied when timestamps are equal.
TOPUP, CORRECTION, WITHDRAWAL = range(3)


class _LiveSlotReplay(AccountReplay):
    """Emits one row per event, plus a row with a null ``kind`` for each run of consecutive draws on a slot."""

    RESULT = (
        "order_no bigint, opening bigint, slot_id bigint, step bigint, value_after bigint,"
        f" time bigint, kind int, amount bigint, paid boolean, moved bigint, funds_left {TOTAL_CENTS}"
    )
    step, last_draw = 0, None

    def run(self) -> Iterator[tuple]:
        slots = self.slots
        for (time, kind, _, order, opening, slot_id, is_open), amount in taken(
            self.events
        ):
            yield from self._finished_draws()
            funds_before, paid = slots.funds, None
            if kind == WITHDRAWAL:
                paid = slots.withdraw(amount)
            elif is_open or kind == CORRECTION:
                slots.put(
                    (order, opening, slot_id),
                    amount if is_open else None,
                    is_new=kind == TOPUP,
                )
            self.step += 1
            yield order, opening, slot_id, self.step, None, time, kind, amount, paid, slots.funds - funds_before, slots.funds
        yield from self._finished_draws()
        if self.last_draw:
            yield self.last_draw

    def _finished_draws(self) -> Iterator[tuple]:
        for slot_key, value in self.slots.walked():
            if self.last_draw and self.last_draw[:3] != slot_key:
                yield self.last_draw
            self.last_draw = *slot_key, self.step, value, *[None] * 6


class LiveSettlement(NamedTuple):
    """Result of ``settle_live``.

    ``events`` has one row per event, with its ``step`` within the account, ``time``, ``kind``, the net change to
    the open slots (``moved``) and their remaining total (``funds_left``). Withdrawals also have ``withdraw_order``,
    ``amount`` and ``paid``.
    ``walked`` has one row per slot last updated by a withdrawal, with its ``value_after``.
    """

    events: DataFrame
    walked: DataFrame


def settle_live(
    slots: DataFrame, writes: DataFrame, withdrawals: DataFrame, tiebreak_col: str
) -> LiveSettlement:
    """Apply ``writes`` and ``withdrawals`` to the initial ``slots``, ordered by the integer column ``time``.

    Slots must be unique on ``LIVE_SLOT_ORDER`` and have ``balance`` and ``open``. Writes have the same columns, plus
    a ``kind`` that marks them as an insert or an update. Withdrawals with equal times are ordered by ``tiebreak_col``.
    """
    slot_key = ["account_id", *LIVE_SLOT_ORDER]
    writes = writes.selectExpr(
        "account_id", "time", "kind", "0 AS turn", *LIVE_SLOT_ORDER, "open", "balance"
    )
    event_exprs = (
        "account_id",
        "time",
        str(WITHDRAWAL),
        tiebreak_col,
        "withdraw_order",
        "0",
        "0",
        "false",
        "amount",
    )
    events = writes.union(withdrawals.selectExpr(*event_exprs))
    replayed = materialize(
        replay(
            _LiveSlotReplay, slots.filter("open").select(*slot_key, "balance"), events
        )
    )
    slot_rows = replayed.filter(
        f"kind IS DISTINCT FROM {WITHDRAWAL}"
    ).withColumnRenamed("order_no", "balance_order")
    latest_values = slot_rows.groupBy(*slot_key).agg(
        F.max_by("value_after", "step").alias("value_after")
    )
    event_rows = replayed.filter("kind IS NOT NULL").withColumnRenamed(
        "order_no", "withdraw_order"
    )
    return LiveSettlement(event_rows, latest_values.filter("value_after IS NOT NULL"))
