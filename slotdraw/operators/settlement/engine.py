"""Ordered, all-or-nothing settlement of withdrawals against balance slots."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from slotdraw.operators.groups import HotKeys, find_hot_accounts
from slotdraw.operators.settlement.hot_accounts import settle_hot_accounts
from slotdraw.operators.settlement.journal import (
    JournalLayout,
    union_slots_and_withdrawals,
)
from slotdraw.operators.settlement.ordinary_accounts import settle_ordinary_accounts

# Rows with duplicate keys are processed separately, smallest amount first.
SLOT_ORDER = ("balance_order", "balance")
TURN_ORDER = ("withdraw_order", "amount")


class Settlement:
    """The result of settling ``withdrawals`` in ``turn_order`` against ``slots`` in ``slot_order``.

    Each withdrawal iterates over its account's open slots, drawing ``min(value, remainder)`` from each until
    one covers the remainder; slots left at 0 are closed. If the remainder is still positive after the last
    slot, the withdrawal fails and no balances change.

    ``slots`` requires ``account_id``, ``balance`` and ``open``; ``withdrawals`` requires ``account_id`` and
    ``amount``; none may be null. ``bigint`` amounts are cents and are settled exactly; ``double`` amounts
    are subtracted sequentially in IEEE arithmetic. Pass ``hot`` if the accounts too large for one task are
    already known.

    Spark cannot prune columns through the settlement UDFs, so each method takes the names of the columns to
    return in addition to ``account_id``. These can be other input columns or any of the following:

    ``seq``, ``paid``
        the withdrawal's 1-based sequence number within its account, and whether it was paid
    ``step``, ``last_step``
        the draw's 1-based position within the withdrawal (0 if nothing is drawn), and whether it is the last
    ``queue_no``, ``value_before``, ``taken``, ``value_after``, ``remainder``
        the drawn slot's position among the initially open slots, and the draw's amounts; null at step 0
    ``open_slots``, ``drawn``, ``funds_left``
        the account state after the step; the two totals are available only with cents arithmetic
    ``slot_seq``, ``value_after``, ``walked``
        for ``closing_slots``: the slot's position within its account, its final balance, and whether it was drawn on
    """

    def __init__(
        self,
        slots: DataFrame,
        withdrawals: DataFrame,
        *,
        slot_order: Sequence[str] = SLOT_ORDER,
        turn_order: Sequence[str] = TURN_ORDER,
        hot: HotKeys | None = None,
    ):
        self.slots, self.withdrawals = slots, withdrawals
        self.hot = find_hot_accounts(slots, withdrawals) if hot is None else hot
        self._order = [*turn_order, *slot_order]

    def steps(self, *columns: str) -> DataFrame:
        """Return one row per draw, plus a step 0 row for each withdrawal that draws nothing."""
        return self.journal(steps=columns)

    def draws(self, *columns: str) -> DataFrame:
        """Return one row per paid withdrawal and slot it drew from."""
        return (
            self.steps("step", *columns)
            .filter("step > 0")
            .select("account_id", *columns)
        )

    def outcomes(self, *columns: str) -> DataFrame:
        """Return the last step of each withdrawal, where ``step`` is the number of slots it drew from."""
        return (
            self.steps("last_step", *columns)
            .filter("last_step")
            .select("account_id", *columns)
        )

    def closing_slots(self, *columns: str) -> DataFrame:
        """Return the final state of every slot, including closed slots."""
        return self.journal(closing=columns)

    def journal(
        self, steps: Sequence[str] | None = None, closing: Sequence[str] | None = None
    ) -> DataFrame:
        """Compute ``steps`` and ``closing_slots`` rows in one pass. Each row type is null in the other's columns."""
        layout = JournalLayout(self.slots, self.withdrawals, steps, closing)
        rows = union_slots_and_withdrawals(
            self.slots.filter("open") if closing is None else self.slots,
            self.withdrawals,
        )
        journal = settle_ordinary_accounts(
            self.hot.ordinary_rows(rows), self._order, layout
        )
        if not self.hot:
            return journal
        return journal.unionByName(
            settle_hot_accounts(
                self.hot.hot_rows(rows), self._order, layout, self.hot.ranges()
            )
        )
