"""Retry rejected withdrawals after each day on which their account receives new slots."""

from __future__ import annotations

from collections import deque
from collections.abc import Iterable, Iterator

from pyspark.sql import DataFrame

from slotdraw.operators.settlement.queue import Row, StoredRun, taken
from slotdraw.operators.settlement.replay import AccountReplay, replay

# Sentinel day assigned to withdrawals so that they sort before all top-ups.
_FIRST_RUN = -(2**31)


class _RetryReplay(AccountReplay):
    RESULT = (
        "seq bigint, withdraw_order bigint, amount bigint, retries bigint, paid_on date"
    )

    def __init__(
        self, slots: Iterable[Row | StoredRun], events: Iterable[Row | StoredRun]
    ):
        super().__init__(slots, events)
        self.due, self.waiting = deque(), deque()
        self.day = _FIRST_RUN
        self.turns = 0
        self.retries = 0

    def run(self) -> Iterator[tuple]:
        for (day, order, is_open), value in taken(self.events):
            if day == _FIRST_RUN:
                if not self.slots.withdraw(value):
                    self.waiting.append(((self.turns + 1, order), value))
                self.turns += 1
                continue
            if day != self.day:
                yield from self._rerun()
                self.due, self.waiting, self.day, self.retries = (
                    self.waiting,
                    self.due,
                    day,
                    self.retries + 1,
                )
            if is_open:
                self.slots.put((order, value), value, is_new=True)
        yield from self._rerun()
        for withdrawal_key, amount in taken(self.waiting):
            yield *withdrawal_key, amount, self.retries, None

    def _rerun(self) -> Iterator[tuple]:
        """Retry the withdrawals that are due. Skip loading any stored run whose smallest amount cannot be paid."""
        for entry in taken(
            self.due, unopened=lambda run: not self.slots.may_pay(run.smallest)
        ):
            if type(entry) is tuple and self.slots.withdraw(entry[1]):
                yield *entry[0], entry[1], self.retries, self.day
            else:
                self.waiting.append(entry)


def retry_after_topups(
    slots: DataFrame, withdrawals: DataFrame, topups: DataFrame
) -> DataFrame:
    """Return one row per withdrawal that fails against ``slots``, with its ``retries`` count and ``paid_on`` date.

    ``topups`` are additional slots, each with an arrival ``day`` and a key that is unique across all slots.
    """
    events = topups.selectExpr(
        "account_id", "unix_date(day) AS day", "balance_order", "open", "balance"
    )
    events = events.union(
        withdrawals.selectExpr(
            "account_id", str(_FIRST_RUN), "withdraw_order", "false", "amount"
        )
    )
    queue = slots.filter("open").selectExpr(
        "account_id", "balance_order", "balance AS opening", "balance"
    )
    return replay(_RetryReplay, queue, events)
