"""All-or-nothing withdrawals from a queue whose slots can change between withdrawals. Amounts are in cents.

A hot account does not fit in one task, so a ``StoredRun`` can act as a placeholder for any contiguous range of its
slots or events. A step that needs rows from an unloaded run raises ``RunNotLoaded`` before mutating any state.
"""

from __future__ import annotations

from bisect import bisect_right
from collections import deque
from collections.abc import Callable, Iterable, Iterator
from itertools import accumulate

# A (key, value) pair. The key identifies and orders the row; the value is a slot balance or an event amount.
Row = tuple[tuple, int]


class RunNotLoaded(Exception):
    """Raised when the rows of an unloaded ``StoredRun`` are needed. The run is the exception's argument."""


class StoredRun:
    """Summary statistics and storage location for consecutive rows, available without loading them."""

    def __init__(self, rows: list[Row], part: int, max_inserts: int):
        values = [value for _, value in rows]
        self.first = rows[0][0]
        self.last = rows[-1][0]
        self.smallest = min(values)
        self.total = sum(values)
        self.peak = max(accumulate(values))  # upper bound on the running total
        self.parts = [part]  # IDs of the blocks that store the rows
        self.added: list[Row] = []  # slots inserted into this range since it was stored
        self.room = max_inserts  # number of inserts still allowed
        self.read: Callable[[list[int]], list[Row]] | None = None

    def rows(self) -> list[Row]:
        if self.read is None:
            raise RunNotLoaded(self)
        rows = self.read(self.parts) + self.added
        return sorted(rows) if self.added or len(self.parts) > 1 else rows


def taken(
    entries: deque[Row | StoredRun],
    unopened: Callable[[StoredRun], bool] = lambda run: False,
) -> Iterator:
    """Consume entries from the front, expanding stored runs into rows unless ``unopened`` matches them.

    An entry is removed only when the next one is requested, so a failed step sees it again on retry.
    """
    while entries:
        if type(entry := entries[0]) is tuple or unopened(entry):
            yield entry
            entries.popleft()
        else:
            rows = entry.rows()
            entries.popleft()
            entries.extendleft(reversed(rows))


def _first_slot(entry: Row | StoredRun) -> tuple:
    return entry[0] if type(entry) is tuple else entry.first


def _total_and_peak(entry: Row | StoredRun) -> tuple[int, int]:
    return (entry[1], entry[1]) if type(entry) is tuple else (entry.total, entry.peak)


class SlotQueue:
    """One account's open slots in draw order, with their total balance in ``funds``."""

    def __init__(self, slots: Iterable[Row | StoredRun]):
        self._entries, self._head = list(slots), 0
        # _bound is an upper bound on the payable amount, tightened whenever a rejected withdrawal scans the queue.
        self.funds = self._bound = 0
        for total, peak in map(_total_and_peak, self._entries):
            self.funds, self._bound = self.funds + total, max(
                self._bound, self.funds + peak
            )
        self._emptied: deque[Row | StoredRun] = deque()
        self._last_walked: Row | None = None

    def contents(self) -> list:
        """Drop consumed entries and return the queue's internal row sequences."""
        del self._entries[: self._head]
        self._head = 0
        return [self._entries, self._emptied]

    def _open(self, idx: int) -> None:
        self._entries[idx : idx + 1] = self._entries[idx].rows()

    def put(self, slot_key: tuple, value: int | None, is_new: bool) -> None:
        """Upsert a slot with ``value``, or close it if ``value`` is None. ``is_new`` allows skipping the lookup."""
        idx = bisect_right(self._entries, slot_key, self._head, key=_first_slot)
        previous = self._entries[idx - 1] if idx > self._head else ((), 0)
        old_value = 0
        if type(previous) is tuple or slot_key > previous.last:
            exists = type(previous) is tuple and previous[0] == slot_key
            old_value = previous[1] if exists else 0
            self._entries[idx - exists : idx] = (
                [] if value is None else [(slot_key, value)]
            )
        elif is_new and value is not None and previous.room:
            previous.added.append((slot_key, value))
            previous.total, previous.peak = previous.total + value, max(
                previous.peak, 0
            ) + max(value, 0)
            previous.room -= 1
        else:
            self._open(idx - 1)
            return self.put(slot_key, value, is_new)
        self.funds += (value or 0) - old_value
        self._bound = max(self._bound, 0) + max((value or 0) - old_value, 0)

    def may_pay(self, amount: int) -> bool:
        return amount <= (self._bound if self._head < len(self._entries) else 0)

    def withdraw(self, amount: int) -> bool:
        """Pay ``amount`` in full or reject it. Return whether it was paid."""
        if self._head == len(self._entries):
            return amount <= 0
        if amount > self._bound:
            return False
        idx = self._head
        running_total = 0
        max_payable = None
        while idx < len(self._entries):
            total, peak = _total_and_peak(self._entries[idx])
            if running_total + peak < amount:
                max_payable = (
                    running_total + peak
                    if max_payable is None
                    else max(max_payable, running_total + peak)
                )
                idx = idx + 1
                running_total = running_total + total
            elif type(self._entries[idx]) is tuple:
                self._pay(amount, idx, running_total + total - amount)
                return True
            else:
                self._open(idx)
        self._bound = max_payable
        return False

    def _pay(self, amount: int, last_idx: int, remaining: int) -> None:
        self._emptied.clear()
        self._emptied += self._entries[self._head : last_idx]
        self._last_walked = self._entries[last_idx] = (
            self._entries[last_idx][0],
            remaining,
        )
        self._head = last_idx if remaining else last_idx + 1
        self.funds -= amount
        self._bound -= amount

    def walked(self) -> Iterator[Row]:
        """Yield the slots visited by the last payment, with their remaining balances. Each is yielded only once."""
        for slot_key, _ in taken(self._emptied):
            yield slot_key, 0
        if last_row := self._last_walked:
            self._last_walked = None
            yield last_row

    def discard_before(self, slot_key: tuple) -> None:
        while (
            self._head < len(self._entries)
            and _first_slot(entry := self._entries[self._head]) < slot_key
        ):
            if type(entry) is tuple:
                self._head, self.funds, self._bound = (
                    self._head + 1,
                    self.funds - entry[1],
                    self._bound - entry[1],
                )
            else:
                self._open(self._head)
