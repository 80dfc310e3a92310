"""Simulate a settlement system that updates balances by key, and audit the effect on slots with duplicate keys.

After each paid withdrawal, all slots sharing a visited key, including closed ones, are overwritten with the value
of the last visited slot for that key.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slotdraw.functions.money import TOTAL_CENTS, cents_to_total, sum_cents
from slotdraw.operators.joins import lookup_join, semi_join
from slotdraw.operators.settlement.queue import taken
from slotdraw.operators.settlement.replay import AccountReplay, replay
from slotdraw.operators.validation import usable_slots, usable_withdrawals
from slotdraw.schemas import BALANCES, WITHDRAWALS
from slotdraw.sources.scratch import materialize
from slotdraw.sources.tables import slots_from_rows, withdrawals_from_rows


class _OverwriteReplay(AccountReplay):
    """Replay withdrawals, overwriting slots that share a key.

    Overwritten duplicates all have the same value, so they are removed from the queue and tracked as a balance
    of ``copies * value`` that is drawn first.
    """

    RESULT = f"balance_order bigint, step bigint, taken {TOTAL_CENTS}, value_after {TOTAL_CENTS}"
    order, copies, value, step = None, 0, 0, 0

    def run(self) -> Iterator[tuple]:
        for _, amount in taken(self.events):
            yield from self._written_back()
            duplicate_total = self.copies * self.value
            if duplicate_total and amount <= duplicate_total:
                yield self._drawn(
                    amount, self.value - amount if amount <= 0 else -amount % self.value
                )
            elif self.slots.withdraw(amount - duplicate_total) and duplicate_total:
                yield self._drawn(duplicate_total, 0)
        yield from self._written_back()

    def _drawn(self, amount: int, remaining: int) -> tuple:
        self.value, self.step = remaining, self.step + 1
        return self.order, self.step, amount, remaining

    def _written_back(self) -> Iterator[tuple]:
        for (order, opening, copies), remaining in self.slots.walked():
            if copies > 1:
                self.order, self.copies = order, copies
                yield self._drawn(opening - remaining, remaining)
        if self.copies:
            self.slots.discard_before((self.order + 1,))


def audit_overwrites(balances: DataFrame, withdrawals: DataFrame) -> DataFrame:
    """Return one row per visited duplicate slot key, with the ``money_created`` (or lost) by overwriting its slots.

    Only accounts with duplicate keys can produce output, so only those accounts are settled.
    """
    slots, withdrawals = usable_slots(BALANCES.conform(balances)), usable_withdrawals(
        WITHDRAWALS.conform(withdrawals)
    )
    key_stats = slots.groupBy(*BALANCES.key).agg(
        F.count("*").alias("copies"), sum_cents("balance").alias("opening")
    )
    duplicate_keys = materialize(key_stats.filter("copies > 1"))
    slots, withdrawals = (
        semi_join(df, duplicate_keys, ["account_id"])
        for df in (slots.filter("open"), withdrawals)
    )
    queue = lookup_join(slots, duplicate_keys, BALANCES.key, "left")
    queue = queue.selectExpr(
        *BALANCES.key, "balance AS opening", "coalesce(copies, 1) AS copies", "balance"
    )
    draws = replay(
        _OverwriteReplay, queue, withdrawals.select(*WITHDRAWALS.key, "amount")
    ).groupBy(*BALANCES.key)
    draw_totals = draws.agg(
        sum_cents("taken").alias("drawn"),
        F.max_by("value_after", "step").alias("value_after"),
    )
    return duplicate_keys.join(draw_totals, BALANCES.key).select(
        *BALANCES.key,
        "copies",
        cents_to_total("opening").alias("opening_total"),
        cents_to_total("drawn").alias("drawn_total"),
        cents_to_total("value_after * copies").alias("closing_total"),
        cents_to_total("value_after * copies + drawn - opening").alias("money_created"),
    )


def audit_overwrites_in_rows(
    spark: SparkSession, slots: Iterable[tuple], withdrawals: Iterable[tuple]
) -> DataFrame:
    """Run ``audit_overwrites`` on in-memory tuples. Any null value raises ``InvalidInput``."""
    balances = slots_from_rows(spark, slots, strict=True)
    return audit_overwrites(
        balances, withdrawals_from_rows(spark, withdrawals, strict=True)
    )
