"""Test the what-if comparisons that have no SQL equivalent against the Python reference implementation."""

from collections import defaultdict

import pytest

from slotdraw import InvalidInput, slots_from_rows
from slotdraw.operators.settlement.overwrites import audit_overwrites_in_rows
from slotdraw.plans.what_if import (
    double_drift_audit,
    keyed_overwrite_audit,
    retry_failed_withdrawals,
)
from tests import by_hand
from tests.support import assert_same_rows, parametrize_datasets


@parametrize_datasets("shared", "odd", "hot", "empty")
def test_double_drift_audit_matches_reference(spark, data):
    exact_accounts, double_accounts = (
        by_hand.settle(
            by_hand.build_slots(data.rows("balances"), convert),
            by_hand.build_withdrawals(data.rows("withdrawals"), convert),
        )
        for convert in (by_hand.exact, by_hand.rounded_double)
    )
    expected = [
        (
            account,
            exact.seq,
            exact.order,
            exact.amount,
            exact.paid,
            double.paid,
            len(exact.draws),
            len(double.draws),
        )
        for account in exact_accounts
        for exact, double in zip(
            exact_accounts[account].withdrawals, double_accounts[account].withdrawals
        )
        if (exact.paid, len(exact.draws)) != (double.paid, len(double.draws))
    ]
    assert bool(expected) == bool(exact_accounts)
    assert_same_rows(double_drift_audit(spark, data.folder), expected)


@parametrize_datasets("shared", "odd", "hot", "empty")
def test_withdrawal_retries_match_reference(spark, data):
    slots = by_hand.build_slots(data.rows("balances"))
    accounts = by_hand.settle(
        slots, by_hand.build_withdrawals(data.rows("withdrawals"))
    )
    existing_keys = {(slot.account, slot.order) for slot in slots}
    topups = defaultdict(list)
    for slot in by_hand.first_deliveries(
        by_hand.build_slots(data.rows("balance_feed"))
    ):
        if (slot.account, slot.order) not in existing_keys:
            topups[slot.row["received_at"].date(), slot.account].append(slot)

    retry_outcomes = {
        w: [0, None]
        for account in accounts.values()
        for w in account.withdrawals
        if not w.paid
    }
    for day, account_id in sorted(topups):
        account = accounts[account_id]
        for slot in topups[day, account_id]:
            account.add(slot)
        for withdrawal in account.withdrawals:
            if not withdrawal.paid:
                account.pay(withdrawal)
                retry_outcomes[withdrawal] = [
                    retry_outcomes[withdrawal][0] + 1,
                    day if withdrawal.paid else None,
                ]
    expected = [
        (w.account, w.seq, w.order, w.amount, *outcome)
        for w, outcome in retry_outcomes.items()
    ]
    assert_same_rows(retry_failed_withdrawals(spark, data.folder), expected)


@parametrize_datasets("shared", "odd", "hot", "empty")
def test_keyed_overwrite_audit_matches_reference(spark, data):
    slots = by_hand.build_slots(data.rows("balances"))
    withdrawals = by_hand.build_withdrawals(data.rows("withdrawals"))
    slots_by_key = defaultdict(list)
    drawn_by_key = defaultdict(int)
    for slot in slots:
        slots_by_key[slot.account, slot.order].append(slot)
    for account in by_hand.build_accounts(slots, withdrawals).values():
        for withdrawal in account.withdrawals:
            account.pay(withdrawal)
            for draw in withdrawal.draws:
                drawn_by_key[draw.slot.account, draw.slot.order] += draw.taken
                for slot in slots_by_key[draw.slot.account, draw.slot.order]:
                    slot.value, slot.open = draw.after, draw.after > 0
    expected = []
    for key, group in slots_by_key.items():
        opening = sum(slot.start for slot in group)
        closing = sum(slot.value for slot in group)
        if len(group) > 1 and key in drawn_by_key:
            expected.append(
                (
                    *key,
                    len(group),
                    opening,
                    drawn_by_key[key],
                    closing,
                    closing + drawn_by_key[key] - opening,
                )
            )
    assert bool(expected) == bool(slots)
    assert_same_rows(keyed_overwrite_audit(spark, data.folder), expected)


def test_keyed_overwrite_audit_on_in_memory_rows(spark):
    slots = [(1, 1, 10.0, "AVAILABLE"), (1, 1, 0.0, by_hand.SPENT_STATUS)]
    assert_same_rows(
        audit_overwrites_in_rows(spark, slots, [(1, 1, 3.0)]), [(1, 1, 2, 10, 3, 14, 7)]
    )
    assert_same_rows(
        slots_from_rows(spark, slots, strict=True).select("initial_balance"),
        [(10,), (0,)],
    )
    for inputs_with_null in [([(1, 1, 10.0, None)], []), (slots, [(1, None, 3.0)])]:
        with pytest.raises(InvalidInput, match="has a null"):
            audit_overwrites_in_rows(spark, *inputs_with_null)
