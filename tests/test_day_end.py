"""Test the day-end close against a reference that applies each day's top-ups, corrections and withdrawals in order."""

from collections import defaultdict
from datetime import timedelta

from slotdraw import OutputFolder
from slotdraw.plans.day_end import day_end_close
from slotdraw.schemas import BALANCES
from tests import by_hand
from tests.datasets import MONDAY, build_dataset
from tests.support import assert_same_rows, parametrize_datasets


def reference_day_end_close(data):
    """Return the expected daily movements, withdrawals and closing slots."""
    accounts = by_hand.build_accounts(by_hand.build_slots(data.rows("balances")), [])
    daily_events = defaultdict(lambda: ([], [], []))
    for slot in by_hand.first_deliveries(
        by_hand.build_slots(data.rows("balance_feed"))
    ):
        daily_events[slot.row["received_at"].date(), slot.account][0].append(slot)
    for row in sorted(
        data.rows("balance_changes"),
        key=lambda row: (row["changed_at"], row["change_id"]),
    ):
        slot_row = row | {
            "available_balance": row["new_available_balance"],
            "status": row["new_status"],
        }
        for change in by_hand.build_slots([slot_row]):
            daily_events[row["changed_at"].date(), change.account][1].append(change)
    requests = by_hand.first_deliveries(
        by_hand.build_withdrawals(data.rows("withdrawal_feed"))
    )
    for request in sorted(requests, key=by_hand.numbered):
        daily_events[request.row["received_at"].date(), request.account][2].append(
            request
        )

    def get_available_funds():
        return sum(slot.value for slot in account.slots if slot.open)

    movements = []
    for (day, account_id), (topups, changes, withdrawals) in sorted(
        daily_events.items()
    ):
        account, has_activity = accounts[account_id], bool(withdrawals)
        opening_funds = get_available_funds()
        for topup in topups:
            if all(slot.order != topup.order for slot in account.slots):
                account.add(topup)
                has_activity = True
        after_topups = get_available_funds()
        for change in changes:
            for slot in (slot for slot in account.slots if slot.order == change.order):
                slot.value, slot.open, slot.status, slot.walked = (
                    change.value,
                    change.open,
                    change.status,
                    False,
                )
                has_activity = True
        after_changes = get_available_funds()
        for withdrawal in withdrawals:
            account.pay(withdrawal)
        if has_activity:
            deltas = (
                after_topups - opening_funds,
                after_changes - after_topups,
                after_changes - get_available_funds(),
            )
            movements.append(
                (day, account_id, opening_funds, *deltas, get_available_funds())
            )
    return (
        movements,
        requests,
        [slot for account in accounts.values() for slot in account.slots],
    )


def check_day_end_close(spark, data, output_dir):
    movements, requests, slots = reference_day_end_close(data)
    assert_same_rows(day_end_close(spark, data.folder, output_dir), movements)
    closing_balances = [
        (
            s.account,
            s.order,
            s.value,
            by_hand.status_for_balance(s.value) if s.walked else s.status,
        )
        for s in slots
    ]
    assert_same_rows(
        OutputFolder(spark, output_dir).latest("balances").select(*BALANCES.columns),
        closing_balances,
    )
    return requests


@parametrize_datasets("shared", "hot", "empty")
def test_movements_and_closing_slots_match_reference(spark, data, tmp_path):
    check_day_end_close(spark, data, tmp_path)


def test_incremental_close_is_idempotent(spark, odd, tmp_path):
    for days in (5, 5, 6):
        day_end_close(
            spark, odd.folder, tmp_path, through=MONDAY.date() + timedelta(days=days)
        )
    requests = check_day_end_close(spark, odd, tmp_path)
    output = OutputFolder(spark, tmp_path)
    outcomes = output.appended("outcomes").select(
        "account_id", "withdraw_order", "paid", "funds_left"
    )
    assert_same_rows(
        outcomes, [(w.account, w.order, w.paid, w.funds_left) for w in requests]
    )
    assert len(output.commits) == 3
    quarantine_counts = dict(
        output.latest("quarantine").groupBy("source").count().collect()
    )
    balances = odd.rows("balances")
    assert len(quarantine_counts) == 4 and quarantine_counts["balances"] == len(
        balances
    ) - len(by_hand.build_slots(balances))


def test_late_arriving_rows_are_posted_next_day_unless_superseded(spark, tmp_path):
    data = build_dataset(
        tmp_path / "in",
        balances=[(1, 1, 10.0, None), (1, 2, 10.0, None)],
        balance_feed=[],
        balance_changes=[(5, 1, 1, 20.0, None, MONDAY)],
        withdrawal_feed=[],
    )
    day_end_close(spark, data.folder, tmp_path / "out")
    data.add(
        "balance_changes",
        [(4, 1, 1, 99.0, None, MONDAY), (3, 1, 2, 11.0, None, MONDAY)],
    )
    data.add("balance_feed", [(1, 1, 3, 4.0, None, MONDAY)]).add(
        "withdrawal_feed", [(1, 1, 1, 33.0, None, MONDAY)]
    )
    expected = [
        (MONDAY.date(), 1, 20, 0, 10, 0, 30),
        (MONDAY.date() + timedelta(days=1), 1, 30, 4, 1, 33, 2),
    ]
    assert_same_rows(day_end_close(spark, data.folder, tmp_path / "out"), expected)
