"""Test each job against manually calculated results for one small dataset.

Account 1 has open slots of 10, 20 and 5, plus a spent slot. Two withdrawals of 4 with a duplicate key are both
paid, withdrawals of 100 and 50 fail, and a withdrawal of 12 is paid from two slots. Account 2 has only a spent
slot, account 3 has no slots, and account 4 has no withdrawals.
"""

from datetime import timedelta
from decimal import Decimal

import pytest

from slotdraw.plans import (
    controls,
    daily_runs,
    data_quality,
    feed_quality,
    funding,
    ledger,
    slot_maintenance,
    what_if,
)
from tests.by_hand import SPENT_STATUS
from tests.datasets import MONDAY, build_dataset
from tests.support import assert_same_rows

OPEN_STATUS = "AVAILABLE"
NOON = MONDAY + timedelta(hours=12)
TUESDAY = MONDAY + timedelta(days=1)
TABLES = {
    "balances": [
        (1, 1, 10.0, OPEN_STATUS),
        (1, 2, 7.0, SPENT_STATUS),
        (1, 3, 20.0, "BLOCKED"),
        (1, 6, 5.0, OPEN_STATUS),
        (2, 1, 0.0, SPENT_STATUS),
        (4, 1, 3.005, " available"),
    ],
    "withdrawals": [
        (1, 4, 12.0),
        (1, 1, 4.0),
        (1, 1, 4.0),
        (1, 2, 100.0),
        (1, 3, 50.0),
        (2, 1, 1.0),
        (3, 1, 2.0),
    ],
    "withdrawal_feed": [
        (1, 1, 2, 30.0, NOON - timedelta(minutes=10), NOON),
        (2, 1, 1, 8.0, TUESDAY, TUESDAY),
        (3, 1, 2, 31.0, None, TUESDAY),
    ],
    "balance_feed": [
        (1, 2, 1, 6.0, OPEN_STATUS, MONDAY),
        (2, 2, 1, 9.0, OPEN_STATUS, NOON),
        (3, 3, 1, 2.0, None, NOON),
    ],
    "balance_changes": [
        (2, 2, 1, 8.0, SPENT_STATUS, NOON),
        (1, 2, 1, 1.0, OPEN_STATUS, TUESDAY),
        (3, 9, 9, 1.0, OPEN_STATUS, NOON),
    ],
}
UNCHANGED_BALANCES = [row for row in TABLES["balances"] if row[0] != 2]
EXPECTED = {
    ledger.withdrawal_outcomes: [
        (1, 1, 1, 4, True, 1, 0, 4),
        (1, 2, 1, 4, True, 1, 4, 8),
        (1, 3, 2, 100, False, 0, 8, 8),
        (1, 4, 3, 50, False, 0, 8, 8),
        (1, 5, 4, 12, True, 2, 8, 20),
        (2, 1, 1, 1, False, 0, 0, 0),
        (3, 1, 1, 2, False, 0, 0, 0),
    ],
    ledger.allocation_ledger: [
        (1, 1, 1, 1, 1, 10, 4, 6, 0),
        (1, 2, 1, 1, 1, 6, 4, 2, 0),
        (1, 5, 1, 4, 1, 2, 2, 0, 10),
        (1, 5, 2, 4, 3, 20, 10, 10, 0),
    ],
    ledger.failed_withdrawals: [
        (1, 3, 2, 100, 27, 73, "insufficient"),
        (1, 4, 3, 50, 27, 23, "insufficient"),
        (2, 1, 1, 1, 0, 1, "all_closed"),
        (3, 1, 1, 2, 0, 2, "no_slots"),
    ],
    ledger.closing_balances: [
        (1, 1, 1, 10, 0, SPENT_STATUS),
        (1, 2, 2, 7, 7, SPENT_STATUS),
        (1, 3, 3, 20, 10, OPEN_STATUS),
        (1, 4, 6, 5, 5, OPEN_STATUS),
        (2, 1, 1, 0, 0, SPENT_STATUS),
        (4, 1, 1, Decimal("3.01"), Decimal("3.01"), " available"),
    ],
    ledger.unaffected_slots: [
        (1, 2, 7, SPENT_STATUS, "closed"),
        (1, 6, 5, OPEN_STATUS, "not_reached"),
        (2, 1, 0, SPENT_STATUS, "closed"),
        (4, 1, Decimal("3.01"), " available", "not_reached"),
    ],
    ledger.slot_usage: [(1, 1, 1, 3, 10, 1, 4, True), (1, 2, 3, 1, 10, 4, 4, False)],
    ledger.strict_settlement: [
        (1, 2, 100, False, 35, None),
        (1, 3, 50, False, 35, None),
        (1, 4, 12, True, 23, 3),
        (2, 1, 1, False, 0, None),
        (3, 1, 2, False, 0, None),
    ],
    controls.account_reconciliation: [
        (1, 4, 3, 2, 42, 20, 22, 20, 150),
        (2, 1, 0, 1, 0, 0, 0, 0, 1),
        (3, 0, 0, 1, 0, 0, 0, 0, 2),
        (4, 1, 0, 0, Decimal("3.01"), 0, Decimal("3.01"), 0, 0),
    ],
    controls.settlement_control_totals: [
        ("paid", "1", 2, 1, 8),
        ("paid", "2", 1, 1, 12),
        ("paid", "all", 3, 1, 20),
        ("failed", "0", 4, 3, 153),
        ("failed", "all", 4, 3, 153),
        ("all", "all", 7, 3, 173),
    ],
    controls.drawn_by_input_status: [
        (OPEN_STATUS, 2, 1, 15, 10),
        (SPENT_STATUS, 2, 0, 7, 0),
        ("BLOCKED", 1, 1, 20, 10),
        (" available", 1, 0, Decimal("3.01"), 0),
    ],
    controls.repeat_payments: [(1, 1, 2, 2, 8, 4)],
    controls.top_failing_accounts: [
        (1, 1, 2, 150, 0.4),
        (2, 3, 1, 2, 1),
        (3, 2, 1, 1, 1),
    ],
    controls.failure_runs: [
        (1, 1, 2, 3, 2, 150, True),
        (2, 1, 1, 1, 1, 1, False),
        (3, 1, 1, 1, 1, 2, False),
    ],
    controls.account_statements: [
        (
            1,
            1,
            35,
            [
                (1, 4, True),
                (1, 4, True),
                (2, 100, False),
                (3, 50, False),
                (4, 12, True),
            ],
            15,
        ),
        (2, 1, 0, [(1, 1, False)], 0),
        (3, 1, 0, [(1, 2, False)], 0),
    ],
    funding.account_capacity: [
        (1, 4, 3, 35, 7, 1),
        (2, 1, 0, 0, 0, None),
        (4, 1, 1, Decimal("3.01"), 0, 1),
    ],
    funding.open_slot_queue: [
        (1, 1, 1, 10, 0, 10),
        (1, 2, 3, 20, 10, 30),
        (1, 3, 6, 5, 30, 35),
        (4, 1, 1, Decimal("3.01"), 0, Decimal("3.01")),
    ],
    funding.withdrawals_without_slots: [(2, 1, 1, "all_closed"), (3, 1, 2, "no_slots")],
    funding.single_withdrawal_quotes: [
        (1, 1, 1, 4, 3, True, 1, 1, 4),
        (1, 2, 1, 4, 3, True, 1, 1, 4),
        (1, 3, 2, 100, 3, False, None, None, None),
        (1, 4, 3, 50, 3, False, None, None, None),
        (1, 5, 4, 12, 3, True, 2, 3, 2),
        (2, 1, 1, 1, 0, False, None, None, None),
        (3, 1, 1, 2, 0, False, None, None, None),
    ],
    funding.funding_gaps: [
        (1, 35, 170, 135, 2, 2, 73),
        (2, 0, 1, 1, 1, 0, 1),
        (3, 0, 2, 2, 1, 0, 2),
    ],
    data_quality.domain_violations: [
        ("balances", 4, 1, 3.005, "sub_cent"),
        ("withdrawals", 1, 1, 4, "repeated_key"),
        ("withdrawals", 1, 1, 4, "repeated_key"),
    ],
    data_quality.repeated_keys: [("withdrawals", 1, 1, 2, 4, 4, False)],
    data_quality.order_gaps: [("balances", 1, 4, 5, 2)],
    data_quality.slot_status_audit: [
        (1, 2, 7, SPENT_STATUS, OPEN_STATUS, "closed_with_money"),
        (1, 3, 20, "BLOCKED", OPEN_STATUS, "unknown"),
        (4, 1, Decimal("3.01"), " available", OPEN_STATUS, "lookalike"),
    ],
    feed_quality.conflicting_redeliveries: [
        ("withdrawal_feed", 1, 2, 2, 30, 31, 1),
        ("balance_feed", 2, 1, 2, 6, 9, 3),
    ],
    feed_quality.feed_patience_profile: [
        *((minutes, 2, 1, 30, 0.5) for minutes in (0, 1, 5)),
        *((minutes, 2, 0, 0, 0) for minutes in (15, 60, 360, 1440, 5760)),
    ],
    slot_maintenance.apply_balance_changes: [
        (2, 1, 0, 1, OPEN_STATUS, 1, False),
        *(
            (account, order, value, value, status, None, True)
            for account, order, value, status in UNCHANGED_BALANCES
        ),
    ],
    slot_maintenance.upsert_balance_feed: [
        (2, 1, 9, OPEN_STATUS, "updated", 2),
        (3, 1, 2, None, "inserted", 3),
        *((*row, "kept", None) for row in UNCHANGED_BALANCES),
    ],
    slot_maintenance.balance_change_history: [
        (2, 2, 1, 1, 8, SPENT_STATUS, NOON, TUESDAY),
        (1, 2, 1, 2, 1, OPEN_STATUS, TUESDAY, None),
    ],
    slot_maintenance.slots_as_of: [
        (MONDAY.date(), 2, 1, 8, SPENT_STATUS, 2, NOON),
        (TUESDAY.date(), 2, 1, 1, OPEN_STATUS, 1, TUESDAY),
        *(
            (day.date(), *row, None, None)
            for day in (MONDAY, TUESDAY)
            for row in UNCHANGED_BALANCES
        ),
    ],
    daily_runs.daily_settlement_runs: [
        (MONDAY.date(), 1, 1, 0, 30, 5),
        (TUESDAY.date(), 1, 0, 1, 0, 5),
    ],
    what_if.resettle_after_changes: [(2, 1, 1, 1, False, True)],
    what_if.status_policy_impact: [(1, 5, 4, 12, True, False)],
    what_if.late_arrival_impact: [
        (1, 2, 30, NOON, True, False),
        (1, 1, 8, TUESDAY, False, True),
    ],
}


@pytest.fixture(scope="module")
def book(tmp_path_factory):
    return build_dataset(tmp_path_factory.mktemp("book"), **TABLES).folder


@pytest.mark.parametrize("job", EXPECTED)
def test_worked_example(spark, book, job):
    assert_same_rows(job(spark, book), EXPECTED[job])


@pytest.mark.parametrize(
    "days, expected",
    [(-1, (0, SPENT_STATUS, None, None)), (30, (1, OPEN_STATUS, 1, TUESDAY))],
)
def test_slots_as_of_day_without_changes(spark, book, days, expected):
    day = MONDAY.date() + timedelta(days=days)
    expected_rows = [
        (day, 2, 1, *expected),
        *((day, *row, None, None) for row in UNCHANGED_BALANCES),
    ]
    assert_same_rows(slot_maintenance.slots_as_of(spark, book, day=day), expected_rows)


def test_flags_outliers_beyond_ten_deviations_from_median(spark, tmp_path):
    amounts = [4.0, 4.0, 4.0, 5.0, 5.0, 6.0, 6.0, 6.0, 15.0, 16.0]
    rows = [
        (account, order, amount)
        for account in (0, 1)
        for order, amount in enumerate(amounts[account:])
    ]
    outliers_df = data_quality.unusual_withdrawals(
        spark, build_dataset(tmp_path, withdrawals=rows).folder
    )
    assert_same_rows(outliers_df, [(0, 9, 16, 5, 1)])
