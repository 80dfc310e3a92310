"""Test that estimates stay within their documented error bounds."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import timedelta

import pytest

from slotdraw.plans import estimates
from tests import by_hand
from tests.datasets import build_dataset
from tests.support import parametrize_datasets

on_all_datasets = parametrize_datasets("shared", "odd", "empty")


def reference_settlement(data):
    return by_hand.settle(
        by_hand.build_slots(data.rows("balances")),
        by_hand.build_withdrawals(data.rows("withdrawals")),
    )


@on_all_datasets
def test_quantiles_are_within_rank_error_bound(spark, data):
    amounts = defaultdict(list)
    for account in reference_settlement(data).values():
        for withdrawal in account.withdrawals:
            amounts["paid" if withdrawal.paid else "failed"].append(withdrawal.amount)
    rows = estimates.approx_amount_quantiles(spark, data.folder).collect()
    assert sorted(row[:2] for row in rows) == [
        (name, p) for name in sorted(amounts) for p in (1, 25, 50, 75, 90, 99)
    ]
    for outcome, percentile, count, amount in rows:
        sorted_amounts = sorted(amounts[outcome])
        min_rank = bisect_left(sorted_amounts, amount) + 1
        max_rank = bisect_right(sorted_amounts, amount)
        tolerance = count / 1000 + 1
        assert count == len(sorted_amounts) and min_rank <= max_rank
        assert min_rank - tolerance <= count * percentile / 100 <= max_rank + tolerance


@on_all_datasets
def test_daily_and_weekly_distinct_account_counts_are_within_tolerance(spark, data):
    accounts_by_day = defaultdict(list)
    for row in data.rows("withdrawal_feed"):
        if row["account_id"] is not None:
            accounts_by_day[row["received_at"].date()].append(row["account_id"])
    rows = estimates.approx_daily_accounts(spark, data.folder).collect()
    assert sorted(row.received_date for row in rows) == sorted(accounts_by_day)
    for day, deliveries, daily_estimate, weekly_estimate in rows:
        weekly_accounts = {
            account
            for days_ago in range(7)
            for account in accounts_by_day.get(day - timedelta(days_ago), [])
        }
        assert deliveries == len(accounts_by_day[day])
        assert (daily_estimate, weekly_estimate) == pytest.approx(
            (len(set(accounts_by_day[day])), len(weekly_accounts)), rel=0.05, abs=2
        )


def check_heavy_accounts(spark, data):
    counts = Counter(
        row["account_id"]
        for row in data.rows("withdrawals")
        if row["account_id"] is not None
    )
    rows = estimates.approx_heavy_accounts(spark, data.folder).collect()
    total = counts.total()
    assert {row.account_id for row in rows} >= {
        account for account, n in counts.items() if n >= 0.005 * total
    }
    for account, estimated_rows, total_rows in rows:
        assert total_rows == total and counts[account] >= 0.003 * total
        assert abs(estimated_rows - counts[account]) <= 0.001 * total


@on_all_datasets
def test_finds_heavy_hitter_accounts(spark, data):
    check_heavy_accounts(spark, data)


def test_finds_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark, tmp_path):
    data = build_dataset(tmp_path)
    for file_index in range(4):
        accounts = [
            *range(file_index * 50_000, (file_index + 1) * 50_000),
            *[-1] * 260,
            *[-2] * 150,
            *[-3] * 200 * file_index,
        ]
        data.add("withdrawals", [(account, None, None) for account in accounts])
    check_heavy_accounts(spark, data)


def account_failure_flags(data):
    return [
        any(not w.paid for w in account.withdrawals)
        for account in reference_settlement(data).values()
        if account.withdrawals
    ]


@on_all_datasets
def test_failure_share_is_exact_when_all_accounts_are_sampled(spark, data):
    flags = account_failure_flags(data)
    expected_share = pytest.approx(sum(flags) / len(flags)) if flags else None
    assert estimates.sampled_failure_share(spark, data.folder).collect() == [
        (len(flags), len(flags), expected_share)
    ]


def test_sampled_failure_share_is_within_tolerance_and_deterministic(spark, shared):
    flags = account_failure_flags(shared)
    first, second = (
        estimates.sampled_failure_share(spark, shared.folder, 2000).first()
        for _ in range(2)
    )
    assert (
        first
        == second
        == (len(flags), 2000, pytest.approx(sum(flags) / len(flags), abs=0.025))
    )
