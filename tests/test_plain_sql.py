"""Compare every batch job that can be expressed in SQL against its reference query."""

import pytest

from slotdraw.plans import (
    controls,
    daily_runs,
    data_quality,
    feed_quality,
    funding,
    ledger,
    reports,
    slot_maintenance,
    what_if,
)
from tests.support import assert_same_table, parametrize_datasets

# Jobs that have their own hot-key handling, or use a part of the journal that no other job in this list covers.
SPLITTING_JOBS = [
    reports.withdrawal_report_ordered,
    ledger.closing_balances,
    ledger.failed_withdrawals,
    controls.failure_runs,
    funding.open_slot_queue,
    funding.single_withdrawal_quotes,
    funding.funding_gaps,
    data_quality.order_gaps,
    data_quality.unusual_withdrawals,
    slot_maintenance.balance_change_history,
    what_if.resettle_after_changes,
    what_if.late_arrival_impact,
]
JOBS = [
    *SPLITTING_JOBS,
    reports.withdrawal_report,
    ledger.withdrawal_outcomes,
    ledger.allocation_ledger,
    ledger.unaffected_slots,
    ledger.slot_usage,
    ledger.strict_settlement,
    controls.account_reconciliation,
    controls.settlement_control_totals,
    controls.drawn_by_input_status,
    controls.repeat_payments,
    controls.top_failing_accounts,
    controls.account_statements,
    funding.account_capacity,
    funding.withdrawals_without_slots,
    data_quality.domain_violations,
    data_quality.repeated_keys,
    data_quality.slot_status_audit,
    feed_quality.conflicting_redeliveries,
    feed_quality.feed_patience_profile,
    what_if.status_policy_impact,
    slot_maintenance.apply_balance_changes,
    slot_maintenance.upsert_balance_feed,
    slot_maintenance.slots_as_of,
    daily_runs.daily_settlement_runs,
]


@parametrize_datasets("shared", "odd")
@pytest.mark.parametrize("job", JOBS)
def test_job_matches_reference_sql(spark, data, job):
    expected = data.by_sql(job)
    assert len(expected) > 0
    assert_same_table(job(spark, data.folder), expected)


@pytest.mark.parametrize("job", SPLITTING_JOBS)
def test_hot_key_splitting_preserves_results(spark, hot, job):
    assert_same_table(job(spark, hot.folder), hot.by_sql(job))


@pytest.mark.parametrize("job", JOBS)
def test_empty_input_returns_no_rows(spark, empty, job):
    assert job(spark, empty.folder).collect() == []
