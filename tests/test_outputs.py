"""Tests for job outputs: atomic commits, idempotent reruns, and using one run's output as the next run's input."""

from datetime import timedelta
from pathlib import Path

import pytest

from slotdraw import OutputFolder
from slotdraw.plans import controls, csv_intake, ledger, slot_maintenance
from slotdraw.plans.daily_runs import daily_settlement_runs
from slotdraw.schemas import BALANCES, WITHDRAWALS
from slotdraw.sources.scratch import (
    keeping_only_result,
    get_shared_folder,
    materialize,
    temporary_scratch,
)
from tests.datasets import MONDAY, build_dataset
from tests.support import assert_same_rows, assert_same_table


def test_nothing_is_committed_when_one_table_write_fails(spark, tmp_path):
    OutputFolder(spark, tmp_path).publish("numbers", spark.range(1))
    failing_df = spark.range(1).selectExpr(
        "string(raise_error('made-up failure')) AS never"
    )
    with pytest.raises(Exception, match="made-up failure"):
        OutputFolder(spark, tmp_path).publish(
            "numbers", spark.range(2), side=failing_df
        )
    output = OutputFolder(spark, tmp_path)
    assert len(output.commits) == 1 and output.latest("numbers").count() == 1


def test_temporary_scratch_uses_shared_folder_and_removes_only_its_own_tables(spark):
    outer_df = materialize(spark.range(1))
    with temporary_scratch(spark):
        scratch_file = Path(
            materialize(spark.range(1)).inputFiles()[0].removeprefix("file://")
        )
        assert scratch_file.exists() and scratch_file.is_relative_to(
            get_shared_folder(spark).removeprefix("file:")
        )
    assert not scratch_file.exists() and outer_df.count() == 1


def test_scratch_cleanup_removes_intermediate_tables_and_keeps_result(spark):
    with keeping_only_result(spark) as location:
        intermediate_df = materialize(spark.range(3))
        scratch_file = Path(intermediate_df.inputFiles()[0].removeprefix("file://"))
        result_df = materialize(intermediate_df.filter("id > 0"), location)
    assert not scratch_file.exists() and result_df.count() == 2


def test_closing_balances_feed_next_run_and_reruns_are_idempotent(spark, tmp_path):
    monday = build_dataset(
        tmp_path / "monday",
        balances=[(1, 1, 5.0, None), (1, 2, 9.1, None)],
        withdrawals=[(1, 1, 7.0)],
    )
    tuesday = build_dataset(
        tmp_path / "tuesday", withdrawals=[(1, 2, 7.11), (1, 3, 7.1)]
    )
    for _ in range(2):
        ledger.closing_balances(spark, monday.folder, tuesday.folder)
    outcomes_df = ledger.withdrawal_outcomes(spark, tuesday.folder)
    assert_same_rows(
        outcomes_df.select("withdraw_order", "paid", "slots_drawn"),
        [(2, False, 0), (3, True, 1)],
    )


def test_settlement_jobs_read_ingested_files(spark, odd, tmp_path):
    slots_df = csv_intake.load_balance_files(spark, odd.folder, tmp_path)
    withdrawals_df = csv_intake.load_withdrawal_files(spark, odd.folder, tmp_path)
    totals_df = controls.account_reconciliation(spark, tmp_path).selectExpr(
        "sum(slots)", "sum(paid_count + failed_count)"
    )
    assert tuple(totals_df.first()) == (slots_df.count(), withdrawals_df.count())


@pytest.mark.parametrize(
    "job, table",
    [
        (slot_maintenance.apply_balance_changes, "balance_changes"),
        (slot_maintenance.upsert_balance_feed, "balance_feed"),
    ],
)
def test_slot_merge_is_idempotent(spark, odd, tmp_path, job, table):
    rerun_data = build_dataset(tmp_path, **{table: odd.rows(table)})
    first_run_df = job(spark, odd.folder, rerun_data.folder)
    assert_same_rows(
        job(spark, rerun_data.folder).select(*BALANCES.columns),
        first_run_df.select(*BALANCES.columns),
    )


def test_strictly_settled_and_quarantined_counts_sum_to_input_count(
    spark, odd, tmp_path
):
    settled_df = ledger.strict_settlement(spark, odd.folder, tmp_path)
    quarantined_df = (
        OutputFolder(spark, tmp_path)
        .latest("quarantine")
        .filter("source = 'withdrawals'")
    )
    assert settled_df.count() + quarantined_df.count() == len(odd.rows("withdrawals"))


def test_daily_runs_resume_from_last_commit(spark, odd, tmp_path):
    for days in (0, 5, 5, 6):
        daily_settlement_runs(
            spark, odd.folder, tmp_path, through=MONDAY.date() + timedelta(days=days)
        )
    assert_same_table(
        daily_settlement_runs(spark, odd.folder, tmp_path),
        odd.by_sql(daily_settlement_runs),
    )
    assert len(OutputFolder(spark, tmp_path).commits) == 4


def test_late_arriving_request_is_booked_on_next_day(spark, tmp_path):
    data = build_dataset(
        tmp_path / "in",
        balances=[(1, 1, 10.0, None)],
        withdrawal_feed=[(1, 1, 2, 3.0, None, MONDAY)],
    )
    daily_settlement_runs(spark, data.folder, tmp_path / "out")
    data.add(
        "withdrawal_feed", [(2, 1, 1, 4.0, None, MONDAY), (3, 1, 2, 3.0, None, MONDAY)]
    )
    totals_df = daily_settlement_runs(spark, data.folder, tmp_path / "out").select(
        "run_date", "drawn_total", "funds_left"
    )
    assert_same_rows(
        totals_df, [(MONDAY.date(), 3, 7), (MONDAY.date() + timedelta(days=1), 4, 3)]
    )


def test_closing_balances_rejects_overwriting_input_slots(spark, tmp_path):
    slot_lines, withdrawal_lines = (
        [("a.csv", 1, ",".join(table.columns))] for table in (BALANCES, WITHDRAWALS)
    )
    slot_lines.append(("a.csv", 2, "1,1,100,"))
    withdrawal_lines.append(("a.csv", 2, "1,1,30"))
    build_dataset(tmp_path, balance_lines=slot_lines, withdrawal_lines=withdrawal_lines)
    csv_intake.load_balance_files(spark, tmp_path, tmp_path)
    csv_intake.load_withdrawal_files(spark, tmp_path, tmp_path)
    with pytest.raises(ValueError, match="would replace the opening ones"):
        ledger.closing_balances(spark, tmp_path, f"file://{tmp_path}/")
    assert (
        ledger.closing_balances(spark, tmp_path, tmp_path / "next")
        .first()
        .available_balance
        == 70
    )
