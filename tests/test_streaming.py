"""Test that streaming jobs match batch results across micro-batch splits, restarts and failures."""

import inspect
import os
from collections import Counter, defaultdict
from datetime import timedelta
from decimal import Decimal

import pytest

from slotdraw import OutputFolder, Settlement
from slotdraw.schemas import BALANCE_FEED, BALANCES, WITHDRAWAL_FEED
from slotdraw.session import STATE_STORE_PROVIDER_KEY
from slotdraw.sources.outputs import Commit
from slotdraw.sources.tables import read_table, create_local_df, stream_table
from slotdraw.streaming import landing, restating, settling, slot_changes, state
from slotdraw.streaming.job import BufferingJob
from tests import by_hand
from tests.datasets import MONDAY, build_dataset, write_files
from tests.support import (
    assert_same_rows,
    assert_same_table,
    hot_key_threshold,
    parametrize_datasets,
    settings,
)

JOBS_WITH_SQL = [
    landing.stream_first_deliveries,
    landing.stream_hourly_demand,
    settling.stream_withdrawal_decisions,
    settling.stream_event_time_ledger,
    restating.stream_restated_balances,
    slot_changes.stream_balance_changes,
]
OTHER_JOBS = [
    settling.stream_settlement_with_topups,
    settling.stream_withdrawal_files,
    restating.stream_correction_entries,
]
# Split points for each stream, chosen so that the feeds take turns running ahead of each other.
SPLIT_FRACTIONS = {
    "withdrawal_feed": [0, 0.3, 0.8, 1],
    "balance_feed": [0, 0.5, 0.6, 1],
    "balance_changes": [0, 0.3, 0.6, 1],
}
SINGLE_SLOT_LINES = [
    ("slots.csv", 1, "account_id,balance_order,available_balance"),
    ("slots.csv", 2, "1,1,100"),
]


def make_withdrawal_lines(file_name, amount):
    return [
        (file_name, 1, "account_id,withdraw_order,withdraw_amount"),
        (file_name, 2, f"1,1,{amount}"),
    ]


def run_with_restarts(spark, source, base_dir, job, monkeypatch):
    """Deliver the streams in three batches, restarting the job for each.

    Ties in arrival time are sorted by descending delivery ID to exercise the worst-case split.
    """
    input_data = build_dataset(base_dir / "in", balances=source.rows("balances"))
    monkeypatch.setattr(state, "SNAPSHOT_EVERY", 2)
    for batch in range(3):
        for table, fractions in SPLIT_FRACTIONS.items():
            rows = source.rows(table)
            if table != "balance_changes":
                rows.sort(key=lambda row: (row["received_at"], -row["delivery_id"]))
            input_data.add(
                table,
                rows[
                    int(fractions[batch] * len(rows)) : int(
                        fractions[batch + 1] * len(rows)
                    )
                ],
            )
        is_buffered = "more_to_come" in inspect.signature(job).parameters
        result = job(
            spark,
            input_data.folder,
            base_dir / "out",
            **({"more_to_come": batch < 2} if is_buffered else {}),
        )
    return result


@pytest.mark.parametrize("job", JOBS_WITH_SQL)
def test_stream_matches_reference_sql(spark, shared, job):
    assert_same_table(job(spark, shared.folder), shared.by_sql(job))


@pytest.mark.parametrize("job", JOBS_WITH_SQL)
def test_batch_splits_and_restarts_do_not_affect_results(
    spark, odd, tmp_path, monkeypatch, job
):
    assert_same_table(
        run_with_restarts(spark, odd, tmp_path, job, monkeypatch), odd.by_sql(job)
    )


@pytest.mark.parametrize("job", JOBS_WITH_SQL + OTHER_JOBS)
def test_empty_streams_return_no_rows(spark, empty, job):
    assert job(spark, empty.folder).collect() == []


@pytest.mark.parametrize(
    "failing_step", ["between two tables of a commit", "just after a commit"]
)
def test_failure_recovery_does_not_duplicate_payments(
    spark, odd, tmp_path, monkeypatch, failing_step
):
    job = settling.stream_withdrawal_decisions
    target_cls, method_name = (
        (Commit, "write")
        if failing_step.startswith("between")
        else (BufferingJob, "_land")
    )
    original = getattr(target_cls, method_name)

    def fail_after_call(self, first_arg, *args):
        result = original(self, first_arg, *args)
        if target_cls is BufferingJob or first_arg == "slots_changes":
            raise RuntimeError("made-up failure")
        return result

    with monkeypatch.context() as patch, pytest.raises(
        Exception, match="made-up failure"
    ):
        patch.setattr(target_cls, method_name, fail_after_call)
        job(spark, odd.folder, tmp_path)
    assert_same_table(job(spark, odd.folder, tmp_path), odd.by_sql(job))
    commits = OutputFolder(spark, tmp_path).commits
    assert_same_table(job(spark, odd.folder, tmp_path), odd.by_sql(job))
    assert OutputFolder(spark, tmp_path).commits == commits


def test_skipped_late_and_undated_deliveries_go_to_side_outputs(spark, odd, tmp_path):
    settling.stream_event_time_ledger(spark, odd.folder, tmp_path)
    output = OutputFolder(spark, tmp_path)
    valid = by_hand.build_withdrawals(odd.rows("withdrawal_feed"))
    skipped_ids = {row["delivery_id"] for row in odd.rows("withdrawal_feed")} - {
        w.row["delivery_id"] for w in valid
    }
    assert_same_rows(
        output.appended("quarantine").select("delivery_id"), zip(skipped_ids)
    )
    late_or_undated = [
        (row["delivery_id"], "too_late" if row["requested_at"] else "undated")
        for row in (request.row for request in by_hand.first_deliveries(valid))
        if row["requested_at"] is None
        or row["received_at"] - row["requested_at"] > timedelta(hours=1)
    ]
    assert_same_rows(
        output.appended("set_aside").select("delivery_id", "reason"), late_or_undated
    )


@pytest.mark.parametrize(
    "slack, decided, overtaken", [(0, [1, 2], [3]), (5, [3, 2], [])]
)
def test_out_of_order_delivery_replaces_request_only_while_buffered(
    spark, tmp_path, slack, decided, overtaken
):
    hours = [MONDAY + timedelta(hours=hour) for hour in range(3)]
    job = settling.stream_withdrawal_decisions
    feed = [(1, 1, 1, 5.0, None, hours[1]), (2, 1, 2, 6.0, None, hours[2])]
    input_data = build_dataset(tmp_path / "in", balances=[], withdrawal_feed=feed)
    job(
        spark,
        input_data.folder,
        tmp_path / "out",
        more_to_come=True,
        slack=timedelta(hours=slack),
    )
    input_data.add("withdrawal_feed", [(3, 1, 1, 7.0, None, hours[0])])
    assert_same_rows(
        job(spark, input_data.folder, tmp_path / "out").select("delivery_id"),
        zip(decided),
    )
    quarantine_df = (
        OutputFolder(spark, tmp_path / "out")
        .appended("quarantine")
        .filter("reason = 'overtaken'")
    )
    assert_same_rows(quarantine_df.select("delivery_id"), zip(overtaken))


def test_earlier_delivery_replaces_already_ingested_request(spark, tmp_path):
    hours = [MONDAY + timedelta(hours=hour) for hour in range(3)]
    input_data = build_dataset(
        tmp_path / "in",
        withdrawal_feed=[
            (1, 1, 1, 5.0, None, hours[1]),
            (2, 1, 2, 6.0, None, hours[2]),
        ],
    )
    landing.stream_first_deliveries(spark, input_data.folder, tmp_path / "out")
    input_data.add("withdrawal_feed", [(3, 1, 1, 7.0, None, hours[0])])
    ingested_df = landing.stream_first_deliveries(
        spark, input_data.folder, tmp_path / "out"
    )
    assert_same_rows(
        ingested_df.select("delivery_id", "withdraw_amount"), [(3, 7), (2, 6)]
    )


def test_running_query_emits_after_each_micro_batch(spark, tmp_path):
    requests = [
        (hour, 1, hour, 1.0, None, MONDAY + timedelta(hours=hour)) for hour in range(4)
    ]
    input_data = build_dataset(
        tmp_path, balances=[(1, 1, 2.0, None)], withdrawal_feed=requests[:2]
    )
    feed_df = stream_table(spark, input_data.folder, WITHDRAWAL_FEED)
    job = settling.WithdrawalDecisions(
        read_table(spark, input_data.folder, BALANCES), feed_df
    )
    query = job.start()
    try:
        create_local_df(spark, requests[2:], WITHDRAWAL_FEED.ddl).coalesce(
            1
        ).write.parquet(f"{tmp_path}/withdrawal_feed.parquet", mode="append")
        query.processAllAvailable()
    finally:
        query.stop()
    assert_same_rows(
        job.result().select("withdraw_order", "paid"),
        [(0, True), (1, True), (2, False)],
    )


def test_rejects_unknown_option(spark, odd):
    with pytest.raises(TypeError, match="Unknown options"):
        landing.stream_first_deliveries(spark, odd.folder, slack=timedelta(days=1))


def test_hot_key_decisions_match_reference_sql(spark, hot):
    job = settling.stream_withdrawal_decisions
    assert_same_table(job(spark, hot.folder), hot.by_sql(job))


def expected_decisions_with_topups(data):
    slots = by_hand.build_slots(data.rows("balances"))
    accounts = by_hand.build_accounts(slots, [])
    existing_keys = {(slot.account, slot.order) for slot in slots}
    requests = by_hand.first_deliveries(
        by_hand.build_withdrawals(data.rows("withdrawal_feed"))
    )
    topups = by_hand.first_deliveries(by_hand.build_slots(data.rows("balance_feed")))
    for event in sorted(
        topups + requests, key=lambda delivery: delivery.row["received_at"]
    ):
        if isinstance(event, by_hand.Withdrawal):
            accounts[event.account].pay(event)
        elif (event.account, event.order) not in existing_keys:
            accounts[event.account].add(event)
    return [(w.account, w.order, w.amount, w.paid, w.funds_left) for w in requests]


@parametrize_datasets("shared", "hot")
def test_withdrawals_use_only_earlier_topups(spark, data):
    assert_same_rows(
        settling.stream_settlement_with_topups(spark, data.folder),
        expected_decisions_with_topups(data),
    )


def test_topups_when_either_feed_runs_ahead(spark, odd, tmp_path, monkeypatch):
    result = run_with_restarts(
        spark, odd, tmp_path, settling.stream_settlement_with_topups, monkeypatch
    )
    assert_same_rows(result, expected_decisions_with_topups(odd))


@pytest.mark.parametrize(
    "job", [*JOBS_WITH_SQL[:5], settling.stream_settlement_with_topups]
)
def test_handles_out_of_order_backlog_across_micro_batches(spark, odd, tmp_path, job):
    input_data = build_dataset(tmp_path, balances=odd.rows("balances"))
    for batch in range(3):
        for table in ("withdrawal_feed", "balance_feed"):
            input_data.add(table, odd.rows(table)[batch::3])
    expected = (
        odd.by_sql(job) if job in JOBS_WITH_SQL else expected_decisions_with_topups(odd)
    )
    assert_same_rows(job(spark, input_data.folder, maxFilesPerTrigger=1), expected)


def test_feed_stream_sql_matches_python_reference(odd):
    requests = by_hand.first_deliveries(
        by_hand.build_withdrawals(odd.rows("withdrawal_feed"))
    )
    by_hand.settle(by_hand.build_slots(odd.rows("balances")), requests, by_hand.arrival)
    decisions = [
        (
            w.account,
            w.order,
            w.row["delivery_id"],
            w.amount,
            w.paid,
            len(w.draws),
            w.funds_left,
        )
        for w in requests
    ]
    assert_same_rows(odd.by_sql(settling.stream_withdrawal_decisions), decisions)
    assert_same_rows(
        odd.by_sql(landing.stream_first_deliveries).select(range(4)),
        [row[:4] for row in decisions],
    )

    requests_by_hour, on_time = defaultdict(list), []
    for request in by_hand.build_withdrawals(
        [w.row for w in requests if w.row["requested_at"]]
    ):
        requests_by_hour[request.row["requested_at"].replace(minute=0)].append(request)
        if request.row["received_at"] - request.row["requested_at"] <= timedelta(
            hours=1
        ):
            on_time.append(request)
    demand = [
        (
            hour,
            len(group),
            len(set(group) - set(on_time)),
            sum(w.amount for w in group),
            max(w.amount for w in group),
        )
        for hour, group in requests_by_hour.items()
    ]
    assert_same_rows(odd.by_sql(landing.stream_hourly_demand), demand)
    by_hand.settle(
        by_hand.build_slots(odd.rows("balances")),
        on_time,
        lambda w: (w.row["requested_at"], w.order),
    )
    draws = [
        (w.account, w.order, step, draw.slot.order, draw.taken, draw.after)
        for w in on_time
        for step, draw in enumerate(w.draws, 1)
    ]
    assert_same_rows(odd.by_sql(settling.stream_event_time_ledger), draws)


def test_topups_with_withdrawal_spanning_multiple_blocks(spark, tmp_path):
    hours = [MONDAY + timedelta(hours=hour) for hour in range(4)]
    data = build_dataset(
        tmp_path,
        balances=[(1, order, 1.0, None) for order in range(1, 21)],
        balance_feed=[
            (1, 1, 30, 5.0, None, hours[0]),
            (2, 1, 0, 2.0, None, hours[2]),
            (3, 2, 1, 1.0, None, hours[3]),
        ],
        withdrawal_feed=[
            (1, 1, 1, 22.5, None, hours[1]),
            (2, 1, 2, 3.0, None, hours[1]),
            (3, 1, 3, 3.0, None, hours[2]),
        ],
    )
    with hot_key_threshold(spark, 22):
        result = settling.stream_settlement_with_topups(spark, data.folder)
    expected = [(1, True, 2.5), (2, False, 2.5), (3, True, 1.5)]
    assert_same_rows(result.select("withdraw_order", "paid", "funds_left"), expected)


@pytest.mark.parametrize("max_lag, decided", [(None, 0), (timedelta(hours=2), 2)])
def test_waits_for_idle_feed_up_to_max_lag(spark, tmp_path, max_lag, decided):
    requests = [
        (hour, 1, hour, 1.0, None, MONDAY + timedelta(hours=hour)) for hour in range(5)
    ]
    folder = build_dataset(
        tmp_path,
        balances=[(1, 1, 9.0, None)],
        balance_feed=[],
        withdrawal_feed=requests,
    ).folder
    feeds = (
        stream_table(spark, folder, table) for table in (WITHDRAWAL_FEED, BALANCE_FEED)
    )
    job = settling.SettlementWithTopups(
        read_table(spark, folder, BALANCES), *feeds, max_lag=max_lag
    )
    job.catch_up()
    assert job.result().count() == decided


def expected_file_totals(data):
    slots, withdrawals = by_hand.parse_csv_inputs(
        data.rows("balance_lines"), data.rows("withdrawal_lines")
    )
    by_hand.settle(
        slots, withdrawals, lambda w: (w.row["file_name"], w.order, w.amount)
    )
    withdrawals_by_file = defaultdict(list)
    for withdrawal in withdrawals:
        withdrawals_by_file[withdrawal.row["file_name"]].append(withdrawal)
    return [
        (
            file_name,
            sum(w.paid for w in group),
            sum(not w.paid for w in group),
            sum(w.taken for w in group),
        )
        for file_name, group in withdrawals_by_file.items()
    ]


def test_archived_files_are_settled_in_name_order(spark, shared):
    assert_same_rows(
        settling.stream_withdrawal_files(spark, shared.folder),
        expected_file_totals(shared),
    )


def test_csv_files_are_settled_exactly_once_on_arrival(spark, odd, tmp_path):
    write_files(tmp_path / "balance_lines", odd.rows("balance_lines"))
    for is_first_batch in (True, False):
        lines = [
            line
            for line in odd.rows("withdrawal_lines")
            if (line["file_name"] < "in/n") == is_first_batch
        ]
        write_files(tmp_path / "withdrawal_lines", lines)
        result = settling.stream_withdrawal_files(spark, tmp_path, tmp_path / "out")
    assert_same_rows(result, expected_file_totals(odd))
    records = by_hand.parse_csv_records(
        odd.rows("withdrawal_lines"), "withdraw_order", "withdraw_amount"
    )
    quarantine_df = (
        OutputFolder(spark, tmp_path / "out")
        .appended("quarantine")
        .filter("source = 'withdrawals'")
    )
    expected = [
        (record["file_name"], record["line_no"])
        for record in records
        if record["problem"]
    ]
    assert_same_rows(quarantine_df.select("file_name", "line_no"), expected)


def test_archived_files_can_be_split_across_batches(spark, odd, tmp_path):
    input_data = build_dataset(tmp_path / "in", balance_lines=odd.rows("balance_lines"))
    lines = odd.rows("withdrawal_lines")
    lines.sort(key=lambda line: (line["file_name"], line["line_no"]))
    input_data.add("withdrawal_lines", lines[:100])
    partial_totals_df = settling.stream_withdrawal_files(
        spark, input_data.folder, tmp_path / "out", more_to_come=True
    )
    assert [row.file_name for row in partial_totals_df.collect()] == ["in/Twice.csv"]
    input_data.add("withdrawal_lines", lines[101::2]).add(
        "withdrawal_lines", lines[100::2]
    )
    totals_df = settling.stream_withdrawal_files(
        spark, input_data.folder, tmp_path / "out", maxFilesPerTrigger=1
    )
    assert_same_rows(totals_df, expected_file_totals(odd))
    outcomes_df, quarantine_df = map(
        OutputFolder(spark, tmp_path / "out").appended, ("outcomes", "quarantine")
    )
    records = by_hand.parse_csv_records(lines, "withdraw_order", "withdraw_amount")
    assert outcomes_df.count() + quarantine_df.filter(
        "source = 'withdrawals'"
    ).count() == len(records)


def test_late_lines_of_settled_file_are_parsed_with_its_header(spark, tmp_path):
    input_data = build_dataset(
        tmp_path / "in",
        balance_lines=SINGLE_SLOT_LINES,
        withdrawal_lines=make_withdrawal_lines("a.csv", 80),
    )
    settling.stream_withdrawal_files(spark, input_data.folder, tmp_path / "out")
    input_data.add("withdrawal_lines", [("a.csv", 3, "1,2,15")])
    assert_same_rows(
        settling.stream_withdrawal_files(spark, input_data.folder, tmp_path / "out"),
        [("a.csv", 2, 0, 95)],
    )


def test_pending_files_are_ordered_by_name_not_mtime(spark, tmp_path):
    input_data = build_dataset(
        tmp_path,
        balance_lines=SINGLE_SLOT_LINES,
        withdrawal_lines=make_withdrawal_lines("a.csv", 80)
        + make_withdrawal_lines("b.csv", 70),
    )
    older_file = (
        write_files(tmp_path / "withdrawal_lines", input_data.rows("withdrawal_lines"))
        + "/b.csv"
    )
    os.utime(older_file, (os.stat(older_file).st_mtime - 60,) * 2)
    totals_df = settling.stream_withdrawal_files(
        spark, input_data.folder, maxFilesPerTrigger=1
    )
    assert_same_rows(totals_df, [("a.csv", 1, 0, 80), ("b.csv", 0, 1, 0)])


def assert_entries_sum_to_final_draws(entries_df, data):
    requests = by_hand.first_deliveries(
        by_hand.build_withdrawals(data.rows("withdrawal_feed"))
    )
    by_hand.settle(
        by_hand.build_slots(
            by_hand.apply_changes(data.rows("balances"), data.rows("balance_changes"))
        ),
        requests,
    )
    difference, rows = Counter(), entries_df.collect()
    for request in requests:
        for draw in request.draws:
            difference[request.account, request.order, draw.slot.order] += draw.taken
    for entry in rows:
        difference[
            entry.account_id, entry.withdraw_order, entry.balance_order
        ] -= entry.amount
    assert not any(difference.values())
    assert {entry.kind for entry in rows} == {"posting", "reversal", "replacement"}


def test_entries_sum_to_final_draws(spark, shared):
    assert_entries_sum_to_final_draws(
        restating.stream_correction_entries(spark, shared.folder), shared
    )


def test_entries_sum_to_final_draws_across_restarts(spark, odd, tmp_path, monkeypatch):
    entries_df = run_with_restarts(
        spark, odd, tmp_path, restating.stream_correction_entries, monkeypatch
    )
    assert_entries_sum_to_final_draws(entries_df, odd)


def test_only_changed_draws_are_reversed(spark, tmp_path):
    next_week = MONDAY + timedelta(weeks=1)
    initial_requests = [(1, 1, 1, 2.0), (2, 1, 3, 6.0), (3, 2, 1, 4.0)]
    data = build_dataset(
        tmp_path,
        balances=[(1, 1, 10.0, None), (1, 2, 10.0, None), (2, 1, 5.0, None)],
        withdrawal_feed=[
            *((*request, None, MONDAY) for request in initial_requests),
            (4, 1, 2, 5.0, None, next_week),
        ],
        balance_changes=[(1, 2, 1, 3.0, None, next_week)],
    )
    first_period = MONDAY.date()
    second_period = next_week.date()
    assert_same_rows(
        restating.stream_correction_entries(spark, data.folder).drop("booking"),
        [
            (first_period, 1, 1, 1, "posting", None, Decimal(2)),
            (first_period, 1, 3, 1, "posting", None, Decimal(6)),
            (first_period, 2, 1, 1, "posting", None, Decimal(4)),
            (second_period, 1, 2, 1, "posting", None, Decimal(5)),
            (second_period, 1, 3, 1, "reversal", "late_withdrawal", Decimal(-6)),
            (second_period, 1, 3, 1, "replacement", "late_withdrawal", Decimal(3)),
            (second_period, 1, 3, 2, "replacement", "late_withdrawal", Decimal(3)),
            (second_period, 2, 1, 1, "reversal", "slot_correction", Decimal(-4)),
        ],
    )


def test_reversal_cause_is_attributed_per_withdrawal(spark, tmp_path):
    """Each account gets a late withdrawal and a correction: a no-op, or a change to an unused or the first slot."""
    tuesday = MONDAY + timedelta(days=1)
    accounts = (1, 2, 3)
    requests = [(1, 2.0, MONDAY), (3, 6.0, MONDAY), (2, 5.0, tuesday)]
    data = build_dataset(
        tmp_path,
        balances=[
            (account, order, 10.0, None) for account in accounts for order in (1, 2, 3)
        ],
        withdrawal_feed=[
            (10 * account + order, account, order, amount, None, received_at)
            for account in accounts
            for order, amount, received_at in requests
        ],
        balance_changes=[
            (1, 1, 1, 10.0, "ok", tuesday),
            (2, 2, 3, 1.0, None, tuesday),
            (3, 3, 1, 1.0, None, tuesday),
        ],
    )
    reversals_df = restating.stream_correction_entries(
        spark, data.folder, period="day"
    ).filter("kind = 'reversal'")
    expected = [
        (1, 3, "late_withdrawal"),
        (2, 3, "late_withdrawal"),
        (3, 1, "slot_correction"),
        (3, 3, "both"),
    ]
    assert_same_rows(
        reversals_df.select("account_id", "withdraw_order", "cause"), expected
    )


def test_correction_is_stored_but_not_settled_until_account_has_withdrawal(
    spark, tmp_path, monkeypatch
):
    next_week = MONDAY + timedelta(weeks=1)
    settled_accounts = []

    def settlement_spy(slots, withdrawals, **options):
        settled_accounts.append({slot.account_id for slot in slots.collect()})
        return Settlement(slots, withdrawals, **options)

    monkeypatch.setattr(restating, "Settlement", settlement_spy)
    data = build_dataset(
        tmp_path,
        balances=[(1, 1, 10.0, None), (2, 1, 1.0, None)],
        withdrawal_feed=[(1, 1, 1, 2.0, None, MONDAY), (2, 2, 1, 8.0, None, next_week)],
        balance_changes=[(1, 2, 1, 9.0, None, MONDAY)],
    )
    entries_df = restating.stream_correction_entries(spark, data.folder)
    assert_same_rows(
        entries_df.select("account_id", "kind", "amount"),
        [(1, "posting", 2), (2, "posting", 8)],
    )
    assert settled_accounts == [{1}, {2}]


@pytest.mark.parametrize(
    "named",
    [
        None,
        "org.apache.spark.sql.execution.streaming.state.HDFSBackedStateStoreProvider",
    ],
)
def test_deduplication_uses_on_heap_state_store_only_when_configured(
    spark, tmp_path, named
):
    data = build_dataset(
        tmp_path / "in", withdrawal_feed=[(1, 1, 1, 2.0, MONDAY, MONDAY)]
    )
    with settings(
        spark,
        {STATE_STORE_PROVIDER_KEY: named or spark.conf.get(STATE_STORE_PROVIDER_KEY)},
    ):
        if named is None:
            spark.conf.unset(STATE_STORE_PROVIDER_KEY)
        assert (
            landing.stream_first_deliveries(
                spark, data.folder, tmp_path / "out"
            ).count()
            == 1
        )
        assert spark.conf.get(STATE_STORE_PROVIDER_KEY, None) == named
    assert any(tmp_path.glob("out/checkpoint/state/**/*.delta")) == (named is not None)


def test_in_order_arrival_accesses_only_its_bucket_and_skips_history(spark, tmp_path):
    data = build_dataset(
        tmp_path / "in",
        balances=[(account, 1, 10.0, None) for account in range(50)],
        withdrawal_feed=[
            (account, account, 1, 1.0, None, MONDAY) for account in range(50)
        ],
    )
    restating.stream_restated_balances(spark, data.folder, tmp_path / "out")
    bucket_df = spark.sql("SELECT 7L AS account_id").select(
        state.account_bucket(OutputFolder(spark, tmp_path / "out"))
    )
    bucket_dir = f"bucket={bucket_df.first()[0]}"
    for file in tmp_path.glob("out/commits/*/*/bucket=*/*.parquet"):
        if file.parent.name != bucket_dir or "steps" in file.parent.parent.name:
            # Corrupt the file so that the job fails if it reads it.
            file.write_bytes(b"unreadable")
    data.add("withdrawal_feed", [(99, 7, 2, 2.0, None, MONDAY)])
    accounts_df = restating.stream_restated_balances(
        spark, data.folder, tmp_path / "out"
    )
    last_commit = max(tmp_path.glob("out/commits/*"))
    assert {folder.name for folder in last_commit.glob("*/bucket=*")} == {bucket_dir}
    assert_same_rows(
        spark.read.parquet(f"{last_commit}/accounts_changes").select(
            accounts_df.columns
        ),
        [(7, 2, 0, 1, 700)],
    )
