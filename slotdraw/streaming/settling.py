"""Streaming withdrawal settlement jobs. Decisions are final once written."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from slotdraw.functions.money import (
    cents_to_amount,
    cents_to_total,
    to_cents,
    sum_as_decimal,
)
from slotdraw.functions.status import is_open
from slotdraw.operators.csv_records import (
    CsvFiles,
    to_settlement_input,
    get_rejected_records,
)
from slotdraw.operators.joins import semi_join, anti_join
from slotdraw.operators.merges import ARRIVAL_ORDER
from slotdraw.operators.ordering import with_local_row_ids
from slotdraw.operators.settlement import TURN_ORDER
from slotdraw.operators.settlement.topups import TOPUP, WITHDRAWAL, settle_live
from slotdraw.operators.validation import usable_slots, usable_withdrawals
from slotdraw.schemas import (
    BALANCE_FEED,
    BALANCE_LINES,
    BALANCES,
    WITHDRAWAL_FEED,
    WITHDRAWAL_LINES,
    WITHDRAWALS,
)
from slotdraw.sources.csv_files import (
    stream_input_lines,
    read_input_lines,
    number_lines,
)
from slotdraw.sources.outputs import Commit
from slotdraw.sources.scratch import materialize
from slotdraw.sources.tables import read_table, stream_table
from slotdraw.streaming.deliveries import ZERO_DELAY, FeedJob, validate_feed, to_micros
from slotdraw.streaming.job import BufferingJob
from slotdraw.streaming.state import AffectedAccounts, SlotStateTable

ALLOWED_LATENESS = timedelta(hours=1)


class _FeedSettlementJob(FeedJob):
    def __init__(
        self,
        balances: DataFrame,
        feed: DataFrame,
        keys: list[str],
        output_dir: str | None,
        slack: timedelta,
    ):
        super().__init__(feed, keys, output_dir, slack)
        self._balances, self.slots = BALANCES.conform(balances), SlotStateTable(
            self.output
        )

    def _open(self, commit: Commit) -> None:
        self.slots.open(commit, usable_slots(self._balances))


class WithdrawalDecisions(_FeedSettlementJob):
    """Pays or declines each withdrawal in arrival order and appends the outcomes to ``decisions``."""

    def __init__(
        self,
        balances: DataFrame,
        feed: DataFrame,
        output_dir: str | None = None,
        *,
        slack: timedelta = ZERO_DELAY,
    ):
        super().__init__(
            balances,
            validate_feed(feed, WITHDRAWAL_FEED),
            WITHDRAWAL_FEED.key,
            output_dir,
            slack,
        )

    def _act_on(self, commit: Commit, requests: DataFrame) -> None:
        withdrawals = usable_withdrawals(requests).drop("requested_at")
        columns = *TURN_ORDER, "delivery_id", "paid", "step", "last_step", "funds_left"
        steps = self.slots.settle(commit, withdrawals, ARRIVAL_ORDER, *columns)
        decisions = steps.filter("last_step").select(
            *WITHDRAWAL_FEED.key,
            "delivery_id",
            cents_to_amount("amount").alias("withdraw_amount"),
            "paid",
            F.col("step").alias("slots_drawn"),
            cents_to_total("funds_left").alias("funds_left"),
        )
        commit.write("decisions", decisions)

    def result(self) -> DataFrame:
        return self.output.appended("decisions")


class EventTimeLedger(_FeedSettlementJob):
    """Settles in request-time order, with ``patience`` as the allowed lateness, and appends the draws to ``ledger``.

    Withdrawals that have no request time or exceed the allowed lateness are appended to ``set_aside``.
    """

    def __init__(
        self,
        balances: DataFrame,
        feed: DataFrame,
        output_dir: str | None = None,
        *,
        patience: timedelta = ALLOWED_LATENESS,
        slack: timedelta = ZERO_DELAY,
    ):
        super().__init__(
            balances,
            validate_feed(feed, WITHDRAWAL_FEED),
            WITHDRAWAL_FEED.key,
            output_dir,
            slack,
        )
        self._deadline = F.unix_micros("requested_at") + to_micros(patience)

    def _due_at(self) -> Column:
        return F.greatest(self._deadline, F.unix_micros("received_at"))

    def _act_on(self, commit: Commit, requests: DataFrame) -> None:
        is_too_late = F.unix_micros("received_at") > self._deadline
        requests = requests.withColumn(
            "reason",
            F.when(F.isnull("requested_at"), "undated").when(is_too_late, "too_late"),
        )
        commit.write("set_aside", requests.filter("reason IS NOT NULL"))
        on_time_withdrawals = usable_withdrawals(
            requests.filter("reason IS NULL")
        ).drop("reason", *ARRIVAL_ORDER)
        columns = "withdraw_order", "step", "balance_order", "taken", "value_after"
        draws = self.slots.settle(
            commit, on_time_withdrawals, ["requested_at", "withdraw_order"], *columns
        ).filter("step > 0")
        commit.write(
            "ledger",
            draws.withColumns(
                {name: cents_to_amount(name) for name in ("taken", "value_after")}
            ),
        )

    def result(self) -> DataFrame:
        return self.output.appended("ledger")


class SettlementWithTopups(_FeedSettlementJob):
    """Settles the withdrawal feed while the balance feed adds slots, and appends the outcomes to ``decisions``.

    A withdrawal uses exactly the top-ups received by its arrival time, so it is buffered until both feeds pass that time.
    If ``max_lag`` is set, a feed that lags the other by more than that is treated as idle and no longer blocks progress.
    """

    def __init__(
        self,
        balances: DataFrame,
        withdrawal_feed: DataFrame,
        balance_feed: DataFrame,
        output_dir: str | None = None,
        *,
        max_lag: timedelta | None = None,
        slack: timedelta = ZERO_DELAY,
    ):
        withdrawals, topups = (
            validate_feed(feed, table)
            .withColumn("source", F.lit(table.name))
            .withColumnRenamed(table.order, "order_no")
            for feed, table in (
                (withdrawal_feed, WITHDRAWAL_FEED),
                (balance_feed, BALANCE_FEED),
            )
        )
        combined_feed = withdrawals.unionByName(topups, allowMissingColumns=True)
        super().__init__(
            balances,
            combined_feed,
            ["source", "account_id", "order_no"],
            output_dir,
            slack,
        )
        self._max_lag = max_lag

    def _clock(self) -> Column:
        withdrawal_time, topup_time = (
            F.max(F.when(F.col("source") == table.name, F.unix_micros("received_at")))
            for table in (WITHDRAWAL_FEED, BALANCE_FEED)
        )
        min_feed_time = F.when(withdrawal_time < topup_time, withdrawal_time).when(
            withdrawal_time >= topup_time, topup_time
        )
        if self._max_lag is None:
            return min_feed_time
        return F.greatest(
            min_feed_time,
            F.greatest(withdrawal_time, topup_time) - to_micros(self._max_lag),
        )

    def _act_on(self, commit: Commit, requests: DataFrame) -> None:
        slots = materialize(self.slots.read(AffectedAccounts.of(self.output, requests)))
        is_topup = F.col("source") == BALANCE_FEED.name
        arrival_time = F.unix_micros("received_at").alias("time")
        withdrawals = requests.filter(~is_topup).select(
            "account_id",
            arrival_time,
            "delivery_id",
            F.col("order_no").alias("withdraw_order"),
            to_cents("withdraw_amount").alias("amount"),
        )
        topups = requests.filter(is_topup).select(
            "account_id",
            arrival_time,
            F.lit(TOPUP).alias("kind"),
            F.col("order_no").alias("balance_order"),
            F.col("delivery_id").alias("slot_id"),
            *(
                to_cents("available_balance").alias(name)
                for name in ("opening", "balance")
            ),
            is_open("status").alias("open"),
        )
        topups = materialize(anti_join(topups, slots, BALANCES.key))
        events, visited_slots = settle_live(slots, topups, withdrawals, "delivery_id")
        unvisited_topups = anti_join(topups, visited_slots, BALANCES.key).drop(
            "time", "kind"
        )
        self.slots.upsert(
            commit, self.slots.as_left(visited_slots).unionByName(unvisited_topups)
        )
        decisions = events.filter(F.col("kind") == WITHDRAWAL).select(
            *WITHDRAWAL_FEED.key,
            cents_to_amount("amount").alias("withdraw_amount"),
            "paid",
            cents_to_total("funds_left").alias("funds_left"),
        )
        commit.write("decisions", decisions)

    def result(self) -> DataFrame:
        return self.output.appended("decisions")


class WithdrawalFiles(BufferingJob):
    """Settles each incoming CSV file against the slot balances remaining after earlier files.

    A backlog is processed in file name order. Appends to ``outcomes``, ``file_totals``, ``headers`` and ``quarantine``.
    Lines that arrive after their file was settled are parsed with its stored header and settled at that point.
    """

    def __init__(
        self,
        balance_lines: DataFrame,
        withdrawal_lines: DataFrame,
        output_dir: str | None = None,
    ):
        super().__init__(withdrawal_lines, output_dir)
        self._balance_lines, self.slots = balance_lines, SlotStateTable(self.output)

    def _records(self, commit: Commit, files: CsvFiles) -> DataFrame:
        records = materialize(files.records())
        commit.write(
            "quarantine",
            get_rejected_records(records).withColumn("source", F.lit(files.table.name)),
        )
        return to_settlement_input(records, files.table)

    def _open(self, commit: Commit) -> None:
        self.slots.open(
            commit, self._records(commit, CsvFiles(self._balance_lines, BALANCES))
        )

    def _before_landing(self, batch: DataFrame) -> DataFrame:
        return batch if "line_no" in batch.columns else with_local_row_ids(batch)

    def _release(self, commit: Commit, buffered: DataFrame, ended: bool) -> DataFrame:
        is_ready = F.lit(True)
        if "line_no" in buffered.columns and not ended:
            # Archived files arrive line by line. Files with gaps and the last file may be incomplete and block later files.
            files = buffered.groupBy("file_name").agg(
                F.expr("count(*) < max(line_no) AS gaps")
            )
            first_incomplete_file = files.selectExpr(
                "coalesce(min(IF(gaps, file_name, NULL)), max(file_name))"
            ).first()[0]
            is_ready = F.col("file_name") < F.lit(first_incomplete_file)
        self._settle(
            commit,
            (
                buffered.filter(is_ready)
                if "line_no" in buffered.columns
                else number_lines(buffered)
            ),
        )
        return buffered.filter(~is_ready)

    def _settle(self, commit: Commit, lines: DataFrame) -> None:
        stored_headers = (
            self.output.appended("headers")
            if self.output.latest_location("headers")
            else lines.limit(0)
        )
        files = CsvFiles(
            lines.unionByName(semi_join(stored_headers, lines, ["file_name"])),
            WITHDRAWALS,
        )
        headers = files.headers.selectExpr(
            "file_name", "header_no AS line_no", "header AS line"
        ).dropna()
        commit.write("headers", anti_join(headers, stored_headers, ["file_name"]))
        withdrawals = self._records(commit, files)
        order_columns = ["file_name", *TURN_ORDER]
        settled = self.slots.settle(
            commit,
            withdrawals,
            order_columns,
            *order_columns,
            "paid",
            "step",
            "last_step",
        )
        settled = settled.filter("last_step")
        amount = cents_to_amount("amount").alias("withdraw_amount")
        commit.write(
            "outcomes", settled.select("file_name", *WITHDRAWALS.key, amount, "paid")
        )
        totals = settled.groupBy("file_name").agg(
            F.expr("count_if(paid) AS paid_count"),
            F.expr("count_if(NOT paid) AS failed_count"),
            sum_as_decimal("amount", where="step > 0").alias("drawn_total"),
        )
        commit.write("file_totals", totals)

    def result(self) -> DataFrame:
        sums = (
            F.sum(name).alias(name)
            for name in ("paid_count", "failed_count", "drawn_total")
        )
        return self.output.appended("file_totals").groupBy("file_name").agg(*sums)


def _run(job: BufferingJob, more_to_come: bool) -> DataFrame:
    if not more_to_come:
        return job.finish()
    job.catch_up()
    return job.result()


def stream_withdrawal_decisions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    more_to_come: bool = False,
    slack: timedelta = ZERO_DELAY,
    **options,
) -> DataFrame:
    """Pay or decline each withdrawal in the feed as it arrives, keeping every account's slots as state.

    With ``more_to_come``, requests within ``slack`` of the latest are buffered for the next run with this ``output_dir``.
    """
    inputs = read_table(spark, data_dir, BALANCES), stream_table(
        spark, data_dir, WITHDRAWAL_FEED, **options
    )
    return _run(WithdrawalDecisions(*inputs, output_dir, slack=slack), more_to_come)


def stream_event_time_ledger(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    patience: timedelta = ALLOWED_LATENESS,
    more_to_come: bool = False,
    slack: timedelta = ZERO_DELAY,
    **options,
) -> DataFrame:
    """Settle the feed in request-time order, with ``patience`` as the allowed lateness, and record draws in a ledger.

    With ``more_to_come``, requests that are not yet ``slack`` past their deadline are buffered for the next run.
    """
    inputs = read_table(spark, data_dir, BALANCES), stream_table(
        spark, data_dir, WITHDRAWAL_FEED, **options
    )
    return _run(
        EventTimeLedger(*inputs, output_dir, patience=patience, slack=slack),
        more_to_come,
    )


def stream_settlement_with_topups(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    more_to_come: bool = False,
    slack: timedelta = ZERO_DELAY,
    max_lag: timedelta | None = None,
    **options,
) -> DataFrame:
    """Settle the withdrawal feed while the balance feed adds slots; a withdrawal can only use funds already received.

    With ``more_to_come``, rows are buffered across runs until both feeds have passed them by ``slack``, or one
    feed is more than ``max_lag`` ahead of the other.
    """
    feeds = (
        stream_table(spark, data_dir, table, **options)
        for table in (WITHDRAWAL_FEED, BALANCE_FEED)
    )
    balances = read_table(spark, data_dir, BALANCES)
    return _run(
        SettlementWithTopups(
            balances, *feeds, output_dir, max_lag=max_lag, slack=slack
        ),
        more_to_come,
    )


def stream_withdrawal_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    more_to_come: bool = False,
    **options,
) -> DataFrame:
    """Watch for new withdrawal CSV files and settle each against the slot balances remaining after earlier files.

    With ``more_to_come``, archived files that may be incomplete are buffered for the next run.
    """
    withdrawal_lines = stream_input_lines(spark, data_dir, WITHDRAWAL_LINES, **options)
    return _run(
        WithdrawalFiles(
            read_input_lines(spark, data_dir, BALANCE_LINES),
            withdrawal_lines,
            output_dir,
        ),
        more_to_come,
    )
