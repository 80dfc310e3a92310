"""Jobs that settle a feed immediately by ``withdraw_order`` and restate after late withdrawals or corrections."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slotdraw.functions.money import (
    MAX_AMOUNT,
    TOTAL_CENTS,
    cents_to_amount,
    cents_to_total,
    to_cents,
)
from slotdraw.functions.status import is_open
from slotdraw.functions.utc import utc_day
from slotdraw.operators.joins import lookup_join, bloom_prefilter, anti_join
from slotdraw.operators.merges import apply_changes, init_change_tracking
from slotdraw.operators.settlement import Settlement
from slotdraw.operators.settlement.topups import LIVE_SLOT_ORDER
from slotdraw.operators.validation import has_key, usable_slots, usable_withdrawals
from slotdraw.schemas import BALANCE_CHANGES, BALANCES, WITHDRAWAL_FEED
from slotdraw.sources.outputs import Commit
from slotdraw.sources.scratch import (
    broadcast_if_small,
    materialize,
    materialize_with_metrics,
)
from slotdraw.sources.tables import create_empty_df, read_table, stream_table
from slotdraw.streaming.deliveries import validate_feed, deduplicate_stream
from slotdraw.streaming.job import UpdatingJob
from slotdraw.streaming.state import AffectedAccounts, KeyedTable, account_bucket

PERIODS = ("day", "week", "month")

_KEY = WITHDRAWAL_FEED.key
_SLOT_KEY = [*BALANCES.key, "slot_id"]
# A slot's opening state plus, once visited, its remaining balance (``left``) and the first withdrawal to visit it.
_SLOT_SCHEMA = f"{BALANCES.ddl}, last_change_id bigint, changed_at timestamp, slot_id bigint, left bigint, first_walk bigint"
_STEP_SCHEMA = (
    "account_id bigint, withdraw_order bigint, amount bigint, paid boolean, step bigint, last_step boolean,"
    " balance_order bigint, slot_id bigint, taken bigint, value_after bigint"
)
# Account state after its latest withdrawal. ``first_miss`` is the first withdrawal that did not draw from any slot.
_ACCOUNT_SCHEMA = (
    f"account_id bigint, paid_count bigint, failed_count bigint, open_slots bigint, funds_left {TOTAL_CENTS},"
    " last_order bigint, first_miss bigint"
)
_ENTRY_SCHEMA = (
    "booking bigint, period date, account_id bigint, withdraw_order bigint, balance_order bigint, kind string,"
    " cause string, amount decimal(18,2)"
)


def _with_draws(slots: DataFrame, steps: DataFrame) -> DataFrame:
    """Add each slot's first ``withdraw_order`` in ``steps`` and its balance ``before`` and ``after`` those steps."""
    draws = (
        steps.filter("step > 0")
        .groupBy(*_SLOT_KEY)
        .agg(
            F.expr("min(withdraw_order) AS first_draw"),
            F.expr("min_by(value_after + taken, withdraw_order) AS before"),
            F.expr("max_by(value_after, withdraw_order) AS after"),
        )
    )
    return slots.join(draws, _SLOT_KEY, "left").withColumn(
        "changed", F.expr("changed OR first_draw IS NOT NULL")
    )


def _roll_back_steps(slots: DataFrame, reverted_steps: DataFrame) -> DataFrame:
    restored_balance = F.expr(
        "CASE WHEN first_draw IS NULL THEN left WHEN first_draw > first_walk THEN before END"
    )
    rolled_back = _with_draws(slots, reverted_steps).withColumns(
        {"left": restored_balance, "first_walk": F.nullif("first_walk", "first_draw")}
    )
    return rolled_back.select(slots.columns)


def _apply_steps(slots: DataFrame, steps: DataFrame) -> DataFrame:
    updated_columns = {
        "left": F.coalesce("after", "left"),
        "first_walk": F.coalesce("first_walk", "first_draw"),
    }
    return _with_draws(slots, steps).withColumns(updated_columns)


def _compute_account_totals(
    starts: DataFrame, reverted_steps: DataFrame, recomputed_steps: DataFrame
) -> DataFrame:
    def to_signed_counts(steps: DataFrame, sign: int, *extra_exprs: str) -> DataFrame:
        counts = (
            f"{sign} * bigint(paid) AS paid_count",
            f"{sign} * bigint(NOT paid) AS failed_count",
        )
        return steps.filter("last_step").selectExpr("account_id", *counts, *extra_exprs)

    retained_miss = "IF(first_miss < start, first_miss, NULL)"
    new_miss = "IF(step = 0, withdraw_order, NULL)"
    previous_totals = starts.selectExpr(
        "account_id", "paid_count", "failed_count", f"{retained_miss} AS miss"
    )
    increments = to_signed_counts(
        recomputed_steps,
        1,
        "withdraw_order",
        "open_slots",
        "funds_left",
        f"{new_miss} AS miss",
    )
    combined = increments.unionByName(
        previous_totals, allowMissingColumns=True
    ).unionByName(to_signed_counts(reverted_steps, -1), True)
    return combined.groupBy("account_id").agg(
        *(F.sum(name).alias(name) for name in ("paid_count", "failed_count")),
        *(
            F.max_by(name, "withdraw_order").alias(name)
            for name in ("open_slots", "funds_left")
        ),
        F.max("withdraw_order").alias("last_order"),
        F.min("miss").alias("first_miss"),
    )


class _RestatingJob(UpdatingJob):
    """Maintains current ``slots``, per-account totals in ``accounts``, and each withdrawal's current ``steps``."""

    def __init__(self, balances: DataFrame, stream: DataFrame, output_dir: str | None):
        super().__init__(stream, output_dir)
        self._opening = BALANCES.conform(balances)
        self.slots = KeyedTable(self.output, "slots", _SLOT_KEY, _SLOT_SCHEMA)
        self.accounts = KeyedTable(
            self.output, "accounts", ["account_id"], _ACCOUNT_SCHEMA
        )
        self.steps = KeyedTable(self.output, "steps", _KEY, _STEP_SCHEMA, grows=True)

    def _open(self, commit: Commit) -> None:
        initial_state_exprs = (
            "monotonically_increasing_id() AS slot_id",
            "bigint(NULL) AS left",
            "bigint(NULL) AS first_walk",
        )
        self.slots.create(
            commit,
            init_change_tracking(self._opening.filter(has_key(BALANCES))).selectExpr(
                "*", *initial_state_exprs
            ),
        )

    def _arrivals(self, commit: Commit, deliveries: DataFrame) -> DataFrame:
        commit.write(
            "quarantine",
            deliveries.filter("reason IS NOT NULL").select(
                *WITHDRAWAL_FEED.columns, "reason"
            ),
        )
        return usable_withdrawals(deliveries).selectExpr(
            *_KEY, "amount", "NOT replaces AS is_new"
        )

    def _undone(self, starts: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Materialize ``starts`` and read the steps from each ``start`` onward. In-order arrivals skip the read."""
        needs_rollback = F.col("start") <= F.col("last_order")
        starts, metrics = materialize_with_metrics(
            starts,
            earliest=F.min(F.when(needs_rollback, F.col("start"))),
            buckets=F.collect_set(F.when(needs_rollback, account_bucket(self.output))),
        )
        if not metrics["buckets"]:
            return starts, self.steps.empty
        accounts = AffectedAccounts(
            broadcast_if_small(starts.filter(needs_rollback), metrics["rows"]),
            metrics["buckets"],
        )
        history = self.steps.read(
            accounts, where=f"withdraw_order >= {metrics['earliest']}"
        )
        history = lookup_join(history, accounts.rows, ["account_id"])
        return starts, materialize(
            history.filter("withdraw_order >= start").select(self.steps.empty.columns)
        )

    def _restate(
        self,
        commit: Commit,
        slots: DataFrame,
        arrivals: DataFrame,
        starts: DataFrame,
        reverted_steps: DataFrame,
    ) -> tuple[DataFrame, DataFrame]:
        """Recompute each account's settlement from its ``start`` order onward, including ``arrivals``.

        ``starts`` includes the stored account row, and ``slots`` flags rows that have already ``changed``. Returns the
        slots to upsert and the steps that replace ``reverted_steps``, where ``is_new`` marks first-time settlements.
        """
        if reverted_steps is not self.steps.empty:
            slots = materialize(_roll_back_steps(slots, reverted_steps))
        available_slots = usable_slots(slots).filter("left IS NULL OR left > 0")
        available_slots = available_slots.selectExpr(
            *_SLOT_KEY,
            "balance AS opening",
            "coalesce(left, balance) AS balance",
            "open",
        )
        reverted_withdrawals = reverted_steps.filter("last_step").selectExpr(
            *_KEY, "amount", "false AS is_new"
        )
        withdrawals = arrivals.unionByName(
            anti_join(reverted_withdrawals, arrivals.filter("NOT is_new"), _KEY)
        )
        settlement = Settlement(
            available_slots, withdrawals, slot_order=LIVE_SLOT_ORDER
        )
        recomputed_steps = materialize(
            settlement.steps(
                *reverted_steps.columns[1:], "is_new", "open_slots", "funds_left"
            )
        )
        self.steps.upsert(commit, recomputed_steps)
        self.accounts.upsert(
            commit, _compute_account_totals(starts, reverted_steps, recomputed_steps)
        )
        return (
            _apply_steps(slots, recomputed_steps)
            .filter("changed")
            .select(slots.columns),
            recomputed_steps,
        )


class RestatedBalances(_RestatingJob):
    """Maintains the ``accounts`` table as if all withdrawals so far had arrived in ``withdraw_order``."""

    def __init__(
        self, balances: DataFrame, feed: DataFrame, output_dir: str | None = None
    ):
        super().__init__(
            balances,
            deduplicate_stream(validate_feed(feed, WITHDRAWAL_FEED), _KEY),
            output_dir,
        )

    def _apply(self, commit: Commit, batch: DataFrame) -> None:
        arrivals = self._arrivals(commit, batch)
        affected_accounts = AffectedAccounts.of(self.output, arrivals)
        starts = arrivals.groupBy("account_id").agg(
            F.min("withdraw_order").alias("start")
        )
        slots = materialize(self.slots.read(affected_accounts)).withColumn(
            "changed", F.lit(False)
        )
        starts, reverted_steps = self._undone(
            starts.join(self.accounts.read(affected_accounts), "account_id", "left")
        )
        changed_slots, _ = self._restate(
            commit, slots, arrivals, starts, reverted_steps
        )
        self.slots.upsert(commit, changed_slots)

    def result(self) -> DataFrame:
        return (
            self.accounts.read()
            .drop("last_order", "first_miss")
            .withColumn("funds_left", cents_to_total("funds_left"))
        )


def _find_restatement_starts(
    slots: DataFrame, arrivals: DataFrame, accounts: DataFrame
) -> DataFrame:
    """Find, per account, the first withdrawal an arrival can affect and the first a correction can affect.

    An ``altered`` slot affects withdrawals starting from the first that reached it or found no slot to cover its amount.
    """
    first_altered = (
        slots.filter("altered")
        .groupBy("account_id")
        .agg(F.min("balance_order").alias("first_altered"))
    )
    candidate_slots = slots.filter("altered OR first_walk IS NOT NULL")
    affected_slots = lookup_join(candidate_slots, first_altered, ["account_id"]).filter(
        "balance_order >= first_altered"
    )
    causes = affected_slots.select("account_id", "first_walk", "altered").unionByName(
        arrivals, allowMissingColumns=True
    )
    return (
        causes.groupBy("account_id")
        .agg(
            F.expr("min(withdraw_order) AS late_from"),
            F.expr("min(first_walk) AS reached"),
            F.expr("any(altered) AS altered"),
        )
        .join(accounts, "account_id", "left")
        .withColumn(
            "corrected_from", F.expr("IF(altered, least(reached, first_miss), NULL)")
        )
        .withColumn("start", F.least("late_from", "corrected_from"))
        .filter("start IS NOT NULL")
    )


class CorrectionEntries(_RestatingJob):
    """Maintains ``entries``, an append-only ledger that always sums to the currently known draws.

    A new withdrawal's draws are recorded as ``posting``. When a late withdrawal, or a correction to a slot's
    opening balance or status, changes an earlier withdrawal's draws, each invalidated draw gets a
    ``reversal`` with the opposite amount and each new one a ``replacement``. Their ``cause`` records what
    affected that withdrawal: ``late_withdrawal``, ``slot_correction`` or ``both``.

    Input is booked per ``period`` (``"week"``, ``"month"`` or ``"day"``, in UTC). A backlog that spans
    several periods is booked chronologically, so no period reflects data that arrived after it.
    """

    def __init__(
        self,
        balances: DataFrame,
        feed: DataFrame,
        changes: DataFrame,
        output_dir: str | None = None,
        period: str = "week",
    ):
        if period not in PERIODS:
            raise ValueError(f"period must be one of {PERIODS}, not {period!r}")
        requests = deduplicate_stream(validate_feed(feed, WITHDRAWAL_FEED), _KEY)
        events = requests.unionByName(
            BALANCE_CHANGES.conform(changes), allowMissingColumns=True
        )
        day = utc_day("coalesce(received_at, changed_at)")
        events_with_period = events.withColumn(
            "period", day if period == "day" else F.trunc(day, period)
        )
        super().__init__(balances, events_with_period, output_dir)

    def _open(self, commit: Commit) -> None:
        super()._open(commit)
        commit.write("entries", create_empty_df(self.spark, _ENTRY_SCHEMA))

    def _parts(self, batch: DataFrame) -> Iterator[DataFrame]:
        periods = batch.agg(F.sort_array(F.collect_set("period"))).first()[0]
        return (batch.filter(F.col("period") == period) for period in periods)

    def _apply(self, commit: Commit, batch: DataFrame) -> None:
        arrivals = self._arrivals(commit, batch.filter("change_id IS NULL"))
        changes = batch.filter("change_id IS NOT NULL").select(*BALANCE_CHANGES.columns)
        affected_accounts = AffectedAccounts.of(self.output, batch)
        available_cents = F.when(
            is_open("status") & (F.abs("available_balance") <= MAX_AMOUNT),
            to_cents("available_balance"),
        )
        slots = apply_changes(
            self.slots.read(affected_accounts).withColumn("altered", available_cents),
            changes,
        )
        slots = slots.withColumn(
            "altered", ~available_cents.eqNullSafe(F.col("altered"))
        )
        slots = materialize(slots.withColumnRenamed("overwritten", "changed"))
        starts, reverted_steps = self._undone(
            _find_restatement_starts(
                slots, arrivals, self.accounts.read(affected_accounts)
            )
        )

        # Accounts without a restatement start have nothing to settle, so their corrected slots are upserted as is.
        active_slots, idle_slots = (
            bloom_prefilter(slots, starts, ["account_id"], how)
            for how in ("left_semi", "left_anti")
        )
        changed_slots, recomputed_steps = self._restate(
            commit, active_slots, arrivals, starts, reverted_steps
        )
        self.slots.upsert(
            commit, changed_slots.unionByName(idle_slots.filter("changed"))
        )

        # Identical reverted and recomputed draws net to zero and produce no entry. New postings need no netting.
        draw_columns = [*_KEY, "balance_order", "slot_id", "taken"]
        signed_draws = recomputed_steps.selectExpr(*draw_columns, "is_new", "1 AS sign")
        signed_draws = signed_draws.unionByName(
            reverted_steps.selectExpr(*draw_columns, "false AS is_new", "-1 AS sign")
        )
        postings = signed_draws.filter("taken IS NOT NULL AND is_new")
        grouped_draws = signed_draws.filter("taken IS NOT NULL AND NOT is_new").groupBy(
            *draw_columns, "is_new"
        )
        adjustments = lookup_join(
            grouped_draws.agg(F.expr("sum(sign) AS sign")).filter("sign != 0"),
            starts,
            ["account_id"],
        )
        cause = """CASE
            WHEN is_new THEN NULL
            WHEN withdraw_order >= late_from AND withdraw_order >= corrected_from THEN 'both'
            WHEN withdraw_order >= late_from THEN 'late_withdrawal'
            ELSE 'slot_correction'
        END"""
        entries = adjustments.unionByName(postings, allowMissingColumns=True).select(
            F.expr(f"{commit.number}L AS booking"),
            batch.select("period").limit(1).scalar().alias("period"),
            *_KEY,
            "balance_order",
            F.expr(
                "CASE WHEN sign < 0 THEN 'reversal' WHEN is_new THEN 'posting' ELSE 'replacement' END AS kind"
            ),
            F.expr(f"{cause} AS cause"),
            cents_to_amount("taken * sign").alias("amount"),
        )
        commit.write("entries", entries)

    def result(self) -> DataFrame:
        return self.output.appended("entries")


def stream_restated_balances(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, **options
) -> DataFrame:
    """Maintain live account balances settled by ``withdraw_order``, restating them when a withdrawal arrives late."""
    feed = stream_table(spark, data_dir, WITHDRAWAL_FEED, **options)
    return RestatedBalances(
        read_table(spark, data_dir, BALANCES), feed, output_dir
    ).finish()


def stream_correction_entries(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    period: str = "week",
    **options,
) -> DataFrame:
    """Post draws immediately, then reverse and replace them when late withdrawals or slot corrections change them."""
    streams = (
        stream_table(spark, data_dir, table, **options)
        for table in (WITHDRAWAL_FEED, BALANCE_CHANGES)
    )
    return CorrectionEntries(
        read_table(spark, data_dir, BALANCES), *streams, output_dir, period
    ).finish()
