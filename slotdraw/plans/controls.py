"""Summaries of a settlement run: reconciliation, control totals, failure patterns and statements."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from slotdraw.functions.money import (
    cents_to_amount,
    cents_to_total,
    sum_cents,
    sum_as_decimal,
)
from slotdraw.functions.status import NO_STATUS
from slotdraw.operators.groups import Groups
from slotdraw.operators.settlement import TURN_ORDER
from slotdraw.plans.inputs import load_settlement
from slotdraw.plans.ledger import AMOUNT_DRAWN
from slotdraw.sources.outputs import OutputFolder

OUTCOME = "IF(paid, 'paid', 'failed') AS outcome"
TOP_ACCOUNTS = 100
PAGE_LENGTH = 100


def account_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each account's opening balance, amount drawn, closing balance, and paid and failed withdrawals.

    The drawn total is summed from the draws and the closing total from the slots, so they can be cross-checked.
    """
    settlement = load_settlement(spark, data_dir)
    journal = settlement.journal(
        ["last_step", "paid", "amount", "taken"], ["balance", "value_after"]
    )
    return journal.groupBy("account_id").agg(
        F.expr("count(balance) AS slots"),
        F.expr("count_if(last_step AND paid) AS paid_count"),
        F.expr("count_if(NOT paid) AS failed_count"),
        sum_as_decimal("balance").alias("opening_total"),
        sum_as_decimal("taken").alias("drawn_total"),
        sum_as_decimal("value_after", where="balance IS NOT NULL").alias(
            "closing_total"
        ),
        sum_as_decimal("amount", where="last_step AND paid").alias("paid_total"),
        sum_as_decimal("amount", where="NOT paid").alias("failed_total"),
    )


def settlement_control_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate a run by outcome and by the number of slots a withdrawal was split across, with subtotals."""
    outcomes = load_settlement(spark, data_dir).outcomes("paid", "step", "amount")
    per_account = (
        outcomes.groupBy("account_id", "paid", F.expr("least(step, 3) AS step"))
        .agg(F.expr("count(*) AS withdrawals"), sum_cents("amount").alias("amount"))
        .selectExpr("*", OUTCOME, "IF(step = 3, '3+', string(step)) AS depth")
    )
    totals = per_account.rollup("outcome", "depth").agg(
        F.expr("sum(withdrawals) AS withdrawal_count"),
        F.expr("count(DISTINCT account_id) AS accounts"),
        sum_as_decimal("amount").alias("amount_total"),
    )
    return totals.filter("withdrawal_count > 0").fillna("all", ["outcome", "depth"])


def drawn_by_input_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the amount drawn by input slot status. A blocked or misspelled status does not prevent draws."""
    settlement = load_settlement(spark, data_dir, with_status=True)
    closing_slots = settlement.closing_slots(
        "status", "balance", "value_after", "walked"
    )
    return closing_slots.groupBy(
        F.expr(f"coalesce(status, '{NO_STATUS}') AS input_status")
    ).agg(
        F.expr("count(*) AS slots"),
        F.expr("count_if(walked) AS slots_walked"),
        sum_as_decimal("balance").alias("opening_total"),
        sum_as_decimal("balance - value_after").alias("drawn_total"),
    )


def repeat_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find withdrawals paid more than once because of duplicate keys, and the overpayment to recover."""
    outcomes = load_settlement(spark, data_dir).outcomes(*TURN_ORDER, "paid")
    by_key = outcomes.groupBy("account_id", "withdraw_order").agg(
        F.expr("count(*) AS copies"),
        F.expr("count_if(paid) AS times_paid"),
        F.expr("min(IF(paid, amount, NULL)) AS smallest"),
        sum_cents("amount", where="paid").alias("paid_cents"),
    )
    return by_key.filter("times_paid > 1").select(
        "account_id",
        "withdraw_order",
        "copies",
        "times_paid",
        cents_to_total("paid_cents").alias("paid_total"),
        cents_to_total("paid_cents - smallest").alias("excess"),
    )


def top_failing_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the 100 accounts with the most failed withdrawals."""
    outcomes = load_settlement(spark, data_dir).outcomes("paid", "amount")
    accounts = outcomes.groupBy("account_id").agg(
        F.expr("count_if(NOT paid) AS failed_count"),
        sum_as_decimal("amount", where="NOT paid").alias("failed_total"),
        F.expr("count_if(NOT paid) / count(*) AS failure_rate"),
    )
    sort_cols = [F.desc("failed_count"), F.desc("failed_total"), "account_id"]
    top_accounts = (
        accounts.filter("failed_count > 0").orderBy(*sort_cols).limit(TOP_ACCOUNTS)
    )
    return top_accounts.select(
        F.row_number().over(Window.orderBy(*sort_cols)).alias("place"), "*"
    )


def failure_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each account's streaks of consecutive failed withdrawals, and whether a later withdrawal was paid."""

    def find_streaks(
        groups: Groups, failures: DataFrame, withdrawal_counts: DataFrame
    ) -> DataFrame:
        # Gaps and islands: failures in the same streak have the same number of preceding payments.
        numbered = groups.number(failures, ["seq"], "failure_no")
        streaks = numbered.groupBy(
            "account_id", F.expr("seq - failure_no AS payments")
        ).agg(
            F.expr("min(withdraw_order) AS first_withdraw_order"),
            F.expr("max(withdraw_order) AS last_withdraw_order"),
            F.expr("count(*) AS failures"),
            sum_as_decimal("amount").alias("failed_total"),
            F.expr("max(seq) AS last_seq"),
        )
        return groups.attach(
            groups.number(streaks, ["payments"], "run_no"), withdrawal_counts
        )

    settlement = load_settlement(spark, data_dir)
    failures = (
        settlement.outcomes("seq", *TURN_ORDER, "paid").filter("NOT paid").drop("paid")
    )
    withdrawal_counts = settlement.withdrawals.groupBy("account_id").agg(
        F.expr("count(*) AS turns")
    )
    return settlement.hot.apply(
        find_streaks, settlement.hot.reusable(failures), withdrawal_counts
    ).selectExpr(
        "account_id",
        "run_no",
        "first_withdraw_order",
        "last_withdraw_order",
        "failures",
        "failed_total",
        "last_seq < turns AS recovered",
    )


def account_statements(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write ``statements``: each account's withdrawals in pages of 100, with balances brought and carried forward."""
    outcomes = load_settlement(spark, data_dir).outcomes(
        "seq", *TURN_ORDER, "paid", "step", "funds_left"
    )
    entries = outcomes.withColumn("withdraw_amount", cents_to_amount("amount"))
    entry_expr = "struct(withdraw_order, withdraw_amount, paid) AS entry"
    pages = entries.groupBy(
        "account_id", F.expr(f"(seq - 1) div {PAGE_LENGTH} + 1 AS page_no")
    ).agg(
        cents_to_total(f"min_by(funds_left + {AMOUNT_DRAWN}, seq)").alias(
            "brought_forward"
        ),
        F.expr(f"sort_array(collect_list(struct(seq, {entry_expr}))).entry AS entries"),
        cents_to_total("max_by(funds_left, seq)").alias("carried_forward"),
    )
    return OutputFolder(spark, output_dir).publish("statements", pages)
