"""Pre-settlement analysis of account capacity and funding gaps."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slotdraw.functions.money import (
    cents_to_amount,
    cents_to_total,
    sum_cents,
    sum_as_decimal,
    widen_cents,
)
from slotdraw.operators.groups import (
    Groups,
    find_hot_accounts,
    running_count,
    running_min,
    running_sum,
)
from slotdraw.operators.joins import lookup_join
from slotdraw.operators.settlement import SLOT_ORDER, TURN_ORDER
from slotdraw.plans.inputs import load_slots, load_withdrawals


def sum_positive_funds(slots: DataFrame) -> DataFrame:
    """Sum the positive open slot balances per account as ``capacity``, omitting accounts that have none."""
    return (
        slots.filter("open AND balance > 0")
        .groupBy("account_id")
        .agg(sum_cents("balance").alias("capacity"))
    )


def _load_open_slots(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_slots(spark, data_dir).filter("open").select("account_id", *SLOT_ORDER)


def _build_slot_queue(groups: Groups, open_slots: DataFrame) -> DataFrame:
    return groups.scan(
        open_slots,
        SLOT_ORDER,
        queue_no=running_count(),
        total=running_sum(widen_cents("balance")),
    )


def account_capacity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each account's available funds in open slots and unavailable funds in closed slots."""
    slots = load_slots(spark, data_dir)
    return slots.groupBy("account_id").agg(
        F.expr("count(*) AS slots"),
        F.expr("count_if(open) AS open_slots"),
        sum_as_decimal("balance", where="open").alias("capacity"),
        sum_as_decimal("balance", where="NOT open").alias("closed_total"),
        F.expr("min(IF(open, balance_order, NULL)) AS first_open_order"),
    )


def open_slot_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each account's open slots in draw order, with the running total before and after each slot."""
    slots = _load_open_slots(spark, data_dir)
    queue = find_hot_accounts(slots).apply(_build_slot_queue, slots)
    return queue.select(
        "account_id",
        "queue_no",
        "balance_order",
        cents_to_amount("balance").alias("available_balance"),
        cents_to_total("total - balance").alias("total_before"),
        cents_to_total("total").alias("total_after"),
    )


def withdrawals_without_slots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find withdrawals whose account has no open slots."""
    slot_accounts = (
        load_slots(spark, data_dir)
        .groupBy("account_id")
        .agg(F.bool_or("open").alias("any_open"))
    )
    withdrawals = lookup_join(
        load_withdrawals(spark, data_dir), slot_accounts, ["account_id"], "left"
    )
    return withdrawals.filter("any_open IS NOT TRUE").select(
        "account_id",
        "withdraw_order",
        cents_to_amount("amount").alias("withdraw_amount"),
        F.expr("IF(any_open IS NULL, 'no_slots', 'all_closed') AS reason"),
    )


def single_withdrawal_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each withdrawal in isolation is payable from the opening balances, and how many slots it needs.

    Slots (by running total) and withdrawals (by amount) are sorted together in descending order. Among the slots
    preceding a withdrawal, the one with the lowest queue position is the first that covers it. This avoids a
    per-account cross join of withdrawals and slots.
    """

    def compute_quotes(
        groups: Groups, slots: DataFrame, withdrawals: DataFrame
    ) -> DataFrame:
        combined = slots.unionByName(withdrawals, allowMissingColumns=True)
        # Slots sort first, so every withdrawal row has the account's full slot count.
        numbered = groups.scan(
            combined.selectExpr("*", "balance IS NOT NULL AS is_slot"),
            [*TURN_ORDER, *SLOT_ORDER],
            open_slots=running_count("is_slot"),
            seq=running_count("NOT is_slot"),
            total=running_sum(widen_cents("balance")),
        )
        slot_struct = F.expr(
            "IF(is_slot, struct(open_slots AS queue_no, balance_order, total - balance AS earlier), NULL)"
        )
        descending_order = [
            F.expr("IF(is_slot, total, amount)").desc(),
            F.desc("is_slot"),
        ]
        return groups.scan(
            groups.reusable(numbered), descending_order, cover=running_min(slot_struct)
        ).filter("NOT is_slot")

    inputs = _load_open_slots(spark, data_dir), load_withdrawals(spark, data_dir)
    quotes = find_hot_accounts(*inputs).apply(compute_quotes, *inputs)
    return quotes.select(
        "account_id",
        "seq",
        "withdraw_order",
        cents_to_amount("amount").alias("withdraw_amount"),
        "open_slots",
        F.expr("cover IS NOT NULL OR (open_slots = 0 AND amount <= 0) AS payable"),
        F.expr("cover.queue_no AS slots_needed"),
        F.expr("cover.balance_order AS last_balance_order"),
        cents_to_amount("amount - cover.earlier").alias("last_taken"),
    )


def funding_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find underfunded accounts, the top-up needed to cover all withdrawals, and the first withdrawal to fail."""

    def compute_gaps(
        groups: Groups, withdrawals: DataFrame, funds: DataFrame
    ) -> DataFrame:
        running_totals = groups.scan(
            withdrawals,
            TURN_ORDER,
            seq=running_count(),
            requested=running_sum(widen_cents("amount")),
        )
        over_capacity = (
            groups.attach(running_totals, funds)
            .fillna(0, ["capacity"])
            .filter("requested > capacity")
        )
        return over_capacity.groupBy("account_id").agg(
            cents_to_total("min(capacity)").alias("capacity"),
            cents_to_total("max(requested)").alias("requested_total"),
            cents_to_total("max(requested) - min(capacity)").alias("gap"),
            F.expr("min(withdraw_order) AS first_uncovered_order"),
            F.expr("min(seq) - 1 AS covered_count"),
            cents_to_total("min(requested) - min(capacity)").alias("first_shortfall"),
        )

    withdrawals = load_withdrawals(spark, data_dir).filter("amount > 0")
    return find_hot_accounts(withdrawals).apply(
        compute_gaps, withdrawals, sum_positive_funds(load_slots(spark, data_dir))
    )
