"""Settlement results per withdrawal and per slot."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from slotdraw.functions.money import cents_to_amount, cents_to_total, sum_as_decimal
from slotdraw.functions.status import implied_status
from slotdraw.operators.joins import lookup_join
from slotdraw.operators.settlement import SLOT_ORDER, TURN_ORDER, Settlement
from slotdraw.operators.validation import (
    build_quarantine_entries,
    usable_slots,
    usable_withdrawals,
    with_domain_violation,
)
from slotdraw.plans.inputs import load_settlement
from slotdraw.schemas import BALANCES, WITHDRAWALS
from slotdraw.sources.outputs import OutputFolder
from slotdraw.sources.scratch import materialize
from slotdraw.sources.tables import read_table, would_replace_input

# Amount drawn by a settled withdrawal. Zero if it was paid without visiting any slot.
AMOUNT_DRAWN = "IF(step > 0, amount, 0)"
_DRAW_AMOUNT_COLUMNS = ["value_before", "taken", "value_after", "remainder"]


def withdrawal_columns() -> list[Column | str]:
    """Return the output columns that identify a settled withdrawal."""
    return [
        "account_id",
        "seq",
        "withdraw_order",
        cents_to_amount("amount").alias("withdraw_amount"),
    ]


def closing_status() -> Column:
    """Derive the status of visited slots from their closing balance; other slots keep their input status."""
    return F.when(F.col("walked"), implied_status("value_after")).otherwise(
        F.col("status")
    )


def withdrawal_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether each withdrawal was paid, with the running total drawn from its account."""
    outcomes = load_settlement(spark, data_dir).outcomes(
        "seq", *TURN_ORDER, "paid", "step", "drawn"
    )
    return outcomes.select(
        *withdrawal_columns(),
        "paid",
        F.col("step").alias("slots_drawn"),
        cents_to_total(f"drawn - {AMOUNT_DRAWN}").alias("drawn_before"),
        cents_to_total("drawn").alias("drawn_after"),
    )


def allocation_ledger(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the ``ledger`` table, which records the amount each withdrawal drew from each slot."""
    draws = load_settlement(spark, data_dir).draws(
        "seq", "step", "withdraw_order", "balance_order", *_DRAW_AMOUNT_COLUMNS
    )
    ledger = draws.withColumns(
        {name: cents_to_amount(name) for name in _DRAW_AMOUNT_COLUMNS}
    )
    return OutputFolder(spark, output_dir).publish("ledger", ledger)


def failed_withdrawals(spark: SparkSession, data_dir: str) -> DataFrame:
    """List failed withdrawals with their shortfall and failure reason."""
    settlement = load_settlement(spark, data_dir)
    failed = settlement.outcomes(
        "seq", *TURN_ORDER, "paid", "open_slots", "funds_left"
    ).filter("NOT paid")
    slot_accounts = settlement.slots.selectExpr(
        "account_id", "true AS has_slots"
    ).distinct()
    reason = "CASE WHEN has_slots IS NULL THEN 'no_slots' WHEN open_slots = 0 THEN 'all_closed' ELSE 'insufficient' END"
    return lookup_join(failed, slot_accounts, ["account_id"], "left").select(
        *withdrawal_columns(),
        cents_to_total("funds_left").alias("funds_left"),
        cents_to_total("amount - funds_left").alias("shortfall"),
        F.expr(f"{reason} AS reason"),
    )


def closing_balances(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each slot's closing balance and status to the ``balances`` table, which the next run can read.

    The job is idempotent: a rerun reads the same inputs and overwrites the table, so funds are never drawn twice.
    To guarantee this, it rejects an output folder whose commits are the source of its input slots.
    """
    if would_replace_input(spark, data_dir, BALANCES, output_dir):
        raise ValueError(
            f"The closing slots would replace the opening ones in {data_dir}. Choose another output_dir."
        )
    settlement = load_settlement(spark, data_dir, with_status=True)
    closing_slots = settlement.closing_slots(
        "slot_seq", *SLOT_ORDER, "status", "value_after", "walked"
    ).select(
        "account_id",
        "slot_seq",
        "balance_order",
        cents_to_amount("balance").alias("initial_balance"),
        cents_to_amount("value_after").alias("available_balance"),
        closing_status().alias("status"),
    )
    return OutputFolder(spark, output_dir).publish("balances", closing_slots)


def unaffected_slots(spark: SparkSession, data_dir: str) -> DataFrame:
    """List slots whose closing balance equals their opening balance, with the reason for each."""
    settlement = load_settlement(spark, data_dir, with_status=True)
    closing_slots = settlement.closing_slots(
        *SLOT_ORDER, "status", "open", "value_after", "walked"
    )
    return closing_slots.filter("value_after = balance").select(
        "account_id",
        "balance_order",
        cents_to_amount("balance").alias("available_balance"),
        F.col("status").alias("input_status"),
        F.expr(
            "CASE WHEN NOT open THEN 'closed' WHEN walked THEN 'walked' ELSE 'not_reached' END AS reason"
        ),
    )


def slot_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate draws per slot: count, total amount, first and last withdrawal, and whether the slot was emptied."""
    slot_key = ["queue_no", "balance_order"]
    draws = load_settlement(spark, data_dir).draws(
        *slot_key, "withdraw_order", "taken", "value_after"
    )
    return draws.groupBy("account_id", *slot_key).agg(
        F.expr("count(*) AS draws"),
        sum_as_decimal("taken").alias("taken_total"),
        F.expr("min(withdraw_order) AS first_withdraw_order"),
        F.expr("max(withdraw_order) AS last_withdraw_order"),
        F.expr("min(value_after) = 0 AS emptied"),
    )


def strict_settlement(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Settle rows that pass domain validation and write their ``outcomes``. Write all other rows to ``quarantine``."""
    slots, withdrawals = (
        materialize(with_domain_violation(read_table(spark, data_dir, table), table))
        for table in (BALANCES, WITHDRAWALS)
    )
    valid_slots, valid_withdrawals = (
        df.filter("reason IS NULL").drop("reason") for df in (slots, withdrawals)
    )
    settlement = Settlement(
        usable_slots(valid_slots).drop("status"), usable_withdrawals(valid_withdrawals)
    )
    outcomes = settlement.outcomes(
        *TURN_ORDER, "paid", "funds_left", "balance_order"
    ).select(
        "account_id",
        "withdraw_order",
        cents_to_amount("amount").alias("withdraw_amount"),
        "paid",
        cents_to_total("funds_left").alias("funds_left"),
        F.col("balance_order").alias("last_balance_order"),
    )
    quarantine = build_quarantine_entries(slots, BALANCES).unionByName(
        build_quarantine_entries(withdrawals, WITHDRAWALS)
    )
    return OutputFolder(spark, output_dir).publish(
        "outcomes", outcomes, quarantine=quarantine
    )
