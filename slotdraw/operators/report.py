"""Build the settlement report: one row per draw, per declined withdrawal and per slot with an unchanged balance."""

from __future__ import annotations

from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slotdraw.functions.messages import double_text, validation_result
from slotdraw.functions.money import MAX_AMOUNT, as_double, cents_text, to_cents
from slotdraw.functions.status import implied_status, is_open
from slotdraw.operators.ordering import with_global_row_number
from slotdraw.operators.settlement import SLOT_ORDER, Settlement
from slotdraw.operators.validation import (
    has_key,
    build_quarantine_entries,
    raise_if_invalid,
    skip_reason,
    usable_slots,
    usable_withdrawals,
)
from slotdraw.schemas import BALANCES, WITHDRAWALS, Table

Arithmetic = Literal["cents", "double"]


def skipped_rows(
    balances: DataFrame, withdrawals: DataFrame, arithmetic: Arithmetic = "cents"
) -> DataFrame:
    """Return the input rows that ``settlement_report`` skips, each with its ``source`` and ``reason``."""
    skipped_slots, skipped_withdrawals = (
        build_quarantine_entries(
            table.conform(rows).withColumn("reason", skip_reason(table)), table
        )
        for rows, table in ((balances, BALANCES), (withdrawals, WITHDRAWALS))
    )
    skipped = skipped_slots.unionByName(skipped_withdrawals)
    return (
        skipped
        if arithmetic == "cents"
        else skipped.filter(F.col("reason").isin("null_key", "null_amount"))
    )


def _select_unrounded_amounts(
    rows: DataFrame, table: Table, amount_alias: str
) -> DataFrame:
    return rows.filter(
        has_key(table) & F.col(table.amount).isNotNull()
    ).withColumnRenamed(table.amount, amount_alias)


def settlement_report(
    balances: DataFrame,
    withdrawals: DataFrame,
    *,
    arithmetic: Arithmetic = "cents",
    ordered: bool = False,
    strict: bool = False,
    baseline: str | None = None,
) -> DataFrame:
    """Settle withdrawals against balance slots and return the settlement report.

    Both inputs are validated against their schemas. Rows that cannot be settled are skipped (see
    ``skipped_rows``); with ``strict`` they raise ``InvalidInput`` instead.

    ``arithmetic="cents"`` rounds every amount half-up to cents and then uses exact arithmetic. ``"double"``
    subtracts the unrounded doubles, preserving floating-point error, NaN and infinities. ``ordered`` sorts the
    report into display order and adds ``row_no``.

    A slot is unaffected if its final balance equals its starting balance. To compare against an earlier value,
    such as the ``initial_balance`` from a previous run, pass the name of that ``balances`` column as ``baseline``.
    """
    if arithmetic not in ("cents", "double"):
        raise ValueError(f"arithmetic must be 'cents' or 'double', not {arithmetic!r}")
    slot_table = BALANCES if baseline is None else BALANCES.plus({baseline: "double"})
    balances = slot_table.conform(balances)
    withdrawals = WITHDRAWALS.conform(withdrawals)
    if strict:
        raise_if_invalid(skipped_rows(balances, withdrawals, arithmetic))
    if baseline is not None:
        baseline_cents = F.when(
            F.abs(f"`{baseline}`") <= MAX_AMOUNT, to_cents(f"`{baseline}`")
        )
        balances = balances.withColumn(
            "baseline",
            baseline_cents if arithmetic == "cents" else F.col(f"`{baseline}`"),
        )
    if arithmetic == "cents":
        valid_slots = usable_slots(balances)
        valid_withdrawals = usable_withdrawals(withdrawals)
    else:
        valid_slots = _select_unrounded_amounts(
            balances, BALANCES, "balance"
        ).withColumn("open", is_open("status"))
        valid_withdrawals = _select_unrounded_amounts(
            withdrawals, WITHDRAWALS, "amount"
        )
    return build_report(
        Settlement(valid_slots.drop("status"), valid_withdrawals), ordered=ordered
    )


def build_report(settlement: Settlement, *, ordered: bool = False) -> DataFrame:
    """Build the report for a settlement.

    With ``ordered``, draws and declined withdrawals appear in processing order, followed by unaffected slots.
    """
    baseline = "baseline" if "baseline" in settlement.slots.columns else "balance"
    step_order = ["seq", "step"] if ordered else []
    journal = settlement.journal(
        [
            *step_order,
            "paid",
            "amount",
            "balance_order",
            "value_before",
            "taken",
            "value_after",
            "remainder",
        ],
        [*SLOT_ORDER, baseline, "value_after"],
    )
    report = journal.filter(
        f"taken IS NOT NULL OR NOT paid OR value_after = {baseline}"
    )
    if ordered:
        report = with_global_row_number(
            report, [F.isnull("seq"), "account_id", *step_order, *SLOT_ORDER], "row_no"
        )

    uses_cents = dict(report.dtypes)["amount"] == "bigint"
    as_number, as_text = (
        (as_double, cents_text) if uses_cents else (F.expr, double_text)
    )
    text_columns = {
        f"{name}_text": as_text(name) for name in ("amount", "taken", "remainder")
    }
    return report.withColumns(text_columns).select(
        *(["row_no"] if ordered else []),
        "account_id",
        "balance_order",
        as_number("coalesce(value_before, value_after)").alias("initial_balance"),
        as_number("value_after").alias("available_balance"),
        F.when(F.isnotnull("value_after"), implied_status("value_after")).alias(
            "status"
        ),
        validation_result("paid", "remainder = 0", *text_columns).alias(
            "validation_result"
        ),
    )
