"""Validate typed rows for settlement and label invalid rows with a reason.

Settlement skips only rows with a null key or an unusable amount. The *clean domain* is stricter: unique keys,
whole cents, positive withdrawals and no overdrawn slots.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slotdraw.functions.money import MAX_AMOUNT, is_whole_cents, to_cents
from slotdraw.functions.status import is_open
from slotdraw.operators.joins import lookup_join
from slotdraw.schemas import BALANCES, WITHDRAWALS, InvalidInput, Table


def raise_if_invalid(invalid_df: DataFrame) -> None:
    """Raise ``InvalidInput`` with a few sample rows if ``invalid_df`` is not empty."""
    examples = invalid_df.take(3)
    if examples:
        raise InvalidInput(
            f"Invalid input rows, such as {[row.asDict() for row in examples]}"
        )


def has_key(table: Table) -> Column:
    return F.expr(f"account_id IS NOT NULL AND {table.order} IS NOT NULL")


def filter_usable_rows(df: DataFrame, table: Table) -> DataFrame:
    """Return the rows with no ``skip_reason``, using predicates that are pushed down to the scan."""
    return df.filter(has_key(table)).filter(
        f"{table.amount} BETWEEN -{MAX_AMOUNT} AND {MAX_AMOUNT}"
    )


def skip_reason(table: Table) -> Column:
    """Return the reason settlement skips a row, or null if the row is usable."""
    return F.expr(f"""
        CASE
            WHEN account_id IS NULL OR {table.order} IS NULL THEN 'null_key'
            WHEN {table.amount} IS NULL THEN 'null_amount'
            WHEN isnan({table.amount}) OR abs({table.amount}) = double('inf') THEN 'not_finite'
            WHEN abs({table.amount}) > {MAX_AMOUNT} THEN 'too_large'
        END
    """)


def usable_slots(balances: DataFrame) -> DataFrame:
    """Return the usable slots, replacing ``available_balance`` with ``balance`` in cents and adding ``open``."""
    derived_cols = {"balance": to_cents("available_balance"), "open": is_open("status")}
    return (
        filter_usable_rows(balances, BALANCES)
        .withColumns(derived_cols)
        .drop("available_balance")
    )


def usable_withdrawals(withdrawals: DataFrame) -> DataFrame:
    """Return the usable withdrawals, replacing ``withdraw_amount`` with ``amount`` in cents."""
    usable_df = filter_usable_rows(withdrawals, WITHDRAWALS)
    return usable_df.withColumn("amount", to_cents("withdraw_amount")).drop(
        "withdraw_amount"
    )


def with_domain_violation(df: DataFrame, table: Table) -> DataFrame:
    """Add a ``reason`` column with the first clean-domain rule that the row violates, or null."""
    if table is BALANCES:
        sign_error = F.when(
            F.expr("available_balance < 0") & is_open("status"), "negative_slot"
        )
    else:
        sign_error = F.expr("IF(withdraw_amount <= 0, 'not_positive', NULL)")
    duplicate_keys = (
        df.filter(has_key(table)).groupBy(*table.key).count().filter("count > 1")
    )
    duplicate_keys = duplicate_keys.selectExpr(*table.key, "'repeated_key' AS reason")
    reason = F.coalesce(
        skip_reason(table),
        F.when(~is_whole_cents(table.amount), "sub_cent"),
        sign_error,
        "reason",
    )
    return lookup_join(df, duplicate_keys, table.key, "left").withColumn(
        "reason", reason
    )


def build_quarantine_entries(df: DataFrame, table: Table) -> DataFrame:
    """Project the rows that have a ``reason`` to the quarantine schema shared by slots and withdrawals."""
    return df.filter("reason IS NOT NULL").selectExpr(
        f"'{table.name}' AS source",
        "account_id",
        f"{table.order} AS order_no",
        f"{table.amount} AS amount",
        "status" if "status" in table.columns else "string(NULL) AS status",
        "reason",
    )
