"""Data quality checks to run on the typed inputs before settlement."""

from __future__ import annotations

import string

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slotdraw.functions.money import cents_to_amount
from slotdraw.functions.status import AVAILABLE, SPENT, implied_status
from slotdraw.operators.groups import Groups, find_hot_accounts, previous_value
from slotdraw.operators.validation import (
    has_key,
    build_quarantine_entries,
    with_domain_violation,
)
from slotdraw.plans.inputs import load_slots, load_withdrawals
from slotdraw.schemas import BALANCES, WITHDRAWALS, Table
from slotdraw.sources.tables import read_table

NO_BREAK_SPACE = "\N{NO-BREAK SPACE}"
MIN_HISTORY_ROWS = 10
OUTLIER_DEVIATIONS = 10


def _with_source_key(rows: DataFrame, table: Table) -> DataFrame:
    return rows.withColumn("source", F.lit(table.name)).withColumnRenamed(
        table.order, "order_no"
    )


def domain_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the rows that violate the schema or the domain constraints (unique keys, whole positive cents)."""
    slots, withdrawals = (
        build_quarantine_entries(
            with_domain_violation(read_table(spark, data_dir, table), table), table
        )
        for table in (BALANCES, WITHDRAWALS)
    )
    return slots.unionByName(withdrawals).drop("status")


def repeated_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate slot and withdrawal keys, distinguishing exact duplicates from conflicting records."""
    slots = _with_source_key(
        load_slots(spark, data_dir).withColumnRenamed("balance", "amount"), BALANCES
    )
    withdrawals = _with_source_key(load_withdrawals(spark, data_dir), WITHDRAWALS)
    amounts_differ = "min(amount) < max(amount)"
    statuses_differ = (
        "count(status) > 0 AND (count(status) < count(*) OR min(status) < max(status))"
    )

    def summarize_by_key(rows: DataFrame, conflict_expr: str) -> DataFrame:
        return rows.groupBy("source", "account_id", "order_no").agg(
            F.expr("count(*) AS copies"),
            cents_to_amount("min(amount)").alias("min_amount"),
            cents_to_amount("max(amount)").alias("max_amount"),
            F.expr(f"{conflict_expr} AS conflicting"),
        )

    slot_summary = summarize_by_key(slots, f"{amounts_differ} OR ({statuses_differ})")
    return slot_summary.unionByName(
        summarize_by_key(withdrawals, amounts_differ)
    ).filter("copies > 1")


def order_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps in each account's slot and withdrawal order numbers. A missing row affects all later outcomes."""

    def find_gaps(table: Table) -> DataFrame:
        orders = (
            read_table(spark, data_dir, table).filter(has_key(table)).select(*table.key)
        )
        lagged_df = find_hot_accounts(orders).scan(
            orders, [table.order], previous=previous_value(table.order)
        )
        return lagged_df.filter(f"try_add(previous, 1) < {table.order}").selectExpr(
            f"'{table.name}' AS source",
            "account_id",
            "previous + 1 AS first_missing",
            f"{table.order} - 1 AS last_missing",
            f"try_subtract({table.order} - 1, previous) AS missing_count",
        )

    return find_gaps(BALANCES).unionByName(find_gaps(WITHDRAWALS))


def slot_status_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find slots whose stored status contradicts their balance or matches a known status only after normalization."""
    normalized = f"trim(translate(status, '{NO_BREAK_SPACE}{string.ascii_lowercase}', ' {string.ascii_uppercase}'))"
    finding_expr = f"""
        CASE
            WHEN status = '{SPENT}' THEN 'closed_with_money'
            WHEN status = '{AVAILABLE}' THEN 'available_but_empty'
            WHEN status IS NULL OR status = '' THEN 'missing'
            WHEN {normalized} IN ('{AVAILABLE}', '{SPENT}') THEN 'lookalike'
            ELSE 'unknown'
        END
    """
    slots = load_slots(spark, data_dir).withColumn(
        "implied_status", implied_status("balance")
    )
    return slots.filter("status IS DISTINCT FROM implied_status").select(
        "account_id",
        "balance_order",
        cents_to_amount("balance").alias("available_balance"),
        "status",
        "implied_status",
        F.expr(f"{finding_expr} AS finding"),
    )


def unusual_withdrawals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag withdrawals that are unusually large for their account, such as data entry errors.

    Only positive amounts are considered, and an account needs at least 10 of them. An outlier exceeds the account's
    median by more than 10 times the median absolute deviation (MAD). Both are exact lower medians.
    """

    def add_median_stats(groups: Groups, rows: DataFrame) -> DataFrame:
        eligible_df = groups.totals(rows, history=F.count("*")).filter(
            f"history >= {MIN_HISTORY_ROWS}"
        )
        with_median = groups.lower_median(eligible_df, "amount", "median_amount")
        with_deviation = with_median.withColumn(
            "deviation", F.expr("abs(amount - median_amount)")
        )
        return groups.lower_median(with_deviation, "deviation", "median_deviation")

    withdrawals = load_withdrawals(spark, data_dir).filter("amount > 0")
    is_outlier = f"amount - median_amount > {OUTLIER_DEVIATIONS} * median_deviation"
    with_stats = find_hot_accounts(withdrawals).apply(add_median_stats, withdrawals)
    return with_stats.filter(is_outlier).select(
        "account_id",
        "withdraw_order",
        cents_to_amount("amount").alias("withdraw_amount"),
        cents_to_amount("median_amount").alias("median_amount"),
        cents_to_amount("median_deviation").alias("median_deviation"),
    )
