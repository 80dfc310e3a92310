"""What-if analyses: floating-point arithmetic, slot corrections, stricter statuses, arrival order and top-ups.

Comparisons feed the outcomes of one settlement into a second one, which avoids a join to align the results.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slotdraw.functions.money import cents_to_amount, as_double
from slotdraw.functions.status import AVAILABLE
from slotdraw.functions.utc import utc_day
from slotdraw.operators.groups import HotKeys, find_hot_accounts
from slotdraw.operators.joins import bloom_prefilter, semi_join, anti_join
from slotdraw.operators.merges import (
    ARRIVAL_ORDER,
    apply_changes,
    get_first_deliveries,
    init_change_tracking,
)
from slotdraw.operators.settlement import SLOT_ORDER, TURN_ORDER, Settlement
from slotdraw.operators.settlement.overwrites import audit_overwrites
from slotdraw.operators.settlement.retries import retry_after_topups
from slotdraw.operators.validation import usable_slots
from slotdraw.plans.inputs import (
    load_deliveries,
    load_settlement,
    load_slots,
    load_withdrawals,
    deduplicate_deliveries,
)
from slotdraw.plans.ledger import withdrawal_columns
from slotdraw.schemas import BALANCE_CHANGES, BALANCE_FEED, BALANCES, WITHDRAWALS
from slotdraw.sources.scratch import materialize
from slotdraw.sources.tables import read_table


def double_drift_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find withdrawals that settle differently with double-precision arithmetic than with exact cents."""
    exact_settlement = load_settlement(spark, data_dir)
    exact_outcomes = exact_settlement.outcomes(
        "seq", *TURN_ORDER, "paid", "step"
    ).selectExpr(
        "account_id",
        "seq AS turn",
        "withdraw_order",
        "amount AS cents",
        "paid AS paid_exact",
        "step AS slots_exact",
    )
    double_settlement = Settlement(
        exact_settlement.slots.withColumn("balance", as_double("balance")),
        exact_settlement.hot.reusable(exact_outcomes).withColumn(
            "amount", as_double("cents")
        ),
        turn_order=["turn"],
        hot=exact_settlement.hot,
    )
    comparison = double_settlement.outcomes(
        "seq", "withdraw_order", "cents", "paid_exact", "paid", "slots_exact", "step"
    )
    return comparison.filter("paid != paid_exact OR step != slots_exact").select(
        "account_id",
        "seq",
        "withdraw_order",
        cents_to_amount("cents").alias("withdraw_amount"),
        "paid_exact",
        F.col("paid").alias("paid_double"),
        "slots_exact",
        F.col("step").alias("slots_double"),
    )


def _filter_by_accounts(rows: DataFrame, accounts: DataFrame) -> DataFrame:
    """Semi-join ``rows`` to ``accounts``. The result is materialized so settlement passes do not repeat the join."""
    return materialize(
        semi_join(
            bloom_prefilter(rows, accounts, ["account_id"]), accounts, ["account_id"]
        )
    )


def _find_changed_outcomes(
    slots: DataFrame, scenario_slots: DataFrame, withdrawals: DataFrame, hot: HotKeys
) -> DataFrame:
    """Find withdrawals paid against only one of ``slots`` (``paid_before``) and ``scenario_slots`` (``paid_after``)."""
    slots, scenario_slots = (
        df.select("account_id", *SLOT_ORDER, "open") for df in (slots, scenario_slots)
    )
    baseline = Settlement(slots, withdrawals, hot=hot).outcomes(
        "seq", *TURN_ORDER, "paid"
    )
    baseline = baseline.withColumnsRenamed({"seq": "turn", "paid": "paid_before"})
    scenario = Settlement(
        hot.reusable(scenario_slots),
        hot.reusable(baseline),
        turn_order=["turn"],
        hot=hot,
    )
    changed = scenario.outcomes("seq", *TURN_ORDER, "paid_before", "paid").filter(
        "paid != paid_before"
    )
    return changed.select(
        *withdrawal_columns(), "paid_before", F.expr("paid AS paid_after")
    )


def resettle_after_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find withdrawals whose outcome changes once the slot corrections are applied.

    Only accounts with a correction are settled, since no others can be affected.
    """
    changes = read_table(spark, data_dir, BALANCE_CHANGES)
    inputs = read_table(spark, data_dir, BALANCES), load_withdrawals(spark, data_dir)
    hot = find_hot_accounts(*inputs)
    balances, withdrawals = (_filter_by_accounts(df, changes) for df in inputs)
    corrected = apply_changes(init_change_tracking(balances), changes)
    return _find_changed_outcomes(
        usable_slots(balances), usable_slots(corrected), withdrawals, hot
    )


def status_policy_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find withdrawals whose outcome would change if only slots marked exactly ``AVAILABLE`` could be drawn on.

    Slots with a blocked, misspelt or missing status can currently be drawn on; this shows the impact of
    excluding them. Only accounts with such a slot are settled, since no others can be affected.
    """
    inputs = load_slots(spark, data_dir), load_withdrawals(spark, data_dir)
    is_available = F.expr(f"status <=> '{AVAILABLE}'")
    excluded_slots = inputs[0].filter("open").filter(~is_available)
    slots, withdrawals = (_filter_by_accounts(df, excluded_slots) for df in inputs)
    return _find_changed_outcomes(
        slots, slots.filter(is_available), withdrawals, find_hot_accounts(*inputs)
    )


def late_arrival_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find feed withdrawals whose outcome differs between settling by arrival order and by ``withdraw_order``."""
    slots = load_slots(spark, data_dir).drop("status")
    deliveries = load_deliveries(spark, data_dir).drop("requested_at")
    hot = find_hot_accounts(slots, deliveries)
    request_cols = [*TURN_ORDER, "received_at"]
    on_arrival = Settlement(
        slots,
        hot.reusable(deduplicate_deliveries(deliveries)),
        turn_order=ARRIVAL_ORDER,
        hot=hot,
    )
    on_arrival = on_arrival.outcomes(*request_cols, "paid").withColumnRenamed(
        "paid", "paid_on_arrival"
    )
    in_order = Settlement(slots, hot.reusable(on_arrival), hot=hot).outcomes(
        *request_cols, "paid_on_arrival", "paid"
    )
    return in_order.filter("paid != paid_on_arrival").select(
        "account_id",
        "withdraw_order",
        cents_to_amount("amount").alias("withdraw_amount"),
        "received_at",
        "paid_on_arrival",
        F.col("paid").alias("paid_in_order"),
    )


def retry_failed_withdrawals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retry failed withdrawals after each UTC day of top-ups, until they are paid or no top-ups remain."""
    slots = load_slots(spark, data_dir)
    feed_slots = get_first_deliveries(
        usable_slots(read_table(spark, data_dir, BALANCE_FEED)).drop("status"),
        BALANCE_FEED,
    )
    topups = materialize(
        anti_join(feed_slots, slots, BALANCES.key).withColumn(
            "day", utc_day("received_at")
        )
    )
    retried = retry_after_topups(slots, load_withdrawals(spark, data_dir), topups)
    return retried.select(*withdrawal_columns(), "retries", "paid_on")


def keyed_overwrite_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find balance discrepancies caused by writing draws back by key when slots have duplicate keys."""
    return audit_overwrites(
        read_table(spark, data_dir, BALANCES), read_table(spark, data_dir, WITHDRAWALS)
    )
