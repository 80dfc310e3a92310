"""Incremental daily settlement of the withdrawal feed. Each run starts from the previous run's closing slots."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slotdraw.functions.money import cents_to_amount, cents_to_total, sum_as_decimal
from slotdraw.functions.status import is_open
from slotdraw.functions.utc import utc_day
from slotdraw.operators.joins import anti_join
from slotdraw.operators.settlement import TURN_ORDER, Settlement
from slotdraw.plans.inputs import load_deliveries, load_slots, deduplicate_deliveries
from slotdraw.plans.ledger import AMOUNT_DRAWN, closing_status
from slotdraw.schemas import WITHDRAWALS
from slotdraw.sources.outputs import Commit, OutputFolder
from slotdraw.sources.scratch import materialize, materialize_with_metrics


def daily_settlement_runs(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    through: date | None = None,
) -> DataFrame:
    """Settle pending UTC days up to ``through`` (default: all), and return every day's totals per account.

    Withdrawals are sorted by date received, then by ``withdraw_order``, so settling several days in one pass
    gives the same result as one run per day. Each call atomically commits ``outcomes`` (partitioned by day),
    ``daily_totals`` and the closing ``balances``, so an interrupted run is safe to retry.
    Late-arriving requests are booked on the first unsettled day; settled days are immutable.
    """
    output = OutputFolder(spark, output_dir)
    deliveries = load_deliveries(spark, data_dir).withColumn(
        "run_date", utc_day("received_at")
    )
    within_cutoff = F.lit(True) if through is None else F.col("run_date") <= through
    requests = deduplicate_deliveries(deliveries.filter(within_cutoff)).select(
        *WITHDRAWALS.key, "run_date", "amount"
    )
    if output.commits:
        last_run_date = output.latest("daily_totals").agg(F.max("run_date")).first()[0]
        requests = (
            anti_join(requests, output.appended("outcomes"), WITHDRAWALS.key)
            if last_run_date
            else requests
        )
        next_run_date = F.date_add(F.lit(last_run_date), 1)
        requests = requests.withColumn(
            "run_date", F.greatest("run_date", next_run_date)
        ).filter(within_cutoff)
        slots = _closing_to_opening_slots(output.latest("balances"))
    else:
        slots = load_slots(spark, data_dir).withColumn("rank", F.col("balance"))

    requests, metrics = materialize_with_metrics(requests)
    if metrics["rows"] or not output.commits:
        sort_orders = {
            "slot_order": ["balance_order", "rank", "status"],
            "turn_order": ["run_date", "withdraw_order"],
        }
        with output.commit() as commit:
            _write_run(commit, Settlement(slots, requests, **sort_orders))
    return output.appended("daily_totals")


def _closing_to_opening_slots(closing: DataFrame) -> DataFrame:
    """Convert stored closing slots to settlement input. Duplicate keys keep their order even if balances changed."""
    return closing.select(
        "account_id",
        "balance_order",
        "status",
        F.col("slot_seq").alias("rank"),
        F.expr("bigint(available_balance * 100) AS balance"),
        is_open("status").alias("open"),
    )


def _write_run(commit: Commit, settlement: Settlement) -> None:
    journal = settlement.journal(
        ["run_date", "seq", *TURN_ORDER, "paid", "step", "last_step", "funds_left"],
        ["slot_seq", "balance_order", "status", "value_after", "walked"],
    )
    journal = materialize(journal.filter("last_step IS NOT FALSE"))
    final_steps = journal.filter("last_step")
    outcomes = final_steps.select(
        "run_date",
        *WITHDRAWALS.key,
        cents_to_amount("amount").alias("withdraw_amount"),
        "paid",
        cents_to_total("funds_left").alias("funds_left"),
        F.col("run_date").alias("day"),
    )
    totals = final_steps.groupBy("run_date", "account_id").agg(
        F.expr("count_if(paid) AS paid_count"),
        F.expr("count_if(NOT paid) AS failed_count"),
        sum_as_decimal(AMOUNT_DRAWN).alias("drawn_total"),
        cents_to_total("max_by(funds_left, seq)").alias("funds_left"),
    )
    closing_slots = journal.filter("slot_seq IS NOT NULL").select(
        "account_id",
        "slot_seq",
        "balance_order",
        cents_to_amount("value_after").alias("available_balance"),
        closing_status().alias("status"),
    )
    commit.write("outcomes", outcomes, partition_by="day")
    commit.write("daily_totals", totals)
    commit.write("balances", closing_slots)
