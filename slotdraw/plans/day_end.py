"""End-of-day close: apply top-ups, corrections and withdrawals in that order, and record all balance movements."""

from __future__ import annotations

from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slotdraw.functions.money import (
    cents_to_amount,
    cents_to_total,
    to_cents,
    sum_as_decimal,
)
from slotdraw.functions.status import implied_status, is_open
from slotdraw.functions.utc import utc_day
from slotdraw.operators.joins import anti_join
from slotdraw.operators.merges import (
    CHANGE_ORDER,
    get_first_deliveries,
    init_change_tracking,
)
from slotdraw.operators.settlement.topups import (
    CORRECTION,
    LIVE_SLOT_ORDER,
    TOPUP,
    WITHDRAWAL,
    settle_live,
)
from slotdraw.operators.validation import (
    build_quarantine_entries,
    skip_reason,
    filter_usable_rows,
    usable_slots,
)
from slotdraw.plans.inputs import load_deliveries, load_slots, deduplicate_deliveries
from slotdraw.schemas import (
    BALANCE_CHANGES,
    BALANCE_FEED,
    BALANCES,
    WITHDRAWAL_FEED,
    WITHDRAWALS,
)
from slotdraw.sources.outputs import Commit, OutputFolder
from slotdraw.sources.scratch import materialize, materialize_with_metrics
from slotdraw.sources.tables import read_table

_SLOT_COLUMNS = ["account_id", *LIVE_SLOT_ORDER]
_LAST_CHANGE_COLUMNS = ["changed_at", "last_change_id"]


def day_end_close(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    through: date | None = None,
) -> DataFrame:
    """Close all pending UTC days up to ``through`` (default: all) and return all daily movements per account.

    For each day, delivered slots with new keys are inserted, corrections overwrite the current slots, and
    withdrawals are settled by ``withdraw_order``. A run processes all its days in one pass and writes ``outcomes``
    (partitioned by day), ``movements``, the closing ``balances`` and ``quarantine`` in one commit, so an interrupted
    run is safe to retry. A late-arriving row for a closed day is booked on the next open day, unless a newer
    correction supersedes it.
    """
    output, last_closed_date = OutputFolder(spark, output_dir), None
    requests = deduplicate_deliveries(
        load_deliveries(spark, data_dir).drop("requested_at")
    )
    if output.commits:
        last_closed_date = (
            output.latest("movements").agg(F.max("close_date")).first()[0]
        )
        requests = anti_join(requests, output.appended("settled_keys"), WITHDRAWALS.key)
        slots = output.latest("balances").withColumn(
            "balance", F.expr("bigint(available_balance * 100)")
        )
    else:
        slot_exprs = (
            "*",
            "balance AS opening",
            "monotonically_increasing_id() AS slot_id",
            "date(NULL) AS added_on",
        )
        slots = materialize(
            init_change_tracking(load_slots(spark, data_dir)).selectExpr(*slot_exprs)
        )
    slots = slots.select(
        *_SLOT_COLUMNS, "balance", "status", "added_on", *_LAST_CHANGE_COLUMNS
    )

    def assign_booking_day(df: DataFrame, timestamp_col: str) -> DataFrame:
        day = F.greatest(utc_day(timestamp_col), F.date_add(F.lit(last_closed_date), 1))
        return (df if through is None else df.filter(day <= through)).withColumn(
            "time", F.unix_date(day)
        )

    delivered_slots = get_first_deliveries(
        usable_slots(read_table(spark, data_dir, BALANCE_FEED)), BALANCE_FEED
    )
    topup_columns = {
        "opening": F.col("balance"),
        "slot_id": F.col("delivery_id"),
        "added_on": utc_day("received_at"),
    }
    topups = init_change_tracking(
        assign_booking_day(
            anti_join(delivered_slots, slots, BALANCES.key), "received_at"
        )
    ).withColumns(topup_columns)
    topups = materialize(
        topups.select(*slots.columns, "time", F.lit(TOPUP).alias("kind"))
    )
    all_slots = slots.unionByName(topups.drop("time", "kind"))
    changes = assign_booking_day(
        filter_usable_rows(
            read_table(spark, data_dir, BALANCE_CHANGES), BALANCE_CHANGES
        ),
        "changed_at",
    )
    corrections, correction_metrics = materialize_with_metrics(
        _get_latest_corrections(all_slots, changes)
    )
    requests, request_metrics = materialize_with_metrics(
        assign_booking_day(requests, "received_at")
    )

    if (
        not output.commits
        or request_metrics["rows"]
        or correction_metrics["rows"]
        or not topups.isEmpty()
    ):
        slot_upserts = topups.unionByName(corrections).withColumn(
            "open", is_open("status")
        )
        events, walked = settle_live(
            slots.withColumn("open", is_open("status")),
            slot_upserts,
            requests,
            "withdraw_order",
        )
        with output.commit() as commit:
            _write_days(
                commit,
                events.withColumn(
                    "close_date", F.expr("date_from_unix_date(int(time))")
                ),
            )
            commit.write(
                "balances", _build_closing_slots(all_slots, corrections, walked)
            )
            commit.write("quarantine", _get_skipped_records(spark, data_dir))
    return output.appended("movements")


def _get_latest_corrections(slots: DataFrame, changes: DataFrame) -> DataFrame:
    """Return each slot's state after its latest change of each day.

    Changes that predate the slot, or are no newer than its last applied change, are ignored.
    """
    change = F.struct(
        *CHANGE_ORDER, to_cents("new_available_balance").alias("balance"), "new_status"
    )
    latest_changes = changes.groupBy(*BALANCES.key, "time").agg(
        F.max(change).alias("change")
    )
    column_mapping = {
        "balance": "balance",
        "status": "new_status",
        "changed_at": "changed_at",
        "last_change_id": "change_id",
    }
    return (
        slots.join(latest_changes, BALANCES.key)
        .filter("(change.changed_at, change.change_id) > (changed_at, last_change_id)")
        .filter(
            F.isnull("added_on") | (F.col("added_on") <= utc_day("change.changed_at"))
        )
        .withColumns(
            {name: F.col(f"change.{source}") for name, source in column_mapping.items()}
        )
        .select(*slots.columns, "time", F.lit(CORRECTION).alias("kind"))
    )


def _build_closing_slots(
    slots: DataFrame, corrections: DataFrame, walked: DataFrame
) -> DataFrame:
    version = F.struct(*_LAST_CHANGE_COLUMNS, "balance", "status")
    corrected_slots = slots.join(
        corrections.groupBy(*_SLOT_COLUMNS).agg(F.max(version).alias("last")),
        _SLOT_COLUMNS,
        "left",
    )
    status = F.when(F.isnull("value_after"), F.col("last.status")).otherwise(
        implied_status("value_after")
    )
    return (
        corrected_slots.withColumn("last", F.coalesce("last", version))
        .join(walked, _SLOT_COLUMNS, "left")
        .select(
            *_SLOT_COLUMNS,
            cents_to_amount("coalesce(value_after, last.balance)").alias(
                "available_balance"
            ),
            status.alias("status"),
            "added_on",
            *(f"last.{name}" for name in _LAST_CHANGE_COLUMNS),
        )
    )


def _write_days(commit: Commit, events: DataFrame) -> None:
    settled_withdrawals = events.filter(F.col("kind") == WITHDRAWAL)
    outcomes = settled_withdrawals.select(
        "close_date",
        *WITHDRAWALS.key,
        cents_to_amount("amount").alias("withdraw_amount"),
        "paid",
        cents_to_total("funds_left").alias("funds_left"),
        F.col("close_date").alias("day"),
    )
    movements = events.groupBy("close_date", "account_id").agg(
        cents_to_total("min_by(funds_left - moved, step)").alias("opening_funds"),
        sum_as_decimal("moved", where=f"kind = {TOPUP}").alias("topped_up"),
        sum_as_decimal("moved", where=f"kind = {CORRECTION}").alias("corrected"),
        sum_as_decimal("-moved", where=f"kind = {WITHDRAWAL}").alias("drawn"),
        cents_to_total("max_by(funds_left, step)").alias("closing_funds"),
    )
    commit.write("outcomes", outcomes, partition_by="day")
    commit.write("settled_keys", settled_withdrawals.select(*WITHDRAWALS.key))
    commit.write("movements", movements)


def _get_skipped_records(spark: SparkSession, data_dir: str) -> DataFrame:
    entries = (
        build_quarantine_entries(
            read_table(spark, data_dir, table).withColumn("reason", skip_reason(table)),
            table,
        )
        for table in (BALANCES, BALANCE_FEED, BALANCE_CHANGES, WITHDRAWAL_FEED)
    )
    return reduce(DataFrame.unionByName, entries)
