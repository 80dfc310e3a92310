"""Slot table maintenance between runs: balance corrections, change history and top-up upserts."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slotdraw.functions.utc import utc_day
from slotdraw.operators.groups import HotKeys, next_value, running_count
from slotdraw.operators.joins import lookup_join, semi_join
from slotdraw.operators.merges import (
    CHANGE_ORDER,
    apply_changes,
    init_change_tracking,
    upsert_deliveries,
)
from slotdraw.schemas import BALANCE_CHANGES, BALANCE_FEED, BALANCES
from slotdraw.sources.outputs import OutputFolder
from slotdraw.sources.tables import read_table


def apply_balance_changes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Apply the latest change per key to the slot table and write ``balances``. Values are not normalized."""
    slots = init_change_tracking(read_table(spark, data_dir, BALANCES)).selectExpr(
        "*", "available_balance AS initial_balance"
    )
    merged = apply_changes(slots, read_table(spark, data_dir, BALANCE_CHANGES)).select(
        *BALANCES.key,
        "initial_balance",
        "available_balance",
        "status",
        "last_change_id",
        F.expr("(available_balance = initial_balance) IS TRUE").alias("unaffected"),
    )
    return OutputFolder(spark, output_dir).publish("balances", merged)


def upsert_balance_feed(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the balance feed into the slot table by key and write ``balances``."""
    merged = upsert_deliveries(
        read_table(spark, data_dir, BALANCES), read_table(spark, data_dir, BALANCE_FEED)
    )
    return OutputFolder(spark, output_dir).publish("balances", merged)


def balance_change_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write ``history``: every version of each updated slot with its validity interval (SCD Type 2)."""
    change_log = read_table(spark, data_dir, BALANCE_CHANGES)
    hot = HotKeys.find(BALANCES.key, change_log)
    changes = semi_join(
        change_log.dropDuplicates(["change_id"]),
        read_table(spark, data_dir, BALANCES),
        BALANCES.key,
    )
    versions = hot.scan(
        hot.reusable(changes),
        CHANGE_ORDER,
        version=running_count(),
        valid_to=next_value("changed_at"),
    )
    history = versions.select(
        "change_id",
        *BALANCES.key,
        "version",
        F.col("new_available_balance").alias("available_balance"),
        F.col("new_status").alias("status"),
        F.col("changed_at").alias("valid_from"),
        "valid_to",
    )
    return OutputFolder(spark, output_dir).publish("history", history)


def slots_as_of(
    spark: SparkSession, data_dir: str, *, day: date | None = None
) -> DataFrame:
    """Build full end-of-day (UTC) slot snapshots from the change log, for ``day`` or for every day with a change.

    Values are not normalized. Changes are reduced to one per key and day, then joined to the slots in a single join.
    """
    change_log = read_table(spark, data_dir, BALANCE_CHANGES).withColumn(
        "day", utc_day("changed_at")
    )
    snapshot_dates = [day] if day else change_log.agg(F.collect_set("day")).first()[0]
    change = F.struct("day", *CHANGE_ORDER, "new_available_balance", "new_status")
    daily_changes = change_log.groupBy(*BALANCES.key, "day").agg(
        F.max(change).alias("change")
    )
    versions = daily_changes.groupBy(*BALANCES.key).agg(
        F.collect_list("change").alias("versions")
    )
    return (
        lookup_join(
            read_table(spark, data_dir, BALANCES), versions, BALANCES.key, "left"
        )
        .withColumn("as_of_date", F.explode(F.lit(snapshot_dates).cast("array<date>")))
        .withColumn(
            "last",
            F.expr("array_max(filter(versions, version -> version.day <= as_of_date))"),
        )
        .selectExpr(
            "as_of_date",
            *BALANCES.key,
            *(
                f"IF(last IS NULL, {name}, last.new_{name}) AS {name}"
                for name in ("available_balance", "status")
            ),
            "last.change_id AS last_change_id",
            "last.changed_at",
        )
    )
