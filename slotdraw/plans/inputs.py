"""Shared loaders that validate the input tables, drop unusable rows and convert amounts to cents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from slotdraw.operators.merges import get_first_deliveries
from slotdraw.operators.settlement import SLOT_ORDER, Settlement
from slotdraw.operators.validation import usable_slots, usable_withdrawals
from slotdraw.schemas import BALANCES, WITHDRAWAL_FEED, WITHDRAWALS
from slotdraw.sources.tables import read_table


def load_slots(spark: SparkSession, data_dir: str) -> DataFrame:
    return usable_slots(read_table(spark, data_dir, BALANCES))


def load_withdrawals(spark: SparkSession, data_dir: str) -> DataFrame:
    return usable_withdrawals(read_table(spark, data_dir, WITHDRAWALS))


def load_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the withdrawal feed, including redeliveries."""
    return usable_withdrawals(read_table(spark, data_dir, WITHDRAWAL_FEED))


def deduplicate_deliveries(deliveries: DataFrame) -> DataFrame:
    """Keep the first delivery for each key."""
    return get_first_deliveries(deliveries, WITHDRAWAL_FEED)


def load_settlement(
    spark: SparkSession, data_dir: str, *, with_status: bool = False
) -> Settlement:
    """Build a ``Settlement`` from the typed balance and withdrawal tables.

    Set ``with_status`` if the job outputs the stored status. The status then also breaks ties between
    otherwise identical slots.
    """
    slots = load_slots(spark, data_dir)
    withdrawals = load_withdrawals(spark, data_dir)
    if with_status:
        return Settlement(slots, withdrawals, slot_order=[*SLOT_ORDER, "status"])
    return Settlement(slots.drop("status"), withdrawals)
