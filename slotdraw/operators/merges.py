"""Deduplicate feeds and change logs by key, and merge them into the slot table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slotdraw.operators.joins import lookup_join, anti_join
from slotdraw.operators.validation import has_key
from slotdraw.schemas import BALANCES, Table

ARRIVAL_ORDER = ("received_at", "delivery_id")
CHANGE_ORDER = ("changed_at", "change_id")


def _deduplicate_by_key(
    rows: DataFrame, table: Table, order: Sequence[str], agg_func: str
) -> DataFrame:
    """Keep one row per key: the first (``agg_func="min"``) or last (``"max"``) by ``order``.

    Uses an aggregate rather than a window so that hot keys are partially aggregated before the shuffle.
    """
    fields = ", ".join(
        [*order, *(name for name in rows.columns if name not in (*table.key, *order))]
    )
    deduplicated = (
        rows.filter(has_key(table))
        .groupBy(*table.key)
        .agg(F.expr(f"{agg_func}(struct({fields})) AS picked"))
    )
    return deduplicated.select(*table.key, "picked.*")


def get_first_deliveries(feed: DataFrame, table: Table) -> DataFrame:
    """Deduplicate an at-least-once feed, keeping the earliest delivery for each key."""
    return _deduplicate_by_key(feed, table, ARRIVAL_ORDER, "min")


def init_change_tracking(balances: DataFrame) -> DataFrame:
    """Add the columns that ``apply_changes`` uses to track each slot's latest change."""
    return balances.selectExpr(
        "*", "bigint(NULL) AS last_change_id", "timestamp(NULL) AS changed_at"
    )


def apply_changes(slots: DataFrame, changes: DataFrame) -> DataFrame:
    """Update the amount and status of all matching rows from each key's latest change, flagging them ``overwritten``.

    A change is ignored unless it is newer than the slot's last recorded change, so the merge is idempotent and
    changes can be applied in any number of batches, in any order. Changes to unknown keys are not inserted.
    """
    latest = _deduplicate_by_key(
        changes, BALANCES, CHANGE_ORDER, "max"
    ).withColumnRenamed("changed_at", "new_changed_at")
    source_columns = {
        "available_balance": "new_available_balance",
        "status": "new_status",
        "last_change_id": "change_id",
        "changed_at": "new_changed_at",
    }
    is_newer = "change_id IS NOT NULL AND (new_changed_at, change_id) > (changed_at, last_change_id)"
    update_exprs = {
        name: f"IF({is_newer}, {source}, {name}) AS {name}"
        for name, source in source_columns.items()
    }
    merged = lookup_join(slots, latest, BALANCES.key, "left")
    return merged.selectExpr(
        *(update_exprs.get(name, name) for name in slots.columns),
        f"{is_newer} AS overwritten",
    )


def upsert_deliveries(balances: DataFrame, feed: DataFrame) -> DataFrame:
    """Upsert each key's latest delivery into the slots. ``action`` is ``updated``, ``inserted`` or ``kept``."""
    value_columns = ["available_balance", "status"]
    latest = _deduplicate_by_key(feed, BALANCES, ARRIVAL_ORDER, "max")
    updates = latest.select(
        *BALANCES.key, "delivery_id", F.struct(*value_columns).alias("new")
    )
    existing = lookup_join(balances, updates, BALANCES.key, "left").selectExpr(
        *BALANCES.key,
        *(
            f"IF(delivery_id IS NULL, {name}, new.{name}) AS {name}"
            for name in value_columns
        ),
        "IF(delivery_id IS NULL, 'kept', 'updated') AS action",
        "delivery_id",
    )
    inserted = anti_join(latest, balances, BALANCES.key).withColumn(
        "action", F.lit("inserted")
    )
    return existing.unionByName(inserted.select(*existing.columns))
