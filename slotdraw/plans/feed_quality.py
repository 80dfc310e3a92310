"""Data quality checks for the feeds: conflicting redeliveries and late-arriving records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slotdraw.functions.money import cents_to_amount, sum_cents, sum_as_decimal
from slotdraw.functions.utc import MICROS_PER_MINUTE
from slotdraw.operators.joins import lookup_join
from slotdraw.operators.validation import usable_slots
from slotdraw.plans.inputs import load_deliveries, deduplicate_deliveries
from slotdraw.schemas import BALANCE_FEED, WITHDRAWAL_FEED, Table
from slotdraw.sources.tables import read_table

# Allowed-lateness thresholds to compare, from zero to four days.
ALLOWED_LATENESS_MINUTES = [0, 1, 5, 15, 60, 360, 1440, 5760]


def _find_conflicting_deliveries(deliveries: DataFrame, feed: Table) -> DataFrame:
    conflict_flags = deliveries.groupBy(*feed.key).agg(
        F.expr("min(amount) < max(amount) AS differs")
    )
    conflicts = lookup_join(
        deliveries, conflict_flags.filter("differs"), feed.key, "left_semi"
    )
    keyed_conflicts = conflicts.selectExpr(
        "*", f"'{feed.name}' AS source", f"{feed.order} AS order_no"
    )
    return keyed_conflicts.groupBy("source", "account_id", "order_no").agg(
        F.expr("count(*) AS deliveries"),
        cents_to_amount("min_by(amount, (received_at, delivery_id))").alias(
            "first_amount"
        ),
        cents_to_amount("max_by(amount, (received_at, delivery_id))").alias(
            "last_amount"
        ),
        cents_to_amount("max(amount) - min(amount)").alias("spread"),
    )


def conflicting_redeliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find keys that a feed redelivered with different amounts, for upstream producers to resolve.

    Streaming settlement uses ``first_amount`` and drops the other deliveries, whereas merging the balance
    feed into the slot table keeps ``last_amount``. ``spread`` is the maximum amount minus the minimum.
    """
    topups = usable_slots(read_table(spark, data_dir, BALANCE_FEED)).withColumnRenamed(
        "balance", "amount"
    )
    return _find_conflicting_deliveries(
        load_deliveries(spark, data_dir), WITHDRAWAL_FEED
    ).unionByName(_find_conflicting_deliveries(topups, BALANCE_FEED))


def feed_patience_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and total amount of requests too late to settle at each allowed-lateness threshold.

    Use the result to tune the ``patience`` of ``EventTimeLedger``. Requests with a null ``requested_at`` are excluded.
    """
    thresholds = f"array({', '.join(map(str, ALLOWED_LATENESS_MINUTES))})"
    delay_micros = "unix_micros(received_at) - unix_micros(requested_at)"
    thresholds_exceeded = " + ".join(
        f"int({delay_micros} > {minutes * MICROS_PER_MINUTE})"
        for minutes in ALLOWED_LATENESS_MINUTES
    )
    by_delay = (
        deduplicate_deliveries(load_deliveries(spark, data_dir))
        .filter("requested_at IS NOT NULL")
        .groupBy(F.expr(f"{thresholds_exceeded} AS waits_missed"))
        .agg(F.expr("count(*) AS arrived"), sum_cents("amount").alias("amount"))
    )
    by_threshold = by_delay.selectExpr(
        "*", f"posexplode({thresholds}) AS (shorter_waits, patience_minutes)"
    )
    is_late = "waits_missed > shorter_waits"
    profile = by_threshold.groupBy("patience_minutes").agg(
        F.expr("sum(arrived) AS requests"),
        F.expr(f"sum(IF({is_late}, arrived, 0)) AS late_requests"),
        sum_as_decimal("amount", where=is_late).alias("late_total"),
    )
    return profile.selectExpr("*", "late_requests / requests AS late_share").orderBy(
        "patience_minutes"
    )
