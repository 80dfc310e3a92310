"""Deduplicate an at-least-once feed and release its requests in an order independent of micro-batch boundaries."""

from __future__ import annotations

from abc import abstractmethod
from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slotdraw.operators.merges import ARRIVAL_ORDER
from slotdraw.operators.validation import skip_reason
from slotdraw.schemas import Table
from slotdraw.sources.outputs import Commit
from slotdraw.sources.scratch import materialize
from slotdraw.streaming.job import BufferingJob

ZERO_DELAY = timedelta(0)


def to_micros(duration: timedelta) -> int:
    return duration // timedelta(microseconds=1)


def validate_feed(feed: DataFrame, table: Table) -> DataFrame:
    """Cast the feed to its declared types and set ``reason`` on deliveries that must be skipped."""
    return table.conform(feed).withColumn("reason", skip_reason(table))


def deduplicate_stream(
    feed: DataFrame, keys: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Deduplicate a ``validate_feed`` stream by key, passing through all skipped deliveries.

    Each key's earliest delivery is emitted in the micro-batch it arrives in and kept in Spark's state store.
    There is no watermark, because a duplicate may arrive at any time. If an even earlier delivery arrives in a
    later batch, it is emitted with ``replaces`` set. ``aggregates`` are computed over all deliveries of the key so far.
    """
    payload_cols = [
        name for name in feed.columns if name not in (*keys, *ARRIVAL_ORDER)
    ]
    skipped_id = F.when(F.col("reason").isNotNull(), F.col("delivery_id")).alias(
        "skipped_id"
    )
    state = (
        feed.withColumn("batch_time", F.current_timestamp())
        .groupBy(*keys, skipped_id)
        .agg(
            F.min(F.struct(*ARRIVAL_ORDER, "batch_time", *payload_cols)).alias("first"),
            F.min("batch_time").alias("first_seen"),
            F.max("batch_time").alias("last_seen"),
            *(aggregate.alias(name) for name, aggregate in aggregates.items()),
        )
    )
    updates = state.filter("first.batch_time = last_seen")
    return updates.selectExpr(
        *keys, "first.*", *aggregates, "first_seen < last_seen AS replaces"
    ).drop("batch_time")


class FeedJob(BufferingJob):
    """A job that processes each request in a feed exactly once and never revises the result.

    A backlog may arrive in any order. Until the input ends, a request is buffered until the feed's watermark passes
    its due time by ``slack``, so live deliveries may be out of order by that much. Beyond that allowed lateness, or
    after the input is marked as ended, a new request is processed late, and an earlier delivery of an already
    processed request is written to ``quarantine`` with reason ``overtaken``, alongside the skipped deliveries.
    """

    def __init__(
        self,
        feed: DataFrame,
        keys: Sequence[str],
        output_dir: str | None,
        slack: timedelta,
    ):
        super().__init__(deduplicate_stream(feed, keys), output_dir)
        self._keys, self._slack = keys, slack

    def _clock(self) -> Column:
        """Return the watermark aggregate: the time, in microseconds, before which every delivery has been seen."""
        return F.max(F.unix_micros("received_at"))

    def _due_at(self) -> Column:
        return F.unix_micros("received_at")

    @abstractmethod
    def _act_on(self, commit: Commit, requests: DataFrame) -> None:
        """Process the requests that have become due."""

    def _release(self, commit: Commit, buffered: DataFrame, ended: bool) -> DataFrame:
        if not buffered.filter("replaces").isEmpty():
            # If every buffered delivery of a key is a replacement, the original has already been processed.
            earliest = F.min_by(
                F.struct(*buffered.columns), F.struct(*ARRIVAL_ORDER)
            ).alias("first")
            by_key = buffered.filter("reason IS NULL").groupBy(*self._keys)
            by_key = by_key.agg(earliest, F.every("replaces").alias("overtaken"))
            column_updates = {
                "reason": F.when(F.col("overtaken"), "overtaken"),
                "replaces": F.lit(False),
            }
            deduplicated = (
                by_key.select("first.*", "overtaken")
                .withColumns(column_updates)
                .drop("overtaken")
            )
            buffered = materialize(
                buffered.filter("reason IS NOT NULL").unionByName(deduplicated)
            )
        requests = buffered.filter("reason IS NULL")
        is_due = F.lit(True)
        if not ended:
            watermark = F.lit(requests.agg(self._clock()).first()[0])
            is_due = (self._due_at() + to_micros(self._slack) < watermark).eqNullSafe(
                True
            )
        commit.write(
            "quarantine", buffered.filter("reason IS NOT NULL").drop("replaces")
        )
        self._act_on(commit, requests.filter(is_due).drop("reason", "replaces"))
        return requests.filter(~is_due)
