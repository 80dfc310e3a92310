"""State tables stored in a job's output folder, for state too large to fit in one row per account."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Collection, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slotdraw.operators.joins import lookup_join, anti_join
from slotdraw.operators.settlement import Settlement
from slotdraw.operators.settlement.topups import LIVE_SLOT_ORDER
from slotdraw.sources.outputs import Commit, OutputFolder
from slotdraw.sources.scratch import (
    broadcast_if_small,
    materialize,
    materialize_with_metrics,
)
from slotdraw.sources.tables import create_empty_df

STATE_BUCKETS_KEY = "spark.slotdraw.stateBuckets"
DEFAULT_STATE_BUCKETS = 8
SNAPSHOT_EVERY = 16


def get_initial_commit_label(output: OutputFolder) -> str:
    """Return the label of a streaming job's first commit, which permanently fixes its bucket count."""
    if output.commits:
        return output.commits[0].partition("-")[2]
    return f"opening-{int(output.spark.conf.get(STATE_BUCKETS_KEY, str(DEFAULT_STATE_BUCKETS)))}-buckets"


def account_bucket(output: OutputFolder) -> Column:
    return F.expr(
        f"int(pmod(xxhash64(account_id), {get_initial_commit_label(output).split('-')[1]}))"
    )


class AffectedAccounts(NamedTuple):
    """The distinct accounts affected by a micro-batch, and their buckets."""

    rows: DataFrame
    buckets: Collection[int]

    @classmethod
    def of(cls, output: OutputFolder, rows: DataFrame) -> AffectedAccounts:
        account_ids = rows.select("account_id").dropna().distinct()
        materialized, metrics = materialize_with_metrics(
            account_ids, buckets=F.collect_set(account_bucket(output))
        )
        return cls(
            broadcast_if_small(materialized, metrics["rows"]), metrics["buckets"]
        )


class KeyedTable:
    """A merge-on-read table bucketed by account, so a micro-batch reads only the buckets it affects.

    Changed rows are written to ``<name>_changes``, and a key's latest rows replace all its earlier ones. After
    ``SNAPSHOT_EVERY`` upserts, a bucket is compacted into a new snapshot in ``<name>``, which bounds the merge cost
    of a read. A table that ``grows`` with every event is never compacted.
    """

    def __init__(
        self,
        output: OutputFolder,
        name: str,
        keys: Sequence[str],
        schema: str,
        grows: bool = False,
    ):
        self.output = output
        self.name = name
        self.keys = list(keys)
        self._schema = schema
        self._grows = grows
        self.empty = create_empty_df(output.spark, schema)
        self._snapshots: dict[int, str] = {}
        self._changes: dict[int, list[str]] = defaultdict(list)
        self._commits_seen = 0

    def create(self, commit: Commit, rows: DataFrame) -> None:
        self._write(commit, self.name, rows)

    def read(
        self, accounts: AffectedAccounts | None = None, where: str = "true"
    ) -> DataFrame:
        """Read the latest committed rows, optionally only for ``accounts``. ``where`` may only reference key columns."""
        self._catch_up()
        buckets = (
            self._snapshots.keys() | self._changes.keys()
            if accounts is None
            else accounts.buckets
        )
        snapshot, changes = (rows.filter(where) for rows in self._layers(buckets))
        if accounts is not None:
            snapshot = lookup_join(snapshot, accounts.rows, ["account_id"], "left_semi")
            changes = lookup_join(changes, accounts.rows, ["account_id"], "left_semi")
        return self._merged(snapshot, changes, buckets)

    def upsert(self, commit: Commit, rows: DataFrame) -> None:
        """Upsert ``rows`` by key. Buckets already at the snapshot threshold are compacted in the same commit."""
        self._catch_up()
        buckets_to_compact = [
            bucket
            for bucket, changes in self._changes.items()
            if len(changes) >= SNAPSHOT_EVERY
        ]
        if buckets_to_compact and not self._grows:
            self.create(
                commit,
                self._merged(*self._layers(buckets_to_compact), buckets_to_compact),
            )
        self._write(commit, f"{self.name}_changes", rows)

    def _write(self, commit: Commit, name: str, rows: DataFrame) -> None:
        metadata_columns = {
            "commit": F.lit(commit.number),
            "bucket": account_bucket(self.output),
        }
        rows = (
            rows.select(self.empty.columns)
            .withColumns(metadata_columns)
            .hint("rebalance", "bucket")
        )
        commit.write(name, rows.sortWithinPartitions("bucket", *self.keys), "bucket")

    def _catch_up(self) -> None:
        for commit in self.output.commits[self._commits_seen :]:
            for bucket, location in self.output.partitions(commit, self.name).items():
                self._snapshots[int(bucket)], self._changes[int(bucket)] = location, []
            for bucket, location in self.output.partitions(
                commit, f"{self.name}_changes"
            ).items():
                self._changes[int(bucket)].append(location)
        self._commits_seen = len(self.output.commits)

    def _layers(self, buckets: Collection[int]) -> list[DataFrame]:
        """Read the latest snapshots of ``buckets`` and the changes written since."""
        snapshot_paths = [
            self._snapshots[bucket] for bucket in buckets if bucket in self._snapshots
        ]
        change_paths = [
            location for bucket in buckets for location in self._changes[bucket]
        ]
        reader = self.output.spark.read.schema(f"{self._schema}, commit int")
        empty_df = self.empty.withColumn("commit", F.lit(0))
        return [
            reader.parquet(*paths, recursiveFileLookup=True) if paths else empty_df
            for paths in (snapshot_paths, change_paths)
        ]

    def _merged(
        self, snapshot: DataFrame, changes: DataFrame, buckets: Collection[int]
    ) -> DataFrame:
        latest_changes = changes
        if any(len(self._changes[bucket]) > 1 for bucket in buckets):
            latest_commits = changes.groupBy(*self.keys).agg(
                F.max("commit").alias("commit")
            )
            latest_changes = lookup_join(
                changes, latest_commits, [*self.keys, "commit"], "left_semi"
            )
        return (
            anti_join(snapshot, changes, self.keys)
            .unionByName(latest_changes)
            .select(self.empty.columns)
        )


class SlotStateTable(KeyedTable):
    """The ``slots`` state table: each slot's current ``balance`` in cents and whether it is ``open``."""

    def __init__(self, output: OutputFolder):
        schema = "account_id bigint, balance_order bigint, opening bigint, slot_id bigint, balance bigint, open boolean"
        super().__init__(
            output, "slots", ["account_id", "balance_order", "slot_id"], schema
        )

    def open(self, commit: Commit, slots: DataFrame) -> None:
        self.create(
            commit,
            slots.selectExpr(
                "*", "balance AS opening", "monotonically_increasing_id() AS slot_id"
            ),
        )

    def as_left(self, walked: DataFrame) -> DataFrame:
        """Convert slots visited during settlement to state rows, using ``value_after`` as the new balance."""
        return walked.selectExpr(
            "account_id",
            *LIVE_SLOT_ORDER,
            "value_after AS balance",
            "value_after > 0 AS open",
        )

    def settle(
        self,
        commit: Commit,
        withdrawals: DataFrame,
        turn_order: Sequence[str],
        *columns: str,
    ) -> DataFrame:
        """Settle ``withdrawals``, upsert the slots they visit, and return ``Settlement.steps(*columns)``."""
        slots = materialize(
            self.read(AffectedAccounts.of(self.output, withdrawals)).filter("open")
        )
        settlement = Settlement(
            slots, withdrawals, slot_order=LIVE_SLOT_ORDER, turn_order=turn_order
        )
        journal = settlement.journal(
            columns, [*LIVE_SLOT_ORDER, "value_after", "walked"]
        )
        journal = materialize(journal.filter("walked IS NOT FALSE"))
        self.upsert(commit, self.as_left(journal.filter("walked")))
        return journal.filter("walked IS NULL").select("account_id", *columns)
