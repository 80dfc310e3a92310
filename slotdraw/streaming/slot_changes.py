"""Streaming job that applies balance corrections to the slot table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from slotdraw.operators.merges import apply_changes, init_change_tracking
from slotdraw.schemas import BALANCE_CHANGES, BALANCES
from slotdraw.sources.outputs import Commit
from slotdraw.sources.tables import read_table, stream_table
from slotdraw.streaming.job import UpdatingJob
from slotdraw.streaming.state import AffectedAccounts, KeyedTable


class BalanceChanges(UpdatingJob):
    """Applies corrections to the ``balances`` table with an update-only merge.

    Each slot tracks its latest change, so a late or replayed change never overwrites a newer one.
    """

    def __init__(
        self, balances: DataFrame, changes: DataFrame, output_dir: str | None = None
    ):
        super().__init__(BALANCE_CHANGES.conform(changes), output_dir)
        self._opening = BALANCES.conform(balances)
        schema = f"{BALANCES.ddl}, last_change_id bigint, changed_at timestamp"
        self.balances = KeyedTable(self.output, "balances", BALANCES.key, schema)

    def _open(self, commit: Commit) -> None:
        self.balances.create(commit, init_change_tracking(self._opening))

    def _apply(self, commit: Commit, batch: DataFrame) -> None:
        merged = apply_changes(
            self.balances.read(AffectedAccounts.of(self.output, batch)), batch
        )
        self.balances.upsert(commit, merged.filter("overwritten"))

    def result(self) -> DataFrame:
        """Return one row per corrected slot key."""
        return (
            self.balances.read()
            .filter("last_change_id IS NOT NULL")
            .dropDuplicates(BALANCES.key)
        )


def stream_balance_changes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, **options
) -> DataFrame:
    """Apply the stream of corrections to the slot table and return the corrected slots."""
    changes = stream_table(spark, data_dir, BALANCE_CHANGES, **options)
    return BalanceChanges(
        read_table(spark, data_dir, BALANCES), changes, output_dir
    ).finish()
