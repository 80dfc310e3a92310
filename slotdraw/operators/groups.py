"""Per-key window calculations that stay parallel under data skew.

A standard window sends each key to one task. ``HotKeys`` detects the keys that are too large for that, and
``HotKeys.apply`` runs the same logic twice: with ``SinglePartitionGroups`` (standard windows) for ordinary keys,
and with ``RangePartitionedGroups`` for hot keys, which splits each key into sorted ranges and combines their
partial aggregates.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from slotdraw.operators.joins import lookup_join
from slotdraw.operators.ordering import with_local_row_ids, with_row_number_across_parts
from slotdraw.sources.scratch import (
    BROADCAST_ROWS,
    materialize,
    materialize_for_lookup,
    materialize_with_metrics,
)
from slotdraw.sources.tables import create_local_df

MAX_GROUP_ROWS = "spark.slotdraw.maxGroupRows"
DEFAULT_MAX_GROUP_ROWS = 1_000_000

# Expected sample count for a key at the row limit, enough to estimate its size to within about 5%.
_SAMPLED_ROWS_AT_LIMIT = 400
_MAX_RANGES = 100_000


def get_max_group_rows(spark: SparkSession) -> int:
    """Return the row count above which a key is split across tasks."""
    return int(spark.conf.get(MAX_GROUP_ROWS, str(DEFAULT_MAX_GROUP_ROWS)))


def get_block_rows(spark: SparkSession) -> int:
    """Return the number of rows per block when splitting a hot key."""
    return max(1, get_max_group_rows(spark) // 4)


def partition_by_range(
    rows: DataFrame, num_ranges: int, order: Sequence[Column | str]
) -> DataFrame:
    """Range-partition by ``order``. The boundaries are sampled, so materialize the result before reusing it."""
    # Use the input partition ID as a tiebreaker so a long run of equal sort keys can be split across ranges.
    with_origin = rows.withColumn("_origin", F.spark_partition_id())
    return with_origin.repartitionByRange(num_ranges, *order, "_origin").drop("_origin")


@dataclass(frozen=True)
class WindowMeasure:
    """An ordered window calculation, decomposed so it can be evaluated per range partition."""

    within: Callable[
        [WindowSpec], Column
    ]  # window expression over the rows of one range
    total: Column  # partial aggregate of one range
    across: Callable[
        [Column, WindowSpec], Column
    ]  # window expression over the partial aggregates
    combine: Callable[
        [Column, Column], Column
    ]  # merges the results of ``within`` and ``across``


def _running_aggregate(
    aggregate: Callable[[Column], Column], value: Column, combine: Callable
) -> WindowMeasure:
    return WindowMeasure(
        lambda window: aggregate(value).over(
            window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        ),
        aggregate(value),
        lambda total, window: aggregate(total).over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        ),
        combine,
    )


def running_sum(value: Column) -> WindowMeasure:
    return _running_aggregate(
        F.sum,
        value,
        lambda local_sum, offset: F.coalesce(local_sum + offset, local_sum, offset),
    )


def running_count(condition: str = "true") -> WindowMeasure:
    """Return a running count of rows matching ``condition``. By default, this is the 1-based row number."""
    return running_sum(F.expr(f"bigint({condition})"))


def running_min(value: Column) -> WindowMeasure:
    return _running_aggregate(F.min, value, F.least)


def previous_value(first_sort_column: str) -> WindowMeasure:
    return WindowMeasure(
        lambda window: F.lag(first_sort_column).over(window),
        F.max(first_sort_column),
        lambda range_max, window: F.lag(range_max).over(window),
        F.coalesce,
    )


def next_value(first_sort_column: str) -> WindowMeasure:
    return WindowMeasure(
        lambda window: F.lead(first_sort_column).over(window),
        F.min(first_sort_column),
        lambda range_min, window: F.lead(range_min).over(window),
        F.coalesce,
    )


@dataclass(frozen=True)
class SinglePartitionGroups:
    """Window operations for keys whose rows fit in a single partition."""

    keys: Sequence[str]

    def number(
        self, rows: DataFrame, order: Sequence[Column | str], name: str
    ) -> DataFrame:
        """Add column ``name`` with the 1-based row number within each key, sorted by ``order``."""
        return rows.withColumn(
            name,
            F.row_number()
            .over(Window.partitionBy(*self.keys).orderBy(*order))
            .cast("long"),
        )

    def scan(
        self, rows: DataFrame, order: Sequence[Column | str], **measures: WindowMeasure
    ) -> DataFrame:
        """Add ``measures``, computed over each key's rows sorted by ``order``."""
        window = Window.partitionBy(*self.keys).orderBy(*order)
        return rows.withColumns(
            {name: measure.within(window) for name, measure in measures.items()}
        )

    def totals(self, rows: DataFrame, **aggregates: Column) -> DataFrame:
        """Add per-key ``aggregates`` to every row."""
        window = Window.partitionBy(*self.keys)
        return rows.withColumns(
            {name: aggregate.over(window) for name, aggregate in aggregates.items()}
        )

    def lower_median(self, rows: DataFrame, value_column: str, name: str) -> DataFrame:
        """Add column ``name`` with the exact lower median of ``value_column`` for each key.

        Values must be non-null integers with a magnitude of at most 2**53.
        """
        # Unlike ranking, an aggregate avoids sorting and buffering all of the task's rows again.
        median = F.expr(f"percentile_disc(0.5) WITHIN GROUP (ORDER BY {value_column})")
        return self.totals(rows, **{name: median}).withColumn(
            name, F.col(name).cast("long")
        )

    def attach(self, rows: DataFrame, lookup: DataFrame) -> DataFrame:
        """Left-join a lookup table with one row per key, reusing the window shuffle."""
        return rows.join(lookup, list(self.keys), "left")

    def reusable(self, df: DataFrame) -> DataFrame:
        """Prepare an expensive DataFrame for another group operation. A no-op for single-partition groups."""
        return df


@dataclass(frozen=True)
class RangePartitionedGroups:
    """Window operations for keys split across ``ranges`` partitions. Results match ``SinglePartitionGroups``."""

    keys: Sequence[str]
    ranges: int

    def _in_ranges(self, rows: DataFrame, order: Sequence[Column | str]) -> DataFrame:
        return partition_by_range(rows, self.ranges, [*self.keys, *order]).withColumn(
            "_range", F.spark_partition_id()
        )

    def number(
        self, rows: DataFrame, order: Sequence[Column | str], name: str
    ) -> DataFrame:
        rows_with_ids = with_local_row_ids(
            self._in_ranges(rows, order).sortWithinPartitions(*self.keys, *order)
        )
        return with_row_number_across_parts(
            materialize(rows_with_ids), self.keys, "_range", name
        )

    def scan(
        self, rows: DataFrame, order: Sequence[Column | str], **measures: WindowMeasure
    ) -> DataFrame:
        partitioned = materialize(self._in_ranges(rows, order))
        range_key = [*self.keys, "_range"]
        across_window = Window.partitionBy(*self.keys).orderBy("_range")
        range_aggregates = (
            partitioned.groupBy(*range_key)
            .agg(
                *(measure.total.alias(f"_{name}") for name, measure in measures.items())
            )
            .withColumns(
                {
                    f"_{name}": m.across(F.col(f"_{name}"), across_window)
                    for name, m in measures.items()
                }
            )
        )
        within_window = Window.partitionBy(*range_key).orderBy(*order)
        return (
            partitioned.join(range_aggregates, range_key)
            .withColumns(
                {
                    name: m.combine(m.within(within_window), F.col(f"_{name}"))
                    for name, m in measures.items()
                }
            )
            .select(*rows.columns, *measures)
        )

    def totals(self, rows: DataFrame, **aggregates: Column) -> DataFrame:
        key_totals = rows.groupBy(*self.keys).agg(
            *(aggregate.alias(name) for name, aggregate in aggregates.items())
        )
        return self.attach(rows, key_totals)

    def lower_median(self, rows: DataFrame, value_column: str, name: str) -> DataFrame:
        ranked = self.totals(
            self.number(rows, [value_column], "_rank"), _rows=F.count("*")
        )
        median = F.expr(f"max(IF(_rank * 2 <= _rows + 1, {value_column}, NULL))")
        return self.totals(ranked, **{name: median}).drop("_rank", "_rows")

    def attach(self, rows: DataFrame, lookup: DataFrame) -> DataFrame:
        return lookup_join(rows, materialize_for_lookup(lookup), self.keys, "left")

    def reusable(self, df: DataFrame) -> DataFrame:
        return materialize(df)


Groups = SinglePartitionGroups | RangePartitionedGroups


@dataclass(frozen=True)
class HotKeys:
    """The keys with more rows than ``spark.slotdraw.maxGroupRows``. Falsy if there are none.

    Hot keys are detected by sampling, which affects only the execution strategy, never the results.
    """

    keys: Sequence[str]
    table: DataFrame | None
    rows: int  # estimated total row count across all hot keys

    @classmethod
    def find(cls, keys: Sequence[str], *dfs: DataFrame) -> HotKeys:
        """Detect hot keys in the union of ``dfs``."""
        spark = dfs[0].sparkSession
        max_rows = get_max_group_rows(spark)
        fraction = min(1.0, _SAMPLED_ROWS_AT_LIMIT / max_rows)
        sample = (
            reduce(DataFrame.union, (df.select(*keys) for df in dfs))
            .dropna()
            .sample(fraction, seed=0)
        )
        key_counts = (
            sample.groupBy(*keys).count().filter(F.col("count") > max_rows * fraction)
        )
        hot_keys = key_counts.take(BROADCAST_ROWS + 1)
        if len(hot_keys) > BROADCAST_ROWS:
            key_counts, metrics = materialize_with_metrics(
                key_counts, sampled=F.sum("count")
            )
            return cls(
                keys, key_counts.select(*keys), math.ceil(metrics["sampled"] / fraction)
            )
        table = (
            F.broadcast(
                create_local_df(spark, hot_keys, key_counts.schema).select(*keys)
            )
            if hot_keys
            else None
        )
        return cls(
            keys, table, math.ceil(sum(row["count"] for row in hot_keys) / fraction)
        )

    def __bool__(self) -> bool:
        return self.rows > 0

    def ordinary_rows(self, df: DataFrame) -> DataFrame:
        return lookup_join(df, self.table, self.keys, "left_anti") if self else df

    def hot_rows(self, df: DataFrame) -> DataFrame:
        return lookup_join(df, self.table, self.keys, "left_semi")

    def ranges(self) -> int:
        """Return the number of range partitions used to sort the hot keys' rows."""
        spark = self.table.sparkSession
        target_ranges = math.ceil(self.rows / get_block_rows(spark))
        max_tasks = max(
            int(spark.conf.get("spark.sql.shuffle.partitions")),
            self.rows // DEFAULT_MAX_GROUP_ROWS,
        )
        return min(target_ranges, max_tasks, _MAX_RANGES)

    def apply(self, func: Callable[..., DataFrame], *dfs: DataFrame) -> DataFrame:
        """Run ``func(groups, *dfs)`` separately on ordinary and hot keys, and union the results."""
        ordinary_result = func(
            SinglePartitionGroups(self.keys), *map(self.ordinary_rows, dfs)
        )
        if not self:
            return ordinary_result
        return ordinary_result.unionByName(
            func(
                RangePartitionedGroups(self.keys, self.ranges()),
                *map(self.hot_rows, dfs),
            )
        )

    def scan(
        self, rows: DataFrame, order: Sequence[Column | str], **measures: WindowMeasure
    ) -> DataFrame:
        return self.apply(lambda groups, df: groups.scan(df, order, **measures), rows)

    def reusable(self, df: DataFrame) -> DataFrame:
        """Materialize an expensive DataFrame if processing hot keys separately would recompute it."""
        return materialize(df) if self else df


def find_hot_accounts(*dfs: DataFrame) -> HotKeys:
    return HotKeys.find(["account_id"], *dfs)
