"""Assign ordered row numbers without moving all rows to a single partition.

Each task numbers its own rows locally. Only one row per partition is then shuffled, to compute each
partition's offset from the row counts of the preceding partitions.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from slotdraw.sources.scratch import (
    materialize,
    materialize_for_lookup,
    materialize_with_metrics,
)

_SAMPLED_PER_RANGE, _MAX_RANGES = 50, 100_000
# ``monotonically_increasing_id`` starts each partition's IDs at a multiple of this value.
_ROWS_PER_PARTITION_ID = 1 << 33


def with_local_row_ids(rows: DataFrame) -> DataFrame:
    """Add IDs that record the row order within each partition. Materialize the result before numbering it."""
    return rows.withColumn("_place", F.monotonically_increasing_id())


def with_row_number_across_parts(
    rows: DataFrame, keys: Sequence[str], part_column: str, name: str
) -> DataFrame:
    """Add column ``name`` with each key's 1-based row number across partitions, and drop ``part_column``.

    ``rows`` must come from ``with_local_row_ids``, and rows with the same key and ``part_column`` value must
    have been contiguous within one partition when the IDs were assigned.
    """
    counts = rows.groupBy(*keys, part_column).agg(
        F.count("*").alias("rows"), F.max("_place").alias("last_place")
    )
    running_total = F.sum("rows").over(Window.partitionBy(*keys).orderBy(part_column))
    offsets = materialize_for_lookup(
        counts.select(
            *keys, part_column, (running_total - F.col("last_place")).alias("_shift")
        )
    )
    joined = rows.join(offsets, [*keys, part_column])
    return joined.withColumn(name, F.col("_place") + F.col("_shift")).drop(
        part_column, "_place", "_shift"
    )


def with_global_row_number(
    rows: DataFrame, order: Sequence[Column | str], name: str
) -> DataFrame:
    """Sort ``rows`` and add a 1-based row number as ``name``. Partitions, and hence output files, follow that order.

    Range boundaries and row counts are computed before the sort, so each task knows its starting row number
    and the rows are shuffled only once.
    """
    # Use the input partition ID as a tiebreaker so a long run of equal sort keys can be split across ranges.
    materialized, metrics = materialize_with_metrics(
        rows.withColumn("_origin", F.spark_partition_id())
    )
    sort_key = F.struct(*order, "_origin")
    shuffle_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    num_ranges = min(
        shuffle_partitions, metrics["rows"] // _SAMPLED_PER_RANGE + 1, _MAX_RANGES
    )
    sample = materialized.sample(
        min(1.0, _SAMPLED_PER_RANGE * num_ranges / max(metrics["rows"], 1)), seed=0
    )
    bounds_expr = f"transform(sequence(0L, {num_ranges - 1}), place -> get(keys, int(place * size(keys) div {num_ranges})))"
    bounds = materialize(
        sample.agg(F.sort_array(F.collect_list(sort_key)).alias("keys")).selectExpr(
            f"{bounds_expr} AS starts"
        )
    )

    bucketed = materialized.withColumn("_range", F.lit(0))
    for bit in reversed(range((num_ranges - 1).bit_length())):
        candidate_range = F.col("_range") + (1 << bit)
        meets_lower_bound = F.get(bounds.scalar(), candidate_range) <= sort_key
        bucketed = bucketed.withColumn(
            "_range",
            F.when(meets_lower_bound, candidate_range).otherwise(F.col("_range")),
        )
    range_counts = dict(bucketed.groupBy("_range").count().collect())
    offsets = accumulate(
        (range_counts.get(range_id, 0) for range_id in range(num_ranges)), initial=1
    )
    row_number_expr = f"array({', '.join(map(str, offsets))})[_range] + monotonically_increasing_id() % {_ROWS_PER_PARTITION_ID}"
    sorted_rows = bucketed.repartitionById(num_ranges, "_range").sortWithinPartitions(
        *order
    )
    return sorted_rows.withColumn(name, F.expr(row_number_expr)).drop(
        "_origin", "_range"
    )
