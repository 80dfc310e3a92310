"""Apply a function to batches of complete, sorted groups.

``applyInArrow`` calls its function once per group, and that overhead dominates when most groups are small.
Here Spark shuffles and sorts as usual, but each call processes roughly one Arrow batch of groups.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame

from slotdraw.schemas import to_ddl

_OUTPUT_BATCH_ROWS = 50_000


def group_starts(rows: pa.Table | pa.RecordBatch, keys: Sequence[str]) -> np.ndarray:
    """Return the start offset of each group in rows sorted by ``keys``."""
    columns = [rows[key].to_numpy(zero_copy_only=False) for key in keys]
    return np.flatnonzero(
        np.r_[
            True,
            np.logical_or.reduce([column[1:] != column[:-1] for column in columns]),
        ]
    )


def group_bounds(
    rows: pa.Table | pa.RecordBatch, keys: Sequence[str]
) -> Iterator[tuple[int, int]]:
    """Return the ``(start, stop)`` offsets of each group in rows sorted by ``keys``."""
    return pairwise([*group_starts(rows, keys).tolist(), len(rows)])


def _rebatch_by_keys(
    batches: Iterator[pa.RecordBatch], keys: list[str]
) -> Iterator[pa.Table]:
    """Realign sorted batches to group boundaries so that no group is split across batches."""
    buffer = []
    for batch in batches:
        last_start = int(group_starts(batch, keys)[-1])
        key_changed = buffer and not buffer[-1].select(keys)[-1:].equals(
            batch.select(keys)[:1]
        )
        if last_start or key_changed:
            yield pa.Table.from_batches([*buffer, batch[:last_start]]).combine_chunks()
            buffer = []
        buffer.append(batch[last_start:])
    if buffer:
        yield pa.Table.from_batches(buffer).combine_chunks()


def map_sorted_groups(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    func: Callable[[pa.Table], pa.Table],
    input_cols: Sequence[Column | str],
    output_schema: dict[str, str],
) -> DataFrame:
    """Apply ``func`` to Arrow tables of complete groups, each sorted by ``order_by``. Hot keys are not supported.

    ``func`` receives the ``keys`` and ``input_cols`` columns. Its result is projected to ``output_schema``,
    which maps column names to Spark types.
    """

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for groups in _rebatch_by_keys(batches, list(keys)):
            yield from func(groups).select(list(output_schema)).to_batches(
                _OUTPUT_BATCH_ROWS
            )

    sorted_df = df.repartition(*keys).sortWithinPartitions(*keys, *order_by)
    return sorted_df.select(*keys, *input_cols).mapInArrow(
        process_partition, to_ddl(output_schema)
    )
