"""Sort a hot account's slots and withdrawals across the cluster and serialize them into blocks of bounded size.

The rows are shuffled and sorted once. Later stages move one row per block, which holds the block's
``numbers`` and ``rows`` as Arrow data. A small index records each block's position within its account.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from decimal import Decimal
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slotdraw.functions.money import TOTAL_CENTS, upcast_for_sum, widen_cents
from slotdraw.operators.groups import get_block_rows, partition_by_range
from slotdraw.operators.joins import lookup_join
from slotdraw.operators.settlement.journal import CLOSED_SLOT, WITHDRAWAL
from slotdraw.operators.settlement.legs import Block, BlockForecast, outlooks
from slotdraw.operators.settlement.walk import compute_max_payable
from slotdraw.operators.sorted_groups import group_bounds
from slotdraw.sources.scratch import ScratchLog, materialize, materialize_with_metrics
from slotdraw.sources.tables import RecordType, create_empty_df

LEG_KEY = ["account_id", "leg"]
# Maximum number of blocks per side (slots or withdrawals) whose amounts one task processes sequentially.
RELAY_BLOCKS = 16
# Results cannot be forecast for doubles, so one task processes as many amounts per side as fit in 128 MB.
RELAY_DOUBLES = 16_000_000
# A block of wide rows is flushed at this size, even if it has not reached the row limit.
MAX_BLOCK_BYTES = 32 << 20

_SIDE_KEY = ["account_id", "of_slots"]
_BLOCK_KEY = [*_SIDE_KEY, "block"]
# Maximum number of copies of a block made by one task. Larger fan-outs take multiple shuffles.
_FAN_OUT = 32


def cogroup(
    left: DataFrame, right: DataFrame, keys: list[str], func: Callable, schema
) -> DataFrame:
    # Both sides may derive from the same table. Re-alias their columns to avoid ambiguous references.
    left, right = (side.toDF(*side.columns).groupBy(*keys) for side in (left, right))
    return left.cogroup(right).applyInArrow(func, schema)


def to_records(table: pa.Table) -> list[dict]:
    """Convert a small Arrow table to dicts, casting decimal cent totals to integers."""
    return [
        {
            name: int(value) if isinstance(value, Decimal) else value
            for name, value in record.items()
        }
        for record in table.to_pylist()
    ]


def _to_bytes(table: pa.Table) -> bytes:
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, table.schema) as writer:
        writer.write_table(table.combine_chunks())
    return sink.getvalue().to_pybytes()


def deserialize_blocks(blocks: pa.Table) -> tuple[dict[int, Block], dict[int, Block]]:
    """Deserialize one account's slot blocks and withdrawal blocks, each keyed by block number. Runs on executors."""
    deserializers = {
        "rows": lambda data: pa.ipc.open_stream(data).read_all(),
        "numbers": lambda data: pa.ipc.open_stream(data)
        .read_all()["number"]
        .to_numpy(),
        "outlooks": lambda records: [BlockForecast(**record) for record in records],
    }
    slot_blocks, withdrawal_blocks = {}, {}
    for record in to_records(blocks):
        fields = {
            name: record[name] for name in Block._fields if record.get(name) is not None
        }
        block = Block(
            **{
                name: deserializers[name](value) if name in deserializers else value
                for name, value in fields.items()
            }
        )
        (slot_blocks if record["of_slots"] else withdrawal_blocks)[
            record["block"]
        ] = block
    return slot_blocks, withdrawal_blocks


def split_into_blocks(
    batches: Iterator[pa.RecordBatch], size: int
) -> Iterator[pa.Table]:
    """Split sorted rows into blocks, each holding either slots or withdrawals for a single account."""
    chunks = (
        batch[start:stop]
        for batch in batches
        for start, stop in group_bounds(batch, _SIDE_KEY)
    )
    for _, side_chunks in groupby(
        chunks, key=lambda chunk: chunk.select(_SIDE_KEY)[:1].to_pylist()
    ):
        buffer = []
        for chunk in side_chunks:
            rows = pa.Table.from_batches([*buffer, chunk])
            while len(rows) >= size or rows.nbytes >= MAX_BLOCK_BYTES:
                yield rows[:size]
                rows = rows[size:]
            buffer = rows.to_batches() if len(rows) else []
        if buffer:
            yield pa.Table.from_batches(buffer)


def _serialize_block(rows: pa.Table) -> dict:
    """Serialize a block, including the summary statistics used to build the index."""
    (block,) = rows.select(_SIDE_KEY)[:1].to_pylist()
    amounts = rows["number"].to_numpy()[rows["kind"].to_numpy() != CLOSED_SLOT]
    block |= {
        "rows": _to_bytes(rows),
        "numbers": _to_bytes(pa.table({"number": amounts})),
    }
    block |= {"row_count": len(rows), "open_count": len(amounts)}
    if amounts.dtype != np.int64 or not len(amounts):
        return block
    if block["of_slots"]:
        running_totals = upcast_for_sum(amounts).cumsum()
        return block | {
            "net": int(running_totals[-1]),
            "own_peak": int(running_totals.max()),
        }
    return block | {"outlooks": list(outlooks(amounts))}


def _build_block_index(blocks: DataFrame) -> DataFrame:
    """Return one row per block, with the ``Block`` fields that locate it within its account."""
    partition_clause = "PARTITION BY account_id, of_slots"
    preceding_window = f"({partition_clause} ORDER BY block_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    following_window = f"({partition_clause} ORDER BY block_id DESC ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    index = blocks.drop("rows", "numbers").selectExpr(
        "*",
        f"count(*) OVER {preceding_window} AS block",
        f"coalesce(sum(row_count) OVER {preceding_window}, 0) AS rows_before",
        f"coalesce(sum(open_count) OVER {preceding_window}, 0) AS open_before",
        f"CAST(coalesce(sum(net) OVER {preceding_window}, 0) AS {TOTAL_CENTS}) AS offset",
        f"sum(open_count) OVER ({partition_clause}) AS queue_length",
        f"sum(net) OVER ({partition_clause}) AS capacity",
    )
    return index.withColumns(
        {
            "peak": widen_cents("offset + own_peak"),
            "blocks_after": F.expr(f"count(*) OVER {following_window}"),
            "later_reach": widen_cents(
                f"max(offset + own_peak) OVER {following_window} - offset - coalesce(net, 0)"
            ),
        }
    )


class Blocks:
    """Indexed blocks of ``columns`` for the accounts in ``rows``, sorted by ``order`` across ``ranges`` partitions."""

    def __init__(
        self,
        rows: DataFrame,
        order: Sequence[str],
        columns: Sequence[Column | str],
        ranges: int,
    ):
        self.spark = rows.sparkSession
        self.money = dict(rows.dtypes)["amount"]
        block_size = get_block_rows(self.spark)
        sort_key = [*_SIDE_KEY, *order]
        self._relay = (
            max(1, RELAY_DOUBLES // block_size)
            if self.money == "double"
            else RELAY_BLOCKS
        )
        block_type = RecordType(
            "account_id bigint, of_slots boolean, rows binary, numbers binary, row_count bigint, open_count bigint,"
            f" net {TOTAL_CENTS}, own_peak {TOTAL_CENTS},"
            " outlooks array<struct<peak: bigint, limit: bigint, net: bigint>>"
        )

        def serialize_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for block in split_into_blocks(batches, block_size):
                yield from block_type.table([_serialize_block(block)]).to_batches()

        tagged = rows.selectExpr("*", f"kind != {WITHDRAWAL} AS of_slots")
        sorted_rows = (
            partition_by_range(tagged, ranges, sort_key)
            .sortWithinPartitions(*sort_key)
            .select(*_SIDE_KEY, *columns)
        )
        serialized = sorted_rows.mapInArrow(serialize_partition, block_type.schema)
        self._stored = materialize(
            serialized.selectExpr(
                "*",
                "spark_partition_id() AS range",
                "monotonically_increasing_id() AS block_id",
            )
        )
        last_slot_block = F.expr("max(IF(of_slots, block, 0))")
        self.index, metrics = materialize_with_metrics(
            _build_block_index(self._stored), last_slot_block=last_slot_block
        )
        if self.money == "double":
            later_max_payable = self._double_reaches(metrics["last_slot_block"] or 0)
            self.index = self.index.drop("later_reach").join(
                later_max_payable, _BLOCK_KEY, "left"
            )

    def _fetch(
        self, wanted: DataFrame, ranges: list[int], *payload_columns: str
    ) -> DataFrame:
        """Join ``payload_columns`` to the index rows in ``wanted``. Filtering on ``ranges`` skips all other files."""
        pruned_blocks = self._stored.filter(
            f"range IN ({', '.join(map(str, ranges)) or 'NULL'})"
        )
        return pruned_blocks.select("block_id", *payload_columns).join(
            wanted, "block_id"
        )

    def _with_numbers(self, wanted: DataFrame) -> DataFrame:
        wanted, metrics = materialize_with_metrics(
            wanted, ranges=F.collect_set("range")
        )
        return self._fetch(wanted, metrics["ranges"], "numbers")

    def ahead_of(self, current_legs: DataFrame, lookahead: int) -> DataFrame:
        """Return each leg's next blocks with their ``numbers``, plus ``lookahead`` more with index metadata only.

        ``current_legs`` must have one leg per account.
        """
        positions = current_legs.select(*LEG_KEY, "slot_block", "turn_block")
        distance = "block - IF(of_slots, slot_block, turn_block)"
        blocks = lookup_join(self.index, positions, ["account_id"])
        loaded_blocks = self._with_numbers(
            blocks.filter(f"{distance} BETWEEN 0 AND {self._relay - 1}")
        )
        lookahead_blocks = blocks.filter(
            f"{distance} BETWEEN {self._relay} AND {self._relay + lookahead}"
        )
        return loaded_blocks.unionByName(lookahead_blocks, allowMissingColumns=True)

    def of_legs(self, legs: DataFrame, *payload_columns: str) -> DataFrame:
        """Replicate blocks so each leg has its slot and withdrawal block. Legs that share a block are consecutive."""
        leg_blocks = legs.selectExpr(
            *LEG_KEY,
            "stack(2, true, slot_block, false, turn_block) AS (of_slots, block)",
        )
        spans = leg_blocks.groupBy(*_BLOCK_KEY).agg(
            F.expr("min(leg) AS leg"), F.expr("max(leg) AS last_leg")
        )
        spans, metrics = materialize_with_metrics(
            self.index.drop("outlooks").join(spans, _BLOCK_KEY),
            ranges=F.collect_set("range"),
            copies=F.expr("coalesce(max(last_leg - leg + 1), 0)"),
        )
        copies = self._fetch(spans, metrics["ranges"], *payload_columns)
        stride = 1
        while stride * _FAN_OUT < metrics["copies"]:
            stride *= _FAN_OUT
        while stride:
            leg_numbers = f"sequence(leg, least(last_leg, leg + {stride * _FAN_OUT - 1}), {stride})"
            copies = copies.withColumn("leg", F.expr(f"explode({leg_numbers})"))
            copies = copies.repartition(*LEG_KEY) if stride > 1 else copies
            stride //= _FAN_OUT
        return copies

    def _double_reaches(self, last_block: int) -> DataFrame:
        """Compute ``later_reach``, the maximum amount payable from subsequent slot blocks, for double amounts.

        Floating-point addition is not associative, so the value is propagated from the last block to the first.
        """
        result_type = RecordType(
            "account_id bigint, of_slots boolean, block bigint, later_reach double"
        )

        def propagate_backward(blocks: pa.Table, state: pa.Table) -> pa.Table:
            payable_after = {
                record["block"]: record["later_reach"] for record in state.to_pylist()
            }
            results = []
            for block_no, block in sorted(
                deserialize_blocks(blocks)[0].items(), reverse=True
            ):
                suffix = (
                    []
                    if payable_after.get(block_no) is None
                    else [payable_after[block_no]]
                )
                payable_after[block_no - 1] = max_payable = next(
                    iter(compute_max_payable(block.numbers.tolist() + suffix)), None
                )
                results.append(
                    (blocks["account_id"][0].as_py(), True, block_no - 1, max_payable)
                )
            return result_type.table(results)

        log, state = ScratchLog(self.spark), create_empty_df(
            self.spark, result_type.schema
        )
        for offset in range(0, last_block, self._relay):
            batch = self.index.filter(
                f"of_slots AND blocks_after - {offset} BETWEEN 0 AND {self._relay - 1}"
            )
            state = log.add(
                cogroup(
                    self._with_numbers(batch),
                    state,
                    ["account_id"],
                    propagate_backward,
                    result_type.schema,
                )
            )
        return log.read() if last_block else state
