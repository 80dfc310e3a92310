"""Replay each account's events in order, for rules under which slots change between withdrawals.

An ordinary account is replayed in one task. A hot account's slots and events are sorted across the cluster and
split into blocks once, then replayed in passes. Each pass fetches a few blocks by ID, runs until it needs another,
and writes back only the blocks it expanded. A single ``AccountReplay`` subclass implements a rule for both paths.
"""

from __future__ import annotations

import pickle
from abc import ABC, abstractmethod
from collections import deque
from collections.abc import Callable, Iterable, Iterator
from itertools import count, groupby, islice

import pyarrow as pa
from pyspark import TaskContext, cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slotdraw.operators.groups import (
    Groups,
    RangePartitionedGroups,
    get_block_rows,
    find_hot_accounts,
    partition_by_range,
)
from slotdraw.operators.settlement.blocks import split_into_blocks
from slotdraw.operators.settlement.queue import RunNotLoaded, Row, SlotQueue, StoredRun
from slotdraw.operators.sorted_groups import group_bounds, map_sorted_groups
from slotdraw.sources.scratch import ScratchLog, broadcast_if_small
from slotdraw.sources.tables import RecordType

# Each pass prefetches this many blocks from the front of each sequence, and as many from where the last pass stopped.
BLOCKS_AHEAD = 8
_RESULTS_PER_BATCH = 50_000
# Low bits of a block ID, which hold a sequence number. The high bits hold the partition ID or negated pass number.
_BLOCK_BITS = 32


class AccountReplay(ABC):
    """Base class for replaying one account.

    ``run`` may be interrupted by ``RunNotLoaded`` and called again, so all progress must be stored in attributes.
    """

    # DDL schema of the rows that ``run`` yields as tuples or dictionaries.
    RESULT: str

    def __init__(
        self, slots: Iterable[Row | StoredRun], events: Iterable[Row | StoredRun]
    ):
        self.slots = SlotQueue(slots)
        self.events = deque(events)

    @abstractmethod
    def run(self) -> Iterator[tuple | dict]:
        """Process the remaining events and yield result rows."""

    def contents(self) -> list:
        """Return every sequence that holds rows."""
        return [
            *self.slots.contents(),
            *(value for value in vars(self).values() if isinstance(value, deque)),
        ]


def replay(rule: type[AccountReplay], slots: DataFrame, events: DataFrame) -> DataFrame:
    """Apply ``rule`` to each account's open ``slots`` and ``events``, returning ``account_id`` and the results.

    Both inputs must have ``account_id`` first, then the key columns that identify and order a row, and the value
    or amount last. All columns must be non-null integers or booleans.
    """
    key_widths = {True: len(slots.columns) - 2, False: len(events.columns) - 2}
    sort_cols = [f"order_{idx}" for idx in range(max(key_widths.values()))]

    def align_schema(df: DataFrame, is_slot: bool) -> DataFrame:
        source_cols = [
            *df.columns[1:-1],
            *["0"] * (len(sort_cols) - key_widths[is_slot]),
            df.columns[-1],
        ]
        cast_exprs = (
            f"bigint({source}) AS {name}"
            for source, name in zip(source_cols, [*sort_cols, "number"])
        )
        return df.selectExpr("account_id", f"{is_slot} AS of_slots", *cast_exprs)

    def parse_rows(table: pa.Table) -> list[Row]:
        slot_flags, *keys, values = (
            table[name].to_numpy().tolist()
            for name in ("of_slots", *sort_cols, "number")
        )
        return [
            (key[: key_widths[is_slot]], value)
            for is_slot, key, value in zip(slot_flags, zip(*keys), values)
        ]

    def replay_groups(groups: Groups, rows: DataFrame) -> DataFrame:
        if isinstance(groups, RangePartitionedGroups):
            sorted_df = partition_by_range(
                rows, groups.ranges, rows.columns
            ).sortWithinPartitions(rows.columns)
            return _replay_in_passes(rule, sorted_df, parse_rows)
        return _replay_in_one_task(rule, rows, parse_rows)

    combined_df = align_schema(slots, True).unionByName(align_schema(events, False))
    return find_hot_accounts(combined_df).apply(replay_groups, combined_df)


def _replay_in_one_task(
    rule: type[AccountReplay],
    rows: DataFrame,
    parse_rows: Callable[[pa.Table], list[Row]],
) -> DataFrame:
    result_type = RecordType(rule.RESULT)

    def replay_accounts(accounts: pa.Table) -> pa.Table:
        entries = parse_rows(accounts)
        slot_flags = accounts["of_slots"].to_pylist()
        results = []
        indices = []
        for start, stop in group_bounds(accounts, ["account_id"]):
            first_slot = stop - sum(slot_flags[start:stop])
            if first_slot > start:
                results += rule(
                    entries[first_slot:stop], entries[start:first_slot]
                ).run()
                indices += [start] * (len(results) - len(indices))
        return result_type.table(results).add_column(
            0, "account_id", accounts["account_id"].take(pa.array(indices, "int64"))
        )

    types = {"account_id": "bigint"} | {
        field.name: field.dataType.simpleString() for field in result_type.schema
    }
    return map_sorted_groups(
        rows, ["account_id"], rows.columns[1:], replay_accounts, rows.columns[1:], types
    )


def _get_stored_runs(sequence: Iterable[Row | StoredRun]) -> list[StoredRun]:
    return [entry for entry in sequence if type(entry) is not tuple]


def _spill_to_blocks(
    sequence: list | deque, size: int, parts: Iterator[int]
) -> Iterator[dict]:
    """Yield the in-memory rows of ``sequence`` as serialized blocks, and replace them in place with stored runs."""
    runs = []
    for are_rows, entries in groupby(sequence, lambda entry: type(entry) is tuple):
        while are_rows and (rows := list(islice(entries, size))):
            runs.append(StoredRun(rows, next(parts), size))
            yield {"part": runs[-1].parts[0], "data": pickle.dumps(rows)}
        for run in entries:
            if run.added:
                run.parts.append(next(parts))
                yield {"part": run.parts[-1], "data": pickle.dumps(run.added)}
            run.added, run.read = [], None
            runs.append(run)
    sequence.clear()
    sequence.extend(runs)


def run_replay_pass(
    account: AccountReplay, loaded_blocks: dict[int, bytes], size: int, number: int
) -> Iterator[dict]:
    """Yield results until the replay finishes or needs a block that is not loaded.

    If it is unfinished, also yield the spilled blocks, the block IDs to fetch next and the serialized state.
    """

    def read_blocks(parts: list[int]) -> list[Row]:
        return [row for part in parts for row in pickle.loads(loaded_blocks[part])]

    for sequence in account.contents():
        for run in _get_stored_runs(sequence):
            run.read = read_blocks if run.parts[0] in loaded_blocks else None
    try:
        for result in account.run():
            yield {"result": result}
    except RunNotLoaded as exc:
        parts = count(-number << _BLOCK_BITS)
        requested = set()
        for sequence in account.contents():
            yield from _spill_to_blocks(sequence, size, parts)
            for start in (
                (0, sequence.index(*exc.args)) if exc.args[0] in sequence else (0,)
            ):
                requested.update(
                    part
                    for run in islice(sequence, start, start + BLOCKS_AHEAD)
                    for part in run.parts
                )
        yield from ({"wanted": part} for part in requested)
        yield {"state": cloudpickle.dumps(account)}


def _replay_in_passes(
    rule: type[AccountReplay],
    rows: DataFrame,
    parse_rows: Callable[[pa.Table], list[Row]],
) -> DataFrame:
    size = get_block_rows(rows.sparkSession)
    log = ScratchLog(rows.sparkSession)
    log_type = RecordType(
        "account_id bigint, of_slots boolean, origin bigint, part bigint, data binary, wanted bigint, state binary,"
        f" result struct<{rule.RESULT}>"
    )

    def serialize_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partition_id = TaskContext.get().partitionId()
        for part, block in enumerate(
            split_into_blocks(batches, size), partition_id << _BLOCK_BITS
        ):
            entries, (record,) = (
                parse_rows(block),
                block.select(["account_id", "of_slots"])[:1].to_pylist(),
            )
            record |= {
                "data": pickle.dumps(entries),
                "state": cloudpickle.dumps(StoredRun(entries, part, size)),
            }
            yield from log_type.table(
                [record | {"origin": partition_id, "part": part}]
            ).to_batches()

    def apply_pass(input_df: DataFrame, number: int) -> DataFrame:
        def advance_account(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            inputs = pa.Table.from_batches(list(batches)).sort_by("part").to_pylist()
            states = [
                (row["of_slots"], pickle.loads(row["state"]))
                for row in inputs
                if row["state"]
            ]
            # The first pass receives one stored run per block; later passes receive the account's saved state.
            slots_and_events = (
                [run for is_slot, run in states if is_slot == flag]
                for flag in (True, False)
            )
            account = rule(*slots_and_events) if number == 1 else states[0][1]
            records = run_replay_pass(
                account,
                {row["part"]: row["data"] for row in inputs if row["data"]},
                size,
                number,
            )
            metadata = {"account_id": inputs[0]["account_id"], "origin": -number}
            while batch := [
                record | metadata for record in islice(records, _RESULTS_PER_BATCH)
            ]:
                yield from log_type.table(batch).to_batches()

        return (
            input_df.drop("result")
            .groupBy("account_id")
            .applyInArrow(advance_account, log_type.schema)
        )

    input_df = log.add(rows.mapInArrow(serialize_blocks, log_type.schema)).withColumn(
        "data", F.lit(None).cast("binary")
    )
    metric_exprs = {
        "parts": F.count("wanted"),
        "origins": F.collect_set(F.shiftright("wanted", _BLOCK_BITS)),
    }
    for number in count(1):
        output_df, metrics = log.add_measured(
            apply_pass(input_df, number), **metric_exprs
        )
        if not metrics["parts"]:
            return (
                log.read().filter("result IS NOT NULL").select("account_id", "result.*")
            )
        requested = output_df.filter("wanted IS NOT NULL").selectExpr(
            "account_id", "wanted AS part"
        )
        blocks = log.read().filter(
            f"origin IN ({', '.join(map(str, metrics['origins']))})"
        )
        blocks = blocks.join(
            broadcast_if_small(requested, metrics["parts"]),
            ["account_id", "part"],
            "left_semi",
        )
        input_df = output_df.filter("state IS NOT NULL").unionByName(
            blocks.drop("state"), allowMissingColumns=True
        )
