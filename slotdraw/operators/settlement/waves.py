"""Find the entry cursor for each leg of a hot account without processing the whole account in one task.

Each iteration (wave) has two phases, both of which use only the blocks' numeric values:

1. One task per account settles a few blocks from the last known cursor and forecasts the following legs.
2. The forecast legs are evaluated in parallel, and those whose cursors form a contiguous chain are confirmed.

With integer cents, an iteration usually confirms its whole forecast. Double arithmetic rounds at every draw and
cannot be forecast, so with doubles an account advances only through phase 1 until its slots are exhausted.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import islice

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slotdraw.functions.money import TOTAL_CENTS
from slotdraw.operators.settlement.blocks import (
    LEG_KEY,
    Blocks,
    cogroup,
    to_records,
    deserialize_blocks,
)
from slotdraw.operators.settlement.legs import (
    END,
    FRONT,
    GUESS,
    KNOWN,
    Block,
    Cursor,
    Leg,
    LegResult,
    forecast_legs,
    predict_entry_cursor,
    take_confirmed_legs,
)
from slotdraw.sources.scratch import ScratchLog
from slotdraw.sources.tables import RecordType

# Limits on legs forecast per account: an absolute cap, and a multiple of the legs the previous iteration confirmed.
_MAX_HORIZON = 20_000
_HORIZON_GROWTH = 16


def parse_legs(table: pa.Table) -> list[Leg]:
    """Deserialize ``find_legs`` rows into ``Leg`` objects. Runs on executors."""
    records = to_records(table.select(Leg._fields))
    return [
        Leg(**record | {"entry": record["entry"] and Cursor(**record["entry"])})
        for record in records
    ]


class _LegCodec(RecordType):
    """Serializes legs to rows. Each leg advances one block, so ``leg`` is its sequence number within the account."""

    def __init__(self, money_type: str):
        self.cursor = f"struct<turns_done: bigint, slots_closed: bigint, value: {money_type}, owed: {money_type}, steps: bigint>"
        super().__init__(
            f"account_id bigint, leg bigint, role string, turn_block bigint, slot_block bigint, entry {self.cursor},"
            f" drawn {TOTAL_CENTS}, ceiling {TOTAL_CENTS}, level {TOTAL_CENTS}, tried_leg bigint"
        )

    def rows(self, source: pa.Table, legs: Iterable[Leg]) -> pa.Table:
        """Serialize ``legs``, tagged with the key of the leg they derive from (the first row of ``source``)."""
        account_id, tried_leg = (source[name][0].as_py() for name in LEG_KEY)
        return self.table(
            (account_id, leg.turn_block + leg.slot_block, *leg, tried_leg)
            for leg in legs
        )


def _get_leg_blocks(
    leg: Leg, slots: dict[int, Block], withdrawals: dict[int, Block]
) -> tuple[Block, Block]:
    withdrawal_block = withdrawals[leg.turn_block]
    empty_block = Block(
        None if withdrawal_block.numbers is None else withdrawal_block.numbers[:0]
    )
    return slots.get(leg.slot_block, empty_block), withdrawal_block


def _advance_leg(
    leg: Leg, slots: dict[int, Block], withdrawals: dict[int, Block], horizon: int
) -> Iterator[Leg]:
    """Settle from ``leg`` through the blocks whose values are loaded, then forecast up to ``horizon`` more legs."""
    leg = leg if withdrawals else leg._replace(role=END)
    while leg.role != END and all(
        block.numbers is not None for block in _get_leg_blocks(leg, slots, withdrawals)
    ):
        yield leg._replace(role=KNOWN)
        leg = LegResult(leg, *_get_leg_blocks(leg, slots, withdrawals)).next
    yield leg
    if leg.role != END:
        yield from islice(forecast_legs(leg, slots, withdrawals), horizon)


def _evaluate_leg(
    leg: Leg, slots: dict[int, Block], withdrawals: dict[int, Block]
) -> list[Leg]:
    """Return the leg with its entry cursor set and its successor, or an empty list if the forecast is invalid."""
    blocks = _get_leg_blocks(leg, slots, withdrawals)
    leg = leg._replace(entry=predict_entry_cursor(leg, *blocks))
    return [] if leg.entry is None else [leg, LegResult(leg, *blocks).next]


def _advance_frontiers(
    blocks: Blocks, frontiers: DataFrame, horizon: int, codec: _LegCodec
) -> DataFrame:
    def advance(frontier: pa.Table, upcoming_blocks: pa.Table) -> pa.Table:
        return codec.rows(
            frontier,
            _advance_leg(
                *parse_legs(frontier), *deserialize_blocks(upcoming_blocks), horizon
            ),
        )

    return cogroup(
        frontiers, blocks.ahead_of(frontiers, horizon), LEG_KEY, advance, codec.schema
    )


def _confirm_legs(blocks: Blocks, candidates: DataFrame, codec: _LegCodec) -> DataFrame:
    def evaluate_candidate(candidate: pa.Table, leg_blocks: pa.Table) -> pa.Table:
        return codec.rows(
            candidate,
            _evaluate_leg(*parse_legs(candidate), *deserialize_blocks(leg_blocks)),
        )

    def select_confirmed(evaluated: pa.Table) -> pa.Table:
        legs = parse_legs(
            evaluated.sort_by([("tried_leg", "ascending"), ("leg", "ascending")])
        )
        return codec.rows(
            evaluated, take_confirmed_legs(list(zip(legs[::2], legs[1::2])))
        )

    evaluated = cogroup(
        candidates,
        blocks.of_legs(candidates, "numbers"),
        LEG_KEY,
        evaluate_candidate,
        codec.schema,
    )
    return evaluated.groupBy("account_id").applyInArrow(select_confirmed, codec.schema)


def find_legs(blocks: Blocks) -> DataFrame:
    """Return all legs of each account, plus a terminal leg with role ``END`` that holds the final cursor."""
    codec = _LegCodec(blocks.money)
    log = ScratchLog(blocks.spark)
    horizon = _MAX_HORIZON
    count_exprs = {
        role: F.expr(f"count_if(role = '{role}')") for role in (KNOWN, FRONT, GUESS)
    }
    accounts = blocks.index.select("account_id").distinct()
    frontiers = accounts.selectExpr(
        "account_id",
        f"'{FRONT}' AS role",
        *(f"0L AS {name}" for name in ("leg", "turn_block", "slot_block")),
        f"CAST(struct(0, 0, NULL, NULL, 0) AS {codec.cursor}) AS entry",
        f"CAST({0 if blocks.money == 'bigint' else 'NULL'} AS {TOTAL_CENTS}) AS drawn",
        *(f"CAST(NULL AS {TOTAL_CENTS}) AS {name}" for name in ("ceiling", "level")),
    )
    while True:
        legs, role_counts = log.add_measured(
            _advance_frontiers(blocks, frontiers, horizon, codec), **count_exprs
        )
        if role_counts[GUESS]:
            candidates = legs.filter(f"role IN ('{FRONT}', '{GUESS}')")
            legs, role_counts = log.add_measured(
                _confirm_legs(blocks, candidates, codec), **count_exprs
            )
            horizon = min(role_counts[KNOWN] * _HORIZON_GROWTH, _MAX_HORIZON)
        if not role_counts[FRONT]:
            return log.read().filter(f"role IN ('{KNOWN}', '{END}')")
        frontiers = legs.filter(f"role = '{FRONT}'")
