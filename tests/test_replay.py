"""Replay results are independent of block size, and the numbers of passes and rewritten rows stay bounded."""

import pickle
from itertools import count

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from slotdraw.operators.settlement import overwrites, replay, retries, topups
from slotdraw.operators.settlement.queue import StoredRun
from slotdraw.operators.settlement.topups import CORRECTION, TOPUP, WITHDRAWAL

VALUES = st.sampled_from([-3, 0, 1, 2, 5])
AMOUNTS = st.sampled_from([-2, 0, 1, 2, 3, 9, 30])
BLOCK_SIZES = st.integers(1, 4)
HYPOTHESIS_SETTINGS = settings(deadline=None, derandomize=True, max_examples=40)


def replay_in_passes(replay_cls, slots, events, block_size):
    """Run a multi-pass replay and return its results, the number of passes, and the number of rewritten rows."""
    storage, results, requested_ids = {}, [], []

    def write_runs(rows):
        for start in range(0, len(rows), block_size):
            storage[len(storage)] = pickle.dumps(rows[start : start + block_size])
            yield StoredRun(
                rows[start : start + block_size], len(storage) - 1, block_size
            )

    account = replay_cls(list(write_runs(slots)), list(write_runs(events)))
    for pass_number in count(1):
        records = list(
            replay.run_replay_pass(
                account,
                {part_id: storage[part_id] for part_id in requested_ids},
                block_size,
                pass_number,
            )
        )
        results += [record["result"] for record in records if "result" in record]
        storage |= {
            record["part"]: record["data"] for record in records if "data" in record
        }
        if not (
            requested_ids := [
                record["wanted"] for record in records if "wanted" in record
            ]
        ):
            return (
                results,
                pass_number,
                sum(
                    len(pickle.loads(data))
                    for part_id, data in storage.items()
                    if part_id < 0
                ),
            )


def assert_matches_single_pass(replay_cls, slots, events, block_size):
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(replay, "BLOCKS_AHEAD", 1)
        assert replay_in_passes(replay_cls, sorted(slots), events, block_size)[
            0
        ] == list(replay_cls(sorted(slots), events).run())


@HYPOTHESIS_SETTINGS
@given(
    st.lists(VALUES, max_size=12),
    st.lists(st.tuples(st.integers(-20, 25), VALUES, AMOUNTS)),
    BLOCK_SIZES,
)
def test_topups_and_corrections_at_any_position_match_single_pass(
    values, event_specs, block_size
):
    slots = [((2 * index, 0, 0), value) for index, value in enumerate(values)]
    seen_orders = {slot_key[0] for slot_key, _ in slots}
    events = []
    for time, (order, value, amount) in enumerate(event_specs * 2):
        event_type = (
            WITHDRAWAL if order < 0 else CORRECTION if order in seen_orders else TOPUP
        )
        events.append(
            (
                (time, event_type, 0, order, 0, 0, amount > 0),
                amount if event_type == WITHDRAWAL else value,
            )
        )
        seen_orders.add(order)
    assert_matches_single_pass(topups._LiveSlotReplay, slots, events, block_size)


@HYPOTHESIS_SETTINGS
@given(
    st.lists(VALUES),
    st.lists(AMOUNTS, min_size=9),
    st.lists(st.tuples(st.integers(0, 3), VALUES)),
    BLOCK_SIZES,
)
def test_retries_match_single_pass(values, amounts, new_slots, block_size):
    events = [
        ((retries._FIRST_RUN, order, 0), amount) for order, amount in enumerate(amounts)
    ]
    events += sorted(
        ((day, 2 * index + 1, 1), value) for index, (day, value) in enumerate(new_slots)
    )
    assert_matches_single_pass(
        retries._RetryReplay,
        [((2 * index, value), value) for index, value in enumerate(values)],
        events,
        block_size,
    )


@HYPOTHESIS_SETTINGS
@given(
    st.lists(st.lists(VALUES, max_size=7)), st.lists(AMOUNTS, min_size=9), BLOCK_SIZES
)
def test_keyed_overwrites_match_single_pass(values_by_key, amounts, block_size):
    slots = [
        ((order, value, len(values)), value)
        for order, values in enumerate(values_by_key)
        for value in values
    ]
    assert_matches_single_pass(
        overwrites._OverwriteReplay,
        slots,
        [((order,), amount) for order, amount in enumerate(amounts)],
        block_size,
    )


def test_passes_and_rewritten_rows_scale_linearly():
    slots = [((order, 5, 0), 5) for order in range(20_000)]
    events = []
    for time in range(10_000):
        events += [
            ((time, TOPUP, 0, 20_000 + time, 5, 0, 1), 5),
            ((time, WITHDRAWAL, 0, time, 0, 0, 0), 4),
        ]
    _, passes, rewritten_rows = replay_in_passes(
        topups._LiveSlotReplay, slots, events, 100
    )
    assert passes <= len(events) / 100 / replay.BLOCKS_AHEAD + 2
    assert rewritten_rows <= 10_000 + 100 * passes


def test_pending_withdrawals_exceeding_funds_are_written_once():
    events = [((retries._FIRST_RUN, order, 0), 1000) for order in range(8000)]
    events += [((day, day, 1), 1) for day in range(50)]
    _, passes, rewritten_rows = replay_in_passes(retries._RetryReplay, [], events, 100)
    assert rewritten_rows <= len(events) and passes <= 2 * 80 / replay.BLOCKS_AHEAD + 2
