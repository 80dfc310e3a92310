"""Compare the settlement engine against the reference implementation, with and without splitting accounts into legs."""

import math
import random
from decimal import Decimal

import pytest

from slotdraw.functions.status import is_open
from slotdraw.operators.settlement import SLOT_ORDER, Settlement, blocks
from slotdraw.operators.validation import usable_slots, usable_withdrawals
from slotdraw.schemas import BALANCES, WITHDRAWALS
from slotdraw.sources.tables import slots_from_rows, withdrawals_from_rows
from tests import by_hand
from tests.support import assert_same_rows, hot_key_threshold, settings

STEP_COLUMNS = ["seq", "withdraw_order", "amount", "paid", "step", "last_step"]
DRAW_COLUMNS = [
    "queue_no",
    "balance_order",
    "value_before",
    "taken",
    "value_after",
    "remainder",
]
CLOSING_COLUMNS = ["slot_seq", "balance_order", "status", "value_after", "walked"]
WHOLE, IN_LEGS = 1_000_000, 12


@pytest.fixture(autouse=True)
def short_relay(monkeypatch):
    """Limit each task to two blocks so that even small accounts require forecasts and multiple waves."""
    monkeypatch.setattr(blocks, "RELAY_BLOCKS", 2)
    monkeypatch.setattr(blocks, "RELAY_DOUBLES", IN_LEGS // 2)


def generate_accounts(seed, num_accounts, max_slots, max_withdrawals, values, amounts):
    rng = random.Random(seed)
    slots, withdrawals = [], []
    for account_id in range(num_accounts):
        for _ in range(rng.randint(0, max_slots)):
            status = rng.choice(
                ["AVAILABLE"] * 6 + [by_hand.SPENT_STATUS, None, "BLOCKED"]
            )
            slots.append(
                (
                    account_id,
                    rng.randint(1, max_slots * 2),
                    float(rng.choice(values)),
                    status,
                )
            )
        for _ in range(rng.randint(0, max_withdrawals)):
            withdrawals.append(
                (
                    account_id,
                    rng.randint(1, max_withdrawals * 2),
                    float(rng.choice(amounts)),
                )
            )
    return slots, withdrawals


def check_settlement(spark, slots, withdrawals, in_cents=True):
    """Assert that every journal column matches the reference implementation, and return the settlement."""
    slots_df = slots_from_rows(spark, slots)
    withdrawals_df = withdrawals_from_rows(spark, withdrawals)
    if in_cents:
        inputs = usable_slots(slots_df), usable_withdrawals(withdrawals_df)
    else:
        inputs = (
            slots_df.withColumnRenamed("available_balance", "balance").withColumn(
                "open", is_open("status")
            ),
            withdrawals_df.withColumnRenamed("withdraw_amount", "amount"),
        )
    settlement = Settlement(*inputs, slot_order=[*SLOT_ORDER, "status"])
    convert, scale = (
        (by_hand.exact, Decimal(100)) if in_cents else (by_hand.unrounded, 1)
    )
    accounts = by_hand.settle(
        by_hand.build_slots(
            [dict(zip(BALANCES.columns, row)) for row in slots], convert
        ),
        by_hand.build_withdrawals(
            [dict(zip(WITHDRAWALS.columns, row)) for row in withdrawals], convert
        ),
    )
    expected_steps = []
    expected_totals = []
    expected_closing = []
    for account_id, account in accounts.items():
        queue_positions = {
            slot: position
            for position, slot in enumerate((s for s in account.slots if s.was_open), 1)
        }
        drawn = 0
        for w in account.withdrawals:
            row_prefix = account_id, w.seq, w.order, w.amount * scale, w.paid
            for step, d in enumerate(w.draws, 1):
                amounts = (
                    value * scale for value in (d.before, d.taken, d.after, d.remainder)
                )
                expected_steps.append(
                    (
                        *row_prefix,
                        step,
                        step == len(w.draws),
                        queue_positions[d.slot],
                        d.slot.order,
                        *amounts,
                    )
                )
            if not w.draws:
                expected_steps.append(
                    (*row_prefix, 0, True, *[None] * len(DRAW_COLUMNS))
                )
            drawn += w.taken
            expected_totals.append(
                (
                    account_id,
                    w.seq,
                    w.open_slots,
                    *([drawn * scale, w.funds_left * scale] if in_cents else []),
                )
            )
        for position, slot in enumerate(account.slots, 1):
            expected_closing.append(
                (
                    account_id,
                    position,
                    slot.order,
                    slot.status,
                    slot.value * scale,
                    slot.walked,
                )
            )

    account_columns = (
        ["open_slots", "drawn", "funds_left"] if in_cents else ["open_slots"]
    )
    journal_df = settlement.journal(
        [*STEP_COLUMNS, *DRAW_COLUMNS, *account_columns], CLOSING_COLUMNS
    ).cache()
    assert_same_rows(
        journal_df.filter("seq IS NOT NULL").select(
            "account_id", *STEP_COLUMNS, *DRAW_COLUMNS
        ),
        expected_steps,
    )
    assert_same_rows(
        journal_df.filter("last_step").select("account_id", "seq", *account_columns),
        expected_totals,
    )
    assert_same_rows(
        journal_df.filter("slot_seq IS NOT NULL").select(
            "account_id", *CLOSING_COLUMNS
        ),
        expected_closing,
    )
    journal_df.unpersist()
    return settlement


@pytest.mark.parametrize("limit", [WHOLE, IN_LEGS])
def test_zero_and_negative_balances_and_amounts(spark, limit):
    rows = generate_accounts(
        1,
        400,
        16,
        24,
        [-3, -1, 0, 0, 1, 2, 3, 5, 8],
        [-4, -1, 0, 0, 1, 1, 2, 3, 5, 13, 40],
    )
    with hot_key_threshold(spark, limit):
        assert bool(check_settlement(spark, *rows).hot) == (limit == IN_LEGS)


@pytest.mark.parametrize("limit", [WHOLE, IN_LEGS])
def test_double_rounding_errors_and_special_values(spark, limit):
    tenths = [0.1, 0.2, 0.3, 0.7, 0.0, -0.1, 1.1] * 12
    special_values = [math.nan, math.inf, -math.inf, 2.5e17, 4e-05, 1.7e308, 1.7e308]
    rows = generate_accounts(
        2, 400, 10, 14, tenths + special_values, tenths + special_values
    )
    with hot_key_threshold(spark, limit):
        check_settlement(spark, *rows, in_cents=False)


def test_accounts_spanning_arrow_batches_are_not_split(spark):
    rows = generate_accounts(3, 200, 8, 20, [0, 5, 10, 20], [1, 5, 10, 30])
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 7}):
        check_settlement(spark, *rows)


def test_one_withdrawal_spans_many_slot_blocks(spark):
    slots = [(1, order, 1.0, "AVAILABLE") for order in range(400)]
    with hot_key_threshold(spark, IN_LEGS):
        check_settlement(
            spark,
            slots,
            [(1, 1, 500.0), (1, 2, 2.5), (1, 3, 390.0), (1, 4, 8.0), (1, 5, 1.0)],
        )


def test_one_slot_pays_many_blocks_of_identical_withdrawals(spark):
    with hot_key_threshold(spark, IN_LEGS):
        check_settlement(spark, [(1, 1, 700.5, "AVAILABLE")], [(1, 7, 1.0)] * 900)


def test_blocks_of_wide_rows_are_split_at_byte_limit(spark, monkeypatch):
    monkeypatch.setattr(blocks, "MAX_BLOCK_BYTES", 2000)
    slots = [
        (1, order, 2.0, by_hand.SPENT_STATUS if order % 7 < 3 else "note " * order * 10)
        for order in range(60)
    ]
    with hot_key_threshold(spark, 80), settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 2}
    ):
        assert check_settlement(
            spark, slots, [(1, order, 1.5) for order in range(40)]
        ).hot


def test_hot_account_missing_from_filtered_input(spark):
    slots_df = usable_slots(
        slots_from_rows(spark, [(1, 1, 5.0, None), (2, 1, 5.0, None)])
    )
    withdrawals_df = usable_withdrawals(
        withdrawals_from_rows(spark, [(1, 1, 1.0)] * 30 + [(2, 1, 1.0)])
    )
    with hot_key_threshold(spark, IN_LEGS):
        hot_accounts = Settlement(slots_df, withdrawals_df).hot
        filtered_settlement = Settlement(
            slots_df.filter("account_id = 2"),
            withdrawals_df.filter("account_id = 2"),
            hot=hot_accounts,
        )
        assert hot_accounts
        assert_same_rows(
            filtered_settlement.outcomes("paid", "funds_left"), [(2, True, 400)]
        )


@pytest.mark.parametrize("limit", [WHOLE, 100_000])
def test_totals_beyond_64_bits_stay_exact(spark, limit):
    row_count, max_cents = 130_000, 10**14
    base_df = spark.range(row_count).selectExpr("1L AS account_id", "id")
    slots_df = base_df.selectExpr(
        "account_id", "id AS balance_order", f"{max_cents} AS balance", "true AS open"
    )
    withdrawals_df = base_df.selectExpr(
        "account_id", "id AS withdraw_order", f"{max_cents - 1} AS amount"
    )
    with hot_key_threshold(spark, limit):
        outcomes_df = Settlement(slots_df, withdrawals_df).outcomes(
            "paid", "drawn", "funds_left"
        )
    totals = outcomes_df.selectExpr(
        "count_if(paid)", "max(drawn)", "min(funds_left)", "max(funds_left)"
    ).first()
    assert tuple(totals) == (
        row_count,
        row_count * (max_cents - 1),
        row_count,
        (row_count - 1) * max_cents + 1,
    )


@pytest.mark.parametrize(
    "slots, withdrawals",
    [
        ([], [(1, order, order - 5.0) for order in range(30)]),
        ([(1, order, 5.0, "AVAILABLE") for order in range(30)], []),
        (
            [(1, order, 5.0, by_hand.SPENT_STATUS) for order in range(30)],
            [(1, 1, 1.0), (1, 2, 0.0)],
        ),
        ([], []),
    ],
    ids=["no slots", "no withdrawals", "no open slots", "nothing"],
)
def test_hot_account_with_one_side_empty(spark, slots, withdrawals):
    with hot_key_threshold(spark, IN_LEGS):
        check_settlement(spark, slots, withdrawals)
