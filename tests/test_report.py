"""Tests for the settlement report: worked examples, input validation, and the double-arithmetic variant."""

import math
from decimal import Decimal
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from slotdraw import (
    InvalidInput,
    OutputFolder,
    SchemaError,
    settlement_report,
    skipped_rows,
    slots_from_rows,
    withdrawals_from_rows,
)
from slotdraw.plans.reports import (
    withdrawal_report,
    withdrawal_report_double,
    withdrawal_report_ordered,
)
from tests import by_hand
from tests.support import (
    assert_same_rows,
    parametrize_datasets,
    normalize_rows,
    settings,
)

A, W = "AVAILABLE", "BALANCE WITHDREW"


def failed_withdrawal_row(account_id, amount):
    return (
        account_id,
        None,
        None,
        None,
        None,
        f"Withdraw {amount} failed, insufficient balance",
    )


# Each example is (slots, withdrawals, expected report rows in order) and holds for both arithmetic modes.
EXAMPLES = {
    "withdrawals go by their order and may be split": (
        [(1, 1, 100.0, A), (1, 2, 50.0, A)],
        [(1, 2, 30.0), (1, 1, 80.0)],
        [
            (1, 1, 100, 20, A, "Withdraw 80.0 successful, 80.0 withdrawn"),
            (
                1,
                1,
                20,
                0,
                W,
                "Withdraw 30.0 partially successful, 20.0 withdrawn, 10.0 remaining",
            ),
            (1, 2, 50, 40, A, "Withdraw 30.0 successful, 10.0 withdrawn"),
        ],
    ),
    "a refusal changes nothing": (
        [(1, 1, 10.0, A), (1, 2, 20.0, A)],
        [(1, 1, 50.0)],
        [failed_withdrawal_row(1, 50.0), (1, 1, 10, 10, A, ""), (1, 2, 20, 20, A, "")],
    ),
    "accounts are independent": (
        [(1, 1, 100.0, A), (1, 2, 50.0, A), (2, 1, 200.0, A), (2, 2, 150.0, A)],
        [(1, 1, 30.0), (2, 1, 100.0)],
        [
            (1, 1, 100, 70, A, "Withdraw 30.0 successful, 30.0 withdrawn"),
            (2, 1, 200, 100, A, "Withdraw 100.0 successful, 100.0 withdrawn"),
            (1, 2, 50, 50, A, ""),
            (2, 2, 150, 150, A, ""),
        ],
    ),
    "no withdrawals": (
        [(1, 1, 100.0, A), (1, 2, 50.0, A)],
        [],
        [(1, 1, 100, 100, A, ""), (1, 2, 50, 50, A, "")],
    ),
    "no slots": (
        [],
        [(1, 2, 30.0), (1, 1, 80.0), (1, 3, 0.0), (1, 4, -1.0)],
        [failed_withdrawal_row(1, 80.0), failed_withdrawal_row(1, 30.0)],
    ),
    "a smaller withdrawal is paid after a refusal": (
        [(1, 1, 10.0, A), (1, 2, 20.0, A)],
        [(1, 1, 50.0), (1, 2, 30.0), (1, 3, 1.0)],
        [
            failed_withdrawal_row(1, 50.0),
            (
                1,
                1,
                10,
                0,
                W,
                "Withdraw 30.0 partially successful, 10.0 withdrawn, 20.0 remaining",
            ),
            (1, 2, 20, 0, W, "Withdraw 30.0 successful, 20.0 withdrawn"),
            failed_withdrawal_row(1, 1.0),
        ],
    ),
    "only the spent status protects a slot": (
        [(1, 1, 40.0, W), (1, 2, 30.0, "BLOCKED")],
        [(1, 1, 20.0)],
        [
            (1, 2, 30, 10, A, "Withdraw 20.0 successful, 20.0 withdrawn"),
            (1, 1, 40, 40, A, ""),
        ],
    ),
    "empty and overdrawn slots are walked": (
        [(1, 1, 0.0, A), (1, 2, -5.0, A), (1, 3, 30.0, A)],
        [(1, 1, 10.0)],
        [
            (
                1,
                1,
                0,
                0,
                W,
                "Withdraw 10.0 partially successful, 0.0 withdrawn, 10.0 remaining",
            ),
            (
                1,
                2,
                -5,
                0,
                W,
                "Withdraw 10.0 partially successful, -5.0 withdrawn, 15.0 remaining",
            ),
            (1, 3, 30, 15, A, "Withdraw 10.0 successful, 15.0 withdrawn"),
            (1, 1, 0, 0, W, ""),
        ],
    ),
    "a negative amount pays money back": (
        [(1, 1, 30.0, A)],
        [(1, 1, 0.5), (1, 2, 0.0), (1, 3, -0.5)],
        [
            (1, 1, 30, 29.5, A, "Withdraw 0.5 successful, 0.5 withdrawn"),
            (1, 1, 29.5, 29.5, A, "Withdraw 0.0 successful, 0.0 withdrawn"),
            (1, 1, 29.5, 30, A, "Withdraw -0.5 successful, -0.5 withdrawn"),
            (1, 1, 30, 30, A, ""),
        ],
    ),
    "large numbers print without an exponent": (
        [(1, 1, 12345678.0, A)],
        [(1, 1, 10000000.25)],
        [
            (
                1,
                1,
                12345678,
                2345677.75,
                A,
                "Withdraw 10000000.25 successful, 10000000.25 withdrawn",
            )
        ],
    ),
}


def run_ordered_report(spark, slots, withdrawals, arithmetic):
    inputs = slots_from_rows(spark, slots), withdrawals_from_rows(spark, withdrawals)
    rows = normalize_rows(
        settlement_report(*inputs, arithmetic=arithmetic, ordered=True)
    )
    assert [row[0] for row in rows] == list(range(1, len(rows) + 1))
    return [row[1:] for row in rows]


@pytest.mark.parametrize("arithmetic", ["cents", "double"])
@pytest.mark.parametrize("example", EXAMPLES)
def test_worked_example(spark, example, arithmetic):
    slots, withdrawals, expected = EXAMPLES[example]
    assert run_ordered_report(spark, slots, withdrawals, arithmetic) == expected


def test_doubles_have_rounding_errors_and_cents_are_exact(spark):
    slots = [(1, 1, 0.1, A), (1, 2, 0.2, A), (2, 1, 30.0, A)]
    withdrawals = [(1, 1, 0.3), (2, 1, math.nan)]
    assert run_ordered_report(spark, slots, withdrawals, "cents") == [
        (
            1,
            1,
            0.1,
            0,
            W,
            "Withdraw 0.3 partially successful, 0.1 withdrawn, 0.2 remaining",
        ),
        (1, 2, 0.2, 0, W, "Withdraw 0.3 successful, 0.2 withdrawn"),
        (2, 1, 30, 30, A, ""),
    ]
    assert run_ordered_report(spark, slots, withdrawals, "double") == [
        (
            1,
            1,
            0.1,
            0,
            W,
            "Withdraw 0.3 partially successful, 0.1 withdrawn, 0.19999999999999998 remaining",
        ),
        (
            1,
            2,
            0.2,
            2.7755575615628914e-17,
            A,
            "Withdraw 0.3 successful, 0.19999999999999998 withdrawn",
        ),
        (
            2,
            1,
            30,
            0,
            W,
            "Withdraw nan partially successful, 30.0 withdrawn, nan remaining",
        ),
    ]


@parametrize_datasets("shared", "odd", "hot", "empty")
def test_double_report_matches_reference(spark, data):
    slots = by_hand.build_slots(data.rows("balances"), by_hand.unrounded)
    withdrawals = by_hand.build_withdrawals(data.rows("withdrawals"), by_hand.unrounded)
    assert_same_rows(
        withdrawal_report_double(spark, data.folder),
        by_hand.build_report(by_hand.settle(slots, withdrawals)),
    )


def test_settled_and_quarantined_counts_sum_to_input_count(spark, odd, tmp_path):
    slots = by_hand.build_slots(odd.rows("balances"))
    withdrawals = by_hand.build_withdrawals(odd.rows("withdrawals"))
    assert_same_rows(
        withdrawal_report(spark, odd.folder, tmp_path),
        by_hand.build_report(by_hand.settle(slots, withdrawals)),
    )
    quarantine_counts = dict(
        OutputFolder(spark, tmp_path)
        .latest("quarantine")
        .groupBy("source")
        .count()
        .collect()
    )
    assert quarantine_counts["balances"] + len(slots) == len(odd.rows("balances"))
    assert quarantine_counts["withdrawals"] + len(withdrawals) == len(
        odd.rows("withdrawals")
    )


def test_ordered_report_files_read_back_in_order(spark, odd, tmp_path):
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}):
        row_count = withdrawal_report_ordered(spark, odd.folder, tmp_path).count()
    files = sorted(
        Path(OutputFolder(spark, tmp_path).latest_location("report")).glob("*.parquet")
    )
    assert len(files) > 1
    assert [
        n for file in files for n in pq.read_table(file)["row_no"].to_pylist()
    ] == list(range(1, row_count + 1))


def test_strict_mode_raises_on_invalid_row(spark):
    slots_df = slots_from_rows(spark, [(1, 1, 5.0, A)])
    withdrawals_df = withdrawals_from_rows(spark, [(1, 1, 2e12)])
    assert_same_rows(
        skipped_rows(slots_df, withdrawals_df),
        [("withdrawals", 1, 1, 2e12, None, "too_large")],
    )
    with pytest.raises(InvalidInput, match="too_large"):
        settlement_report(slots_df, withdrawals_df, strict=True)
    assert (
        settlement_report(
            slots_df, withdrawals_df, strict=True, arithmetic="double"
        ).count()
        == 2
    )


def test_baseline_column_determines_unaffected_slots(spark):
    slots_df = slots_from_rows(spark, [(1, 1, 5.0, A), (1, 2, 8.0, A)]).selectExpr(
        "*", "8D AS initial_balance"
    )
    report_df = settlement_report(
        slots_df, withdrawals_from_rows(spark, []), baseline="initial_balance"
    )
    assert_same_rows(report_df, [(1, 2, 8, 8, A, "")])


def test_narrower_types_and_extra_columns_are_accepted(spark):
    slot_schema = "status string, account_id int, balance_order int, available_balance decimal(18,2), memo string"
    slots_df = spark.createDataFrame([(A, 1, 1, Decimal("5.10"), "x")], slot_schema)
    withdrawals_df = spark.createDataFrame(
        [(1, 1, 2)], "account_id int, withdraw_order int, withdraw_amount int"
    )
    expected = [(1, 1, 5.1, 3.1, A, "Withdraw 2.0 successful, 2.0 withdrawn")]
    assert_same_rows(settlement_report(slots_df, withdrawals_df), expected)


def test_invalid_schema_is_rejected(spark):
    withdrawals_df = spark.createDataFrame([], "account_id string, withdraw_order int")
    with pytest.raises(
        SchemaError,
        match="account_id is string, expected bigint; withdraw_amount is missing",
    ):
        settlement_report(slots_from_rows(spark, []), withdrawals_df)
