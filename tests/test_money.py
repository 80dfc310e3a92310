"""Doubles are converted to cents via their shortest decimal representation, and cents are formatted for the report."""

import math
import random
from decimal import Decimal

from slotdraw.functions import money
from slotdraw.sources.tables import create_local_df
from tests import by_hand
from tests.support import assert_same_rows


def test_rounding_and_formatting_at_half_cent_boundaries(spark):
    rng = random.Random(0)
    half_cents = [
        rng.randrange(10 ** rng.randint(1, 14)) * 5 / 1000 for _ in range(5000)
    ]
    magnitudes = [
        math.nextafter(value, direction)
        for value in half_cents
        for direction in (0, value, math.inf)
    ]
    amounts = [
        sign * magnitude
        for magnitude in [*magnitudes, 1e12, 4e-05, 5e-324]
        for sign in (1, -1)
    ]
    df = create_local_df(spark, zip(amounts), "amount double").withColumn(
        "cents", money.to_cents("amount")
    )
    actual_df = df.select(
        money.cents_to_amount("cents"),
        money.as_double("cents"),
        money.cents_text("cents"),
        money.is_whole_cents("amount"),
    )
    expected = [
        (exact, float(exact), by_hand.text(exact), exact == Decimal(repr(amount)))
        for amount, exact in zip(amounts, map(by_hand.exact, amounts))
    ]
    assert_same_rows(actual_df, expected)


def test_totals_beyond_64_bits_do_not_overflow(spark):
    max_amounts_df = spark.range(100_000).selectExpr(
        f"{money.MAX_AMOUNT * 100} AS cents"
    )
    totals_df = max_amounts_df.agg(
        money.sum_as_decimal("cents"), money.sum_as_decimal("cents", where="cents < 0")
    )
    assert tuple(totals_df.first()) == (100_000 * money.MAX_AMOUNT, 0)
