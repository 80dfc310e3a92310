"""Money as integer cents: ``bigint`` for single amounts, ``decimal`` for totals that could overflow 64 bits."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

MAX_AMOUNT = 10**12
TOTAL_DIGITS = 34
TOTAL_CENTS = f"decimal({TOTAL_DIGITS},0)"


def to_cents(amount: str) -> Column:
    """Round a double within ``MAX_AMOUNT`` half-up to cents, based on its shortest decimal representation.

    The half-cent boundary has at most 15 digits, so comparing the amount with the boundary's nearest double is
    equivalent to comparing their decimal representations: 1.005 rounds up although it is stored as 1.00499...
    """
    floor_cents = f"floor(abs({amount}) * 100)"
    return F.expr(
        f"bigint(signum({amount})) * ({floor_cents} + bigint(abs({amount}) >= ({floor_cents} * 2 + 1) / 200))"
    )


def is_whole_cents(amount: str) -> Column:
    """Return whether a double within ``MAX_AMOUNT`` has at most two decimal places in its shortest representation."""
    return F.expr(f"rint(({amount}) * 100) / 100 = ({amount})")


def widen_cents(cents: str) -> Column:
    """Cast cents to ``TOTAL_CENTS`` so they can be summed without overflow."""
    return F.expr(f"CAST({cents} AS {TOTAL_CENTS})")


def _sum_cents_sql(cents: str, where: str) -> str:
    return f"coalesce(sum(CAST(IF({where}, {cents}, NULL) AS {TOTAL_CENTS})), 0)"


def sum_cents(cents: str, where: str = "true") -> Column:
    """Aggregate function: return the exact sum in cents of the rows matching ``where``, or 0 if none match."""
    return widen_cents(_sum_cents_sql(cents, where))


def sum_as_decimal(cents: str, where: str = "true") -> Column:
    """Aggregate function: return ``sum_cents`` converted to a ``decimal(38,2)`` amount."""
    return cents_to_total(_sum_cents_sql(cents, where))


def upcast_for_sum(cents: np.ndarray) -> np.ndarray:
    """Cast cents to a dtype that can be summed without overflow. Runs on executors."""
    return cents.astype(np.int64 if np.abs(cents).sum(dtype=float) < 2**61 else object)


def to_arrow_totals(cents: np.ndarray) -> pa.Array:
    """Convert sums of ``upcast_for_sum`` cents to an Arrow array of type ``TOTAL_CENTS``. Runs on executors."""
    decimal_type = pa.decimal128(TOTAL_DIGITS)
    return (
        pa.array(cents, decimal_type)
        if cents.dtype == object
        else pa.array(cents).cast(decimal_type)
    )


def cents_to_total(cents: str) -> Column:
    """Convert a total in cents to a ``decimal(38,2)`` amount."""
    return F.expr(f"CAST(CAST({cents} AS {TOTAL_CENTS}) * 0.01BD AS decimal(38,2))")


def cents_to_amount(cents: str) -> Column:
    """Convert a single value in cents to a ``decimal(18,2)`` amount."""
    return F.expr(f"CAST(CAST({cents} AS decimal(18,0)) * 0.01BD AS decimal(18,2))")


def as_double(cents: str) -> Column:
    """Convert a single value in cents to an amount, as the nearest double."""
    return F.expr(f"({cents}) / 100")


def cents_text(cents: str) -> Column:
    """Format cents for the report: ``80.0``, ``-12.5``, ``10000000.07``."""
    abs_cents = f"abs({cents})"
    hundredths = f"IF({abs_cents} % 10 = 0, '', string({abs_cents} % 10))"
    return F.expr(
        f"concat(IF(({cents}) < 0, '-', ''), {abs_cents} div 100, '.', {abs_cents} % 100 div 10, {hundredths})"
    )
