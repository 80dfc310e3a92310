"""Slot statuses: check whether a slot is open and derive a status from its value."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Settlement writes only these two statuses, but input may contain any string.
AVAILABLE = "AVAILABLE"
SPENT = "BALANCE WITHDREW"
# Placeholder for a null status where a string is required.
NO_STATUS = "None"


def is_open(status: str) -> Column:
    """Return true unless the status is exactly ``SPENT``. Null, misspelled and unknown statuses count as open."""
    return F.expr(f"({status}) IS DISTINCT FROM '{SPENT}'")


def implied_status(value: str) -> Column:
    """Return ``AVAILABLE`` for a positive value, else ``SPENT``. NaN is ``SPENT`` although Spark sorts it highest."""
    return F.expr(f"IF(({value}) > 0 AND NOT isnan({value}), '{AVAILABLE}', '{SPENT}')")
