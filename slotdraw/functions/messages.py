"""The ``validation_result`` messages of the settlement report."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F


def _format_numbers(numbers: pa.Array) -> pa.Array:
    encoded = numbers.dictionary_encode()
    return pa.array(map(repr, encoded.dictionary.to_pylist()), pa.string()).take(
        encoded.indices
    )


def double_text(number: str) -> Column:
    """Format a double with Python's ``repr``: ``80.0``, ``4e-05``, ``2.5e+17``, ``nan``.

    Java formats exponents differently and, before Java 19, does not always give the shortest representation.
    """
    return F.arrow_udf(_format_numbers, "string")(number)


def validation_result(
    is_paid: str, is_covered: str, amount: str, withdrawn: str, remainder: str
) -> Column:
    """Build the message for a draw or a failed withdrawal from formatted amounts. Empty if ``is_paid`` is null."""
    return F.expr(f"""
        CASE
            WHEN ({is_paid}) IS NULL THEN ''
            WHEN NOT ({is_paid}) THEN concat('Withdraw ', {amount}, ' failed, insufficient balance')
            WHEN {is_covered} THEN concat('Withdraw ', {amount}, ' successful, ', {withdrawn}, ' withdrawn')
            ELSE concat(
                'Withdraw ', {amount}, ' partially successful, ', {withdrawn}, ' withdrawn, ', {remainder}, ' remaining'
            )
        END
    """)
