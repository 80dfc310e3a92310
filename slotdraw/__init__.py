"""Ordered, all-or-nothing settlement of withdrawals against balance slots, on Spark."""

import sys

from pyspark import cloudpickle

from slotdraw.operators.report import settlement_report, skipped_rows
from slotdraw.operators.settlement import Settlement
from slotdraw.operators.validation import usable_slots, usable_withdrawals
from slotdraw.schemas import InvalidInput, SchemaError
from slotdraw.sources.outputs import OutputFolder
from slotdraw.sources.tables import slots_from_rows, withdrawals_from_rows

__all__ = [
    "InvalidInput",
    "OutputFolder",
    "SchemaError",
    "Settlement",
    "settlement_report",
    "skipped_rows",
    "slots_from_rows",
    "usable_slots",
    "usable_withdrawals",
    "withdrawals_from_rows",
]

# Pickle the few executor-side functions by value, so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
