"""The settlement engine. ``Settlement`` is its entry point."""

from slotdraw.operators.settlement.engine import SLOT_ORDER, TURN_ORDER, Settlement

__all__ = ["SLOT_ORDER", "TURN_ORDER", "Settlement"]
