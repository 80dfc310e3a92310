"""Naive reference implementation of the settlement rule, used to compute expected test results."""

from __future__ import annotations

import csv
import math
import re
from collections import defaultdict
from dataclasses import dataclass, field
from decimal import ROUND_HALF_UP, Decimal

SPENT_STATUS = "BALANCE WITHDREW"


def exact(amount: float | None) -> Decimal | None:
    """Return the amount as a Decimal rounded to cents, or None if settlement skips it."""
    if amount is None or not abs(amount) <= 1e12:
        return None
    return Decimal(str(amount)).quantize(Decimal("0.01"), ROUND_HALF_UP) + 0


def unrounded(amount: float | None) -> float | None:
    return amount


def rounded_double(amount: float | None) -> float | None:
    return None if exact(amount) is None else float(exact(amount))


def text(number) -> str:
    if isinstance(number, float):
        return repr(number)
    return f"{number:.2f}".removesuffix("0")


def status_for_balance(value) -> str:
    return "AVAILABLE" if value > 0 else SPENT_STATUS


def nan_last_key(number) -> tuple:
    return (True, 0) if math.isnan(number) else (False, number)


@dataclass(eq=False)
class Slot:
    account: int
    order: int
    start: Decimal
    status: str | None
    row: dict
    walked: bool = False

    def __post_init__(self):
        self.value = self.start
        self.open = self.was_open = self.status != SPENT_STATUS

    @property
    def rank(self) -> tuple:
        return (
            self.order,
            nan_last_key(self.start),
            self.status is not None,
            self.status or "",
        )


@dataclass
class Draw:
    slot: Slot
    before: Decimal
    taken: Decimal
    after: Decimal
    remainder: Decimal
    covers: bool


@dataclass(eq=False)
class Withdrawal:
    account: int
    order: int
    amount: Decimal
    row: dict
    seq: int = 0
    paid: bool = False
    draws: list[Draw] = field(default_factory=list)
    open_slots: int = 0
    funds_left: Decimal = 0

    @property
    def taken(self):
        return sum(draw.taken for draw in self.draws)


@dataclass
class Account:
    slots: list[Slot] = field(default_factory=list)
    withdrawals: list[Withdrawal] = field(default_factory=list)

    def add(self, slot: Slot) -> None:
        self.slots = sorted([*self.slots, slot], key=lambda s: s.rank)

    def pay(self, withdrawal: Withdrawal) -> None:
        draws, remaining = [], withdrawal.amount
        zero = type(remaining)(0)
        for slot in self.slots:
            if not slot.open:
                continue
            if slot.value >= remaining:
                draws.append(
                    Draw(
                        slot, slot.value, remaining, slot.value - remaining, zero, True
                    )
                )
                remaining = zero
                break
            remaining -= slot.value
            draws.append(Draw(slot, slot.value, slot.value, zero, remaining, False))
        withdrawal.paid = not remaining > 0
        if withdrawal.paid:
            withdrawal.draws = draws
            for draw in draws:
                draw.slot.value, draw.slot.open, draw.slot.walked = (
                    draw.after,
                    draw.after > 0,
                    True,
                )
        open_balances = [slot.value for slot in self.slots if slot.open]
        withdrawal.open_slots, withdrawal.funds_left = len(open_balances), sum(
            open_balances
        )


def _iter_valid_rows(rows: list[dict], order: str, amount: str, convert):
    for row in rows:
        fields = row["account_id"], row[order], convert(row[amount])
        if not any(value is None for value in fields):
            yield fields, row


def build_slots(rows: list[dict], convert=exact) -> list[Slot]:
    valid_rows = _iter_valid_rows(rows, "balance_order", "available_balance", convert)
    return [Slot(*fields, row["status"], row) for fields, row in valid_rows]


def build_withdrawals(rows: list[dict], convert=exact) -> list[Withdrawal]:
    return [
        Withdrawal(*fields, row)
        for fields, row in _iter_valid_rows(
            rows, "withdraw_order", "withdraw_amount", convert
        )
    ]


def numbered(withdrawal: Withdrawal) -> tuple:
    return withdrawal.order, nan_last_key(withdrawal.amount)


def arrival(delivered: Slot | Withdrawal) -> tuple:
    return delivered.row["received_at"], delivered.row["delivery_id"]


def first_deliveries(deliveries: list) -> list:
    first_by_key = {}
    for delivery in sorted(deliveries, key=arrival):
        first_by_key.setdefault((delivery.account, delivery.order), delivery)
    return list(first_by_key.values())


def build_accounts(
    slots: list[Slot], withdrawals: list[Withdrawal], sort_key=numbered
) -> dict[int, Account]:
    """Group sorted slots and withdrawals by account, without settling them."""
    accounts = defaultdict(Account)
    for slot in sorted(slots, key=lambda s: s.rank):
        accounts[slot.account].slots.append(slot)
    for withdrawal in sorted(withdrawals, key=sort_key):
        accounts[withdrawal.account].withdrawals.append(withdrawal)
        withdrawal.seq = len(accounts[withdrawal.account].withdrawals)
    return accounts


def settle(
    slots: list[Slot], withdrawals: list[Withdrawal], sort_key=numbered
) -> dict[int, Account]:
    accounts = build_accounts(slots, withdrawals, sort_key)
    for account in accounts.values():
        for withdrawal in account.withdrawals:
            account.pay(withdrawal)
    return accounts


def build_report(accounts: dict[int, Account]) -> list[tuple]:
    """Return the rows of the six-column report in output order."""
    lines, unaffected = [], []
    for account_id, account in sorted(accounts.items()):
        for withdrawal in account.withdrawals:
            prefix = f"Withdraw {text(withdrawal.amount)}"
            if not withdrawal.paid:
                lines.append(
                    (
                        account_id,
                        None,
                        None,
                        None,
                        None,
                        f"{prefix} failed, insufficient balance",
                    )
                )
            for draw in withdrawal.draws:
                message = f"successful, {text(draw.taken)} withdrawn"
                if not draw.covers:
                    message = f"partially {message}, {text(draw.remainder)} remaining"
                values = (
                    float(draw.before),
                    float(draw.after),
                    status_for_balance(draw.after),
                )
                lines.append(
                    (account_id, draw.slot.order, *values, f"{prefix} {message}")
                )
        for slot in account.slots:
            if nan_last_key(slot.value) == nan_last_key(slot.start):
                value = float(slot.value)
                unaffected.append(
                    (
                        account_id,
                        slot.order,
                        value,
                        value,
                        status_for_balance(value),
                        "",
                    )
                )
    return lines + unaffected


def get_latest_changes(changes: list[dict]) -> dict[tuple, dict]:
    sorted_changes = sorted(
        changes, key=lambda change: (change["changed_at"], change["change_id"])
    )
    latest_by_key = {
        (change["account_id"], change["balance_order"]): change
        for change in sorted_changes
    }
    return {key: change for key, change in latest_by_key.items() if None not in key}


def apply_changes(balances: list[dict], changes: list[dict]) -> list[dict]:
    """Return the balance rows with the latest change for each key applied."""
    latest_changes = get_latest_changes(changes)
    rows = []
    for row in balances:
        change = latest_changes.get((row["account_id"], row["balance_order"]))
        if change:
            row = {
                **row,
                "available_balance": change["new_available_balance"],
                "status": change["new_status"],
            }
        rows.append(row)
    return rows


INTEGER_PATTERN = re.compile(r"[+-]?[0-9]+")
NUMBER_PATTERN = re.compile(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?")


def parse_csv_files(lines: list[dict]) -> dict[str, list[dict]]:
    """Return each file's non-blank lines in order, with ``text`` and parsed ``fields`` added."""
    files = {line["file_name"]: [] for line in lines}
    for line in sorted(lines, key=lambda row: row["line_no"]):
        content = line["line"].removesuffix("\r")
        if content.strip(" "):
            files[line["file_name"]].append(
                {**line, "text": content, "fields": next(csv.reader([content]))}
            )
    return files


def parse_csv_records(lines: list[dict], order: str, amount: str) -> list[dict]:
    """Parse typed records with Decimal amounts, setting ``problem`` to the first error's (field, reason) or None."""
    records = []
    for header, *data_lines in filter(None, parse_csv_files(lines).values()):
        for line in data_lines:
            padded = line["fields"] + [""] * len(header["fields"])
            raw_values = {
                name: padded[header["fields"].index(name)] for name in header["fields"]
            }
            record = {**line, "status": raw_values.get("status") or "None"}
            errors = []
            for role, name in (
                ("account", "account_id"),
                ("order", order),
                ("amount", amount),
            ):
                value = raw_values.get(name, "").strip(" ")
                if not value:
                    errors.append(
                        (role, "empty" if name in raw_values else "missing_column")
                    )
                elif not (
                    NUMBER_PATTERN if role == "amount" else INTEGER_PATTERN
                ).fullmatch(value):
                    errors.append((role, "malformed"))
                elif (
                    abs(Decimal(value)) > 10**12
                    if role == "amount"
                    else int(value) not in range(-(2**63), 2**63)
                ):
                    errors.append((role, "out_of_range"))
                else:
                    record[name] = Decimal(value) if role == "amount" else int(value)
            records.append({**record, "problem": errors[0] if errors else None})
    return records


def parse_csv_inputs(
    balance_lines: list[dict], withdrawal_lines: list[dict]
) -> tuple[list[Slot], list[Withdrawal]]:
    slots = parse_csv_records(balance_lines, "balance_order", "available_balance")
    withdrawals = parse_csv_records(
        withdrawal_lines, "withdraw_order", "withdraw_amount"
    )
    slots, withdrawals = (
        [record for record in records if not record["problem"]]
        for records in (slots, withdrawals)
    )
    return build_slots(slots), build_withdrawals(withdrawals)
