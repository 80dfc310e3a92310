"""Input table definitions and schema validation."""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame

# For each declared type, the narrower types that are accepted and cast to it.
_WIDENS_FROM = {
    "bigint": ("tinyint", "smallint", "int"),
    "double": ("tinyint", "smallint", "int", "bigint", "float", "decimal"),
    "timestamp": ("timestamp_ntz",),
}


def to_ddl(columns: dict[str, str]) -> str:
    return ", ".join(f"`{name}` {dtype}" for name, dtype in columns.items())


def _cast_expr(name: str, actual_type: str, kind: str) -> str:
    if actual_type == "timestamp_ntz":
        # Interpret timezone-naive timestamps as UTC. A plain cast would use the session time zone.
        return f"timestamp_micros(timestampdiff(MICROSECOND, TIMESTAMP_NTZ '1970-01-01', `{name}`)) AS `{name}`"
    return f"CAST(`{name}` AS {kind}) AS `{name}`"


class SchemaError(ValueError):
    """Raised when an input column is missing or has an incompatible type."""


class InvalidInput(ValueError):
    """Raised in strict mode for a row that would otherwise be quarantined."""


@dataclass(frozen=True)
class Table:
    """An input table definition. ``order`` and ``amount`` name its ordering and amount columns."""

    name: str
    columns: dict[str, str]
    order: str | None = None
    amount: str | None = None

    @property
    def key(self) -> list[str]:
        return ["account_id", self.order]

    @property
    def ddl(self) -> str:
        return to_ddl(self.columns)

    def plus(self, columns: dict[str, str]) -> Table:
        return replace(self, columns=self.columns | columns)

    def conform(self, df: DataFrame) -> DataFrame:
        """Select this table's columns from ``df`` and cast them to their declared types, or raise ``SchemaError``."""
        actual_types = {name: dtype.partition("(")[0] for name, dtype in df.dtypes}
        errors = []
        for name, dtype in self.columns.items():
            if name not in actual_types:
                errors.append(f"{name} is missing")
            elif actual_types[name] not in (
                dtype,
                "void",
                *_WIDENS_FROM.get(dtype, ()),
            ):
                errors.append(f"{name} is {actual_types[name]}, expected {dtype}")
        if errors:
            raise SchemaError(f"{self.name}: " + "; ".join(errors))
        return df.selectExpr(
            *(
                _cast_expr(name, actual_types[name], dtype)
                for name, dtype in self.columns.items()
            )
        )


_SLOT_COLUMNS = {
    "account_id": "bigint",
    "balance_order": "bigint",
    "available_balance": "double",
    "status": "string",
}
_WITHDRAWAL_COLUMNS = {
    "account_id": "bigint",
    "withdraw_order": "bigint",
    "withdraw_amount": "double",
}
_LINE_COLUMNS = {"file_name": "string", "line_no": "bigint", "line": "string"}

BALANCES = Table("balances", _SLOT_COLUMNS, "balance_order", "available_balance")
WITHDRAWALS = Table(
    "withdrawals", _WITHDRAWAL_COLUMNS, "withdraw_order", "withdraw_amount"
)
BALANCE_LINES = Table("balance_lines", _LINE_COLUMNS)
WITHDRAWAL_LINES = Table("withdrawal_lines", _LINE_COLUMNS)
BALANCE_FEED = Table(
    "balance_feed",
    {"delivery_id": "bigint", **_SLOT_COLUMNS, "received_at": "timestamp"},
    "balance_order",
    "available_balance",
)
WITHDRAWAL_FEED = Table(
    "withdrawal_feed",
    {
        "delivery_id": "bigint",
        **_WITHDRAWAL_COLUMNS,
        "requested_at": "timestamp",
        "received_at": "timestamp",
    },
    "withdraw_order",
    "withdraw_amount",
)
BALANCE_CHANGES = Table(
    "balance_changes",
    {
        "change_id": "bigint",
        "account_id": "bigint",
        "balance_order": "bigint",
        "new_available_balance": "double",
        "new_status": "string",
        "changed_at": "timestamp",
    },
    "balance_order",
    "new_available_balance",
)
