"""Test datasets: access to the shared tables, and builders for small datasets of edge-case rows."""

from __future__ import annotations

import math
import random
from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime, timedelta, timezone
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from slotdraw import schemas
from slotdraw.plain_sql import get_job_sql

TABLES = {
    table.name: table
    for table in vars(schemas).values()
    if isinstance(table, schemas.Table)
}
MONDAY = datetime(2025, 3, 3, tzinfo=timezone.utc)
HOT_ACCOUNT_ID = 2**40
_ARROW_TYPES = {
    "bigint": pa.int64(),
    "double": pa.float64(),
    "string": pa.string(),
    "timestamp": pa.timestamp("us", "UTC"),
}


@dataclass(frozen=True)
class Dataset:
    folder: str

    def rows(self, table: str) -> list[dict]:
        return pq.read_table(f"{self.folder}/{table}.parquet").to_pylist()

    def add(self, table: str, rows: list[tuple | dict]) -> Dataset:
        """Append rows to a table as a new Parquet file."""
        columns = TABLES[table].columns
        records = [
            row if isinstance(row, dict) else dict(zip(columns, row)) for row in rows
        ]
        schema = pa.schema(
            {name: _ARROW_TYPES[dtype] for name, dtype in columns.items()}
        )
        table_dir = Path(self.folder, f"{table}.parquet")
        table_dir.mkdir(parents=True, exist_ok=True)
        pq.write_table(
            pa.Table.from_pylist(records, schema),
            table_dir / f"{len(list(table_dir.iterdir())):04d}.parquet",
        )
        return self

    def by_sql(self, job: Callable) -> pa.Table:
        """Run a job's reference SQL on this dataset in DuckDB."""
        with duckdb.connect() as conn:
            for name in TABLES:
                path = Path(self.folder, f"{name}.parquet")
                if path.exists():
                    conn.read_parquet(
                        f"{path}/*.parquet" if path.is_dir() else str(path)
                    ).create_view(name)
            return conn.sql(get_job_sql(job)).to_arrow_table()


def build_dataset(data_dir: Path, **tables: list) -> Dataset:
    dataset = Dataset(str(data_dir))
    for name, rows in tables.items():
        dataset.add(name, rows)
    return dataset


def build_empty_dataset(data_dir: Path) -> Dataset:
    return build_dataset(data_dir, **dict.fromkeys(TABLES, []))


def build_dirty_dataset(data_dir: Path, seed: int = 0) -> Dataset:
    """Generate synthetic dirty data for 60 small accounts and one hot account with a third of the rows."""
    rng = random.Random(seed)
    edge_case_amounts = [
        None,
        math.nan,
        math.inf,
        -math.inf,
        2.5e17,
        1e12,
        -1e12,
        1.0000000000001e12,
        4e-05,
        -0.004,
        -0.0,
    ]
    rounding_cases = [
        1.005,
        2.675,
        -1.005,
        0.005,
        0.1,
        0.2,
        0.3,
        10000000.07,
        20.000000000000004,
    ]
    statuses = (
        ["AVAILABLE"] * 12
        + ["BALANCE WITHDREW"] * 3
        + [None, "", "None", "BLOCKED", "VERFÜGBAR", "x" * 5000]
    )
    statuses += [
        "available",
        " BALANCE WITHDREW",
        "balance withdrew ",
        "avaılable",
        "AVAILABLE\t",
    ]

    def make_key(max_order: int) -> tuple:
        account = (
            HOT_ACCOUNT_ID
            if rng.random() < 1 / 3
            else rng.choice([None, *range(-5, 55)])
        )
        order = rng.randint(-1, max_order * (12 if account == HOT_ACCOUNT_ID else 1))
        return account, None if rng.random() < 0.02 else order

    def make_amount(typical_amounts: list) -> float | None:
        sample = rng.random()
        if sample < 0.15:
            return rng.choice(edge_case_amounts if sample < 0.03 else rounding_cases)
        return float(rng.choice(typical_amounts))

    def make_slot(max_order: int = 6) -> tuple:
        account, order = make_key(max_order)
        balance = make_amount([-10, 0, 0, 5, 10, 10, 20, 30, 50, 100])
        if account == HOT_ACCOUNT_ID and balance and abs(balance) > 1000:
            balance = math.nan
        return account, order, balance, rng.choice(statuses)

    def make_withdrawal() -> tuple:
        account, order = make_key(25)
        amount = make_amount([-5, 0, 5, 5, 10, 10, 10, 15, 20, 30, 75, 400])
        return (
            account,
            order,
            1e12 if account == HOT_ACCOUNT_ID and amount == -1e12 else amount,
        )

    def make_timestamp() -> datetime:
        return MONDAY + timedelta(
            days=rng.choice([5, 6, 7]), minutes=30 * rng.randrange(48)
        )

    def make_request(delivery_id: int) -> tuple:
        received_at = make_timestamp()
        delay = rng.choice([None, -30, 0, 0, 1, 30, 30, 45, 60, 61, 3000])
        return (
            delivery_id,
            *make_withdrawal(),
            None if delay is None else received_at - timedelta(minutes=delay),
            received_at,
        )

    def add_duplicates(rows: list) -> list:
        return rows + rng.sample(rows, len(rows) // 20)

    changes = [(change_id, *make_slot(), make_timestamp()) for change_id in range(120)]
    changes += [
        (change_id, HOT_ACCOUNT_ID, 3, *make_slot()[2:], make_timestamp())
        for change_id in range(120, 340)
    ]
    return build_dataset(
        data_dir,
        # With doubles, rounding error leaves account 77 just short of covering its second withdrawal.
        balances=add_duplicates([make_slot() for _ in range(330)])
        + [(HOT_ACCOUNT_ID, 3, 7.0, None), (77, 1, 0.3, None)],
        withdrawals=add_duplicates([make_withdrawal() for _ in range(1000)])
        + [(77, 1, 0.1), (77, 2, 0.2)],
        withdrawal_feed=[make_request(delivery_id) for delivery_id in range(800)],
        balance_feed=[
            (delivery_id, *make_slot(12), make_timestamp())
            for delivery_id in range(250)
        ],
        balance_changes=add_duplicates(changes),
        balance_lines=_generate_dirty_lines(rng, schemas.BALANCES, make_slot),
        withdrawal_lines=_generate_dirty_lines(
            rng, schemas.WITHDRAWALS, make_withdrawal
        ),
    )


def _generate_dirty_lines(
    rng: random.Random, table: schemas.Table, make_row: Callable[[], tuple]
) -> list[tuple]:
    # Synthetic CSV values, deliberately corrupted for the tests.
    invalid_values = [
        "",
        "  ",
        "n/a",
        "NaN",
        "Infinity",
        "$12.5",
        "1,12.5",
        "3.5",
        "1_0",
        "0x10",
        "5d",
        "٣",
    ]
    invalid_values += [
        "\t7",
        "1e400",
        ".",
        "9223372036854775808",
        "1000000000000.0000000001",
        "1e",
        "--1",
    ]
    parseable_values = [
        " 7 ",
        "007",
        "+7",
        "12.5E0",
        "5.",
        ".5",
        "1e-400",
        "0e99",
        "3000000000",
        "1.00499999999999999999",
    ]
    columns = list(table.columns)
    headers = {
        "plain.csv": columns,
        "in/ä b+c%.csv": columns[::-1],
        "in/memo.csv": [columns[0], "memo", *columns[1:]],
        "in/Twice.csv": [*columns, columns[2], " padded", ""],
        "misnamed.csv": [
            name.upper() if name == table.amount else name for name in columns
        ],
        "short.csv": columns[:3],
    }

    def format_field(text: str, quote_all: bool) -> str:
        return (
            '"' + text.replace('"', '""') + '"'
            if quote_all or set(text) & set(',"')
            else text
        )

    lines = [("blank.csv", 1, "  \r"), ("header.csv", 1, ",".join(columns))]
    for file_index, (file_name, header) in enumerate(headers.items()):
        quote_all, line_ending = file_index % 3 == 1, "\r" * (file_index % 2)
        records = [[""], header] if file_index == 2 else [header]
        for _ in range(70):
            values = {
                "memo": rng.choice(['a, "b"', "残高", "y," * 9000]),
                **dict(zip(columns, make_row())),
            }
            record = [
                "" if values.get(name) is None else str(values[name]) for name in header
            ]
            if rng.random() < 0.3:
                record[rng.randrange(len(record))] = rng.choice(
                    invalid_values + parseable_values
                )
            malformed_records = [
                record[:-1],
                [*record, "extra"],
                header,
                [";".join(record[:2])],
            ]
            records.append(rng.choice([record] * 20 + malformed_records))
        texts = [
            ",".join(format_field(text, quote_all) for text in record) + line_ending
            for record in records
        ] + [" " + line_ending]
        lines += [(file_name, line_no, text) for line_no, text in enumerate(texts, 1)]
    rng.shuffle(lines)
    return lines


def write_files(output_dir: Path, lines: list[dict]) -> str:
    """Reconstruct the source files from archived lines, without a trailing newline."""
    for name in {line["file_name"] for line in lines}:
        file_lines = sorted(
            (line["line_no"], line["line"])
            for line in lines
            if line["file_name"] == name
        )
        (output_dir / name).parent.mkdir(parents=True, exist_ok=True)
        (output_dir / name).write_bytes(
            "\n".join(text for _, text in file_lines).encode()
        )
    return str(output_dir)
