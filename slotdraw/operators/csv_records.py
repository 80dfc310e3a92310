"""Parse CSV lines into typed records, using each file's own header."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slotdraw.functions import csv_fields
from slotdraw.functions.csv_fields import DECIMAL_PATTERN, INTEGER_PATTERN
from slotdraw.functions.status import NO_STATUS, is_open
from slotdraw.operators.joins import lookup_join
from slotdraw.schemas import BALANCES, Table
from slotdraw.sources.scratch import materialize

# Candidate column types from narrowest to widest, and the index of the narrowest type that fits ``value``.
_INFERRED_TYPES = "array('int', 'bigint', 'double', 'string')"
_NARROWEST_TYPE = f"""
    CASE
        WHEN value RLIKE {INTEGER_PATTERN}
            THEN coalesce(int(try_cast(value AS bigint) NOT BETWEEN {-(2**31)} AND {2**31 - 1}), 2)
        WHEN value RLIKE {DECIMAL_PATTERN} OR value IN ('NaN', 'Infinity', '-Infinity') THEN 2
        ELSE 3
    END
"""


def extract_headers(lines: DataFrame) -> DataFrame:
    """Return one header row per file, with nulls for blank files. Each task shuffles only one line per file."""
    non_blank_no = F.when(csv_fields.is_non_blank("line"), F.col("line_no"))
    headers = lines.groupBy("file_name").agg(
        F.min(non_blank_no).alias("header_no"),
        F.min_by("line", non_blank_no).alias("header"),
    )
    headers = headers.withColumn("header", csv_fields.strip_line_ending("header"))
    return headers.withColumn("names", csv_fields.parse_header("header"))


class CsvFiles:
    """Parser for the files in ``lines`` (``file_name``, ``line_no``, ``line``) as ``BALANCES`` or ``WITHDRAWALS``.

    A file's first non-blank line is its header and the remaining non-blank lines are records. Columns are
    matched by exact header name; extra fields are ignored and missing fields are treated as empty.
    """

    def __init__(self, lines: DataFrame, table: Table):
        self.table, self._lines = table, lines

    @cached_property
    def headers(self) -> DataFrame:
        """One header row per file, materialized so Spark knows its size and can join without shuffling the lines."""
        return materialize(extract_headers(self._lines))

    def _split(self, *header_exprs: str) -> DataFrame:
        """Return each record with its ``text``, its raw ``fields`` and ``header_exprs`` evaluated on its header."""
        headers = self.headers.selectExpr("file_name", "header_no", *header_exprs)
        lines = self._lines.filter(csv_fields.is_non_blank("line"))
        return (
            lookup_join(lines, headers, ["file_name"])
            .filter("line_no > header_no")
            .withColumn("text", csv_fields.strip_line_ending("line"))
            .withColumn("fields", csv_fields.split_fields("text"))
        )

    def records(self) -> DataFrame:
        """Return one row per record with its file name, line number, typed columns and amount in ``cents``.

        ``bad_field`` (the first of account, order and amount to fail validation), ``reason`` and ``line``
        are set only for invalid records.
        """
        table, amount = self.table, self.table.amount
        required_fields = {
            "account": "account_id",
            "order": table.order,
            "amount": amount,
        }
        typed_columns = {
            name: csv_fields.parse_integer(f"{name}_text") for name in table.key
        }
        typed_columns[amount] = csv_fields.parse_number(f"{amount}_text")
        if "status" in table.columns:
            typed_columns["status"] = F.expr(f"IF(status = '', '{NO_STATUS}', status)")

        def build_reason_expr(name: str) -> str:
            return f"""CASE
                WHEN {name}_at = 0 THEN 'missing_column'
                WHEN {name}_text = '' THEN 'empty'
                WHEN {name}_text RLIKE {DECIMAL_PATTERN if name == amount else INTEGER_PATTERN} THEN 'out_of_range'
                ELSE 'malformed'
            END"""

        def build_first_failure_expr(values: list[str]) -> str:
            cases = (
                f"WHEN {name} IS NULL THEN {value}"
                for name, value in zip(required_fields.values(), values)
            )
            return f"CASE {' '.join(cases)} END"

        parsed = (
            self._split(
                *(
                    f"int(array_position(names, '{name}')) AS {name}_at"
                    for name in table.columns
                )
            )
            .selectExpr(
                "*",
                *(
                    f"coalesce(get(fields, {name}_at - 1), '') AS {name}"
                    for name in table.columns
                ),
            )
            .withColumns({name: csv_fields.unquote(name) for name in table.columns})
            .selectExpr(
                "*",
                *(f"trim({name}) AS {name}_text" for name in required_fields.values()),
            )
            .withColumns(typed_columns)
            .withColumn(
                amount, csv_fields.null_if_out_of_range(f"{amount}_text", amount)
            )
            .withColumn("cents", csv_fields.parse_cents(f"{amount}_text", amount))
        )
        return parsed.selectExpr(
            "file_name",
            "line_no",
            *table.columns,
            "cents",
            build_first_failure_expr([f"'{label}'" for label in required_fields])
            + " AS bad_field",
            build_first_failure_expr(
                [build_reason_expr(name) for name in required_fields.values()]
            )
            + " AS reason",
            build_first_failure_expr(["line"] * len(required_fields)) + " AS line",
        ).transform(_with_pushdown_barrier)

    def verdicts(self) -> DataFrame:
        """Return one result per file: ``accepted`` if its header has every column and all its records are valid."""
        by_file = self.records().groupBy("file_name")
        counts = by_file.agg(
            F.expr("count(*) AS records"),
            F.expr("count(bad_field) AS invalid_records"),
            F.expr("min(IF(bad_field IS NULL, NULL, line_no)) AS first_invalid_line"),
        )
        has_all_columns = " AND ".join(
            f"array_contains(names, '{name}')" for name in self.table.columns
        )
        return (
            self.headers.join(counts, "file_name", "left")
            .fillna(0, ["records", "invalid_records"])
            .selectExpr(*counts.columns, f"({has_all_columns}) IS TRUE AS header_ok")
            .selectExpr("*", "header_ok AND invalid_records = 0 AS accepted")
        )

    def column_types(self) -> DataFrame:
        """Infer the narrowest type that fits all non-empty values, returning one row per file and header field."""
        column_stats = (
            self._split("header")
            .filter("text != header")
            .selectExpr("file_name", "posexplode(fields) AS (index, field)")
            .withColumn("value", F.trim(csv_fields.unquote("field")))
            .filter("value != ''")
            .groupBy("file_name", "index")
            .agg(
                F.expr(f"max({_NARROWEST_TYPE}) AS width"), F.expr("count(*) AS filled")
            )
        )
        columns = self.headers.selectExpr(
            "file_name", "posexplode(names) AS (index, column_name)"
        )
        return columns.join(column_stats, ["file_name", "index"], "left").selectExpr(
            "file_name",
            "index + 1 AS position",
            "column_name",
            f"coalesce(get({_INFERRED_TYPES}, width), 'string') AS inferred_type",
            "coalesce(filled, 0) AS filled",
        )


def _with_pushdown_barrier(parsed: DataFrame) -> DataFrame:
    """Block predicate pushdown through the parsing step, which would make Spark parse each line many times."""
    return parsed.selectExpr("inline_outer(array(struct(*)))")


def get_rejected_records(records: DataFrame) -> DataFrame:
    return records.filter("bad_field IS NOT NULL").select(
        "file_name", "line_no", "bad_field", "reason", "line"
    )


def to_settlement_input(records: DataFrame, table: Table) -> DataFrame:
    """Convert valid records to the ``Settlement`` input schema, keeping ``file_name``."""
    valid_records = records.filter("bad_field IS NULL")
    if table is BALANCES:
        slots = valid_records.withColumn("open", is_open("status"))
        return slots.selectExpr("file_name", *table.key, "cents AS balance", "open")
    return valid_records.selectExpr("file_name", *table.key, "cents AS amount")
