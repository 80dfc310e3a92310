"""Test CSV ingestion from archived lines and files on disk against Python's built-in CSV reader."""

from collections import defaultdict
from pathlib import Path

import pytest

from slotdraw import InvalidInput, OutputFolder
from slotdraw.plans import csv_intake
from slotdraw.plans.reports import csv_withdrawal_report, settle_csv_files
from slotdraw.schemas import BALANCES, WITHDRAWALS
from slotdraw.sources.csv_files import read_lines
from tests import by_hand
from tests.datasets import write_files
from tests.support import assert_same_rows, parametrize_datasets, settings

SOURCES = {"balance_lines": BALANCES, "withdrawal_lines": WITHDRAWALS}
on_all_datasets = parametrize_datasets("shared", "odd", "empty")


def records(data, source):
    return by_hand.parse_csv_records(
        data.rows(source), SOURCES[source].order, SOURCES[source].amount
    )


def expected_report(data):
    return by_hand.build_report(
        by_hand.settle(*by_hand.parse_csv_inputs(*map(data.rows, SOURCES)))
    )


@on_all_datasets
def test_loads_balance_files_and_quarantines_invalid_records(spark, data, tmp_path):
    parsed_records = records(data, "balance_lines")
    expected = [
        (
            r["file_name"],
            r["line_no"],
            r["account_id"],
            r["balance_order"],
            balance,
            r["status"],
            balance,
        )
        for r in parsed_records
        if not r["problem"]
        for balance in [float(r["available_balance"])]
    ]
    assert_same_rows(
        csv_intake.load_balance_files(spark, data.folder, tmp_path), expected
    )
    assert OutputFolder(spark, tmp_path).latest("quarantine").count() == len(
        parsed_records
    ) - len(expected)


@on_all_datasets
def test_loads_withdrawal_files(spark, data):
    expected = [
        (
            r["file_name"],
            r["line_no"],
            r["account_id"],
            r["withdraw_order"],
            float(r["withdraw_amount"]),
        )
        for r in records(data, "withdrawal_lines")
        if not r["problem"]
    ]
    assert_same_rows(csv_intake.load_withdrawal_files(spark, data.folder), expected)


@on_all_datasets
def test_rejected_records_include_field_and_reason(spark, data):
    expected = [
        (source, r["file_name"], r["line_no"], *r["problem"], r["line"])
        for source in SOURCES
        for r in records(data, source)
        if r["problem"]
    ]
    assert_same_rows(csv_intake.rejected_csv_records(spark, data.folder), expected)


@on_all_datasets
def test_accepts_file_only_if_header_and_all_records_are_valid(spark, data):
    expected = []
    for source, table in SOURCES.items():
        invalid_by_file = defaultdict(list)
        for record in records(data, source):
            invalid_by_file[record["file_name"]] += (
                [record["line_no"]] if record["problem"] else []
            )
        for name, lines in by_hand.parse_csv_files(data.rows(source)).items():
            header_ok = bool(lines) and set(table.columns) <= set(lines[0]["fields"])
            invalid_lines = invalid_by_file[name]
            validation = (
                len(invalid_lines),
                min(invalid_lines, default=None),
                header_ok,
                header_ok and not invalid_lines,
            )
            expected.append((source, name, len(lines[1:]), *validation))
    assert_same_rows(csv_intake.validate_input_files(spark, data.folder), expected)


def narrowest_type(values):
    for type_name, bits in (("int", 31), ("bigint", 63)):
        if values and all(
            by_hand.INTEGER_PATTERN.fullmatch(value)
            and -(2**bits) <= int(value) < 2**bits
            for value in values
        ):
            return type_name
    all_numeric = all(
        by_hand.NUMBER_PATTERN.fullmatch(value)
        or value in ("NaN", "Infinity", "-Infinity")
        for value in values
    )
    return "double" if values and all_numeric else "string"


@on_all_datasets
def test_column_types_are_inferred_from_all_values(spark, data):
    expected = []
    for source in SOURCES:
        for header, *lines in filter(
            None, by_hand.parse_csv_files(data.rows(source)).values()
        ):
            rows = [line["fields"] for line in lines if line["text"] != header["text"]]
            for index, name in enumerate(header["fields"]):
                values = [
                    row[index].strip(" ")
                    for row in rows
                    if index < len(row) and row[index].strip(" ")
                ]
                expected.append(
                    (
                        source,
                        header["file_name"],
                        index + 1,
                        name,
                        narrowest_type(values),
                        len(values),
                    )
                )
    assert_same_rows(csv_intake.inferred_csv_types(spark, data.folder), expected)


@on_all_datasets
def test_report_from_archived_lines(spark, data):
    assert_same_rows(csv_withdrawal_report(spark, data.folder), expected_report(data))


def test_ordered_report_assigns_sequential_row_numbers(spark, odd):
    expected = [(row_no, *row) for row_no, row in enumerate(expected_report(odd), 1)]
    assert_same_rows(csv_withdrawal_report(spark, odd.folder, ordered=True), expected)


def test_report_from_files_on_disk(spark, odd, tmp_path, capsys):
    input_dirs = [
        write_files(tmp_path / source, odd.rows(source)) for source in SOURCES
    ]
    assert_same_rows(
        settle_csv_files(spark, *input_dirs, tmp_path / "out"), expected_report(odd)
    )
    stdout = capsys.readouterr().out
    assert "only showing top 20 rows" in stdout and "..." not in stdout
    quarantine = OutputFolder(spark, tmp_path / "out").latest("quarantine")
    assert_same_rows(quarantine, csv_intake.rejected_csv_records(spark, odd.folder))
    assert_same_rows(quarantine, csv_intake.rejected_csv_records(spark, tmp_path))


def test_preserves_line_numbers_when_file_spans_partitions(spark, odd, tmp_path):
    lines = odd.rows("withdrawal_lines")
    with settings(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": 30_000,
            "spark.sql.files.openCostInBytes": 0,
        },
    ):
        assert_same_rows(read_lines(spark, write_files(tmp_path / "a b", lines)), lines)


@pytest.mark.parametrize(
    "job",
    [
        csv_intake.load_balance_files,
        csv_intake.load_withdrawal_files,
        csv_withdrawal_report,
    ],
)
def test_strict_mode_raises_before_writing(spark, odd, tmp_path, job):
    with pytest.raises(InvalidInput):
        job(spark, odd.folder, tmp_path, strict=True)
    assert not list(Path(tmp_path).iterdir())
