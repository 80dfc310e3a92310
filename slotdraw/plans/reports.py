"""Jobs that build the settlement report from typed tables or CSV files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from slotdraw.operators.csv_records import CsvFiles, to_settlement_input
from slotdraw.operators.report import (
    Arithmetic,
    build_report,
    settlement_report,
    skipped_rows,
)
from slotdraw.operators.settlement import Settlement
from slotdraw.operators.validation import raise_if_invalid
from slotdraw.plans.csv_intake import union_rejected_records
from slotdraw.schemas import BALANCE_LINES, BALANCES, WITHDRAWAL_LINES, WITHDRAWALS
from slotdraw.sources.csv_files import read_input_lines, read_lines
from slotdraw.sources.outputs import OutputFolder
from slotdraw.sources.scratch import materialize
from slotdraw.sources.tables import read_table

PREVIEW_ROWS = 20


def _read_typed_inputs(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, BALANCES), read_table(
        spark, data_dir, WITHDRAWALS
    )


def withdrawal_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    strict: bool = False,
) -> DataFrame:
    """Settle all withdrawals and report every draw, failed withdrawal and unchanged slot.

    Rows that cannot be settled are written to the ``quarantine`` table; with ``strict`` they fail the job instead.
    If ``output_dir`` is set, the report is also written there as the ``report`` table.
    """
    inputs = _read_typed_inputs(spark, data_dir)
    report = settlement_report(*inputs, strict=strict)
    output = OutputFolder(spark, output_dir)
    if output_dir is not None:
        return output.publish("report", report, quarantine=skipped_rows(*inputs))
    output.publish("quarantine", skipped_rows(*inputs))
    return report


def withdrawal_report_ordered(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the ``report`` table in display order, numbered by ``row_no``.

    Reading the output files in filename order preserves the row order.
    """
    report = settlement_report(*_read_typed_inputs(spark, data_dir), ordered=True)
    return OutputFolder(spark, output_dir).publish("report", report)


def withdrawal_report_double(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the report with unrounded double-precision arithmetic to match legacy reports exactly."""
    return settlement_report(*_read_typed_inputs(spark, data_dir), arithmetic="double")


def settle_csv_lines(
    balance_lines: DataFrame,
    withdrawal_lines: DataFrame,
    output_dir: str | None = None,
    *,
    arithmetic: Arithmetic = "cents",
    ordered: bool = False,
    strict: bool = False,
) -> DataFrame:
    """Parse and settle CSV lines, write ``report`` and ``quarantine``, and print a preview of the report."""
    slots = materialize(CsvFiles(balance_lines, BALANCES).records())
    withdrawals = materialize(CsvFiles(withdrawal_lines, WITHDRAWALS).records())
    rejected_records = union_rejected_records(slots, withdrawals)
    if strict:
        raise_if_invalid(rejected_records)
    if arithmetic == "cents":
        inputs = to_settlement_input(slots, BALANCES), to_settlement_input(
            withdrawals, WITHDRAWALS
        )
        report = build_report(
            Settlement(*(df.drop("file_name") for df in inputs)), ordered=ordered
        )
    else:
        inputs = (df.filter("bad_field IS NULL") for df in (slots, withdrawals))
        report = settlement_report(*inputs, arithmetic=arithmetic, ordered=ordered)
    report = OutputFolder(slots.sparkSession, output_dir).publish(
        "report", report, quarantine=rejected_records
    )
    (report.orderBy("row_no") if ordered else report).show(PREVIEW_ROWS, truncate=False)
    return report


def settle_csv_files(
    spark: SparkSession,
    balance_location: str,
    withdrawal_location: str,
    output_dir: str | None = None,
    *,
    arithmetic: Arithmetic = "cents",
    ordered: bool = False,
    strict: bool = False,
) -> DataFrame:
    """Settle CSV files with headers, then write and preview the report. Each location can be a file or a directory."""
    lines = read_lines(spark, balance_location), read_lines(spark, withdrawal_location)
    return settle_csv_lines(
        *lines, output_dir, arithmetic=arithmetic, ordered=ordered, strict=strict
    )


def csv_withdrawal_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    arithmetic: Arithmetic = "cents",
    ordered: bool = False,
    strict: bool = False,
) -> DataFrame:
    """Parse and settle the delivered balance and withdrawal files, then write and preview the report."""
    lines = (
        read_input_lines(spark, data_dir, table)
        for table in (BALANCE_LINES, WITHDRAWAL_LINES)
    )
    return settle_csv_lines(
        *lines, output_dir, arithmetic=arithmetic, ordered=ordered, strict=strict
    )
