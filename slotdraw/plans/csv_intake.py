"""Ingest senders' CSV files into typed tables and report validation errors."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from slotdraw.operators.csv_records import CsvFiles, get_rejected_records
from slotdraw.operators.validation import raise_if_invalid
from slotdraw.schemas import BALANCE_LINES, BALANCES, WITHDRAWAL_LINES, WITHDRAWALS
from slotdraw.sources.csv_files import read_input_lines
from slotdraw.sources.outputs import OutputFolder
from slotdraw.sources.scratch import materialize


def _load_balance_files(spark: SparkSession, data_dir: str) -> CsvFiles:
    return CsvFiles(read_input_lines(spark, data_dir, BALANCE_LINES), BALANCES)


def _load_withdrawal_files(spark: SparkSession, data_dir: str) -> CsvFiles:
    return CsvFiles(read_input_lines(spark, data_dir, WITHDRAWAL_LINES), WITHDRAWALS)


def _iter_input_files(spark: SparkSession, data_dir: str) -> Iterator[CsvFiles]:
    return (
        loader(spark, data_dir)
        for loader in (_load_balance_files, _load_withdrawal_files)
    )


def _union_with_source(balances: DataFrame, withdrawals: DataFrame) -> DataFrame:
    tagged_balances = balances.select(F.lit(BALANCE_LINES.name).alias("source"), "*")
    return tagged_balances.unionByName(
        withdrawals.withColumn("source", F.lit(WITHDRAWAL_LINES.name))
    )


def union_rejected_records(
    balance_records: DataFrame, withdrawal_records: DataFrame
) -> DataFrame:
    return _union_with_source(
        get_rejected_records(balance_records), get_rejected_records(withdrawal_records)
    )


def _ingest_csv_files(
    files: CsvFiles, output_dir: str | None, strict: bool, *derived_cols: Column
) -> DataFrame:
    records = materialize(files.records())
    if strict:
        raise_if_invalid(get_rejected_records(records))
    valid_df = records.filter("bad_field IS NULL").select(
        "file_name", "line_no", *files.table.columns, *derived_cols
    )
    return OutputFolder(records.sparkSession, output_dir).publish(
        files.table.name, valid_df, quarantine=get_rejected_records(records)
    )


def load_balance_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    strict: bool = False,
) -> DataFrame:
    """Load the slot files into the typed table ``balances``, adding each slot's ``initial_balance``.

    Invalid records are written to the ``quarantine`` table, or fail the job if ``strict`` is set.
    """
    initial_balance = F.col("available_balance").alias("initial_balance")
    return _ingest_csv_files(
        _load_balance_files(spark, data_dir), output_dir, strict, initial_balance
    )


def load_withdrawal_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    strict: bool = False,
) -> DataFrame:
    """Load the withdrawal files into the typed table ``withdrawals``.

    Invalid records are written to the ``quarantine`` table, or fail the job if ``strict`` is set.
    """
    return _ingest_csv_files(
        _load_withdrawal_files(spark, data_dir), output_dir, strict
    )


def validate_input_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each file as a whole, rejecting it if any record is invalid or any column is missing."""
    return _union_with_source(
        *(files.verdicts() for files in _iter_input_files(spark, data_dir))
    )


def rejected_csv_records(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write unparseable records to ``quarantine`` for correction, with the invalid field and the reason."""
    invalid_df = union_rejected_records(
        *(files.records() for files in _iter_input_files(spark, data_dir))
    )
    return OutputFolder(spark, output_dir).publish("quarantine", invalid_df)


def inferred_csv_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each file's column types from all its values to detect schema drift in senders' files."""
    return _union_with_source(
        *(files.column_types() for files in _iter_input_files(spark, data_dir))
    )
