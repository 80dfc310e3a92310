"""Readers for typed input tables. Each ``<data_dir>/<name>.parquet`` is a Parquet file or a folder of them."""

from __future__ import annotations

from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from slotdraw.schemas import BALANCES, WITHDRAWALS, InvalidInput, Table
from slotdraw.sources.outputs import BATCH_RUN_LABEL, OutputFolder
from slotdraw.sources.scratch import resolve_hadoop_path

# Allowlist of file source options for streaming jobs. Spark would silently ignore a misspelt option.
FILE_STREAM_OPTIONS = {
    "maxFilesPerTrigger",
    "maxBytesPerTrigger",
    "latestFirst",
    "maxFileAge",
    "pathGlobFilter",
}


def table_location(data_dir: str, table: Table) -> str:
    return f"{str(data_dir).rstrip('/')}/{table.name}.parquet"


def read_table(spark: SparkSession, data_dir: str, table: Table) -> DataFrame:
    """Read a table from ``data_dir``. If its path is missing, fall back to its latest batch commit in that folder."""
    location = table_location(data_dir, table)
    filesystem, path = resolve_hadoop_path(spark, location)
    if not filesystem.exists(path):
        location = (
            OutputFolder(spark, data_dir).latest_location(table.name, BATCH_RUN_LABEL)
            or location
        )
    return table.conform(spark.read.parquet(location))


def would_replace_input(
    spark: SparkSession, data_dir: str, table: Table, output_dir: str | None
) -> bool:
    """Return whether committing ``table`` to ``output_dir`` would supersede the input that ``read_table`` reads."""
    if output_dir is None:
        return False
    filesystem, path = resolve_hadoop_path(spark, table_location(data_dir, table))
    output_filesystem, output_path = resolve_hadoop_path(spark, str(output_dir))
    if filesystem.exists(path) or not output_filesystem.exists(output_path):
        return False
    return filesystem.resolvePath(path.getParent()).equals(
        output_filesystem.resolvePath(output_path)
    )


def stream_files(
    spark: SparkSession, reader: DataStreamReader, location: str, **options
) -> DataFrame:
    """Stream the files at ``location``. Spark only monitors folders and globs, so a file path is turned into a glob."""
    if unknown := options.keys() - FILE_STREAM_OPTIONS:
        raise TypeError(
            f"Unknown options {sorted(unknown)}; a stream of files takes {sorted(FILE_STREAM_OPTIONS)}."
        )
    filesystem, path = resolve_hadoop_path(spark, location)
    if filesystem.isFile(path):
        folder, separator, file_name = location.rpartition("/")
        location = f"{folder}{separator}{{{file_name}}}"
    return reader.options(**options).load(location)


def stream_table(
    spark: SparkSession, data_dir: str, table: Table, **options
) -> DataFrame:
    """Stream a table's files. ``options``, such as ``maxBytesPerTrigger``, are passed to Spark's file source."""
    reader = spark.readStream.format("parquet").schema(table.ddl)
    return stream_files(spark, reader, table_location(data_dir, table), **options)


class RecordType:
    """Builds Arrow tables and record batches for a Spark schema. Also usable on executors."""

    def __init__(self, schema: StructType | str):
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self.arrow_schema = to_arrow_schema(self.schema)

    def table(self, records: Iterable[dict | tuple]) -> pa.Table:
        columns = pa.array(list(records), pa.struct(self.arrow_schema)).flatten()
        return pa.Table.from_arrays(columns, schema=self.arrow_schema)

    def batch(self, *columns) -> pa.RecordBatch:
        """Build a record batch from one list, NumPy array or Arrow array per column."""
        typed_columns = zip(columns, self.arrow_schema.types, strict=True)
        arrays = [
            data.cast(dtype) if isinstance(data, pa.Array) else pa.array(data, dtype)
            for data, dtype in typed_columns
        ]
        return pa.record_batch(arrays, schema=self.arrow_schema)


def create_local_df(
    spark: SparkSession, records: Iterable[dict | tuple], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame as a local relation, which Spark reads without starting a Python task."""
    record_type = RecordType(schema)
    return spark.createDataFrame(record_type.table(records), record_type.schema)


def create_empty_df(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as empty."""
    return create_local_df(spark, [], schema).limit(0)


def _from_rows(
    spark: SparkSession, rows: Iterable[tuple], table: Table, strict: bool
) -> DataFrame:
    rows = list(rows)
    if strict and (
        row_with_null := next((row for row in rows if None in tuple(row)), None)
    ):
        raise InvalidInput(f"{table.name}: the row {row_with_null} has a null.")
    return spark.createDataFrame(rows, table.ddl)


def slots_from_rows(
    spark: SparkSession, rows: Iterable[tuple], *, strict: bool = False
) -> DataFrame:
    """A slot table from ``(account_id, balance_order, available_balance, status)`` tuples.

    With ``strict`` any null raises ``InvalidInput``, and each slot's value is recorded as its ``initial_balance``.
    """
    slots = _from_rows(spark, rows, BALANCES, strict)
    return (
        slots.withColumn("initial_balance", slots.available_balance)
        if strict
        else slots
    )


def withdrawals_from_rows(
    spark: SparkSession, rows: Iterable[tuple], *, strict: bool = False
) -> DataFrame:
    """A withdrawal table from ``(account_id, withdraw_order, withdraw_amount)`` tuples; ``strict`` refuses nulls."""
    return _from_rows(spark, rows, WITHDRAWALS, strict)
