"""Read CSV files as a table of raw lines: ``file_name``, ``line_no`` and ``line``.

Spark's CSV reader applies one header to all files and cannot trace a record to its source line. Column order
varies by sender, so files are read as text, using normal input splits, and parsed afterwards.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slotdraw.operators.ordering import with_local_row_ids, with_row_number_across_parts
from slotdraw.schemas import Table
from slotdraw.sources.scratch import resolve_hadoop_path, materialize
from slotdraw.sources.tables import read_table, stream_table, stream_files


def _with_file_metadata(
    spark: SparkSession, text_df: DataFrame, location: str
) -> DataFrame:
    """Add each line's file name (relative to ``location`` where possible) and input split offset."""
    filesystem, path = resolve_hadoop_path(spark, location)
    path = filesystem.makeQualified(path)
    base_folder = (
        path if filesystem.isDirectory(path) else path.getParent()
    ).toString().rstrip("/") + "/"
    full_path = F.url_decode(F.replace("_metadata.file_path", F.lit("+"), F.lit("%2B")))
    file_name = F.when(
        full_path.startswith(base_folder),
        F.substr(full_path, F.lit(len(base_folder) + 1)),
    ).otherwise(full_path)
    return text_df.select(
        file_name.alias("file_name"),
        F.col("_metadata.file_block_start").alias("split_start"),
        F.col("value").alias("line"),
    )


def number_lines(lines: DataFrame) -> DataFrame:
    """Add per-file line numbers. Apply ``with_local_row_ids`` directly to the file scan and materialize it first."""
    numbered = with_row_number_across_parts(
        lines, ["file_name"], "split_start", "line_no"
    )
    return numbered.select("file_name", "line_no", "line")


def read_lines(spark: SparkSession, location: str) -> DataFrame:
    """Read numbered lines from one file, or from all files under a folder.

    The scan is materialized because a second scan may use different splits and return rows in a different order.
    """
    text_df = spark.read.text(str(location), lineSep="\n", recursiveFileLookup=True)
    return number_lines(
        materialize(
            with_local_row_ids(_with_file_metadata(spark, text_df, str(location)))
        )
    )


def stream_lines(spark: SparkSession, location: str, **options) -> DataFrame:
    """Stream unnumbered lines from files as they arrive under a folder. A file never spans micro-batches."""
    reader = spark.readStream.format("text").options(
        lineSep="\n", recursiveFileLookup=True
    )
    return _with_file_metadata(
        spark, stream_files(spark, reader, str(location), **options), str(location)
    )


def _find_csv_folder(spark: SparkSession, data_dir: str, table: Table) -> str | None:
    folder = f"{str(data_dir).rstrip('/')}/{table.name}"
    filesystem, path = resolve_hadoop_path(spark, folder)
    return folder if filesystem.isDirectory(path) else None


def read_input_lines(spark: SparkSession, data_dir: str, table: Table) -> DataFrame:
    """Read CSV lines from ``<data_dir>/<name>/``, or from the ``<name>.parquet`` archive if that folder is missing."""
    folder = _find_csv_folder(spark, data_dir, table)
    return read_lines(spark, folder) if folder else read_table(spark, data_dir, table)


def stream_input_lines(
    spark: SparkSession, data_dir: str, table: Table, **options
) -> DataFrame:
    """Streaming version of ``read_input_lines``."""
    folder = _find_csv_folder(spark, data_dir, table)
    return (
        stream_lines(spark, folder, **options)
        if folder
        else stream_table(spark, data_dir, table, **options)
    )
