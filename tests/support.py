"""Shared test helpers for Spark sessions, datasets and row comparisons."""

from __future__ import annotations

import math
import os
from collections import Counter
from collections.abc import Iterable
from contextlib import contextmanager
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession

from slotdraw.operators.groups import MAX_GROUP_ROWS
from slotdraw.session import session_builder


def shared_data_dir(scale: str) -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


def parametrize_datasets(*datasets: str):
    """Run a test once for each named dataset fixture, passed as ``data``."""
    return pytest.mark.parametrize("data", datasets, indirect=True)


def start_session() -> SparkSession:
    """Start a small local session in a non-UTC time zone, to expose results that depend on the time zone."""
    spark = (
        session_builder("slotdraw-tests")
        .master("local[*]")
        .config("spark.driver.memory", "4g")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "Asia/Kathmandu")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel("ERROR")
    return spark


@contextmanager
def settings(spark: SparkSession, values: dict):
    original_values = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def hot_key_threshold(spark: SparkSession, max_rows: int):
    """Temporarily treat keys with more than ``max_rows`` rows as hot keys, too large for one task."""
    return settings(spark, {MAX_GROUP_ROWS: max_rows})


def _normalize_value(value):
    if isinstance(value, dict):
        value = list(value.values())
    if isinstance(value, (list, tuple)):
        return tuple(map(_normalize_value, value))
    return "NaN" if isinstance(value, float) and math.isnan(value) else value


def normalize_rows(rows: DataFrame | pa.Table | Iterable[tuple]) -> list[tuple]:
    if isinstance(rows, DataFrame):
        rows = rows.toArrow()
    return [
        _normalize_value(row)
        for row in (rows.to_pylist() if isinstance(rows, pa.Table) else rows)
    ]


def assert_same_rows(actual, expected) -> None:
    """Compare rows as multisets: order is ignored, duplicates are counted, and NaN equals NaN."""
    actual_counts = Counter(normalize_rows(actual))
    expected_counts = Counter(normalize_rows(expected))
    unexpected = list((actual_counts - expected_counts).items())
    missing = list((expected_counts - actual_counts).items())
    if unexpected or missing:
        raise AssertionError(
            f"{len(unexpected)} surplus rows {unexpected[:5]}; {len(missing)} missing rows {missing[:5]}"
        )


def assert_same_table(actual: DataFrame, expected: pa.Table) -> None:
    assert actual.columns == expected.column_names
    assert_same_rows(actual, expected)
