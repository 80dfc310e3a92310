"""Intermediate tables in the cluster's shared folder.

Materializing an intermediate result truncates its lineage, keeps its rows stable across reads and lets later
stages survive executor loss. Scratch folders are deleted no later than when their application exits.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache
from pathlib import Path

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

# Maximum row count for broadcasting a narrow lookup table.
BROADCAST_ROWS = 500_000

_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_temporary_folders: ContextVar[list[str] | None] = ContextVar(
    "temporary_folders", default=None
)


def resolve_hadoop_path(spark: SparkSession, location: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` for a location on any storage accessible to Spark."""
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


@cache
def _get_local_folder(spark: SparkSession) -> str:
    folder = Path(tempfile.mkdtemp(prefix="slotdraw-")).as_uri()
    filesystem, path = resolve_hadoop_path(spark, folder)
    filesystem.deleteOnExit(path)
    return folder


def get_shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint folder (``spark.checkpoint.dir``). Only local mode falls back to a temporary folder."""
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if folder is None and sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach."
        )
    return folder or _get_local_folder(spark)


def create_scratch_folder(spark: SparkSession) -> str:
    """Create an empty scratch folder, deleted when the application or the enclosing ``temporary_scratch`` exits."""
    folder = f"{get_shared_folder(spark).rstrip('/')}/slotdraw-{uuid.uuid4().hex}"
    filesystem, path = resolve_hadoop_path(spark, folder)
    filesystem.mkdirs(path)
    filesystem.deleteOnExit(path)
    if (tracked_folders := _temporary_folders.get()) is not None:
        tracked_folders.append(folder)
    return folder


@contextmanager
def temporary_scratch(spark: SparkSession) -> Iterator[None]:
    """On exit, delete scratch folders created in this context so they do not accumulate in long-running jobs."""
    tracked_folders: list[str] = []
    token = _temporary_folders.set(tracked_folders)
    try:
        yield
    finally:
        _temporary_folders.reset(token)
        for folder in tracked_folders:
            filesystem, path = resolve_hadoop_path(spark, folder)
            filesystem.delete(path, True)
            filesystem.cancelDeleteOnExit(path)


@contextmanager
def keeping_only_result(spark: SparkSession) -> Iterator[str]:
    """Like ``temporary_scratch``, but yield a scratch location for the result, which is retained on exit."""
    location = f"{create_scratch_folder(spark)}/rows"
    with temporary_scratch(spark):
        yield location


@contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """In this context, clean up shuffle files when each query ends instead of waiting for garbage collection."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_KEY)
    spark.conf.set(_SHUFFLE_CLEANUP_KEY, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_KEY, previous_value)


def materialize(df: DataFrame, location: str | None = None) -> DataFrame:
    """Write ``df`` to Parquet and read it back. ``location`` must not exist yet and defaults to a scratch location."""
    spark = df.sparkSession
    location = location or f"{create_scratch_folder(spark)}/rows"
    df.write.parquet(location, compression="zstd")
    return spark.read.schema(df.schema).parquet(location)


def materialize_with_metrics(
    df: DataFrame, location: str | None = None, **aggregates: Column
) -> tuple[DataFrame, dict]:
    """Like ``materialize``, but also return metrics observed on write: ``rows`` (the count) and ``aggregates``."""
    observation = Observation()
    metric_cols = [aggregate.alias(name) for name, aggregate in aggregates.items()]
    materialized = materialize(
        df.observe(observation, F.count("*").alias("rows"), *metric_cols), location
    )
    return materialized, observation.get


class ScratchLog:
    """An append-only scratch table. Loops add one part per iteration to keep the query plan from growing."""

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._folder = create_scratch_folder(spark)
        self._schema = None

    def _next_part(self, df: DataFrame) -> str:
        self._schema = df.schema
        return f"{self._folder}/{uuid.uuid4().hex}"

    def add(self, df: DataFrame) -> DataFrame:
        return materialize(df, self._next_part(df))

    def add_measured(
        self, df: DataFrame, **aggregates: Column
    ) -> tuple[DataFrame, dict]:
        return materialize_with_metrics(df, self._next_part(df), **aggregates)

    def read(self) -> DataFrame:
        """Read all parts as one DataFrame. At least one part must have been added."""
        return self._spark.read.schema(self._schema).parquet(
            self._folder, recursiveFileLookup=True
        )


def broadcast_if_small(df: DataFrame, row_count: int) -> DataFrame:
    return F.broadcast(df) if row_count <= BROADCAST_ROWS else df


def materialize_for_lookup(df: DataFrame) -> DataFrame:
    """Materialize a narrow table and add a broadcast hint if it has at most ``BROADCAST_ROWS`` rows."""
    materialized, metrics = materialize_with_metrics(df)
    return broadcast_if_small(materialized, metrics["rows"])
