"""Job output storage: a folder of numbered commits, each containing the Parquet tables of one run or micro-batch.

    <output_dir>/commits/00000001-run/report/part-*.parquet
    <output_dir>/commits/00000001-run/quarantine/part-*.parquet

A commit is written under ``staging/`` and renamed into place, so its tables become visible atomically.
Commits are append-only: a rerun adds a commit whose tables supersede the earlier ones for readers.
Only one job may write to a folder at a time.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator
from concurrent.futures import Executor, Future, ThreadPoolExecutor
from contextlib import contextmanager
from itertools import takewhile

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from slotdraw.sources.scratch import resolve_hadoop_path, create_scratch_folder

# Commit label for batch jobs. Streaming jobs label their commits by micro-batch.
BATCH_RUN_LABEL = "run"

_COMMIT_NAME_PATTERN = re.compile(r"(?P<number>\d{8})-(?P<label>.+)")
_MAX_CONCURRENT_TABLES = 4


def _parse_commit_label(commit: str) -> str:
    return _COMMIT_NAME_PATTERN.fullmatch(commit)["label"]


class Commit:
    """An in-progress commit."""

    def __init__(self, folder: str, number: int, writer_pool: Executor):
        self.folder = folder
        self.number = number
        self._writers = writer_pool
        self.schemas: dict[str, StructType] = {}
        self._writes: list[Future] = []

    def write(self, name: str, df: DataFrame, partition_by: str | None = None) -> None:
        """Write a table asynchronously. The commit waits for the write to finish."""
        self.schemas[name] = df.schema
        write_parquet = inheritable_thread_target(df.sparkSession)(df.write.parquet)
        self._writes.append(
            self._writers.submit(
                write_parquet, f"{self.folder}/{name}", partitionBy=partition_by
            )
        )

    def wait(self) -> None:
        """Wait for all table writes, re-raising the first failure."""
        for future in self._writes:
            future.result()


class OutputFolder:
    """A job's output folder. Defaults to a scratch folder that is deleted when the application exits."""

    def __init__(self, spark: SparkSession, location: str | None = None):
        self.spark = spark
        self.location = (
            create_scratch_folder(spark)
            if location is None
            else str(location).rstrip("/")
        )
        self._filesystem, commits_path = resolve_hadoop_path(
            spark, f"{self.location}/commits"
        )
        entries = (
            self._filesystem.listStatus(commits_path)
            if self._filesystem.exists(commits_path)
            else []
        )
        self.commits = sorted(
            filter(
                _COMMIT_NAME_PATTERN.fullmatch,
                (entry.getPath().getName() for entry in entries),
            )
        )
        self._schemas: dict[str, StructType] = {}

    def _path(self, location: str):
        return resolve_hadoop_path(self.spark, location)[1]

    def _table_location(self, commit: str, name: str) -> str:
        return f"{self.location}/commits/{commit}/{name}"

    def is_done(self, label: str) -> bool:
        """Return whether a commit with this label exists."""
        return any(
            _parse_commit_label(commit) == label for commit in reversed(self.commits)
        )

    @contextmanager
    def commit(self, label: str = BATCH_RUN_LABEL) -> Iterator[Commit]:
        """Stage the next commit and publish it on exit. If the block raises, nothing is published."""
        number = (
            int(_COMMIT_NAME_PATTERN.fullmatch(self.commits[-1])["number"]) + 1
            if self.commits
            else 1
        )
        name = f"{number:08d}-{label}"
        staging_folder = f"{self.location}/staging/{uuid.uuid4().hex}"
        source = self._path(staging_folder)
        target = self._path(f"{self.location}/commits/{name}")
        self._filesystem.mkdirs(source)
        with ThreadPoolExecutor(_MAX_CONCURRENT_TABLES) as writer_pool:
            staged = Commit(staging_folder, number, writer_pool)
            yield staged
            staged.wait()
        self._filesystem.mkdirs(target.getParent())
        if self._filesystem.exists(target) or not self._filesystem.rename(
            source, target
        ):
            raise OSError(
                f"Could not add the commit {name} to {self.location}. Is another job writing there?"
            )
        self.commits.append(name)
        self._schemas |= staged.schemas

    def publish(self, name: str, df: DataFrame, **side_tables: DataFrame) -> DataFrame:
        """Commit ``df`` as the table ``name``, together with any side tables, and read it back."""
        with self.commit() as commit:
            for table_name, table_df in {name: df, **side_tables}.items():
                commit.write(table_name, table_df)
        return self.latest(name)

    def holds(self, commit: str, name: str) -> bool:
        return self._filesystem.exists(self._path(self._table_location(commit, name)))

    def latest_location(self, name: str, label: str | None = None) -> str | None:
        """Return the latest committed location of table ``name``, optionally filtering commits by ``label``."""
        commits = (
            commit
            for commit in reversed(self.commits)
            if label in (None, _parse_commit_label(commit))
        )
        matching_commits = (commit for commit in commits if self.holds(commit, name))
        return next(
            (self._table_location(commit, name) for commit in matching_commits), None
        )

    def locations_since(self, name: str, marker_table: str) -> list[str]:
        """Return the locations of table ``name`` in commits after the last one that wrote ``marker_table``."""
        newer_commits = takewhile(
            lambda commit: not self.holds(commit, marker_table), reversed(self.commits)
        )
        return [
            self._table_location(commit, name)
            for commit in newer_commits
            if self.holds(commit, name)
        ]

    def partitions(self, commit: str, name: str) -> dict[str, str]:
        """Map each partition value of table ``name`` in ``commit`` to its location."""
        entries = (
            self._filesystem.globStatus(
                self._path(f"{self._table_location(commit, name)}/*=*")
            )
            or []
        )
        return {
            location.rpartition("=")[2]: location
            for location in (entry.getPath().toString() for entry in entries)
        }

    def _read(self, name: str, location: str, **options) -> DataFrame:
        reader = self.spark.read.options(**options)
        return (
            reader.schema(self._schemas[name]) if name in self._schemas else reader
        ).parquet(location)

    def latest(self, name: str) -> DataFrame:
        """Read the latest committed snapshot of a table."""
        location = self.latest_location(name)
        if location is None:
            raise FileNotFoundError(f"No commit in {self.location} holds {name}.")
        return self._read(name, location)

    def appended(self, name: str) -> DataFrame:
        """Read an append-only table across all commits."""
        return self._read(
            name, self._table_location("*", name), recursiveFileLookup=True
        )
