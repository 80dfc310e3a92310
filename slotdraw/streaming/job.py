"""Base classes for streaming jobs that apply each micro-batch to an output folder exactly once."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable, Iterator

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from slotdraw.session import state_on_disk
from slotdraw.sources.outputs import Commit, OutputFolder
from slotdraw.sources.scratch import create_scratch_folder, temporary_scratch
from slotdraw.sources.tables import create_empty_df
from slotdraw.streaming.state import get_initial_commit_label


class StreamJob(ABC):
    """Processes each micro-batch of ``stream``, committing results and state atomically.

    Replays after a restart are idempotent: a committed micro-batch is skipped, and an uncommitted one is
    reapplied to the same state. To resume a job, create a new instance with the same ``output_dir``.
    """

    def __init__(self, stream: DataFrame, output_dir: str | None):
        self.spark = stream.sparkSession
        self.stream = stream
        self.output = OutputFolder(self.spark, output_dir)

    def start(self, **trigger) -> StreamingQuery:
        """Start the query with a trigger such as ``processingTime="5 minutes"``."""
        return self._query(self._on_batch, **trigger)

    def catch_up(self) -> None:
        """Process all available input, then stop without marking the input as ended."""
        self._query(self._on_batch, availableNow=True).awaitTermination()

    def finish(self) -> DataFrame:
        """Process all input, mark it as ended to flush any buffered rows, and return the result."""
        self.catch_up()
        return self.result()

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's main table as of the latest commit."""

    def _query(
        self, on_batch: Callable[[DataFrame, int], None], **trigger
    ) -> StreamingQuery:
        if not self.output.commits:
            with temporary_scratch(self.spark), self.output.commit(
                get_initial_commit_label(self.output)
            ) as commit:
                self._open(commit)
        writer = self.stream.writeStream.outputMode("update").foreachBatch(on_batch)
        writer = writer.option(
            "checkpointLocation", f"{self.output.location}/checkpoint"
        )
        with state_on_disk(self.spark):
            return (writer.trigger(**trigger) if trigger else writer).start()

    def _open(self, commit: Commit) -> None:
        """Write the job's initial state."""

    @abstractmethod
    def _on_batch(self, batch: DataFrame, batch_id: int) -> None:
        """Commit a micro-batch's changes unless they are already committed."""


class UpdatingJob(StreamJob):
    """A job that applies each micro-batch immediately, since later batches can update its results."""

    def _on_batch(self, batch: DataFrame, batch_id: int) -> None:
        with temporary_scratch(self.spark):
            # Writing the batch runs its stateful operators once. Reading it back in the job's own session
            # re-enables adaptive query execution, which Spark disables in the session of a stateful stream.
            location = f"{create_scratch_folder(self.spark)}/batch"
            batch.write.parquet(location)
            for part_index, part_df in enumerate(
                self._parts(self.spark.read.schema(batch.schema).parquet(location))
            ):
                label = f"batch-{batch_id}.{part_index}"
                if not self.output.is_done(label):
                    with self.output.commit(label) as commit:
                        self._apply(commit, part_df)

    def _parts(self, batch: DataFrame) -> Iterator[DataFrame]:
        """Yield the parts of a micro-batch to commit sequentially."""
        yield batch

    @abstractmethod
    def _apply(self, commit: Commit, batch: DataFrame) -> None:
        """Write the changes from ``batch``. ``self.output`` still reflects the state before this batch."""


class BufferingJob(StreamJob):
    """A job that buffers rows until their order is certain, because its results cannot be revised.

    Each micro-batch is first landed in ``arrived``. A later commit releases the due rows and keeps the rest in
    ``waiting``. Nothing is released while a backlog is being read, so its batch boundaries and order do not matter.
    """

    def start(self, **trigger) -> StreamingQuery:
        """Process the backlog, then start a query that releases due rows after each micro-batch."""
        self.catch_up()
        return super().start(**trigger)

    def catch_up(self) -> None:
        self._query(self._land, availableNow=True).awaitTermination()
        self._commit_release(ended=False)

    def finish(self) -> DataFrame:
        self._query(self._land, availableNow=True).awaitTermination()
        self._commit_release(ended=True)
        return self.result()

    def _on_batch(self, batch: DataFrame, batch_id: int) -> None:
        self._land(batch, batch_id)
        self._commit_release(ended=False)

    def _land(self, batch: DataFrame, batch_id: int) -> None:
        if self.output.is_done(label := f"batch-{batch_id}"):
            # A replayed batch must still be consumed so that Spark updates its state store.
            batch.write.format("noop").mode("append").save()
            return
        with self.output.commit(label) as commit:
            commit.write("arrived", self._before_landing(batch))

    def _commit_release(self, ended: bool) -> None:
        arrived_paths = self.output.locations_since("arrived", "waiting")
        waiting_path = self.output.latest_location("waiting")
        buffered = self._before_landing(create_empty_df(self.spark, self.stream.schema))
        if arrived_paths or waiting_path:
            buffered = self.spark.read.schema(buffered.schema).parquet(
                *filter(None, [*arrived_paths, waiting_path])
            )
        if arrived_paths or not waiting_path or (ended and not buffered.isEmpty()):
            with temporary_scratch(self.spark), self.output.commit("release") as commit:
                commit.write("waiting", self._release(commit, buffered, ended))

    def _before_landing(self, batch: DataFrame) -> DataFrame:
        return batch

    @abstractmethod
    def _release(self, commit: Commit, buffered: DataFrame, ended: bool) -> DataFrame:
        """Process the due rows (all rows if the input has ``ended``) and return those that remain buffered."""
