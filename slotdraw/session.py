"""Recommended session settings. They are optional, and the library makes no lasting changes to a session."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

STATE_STORE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"

RECOMMENDED_SETTINGS = {
    # Arrow batches are already limited by row count. A byte limit makes Spark measure the batch after every row.
    "spark.sql.execution.arrow.maxBytesPerBatch": str(2**31 - 1),
    # Deduplication state is never evicted, so keep it on disk rather than on the heap.
    STATE_STORE_PROVIDER_KEY: "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Recording the Python call site of every column expression doubles the time it takes to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # The jobs run unattended, so the Spark UI is disabled; use the event log to inspect a run.
    "spark.ui.enabled": "false",
}


def session_builder(app_name: str) -> SparkSession.Builder:
    return SparkSession.builder.appName(app_name).config(map=RECOMMENDED_SETTINGS)


@contextmanager
def state_on_disk(spark: SparkSession) -> Iterator[None]:
    """Use the RocksDB state store for streams first started in this context, unless a provider is already set."""
    if spark.conf.get(STATE_STORE_PROVIDER_KEY, None) is not None:
        yield
        return
    spark.conf.set(
        STATE_STORE_PROVIDER_KEY, RECOMMENDED_SETTINGS[STATE_STORE_PROVIDER_KEY]
    )
    try:
        yield
    finally:
        spark.conf.unset(STATE_STORE_PROVIDER_KEY)
