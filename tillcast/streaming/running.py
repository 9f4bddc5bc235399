"""Helpers for starting streaming queries and awaiting their termination."""

import threading
from collections.abc import Callable
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tillcast.session import use_default_settings, is_local_mode
from tillcast.sources import filesystem

# Without a watermark, state grows with the number of baskets. RocksDB keeps it off the executor
# heap, and changelog checkpointing uploads only the state that each micro-batch changed.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
# On a mounted disk, Spark's default checkpoint file manager spawns subprocesses for every rename.
_MOUNTED_DISK_SETTINGS = {
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing"
        ".FileSystemBasedCheckpointFileManager"
    ),
}

# A query copies the session config at startup, so only one query may start at a time.
_query_start_lock = threading.Lock()


class StreamingJob(Protocol):
    """A streaming job that stores its output, state and checkpoints in one directory."""

    def start(
        self, stream_df: DataFrame, /, interval: str | None = None
    ) -> list[StreamingQuery]:
        """Start consuming ``stream_df``, resuming from the last checkpoint.

        With a trigger ``interval`` such as ``"1 minute"``, the queries run until stopped. Without
        one, they process all available data and terminate.
        """

    def read(self) -> DataFrame:
        """Return the current result."""


def run(
    job: StreamingJob, stream_df: DataFrame, interval: str | None = None
) -> DataFrame:
    """Run a job until its queries terminate and return its result. Stop all queries if one fails."""
    queries = job.start(stream_df, interval)
    try:
        while queries := [query for query in queries if not query.awaitTermination(1)]:
            pass
    finally:
        for query in queries:
            query.stop()
    return job.read()


def start_append_query(
    df: DataFrame, path: str, checkpoint_path: str, interval: str | None
) -> StreamingQuery:
    """Start a query that appends each row to the Parquet table at ``path`` exactly once."""
    writer = df.writeStream.format("parquet").option("path", path)
    return _start(df, writer, checkpoint_path, interval)


def start_upsert_query(
    df: DataFrame,
    upsert: Callable[[DataFrame], object],
    checkpoint_path: str,
    interval: str | None,
) -> StreamingQuery:
    """Start a query that passes each micro-batch's new or updated rows to an idempotent ``upsert``."""
    return start_foreach_batch_query(
        df, lambda batch_df, _batch_id: upsert(batch_df), checkpoint_path, interval
    )


def start_foreach_batch_query(
    df: DataFrame,
    process_batch: Callable[[DataFrame, int], object],
    checkpoint_path: str,
    interval: str | None,
) -> StreamingQuery:
    """Start a query that calls ``process_batch`` with each micro-batch and its batch ID.

    The last batch may be replayed after a restart.
    """
    writer = df.writeStream.outputMode("update").foreachBatch(process_batch)
    return _start(df, writer, checkpoint_path, interval)


def _start(
    df: DataFrame, writer: DataStreamWriter, checkpoint_path: str, interval: str | None
) -> StreamingQuery:
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    spark = df.sparkSession
    with _query_start_lock, use_default_settings(
        spark, _stream_settings(spark, checkpoint_path)
    ):
        return (
            writer.option("checkpointLocation", checkpoint_path)
            .trigger(**trigger)
            .start()
        )


def _stream_settings(spark: SparkSession, checkpoint_path: str) -> dict[str, str]:
    settings = dict(_STATE_SETTINGS)
    if filesystem.qualify_path(spark, checkpoint_path).startswith("file:"):
        settings |= _MOUNTED_DISK_SETTINGS
    if is_local_mode(spark):
        # Spark cannot coalesce small state partitions, and each one has its own state store.
        settings["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    return settings
