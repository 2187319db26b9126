"""Triggers, checkpoints and exactly-once micro-batch writes shared by all streaming jobs."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass, replace
from typing import Protocol

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from logwharf.session import overridden
from logwharf.sinks.quarantine import publish_staged_rejects

# A decoding step that is replanned for each micro-batch, so it picks up schemas registered while the stream runs.
DecodeFn = Callable[[DataFrame], DataFrame]

_AQE_ENABLED_KEY = "spark.sql.adaptive.enabled"

# State grows with the data, so use RocksDB to keep it on executor disks rather than on the heap.
_ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@dataclass(frozen=True)
class StreamSettings:
    """Checkpoint and trigger settings. A stream restarted with the same ``checkpoint`` resumes where it stopped.

    Micro-batches trigger every ``interval`` (such as "10 seconds"), or back to back if it is unset. With ``drain``
    the stream processes all available data and then stops.
    """

    checkpoint: str
    interval: str | None = None
    drain: bool = False

    def writer(self, df: DataFrame) -> DataStreamWriter:
        """Return a stream writer for ``df`` with this checkpoint and trigger."""
        writer = df.writeStream.option("checkpointLocation", self.checkpoint)
        if self.drain:
            return writer.trigger(availableNow=True)
        return writer.trigger(processingTime=self.interval) if self.interval else writer

    def by_default_every(self, interval: str) -> "StreamSettings":
        """Return a copy that uses ``interval`` if no trigger interval is set."""
        return replace(self, interval=self.interval or interval)


class StreamJob:
    """A handle to a job's running streaming query."""

    def __init__(self, query: StreamingQuery):
        self.query = query

    def wait(self) -> None:
        """Block until the query terminates, and raise its error if it failed."""
        try:
            self.query.awaitTermination()
        finally:
            self.stop()

    def stop(self) -> None:
        """Stop the query. Any in-flight batch is aborted and replayed on restart."""
        self.query.stop()


class ProgressTrackingSink(Protocol):
    """A sink that saves ``progress`` entries in the same commit as the rows."""

    @property
    def progress(self) -> Mapping: ...


def commit_each_batch(
    df: DataFrame,
    sink: ProgressTrackingSink,
    write_batch: Callable[[DataFrame, dict], None],
    settings: StreamSettings,
    mode: str = "append",
) -> StreamingQuery:
    """Start a query calling ``write_batch(batch_df, progress)`` per micro-batch, which must commit both to ``sink``.

    Spark replays the last batch after a crash, so the committed batch ID is used to skip duplicate writes. It is
    keyed by query ID, so a stream with a new checkpoint is not mistaken for a replay.
    """
    spark = df.sparkSession
    publish_staged_rejects(spark, sink.progress)

    def write_if_uncommitted(batch_df: DataFrame, batch_id: int) -> None:
        progress_key = "last_batch_of_" + spark.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        if batch_id > sink.progress.get(progress_key, -1):
            # Spark disables AQE for stateful streams, but writing the output is an ordinary batch operation.
            with overridden(
                batch_df.sparkSession,
                {_AQE_ENABLED_KEY: spark.conf.get(_AQE_ENABLED_KEY)},
            ):
                write_batch(batch_df, {progress_key: batch_id})
        else:
            # Stateful operators only commit their state once their output has been consumed.
            batch_df.write.format("noop").mode("append").save()

    state_defaults = {
        key: value
        for key, value in _ROCKSDB_STATE_SETTINGS.items()
        if spark.conf.get(key, None) is None
    }
    with overridden(spark, state_defaults):
        return (
            settings.writer(df)
            .outputMode(mode)
            .foreachBatch(write_if_uncommitted)
            .start()
        )
