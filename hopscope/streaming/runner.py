"""Run a streaming query that writes each micro-batch to a store exactly once."""

from collections.abc import Callable
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.streaming import StreamingQuery

from hopscope.session import materialize, default_settings
from hopscope.sources.store import Batch, Store
from hopscope.streaming.checkpoints import Checkpoint

_AQE_ENABLED_KEY = "spark.sql.adaptive.enabled"

_STREAM_SETTINGS = {
    # Keep state on disk, as a backlog can open more pings than fit on the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Counting the rows in state would cost a lookup before every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    # Merge each ping's observations before the shuffle.
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true",
}


@dataclass(frozen=True)
class StreamJob:
    """A named streaming job that keeps its checkpoint in the store it writes to.

    After a restart, Spark replays the unfinished micro-batch with the same batch ID. Writes are
    named after their :class:`Batch`, so passing it through makes them idempotent.
    """

    store: Store
    name: str
    every: timedelta | None = None

    @property
    def folder(self) -> str:
        """The directory that holds the job's checkpoint and other state."""
        return f"{self.store.root}/streams/{self.name}"

    @property
    def checkpoint(self) -> Checkpoint:
        """The job's Structured Streaming checkpoint."""
        return Checkpoint(self.store.spark, f"{self.folder}/checkpoint")

    def start(
        self,
        stream: DataFrame,
        write: Callable[[DataFrame, Batch], None],
        *,
        output_mode: str = "append",
        stateful: bool = False,
        wanted: Callable[[int], Column] | None = None,
    ) -> StreamingQuery:
        """Start a query that calls ``write`` on each micro-batch, filtered by ``wanted`` if given.

        Batches of a ``stateful`` stream are materialized first and skipped if empty. Computing a
        batch updates the state store, so every partition must be computed exactly once.
        """
        session_aqe = self.store.spark.conf.get(_AQE_ENABLED_KEY)

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            spark = batch_df.sparkSession
            # Batch IDs restart with a new checkpoint, which also gets a new query ID.
            query_id = spark.sparkContext.getLocalProperty("sql.streaming.queryId")
            if wanted:
                batch_df = batch_df.filter(wanted(batch_id))
            if stateful:
                batch_df = materialize(batch_df)
                if batch_df.isEmpty():
                    return
            # Streaming disables AQE, but the batch queries in `write` rely on it.
            stream_aqe = spark.conf.get(_AQE_ENABLED_KEY)
            spark.conf.set(_AQE_ENABLED_KEY, session_aqe)
            try:
                write(batch_df, Batch(f"{self.name}-{query_id}", batch_id))
            finally:
                spark.conf.set(_AQE_ENABLED_KEY, stream_aqe)

        writer = stream.writeStream.outputMode(output_mode).foreachBatch(process_batch)
        if self.every is None:
            writer = writer.trigger(availableNow=True)
        else:
            writer = writer.trigger(
                processingTime=f"{self.every.total_seconds()} seconds"
            )
        with default_settings(self.store.spark, _STREAM_SETTINGS):
            return writer.start(checkpointLocation=self.checkpoint.path)

    def run(
        self, stream: DataFrame, write: Callable[[DataFrame, Batch], None], **options
    ) -> None:
        """Call :meth:`start` and block until the query catches up or, with ``every``, is stopped."""
        await_any_termination(self.start(stream, write, **options))


def await_any_termination(*queries: StreamingQuery) -> None:
    """Block until any query terminates or the wait is interrupted, then stop all of the queries."""
    try:
        while not any(query.awaitTermination(1) for query in queries):
            pass
    finally:
        for query in queries:
            query.stop()
