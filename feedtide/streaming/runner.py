"""Start streaming queries that write to a store, and await their termination."""

from collections.abc import Callable, Iterable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from feedtide.session import set_defaults
from feedtide.sources.files import SharedPath
from feedtide.sources.stores import Store, Table, new_batch_id
from feedtide.sources.topics import EARLIEST, Topic

# Several jobs accept arbitrarily late posts, so use RocksDB to let their state exceed the heap.
_ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
_POLL_SECONDS = 0.05

BatchHandler = Callable[[DataFrame, int], None]


@dataclass(frozen=True)
class StreamRun:
    """Checkpoint and trigger settings for a job's streaming queries.

    ``checkpoint_dir`` must be on durable shared storage; each query gets a subdirectory. With a
    trigger ``interval`` such as ``"30 seconds"``, queries run until stopped. Without one, they
    process the available data and terminate, which suits scheduled jobs. If ``consolidate_every``
    is set, tables written through ``write`` are compacted once per that many batches.
    """

    checkpoint_dir: str
    interval: str | None = None
    consolidate_every: int | None = None

    def start(self, writer: DataStreamWriter, name: str) -> StreamingQuery:
        """Start ``writer``, resuming from the checkpoint for ``name``."""
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        return writer.trigger(**trigger).start(
            checkpointLocation=f"{self.checkpoint_dir}/{name}"
        )

    def each_batch(
        self,
        stream: DataFrame,
        name: str,
        handler: BatchHandler,
        output_mode: str = "update",
    ) -> StreamingQuery:
        """Call ``handler`` with each micro-batch and the batch id to store it under.

        Ids are consecutive, and a replayed micro-batch keeps its id. A query started from a new
        checkpoint gets a new id range, so it never overwrites earlier output.
        """
        spark = stream.sparkSession
        set_defaults(spark, _ROCKSDB_STATE_SETTINGS)
        base_id_file = SharedPath(spark, f"{self.checkpoint_dir}/{name}/first_batch")
        base_id = base_id_file.remembered(new_batch_id)
        writer = stream.writeStream.foreachBatch(
            lambda df, epoch_id: handler(df, base_id + epoch_id)
        )
        return self.start(writer.outputMode(output_mode), name)

    def into_table(
        self, stream: DataFrame, store: Store, table: Table
    ) -> StreamingQuery:
        """Write a stream to a batched table, in update mode if it has a key, else append mode."""
        handler = partial(self.write, store, table)
        return self.each_batch(
            stream, table.name, handler, "update" if table.key else "append"
        )

    def write(
        self, store: Store, table: Table, batch_df: DataFrame, batch_id: int
    ) -> None:
        """Write one batch, and compact the table if compaction is due."""
        store.write_batch(table, batch_df, batch_id)
        if self.consolidate_every and batch_id % self.consolidate_every == 0:
            store.consolidate(table)
            store.discard_obsolete(table)

    def count_start(self, spark: SparkSession, name: str) -> int:
        """Record a start of the query ``name`` and return its 1-based run number."""
        starts_dir = f"{self.checkpoint_dir}/{name}/starts"
        run_no = len(SharedPath(spark, starts_dir).glob("[0-9]*")) + 1
        SharedPath(spark, f"{starts_dir}/{run_no}").create()
        return run_no


# Starts a query that reads a stream of topic records and writes to tables in a store.
Consumer = Callable[[DataFrame, Store, StreamRun], StreamingQuery]


def run_consumers(
    topic: Topic,
    store: Store,
    run: StreamRun,
    consumers: Iterable[Consumer],
    starting_offsets: str = EARLIEST,
) -> None:
    """Run ``consumers`` on ``topic`` concurrently, each resuming from its own checkpoint."""
    records = topic.subscribe(store.spark, run.checkpoint_dir, starting_offsets)
    await_queries(consumer(records, store, run) for consumer in consumers)


def await_queries(queries: Iterable[StreamingQuery]) -> None:
    """Wait for all queries to terminate. If one fails, stop the others and raise its error.

    Pass a generator so that running queries are also stopped if a later one fails to start.
    """
    running: list[StreamingQuery] = []
    try:
        for query in queries:
            running.append(query)
        while running:
            running = [
                query for query in running if not query.awaitTermination(_POLL_SECONDS)
            ]
    finally:
        for query in running:
            query.stop()
