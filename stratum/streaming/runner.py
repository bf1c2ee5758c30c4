"""Starting, draining and sinking streaming queries.

Bounded runs use ``trigger(availableNow=True)``: every input present at start
is processed in as many micro-batches as the source's rate limits produce,
then the query stops. The checkpoint records offsets, committed batches and
aggregation state, so a restart on the same checkpoint processes only new
input and never counts a row twice.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from stratum.plans.jobs import Job
from stratum.session import path_join
from stratum.sources import sinks

STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
STATE_ON_DISK = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def feed_job(spark: SparkSession, name: str, folder: str, pattern: str) -> Job:
    """The job that streams one feed: the same tables and checkpoints at every call.

    A later call reads what has arrived since the one before and returns the
    whole result. Landed files must stay as they are. A feed stored as a single
    file has nothing to add to, so it starts over when that file is replaced.
    """
    job = Job(spark, name, source=folder)
    job.root = job.path("feeds", f"{pattern}-{sinks.file_version(spark, path_join(folder, pattern)) or 'landed'}")
    return job


def keep_state_on_disk(spark: SparkSession) -> None:
    """Let streams started from now on keep their state on the executors' disks, not in memory."""
    spark.conf.set(STATE_STORE, STATE_ON_DISK)


def drain(query: StreamingQuery, timeout_s: float | None = None) -> StreamingQuery:
    """Wait for an ``availableNow`` query to finish; re-raise its failure."""
    finished = query.awaitTermination(timeout_s) if timeout_s else query.awaitTermination()
    if finished is False:
        query.stop()
        raise TimeoutError(f"stream {query.name or query.id} did not drain in {timeout_s}s")
    if query.exception() is not None:
        raise query.exception()
    return query


def append_parquet(stream: DataFrame, path: str, checkpoint: str, name: str | None = None) -> StreamingQuery:
    """Append each micro-batch to a Parquet table (exactly once via the sink log)."""
    writer = (stream.writeStream.format("parquet")
              .outputMode("append")
              .option("checkpointLocation", checkpoint)
              .trigger(availableNow=True))
    if name:
        writer = writer.queryName(name)
    return writer.start(path)


def complete_aggregate(aggregate: DataFrame, path: str, checkpoint: str,
                       name: str | None = None) -> StreamingQuery:
    """Run a stateful aggregate; every batch stores its whole result as a new version of ``path``.

    A batch that is run again after a failure stores the same complete result
    again. Until a version is complete, ``sinks.current_version`` gives the one before.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        sinks.store_version(batch, path)

    writer = (aggregate.writeStream.outputMode("complete")
              .foreachBatch(write)
              .option("checkpointLocation", checkpoint)
              .trigger(availableNow=True))
    if name:
        writer = writer.queryName(name)
    return writer.start()


def split_each_batch(routes: dict[str, tuple[Callable[[DataFrame], DataFrame], str]]
                     ) -> Callable[[DataFrame, int], None]:
    """Batch writer that sends filtered views of a batch to several tables.

    Each table gets a ``batch`` partition per micro-batch, replaced when the
    batch is rerun, so a retried batch never adds its rows twice.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            for select, path in routes.values():
                out = select(batch)
                (out.write.mode("overwrite")
                    .parquet(f"{path.rstrip('/')}/batch={batch_id}"))
        finally:
            batch.unpersist()
    return write


def routed_append(stream: DataFrame, routes: dict[str, tuple[Callable[[DataFrame], DataFrame], str]],
                  checkpoint: str, name: str | None = None, output_mode: str = "append") -> StreamingQuery:
    """Send the rows of a stream to several tables, see ``split_each_batch``."""
    writer = (stream.writeStream.outputMode(output_mode).foreachBatch(split_each_batch(routes))
              .option("checkpointLocation", checkpoint)
              .trigger(availableNow=True))
    if name:
        writer = writer.queryName(name)
    return writer.start()
