"""Customer changes as a stream, merged into the customer table after every batch.

A change carries a customer's whole new state and a version. The table keeps
the highest version it has seen of each customer, so late and repeated changes
have no effect and a batch that is run again after a failure changes nothing.
The table is kept in parts by customer, and a batch rewrites only the parts that
it has changes for.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratum.plans import customers
from stratum.sources import keyed
from stratum.sources.topics import stored_records_stream
from stratum.streaming import runner

CHANGE_FILES = "customer_updates.parquet"
CHANGED = ["name", "tier", "country_code", "updated_at"]
COLUMNS = ["customer_id", "name", "tier", "country_code", "signup_at", "updated_at", "version"]


def merged(table: DataFrame, changes: DataFrame) -> DataFrame:
    """The table with each customer's newest change, if newer than its row."""
    newest = changes.groupBy("customer_id").agg(F.max(F.struct("version", *CHANGED)).alias("new"))
    newer = F.col("new").isNotNull() & (F.col("version").isNull() | (F.col("new.version") > F.col("version")))
    values = {c: F.when(newer, F.col(f"new.{c}")).otherwise(F.col(c)) for c in [*CHANGED, "version"]}
    return table.join(newest, "customer_id", "full_outer").withColumns(values).select(*COLUMNS)


def merge_stream(base: DataFrame, changes: DataFrame, table: str, checkpoint: str) -> DataFrame:
    """Merge a stream of changes into the table at ``table``, which starts as ``base``."""
    spark, keys = base.sparkSession, ["customer_id"]
    start = base.withColumns({"updated_at": F.lit(None).cast("timestamp"), "version": F.lit(0).cast("long")}).select(*COLUMNS)
    if not keyed.exists(spark, table):
        keyed.create(start, table, keys)

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            keyed.merge(batch, table, keys, start, merged)
        finally:
            batch.unpersist()

    runner.drain(changes.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
                 .trigger(availableNow=True).start())
    return keyed.current(start, table)


def stream_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """The customer table after the whole change feed; a later call merges only new changes."""
    job = runner.feed_job(spark, "customers_stream", data_dir, CHANGE_FILES)
    return merge_stream(customers.base(spark, data_dir), stored_records_stream(spark, data_dir, CHANGE_FILES),
                        job.path("customers"), job.path("checkpoints", "customers"))
