"""Intermediate tables of a run, kept in the shared checkpoint folder."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stratum.session import ensure_checkpoint_dir, new_run_id, path_join


def run_folder(spark: SparkSession, job: str) -> str:
    """A new folder of its own for one run of a job."""
    return path_join(ensure_checkpoint_dir(spark), "corpus", f"{job}-{new_run_id()}")


def stored(df: DataFrame, folder: str, name: str) -> DataFrame:
    """Write a table and read it back: later steps survive lost executors."""
    path = path_join(folder, name)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def row_key() -> Column:
    """A number for a document's id and text: tells rows apart that lack an id or share one."""
    return F.xxhash64(F.col("doc_id").cast("long"), F.col("text").cast("string"))
