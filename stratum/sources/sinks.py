"""Table writers. Every layer is a Parquet folder; reading it back cuts lineage.

A table that is stored again gets a new version in a folder of its own, so a
result of an earlier run stays readable. The latest complete version is the
current one. Old versions are left to the storage's retention rules.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from stratum.session import new_run_id, path_join


def new_version(path: str) -> str:
    """Folder for the next version of the table at ``path``."""
    return path_join(path, f"v-{new_run_id()}")


def store_version(df: DataFrame, path: str) -> DataFrame:
    """Store ``df`` as the current version of the table at ``path`` and return the stored rows."""
    version = new_version(path)
    df.write.parquet(version)
    return df.sparkSession.read.parquet(version)


def current_version(spark: SparkSession, path: str) -> DataFrame:
    """The rows of the latest version that was written completely."""
    for name in sorted(children(spark, path), reverse=True):
        if name.startswith("v-") and "_SUCCESS" in children(spark, path_join(path, name)):
            return spark.read.parquet(path_join(path, name))
    raise FileNotFoundError(f"no complete version of {path}")


def replace_partitioned(df: DataFrame, path: str, columns: Sequence[str]) -> DataFrame:
    """Replace the whole table, one folder per value of ``columns``.

    Rows are written where they are: hashing by the partition columns first
    would send a dominant value (one country holding most rows) to a single
    task. Callers whose rows arrive clustered keep the file count low anyway.
    """
    df.write.mode("overwrite").partitionBy(*columns).parquet(path)
    # Read with the written schema: partition values are folder names, and
    # inferring their type would turn a country spelled with digits into a number.
    return df.sparkSession.read.schema(df.schema).parquet(path)


def append_partitions(df: DataFrame, path: str, columns: Sequence[str],
                      cluster_by: Sequence[str] = ()) -> None:
    """Append rows to a log table, one folder per value of ``columns``.

    Existing folders are never rewritten, so earlier runs stay as they were.
    ``cluster_by`` groups rows of the same folder into few tasks first, which
    keeps the file count near the folder count. A large folder is split among
    tasks by its size.
    """
    out = df.hint("rebalance", *cluster_by) if cluster_by else df
    out.write.mode("append").partitionBy(*columns).parquet(path)


def children(spark: SparkSession, path: str) -> list[str]:
    """Names in a folder, asked of the path's own file system; none if it isn't a folder."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    files = folder.getFileSystem(spark._jsc.hadoopConfiguration())
    if not files.exists(folder) or not files.getFileStatus(folder).isDirectory():
        return []
    return [entry.getPath().getName() for entry in files.listStatus(folder)]


def file_version(spark: SparkSession, path: str) -> str | None:
    """Changes whenever the single file at ``path`` is replaced; None for a folder or nothing."""
    file = spark._jvm.org.apache.hadoop.fs.Path(path)
    files = file.getFileSystem(spark._jsc.hadoopConfiguration())
    if not files.exists(file) or files.getFileStatus(file).isDirectory():
        return None
    status = files.getFileStatus(file)
    return f"{status.getModificationTime()}-{status.getLen()}"


def table_exists(spark: SparkSession, path: str) -> bool:
    """True when a folder with data is stored at ``path``."""
    return any(not name.startswith((".", "_")) for name in children(spark, path))
