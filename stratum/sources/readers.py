"""Batch readers: stored tables, CSV and JSON-lines files, rows and ranges."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from stratum.session import data_path


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one stored input table of ``data_dir`` by name."""
    return spark.read.parquet(data_path(data_dir, name))


def read_parquet(spark: SparkSession, path: str) -> DataFrame:
    """Read a stored layer."""
    return spark.read.parquet(path)


def read_csv(spark: SparkSession, path: str, schema: StructType | str | None = None,
             line_breaks: bool = True) -> DataFrame:
    """Read CSV files with a header row.

    With a schema the files are read once and columns go by position, whatever
    the header calls them; without one, types are inferred, which costs an extra
    pass over the input. Nothing between two commas is null, two double quotes
    are empty text. Quoted text may hold doubled quotes and line breaks, so one
    task reads a whole file. Without ``line_breaks`` in its texts a large file is
    split among tasks.
    """
    # A null mark that no text holds keeps empty text apart from nulls.
    reader = spark.read.options(header=True, escape='"', multiLine=line_breaks, nullValue="\0", timeZone="UTC",
                                timestampFormat="yyyy-MM-dd HH:mm:ss")
    if schema is not None:
        return reader.schema(schema).csv(path)
    return reader.option("inferSchema", "true").csv(path)


def read_json_lines(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a folder of JSON-lines files with a declared schema.

    Malformed lines give rows of nulls, a field of the wrong JSON type is null
    on its own, and blank lines give no row.
    """
    return spark.read.schema(schema).option("mode", "PERMISSIVE").json(path)


def rows_table(spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str) -> DataFrame:
    """Build a small table from literal rows with a declared schema."""
    return spark.createDataFrame(list(rows), schema=schema)


def range_table(spark: SparkSession, n: int, moduli: dict[str, int] | None = None,
                partitions: int | None = None) -> DataFrame:
    """Distributed table of ids ``0..n-1`` plus ``id % m`` columns.

    Rows are generated on the executors; nothing passes through the driver.
    """
    ids = spark.range(0, n, numPartitions=partitions)
    cols = [F.col("id")]
    for name, modulus in (moduli or {}).items():
        cols.append((F.col("id") % F.lit(modulus)).alias(name))
    return ids.select(*cols)
