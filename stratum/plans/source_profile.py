"""Profile of every column of the raw sources, to choose quality rules and thresholds by.

Each table is read once, whatever its number of columns. Its measures are
combined within each task first, so one small row a task is all that moves.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, DataType, DoubleType, FloatType, NumericType, StringType, StructField, TimestampType

from stratum.sources.readers import read_table

SOURCES = ["taxi_trips", "taxi_zones", "music_tracks", "weather_payloads", "weather_messages", "order_files",
           "shop_customers", "shop_countries", "customer_updates", "retail_invoices", "staff"]
# A distinct count sketch of 2 to this power slots: a standard error of 0.8 %.
SKETCH_BITS = 14
# The share of rows by which a median may be off.
MEDIAN_ERROR = 0.001


def distinct_count(column: Column, kind: DataType) -> Column:
    """Number of different values but null. The sketch skips empty values, so each gets a mark before it."""
    bare = column if isinstance(kind, BinaryType) else column.cast("string")
    mark = F.lit("=").cast("binary") if isinstance(kind, BinaryType) else F.lit("=")
    return F.hll_sketch_estimate(F.hll_sketch_agg(F.concat(mark, bare), SKETCH_BITS))


def measures(field: StructField) -> Column:
    """One struct of measures of a column; those that don't fit its type are null."""
    column, kind = F.col(f"`{field.name}`"), field.dataType
    number = nans = text = moment = F.lit(None)
    if isinstance(kind, NumericType):
        is_nan = F.isnan(column) if isinstance(kind, DoubleType | FloatType) else F.lit(False)
        number, nans = F.when(~is_nan, column.cast("double")), F.count_if(is_nan)
    if isinstance(kind, StringType):
        text = column
    if isinstance(kind, TimestampType):
        moment = column
    length = F.char_length(text.cast("string"))
    return F.struct(
        F.lit(field.name).alias("column_name"),
        F.count(F.lit(1)).alias("row_count"),
        F.count_if(column.isNull()).alias("null_count"),
        distinct_count(column, kind).alias("distinct_count"),
        nans.cast("long").alias("nan_count"),
        F.min(number.cast("double")).alias("smallest"),
        F.percentile_approx(number.cast("double"), 0.5, int(1 / MEDIAN_ERROR)).alias("median"),
        F.max(number.cast("double")).alias("largest"),
        (F.count_if(length == 0) if isinstance(kind, StringType) else F.lit(None).cast("long")).alias("empty_count"),
        F.min(length).alias("shortest"),
        F.max(length).alias("longest"),
        F.min(moment.cast("timestamp")).alias("earliest"),
        F.max(moment.cast("timestamp")).alias("latest"))


def profile(table: DataFrame, name: str) -> DataFrame:
    """One row per column of ``table``."""
    return (table.agg(F.array(*map(measures, table.schema.fields)).alias("columns"))
            .select(F.lit(name).alias("table_name"), F.inline("columns")))


def source_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts, ranges and lengths of every column of every raw source."""
    return reduce(DataFrame.unionByName, (profile(read_table(spark, data_dir, name), name) for name in SOURCES))
