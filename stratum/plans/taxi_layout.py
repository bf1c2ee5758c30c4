"""Silver trips stored so that one pickup date or one pickup zone touches few files.

Files follow a Z-order curve over date and zone: both are cut into ranges that
hold about as many trips each, and the binary digits of the two range numbers
take turns in the position on the curve. Neighbours on the curve are near in
both, so every file covers a short range of dates and of zones. Parquet keeps
these ranges for each file, and a filter on either column skips the rest.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stratum.functions.timeparts import utc_date, utc_epoch_day
from stratum.plans import taxi
from stratum.plans.jobs import Job
from stratum.sources import sinks

BITS = 5  # ranges of a column, as a power of two
FILES = 128  # at least
FILE_TRIPS = 2_000_000


def _range_number(column: Column, bounds: list) -> Column:
    """How many of the ascending ``bounds`` lie below the value; 0 for null."""
    return F.coalesce(F.size(F.filter(F.array(*map(F.lit, bounds)), lambda b: b < column)), F.lit(0))


def curve_position(first: Column, second: Column, bits: int = BITS) -> Column:
    """Position of two range numbers on the Z-order curve."""
    position = F.lit(0)
    for bit in range(bits):
        for place, number in ((2 * bit + 1, first), (2 * bit, second)):
            position = position + F.shiftleft(F.shiftright(number, bit) % 2, place)
    return position


def store_by_date_and_zone(trips: DataFrame, path: str) -> DataFrame:
    """Store trips in Z-order; the stored rows."""
    day, zone = utc_epoch_day(taxi.PICKUP), F.col("pickup_zone")
    shares = [i / 2**BITS for i in range(1, 2**BITS)]
    rows, days, zones = trips.agg(F.count(F.lit(1)), F.percentile_approx(day, shares), F.percentile_approx(zone, shares)).first()
    # A range that one busy value fills has equal bounds, which count once.
    curve = curve_position(_range_number(day, sorted(set(days or []))), _range_number(zone, sorted(set(zones or []))))
    files = max(FILES, -(-rows // FILE_TRIPS))
    ordered = trips.withColumns({"__curve": curve, "__day": day}).repartitionByRange(
        files, "__curve", "__day", "pickup_zone", "trip_id").sortWithinPartitions("__curve", "__day", "pickup_zone")
    return sinks.store_version(ordered.drop("__curve", "__day"), path)


def file_ranges(stored: DataFrame) -> DataFrame:
    """Per file of a stored table: its trips and the first and last pickup date and zone."""
    day = utc_date(taxi.PICKUP)
    return stored.groupBy(F.col("_metadata.file_path").alias("part_id")).agg(
        F.count(F.lit(1)).alias("trip_count"), F.min(day).alias("first_date"), F.max(day).alias("last_date"),
        F.min("pickup_zone").alias("first_zone"), F.max("pickup_zone").alias("last_zone"))


def trip_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the Silver trips by date and zone and list the files with their ranges."""
    job = Job(spark, taxi.JOB, source=data_dir)
    return file_ranges(store_by_date_and_zone(taxi.silver(spark, data_dir), job.path("silver_by_date_and_zone")))
