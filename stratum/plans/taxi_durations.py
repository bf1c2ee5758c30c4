"""How long a trip will take, estimated when it starts from trips made before.

The planned distance decides: trips are put into bands of similar length, and a
new trip gets the median duration of its band. The median keeps the few trips
with a waiting taxi or a wrong meter from shifting the estimate. Pickup hour,
weekday and zones were tried as further factors and made no estimate better.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratum.plans import taxi

LEARN_BEFORE = dt.datetime(2026, 3, 25, tzinfo=dt.timezone.utc)
# Each band reaches to about 1.28 times the distance at which it starts.
BANDS_PER_E_FOLD = 4
# Bands with fewer trips take the median of all trips.
ENOUGH_TRIPS = 5


def distance_band():
    return F.floor(F.log("trip_distance") * BANDS_PER_E_FOLD)


def typical_durations(trips: DataFrame) -> DataFrame:
    """Median minutes per distance band; the row without a band is the median of all trips."""
    medians = (trips.select(distance_band().alias("band"), "trip_duration_min").where(F.col("band").isNotNull())
               .rollup("band").agg(F.percentile_approx("trip_duration_min", 0.5).alias("minutes"), F.count(F.lit(1)).alias("trips")))
    return medians.where(F.col("band").isNull() | (F.col("trips") >= ENOUGH_TRIPS)).select("band", "minutes")


def estimate(trips: DataFrame, typical: DataFrame) -> DataFrame:
    """``trips`` with ``estimated_min``, null only if no trip was learnt from."""
    overall = typical.where(F.col("band").isNull()).agg(F.max("minutes")).scalar()
    by_band = typical.where(F.col("band").isNotNull()).select(F.col("band").alias("known_band"), "minutes")
    return (trips.join(by_band, distance_band() == F.col("known_band"), "left")
            .withColumn("estimated_min", F.coalesce("minutes", overall)).drop("known_band", "minutes"))


def duration_estimate(spark: SparkSession, data_dir: str, learn_before: dt.datetime = LEARN_BEFORE) -> DataFrame:
    """Silver trips picked up from ``learn_before`` on, with their true and estimated duration."""
    job, silver = taxi.silver_rows(spark, data_dir)
    early = F.col("tpep_pickup_datetime") < F.lit(learn_before)
    typical = job.store(typical_durations(silver.where(early)), "typical_durations")
    return estimate(silver.where(~early), typical).select("trip_id", "trip_duration_min", "estimated_min")
