"""Daily loads of taxi trips: one gated run per date, each repeatable on its own.

A load adds the trips of its passing dates to ``daily_silver``, in a folder per
run and date, and then records every date in ``daily_runs``. The current trips
of a date are those of its latest passing run. Loading a date again therefore
replaces that date alone, and a failed run leaves its earlier trips in place.

The hourly and weekday reports follow the same rule. Every run keeps the sums and
counts of its dates, a few rows a date, and the reports add up those of the
current runs. They never read the trips of other dates again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stratum.operators import quality as dq
from stratum.plans import taxi
from stratum.plans.jobs import Job
from stratum.sources.sinks import table_exists


def load(job: Job, raw: DataFrame) -> DataFrame:
    """Load all dates of ``raw``; one row per date with its counts and status."""
    prof = job.store(taxi.daily_profile(raw), "daily_profile")
    taxi.append_daily_audit(job, prof)
    gate = dq.outcome(prof, taxi.GATE_THRESHOLD, by=["run_date"])

    trips = dq.keep_passed(raw.withColumn("ingested_at", job.stamp()), taxi.trip_rules())
    dated = taxi.with_trip_parts(trips).withColumn("run_date", taxi.run_date())
    passing = gate.where("gate_passed").select(F.col("run_date").alias("day"))
    silver = job.append_run(dated.join(passing, F.col("run_date").eqNullSafe(F.col("day")), "left_semi"),
                            "daily_silver", partition_by=["run_date"])

    stored = silver.groupBy(F.col("run_date").alias("day")).agg(F.count(F.lit(1)).alias("n"))
    runs = gate.join(stored, F.col("run_date").eqNullSafe(F.col("day")), "left").select(
        "run_date", F.col("total_rows").alias("bronze_rows"), "failed_rows",
        F.coalesce("n", F.lit(0)).cast("long").alias("silver_rows"),
        F.when(F.col("gate_passed"), "passed").otherwise("failed").alias("run_status"))
    return job.append_run(runs, "daily_runs").drop("run_id")


def _of_current_runs(job: Job, table: str) -> DataFrame:
    """The rows that the latest passing run of every date left in a log table."""
    runs = job.spark.read.parquet(job.path("daily_runs")).where(F.col("run_status") == "passed")
    latest = runs.groupBy(F.col("run_date").alias("day")).agg(F.max("run_id").alias("latest"))
    rows = job.spark.read.parquet(job.path(table)).withColumn("run_date", F.col("run_date").cast("date"))
    return rows.join(latest, (F.col("run_id") == F.col("latest")) & F.col("run_date").eqNullSafe(F.col("day")),
                     "left_semi").drop("run_id")


def current_trips(job: Job) -> DataFrame:
    """The Silver trips of every date, each from its latest passing run.

    At least one date must have passed before.
    """
    return _of_current_runs(job, "daily_silver")


def update_reports(job: Job) -> tuple[DataFrame, DataFrame]:
    """Bring the hourly and the weekday report up to date after ``load`` of this run.

    Only the trips that this run loaded are read; other dates count with the
    sums they left. At least one date must have passed before.
    """
    loaded = job.path("daily_silver", f"run_id={job.run_id}")
    if table_exists(job.spark, loaded):
        sums = job.read_run("daily_silver").groupBy("run_date", "hour_of_day", "day_of_week").agg(
            F.count(F.lit(1)).alias("trips"), *(x for c in ("total_amount", "trip_distance", "tip_amount") for x in (
                F.sum(c).alias(c), F.count(c).alias(f"{c}_known"))))
        job.append_run(sums, "daily_sums")
    current = _of_current_runs(job, "daily_sums")

    def mean(column: str) -> Column:
        return F.sum(column) / F.nullif(F.sum(f"{column}_known"), F.lit(0))

    hourly = current.groupBy("hour_of_day").agg(F.sum("total_amount").alias("total_revenue"), F.sum("trips").alias("trip_count"))
    weekday = current.groupBy("day_of_week").agg(mean("trip_distance").alias("avg_distance"), mean("tip_amount").alias("avg_tip"))
    return job.store(hourly, "daily_hourly_report"), job.store(weekday, "daily_weekday_report")


def daily_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw trips as one gated run per pickup date."""
    return load(Job(spark, taxi.JOB, source=data_dir), taxi.raw_trips(spark, data_dir))


def daily_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load every date of the raw trips, then both reports as one table, told apart by ``report``."""
    job = Job(spark, taxi.JOB, source=data_dir)
    job.root = job.path("days", job.run_id)
    load(job, taxi.raw_trips(spark, data_dir))
    hourly, weekday = update_reports(job)
    none = F.lit(None)
    return hourly.select(F.lit("hourly").alias("report"), "hour_of_day", none.cast("int").alias("day_of_week"), "total_revenue",
                         "trip_count", none.cast("double").alias("avg_distance"), none.cast("double").alias("avg_tip")).union(
        weekday.select(F.lit("weekday"), none, "day_of_week", none, none, "avg_distance", "avg_tip"))
