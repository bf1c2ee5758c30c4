"""Taxi trips: Bronze ingest, trip rules and gate, Silver, Gold reports.

Layers live under the ``taxi`` job root: ``bronze``, ``dq_profile``,
``dq_audit`` (append-only, one partition per run), ``silver``,
``quarantine``, the Gold tables and the daily ``audit_log``.

Skew: a tenth of all trips start in one airport zone. Every per-zone report
aggregates before it joins the 260-row zone lookup, which Spark broadcasts by
its size in bytes, and partial aggregation combines the hot zone inside each task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stratum.functions.timeparts import duration_seconds, utc_date, utc_day_of_week, utc_hour
from stratum.operators import quality as dq
from stratum.operators.dedupe import repeat_summary
from stratum.operators.joins import flag_known_keys, missing_from_lookup
from stratum.operators.topk import top_groups, top_rows
from stratum.plans.jobs import Job, gated_layer, gated_rows, profile_and_audit
from stratum.sources.readers import read_csv, read_table

JOB = "taxi"
GATE_THRESHOLD = 0.05
CSV_SCHEMA = """
    trip_id bigint, vendor_id int, tpep_pickup_datetime timestamp, tpep_dropoff_datetime timestamp,
    passenger_count int, trip_distance double, pickup_zone int, dropoff_zone int, rate_code int,
    store_and_fwd_flag string, payment_type int, fare_amount double, extra double, mta_tax double,
    tip_amount double, tolls_amount double, improvement_surcharge double, total_amount double"""
PICKUP, DROPOFF = "tpep_pickup_datetime", "tpep_dropoff_datetime"


def trip_seconds() -> Column:
    """Trip length in whole seconds (each instant cut to the second first)."""
    return duration_seconds(PICKUP, DROPOFF)


def trip_rules() -> list[dq.Rule]:
    """The eight trip rules, in audit order; each is true for a bad row."""
    secs = trip_seconds()
    return [
        dq.check("negative_total_amount", F.col("total_amount") <= 0),
        dq.check("zero_trip_distance", F.col("trip_distance") <= 0),
        dq.check("invalid_passenger_count", F.col("passenger_count") <= 0),
        dq.check("negative_trip_duration", secs <= 0),
        dq.not_null(PICKUP, "null_pickup_datetime"),
        dq.not_null(DROPOFF, "null_dropoff_datetime"),
        dq.check("extreme_trip_duration", secs / F.lit(60) > 300),
        dq.check("extreme_fare", F.col("fare_amount") > 500),
    ]


def extra_rules() -> list[dq.Rule]:
    """Audit-only rules: impossible speed, tip without card, malformed flag."""
    secs = trip_seconds()
    speed = F.when(secs > 0, F.col("trip_distance") / (secs / F.lit(3600.0)))
    return [
        dq.check("speed_over_120_mph", speed > 120),
        dq.check("tip_without_card", (F.col("tip_amount") > 0) & (F.col("payment_type") != 1)),
        dq.matches("store_and_fwd_flag", r"\A[YN]\z", "flag_format"),
    ]


def tip_rule() -> list[dq.Rule]:
    """Tip plausibility: missing, negative, or above half the fare."""
    tip = F.col("tip_amount")
    return [dq.check("tip_plausibility",
                     tip.isNull() | (tip < 0) | (tip > F.col("fare_amount") * F.lit(0.5)))]


def with_trip_parts(df: DataFrame) -> DataFrame:
    """Silver columns derived from a trip: duration in minutes, UTC hour and weekday."""
    return df.withColumns({
        "trip_duration_min": trip_seconds() / F.lit(60.0),
        "hour_of_day": utc_hour(PICKUP),
        "day_of_week": utc_day_of_week(PICKUP),
    })


# ---------------------------------------------------------------- layers

def raw_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "taxi_trips")


def zones(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "taxi_zones")


def ingest(job: Job, raw: DataFrame) -> DataFrame:
    """Bronze: every raw record unchanged plus one ingestion instant for the run."""
    return job.store(raw.withColumn("ingested_at", job.stamp()), "bronze")


def silver_layer(job: Job, bronze: DataFrame) -> DataFrame:
    """Audit, gate at 5 % and store the passing trips with derived columns."""
    return gated_layer(job, bronze, trip_rules(), GATE_THRESHOLD, with_trip_parts)


def hourly_revenue_of(silver: DataFrame) -> DataFrame:
    return (silver.groupBy("hour_of_day")
                  .agg(F.sum("total_amount").alias("total_revenue"),
                       F.count(F.lit(1)).alias("trip_count")))


def weekday_means_of(silver: DataFrame) -> DataFrame:
    return (silver.groupBy("day_of_week")
                  .agg(F.avg("trip_distance").alias("avg_distance"),
                       F.avg("tip_amount").alias("avg_tip")))


def top_trips_of(silver: DataFrame, k: int = 10) -> DataFrame:
    # Spark orders NaN above every number, so NaN totals come first.
    return top_rows(silver, [F.col("total_amount").desc(), F.col("trip_id").asc()], k)


def silver_rows(spark: SparkSession, data_dir: str) -> tuple[Job, DataFrame]:
    """Audited and gated Silver rows of this run, derived from the raw rows and not stored."""
    job = Job(spark, JOB, source=data_dir)
    bronze = raw_trips(spark, data_dir).withColumn("ingested_at", job.stamp())
    return job, gated_rows(job, bronze, trip_rules(), GATE_THRESHOLD, with_trip_parts)


# ---------------------------------------------------------------- entry points

def bronze_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """All raw trip records, unchanged, plus ``ingested_at``; replaces Bronze."""
    return ingest(Job(spark, JOB, source=data_dir), raw_trips(spark, data_dir))


def csv_ingest(spark: SparkSession, csv_dir: str, source: str | None = None) -> DataFrame:
    """Trip records of published CSV files plus ``ingested_at``; replaces the Bronze of ``source``."""
    return ingest(Job(spark, JOB, source=source or csv_dir), read_csv(spark, csv_dir, CSV_SCHEMA, line_breaks=False))


def dq_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """One audit row per trip rule over the Bronze rows; appended to the audit log."""
    job = Job(spark, JOB, source=data_dir)
    bronze = raw_trips(spark, data_dir)
    return profile_and_audit(job, bronze, trip_rules(), GATE_THRESHOLD).audit


def dq_outcome(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passed, failed and unknown row counts and the 5 % gate decision."""
    bronze = raw_trips(spark, data_dir)
    return dq.outcome(dq.profile(bronze, trip_rules()), GATE_THRESHOLD)


def silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gated Silver trips with duration, pickup hour and weekday; the stored Silver."""
    job, trips = silver_rows(spark, data_dir)
    return job.store(trips, "silver")


def hourly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue and trip count per pickup hour, ascending (stored as ``daily_income``)."""
    job, trips = silver_rows(spark, data_dir)
    return job.store_sorted(hourly_revenue_of(trips), "daily_income", ["hour_of_day"])


def weekday_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean distance and tip per pickup weekday, ascending."""
    job, trips = silver_rows(spark, data_dir)
    return job.store_sorted(weekday_means_of(trips), "weekday_means", ["day_of_week"])


def top_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten Silver trips with the largest total amount."""
    job, trips = silver_rows(spark, data_dir)
    order = [F.col("total_amount").desc(), F.col("trip_id").asc()]
    return job.store_sorted(top_trips_of(trips), "top_trips", order)


def layered_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bronze, audit, gate, Silver and three Gold tables; stops at a failed gate."""
    job = Job(spark, JOB, source=data_dir)
    bronze = ingest(job, raw_trips(spark, data_dir))
    trips = silver_layer(job, bronze)
    job.store_sorted(hourly_revenue_of(trips), "hourly_revenue", ["hour_of_day"])
    job.store_sorted(weekday_means_of(trips), "weekday_means", ["day_of_week"])
    job.store(top_trips_of(trips), "top_trips")
    return job.counts([("bronze", "bronze"), ("audit", "dq_audit"), ("silver", "silver"),
                       ("gold", "hourly_revenue"), ("gold", "weekday_means"), ("gold", "top_trips")],
                      run_logs=["dq_audit"])


def dq_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bronze rows that failed or stayed unknown, with the rules each broke."""
    job = Job(spark, JOB, source=data_dir)
    return job.store(dq.quarantine(raw_trips(spark, data_dir), trip_rules()), "quarantine")


def _audit_only(spark: SparkSession, data_dir: str, rules: list[dq.Rule], table: str) -> DataFrame:
    job = Job(spark, JOB, source=data_dir)
    return profile_and_audit(job, raw_trips(spark, data_dir), rules, GATE_THRESHOLD,
                             audit_table=table).audit


def extra_rules_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit of the speed, tip-without-card and flag-format rules (never gates)."""
    return _audit_only(spark, data_dir, extra_rules(), "dq_audit_extra")


def tip_rule_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit of the tip plausibility rule (never gates)."""
    return _audit_only(spark, data_dir, tip_rule(), "dq_audit_tip")


def zone_referential_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit that pickup and dropoff zones exist in the zone lookup."""
    job = Job(spark, JOB, source=data_dir)
    lookup = zones(spark, data_dir)
    trips = raw_trips(spark, data_dir).select("pickup_zone", "dropoff_zone")
    flagged = flag_known_keys(trips, "pickup_zone", lookup, "zone_id", "__pickup_known")
    flagged = flag_known_keys(flagged, "dropoff_zone", lookup, "zone_id", "__dropoff_known")
    rules = [dq.known_key("__pickup_known", "pickup_zone", "unknown_pickup_zone"),
             dq.known_key("__dropoff_known", "dropoff_zone", "unknown_dropoff_zone")]
    return profile_and_audit(job, flagged, rules, GATE_THRESHOLD, audit_table="dq_audit_zones").audit


def trips_unknown_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw trips whose pickup zone is null or missing from the lookup."""
    return missing_from_lookup(raw_trips(spark, data_dir), "pickup_zone",
                               zones(spark, data_dir), "zone_id")


def _zone_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return zones(spark, data_dir).select("zone_id", "borough", "zone_name")


def revenue_by_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips and revenue per pickup zone, labelled with borough and zone name."""
    _, trips = silver_rows(spark, data_dir)
    per_zone = (trips.groupBy("pickup_zone")
                     .agg(F.count(F.lit(1)).alias("trip_count"),
                          F.sum("total_amount").alias("total_revenue")))
    labels = _zone_labels(spark, data_dir)
    joined = per_zone.join(labels, per_zone["pickup_zone"] == labels["zone_id"], "left")
    return (joined.select("pickup_zone", "borough", "zone_name", "trip_count", "total_revenue",
                          (F.col("total_revenue") / F.col("trip_count")).alias("avg_total"))
                  .orderBy(F.col("total_revenue").desc(), F.col("pickup_zone").asc()))


def _silver_per_zone(trips: DataFrame, keys: list[str]) -> DataFrame:
    """Pre-aggregate Silver per pickup zone (and more keys) before the lookup join."""
    return (trips.where(F.col("pickup_zone").isNotNull())
                 .groupBy("pickup_zone", *keys)
                 .agg(F.count(F.lit(1)).alias("trip_count"),
                      F.sum("total_amount").alias("total_revenue")))


def borough_hourly_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips and revenue per pickup borough and pickup hour."""
    _, trips = silver_rows(spark, data_dir)
    per_zone_hour = _silver_per_zone(trips, ["hour_of_day"])
    labels = _zone_labels(spark, data_dir)
    joined = per_zone_hour.join(labels, per_zone_hour["pickup_zone"] == labels["zone_id"], "inner")
    return (joined.groupBy("borough", "hour_of_day")
                  .agg(F.sum("trip_count").cast("bigint").alias("trip_count"),
                       F.sum("total_revenue").alias("total_revenue")))


def zone_rank_in_borough(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pickup zones ranked by Silver revenue within each borough, gap-free.

    After the per-zone aggregate and the inner join to the lookup there is at
    most one row per lookup zone, so the rank window holds a bounded table.
    """
    _, trips = silver_rows(spark, data_dir)
    per_zone = _silver_per_zone(trips, [])
    labels = _zone_labels(spark, data_dir)
    joined = per_zone.join(labels, per_zone["pickup_zone"] == labels["zone_id"], "inner")
    rank = F.dense_rank().over(Window.partitionBy("borough").orderBy(F.col("total_revenue").desc()))
    return joined.select("borough", "zone_id", "zone_name", "total_revenue",
                         rank.cast("int").alias("revenue_rank"))


def top_pickup_zones(spark: SparkSession, data_dir: str, min_trips: int = 100) -> DataFrame:
    """The ten pickup zones with the most Silver revenue among zones with >= ``min_trips``."""
    _, trips = silver_rows(spark, data_dir)
    return top_groups(trips, "pickup_zone",
                      [F.count(F.lit(1)).alias("trip_count"), F.sum("total_amount").alias("total_revenue")],
                      [F.col("total_revenue").desc(), F.col("pickup_zone").asc()], 10,
                      having=F.col("trip_count") >= min_trips)


def zone_running_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily revenue per pickup zone with its running total over the days.

    The window runs over the per-(zone, day) aggregate, whose rows per zone are
    bounded by the number of days, not by the number of trips.
    """
    _, trips = silver_rows(spark, data_dir)
    daily = (trips.groupBy("pickup_zone", utc_date(PICKUP).alias("pickup_date"))
                  .agg(F.sum("total_amount").alias("day_revenue")))
    w = (Window.partitionBy("pickup_zone").orderBy("pickup_date")
               .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return daily.withColumn("running_revenue", F.sum("day_revenue").over(w))


def run_date() -> Column:
    """The audit run of a trip: its UTC pickup date, else its dropoff date."""
    return F.coalesce(utc_date(PICKUP), utc_date(DROPOFF))


def daily_profile(bronze: DataFrame) -> DataFrame:
    """Counts of the trip rules per run date."""
    return dq.profile(bronze.withColumn("run_date", run_date()), trip_rules(), by=["run_date"])


def append_daily_audit(job: Job, prof: DataFrame) -> DataFrame:
    """Append one audit run per run date of a daily profile to the audit log."""
    audit = (dq.audit_rows(prof, trip_rules(), GATE_THRESHOLD, by=["run_date"], with_total=True)
               .withColumn("checked_at", job.stamp()))
    return job.append_run(audit, "audit_log", partition_by=["run_date"])


def daily_audit_of(job: Job, bronze: DataFrame) -> DataFrame:
    """The audit rows that this run added to the log."""
    return append_daily_audit(job, daily_profile(bronze)).select("run_date", "check_name", "total_rows", "bad_row_count",
                         "bad_row_pct", "status", "checked_at")


def daily_audit_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """One audit run per pickup date, appended to an append-only log."""
    job = Job(spark, JOB, source=data_dir)
    return daily_audit_of(job, raw_trips(spark, data_dir))


def audit_trend_of(log: DataFrame) -> DataFrame:
    """Each rule's bad-row percentage against its previous run date.

    When a run date was audited more than once, its latest audit counts. The
    window holds one row per run date of a rule.
    """
    latest = (log.where(F.col("run_date").isNotNull())
                 .groupBy("run_date", "check_name")
                 .agg(F.max_by("bad_row_pct", "checked_at").alias("bad_row_pct")))
    w = Window.partitionBy("check_name").orderBy("run_date")
    prev = F.lag("bad_row_pct").over(w)
    return (latest.select("run_date", "check_name", "bad_row_pct", prev.alias("prev_bad_row_pct"))
                  .withColumn("pct_change", F.col("bad_row_pct") - F.col("prev_bad_row_pct"))
                  .orderBy("check_name", "run_date"))


def dq_audit_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Change of each rule's bad-row percentage from one daily run to the next.

    Audits the given trips first, then reads the whole log, earlier runs included.
    """
    job = Job(spark, JOB, source=data_dir)
    return trend_after(job, raw_trips(spark, data_dir))


def trend_after(job: Job, bronze: DataFrame) -> DataFrame:
    """Append the audit of ``bronze`` to the job's log and return the trend over all of it."""
    added = append_daily_audit(job, daily_profile(bronze))
    return audit_trend_of(job.spark.read.schema(added.schema).parquet(job.path("audit_log")))


def duplicate_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trip ids delivered more than once: how many copies and how many distinct rows.

    Repeated ids are found first with a partially aggregated count; only
    their rows are grouped again, so the whole table is never shuffled.
    """
    raw = raw_trips(spark, data_dir)
    return repeat_summary(raw, "trip_id", [c for c in raw.columns if c != "trip_id"])



def payment_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver trips per payment type: trips, revenue, mean tip and share of tipped trips."""
    _, trips = silver_rows(spark, data_dir)
    return (trips.groupBy("payment_type")
                 .agg(F.count(F.lit(1)).alias("trip_count"),
                      F.sum("total_amount").alias("total_revenue"),
                      F.avg("tip_amount").alias("avg_tip"),
                      (F.count_if(F.col("tip_amount") > 0) / F.count(F.lit(1)) * F.lit(100.0)).alias("tipped_pct")))
