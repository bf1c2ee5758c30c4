"""Layered runs store every layer under the job's own root and stop at a failed gate."""

import os

import pytest
from pyspark.sql import functions as F

from stratum.operators.quality import QualityGateError
from stratum.plans import taxi, tracks, weather
from stratum.plans.jobs import Job
from stratum.session import job_root
from stratum.sources.sinks import current_version


def _stored(spark, root, table):
    path = os.path.join(root, table)
    return spark.read.parquet(path) if table in ("dq_audit",) else current_version(spark, path)


RAW = {"taxi": taxi.raw_trips, "tracks": tracks.raw_tracks}


@pytest.mark.parametrize("plan", [taxi, tracks])
def test_counts_match_stored_tables(spark, sf001, plan):
    counts = {r.table_name: (r.layer, r.row_count) for r in plan.layered_run(spark, sf001).collect()}
    root = job_root(spark, plan.JOB, sf001)
    for table, (layer, n) in counts.items():
        if table == "dq_audit":
            continue
        assert _stored(spark, root, table).count() == n, table
    assert counts["bronze"][1] == RAW[plan.JOB](spark, sf001).count()
    assert counts["dq_audit"] == ("audit", 8 if plan is taxi else 14)


def test_failed_gate_stops_after_bronze_and_audit(spark, odd):
    # On the odd rows the trip gate fails (over 5 % of rows break a rule).
    root = job_root(spark, taxi.JOB, odd)
    before = {t for t in ("silver", "hourly_revenue", "weekday_means", "top_trips")
              if os.path.isdir(os.path.join(root, t))}
    with pytest.raises(QualityGateError):
        taxi.layered_run(spark, odd)
    assert _stored(spark, root, "bronze").count() == taxi.raw_trips(spark, odd).count()
    latest = _stored(spark, root, "dq_audit").agg(F.max("run_id")).first()[0]
    assert _stored(spark, root, "dq_audit").where(F.col("run_id") == latest).count() == 8
    after = {t for t in ("silver", "hourly_revenue", "weekday_means", "top_trips")
             if os.path.isdir(os.path.join(root, t))}
    assert after == before


def test_weather_gold_is_rebuilt_from_silver(spark, sf001):
    runs = weather.layered_run(spark, sf001).collect()
    root = job_root(spark, weather.JOB, sf001)
    silver = weather.stored_silver(Job(spark, weather.JOB, root=root), None)
    assert _stored(spark, root, "by_temperature").count() == silver.count()
    assert _stored(spark, root, "windy").count() == silver.where(F.col("wind_speed") > 5).count()
    added = sum(r.silver_rows for r in runs)
    mine = silver.join(spark.createDataFrame([(r.cycle_id,) for r in runs], "cycle_id bigint"), "cycle_id")
    assert mine.count() == added
    for r in runs:
        assert r.run_status in ("passed", "failed")
        assert r.run_status == "passed" or r.silver_rows == 0


def test_job_roots_are_per_input(spark, sf001, sf01):
    assert Job(spark, "x", source=sf001).root != Job(spark, "x", source=sf01).root
    assert Job(spark, "x", source=sf001).root == Job(spark, "x", source=sf001 + "/").root


def test_reports_leave_silver_as_it_is(spark, sf001):
    taxi.silver(spark, sf001)
    folder = os.path.join(job_root(spark, taxi.JOB, sf001), "silver")
    before = os.listdir(folder)
    taxi.hourly_revenue(spark, sf001)
    assert os.listdir(folder) == before


def test_weather_run_with_only_failing_cycles(spark, sf001, tmp_path):
    failing = weather.cycle_gate_decisions(spark, sf001).where(~F.col("gate_passed")).limit(2)
    payloads = weather.raw_payloads(spark, sf001).join(failing.select("cycle_id"), "cycle_id", "left_semi")
    payloads.write.parquet(str(tmp_path / "weather_payloads.parquet"))
    runs = weather.layered_run(spark, str(tmp_path)).collect()
    assert runs and all((r.silver_rows, r.run_status) == (0, "failed") for r in runs)


def test_second_daily_run_sees_the_first_in_the_log(spark, sf001, tmp_path):
    job, trips = Job(spark, "trend", root=str(tmp_path)), taxi.raw_trips(spark, sf001).withColumn("d", taxi.run_date())
    days = [r.d for r in trips.groupBy("d").count().orderBy(F.desc("count")).limit(2).collect()]
    for day in sorted(days):
        trend = taxi.trend_after(Job(spark, "trend", root=job.root), trips.where(F.col("d") == F.lit(day)).drop("d"))
    assert trend.where(F.col("prev_bad_row_pct").isNotNull()).count() == len(taxi.trip_rules())


def test_profile_log_names_rule_sets_and_rules(spark, sf001):
    taxi.dq_audit(spark, sf001)
    taxi.extra_rules_audit(spark, sf001)
    log = spark.read.parquet(os.path.join(job_root(spark, taxi.JOB, sf001), "dq_profile"))
    named = {r.rule_set: set(r.bad_rows) for r in log.select("rule_set", "bad_rows").collect()}
    assert named["dq_audit"] == {r.name for r in taxi.trip_rules()}
    assert named["dq_audit_extra"] == {r.name for r in taxi.extra_rules()}
