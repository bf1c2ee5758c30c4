"""Loads that run again, in parts or in another order, leave the same tables."""

import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F

from stratum.plans import taxi, taxi_days
from stratum.plans.jobs import Job
from stratum.sources.readers import read_table


def test_loading_a_date_again_replaces_that_date_alone(spark, sf001):
    job = Job(spark, "days", root=tempfile.mkdtemp(prefix="taxi-days-"))
    raw = taxi.raw_trips(spark, sf001).where("total_amount > 0 and trip_distance > 0 and fare_amount < 500")
    first = {r.run_date: r for r in taxi_days.load(job, raw).collect()}
    day = max((r for r in first.values() if r.run_status == "passed"), key=lambda r: r.silver_rows).run_date
    assert isinstance(day, dt.date)

    def counts():
        return {r.run_date: r["count"] for r in taxi_days.current_trips(job).groupBy("run_date").count().collect()}

    before = counts()
    assert before == {d: r.silver_rows for d, r in first.items() if r.silver_rows}
    again = Job(spark, "days", root=job.root)
    taxi_days.load(again, raw.where(taxi.run_date() == F.lit(day)))
    assert counts() == before
    broken = raw.where(taxi.run_date() == F.lit(day)).withColumn("total_amount", F.lit(-1.0))
    assert [r.run_status for r in taxi_days.load(Job(spark, "days", root=job.root), broken).collect()] == ["failed"]
    assert counts() == before


def _rows(frame):
    return sorted((tuple(round(v, 6) if isinstance(v, float) else v for v in r) for r in frame.collect()), key=str)


def test_reports_by_day_equal_reports_of_all_trips(spark, sf001):
    job = Job(spark, "days", root=tempfile.mkdtemp(prefix="taxi-reports-"))
    raw = taxi.raw_trips(spark, sf001).where("total_amount > 0 and trip_distance > 0 and fare_amount < 500")
    days = taxi.run_date()
    load_order = [days >= "2026-03-20", days < "2026-03-20", days == "2026-03-21", days.isNull()]
    for some in load_order:
        run = Job(spark, "days", root=job.root)
        taxi_days.load(run, raw.where(some))
        hourly, weekday = taxi_days.update_reports(run)
    trips = taxi_days.current_trips(job)
    assert _rows(hourly) == _rows(taxi.hourly_revenue_of(trips))
    assert _rows(weekday) == _rows(taxi.weekday_means_of(trips))

    run = Job(spark, "days", root=job.root)
    taxi_days.load(run, raw.where(days == "2026-03-21").limit(1))
    replaced, _ = taxi_days.update_reports(run)
    assert _rows(replaced) == _rows(taxi.hourly_revenue_of(taxi_days.current_trips(job))) != _rows(hourly)
    run = Job(spark, "days", root=job.root)
    taxi_days.load(run, raw.where(days == "2026-03-21").withColumn("total_amount", F.lit(-1.0)))
    assert _rows(taxi_days.update_reports(run)[0]) == _rows(replaced)


def test_reports_read_only_the_trips_of_the_loaded_date(spark, sf001):
    job = Job(spark, "days", root=tempfile.mkdtemp(prefix="taxi-reports-"))
    raw = taxi.raw_trips(spark, sf001).where("total_amount > 0 and trip_distance > 0 and fare_amount < 500")
    taxi_days.load(job, raw.where(taxi.run_date() < "2026-03-20"))
    before = _rows(taxi_days.update_reports(job)[0])
    # Without the stored trips of other dates, an update still has their share.
    os.rename(job.path("daily_silver", f"run_id={job.run_id}"), job.path("set-aside"))
    run = Job(spark, "days", root=job.root)
    taxi_days.load(run, raw.where(taxi.run_date() == "2026-03-21"))
    after = _rows(taxi_days.update_reports(run)[0])
    assert sum(r[2] for r in after) > sum(r[2] for r in before) > 0
