import os
import tempfile

import pytest
from pyspark.sql import functions as F

from stratum.operators import quality as dq
from stratum.plans import weather
from stratum.plans.jobs import Job
from stratum.session import WAREHOUSE_CONF, warehouse_root


def _same(a, b):
    return a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


@pytest.fixture
def fresh_warehouse(spark):
    previous = warehouse_root(spark)
    spark.conf.set(WAREHOUSE_CONF, tempfile.mkdtemp(prefix="stratum-wh-"))
    yield
    spark.conf.set(WAREHOUSE_CONF, previous)


def test_weather_silver_rerun_is_idempotent(spark, sf001, fresh_warehouse):
    first = weather.silver(spark, sf001).drop("ingested_at")
    n = first.count()
    second = weather.silver(spark, sf001)
    assert second.count() == n
    job = Job(spark, weather.JOB, source=sf001)
    stored = weather.stored_silver(job, second)
    assert stored.count() == n
    assert _same(first, second.drop("ingested_at"))


def test_single_cycle_run_raises_on_failed_gate(spark, sf001):
    payloads = weather.raw_payloads(spark, sf001)
    gate = weather.cycle_gate_decisions(spark, sf001)
    failing = gate.where(~F.col("gate_passed")).select("cycle_id").first()
    passing = gate.where(F.col("gate_passed")).select("cycle_id", "total_rows", "unknown_rows").first()
    job = Job(spark, "weather_cycles")
    if failing is not None:
        with pytest.raises(dq.QualityGateError):
            weather.run_cycle(spark, payloads, failing.cycle_id, job)
        audit = spark.read.parquet(job.path("dq_audit")).where(F.col("cycle_id") == failing.cycle_id)
        assert audit.count() == len(weather.reading_rules())
    if passing is not None:
        rows = weather.run_cycle(spark, payloads, passing.cycle_id, Job(spark, "weather_cycles", root=job.root))
        assert rows.count() == passing.total_rows - passing.unknown_rows
    if failing is not None:
        silver = spark.read.parquet(job.path("silver"))
        assert silver.where(F.col("cycle_id") == failing.cycle_id).count() == 0


def test_fetched_cycle_feeds_a_cycle_run(spark, sf001):
    stored = weather.raw_payloads(spark, sf001).where(F.col("cycle_id") == 0).collect()
    bodies = {r.requested_city: r.payload for r in stored}

    def fetch(city):
        return bodies.get(city)

    cities = spark.createDataFrame([(c,) for c in bodies], "city string")
    job = Job(spark, "weather_fetch")
    fetched = weather.fetch_cycle(spark, cities, 7, fetch, job)
    assert fetched.count() == len(bodies)
    assert set(fetched.columns) >= {"fetch_id", "cycle_id", "requested_city", "fetched_at", "payload"}
    gate = weather.cycle_gate(weather.cycle_profile(weather.flatten(fetched, F.current_timestamp()))).first()
    if gate.gate_passed:
        assert weather.run_cycle(spark, fetched, 7, job).count() == gate.total_rows - gate.unknown_rows
    else:
        with pytest.raises(dq.QualityGateError):
            weather.run_cycle(spark, fetched, 7, job)
