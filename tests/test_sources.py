import json
import os
import tempfile

from pyspark.sql import functions as F
from stratum.plans import staff, weather
from stratum.sources import api, readers, sinks


def test_csv_round_trip_with_and_without_schema(spark, sf001):
    people = readers.read_table(spark, sf001, "staff")
    path = os.path.join(tempfile.mkdtemp(prefix="csv-"), "staff")
    people.write.option("header", "true").csv(path)
    typed = readers.read_csv(spark, path, people.schema)
    assert typed.exceptAll(people).isEmpty() and people.exceptAll(typed).isEmpty()
    inferred = readers.read_csv(spark, path)
    assert dict(inferred.dtypes)["salary"] in ("int", "bigint") and inferred.count() == people.count()


def test_partitioned_replace_prunes_partitions(spark, sf001):
    people = readers.read_table(spark, sf001, "staff").where(F.col("department").isNotNull())
    path = os.path.join(tempfile.mkdtemp(prefix="parts-"), "staff")
    stored = sinks.replace_partitioned(people, path, ["department"])
    one = stored.where(F.col("department") == "Sales")
    import contextlib
    import io
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        one.explain("formatted")
    assert "PartitionFilters: [isnotnull(department" in buf.getvalue()
    assert one.count() == people.where(F.col("department") == "Sales").count()
    assert set(stored.columns) == set(people.columns) and stored.columns[-1] == "department"


def test_rows_and_range_tables(spark):
    rows = readers.rows_table(spark, [(1, "a"), (2, None)], "id int, tag string")
    assert rows.count() == 2
    fact = readers.range_table(spark, 1000, {"customer_id": 100, "country_id": 5}, partitions=4)
    assert fact.rdd.getNumPartitions() == 4
    assert fact.groupBy("country_id").count().count() == 5


def test_api_ingest_fetches_on_executors(spark, sf001):
    stored = {r.requested_city: r.payload for r in
              weather.raw_payloads(spark, sf001).dropDuplicates(["requested_city"]).collect()}

    def fetch(city):
        return stored.get(city)

    keys = spark.createDataFrame([(c,) for c in sorted(stored)] + [("Nowhere",)], "city string")
    got = {r.key: r.payload for r in api.ingest_api(keys, "city", fetch, partitions=3).collect()}
    assert got == {**stored, "Nowhere": None}


def test_staff_above_mean_is_strict(spark, sf001):
    people = readers.read_table(spark, sf001, "staff")
    mean = people.agg(F.avg("salary")).first()[0]
    got = staff.above_mean_salary(spark, sf001).collect()
    assert all(r.salary > mean for r in got)
    assert [r.salary for r in got] == sorted((r.salary for r in got), reverse=True)


def test_partition_values_keep_their_written_type(spark):
    # Made-up rows: a country spelled with digits and a date partition holding only nulls.
    df = spark.createDataFrame([("123", 1.0), ("Peru", 2.0)], "Country string, v double")
    path = os.path.join(tempfile.mkdtemp(prefix="parts-"), "t")
    stored = sinks.replace_partitioned(df, path, ["Country"])
    assert dict(stored.dtypes)["Country"] == "string"
    assert sorted(r.Country for r in stored.collect()) == ["123", "Peru"]
    from stratum.plans.jobs import Job
    job = Job(spark, "typed_log", root=tempfile.mkdtemp(prefix="log-"))
    rows = spark.createDataFrame([(None, 1)], "run_date date, n int")
    back = job.append_run(rows, "log", partition_by=["run_date"])
    assert dict(back.dtypes)["run_date"] == "date" and back.first().run_date is None
