"""Weather: API payload routing, Bronze flattening, per-cycle audit and gate, Silver, Gold.

Each 10-minute polling cycle is its own run with a zero threshold: one bad
reading stops the cycle. ``run_cycle`` runs one cycle as a scheduler would
(and raises when its gate fails); ``layered_run`` processes every pending
cycle in one distributed pass with the same per-cycle results, instead of a
driver loop of one small job per cycle.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stratum.functions import jsoncols
from stratum.functions.display import KELVIN_OFFSET, reading_line
from stratum.operators import quality as dq
from stratum.operators.joins import semi_join
from stratum.plans.jobs import Job
from stratum.sources import sinks, topics
from stratum.sources.api import ingest_api
from stratum.sources.readers import read_table

JOB = "weather"
GATE_THRESHOLD = 0.0
# Session setting with Kafka bootstrap servers; when unset, published messages
# are stored in the job's outbox table in the topic record layout.
KAFKA_SERVERS_CONF = "stratum.weather.kafka.servers"
READINGS_TOPIC = "weather-readings"
WINDY_ABOVE = 5
FETCH_COLUMNS = ["fetch_id", "cycle_id", "requested_city", "fetched_at"]
BRONZE_COLUMNS = FETCH_COLUMNS + ["city", "temp_k", "humidity", "wind_speed", "weather", "ingested_at"]
SILVER_COLUMNS = BRONZE_COLUMNS + ["temperature_c"]


def reading_rules() -> list[dq.Rule]:
    """The nine reading rules, in audit order; each is true for a bad row."""
    return [
        dq.not_blank("city", "city_missing"),
        dq.not_null("temp_k", "temp_k_null"),
        dq.not_null("humidity", "humidity_null"),
        dq.not_null("wind_speed", "wind_speed_null"),
        dq.not_null("weather", "weather_null"),
        dq.within("temp_k", 180, 340, "temp_k_range"),
        dq.within("humidity", 0, 100, "humidity_range"),
        dq.within("wind_speed", 0, 113, "wind_speed_range"),
        dq.check("empty_response", (F.col("temp_k") == 0) & (F.col("humidity") == 0)),
    ]


def raw_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "weather_payloads")


def raw_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "weather_messages")


def flatten(payloads: DataFrame, stamp) -> DataFrame:
    """One reading row per stored response, errors included."""
    return payloads.select(*FETCH_COLUMNS, *jsoncols.flatten_payload("payload"),
                           stamp.alias("ingested_at"))


def routed(payloads: DataFrame) -> DataFrame:
    code = jsoncols.payload_code("payload")
    return payloads.select(
        "fetch_id", "cycle_id", "requested_city",
        F.when(jsoncols.is_success(code), F.lit("ok")).otherwise(F.lit("error")).alias("route"),
        code.alias("cod_text"))


def with_celsius(df: DataFrame) -> DataFrame:
    return df.withColumn("temperature_c", F.col("temp_k") - F.lit(KELVIN_OFFSET))


def ingest(job: Job, payloads: DataFrame) -> DataFrame:
    return job.store(flatten(payloads, job.stamp()), "bronze")


def cycle_profile(bronze: DataFrame) -> DataFrame:
    return dq.profile(bronze, reading_rules(), by=["cycle_id"])


def cycle_audit(job: Job, prof: DataFrame) -> DataFrame:
    """Append one audit row per (cycle, rule) to the audit log, before any gate."""
    audit = (dq.audit_rows(prof, reading_rules(), GATE_THRESHOLD, by=["cycle_id"], with_total=True)
               .withColumn("checked_at", job.stamp()))
    stored = job.append_run(audit, "dq_audit")
    return stored.select("cycle_id", "check_name", "total_rows", "bad_row_count",
                         "bad_row_pct", "status", "checked_at")


def cycle_gate(prof: DataFrame) -> DataFrame:
    out = dq.outcome(prof, GATE_THRESHOLD, by=["cycle_id"])
    return out.select("cycle_id", "total_rows", "failed_rows", "unknown_rows",
                      (F.col("failed_rows") == 0).alias("gate_passed"))


def passing_cycles(gate: DataFrame) -> DataFrame:
    return gate.where(F.col("gate_passed")).select("cycle_id")


def passing_rows(bronze: DataFrame, gate: DataFrame) -> DataFrame:
    """Passed readings of the cycles whose gate passed, with Celsius temperature."""
    return with_celsius(dq.keep_passed(semi_join(bronze, passing_cycles(gate), "cycle_id"), reading_rules()))


def append_silver(job: Job, rows: DataFrame) -> DataFrame:
    """Append the passing cycles of one run to Silver and return them as stored.

    Every append has a folder of its own and rewrites nothing. ``stored_silver``
    reads each cycle from the latest run that has it, so a cycle that runs again
    is never counted twice.
    """
    append = Job(job.spark, job.name, root=job.root)
    return append.append_run(rows.select(*SILVER_COLUMNS), "silver").select(*SILVER_COLUMNS)


def stored_silver(job: Job, like: DataFrame) -> DataFrame:
    """All of Silver, each cycle once; ``like`` has its columns for the case that none is stored."""
    if not sinks.table_exists(job.spark, job.path("silver")):
        return like.limit(0)
    runs = job.spark.read.parquet(job.path("silver"))
    latest = runs.groupBy("cycle_id").agg(F.max("run_id").alias("run_id"))
    return runs.join(latest, ["cycle_id", "run_id"], "left_semi").select(*SILVER_COLUMNS)


def by_temperature_of(silver: DataFrame) -> DataFrame:
    return silver.select("city", "temperature_c", "weather")


def by_wind_of(silver: DataFrame) -> DataFrame:
    return silver.select("city", "wind_speed", "weather")


def windy_of(silver: DataFrame) -> DataFrame:
    return silver.where(F.col("wind_speed") > WINDY_ABOVE)


def rebuild_gold(job: Job, silver: DataFrame) -> None:
    job.store(by_temperature_of(silver).orderBy(F.col("temperature_c").desc()), "by_temperature")
    job.store(by_wind_of(silver).orderBy(F.col("wind_speed").desc()), "by_wind")
    job.store(windy_of(silver), "windy")


def _silver_rows(spark: SparkSession, data_dir: str, keep: bool = False) -> tuple[Job, DataFrame, DataFrame]:
    """The job, the readings of its passing cycles and the decisions on all cycles.

    With ``keep`` Bronze is stored first and the readings come from it.
    """
    job = Job(spark, JOB, source=data_dir)
    payloads = raw_payloads(spark, data_dir)
    bronze = ingest(job, payloads) if keep else flatten(payloads, job.stamp())
    prof = job.append_run(cycle_profile(bronze), "dq_profile")
    cycle_audit(job, prof)
    gate = cycle_gate(prof)
    return job, passing_rows(bronze, gate), gate


# ---------------------------------------------------------------- entry points

def payload_routing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each stored response routed 'ok' (code 200) or 'error'; both stored apart."""
    job = Job(spark, JOB, source=data_dir)
    routes = routed(raw_payloads(spark, data_dir))
    job.store(routes.where(F.col("route") == "ok"), "responses_ok")
    job.store(routes.where(F.col("route") == "error"), "responses_error")
    return job.current("responses_ok").unionByName(job.current("responses_error"))


def bronze_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stored response flattened into one reading row; replaces Bronze."""
    return ingest(Job(spark, JOB, source=data_dir), raw_payloads(spark, data_dir))


def dq_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """One audit row per (fetch cycle, rule) at a zero threshold."""
    job = Job(spark, JOB, source=data_dir)
    bronze = flatten(raw_payloads(spark, data_dir), job.stamp())
    return cycle_audit(job, job.append_run(cycle_profile(bronze), "dq_profile"))


def cycle_gate_decisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per fetch cycle: total, failed and unknown readings and the gate decision."""
    bronze = flatten(raw_payloads(spark, data_dir), F.current_timestamp())
    return cycle_gate(cycle_profile(bronze))


def silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings of passing cycles, in Celsius; appended to Silver."""
    job, rows, _ = _silver_rows(spark, data_dir, keep=True)
    return append_silver(job, rows)


def by_temperature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver readings from warmest to coldest."""
    job, rows, _ = _silver_rows(spark, data_dir)
    order = [F.col("temperature_c").desc()]
    return job.store_sorted(by_temperature_of(rows), "by_temperature", order)


def by_wind(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver readings from windiest to calmest."""
    job, rows, _ = _silver_rows(spark, data_dir)
    return job.store_sorted(by_wind_of(rows), "by_wind", [F.col("wind_speed").desc()])


def windy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver readings with wind speed strictly above 5."""
    job, rows, _ = _silver_rows(spark, data_dir)
    return job.store(windy_of(rows), "windy")


def layered_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every fetch cycle as its own run; Gold rebuilt from Silver after the last.

    Returns per cycle the Bronze rows, the Silver rows it added and whether it
    passed.
    """
    job, rows, gate = _silver_rows(spark, data_dir, keep=True)
    added = append_silver(job, rows)
    rebuild_gold(job, stored_silver(job, added))
    counts = added.groupBy("cycle_id").agg(F.count(F.lit(1)).alias("silver_rows"))
    return gate.join(counts, "cycle_id", "left").select(
        "cycle_id",
        F.col("total_rows").alias("bronze_rows"),
        F.coalesce("silver_rows", F.lit(0)).cast("bigint").alias("silver_rows"),
        F.when(F.col("gate_passed"), F.lit("passed")).otherwise(F.lit("failed")).alias("run_status"),
    )


def run_cycle(spark: SparkSession, payloads: DataFrame, cycle_id: int, job: Job | None = None) -> DataFrame:
    """Run one fetch cycle: Bronze, audit, gate, Silver append, Gold rebuild.

    Raises ``QualityGateError`` after storing the cycle's audit when any of
    its readings failed; Silver is then left as it was.
    """
    job = job or Job(spark, JOB)
    cycle = payloads.where(F.col("cycle_id") == F.lit(cycle_id))
    bronze = job.append_run(flatten(cycle, job.stamp()), "bronze_runs").drop("run_id")
    prof = job.append_run(cycle_profile(bronze), "dq_profile")
    cycle_audit(job, prof)
    decision = cycle_gate(prof).first()
    if decision is not None and not decision["gate_passed"]:
        raise dq.QualityGateError(
            f"weather cycle {cycle_id}: {decision['failed_rows']} of {decision['total_rows']} readings failed")
    gate = cycle_gate(prof)
    rows = append_silver(job, passing_rows(bronze, gate))
    rebuild_gold(job, stored_silver(job, rows))
    return rows


def fetch_cycle(spark: SparkSession, cities: DataFrame, cycle_id: int, fetch: Callable[[str], str | None],
                job: Job | None = None) -> DataFrame:
    """Fetch one polling cycle for every city of ``cities`` and append the responses.

    ``cities`` has a ``city`` column; ``fetch`` (supplied by the caller, who
    owns endpoints and credentials) runs on the executors, one call per city.
    The responses are appended in the stored-payload layout that
    ``run_cycle`` reads, with ``fetch_id`` derived from (cycle, city).
    """
    job = job or Job(spark, JOB)
    fetched = ingest_api(cities, "city", fetch)
    rows = fetched.select(
        F.xxhash64(F.lit(cycle_id), F.col("key")).alias("fetch_id"),
        F.lit(cycle_id).cast("bigint").alias("cycle_id"),
        F.col("key").alias("requested_city"),
        "fetched_at",
        "payload")
    return job.append_run(rows, "payloads").drop("run_id")


def outages_of(responses: DataFrame) -> DataFrame:
    """Longest runs of polled cycles in which a city has no response routed ``ok``.

    Only the distinct cycle numbers, one per poll, are ordered as a whole. A
    city's outages are the gaps between its answered cycles, with one mark
    before the first polled cycle and one after the last.
    """
    in_time = Window.orderBy("cycle_id")
    cycles = (responses.select("cycle_id").dropna().distinct()
              .select("cycle_id", F.row_number().over(in_time).alias("place"),
                      F.lag("cycle_id").over(in_time).alias("before"), F.lead("cycle_id").over(in_time).alias("after")))
    ends = cycles.agg(F.count("*").cast("int").alias("n"), F.min("cycle_id").alias("first"), F.max("cycle_id").alias("last"))
    answered = (responses.where(F.col("route") == "ok").select("requested_city", "cycle_id").distinct()
                .join(cycles, "cycle_id").select("requested_city", "place", "before", "after"))
    nothing = F.lit(None).cast("bigint")
    marks = (responses.select("requested_city").distinct().join(F.broadcast(ends))  # one row
             .select("requested_city", F.inline(F.array(
                 F.struct(F.lit(0).alias("place"), nothing.alias("before"), F.col("first").alias("after")),
                 F.struct((F.col("n") + 1).alias("place"), F.col("last").alias("before"), nothing.alias("after"))))))
    following = Window.partitionBy("requested_city").orderBy("place")
    gaps = answered.union(marks).select(
        "requested_city", F.col("after").alias("first_cycle_id"), F.lead("before").over(following).alias("last_cycle_id"),
        (F.lead("place").over(following) - F.col("place") - 1).cast("bigint").alias("missed_cycles"))
    return gaps.where("missed_cycles > 0")


def fetch_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stretches of polling cycles in which a city delivered no usable response."""
    return outages_of(routed(raw_payloads(spark, data_dir)))


def city_name_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per requested city: responses naming another city, exactly and ignoring case.

    Counts responses whose returned name is present but differs from the
    requested city as stored, those that still differ after lower-casing both,
    and those with an empty name. Repeated fetches count each time.
    """
    readings = flatten(raw_payloads(spark, data_dir), F.current_timestamp())
    named = F.col("city").isNotNull()
    return (readings.groupBy("requested_city")
                    .agg(F.count(F.lit(1)).alias("responses"),
                         F.count_if(named & (F.col("city") != F.col("requested_city"))).alias("name_differs"),
                         F.count_if(named & (F.lower("city") != F.lower("requested_city"))).alias("differs_ignoring_case"),
                         F.count_if(F.col("city") == F.lit("")).alias("empty_name")))


def decoded_messages(messages: DataFrame) -> DataFrame:
    """Topic records with their reading fields decoded."""
    return messages.select("partition", "offset", *jsoncols.decode_reading_value("value"))


def console_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """One display line per decoded message whose six fields are all present."""
    decoded = decoded_messages(raw_messages(spark, data_dir))
    complete = decoded.where(reduce(lambda a, b: a & b,
                                    [F.col(c).isNotNull() for c in jsoncols.READING_FIELDS]))
    return complete.select("partition", "offset",
                           reading_line("city", "temp_k", "humidity", "wind_speed", "weather").alias("line"))


def late_readings(spark: SparkSession, data_dir: str, max_delay_s: int = 3600) -> DataFrame:
    """Per city: readings, readings older than their broker time by more than ``max_delay_s``, worst delay.

    A reading whose own timestamp lags the broker time by more than the
    allowed delay would fall behind an event-time watermark of that size.
    """
    records = raw_messages(spark, data_dir)
    decoded = records.select(F.unix_seconds("timestamp").alias("broker_s"),
                             *jsoncols.decode_reading_value("value"))
    delay = F.col("broker_s") - F.col("timestamp")
    return (decoded.where(F.col("city").isNotNull())
                   .groupBy("city")
                   .agg(F.count(F.lit(1)).alias("readings"),
                        F.count_if(delay > max_delay_s).alias("late_readings"),
                        F.max(delay).alias("max_delay_s")))


def publish_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flat JSON reading messages for every successful response, unkeyed.

    Published to Kafka when the session names bootstrap servers; otherwise
    stored in the job's outbox table in the topic record layout.
    """
    job = Job(spark, JOB, source=data_dir)
    payloads = raw_payloads(spark, data_dir)
    ok = payloads.where(jsoncols.is_success(jsoncols.payload_code("payload")))
    messages = ok.select("fetch_id", *topics.unkeyed(jsoncols.reading_message_json("payload")))
    servers = spark.conf.get(KAFKA_SERVERS_CONF, None)
    if servers:
        topics.publish(messages, servers, READINGS_TOPIC)
        return messages
    return job.store(messages, "outbox")
